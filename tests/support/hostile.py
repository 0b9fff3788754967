"""Small tables of edge-case rows. All attack strings and corrupted texts are synthetic test data."""

import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import plain

FRAGMENTS = [
    *"% + %27 %2527 %252527 %2B %zz %4 %20 %0a %E2%82%AC %E2%82 %C3%28 %ED%A0%80 %ed%9f%bf %F0%9F%98%80".split(),
    *"%F0%9F %F4%90 %C0%AF %E2%80%8B %c2%a0 ' \" < > ; ( ) = -- - /* # , \\ $1 _ . 1=1 =7 ٣=٤ ²=2".split(),
    *"select SELECT Union ſelect İnsert unıon xp_ cast exec drop where script ScRiPt <script <SCRIPT> <ſcript".split(),
    *"alert ALERT alert(1) <img <Svg <body javascript: document. eval( src= cooKie on On onload on= donation=".split(),
    *"a ab abc é ß ΟΔΟΣ Σ ǅ ﬁ 漢字 𝐀 😀 NA null nan None 7".split(),
    *[
        "<script a>alert(12)</script>",
        "<script>ALERT(٣)</Script>",
        "< script",
        "onerror =",
        "\N{KELVIN SIGN}",
    ],
    *" " * 12,
    *[
        "  ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\xad",
        "\N{LINE SEPARATOR}",
    ],
    *[
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{COMBINING ACUTE ACCENT}",
    ],
]
LOG_LINES = [
    *[
        "",
        "",
        "",
        "",
        " \r",
        "Host: shop.example",
        "# note",
        "get /lower HTTP/1.1",
        "GET",
        "TRACE /t",
        "a=1&b=%E9",
    ],
    *[
        "GET /a?x=1 HTTP/1.1",
        "POST /form HTTP/1.1\r",
        " PUT  /spaced",
        "OPTIONS /a b",
        "HEAD /h\tx",
        "PATCH \t /p",
    ],
    *[
        "Content-Length: 7",
        "CONTENT-LENGTH:\t+007 ",
        "content-length: 99999999999999999999",
        "Content-Length: 0",
    ],
    *[
        "Content-Length: -3",
        "Content-Length: ٣",
        "Content-Length: 1 2",
        "Content-Length : 5",
        "Content-Length:",
    ],
]
CSV_HEADERS = [
    "Query",
    "id,Query",
    "QUERY,x,Query",
    '"que""ry",query',
    '"Que"ry,y',
    "other",
    " Query",
    '"Query',
    "",
]
CSV_PIECES = [
    *',,,\n\n\n"',
    '""',
    '"a,\n b"',
    "\r",
    "\r\n",
    "1 or 1=1",
    "café",
    " ",
    "NA",
    "\0",
    "\\",
    "\x85",
]
LABELS = [*plain.LABELS * 6, None, "", "SQLi", "xss "]
SOURCES = ["a.csv", "A.csv", "b.log", "b.log", "", None, "unknown"]
PROBABILITIES = [
    0.0,
    -0.0,
    0.07,
    0.29,
    0.4,
    0.5,
    0.5,
    0.55,
    0.57,
    0.7,
    1.0,
    math.nextafter(0.7, 0),
] * 5
PROBABILITIES += [None, math.nan, -0.1, 1.5]
LATENCIES = [None, math.nan, math.inf, -math.inf, 0.0, 50.0, 50.0]
START = datetime(2025, 1, 31, 21, tzinfo=timezone.utc)


def generate_texts(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7))) for _ in range(n)]


def _random_timestamp(rng: random.Random, n_intervals: int) -> datetime:
    return START + timedelta(
        minutes=10 * rng.randrange(n_intervals), microseconds=rng.random() < 0.2
    )


def _random_latency(rng: random.Random) -> float | None:
    return rng.choice(LATENCIES) if rng.random() < 0.3 else rng.uniform(1, 60)


def payloads(rng: random.Random) -> list[dict]:
    pool = generate_texts(rng, 500) + [
        None,
        "",
        "abc",
        " abc ",
        "😀😀😀",
        "on" * 3000,
        "%" + "25" * 40 + "27abc",
    ]
    pairs = [(rng.choice(pool), rng.choice(LABELS)) for _ in range(600)] + [
        (text, "benign") for text in pool[-7:]
    ]
    for text, label in pairs[:120]:
        for _ in range(rng.randint(0, 5)):
            if text is not None and (variants := plain.variants(text, label)):
                text = rng.choice(variants)[1]
                pairs.append((text, label))
    pairs += [("/home.do", "benign")] * 200 + [("' or 1=1", "sqli")] * 100
    rng.shuffle(pairs)
    row_ids = rng.sample(range(-50, 5_000), len(pairs) - 1) + [2**62]
    return [
        {
            "row_id": row_id,
            "payload": text,
            "label": label,
            "source": rng.choice(SOURCES),
            "collected_at": _random_timestamp(rng, 40),
        }
        for row_id, (text, label) in zip(row_ids, pairs)
    ]


def eval_scores(rng: random.Random, row_ids: list[int]) -> list[dict]:
    """Generate scores for two typical model versions, plus versions with missing folds, latencies or splits."""
    all_splits = ["train", "train", "val", "test", "other"]
    versions = {
        "v1": (900, all_splits),
        "v2": (1_000, all_splits),
        "v10": (6, ["test"]),
        "é/*": (40, ["val"]),
    }
    return [
        {
            "row_id": row_id,
            "model_version": version,
            "split": rng.choice(splits),
            "fold": rng.choice([1, 2, 3, None]),
        }
        | {f"proba_{label}": rng.choice(PROBABILITIES) for label in plain.LABELS}
        | {"latency_ms": None if version == "v10" else _random_latency(rng)}
        for version, (size, splits) in versions.items()
        for row_id in rng.sample([*row_ids, 9_001, 9_002], size)
    ]


def generate_raw_files(rng: random.Random) -> dict[str, list[dict]]:
    def generate_csv_content() -> bytes | None:
        body = "".join(rng.choices(CSV_PIECES, k=rng.choice([0, 5, 30])))
        text = (
            rng.choice(["", "", "\r\n"])
            + rng.choice(CSV_HEADERS)
            + rng.choice(["\n", "\r\n", "\r"])
            + body
        )
        return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))

    def assign_line_numbers(file_id: int, lines: list[str]) -> list[dict]:
        line_numbers = sorted(rng.sample(range(-5, 2 * len(lines)), len(lines)))
        return [
            {"file_id": file_id, "line_no": n, "line": line}
            for n, line in zip(line_numbers, lines)
        ]

    kinds = ["csv"] * 200 + ["http_log"] * 40 + ["wordlist"] * 20
    contents = [None, b"", b"\xef\xbb\xbf", b"\xef\xbb\xbfQuery\n\xe9\xe9\xe9\xe9"]
    contents += [generate_csv_content() for _ in range(190)]
    entries = [text.replace("\n", "") for text in generate_texts(rng, 100)]
    log_lines = [
        row
        for n in range(198, 236)
        for row in assign_line_numbers(n, rng.choices(LOG_LINES, k=rng.randint(1, 200)))
    ]
    return {
        "source_files": [
            {
                "file_id": n,
                "file_name": f"file_{n % 90}",
                "kind": kind,
                "label": rng.choice(LABELS),
            }
            | {"text_column": rng.choice(["Query"] * 9 + [None])}
            for n, kind in enumerate(kinds)
            if n % 17 != 16
        ],
        "csv_files": [
            {"file_id": n, "arrived_at": _random_timestamp(rng, 9), "content": c}
            for n, c in enumerate(contents)
        ],
        "http_log_lines": rng.sample(log_lines, len(log_lines)),
        "wordlist_lines": [
            row
            for n in range(238, 258)
            for row in assign_line_numbers(n, rng.choices(entries, k=20))
        ],
    }


def templates() -> dict[str, list[dict]]:
    patterns = [
        '{"{word}": {int:-2:2}}',
        "{{word}}\\$1 {nothing}",
        "{token:3}%{hex:2}\n{}",
        "é{int:7:7}{token:0}",
        "",
    ]
    benign = [("benign", "mixed", f"{n}:{patterns[n % 5]}") for n in range(40)]
    xss = [
        ("xss", category, f"<{category} {{word}}>{n}")
        for n, category in enumerate("aabccc")
    ]
    return {
        "payload_templates": [
            {
                "template_id": 3 * n,
                "label": label,
                "category": category,
                "pattern": pattern,
            }
            for n, (label, category, pattern) in enumerate(
                benign + xss + [("sqli", "unused", "never")]
            )
        ],
        "slot_words": [
            {"slot": "word", "word": word}
            for word in ("", "{word}", "$0\\", "O'Neil select", "😀")
        ],
    }


def generate_live_traffic(rng: random.Random) -> dict[str, list[dict]]:
    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows += rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    bodies = [
        None,
        b"",
        b" a=1 ",
        b"\xff\xfe",
        b"\xed\xa0\x80x",
        b"\xf0\x9f\x98",
        "café".encode(),
        b"' or 1=1",
    ]
    queries = [None, "", "/home.do", "'+or+1=1", *generate_texts(rng, 40)]
    requests = [
        {
            "request_id": n,
            "ts": _random_timestamp(rng, 250),
            "received_at": START,
            "client_id": rng.choice([None, 1, 1, 1, 2]),
        }
        | {
            "method": rng.choice(["GET", "POST", "PUT", "PATCH", "post", None]),
            "path": rng.choice(["/", None]),
        }
        | {"query": rng.choice(queries), "body": rng.choice(bodies)}
        for n in range(500)
    ]
    scores = [
        {
            "request_id": n,
            "scored_at": _random_timestamp(rng, 250),
            "model_version": rng.choice(["v1", "v2"]),
        }
        | {
            "probabilities": (
                {label: rng.choice(PROBABILITIES) for label in plain.LABELS}
                if n % 23
                else None
            )
        }
        | {"latency_ms": _random_latency(rng)}
        for n in range(20, 520)
    ]
    reviews = [
        {"review_id": n, "request_id": rng.randrange(530), "label": rng.choice(LABELS)}
        | {"reviewed_at": START + timedelta(days=10 * rng.randrange(3))}
        for n in rng.sample(range(700), 700)
    ]
    return {
        "live_requests": add_duplicates(requests),
        "live_scores": add_duplicates(scores),
        "request_reviews": reviews,
    }


def generate_all_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    corpus = payloads(rng)
    return (
        {
            "payloads": corpus,
            "eval_scores": eval_scores(rng, [row["row_id"] for row in corpus]),
        }
        | {"fp_advice": [{"fp_group": "html_tag_legit", "advice": "Add markup."}]}
        | generate_raw_files(rng)
        | templates()
        | generate_live_traffic(rng)
    )
