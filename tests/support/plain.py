"""Pure-Python reference implementations of the library's text processing, used to verify the Spark versions."""

import math
import re
from collections import Counter
from urllib.parse import unquote_plus

from reqsieve.functions.structure import KEYWORDS

LABELS = ["sqli", "xss", "benign"]
ATTACKS = LABELS[:2]
INVISIBLE_CHARS = dict.fromkeys([0x200B, 0x200C, 0x200D, 0xFEFF, 0xAD, 0x2060])


def labelled(rows: list) -> list:
    return [row for row in rows if row.label in LABELS]


def source(row) -> str:
    return "unknown" if row.source is None else row.source


def clean(text: str | None) -> str:
    tokens = unquote_plus(text or "").translate(INVISIBLE_CHARS).split(" ")
    return " ".join(filter(None, tokens)).strip()


def deduplicate_payloads(payloads: list) -> dict:
    """Map each (cleaned text, label) to the row with the lowest row_id, dropping texts under four characters."""
    rows_by_id_desc = sorted(payloads, key=lambda row: -row.row_id)
    return {
        (text, row.label or ""): row
        for row in rows_by_id_desc
        if len(text := clean(row.payload)) >= 4
    }


def _make_replacer(pattern: str, replacement):
    return lambda text: re.sub(
        pattern, replacement if callable(replacement) else lambda _: replacement, text
    )


OBFUSCATIONS = {
    "sqli": [
        str.upper,
        str.lower,
        _make_replacer(" ", "/**/"),
        _make_replacer(" ", "\t"),
        _make_replacer("[' ]", lambda m: f"%{ord(m[0]):x}"),
        _make_replacer("'", "%2527"),
        _make_replacer(r"\Z", " -- -"),
        _make_replacer(r"\Z", " #"),
    ],
    "xss": [
        _make_replacer("(?ai)<script", "<SCRIPT"),
        _make_replacer("(?ai)<script", "<scr\0ipt"),
        _make_replacer("alert", "al" + "\\" + "u0065rt"),
        _make_replacer(
            r"(?ai:<script[^>]*>alert)\((\d+)\)(?ai:</script>)",
            lambda m: f"<img src=x onerror=alert({m[1]})>",
        ),
        _make_replacer("(?ai)javascript:", "JaVaScRiPt:"),
        _make_replacer("(?ai)(?=<script|<img|<svg|<body)", '<div id="x">'),
    ],
}


def variants(text: str, label: str | None) -> list[tuple[int, str]]:
    candidates = enumerate(
        (obfuscate(text) for obfuscate in OBFUSCATIONS.get(label, [])), 1
    )
    return [
        (variant_no, variant) for variant_no, variant in candidates if variant != text
    ]


def features(text: str | None) -> list[int]:
    text = text or ""
    return [
        len(text),
        *map(text.count, [*"'\"<>;(%", "--", "/*"]),
        *(
            len([keyword for keyword in keywords if keyword in text.lower()])
            for keywords in KEYWORDS.values()
        ),
        *(
            int(bool(re.search(pattern, text, re.I)))
            for pattern in (r"\d+=\d+", r"<\s*script", r"on\w+\s*=")
        ),
    ]


def word_terms(text: str | None) -> Counter:
    tokens = re.findall(r"""\w+|[<>'";()%=]""", (text or "").lower())
    return Counter(tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])])


def char_terms(text: str | None) -> Counter:
    padded = [f" {token} " for token in (text or "").lower().split()]
    return Counter(
        token[i : i + n]
        for token in padded
        for n in (3, 4, 5)
        for i in range(len(token) - n + 1)
    )


def request_payload(request) -> str:
    body = request.body if request.method in ("POST", "PUT", "PATCH") else None
    return f"{request.query or ''} {(body or b'').decode(errors='replace')}".strip()


def deduplicate_by_request_id(rows: list) -> list:
    return list({row.request_id: row for row in rows}.values())


def latest_verdicts(reviews: list) -> dict[int, str]:
    sorted_reviews = sorted(
        labelled(reviews), key=lambda review: (review.reviewed_at, review.review_id)
    )
    return {review.request_id: review.label for review in sorted_reviews}


class Vocabulary:
    def __init__(self, texts: list, analyzer, size: int, min_documents: int):
        self.terms_of = analyzer
        self.totals = Counter()
        self.documents = Counter()
        for term_counts in map(analyzer, texts):
            self.totals.update(term_counts)
            self.documents.update(term_counts.keys())
        eligible = [
            term
            for term, doc_freq in self.documents.items()
            if doc_freq >= min_documents
        ]
        top_terms = sorted(
            sorted(eligible, key=lambda term: (-self.totals[term], term))[:size]
        )
        self.numbers = {term: index for index, term in enumerate(top_terms)}
        self.idf = {
            term: math.log((1 + len(texts)) / (1 + self.documents[term])) + 1
            for term in top_terms
        }

    def weights(self, text: str | None) -> dict[str, float]:
        tfidf = {
            t: (1 + math.log(tf)) * self.idf[t]
            for t, tf in self.terms_of(text).items()
            if t in self.idf
        }
        l2_norm = math.hypot(*tfidf.values())
        return {term: weight / l2_norm for term, weight in tfidf.items()}


class FeatureSpace:
    def __init__(self, texts: list):
        self.words = Vocabulary(texts, word_terms, 8_000, 2)
        self.chars = Vocabulary(texts, char_terms, 12_000, 3)
        self.width = len(self.words.idf) + len(self.chars.idf) + 15
        self.peaks = {}
        for text in set(texts):
            for column, value in self.cells(text).items():
                self.peaks[column] = max(value, self.peaks.get(column, 0))

    def cells(self, text: str | None) -> dict[int, float]:
        vector = {
            self.words.numbers[term]: weight
            for term, weight in self.words.weights(text).items()
        }
        vector |= {
            len(self.words.idf) + self.chars.numbers[t]: w
            for t, w in self.chars.weights(text).items()
        }
        return vector | {
            column: value
            for column, value in enumerate(features(text), self.width - 15)
            if value
        }

    def digest(self, text: str | None) -> tuple[list[int], float]:
        vector = self.cells(text)
        return sorted(vector), math.fsum(
            value / self.peaks.get(column, 1) for column, value in vector.items()
        )
