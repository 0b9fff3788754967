import csv
import hashlib
import io
import random
import re
from collections import Counter, defaultdict
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reqsieve import plans
from reqsieve.errors import MissingInputError
from reqsieve.plans.collection import INTERIM_SCHEMA
from reqsieve.plans.collection_sql import WORDLIST_ENTRIES
from reqsieve.sources import csv_files
from reqsieve.sources.csv_chunks import split_into_record_runs
from reqsieve.sources.http_logs import parse_requests
from reqsieve.sources.raw_folder import land_download_folder
from reqsieve.sources.tables import read_table, read_tables
from reqsieve.stages.collect import CollectSettings
from reqsieve.storage.releases import Releases
from reqsieve.storage.text_formats import read_csv
from tests.support import hostile as hostile_rows
from tests.support import plain
from tests.support.tables import (
    DataFolder,
    assert_rows_equal,
    collect_records,
    collect_tuples,
    without_broadcasts,
)


def source_files_of_kind(data, kind):
    return sorted(
        (file for file in data.source_files if file.kind == kind),
        key=lambda file: file.file_id,
    )


def parse_csv(content, text_column):
    """Parse with Python's csv module into (status, encoding, column, values); rows with extra fields yield None."""
    if content is None:
        return "missing", None, None, []
    try:
        text, encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "latin-1"
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(text + "\nthe end", newline=""))
    )
    if last_row != ["the end"] or not rows:
        return "empty" if last_row == ["the end"] else "unreadable", encoding, None, []
    header, *rows = rows
    matching_columns = [
        name
        for name in header
        if text_column is not None and name.lower() == text_column.lower()
    ]
    if not matching_columns:
        return "no_column", encoding, None, []
    index = header.index(
        text_column if text_column in matching_columns else matching_columns[0]
    )
    return (
        "ok",
        encoding,
        header[index],
        [
            None if len(row) > len(header) else "".join(row[index : index + 1])
            for row in rows
        ],
    )


def parse_csv_files(data):
    contents = {file.file_id: file.content for file in data.csv_files}
    return [
        (file, *parse_csv(contents.get(file.file_id), file.text_column))
        for file in source_files_of_kind(data, "csv")
    ]


def csv_records(data):
    return [
        (file.file_id, record_no, field, file.label, file.file_name)
        for file, _, _, _, fields in parse_csv_files(data)
        for record_no, field in enumerate(fields, 1)
        if field
    ]


def requests_by_file(log_lines):
    """Parse each log sequentially and return its (line_no, payload) pairs, keyed by file_id."""
    lines_by_file = defaultdict(list)
    requests = defaultdict(list)
    for row in log_lines:
        lines_by_file[row.file_id].append((row.line_no, row.line.strip()))
    for file_id, lines in lines_by_file.items():
        line_iter = iter(sorted(lines))
        for line_no, text in line_iter:
            if request_match := re.match(
                "(?:GET|POST|PUT|DELETE|PATCH|HEAD|OPTIONS) ([^ ]*)", text
            ):
                header_lines = takewhile(bool, (text.lower() for _, text in line_iter))
                headers = dict(
                    header.split(":", 1) for header in header_lines if ":" in header
                )
                has_body = re.fullmatch(
                    r"\s*\+?0*[1-9][0-9]*", headers.get("content-length", "")
                )
                _, body = next(line_iter, (0, "")) if has_body else (0, "")
                requests[file_id].append(
                    (line_no, f"{request_match[1]} {body}".strip())
                )
    return requests


def logged_requests(data):
    logs = source_files_of_kind(data, "http_log")
    requests = requests_by_file(data.http_log_lines)
    return [
        (log.file_id, *request, log.label, log.file_name)
        for log in logs
        for request in requests[log.file_id]
    ]


def test_csv_records_and_skipped_files(spark, data, out_dir):
    assert_rows_equal(
        plans.read_csv_sources(spark, data.dir, out_dir), csv_records(data)
    )
    skipped = [
        ("csv", f.file_id, f.file_name, status)
        for f, status, *_ in parse_csv_files(data)
        if status != "ok"
    ]
    assert_rows_equal(Releases(spark, out_dir).latest().read("skipped_files"), skipped)


def expected_csv_audit(data):
    expected = []
    for file, status, encoding, column, fields in parse_csv_files(data):
        counts = (
            len(fields),
            fields.count(None),
            fields.count(""),
            sum(map(bool, fields)),
        )
        expected.append(
            (
                file.file_id,
                status,
                encoding,
                column,
                *(counts if status == "ok" else [None] * 4),
            )
        )
    return expected


def add_csv_files(folder, contents):
    manifest_entry = {
        "file_name": "f",
        "kind": "csv",
        "label": "sqli",
        "text_column": "Query",
    }
    return folder.add(
        source_files=[
            manifest_entry | {"file_id": -n} for n, _ in enumerate(contents, 1)
        ],
        csv_files=[
            {"file_id": -n, "arrived_at": hostile_rows.START, "content": c}
            for n, c in enumerate(contents, 1)
        ],
    )


def test_csv_audit(spark, data):
    assert_rows_equal(plans.audit_csv_files(spark, data.dir), expected_csv_audit(data))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 64])
def test_csv_parsing_is_independent_of_chunk_boundaries(
    spark, hostile, folder, chunk_bytes
):
    # Synthetic files: multibyte characters and quoted newlines spanning chunks, corrupt endings, BOMs before quotes.
    text = (
        'Query,é\r\n"😀€\n""\r\n,",x\n\n\N{ZERO WIDTH NO-BREAK SPACE}a"b\n""c"\r'.encode()
        * 4
    )
    contents = [
        text + suffix for suffix in (b"", b"\xff", b"\xe2\x82", b"\x80" * 9, b'"open\n')
    ]
    contents += [b'\xef\xbb\xbf"a\nb",' + content for content in contents[:2]] + [
        b"\xef\xbb\xbf" + b"\r\n" * 40
    ]
    folder.add(
        source_files=hostile.arrow("source_files"), csv_files=hostile.arrow("csv_files")
    )
    tables = read_tables(
        spark, add_csv_files(folder, contents).dir, "source_files", "csv_files"
    )
    assert_rows_equal(
        csv_files.load_files(*tables, chunk_bytes)[0], csv_records(folder)
    )
    assert_rows_equal(
        csv_files.audit_files(*tables, chunk_bytes), expected_csv_audit(folder)
    )


def test_large_csv_is_split_across_partitions(spark, folder):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", False)
    add_csv_files(folder, [b"Query\n" + b'"line\nbreak"\n' * 20_000])
    record_runs_df = split_into_record_runs(
        read_table(session, folder.dir, "csv_files"), chunk_bytes=2_600
    )
    sizes = collect_tuples(
        record_runs_df.select(spark_partition_id(), F.size("records"))
    )
    assert (
        sum(size for _, size in sizes) == 20_001
        and max(size for _, size in sizes) <= 201
    )
    assert (
        max(Counter(partition_id for partition_id, _ in sizes).values())
        < len(sizes) / 4
    )


def test_csv_files_are_scanned_once(spark, hostile, capsys):
    results = csv_files.load_files(
        *read_tables(spark, hostile.dir, "source_files", "csv_files")
    )
    assert not [
        path
        for result in results
        for path in result.inputFiles()
        if "csv_files" in path
    ]
    plans.audit_csv_files(spark, hostile.dir).explain("formatted")
    assert len(re.findall("ReadSchema: .*content:binary", capsys.readouterr().out)) == 1


def test_csv_with_large_fields_and_wide_schema(spark, folder):
    escaped_field = 'a""\n' * 200_000
    n_extra_columns = 50_000
    content = f'Query{"," * n_extra_columns}\n"{escaped_field}"\nlast{",x" * n_extra_columns}\n'.encode()
    folder.add(
        source_files=[
            {
                "file_id": 1,
                "file_name": "f",
                "kind": "csv",
                "label": "sqli",
                "text_column": "Query",
            }
        ],
        csv_files=[
            {"file_id": 1, "arrived_at": hostile_rows.START, "content": content}
        ],
    )
    actual_df = plans.read_csv_sources(spark, folder.dir).select("record_no", "payload")
    assert_rows_equal(actual_df, [(1, escaped_field.replace('""', '"')), (2, "last")])


def test_csv_stream_ingests_files_once_and_reports_skipped_files(
    spark, data, folder, out_dir
):
    files = data.arrow("csv_files")
    folder.add(
        source_files=data.arrow("source_files"), csv_files=files[: len(files) // 2]
    )
    plans.stream_collect_files(spark, folder.dir, out_dir)
    folder.add(csv_files=files)
    arrival_times = {file.file_id: file.arrived_at for file in data.csv_files}
    expected = [
        (file_id, record_no, text.strip(), label, source, arrival_times[file_id])
        for file_id, record_no, text, label, source in csv_records(data)
        if label in plain.LABELS and len(text.strip()) >= 4
    ]
    assert_rows_equal(plans.stream_collect_files(spark, folder.dir, out_dir), expected)
    statuses = {file.file_id: status for file, status, *_ in parse_csv_files(data)}
    skipped_df = (
        Releases(spark, f"{out_dir}/skipped")
        .latest()
        .read("skipped_files")
        .select("file_id", "reason")
    )
    assert_rows_equal(
        skipped_df,
        [
            (n, statuses.get(n, "unlisted"))
            for n in arrival_times
            if statuses.get(n) != "ok"
        ],
    )


def test_http_requests_and_missing_logs(spark, data, out_dir):
    assert_rows_equal(
        plans.parse_http_logs(spark, data.dir, out_dir), logged_requests(data)
    )
    missing = {file.file_id for file in source_files_of_kind(data, "http_log")} - {
        row.file_id for row in data.http_log_lines
    }
    assert {
        row.file_id
        for row in collect_records(
            Releases(spark, out_dir).latest().read("skipped_files")
        )
    } == missing


@pytest.mark.parametrize("chunk_bits", [0, 2, 5])
def test_http_parsing_is_independent_of_chunk_boundaries(
    spark, hostile, folder, chunk_bits
):
    # In the second file, whether a line is a request or a body depends on all preceding lines.
    chained_lines = ["POST /a", "Content-Length: 1", ""] * 101
    random_lines = random.Random(3).choices(
        ["POST /a", "POST /b", "Content-Length: 1", ""], k=5_000
    )
    extra_rows = [
        {"file_id": -f, "line_no": n, "line": line}
        for f, lines in ((1, random_lines), (2, chained_lines))
        for n, line in enumerate(lines)
    ]
    folder.add(http_log_lines=hostile.arrow("http_log_lines")).add(
        http_log_lines=extra_rows
    )
    expected = [
        (n, *request)
        for n, requests in requests_by_file(folder.http_log_lines).items()
        for request in requests
    ]
    assert_rows_equal(
        parse_requests(read_table(spark, folder.dir, "http_log_lines"), chunk_bits),
        expected,
    )


def test_wordlist_cap_downsamples_only_xss_and_is_deterministic(spark, data, folder):
    entries = {row[:3] for row in collect_tuples(data.query(WORDLIST_ENTRIES))}
    assert (
        set(
            collect_tuples(
                plans.cap_wordlist_sample(spark, data.dir, limit=len(entries))
            )
        )
        == entries
    )
    capped = collect_tuples(plans.cap_wordlist_sample(spark, data.dir, limit=20))
    assert set(capped) <= entries and len(set(capped)) == len(capped)
    assert Counter(row[0] for row in capped) == {
        "xss": 20,
        "sqli": sum(row[0] == "sqli" for row in entries),
    }
    folder.add(
        source_files=data.arrow("source_files"),
        wordlist_lines=data.arrow("wordlist_lines")[::-1],
    )
    assert_rows_equal(plans.cap_wordlist_sample(spark, folder.dir, limit=20), capped)


def test_collected_corpus_contains_all_sources_in_order(spark, data, out_dir):
    entries = sorted(
        collect_tuples(data.query(WORDLIST_ENTRIES)), key=lambda entry: entry[3:5]
    )
    raw_rows = [row[-3:] for row in csv_records(data) + logged_requests(data)]
    raw_rows += [
        row[-3:]
        for row in sorted(
            collect_tuples(plans.generate_benign_traffic(spark, data.dir, 300))
        )
    ]
    raw_rows += [
        row[-3:]
        for row in sorted(
            collect_tuples(plans.generate_xss_by_category(spark, data.dir, 400))
        )
    ]
    raw_rows += [(text, label, source) for label, text, source, *_ in entries]
    valid_length_rows = [
        (text.strip(), label, source)
        for text, label, source in raw_rows
        if len(text.strip()) >= 4
    ]
    valid_rows = [row for row in valid_length_rows if row[1] in plain.LABELS]

    summary = plans.collect_corpus(
        spark, data.dir, out_dir, CollectSettings(300, 400, len(entries))
    )

    release = Releases(spark, out_dir).latest()
    assert_rows_equal(
        release.read("corpus").drop("kind"),
        [(row_id, *row) for row_id, row in enumerate(valid_rows)],
    )
    assert release.report["invalid_label"] == len(valid_length_rows) - len(valid_rows)
    label_counts = Counter(label for _, label, _ in valid_rows)
    source_counts = Counter(
        (label, re.sub("(?<=^augmented_xss).*", "", source))
        for _, label, source in valid_rows
    )
    is_benign_minority = 2 * label_counts["benign"] < len(valid_rows)
    assert_rows_equal(
        summary,
        [
            (*key, n, 100 * label_counts[key[0]] / len(valid_rows), is_benign_minority)
            for key, n in source_counts.items()
        ],
    )


def test_interim_csv_preserves_all_code_points(spark, data):
    expected = [
        (row.row_id, row.payload or "", row.label or "", row.source or "unknown")
        for row in data.payloads
    ]
    assert_rows_equal(plans.reload_interim_csv(spark, data.dir), expected)


def test_interim_csv_round_trips_special_characters(spark, folder, out_dir):
    rng, alphabet = (
        random.Random(5),
        '"",\\\0\r\n\t #a\N{ZERO WIDTH NO-BREAK SPACE}\x1a',
    )
    values = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(20_000)
    ]
    folder.add(
        payloads=[
            dict(zip(("payload", "label", "source"), row), row_id=n)
            for n, row in enumerate(values)
        ]
    )
    assert_rows_equal(
        plans.reload_interim_csv(spark, folder.dir, out_dir),
        [(n, *row) for n, row in enumerate(values)],
    )
    files = Path(Releases(spark, out_dir).latest().path("corpus")).glob("*.csv")
    stdlib_rows = [
        row
        for file in files
        for row in list(csv.reader(file.open(newline="", encoding="utf-8")))[1:]
    ]
    assert_rows_equal(stdlib_rows, [(str(n), *row) for n, row in enumerate(values)])


def test_missing_interim_files_raise_missing_input_error(spark, out_dir):
    with pytest.raises(MissingInputError, match="CSV files not found"):
        read_csv(spark, out_dir, INTERIM_SCHEMA)


def test_landing_preserves_line_order_across_file_splits(spark, tmp_path, out_dir):
    raw_dir = tmp_path / "raw files+1"
    (raw_dir / "lists").mkdir(parents=True)
    lines = (
        [f"line {n}" if n % 7 == 0 else "" for n in range(3_000)]
        + [""] * 3_000
        + ["last"]
    )
    (raw_dir / "traffic.log").write_text("\n".join(lines))
    (raw_dir / "set é.csv").write_bytes(b"Query\ncaf\xe9 or 1=1\n")
    (raw_dir / "lists" / "xss 100%.txt").write_bytes(b"# list\r\n<svg \xff>\r\n")
    (raw_dir / "unlisted.txt").write_text("ignored")
    (raw_dir / "slot_words.csv").write_text('slot,word\nname,"O\'Neil, ""Jo"""\n')
    (raw_dir / "source_files.csv").write_text(
        "file_id,file_name,kind,label,text_column\n1,set é.csv,csv,sqli,Query\n2,traffic.log,http_log,benign,\n"
        "3,lists/xss 100%.txt,wordlist,xss,\n4,absent.txt,wordlist,sqli,\n"
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")

    with Releases(small_split_session, out_dir).publish() as release:
        land_download_folder(release, str(raw_dir))

    folder = DataFolder(Path(release.path("")))
    assert sorted((row.line_no, row.line) for row in folder.http_log_lines) == list(
        enumerate(lines, 1)
    )
    assert_rows_equal(
        plans.read_csv_sources(spark, folder.dir).select("payload"), [("café or 1=1",)]
    )
    assert_rows_equal(
        plans.read_wordlists(spark, folder.dir).select("payload"),
        [("<svg \N{REPLACEMENT CHARACTER}>",)],
    )
    assert_rows_equal(folder.arrow("slot_words"), [("name", 'O\'Neil, "Jo"')])


def test_landing_preserves_malformed_text_and_reports_skipped_files(
    spark, folder, out_dir
):
    # Synthetic files. Wordlist 6 has a deliberately invalid checksum file, which makes it unreadable.
    contents = {
        "csv/1": b"\xff\r\n",
        "csv/2": b"",
        "http_log/3": b"\xef\xbb\xbfa\r\n\r\r\n \x00\xff \rlast",
        "wordlist/4": b"\xef\xbb\xbf\n\xef\xbb\xbfx\nx\n",
        "wordlist/5": b"",
        "wordlist/6": b"lost\n",
        "wordlist/.6.crc": b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x00",
        "wordlist/7": b"listed under another kind\n",
    }
    for path, content in contents.items():
        (folder.path / "raw" / path).parent.mkdir(parents=True, exist_ok=True)
        (folder.path / "raw" / path).write_bytes(content)
    kinds = ["csv", "csv", "http_log", "wordlist", "wordlist", "wordlist", "csv"]
    folder.add(
        source_files=[
            {"file_id": n, "file_name": f"f{n}", "kind": kind}
            for n, kind in enumerate(kinds, 1)
        ]
    )

    expected = [
        ("csv", n, 0, None, hashlib.sha256(contents[f"csv/{n}"]).hexdigest())
        for n in (1, 2)
    ]
    lines = {
        ("http_log", 3): ["\ufeffa", "", "", " \x00\ufffd ", "last"],
        ("wordlist", 4): ["\ufeff", "\ufeffx", "x"],
    }
    expected += [
        (*file, line_no, line, None)
        for file in lines
        for line_no, line in enumerate(lines[file], 1)
    ]
    assert_rows_equal(plans.land_raw_files(spark, folder.dir, out_dir), expected)
    skipped_df = (
        Releases(spark, out_dir)
        .latest()
        .read("skipped_files")
        .select("file_name", "reason")
    )
    assert_rows_equal(
        skipped_df,
        [("f6", "unreadable"), ("f7", "missing"), ("wordlist/7", "unlisted")],
    )

    (folder.path / "nothing").mkdir()
    assert plans.land_raw_files(
        spark, folder.dir, out_dir, str(folder.path / "nothing")
    ).isEmpty()
