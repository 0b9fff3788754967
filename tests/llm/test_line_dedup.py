import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsieve.llm import queries
from reqsieve.llm.deletion_keys import EditBound, is_within_edit_distance
from reqsieve.llm.line_dedup import dedup_lines
from tests.llm.support import (
    create_df,
    edge_case_documents,
    generate_text,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import assert_rows_equal, collect_records


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force(rows: list[tuple], bound: EditBound) -> list[tuple]:
    def is_near_duplicate(a: str, b: str) -> bool:
        a, b = (a.split(), b.split()) if bound.unit == "word" else (a, b)
        return min(len(a), len(b)) >= bound.min_units and is_within_edit_distance(
            a, b, bound.max_edits
        )

    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        match_types = []
        for line in (lines := (text or "").split("\n")):
            stripped = line.strip()
            match_types.append(
                stripped
                and (
                    "exact"
                    if stripped in seen
                    else "near"
                    * any(is_near_duplicate(stripped, other) for other in seen)
                )
            )
            seen.add(stripped)
        deduped_text = "\n".join(
            line for line, match_type in zip(lines, match_types) if not match_type
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            match_types.count("exact"),
            match_types.count("near"),
        )
    return [results[row] for row in rows]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=4, max_size=9), min_size=2, max_size=8),
    st.integers(0, 3),
)
def test_lines_share_variant_keys_iff_within_edit_distance(lines, max_edits):
    bound = EditBound(max_edits, "character", 4)
    variants = defaultdict(set)
    for line_indices, keys in bound.variant_keys(pa.array(lines)):
        for line_index, key in zip(line_indices, keys):
            variants[line_index].add(key)
    segments = [set(keys) for keys in bound.segment_keys(pa.array(lines)).to_pylist()]
    for a, b in combinations(range(len(lines)), 2):
        is_within_bound = edit_distance(lines[a], lines[b]) <= max_edits
        assert (
            bool(variants[a] & variants[b])
            == is_within_edit_distance(lines[a], lines[b], max_edits)
            == is_within_bound
        )
        assert segments[a] & segments[b] or not is_within_bound


def test_keeps_first_occurrence_of_each_line(spark):
    notice = "This page was last changed on {} by the editors"
    rows = [
        (3, f"{notice.format('Friday')}\nThird"),
        (1, f"First\n\n{notice.format('Monday')}\n\n First\r"),
        (
            2,
            f"{notice.format('Monday')}\n{notice.format('a Monday')}\n{notice.format('some other day')}",
        ),
        (4, "Third"),
    ]
    expected = [
        (1, f"First\n\n{notice.format('Monday')}\n", 1, 0),
        (2, notice.format("some other day"), 1, 1),
        (3, "Third", 0, 1),
        (4, "", 1, 0),
    ]
    assert_rows_equal(dedup_lines(create_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "bound", [EditBound(), EditBound(2, "character", 12)], ids=["words", "characters"]
)
def test_random_and_edge_case_rows_match_brute_force(spark, bound):
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(6, 11)).split() for _ in range(12)]

    def generate_line() -> str:
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[], [words[index] + "é"], [words[index], "x"]]
            )
        return " ".join(words)

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 5))))
        for n in range(120)
    ] + edge_case_documents()
    docs = add_clashing_columns(create_df(spark, rows), "n_exact_lines")
    assert_rows_equal(
        check_and_drop_clashing_columns(dedup_lines(docs, bound)),
        brute_force(rows, bound),
    )


def test_line_with_varying_counter_is_kept_only_in_first_document(spark):
    rows = [
        (n, f"Page {n}\nYou are visitor number {n} of this site since Monday")
        for n in range(3_000)
    ]
    expected = [(0, rows[0][1], 0, 0), *((n, f"Page {n}", 0, 1) for n, _ in rows[1:])]
    assert_rows_equal(dedup_lines(create_df(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_df(spark, [])).isEmpty()


def test_job_removes_all_duplicate_lines_from_sample(spark, sample):
    docs = collect_records(queries.line_dedup(spark, sample.dir))
    output_lines = [
        line.strip() for doc in docs for line in doc.text.split("\n") if line.strip()
    ]
    input_lines = [
        line
        for doc in sample.documents
        for line in (doc.text or "").split("\n")
        if line.strip()
    ]
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(doc.n_exact_lines + doc.n_near_lines for doc in docs)
    )
