import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from reqsieve import plans
from reqsieve.errors import MissingInputError
from reqsieve.storage.releases import Releases
from tests.support import hostile as hostile_rows
from tests.support import plain
from tests.support.tables import assert_rows_equal, collect_records, collect_tuples


def decode_repeatedly(text):
    text, passes = text or "", 0
    while plain.clean(text) != text:
        text, passes = plain.clean(text), passes + 1
    return text, passes


@pytest.fixture
def fuzzed(folder):
    """Return a data folder of synthetic payloads with deliberately malformed percent-encoding."""
    rng = random.Random(11)
    escapes = [
        f"%{byte:02x}"
        for byte in b"\x00 %+25B\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5"
    ]
    fragments = [*escapes, *"%%%2255B+ a", "\N{ZERO WIDTH SPACE}"]
    texts = hostile_rows.generate_texts(rng, 5_000) + [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(20_000)
    ]
    return folder.add(
        payloads=[{"row_id": n, "payload": text} for n, text in enumerate(texts)]
    )


def test_cleaning_matches_standard_library(spark, fuzzed):
    expected = [
        (row.row_id, text := plain.clean(row.payload), text != row.payload)
        for row in fuzzed.payloads
    ]
    assert_rows_equal(plans.clean_payloads(spark, fuzzed.dir), expected)
    assert_rows_equal(
        plans.decode_until_stable(spark, fuzzed.dir),
        [(r.row_id, *decode_repeatedly(r.payload)) for r in fuzzed.payloads],
    )


def test_decoding_repeats_until_stable(spark, data):
    expected = [(row.row_id, *decode_repeatedly(row.payload)) for row in data.payloads]
    assert_rows_equal(plans.decode_until_stable(spark, data.dir), expected)


def test_curation_deduplicates_and_augments_20_percent_of_attacks(spark, data, out_dir):
    deduplicated = plain.deduplicate_payloads(data.payloads)
    rows = collect_records(plans.curate_corpus(spark, data.dir, out_dir))
    originals = [row for row in rows if row.variant_no == 0]
    variants = [row for row in rows if row.variant_no]

    actual = [(row.origin_id, row.payload, row.label, row.source) for row in originals]
    assert_rows_equal(
        actual,
        [(row.row_id, *key, plain.source(row)) for key, row in deduplicated.items()],
    )
    sampled = [row for row in originals if row.drawn]
    assert len(sampled) == round(
        0.2 * sum(label in plain.ATTACKS for _, label in deduplicated)
    )
    assert {row.label for row in sampled} == set(plain.ATTACKS)
    generated = {
        (row.origin_id, variant_no, text, row.label, row.source + "_obfuscated", True)
        for row in sampled
        for variant_no, text in plain.variants(row.payload, row.label)
    }
    assert {tuple(vars(row).values()) for row in variants} <= generated
    assert_rows_equal(
        [(row.payload, row.label) for row in variants],
        {variant[2:4] for variant in generated} - set(deduplicated),
    )

    report = Releases(spark, out_dir).latest().report
    assert report["removed_short"] == sum(
        len(plain.clean(row.payload)) < 4 for row in data.payloads
    )
    assert report["removed_duplicates"] == len(data.payloads) - report[
        "removed_short"
    ] - len(deduplicated)
    assert report["removed_duplicate_variants"] == len(generated) - len(variants)
    assert report["xss_before"] == sum(row.label == "xss" for row in data.payloads)
    assert report["xss_after"] == sum(row.label == "xss" for row in rows)


def test_curation_is_idempotent_regardless_of_input_order(
    spark, hostile, folder, out_dir
):
    first_run = collect_tuples(plans.curate_corpus(spark, hostile.dir, out_dir))
    reordered = hostile.arrow("payloads")[::-1]
    folder.add(payloads=reordered[:100]).add(payloads=reordered[100:])
    assert_rows_equal(plans.curate_corpus(spark, folder.dir, out_dir), first_run)
    assert Releases(spark, out_dir).latest().read("corpus").count() == len(first_run)


@pytest.mark.parametrize(
    "job",
    [
        plans.curate_corpus,
        plans.build_feature_matrix,
        plans.train_and_validate,
        plans.export_dataset,
    ],
)
def test_missing_corpus_raises_missing_input_error(spark, folder, job):
    with pytest.raises(MissingInputError, match="table payloads not found"):
        job(spark, folder.dir)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    text_counts = defaultdict(Counter)
    for row in plain.labelled(data.payloads):
        if len(text := plain.clean(row.payload)) >= 4:
            text_counts["source", row.label, plain.source(row)][text] += 1
            text_counts["label", row.label, ""][text] += 1
    estimates = collect_tuples(plans.approx_distinct_payloads(spark, data.dir))
    assert_rows_equal(
        [row[:4] for row in estimates],
        [(*key, counts.total()) for key, counts in text_counts.items()],
    )
    for *key, n_rows, estimate in estimates:
        exact_count = len(text_counts[tuple(key)])
        assert 1 <= estimate <= n_rows and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_incremental_merge_preserves_published_ids_and_is_idempotent(
    spark, folder, out_dir
):
    def make_row(row_id, payload, source, days):
        collected_at = hostile_rows.START + timedelta(days=days)
        return {
            "row_id": row_id,
            "payload": payload,
            "label": "sqli",
            "source": source,
            "collected_at": collected_at,
        }

    plans.merge_new_collections(
        spark, folder.add(payloads=[make_row(50, "a or b", "old", 0)]).dir, out_dir
    )
    folder.add(
        payloads=[make_row(1, "a+or+b", "new", 1), make_row(2, "c or d", None, 1)]
    )
    for _ in range(2):
        merged_df = plans.merge_new_collections(spark, folder.dir, out_dir).select(
            "row_id", "source", "copies"
        )
        assert_rows_equal(merged_df, [(50, "old", 2), (2, "unknown", 1)])
        latest = Releases(spark, out_dir).latest()
        assert (latest.number, latest.report["inserted"], latest.report["updated"]) == (
            2,
            1,
            1,
        )

    folder.add(payloads=[make_row(0, "a or b", "late", 0)])
    merged_df = plans.merge_new_collections(spark, folder.dir, out_dir).select(
        "row_id", "source", "copies"
    )
    assert_rows_equal(merged_df, [(50, "old", 3), (2, "unknown", 1)])
