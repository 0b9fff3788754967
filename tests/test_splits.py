import csv
import math
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from reqsieve import plans
from reqsieve.errors import MissingInputError
from reqsieve.operators.sampling import (
    apportion,
    attack_sample_condition,
    oversample,
    with_fold,
    with_split,
)
from reqsieve.storage.releases import Releases
from tests.support import plain
from tests.support.tables import (
    assert_near_expectation,
    assert_rows_equal,
    collect_records,
    collect_tuples,
)


def training_rows(data):
    train_ids = {
        row.row_id
        for row in data.eval_scores
        if (row.model_version, row.split) == ("v2", "train")
    }
    return [row for row in plain.labelled(data.payloads) if row.row_id in train_ids]


def assert_stratified(labels_and_splits):
    subsets = [("train", "val", "test"), ("val", "test"), ("test",)]
    overall, held_out, test = (
        Counter(label for label, split in labels_and_splits if split in subset)
        for subset in subsets
    )
    for outer, inner, fraction in (
        (overall, held_out, Fraction(3, 10)),
        (held_out, test, Fraction(1, 2)),
    ):
        assert inner.total() == math.ceil(fraction * outer.total())
        assert all(
            abs(inner[label] - Fraction(n * inner.total(), outer.total())) < 1
            for label, n in outer.items()
        )


def assert_even_folds(labels_and_folds):
    for labels in [plain.LABELS, *([label] for label in plain.LABELS)]:
        sizes = Counter(fold for label, fold in labels_and_folds if label in labels)
        assert set(sizes) <= {1, 2, 3}
        assert (
            max(sizes[fold] for fold in (1, 2, 3))
            - min(sizes[fold] for fold in (1, 2, 3))
            <= 1
        )


@settings(database=None)
@given(
    st.dictionaries(st.sampled_from(plain.LABELS), st.integers(1, 10**13), min_size=1),
    st.fractions(0, 1),
)
def test_apportion_rounds_each_quota_up_or_down(sizes, fraction):
    total = sum(sizes.values())
    quotas = apportion(sizes, sample_size := math.ceil(fraction * total))
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[label] - Fraction(size * sample_size, total)) < 1
        for label, size in sizes.items()
    )


def test_stratified_split_is_exact_saved_and_deterministic(
    spark, data, folder, out_dir
):
    rows = collect_tuples(plans.split_stratified(spark, data.dir, out_dir))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row.row_id, row.label) for row in plain.labelled(data.payloads)],
    )
    assert_stratified([row[1:] for row in rows])
    assert_rows_equal(Releases(spark, out_dir).latest().read("split"), rows)
    folder.add(payloads=data.arrow("payloads")[:300][::-1]).add(
        payloads=data.arrow("payloads")[300:]
    )
    assert_rows_equal(plans.split_stratified(spark, folder.dir), rows)
    assert set(
        collect_tuples(plans.split_stratified(spark, folder.dir, seed=1))
    ) != set(rows)


def test_large_split_matches_quotas_exactly(spark):
    label = (
        when(col("id") < 366_297, "sqli")
        .when(col("id") < 591_120, "xss")
        .otherwise("benign")
    )
    df = with_split(
        spark.range(708_625).select(col("id").alias("row_id"), label.alias("label"))
    )
    assert_rows_equal(
        df.groupBy("split").count(),
        [("train", 496_037), ("val", 106_294), ("test", 106_294)],
    )
    test_counts_df = df.where("split = 'test'").groupBy("label").count()
    assert_rows_equal(
        test_counts_df, [("sqli", 54_945), ("xss", 33_723), ("benign", 17_626)]
    )


@pytest.mark.parametrize("sizes", [(7, 3, 1), (1, 1, 1), (2, 0, 5), (0, 0, 0)])
def test_sampling_handles_small_and_missing_classes(spark, sizes):
    labels = [label for label, size in zip(plain.LABELS, sizes) for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(labels)), "row_id long, label string")
    assert_stratified(collect_tuples(with_split(df).drop("row_id")))
    assert_even_folds(collect_tuples(with_fold(df).drop("row_id")))
    assert Counter(
        row.label for row in collect_records(oversample(df))
    ) == dict.fromkeys(labels, max(sizes))


def test_rejects_duplicate_row_ids(spark):
    df = spark.range(10).select(
        lit(1).cast("long").alias("row_id"), lit("xss").alias("label")
    )
    with pytest.raises(ValueError, match="row_id isn't unique"):
        attack_sample_condition(df)


def test_attack_sample_is_exact_and_uniform(spark, data):
    attacks = sorted(
        (r.row_id, r.payload, r.label, r.source)
        for r in data.payloads
        if r.label in plain.ATTACKS
    )
    sampled = collect_tuples(plans.sample_attacks(spark, data.dir))
    assert len(sampled) == len(set(sampled) & set(attacks)) == round(0.2 * len(attacks))
    deciles = [
        attacks[len(attacks) * n // 10 : len(attacks) * (n + 1) // 10]
        for n in range(10)
    ]
    for subset in [*deciles, [row for row in attacks if row[2] == "xss"]]:
        assert_near_expectation(len(set(subset) & set(sampled)), len(subset), 0.2)


def test_variants_are_assigned_to_same_split_as_original(spark, data):
    rows = collect_tuples(plans.split_grouped(spark, data.dir))
    splits = {
        origin_id: split
        for origin_id, variant_no, _, _, split in rows
        if variant_no == 0
    }
    rows_by_id_desc = sorted(plain.labelled(data.payloads), key=lambda row: -row.row_id)
    originals = {
        (row.payload, row.label): row.row_id
        for row in rows_by_id_desc
        if row.payload is not None
    }
    expected = [
        (origin_id, *variant, label, splits[origin_id])
        for (text, label), origin_id in originals.items()
        for variant in [(0, text), *plain.variants(text, label)]
    ]
    assert_rows_equal(rows, expected)
    assert_stratified(
        [(label, splits[origin_id]) for (_, label), origin_id in originals.items()]
    )


def test_split_by_family_keeps_duplicates_and_variants_together(spark, data):
    rows = collect_records(plans.split_by_family(spark, data.dir))
    texts = {row.row_id: row.payload or "" for row in plain.labelled(data.payloads)}
    assert_rows_equal(
        [(row.row_id, row.label) for row in rows],
        [(r.row_id, r.label) for r in plain.labelled(data.payloads)],
    )
    cleaned_text_splits = {(plain.clean(texts[row.row_id]), row.split) for row in rows}
    assert len(cleaned_text_splits) == len(dict(cleaned_text_splits))
    splits = {(texts[row.row_id], row.label): row.split for row in rows}
    for row in rows:
        variants = [
            texts[row.row_id],
            *(text for _, text in plain.variants(texts[row.row_id], row.label)),
        ]
        assert {splits.get((text, row.label), row.split) for text in variants} == {
            row.split
        }
    assert_stratified(
        [(row.label, row.split) for row in rows if row.row_id == row.family_id]
    )


def test_stratified_folds(spark, data):
    rows = collect_tuples(plans.stratified_folds(spark, data.dir))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row.row_id, row.label) for row in training_rows(data)],
    )
    assert_even_folds([row[1:] for row in rows])


def test_oversampling(spark, data):
    rows = collect_tuples(plans.oversample_training(spark, data.dir))
    training = training_rows(data)
    copies = Counter(row[0] for row in rows)
    expected = [
        (r.row_id, copy_no, r.payload, r.label)
        for r in training
        for copy_no in range(copies[r.row_id] or 1)
    ]
    assert_rows_equal(rows, expected)
    max_size = max(Counter(row.label for row in training).values())
    assert Counter(row[3] for row in rows) == dict.fromkeys(plain.LABELS, max_size)


def test_leakage_audit(spark, data):
    corpus = {
        row.row_id: row
        for row in plain.labelled(data.payloads)
        if row.payload is not None
    }
    texts_by_group = defaultdict(list)
    for score in data.eval_scores:
        if row := corpus.get(score.row_id):
            texts_by_group[score.model_version, score.split, row.label].append(
                row.payload
            )
    expected = []
    for (version, split, label), texts in texts_by_group.items():
        if split in ("val", "test"):
            train_texts = set(texts_by_group.get((version, "train", label), []))
            variants = {
                variant
                for text in train_texts
                for _, variant in plain.variants(text, label)
            }
            cleaned = set(map(plain.clean, train_texts))
            match_counts = Counter(
                [
                    t in train_texts,
                    t in variants,
                    plain.clean(t) in cleaned,
                    True,
                ].index(True)
                for t in texts
            )
            expected.append(
                (
                    version,
                    split,
                    label,
                    len(texts),
                    *(match_counts[match_type] for match_type in range(4)),
                )
            )
    assert_rows_equal(plans.split_leakage_audit(spark, data.dir), expected)


def test_exported_files_match_recorded_splits(spark, data, out_dir):
    corpus = {row.row_id: row for row in plain.labelled(data.payloads)}
    exported_df = plans.export_dataset(spark, data.dir, out_dir)
    release = Releases(spark, out_dir).latest()
    all_expected = []
    for split, export_name in (
        ("train", "treino"),
        ("val", "validacao"),
        ("test", "teste"),
    ):
        split_rows = [
            corpus.get(r.row_id)
            for r in data.eval_scores
            if (r.model_version, r.split) == ("v2", split)
        ]
        expected = [
            (
                row.row_id,
                row.payload or "",
                row.label,
                plain.LABELS.index(row.label),
                plain.source(row),
                export_name,
            )
            + tuple(plain.features(row.payload))
            for row in filter(None, split_rows)
        ]
        paths = Path(release.path(f"dataset_{split}")).glob("*.csv")
        files = [
            list(csv.reader(path.open(newline="", encoding="utf-8"))) for path in paths
        ]
        assert {tuple(file[0]) for file in files} == {tuple(exported_df.columns)}
        assert_rows_equal(
            [row for file in files for row in file[1:]],
            [tuple(map(str, row)) for row in expected],
        )
        assert release.report[split]["rows"] == len(expected)
        all_expected += expected
    assert_rows_equal(exported_df, all_expected)


def test_export_requires_recorded_split(spark, hostile, folder):
    with pytest.raises(MissingInputError, match="table eval_scores not found"):
        plans.export_dataset(spark, folder.add(payloads=hostile.arrow("payloads")).dir)
