"""Test non-functional properties: query plans, fault recovery, and runtime on adversarial input."""

import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from reqsieve import plans
from reqsieve.operators.joins import join_group_aggregates
from reqsieve.sources.tables import SCHEMAS
from tests.support.tables import DataFolder, assert_rows_equal, collect_tuples


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (plans.clean_payloads, 0),
        (plans.manual_features, 0),
        (plans.sample_attacks, 0),
        (plans.generate_benign_traffic, 0),
        (plans.char_ngram_counts, 0),
        (plans.word_tfidf, 0),
        (plans.dedup_payloads, 1),
        (plans.char_vocabulary, 1),
    ],
)
def test_number_of_shuffles_by_key(spark, hostile, capsys, job, shuffles):
    plan = get_query_plan(job(spark, hostile.dir), capsys)
    assert len(re.findall("Arguments: (?:hash|range)partitioning", plan)) == shuffles
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize("job", [plans.word_ngram_counts, plans.char_ngram_counts])
def test_term_counting_avoids_python_udfs(spark, hostile, capsys, job):
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(job(spark, hostile.dir), capsys)
    )


def test_deduplication_cleans_once_and_uses_partial_aggregation(spark, hostile, capsys):
    plan = get_query_plan(plans.dedup_payloads(spark, hostile.dir), capsys)
    assert plan.count("UrlCodec.decode") == 1
    assert "partial_min_by" in plan and "Window" not in plan


def test_metrics_prune_text_columns_and_push_down_split_filter(spark, hostile, capsys):
    plan = get_query_plan(plans.class_report(spark, hostile.dir), capsys)
    assert "ReadSchema: struct<row_id:bigint,label:string>" in plan
    assert "EqualTo(split,test)" in plan


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    df = session.range(20_000).withColumn("key", greatest(col("id") - 10_000, lit(0)))
    joined = collect_tuples(
        join_group_aggregates(
            df, df.groupBy("key").count(), ["key"], "count", "id"
        ).select("id", "count", spark_partition_id())
    )
    assert sorted(row[:2] for row in joined) == [
        (n, 10_001 if n <= 10_000 else 1) for n in range(20_000)
    ]
    assert max(Counter(partition for *_, partition in joined).values()) < 2_000


@pytest.mark.parametrize(
    ("n_groups", "strategy"), [(80, "ShuffledHashJoin"), (81, "SortMergeJoin")]
)
def test_uses_hash_join_only_within_per_task_row_limit(
    spark, monkeypatch, capsys, n_groups, strategy
):
    monkeypatch.setattr("reqsieve.operators.joins.MAX_HASHED_ROWS_PER_TASK", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    df = session.range(3 * n_groups).withColumn("key", col("id") % n_groups)
    joined_df = join_group_aggregates(
        df, df.groupBy("key").count(), ["key"], "count", "id"
    ).select("id", "count")
    assert set(
        re.findall("ShuffledHashJoin|SortMergeJoin", get_query_plan(joined_df, capsys))
    ) == {strategy}
    assert_rows_equal(joined_df, [(n, 3) for n in range(3 * n_groups)])


@pytest.mark.parametrize("job", [plans.variant_families, plans.merge_new_collections])
def test_recovers_from_lost_shuffle_output_and_cached_blocks(spark, hostile, job):
    result_df = job(spark, hostile.dir)
    expected = collect_tuples(result_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows_equal(result_df, expected)


@pytest.fixture(scope="module")
def repetitive(spark, tmp_path_factory):
    """Build megabyte-sized synthetic payloads that would take minutes with a backtracking regex or inefficient loop."""
    texts = [
        unit * (1_000_000 // len(unit)) + "x"
        for unit in ("<script", "on", " ", "%25", "1", "é")
    ]
    rows = [
        {"row_id": n, "payload": text, "label": "xss"} for n, text in enumerate(texts)
    ]
    return DataFolder(tmp_path_factory.mktemp("repetitive")).add(payloads=rows)


@pytest.mark.parametrize(
    "job",
    [
        plans.decode_until_stable,
        plans.manual_features,
        plans.xss_variants,
        plans.char_ngram_counts,
    ],
)
def test_runtime_is_linear_in_text_length(spark, repetitive, job):
    start_time = time.monotonic()
    assert job(spark, repetitive.dir).agg(F.max(xxhash64("*"))).first()[0] is not None
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    "job",
    [
        plans.read_csv_sources,
        plans.parse_http_logs,
        plans.curate_corpus,
        plans.merge_new_collections,
        plans.variant_families,
        plans.build_feature_matrix,
        plans.export_dataset,
        plans.metrics_document,
        plans.stream_attack_bursts,
        plans.attack_token_sequences,
        plans.draft_benign_templates,
        plans.queue_suspected_misses,
        plans.interpolate_minority_rows,
        plans.split_history,
    ],
)
def test_empty_tables_give_empty_results(spark, folder, job):
    assert job(spark, folder.add(**dict.fromkeys(SCHEMAS, [])).dir).count() == 0
