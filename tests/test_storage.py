from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reqsieve.errors import MissingInputError
from reqsieve.operators import joins
from reqsieve.operators.joins import join_salted
from reqsieve.operators.numbering import with_row_id
from reqsieve.storage import files, incremental
from reqsieve.storage.incremental import AppendLog, KeyedTable
from reqsieve.storage.releases import Releases
from reqsieve.storage.workspace import materialize, get_checkpoint_folder
from tests.support.tables import assert_rows_equal


def test_interrupted_publish_preserves_previous_release(spark, out_dir):
    releases = Releases(spark, out_dir)
    with pytest.raises(MissingInputError, match="the numbers not found"):
        releases.require("the numbers")
    with releases.publish() as release:
        release.write("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), releases.publish() as release:
        release.write("numbers", spark.range(4))
        raise KeyboardInterrupt
    assert releases.latest().read("numbers").count() == 3
    with releases.publish() as release:
        release.write_counted("numbers", spark.range(5), total=F.sum("id"))
    assert (releases.latest().read("numbers").count(), releases.latest().report) == (
        5,
        {"total": 10},
    )


def test_concurrent_writers_cannot_publish_same_release(spark, out_dir):
    releases = Releases(spark, out_dir)
    with pytest.raises(FileExistsError), releases.publish("slow"), releases.publish(
        "quick"
    ):
        pass


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_compaction_preserves_upserts(spark, out_dir, monkeypatch, broadcast_limit):
    monkeypatch.setattr(incremental, "PARTS_PER_GENERATION", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    table = KeyedTable(Releases(spark, out_dir), "id long, n long", ["id"])
    assert table.read().count() == 0
    for start in (0, 1, 2, 3, 1, 4):
        table.upsert(
            f"from-{start}",
            spark.range(start, start + 3).withColumn("n", lit(1)),
            [F.sum("n").alias("n")],
        )
    assert_rows_equal(table.read(), enumerate([1, 2, 3, 3, 3, 2, 1]))
    report = table.releases.latest().report
    assert [part["generation"] for part in report["parts"]] == [2, 0]
    assert (report["written"], report["inserted"], report["updated"]) == (3, 1, 2)


def test_append_new_reads_only_affected_partitions(spark, out_dir):
    schema = "id long, day date"
    day1 = date(2025, 1, 1)
    day2 = date(2025, 1, 2)
    log = AppendLog(Releases(spark, out_dir), schema, ["id"], ["day"])
    log.append_new("a", spark.createDataFrame([(1, day1), (2, day2)], schema))
    (unaffected_file,) = Path(out_dir).glob(f"*/changes/day={day1}/*/*.parquet")
    unaffected_file.write_bytes(b"damaged on purpose: reading this would fail")
    appended_df = log.append_new(
        "b", spark.createDataFrame([(2, day2), (3, day2), (3, day2)], schema)
    )
    assert_rows_equal(appended_df, [(3, day2)])


def test_upsert_with_string_key_reads_only_affected_buckets(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 20)
    table = KeyedTable(Releases(spark, out_dir), "text string, n long", ["text"])
    aggs = [F.sum("n").alias("n")]
    texts_df = spark.range(100).selectExpr("concat('text ', id) AS text", "1L AS n")
    table.upsert("all", texts_df, aggs)
    bucket_files = list(Path(out_dir).glob("*/changes/bucket=*/*.parquet"))
    assert len(bucket_files) == 8
    for path in bucket_files:
        if "text 7" not in pq.read_table(path)["text"].to_pylist():
            path.write_bytes(b"damaged on purpose: reading this would fail")
    assert_rows_equal(
        table.upsert("one", texts_df.where("text = 'text 7'"), aggs), [("text 7", 2)]
    )


def test_small_daily_partitions_use_single_bucket(spark, out_dir, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 20)
    monkeypatch.setattr(incremental, "PARTS_PER_GENERATION", 2)
    log = AppendLog(Releases(spark, out_dir), "id long, day int", ["id"], ["day"])
    df = spark.range(150).selectExpr("id", "int(id % 5) AS day")
    log.append(df.where("id < 75"), "first")
    log.append_new("second", df.where("id >= 70"))
    assert {
        folder.name for folder in Path(out_dir).glob("*/changes/day=*/bucket=*")
    } == {"bucket=0"}
    assert len(list(Path(out_dir).glob("*/generation_1/day=*/bucket=*"))) == 5 * 2
    assert_rows_equal(log.read(), df)
    assert log.append_new("again", df).isEmpty()


def test_release_lookup_by_tag_does_not_list_all_releases(spark, out_dir):
    releases = Releases(spark, out_dir)
    for number in range(1, 71):
        with releases.publish(f"batch-{number}") as release:
            assert release.number == number
    with mock.patch.object(files, "_locate", wraps=files._locate) as locate_spy:
        assert releases.latest("batch-5").number == 5
    assert locate_spy.call_count < 20
    assert [
        call.args[1] for call in locate_spy.call_args_list if "*" in call.args[1]
    ] == [f"{out_dir}/tags/batch-5/*"]
    assert releases.latest("batch-71") is None


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_row_ids_follow_sort_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_id(
        session.range(5_000).withColumn("key", -col("id")), ["key"]
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df.select("row_id", "id"), [(n, 4_999 - n) for n in range(5_000)]
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", when(col("id") < 2_000, 0).otherwise(col("id") % 97)
    )
    lookup_df = skewed_df.groupBy("key").count()
    joined_df = join_salted(
        skewed_df, lookup_df, ["key"], size="count", row_key="id", rows_per_salt=10
    )
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key"))
