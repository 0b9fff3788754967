"""Check that identically bucketed tables join without a shuffle in any session and match the unbucketed result."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reqsieve import plans
from reqsieve.operators.metrics import get_recorded_split
from reqsieve.sources.tables import read_tables
from reqsieve.stages.export import join_with_split
from reqsieve.storage.buckets import Buckets
from reqsieve.storage.releases import Releases
from tests.support.tables import (
    assert_joins_without_shuffle,
    assert_rows_equal,
    without_broadcasts,
)


def test_exports_any_version_from_bucketed_tables_without_shuffle(
    spark, hostile, out_dir
):
    assert_joins_without_shuffle(
        plans.split_history(without_broadcasts(spark), hostile.dir, out_dir)
    )
    release = Releases(without_broadcasts(spark), out_dir).latest()
    exported_df = join_with_split(
        release.read("corpus"), get_recorded_split(release.read("splits"), "v1")
    )
    assert_joins_without_shuffle(exported_df)
    payloads, eval_scores = read_tables(spark, hostile.dir, "payloads", "eval_scores")
    assert_rows_equal(
        exported_df, join_with_split(payloads, get_recorded_split(eval_scores, "v1"))
    )


def test_writes_one_sorted_file_per_bucket_and_leaves_catalog_unchanged(
    spark, tmp_path
):
    path = str(tmp_path / "it's 100% new")
    df = spark.range(500, 0, -1)
    buckets = Buckets("id", 3)
    buckets.write(df, path)
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in Path(path).glob("*.parquet")
    ]
    assert len(ids_per_file) == 3 and all(ids == sorted(ids) for ids in ids_per_file)
    assert_rows_equal(buckets.read(spark, path, "id long"), df)
    assert spark.catalog.listTables() == []
    with pytest.raises(FileExistsError):
        buckets.write(df, path)
