"""Incremental Parquet tables in which each batch is applied exactly once.

A batch writes only its inserted or updated rows, as a part in a release tagged with the batch ID.
The table is the union of those parts, keeping the latest row for each key.

Each part is hash-bucketed by key, with a bucket count based on the size of its largest partition.
A batch reads only the buckets that its keys hash to.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reqsieve.operators.frames import empty
from reqsieve.operators.joins import prefilter_by_keys
from reqsieve.storage.releases import Release, Releases

# Number of same-generation parts compacted into one part of the next generation. Both the part
# count and write amplification grow only logarithmically with the number of batches.
PARTS_PER_GENERATION = 8
ROWS_PER_BUCKET = 250_000
# Bucket counts are powers of two up to this limit, so a key's hash modulo MAX_BUCKETS determines its bucket in any part.
MAX_BUCKETS = 1 << 16

STORED = "stored"
"""Boolean column available to upsert aggregations; true for the row already in the table."""

Transform = Callable[[DataFrame], DataFrame]


def id_range_bucket_expr(column: str) -> str:
    """Return a ``bucket_by`` expression that groups consecutive IDs, so a batch of recent IDs touches few buckets."""
    return f"shiftright({column}, 12)"


@dataclass(frozen=True)
class _IncrementalTable:
    """Base class for incremental tables. Rows with the same key must have the same ``partition_by`` values.

    Incoming rows are matched on ``match_on``, which defaults to the full key. ``bucket_by`` is the SQL
    expression over those columns to hash for bucketing; by default, all of them are hashed.
    """

    releases: Releases
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    match_on: Sequence[str] = ()
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._rows_of(self._parts())

    def matching(self, incoming_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows that match an incoming row on ``match_on``."""
        if not (parts := self._parts()):
            return self._empty()
        pruning_aggs = map(collect_set, [self._bucket(MAX_BUCKETS), *self.partition_by])
        n_rows, buckets, *partition_values = (
            self._typed(incoming_df).agg(count("*"), *pruning_aggs).first()
        )

        def prefilter(existing_df: DataFrame) -> DataFrame:
            for column, values in zip(self.partition_by, partition_values):
                existing_df = existing_df.where(col(column).isin(values))
            return prefilter_by_keys(
                existing_df,
                self._typed(incoming_df),
                n_rows,
                *(self.match_on or self.key),
            )

        return self._rows_of(parts, buckets, prefilter) if n_rows else self._empty()

    def append(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append rows without checking their keys, unless ``batch_id`` is already committed."""
        if batch_id is None or self.releases.latest(batch_id) is None:
            self._add_part(batch_id or "append", rows, self._largest_partition(rows))

    def apply(
        self,
        batch_id: str,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **metrics: Column,
    ) -> DataFrame:
        """Write ``merge_fn(incoming_df, matching)`` unless the batch is already committed; return the batch's changes.

        ``metrics`` are aggregates over the changed rows to add to the report.
        """
        release = self.releases.latest(batch_id)
        if release is None:
            try:
                n_rows = self._largest_partition(incoming_df.persist())
                release = self._add_part(
                    batch_id,
                    merge_fn(incoming_df, self.matching(incoming_df)),
                    n_rows,
                    **metrics,
                )
            finally:
                incoming_df.unpersist()
        return self._read_part({"path": f"{release.name}/changes"})

    def _largest_partition(self, rows: DataFrame) -> int:
        """Return the row count of the largest partition.

        Each partition has a full set of buckets, so sizing them by the total row count would create small files.
        """
        if not self.partition_by:
            return rows.count()
        return (
            rows.groupBy(*self.partition_by)
            .count()
            .agg(zeroifnull(F.max("count")))
            .first()[0]
        )

    def _add_part(
        self, batch_id: str, rows: DataFrame, n_expected: int, **metrics: Column
    ) -> Release:
        parts = self._parts()
        with self.releases.publish(batch_id) as release:
            part = self._write_part(
                release, "changes", rows, n_expected, written=count("*"), **metrics
            )
            parts.append(part | {"generation": 0, "rows": release.report["written"]})
            release.report["parts"] = self._compact(parts, release)
        return release

    def _compact(self, parts: list[dict], release: Release) -> list[dict]:
        older_parts = parts[:-PARTS_PER_GENERATION]
        recent_parts = parts[-PARTS_PER_GENERATION:]
        generation = recent_parts[-1]["generation"] + 1
        if (
            len(recent_parts) < PARTS_PER_GENERATION
            or recent_parts[0]["generation"] != generation - 1
        ):
            return parts
        name = f"generation_{generation}"
        n_rows = sum(part["rows"] for part in recent_parts)
        if self.partition_by and n_rows >= ROWS_PER_BUCKET:
            n_rows = self._largest_partition(
                reduce(DataFrame.unionByName, map(self._read_part, recent_parts))
            )
        compacted = self._write_part(
            release, name, self._rows_of(recent_parts), n_rows, **{name: count("*")}
        )
        return self._compact(
            [
                *older_parts,
                compacted | {"generation": generation, "rows": release.report[name]},
            ],
            release,
        )

    def _write_part(
        self,
        release: Release,
        name: str,
        rows: DataFrame,
        n_expected: int,
        **metrics: Column,
    ) -> dict:
        n_buckets = min(1 << (n_expected // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS)
        rows = self._typed(rows).withColumn("bucket", self._bucket(n_buckets))
        partition_cols = [*self.partition_by, "bucket"]
        # Rebalance to write few files per partition; adaptive query execution splits large partitions.
        release.write_counted(
            name, rows.hint("rebalance", *partition_cols), *partition_cols, **metrics
        )
        return {"path": f"{release.name}/{name}", "buckets": n_buckets}

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Cast the match keys to the schema's types, because a hash depends on both type and value."""
        fields = StructType.fromDDL(self.schema)
        return rows.withColumns(
            {
                name: col(name).cast(fields[name].dataType)
                for name in self.match_on or self.key
            }
        )

    def _bucket(self, n_buckets: int) -> Column:
        return expr(
            f"int(pmod(xxhash64({self.bucket_by or ', '.join(self.match_on or self.key)}), {n_buckets}))"
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.drop("part_no")

    def _parts(self) -> list[dict]:
        latest = self.releases.latest()
        return latest.report["parts"] if latest else []

    def _empty(self) -> DataFrame:
        return empty(self.releases.spark, self.schema)

    def _read_part(self, part: dict, buckets: Sequence[int] = ()) -> DataFrame:
        reader = self.releases.spark.read.schema(f"{self.schema}, bucket int")
        df = reader.parquet(f"{self.releases.root}/{part['path']}")
        if buckets:
            df = df.where(
                f"bucket IN ({', '.join({str(bucket % part['buckets']) for bucket in buckets})})"
            )
        return df.select(self.columns)

    def _rows_of(
        self,
        parts: list[dict],
        buckets: Sequence[int] = (),
        prefilter: Transform = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows of the given parts, applying ``buckets`` and ``prefilter`` before resolving versions."""
        part_dfs = [
            self._read_part(part, buckets) for part in parts if part["rows"]
        ] or [self._empty()]
        if len(part_dfs) == 1:
            return prefilter(part_dfs[0])
        versioned_dfs = [
            df.withColumn("part_no", lit(part_no))
            for part_no, df in enumerate(part_dfs)
        ]
        return self._current(prefilter(reduce(DataFrame.unionByName, versioned_dfs)))


class AppendLog(_IncrementalTable):
    """An append-only table. Rows are immutable, so reads are plain scans."""

    def append_new(
        self,
        batch_id: str,
        incoming_df: DataFrame,
        transform: Transform = lambda rows: rows,
    ) -> DataFrame:
        """Append one row per new key, applying ``transform`` to those rows before writing."""

        def build_inserts(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
            return transform(
                rows.join(existing_df, list(self.key), "left_anti")
            ).select(existing_df.columns)

        return self.apply(
            batch_id, incoming_df.dropDuplicates(list(self.key)), build_inserts
        )


class KeyedTable(_IncrementalTable):
    """A table with one current row per key."""

    def upsert(
        self, batch_id: str, incoming_df: DataFrame, agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Insert new keys and update existing ones, reporting the insert and update counts.

        ``agg_exprs`` aggregate each key's incoming rows and existing row to produce the non-key columns.
        """

        def merge_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
            old_df = existing_df.withColumn(STORED, lit(True))
            new_df = rows.withColumn(STORED, lit(False))
            return (
                old_df.unionByName(new_df, allowMissingColumns=True)
                .groupBy(*self.key)
                .agg(
                    *agg_exprs,
                    F.max(STORED).alias("was_stored"),
                    F.min(STORED).alias("untouched"),
                )
                .where(~col("untouched"))
                .drop("untouched")
            )

        is_update = col("was_stored")
        return self.apply(
            batch_id,
            incoming_df,
            merge_rows,
            inserted=count_if(~is_update),
            updated=count_if(is_update),
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("part_no"))
        return (
            versions_df.withColumn("age", row_number().over(newest_first))
            .where("age = 1")
            .drop("age", "part_no")
        )
