"""Helpers for creating test input tables and comparing results."""

import math
import uuid
import uuid
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reqsieve.sources.tables import SCHEMAS


class DataFolder:
    """A directory of Parquet input tables that exposes each table's rows as an attribute."""

    def __init__(self, path: Path):
        self.path, self.dir = path, str(path)
        self._rows = cache(
            lambda name: [
                SimpleNamespace(**row) for row in self.arrow(name).to_pylist()
            ]
        )

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self._rows(name)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.path / f"{name}.parquet")

    def add(self, **tables) -> "DataFolder":
        """Append a Parquet file to each named table, from an Arrow table or a list of dicts."""
        for name, rows in tables.items():
            if not isinstance(rows, pa.Table):
                rows = pa.Table.from_pylist(
                    rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
                )
            table_dir = self.path / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")
        self._rows.cache_clear()
        return self

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                if name in sql and (self.path / f"{name}.parquet").exists():
                    connection.register(name, self.arrow(name))
            return pa.table(connection.sql(sql))


def collect_records(df: DataFrame) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _to_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows) -> list[tuple]:
    rows = collect_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    rows = [tuple(map(_to_utc, row)) for row in rows]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_values_match, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_near_expectation(count: int, trials: int, prob: float) -> None:
    """Assert that a binomial success count is within five standard deviations of its mean."""
    assert abs(count - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob)), (
        count,
        trials,
        prob,
    )


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def assert_joins_without_shuffle(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan, plan


def count_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action()``."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
