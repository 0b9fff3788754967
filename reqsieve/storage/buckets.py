"""Tables bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark reads bucketing metadata only from a catalog. Each table is therefore registered in the session catalog as an
external table, just long enough to write it or plan its scan, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reqsieve.storage import files


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    table_name = f"reqsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Buckets(NamedTuple):
    """A bucket spec: ``count`` hash buckets on the column ``key``. Tables with the same spec join without a shuffle."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a Parquet table with one sorted file per bucket into a new folder."""
        if files.exists(df.sparkSession, path):
            raise FileExistsError(f"{path} already exists")
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(df.sparkSession, path)
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a bucketed table created by ``write`` in this or any other session."""
        bucket_clause = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS"
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)
