"""Versioned job outputs with atomic publishing.

Each run of a job writes its tables to its own folder and then publishes that folder by writing a
small JSON manifest, which also contains the run's report::

    <root>/release-00000002-9f31c0de/corpus/part-*.parquet
    <root>/published/00000002.json

Readers use the latest manifest, so a rerun replaces the output and an interrupted run leaves the
previous output readable. Nothing is ever deleted. Each root supports only one writer at a time.

Manifests are numbered consecutively, so the latest is found by binary search without listing the folder.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit

from reqsieve.errors import MissingInputError
from reqsieve.storage import files
from reqsieve.storage.buckets import Buckets
from reqsieve.storage.workspace import resolve_output_folder, write_table

log = logging.getLogger(__name__)


@dataclass
class Release:
    """The output tables and report of a single run."""

    spark: SparkSession
    root: str
    name: str
    number: int
    tag: str
    report: dict = field(default_factory=dict)

    def path(self, relative_path: str) -> str:
        """Return the path of a table or file in this release."""
        return f"{self.root}/{self.name}/{relative_path}"

    def write(
        self,
        table_name: str,
        rows: DataFrame,
        *partition_by: str,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned or bucketed (not both), and return a DataFrame that reads it."""
        if buckets is None:
            return write_table(rows, self.path(table_name), *partition_by)
        if partition_by:
            raise ValueError(
                "a table is divided into folders or into buckets, not both"
            )
        buckets.write(rows, self.path(table_name))
        self.report.setdefault("bucketed", {})[table_name] = {
            "buckets": buckets._asdict(),
            "schema": rows.schema.toDDL(),
        }
        return self.read(table_name)

    def write_counted(
        self,
        table_name: str,
        rows: DataFrame,
        *partition_by: str,
        buckets: Buckets | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Write a table with ``write`` and add the aggregate ``metrics`` to the report without a second pass."""
        observation = Observation()
        metric_exprs = [
            coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()
        ]
        written_df = self.write(
            table_name,
            rows.observe(observation, *metric_exprs),
            *partition_by,
            buckets=buckets,
        )
        self.report.update(observation.get)
        return written_df

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table from this release, restoring its bucket spec if it has one."""
        path = files.require(self.spark, self.path(table_name), f"table {table_name}")
        if buckets := self.buckets(table_name):
            return buckets.read(
                self.spark, path, self.report["bucketed"][table_name]["schema"]
            )
        return self.spark.read.parquet(path)

    def buckets(self, table_name: str) -> Buckets | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        layout = self.report.get("bucketed", {}).get(table_name)
        return Buckets(**layout["buckets"]) if layout else None


@dataclass(frozen=True)
class Releases:
    """The release history under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def of_job(
        cls, spark: SparkSession, job: str, out_dir: str | None = None
    ) -> "Releases":
        """Return the release history in ``out_dir``, defaulting to a new folder on shared storage."""
        return cls(spark, resolve_output_folder(spark, job, out_dir))

    def nested(self, name: str) -> "Releases":
        """Return a separate release history rooted in a subfolder."""
        return Releases(self.spark, f"{self.root}/{name}")

    def latest(self, tag: str | None = None) -> Release | None:
        """Return the latest published release, optionally filtered by tag."""
        latest_release = self._read(self._count())
        if latest_release is None or tag in (None, latest_release.tag):
            return latest_release
        tag_path = files.last_glob_match(self.spark, f"{self.root}/tags/{tag}/*")
        return self._read(int(tag_path.rpartition("/")[2])) if tag_path else None

    def require(self, description: str) -> Release:
        """Return the latest published release, or raise a ``MissingInputError`` that names the missing input."""
        release = self.latest()
        if release is None:
            raise MissingInputError(
                f"{description} not found: nothing is published under {self.root}"
            )
        return release

    @contextmanager
    def publish(self, tag: str = "run") -> Iterator[Release]:
        """Yield the next release and publish it only if the block exits without an error."""
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"a tag holds only letters, digits, '_' and '-', not {tag!r}"
            )
        previous = self.latest()
        if previous:
            files.make_folder(
                self.spark, f"{self.root}/tags/{previous.tag}/{previous.number:08d}"
            )
        number = previous.number + 1 if previous else 1
        release = Release(
            self.spark,
            self.root,
            f"release-{number:08d}-{uuid.uuid4().hex[:8]}",
            number,
            tag,
        )
        yield release
        if files.exists(self.spark, self._note(number)):
            raise FileExistsError(
                f"another job published release {number} under {self.root} in the meantime"
            )
        manifest = {
            "name": release.name,
            "number": number,
            "tag": tag,
            "report": release.report,
        }
        files.write_text(
            self.spark,
            self._note(number),
            manifest_json := json.dumps(manifest, indent=2, default=str),
        )
        log.info("published under %s: %s", self.root, manifest_json)

    def _note(self, number: int) -> str:
        return f"{self.root}/published/{number:08d}.json"

    def _count(self) -> int:
        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._note(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _read(self, number: int) -> Release | None:
        if number == 0:
            return None
        return Release(
            self.spark,
            self.root,
            **json.loads(files.read_text(self.spark, self._note(number))),
        )
