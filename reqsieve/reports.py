"""Helpers for logging and publishing job summaries and warnings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reqsieve.operators.frames import collect_at_most
from reqsieve.operators.sampling import benign_shortfall
from reqsieve.storage.releases import Release, Releases

MAX_SUMMARY_ROWS = 10_000

log = logging.getLogger(__name__)


def log_summary(title: str, summary: DataFrame) -> list[dict]:
    """Log a small aggregate sorted by all columns, and return its rows as dicts for a release report."""
    rows = collect_at_most(summary.orderBy(summary.columns), MAX_SUMMARY_ROWS, title)
    records = [row.asDict(recursive=True) for row in rows]
    lines = [
        "  " + "  ".join(f"{name}={value!r}" for name, value in record.items())
        for record in records
    ]
    log.info("%s:\n%s", title, "\n".join(lines) or "  none")
    return records


def publish_summary(releases: Releases, title: str, summary: DataFrame) -> None:
    """Call ``log_summary`` and store the rows under ``summary`` in the report of a new release."""
    with releases.publish() as release:
        release.report.update(title=title, summary=log_summary(title, summary))


def report_skipped_files(release: Release, skipped_files: DataFrame) -> None:
    """Write each skipped file and its reason to the ``skipped_files`` table, and warn if there are any."""
    release.write_counted("skipped_files", skipped_files, skipped_files=count("*"))
    if n_skipped := release.report["skipped_files"]:
        log.warning(
            "%d files were skipped; see %s for the reasons",
            n_skipped,
            release.path("skipped_files"),
        )


def warn_if_benign_minority(label_counts: dict[str, int]) -> None:
    """Warn if attacks outnumber benign rows, since this imbalance tends to cause many false positives."""
    if shortfall := benign_shortfall(label_counts):
        log.warning(
            "harmless rows are the minority, %d short of the attacks; generate or collect more",
            shortfall,
        )
