"""Stage 1: combine raw files and synthetic rows into one labelled corpus."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from reqsieve.functions.draws import SEED
from reqsieve.functions.labels import LABELS, has_valid_label
from reqsieve.functions.text import is_long_enough, strip
from reqsieve.operators.curation import compute_label_balance, filter_labelled
from reqsieve.operators.frames import with_column_evaluated_once
from reqsieve.operators.numbering import with_row_id_by_position
from reqsieve.reports import report_skipped_files, warn_if_benign_minority
from reqsieve.sources import csv_files, delivery, http_logs, synthetic, wordlists
from reqsieve.sources.tables import read_tables
from reqsieve.storage.releases import Release
from reqsieve.storage.workspace import materialize

GENERATED_BENIGN = "generated_benign"
GENERATED_XSS = "generated_xss"


@dataclass(frozen=True)
class CollectSettings:
    """Synthetic row counts and the maximum number of XSS wordlist entries to keep."""

    benign_rows: int = synthetic.BENIGN_ROWS
    xss_rows: int = synthetic.XSS_ROWS
    max_wordlist_xss: int = wordlists.MAX_XSS_PAYLOADS
    seed: int = SEED


def _union_with_order_columns(
    inputs_by_kind: dict[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Union the inputs, adding ``kind_no``, ``file_id`` and ``position`` as ordering columns."""
    aligned_dfs = [
        df.select(
            "payload",
            "label",
            "source",
            lit(kind).alias("kind"),
            lit(kind_no).alias("kind_no"),
            "file_id" if "file_id" in df.columns else lit(0).alias("file_id"),
            col(position_col).alias("position"),
        )
        for kind_no, (kind, (df, position_col)) in enumerate(inputs_by_kind.items())
    ]
    return reduce(DataFrame.unionByName, aligned_dfs)


def collect(
    release: Release, data_dir: str, settings: CollectSettings = CollectSettings()
) -> DataFrame:
    """Write ``corpus`` (row_id, payload, label, source, kind) and ``skipped_files``."""
    source_files_df, csv_df, log_lines_df, wordlist_lines_df = read_tables(
        release.spark,
        data_dir,
        "source_files",
        "csv_files",
        "http_log_lines",
        "wordlist_lines",
    )
    templates = synthetic.load_templates(release.spark, data_dir)
    csv_records_df, skipped_df = csv_files.load_files(source_files_df, csv_df)
    for kind, lines_df in (
        (delivery.HTTP_LOG, log_lines_df),
        (delivery.WORDLIST, wordlist_lines_df),
    ):
        skipped_df = skipped_df.unionByName(
            delivery.find_missing_files(source_files_df, kind, lines_df)
        )
    report_skipped_files(release, skipped_df)

    entries_df = wordlists.read_entries(source_files_df, wordlist_lines_df).where(
        is_long_enough("payload")
    )
    entries_df = wordlists.cap_xss_entries(
        entries_df, settings.max_wordlist_xss, settings.seed
    )
    union_df = _union_with_order_columns(
        {
            delivery.CSV: (csv_records_df, "record_no"),
            delivery.HTTP_LOG: (
                http_logs.read_requests(source_files_df, log_lines_df),
                "line_no",
            ),
            GENERATED_BENIGN: (
                templates.generate_benign(settings.benign_rows, settings.seed),
                "gen_id",
            ),
            GENERATED_XSS: (
                templates.generate_xss(settings.xss_rows, settings.seed),
                "gen_id",
            ),
            delivery.WORDLIST: (entries_df, "line_no"),
        }
    )
    # Materialize first, because assigning row IDs counts the rows before reading them.
    union_df = materialize(
        with_column_evaluated_once(union_df, "payload", strip("payload")).where(
            is_long_enough("payload")
        )
    )
    numbered_df = with_row_id_by_position(
        filter_labelled(union_df), ["kind_no", "file_id"], "position"
    )
    corpus_df = release.write_counted(
        "corpus",
        numbered_df.select("row_id", "payload", "label", "source", "kind"),
        rows_in=count_if(col("kind").isin(GENERATED_BENIGN, GENERATED_XSS)),
        rows_out=count("*"),
        **{label: count_if(col("label") == label) for label in LABELS},
    )
    release.report["invalid_label"] = union_df.where(~has_valid_label()).count()
    warn_if_benign_minority(release.report)
    return corpus_df


def count_by_label_and_source(corpus_df: DataFrame) -> DataFrame:
    """Count collected rows by label and source, treating all generated XSS as one source."""
    source = when(col("kind") == GENERATED_XSS, synthetic.XSS_SOURCE).otherwise(
        col("source")
    )
    balance_df = compute_label_balance(corpus_df).select(
        "label", col("pct").alias("label_pct"), "benign_minority"
    )
    return (
        corpus_df.groupBy("label", source.alias("source"))
        .agg(count("*").alias("n_rows"))
        .join(balance_df, "label")
    )
