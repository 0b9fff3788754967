"""Jobs that read a table as a stream and return the stored output. Rerun with the same ``out_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from reqsieve.functions.decisions import BLOCK_THRESHOLD
from reqsieve.model.detector import Detector
from reqsieve.model.forest import ForestSettings
from reqsieve.plans.training import load_or_train_model
from reqsieve.streaming import bursts, corpus, decisions, monitors
from reqsieve.streaming.runner import TriggerSettings, StreamJob


def stream_collect_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Ingest each CSV file once as it arrives, keeping its valid payloads."""
    return corpus.collect_arriving_files(
        StreamJob.named("stream_collect_files", spark, data_dir, out_dir, pace)
    )


def stream_curate_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Clean incoming raw rows and upsert them into the deduplicated corpus."""
    return corpus.curate_arriving_rows(
        StreamJob.named("stream_curate_upsert", spark, data_dir, out_dir, pace)
    )


def stream_filter_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    model_dir: str | None = None,
    threshold: float = BLOCK_THRESHOLD,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Allow or block each incoming request using a saved detector, failing open, and log the decision."""
    job = StreamJob.named("stream_filter_requests", spark, data_dir, out_dir, pace)
    detector = Detector.load(load_or_train_model(spark, data_dir, model_dir, forest))
    return decisions.filter_arriving_requests(job, detector, threshold)


def stream_decision_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Write an audit log of whether each request was allowed, blocked or allowed without a valid score."""
    return decisions.log_recorded_decisions(
        StreamJob.named("stream_decision_log", spark, data_dir, out_dir, pace)
    )


def stream_block_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Count blocked requests and scoring errors per hour, updating the counts for late-arriving scores."""
    return monitors.monitor_block_rate(
        StreamJob.named("stream_block_rate", spark, data_dir, out_dir, pace)
    )


def stream_fpr_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track daily false positives and false negatives as verdicts arrive, alerting when the FPR exceeds its limit."""
    return monitors.monitor_false_alarms(
        StreamJob.named("stream_fpr_monitor", spark, data_dir, out_dir, pace)
    )


def stream_attack_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Sessionize each client's blocked requests into bursts, using a 30-minute inactivity gap."""
    return bursts.track_bursts(
        StreamJob.named("stream_attack_bursts", spark, data_dir, out_dir, pace)
    )
