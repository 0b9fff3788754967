"""Stage 5: analyse a saved detector's false positives on the validation split and their causes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from reqsieve.functions.labels import is_attack, is_benign
from reqsieve.model.detector import Detector
from reqsieve.operators import mistakes
from reqsieve.operators.frames import spread
from reqsieve.operators.metrics import VERSION
from reqsieve.operators.sampling import VAL, in_split
from reqsieve.reports import log_summary
from reqsieve.storage.releases import Release


def analyse(
    release: Release, corpus: DataFrame, model_release: Release, fp_advice: DataFrame
) -> DataFrame:
    """Write ``scores`` for the benign validation rows and a ``false_positives`` CSV report.

    ``model_release`` contains a detector and the ``split`` it was trained with.
    """
    validation = corpus.join(model_release.read("split").where(in_split(VAL)), "row_id")
    version = lit(model_release.name).alias(VERSION)
    scores = release.write_counted(
        "scores",
        Detector.load(model_release)
        .predict(spread(validation.where(is_benign())))
        .select("*", version),
        benign_rows=count("*"),
        rows_out=count_if(is_attack("predicted")),
    )
    false_positives = mistakes.false_positives(scores)
    versions = release.spark.range(1).select(version)
    mistakes.write_report(
        mistakes.format_report(false_positives),
        versions,
        release.path("false_positives"),
    )
    release.report.update(
        rows_in=validation.count(),
        fpr=release.report["rows_out"] / max(release.report["benign_rows"], 1),
        most_certain=log_summary(
            "most certain false positives",
            mistakes.get_top_false_positives(false_positives).drop(VERSION),
        ),
        groups=log_summary(
            "false positives by cause",
            mistakes.advice_by_group(false_positives, fp_advice).drop(VERSION),
        ),
    )
    return scores
