"""Stage 4: split the data, cross-validate, train and test the forest, and check the release criteria."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reqsieve.errors import MissingInputError
from reqsieve.functions.decisions import PROBABILITY_COLUMNS
from reqsieve.model.detector import Detector
from reqsieve.model.experiments import Folds, SplitMatrix
from reqsieve.model.features import FEATURE_SPACE_FILE, FeatureSpace
from reqsieve.model.forest import Forest, ForestSettings
from reqsieve.operators.frames import spread
from reqsieve.operators.metrics import VERSION
from reqsieve.operators.metrics_document import read_documents, write_documents
from reqsieve.operators.sampling import TEST, TRAIN, VAL, with_split
from reqsieve.reports import log_summary
from reqsieve.storage.buckets import Buckets
from reqsieve.storage.releases import Release

MATRIX_COLUMNS = ("row_id", "label", "features")


def _split_matrix(feature_release: Release, seed: int) -> SplitMatrix:
    matrix_df = feature_release.read("matrix")
    if missing_cols := [
        name for name in MATRIX_COLUMNS if name not in matrix_df.columns
    ]:
        raise MissingInputError(
            f"the matrix at {feature_release.path('matrix')} lacks the columns {missing_cols}"
        )
    feature_space = FeatureSpace.load(
        feature_release.spark, feature_release.path(FEATURE_SPACE_FILE)
    )
    return SplitMatrix(
        with_split(matrix_df.select(*MATRIX_COLUMNS), seed), feature_space
    )


def train(
    release: Release,
    feature_release: Release,
    settings: ForestSettings = ForestSettings(),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Write ``split`` (bucketed if ``buckets`` is given), the detector, ``scores`` and ``metrics``; return the scores.

    Scores have the columns of the ``eval_scores`` table, plus ``label`` and ``predicted``. Training
    rows are scored out of fold. Failed release criteria are reported without raising an error.
    """
    matrix = _split_matrix(feature_release, settings.seed)
    split_df = matrix.rows.select("row_id", "split")
    release.write_counted(
        "split", split_df, buckets=buckets, rows_in=count("*"), rows_out=count("*")
    )
    folds = Folds.of(matrix, settings.seed)
    forest, *fold_forests = Forest.fit_together(
        [matrix.part(TRAIN), *folds.training_sets()], settings
    )
    Detector(matrix.space, forest).save(release)
    holdout_df = forest.predict_timed(spread(matrix.part(VAL, TEST)))
    out_of_fold_df = folds.predict(fold_forests)
    predictions_df = holdout_df.unionByName(
        out_of_fold_df, allowMissingColumns=True
    ).withColumn(VERSION, lit(release.name))
    scores_df = release.write(
        "scores",
        predictions_df.select(
            "row_id",
            VERSION,
            "split",
            "fold",
            *PROBABILITY_COLUMNS,
            "latency_ms",
            "label",
            "predicted",
        ),
    )
    write_documents(scores_df, release.path("metrics"))
    metrics_df = read_documents(release.spark, release.path("metrics"))
    summary_df = metrics_df.select(
        "recall_sqli",
        "recall_xss",
        "fpr_explicit",
        "f1_macro",
        "latency_p95_ms",
        "criteria",
    )
    release.report["test"] = log_summary(
        "test results and release criteria", summary_df
    )
    return scores_df
