"""Stage 3: convert each labelled payload to a sparse vector and save the fitted feature space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from reqsieve.functions.labels import has_valid_label, encode_label
from reqsieve.model.features import (
    FEATURE_SPACE_FILE,
    FeatureSpace,
    block_widths,
    features_as_struct,
)
from reqsieve.operators.curation import filter_labelled
from reqsieve.operators.frames import spread
from reqsieve.storage.releases import Release


def vectorize(release: Release, corpus_df: DataFrame) -> DataFrame:
    """Write ``matrix`` (row_id, label, label_num, features) and the feature space.

    Fitting uses only the payload text, never the labels.
    """
    documents_df = spread(
        filter_labelled(corpus_df).select("row_id", "label", "payload")
    )
    feature_space = FeatureSpace.fit(documents_df)
    feature_space.save(release.spark, release.path(FEATURE_SPACE_FILE))
    matrix_df = release.write_counted(
        "matrix",
        feature_space.with_features(documents_df).select(
            "row_id", "label", encode_label().alias("label_num"), "features"
        ),
        rows_out=count("*"),
        nonzero_cells=F.sum(size(features_as_struct()["indices"])),
    )
    report = release.report
    n_invalid = corpus_df.where(~has_valid_label()).count()
    report.update(
        rows_in=report["rows_out"] + n_invalid,
        invalid_label=n_invalid,
        shape=[report["rows_out"], feature_space.width],
        columns=block_widths(feature_space.vocabularies),
        density_pct=100
        * report["nonzero_cells"]
        / max(report["rows_out"] * feature_space.width, 1),
    )
    return matrix_df
