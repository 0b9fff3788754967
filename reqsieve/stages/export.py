"""Stage 6: export the corpus as three CSV datasets, one per split."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from reqsieve.concurrency import map_concurrently
from reqsieve.functions.labels import LABELS, count_per_label, encode_label
from reqsieve.functions.structure import extract_structural_features
from reqsieve.operators.curation import filter_labelled, with_defaults
from reqsieve.operators.frames import spread
from reqsieve.operators.sampling import SPLITS, TEST, TRAIN, VAL, in_split
from reqsieve.storage.releases import Release
from reqsieve.storage.text_formats import read_csv, write_csv
from reqsieve.storage.workspace import materialize

# Split names used in the published datasets.
PUBLISHED_SPLITS = {TRAIN: "treino", VAL: "validacao", TEST: "teste"}


def join_with_split(corpus_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Join labelled rows to their ``split``. No shuffle is needed if both sides are bucketed identically on ``row_id``."""
    return (
        with_defaults(filter_labelled(corpus_df))
        .select("row_id", "payload", "label", "source")
        .join(split_df, "row_id")
    )


def export(release: Release, corpus_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Write ``dataset_train``, ``dataset_val`` and ``dataset_test`` as CSV, then read them back and return their union."""
    joined_df = materialize(join_with_split(corpus_df, split_df), "split")
    feature_cols = extract_structural_features(col("payload"))

    def export_split(name: str) -> DataFrame:
        path = release.path(f"dataset_{name}")
        observation = Observation()
        dataset_df = spread(joined_df.where(in_split(name))).select(
            col("row_id").alias("index_original"),
            "payload",
            "label",
            encode_label().alias("label_num"),
            "source",
            lit(PUBLISHED_SPLITS[name]).alias("split"),
            *feature_cols,
        )
        write_csv(dataset_df.observe(observation, *count_per_label()), path)
        total = sum(observation.get.values())
        label_pcts = {
            f"{label}_pct": 100 * observation.get[f"n_{label}"] / max(total, 1)
            for label in LABELS
        }
        release.report[name] = {"rows": total} | label_pcts
        return read_csv(release.spark, path, dataset_df.schema).fillna(
            "", ["payload", "source"]
        )

    dataset_dfs = map_concurrently(release.spark, export_split, SPLITS)
    release.report.update(
        rows_in=corpus_df.count(),
        rows_out=sum(release.report[name]["rows"] for name in SPLITS),
    )
    return reduce(DataFrame.unionByName, dataset_dfs)
