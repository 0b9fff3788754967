"""Compare and tune blocking rules from recorded scores, without retraining.

Scores are first aggregated into a histogram of integer percentages, so the cost of evaluating every
threshold, or every pair of thresholds, is independent of the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
)

from reqsieve.functions.decisions import (
    CLASS_THRESHOLDS,
    OLD_CLASS_THRESHOLDS,
    should_block_top_class,
    should_block_per_class,
)
from reqsieve.functions.labels import ATTACK_LABELS, LABELS, is_attack, is_benign
from reqsieve.functions.numbers import safe_divide
from reqsieve.operators.frames import explode_records
from reqsieve.operators.metrics import (
    MAX_FALSE_POSITIVE_RATE,
    VERSION,
    filter_scored_in_splits,
)
from reqsieve.operators.sampling import TEST, VAL

NEVER_BLOCK_THRESHOLD = 101


def _floor_percent(probability: Column) -> Column:
    """Return the largest integer p with ``probability >= p / 100``, compared as doubles."""
    nearest = floor(probability * 100 + 0.5).cast("int")
    return nearest - (probability < nearest / 100).cast("int")


def evaluate_blocking_policies(scores: DataFrame) -> DataFrame:
    """Compute validation block counts by true label, detection rate and false-positive rate per version and policy."""
    policies = {
        "likeliest": should_block_top_class(),
        "asymmetric_old": should_block_per_class(OLD_CLASS_THRESHOLDS),
        "asymmetric_new": should_block_per_class(CLASS_THRESHOLDS),
    }
    is_blocked = col("blocked")
    return (
        filter_scored_in_splits(scores, VAL)
        .select(
            VERSION,
            "label",
            explode_records(
                {"policy": name, "blocked": rule} for name, rule in policies.items()
            ),
        )
        .groupBy(VERSION, "policy")
        .agg(
            *[
                count_if(is_blocked & (col("label") == label)).alias(f"{label}_blocked")
                for label in LABELS
            ],
            safe_divide(
                count_if(is_blocked & is_attack()), count_if(is_attack())
            ).alias("detection_rate"),
            safe_divide(
                count_if(is_blocked & is_benign()), count_if(is_benign())
            ).alias("fpr"),
        )
    )


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute recall and false-positive rate per version, attack class and integer percentage threshold."""
    score_bins = (
        {"attack_class": name, "reached": _floor_percent(col(f"proba_{name}"))}
        for name in ATTACK_LABELS
    )
    histogram_df = (
        filter_scored_in_splits(scores, VAL)
        .select(VERSION, "label", explode_records(score_bins))
        .groupBy(VERSION, "attack_class", "reached")
        .agg(
            count_if(col("label") == col("attack_class")).alias("attacks"),
            count_if(is_benign()).alias("benign"),
        )
    )
    flagged = (col("reached") >= col("threshold_pct")).cast("long")
    true_positives = F.sum(col("attacks") * flagged)
    false_positives = F.sum(col("benign") * flagged)
    return (
        histogram_df.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(VERSION, "attack_class", "threshold_pct")
        .agg(
            true_positives.alias("n_caught"),
            false_positives.alias("n_false"),
            safe_divide(true_positives, F.sum("attacks")).alias("recall"),
            safe_divide(false_positives, F.sum("benign")).alias("fpr"),
        )
    )


def _cumulative_allowed_counts(
    histogram: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Convert a 2D score histogram into the number of rows allowed by each pair of thresholds.

    Takes a cumulative sum along each axis in turn, forward-filled to the next non-empty cell. A zero-count
    cell at the origin ensures that every pair appears. Each version has at most 101 x 101 cells.
    """
    axes = ["sqli_pct", "xss_pct"]
    cell = {name: col(name) for name in axes + count_cols}
    origin = dict.fromkeys(axes + count_cols, 0)
    grid_df = histogram.repartition(VERSION).select(
        VERSION, explode_records([cell, origin])
    )
    for axis, other_axis in (axes, axes[::-1]):
        axis_window = Window.partitionBy(VERSION, other_axis).orderBy(axis)
        running_sums = [
            F.sum(F.sum(name)).over(axis_window).alias(name) for name in count_cols
        ]
        grid_df = (
            grid_df.groupBy(VERSION, *axes)
            .agg(
                *running_sums,
                lead(axis, default=NEVER_BLOCK_THRESHOLD)
                .over(axis_window)
                .alias("until"),
            )
            .withColumn(axis, explode(sequence(col(axis) + 1, "until")))
            .drop("until")
        )
    return grid_df


def find_best_threshold_pair(
    scores: DataFrame, max_fpr: float = MAX_FALSE_POSITIVE_RATE
) -> DataFrame:
    """Find each version's thresholds (1 to 101 percent) that block the most validation attacks within ``max_fpr``.

    Ties are broken by fewer false positives, then by higher thresholds. Test rows are only used for evaluation.
    """
    groups = {
        f"{split}_{rate}": (col("split") == split) & condition
        for split in (VAL, TEST)
        for rate, condition in (("detection", is_attack()), ("fpr", is_benign()))
    }
    score_bins = [
        _floor_percent(col(f"proba_{name}")).alias(f"{name}_pct")
        for name in ATTACK_LABELS
    ]
    histogram_df = (
        filter_scored_in_splits(scores, VAL, TEST)
        .groupBy(VERSION, *score_bins)
        .agg(*[count_if(condition).alias(name) for name, condition in groups.items()])
    )
    grid_df = _cumulative_allowed_counts(histogram_df, list(groups))
    version_window = Window.partitionBy(VERSION)
    totals = {name: F.max(name).over(version_window) for name in groups}
    rates = {
        name: safe_divide(total - col(name), total) for name, total in totals.items()
    }
    rank_window = version_window.orderBy(
        desc("val_detection"), "val_fpr", desc("sqli_pct"), desc("xss_pct")
    )
    return (
        grid_df.withColumns(
            rates | {"n_val": totals["val_detection"] + totals["val_fpr"]}
        )
        .where((col("n_val") > 0) & (col("val_fpr") <= max_fpr))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .drop("n_val", "place")
    )
