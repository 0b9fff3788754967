"""Exact quantiles for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    when,
)

from reqsieve.functions.numbers import is_finite
from reqsieve.operators.frames import collect_at_most, nested_literal

SKETCH_ACCURACY = 20_000
MAX_GROUPS = 10_000


def exact_quantile(
    df: DataFrame,
    key_col: str,
    value_col: str,
    q: float,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` of the finite values, grouped by a low-cardinality string key.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This function first
    bounds the quantile with a sketch, then clamps the values to those bounds. Clamping preserves
    ranks and leaves only a few distinct values to sort.
    """
    df = df.where(is_finite(col(value_col))).select(
        key_col, col(value_col).alias("value")
    )
    # The sketch's rank error is at most n / accuracy. For n >= accuracy, four times that margin
    # also covers rounding and the two ranks used for interpolation.
    margin = 4 / accuracy
    sketch = percentile_approx(
        "value", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy
    )
    bounds_df = df.groupBy(key_col).agg(when(count("*") >= accuracy, sketch))
    bounds = nested_literal(
        dict(collect_at_most(bounds_df, MAX_GROUPS, key_col)),
        "map<string, array<double>>",
    )[col(key_col)]
    window = Window.partitionBy(key_col)
    position = (col("n") - 1) * q
    lower, upper = (
        F.min(when(col("reached") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return (
        df.groupBy(
            key_col, least(greatest("value", bounds[0]), bounds[1]).alias("value")
        )
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(window),
                "reached": F.sum("count").over(window.orderBy("value")),
            }
        )
        .groupBy(key_col, "n")
        .agg((lower + (upper - lower) * (position - floor(position))).alias("quantile"))
        .drop("n")
    )
