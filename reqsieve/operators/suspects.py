"""Find allowed requests that are close in time to a blocked request from the same client.

Neither a range self-join nor a per-client window copes with the skew of a gateway that sends a third of all
traffic. Time is therefore split into buckets (``slot``) that evenly divide the window radius. A request's window
covers several full buckets, summed from a small pre-aggregated table, and a partial bucket at each end. The partial
buckets are shifted onto the request's own bucket and counted with running sums. No task sorts more than three
buckets of one client.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
)

from reqsieve.functions.times import MINUTE_MICROS
from reqsieve.operators.frames import record

WINDOW_RADIUS_MICROS = 30 * MINUTE_MICROS
BUCKETS_PER_RADIUS = 60
COUNT_COLUMNS = ("n_near", "n_blocked")


def _aggregate_by_timestamp(decisions: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and the blocked request with the lowest id (``blocked``) per client and ``micros``."""
    is_blocked = ~col("allow")
    blocked = F.min(when(is_blocked, struct("micros", "request_id", "threat"))).alias(
        "blocked"
    )
    counts = count("*").alias("n_near"), count_if(is_blocked).alias("n_blocked")
    return decisions.groupBy("client_id", "micros").agg(*counts, blocked)


def _aggregate_full_buckets(timestamp_counts: DataFrame, n_buckets: int) -> DataFrame:
    """Per client and bucket, sum the fully covered buckets and find the nearest blocked request on each side."""
    bounds = F.min("blocked").alias("earliest"), F.max("blocked").alias("latest")
    buckets_df = timestamp_counts.groupBy("client_id", "slot").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS], *bounds
    )
    client_window = Window.partitionBy("client_id").orderBy("slot")
    stats = {
        name: F.sum(name).over(client_window.rangeBetween(1 - n_buckets, n_buckets - 1))
        for name in COUNT_COLUMNS
    }
    stats["before"] = F.max("latest").over(client_window.rangeBetween(-n_buckets, -1))
    stats["after"] = F.min("earliest").over(client_window.rangeBetween(1, n_buckets))
    return buckets_df.select("client_id", "slot", record(stats).alias("whole"))


def _aggregate_partial_buckets(
    timestamp_counts: DataFrame, n_buckets: int
) -> DataFrame:
    """Per timestamp, sum the two partially covered buckets and find the nearest blocked requests in its own bucket."""
    side = col("side")
    bucket_window = Window.partitionBy("client_id", "slot")
    shifted_df = timestamp_counts.withColumn("side", explode(lit([-1, 0, 1])))
    shifted_df = shifted_df.withColumn("slot", col("slot") - side * n_buckets)
    asc_window = bucket_window.orderBy("offset")
    desc_window = bucket_window.orderBy(desc("offset"))

    def sum_within_radius(name: str) -> Column:
        following, preceding = (
            F.sum(when(side == edge, col(name)).otherwise(0)) for edge in (1, -1)
        )
        return following.over(asc_window) + preceding.over(desc_window)

    blocked_in_bucket = when(side == 0, col("blocked"))
    stats = {name: sum_within_radius(name) for name in COUNT_COLUMNS}
    stats |= {
        "before": F.max(blocked_in_bucket).over(asc_window),
        "after": F.min(blocked_in_bucket).over(desc_window),
    }
    return (
        shifted_df.withColumn("part", record(stats))
        .where(side == 0)
        .select("client_id", "slot", "micros", "part")
    )


def find_allowed_near_blocked(
    decisions: DataFrame,
    radius_micros: int = WINDOW_RADIUS_MICROS,
    slots_per_reach: int = BUCKETS_PER_RADIUS,
) -> DataFrame:
    """Return allowed requests within ``radius_micros`` of a blocked request from the same client.

    ``decisions`` must be materialized, with one row per ``request_id`` and its ``client_id``, ``ts``, ``threat``
    and ``allow``. Adds the neighbour counts ``n_near`` and ``n_blocked``, their ratio ``blocked_share``, and the
    ``nearest_id`` and ``nearest_threat`` of the closest blocked request, breaking ties by lowest id. Rows with a
    null client are excluded. ``slots_per_reach``, the number of buckets per radius, only affects performance.
    """
    bucket_micros, remainder = divmod(radius_micros, slots_per_reach)
    if remainder or bucket_micros < 1:
        raise ValueError(
            f"a reach of {radius_micros} microseconds can't be cut into {slots_per_reach} equal slots"
        )
    requests_df = decisions.dropna(subset="client_id").withColumn(
        "micros", unix_micros("ts")
    )
    counts_df = _aggregate_by_timestamp(requests_df).withColumn(
        "offset", pmod("micros", lit(bucket_micros))
    )
    counts_df = counts_df.withColumn(
        "slot", expr(f"(micros - offset) div {bucket_micros}")
    )
    full_df = _aggregate_full_buckets(counts_df, slots_per_reach)
    partial_df = _aggregate_partial_buckets(counts_df, slots_per_reach)

    def with_time_distance(blocked: Column) -> Column:
        return blocked.withField("micros", F.abs(blocked["micros"] - col("micros")))

    candidates = (
        col(struct_col)[direction]
        for struct_col in ("whole", "part")
        for direction in ("before", "after")
    )
    nearest = least(*map(with_time_distance, candidates))
    n_including_self, n_blocked = (
        col("whole")[name] + col("part")[name] for name in COUNT_COLUMNS
    )
    window_stats_df = (
        partial_df.join(full_df, ["client_id", "slot"])
        .where(n_blocked > 0)
        .select(
            "client_id",
            "micros",
            (n_including_self - 1).alias("n_near"),
            n_blocked.alias("n_blocked"),
            try_divide(n_blocked, n_including_self - 1).alias("blocked_share"),
            nearest["request_id"].alias("nearest_id"),
            nearest["threat"].alias("nearest_threat"),
        )
    )
    suspects_df = requests_df.where("allow").join(
        window_stats_df, ["client_id", "micros"]
    )
    return suspects_df.select(
        *decisions.columns, *window_stats_df.drop("client_id", "micros").columns
    )
