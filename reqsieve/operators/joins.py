"""Join helpers for skewed keys and inputs of very different sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from reqsieve.operators.frames import nested_literal, get_shuffle_partitions

ROWS_PER_SALT = 500_000
MIN_ROWS_PER_SALT = 16
SALTS_PER_PARTITION = 2
MAX_SALTED_KEYS = 100_000
MAX_BROADCAST_KEYS = 4_000_000
# A task's hash table can't spill. This many narrow rows take about 100 MB.
MAX_HASHED_ROWS_PER_TASK = 500_000


def hint_shuffle_join(side: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle join for a narrow side that grows with the data, so a size estimate never triggers a broadcast.

    Uses a shuffle hash join if the rows per partition fit in memory, which avoids sorting the other side.
    Otherwise uses a sort-merge join, which can spill to disk.
    """
    fits_in_memory = max_rows <= MAX_HASHED_ROWS_PER_TASK * get_shuffle_partitions(
        side.sparkSession
    )
    return side.hint("shuffle_hash" if fits_in_memory else "merge")


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, n_lookup_rows: int, *key: Column | str
) -> DataFrame:
    """Prefilter ``rows`` to a superset of those whose join key occurs in ``lookup``.

    If ``n_lookup_rows`` is small enough, the 8-byte key hashes are broadcast and ``rows`` is filtered by a
    semi join before any shuffle. Otherwise it is returned unchanged for the exact join that follows.
    """
    if n_lookup_rows > MAX_BROADCAST_KEYS:
        return rows
    key_hashes = lookup.select(xxhash64(*key).alias("key_hash"))
    return rows.join(
        broadcast(key_hashes), xxhash64(*key) == col("key_hash"), "left_semi"
    )


def _find_skewed_keys(
    lookup: DataFrame, on: list[str], size: str, rows_per_salt: int
) -> DataFrame:
    """Return ``key_hash`` and ``n_salts`` for up to ``MAX_SALTED_KEYS`` keys that need several salts, largest first."""
    return (
        lookup.where(col(size) > rows_per_salt)
        .groupBy(xxhash64(*on).alias("key_hash"))
        .agg(ceil(F.max(size) / rows_per_salt).alias("n_salts"))
        .orderBy(desc("n_salts"), "key_hash")
        .limit(MAX_SALTED_KEYS)
    )


def _build_salt_columns(n_salts: Column, row_key: str) -> tuple[Column, Column]:
    """Return two ``salt`` columns: one hashed from ``row_key``, and one that explodes to all salts of the join key."""
    row_salt = pmod(xxhash64(row_key), n_salts)
    exploded_salt = explode(sequence(lit(0), n_salts - 1))
    return row_salt.alias("salt"), exploded_salt.alias("salt")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    size: str,
    row_key: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner join with a ``lookup`` that has one row per key and its match count in column ``size``.

    Rows with skewed keys are distributed by ``row_key`` across as many salts as needed, and the
    lookup row is replicated for each salt. All other keys join with salt 0, so the limit on salted keys
    only bounds the broadcast size and never changes the result.
    """
    skewed_keys = broadcast(_find_skewed_keys(lookup, on, size, rows_per_salt))
    row_salt, exploded_salt = _build_salt_columns(coalesce("n_salts", lit(1)), row_key)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", xxhash64(*on).alias("key_hash")).join(
            skewed_keys, "key_hash", "left"
        )
        return with_salt_counts.select(*side.columns, salt)

    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup, exploded_salt), [*on, "salt"])
        .drop("salt")
    )


def compute_rows_per_salt(groups: DataFrame, size: str) -> int:
    """Compute the rows per salt as a fraction of an average partition, from the total ``size`` of all ``groups``."""
    n_rows = groups.agg(zeroifnull(F.sum(size))).first()[0]
    return max(
        n_rows // (SALTS_PER_PARTITION * get_shuffle_partitions(groups.sparkSession)),
        MIN_ROWS_PER_SALT,
    )


def join_group_aggregates(
    rows: DataFrame,
    groups: DataFrame,
    on: list[str],
    size: str,
    row_key: str,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``rows`` to their narrow, materialised aggregates, which grow with the input and so are shuffled.

    Adaptive query execution can't split a skewed join that directly follows an aggregation on its key, so keys above
    ``rows_per_salt`` (default: ``compute_rows_per_salt``) are salted as in ``join_salted``. By default there are only a few
    per partition at any input size, so their hashes are inlined as literals and neither side needs a join to find its salts.
    """
    key_hash = xxhash64(*on)
    n_salts = lit(1).cast("long")
    if skewed_keys := dict(
        _find_skewed_keys(
            groups, on, size, rows_per_salt or compute_rows_per_salt(groups, size)
        ).collect()
    ):
        key_hashes, salt_counts = (
            nested_literal(list(values), "array<long>")
            for values in (skewed_keys, skewed_keys.values())
        )
        key_salt_count = get(
            salt_counts, array_position(key_hashes, key_hash).cast("int") - 1
        )
        n_salts = when(key_hash.isin(list(skewed_keys)), key_salt_count).otherwise(
            n_salts
        )
    row_salt, exploded_salt = _build_salt_columns(n_salts, row_key)
    return (
        rows.select("*", row_salt)
        .join(
            hint_shuffle_join(groups.select("*", exploded_salt), groups.count()),
            [*on, "salt"],
        )
        .drop("salt")
    )
