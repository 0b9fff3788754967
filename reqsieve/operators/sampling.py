"""Exact, deterministic sampling, splits, folds and class balancing without a single-task sort per label."""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from reqsieve.functions.draws import SEED, Draw
from reqsieve.functions.labels import (
    ATTACK_LABELS,
    BENIGN,
    LABELS,
    count_per_label,
    has_valid_label,
    is_attack,
)
from reqsieve.operators.frames import replicate_rows
from reqsieve.operators.numbering import with_row_id

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
HELD_OUT_SHARE = Fraction(3, 10)
ATTACK_SAMPLE_SHARE = 0.2
FOLDS = 3

_DIGIT_BITS = 11

Quota = dict[str, int]


def _lookup_by_stratum(stratum: Column, values: dict[str, object]) -> Column:
    return coalesce(
        *[when(stratum == name, lit(value)) for name, value in values.items()],
        lit(None),
    )


def lookup_by_label(values: dict[str, object]) -> Column:
    """Look up the row's label in ``values``, returning null if there is no match."""
    return _lookup_by_stratum(col("label"), values)


class StratifiedSampler:
    """Draw exact-size random samples from each stratum without sorting.

    Rows are ranked by a hash of their unique id, which is collision-free on 64-bit integers. The
    first k rows are those with a hash at or below a cutoff. Cutoffs are found by radix selection
    over small histograms, which takes two or three scans of the id column, or five for a trillion
    rows. A window partitioned by label would instead sort a third of all rows in a single task.
    """

    def __init__(
        self,
        rows: DataFrame,
        salt: str,
        seed: int,
        stratum: Column | None = None,
        key: str = "row_id",
    ):
        """``stratum`` must have low cardinality and defaults to the label. Rows with a null stratum are excluded."""
        self._stratum = (
            when(has_valid_label(), col("label")) if stratum is None else stratum
        )
        self._ticket = Draw.of(col(key), salt, seed).bits
        self._tickets = rows.select(
            self._stratum.alias("stratum"), self._ticket.alias("ticket")
        ).dropna()
        self._top = self._histogram(self._tickets, 64 - _DIGIT_BITS)
        self.sizes: Quota = {
            name: sum(bins.values()) for name, bins in self._top.items()
        }

    def among_first(self, *quotas: Quota) -> list[Column]:
        """Return one predicate per quota that selects exactly that many rows from each stratum."""
        cutoffs = self._cut_offs(
            {(name, rank) for quota in quotas for name, rank in quota.items() if rank}
        )
        conditions = []
        for quota in quotas:
            limits = {name: cutoffs[name, rank] for name, rank in quota.items() if rank}
            conditions.append(
                coalesce(
                    self._ticket <= _lookup_by_stratum(self._stratum, limits),
                    lit(False),
                )
            )
        return conditions

    @staticmethod
    def _histogram(hashes: DataFrame, shift: int) -> dict[str, dict[int, int]]:
        counts_df = hashes.groupBy("stratum", shiftright("ticket", shift)).count()
        histogram = defaultdict(dict)
        for name, prefix, count in sorted(counts_df.collect()):
            histogram[name][prefix] = count
        return histogram

    def _cut_offs(self, targets: set[tuple[str, int]]) -> dict[tuple[str, int], int]:
        """For each (stratum, rank), find a hash cutoff with exactly ``rank`` rows at or below it."""
        cutoffs, shift = {}, 64 - _DIGIT_BITS
        searches = {(name, rank): (self._top[name], rank) for name, rank in targets}
        while True:
            unresolved = {}
            for target, (bins, rank) in searches.items():
                prefix, cum_count = next(
                    entry
                    for entry in zip(bins, accumulate(bins.values()))
                    if entry[1] >= rank
                )
                if cum_count == rank:
                    cutoffs[target] = ((prefix + 1) << shift) - 1
                else:
                    unresolved[target] = prefix, rank - (cum_count - bins[prefix])
            if not unresolved:
                return cutoffs
            if shift == 0:
                raise ValueError("row_id isn't unique")
            prefixes = [prefix for prefix, _ in unresolved.values()]
            step = min(shift, _DIGIT_BITS)
            sub_bins = self._histogram(
                self._tickets.where(shiftright("ticket", shift).isin(prefixes)),
                shift - step,
            )
            shift -= step
            searches = {
                target: (
                    {
                        bin_id: n
                        for bin_id, n in sub_bins[target[0]].items()
                        if bin_id >> step == prefix
                    },
                    rank,
                )
                for target, (prefix, rank) in unresolved.items()
            }


def apportion(sizes: Quota, sample_size: int) -> Quota:
    """Allocate ``sample_size`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes.values())
    quota = {name: size * sample_size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * sample_size % total), name)
    )
    for name in by_remainder[: sample_size - sum(quota.values())]:
        quota[name] += 1
    return quota


def attack_sample_condition(
    rows: DataFrame, fraction: float = ATTACK_SAMPLE_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly ``round(fraction * n)`` of the n attack rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {fraction}")
    sampler = StratifiedSampler(
        rows, "attack sample", seed, stratum=when(is_attack(), "attack")
    )
    return sampler.among_first(
        {name: round(fraction * size) for name, size in sampler.sizes.items()}
    )[0]


def with_split(rows: DataFrame, seed: int = SEED, group: str = "row_id") -> DataFrame:
    """Add a stratified ``split`` that holds out 30% of each label, half for validation and half for test.

    ``group`` holds the ``row_id`` of a group's representative row. Each group counts once and stays in one split.
    """
    sampler = StratifiedSampler(
        rows.where(col(group) == col("row_id")), "split", seed, key=group
    )
    n_held_out = math.ceil(HELD_OUT_SHARE * sum(sampler.sizes.values()))
    held_out_quota = apportion(sampler.sizes, n_held_out)
    is_test, is_held_out = sampler.among_first(
        apportion(held_out_quota, (n_held_out + 1) // 2), held_out_quota
    )
    return rows.withColumn(
        "split", when(is_test, TEST).when(is_held_out, VAL).otherwise(TRAIN)
    )


def in_split(*splits: str) -> Column:
    """Return a predicate that selects rows in the given splits."""
    return col("split").isin(*splits)


def with_fold(rows: DataFrame, n_folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a 1-based stratified ``fold``. Fold sizes differ by at most one, within each label and overall."""
    sampler = StratifiedSampler(rows, "folds", seed)
    boundaries, n_assigned = [{} for _ in range(n_folds - 1)], 0
    for label, size in sampler.sizes.items():
        # Assign remainder rows round-robin, continuing from where the previous label stopped.
        fold_sizes = [
            size // n_folds + ((fold - n_assigned) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        for boundary, cum_count in zip(boundaries, accumulate(fold_sizes)):
            boundary[label] = cum_count
        n_assigned += size
    past_boundary_flags = [
        (~in_boundary).cast("int") for in_boundary in sampler.among_first(*boundaries)
    ]
    return rows.withColumn("fold", sum(past_boundary_flags, lit(1)))


def oversample(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Oversample minority classes to the size of the majority class and add ``copy_no``.

    All rows of a class are replicated equally often, and a random sample fills the remainder.
    """
    sampler = StratifiedSampler(rows, "oversampling", seed)
    majority_size = max(sampler.sizes.values(), default=0)
    (has_extra_copy,) = sampler.among_first(
        {label: majority_size % size for label, size in sampler.sizes.items()}
    )
    base_copies = lookup_by_label(
        {label: majority_size // size for label, size in sampler.sizes.items()}
    )
    copy_counts_df = rows.withColumn(
        "n_copies", base_copies.cast("int") + has_extra_copy.cast("int")
    )
    balanced_df = replicate_rows(
        copy_counts_df,
        "n_copies",
        "row_id",
        majority_size / min(sampler.sizes.values(), default=1),
    )
    return balanced_df.select(
        *rows.columns, col("copy_no").cast("int").alias("copy_no")
    )


def downsample_proportionally(
    rows: DataFrame, max_rows_per_label: int | None, seed: int = SEED
) -> DataFrame:
    """Sample the same fraction of every label, rounding up, so that none exceeds ``max_rows_per_label``."""
    sampler = StratifiedSampler(rows, "thinning", seed)
    majority_size = max(sampler.sizes.values(), default=1)
    fraction = min(Fraction(max_rows_per_label or majority_size, majority_size), 1)
    return rows.where(
        *sampler.among_first(
            {label: math.ceil(fraction * n) for label, n in sampler.sizes.items()}
        )
    )


def count_rows_by_label(rows: DataFrame) -> Quota:
    """Return the row count of each label present in the data."""
    return {
        label: size
        for label, size in zip(LABELS, rows.agg(*count_per_label()).first())
        if size
    }


def with_index_in_label(
    rows: DataFrame, order_by: Sequence[str], label_counts: Quota
) -> DataFrame:
    """Add ``place``, a 0-based index within each label. Range partitioning distributes even the largest label."""
    labels = sorted(label_counts)
    offset = lookup_by_label(
        dict(
            zip(
                labels, accumulate((label_counts[label] for label in labels), initial=0)
            )
        )
    )
    return with_row_id(rows, ["label", *order_by], "place").withColumn(
        "place", col("place") - offset
    )


def benign_shortfall(label_counts: Quota) -> int:
    """Return the number of additional benign rows needed to match the attack row count."""
    return max(
        sum(label_counts.get(label, 0) for label in ATTACK_LABELS)
        - label_counts.get(BENIGN, 0),
        0,
    )


def class_weight(label_counts: Quota) -> Column:
    """Return balanced class weights: every label has the same total weight and the mean row weight is 1."""
    weights = {
        label: sum(label_counts.values()) / (len(label_counts) * size)
        for label, size in label_counts.items()
    }
    return lookup_by_label(weights).cast("double")
