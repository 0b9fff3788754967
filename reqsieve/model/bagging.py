"""Build bootstrap samples (*bags*) of bounded size from training rows.

The rows are first partitioned into disjoint shards, stratified by label. Each bag is then a Poisson bootstrap of
one shard, sampled using hashes of the row keys. A small corpus is one shard with several bags; a large one has
as many shards as it needs, with one bag each (Breiman's pasting of small votes, 1999).

Two sample counts of each row are constrained: it appears at least once in its *primary* bag and never in the next
bag. This ensures that every row is used for training and is also out-of-bag for some trees.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from reqsieve.functions.draws import Draw
from reqsieve.model.features import PRECOMPUTED_VECTORS, VectorSource
from reqsieve.operators.joins import hint_shuffle_join
from reqsieve.operators.numbering import with_row_id
from reqsieve.storage.workspace import materialize

ROW_KEY = ("row_id", "copy_no")


@dataclass(frozen=True)
class BagLayout:
    """The number of shards and bags. Bag ``b`` is sampled from shard ``b % n_shards``."""

    n_shards: int
    n_bags: int

    @classmethod
    def of(cls, n_rows: int, shard_rows: int, min_bags: int) -> "BagLayout":
        """Choose the fewest shards of at most ``shard_rows`` rows that allow an equal number of bags per shard."""
        min_shards = max(-(-n_rows // shard_rows), 1)
        n_shards = next(
            n for n in count(min_shards) if n >= min_bags or min_bags % n == 0
        )
        return cls(n_shards, max(n_shards, min_bags))


def sample_bags(df: DataFrame, layout: BagLayout, seed: int) -> DataFrame:
    """Return each row of ``ROW_KEY`` and ``label`` once per ``bag`` that contains it, with its count in ``draws``.

    Primary bags are assigned round-robin within each label, so class sizes differ by at most one across shards,
    and the copies of an oversampled row go to as many different shards as possible.
    """
    keyed = df.withColumn("ticket", Draw.of(col("row_id"), "shards", seed).bits)
    numbered = with_row_id(keyed, ["label", "ticket", *ROW_KEY], "turn")
    primary = (col("turn") % layout.n_bags).cast("int")
    bag = col("bag")
    shard_bags = sequence(
        primary % layout.n_shards, lit(layout.n_bags - 1), lit(layout.n_shards)
    )
    draw = Draw.of(struct(*ROW_KEY, bag), "bootstrap", seed)
    counts = when(bag == primary, draw.poisson(at_least=1)).when(
        bag != (primary + 1) % layout.n_bags, draw.poisson()
    )
    sampled = numbered.withColumn("bag", explode(shard_bags)).select(
        *df.columns, "bag", counts.alias("draws")
    )
    return sampled.where(col("draws") > 0)


def balanced_bag_weight() -> Column:
    """Scale a row's ``draws`` so that all labels in its bag have equal weight, preserving the bag's total."""
    bag_window = Window.partitionBy("bag")
    label_window = Window.partitionBy("bag", "label")
    weight_per_label = F.sum("draws").over(bag_window) / size(
        collect_set("label").over(bag_window)
    )
    return weight_per_label * col("draws") / F.sum("draws").over(label_window)


@dataclass(frozen=True)
class Bags:
    """The materialized ``draws`` of each ``bag``, with ``ROW_KEY``, ``label`` and ``weight``, plus the ``vectors``.

    Sampling sorts and stores only keys. The vectors are a hundred times larger, so they are joined in when needed.
    ``n_rows`` is the number of rows the bags were sampled from, and ``source`` specifies how vectors are obtained.
    """

    draws: DataFrame
    vectors: DataFrame
    layout: BagLayout
    n_rows: int
    source: VectorSource = PRECOMPUTED_VECTORS

    @classmethod
    def draw(
        cls,
        keys: DataFrame,
        vectors: DataFrame,
        n_rows: int,
        layout: BagLayout,
        balanced: bool,
        seed: int,
        source: VectorSource = PRECOMPUTED_VECTORS,
    ) -> "Bags":
        """Sample and materialize the bags. Unless ``balanced`` is set, a row's weight is its sample count.

        ``vectors`` must have the source's column for each ``row_id`` in ``keys``.
        """
        sampled = sample_bags(keys.select(*ROW_KEY, "label"), layout, seed)
        weight = balanced_bag_weight() if balanced else col("draws").cast("double")
        return cls(
            materialize(sampled.withColumn("weight", weight)),
            vectors,
            layout,
            n_rows,
            source,
        )

    @property
    def rows(self) -> DataFrame:
        """The ``draws`` joined to their ``vectors`` on ``row_id``."""
        max_rows = self.n_rows * self.layout.n_bags // self.layout.n_shards
        return hint_shuffle_join(self.draws, max_rows).join(self.vectors, "row_id")

    def share_out(self, n_trees: int) -> list[int]:
        """Distribute ``n_trees`` evenly and return the count per bag, omitting bags with no trees."""
        per_bag, remainder = divmod(n_trees, self.layout.n_bags)
        return [
            per_bag + (bag_no < remainder)
            for bag_no in range(min(n_trees, self.layout.n_bags))
        ]

    def totals(self) -> DataFrame:
        """Aggregate ``n_rows``, ``draws`` and ``weight`` by ``bag`` and ``label``."""
        sums = [F.sum(name).alias(name) for name in ("draws", "weight")]
        return self.draws.groupBy("bag", "label").agg(
            F.count("*").alias("n_rows"), *sums
        )
