"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures.

In each tree a text has a path of ``DEPTH`` one-byte MinHash labels, packed into a long. Sorting a tree's
paths by that value gives an implicit trie in which texts with a common prefix are contiguous. Texts are
candidates if they share a prefix in at least one tree. The prefix starts at full depth and is shortened until
the expected recall on the input corpus reaches the target.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode, shiftright

from reqsieve.functions.draws import SEED
from reqsieve.llm.arrays import matrix_to_list_array
from reqsieve.llm.shingles import compute_minhash_signatures
from reqsieve.operators.batches import slice_batches

DEPTH = 8
LABEL_BITS = 8
# Every hash function scans all the shingles of a slice, so they should fit in the CPU cache.
SIGNATURE_SLICE_BYTES = 1 << 19


def _drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop singleton buckets from sorted entries, keeping rows at batch boundaries in case their bucket continues."""
    for batch in batches:
        same_bucket = (np.diff(batch["tree"]) == 0) & (np.diff(batch["prefix"]) == 0)
        yield batch.filter(np.append(True, same_bucket) | np.append(same_bucket, True))


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` trees; ``target_recall`` is the fraction of similar pairs to find as candidates."""

    trees: int = 32
    target_recall: float = 0.99999
    seed: int = SEED

    def __post_init__(self):
        if self.trees < 2 or not 0 < self.target_recall < 1:
            raise ValueError(
                "a forest needs two trees or more, and a target recall between 0 and 1"
            )

    def paths(self, text: Column, shingle_words: int) -> Column:
        """Compute the text's path in each tree."""

        @arrow_udf("array<long>")
        def compute_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_batches(batches, SIGNATURE_SLICE_BYTES):
                labels = compute_minhash_signatures(
                    texts, self.trees * DEPTH, self.seed, shingle_words
                ).astype(np.uint8)
                yield matrix_to_list_array(labels.view(np.int64))

        return compute_paths(text)

    def recall(self, pair_counts: Mapping[float, float], prefix_length: int) -> float:
        """Return the expected fraction of pairs that share a prefix in some tree, given pair counts by similarity."""
        missed = sum(
            n * (1 - similarity**prefix_length) ** self.trees
            for similarity, n in pair_counts.items()
        )
        return 1 - missed / sum(pair_counts.values())

    def prefix_length(self, signatures: DataFrame, threshold: float) -> int:
        """Return the longest prefix length that reaches the target recall on similar pairs of rows with ``paths``.

        The similarity distribution is estimated from all adjacent rows in the first trie. One pair exactly at the
        threshold is always included, so a corpus that gives little evidence is treated as the worst case.
        """
        pair_counts = self._neighbour_similarities(signatures, threshold) + Counter(
            [threshold]
        )
        length = DEPTH
        while length > 1 and self.recall(pair_counts, length) < self.target_recall:
            length -= 1
        return length

    def buckets(self, signatures: DataFrame, prefix_length: int) -> DataFrame:
        """Return ``tree, prefix, node`` for each ``node`` that shares a prefix; a few singletons may remain.

        The tries are range-partitioned, which spreads even the largest bucket over as many tasks as it needs.
        """
        entries = signatures.select("node", posexplode("paths").alias("tree", "path"))
        prefix = shiftright("path", LABEL_BITS * (DEPTH - prefix_length)).alias(
            "prefix"
        )
        tries = entries.orderBy("tree", "path", "node").select("tree", prefix, "node")
        return tries.mapInArrow(_drop_singletons, tries.schema)

    def _neighbour_similarities(
        self, signatures: DataFrame, threshold: float
    ) -> Counter:
        n_labels = (self.trees - 1) * DEPTH

        def compare_in_other_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = (
                    batch["paths"]
                    .flatten()
                    .to_numpy()
                    .view(np.uint8)
                    .reshape(len(batch), -1)[:, DEPTH:]
                )
                yield pa.record_batch(
                    {"similarity": (labels[1:] == labels[:-1]).sum(axis=1) / n_labels}
                )

        first_trie = signatures.orderBy(col("paths")[0], "node").select("paths")
        estimates = first_trie.mapInArrow(compare_in_other_trees, "similarity double")
        return Counter(
            dict(
                estimates.where(col("similarity") >= threshold)
                .groupBy("similarity")
                .count()
                .collect()
            )
        )
