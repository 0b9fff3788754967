"""Self-join documents on the Jaccard similarity of their word shingles and cluster them into similarity classes.

Exact duplicates are first collapsed into one *node*. An LSH forest groups nodes into candidate buckets, and candidates
are verified with exact Jaccard similarity. Pairs are never materialized as rows. Instead, each node is assigned to a
size-bounded *block* of its *home* group, usually along with all of its candidates, and is replicated to one *tile*
(block pair) per block that it shares a bucket with. A tile compares the texts of one or two blocks with a matrix
product and returns each node's local link count and component root. Each pair is compared in at most one tile, so
counts are exact.

A home group with several blocks is first compared with a pivot: the shingles found in most of its texts. Jaccard
distance is a metric, so the texts within half the maximum distance of the pivot, the group's *core*, are all linked.
Their links are counted without pairwise comparison, so even a million near-duplicates take linear time.

Tiles are verified in sequential batches (*waves*), each shuffling roughly the total size of the distinct texts, so
executor disks never hold all the replicated texts of a large group at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from reqsieve.llm.frames import (
    pack_columns,
    document_key,
    is_first_occurrence,
    restore_columns,
    stage,
    sanitize_text,
    join_with_texts,
)
from reqsieve.llm.lsh_forest import LshForest
from reqsieve.llm.shingles import SHINGLE_WORDS, jaccard_matrix, similarity_to_majority
from reqsieve.operators.components import connected_components
from reqsieve.operators.frames import get_shuffle_partitions
from reqsieve.operators.joins import compute_rows_per_salt, join_group_aggregates
from reqsieve.storage.workspace import read_together

BUCKET_KEY = ["tree", "prefix"]
NO_CORE = -1
# Texts sampled to build a home group's pivot. Any pivot yields the same links; a central one prunes more comparisons.
PIVOT_SAMPLE_SIZE = 7
# The block size is reduced until there are enough blocks for all partitions, but not below this many texts.
MIN_BLOCK_TEXTS = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity and candidate search settings. Block and wave sizes only affect performance."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    forest: LshForest = LshForest()
    block_texts: int = 512
    block_bytes: int = 2 << 20
    min_wave_bytes: int = 64 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold lies above 0 and at most at 1, and a shingle has a word or more"
            )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the number of linked rows and the lowest connected node for each node with links in the tile."""
        node, block, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        is_similar = (
            jaccard_matrix(tile["text"].combine_chunks(), self.shingle_words)
            >= self.threshold
        )
        join_side = node if (block == block[0]).all() else block
        src, dst = np.nonzero(is_similar & (join_side[:, None] != join_side))
        root = np.arange(len(node))
        while (root[src] != root[dst]).any():
            np.minimum.at(root, root[src], root[dst])
            while (root[root] != root).any():
                root = root[root]
        n_links = np.bincount(src, copies[dst], len(node)).astype(np.int64)
        return pa.table({"node": node, "n_links": n_links, "root": node[root]}).filter(
            n_links > 0
        )

    def core_of(self, block: pa.Table) -> pa.Table:
        """Return the block members close to the pivot, which is built from the sample rows flagged by ``votes``."""
        is_sample = block["votes"].to_numpy()
        similarity = similarity_to_majority(
            block["text"].combine_chunks(), is_sample, self.shingle_words
        )
        is_close = similarity > (1 + self.threshold) / 2 + 1e-9
        return block.select(["node", "core", "copies"]).filter(is_close & ~is_sample)


def _min_document_key(doc: str) -> Column:
    """Return the document key with the lowest id, ordering null ids last."""
    return min_by(doc, struct(col(doc)["doc_id"].isNull(), doc))


def _total_bytes(nodes: DataFrame) -> int:
    return nodes.agg(zeroifnull(F.sum("n_bytes"))).first()[0]


def _assign_blocks(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Add ``block_no`` by hashing each group's staged nodes into ``n_blocks`` blocks, based on total ``load``."""
    n_blocks = (
        ceil(F.sum(col("load").cast("decimal(18, 9)"))).cast("long").alias("n_blocks")
    )
    group_sizes = stage(nodes.groupBy(group).agg(n_blocks, count("*").alias("n_nodes")))
    nodes_with_sizes = join_group_aggregates(
        nodes, group_sizes, group, "n_nodes", "node"
    ).drop("n_nodes")
    return nodes_with_sizes.withColumn(
        "block_no", pmod(xxhash64("node", *group), "n_blocks")
    )


def _assign_home_blocks(
    candidates: DataFrame, nodes: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Group the nodes that have candidates by their lowest candidate (``home``) and split each group into blocks."""
    homes = candidates.groupBy("node").agg(F.min("lowest").alias("home"))
    homes = stage(homes.join(nodes.select("node", "doc", "copies", "n_bytes"), "node"))
    block_texts = min(
        join.block_texts,
        max(
            homes.count() // get_shuffle_partitions(nodes.sparkSession), MIN_BLOCK_TEXTS
        ),
    )
    block_fraction = greatest(col("n_bytes") / join.block_bytes, lit(1 / block_texts))
    return _assign_blocks(homes.withColumn("load", block_fraction), ["home"])


def _find_cores(large_groups: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``node``, ``core`` and ``copies`` for each core member. A home group's blocks share one pivot sample."""
    members = large_groups.select(
        "node", col("home").alias("core"), "copies", "n_blocks", "block_no", "text"
    )
    row_number = F.row_number().over(Window.partitionBy("core").orderBy("node"))
    pivot_sample = (
        members.withColumn("turn", row_number)
        .where(col("turn") <= PIVOT_SAMPLE_SIZE)
        .drop("turn")
    )
    pivot_sample = pivot_sample.withColumn(
        "block_no", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    return (
        members.withColumn("votes", lit(False))
        .unionByName(pivot_sample.withColumn("votes", lit(True)))
        .repartition(
            get_shuffle_partitions(large_groups.sparkSession), "core", "block_no"
        )
        .groupBy("core", "block_no")
        .applyInArrow(
            lambda block: join.core_of(block), "node long, core long, copies long"
        )
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    agg_exprs = (
        F.sum("copies").alias("n_rows"),
        F.min("node").alias("root"),
        count("*").alias("n_nodes"),
    )
    cores = stage(members.groupBy("core").agg(*agg_exprs).where("n_nodes > 1"))
    return join_group_aggregates(
        members, cores, ["core"], "n_nodes", "node"
    ).selectExpr("node", "n_rows - copies", "root")


def _visits(blocks: DataFrame, candidates: DataFrame, nodes_per_salt: int) -> DataFrame:
    """Assign each node to one ``tile`` per block that it shares a bucket with, skipping blocks of its own core."""
    blocks = blocks.select(
        "node", "n_bytes", "core", xxhash64("home", "core", "block_no").alias("block")
    )
    candidate_blocks = candidates.join(blocks, "node")
    join_keys = [*BUCKET_KEY, "core"]
    targets = stage(
        candidate_blocks.selectExpr(
            *BUCKET_KEY, "n_nodes", "core AS host_core", "block AS other"
        ).distinct()
    )
    source_cores = targets.selectExpr(*BUCKET_KEY, "host_core AS core").distinct()
    targets_by_core = stage(
        targets.join(source_cores, BUCKET_KEY).where(
            f"core = {NO_CORE} OR core != host_core"
        )
    )
    source_nodes = candidate_blocks.select(*join_keys, "node", "n_bytes", "block")
    assignments = join_group_aggregates(
        source_nodes, targets_by_core, join_keys, "n_nodes", "node", nodes_per_salt
    )
    tile = sort_array(array("block", "other")).alias("tile")
    return (
        assignments.select("node", "n_bytes", "block", "other")
        .distinct()
        .select(tile, "node", "n_bytes", "block")
    )


def _verify_in_waves(
    node_texts: DataFrame, assignments: DataFrame, wave_bytes: int, join: JaccardJoin
) -> DataFrame:
    """Run ``verify`` on every tile and stage the output. A wave's shuffle files are freed before the next starts."""
    n_waves = max(-(-_total_bytes(assignments) // wave_bytes), 1)

    def verify_wave(wave_idx: int) -> DataFrame:
        wave_assignments = assignments.where(
            pmod(xxhash64("tile"), lit(n_waves)) == wave_idx
        ).drop("n_bytes")
        return stage(
            node_texts.select("node", "copies", "text")
            .join(wave_assignments, "node")
            .repartition(get_shuffle_partitions(assignments.sparkSession), "tile")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: join.verify(tile), "node long, n_links long, root long"
            )
        )

    return read_together([verify_wave(wave_idx) for wave_idx in range(n_waves)])


def _compute_links(texts: DataFrame, nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute per-node link counts and roots for every tile and core. Joins on skewed buckets are salted."""
    buckets = stage(
        join.forest.buckets(nodes, join.forest.prefix_length(nodes, join.threshold))
    )
    bucket_stats = buckets.groupBy(BUCKET_KEY).agg(
        F.min("node").alias("lowest"), count("*").alias("n_nodes")
    )
    shared_buckets = stage(bucket_stats.where("n_nodes > 1"))
    nodes_per_salt = compute_rows_per_salt(shared_buckets, "n_nodes")
    candidates = stage(
        join_group_aggregates(
            buckets, shared_buckets, BUCKET_KEY, "n_nodes", "node", nodes_per_salt
        )
    )
    node_texts = stage(
        join_with_texts(_assign_home_blocks(candidates, nodes, join), texts)
        .dropDuplicates(["doc"])
        .drop("doc")
    )

    def verify_blocks(blocks: DataFrame) -> DataFrame:
        assignments = stage(_visits(blocks, candidates, nodes_per_salt))
        return _verify_in_waves(
            node_texts, assignments, max(_total_bytes(nodes), join.min_wave_bytes), join
        )

    if (large_groups := node_texts.where("n_blocks > 1")).isEmpty():
        return verify_blocks(node_texts.withColumn("core", lit(NO_CORE).cast("long")))
    members = stage(_find_cores(large_groups, join))
    with_core = node_texts.select("node", "n_bytes", "home", "load").join(
        members.select("node", "core"), "node", "left"
    )
    blocks = stage(
        _assign_blocks(stage(with_core.fillna({"core": NO_CORE})), ["home", "core"])
    )
    return verify_blocks(blocks).union(_count_core_links(members))


def find_linked_documents(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Stage and return each linked document's key (``doc``), ``n_links`` and the key of its class ``leader``."""
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    digest = unhex(sha2("text", 256))
    paths = join.forest.paths(col("text"), join.shingle_words)
    signature_cols = {"digest": digest, "n_bytes": octet_length("text"), "paths": paths}
    signatures = stage(texts.withColumns(signature_cols).drop("text"))
    first_aggs = [first(name).alias(name) for name in ("n_bytes", "paths")]
    nodes = signatures.groupBy("digest").agg(
        _min_document_key("doc").alias("doc"), count("*").alias("copies"), *first_aggs
    )
    nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))

    links = stage(_compute_links(texts, nodes, join))
    components = connected_components(
        links.where("node != root").select("node", "root").toDF("a", "b")
    )
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    link_cols = {
        "n_links": zeroifnull("n_links") + col("copies") - 1,
        "component": coalesce("component", "node"),
    }
    members = stage(
        nodes.drop("paths")
        .join(link_counts, "node", "left")
        .withColumns(link_cols)
        .where("n_links > 0")
    )
    leaders = stage(
        members.groupBy("component").agg(
            _min_document_key("doc").alias("leader"), count("*").alias("n_nodes")
        )
    )
    classes = join_group_aggregates(members, leaders, ["component"], "n_nodes", "node")
    classes = stage(classes.select("digest", "copies", "n_links", "leader"))
    linked_docs = join_group_aggregates(
        signatures.select("doc", "digest"), classes, ["digest"], "copies", "doc"
    )
    return stage(linked_docs.select("doc", "n_links", "leader").distinct())


def assign_similarity_classes(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``kept`` to a DataFrame with ``doc_id`` and ``text`` columns.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold. Text is
    lowercased and split on whitespace. A text shorter than a shingle is treated as a single shingle, so null,
    empty and blank texts are linked only to each other. ``n_links`` is the number of other rows that a row is
    linked to, including duplicate texts and duplicate rows. A class is a connected component of the link graph.
    Its id is its lowest ``doc_id`` (null only if all its ids are null), and exactly one row with that id is kept.
    """
    leader = coalesce("leader", "doc")
    return restore_columns(
        pack_columns(docs, doc=document_key()).join(
            find_linked_documents(docs, join), "doc", "left"
        ),
        docs,
        class_id=leader["doc_id"],
        n_links=zeroifnull("n_links"),
        kept=(leader == col("doc")) & is_first_occurrence("doc"),
    )
