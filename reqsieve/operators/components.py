"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from reqsieve.functions.draws import Draw
from reqsieve.operators.joins import ROWS_PER_SALT, join_salted
from reqsieve.storage.workspace import materialize


def _elect_leaders(edges: DataFrame, level: int, edges_per_salt: int) -> DataFrame:
    """Return each node's ``degree`` and ``leader``, the node within two hops that has the lowest random rank."""
    leader_agg = min_by(
        "leader", Draw.of(col("leader"), "contraction", level).bits
    ).alias("leader")
    directed_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "via")
    )
    candidates = directed_edges.select(
        "via", explode(array("via", "node")).alias("leader")
    )
    one_hop = materialize(
        candidates.groupBy("via").agg(leader_agg, (count("*") / 2).alias("degree"))
    )
    two_hop = join_salted(
        directed_edges, one_hop, ["via"], "degree", "node", edges_per_salt
    )
    return two_hop.groupBy("node").agg(leader_agg, count("*").alias("degree"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, edges_per_salt: int
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    edges = edges.withColumn("edge", xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        joined = join_salted(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            "degree",
            "edge",
            edges_per_salt,
        )
        edges = joined.drop(endpoint, "degree").withColumnRenamed("leader", endpoint)
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _propagate_components(
    leaders: DataFrame, components: DataFrame, edges_per_salt: int
) -> DataFrame:
    """Propagate component ids from one level's leaders to the nodes assigned to them."""
    groups = (
        leaders.groupBy("leader")
        .count()
        .join(components.toDF("leader", "component"), "leader", "left")
    )
    joined = join_salted(
        leaders, materialize(groups), ["leader"], "count", "node", edges_per_salt
    )
    return joined.select("node", coalesce("component", "leader").alias("component"))


def connected_components(
    edges: DataFrame, edges_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected edges ``a, b``.

    A component is identified by the id of one of its members. Each level merges nodes into a random nearby leader,
    until no edges remain. This shrinks any graph by a constant factor, so long chains need only logarithmically many
    levels, and a star needs one. To handle skew, a node with more than ``edges_per_salt`` edges or assigned nodes is
    salted in every join.
    """
    edges, levels = materialize(edges), []
    while not levels or not edges.isEmpty():
        levels.append(materialize(_elect_leaders(edges, len(levels), edges_per_salt)))
        edges = materialize(_contract_edges(edges, levels[-1], edges_per_salt))
    components = levels.pop().select("node", col("leader").alias("component"))
    for leaders in reversed(levels):
        components = _propagate_components(leaders, components, edges_per_salt)
    return components
