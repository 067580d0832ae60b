"""Connected components with the large-star / small-star algorithm.

``smallest_reachable`` takes edges between numeric ids. ``connected_components``
takes a bipartite graph: its left nodes carry a numeric id (a port code); right
nodes (names) get ids above every possible left id, so the smallest id of any
component containing a left node is a left id. The edge list is rewritten by
alternating two distributed steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014):

* large-star: every node links its larger neighbours to the smallest id in
  its neighbourhood;
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Each is one window over the edge list, so an edge is shuffled and sorted but never
joined: nothing is collected to be broadcast, however many edges there are. The
number of edges never grows, and the rounds needed grow with the logarithm of the
component size, not with its diameter. Rounds stop once the edges form a star
forest (every child has one parent, no parent is a child): then every node points at
its component's smallest id. Edges are checkpointed every round so lineage stays
one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.session import checkpoint_root

RIGHT_ID_BASE = 1 << 62


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _smallest_neighbour():
    return F.min("v").over(Window.partitionBy("u"))


def _large_star(e: DataFrame) -> DataFrame:
    linked = _both_ways(e).withColumn("m", F.least(F.col("u"), _smallest_neighbour()))
    return linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """``e`` holds each edge with its larger end as ``u``, as ``_large_star`` and ``_canonical`` return them."""
    linked = e.withColumn("m", _smallest_neighbour())
    return linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v")).distinct()


def _canonical(e: DataFrame) -> DataFrame:
    return e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every child has one parent and no parent is a child: the components are final."""
    ends = e.select(F.explode(F.array(F.struct(F.col("u").alias("x"), F.lit(1).alias("child")),
                                      F.struct(F.col("v").alias("x"), F.lit(0).alias("child")))).alias("end")).select("end.*")
    roles = ends.groupBy("x").agg(F.sum("child").alias("parents"), F.min("child").alias("child"))
    return roles.where("parents > 1 or (parents = 1 and child = 0)").isEmpty()


def smallest_reachable(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Return ``(u, component_id)``: the smallest id each node of the edges ``(u, v)`` reaches.

    Both columns are longs. A node without any edge to another one is not returned.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.where(F.col("u") != F.col("v")).transform(_canonical).checkpoint()
    rounds = 0
    while not _is_star_forest(e):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        e = _small_star(_large_star(e)).checkpoint()
        rounds += 1
    # At the fixed point each edge joins a node to its component's smallest id.
    return _both_ways(e).groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component_id"))


def connected_components(edges: DataFrame, left: str, right: str, max_rounds: int = 64) -> DataFrame:
    """Return ``(left, component_id)`` for every left node; the id is the component's smallest left id."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    pairs = edges.select(F.col(left).cast("long").alias("_l"), F.col(right).alias("_r")).distinct()
    right_ids = (pairs.select("_r").distinct()
                 .withColumn("_rid", F.lit(RIGHT_ID_BASE) + F.monotonically_increasing_id())
                 .checkpoint())
    label = smallest_reachable(pairs.join(right_ids, "_r").select(F.col("_l").alias("u"), F.col("_rid").alias("v")),
                               max_rounds)
    lefts = pairs.select(F.col("_l").alias("u")).distinct()
    return (lefts.join(label, "u", "left")
            .select(F.col("u").alias(left), F.coalesce("component_id", "u").alias("component_id")))
