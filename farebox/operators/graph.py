"""Graph algorithms as iterated joins and aggregations.

Both run a driver-side loop over rounds; each round is a distributed join
plus aggregation, and the state is checkpointed every round to the shared
checkpoint folder so the lineage (and a recomputation after a lost executor)
stays one round long.  The loop ends when a round changes nothing; the
driver only sees a row count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node each node can reach: (node, component) for every node of an edge.

    Alternates two steps that keep all connections: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.  A
    chain shrinks by a constant factor per round, so the rounds grow with the
    logarithm of the longest path.  NULL nodes and self-loops are left out.
    """
    def towards_least(links: DataFrame) -> DataFrame:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        return links.join(least, "a")

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = _cut(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    before = None
    while before != (now := state(links)):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = towards_least(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        links = _cut(towards_least(larger).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")).select("link.*").where("a > b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def components_via_keys(members: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Connected components of nodes linked by sharing a key.

    ``members`` holds (node, key) pairs.  Returns (node, component) for every
    node in ``members``, where component is the smallest node id reachable.
    Each key links its members to the smallest of them, so a key shared by many
    nodes costs one link per node and not all pairs between them.
    """
    members = _cut(members.select(node, key).distinct())
    least = members.groupBy(key).agg(F.min(node).alias("least"))
    found = connected_components(members.join(least, key).select(node, "least"), node, "least")
    return (members.select(node).distinct().join(
        found.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("component", node).alias("component")))


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from each node to every node it can reach (src != dst).

    Breadth-first from all sources at once: each round extends the newest
    frontier by one edge and keeps only pairs not reached before.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct()
    reached = _cut(e.select(F.col("a").alias("src"), F.col("b").alias("dst"),
                            F.lit(1).alias("hops")))
    frontier = reached
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = (frontier.join(e, frontier["dst"] == e["a"])
                .select("src", F.col("b").alias("dst")).where("src <> dst").distinct()
                .join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
                .withColumn("hops", F.lit(hops)))
        step = _cut(step)
        # A union of checkpointed steps: its lineage stays one level deep.
        reached = reached.unionByName(step)
        frontier = step
    return reached
