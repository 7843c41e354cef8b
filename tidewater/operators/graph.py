"""Graph distances by frontier expansion, and groups of linked vertices, over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hop_distances(edges: DataFrame, source: object, max_hops: int = 10, src: str = "src", dst: str = "dst",
                  checkpoint_every: int = 3) -> DataFrame:
    """Fewest directed hops from ``source`` to every vertex reachable within ``max_hops``
    (weight 1 per edge), including the source at distance 0.

    Each round joins only the newest frontier with the edges and keeps vertices not
    reached before, so work per round is proportional to the frontier's out-edges. The
    edges are partitioned by ``src`` once and kept, so rounds reuse that partitioning;
    the reached set is checkpointed every few rounds to keep the plan short."""
    spark = edges.sparkSession
    links = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).distinct().repartition("_src").persist()
    reached = spark.createDataFrame([(source, 0)], f"vertex {edges.schema[src].dataType.simpleString()}, distance int")
    frontier = reached.select("vertex")
    cached = [links]
    for hop in range(1, max_hops + 1):
        step = frontier.join(links, frontier.vertex == links._src).select(F.col("_dst").alias("vertex")).distinct()
        fresh = step.join(reached.select("vertex"), "vertex", "left_anti").cache()
        cached.append(fresh)
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh.withColumn("distance", F.lit(hop)))
        if hop % checkpoint_every == 0:
            reached = reached.checkpoint()
        frontier = fresh
    reached = reached.checkpoint()
    for df in cached:
        df.unpersist()
    return reached


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex`` and ``leader``, the smallest vertex it is linked to directly or through others,
    for every vertex of ``links`` (undirected).

    In each round a vertex takes the smallest leader among its neighbours and then that leader's
    own leader, so long chains shorten quickly. Only the number of changes reaches the driver."""
    ways = links.select(F.col(a).alias("vertex"), F.col(b).alias("other"))
    ways = ways.union(ways.select("other", "vertex")).distinct().checkpoint()
    leaders = ways.groupBy("vertex").agg(F.min("other").alias("_m")).select("vertex", F.least("vertex", "_m").alias("leader")).checkpoint()
    while True:
        known = leaders.withColumnsRenamed({"vertex": "other", "leader": "_theirs"})
        near = ways.join(known, "other").groupBy("vertex").agg(F.min("_theirs").alias("_near"))
        moved = leaders.join(near, "vertex").withColumn("_next", F.least("leader", "_near"))
        further = known.withColumnsRenamed({"other": "_next", "_theirs": "_far"})
        moved = moved.join(further, "_next").select("vertex", F.least("_next", "_far").alias("leader"), (F.least("_next", "_far") < F.col("leader")).alias("_changed"))
        moved = moved.checkpoint()
        leaders = moved.select("vertex", "leader")
        if moved.where("_changed").isEmpty():
            return leaders
