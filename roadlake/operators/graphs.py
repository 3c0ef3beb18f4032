"""Graphs built from sightings: convoys (connected components) and camera importance
(PageRank), computed as iterated joins and aggregates with checkpointed lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.ordered import previous_row

MICROS = 1_000_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an iteration's result in the session's checkpoint folder."""
    from roadlake.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def convoy_links(sightings: DataFrame, within_seconds: int = 60, block_seconds: int = 3600) -> DataFrame:
    """Undirected device links ``(a, b)`` with ``a < b`` from camera sightings.

    Two devices are linked when they pass the same camera within ``within_seconds``.
    Only consecutive sightings per camera (in time order) are paired: any two
    sightings within the limit are joined by a chain of consecutive ones that are
    each within it, so the connected components are the same as with all pairs, and
    a busy camera never produces a quadratic number of pairs.
    """
    s = sightings.select("cameraId", "deviceId", F.unix_micros("timestamp").alias("_t"))
    p = previous_row(s, ["cameraId"], ["_t", "deviceId"], ["_t", "deviceId"], width=block_seconds * MICROS)
    linked = p.where(F.col("prev_deviceId").isNotNull() & (F.col("prev_deviceId") != F.col("deviceId"))
                     & (F.col("_t") - F.col("prev__t") <= within_seconds * MICROS))
    return linked.select(F.least("deviceId", "prev_deviceId").alias("a"),
                         F.greatest("deviceId", "prev_deviceId").alias("b")).distinct()


def connected_components(links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``vertex, component`` (the smallest vertex id of its component).

    Each round every vertex takes the smallest label among itself and its neighbours,
    then jumps to its label's own label (pointer jumping), which shortens label chains
    geometrically, so long paths converge in about log(diameter) rounds rather than
    one round per hop.  Every round is a join and an aggregate, checkpointed; it stops
    when no label changes.
    """
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select(F.col("src").alias("vertex")).distinct().withColumn("label", F.col("vertex")))
    for _ in range(max_rounds):
        offers = edges.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), F.col("label").alias("offer"))
        hooked = labels.unionByName(offers.withColumnRenamed("offer", "label")).groupBy("vertex").agg(
            F.min("label").alias("label"))
        jumped = hooked.join(hooked.select(F.col("vertex").alias("label"), F.col("label").alias("_up")), "label",
                             "left").select("vertex", F.least("label", F.coalesce("_up", "label")).alias("label"))
        new = cut_lineage(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "vertex").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return labels.select("vertex", F.col("label").alias("component"))


def convoys(sightings: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Devices that share a convoy: ``deviceId, group_id, group_size``."""
    comp = connected_components(convoy_links(sightings, within_seconds))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("deviceId"),
                                                F.col("component").alias("group_id"), "group_size")


def transitions(sightings: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Weighted camera-to-camera edges ``src, dst, weight`` from each device's
    consecutive sightings (ordered by time, then id) at different cameras."""
    s = sightings.select("deviceId", "cameraId", "id", F.unix_micros("timestamp").alias("_t"))
    p = previous_row(s, ["deviceId"], ["_t", "id"], ["cameraId"], width=block_seconds * MICROS)
    moves = p.where(F.col("prev_cameraId").isNotNull() & (F.col("prev_cameraId") != F.col("cameraId")))
    return moves.groupBy(F.col("prev_cameraId").alias("src"), F.col("cameraId").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
             max_rounds: int = 500) -> DataFrame:
    """``node, rank``: the PageRank of a weighted directed graph by power iteration.

    Nodes are those on any edge; rank mass of nodes without out-edges is spread
    evenly; ranks sum to one.  Each round is one join and aggregate over the edges,
    checkpointed, plus one action that reads back two numbers (the largest change and
    the mass of nodes without out-edges); it stops when the change is below
    ``tolerance``.
    """
    edges = cut_lineage(edges)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = cut_lineage(nodes.join(out.select(F.col("src").alias("node"), F.lit(True).alias("_sends")),
                                    "node", "left").select("node", F.col("_sends").isNotNull().alias("_sends")))
    n = nodes.count()
    share = cut_lineage(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("w")))
    ranks = cut_lineage(nodes.select("node", "_sends", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("_sends")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        flow = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("_in"))
        new = nodes.join(flow, "node", "left").select(
            "node", "_sends",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("rank"))
        new = cut_lineage(new)
        stats = new.join(ranks.select("node", F.col("rank").alias("_old")), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("_sends"), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        ranks, dangling = new, stats["dangling"]
        if stats["delta"] is None or stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
    return ranks.select("node", "rank")
