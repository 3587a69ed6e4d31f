"""Graph algorithms on edge DataFrames, iterated as Spark jobs: connected components and
weighted PageRank.

Each iteration is a join plus an aggregate over edge and vertex DataFrames; lineage is cut
with reliable checkpoints in the session's checkpoint folder, so a lost executor recomputes
at most one iteration and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.session import checkpoint_dir, remove_written, written


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node of the connected component.

    Links are rewired until every component is a star around its smallest node. A round has two
    halves. First each node passes its larger neighbours on to the smallest node it knows; then it
    does the same with its smaller neighbours and itself. Neither half breaks a component apart, and
    paths shrink by a constant factor at least, so long chains take few rounds. The loop ends when a
    round changes nothing. Nodes linked only to themselves are their own component; links with a null
    end are ignored. Undirected: each edge is used in both directions.
    """
    spark = edges.sparkSession
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links, path = written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = links.where("a = b").select(F.col("a").alias("node"))
    first_path, state = path, None
    links = links.where("a != b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # (larger neighbour, smallest node known); a link whose larger end is the neighbour.
        links = links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(nearest, "a").select(
            F.col("larger").alias("a"), F.col("root").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("root"))
        passed_on = links.join(nearest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = passed_on.unionByName(nearest.withColumnRenamed("root", "b")).distinct()
        links, new_path = written(links, "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                                         F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if path != first_path:
            remove_written(spark, path)
        path = new_path
        if state == before:
            break
    labelled = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = labelled.select("component").unionByName(alone.select(F.col("node").alias("component"))).distinct()
    known = labelled.select("node")
    return labelled.unionByName(
        roots.join(known, F.col("component") == F.col("node"), "left_anti")
        .select(F.col("component").alias("node"), "component"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-9, max_iterations: int = 300) -> DataFrame:
    """(node, rank) by weighted PageRank over the nodes on `edges`.

    Out-weights are normalised per node; the rank held by nodes without out-edges is spread
    evenly over all nodes; ranks sum to 1. Iterates until the L1 change between two iterations
    is below `tolerance`. Every iteration checkpoints its ranks (the ranks feed two branches of
    the next step, so an uncut plan would double in size each round), then one aggregate over
    the checkpoint measures both the change and the next dangling mass.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    w = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.sum(weight).cast("double").alias("w")
    )
    out_weight = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = w.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    links = links.checkpoint(eager=True)
    nodes = (
        w.select(F.col("src").alias("node")).union(w.select(F.col("dst").alias("node"))).distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        stepped = ranks.select("node", "dangling", F.col("rank").alias("old")).join(contrib, "node", "left").select(
            "node", "dangling", "old",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
        )
        stepped = stepped.checkpoint(eager=True)
        stats = stepped.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        ).first()
        ranks, dangling_mass = stepped.select("node", "dangling", "rank"), stats["dangling_mass"]
        if stats["delta"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank still moves by {stats['delta']} after {max_iterations} iterations")
