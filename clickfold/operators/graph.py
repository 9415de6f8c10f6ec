"""Iterative graph algorithms as repeated joins and grouped aggregations.

Each iteration is a distributed join of the edge list with the current node
values followed by a grouped aggregation; only convergence figures (a few
numbers) reach Spark's driver. Node values are cut from their lineage with
``checkpoint()`` (written to the session's checkpoint folder, so a lost
executor does not force a replay of every earlier iteration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.sources.scratch import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an undirected graph given as links.

    ``component`` is the least node that can be reached. Alternates two steps
    until nothing changes: every node passes the least node it knows to its
    greater neighbours, then to its smaller ones. Chains shorten by half each
    round, so a path of n nodes takes about log n rounds. Links with a null end
    are ignored; a link from a node to itself makes it a component.
    """
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("near")).dropna()
    ends = stored(
        ends.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
        .distinct(),
        "links",
    )
    loops = ends.where(F.col("node") == F.col("near")).select("node", F.col("near").alias("component"))
    tree, state = ends.where(F.col("node") != F.col("near")), None
    while True:
        both = tree.unionByName(tree.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        upward = (
            both.join(least, "node")
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
            .distinct()
        )
        least = upward.groupBy("node").agg(F.min("near").alias("least"))
        downward = upward.join(least, "node").where(F.col("near") != F.col("least"))
        tree = stored(
            downward.select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(least.withColumnRenamed("least", "near"))
            .distinct(),
            "links",
        )
        before, state = state, tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            break
    members = tree.select("node", F.col("near").alias("component"))
    heads = tree.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return members.unionByName(heads).unionByName(loops).groupBy("node").agg(
        F.min("component").alias("component")
    )


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """PageRank over weighted directed edges, summing to 1.

    rank(p) = (1-d)/N + d * (sum over in-edges a->p of rank(a) w(a,p)/W(a)
    + mass of pages without out-edges / N). Iterates until the total absolute
    change falls below ``tolerance``. Returns (node, rank).
    """
    nodes = (
        edges.select(F.col(src).alias("node"))
        .union(edges.select(F.col(dst).alias("node")))
        .distinct()
    )
    out_weight = edges.groupBy(F.col(src).alias("node")).agg(F.sum(weight).alias("_out"))
    nodes = (
        nodes.join(out_weight, "node", "left")
        .select("node", (F.coalesce(F.col("_out"), F.lit(0)) <= 0).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    share = (
        edges.join(out_weight.withColumnRenamed("node", src), src)
        .select(src, dst, (F.col(weight) / F.col("_out")).alias("_share"))
        .checkpoint()
    )
    rank = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling_mass = rank.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).collect()[0][0] or 0.0
    while True:
        contrib = (
            share.join(rank.select(F.col("node").alias(src), "rank"), src)
            .groupBy(F.col(dst).alias("node"))
            .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
        )
        new = nodes.join(contrib, "node", "left").select(
            "node",
            "dangling",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling_mass / n))
            ).alias("rank"),
        ).checkpoint()
        stats = (
            new.join(rank.select("node", F.col("rank").alias("_old")), "node")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("_old"))),
                F.sum(F.when(F.col("dangling"), F.col("rank"))),
            )
            .collect()[0]
        )
        rank = new
        dangling_mass = stats[1] or 0.0
        if (stats[0] or 0.0) < tolerance:
            break
    return rank.select("node", "rank")
