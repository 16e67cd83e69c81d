"""Connected components by alternating large-star and small-star rounds.

The method of Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014)
converges in a logarithmic number of rounds even on long chains, where label propagation
would need as many rounds as the chain is long. Each round is a grouped minimum and a join
on the node id, with map-side partial aggregation, and the edge table is checkpointed
between rounds so lineage stays short.

Before the rounds, each range of edges is contracted inside its own task: every task links each
node to the lowest node it reaches within the task, its root (a vectorised union-find). Only
roots that share a node with another task still have to be joined up, so the rounds work on
those alone, however many nodes hang on them. If they fit in one task, a last contraction there
takes the place of all rounds. Otherwise every round starts with a contraction over ranges of
node ids, which collapses the stars that the previous round left in one range. A task holds one
range partition, never a whole component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitnet.session import materialize

MAX_ROUNDS = 200
# Up to so many edges are joined up in one task, and so many labels are sent to all tasks.
FEW_EDGES = 1_000_000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    to_min = nb.join(m, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    centre = m.select("u", F.col("m").alias("v"))
    return to_min.unionByName(centre).distinct()


def _local_minimum_labels(u: np.ndarray, v: np.ndarray):
    """(nodes, label index) where each node's label is the lowest node it reaches via (u, v)."""
    nodes, inv = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = inv[: len(u)], inv[len(u):]
    # Nodes are sorted, so the lowest index is the lowest id. Labels only move down to the
    # index of a node in the same component; the fixed point gives every node its minimum.
    lab = np.arange(len(nodes))
    while True:
        m = np.minimum(lab[a], lab[b])
        new = lab.copy()
        # Lower the labels' own nodes too, so that whole chains move at once.
        for at in (a, b, lab[a], lab[b]):
            np.minimum.at(new, at, m)
        new = new[new]
        if np.array_equal(new, lab):
            return nodes, lab
        lab = new


def _contract_partition(batches, with_roots):
    frames = [f for f in batches if len(f)]
    if not frames:
        return
    e = pd.concat(frames, ignore_index=True)
    nodes, lab = _local_minimum_labels(e["u"].to_numpy(), e["v"].to_numpy())
    moved = with_roots | (lab != np.arange(len(nodes)))
    yield pd.DataFrame({"u": nodes[moved], "v": nodes[lab[moved]]})


def local_stars(
    edges: DataFrame, locality: str = "u", num_partitions: int | None = None, with_roots: bool = False
) -> DataFrame:
    """Edges (u > v) replaced by per-task stars (node, lowest node it reaches in the task).

    Edges are range-partitioned on ``locality`` (ties broken by u), so each task holds a
    balanced, contiguous range of it even when one value is very common. A task keeps its
    whole partition in memory (two longs per edge), so ``num_partitions`` (by default
    ``spark.sql.shuffle.partitions``) should grow with the edge count.
    ``with_roots`` adds a row for each lowest node itself.
    """
    parts = num_partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        edges.repartitionByRange(parts, locality, "u")
        .select("u", "v")
        .mapInPandas(partial(_contract_partition, with_roots=with_roots), "u long, v long")
    )


def _signature(edges: DataFrame):
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def _join_up(e: DataFrame) -> DataFrame:
    """Edges (u > v) replaced by one from every node to the lowest node of its component, which has none."""
    last = _signature(e)
    if last[0] <= FEW_EDGES:
        return materialize(local_stars(e, num_partitions=1))
    for _ in range(MAX_ROUNDS):
        e = materialize(_small_star(_large_star(local_stars(e))))
        sig = _signature(e)
        if sig == last:
            return e
        last = sig
    raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")


def component_labels(
    edges: DataFrame, src: str = "src", dst: str = "dst", locality: str | None = None
) -> DataFrame:
    """(node, component) for every node of an edge: the lowest node id reachable from it.

    Node ids must be non-null integers; self-loops are allowed and ignored. Nodes with no
    edges are not listed. ``locality`` names an optional column that places edges of one
    neighbourhood together (for example a Z-order key of their position); the per-task
    contraction then collapses whole neighbourhoods. Without it, node id ranges are used.
    """
    loc = [F.col(locality).alias("_loc")] if locality else []
    e = edges.select(F.col(src).cast("long").alias("u"), F.col(dst).cast("long").alias("v"), *loc)
    e = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), *(["_loc"] if locality else []))
    stars = local_stars(e, "_loc" if locality else "u", with_roots=True)
    # A node has one row for each task that holds some of its edges.
    way = Window.partitionBy("u").orderBy("v")
    held = materialize(stars.select("u", "v", F.first("v").over(way).alias("root"), F.row_number().over(way).alias("_n")))
    apart = held.where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
    joined = _join_up(materialize(apart)).select(F.col("u").alias("root"), F.col("v").alias("component"))
    if joined.count() <= FEW_EDGES:
        joined = F.broadcast(joined)
    return held.where("_n = 1").select(F.col("u").alias("node"), "root").join(joined, "root", "left").select(
        "node", F.coalesce("component", "root").alias("component")
    )
