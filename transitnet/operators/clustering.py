"""Density clustering of points (DBSCAN) and nodes at cluster means.

Points are first collapsed to distinct locations with a multiplicity, which are dealt by area together with
those around it. Each task counts the neighbours of its locations and joins up what lies within reach, so that
only one edge per location leaves it; the distributed component search then merges the areas.

On a grid whose cell diagonal is shorter than ``eps`` (side 0.7 eps), all locations in one cell are neighbours.
Only locations in different cells, at most two cells apart (three cells apart is more than 1.4 eps), are
compared pairwise. Clusters are the connected components of core locations; a border location joins the
lowest-labelled adjacent cluster, and the rest is noise with a null label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.operators.components import _local_minimum_labels, component_labels
from transitnet.operators.spatial import deal_by_area, ranges
from transitnet.session import materialize

CELL_FACTOR = 0.7
CELL_ROW = 1 << 32
# The cell offsets of a 5 x 5 block that come after (0, 0) in (dx, dy) order.
HALF_BLOCK = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if (i, j) > (0, 0)]
# Pairs compared at a time.
PAIRS = 1 << 21


def _pairs(x: np.ndarray, y: np.ndarray, key: np.ndarray, eps: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``eps`` that lie in different cells, some at a time; ``key`` is sorted."""
    cells, first, count = np.unique(key, return_index=True, return_counts=True)
    for i, j in HALF_BLOCK if len(cells) else []:
        step = i * CELL_ROW + j
        at = np.minimum(np.searchsorted(cells, cells + step), len(cells) - 1)
        met = cells[at] == cells + step
        at, size = at[met], count[met]
        left, start, width = ranges(first[met], size), np.repeat(first[at], size), np.repeat(count[at], size)
        parts = np.flatnonzero(np.diff(np.cumsum(width) // PAIRS)) + 1
        for one, begin, n in zip(*(np.split(v, parts) for v in (left, start, width)), strict=True):
            a, b = np.repeat(one, n), ranges(begin, n)
            dx, dy = x[a] - x[b], y[a] - y[b]
            near = dx * dx + dy * dy <= eps * eps
            yield a[near], b[near]


def _edges_of_areas(batches: Iterator[pa.RecordBatch], eps: float, min_points: int) -> Iterator[pa.RecordBatch]:
    """An edge from each core location to the lowest one it reaches here, and from border locations to clusters."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return
    # A location may have come for several areas.
    places = pa.Table.from_batches(found).group_by(["lid", "x", "y", "n"]).aggregate([("own", "max"), ("inner", "max")])
    lid, x, y, n, own, inner = (places.column(c).to_numpy() for c in ("lid", "x", "y", "n", "own_max", "inner_max"))
    size = eps * CELL_FACTOR
    key = np.floor(x / size).astype(np.int64) * CELL_ROW + np.floor(y / size).astype(np.int64)
    order = np.lexsort((lid, key))
    lid, x, y, n, own, inner, key = (v[order] for v in (lid, x, y, n, own, inner, key))
    cells, at = np.unique(key, return_inverse=True)
    around = np.bincount(at, n)[at]
    for a, b in _pairs(x, y, key, eps):
        around += np.bincount(a, n[b], len(n)) + np.bincount(b, n[a], len(n))
    # All neighbours of the inner locations are here; those farther out only count as neighbours.
    core = inner & (around >= min_points)
    border = own & ~core
    lowest = np.full(len(cells), -1)
    lowest[at[core][::-1]] = np.flatnonzero(core)[::-1]
    joined, beside = [np.column_stack([lowest[at[core]], np.flatnonzero(core)])], [np.column_stack([np.flatnonzero(border), lowest[at[border]]])]
    for a, b in _pairs(x, y, key, eps):
        both = core[a] & core[b]
        joined.append(np.unique(np.column_stack([lowest[at[a[both]]], lowest[at[b[both]]]]), axis=0))
        for one, other in ((a, b), (b, a)):
            meets = border[one] & core[other]
            beside.append(np.unique(np.column_stack([one[meets], lowest[at[other[meets]]]]), axis=0))
    u, v = lid[np.concatenate(joined)].T
    nodes, label = _local_minimum_labels(u, v)
    edges = np.concatenate(beside)
    edges = np.unique(edges[edges[:, 1] >= 0], axis=0)
    columns = [np.concatenate([nodes, lid[edges[:, 0]]]), np.concatenate([nodes[label], lid[edges[:, 1]]]), np.arange(len(nodes) + len(edges)) < len(nodes)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["src", "dst", "core"])


def cluster_points(points: DataFrame, id_col: str = "endpoint_id", eps: float = 1.0, min_points: int = 2) -> DataFrame:
    """(id_col, cluster_id): cluster_id is the lowest id in the cluster, null for noise.

    A task holds one shuffle partition of locations.
    """
    locs = points.groupBy("x", "y").agg(F.min(id_col).cast("long").alias("lid"), F.count(F.lit(1)).alias("n"))
    dealt = deal_by_area(locs, F.col("x"), F.col("y"), 2 * eps, eps)
    found = partial(_edges_of_areas, eps=eps, min_points=min_points)
    edges = materialize(dealt.mapInArrow(found, "src long, dst long, core boolean"))
    comp = component_labels(edges.where("core")).select(F.col("node").alias("lid"), F.col("component").alias("cluster"))
    border = edges.where("not core").join(comp.withColumnRenamed("lid", "dst"), "dst").groupBy(F.col("src").alias("lid")).agg(
        F.min("cluster").alias("cluster")
    )
    located = points.select(id_col, "x", "y").join(locs.select("x", "y", "lid"), ["x", "y"])
    return located.join(comp.unionByName(border), "lid", "left").select(id_col, F.col("cluster").alias("cluster_id"))


def collapse_nodes_cluster(points: DataFrame, labels: DataFrame, id_col: str = "endpoint_id") -> DataFrame:
    """One node per cluster and per noise point, at the exact mean of its members.

    Means are summed as decimals, so they do not depend on the order of summation.
    """
    j = points.select(id_col, "x", "y").join(labels, id_col)
    key = F.coalesce("cluster_id", id_col)
    dec = "decimal(30,12)"
    return j.groupBy(key.alias("node_id")).agg(
        (F.sum(F.col("x").cast(dec)) / F.count(F.lit(1))).cast("double").alias("x"),
        (F.sum(F.col("y").cast(dec)) / F.count(F.lit(1))).cast("double").alias("y"),
        F.sort_array(F.collect_list(id_col)).alias("endpoint_ids"),
    ).select("node_id", "x", "y", "endpoint_ids")
