"""Sewing lines into maximal chains where exactly two line ends meet.

Each line has two directed versions, forward and reversed. A version's successor is the
version of the line met at its exit end, when exactly two line ends share that point. The
successor graph has out-degree at most one, so each chain appears as two mirror paths (or
two mirror cycles for rings). The chain is taken in the direction of its lowest line; a ring
is broken just before that line. Positions along chains come from pointer doubling (list
ranking): each round halves the remaining distance, so a chain of k lines needs about
log2(k) rounds of joins on unique keys, with no chain gathered into one task until the final
concatenation of its points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.operators.components import component_labels
from transitnet.operators.ids import dense_index
from transitnet.session import materialize

MAX_ROUNDS = 64


def drop_repeated_points(lines: DataFrame, points: str = "points") -> DataFrame:
    """Remove consecutive repeated points and drop lines left with fewer than two points."""
    p = F.col(points)
    dedup = F.filter(p, lambda q, i: (i == 0) | (q != F.element_at(p, i)))
    return lines.withColumn(points, dedup).where(F.size(points) >= 2)


def _rank(succ: DataFrame) -> DataFrame:
    """(v, d, last): steps from v to the end of its path, and that end. succ: (v, s)."""
    state = succ.select(
        "v",
        F.col("s").alias("nxt"),
        F.when(F.col("s").isNotNull(), 1).otherwise(0).cast("long").alias("d"),
        F.coalesce("s", "v").alias("last"),
    )
    state = materialize(state)
    for _ in range(MAX_ROUNDS):
        if state.where(F.col("nxt").isNotNull()).limit(1).count() == 0:
            return state.select("v", "d", "last")
        t = state.select(
            F.col("v").alias("nxt"),
            F.col("nxt").alias("t_nxt"),
            F.col("d").alias("t_d"),
            F.col("last").alias("t_last"),
        )
        state = materialize(
            state.join(t, "nxt", "left").select(
                "v",
                F.col("t_nxt").alias("nxt"),
                (F.col("d") + F.coalesce("t_d", F.lit(0))).alias("d"),
                F.coalesce("t_last", "last").alias("last"),
            )
        )
    raise RuntimeError(f"list ranking did not finish in {MAX_ROUNDS} rounds")


def merge_lines(lines: DataFrame, key: str = "shape_id", points: str = "points") -> DataFrame:
    """line_id (lowest member key), n_lines, n_points, points for every maximal chain."""
    base = drop_repeated_points(lines.select(F.col(key).cast("string").alias("key"), F.col(points).alias("points")))
    base = dense_index(base, ["key"], "lid")
    base = materialize(base)
    first = F.try_element_at(F.col("points"), F.lit(1))
    last = F.try_element_at(F.col("points"), F.lit(-1))
    ends = base.select("lid", F.explode(F.array(
        F.struct(F.lit(0).alias("e"), first["x"].alias("x"), first["y"].alias("y")),
        F.struct(F.lit(1).alias("e"), last["x"].alias("x"), last["y"].alias("y")),
    )).alias("t")).select("lid", "t.e", "t.x", "t.y")
    joins = ends.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("deg"),
        F.min(F.struct("lid", "e")).alias("a"),
        F.max(F.struct("lid", "e")).alias("b"),
    ).where(F.col("deg") == 2).select("a", "b")
    joins = materialize(joins)
    half = joins.select(F.col("a.lid").alias("L"), F.col("a.e").alias("x"), F.col("b.lid").alias("M"), F.col("b.e").alias("em")).unionByName(
        joins.select(F.col("b.lid").alias("L"), F.col("b.e").alias("x"), F.col("a.lid").alias("M"), F.col("a.e").alias("em"))
    )
    # A version exits a line at its end (forward) or its start (reversed); it enters the next
    # line forward when it meets that line's start.
    succ_edges = half.select(
        (F.col("L") * 2 + F.when(F.col("x") == 1, 0).otherwise(1)).alias("v"),
        (F.col("M") * 2 + F.col("em")).alias("s"),
    )
    labels = component_labels(
        base.select(F.col("lid").alias("src"), F.col("lid").alias("dst")).unionByName(
            joins.select(F.col("a.lid").alias("src"), F.col("b.lid").alias("dst"))
        )
    ).select(F.col("node").alias("lid"), F.col("component").alias("root"))
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).alias("n_lines"))
    n_joins = joins.join(labels.withColumnRenamed("lid", "_l"), F.col("a.lid") == F.col("_l")).groupBy("root").agg(
        F.count(F.lit(1)).alias("n_joins")
    )
    comp = sizes.join(n_joins, "root", "left").select(
        "root", "n_lines", (F.coalesce("n_joins", F.lit(0)) == F.col("n_lines")).alias("ring")
    )
    versions = labels.select("lid", "root", F.explode(F.array(F.lit(0), F.lit(1))).alias("o")).select(
        (F.col("lid") * 2 + F.col("o")).alias("v"), "lid", "o", "root"
    )
    succ = versions.join(succ_edges, "v", "left").join(comp, "root")
    # Break rings just before the lowest line, in both directions.
    into_root = F.col("ring") & ((F.col("s") == F.col("root") * 2) | (F.col("s") == F.col("root") * 2 + 1))
    succ = succ.select("v", "lid", "o", "root", F.when(into_root, F.lit(None)).otherwise(F.col("s")).alias("s"))
    succ = materialize(succ)
    ranked = _rank(succ.select("v", "s")).join(succ.select("v", "lid", "o", "root"), "v")
    head_tail = ranked.where(F.col("v") == F.col("root") * 2).select("root", F.col("last").alias("chain_tail"))
    chain = ranked.join(head_tail, "root").where(F.col("last") == F.col("chain_tail"))
    length = chain.groupBy("root").agg(F.max("d").alias("dmax"))
    members = chain.join(length, "root").join(base.select("lid", "key", "points"), "lid").select(
        "root", "lid", "key", (F.col("dmax") - F.col("d")).alias("pos"),
        F.when(F.col("o") == 0, F.col("points")).otherwise(F.reverse("points")).alias("pts"),
    )
    trimmed = members.withColumn(
        "pts", F.when(F.col("pos") == 0, F.col("pts")).otherwise(F.slice("pts", 2, F.size("pts") - 1))
    )
    root_key = base.select(F.col("lid").alias("root"), F.col("key").alias("line_id"))
    merged = trimmed.groupBy("root").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("pos", "pts"))).alias("_parts"),
    ).select("root", "n_lines", F.flatten(F.transform("_parts", lambda p: p["pts"])).alias("points"))
    return merged.join(root_key, "root").select(
        "line_id", "n_lines", F.size("points").cast("int").alias("n_points"), "points"
    )
