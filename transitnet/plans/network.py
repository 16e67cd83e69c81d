"""The network build: shape points to deduplicated road links, stage by stage.

    points -> lines
           -> raw_links -> distinct_links -> midpoints -> links (near-duplicate survivors)
           -> endpoints -> incidence -> nodes -> node_links -> segments -> road_links

``NetworkBuild`` exposes each stage as a lazily built, memoized table. A stage is written
through the ``StageStore`` and read back, which cuts lineage, lets users inspect
intermediate tables, and lets an interrupted build resume: stages completed for the same
input and options are reused, unfinished ones are redone.

A stage is keyed by the input and only the options it depends on (``stage_options``), so
builds over one input that differ in a later choice, such as the cut method or the node
mode, share every stage before that choice instead of recomputing it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitnet.operators import lines as L
from transitnet.operators import links as LK
from transitnet.operators import topology as TP
from transitnet.operators.geometry_build import project_shapes, project_stops
from transitnet.operators.ids import dense_index
from transitnet.operators.service import shapes_over_links
from transitnet.plans.stages import StageStore, content_fingerprint
from transitnet.session import materialize
from transitnet.sources.feed import quarantine_feed_rows, read_feed
from transitnet.sources.versions import publish

# The stage tables a build writes for inspection, in build order.
STAGES = [
    "lines",
    "raw_links",
    "distinct_links",
    "midpoints",
    "links",
    "endpoints",
    "incidence",
    "nodes",
    "road_links",
]


@dataclass(frozen=True)
class NetworkOptions:
    near_distance: float = 0.5
    snap_tolerance: float = 0.4
    node_mode: str = "exact"  # or "cluster"
    cut: str = "nearest"  # or "along"
    eps: float = 1.0
    min_points: int = 2
    source_srid: int = 4326
    srid: int = 32618
    cell_size: float = 32.0

    def __post_init__(self):
        if self.node_mode not in ("exact", "cluster"):
            raise ValueError(f"node_mode must be 'exact' or 'cluster', not {self.node_mode!r}")
        if self.cut not in ("nearest", "along"):
            raise ValueError(f"cut must be 'nearest' or 'along', not {self.cut!r}")


FEW_DROPPED = 1_000_000

# Options each stage depends on, directly or through the stages it reads.
_GEOMETRY = ("source_srid", "srid")
_LINKS = _GEOMETRY + ("near_distance",)
_INCIDENCE = _LINKS + ("snap_tolerance", "cell_size")
_CLUSTERS = _LINKS + ("eps", "min_points")


def stage_options(stage: str, opts: NetworkOptions) -> tuple[str, ...]:
    """Names of the options a stage's rows depend on."""
    node = ("node_mode",) + (("eps", "min_points") if opts.node_mode == "cluster" else ())
    if stage in ("lines", "raw_links", "distinct_links", "midpoints", "merged_lines"):
        return _GEOMETRY
    if stage in ("links", "endpoints"):
        return _LINKS
    if stage == "incidence":
        return _INCIDENCE
    if stage == "endpoint_clusters":
        return _CLUSTERS
    if stage == "nodes":
        return _LINKS + node
    if stage in ("node_links", "dropped_links"):
        return _INCIDENCE + node
    return _INCIDENCE + node + ("cut",)


def stage_variant(stage: str, opts: NetworkOptions) -> str:
    """A short folder name for the stage's option values."""
    text = "|".join(f"{k}={getattr(opts, k)!r}" for k in stage_options(stage, opts))
    return "v" + hashlib.sha1(text.encode()).hexdigest()[:10]


def number_raw_links(chopped: DataFrame, key: str) -> DataFrame:
    """Dense link ids from 0 by (key, pos), unless the links have them; the ids decide near-duplicate survivors."""
    numbered = chopped if "link_id" in chopped.columns else dense_index(chopped, [key, "pos"], "link_id")
    return numbered.select(
        "link_id", F.col(key).cast("string").alias("shape_id"), "pos", "x1", "y1", "x2", "y2"
    )


class NetworkBuild:
    """A restartable network build over one input, with every stage as a memoized table.

    ``source`` is the input DataFrame (fingerprinted for reuse). For shape input, ``points``
    are the projected points; other inputs supply ``raw_links`` directly, a function that
    returns chopped links with key column ``shape_id`` and ``pos``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: DataFrame,
        output_root: str,
        opts: NetworkOptions | None = None,
        reuse: bool = True,
        chopped: Callable[[], DataFrame] | None = None,
        tag: str = "shapes",
    ):
        self.spark = spark
        self.source = source
        self.opts = opts or NetworkOptions()
        fingerprint = f"{tag}|{content_fingerprint(source)}"
        self.store = StageStore(spark, output_root, fingerprint, reuse=reuse)
        self._chopped = chopped
        self._memo: dict[str, DataFrame] = {}

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self.store.stage(name, build, stage_variant(name, self.opts))
        return self._memo[name]

    def _lazy(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # -- lines and links ---------------------------------------------------------------
    def points(self) -> DataFrame:
        return self._lazy(
            "points",
            lambda: project_shapes(self.source, self.opts.source_srid, self.opts.srid).where(
                F.col("shape_pt_sequence").isNotNull()
            ),
        )

    def lines(self) -> DataFrame:
        return self._stage("lines", lambda: L.build_lines(self.points()))

    def raw_links(self) -> DataFrame:
        def build():
            chopped = (
                self._chopped()
                if self._chopped
                else L.chop_point_rows(self.points(), number="link_id")
            )
            return number_raw_links(chopped, "shape_id")

        return self._stage("raw_links", build)

    def distinct_links(self) -> DataFrame:
        return self._stage("distinct_links", lambda: LK.distinct_links(self.raw_links()))

    def midpoints(self) -> DataFrame:
        return self._stage("midpoints", lambda: LK.link_midpoints(self.distinct_links()))

    def links(self) -> DataFrame:
        return self._stage(
            "links", lambda: LK.drop_near_duplicates(self.distinct_links(), self.opts.near_distance)
        )

    # -- nodes -------------------------------------------------------------------------
    def endpoints(self) -> DataFrame:
        return self._stage("endpoints", lambda: TP.link_endpoints(self.links()))

    def _marked_incidence(self) -> DataFrame:
        def build():
            exact = self.nodes() if self.opts.node_mode == "exact" else TP.collapse_nodes_exact(self.endpoints())
            return TP.points_near_links(exact, self.links(), self.opts.snap_tolerance, self.opts.cell_size)

        return self._stage("incidence", build)

    def incidence(self) -> DataFrame:
        return self._marked_incidence().select("endpoint_id", "link_id", "distance")

    def endpoint_clusters(self) -> DataFrame:
        from transitnet.operators.clustering import cluster_points

        return self._stage(
            "endpoint_clusters",
            lambda: cluster_points(self.endpoints(), "endpoint_id", self.opts.eps, self.opts.min_points),
        )

    def nodes(self) -> DataFrame:
        if self.opts.node_mode == "exact":
            return self._stage("nodes", lambda: TP.collapse_nodes_exact(self.endpoints()))
        from transitnet.operators.clustering import collapse_nodes_cluster

        return self._stage(
            "nodes", lambda: collapse_nodes_cluster(self.endpoints(), self.endpoint_clusters())
        )

    def endpoint_nodes(self) -> DataFrame:
        if self.opts.node_mode == "exact":
            return self._lazy("endpoint_nodes", lambda: TP.endpoint_nodes_exact(self.endpoints()))
        return self._lazy(
            "endpoint_nodes",
            lambda: self.endpoint_clusters().select(
                "endpoint_id", F.coalesce("cluster_id", "endpoint_id").alias("node_id")
            ),
        )

    def node_links(self) -> DataFrame:
        if self.opts.node_mode == "exact":
            return self._stage("node_links", lambda: TP.node_links_exact(self.nodes(), self._marked_incidence()))
        return self._stage("node_links", lambda: TP.node_links(self.endpoint_nodes(), self.incidence()))

    def classes(self) -> DataFrame:
        return self._lazy(
            "link_classes", lambda: TP.classify_links(TP.link_node_counts(self.node_links()))
        )

    def dropped_links(self) -> DataFrame:
        def build():
            dropped = materialize(self.classes().where(F.col("action") == "drop"))
            # Mostly few links are dropped, and then the others need not be shuffled to find them.
            few = dropped.count() <= FEW_DROPPED
            return self.links().join(F.broadcast(dropped) if few else dropped, "link_id").select(
                "link_id", "n_nodes", "x1", "y1", "x2", "y2"
            )

        return self._stage("dropped_links", build)

    # -- segments ----------------------------------------------------------------------
    def segments(self) -> DataFrame:
        def build():
            if self.opts.cut == "nearest":
                return TP.cut_links_nearest(self.node_links(), self.nodes())
            return TP.cut_links_along(self.node_links(), self.nodes(), self.links())

        return self._lazy("segments", build)

    def labelled(self) -> DataFrame:
        return self._lazy("labelled", lambda: TP.label_segments(self.segments(), self.classes()))

    def unique_segments(self) -> DataFrame:
        return self._stage("unique_segments", lambda: TP.distinct_segments(self.labelled()))

    def road_links(self) -> DataFrame:
        self.dropped_links()
        return self._stage(
            "road_links", lambda: TP.road_link_table(self.unique_segments(), self.opts.srid)
        )

    def link_shapes(self) -> DataFrame:
        """Every pair of a road link and a shape that passes over it."""
        return self._stage(
            "link_shapes",
            lambda: shapes_over_links(self.road_links(), self.raw_links(), self.opts.near_distance),
        )

    def stage_path(self, name: str) -> str:
        """Where a stage table of this build is stored."""
        return self.store.path(name, stage_variant(name, self.opts))

    def all_stages(self) -> dict[str, DataFrame]:
        """Build (or reuse) every inspection stage and return them by name."""
        self.road_links()
        return {name: getattr(self, name)() for name in STAGES}


def build_from_lines(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    opts: NetworkOptions | None = None,
    key: str = "shape_id",
    reuse: bool = True,
    tag: str = "lines",
) -> NetworkBuild:
    """A build over planar lines (``key``, ``points`` array of x/y structs), no projection.

    Raw links are numbered by (key, pos) in the key's own order.
    """
    src = lines.select(F.col(key).alias("shape_id"), "points")
    return NetworkBuild(
        spark, src, output_root, opts, reuse=reuse, chopped=lambda: L.chop_polylines(src), tag=tag
    )


def build_from_feed(
    spark: SparkSession,
    feed_folder: str,
    output_root: str,
    profile=None,
    opts: NetworkOptions | None = None,
    reuse: bool = True,
) -> NetworkBuild:
    """A build over the shapes of a GTFS folder of text files; ``road_links()`` runs it.

    ``profile`` declares the columns of the files, and ``opts.srid`` the UTM zone to project to.
    """
    shapes = read_feed(spark, feed_folder, profile)["shapes"]
    return NetworkBuild(spark, shapes, output_root, opts, reuse=reuse, tag="feed")


def run_feed_folder(
    spark: SparkSession, feed_folder: str, output_root: str, profile=None, opts: NetworkOptions | None = None
) -> DataFrame:
    """Turn a GTFS folder of text files into the road links, with everything on the way written to ``output_root``.

    Writes ``quarantine`` (malformed and over-long values, which don't stop the run), ``projected_stops``, the
    stage tables under ``stages``, and ``road_links``, which replaces the earlier table only when all else is done.
    """
    opts, root = opts or NetworkOptions(), output_root.rstrip("/")
    tables = read_feed(spark, feed_folder, profile)
    publish(quarantine_feed_rows(tables, profile), f"{root}/quarantine")
    publish(project_stops(tables["stops"], opts.source_srid, opts.srid), f"{root}/projected_stops")
    build = NetworkBuild(spark, tables["shapes"], f"{root}/stages", opts, tag="feed")
    return publish(build.all_stages()["road_links"], f"{root}/road_links")
