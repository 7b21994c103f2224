"""Exact geospatial and spatiotemporal neighbour searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
    when,
)

from milepost.functions.geo import AXES, chord_km, to_ecef, haversine_km
from milepost.operators.boxes import (
    CLIQUE_DEPTH,
    COORDINATES,
    BoxGrid,
    GridLevel,
    explode_cell_range,
    probe_columns,
)
from milepost.operators.frames import alias_columns, union_all
from milepost.operators.graphs import connected_components
from milepost.operators.numbering import with_sort_key
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize


def nearest_within(points: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Join each distinct point to its nearest site within the radius, adding ``distance_km`` and the site's columns.

    Both DataFrames have ``lat`` and ``lng``. Ties are broken by the site's other columns, ascending. The added
    columns are null if no site is in range. Each site is replicated only to the grid cells that its radius overlaps.
    """
    chord_radius = chord_km(radius_km)
    site_columns = [name for name in sites.columns if name not in ("lat", "lng")]
    site_cells = sites.withColumns(to_ecef()).withColumnsRenamed(
        {"lat": "_lat", "lng": "_lng"}
    )
    for axis in AXES:
        site_cells = site_cells.withColumn(
            axis,
            explode_cell_range(
                col(axis) - chord_radius, col(axis) + chord_radius, chord_radius
            ),
        )
    same_cell = [
        floor(value / chord_radius) == col(axis) for axis, value in to_ecef().items()
    ]
    distance = haversine_km("lat", "lng", "_lat", "_lng")
    return (
        points.join(
            broadcast_if_small(materialize(site_cells)),
            [*same_cell, distance <= radius_km],
            "left",
        )
        .groupBy(*points.columns)
        .agg(
            F.min(struct(distance.alias("distance_km"), *site_columns)).alias(
                "_nearest"
            )
        )
        .select(*points.columns, "_nearest.*")
    )


def count_followers(
    points: DataFrame, radius_km: float, horizon: int, leaf_size: int = 1024
) -> DataFrame:
    """Count each point's followers: the points that occur within the radius during its observation window.

    `points` has ``id``, ``lat``, ``lng``, ``second`` and ``until``. The window runs from ``second`` (exclusive) to
    ``until`` (inclusive), is capped at `horizon` seconds, and is empty if ``until`` is null. For points with
    followers, returns ``id``, ``n_followers``, and the earliest follower's ``first_id`` and ``first_gap``.
    """
    grid = BoxGrid(radius_km, horizon, leaf_size)
    event_time = col("second")
    # Use a numeric sort key: Spark hash-aggregates a numeric min, but would sort all matches for a string min.
    points = with_sort_key(
        points.select("id", "second", "until", *alias_columns(**to_ecef())),
        ["second", "id"],
        "turn",
    )
    probe_exprs = probe_columns(event_time + 1, least("until", event_time + horizon))
    probes = points.filter(col("until") > event_time).select("id", *probe_exprs)
    levels, deepest_points = grid.nest(
        points.select("turn", *COORDINATES),
        grid.crowded_tiles(points),
        first=F.min("turn"),
    )

    def count_leaf_matches(
        active_probes: DataFrame, leaf_points: DataFrame
    ) -> DataFrame:
        matches = grid.points_in_reach(active_probes, leaf_points)
        return matches.groupBy("id", "since").agg(
            *alias_columns(count=count("*"), first=F.min("turn"))
        )

    agg_exprs = alias_columns(count=F.sum("count"), first=F.min("first"))
    next_box = when(~col("covered"), col("child")).alias("box")
    active_probes, partial_counts = grid.tiles_in_reach(probes), []
    for level in levels:
        box_matches = grid.children_in_reach(active_probes, level.children)
        box_matches = materialize(
            box_matches.groupBy(*probes.columns, next_box).agg(*agg_exprs)
        )
        partial_counts += [
            count_leaf_matches(active_probes, level.loose_points),
            box_matches.filter(isnull("box")),
        ]
        active_probes = box_matches.dropna(subset=["box"]).select(
            *active_probes.columns
        )
    partial_counts.append(count_leaf_matches(active_probes, deepest_points))

    follower_lookup = points.select(
        *alias_columns(first=col("turn"), first_id=col("id")), "second"
    )
    follower_counts = (
        union_all(partial_counts)
        .groupBy("id", "since")
        .agg(*agg_exprs)
        .join(follower_lookup, "first")
    )
    first_gap = event_time - col("since") + 1
    return follower_counts.select(
        "id",
        col("count").alias("n_followers"),
        "first_id",
        first_gap.alias("first_gap"),
    )


def cross_source_groups(
    points: DataFrame, radius_km: float, horizon: int, leaf_size: int = 256
) -> DataFrame:
    """Group points into connected components, linking points from different sources that are close in space and time.

    `points` has ``id``, ``lat``, ``lng``, ``second`` and ``source``. Returns id, source and ``component`` for points
    with at least one edge. In dense regions, only enough edges to connect each component are generated.
    """
    grid = BoxGrid(radius_km, horizon, leaf_size)
    event_time = col("second")
    node_columns = alias_columns(node=monotonically_increasing_id(), **to_ecef())
    points = materialize(points.select("id", "source", "second", *node_columns))
    dense_tiles, edges = grid.crowded_tiles(points), []
    if not dense_tiles.isEmpty():
        points = materialize(_with_clique_nodes(points, grid))
        edges.append(points.filter("in_clique").withColumn("own_node", col("node")))

    origin_columns = alias_columns(own_node=col("node"), own_source=col("source"))
    active_probes = grid.tiles_in_reach(
        points.select(*origin_columns, *probe_columns(event_time, event_time + horizon))
    )
    levels, deepest_points = grid.nest(
        points.select("node", "source", *COORDINATES),
        dense_tiles,
        least_node=F.min("node"),
        only_node=when(F.min("node") == F.max("node"), F.min("node")),
        only_source=when(F.min("source") == F.max("source"), F.min("source")),
    )
    is_edge = (col("own_source") != col("source")) & (col("own_node") != col("node"))
    for level in levels:
        edges.append(
            grid.points_in_reach(active_probes, level.loose_points).filter(is_edge)
        )
        box_edges, active_probes = _link_to_boxes(active_probes, level, grid)
        edges += box_edges
    edges.append(grid.points_in_reach(active_probes, deepest_points).filter(is_edge))

    components = connected_components(
        union_all(df.select("own_node", "node") for df in edges).toDF("a", "b")
    )
    return points.join(components, "node").select("id", "source", "component")


def _with_clique_nodes(points: DataFrame, grid: BoxGrid) -> DataFrame:
    """Contract each multi-source box at `CLIQUE_DEPTH` into one ``node``, since all of its points are connected."""
    points = points.withColumn("_clique", array(*grid.cell(CLIQUE_DEPTH)))
    boxes = points.groupBy("_clique").agg(
        *alias_columns(
            _shared=F.min("node"), in_clique=F.min("source") != F.max("source")
        )
    )
    points = points.join(
        broadcast_if_small(materialize(boxes.filter("in_clique"))), "_clique", "left"
    )
    return points.withColumn("node", coalesce("_shared", "node")).drop(
        "_clique", "_shared"
    )


def _link_to_boxes(
    active_probes: DataFrame, level: GridLevel, grid: BoxGrid
) -> tuple[list[DataFrame], DataFrame]:
    """Return the edges (``own_node``, ``node``) resolved from box aggregates, and the probes for the next level."""
    is_same_source_or_node = col("only_source").eqNullSafe(col("own_source")) | col(
        "only_node"
    ).eqNullSafe(col("own_node"))
    is_resolved = col("covered") & (isnotnull("only_node") | isnotnull("only_source"))
    box_matches = grid.children_in_reach(active_probes, level.children).filter(
        ~is_same_source_or_node
    )

    target_columns = alias_columns(
        node=col("least_node"), box=when(isnull("only_node"), col("child"))
    )
    box_edges = materialize(
        box_matches.filter(is_resolved).select("own_node", *target_columns).distinct()
    )
    # An edge to a single-source box implies an edge to each of its points, which puts them in the same component.
    member_edges = level.members.join(
        box_edges.select("box", col("node").alias("own_node")).distinct(), "box"
    )

    existing_edges = box_edges.withColumnRenamed("node", "only_node")
    unresolved = box_matches.filter(~is_resolved).join(
        existing_edges, ["own_node", "only_node"], "left_anti"
    )
    next_probes = unresolved.withColumn("box", col("child")).select(
        *active_probes.columns
    )
    return [box_edges, member_edges], materialize(next_probes.distinct())
