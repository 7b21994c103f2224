"""A hierarchical spatiotemporal grid index that keeps exact neighbour searches efficient in dense regions.

Points are bucketed into tiles. Dense tiles are recursively subdivided into boxes, each with precomputed
aggregates and exact bounds. A search uses the aggregates of boxes that are fully in range, prunes those
fully out of range, and descends only into those that partly overlap. This bounds the join fan-out of each
row, and any number of reports with identical coordinates costs one comparison.

A point has the `COORDINATES` columns; a probe (range query) has the columns built by `probe_columns`.
"""

from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
)

from milepost.functions.geo import AXES, chord_km
from milepost.operators.frames import alias_columns
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize

COORDINATES = (*AXES, "second")
# At this depth a box's diagonal is shorter than the radius, and its duration shorter than the horizon.
CLIQUE_DEPTH = 2

_SPLITS_PER_AXIS = 4
_MAX_DEPTH = 12


class GridLevel(NamedTuple):
    """One level of the grid index. Each DataFrame has a ``box`` column."""

    # Points in leaf boxes, which are small enough for pairwise comparison.
    loose_points: DataFrame
    # One row per ``child`` of the non-leaf boxes, with its ``count``, bounds and aggregates.
    children: DataFrame
    # Points in those children, with ``box`` set to the child id.
    members: DataFrame


def probe_columns(since: Column, until: Column) -> list[Column]:
    """Build the columns of a probe centred on a point, covering `since` to `until` inclusive."""
    return alias_columns(
        **{f"probe_{axis}": col(axis) for axis in AXES}, since=since, until=until
    )


def explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
    """Explode the coordinate range from `low` to `high` into one row per grid cell."""
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))


class BoxGrid:
    """A grid index sized for a given search radius and time horizon. The boxes at depth 0 are the tiles."""

    def __init__(self, radius_km: float, horizon: int, leaf_size: int):
        self.leaf_size = leaf_size
        self.reach = chord_km(radius_km)
        self.tile_sides = {**dict.fromkeys(AXES, 8 * self.reach), "second": 4 * horizon}

    def cell(self, depth: int) -> list[Column]:
        """Return a point's grid cell indices at the given depth."""
        divisions = _SPLITS_PER_AXIS**depth
        return [
            floor(col(name) / (tile_size / divisions))
            for name, tile_size in self.tile_sides.items()
        ]

    def crowded_tiles(self, points: DataFrame) -> DataFrame:
        """Return the tiles with more than `leaf_size` points, keyed by ``box``."""
        tile_counts = points.groupBy(_pack_cell_key(self.cell(0)).alias("box")).count()
        return materialize(tile_counts.filter(col("count") > self.leaf_size))

    def nest(
        self, points: DataFrame, dense_boxes: DataFrame, **aggregates: Column
    ) -> tuple[list[GridLevel], DataFrame]:
        """Subdivide the `crowded_tiles`. Return the levels with dense boxes and the points below the last level."""
        bounds = {f"least_{name}": F.min(name) for name in COORDINATES}
        bounds |= {f"greatest_{name}": F.max(name) for name in COORDINATES}
        has_extent = reduce(or_, (F.min(name) < F.max(name) for name in COORDINATES))
        agg_exprs = alias_columns(
            count=count("*"), has_extent=has_extent, **bounds, **aggregates
        )

        point_columns = points.columns
        child_as_box = col("child").alias("box")
        levels = []
        points = points.withColumn("box", _pack_cell_key(self.cell(0)))
        while len(levels) < _MAX_DEPTH and not dense_boxes.isEmpty():
            dense_boxes = broadcast_if_small(dense_boxes)
            dense_points = points.join(dense_boxes, "box", "left_semi").withColumn(
                "cell", _pack_cell_key(self.cell(len(levels) + 1))
            )
            children = dense_points.groupBy("box", "cell").agg(*agg_exprs)
            children = materialize(
                children.withColumn("child", monotonically_increasing_id())
            )
            assigned = dense_points.join(broadcast_if_small(children), ["box", "cell"])
            members = materialize(
                assigned.select(*point_columns, child_as_box, "has_extent")
            )
            levels.append(
                GridLevel(
                    points.join(dense_boxes, "box", "left_anti"), children, members
                )
            )
            # A zero-extent box cannot partly overlap a search range, so searches never descend into it.
            points = members.filter("has_extent").drop("has_extent")
            dense_boxes = children.filter(
                col("has_extent") & (col("count") > self.leaf_size)
            ).select(child_as_box)
        return levels, points

    def tiles_in_reach(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per tile that its range may overlap, keyed by ``box``."""
        bounds = {
            axis: (col(f"probe_{axis}") - self.reach, col(f"probe_{axis}") + self.reach)
            for axis in AXES
        }
        bounds["second"] = (col("since"), col("until"))
        exploded = probes
        for name, tile_size in self.tile_sides.items():
            exploded = exploded.withColumn(
                f"_{name}", explode_cell_range(*bounds[name], tile_size)
            )
        return exploded.select(
            *probes.columns,
            _pack_cell_key([col(f"_{name}") for name in self.tile_sides]).alias("box"),
        )

    def points_in_reach(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Join probes to the points in the same box that fall within their radius and time range."""
        squared_distance = _squared_length(
            [col(axis) - col(f"probe_{axis}") for axis in AXES]
        )
        in_time_range = col("second").between(col("since"), col("until"))
        return probes.join(points, "box").filter(
            in_time_range & (squared_distance <= self.reach**2)
        )

    def children_in_reach(self, probes: DataFrame, children: DataFrame) -> DataFrame:
        """Join probes to the child boxes that they overlap; ``covered`` marks children that are fully in range."""
        lower_offsets = [col(f"least_{axis}") - col(f"probe_{axis}") for axis in AXES]
        upper_offsets = [
            col(f"probe_{axis}") - col(f"greatest_{axis}") for axis in AXES
        ]
        min_sq_distance = _squared_length(
            [
                greatest(lower, upper, lit(0.0))
                for lower, upper in zip(lower_offsets, upper_offsets)
            ]
        )
        max_sq_distance = _squared_length(
            [least(lower, upper) for lower, upper in zip(lower_offsets, upper_offsets)]
        )
        min_time = col("least_second")
        max_time = col("greatest_second")
        overlaps = (
            (max_time >= col("since"))
            & (min_time <= col("until"))
            & (min_sq_distance <= self.reach**2)
        )
        covered = (
            (min_time >= col("since"))
            & (max_time <= col("until"))
            & (max_sq_distance <= self.reach**2)
        )
        return (
            probes.join(broadcast_if_small(children), "box")
            .filter(overlaps)
            .withColumn("covered", covered)
        )


def _pack_cell_key(cell: list[Column]) -> Column:
    """Pack cell indices into a single bigint, which is a much faster join key than a struct.

    Cells that are 65,536 indices apart collide and share a box. Collisions do not affect results, because
    searches check exact positions and bounds.
    """
    return reduce(
        add,
        (
            shiftleft(index.bitwiseAND(0xFFFF), 16 * dim)
            for dim, index in enumerate(cell)
        ),
    )


def _squared_length(offsets: list[Column]) -> Column:
    return reduce(add, (offset * offset for offset in offsets))
