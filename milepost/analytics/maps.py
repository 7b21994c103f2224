"""Accident density on a 0.01-degree grid (cells about one kilometre wide)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from milepost.analytics.severity import accident_count_aggs
from milepost.functions.geo import COORDINATE_PARSERS, to_grid_index
from milepost.functions.parsing import is_severe
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.operators.graphs import connected_components
from milepost.sources.scratch import materialize

CELL_COLUMNS = ("cell_y", "cell_x")

_NEIGHBOURHOOD_OFFSETS = [(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1)]
# Cell ids are row-major. The stride exceeds the row width so that adjacency never wraps between rows.
_GRID_ROW_STRIDE = 40_000
# Partition by latitude band so that most of a region can be merged within one task.
_ROWS_PER_BAND = 20


def build_density_grid(accidents: DataFrame) -> DataFrame:
    """Compute each cell's accident count, 3x3 neighbourhood total, and whether it is a strict local maximum."""
    # Explode each cell's counts to itself and its neighbours, so one aggregation replaces a self-join.
    offsets = array(
        *(
            struct(*alias_columns(north=lit(north), east=lit(east)))
            for north, east in _NEIGHBOURHOOD_OFFSETS
        )
    )
    exploded = _count_by_cell(accidents).select("*", inline(offsets))
    target_cell = alias_columns(
        cell_y=col("cell_y") + col("north"), cell_x=col("cell_x") + col("east")
    )
    is_centre = (col("north") == 0) & (col("east") == 0)
    n = col("n_accidents")
    centre_count = F.max(when(is_centre, n))
    grid = exploded.groupBy(*target_cell).agg(
        *alias_columns(
            n_accidents=centre_count,
            n_severe=F.max(when(is_centre, col("n_severe"))),
            n_around=F.sum(n),
        ),
        (centre_count > F.max(when(is_centre, 0).otherwise(n))).alias("is_peak"),
    )
    return grid.dropna(subset=["n_accidents"])


def find_hotspots(accidents: DataFrame, min_accidents: int = 5) -> DataFrame:
    """Find connected regions of dense cells, each identified by its southernmost, then westernmost cell."""
    dense_cells = _count_by_cell(accidents).filter(col("n_accidents") >= min_accidents)
    dense_cells = materialize(
        dense_cells.withColumn(
            "node", col("cell_y").cast("bigint") * _GRID_ROW_STRIDE + col("cell_x")
        )
    )
    forward_offsets = [
        north * _GRID_ROW_STRIDE + east
        for north, east in _NEIGHBOURHOOD_OFFSETS
        if (north, east) > (0, 0)
    ]
    candidate_edges = dense_cells.select(
        *alias_columns(
            a=col("node"),
            b=explode(array(*(col("node") + offset for offset in forward_offsets))),
        )
    )
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("b")), "b", "left_semi"
    )
    regions = connected_components(
        edges.repartition(floor(col("a") / (_ROWS_PER_BAND * _GRID_ROW_STRIDE)))
    )
    return (
        dense_cells.join(regions, "node", "left")
        .groupBy(coalesce("component", "node").alias("region"))
        .agg(
            *alias_columns(
                anchor_y=F.min("cell_y"),
                anchor_x=min_by("cell_x", "node"),
                n_cells=count("*"),
            ),
            *alias_columns(
                n_accidents=F.sum("n_accidents"),
                n_severe=F.sum("n_severe"),
                peak_accidents=F.max("n_accidents"),
            ),
        )
        .drop("region")
    )


def _count_by_cell(accidents: DataFrame) -> DataFrame:
    cell_parsers = {
        "cell_y": (to_grid_index, "start_lat"),
        "cell_x": (to_grid_index, "start_lng"),
    }
    points = deduplicate_by_id(
        accidents, **COORDINATE_PARSERS, **cell_parsers, severe=(is_severe, "severity")
    ).dropna()
    return points.groupBy(*CELL_COLUMNS).agg(*accident_count_aggs())
