"""Forward-fill an accident's missing weather measures from its station's earlier readings."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from milepost.functions.clock import DAY, from_epoch_seconds
from milepost.functions.parsing import parse_epoch_seconds, parse_double
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.operators.intervals import lookup_as_of
from milepost.sources.scratch import materialize

FILLED_MEASURES = ("temperature", "humidity", "pressure", "visibility", "wind_speed")


def compute_weather_fills(
    accidents: DataFrame, max_age_seconds: int = DAY
) -> DataFrame:
    """Return a fill value and its reading time for each accident's missing or non-numeric measures, one per row.

    Uses the station's latest reading at or before the accident's start, looking back at most `max_age_seconds`.
    Conflicting readings are resolved by the lowest accident id. If no reading qualifies, both columns are null.
    """
    timestamp_parsers = {
        "moment": (parse_epoch_seconds, "start_time"),
        "taken": (parse_epoch_seconds, "weather_timestamp"),
    }
    deduplicated = materialize(
        deduplicate_by_id(
            accidents,
            "airport_code",
            **timestamp_parsers,
            **{name: (parse_double, name) for name in FILLED_MEASURES},
        )
    )
    station_readings = (
        deduplicated.dropna(subset=["airport_code", "taken"])
        .groupBy("airport_code", col("taken").alias("moment"))
        .agg(
            *(
                min_by(name, when(isnotnull(name), col("id"))).alias(name)
                for name in FILLED_MEASURES
            )
        )
    )

    missing_measures = concat(
        *(
            when(isnull(name), lit([name])).otherwise(array())
            for name in FILLED_MEASURES
        )
    )
    has_gap = reduce(or_, map(isnull, FILLED_MEASURES))
    gaps = deduplicated.filter(has_gap).select(
        "id", "airport_code", "moment", missing_measures.alias("missing")
    )
    fillable_gaps = gaps.dropna(subset=["airport_code", "moment"])
    as_of_readings = lookup_as_of(
        fillable_gaps,
        station_readings,
        ["airport_code"],
        FILLED_MEASURES,
        max_age_seconds,
    )

    fill_reading = coalesce(
        *(when(col("measure") == name, col(name)) for name in FILLED_MEASURES)
    )
    return (
        gaps.join(as_of_readings, ["airport_code", "moment"], "left")
        .withColumn("measure", explode("missing"))
        .select(
            col("id").alias("accident_id"),
            "measure",
            *alias_columns(
                filled_value=fill_reading["value"],
                reading_time=from_epoch_seconds(fill_reading["moment"]),
            ),
        )
    )
