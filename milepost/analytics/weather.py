"""Weather station aggregates, derived from the readings that providers attach to accident records."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    struct,
    translate,
    trim,
    when,
)

from milepost.functions.parsing import parse_double, parse_timestamp_ntz
from milepost.operators.frames import deduplicate_by_id, alias_columns

# The 16 compass points clockwise from north, then calm and variable wind.
WIND_DIRECTIONS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW CALM VAR".split()
# Full direction names used by some providers.
WIND_DIRECTION_ALIASES = {
    "NORTH": "N",
    "EAST": "E",
    "SOUTH": "S",
    "WEST": "W",
    "VARIABLE": "VAR",
}


def aggregate_daily_weather(accidents: DataFrame) -> DataFrame:
    """Aggregate weather per station and day. Shared readings are deduplicated, keeping the lowest accident id."""
    measures = {
        name: (parse_double, name)
        for name in ("temperature", "humidity", "visibility", "precipitation")
    }
    parsed = deduplicate_by_id(
        accidents,
        "airport_code",
        taken=(parse_timestamp_ntz, "weather_timestamp"),
        **measures
    )
    readings = (
        parsed.dropna(subset=["airport_code", "taken"])
        .groupBy("airport_code", "taken")
        .agg(
            *alias_columns(
                n_accidents=count("*"), reading=min_by(struct(*measures), "id")
            )
        )
    )
    return readings.groupBy(
        "airport_code", col("taken").cast("date").alias("reading_date")
    ).agg(
        count("*").alias("n_readings"),
        F.sum("n_accidents").alias("n_accidents"),
        F.min("reading.temperature").alias("min_temperature"),
        F.max("reading.temperature").alias("max_temperature"),
        avg("reading.humidity").alias("avg_humidity"),
        F.min("reading.visibility").alias("min_visibility"),
        count_if(col("reading.precipitation") > 0).alias("n_wet"),
    )


def aggregate_wind_by_direction(accidents: DataFrame) -> DataFrame:
    """Compute the accident count, share and mean wind speed per station and normalized wind direction."""
    with_station = accidents.dropna(subset=["airport_code"])
    winds = deduplicate_by_id(
        with_station,
        "airport_code",
        word=(_trim_and_uppercase, "wind_direction"),
        speed=(parse_double, "wind_speed"),
    )
    by_direction = winds.groupBy(
        "airport_code", _normalize_wind_direction(col("word")).alias("direction")
    ).agg(
        *alias_columns(
            n_accidents=count("*"),
            avg_wind_speed=avg(when(col("speed") >= 0, col("speed"))),
        )
    )
    share = col("n_accidents") / F.sum("n_accidents").over(
        Window.partitionBy("airport_code")
    )
    return by_direction.select(
        "airport_code",
        "direction",
        "n_accidents",
        share.alias("share"),
        "avg_wind_speed",
    )


def _trim_and_uppercase(text: str) -> Column:
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def _normalize_wind_direction(raw_direction: Column) -> Column:
    direction = when(raw_direction.isin(WIND_DIRECTIONS), raw_direction)
    for alias, canonical in WIND_DIRECTION_ALIASES.items():
        direction = direction.when(raw_direction == alias, canonical)
    return direction.otherwise("UNKNOWN")
