"""Aggregates by state, year, severity and weather, for SQL users and dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from milepost.functions.parsing import PLAIN_DECIMAL
from milepost.operators.frames import alias_columns
from milepost.sources.lake import Lake

CUBE_DIMENSIONS = ("state_code", "year", "severity", "condition")

STATE_WEATHER_SQL = """
SELECT c.state_code, a.year, w.condition,
       count(*) AS n_accidents,
       count_if(a.severity IN ('3', '4')) AS n_severe,
       count(DISTINCT a.city_id) AS n_cities,
       avg(CASE WHEN a.visibility RLIKE :plain_decimal THEN try_cast(a.visibility AS DOUBLE) END) AS avg_visibility
FROM accidents a
JOIN cities c ON a.city_id = c.city_id
LEFT JOIN weather_conditions w ON a.weather_condition_id = w.weather_condition_id
GROUP BY c.state_code, a.year, w.condition
"""


def summarize_state_weather(lake: Lake) -> DataFrame:
    """Aggregate accidents by state, year and weather condition using SQL on the lake's three views."""
    lake.register_views()
    return lake.root.spark.sql(STATE_WEATHER_SQL, args={"plain_decimal": PLAIN_DECIMAL})


def build_accident_cube(star: DataFrame) -> DataFrame:
    """Count accidents, distinct cities and distinct days for every subset of `CUBE_DIMENSIONS`.

    ``rolled_up`` is the grouping id: a bitmask with values 8, 4, 2 and 1 for the rolled-up dimensions.

    A plain cube with two distinct counts would expand each fact row 48 times. Rows are instead pre-aggregated
    to one per city and one per 64-day block, stored as a bitmap of days, before cubing.
    """
    city = struct(
        *alias_columns(
            home=col("state_code"), city=col("city_name"), block=lit(None), days=lit(0)
        )
    )
    block = expr("unix_date(start_time) >> 6")
    day_bit = expr("1L << pmod(unix_date(start_time), 64)")
    day = struct(
        *alias_columns(home=lit(None), city=lit(None), block=block, days=day_bit)
    )
    distinct_keys = ["home", "city", "block"]
    pre_aggregated = (
        star.select(*CUBE_DIMENSIONS, inline(array(city, day)))
        .groupBy(*CUBE_DIMENSIONS, *distinct_keys)
        .agg(*alias_columns(n=count("city"), days=bit_or("days")))
    )

    grouping_bits = {
        name: 1 << position for position, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    masked_dims = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in grouping_bits.items()
    }
    return (
        pre_aggregated.withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(grouping_bits.values()))))
        )
        .withColumns(masked_dims)
        .groupBy("rolled_up", *CUBE_DIMENSIONS, *distinct_keys)
        .agg(*alias_columns(n=F.sum("n"), days=bit_or("days")))
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            *alias_columns(
                n_accidents=F.sum("n"),
                n_cities=count("city"),
                n_days=F.sum(bit_count("days")),
            )
        )
    )
