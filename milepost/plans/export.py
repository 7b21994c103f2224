"""Export the star schema to a warehouse when there are too many users to query the lake directly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.functions.parsing import parse_double, parse_severity
from milepost.schemas import CITY_KEY, WEATHER_KEY
from milepost.sources.lake import Lake
from milepost.sources.storage import Location
from milepost.sources.table import Table, save_table


def denormalize_accidents(lake: Lake) -> DataFrame:
    """Return one typed row per accident id, denormalized with its city and weather attributes."""
    typed = lake.accidents.read().select(
        "accident_id",
        col("start_time").alias("start_date"),
        parse_severity().alias("severity"),
        *(
            parse_double(name).alias(name)
            for name in ("distance", "temperature", "visibility", "precipitation")
        ),
        "description",
        "city_id",
        "weather_condition_id",
    )
    denormalized = lake.star(typed.distinct())
    return denormalized.select(
        *typed.columns[:-2], *CITY_KEY, "total_population", "median_age", *WEATHER_KEY
    )


def export_for_warehouse(lake: Lake, output_dir: Location) -> Table:
    """Overwrite ``accidents_wide`` as Parquet, which loads in parallel and preserves types, nulls and line breaks."""
    return save_table(denormalize_accidents(lake), output_dir, "accidents_wide")
