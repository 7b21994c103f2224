"""Summary counts of the lake's tables, used to validate a build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from milepost.operators.frames import union_all
from milepost.schemas import CITY_KEY, FACT_PARTITIONS
from milepost.sources.lake import Lake


def table_inventory(lake: Lake) -> DataFrame:
    """Count rows and distinct dimension keys in each dimension and each monthly fact partition."""
    count_aliases = {"city_id": "n_cities", "weather_condition_id": "n_weather"}
    summaries = []
    for table in lake.tables:
        aggs = [
            count_distinct(key).alias(name)
            for key, name in count_aliases.items()
            if key in table.schema.names
        ]
        counts = (
            table.read()
            .groupBy(*table.partition_by)
            .agg(count("*").alias("n_rows"), *aggs)
        )
        summaries.append(counts.withColumn("table_name", lit(table.name)))
    return union_all(summaries).select(
        "table_name", *FACT_PARTITIONS, "n_rows", *count_aliases.values()
    )


def city_inventory(lake: Lake) -> DataFrame:
    """Count fact rows, distinct accident ids, rows with matching weather and distinct weather stations per city."""
    return (
        lake.star()
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("accident_id").alias("n_ids"),
            count("condition").alias("n_with_weather"),
            count_distinct("airport_code").alias("n_stations"),
        )
    )


def city_year_inventory(lake: Lake) -> DataFrame:
    """Return population and counts of fact rows, distinct accident ids and weather matches per city and year."""
    return (
        lake.star()
        .groupBy(*CITY_KEY, "year", "total_population")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("accident_id").alias("n_ids"),
            count("condition").alias("n_with_weather"),
        )
    )
