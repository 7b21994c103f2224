"""Build the cities and weather dimensions of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from milepost.operators.numbering import with_surrogate_key
from milepost.operators.ranking import first_per_key
from milepost.schemas import CITIES, CITY_ATTRIBUTES, CITY_KEY, WEATHER_KEY


def flatten_census(census: DataFrame) -> DataFrame:
    """Flatten the ``fields`` struct and rename the population group's ``count`` to ``group_count``."""
    return (
        census.select("*", "fields.*")
        .drop("fields")
        .withColumnRenamed("count", "group_count")
    )


def city_records(census: DataFrame) -> DataFrame:
    """Return census records with the dimension's column names, dropping the population group columns."""
    return (
        flatten_census(census)
        .withColumnRenamed("city", "city_name")
        .drop("race", "group_count")
    )


def deduplicate_cities(census: DataFrame) -> DataFrame:
    """Deduplicate census records by exact city name and state code.

    The census has one record per city and population group, and their values can conflict. All attributes come
    from the record with the smallest recordid, then the smallest population, so records are never mixed.
    """
    order_by = [
        isnull("recordid"),
        "recordid",
        isnull("total_population"),
        "total_population",
    ]
    order_by += [
        attribute for attribute in CITY_ATTRIBUTES if attribute != "total_population"
    ]
    records = city_records(census).select("recordid", *CITY_KEY, *CITY_ATTRIBUTES)
    return first_per_key(records, CITY_KEY, order_by).select(*CITIES.names[1:])


def cities_dimension(census: DataFrame) -> DataFrame:
    """Add surrogate keys to the `deduplicate_cities` output, starting at 1 and ordered by name and state code."""
    return with_surrogate_key(deduplicate_cities(census), CITY_KEY, "city_id")


def weather_combinations(accidents: DataFrame) -> DataFrame:
    """Return the distinct combinations of condition, wind direction and station, including those with nulls."""
    return (
        accidents.select("weather_condition", "wind_direction", "airport_code")
        .toDF(*WEATHER_KEY)
        .distinct()
    )


def weather_dimension(accidents: DataFrame) -> DataFrame:
    """Add surrogate keys to the `weather_combinations` output, starting at 1 in sort order."""
    return with_surrogate_key(
        weather_combinations(accidents), WEATHER_KEY, "weather_condition_id"
    )
