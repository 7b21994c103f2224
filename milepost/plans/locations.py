"""Build the locations dimension from the raw street-level columns that the fact table omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, substring, when

from milepost.functions.parsing import trim_to_null
from milepost.operators.frames import deduplicate_by_id, null_safe_join
from milepost.operators.numbering import with_surrogate_key
from milepost.schemas import BIGINT, TEXT, struct_of
from milepost.sources.lake import Lake
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.table import Table

LOCATION_KEY = ("state", "county", "city", "zipcode", "street", "side")


def locations_table(lake: Lake) -> Table:
    """Return the locations dimension table, which has one row per distinct address."""
    return Table(
        lake.root,
        "locations",
        struct_of(location_id=BIGINT, **dict.fromkeys(LOCATION_KEY, TEXT)),
    )


def links_table(lake: Lake) -> Table:
    """Return the link table, which maps each accident id to its location id."""
    return Table(
        lake.root, "accident_locations", struct_of(accident_id=TEXT, location_id=BIGINT)
    )


def write_locations(accidents: DataFrame, lake: Lake) -> None:
    """Write the locations dimension and a link table mapping each accident id to exactly one location.

    Street names are trimmed and ZIP+4 codes are truncated to five digits. Nulls are part of the location key.
    """
    transforms = {
        "street": (trim_to_null, "street"),
        "zipcode": (_five_digit_zip, "zipcode"),
    }
    addresses = deduplicate_by_id(
        accidents, "state", "county", "city", "side", **transforms
    )
    locations = locations_table(lake)
    with scratch_scope(lake.root.spark):
        addresses = materialize(addresses.withColumnRenamed("id", "accident_id"))
        locations.overwrite(
            with_surrogate_key(
                addresses.select(*LOCATION_KEY).distinct(), LOCATION_KEY, "location_id"
            )
        )
        links_table(lake).overwrite(
            null_safe_join(addresses, locations.read_for_lookup(), LOCATION_KEY)
        )


def location_usage(lake: Lake) -> DataFrame:
    """Return the persisted locations with the accident count for each."""
    accident_counts = (
        links_table(lake)
        .read()
        .groupBy("location_id")
        .agg(count("*").alias("n_accidents"))
    )
    return locations_table(lake).read().join(accident_counts, "location_id")


def _five_digit_zip(text: str) -> Column:
    return when(col(text).rlike(r"\A[0-9]{5}"), substring(text, 1, 5))
