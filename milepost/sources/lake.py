"""The analytics lake: a Parquet star schema with one fact table and two dimension tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost import schemas
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.storage import Location
from milepost.sources.table import Table

Month = tuple[int, int]


@dataclass(frozen=True)
class Lake:
    """A data lake with one subfolder per table under its root."""

    root: Location

    @property
    def cities(self) -> Table:
        return Table(self.root, "cities", schemas.CITIES)

    @property
    def weather_conditions(self) -> Table:
        return Table(self.root, "weather_conditions", schemas.WEATHER_CONDITIONS)

    @property
    def accidents(self) -> Table:
        """The fact table, partitioned by year and month, with measures in the providers' raw format."""
        return Table(self.root, "accidents", schemas.ACCIDENTS, schemas.FACT_PARTITIONS)

    @property
    def typed_accidents(self) -> Table:
        """An optional typed version of the fact table, with a start timestamp and numeric measures."""
        return Table(
            self.root,
            "typed_accidents",
            schemas.TYPED_ACCIDENTS,
            schemas.FACT_PARTITIONS,
        )

    @property
    def tables(self) -> tuple[Table, Table, Table]:
        """The star schema's tables in build order."""
        return self.cities, self.weather_conditions, self.accidents

    def star(self, fact_df: DataFrame | None = None) -> DataFrame:
        """Join the fact table, or `fact_df` if given, to both dimension tables."""
        df = self.accidents.read() if fact_df is None else fact_df
        with_city = df.join(self.cities.read_for_lookup(), "city_id")
        return with_city.join(
            self.weather_conditions.read_for_lookup(), "weather_condition_id", "left"
        )

    def months(self, start: Month, end: Month) -> DataFrame:
        """Read fact rows in an inclusive (year, month) range, using partition pruning to skip other months."""
        month_number = col("year") * 12 + col("month")
        return self.accidents.read().filter(
            month_number.between(start[0] * 12 + start[1], end[0] * 12 + end[1])
        )

    def register_views(self) -> None:
        """Register accidents, cities and weather_conditions as temporary views for ``spark.sql``."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.name)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space."""
    return Lake(create_scratch_folder(spark, "lake"))
