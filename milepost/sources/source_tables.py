"""The providers' source datasets, stored as a folder of Parquet tables and read by the named queries."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost import schemas
from milepost.sources.file_streams import stream_parquet
from milepost.sources.storage import Location

# Inclusive date range covered by the accident snapshot.
SNAPSHOT_DATE_RANGE = (datetime.date(2016, 2, 1), datetime.date(2019, 12, 31))


@dataclass(frozen=True)
class SourceTables:
    """A folder with one ``<name>.parquet`` file or folder per dataset."""

    spark: SparkSession
    folder: str

    @property
    def accidents(self) -> DataFrame:
        """The accident snapshot: 30 string columns. Rows with the same id are exact duplicates."""
        return self._read("raw_accidents", schemas.RAW_ACCIDENTS)

    @property
    def deliveries(self) -> DataFrame:
        """New and corrected accidents delivered after the snapshot. Rows with the same update_id are exact duplicates."""
        return self._read("accident_updates", schemas.DELIVERIES)

    @property
    def census(self) -> DataFrame:
        """The census data used to build the lake: one nested record per city and population group."""
        return self._read("raw_demographics", schemas.CENSUS_RECORDS)

    @property
    def census_releases(self) -> DataFrame:
        """Records from later census releases, dated by record_timestamp."""
        return self._read("census_releases", schemas.CENSUS_RECORDS)

    @property
    def csv_records(self) -> DataFrame:
        """Unparsed accident files, one CSV record per row; record 0 is the header."""
        return self._read("accident_csv", schemas.CSV_RECORDS)

    @property
    def json_lines(self) -> DataFrame:
        """Unparsed census files, one line per row."""
        return self._read("demographics_json", schemas.JSON_LINES)

    @property
    def accident_stream(self) -> DataFrame:
        """A streaming DataFrame over the accident table's existing and new files."""
        return self._stream("raw_accidents", schemas.RAW_ACCIDENTS)

    @property
    def delivery_stream(self) -> DataFrame:
        """A streaming DataFrame over the delivery table's existing and new files."""
        return self._stream("accident_updates", schemas.DELIVERIES)

    def _require(self, name: str) -> Location:
        return (Location(self.spark, self.folder) / f"{name}.parquet").require()

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._require(name).path)

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        self._require(name)
        # The streaming file source rejects a path to a single file, but accepts a glob pattern that matches one.
        return stream_parquet(
            Location(self.spark, f"{self.folder}/{{{name}}}.parquet"), schema
        )
