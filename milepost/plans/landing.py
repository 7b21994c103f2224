"""Land source data unmodified in the raw lake so that the star schema can always be rebuilt."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count_if,
    floor,
    get,
    get_json_object,
    length,
    lit,
    monotonically_increasing_id,
    parse_json,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from milepost.errors import QualityError
from milepost.operators.frames import alias_columns, union_all
from milepost.operators.numbering import with_row_number
from milepost.quality.gates import require_file_count
from milepost.sources import raw_files
from milepost.sources.file_copies import copy_files
from milepost.sources.raw_text import extract_landed_file_name, read_accident_source
from milepost.sources.scratch import materialize_with_metrics, scratch_scope
from milepost.sources.storage import Location

CHUNK_ROWS = 10_000
# Up to this many chunks, the chunk boundary keys are sent to every task. Above it, full rows are sorted and numbered.
MAX_LISTED_CHUNKS = 100_000


@dataclass(frozen=True)
class Chunks:
    """Accidents split into `count` chunks of `size` rows. Each row has a ``_chunk_no`` and a ``_position`` sort key."""

    rows: DataFrame
    size: int
    count: int


def chunks_in_file_order(files: Location, size: int = CHUNK_ROWS) -> Chunks:
    """Split CSV records into chunks, ordered by file name and then by position in the file."""
    _require_positive(size)
    df, n_rows = read_accident_source(files)
    return Chunks(
        df.withColumn("_chunk_no", floor(col("_position") / size)),
        size,
        math.ceil(n_rows / size),
    )


def chunks_in_id_order(accidents: DataFrame, size: int = CHUNK_ROWS) -> Chunks:
    """Chunk an unordered table in natural id order (A-9 before A-10), sorting only the ids to find the boundaries."""
    _require_positive(size)
    # Duplicates are interchangeable, so any tie-breaker works; it lets a chunk boundary fall between duplicates.
    sort_key = struct(
        *alias_columns(
            length=length("id"), id=col("id"), copy=monotonically_increasing_id()
        )
    )
    df = accidents.withColumn("_position", sort_key)
    order_by = [f"_position.{name}" for name in ("length", "id", "copy")]
    with scratch_scope(accidents.sparkSession):
        numbered = with_row_number(df.select("_position"), order_by, "_row_no")
        boundary_rows = (
            numbered.filter(col("_row_no") % size == 0)
            .sort("_row_no")
            .take(MAX_LISTED_CHUNKS + 1)
        )
    if len(boundary_rows) > MAX_LISTED_CHUNKS:
        numbered = with_row_number(df, order_by, "_chunk_no").withColumn(
            "_chunk_no", floor(col("_chunk_no") / size)
        )
        return Chunks(numbered, size, math.ceil(numbered.count() / size))
    bounds_variant = parse_json(
        lit(json.dumps([row["_position"].asDict() for row in boundary_rows]))
    )
    bounds = bounds_variant.cast(ArrayType(numbered.schema["_position"].dataType))
    chunk_no = _binary_search_floor(bounds, len(boundary_rows), col("_position"))
    return Chunks(df.withColumn("_chunk_no", chunk_no), size, len(boundary_rows))


def write_chunks(
    chunks: Chunks, output_dir: Location, keep_other_chunks: bool = True
) -> None:
    """Write each chunk as one CSV file with a header, using a single shuffle.

    Spark generates its own file names, so each chunk is the only file in a partition directory such as
    ``chunk=accidents_0_to_10000.csv``, which matches ``accidents/*.csv``. Chunks with the same name are
    overwritten. If `keep_other_chunks` is false, the entire output directory is overwritten.
    """
    start_row = col("_chunk_no").cast("bigint") * chunks.size
    chunk_name = concat(
        lit("accidents_"), start_row, lit("_to_"), start_row + chunks.size, lit(".csv")
    )
    df = (
        chunks.rows.withColumn("chunk", chunk_name)
        .repartition("chunk")
        .sortWithinPartitions("chunk", "_position")
    )
    writer = raw_files.create_accident_csv_writer(
        df.drop("_chunk_no", "_position")
    ).partitionBy("chunk")
    writer.save(
        output_dir.path,
        maxRecordsPerFile=0,
        partitionOverwriteMode="dynamic" if keep_other_chunks else "static",
    )


def land_raw_lake(
    accidents: Chunks, census_lines: DataFrame, raw_lake: Location
) -> None:
    """Overwrite both datasets in the raw lake and validate their file counts. Census lines are stored unmodified.

    Both sources are fully read before anything is overwritten, so an unreadable source leaves the lake unchanged.
    The census is written as one file: it has only a few records per large city, regardless of accident volume.
    """
    census_dir = raw_lake / "demographics"
    is_malformed = col("value").rlike(r"\S") & get_json_object("value", "$").isNull()
    with scratch_scope(raw_lake.spark):
        lines, (n_malformed,) = materialize_with_metrics(
            census_lines, count_if(is_malformed)
        )
        if n_malformed:
            raise QualityError(f"{n_malformed} lines of the census are not JSON")
        write_chunks(accidents, raw_lake / "accidents", keep_other_chunks=False)
        lines.coalesce(1).write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            census_dir.path
        )
    require_file_count(raw_lake, "accidents/", accidents.count)
    require_file_count(raw_lake, "demographics/", 1)
    (census_dir / census_dir.children()[0]).move_to(census_dir / "census.json")


def land_raw_files(source: Location, raw_lake: Location, dataset: str) -> DataFrame:
    """Copy a file, or a directory's files, byte for byte to the dataset directory without validating the contents.

    Files with the same name are overwritten and others are kept. Returns each copied file's name, size and SHA-256.
    """
    copied_files = copy_files(source, raw_lake / dataset)
    metadata_columns = alias_columns(
        file_name=concat(lit(f"{dataset}/"), "name"), dataset=lit(dataset)
    )
    return copied_files.select(*metadata_columns, "n_bytes", "sha256")


def chunk_summary(raw_lake: Location) -> DataFrame:
    """Return each landed chunk's name, row count, first and last id, and total description length."""
    id_sort_key = struct(length("id"), "id")
    return (
        _read_landed_accidents(raw_lake)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(id_sort_key)["id"].alias("first_id"),
            F.max(id_sort_key)["id"].alias("last_id"),
            F.sum(zeroifnull(length("description"))).alias("description_chars"),
        )
    )


def landing_report(raw_lake: Location, expected_chunks: int) -> DataFrame:
    """Report the actual and expected file counts and the number of readable records for each dataset."""

    def summarize_dataset(
        dataset: str, records: DataFrame, expected_files: int
    ) -> DataFrame:
        n_files = raw_files.count_data_files(raw_lake / dataset)
        return records.agg(
            *alias_columns(
                dataset=lit(dataset),
                n_files=lit(n_files).cast("bigint"),
                expected_files=lit(expected_files).cast("bigint"),
                n_records=F.count("*"),
                passed=lit(n_files == expected_files),
            )
        )

    accidents = _read_landed_accidents(raw_lake)
    census = raw_files.read_census_json(raw_lake / raw_files.CENSUS_FILES)
    return union_all(
        [
            summarize_dataset("accidents", accidents, expected_chunks),
            summarize_dataset("demographics", census, 1),
        ]
    )


def _require_positive(size: int) -> None:
    if size < 1:
        raise ValueError(f"A chunk needs at least one row, not {size}")


def _binary_search_floor(bounds: Column, n_bounds: int, key: Column) -> Column:
    """Binary search the sorted bounds for the index of the last bound less than or equal to the key."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= key, index + step).otherwise(index)

    steps = [1 << power for power in range(n_bounds.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _read_landed_accidents(raw_lake: Location) -> DataFrame:
    files = raw_lake / raw_files.ACCIDENT_FILES
    if not files.has_matches():
        return files.spark.createDataFrame(
            [], "file_name string, id string, description string"
        )
    return raw_files.read_accident_csv(files).withColumn(
        "file_name", extract_landed_file_name()
    )
