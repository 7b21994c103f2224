"""Strict readers and verbatim writers for the raw accident CSV and census JSON files."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    floor,
    input_file_name,
    left,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_count,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from milepost import schemas
from milepost.errors import MissingInputError
from milepost.session import default_settings
from milepost.sources.file_streams import create_file_stream_reader
from milepost.sources.storage import Location

ACCIDENT_FILES = "accidents/*.csv"
CENSUS_FILES = "demographics/*.json"
MAX_ROWS_PER_CSV = 20_000

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set lineSep explicitly: auto-detection would convert CRLF to LF inside quoted fields.
_STRICT_CSV = _CSV_DIALECT | {
    "multiLine": True,
    "lineSep": "\n",
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_MIN_HEADER_NAME_MATCHES = 3
_JSON_DIALECT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_matching_files(
    files: Location, file_format: str, **options: object
) -> DataFrame:
    """Read the files that match a path or glob pattern, and fail if there are none."""
    # Otherwise Spark looks for a streaming metadata log under the glob pattern and logs a warning with a stack trace.
    with default_settings(
        files.spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
    ):
        return files.spark.read.load(files.require().path, file_format, **options)


def read_accident_csv(files: Location) -> DataFrame:
    """Read matching CSV chunks by header, one file per task, with all columns as raw strings; empty fields are null.

    Each file may use LF or CRLF line endings. The read fails if a required column is missing, if headers differ
    between files, or if a record has invalid quoting or the wrong field count. For a single very large file, use
    `raw_text.read_accident_source`.
    """
    header = [
        name.removesuffix("\r")
        for name in read_matching_files(files, "csv", **_STRICT_CSV).columns
    ]
    records = read_matching_files(
        files,
        "csv",
        schema=_build_string_schema(header),
        **_STRICT_CSV | {"header": False},
    )
    return _validate_and_drop_headers(standardize_column_names(records, files), header)


def standardize_column_names(df: DataFrame, files: Location) -> DataFrame:
    """Rename the columns in `ACCIDENT_HEADERS`, keep any others, and fail if a required column is missing."""
    if missing := [
        header for header in schemas.REQUIRED_HEADERS if header not in df.columns
    ]:
        raise MissingInputError(
            f"{files.path} lacks the required columns {', '.join(missing)}"
        )
    return df.withColumnsRenamed(
        {header: name for name, header in schemas.ACCIDENT_HEADERS.items()}
    )


def stream_accident_csv(files: Location) -> DataFrame:
    """Stream existing and new matching CSV files. An unexpected header or malformed record fails the stream."""
    header = list(schemas.ACCIDENT_HEADERS.values())
    reader = create_file_stream_reader(
        files.spark, _build_string_schema(header)
    ).options(**_STRICT_CSV | {"header": False})
    return _validate_and_drop_headers(
        reader.csv(files.path).toDF(*schemas.ACCIDENT_HEADERS), header
    )


def create_accident_csv_writer(accidents: DataFrame) -> DataFrameWriter:
    """Create a CSV writer that uses the standard header and writes both nulls and empty strings as empty fields."""
    renamed_df = accidents.withColumnsRenamed(schemas.ACCIDENT_HEADERS)
    return (
        renamed_df.write.format("csv")
        .mode("overwrite")
        .options(**_CSV_DIALECT, emptyValue="")
    )


def write_accident_csv(
    accidents: DataFrame, folder: Location, compressed: bool = False
) -> None:
    """Overwrite the folder with CSV files of bounded size. Rows are left unordered to avoid a shuffle.

    If `compressed`, the files are named ``*.csv.gz``; pass that pattern to `stream_accident_csv` to read them.
    """
    writer = create_accident_csv_writer(accidents).option(
        "maxRecordsPerFile", MAX_ROWS_PER_CSV
    )
    writer.options(**(_FAST_GZIP if compressed else {})).save(folder.path)


def read_census_json(files: Location, pretty_printed: bool = False) -> DataFrame:
    """Read nested census records from the matching JSON files, failing on any malformed record.

    Each line, or each file if `pretty_printed`, holds one record or an array of records.
    """
    # Spark's reader rejects 70123.0 as a bigint, so integer fields are read as decimals first.
    type_overrides = {schemas.BIGINT: DecimalType(38, 18)}
    lenient_schema = schemas.struct_of(
        **{
            f.name: type_overrides.get(f.dataType, f.dataType)
            for f in schemas.CENSUS_FIELDS
        }
    )
    schema = schemas.struct_of(
        recordid=schemas.TEXT, record_timestamp=schemas.TEXT, fields=lenient_schema
    )
    records = read_matching_files(
        files, "json", schema=schema, mode="FAILFAST", multiLine=pretty_printed
    )
    fields = struct(
        *(
            _cast_census_field(field).alias(field.name)
            for field in schemas.CENSUS_FIELDS
        )
    )
    return records.select(
        "recordid",
        col("record_timestamp").try_cast(schemas.TIMESTAMP_NTZ),
        when(col("fields").isNotNull(), fields).alias("fields"),
    )


def write_census_json(census: DataFrame, folder: Location) -> None:
    """Overwrite the folder with the records as JSON lines, preserving nesting and nulls."""
    census.write.options(**_JSON_DIALECT, maxRecordsPerFile=0).json(
        folder.path, mode="overwrite"
    )


def to_json_lines(census: DataFrame) -> DataFrame:
    """Serialize each record to a JSON line in ``value``, preserving all columns, nesting and nulls."""
    return census.select(to_json(struct("*"), _JSON_DIALECT).alias("value"))


def count_data_files(files: Location) -> int:
    """Recursively count the files at a path or glob pattern, excluding marker and checksum files.

    Spark lists large directory trees in parallel. No file is opened, and only the count is fetched from the JVM.
    """
    if not files.has_matches():
        return 0
    return len(
        read_matching_files(
            files, "binaryFile", recursiveFileLookup=True
        )._jdf.inputFiles()
    )


def list_data_files(source: Location) -> DataFrame:
    """List a file, or a folder's top-level files, as URIs in ``file``. Avoids a scan, which would skip empty files."""
    spark = source.spark
    paths = read_matching_files(
        source, "binaryFile", recursiveFileLookup=True
    )._jdf.inputFiles()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    path_dataset = spark._jsparkSession.createDataset(path_seq, string_encoder)
    file = col("value")
    is_top_level = _path_depth(file) <= _path_depth(lit(source.uri)) + 1
    return (
        DataFrame(path_dataset.toDF(), spark)
        .filter(is_top_level)
        .select(file.alias("file"))
    )


def _build_string_schema(names: list[str]) -> StructType:
    return schemas.struct_of(**dict.fromkeys(names, schemas.TEXT))


def _validate_and_drop_headers(records: DataFrame, header: list[str]) -> DataFrame:
    """Strip the CR that CRLF leaves in the last field, then validate and drop header rows.

    Spark's built-in header check fails on the trailing CR. A record counts as a header if it contains several of the
    column names. Spark's part files use LF line endings, so nothing is stripped from them.
    """
    file = input_file_name()
    last_field = col(f"`{records.columns[-1]}`")
    has_crlf_ending = last_field.endswith("\r") & ~file.rlike(r"/part-[^/]*\z")
    stripped_field = nullif(left(last_field, length(last_field) - 1), lit(""))
    normalized_df = records.withColumn(
        records.columns[-1], when(has_crlf_ending, stripped_field).otherwise(last_field)
    )

    fields = array(*(f"`{name}`" for name in normalized_df.columns))
    matched_names = array_intersect(
        transform(fields, lower), lit([name.lower() for name in header])
    )
    is_data = col("start_time").between("0", ":") | (
        size(matched_names) < _MIN_HEADER_NAME_MATCHES
    )
    # Spark auto-generates names (_c0, _c1, ...) for blank header fields.
    expected_header = lit(
        [None if name == f"_c{i}" else name for i, name in enumerate(header)]
    )
    header_error = raise_error(
        concat(lit("CSV header does not conform to that of the other files: "), file)
    )
    return normalized_df.filter(
        when(is_data, True)
        .when(fields == expected_header, False)
        .otherwise(header_error)
    )


def _path_depth(uri: Column) -> Column:
    return regexp_count(uri, lit("/[^/]"))


def _cast_census_field(field: StructField) -> Column:
    value = col("fields")[field.name]
    if field.dataType != schemas.BIGINT:
        return value
    cast_error = raise_error(
        concat(lit(f"{field.name} is not a whole number: "), value.cast("string"))
    )
    return when(value != floor(value), cast_error).otherwise(value.cast("bigint"))
