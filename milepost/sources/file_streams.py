"""Structured Streaming file sources that pick up new files from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from milepost.sources.storage import Location

MAX_BATCH_BYTES_PER_CORE = 512 << 20


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in micro-batches sized to the cluster's parallelism."""
    max_batch_bytes = MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_batch_bytes)


def stream_parquet(folder: Location, schema: StructType) -> DataFrame:
    """Stream existing and new Parquet files from a folder."""
    return create_file_stream_reader(folder.spark, schema).parquet(folder.path)
