"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written tables rather than cached blocks, so they outlive any executor and cut the lineage of
iterative jobs. They also make joins safe against hot keys: a written table has a true size to check before
a broadcast, and Spark can split its skewed partitions, which it cannot do in a join with a fresh aggregate.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from milepost.errors import MissingInputError
from milepost.sources.storage import Location

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, falling back to the system temp folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise MissingInputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a folder that is deleted when the enclosing `scratch_scope` ends, or on application exit if there is none."""
    scope = _current_scope.get()
    return (
        scope.new_folder(label)
        if scope
        else get_checkpoint_folder(spark).folder_until_exit(f"milepost-{label}")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch space on exit. Use for jobs that write all their output before the block ends."""
    with get_checkpoint_folder(spark).folder_until_done("milepost-scope") as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to scratch space and read it back, using the `spark` session if given."""
    spark = spark or df.sparkSession
    path = (create_scratch_folder(spark, "rows") / "data").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with numeric aggregates observed during the write, avoiding an extra job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            *(aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates)),
        )
    )
    return materialized_df, [observation.get[str(i)] for i in range(len(aggregates))]


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result and clean up the intermediate scratch data."""
    path = (create_scratch_folder(spark, "result") / "data").path
    with scratch_scope(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
