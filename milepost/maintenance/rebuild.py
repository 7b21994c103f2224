"""Monthly full refresh: rebuild the lake in place from a new full snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from milepost.operators.frames import union_all
from milepost.plans.build import build_lake
from milepost.schemas import FACT_PARTITIONS
from milepost.sources.lake import Lake
from milepost.sources.scratch import materialize


def rebuild_lake(snapshot: DataFrame, census: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite all tables of an existing lake; return monthly fact row counts as ``n_before`` and ``n_after``."""

    def count_rows_by_month(count_col: str) -> DataFrame:
        return (
            lake.accidents.read()
            .groupBy(*FACT_PARTITIONS)
            .agg(count("*").alias(count_col))
        )

    counts_before = materialize(count_rows_by_month("n_before"))
    build_lake(snapshot, census, lake)
    grouped_counts = union_all([counts_before, count_rows_by_month("n_after")]).groupBy(
        *FACT_PARTITIONS
    )
    return grouped_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_before", "n_after"))
    )
