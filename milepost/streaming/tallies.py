"""Incremental updates to accident count tables from micro-batch deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.schemas import BIGINT
from milepost.sources.table import Table

COUNT_COLUMNS = {"n_accidents": BIGINT, "n_severe": BIGINT}


def apply_count_deltas(table: Table, deltas_df: DataFrame, change_id: str) -> list[str]:
    """Add the deltas, which may be negative, to the table's `COUNT_COLUMNS`, grouping by all other columns.

    Rows left with no accidents are deleted. Returns the affected partitions; no others are read or rewritten.
    """
    partitions = table.partitions_of(deltas_df)
    if not table.has_applied(change_id):
        existing_df = table.read_partitions(partitions)
        combined_df = existing_df.unionByName(deltas_df.select(*existing_df.columns))
        totals_df = combined_df.groupBy(*existing_df.drop(*COUNT_COLUMNS).columns).agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
        table.replace(totals_df.filter(col("n_accidents") > 0), partitions, change_id)
    return partitions
