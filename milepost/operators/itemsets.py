"""Frequent itemset mining over column values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from milepost.operators.frames import null_safe_join
from milepost.sources.scratch import materialize


def find_frequent_itemsets(
    counts: DataFrame,
    stages: Sequence[Sequence[str]],
    support_column: str,
    min_support: int,
) -> DataFrame:
    """Sum the count columns for every itemset whose `support_column` total is at least `min_support`.

    `counts` has the columns named in `stages`, plus count columns. In the result a null means that the
    column is not part of the itemset; the empty itemset is included.

    A full cube over n columns would expand each row 2^n times. Instead, columns are rolled up one stage
    at a time, and infrequent itemsets are pruned before the next stage (the Apriori principle).
    Put high-cardinality columns first.
    """
    item_columns = [name for stage in stages for name in stage]
    agg_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name not in item_columns
    ]
    processed_columns = []
    for stage in stages:
        if processed_columns:
            counts = materialize(counts)
            frequent = (
                counts.groupBy(*processed_columns)
                .agg(F.sum(support_column).alias(support_column))
                .filter(col(support_column) >= min_support)
            )
            counts = null_safe_join(
                counts,
                frequent.select(*processed_columns),
                processed_columns,
                "left_semi",
            )
        for name in stage:
            value_and_null = array_distinct(array(name, lit(None)))
            counts = counts.withColumn(name, explode(value_and_null))
        counts = counts.groupBy(*item_columns).agg(*agg_exprs)
        processed_columns += stage
    return counts.filter(col(support_column) >= min_support)
