"""Data profiling for string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from milepost.functions.parsing import is_plain_decimal
from milepost.operators.frames import alias_columns, union_all

_COLUMNS_PER_SCAN = 4


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact statistics per string column: null, distinct, numeric and padded counts, max length and mode.

    Values are aggregated first, so each check runs once per distinct value. Columns are scanned in small
    batches, which adds no I/O for columnar files and keeps each task's aggregation hash table small.
    """
    column_batches = [
        df.columns[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(df.columns), _COLUMNS_PER_SCAN)
    ]
    unpivoted = union_all(
        df.unpivot([], batch, "column_name", "value") for batch in column_batches
    )
    frequencies = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholder_rows = df.sparkSession.range(1).select(
        *alias_columns(column_name=explode(lit(df.columns)), n=lit(0))
    )

    value, frequency = col("value"), col("n")
    metric_conditions = {
        "n_null": value.isNull(),
        "n_numeric": is_plain_decimal(value),
        "n_padded": value.startswith(" ") | value.endswith(" "),
    }
    profile = (
        union_all([frequencies, placeholder_rows])
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            count(value).alias("n_distinct"),
            *(
                F.sum(when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            ),
            F.max(length(value)).alias("max_length"),
            F.min(
                when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
            ).alias("top"),
        )
    )
    return profile.select(
        *(
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            "n_numeric",
            "n_padded",
            "max_length",
        ),
        *alias_columns(
            top_value=col("top.value"), top_count=zeroifnull(-col("top.rarity"))
        ),
    )
