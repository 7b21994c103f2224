"""Accident durations and interval overlaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from milepost.functions.clock import (
    DAY,
    WEEK,
    from_epoch_seconds,
    slot,
    to_epoch_seconds,
    to_utc,
)
from milepost.functions.parsing import (
    parse_epoch_seconds,
    is_severe,
    parse_timestamp_ntz,
)
from milepost.operators.frames import deduplicate_by_id, null_safe_join, alias_columns
from milepost.operators.intervals import merge_intervals
from milepost.operators.running import with_running_aggregate
from milepost.plans.fact import with_lake_names
from milepost.schemas import CITY_KEY, STREET_KEY


def compute_utc_times(accidents: DataFrame) -> DataFrame:
    """Convert each accident's start and end to UTC and compute elapsed seconds, accounting for DST transitions."""
    local_times = deduplicate_by_id(
        accidents,
        "timezone",
        start=(parse_timestamp_ntz, "start_time"),
        end=(parse_timestamp_ntz, "end_time"),
    )
    utc_times = local_times.select(
        *alias_columns(
            accident_id=col("id"),
            start_utc=to_utc("start", "timezone"),
            end_utc=to_utc("end", "timezone"),
        )
    )
    return utc_times.withColumn(
        "elapsed_seconds", to_epoch_seconds("end_utc") - to_epoch_seconds("start_utc")
    )


def compute_clearance_percentiles(
    accidents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of clearance time in seconds, by city and severity.

    Uses a cumulative histogram because Spark's exact percentile would hold a group's values in memory.
    """
    group_keys = [*CITY_KEY, "severity"]
    intervals = with_lake_names(
        _get_valid_intervals(accidents, "city", "state", "severity")
    )
    histogram = intervals.groupBy(
        *group_keys, (col("end") - col("start")).alias("seconds")
    ).agg(count("*").alias("n"))
    totals = histogram.groupBy(*group_keys).agg(F.sum("n").alias("n_accidents"))
    histogram = histogram.withColumn("slab", slot("seconds", DAY))
    cumulative = with_running_aggregate(
        histogram, "up_to_here", F.sum, "n", group_keys, "slab", ["seconds"]
    )
    conditions = {
        pct: col("up_to_here") * 100 >= col("n_accidents") * pct for pct in percentiles
    }
    return (
        null_safe_join(cumulative, totals, group_keys)
        .groupBy(*group_keys, "n_accidents")
        .agg(
            *(
                F.min(when(cond, col("seconds"))).alias(f"p{pct}_seconds")
                for pct, cond in conditions.items()
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def compute_peak_concurrency(accidents: DataFrame) -> DataFrame:
    """Compute each city's peak concurrent accidents, first peak time, and total time with an active accident.

    Intervals are half-open: an accident that ends as another starts does not overlap it.
    """
    start_event = struct(*alias_columns(second=col("start"), opens=lit(True)))
    end_event = struct(*alias_columns(second=col("end"), opens=lit(False)))
    deltas = (
        with_lake_names(_get_valid_intervals(accidents, "city", "state"))
        .select(*CITY_KEY, inline(array(start_event, end_event)))
        .groupBy(*CITY_KEY, "second")
        .agg(*alias_columns(n_starts=count_if("opens"), n_ends=count_if(~col("opens"))))
        .withColumns(
            {"change": col("n_starts") - col("n_ends"), "slab": slot("second", WEEK)}
        )
    )
    concurrency = with_running_aggregate(
        deltas, "open", F.sum, "change", CITY_KEY, "slab", ["second"]
    )
    n_active, second = col("open"), col("second")
    # Total busy time is the sum of the busy periods' end times minus the sum of their start times.
    signed_boundary = when(n_active == 0, second).when(
        n_active == col("change"), -second
    )
    return concurrency.groupBy(*CITY_KEY).agg(
        F.sum("n_starts").alias("n_accidents"),
        F.max(n_active).alias("peak_open"),
        from_epoch_seconds(min_by(second, struct(-n_active, second))).alias("peak_at"),
        F.sum(signed_boundary).alias("busy_seconds"),
    )


def merge_disruption_intervals(accidents: DataFrame) -> DataFrame:
    """Merge each street's overlapping or adjacent accident intervals into continuous disruption periods."""
    intervals = _get_valid_intervals(
        accidents.dropna(subset=list(STREET_KEY)), *STREET_KEY, "severity"
    )
    with_counts = intervals.withColumns(
        {"n_accidents": lit(1), "n_severe": is_severe().cast("int")}
    )
    periods = merge_intervals(with_counts, STREET_KEY, ["n_accidents", "n_severe"])
    bounds = alias_columns(
        period_start=from_epoch_seconds("start"), period_end=from_epoch_seconds("end")
    )
    return periods.select(*STREET_KEY, *bounds, "n_accidents", "n_severe")


def _get_valid_intervals(accidents: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated accidents of positive duration, with ``start`` and ``end`` in wall-clock seconds."""
    time_parsers = {
        "start": (parse_epoch_seconds, "start_time"),
        "end": (parse_epoch_seconds, "end_time"),
    }
    return deduplicate_by_id(accidents, *columns, **time_parsers).filter(
        col("end") > col("start")
    )
