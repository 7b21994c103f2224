"""Accident counts over time. Rows are pre-aggregated, so window functions run only over calendar periods.

`date_range` gives a report's inclusive start and end dates and defaults to the range of all dated accidents.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    expr,
    floor,
    hour,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from milepost.analytics.severity import accident_count_aggs
from milepost.functions.parsing import is_severe, parse_timestamp_ntz
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.schemas import CITY_KEY

DateRange = tuple[datetime.date, datetime.date]


def compute_city_rates(
    star: DataFrame, cities: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Compute each city's yearly accidents per 100,000 residents and its rank within the state; ties share a rank."""
    counts = star.groupBy(*CITY_KEY, "year").agg(F.count("*").alias("n_accidents"))
    year = explode(sequence(*map(F.year, _get_date_bounds(star, date_range)))).alias(
        "year"
    )
    city_years = cities.dropna(subset=list(CITY_KEY)).select(
        *CITY_KEY, year, "total_population"
    )
    population = col("total_population")
    rank = F.rank().over(
        Window.partitionBy("state_code", "year").orderBy(desc("per_100k"))
    )
    return (
        city_years.join(counts, [*CITY_KEY, "year"], "left")
        .fillna({"n_accidents": 0})
        .withColumn(
            "per_100k", when(population > 0, col("n_accidents") * 100_000 / population)
        )
        .withColumn("state_rank", when(isnotnull("per_100k"), rank))
    )


def compute_monthly_trend(
    star: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Compute each state's monthly count, running total, three-month moving average and year-over-year change."""
    counts = star.groupBy(
        "state_code", trunc("start_time", "month").alias("month_start")
    ).agg(F.count("*").alias("n_accidents"))
    start_date, end_date = _get_date_bounds(star, date_range)
    months = sequence(trunc(start_date, "month"), end_date, expr("INTERVAL 1 MONTH"))
    state_window = Window.partitionBy("state_code").orderBy("month_start")
    n = col("n_accidents")
    n_prior_year = lag("n_accidents", 12).over(state_window)
    return _fill_missing_periods(
        counts, "state_code", "month_start", months, ["n_accidents"]
    ).withColumns(
        {
            "running_total": F.sum(n).over(state_window),
            "moving_avg_3": (
                n + lag(n, 1).over(state_window) + lag(n, 2).over(state_window)
            )
            / 3,
            "year_change": try_divide(n - n_prior_year, n_prior_year),
        }
    )


def detect_spike_days(
    star: DataFrame,
    date_range: DateRange | None = None,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_accidents: int = 3,
) -> DataFrame:
    """Find days when a city's count is more than `z_threshold` standard deviations above its trailing mean.

    Days without accidents count as 0. The comparison uses exact integer arithmetic, so a count equal to
    the threshold is never a spike. Days whose baseline would start before the date range are excluded.
    """
    daily = star.dropna(subset=["start_time"]).groupBy(
        *CITY_KEY, col("start_time").alias("spike_date")
    )
    daily = daily.agg(F.count("*").alias("n_accidents"))
    baseline_window = (
        Window.partitionBy(*CITY_KEY)
        .orderBy(unix_date("spike_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("n_accidents").cast("decimal(14,0)")
    terms = {"total": count, "squares": count * count}
    rolling_sums = {
        name: zeroifnull(F.sum(term).over(baseline_window))
        for name, term in terms.items()
    }

    # The deviation from the mean is scaled by baseline_days, and the variance by baseline_days squared.
    total = col("total")
    deviation = count * baseline_days - total
    variance = col("squares") * baseline_days - total * total
    has_full_baseline = col("spike_date") >= date_add(
        _get_date_bounds(star, date_range)[0], baseline_days
    )
    is_spike = (
        (count >= min_accidents)
        & (deviation > 0)
        & (deviation * deviation > variance * z_threshold**2)
    )
    baseline = alias_columns(
        baseline_mean=total.cast("double") / baseline_days,
        baseline_sd=sqrt(variance) / baseline_days,
    )
    return (
        daily.withColumns(rolling_sums)
        .filter(has_full_baseline & is_spike)
        .select(*daily.columns, *baseline)
    )


def compute_hour_of_week_profile(accidents: DataFrame) -> DataFrame:
    """Count accidents per state for all 168 hours of the week, by local start time; Monday is day 1."""
    valid_accidents = deduplicate_by_id(
        accidents,
        "state",
        start=(parse_timestamp_ntz, "start_time"),
        severe=(is_severe, "severity"),
    ).dropna()
    counts = valid_accidents.groupBy(
        "state", (weekday("start") * 24 + hour("start")).alias("hour")
    ).agg(*accident_count_aggs())
    hourly = _fill_missing_periods(
        counts, "state", "hour", sequence(lit(0), lit(167)), ["n_accidents", "n_severe"]
    )
    return hourly.select(
        "state",
        *alias_columns(
            day_of_week=floor(col("hour") / 24).cast("int") + 1,
            hour_of_day=col("hour") % 24,
        ),
        "n_accidents",
        "n_severe",
        (
            col("n_accidents") / F.sum("n_accidents").over(Window.partitionBy("state"))
        ).alias("share"),
    )


def _get_date_bounds(star: DataFrame, date_range: DateRange | None) -> list[Column]:
    bounds = date_range or star.agg(F.min("start_time"), F.max("start_time")).first()
    return [lit(day and day.isoformat()).cast("date") for day in bounds]


def _fill_missing_periods(
    counts: DataFrame,
    key: str,
    period_col: str,
    periods: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key for each of `periods`, zero-filling missing counts and dropping other periods."""
    entry = when(
        array_contains(periods, col(period_col)),
        struct(period_col, struct(*value_cols)),
    )
    by_key = counts.groupBy(key).agg(
        map_from_entries(collect_list(entry)).alias("found")
    )
    filled_cols = (
        zeroifnull(col("found")[col(period_col)][name]).alias(name)
        for name in value_cols
    )
    return by_key.withColumn(period_col, explode(periods)).select(
        key, period_col, *filled_cols
    )
