"""Detect faulty weather stations whose readings could distort downstream analysis.

Readings are first aggregated per sensor and day. This bounds each sensor's window partition by the number of days,
and each region-day group by the number of stations, regardless of accident volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    month,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from milepost.functions.geo import COORDINATE_PARSERS
from milepost.functions.parsing import parse_double, parse_timestamp_ntz
from milepost.operators.frames import (
    alias_columns,
    union_all,
    with_columns_evaluated_once,
)
from milepost.operators.intervals import merge_intervals
from milepost.operators.ranking import first_per_key
from milepost.sources.scratch import materialize, materialize_job

# Physically possible (min, max) readings for each measure.
VALID_RANGES = {
    "temperature": (-80, 135),
    "humidity": (0, 100),
    "pressure": (19, 32),
    "wind_speed": (0, 200),
    "visibility": (0, 150),
    "precipitation": (0, 15),
}
# Lower bound on the regional standard deviation, and the minimum offset to report. Visibility and precipitation are
# only range-checked, because fog and showers are highly localised and usually absent.
MIN_SPREAD = {"temperature": 3.0, "humidity": 8.0, "pressure": 0.2, "wind_speed": 8.0}
# Readings that can legitimately stay constant for days.
SATURATION_VALUES = {"humidity": 100, "wind_speed": 0}
REGION_DEGREES = 2
MIN_REGION_STATIONS = 3
MIN_SEASON_DAYS = 20
SEASON_SIGMAS = 4.0
NEIGHBOUR_SIGMAS = 3.0
STUCK_DAYS = 10
DRIFT_DAYS = 15
DRIFT_SIGMAS = 5.0

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
_SIGMA_PER_MAD = 1.4826
_SENSOR_KEY = ["airport_code", "measure"]
_CELL_KEY = ["row", "column"]


def detect_fault_periods(accidents: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return one row per station, measure, reason and period, merging flagged days at most `max_gap_days` apart.

    Each day is assigned the first matching reason:

    - ``impossible``: a reading is outside `VALID_RANGES`.
    - ``stuck``: the day is part of a run of at least `STUCK_DAYS` consecutive reporting days with identical readings.
    - ``too_high`` or ``too_low``: the daily mean deviates from both the seasonal baseline and the region's other
      stations on that day, so a regional cold snap is not flagged. The baseline also comes from those stations,
      falling back to the station's own median if it has no neighbours.
    - ``drifting``: over a centred window of `DRIFT_DAYS` reporting days, the station has a sustained offset from its
      region that is not explained by its noise or its usual bias.

    A region is a grid cell and its eight neighbours. Statistics are aggregated per region to avoid a pairwise join.
    """

    def build_fault_periods() -> DataFrame:
        daily_means = materialize(
            _flag_impossible_or_stuck_days(_daily_sensor_means(accidents))
        )
        valid_days = daily_means.filter(
            isnull("reason") & col("measure").isin(*MIN_SPREAD)
        )
        outlier_results = materialize(_flag_seasonal_outliers(valid_days))
        check_results = union_all(
            [
                daily_means,
                outlier_results,
                _detect_drift_days(outlier_results.filter(isnull("reason"))),
            ]
        )
        return _merge_into_periods(
            materialize(check_results.filter(isnotnull("reason"))), max_gap_days
        )

    return materialize_job(accidents.sparkSession, build_fault_periods)


def _daily_sensor_means(accidents: DataFrame) -> DataFrame:
    """Return each sensor's daily mean ``value`` and grid cell, averaging in-range and out-of-range readings separately."""
    station_accidents = accidents.dropna(subset=["airport_code"])
    readings = with_columns_evaluated_once(
        station_accidents.select(
            "airport_code", "weather_timestamp", *VALID_RANGES
        ).distinct(),
        date=parse_timestamp_ntz("weather_timestamp").cast("date"),
        **{name: parse_double(name) for name in VALID_RANGES},
    )
    is_in_range = _lookup_by_measure(
        {name: col("value").between(*bounds) for name, bounds in VALID_RANGES.items()}
    )
    constant_reading = when(F.min("value") == F.max("value"), F.min("value"))
    daily_means = (
        readings.unpivot(
            ["airport_code", "date"], list(VALID_RANGES), "measure", "value"
        )
        .dropna()
        .groupBy(
            *_SENSOR_KEY,
            *alias_columns(
                day=unix_date("date"), month=month("date"), possible=is_in_range
            ),
        )
        .agg(
            *alias_columns(
                value=avg("value"), only_reading=constant_reading, n_readings=count("*")
            )
        )
    )
    # Stations have no coordinates, so assign each to the grid cell where it has the most accidents.
    grid_row, grid_column = (
        floor(parse(raw_column) / REGION_DEGREES)
        for parse, raw_column in COORDINATE_PARSERS.values()
    )
    cell_counts = (
        station_accidents.groupBy(
            "airport_code", *alias_columns(row=grid_row, column=grid_column)
        )
        .count()
        .dropna()
    )
    station_cells = first_per_key(
        cell_counts, ["airport_code"], [-col("count"), *_CELL_KEY]
    ).drop("count")
    return daily_means.join(station_cells, "airport_code", "left")


def _flag_impossible_or_stuck_days(daily_means: DataFrame) -> DataFrame:
    """Add a ``reason`` for out-of-range and stuck days. For a stuck day, ``until`` is the next day in its run."""
    ordered_window = Window.partitionBy(*_SENSOR_KEY, "possible").orderBy("day")
    reading = col("only_reading")
    is_repeat = (reading == lag(reading).over(ordered_window)) & ~reading.eqNullSafe(
        _lookup_by_measure(SATURATION_VALUES)
    )
    runs = daily_means.withColumn(
        "run", count_if(~is_repeat.eqNullSafe(True)).over(ordered_window)
    )
    run_window = Window.partitionBy(*_SENSOR_KEY, "possible", "run")
    is_stuck = (
        col("possible")
        & col("measure").isin(*MIN_SPREAD)
        & (count("*").over(run_window) >= STUCK_DAYS)
    )
    reason = when(~col("possible"), "impossible").when(is_stuck, "stuck")
    return runs.withColumns(
        {
            "reason": reason,
            "until": when(is_stuck, lead("day").over(run_window.orderBy("day"))),
        }
    )


def _flag_seasonal_outliers(daily_means: DataFrame) -> DataFrame:
    """Add the seasonal ``expected`` value and ``spread``, the daily ``regional`` median, and a ``reason`` for outliers."""
    geolocated_days = daily_means.dropna(subset=_CELL_KEY)
    season_key = [*_SENSOR_KEY, "month"]
    regional_baselines = materialize(_regional_baselines(geolocated_days))
    baselines = regional_baselines.unionByName(
        _sensor_baselines(daily_means).join(regional_baselines, season_key, "left_anti")
    )
    region_day_key = ["measure", "day", *_CELL_KEY]
    aggregations = alias_columns(
        n_stations=count("*"), total=F.sum("value"), regional=median("value")
    )
    regional_stats = (
        _with_neighbour_cells(geolocated_days)
        .groupBy(*region_day_key)
        .agg(*aggregations)
    )

    value = col("value")
    spread = greatest("spread", _lookup_by_measure(MIN_SPREAD))
    neighbour_mean = try_divide(col("total") - value, col("n_stations") - 1)
    matches_neighbours = (
        F.abs(value - neighbour_mean) <= NEIGHBOUR_SIGMAS * spread
    ).eqNullSafe(True)
    is_outlier = (
        F.abs(value - col("expected")) > SEASON_SIGMAS * spread
    ) & ~matches_neighbours
    reason = when(
        is_outlier, when(value > col("expected"), "too_high").otherwise("too_low")
    )
    enriched = daily_means.join(baselines, season_key, "left").join(
        regional_stats, region_day_key, "left"
    )
    return enriched.withColumns({"reason": reason, "spread": spread})


def _regional_baselines(daily_means: DataFrame) -> DataFrame:
    """Compute ``expected`` and ``spread`` per sensor and calendar month from the region's other stations."""
    moments = {"n": lit(1), "total": col("value"), "squares": F.pow("value", 2)}
    region_key = ["measure", "month", *_CELL_KEY]
    sensor_moments = daily_means.groupBy("airport_code", *region_key).agg(
        *(F.sum(value).alias(name) for name, value in moments.items())
    )
    regional_moments = (
        _with_neighbour_cells(sensor_moments)
        .groupBy(*region_key)
        .agg(*(F.sum(name).alias(f"pooled_{name}") for name in moments))
    )

    n, total, sum_of_squares = (col(f"pooled_{name}") - col(name) for name in moments)
    spread = sqrt(greatest(sum_of_squares / n - F.pow(total / n, 2), lit(0)))
    eligible_sensors = sensor_moments.join(regional_moments, region_key).filter(
        n >= MIN_SEASON_DAYS
    )
    return eligible_sensors.select(
        *_SENSOR_KEY, "month", *alias_columns(expected=total / n, spread=spread)
    )


def _sensor_baselines(daily_means: DataFrame) -> DataFrame:
    """Compute each sensor's own baselines over centred three-month windows, using medians for robustness to faults."""
    months = array(*((col("month") + offset + 11) % 12 + 1 for offset in (-1, 0, 1)))
    seasonal_values = daily_means.select(
        *_SENSOR_KEY, explode(months).alias("month"), "value"
    )
    with_median = seasonal_values.withColumn(
        "expected", median("value").over(Window.partitionBy(*_SENSOR_KEY, "month"))
    )
    spread = _SIGMA_PER_MAD * median(F.abs(col("value") - col("expected")))
    baselines = with_median.groupBy(*_SENSOR_KEY, "month", "expected").agg(
        *alias_columns(spread=spread, n=count("*"))
    )
    return baselines.filter(col("n") >= MIN_SEASON_DAYS).drop("n")


def _detect_drift_days(daily_means: DataFrame) -> DataFrame:
    """Return the days on which a sensor's rolling mean offset from the regional median is significant."""
    sensor_window = Window.partitionBy(*_SENSOR_KEY)
    ordered_window = sensor_window.orderBy("day")
    rolling_window = ordered_window.rowsBetween(-(DRIFT_DAYS // 2), DRIFT_DAYS // 2)
    offset = col("value") - col("regional")
    eligible_days = daily_means.filter(col("n_stations") >= MIN_REGION_STATIONS)
    offset_deltas = eligible_days.withColumn(
        "step", offset - lag(offset).over(ordered_window)
    )

    # Estimate noise from day-to-day differences so that drift does not inflate it.
    noise = sqrt(avg(F.pow("step", 2)).over(sensor_window) / 2)
    threshold = greatest(
        DRIFT_SIGMAS * noise / sqrt(count("*").over(rolling_window)),
        _lookup_by_measure(MIN_SPREAD),
    )
    # Elevation or a coastal location can cause a permanent bias, so allow for one of up to twice the spread.
    bias = greatest(
        least(median(offset).over(sensor_window), 2 * col("spread")), -2 * col("spread")
    )
    rolling_offset = avg(offset).over(rolling_window)
    is_drifting = (count("*").over(sensor_window) >= DRIFT_DAYS) & (
        least(F.abs(rolling_offset), F.abs(rolling_offset - bias)) > threshold
    )
    next_drift_day = when(
        lead("is_apart").over(ordered_window), lead("day").over(ordered_window)
    )
    drift_days = (
        offset_deltas.withColumn("is_apart", is_drifting)
        .withColumn("until", next_drift_day)
        .filter("is_apart")
    )
    return drift_days.withColumns(
        {"reason": lit("drifting"), "expected": col("regional")}
    )


def _merge_into_periods(flagged_days: DataFrame, max_gap_days: int) -> DataFrame:
    count_columns = {"n_days": lit(1), "n_norms": isnotnull("expected").cast("int")}
    intervals = flagged_days.withColumns(
        {"start": col("day"), "end": coalesce("until", "day"), **count_columns}
    )
    sum_columns = ["n_days", "n_readings", "value", "expected", "n_norms"]
    return merge_intervals(
        intervals,
        [*_SENSOR_KEY, "reason"],
        sum_columns,
        gap=max_gap_days,
        slab_width=366,
    ).select(
        *_SENSOR_KEY,
        "reason",
        date_from_unix_date("start").alias("first_date"),
        date_from_unix_date("end").alias("last_date"),
        "n_days",
        "n_readings",
        (col("value") / col("n_days")).alias("observed_mean"),
        try_divide("expected", "n_norms").alias("expected_mean"),
    )


def _with_neighbour_cells(df: DataFrame) -> DataFrame:
    for axis in _CELL_KEY:
        df = df.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    return df


def _lookup_by_measure(values_by_measure: dict[str, Column | float]) -> Column:
    return coalesce(
        *(
            when(col("measure") == name, value)
            for name, value in values_by_measure.items()
        )
    )
