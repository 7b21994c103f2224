"""Forecast daily accident counts per state."""

import datetime
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    datediff,
    explode,
    least,
    lit,
    sequence,
    sin,
    zeroifnull,
)

from milepost.functions.parsing import parse_date
from milepost.operators.frames import deduplicate_by_id
from milepost.schemas import BIGINT, DATE, DOUBLE, TEXT, struct_of
from milepost.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25
# Pseudo-count spread evenly over the training days, so that sparse data cannot produce a spurious trend.
_PRIOR_ACCIDENTS = 200
_FORECAST_SCHEMA = struct_of(
    state=TEXT, forecast_date=DATE, n_actual=BIGINT, n_forecast=DOUBLE
)


def forecast_by_state(
    accidents: DataFrame,
    train_start: datetime.date,
    train_end: datetime.date,
    forecast_end: datetime.date,
) -> DataFrame:
    """Return forecast and actual daily counts per state for the days after `train_end` through `forecast_end`.

    Most states have too few accidents to model individually, so a Poisson regression fits trend, day-of-week
    effects and annual seasonality to the national counts since `train_start`. The national forecast is then
    allocated by each state's share of accidents, exponentially weighted with a one-year half-life.
    """
    deduplicated = deduplicate_by_id(
        accidents, "state", day=(parse_date, "start_time")
    ).dropna()
    daily_counts = materialize(
        deduplicated.groupBy("state", "day").agg(count("*").alias("n"))
    )
    history = daily_counts.filter(col("day").between(train_start, train_end))
    (total,) = history.agg(F.sum("n")).first()
    if total is None:
        return accidents.sparkSession.createDataFrame([], _FORECAST_SCHEMA)

    daily_prior = lit(_PRIOR_ACCIDENTS / ((train_end - train_start).days + 1)).alias(
        "n"
    )
    prior_counts = accidents.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(train_start, train_end), daily_prior
    )
    national_counts = (
        history.drop("state")
        .unionByName(prior_counts)
        .groupBy("day")
        .agg(F.sum("n").alias("label"))
    )
    features = _calendar_features(train_end)
    regression = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-4)
    model = regression.fit(
        materialize(national_counts).withColumn("features", features)
    )

    weight = col("n") * F.pow(2.0, datediff("day", lit(train_end)) / _DAYS_PER_YEAR)
    state_weights = history.groupBy("state").agg(F.sum(weight).alias("weight"))
    share = col("weight") / state_weights.agg(F.sum("weight")).scalar()
    horizon = state_weights.select(
        "state",
        share.alias("share"),
        _explode_date_range(train_end + datetime.timedelta(1), forecast_end),
    )
    forecast = model.transform(horizon.withColumn("features", features)).join(
        daily_counts, ["state", "day"], "left"
    )
    expected_count = (
        col("prediction") * col("share") * (total / (total + _PRIOR_ACCIDENTS))
    )
    return forecast.select("state", "day", zeroifnull("n"), expected_count).toDF(
        *_FORECAST_SCHEMA.names
    )


def _explode_date_range(first_day: datetime.date, last_day: datetime.date) -> Column:
    return explode(sequence(lit(first_day), lit(last_day))).alias("day")


def _calendar_features(train_end: datetime.date) -> Column:
    years = datediff("day", lit(train_end)) / _DAYS_PER_YEAR
    # The trend is quadratic within the training period and extrapolated linearly after it.
    trend_terms = [years, F.pow(least(years, lit(0.0)), 2)]
    weekday_indicators = [
        (F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)
    ]
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * years)
        for harmonic in (1, 2)
        for trig_fn in (sin, cos)
    ]
    return array_to_vector(array(*trend_terms, *weekday_indicators, *fourier_terms))
