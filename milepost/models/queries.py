"""Named queries for the models. Predictive models use a time-based split: train on earlier data, score later data."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.functions.parsing import parse_date
from milepost.models import predictors
from milepost.models.forecast import forecast_by_state
from milepost.models.predictors import severe_label, duration_minutes
from milepost.models.regimes import cluster_weather_regimes
from milepost.models.topics import cluster_descriptions
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.source_tables import SNAPSHOT_DATE_RANGE, SourceTables

FIRST_DAY, LAST_DAY = SNAPSHOT_DATE_RANGE
FIRST_SCORED_DAY = datetime.date(2019, 1, 1)
LAST_DAY_BEFORE_FORECAST = datetime.date(2019, 9, 30)


def severity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each labelled accident from 2019 on is severe, using features known at its start."""
    accidents = SourceTables(spark, tables_dir).accidents
    predictor = predictors.SEVERITY_FROM_CIRCUMSTANCES
    model = predictor.train(
        accidents.filter(_is_before_scoring_period()),
        create_scratch_folder(spark, "trained") / "model",
    )
    return predictor.score(
        model,
        accidents.filter(~_is_before_scoring_period() & severe_label().isNotNull()),
        is_severe=severe_label(),
    )


def description_severity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score severity from the description alone for accidents that are from 2019 on, undated or unlabelled."""
    accidents = SourceTables(spark, tables_dir).accidents
    predictor = predictors.SEVERITY_FROM_DESCRIPTION
    is_training_row = (
        _is_before_scoring_period().eqNullSafe(True) & severe_label().isNotNull()
    )
    model = predictor.train(
        accidents.filter(is_training_row),
        create_scratch_folder(spark, "trained") / "model",
    )
    return predictor.score(
        model, accidents.filter(~is_training_row), is_severe=severe_label()
    )


def duration_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted and actual clearance time in minutes for each accident from 2019 on."""
    accidents = SourceTables(spark, tables_dir).accidents
    predictor = predictors.DURATION
    model = predictor.train(
        accidents.filter(_is_before_scoring_period()),
        create_scratch_folder(spark, "trained") / "model",
    )
    scored = predictor.score(
        model,
        accidents.filter(~_is_before_scoring_period()),
        actual_minutes=duration_minutes(),
    )
    return scored.dropna(subset=["actual_minutes"])


def state_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast and actual daily accident counts per state for Q4 2019."""
    return forecast_by_state(
        SourceTables(spark, tables_dir).accidents,
        FIRST_DAY,
        LAST_DAY_BEFORE_FORECAST,
        LAST_DAY,
    )


def weather_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each accident to one of six weather clusters."""
    return cluster_weather_regimes(SourceTables(spark, tables_dir).accidents)


def description_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each accident an incident topic by clustering the descriptions."""
    return cluster_descriptions(SourceTables(spark, tables_dir).accidents)


def _is_before_scoring_period() -> Column:
    return parse_date("start_time") < lit(FIRST_SCORED_DAY)
