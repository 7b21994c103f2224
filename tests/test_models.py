"""Tests for model accuracy on held-out accidents and for scoring edge-case rows."""

import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.models import queries
from milepost.models.forecast import forecast_by_state
from milepost.models.predictors import DURATION, PREDICTORS, SEVERITY_FROM_DESCRIPTION
from milepost.models.regimes import REGIME_MEASURE_RANGES, cluster_weather_regimes
from milepost.models.topics import cluster_descriptions
from milepost.sources.scratch import materialize_with_metrics
from tests.support.comparison import fetch_sql_rows
from tests.support.rows import make_accident, make_accidents_df, collect_sorted_values

SCORED_ACCIDENTS = {
    "severity_classifier": "graded AND year(start_date) >= 2019",
    "description_severity_classifier": "NOT coalesce(graded AND year(start_date) < 2019, false)",
    "duration_regression": "ended > started AND year(started) >= 2019",
}

MEDIAN_MINUTES_SQL = """
SELECT median(date_diff('second', started, ended) / 60) FROM accidents WHERE ended > started AND year(started) < 2019
"""

MEAN_DAILY_COUNT_SQL = """
SELECT state, count(*) / (DATE '2019-10-01' - DATE '2016-02-01') FROM accidents
WHERE state IS NOT NULL AND start_date BETWEEN DATE '2016-02-01' AND DATE '2019-09-30' GROUP BY state
"""

VALID_WEATHER_SQL = """
SELECT id, [temperature_number, humidity_number, visibility_number, wind_speed_number] FROM accidents
WHERE temperature_number BETWEEN -60 AND 140 AND humidity_number BETWEEN 0 AND 100
  AND visibility_number BETWEEN 0 AND 100 AND wind_speed_number BETWEEN 0 AND 200
"""


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(predictions: pd.DataFrame) -> float:
    labelled = predictions.dropna(subset="is_severe")
    is_severe = labelled.is_severe.astype(bool)
    return (labelled.p_severe.rank()[is_severe].mean() - (is_severe.sum() + 1) / 2) / (
        ~is_severe
    ).sum()


def test_severity_classifier_meets_auc_threshold_and_is_calibrated(
    spark, sample_tables
):
    predictions = to_pandas(queries.severity_classifier(spark, sample_tables))
    assert area_under_roc(predictions) >= 0.70
    assert predictions.p_severe.mean() == pytest.approx(
        predictions.is_severe.mean(), abs=0.05
    )


def test_description_severity_classifier_meets_auc_threshold(spark, sample_tables):
    assert (
        area_under_roc(
            to_pandas(queries.description_severity_classifier(spark, sample_tables))
        )
        >= 0.80
    )


def test_duration_regression_beats_median_baseline(spark, sample_tables):
    predictions = to_pandas(queries.duration_regression(spark, sample_tables))
    ((median,),) = fetch_sql_rows(MEDIAN_MINUTES_SQL, sample_tables)

    def mean_absolute_log_error(predicted: pd.Series | float) -> float:
        return np.log(predicted / predictions.actual_minutes).abs().mean()

    assert mean_absolute_log_error(
        predictions.predicted_minutes
    ) <= 0.85 * mean_absolute_log_error(median)


@pytest.mark.parametrize("name", SCORED_ACCIDENTS)
def test_every_held_out_accident_gets_one_finite_score(spark, awkward_tables, name):
    predictions = to_pandas(getattr(queries, name)(spark, awkward_tables))
    held_out_rows = fetch_sql_rows(
        f"SELECT id FROM accidents WHERE {SCORED_ACCIDENTS[name]}", awkward_tables
    )

    assert sorted(predictions.accident_id) == sorted(
        accident_id for (accident_id,) in held_out_rows
    )
    assert (
        predictions.iloc[:, -1]
        .between(0, 1 if "p_severe" in predictions else np.finfo(float).max)
        .all()
    )


def test_duration_model_predicts_multi_day_durations(folder):
    closures = [
        make_accident(f"closure-{i}", severity="4", end_time="2019-02-11 05:46:00")
        for i in range(20)
    ]
    accidents_df = make_accidents_df(
        *closures, *(make_accident(f"bump-{i}") for i in range(20))
    )
    predicted_minutes = dict(
        DURATION.score(
            DURATION.train(accidents_df, folder / "model"), accidents_df
        ).collect()
    )
    assert (
        predicted_minutes["closure-0"],
        predicted_minutes["bump-0"],
    ) == pytest.approx((3 * 24 * 60, 30), rel=0.05)


def test_saved_model_uses_full_description_and_ignores_other_columns(folder):
    training_rows = [
        make_accident("a", severity="4", description="Road closed"),
        make_accident("b", severity="1", description="Shoulder blocked"),
    ]
    SEVERITY_FROM_DESCRIPTION.train(make_accidents_df(*training_rows), folder / "model")
    scoring_rows = [
        make_accident("plain", description="road closed"),
        make_accident(
            "shouted", description="ROAD CLOSED", severity="1", city="Smallville"
        ),
        make_accident("buried", description="slow " * 10_000 + "road closed"),
        make_accident("null", description=None),
        make_accident("empty", description=""),
    ]

    model = PipelineModel.load((folder / "model").path)
    scores = dict(
        SEVERITY_FROM_DESCRIPTION.score(
            model, make_accidents_df(*scoring_rows)
        ).collect()
    )

    assert scores["plain"] == scores["shouted"] > scores["null"] == scores["empty"]
    assert scores["buried"] > scores["empty"]


@pytest.mark.parametrize("name", PREDICTORS)
def test_predictor_trained_on_empty_input_returns_finite_score(folder, name):
    model = PREDICTORS[name].train(make_accidents_df(), folder / "model")
    ((_, score),) = (
        PREDICTORS[name].score(model, make_accidents_df({"id": "all-null"})).collect()
    )
    assert 0 < score < np.inf


@pytest.mark.parametrize("name", PREDICTORS)
def test_newly_trained_model_scores_in_session_with_observed_metrics(
    spark, folder, name
):
    materialize_with_metrics(spark.range(1), F.count("*"))
    severe_accident = make_accident(
        "grave",
        severity="4",
        description="Road closed",
        junction="True",
        end_time="2019-02-08 11:00:00",
    )
    accidents_df = make_accidents_df(severe_accident, make_accident("mild"))
    predictor = PREDICTORS[name]

    scores = dict(
        predictor.score(
            predictor.train(accidents_df, folder / "model"), accidents_df
        ).collect()
    )

    assert scores["grave"] > scores["mild"]


def test_forecast_beats_state_mean_baseline(spark, large_sample_tables):
    forecast = to_pandas(queries.state_count_forecast(spark, large_sample_tables))
    mean_by_state = dict(fetch_sql_rows(MEAN_DAILY_COUNT_SQL, large_sample_tables))

    def sum_squared_errors(predicted: pd.Series) -> float:
        return ((predicted - forecast.n_actual) ** 2).sum()

    assert forecast.groupby("state").forecast_date.nunique().to_dict() == dict.fromkeys(
        mean_by_state, 92
    )
    assert (forecast.n_forecast >= 0).all()
    assert sum_squared_errors(forecast.n_forecast) <= 0.85 * sum_squared_errors(
        forecast.state.map(mean_by_state)
    )


def test_forecast_from_sparse_history_is_bounded_and_has_no_data_leakage():
    history_rows = [
        make_accident("first", start_time="2019-09-29"),
        make_accident("second", start_time="2019-09-30"),
    ]
    future_rows = [
        make_accident("third", start_time="2019-10-01"),
        make_accident("elsewhere", start_time="2019-10-01", state="TX"),
    ]
    date_bounds = (
        queries.FIRST_DAY,
        queries.LAST_DAY_BEFORE_FORECAST,
        queries.LAST_DAY,
    )

    forecast = collect_sorted_values(
        forecast_by_state(make_accidents_df(*history_rows), *date_bounds), "n_forecast"
    )
    forecast_with_future_rows = collect_sorted_values(
        forecast_by_state(make_accidents_df(*history_rows, *future_rows), *date_bounds),
        "n_forecast",
    )

    assert forecast_with_future_rows == pytest.approx(forecast)
    assert 0 <= min(forecast) <= max(forecast) <= 1


def test_weather_regimes_have_low_inertia_and_assign_nearest_centroid(
    spark, sample_tables
):
    assignments = to_pandas(queries.weather_regimes(spark, sample_tables))
    valid_readings_by_id = dict(fetch_sql_rows(VALID_WEATHER_SQL, sample_tables))
    assert sorted(assignments.accident_id) == sorted(valid_readings_by_id)

    points = np.array(
        [valid_readings_by_id[accident_id] for accident_id in assignments.accident_id]
    )
    assigned_centroids = assignments[
        [f"centre_{name}" for name in REGIME_MEASURE_RANGES]
    ].to_numpy()

    def squared_distance(centroids: np.ndarray) -> np.ndarray:
        return (((points - centroids) / points.std(axis=0)) ** 2).sum(axis=1)

    min_squared_distances = np.min(
        [
            squared_distance(centroid)
            for centroid in np.unique(assigned_centroids, axis=0)
        ],
        axis=0,
    )
    assert set(assignments.regime) == set(range(6))
    assert np.allclose(squared_distance(assigned_centroids), min_squared_distances)
    assert (
        min_squared_distances.sum()
        <= 0.55 * squared_distance(points.mean(axis=0)).sum()
    )


def test_weather_regimes_separate_near_identical_readings():
    readings = ["-40", "100", "30.0", "30.1", "30.2", "30.3"]
    regimes_df = cluster_weather_regimes(
        make_accidents_df(
            *(make_accident(value, temperature=value) for value in readings)
        )
    )
    assert collect_sorted_values(regimes_df, "centre_temperature") == pytest.approx(
        sorted(map(float, readings))
    )


def test_constant_weather_yields_one_regime_and_invalid_weather_yields_none():
    single_regime_df = cluster_weather_regimes(
        make_accidents_df(make_accident("a"), make_accident("b"))
    )
    assert sorted(single_regime_df.collect()) == [
        (accident_id, 0, 36.9, 91.0, 10.0, 3.5) for accident_id in "ab"
    ]

    empty_df = cluster_weather_regimes(
        make_accidents_df(make_accident("a", humidity="101"))
    )
    assert (empty_df.dtypes, empty_df.collect()) == (single_regime_df.dtypes, [])


def test_topics_group_by_event_type_and_ignore_location():
    # The descriptions are synthetic.
    events = ["Truck overturned", "Vehicle fire", "Deer struck"]
    locations = ["on Mill Rd near Oak St", "on I-70 W past marker 12", "at Zinc Ave"]
    advisories = ["", " Expect delays.", " Lane blocked."]
    rng = random.Random(1)
    accidents = [
        make_accident(
            f"{event}-{i}",
            description=f"{event} {rng.choice(locations)}.{rng.choice(advisories)}",
        )
        for event in events
        for i in range(40)
    ]

    assignments = cluster_descriptions(
        make_accidents_df(
            *accidents, *accidents, make_accident("silent-0", description=None)
        )
    ).collect()

    assert len(assignments) == len(accidents) + 1
    assert {
        (row.accident_id.partition("-")[0], row.topic_terms) for row in assignments
    } == {
        ("Truck overturned", "overturned, truck"),
        ("Vehicle fire", "fire, vehicle"),
        ("Deer struck", "deer, struck"),
        ("silent", None),
    }
    assert len({row.topic for row in assignments}) == 4


def test_title_case_and_rare_events_get_their_own_topics():
    # The descriptions are synthetic.
    event_counts = {
        "Major Vehicle Fire": 3000,
        "Major Fuel Spill": 2000,
        "Major Deer Strike": 997,
        "Bridge Collapsed": 3,
    }
    rng = random.Random(1)
    streets = ["Mill Rd", "Oak St", "Zinc Ave", "Elm Rd"]
    accidents = [
        make_accident(
            f"{event}-{i}",
            street=street,
            description=f"{event} on {street} near {rng.choice(streets)}.",
        )
        for event, count in event_counts.items()
        for i, street in enumerate(rng.choices(streets, k=count))
    ]

    topic_counts = Counter(
        (row.topic, row.topic_terms)
        for row in cluster_descriptions(make_accidents_df(*accidents)).collect()
    )

    expected_terms = [
        "fire, vehicle",
        "fuel, spill",
        "deer, strike",
        "bridge, collapsed",
    ]
    assert topic_counts == dict(zip(enumerate(expected_terms), event_counts.values()))


def topics_by_group(groups: dict[str, list[str]], **options) -> dict[str, set]:
    accidents = [
        make_accident(f"{group}-{i}", description=description)
        for group, descriptions in groups.items()
        for i, description in enumerate(descriptions)
    ]
    assignments = cluster_descriptions(
        make_accidents_df(*accidents), **options
    ).collect()
    return {
        group: {
            row.topic for row in assignments if row.accident_id.startswith(f"{group}-")
        }
        for group in groups
    }


def test_topic_with_varied_descriptions_is_found_among_many_small_duplicate_groups():
    # The descriptions and their tokens are synthetic.
    unique_tokens = map("".join, product("q", *[ascii_lowercase] * 3))
    groups = {
        "fire": ["Vehicle fire on the road"] * 280,
        "copies": [f"{next(unique_tokens)} {next(unique_tokens)}" for _ in range(600)]
        * 2,
        "sinkhole": [
            f"Sinkhole opened on the road by {next(unique_tokens)}" for _ in range(200)
        ],
    }
    assert topics_by_group(groups, min_share=0.1) == {
        "fire": {0},
        "copies": {None},
        "sinkhole": {1},
    }


def test_only_viable_topic_seed_is_found_among_many_descriptions_with_shared_tokens():
    # The descriptions and their tokens are synthetic.
    unique_tokens = map("".join, product("q", *[ascii_lowercase] * 3))
    groups = {
        "copies": [f"{next(unique_tokens)} {next(unique_tokens)}" for _ in range(300)]
        * 2,
        # Two-token descriptions that share a first token are similar only to that token on its own, not to each other.
        "loose": [
            f"{first_token} {next(unique_tokens)}"
            for first_token in [next(unique_tokens) for _ in range(400)]
            for _ in range(10)
        ],
        "sinkhole": [
            "Sinkhole",
            *(f"Sinkhole {next(unique_tokens)}" for _ in range(9)),
        ],
    }
    assert topics_by_group(groups, min_share=0.002) == {
        "copies": {None},
        "loose": {None},
        "sinkhole": {0},
    }


def test_rejected_topic_candidate_leaves_accidents_available_to_later_candidates():
    # The descriptions are synthetic. Each longer sinkhole description is similar only to the shortest one.
    groups = {
        "fire": ["Vehicle fire"] * 993,
        "sinkhole": [
            "Sinkhole",
            *["Sinkhole opened", "Sinkhole widened", "Sinkhole reported"] * 2,
        ],
    }
    assert topics_by_group(groups, min_share=0.006) == {"fire": {0}, "sinkhole": {1}}


def test_descriptions_without_words_have_no_topic():
    assert cluster_descriptions(
        make_accidents_df(make_accident("a", description="123"))
    ).collect() == [("a", None, None)]
