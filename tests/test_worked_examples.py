"""Tests for reports, using small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

from milepost.analytics.dashboards import build_accident_cube
from milepost.analytics.durations import compute_clearance_percentiles
from milepost.analytics.severity import (
    RULE_COLUMNS,
    compute_condition_odds_ratios,
    mine_severity_rules,
)
from milepost.maintenance.history import join_census_as_of, build_city_history
from milepost.maintenance.versions import fact_changes
from milepost.plans.fact import star_rows
from milepost.quality.deliveries import lateness_report
from milepost.quality.drift import monthly_drift
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_census_df,
    make_census_record,
    make_deliveries_df,
    make_delivery,
)

CENSUS = [make_census_record("r1"), make_census_record("r2", state_code="TX")]
RELEASES = [
    make_census_record("s2", "2017-01-01", total_population=999),
    make_census_record("s1", "2017-01-01", total_population=100),
    make_census_record("s3", "2017-06-01", total_population=100),
    make_census_record("s4", "2018-01-01 00:00:01", total_population=None),
    make_census_record("s5", "2019-01-01", total_population=100),
    make_census_record("s6", "2019-01-01", city=None),
]


def make_accidents(count: int, **changes: str | None) -> list[dict]:
    return [make_accident(f"{changes}-{index}", **changes) for index in range(count)]


def test_odds_ratios_are_stratified_by_city():
    # Ohio has a=3, b=1, c=1, d=5 and Texas a=1, b=1, c=2, d=1, so the odds ratio is (15/10 + 1/5) / (1/10 + 2/5).
    contingency_counts = {
        ("OH", "Snow"): (3, 1),
        ("OH", "Clear"): (1, 5),
        ("TX", "Snow"): (1, 1),
        ("TX", "Clear"): (2, 1),
    }
    rows = [
        make_accident("ungraded", severity="5"),
        make_accident("no-station", airport_code=None),
    ]
    for (state, condition), counts in contingency_counts.items():
        for severity, count in zip("31", counts):
            rows += 2 * make_accidents(
                count, state=state, weather_condition=condition, severity=severity
            )

    odds_ratios_df = compute_condition_odds_ratios(
        star_rows(make_accidents_df(*rows), make_census_df(*CENSUS))
    )

    assert_same_rows(
        odds_ratios_df.collect(), [("Snow", 6, 4, 3.4), ("Clear", 9, 3, 1 / 3.4)]
    )


def test_cube_counts_distinct_cities_and_days_and_distinguishes_nulls_from_subtotals():
    rows = [
        *[make_accident("twice")] * 2,
        make_accident("same-day", state="TX"),
        make_accident("undated", start_time="unknown"),
    ]
    rows.append(make_accident("64-days-on", start_time="2019-04-13", severity="4"))
    cube = build_accident_cube(
        star_rows(make_accidents_df(*rows), make_census_df(*CENSUS))
    ).collect()

    expected = [
        (15, None, None, None, None, 5, 2, 2),
        (11, None, 2019, None, None, 4, 2, 2),
        (11, None, None, None, None, 1, 1, 0),
        (5, "OH", None, "2", None, 3, 1, 1),
        (5, "OH", None, "4", None, 1, 1, 1),
        (5, "TX", None, "2", None, 1, 1, 1),
    ]
    assert_same_rows([row for row in cube if row.rolled_up in (15, 11, 5)], expected)
    assert [
        sum(row.n_accidents for row in cube if row.rolled_up == grouping_id)
        for grouping_id in range(16)
    ] == [5] * 16


def test_severity_rules_require_minimum_support():
    # Four of the ten accidents with a valid severity are severe; minimum support is two severe accidents.
    null_fields = dict.fromkeys(name for stage in RULE_COLUMNS for name in stage)
    groups = [
        (2, "4", "True", "R"),
        (1, "3", "False", "R"),
        (1, "3", None, "L"),
        (1, "1", "True", "L"),
    ]
    groups += [(5, "2", None, "R"), (3, "0", "True", "R")]
    rows = [
        row
        for count, severity, junction, side in groups
        for row in make_accidents(
            count,
            **null_fields | {"severity": severity, "junction": junction, "side": side},
        )
    ]
    expected = [
        ("junction=True", 1, 3, 2, 2 / 3, 5 / 3),
        ("side=R", 1, 8, 3, 3 / 8, 15 / 16),
        ("junction=True;side=R", 2, 2, 2, 1.0, 2.5),
    ]
    assert_same_rows(
        mine_severity_rules(make_accidents_df(*rows), one_in=5).collect(), expected
    )


def test_clearance_percentiles_are_not_interpolated():
    end_times = [f"2019-02-08 05:46:{second:02}" for second in range(10)] + [
        "2019-02-11 05:46:00",
        "unknown",
    ]
    rows = [make_accident(end_time, end_time=end_time) for end_time in end_times] + [
        make_accident("ungraded", severity=None)
    ]
    expected = [
        ("Ashford", "OH", "2", 10, 5, 9, 259_200, 259_200),
        ("Ashford", "OH", None, 1, 1800, 1800, 1800, 1800),
    ]
    assert_same_rows(
        compute_clearance_percentiles(make_accidents_df(*rows, rows[1])).collect(),
        expected,
    )


def test_lateness_is_aggregated_per_daily_7am_run():
    deliveries_df = make_deliveries_df(
        *[make_delivery(1, "2020-01-09 07:00:00", "known", start_time="2019-12-31")]
        * 2,
        make_delivery(2, "2020-01-09 20:00:00", "new", start_time="2020-01-09"),
        make_delivery(3, "2020-01-10 06:59:59", "undated", start_time=None),
        make_delivery(4, "2020-01-10 07:00:00", "new", start_time="2020-01-13"),
    )
    expected = [
        (date(2020, 1, 10), "Roadwatch", 3, 2, 1, 2, 1, 10),
        (date(2020, 1, 11), "Roadwatch", 1, 0, 0, 1, -2, -2),
    ]
    assert_same_rows(
        lateness_report(
            deliveries_df, make_accidents_df(make_accident("known"))
        ).collect(),
        expected,
    )


def test_change_log_contains_only_net_fact_table_changes():
    existing_rows = [
        *map(make_accident, ("edited", "leaves", "same", "undone")),
        make_accident("enters", city="Smallville"),
    ]
    deliveries_df = make_deliveries_df(
        make_delivery(
            1, "2020-01-01", "edited", state="TX", humidity=None, wind_direction=None
        ),
        make_delivery(2, "2020-01-01", "leaves", city="Smallville"),
        make_delivery(3, "2020-01-01", "enters"),
        make_delivery(
            4, "2020-01-01", "same", street="Oak St", start_time="2019-02-08 23:00:00"
        ),
        make_delivery(6, "2020-01-01", "undone", severity="4"),
        make_delivery(5, "2020-01-02", "undone"),
        make_delivery(7, "2020-01-01", "never-listed", city="Smallville"),
    )
    expected = [
        ("edited", "update", "city,humidity,weather"),
        ("leaves", "delete", None),
        ("enters", "insert", None),
    ]
    assert_same_rows(
        fact_changes(
            make_accidents_df(*existing_rows), deliveries_df, make_census_df(*CENSUS)
        ).collect(),
        expected,
    )


def test_city_history_adds_a_version_when_values_change_or_revert():
    history_df = build_city_history(make_census_df(*RELEASES)).select(
        "version_no", "total_population", "valid_from", "valid_to"
    )
    v1_start = datetime(2017, 1, 1)
    v2_start = datetime(2018, 1, 1, 0, 0, 1)
    v3_start = datetime(2019, 1, 1)
    assert_same_rows(
        history_df.collect(),
        [
            (1, 100, v1_start, v2_start),
            (2, None, v2_start, v3_start),
            (3, 100, v3_start, None),
        ],
    )


def test_census_is_joined_as_of_start_of_accident_day():
    expected = [
        ("2016-12-31", None, None),
        ("2017-01-01", datetime(2017, 1, 1), 100),
        ("2018-01-01", datetime(2017, 6, 1), 100),
        ("2018-01-02", datetime(2018, 1, 1, 0, 0, 1), None),
        ("unknown", None, None),
    ]
    rows = [make_accident(day, start_time=day) for day, *_ in expected] + [
        make_accident("unlisted", city=None)
    ]
    actual_df = join_census_as_of(make_accidents_df(*rows), make_census_df(*RELEASES))
    assert_same_rows(
        actual_df.select("accident_id", "published_at", "total_population").collect(),
        expected,
    )


def test_drift_detects_new_spellings_and_zeros_replacing_nulls():
    rows = make_accidents(
        3, start_time="2018-12-01", wind_direction="North", precipitation=None
    )
    rows += make_accidents(
        1, start_time="2018-12-01", wind_direction="SW", precipitation="0.02"
    )
    rows += make_accidents(
        1, start_time="2019-01-01", wind_direction="N", precipitation="-0.00"
    )
    rows += make_accidents(
        1, start_time="2019-01-01", wind_direction="SW", precipitation="NA"
    )
    rows += make_accidents(1, start_time="2019-03-01")

    drift_df = monthly_drift(make_accidents_df(*rows, rows[0]))

    expected = [
        ("wind_direction", 2019, 1, 2, 4, 1, 0.75, "N"),
        ("precipitation", 2019, 1, 2, 4, 2, 1.0, "text"),
        ("state", 2019, 1, 2, 4, 0, 0.0, None),
    ]
    assert_same_rows(
        drift_df.filter(
            "column_name IN ('wind_direction', 'precipitation', 'state')"
        ).collect(),
        expected,
    )
