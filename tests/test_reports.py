"""Edge-case tests for reports, using handcrafted rows."""

from datetime import date, datetime, timedelta

from milepost.analytics.correlations import (
    compute_city_correlations,
    compute_measure_correlations,
)
from milepost.analytics.durations import (
    compute_peak_concurrency,
    merge_disruption_intervals,
)
from milepost.analytics.incidents import find_cascades
from milepost.analytics.maps import find_hotspots
from milepost.analytics.trends import (
    compute_city_rates,
    compute_monthly_trend,
    detect_spike_days,
)
from milepost.plans.dimensions import deduplicate_cities
from milepost.plans.fact import star_rows
from milepost.quality.profile import column_profile
from milepost.schemas import ACCIDENT_HEADERS
from milepost.sources.source_tables import SNAPSHOT_DATE_RANGE
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_census_df,
    make_census_record,
    make_df,
)


def make_accident_between(accident_id: str, start: str, end: str) -> dict:
    return make_accident(
        accident_id,
        start_time=f"2019-02-08 {start}:00",
        end_time=f"2019-02-08 {end}:00",
    )


def test_profile_of_empty_table_includes_every_column():
    expected = [(name, 0, 0, 0, 0, 0, None, None, 0) for name in ACCIDENT_HEADERS]
    assert_same_rows(column_profile(make_accidents_df()).collect(), expected)


def test_correlations_include_every_pair_for_empty_input():
    star_df = star_rows(make_accidents_df(), make_census_df())
    assert [row[2:] for row in compute_measure_correlations(star_df).collect()] == [
        (0, None)
    ] * 28
    assert [
        row[2:]
        for row in compute_city_correlations(
            star_df, deduplicate_cities(make_census_df())
        ).collect()
    ] == [(0, None, None)] * 8


def test_constant_measure_has_null_correlations():
    rows = (
        make_accident(f"A-{n}", distance=str(n), humidity=str(50 - n), pressure="29.1")
        for n in range(30)
    )
    correlations_df = compute_measure_correlations(
        star_rows(make_accidents_df(*rows), make_census_df(make_census_record("r1")))
    )
    assert_same_rows(
        correlations_df.dropna().collect(), [("distance", "humidity", 30, -1.0)]
    )


def test_count_equal_to_threshold_is_not_a_spike():
    # Two accidents every other day give a mean of 1 and a standard deviation of 1, so the threshold is 4.
    day = date(2019, 2, 8)
    baseline = [day - timedelta(days) for days in range(2, 29, 2)] * 2
    rows = [
        (city, "OH", start_date)
        for city, count in (("On", 4), ("Above", 5))
        for start_date in baseline + [day] * count
    ]

    spikes_df = detect_spike_days(
        make_df(rows, "city_name string, state_code string, start_time date"),
        SNAPSHOT_DATE_RANGE,
    )

    assert_same_rows(spikes_df.collect(), [("Above", "OH", day, 5, 1.0, 1.0)])


def test_trends_default_to_full_accident_date_range():
    census_df = make_census_df(make_census_record("r1"))
    star_df = star_rows(
        make_accidents_df(
            *(
                make_accident(day, start_time=day)
                for day in ("2019-11-30", "2020-01-05")
            )
        ),
        census_df,
    )

    expected_months = [
        (date(2019, 11, 1), 1),
        (date(2019, 12, 1), 0),
        (date(2020, 1, 1), 1),
    ]
    assert_same_rows(
        compute_monthly_trend(star_df).select("month_start", "n_accidents").collect(),
        expected_months,
    )
    yearly_counts_df = compute_city_rates(
        star_df, deduplicate_cities(census_df)
    ).select("year", "n_accidents")
    assert_same_rows(yearly_counts_df.collect(), [(2019, 1), (2020, 1)])
    assert compute_monthly_trend(star_df.limit(0)).collect() == []


def test_adjacent_intervals_merge_into_one_disruption_but_are_not_concurrent():
    accidents_df = make_accidents_df(
        make_accident_between("a", "08:00", "09:00"),
        make_accident_between("b", "09:00", "10:00"),
    )
    start_time = datetime(2019, 2, 8, 8)
    end_time = datetime(2019, 2, 8, 10)

    assert compute_peak_concurrency(accidents_df).collect() == [
        ("Ashford", "OH", 2, 1, start_time, 7200)
    ]
    assert merge_disruption_intervals(accidents_df).collect() == [
        ("OH", "Ashford", "Mill Rd", start_time, end_time, 2, 0)
    ]


def test_cascade_parent_is_latest_open_accident_at_most_two_hours_older():
    accidents_df = make_accidents_df(
        make_accident_between("root", "08:00", "23:00"),
        make_accident_between("brief", "09:00", "09:01"),
        make_accident_between("two-hours-on", "10:00", "10:30"),
        make_accident_between("just-in-time", "10:30", "23:00"),
        make_accident_between("too-late", "12:31", "13:00"),
    )
    expected = [
        ("root", None, "root", 0, 4),
        ("brief", "root", "root", 1, 4),
        ("two-hours-on", "root", "root", 1, 4),
        ("just-in-time", "two-hours-on", "root", 2, 4),
        ("too-late", None, "too-late", 0, 1),
    ]
    assert_same_rows(find_cascades(accidents_df).collect(), expected)


def test_hotspots_connect_diagonal_cells_but_do_not_wrap_at_antimeridian():
    coordinates = [
        (f"{step / 100:.2f}", f"{-step / 100:.2f}") for step in range(-60, 60)
    ] + [("5", "180"), ("5", "-180")]
    accidents_df = make_accidents_df(
        *(
            make_accident(f"{lat} {lng}", start_lat=lat, start_lng=lng)
            for lat, lng in coordinates
        )
    )

    hotspots_df = find_hotspots(accidents_df, min_accidents=1).select(
        "anchor_y", "anchor_x", "n_cells"
    )

    assert_same_rows(
        hotspots_df.collect(), [(-60, 60, 120), (500, 18000, 1), (500, -18000, 1)]
    )
