"""Tests for station fault detection, using synthetic readings with injected faults.

Six neighbouring stations share the same weather; a seventh is far from all the others.
"""

import math
import random
from datetime import date, timedelta

import pytest

from milepost.quality.queries import station_fault_detection
from milepost.quality.stations import detect_fault_periods
from tests.support.rows import make_accident, make_accidents_df

# Each station's constant offset from the regional temperature.
NEIGHBOURS = {"KAAA": 0, "KBBB": 1, "KCCC": -1, "KDDD": 0, "KEEE": 2, "KTOP": -7}


def inject_sensor_faults(
    station: str, day: date, temperature: float, humidity: float
) -> tuple[float, float]:
    if station == "KAAA" and date(2019, 6, 10) <= day <= date(2019, 6, 16):
        temperature += 50
    if station == "KBBB" and day in (date(2019, 7, 1), date(2019, 7, 3)):
        humidity = 250
    if station == "KCCC" and date(2019, 3, 1) <= day <= date(2019, 4, 29):
        temperature = 40
    if station == "KDDD":
        temperature += 0.2 * max((day - date(2019, 10, 15)).days, 0)
    if station == "KFAR" and date(2019, 1, 10) <= day <= date(2019, 1, 19):
        temperature += 95
    return temperature, humidity


def generate_readings() -> list[dict]:
    rng = random.Random(1)
    regional_noise = 0.0
    rows = []
    for day_index in range(365):
        day = date(2019, 1, 1) + timedelta(day_index)
        regional_noise = 0.7 * regional_noise + rng.gauss(0, 3)
        cold_snap = -35 * (date(2019, 8, 10) <= day <= date(2019, 8, 12))
        for station, offset in {**NEIGHBOURS, "KFAR": -cold_snap}.items():
            true_temperature = (
                50
                - 25 * math.cos(day_index / 365 * math.tau)
                + regional_noise
                + cold_snap
                + offset
                + rng.gauss(0, 2)
            )
            temperature, humidity = inject_sensor_faults(
                station, day, true_temperature, rng.gauss(55, 8)
            )
            measures = {
                "temperature": f"{temperature:.1f}",
                "humidity": f"{humidity:.0f}",
                "pressure": f"{rng.gauss(29.9, 0.1):.2f}",
                "wind_speed": f"{abs(rng.gauss(6, 3)) * (day.month != 5):.1f}",
            }
            location = {
                "airport_code": station,
                "start_lat": "60.0" if station == "KFAR" else "39.8",
            }
            rows.append(
                make_accident(
                    f"{station}-{day}",
                    weather_timestamp=f"{day} 12:00:00",
                    **location,
                    **measures,
                )
            )
    return rows


@pytest.fixture(scope="module")
def periods() -> list[tuple]:
    periods_df = detect_fault_periods(
        make_accidents_df(*generate_readings(), *generate_readings())
    )
    return sorted(
        periods_df.select(
            "airport_code", "measure", "reason", "first_date", "last_date", "n_readings"
        ).collect()
    )


def test_sudden_faults_are_flagged_with_exact_dates_and_no_false_positives(periods):
    assert [period for period in periods if period.airport_code != "KDDD"] == [
        ("KAAA", "temperature", "too_high", date(2019, 6, 10), date(2019, 6, 16), 7),
        ("KBBB", "humidity", "impossible", date(2019, 7, 1), date(2019, 7, 3), 2),
        ("KCCC", "temperature", "stuck", date(2019, 3, 1), date(2019, 4, 29), 60),
        ("KFAR", "temperature", "too_high", date(2019, 1, 10), date(2019, 1, 19), 10),
    ]


def test_slow_drift_is_flagged_within_a_month(periods):
    (drift,) = (period for period in periods if period.airport_code == "KDDD")
    assert (drift.measure, drift.reason, drift.last_date) == (
        "temperature",
        "drifting",
        date(2019, 12, 31),
    )
    assert date(2019, 10, 15) < drift.first_date < date(2019, 11, 15)


def test_edge_case_rows_produce_valid_fault_periods(spark, awkward_tables):
    periods = station_fault_detection(spark, awkward_tables).collect()

    assert "impossible" in {period.reason for period in periods}
    for period in periods:
        assert period.airport_code is not None
        assert period.first_date <= period.last_date
        assert 1 <= period.n_days <= period.n_readings
