"""Tests for TIMESTAMP_NTZ conversions in a session time zone with DST transitions."""

from datetime import datetime, timedelta

from pyspark.sql.functions import expr, lit

from milepost.functions import clock
from tests.support.rows import evaluate_expression

EPOCH = datetime(1970, 1, 1)
DST_GAP_TIME = datetime(2019, 3, 10, 2, 30)
DST_OVERLAP_TIME = datetime(2019, 11, 3, 1, 30)
TIMES = [
    DST_GAP_TIME,
    DST_OVERLAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1, 1, 2),
    datetime(9999, 12, 30),
]


def test_epoch_seconds_round_trip():
    seconds = {ts: (ts - EPOCH) // timedelta(seconds=1) for ts in TIMES}
    assert (
        evaluate_expression(clock.to_epoch_seconds, seconds, "timestamp_ntz") == seconds
    )
    assert evaluate_expression(
        clock.from_epoch_seconds, seconds.values(), "bigint"
    ) == dict(zip(seconds.values(), seconds))


def test_epoch_micros_round_trip():
    timestamps = [ts.replace(microsecond=999_999) for ts in TIMES]
    micros = {ts: (ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps}
    assert evaluate_expression(clock.to_epoch_micros, micros, "timestamp_ntz") == micros
    assert evaluate_expression(
        clock.from_epoch_micros, micros.values(), "bigint"
    ) == dict(zip(micros.values(), micros))


def test_to_utc_uses_pre_transition_offset_in_dst_gap_and_overlap():
    actual = evaluate_expression(
        lambda ts: clock.to_utc(ts, lit("US/Pacific")),
        [DST_GAP_TIME, DST_OVERLAP_TIME],
        "timestamp_ntz",
    )
    assert actual == {
        DST_GAP_TIME: DST_GAP_TIME + timedelta(hours=8),
        DST_OVERLAP_TIME: DST_OVERLAP_TIME + timedelta(hours=7),
    }


def test_to_utc_returns_null_for_unknown_time_zone():
    noon = expr("TIMESTAMP_NTZ '2019-01-01 12:00:00'")
    zones = ["Local", "UTC", "us/eastern", None]
    assert evaluate_expression(
        lambda zone: clock.to_utc(noon, zone), zones
    ) == dict.fromkeys(zones)
