"""Small synthetic source tables with a wide range of deliberate data quality issues.

Accidents are clustered around a few locations and timestamps to produce spikes, chains, hotspots and ties.
A third of the rows are duplicates of a single accident.
"""

import datetime
import json
import random
from pathlib import Path

from milepost import schemas
from tests.support.rows import (
    make_accident,
    make_census_record,
    csv_records,
    write_parquet,
)

_CENSUS_CITIES = [
    ("Ashford", "OH"),
    ("Ashford", "TX"),
    ("Brookton", "OH"),
    ("Cañon Vale", "CO"),
    ("", "OH"),
]
_UNMATCHED_CITIES = [
    ("Newhaven", "OH"),
    ("ASHFORD", "OH"),
    (" Brookton ", "oh"),
    ("Brokton", "OH"),
    ("Can\N{COMBINING TILDE}on Vale", "CO"),
    ("Smallville", "KS"),
    (None, "OH"),
    ("Ashford", None),
]
# Covers a leap day, a year boundary, both DST transitions and a Unix epoch week boundary.
_HOTSPOT_TIMES = [
    "2016-02-28 22:00",
    "2018-12-31 22:00",
    "2019-03-10 00:30",
    "2019-11-03 00:00",
    "2017-06-14 22:00",
]
# The second hotspot straddles the equator and the antimeridian.
_HOTSPOT_COORDINATES = [(39.78, -84.19), (0.0, 179.995), (40.3, -84.6)]

_EDGE_CASE_TEXT = [None, "", " ", "NA"]
_EDGE_CASE_NUMBERS = [
    *_EDGE_CASE_TEXT,
    "NaN",
    "--",
    "-1",
    "0",
    "-0.0",
    "0,5",
    "1e3",
    " 7",
    "7\n",
    "+7",
    ".5",
    "5.",
    "٣",
    "999.9",
]
_EDGE_CASE_TIMES = [
    *_EDGE_CASE_TEXT,
    "unknown",
    "2019-02-30 10:00:00",
    "2019-02-08",
    "2019-02-08T05:46:00",
    "2019-02-08 24:00:00",
    "2019-02-08 05:46:60",
    "2019-02-08 05:46:00.5",
    "2019-2-8 5:46:00",
    "0000-01-01 00:00:00",
    "0001-01-02 12:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "9999-12-30 12:00:00",
]
_EDGE_CASE_VALUES = {
    **dict.fromkeys(schemas.ACCIDENT_HEADERS, _EDGE_CASE_TEXT),
    **dict.fromkeys([*schemas.MEASURES, "start_lat", "start_lng"], _EDGE_CASE_NUMBERS),
    **dict.fromkeys(["start_time", "end_time", "weather_timestamp"], _EDGE_CASE_TIMES),
    "severity": [*_EDGE_CASE_TEXT, "0", "5", "2.0", " 3"],
}

DESCRIPTIONS = [
    "Right lane blocked.",
    "ROAD closed, all lanes blocked",
    'Sign reads "detour", expect delays',
    '"',
    "ends in a backslash\\",
    'a\\"b',
    "first line\nsecond line",
    "first line\r\nsecond line\r\n",
    "lone\rreturn",
    "  padded\t ",
    "# not a comment",
    "Überholspur gesperrt 🚧 車線",
    "slow traffic " * 2000 + "finally",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all six source tables to the output directory. The data is deterministic."""
    write_parquet(
        output_dir / "raw_accidents.parquet",
        generate_edge_case_accidents(),
        schemas.RAW_ACCIDENTS,
    )
    write_parquet(
        output_dir / "accident_updates.parquet",
        generate_edge_case_deliveries(),
        schemas.DELIVERIES,
    )
    write_parquet(
        output_dir / "raw_demographics.parquet",
        _generate_census(),
        schemas.CENSUS_RECORDS,
    )
    write_parquet(
        output_dir / "census_releases.parquet",
        _generate_releases(),
        schemas.CENSUS_RECORDS,
    )
    write_parquet(
        output_dir / "accident_csv.parquet", _generate_csv_rows(), schemas.CSV_RECORDS
    )
    write_parquet(
        output_dir / "demographics_json.parquet",
        _generate_json_rows(),
        schemas.JSON_LINES,
    )


def generate_edge_case_accidents() -> list[dict]:
    rng = random.Random(1)
    rows = [_generate_accident(rng, i) for i in range(800)]
    rows += rng.choices(rows, k=40) + [make_accident("A-800")] * 420
    return rng.sample(rows, len(rows))


def generate_edge_case_deliveries() -> list[dict]:
    """Generate updates for existing and new IDs, with timestamp ties, duplicates and bursty arrival times."""
    rng, rows = random.Random(2), []
    for update_id in rng.sample(range(1000), 400):
        burst_start = datetime.datetime(2020, 3, 6, 7) + datetime.timedelta(
            hours=3 * rng.randrange(40)
        )
        delay = datetime.timedelta(
            minutes=rng.choice([0, 0, 14, 15]), microseconds=rng.choice([0, 0, -1, 1])
        )
        accident = _generate_accident(rng, rng.randrange(700, 900))
        rows.append(
            {"update_id": update_id, "received_at": burst_start + delay, **accident}
        )
    rows.append(
        {
            "update_id": 1000,
            "received_at": datetime.datetime(2020, 3, 20),
            **make_accident("A-800"),
        }
    )
    rows += rng.choices(rows, k=60)
    return rng.sample(rows, len(rows))


def _generate_accident(rng: random.Random, accident_number: int) -> dict:
    choice = rng.choice
    start = datetime.datetime.fromisoformat(
        choice(_HOTSPOT_TIMES)
    ) + datetime.timedelta(minutes=5 * rng.randrange(70))
    (city, state), (lat, lng) = choice(
        _CENSUS_CITIES[:1] * 8 + _CENSUS_CITIES * 2 + _UNMATCHED_CITIES
    ), choice(_HOTSPOT_COORDINATES)
    row = make_accident(
        f"A-{accident_number}",
        provider=choice(["Roadwatch", "Citywire", "roadwatch"]),
        severity=choice("12234"),
        start_time=str(start),
        end_time=str(
            start
            + datetime.timedelta(
                minutes=choice([-5, 0, 5, 10, 30, 60, 120, 180, 90_000])
            )
        ),
        start_lat=f"{lat + rng.gauss(0, 0.006):.4f}",
        start_lng=f"{(lng + rng.gauss(0, 0.006) + 180) % 360 - 180:.4f}",
        distance=choice(["0", "0.010", "0.5", "0.500", "12"]),
        description=choice(DESCRIPTIONS),
        street=choice(
            ["Mill Rd"] * 6
            + [" Mill Rd ", "MILL RD", "I-70", "Élan Way", "Oak St", "Zinc Ave"]
        ),
        city=city,
        state=state,
        zipcode=choice(["04510", "04510-1234", "4510", "A4510"]),
        timezone=choice(
            ["US/Eastern", "US/Central", "US/Mountain", "US/Pacific", "Local"]
        ),
        airport_code=choice(["KASH", "KBRK", "kash"]),
        weather_timestamp=str(
            start.replace(minute=0)
            - datetime.timedelta(hours=choice([0, 0, 23, 24, 25]))
        ),
        temperature=f"{rng.gauss(40, 25):.1f}",
        humidity=str(rng.randrange(103)),
        visibility=choice(["0", "0.5", "1", "5.0", "10"]),
        wind_direction=choice(
            ["N", "North", " north ", "Calm", "CALM", "Variable", "ſ", "WSW"]
        ),
        wind_speed=f"{rng.uniform(0, 30):.1f}",
        precipitation=choice([None, "0", "0.05", "0.1"]),
        weather_condition=choice(["Clear", "clear", "Snow", "Fog "]),
        junction=choice(["True", "False"]),
    )
    return row | {
        name: choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if name != "id" and rng.random() < 0.08
    }


def _generate_census() -> list[dict]:
    cities = [*_CENSUS_CITIES, ("Quietwater", "OH"), (None, "OH"), ("Ashford", None)]
    return _generate_census_records(random.Random(3), cities * 3, ["2016-01-01"])


def _generate_releases() -> list[dict]:
    cities = [*_CENSUS_CITIES[:3], ("Newhaven", "OH"), (None, "OH"), (None, "KS")]
    dates = [
        "2016-02-29",
        "2017-06-14 00:00:00.000001",
        "2017-06-14 09:00",
        "2019-01-01",
        "2019-03-10 02:30",
    ]
    return _generate_census_records(random.Random(4), cities * 8, dates)


def _generate_census_records(
    rng: random.Random, cities: list[tuple], dates: list[str]
) -> list[dict]:
    records = [
        make_census_record(
            f"r{i}",
            rng.choice(dates),
            city=city,
            state_code=state_code,
            total_population=rng.choice(
                [70_000, 70_000, 70_000, 250_000, 250_000, 0, None]
            ),
            median_age=rng.choice([35.0, 35.0, 35.0, 41.5, None]),
        )
        for i, (city, state_code) in enumerate(cities)
    ]
    return [*records, make_census_record("r-empty") | {"fields": None}]


def _generate_csv_rows() -> list[tuple]:
    rng = random.Random(5)
    standard_columns = list(schemas.ACCIDENT_HEADERS)

    def generate_records(columns: list[str]) -> list[str]:
        return csv_records(
            [_generate_accident(rng, rng.randrange(60)) for _ in range(20)], columns
        )

    header, valid = csv_records([make_accident("A-1")])
    malformed = [
        "",
        valid[:40],
        f"{valid},extra",
        f'"{valid}',
        f'x"{valid}',
        f'"A"{valid}',
        valid.replace("A-1", '""'),
    ]
    files = {
        "accidents/accidents_0_to_20.csv": generate_records(standard_columns),
        "accidents/accidents_20_to_40.csv": generate_records(standard_columns[::-1]),
        "accidents/accidents_30_to_50.csv": generate_records(standard_columns)
        + malformed,
        "accidents/accidents_080_to_100.csv": generate_records(
            ["Notes, free", *schemas.REQUIRED_COLUMNS]
        ),
        "accidents/accidents_100_to_120.csv": generate_records(standard_columns[3:]),
        "accidents/accidents_120_to_140.csv": generate_records(
            [*standard_columns, "city"]
        ),
        "accidents/accidents_140_to_160.csv": [header],
        "accidents/accidents_160_to_200.csv": generate_records(standard_columns),
        "accidents/accidents_9_to_9.csv": [f'"{header}', valid],
        "accidents/accidents_200_to_220.csv.tmp": generate_records(standard_columns),
        "accidents/old/accidents_0_to_20.csv": generate_records(standard_columns),
        "accidents_old/accidents_0_to_20.csv": generate_records(standard_columns),
    }
    rows = [
        (path, index, record)
        for path, records in files.items()
        for index, record in enumerate(records)
    ]
    return [*rows, ("accidents/headless.csv", 1, valid)]


def _generate_json_rows() -> list[tuple]:
    valid = [json.dumps(record, default=str) for record in _generate_census()]
    lines = [
        *valid[4:],
        f" [{', '.join(valid[:4])}] ",
        *(
            "",
            "  ",
            "[]",
            "{}",
            "7",
            "null",
            f"[{valid[0]}, 7]",
            f"[{valid[0]}",
            valid[0][:50],
            f"{valid[0]} tail",
        ),
        '{"fields": {"city": "Ashford", "state_code": "OH", "total_population": 70123.0, "count": 1.5}}',
        '{"recordid": 7, "fields": {"city": 7, "median_age": "n/a", "total_population": 99999999999999999999}}',
        '{"extra": [1], "fields": {"state_code": "KS", "median_age": 30, "city": "Smallville"}, "recordid": "a"}',
        '{"recordid": "b", "fields": "none"}',
    ]
    rows = [
        ("demographics/cities.json", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    return [*rows, ("demographics/old/cities.json", 1, valid[0])]
