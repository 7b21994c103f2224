"""End-to-end CLI tests, from source file ingestion to lake maintenance."""

import hashlib
import json
from pathlib import Path

import pytest

from milepost import schemas
from milepost.cli import main
from tests.support.rows import (
    make_accident,
    make_census_record,
    csv_records,
    make_delivery,
    collect_sorted_values,
    write_lines,
    write_parquet,
)

ACCIDENTS = [
    make_accident("A-1"),
    make_accident("A-2", description='two\n"lines"'),
    make_accident("A-3", city="Aldergrove"),
]


def run(command: str, *args: str, **options: object) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *args, *flags])


def write_census(path: Path, record: dict) -> Path:
    write_lines(path, [json.dumps(record, default=str)])
    return path


@pytest.fixture
def source(tmp_path: Path) -> Path:
    write_lines(tmp_path / "source.csv", csv_records(ACCIDENTS))
    return tmp_path / "source.csv"


@pytest.fixture
def raw(tmp_path: Path, source: Path) -> Path:
    census_path = write_census(tmp_path / "census.json", make_census_record("r1"))
    assert (
        run(
            "land",
            accidents=source,
            census=census_path,
            raw=tmp_path / "raw",
            chunksize=2,
        )
        == 0
    )
    return tmp_path / "raw"


@pytest.fixture
def deliveries(tmp_path: Path) -> Path:
    write_parquet(
        tmp_path / "deliveries/1.parquet",
        [make_delivery(1, "2020-01-01 06:00", "A-4")],
        schemas.DELIVERIES,
    )
    return tmp_path / "deliveries"


@pytest.fixture
def ids_in(spark):
    return lambda table_path, column="accident_id": collect_sorted_values(
        spark.read.parquet(str(table_path)), column
    )


def test_lake_lifecycle_end_to_end(tmp_path, raw, deliveries, ids_in):
    lake_dir = tmp_path / "lake"
    release_path = write_census(
        tmp_path / "release.json", make_census_record("s1", city="Aldergrove")
    )

    assert run("build", raw=raw, lake=lake_dir, run_id="2020-01") == 0
    assert (
        run("merge", deliveries=deliveries, lake=lake_dir, run_date="2020-01-01") == 0
    )
    assert run("refresh-cities", census=release_path, raw=raw, lake=lake_dir) == 1
    assert (
        run(
            "refresh-cities",
            census=release_path,
            raw=raw,
            lake=lake_dir,
            merged_from=deliveries,
        )
        == 0
    )
    assert run("compact", lake=lake_dir) == 0
    assert run("audit-lake", lake=lake_dir) == 0
    assert run("export", lake=lake_dir, out=tmp_path / "out") == 0
    assert ids_in(tmp_path / "out/accidents_wide") == ["A-1", "A-2", "A-3", "A-4"]

    query = "SELECT accident_id FROM accidents JOIN cities USING (city_id) WHERE city_name = 'Aldergrove'"
    assert run("sql", query, lake=lake_dir, save=tmp_path / "answer") == 0
    assert ids_in(tmp_path / "answer") == ["A-3"]

    assert (
        run(
            "withdraw",
            deliveries=deliveries,
            raw=raw,
            lake=lake_dir,
            since="2020-01-01",
            until="2020-01-01T07:00",
        )
        == 0
    )
    assert ids_in(lake_dir / "accidents") == ["A-1", "A-2", "A-3"]


def test_steps_run_individually_and_quality_gates_set_exit_code(
    tmp_path, raw, ids_in, caplog
):
    lake_dir = tmp_path / "lake"

    assert run("check-files", raw=raw, prefix="accidents", expected=2) == 0
    assert run("check-files", raw=raw, prefix="accidents", expected=298) == 1
    assert run("accidents", raw=raw, lake=lake_dir) == 1
    assert run("cities", raw=raw, lake=lake_dir) == 0
    assert run("accidents", "--typed", raw=raw, lake=lake_dir) == 0
    assert run("locations", raw=raw, lake=lake_dir) == 0
    assert run("check-rows", table=lake_dir / "accidents") == 0
    assert run("check-rows", table=lake_dir / "accidents", min_count=3) == 1

    assert (
        ids_in(lake_dir / "typed_accidents")
        == ids_in(lake_dir / "accident_locations")
        == ["A-1", "A-2"]
    )
    assert "has 2 files but should have 298" in caplog.text
    assert "Table accidents has 2 rows but needs at least 3" in caplog.text
    assert "accident_id: string" in caplog.text


def test_split_preserves_extra_columns(spark, tmp_path, source):
    extra_columns = {"Wind_Chill(F)": "-0.50", "Nearby stop": "True"}
    write_lines(
        source,
        csv_records(
            [make_accident("A-1", **extra_columns)],
            [*extra_columns, *schemas.ACCIDENT_HEADERS],
        ),
    )

    assert run("split", accidents=source, out=tmp_path / "chunks") == 0

    (landed_row,) = (
        spark.read.csv(str(tmp_path / "chunks"), header=True)
        .select(*extra_columns)
        .collect()
    )
    assert landed_row.asDict() == extra_columns


def test_land_preserves_census_json_verbatim(tmp_path, source):
    line = '{"datasetid":"x", "record_timestamp":"1969-12-31T19:00:00-05:00", "fields":{"foreign_born":1.50E2}}'
    write_lines(tmp_path / "census.json", [line, line])

    assert (
        run(
            "land",
            accidents=source,
            census=tmp_path / "census.json",
            raw=tmp_path / "raw",
        )
        == 0
    )

    assert (tmp_path / "raw/demographics/census.json").read_bytes() == (
        tmp_path / "census.json"
    ).read_bytes()


def test_land_files_preserves_bytes_and_overwrites_only_matching_names(
    spark, tmp_path, raw, ids_in
):
    # The file contents are intentionally malformed.
    files = {
        "a b%20.csv": b'\xef\xbb\xbf"cut\r\noff\xff',
        "empty.csv.tmp": b"",
        "packed.gz": b"no gzip",
    }
    files["census.json"] = json.dumps(
        make_census_record("r1", city="Aldergrove"), default=str
    ).encode()
    for name, content in {**files, "deeper/left-out.json": b"{}"}.items():
        (tmp_path / "export" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "export" / name).write_bytes(content)
    write_lines(raw / "demographics/notes.txt", ["stays"])

    assert (
        run("land-files", source=tmp_path / "nowhere", prefix="demographics", raw=raw)
        == 1
    )
    assert (
        run(
            "land-files",
            source=tmp_path / "export/census.json",
            prefix="demographics",
            raw=raw,
        )
        == 0
    )
    assert (
        run(
            "land-files",
            source=tmp_path / "export",
            prefix="demographics",
            raw=raw,
            save=tmp_path / "list",
        )
        == 0
    )

    landed_files = {
        file.name: file.read_bytes() for file in (raw / "demographics").glob("[!._]*")
    }
    assert landed_files == files | {"notes.txt": b"stays\n"}
    manifest = {
        row.file_name: (row.n_bytes, row.sha256)
        for row in spark.read.parquet(str(tmp_path / "list")).collect()
    }
    expected_metadata = {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert manifest == {
        f"demographics/{name}": metadata for name, metadata in expected_metadata.items()
    }
    assert run("build", raw=raw, lake=tmp_path / "lake") == 0
    assert ids_in(tmp_path / "lake/accidents") == ["A-3"]


def test_audit_raw_counts_and_saves_all_findings(tmp_path, ids_in, capsys):
    for start in range(0, 600, 10):
        write_lines(
            tmp_path / f"raw/accidents/accidents_{start}_to_{start + 5}.csv",
            ["ID", "A-1"],
        )

    assert run("audit-raw", raw=tmp_path / "raw", save=tmp_path / "audit") == 0

    assert "Faulty chunks: 60" in capsys.readouterr().out
    assert [
        len(ids_in(tmp_path / "audit" / report, "file_name"))
        for report in ("headers", "chunks")
    ] == [60, 60]


def test_schema_drift_is_reported_and_handled_by_tolerant_build(
    tmp_path, raw, ids_in, capsys
):
    # The last record is intentionally truncated.
    drifted_records = [
        *csv_records([make_accident("A-9")], schemas.REQUIRED_COLUMNS[::-1]),
        "Snow,0.0",
    ]
    write_lines(raw / "accidents/accidents_8_to_10.csv", drifted_records)

    assert run("audit-raw", raw=raw) == 0
    assert run("build", "--tolerant", raw=raw, lake=tmp_path / "lake") == 0

    assert "drifted" in capsys.readouterr().out
    assert ids_in(tmp_path / "lake/accidents") == ["A-1", "A-2", "A-9"]
    assert ids_in(tmp_path / "lake/quarantine/csv_records", "reason") == [
        "too_few_fields"
    ]


def test_streaming_into_existing_lake_preserves_merged_corrections(
    tmp_path, source, raw, deliveries, ids_in
):
    lake_dir = tmp_path / "lake"
    unmatched_city_delivery = make_delivery(
        2, "2020-01-01 06:00", "A-2", city="Smallville"
    )
    write_parquet(
        deliveries / "2.parquet", [unmatched_city_delivery], schemas.DELIVERIES
    )
    assert run("build", raw=raw, lake=lake_dir) == 0
    assert (
        run("merge", deliveries=deliveries, lake=lake_dir, run_date="2020-01-01") == 0
    )
    write_lines(
        source, csv_records([*ACCIDENTS, make_accident("A-4"), make_accident("A-5")])
    )
    assert run("split", accidents=source, out=raw / "accidents", chunksize=2) == 0
    write_lines(
        raw / "accidents/late.csv",
        csv_records([make_accident("A-1"), make_accident("A-6")]),
    )

    assert run("watch-raw", raw=raw, lake=lake_dir) == 0

    assert ids_in(lake_dir / "accidents") == ["A-1", "A-4", "A-5", "A-6"]


def test_watch_deliveries_and_validate_write_output_tables(
    tmp_path, raw, deliveries, ids_in
):
    assert (
        run("watch-deliveries", deliveries=deliveries, raw=raw, out=tmp_path / "live")
        == 0
    )
    assert run("validate", raw=raw, out=tmp_path / "sorted") == 0

    assert ids_in(tmp_path / "live/current_accidents") == ["A-4"]
    assert ids_in(tmp_path / "sorted/clean_accidents", "id") == ["A-1", "A-2", "A-3"]


def test_train_saves_model_for_scoring(tmp_path, source, ids_in):
    options = {"accidents": source, "model": tmp_path / "model"}

    assert run("score", "severity-from-text", **options) == 1
    assert run("train", "severity-from-text", **options) == 0
    assert run("train", "duration", **options) == 1
    assert run("score", "severity-from-text", **options, save=tmp_path / "scores") == 0

    assert ids_in(tmp_path / "scores") == ["A-1", "A-2", "A-3"]


def test_named_queries_are_listed_and_run(awkward_tables, capsys):
    assert run("queries") == 0
    assert "wind_rose: The wind at accidents" in capsys.readouterr().out

    assert run("query", "wind_rose", tables=awkward_tables) == 0
    assert "CALM" in capsys.readouterr().out


def test_missing_source_fails_before_writing_output(tmp_path, source):
    assert (
        run(
            "land",
            accidents=source,
            census=tmp_path / "nowhere.json",
            raw=tmp_path / "raw",
        )
        == 1
    )
    assert not (tmp_path / "raw").exists()
