import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from milepost.errors import QualityError
from milepost.plans import landing
from milepost.schemas import ACCIDENT_HEADERS
from milepost.sources.raw_files import to_json_lines
from milepost.sources.raw_text import read_census_text
from milepost.sources.storage import Location
from tests.support.awkward_tables import DESCRIPTIONS
from tests.support.comparison import assert_same_rows
from tests.support.inspection import list_data_file_paths, get_query_plan
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_census_df,
    make_census_record,
    csv_records,
    write_lines,
)


def make_numbered_accidents(count: int, prefix: str = "A") -> list[dict]:
    return [make_accident(f"{prefix}-{i}") for i in range(count)]


def split(
    rows: list[dict], folder: Location, chunk_size: int = landing.CHUNK_ROWS
) -> int:
    chunks = landing.chunks_in_id_order(make_accidents_df(*rows), chunk_size)
    landing.write_chunks(chunks, folder)
    return chunks.count


def expected_chunks(rows: list[dict], chunk_size: int) -> dict[str, list[list[str]]]:
    csv_rows = [[value or "" for value in row.values()] for row in rows]
    return {
        f"accidents_{start}_to_{start + chunk_size}.csv": csv_rows[
            start : start + chunk_size
        ]
        for start in range(0, len(rows), chunk_size)
    }


def read_written_chunks(folder: Location) -> dict[str, list[list[str]]]:
    """Read each chunk's single part file with Python's CSV reader and return the rows by chunk name."""
    chunks = {}
    for chunk_dir in Path(folder.path).glob("chunk=*"):
        (part_path,) = chunk_dir.glob("part-*")
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *chunks[chunk_dir.name.removeprefix("chunk=")] = csv.reader(
                csv_file
            )
        assert header == list(ACCIDENT_HEADERS.values())
    return chunks


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("max_listed", [landing.MAX_LISTED_CHUNKS, 2])
def test_chunks_preserve_rows_in_id_order_with_many_duplicates(
    folder, monkeypatch, max_listed
):
    monkeypatch.setattr(landing, "MAX_LISTED_CHUNKS", max_listed)
    rows = [
        make_accident(f"A-{i}", description=text)
        for i, text in enumerate([*DESCRIPTIONS, None, ""] * 8)
    ]
    rows[9:9] = [rows[9]] * 61
    shuffled_rows = random.Random(1).sample(rows, len(rows))

    chunk_count = split(shuffled_rows, folder / "new/accidents", 25)

    assert read_written_chunks(folder / "new/accidents") == expected_chunks(rows, 25)
    assert chunk_count == len(expected_chunks(rows, 25))


def test_chunk_assignment_does_not_shuffle_full_rows():
    assert "Exchange" not in get_query_plan(
        landing.chunks_in_id_order(
            make_accidents_df(*make_numbered_accidents(9)), 2
        ).rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_source_files_are_read_in_parallel_and_split_verbatim_in_file_order(
    folder, tmp_path, small_blocks, line_end
):
    descriptions = [*DESCRIPTIONS, "one\r\ntwo", "one\ntwo\r", 'a\n"b",\n\n', None] * 3
    rows = [
        make_accident(f"A-{900 - i}", description=text)
        for i, text in enumerate(descriptions)
    ]
    write_lines(tmp_path / "source-1.csv", csv_records(rows[:25]), line_end)
    write_lines(tmp_path / "source-2.csv", [*csv_records(rows[25:]), ""], line_end)

    chunks = landing.chunks_in_file_order(folder / "source-*.csv", 10)
    landing.write_chunks(chunks, folder / "out")

    assert chunks.rows.select(spark_partition_id()).distinct().count() > 4
    assert read_written_chunks(folder / "out") == expected_chunks(rows, 10)


def test_second_split_overwrites_only_chunks_with_matching_names(folder):
    split(make_numbered_accidents(3), folder, 2)
    split(make_numbered_accidents(1, "B"), folder, 2)

    ids_by_chunk = {
        name: [row[0] for row in rows]
        for name, rows in read_written_chunks(folder).items()
    }
    assert ids_by_chunk == {
        "accidents_0_to_2.csv": ["B-0"],
        "accidents_2_to_4.csv": ["A-2"],
    }


def test_empty_input_writes_no_chunks(folder):
    assert split([], folder / "accidents") == 0
    assert list_data_file_paths(folder) == set()
    assert landing.chunk_summary(folder).collect() == []


def test_chunk_size_below_one_raises(folder):
    with pytest.raises(ValueError, match="at least one row"):
        split([], folder, 0)


def test_land_raw_lake_fully_overwrites_previous_load(folder):
    census_df = make_census_df(
        make_census_record("r1"), make_census_record("r2") | {"fields": None}
    )
    for n_rows in (7, 3):
        chunks = landing.chunks_in_id_order(
            make_accidents_df(*make_numbered_accidents(n_rows)), 2
        )
        landing.land_raw_lake(chunks, to_json_lines(census_df), folder)

    expected = [("accidents", 2, 2, 3, True), ("demographics", 1, 1, 2, True)]
    assert_same_rows(landing.landing_report(folder, chunks.count).collect(), expected)


def test_malformed_source_leaves_raw_lake_unchanged(folder, tmp_path):
    chunks = landing.chunks_in_id_order(make_accidents_df(*make_numbered_accidents(1)))
    raw_lake = folder / "raw"
    landing.land_raw_lake(
        chunks, to_json_lines(make_census_df(make_census_record("r1"))), raw_lake
    )
    files_before = list_data_file_paths(raw_lake)
    # The record is intentionally truncated.
    write_lines(tmp_path / "census.json", ['{"recordid": "r'])

    with pytest.raises(QualityError, match="not JSON"):
        landing.land_raw_lake(
            chunks, read_census_text(folder / "census.json"), raw_lake
        )

    assert list_data_file_paths(raw_lake) == files_before
