"""Tests that Parquet table writes never lose or duplicate rows, even when interrupted."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, md5, raise_error, when

from milepost.errors import MissingInputError
from milepost.schemas import INT, TEXT, struct_of
from milepost.sources import lookups
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location
from milepost.sources.table import Table
from tests.support.comparison import assert_same_rows
from tests.support.inspection import list_data_file_paths, get_query_plan
from tests.support.rows import make_df, collect_sorted_values
from tests.support.stops import inject_failure

SCHEMA = struct_of(key=TEXT, month=INT)
INITIAL_ROWS = [("a", 1), ("b", 1), ("c", 2), ("d", None), ("e", 3)]
ADDED_ROWS = [("x", 1), ("y", 2), ("z", 4)]
MERGED_ROWS = [("a", 1), ("b", 2), ("c", 2), ("e", 3)]


@pytest.fixture
def table(folder: Location) -> Table:
    table = Table(folder, "things", SCHEMA, ["month"])
    table.overwrite(make_df(INITIAL_ROWS, SCHEMA))
    return table


def move_b_and_remove_d(table: Table) -> None:
    table.merge(
        make_df([("b", 2)], SCHEMA),
        make_df([("b", 1), ("d", None)], SCHEMA),
        change_id="once",
    )


def assert_parquet_rows_equal(table: Table, expected: list[tuple]) -> None:
    assert_same_rows(
        table.root.spark.read.parquet(table.folder.path).collect(), expected
    )


def test_read_fails_without_success_marker(table):
    Path(table.folder.path, "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="things"):
        table.read()


def test_merge_rewrites_only_partitions_with_deleted_rows(table):
    initial_files = list_data_file_paths(table.folder)

    move_b_and_remove_d(table)

    assert_parquet_rows_equal(table, MERGED_ROWS)
    assert {
        path.partition("/")[0]
        for path in initial_files & list_data_file_paths(table.folder)
    } == {"month=2", "month=3"}


@pytest.mark.parametrize(
    ("stop", "visible"),
    [
        ((Location, "write_text"), INITIAL_ROWS),
        ((Location, "move_to", 3), INITIAL_ROWS + ADDED_ROWS),
        ((Table, "_close"), INITIAL_ROWS + ADDED_ROWS),
    ],
    ids=["before_it_is_recorded", "between_two_files", "before_it_is_closed"],
)
def test_append_is_atomic_and_idempotent_at_each_failure_point(table, stop, visible):
    with inject_failure(*stop):
        table.append(make_df(ADDED_ROWS, SCHEMA), "once")
    assert_same_rows(table.read().collect(), visible)

    table.append(make_df(ADDED_ROWS, SCHEMA), "once")
    assert_parquet_rows_equal(table, INITIAL_ROWS + ADDED_ROWS)


def test_append_after_commits_only_once_prerequisite_succeeds(table):
    def fail() -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.append_after(fail, make_df(ADDED_ROWS, SCHEMA))

    table.append_after(
        lambda: assert_same_rows(table.read().collect(), INITIAL_ROWS),
        make_df(ADDED_ROWS, SCHEMA),
    )
    assert_parquet_rows_equal(table, INITIAL_ROWS + ADDED_ROWS)


def test_merge_publishes_staged_files_and_preserves_files_without_deleted_rows(
    table, folder
):
    initial_files = list_data_file_paths(table.folder)
    table.append(make_df(ADDED_ROWS, SCHEMA))
    unaffected_files = {
        path
        for path in list_data_file_paths(table.folder)
        if path not in initial_files or path.startswith("month=3")
    }

    with inject_failure(Table, "_publish"):
        table.merge(
            make_df([("b", 2)], SCHEMA), make_df([("b",), ("c",), ("d",)], "key string")
        )
    (staging_dir,) = Path(folder.path).glob("_changes/things/staged-*/rows")
    staged_files = list_data_file_paths(Location(folder.spark, str(staging_dir)))
    table.recover()

    assert list_data_file_paths(table.folder) == unaffected_files | staged_files
    assert_parquet_rows_equal(table, [("a", 1), ("b", 2), ("e", 3), *ADDED_ROWS])
    archived_files = {
        path.partition("/")[2]
        for path in list_data_file_paths(folder / "_changes/things/superseded")
    }
    assert archived_files == initial_files - unaffected_files


def replace_all(table: Table) -> None:
    table.replace(make_df(MERGED_ROWS, SCHEMA), change_id="once")


@pytest.mark.parametrize("change", [move_b_and_remove_d, replace_all])
@pytest.mark.parametrize(
    "stop",
    [(Location, "move_to", 3), (Location, "move_content_into"), (Table, "_close")],
    ids=["while_old_files_leave", "before_new_files_come", "before_it_is_closed"],
)
def test_rewrite_is_atomic_and_idempotent_at_each_failure_point(table, change, stop):
    with inject_failure(*stop):
        change(table)
    assert_same_rows(table.read().collect(), MERGED_ROWS)

    change(table)
    assert_parquet_rows_equal(table, MERGED_ROWS)


def test_small_lookup_skips_files_outside_key_range(spark, folder, many_tasks):
    table = Table(folder, "clustered", SCHEMA, ["month"], cluster_by="key")
    table.overwrite(make_df([(f"k{i:04}", 1) for i in range(4000)], SCHEMA))
    files = sorted(Path(table.folder.path).glob("*/*.parquet"))
    # Corrupt every file except the first, leaving the Parquet footers intact for data skipping.
    for file in files[1:]:
        file.write_bytes(b"PAR1" + b"\xff" * 200 + file.read_bytes()[204:])
        file.with_name(f".{file.name}.crc").unlink()

    assert len(files) > 4
    assert collect_sorted_values(
        table.find(make_df([("k0007",), ("k0009",)], "key string")), "key"
    ) == ["k0007", "k0009"]


def test_partitions_without_new_keys_are_filtered_before_shuffle(table, no_broadcasts):
    incoming_df = make_df(
        [*INITIAL_ROWS, ("y", 2), ("y", 2), ("z", None), (None, 3)], SCHEMA
    )
    # Shuffling a full row from month 1 would evaluate this column and raise an error.
    text_column = when(
        col("month") == 1, raise_error("a stored row was shuffled")
    ).otherwise("wide")

    new_rows_df = table.without_stored(
        materialize(incoming_df).withColumn("text", text_column), "key"
    )

    assert_same_rows(
        new_rows_df.collect(),
        [("y", 2, "wide"), ("z", None, "wide"), (None, 3, "wide")],
    )


def test_merge_broadcasts_matching_keys_from_large_delete_set(
    spark, table, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10_000)
    unmatched_keys_df = spark.range(5000).select(
        md5(col("id").cast("string")).alias("key")
    )
    delete_keys_df = materialize(
        unmatched_keys_df.union(make_df([("b",), ("d",)], "key string"))
    )

    with mock.patch.object(
        Table, "_change", autospec=True, side_effect=Table._change
    ) as change_spy:
        table.merge(make_df([("b", 2)], SCHEMA), delete_keys_df)

    assert "strategy=broadcast" in get_query_plan(
        change_spy.call_args.args[1], "extended"
    )
    assert_parquet_rows_equal(table, MERGED_ROWS)


def test_replace_accepts_rows_read_from_same_table(table):
    table.replace(table.read().filter("month = 1"))
    assert_parquet_rows_equal(table, INITIAL_ROWS[:2])


def test_overwrite_discards_interrupted_change(table):
    with inject_failure(Table, "_publish"):
        move_b_and_remove_d(table)

    table.overwrite(make_df(ADDED_ROWS, SCHEMA))
    table.recover()

    assert_same_rows(table.read().collect(), ADDED_ROWS)


def test_lookup_table_is_broadcast_only_within_size_threshold(table, monkeypatch):
    assert "strategy=broadcast" in get_query_plan(table.read_for_lookup(), "extended")

    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    assert "strategy=broadcast" not in get_query_plan(
        table.read_for_lookup(), "extended"
    )
