"""Read CSV files of any size in parallel, even when quoted values contain line breaks.

Spark splits the files into blocks of lines. Whether a line starts a record depends only on its role and those of the
surrounding lines: whether they can open, close or continue a quoted value. The first pass summarises each block for
every possible boundary state. Chaining these summaries resolves each block's actual state and first record number,
and the second pass assembles lines into records. Only records that cross a block boundary are shuffled.

A record may span multiple lines only if its quoting is valid. Otherwise it ends at the line break, so an unmatched
quote does not consume the valid records that follow.
"""

import re
import sys
from collections.abc import Iterator
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    endswith,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    substring,
    when,
)

from milepost.functions.csv_text import ends_in_open_quote, has_valid_quoting
from milepost.operators.frames import alias_columns
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.raw_files import read_matching_files
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Line roles: can open a quoted value (o), close one (c), do either (e), continue one (-), or none of these (x).
_MULTILINE_RECORD_PATTERN = re.compile("[oe]-*+[ce]")

_BLOCK_KEY = ["file", "block_start", "block_length"]
_SUMMARY_SCHEMA = "file string, block_start bigint, block_length bigint, first_role string, outcomes array<array<bigint>>"
_STATE_SCHEMA = "file string, block_start bigint, block_length bigint, runs_in boolean, runs_out boolean, n_before bigint"
_FRAGMENT_SCHEMA = "file string, record_no bigint, block_start bigint, is_whole boolean, content binary"


def read_records(files: Location) -> DataFrame:
    """Return the ``file`` (a URI), zero-based ``record_no`` and ``record_text`` of every record in the matching files.

    Record terminators (LF or CRLF) and any byte-order mark are stripped. Line breaks inside quotes are preserved.
    """
    lines = _read_lines(files)
    summaries = (
        lines.filter("is_split")
        .select(*_BLOCK_KEY, "role")
        .mapInArrow(_summarise_blocks, _SUMMARY_SCHEMA)
    )
    states = materialize(
        summaries.groupBy("file").applyInArrow(_resolve_block_states, _STATE_SCHEMA)
    )

    # Spark derives the split size from the number of cores, which can change between the two passes.
    split_mismatch_error = raise_error(
        "The files were cut differently when read again; set spark.sql.files.minPartitionNum"
    )
    record_offset = when(
        col("is_split"), coalesce("n_before", split_mismatch_error)
    ).otherwise(0)
    lines_with_state = (
        lines.join(broadcast_if_small(states), _BLOCK_KEY, "left")
        .withColumn("n_before", record_offset)
        .fillna(False)
    )
    lines_with_state = lines_with_state.sortWithinPartitions(*_BLOCK_KEY, "line_id")

    records = (
        lines_with_state.mapInArrow(_assemble_records, _FRAGMENT_SCHEMA)
        .filter("is_whole")
        .select("file", "record_no", "content")
    )
    if not states.filter("runs_out").isEmpty():
        fragments = (
            lines_with_state.filter("runs_in OR runs_out")
            .mapInArrow(_assemble_records, _FRAGMENT_SCHEMA)
            .filter("NOT is_whole")
        )
        sorted_fragments = sort_array(collect_list(struct("block_start", "content")))[
            "content"
        ].cast("array<string>")
        reassembled = fragments.groupBy("file", "record_no").agg(
            array_join(sorted_fragments, "\n").cast("binary").alias("content")
        )
        records = records.union(materialize(reassembled))
    return records.select(
        "file", "record_no", _strip_carriage_return(col("content")).alias("record_text")
    )


def _read_lines(files: Location) -> DataFrame:
    line = _strip_carriage_return(col("value").cast("binary"))
    continuation_line = concat(lit('"'), line)
    role = (
        when(~col("value").contains('"') | ends_in_open_quote(continuation_line), "-")
        .when(
            has_valid_quoting(continuation_line),
            when(ends_in_open_quote(line), "e").otherwise("c"),
        )
        .otherwise(when(ends_in_open_quote(line), "o").otherwise("x"))
    )
    metadata = col("_metadata")
    columns = alias_columns(
        file=metadata["file_path"],
        block_start=metadata["file_block_start"],
        block_length=metadata["file_block_length"],
        is_split=metadata["file_block_length"] < metadata["file_size"],
        line_id=monotonically_increasing_id(),
        role=role,
        content=col("value").cast("binary"),
    )
    return read_matching_files(files, "text", lineSep="\n").select(*columns)


def _strip_carriage_return(content: Column) -> Column:
    suffix_length = endswith(content, lit(b"\r")).cast("int")
    return substring(content, 1, length(content) - suffix_length).cast("string")


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, str, pa.Table]]:
    """Yield (first row, line roles, all rows) for each block in a partition."""

    def split_batches_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "block_start")
            )
            boundaries = pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for _, block_batches in groupby(
        split_batches_by_block(),
        key=lambda batch: (batch["file"][0], batch["block_start"][0]),
    ):
        block = pa.Table.from_batches(block_batches)
        yield block[:1].to_pylist()[0], "".join(block["role"].to_pylist()), block


def _find_record_starts(
    roles: str, starts_mid_record: bool, closes_in_next_block: bool
) -> tuple[np.ndarray, bool]:
    """Return the indices of lines that start a record, and whether the last record continues into the next block."""
    padded_roles = f"{'o' if starts_mid_record else 'x'}{roles}{'c' if closes_in_next_block else 'x'}"
    is_start = np.ones(len(padded_roles), bool)
    for record_match in _MULTILINE_RECORD_PATTERN.finditer(padded_roles):
        is_start[record_match.start() + 1 : record_match.end()] = False
    return np.flatnonzero(is_start[1:-1]), not is_start[-1]


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's first role other than ``-`` and its outcomes for the four possible boundary states.

    Each outcome is a [record count, continuation flag] pair of integers derived from `_find_record_starts`.
    """
    for first_row, roles, _ in _iter_blocks(batches):
        outcomes = (
            _find_record_starts(roles, *boundary_state)
            for boundary_state in product((False, True), repeat=2)
        )
        summary = {
            "first_role": roles.lstrip("-")[:1],
            "outcomes": [
                [len(starts), int(ends_mid_record)]
                for starts, ends_mid_record in outcomes
            ],
        }
        yield pa.RecordBatch.from_pylist(
            [{name: first_row[name] for name in _BLOCK_KEY} | summary]
        )


def _resolve_block_states(summaries: pa.Table) -> pa.Table:
    """Resolve the actual state of each block in one file. The input has one row per block, about 8,000 per terabyte."""
    blocks = summaries.sort_by("block_start").to_pylist()
    next_role = "x"
    for block in reversed(blocks):
        block["closes_next"], next_role = (
            next_role in "ce",
            block["first_role"] or next_role,
        )

    states = []
    starts_mid_record = False
    record_offset = 0
    for block in blocks:
        n_records, ends_mid_record = block["outcomes"][
            2 * starts_mid_record + block["closes_next"]
        ]
        state = {
            "runs_in": starts_mid_record,
            "runs_out": bool(ends_mid_record),
            "n_before": record_offset,
        }
        states.append({name: block[name] for name in _BLOCK_KEY} | state)
        starts_mid_record = bool(ends_mid_record)
        record_offset = record_offset + n_records
    return pa.Table.from_pylist(states)


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each block's lines into records. The first and last may be fragments of records that span blocks."""
    for state, roles, block in _iter_blocks(batches):
        starts, _ = _find_record_starts(roles, state["runs_in"], state["runs_out"])
        offsets = np.unique(np.concatenate([[0], starts, [len(roles)]]))
        is_complete = np.ones(len(offsets) - 1, bool)
        is_complete[0] &= not state["runs_in"]
        is_complete[-1] &= not state["runs_out"]
        fragments = {
            "file": pa.repeat(state["file"], len(is_complete)),
            "record_no": np.arange(len(is_complete))
            + state["n_before"]
            - state["runs_in"],
            "block_start": pa.repeat(state["block_start"], len(is_complete)),
            "is_whole": is_complete,
            "content": pc.binary_join(
                pa.ListArray.from_arrays(offsets, block["content"].combine_chunks()),
                b"\n",
            ),
        }
        yield from pa.table(fragments).to_batches(max_chunksize=10_000)
