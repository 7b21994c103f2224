"""Helpers for writing streams to tables with exactly-once semantics."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from milepost.errors import LakeError
from milepost.session import default_settings
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.storage import Location

# The streams accept arbitrarily late data, so their state outgrows the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the micro-batch in which it first occurs.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def start_stream(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    root: Location,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, change_id)`` with each micro-batch's new or updated rows.

    The checkpoint is stored under `root`, next to the tables. After a crash, Spark replays the last batch with the
    same change id, so tables skip changes they have already applied. A different checkpoint would make them skip new
    rows, so the stream logs its query id and batch ids next to the tables and refuses to start on a mismatch.
    It polls every `trigger_interval`, such as "5 minutes"; with None it processes all available data and stops.
    """
    checkpoint = root / "_checkpoints" / name
    batch_log = root / "_changes" / "_streams" / name
    _validate_checkpoint_consistency(checkpoint, batch_log)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (batch_log / _read_stream_id(checkpoint) / str(batch_id)).touch()
        with scratch_scope(root.spark):
            # Materialize the batch so it can be read repeatedly without hitting the state store again,
            # and from the caller's session, where adaptive query execution is enabled.
            write_batch(materialize(batch_df, root.spark), f"{name}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.start(checkpointLocation=checkpoint.path)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _read_stream_id(checkpoint: Location) -> str:
    return json.loads((checkpoint / "metadata").read_text())["id"]


def _get_last_batch_id(log_dir: Location) -> int:
    return max(map(int, log_dir.children()), default=-1) if log_dir.exists() else -1


def _validate_checkpoint_consistency(checkpoint: Location, batch_log: Location) -> None:
    """Check that the batch log matches the checkpoint: same query id, every committed batch and no unplanned ones."""
    expected_ids = (
        [_read_stream_id(checkpoint)] if (checkpoint / "metadata").exists() else []
    )
    logged_ids = batch_log.children() if batch_log.exists() else []
    last_logged = _get_last_batch_id(batch_log / logged_ids[0]) if logged_ids else -1
    last_committed, last_planned = (
        _get_last_batch_id(checkpoint / log_name) for log_name in ("commits", "offsets")
    )
    if (
        logged_ids not in ([], expected_ids)
        or not last_committed <= last_logged <= last_planned
    ):
        raise LakeError(
            f"{checkpoint.path} is missing or does not belong to the tables beside it; restore both"
        )
