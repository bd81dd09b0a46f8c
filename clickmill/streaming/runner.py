"""Start ``foreachBatch`` streaming queries and wait for them to terminate."""

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmill.session import session_settings
from clickmill.storage.folders import has_entries

# Trigger interval in seconds. DRAIN processes all available data and then stops.
BATCH_INTERVAL = 10
DRAIN = 0

# Spark replays the last batch after a failure, so handlers must be idempotent.
BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_log = logging.getLogger(__name__)


def start_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    target: str,
    checkpoint: str,
    interval: int,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query whose batch handler writes to ``target``."""
    spark = stream_df.sparkSession
    # A new checkpoint restarts batch IDs at 0, so an existing target would treat them as replays.
    if has_entries(spark, target) and not has_entries(spark, f"{checkpoint}/offsets"):
        raise FileExistsError(
            f"{target} was not written under the checkpoint {checkpoint}"
        )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval == DRAIN:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval} seconds")
    return writer.foreachBatch(batch_handler).start()


def start_aggregation(
    aggregated_df: DataFrame,
    batch_handler: BatchHandler,
    target: str,
    checkpoint: str,
    interval: int,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume a streaming aggregation, passing each batch's updated groups to the handler.

    Set ``large_state`` when the groups grow with the data, to keep state in RocksDB, off the heap.
    """
    with session_settings(
        aggregated_df.sparkSession, _ROCKSDB_STATE_CONF if large_state else {}
    ):
        return start_stream(
            aggregated_df, batch_handler, target, checkpoint, interval, "update"
        )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, logging and re-raising any query failure."""
    try:
        query.awaitTermination()
    except StreamingQueryException:
        _log.exception(
            "stream %s failed; start it again to resume from its checkpoint", query.id
        )
        raise
    finally:
        query.stop()
