"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sproutline.session import changed_settings
from sproutline.sources.storage import scratch_scope

# Store keyed state on disk so memory per executor stays bounded regardless of key cardinality.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def catch_up(
    stream: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch that has arrived since the last run, then stop.

    The checkpoint is stored under ``output_path``, next to its table. After a restart the last
    batch may be replayed with the same batch ID, so ``process_batch`` must be idempotent. Any
    intermediate results it materializes are cleaned up at the end of the batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
    with changed_settings(stream.sparkSession, ROCKSDB_STATE_CONF):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{output_path}/progress"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
