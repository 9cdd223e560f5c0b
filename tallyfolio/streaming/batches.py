"""Start ``foreachBatch`` queries that apply micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfolio.session import default_settings
from tallyfolio.storage.files import read_table, write_table

# Without a watermark, state outgrows the heap, so default to the RocksDB state store unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(changed_rows, batch_id)`` for each micro-batch, checkpointing under ``path``.

    The query triggers every ``interval``, such as ``"1 minute"``. By default it processes all available data and stops.

    Each batch is first staged in ``path/batch``, so the stateful operators run exactly once, however often
    ``process_batch`` reads the rows. They are read back in the caller's session, since the stream's cloned
    session may have adaptive query execution, and therefore skew handling, disabled.
    """
    spark = stream.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{path}/batch")
        process_batch(read_table(spark, batch_df.schema, f"{path}/batch"), batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session's configuration at startup.
    with default_settings(spark, STATE_SETTINGS):
        return writer.foreachBatch(stage_and_process).start()
