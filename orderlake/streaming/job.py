"""Starting and resuming a streaming job."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.session import shuffle_partitions, with_settings

# A backlog is processed in micro-batches of this size.
MAX_BYTES_PER_MICRO_BATCH = 16 * 1024**3

# Late messages are never dropped, so state is never evicted and must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or updated rows, and the function that writes each micro-batch.

    Spark replays the last micro-batch after a failure, so ``store`` must be idempotent.
    ``sweep`` performs time-triggered work, and never runs while a micro-batch is being written.
    A job's checkpoint and tables must stay in sync: keep both or reset both.
    """

    updates: DataFrame
    store: Callable[[DataFrame, int], None]
    sweep: Callable[[], None] = lambda: None
    _writing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def start(
        self,
        checkpoint_dir: str,
        state_partitions: int | None = None,
        **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the job.

        The number of state partitions cannot change after the first start, so size it for the
        feed's eventual volume. It defaults to the session's number of shuffle partitions.
        """

        def write_with_lock(batch_df: DataFrame, micro_batch_id: int) -> None:
            with self._writing:
                self.store(batch_df, micro_batch_id)

        spark = self.updates.sparkSession
        num_partitions = state_partitions or shuffle_partitions(spark)
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            write_with_lock
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        # A streaming query copies the session configuration when it starts.
        settings = _STATE_STORE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with with_settings(spark, settings):
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(
        self, checkpoint_dir: str, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(
            checkpoint_dir, state_partitions, availableNow=True
        ).awaitTermination()
        self.sweep()

    def watch(self, query: StreamingQuery, sweep_seconds: float = 60) -> None:
        """Wait for the query to terminate, calling ``sweep`` periodically even if no data arrives."""
        while not query.awaitTermination(sweep_seconds):
            with self._writing:
                self.sweep()
