"""Publish each micro-batch to a result folder as one run, with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermill.sources.results import ResultFolder, Run
from ledgermill.sources.scratch import materialize, scratch_scope

# Static tables are reloaded for each batch, because an existing DataFrame would miss new files.
StaticTableLoader = Callable[[], DataFrame]

SEEN_FILES_TABLE = "seen_files"
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A named data source and the function that writes the changes from each micro-batch.

    The source is a streaming DataFrame, or a loader that each trigger polls for unprocessed files.
    """

    name: str
    source: DataFrame | StaticTableLoader
    write_batch: Callable[[Run, DataFrame], None]

    def start(
        self, results: ResultFolder, interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or trigger at an `interval` such as '1 minute'.

        The checkpoint is stored inside the result folder to keep the two consistent. A batch that
        Spark replays after a restart is detected by its id and not published again.
        """

        def publish_rows(df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Even a replayed batch must be computed for Spark to commit its state. Reading it
                # back in the result folder's session also restores adaptive query execution.
                batch_df = materialize(df, results.spark)
                if batch_id > results.listing().last_batches.get(self.name, -1):
                    with results.publish({self.name: batch_id}) as run:
                        self.write_batch(run, batch_df)

        def publish_files(_trigger_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                files, is_initialized = self.source(), results.has(SEEN_FILES_TABLE)
                if is_initialized:
                    files = files.join(
                        results.read(SEEN_FILES_TABLE), "file_name", "left_anti"
                    )
                new_files = materialize(files)
                if not (is_initialized and new_files.isEmpty()):
                    with results.publish() as run:
                        run.append(SEEN_FILES_TABLE, new_files.select("file_name"))
                        self.write_batch(run, new_files)

        if isinstance(self.source, DataFrame):
            writer = self.source.writeStream.foreachBatch(publish_rows)
        else:
            trigger_stream = results.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            writer = trigger_stream.writeStream.foreachBatch(publish_files)
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        with _use_rocksdb_state_store(results.spark):
            return writer.trigger(**trigger).start(
                outputMode="update",
                checkpointLocation=f"{results.path}/_streams/{self.name}",
            )

    def run(self, results: ResultFolder, interval: str | None = None) -> ResultFolder:
        """Start the feed and block until it terminates."""
        self.start(results, interval).awaitTermination()
        return results


def union_with_stored_rows(
    run: Run, table_name: str, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union `batch_df` with the table's previously published rows that match it on `key`."""
    if not run.folder.has(table_name):
        return batch_df
    batch_keys = materialize(batch_df.select(*key).distinct())
    return batch_df.unionByName(run.folder.read(table_name, only=batch_keys))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap for streams started in this block; without watermarks it only grows."""
    previous_conf = {key: spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF}
    for key, value in ROCKSDB_STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
