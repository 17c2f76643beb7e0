"""Shared pieces of the streaming jobs.

Sources are folders where Parquet files arrive; progress lives in the
stream's checkpoint folder. Results are kept as versioned tables
(:mod:`sparkmine.sources.snapshots`): batch ``e`` writes what it adds or
changes as version ``e + 1``. A batch replayed after
a failure finds its version already complete and changes nothing, so every
batch takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkmine.session import session_settings
from sparkmine.sources import snapshots

# State that grows with the stream, such as every line id seen, is kept on the executors' disks instead of in their
# heaps, and each batch saves only its changes. A stream that already has progress goes on with the store it began with.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",        # counting costs a lookup for each write
}


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, output_mode: str = "append") -> None:
    """Process everything that has arrived, then stop; progress is saved in ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with session_settings(stream.sparkSession, STATE_ON_DISK):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def already_done(spark: SparkSession, root: str, epoch: int) -> bool:
    return (epoch + 1) in snapshots.complete_versions(spark, root)
