"""Read exports as Parquet file streams and process all available micro-batches."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from meterhouse.errors import MissingInputError
from meterhouse.plans.staging import stage
from meterhouse.scratch import discard
from meterhouse.session import ROCKSDB_STATE_SETTINGS
from meterhouse.sources import files
from meterhouse.sources.exports import get_table_path
from meterhouse.sources.layouts import ExportLayout
from meterhouse.streaming.sinks import BatchSink

MAX_FILES_PER_BATCH = 10_000

_STREAM_START_LOCK = threading.Lock()


def read_staged_stream(
    spark: SparkSession,
    folder: str,
    layout: ExportLayout,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Return an export's staged rows as a stream that picks up new files in its folder."""
    path = get_table_path(folder, layout)
    if not files.exists(spark, path):
        raise MissingInputError(f"nothing to stream at {path}")
    if not files.is_folder(spark, path):
        # Spark can stream from a single file only if the path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in layout.table_types.items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return stage(reader.parquet(path), layout)


def process_available_batches(
    stream_df: DataFrame,
    sink: BatchSink,
    transform_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_batch`` to each available batch, write it to ``sink`` and return the table.

    The checkpoint and state are stored next to the table, so the next call resumes where this one
    stopped. Writes are idempotent: a batch replayed after a crash is not written twice.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sink.holds_batch(batch_id):
            # Spark commits a replayed batch's state only if the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            updates_df = transform_batch(batch_df)
            sink.add(updates_df, batch_id)
            discard(updates_df)

    checkpoint_dir = sink.progress_folder
    if sink.holds_batch(0) and not files.exists(stream_df.sparkSession, checkpoint_dir):
        # Without the checkpoint, batch ids restart at 0 and new batches would be skipped as replays.
        raise MissingInputError(
            f"{checkpoint_dir} is gone, so the table cannot be continued"
        )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    return sink.read()


def with_first_seen_flag(stream_df: DataFrame) -> DataFrame:
    """Deduplicate each batch and add ``is_first``, true for rows not seen in any earlier batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    Batches are identified by their timestamp, which Spark checkpoints and reuses on replay.
    """
    batch_time = col("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_first = F.min(batch_time) == F.max(batch_time)
    return timestamped_df.groupBy(*stream_df.columns).agg(is_first.alias("is_first"))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless one is configured."""
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
