"""Pass rows to Python workers in small Arrow batches to limit memory usage."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from meterhouse.functions.values import as_column
from meterhouse.llm.arrays import iter_slices

Batches = Iterator[pa.RecordBatch]

# Spark defaults to 64 MB, and the JVM and the Python worker each hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF of ``return_type`` to size-bounded slices of UTF-8 text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices(texts)])

    _set_default_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so it runs once per row, however often its result is referenced.
    text_udf = arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return text_udf(as_column(text).cast("string").cast("binary"))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Transform each partition's batches, then release unused memory because workers are reused."""

    def process_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
