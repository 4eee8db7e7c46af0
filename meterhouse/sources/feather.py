"""Read and write Feather (Arrow IPC) files on the executors, one record batch at a time."""

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.errors import MissingInputError
from meterhouse.operators.skew import estimate_plan_bytes
from meterhouse.sources import files

# Pickle this module by value, so executors need pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPRESSION = "lz4"
SLICE_BYTES = 128 << 20
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_feather(rows: DataFrame, folder: str) -> None:
    """Write one self-contained Feather file per partition to a folder that must not exist yet.

    Each task attempt writes its own hidden temporary file and renames it to the partition's final
    path, so failed, retried or speculative tasks cannot truncate a file or duplicate rows. An
    empty DataFrame produces a single schema-only file.
    """
    spark = rows.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    output_dir = files.qualify_path(spark, folder)
    write_id = uuid.uuid4().hex
    temp_dir = files.join(output_dir, f"_drafts-{write_id}")

    def write_part_file(
        partition_id: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
    ) -> None:
        fs, final_path = _resolve_arrow_path(
            f"{output_dir}/part-{partition_id:06d}-{write_id}.feather"
        )
        fs.move(_write_temp_file(temp_dir, schema, batches), final_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            write_part_file(
                TaskContext.get().partitionId(),
                first_batch.schema,
                chain([first_batch], batches),
            )
            yield pa.record_batch({"files": [1]})

    try:
        if not rows.mapInArrow(write_partition, "files bigint").count():
            write_part_file(0, to_arrow_schema(rows.schema), [])
    finally:
        files.remove_folder(spark, temp_dir)


def read_feather(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Read Feather files, or folders of them, preserving the stored column types.

    ``schema`` may select a subset of the columns; the rest are not decoded. If omitted, it is
    inferred from one of the files. Files larger than ``slice_bytes`` are split across tasks.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.feather")
    files_df = reader.load([str(path) for path in paths])
    # Spark plans joins using the file size scaled by the change in row width. Null out the content
    # column instead of dropping it, which would cut the size estimate to a quarter.
    metadata_df = files_df.withColumn("content", lit(None).cast("binary"))
    slices_df = metadata_df.selectExpr(
        "*", f"length div {slice_bytes} + 1 AS slices"
    ).drop("length")
    slices_df = slices_df.selectExpr("*", "explode(sequence(0, slices - 1)) AS number")
    if (num_tasks := estimate_plan_bytes(files_df) // slice_bytes) > 0:
        slices_df = slices_df.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        )

    if schema is None:
        if (first_file := files_df.select("path").first()) is None:
            raise MissingInputError(f"no Feather file in {', '.join(map(str, paths))}")
        with _open(first_file.path) as source:
            schema = from_arrow_schema(
                pa.ipc.open_file(source).schema, prefer_timestamp_ntz=True
            )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_slice in batch.select(["path", "slices", "number"]).to_pylist():
                yield from _read_slice(arrow_schema, **file_slice)

    return slices_df.mapInArrow(read_partition, schema)


def _write_temp_file(
    temp_dir: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> str:
    fs, folder = _resolve_arrow_path(temp_dir)
    fs.create_dir(folder)
    file_name = uuid.uuid4().hex
    options = pa.ipc.IpcWriteOptions(compression=COMPRESSION, use_threads=False)
    with fs.open_output_stream(f"{folder}/{file_name}") as sink:
        with pa.ipc.new_file(sink, schema, options=options) as writer:
            for batch in batches:
                writer.write_batch(batch)
    return f"{folder}/{file_name}"


def _read_slice(
    read_schema: pa.Schema, path: str, slices: int, number: int
) -> Iterator[pa.RecordBatch]:
    with _open(path) as source:
        file_columns = pa.ipc.open_file(source).schema.names
        field_indices = [file_columns.index(name) for name in read_schema.names]
        options = pa.ipc.IpcReadOptions(
            included_fields=field_indices, use_threads=False
        )
        reader = pa.ipc.open_file(source, options=options)
        num_batches = reader.num_record_batches
        for index in range(
            num_batches * number // slices, num_batches * (number + 1) // slices
        ):
            yield reader.get_batch(index).select(read_schema.names).cast(read_schema)


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def _resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return pyarrow.fs.FileSystem.from_uri(uri)
