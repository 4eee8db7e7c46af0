"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared folder configured by ``spark.checkpoint.dir``.
"""

import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources import files

_SETUP_LOCK = threading.Lock()
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a new folder
    under ``spark.sql.warehouse.dir`` that is deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_warehouse_scratch_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return files.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path for a trial run."""
    return output or new_scratch_path(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files, deleted on ``discard`` or exit, and read it back.

    Unlike a checkpoint, the result has size statistics, so the optimizer can decide whether to
    broadcast it, and it supports column pruning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    df.write.parquet(folder)
    files.remove_at_exit(spark, folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized_df] = folder
    return materialized_df


def discard(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in tables:
        if folder := _MATERIALIZED_PATHS.pop(df, None):
            files.remove_folder(df.sparkSession, folder)


def _get_warehouse_scratch_folder(spark: SparkSession) -> str:
    folder = files.join(
        spark.conf.get("spark.sql.warehouse.dir"), f"scratch-{uuid.uuid4().hex}"
    )
    files.make_folder(spark, folder)
    files.remove_at_exit(spark, folder)
    return folder
