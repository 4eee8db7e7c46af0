"""SparkSession factories and default configuration for meterhouse jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming queries start with these settings because their state does not fit on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build generates several hundred classes. Cache and reuse them under one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session whose master, sizes and ``spark.checkpoint.dir`` come from spark-submit."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("meterhouse").config(map=conf).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session, with partitioning tuned to use all ``cores``."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    return create_cluster_session({**local_settings, **(settings or {})})
