"""Streaming jobs for service requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, datediff, explode, when

from meterhouse.plans.selections import HOLDER_KEY, of_holders
from meterhouse.plans.service import DISCONNECTION, RECONNECTION
from meterhouse.sources.layouts import REQUESTS
from meterhouse.streaming.feeds import (
    MAX_FILES_PER_BATCH,
    process_available_batches,
    read_staged_stream,
)
from meterhouse.streaming.sinks import BatchSink

MAX_WAIT_DAYS = 30
MATCH_SCHEMA = "acct_nbr string, successor bigint, discon_date date, recon_date date, wait_days bigint"


def stream_reconnections(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Match each disconnection request to the first reconnection request within 30 days.

    The state holds each account holder's distinct request dates, so it is bounded by the number of
    calendar days. A stream-stream join would require a watermark, which would drop late requests
    and delay unmatched ones.
    """
    sink = BatchSink(
        spark, output, "reconnections", MATCH_SCHEMA, [*HOLDER_KEY, "discon_date"]
    )
    request_days = (
        of_holders(read_staged_stream(spark, folder, REQUESTS, files_per_batch))
        .filter(col("type").isin(DISCONNECTION, RECONNECTION))
        .groupBy(*HOLDER_KEY)
        .agg(
            _collect_request_dates(DISCONNECTION).alias("cuts"),
            _collect_request_dates(RECONNECTION).alias("returns"),
        )
    )
    return process_available_batches(request_days, sink, _match_reconnections)


def _collect_request_dates(request_type: str) -> Column:
    return collect_set(when(col("type") == request_type, col("startdate")))


def _match_reconnections(request_days: DataFrame) -> DataFrame:
    def is_within_max_wait(recon_date: Column) -> Column:
        return datediff(recon_date, "discon_date").between(0, MAX_WAIT_DAYS)

    return (
        request_days.withColumn("discon_date", explode("cuts"))
        .withColumn("recon_date", array_min(F.filter("returns", is_within_max_wait)))
        .withColumn("wait_days", datediff("recon_date", "discon_date"))
    )


JOBS = [stream_reconnections]
