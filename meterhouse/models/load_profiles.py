"""Cluster accounts by their seasonal consumption profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, when

from meterhouse.functions.values import is_non_empty, is_finite
from meterhouse.plans.selections import filter_valid_readings
from meterhouse.plans.staging import load_staged
from meterhouse.scratch import materialize
from meterhouse.sources.layouts import CONSUMPTIONS

QUARTERS = ["q1", "q2", "q3", "q4"]


def compute_seasonal_profiles(readings: DataFrame) -> DataFrame:
    """Return mean quarterly readings, normalized to sum to 1, for accounts read in all quarters."""
    quarterly_means = [
        avg(when(F.quarter("date") == quarter, col("energy"))).alias(name)
        for quarter, name in enumerate(QUARTERS, start=1)
    ]
    total = sum(map(col, QUARTERS))
    return (
        filter_valid_readings(readings)
        .filter(is_non_empty("acct_nbr"))
        .groupBy("acct_nbr")
        .agg(*quarterly_means)
        .filter((total > 0) & is_finite(total))
        .withColumns({name: col(name) / total for name in QUARTERS})
    )


def cluster_load_profiles(
    spark: SparkSession, folder: str, profiles: int = 4
) -> DataFrame:
    """Group the accounts' seasonal profiles into ``profiles`` clusters using k-means."""
    seasonal_profiles = materialize(
        compute_seasonal_profiles(load_staged(spark, folder, CONSUMPTIONS))
    )
    has_distinct_points = greatest(*(F.min(name) < F.max(name) for name in QUARTERS))
    if not seasonal_profiles.agg(has_distinct_points).first()[0]:
        # MLlib fails with fewer than two distinct points.
        return seasonal_profiles.withColumn("profile", lit(0).cast("bigint"))
    features_df = seasonal_profiles.withColumn(
        "features", array_to_vector(array(*QUARTERS))
    )
    clustered = (
        KMeans(k=profiles, seed=0, tol=1e-3).fit(features_df).transform(features_df)
    )
    return clustered.select(
        *seasonal_profiles.columns, col("prediction").cast("bigint").alias("profile")
    )


JOBS = [cluster_load_profiles]
