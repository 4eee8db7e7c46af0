"""Estimate the energy stolen by each holder with a detected theft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, when

from meterhouse.functions.values import is_finite
from meterhouse.models import additive
from meterhouse.models.folds import with_folds
from meterhouse.models.theft import build_record_features
from meterhouse.models.usage import clamp, build_usage_features
from meterhouse.operators.joins import lookup_join
from meterhouse.plans.selections import HOLDER_KEY, of_holders
from meterhouse.plans.staging import load_all_staged
from meterhouse.scratch import materialize
from meterhouse.sources.layouts import CONSUMPTIONS, RECORDS, THEFTS

# For abs(x) up to this limit, exp(x) is positive and finite in double precision.
MAX_EXPONENT = 700.0


def estimate_stolen_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate stolen kWh per holder with a detected theft, from other folds' assessed cases.

    Amounts span orders of magnitude, so the target is log-transformed. Assessed holders also get
    an out-of-fold estimate, which serves as an independent check on the assessment.
    """
    thefts, readings, records = load_all_staged(
        spark, folder, THEFTS, CONSUMPTIONS, RECORDS
    )
    assessed_energy = when(is_finite("energy") & (col("energy") > 0), col("energy"))
    cases = (
        of_holders(thefts)
        .groupBy(*HOLDER_KEY)
        .agg(F.max(assessed_energy).alias("assessed"), F.min("place").alias("place"))
    )
    case_readings = lookup_join(readings, cases.select(*HOLDER_KEY), HOLDER_KEY, "semi")
    usage_features = build_usage_features(materialize(case_readings))
    features_df = with_folds(cases)
    for feature_table in (usage_features, build_record_features(records)):
        features_df = features_df.join(feature_table, HOLDER_KEY, "left")
    feature_cols = [
        name
        for name in features_df.columns
        if name not in (*HOLDER_KEY, "fold", "assessed")
    ]

    holders = materialize(features_df).withColumn("log_assessed", log("assessed"))
    score = additive.out_of_fold_score(holders, feature_cols, "log_assessed")
    estimate = exp(clamp(col("score"), -MAX_EXPONENT, MAX_EXPONENT))
    return holders.withColumn("score", score).select(
        *HOLDER_KEY, "fold", "assessed", estimate.alias("estimate")
    )


JOBS = [estimate_stolen_energy]
