"""Predict a holder's usage class from its connection attributes and meter readings."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_if,
    desc,
    floor,
    get,
    lit,
    log2,
    month,
    struct,
    when,
)

from meterhouse.functions.values import is_non_empty
from meterhouse.models.folds import fit_fold_models, with_folds
from meterhouse.operators.unions import union_all
from meterhouse.plans.selections import HOLDER_KEY, of_holders, filter_valid_readings
from meterhouse.plans.staging import load_all_staged
from meterhouse.scratch import materialize
from meterhouse.sources.layouts import CONSUMPTIONS, RECORDS

# Placeholder codes for an unknown usage class.
UNKNOWN_USES = ("", "*")
SUMMER_READING_MONTHS = (7, 11)
FEATURE_COLUMNS = ["rate", "power_name", "energy_band", "summer_band"]
NUM_HASHED_FEATURES = 1 << 14


@dataclass(frozen=True)
class UseClassifier:
    """A naive Bayes model and the usage class code for each label index."""

    codes: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, holders: DataFrame) -> "UseClassifier":
        """Fit a classifier over all classes, using the holders with a non-null ``declared_use``."""
        class_counts = (
            holders.dropna(subset="declared_use").groupBy("declared_use").count()
        )
        codes = [
            code
            for code, _ in class_counts.orderBy(desc("count"), "declared_use").collect()
        ]
        if len(codes) < 2:
            return cls(codes, None)
        label = array_position(lit(codes), col("declared_use")) - 1
        examples = holders.withColumn("label", label).filter("label >= 0")
        return cls(codes, NaiveBayes(smoothing=0.01).fit(_with_features(examples)))

    def predict(self, holders: DataFrame) -> DataFrame:
        """Add ``predicted_use``, which is null only if there were no labelled training rows."""
        if self.model is None:
            predictions = holders.withColumn("prediction", lit(0))
        else:
            predictions = self.model.transform(_with_features(holders))
        predicted_code = get(
            lit(self.codes).cast("array<string>"), col("prediction").cast("int")
        )
        return predictions.select(
            *holders.columns, predicted_code.alias("predicted_use")
        )


def impute_use_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold usage class prediction for every holder.

    Predictions impute unknown classes, and a mismatch suggests that a declared class may be wrong.
    """
    records, readings = load_all_staged(spark, folder, RECORDS, CONSUMPTIONS)
    holders = materialize(_build_holder_features(records, readings))
    classifiers = fit_fold_models(holders, UseClassifier.fit)
    predictions = union_all(
        classifier.predict(holders.filter(col("fold") == fold))
        for fold, classifier in enumerate(classifiers)
    )
    return predictions.select(*HOLDER_KEY, "fold", "declared_use", "predicted_use")


def _build_holder_features(records: DataFrame, readings: DataFrame) -> DataFrame:
    record_features = (
        of_holders(records)
        .groupBy(*HOLDER_KEY)
        .agg(
            F.min(when(~col("use").isin(*UNKNOWN_USES), col("use"))).alias(
                "declared_use"
            ),
            F.min("power_name").alias("power_name"),
        )
    )
    log_energy = log2(col("energy") + 1)
    is_summer = month("date").between(*SUMMER_READING_MONTHS)
    summer_excess = avg(when(is_summer, log_energy)) - avg(when(~is_summer, log_energy))
    # Derive each holder's features from the readings under its most frequent tariff.
    tariff_features = struct(
        count_if(is_non_empty("rate")).alias("readings"),
        "rate",
        _bucketize(avg(log_energy)).alias("energy_band"),
        _bucketize(2 * summer_excess).alias("summer_band"),
    )
    reading_features = (
        filter_valid_readings(readings)
        .filter("energy > 0")
        .groupBy(*HOLDER_KEY, "rate")
        .agg(tariff_features.alias("description"))
        .groupBy(*HOLDER_KEY)
        .agg(F.max("description").alias("main"))
        .select(*HOLDER_KEY, "main.*")
    )
    return with_folds(record_features).join(reading_features, HOLDER_KEY, "left")


def _bucketize(value: Column) -> Column:
    return floor(value).cast("string")


def _with_features(holders: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=FEATURE_COLUMNS, outputCol="features"
    )
    return hasher.transform(holders)


JOBS = [impute_use_class]
