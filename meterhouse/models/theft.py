"""Train a classifier on detected thefts to prioritize holders for inspection."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expm1,
    format_number,
    lit,
    log1p,
    posexplode_outer,
    sort_array,
    struct,
)

from meterhouse.functions.values import finite
from meterhouse.models import additive
from meterhouse.models.additive import AdditiveModel, log_odds_to_probability
from meterhouse.models.folds import with_folds
from meterhouse.models.usage import build_usage_features
from meterhouse.operators.joins import lookup_join
from meterhouse.plans.selections import HOLDER_KEY, of_holders, with_theft_flag
from meterhouse.plans.service import DISCONNECTION, RECONNECTION
from meterhouse.plans.staging import load_all_staged
from meterhouse.scratch import materialize, resolve_output_folder
from meterhouse.sources import files
from meterhouse.sources.layouts import (
    CONSUMPTIONS,
    RECORDS,
    REPRESENTATIONS,
    REQUESTS,
    TESTS,
    THEFTS,
    TRAIN,
)
from meterhouse.sources.tables import StoredTable

FEATURE_EXPORTS = (RECORDS, CONSUMPTIONS, REQUESTS, REPRESENTATIONS)
# Maps each feature to its description and the function that inverts its log transform, if any.
FEATURE_SPECS = {
    "lasting_drop": ("largest lasting fall in daily use, as a factor", exp),
    "lasting_rebound": ("largest lasting rise in daily use, as a factor", exp),
    "low_readings": ("share of readings a third or more below the usual level", col),
    "zero_readings": ("share of readings without any energy", col),
    "use_spread": ("spread of daily use around its seasonal course, as a factor", exp),
    "use_jitter": ("typical change from one reading to the next, as a factor", exp),
    "use_persistence": ("tendency of unusual use to go on into the next reading", col),
    "use_level": ("kWh per day", exp),
    "history_length": ("number of reading periods", expm1),
    "capacity": ("contracted kVA", expm1),
    "use": ("usage class", col),
    "disconnections": ("number of disconnection requests", expm1),
    "reconnections": ("number of reconnection requests", expm1),
    "supplier_changes": ("number of ended supplier contracts", expm1),
}
REASON_SCHEMA = "odds_factor: double, evidence: string, meaning: string, value: string"


class ScoringContext(NamedTuple):
    """A theft model, the test set to score, and the features of its distinct holders."""

    model: AdditiveModel
    listed: DataFrame
    evidence: DataFrame


def build_record_features(records: DataFrame) -> DataFrame:
    """Return each holder's declared usage class and log-transformed contracted capacity."""
    return records.groupBy(*HOLDER_KEY).agg(
        F.min("use").alias("use"), log1p(F.max(finite("capacity"))).alias("capacity")
    )


def with_theft_features(
    holders: DataFrame,
    records: DataFrame,
    readings: DataFrame,
    requests: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Add the ``FEATURE_SPECS`` columns to distinct holders. None uses theft labels or the split."""
    request_features = requests.groupBy(*HOLDER_KEY).agg(
        log1p(count_if(col("type") == DISCONNECTION)).alias("disconnections"),
        log1p(count_if(col("type") == RECONNECTION)).alias("reconnections"),
    )
    contract_features = contracts.groupBy(*HOLDER_KEY).agg(
        log1p(count("enddate")).alias("supplier_changes")
    )
    for feature_table in (
        build_record_features(records),
        build_usage_features(readings),
        request_features,
        contract_features,
    ):
        holders = holders.join(feature_table, HOLDER_KEY, "left")
    count_cols = [
        "history_length",
        "disconnections",
        "reconnections",
        "supplier_changes",
    ]
    return materialize(holders.fillna(0.0, count_cols))


def cross_validate_theft_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold theft probability for every holder in the training set."""
    thefts, records, *other_exports = load_all_staged(
        spark, folder, THEFTS, *FEATURE_EXPORTS
    )
    holders = with_theft_features(
        with_folds(of_holders(_label_training_holders(records, thefts))),
        records,
        *other_exports,
    )
    score = log_odds_to_probability(
        additive.out_of_fold_score(holders, list(FEATURE_SPECS), "theft")
    )
    return holders.select(*HOLDER_KEY, "fold", "theft", score.alias("score"))


def predict_theft(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit the theft model and predict the probability of theft for each row of the test set.

    The model is saved as ``theft_model``, with the predictions alongside it as delimited text.
    """
    output = resolve_output_folder(spark, output)
    context = _train(spark, folder)
    context.model.save(_model_table(spark, output))
    return _publish(context, output)


def score_with_saved_model(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Score the test set like ``predict_theft``, reusing the model it saved in ``output``."""
    return _publish(_load_scoring_context(spark, folder, output), output)


def explain_theft_scores(
    spark: SparkSession, folder: str, output: str | None = None, reasons: int = 3
) -> DataFrame:
    """Return the features that most increased the prediction for each holder in the test set.

    ``odds_factor`` is how much a feature multiplies the odds of theft, relative to its median
    contribution in the training set, so it is independent of the other holders being scored. A
    holder with no risk-increasing feature gets one row with null reason columns. Uses the model
    saved in ``output`` if there is one, and otherwise fits a new model.
    """
    saved_version = output and _model_table(spark, output).current()
    model, _, features_df = (
        _load_scoring_context(spark, folder, output)
        if saved_version
        else _train(spark, folder)
    )
    contributions = model.parts()

    def build_reason(name: str) -> Column:
        description, inverse_transform = FEATURE_SPECS[name]
        value = (
            col(name) if name == "use" else format_number(inverse_transform(name), 2)
        )
        odds_factor = exp(contributions[name] - model.typical[name])
        return struct(odds_factor, lit(name), lit(description), value.alias("value"))

    all_reasons = array(*map(build_reason, contributions)).cast(
        f"array<struct<{REASON_SCHEMA}>>"
    )
    positive_reasons = F.filter(
        sort_array(all_reasons, asc=False), lambda reason: reason["odds_factor"] > 1
    )
    ranked = features_df.select(
        *HOLDER_KEY,
        log_odds_to_probability(model.score()).alias("prediction"),
        posexplode_outer(F.slice(positive_reasons, 1, reasons)).alias(
            "index", "reason"
        ),
    )
    return ranked.selectExpr(
        *HOLDER_KEY, "prediction", "index + 1L AS reason_rank", "reason.*"
    )


def _label_training_holders(records: DataFrame, thefts: DataFrame) -> DataFrame:
    train_holders = (
        records.filter(col("file_split") == TRAIN).select(*HOLDER_KEY).distinct()
    )
    return with_theft_flag(train_holders, thefts, HOLDER_KEY)


def _train(spark: SparkSession, folder: str) -> ScoringContext:
    test_df, thefts, records, *other_exports = load_all_staged(
        spark, folder, TESTS, THEFTS, *FEATURE_EXPORTS
    )
    test_holders = test_df.select(*HOLDER_KEY).distinct()
    holders = _label_training_holders(records, thefts).unionByName(
        test_holders, allowMissingColumns=True
    )
    features_df = with_theft_features(holders, records, *other_exports)
    model = additive.fit(
        features_df.dropna(subset="theft"), list(FEATURE_SPECS), "theft"
    )
    return ScoringContext(model, test_df, features_df.filter("theft IS NULL"))


def _load_scoring_context(
    spark: SparkSession, folder: str, output: str
) -> ScoringContext:
    model = AdditiveModel.load(_model_table(spark, output))
    test_df, *exports = load_all_staged(spark, folder, TESTS, *FEATURE_EXPORTS)
    return ScoringContext(
        model,
        test_df,
        with_theft_features(test_df.select(*HOLDER_KEY).distinct(), *exports),
    )


def _publish(context: ScoringContext, output: str) -> DataFrame:
    model, test_df, features_df = context
    scores = features_df.select(
        *HOLDER_KEY, log_odds_to_probability(model.score()).alias("prediction")
    )
    predictions = lookup_join(test_df.select(*HOLDER_KEY), scores, HOLDER_KEY)
    output_table = StoredTable(
        test_df.sparkSession, files.join(output, "theft_predictions"), "delimited"
    )
    output_table.replace(predictions.toDF(*map(TESTS.header, predictions.columns)))
    return predictions


def _model_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, files.join(output, "theft_model"))


JOBS = [
    cross_validate_theft_model,
    predict_theft,
    score_with_saved_model,
    explain_theft_scores,
]
