"""Grouped k-fold cross-validation that keeps all holders of an account in the same fold."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.concurrency import map_concurrently
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.keys import build_key_dimension

Model = TypeVar("Model")

NUM_FOLDS = 5


def with_folds(holders: DataFrame) -> DataFrame:
    """Add ``fold`` by round-robin over the sorted accounts, which is balanced and deterministic."""
    ranks = build_key_dimension([holders], "acct_nbr", "rank")
    folds = ranks.select("acct_nbr", (col("rank") % NUM_FOLDS).alias("fold"))
    return lookup_join(holders, folds, ["acct_nbr"])


def fit_fold_models(df: DataFrame, fit_fn: Callable[[DataFrame], Model]) -> list[Model]:
    """Concurrently fit one model per fold, each on the rows of the other folds."""

    def fit_excluding_fold(fold: int) -> Model:
        return fit_fn(df.filter(col("fold") != fold))

    return map_concurrently(df.sparkSession, fit_excluding_fold, range(NUM_FOLDS))
