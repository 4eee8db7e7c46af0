"""Additive models, whose score is a sum of per-feature contributions.

MLlib fits the weights for any number of terms. The fitted model is a plain column expression, so
scoring needs no UDF, and the feature contributions explain a score exactly.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field, replace
from itertools import groupby

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    expr,
    lit,
    percentile_approx,
    when,
)

from meterhouse.functions.values import sql_string_literal
from meterhouse.models.folds import fit_fold_models
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable

# Ridge penalty as an approximate equivalent row count, so its effect shrinks as the data grows.
RIDGE_PENALTY_ROWS = 3.0
# Term limit of MLlib's Newton (IRLS) solver. L-BFGS has no limit but needs more passes.
MAX_NEWTON_TERMS = 4096
MODEL_SCHEMA = "evidence string, shape string, centre double, scale double, level string, weight double"


@dataclass(frozen=True)
class Term:
    """A single model input, derived from the feature column named by ``evidence``.

    A numeric feature yields a ``linear`` and a ``saturating`` term, so that its effect can plateau.
    Both are zero when the value equals the mean or is null. A categorical feature yields one term
    per ``level``, however rare; the ridge penalty keeps the weights of rare levels small.
    """

    evidence: str
    shape: str
    centre: float | None = None
    scale: float | None = None
    level: str | None = None

    @property
    def sql(self) -> str:
        """The SQL expression for a numeric term."""
        z_score = f"zeroifnull(({self.evidence} - {self.centre!r}D) / {self.scale!r}D)"
        return (
            f"tanh({z_score})"
            if self.shape == "saturating"
            else f"5 * tanh({z_score} / 5)"
        )


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted term weights. ``typical`` holds each feature's median contribution in training."""

    intercept: float
    weights: dict[Term, float]
    typical: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the total score: log-odds for a binary classifier, otherwise the prediction."""
        return expr(self._sum(list(self.weights))) + self.intercept

    def parts(self) -> dict[str, Column]:
        """Return each feature's contribution to the score."""
        feature_names = dict.fromkeys(term.evidence for term in self.weights)
        return {
            name: expr(
                self._sum([term for term in self.weights if term.evidence == name])
            )
            for name in feature_names
        }

    def save(self, table: StoredTable) -> None:
        """Save the model as a table with one row per weight."""
        medians = {
            Term(name, "typical"): median for name, median in self.typical.items()
        }
        weights = {Term("", "intercept"): self.intercept, **self.weights, **medians}
        rows = [(*astuple(term), weight) for term, weight in weights.items()]
        table.replace(create_literal_table(table.spark, rows, MODEL_SCHEMA).coalesce(1))

    @classmethod
    def load(cls, table: StoredTable) -> "AdditiveModel":
        """Load a model written by ``save``."""
        weights = {
            Term(*term_fields): weight
            for *term_fields, weight in table.read().collect()
        }
        median_terms = [term for term in weights if term.shape == "typical"]
        medians = {term.evidence: weights.pop(term) for term in median_terms}
        return cls(weights.pop(Term("", "intercept")), weights, medians)

    def _sum(self, terms: Sequence[Term]) -> str:
        summands = [
            f"{self.weights[term]!r}D * {term.sql}"
            for term in terms
            if term.shape != "level"
        ]
        for name, levels in _levels(terms).items():
            map_entries = ", ".join(
                f"{sql_string_literal(term.level)}, {self.weights[term]!r}D"
                for term in levels
            )
            summands.append(f"zeroifnull(try_element_at(map({map_entries}), {name}))")
        return " + ".join(["0D", *summands])


def derive_terms(rows: DataFrame, feature_cols: Sequence[str]) -> list[Term]:
    """Derive terms from the features without using labels. String columns are categorical."""
    categorical_cols = [
        name
        for name, dtype in rows.dtypes
        if name in feature_cols and dtype == "string"
    ]
    numeric_cols = [name for name in feature_cols if name not in categorical_cols]
    stats = rows.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in numeric_cols)
    )
    terms = [
        Term(name, shape, mean, stddev)
        for name, (mean, stddev) in zip(
            numeric_cols, stats.first() if numeric_cols else ()
        )
        if stddev
        for shape in ("linear", "saturating")
    ]
    for name in categorical_cols:
        levels = sorted(rows.select(name).dropna().distinct().collect())
        terms += [Term(name, "level", level=level) for (level,) in levels]
    return terms


def fit(rows: DataFrame, feature_cols: Sequence[str], label: str) -> AdditiveModel:
    """Fit a model to the labelled rows, using logistic regression if the label is boolean."""
    terms = derive_terms(rows, feature_cols)
    with _cached_examples(rows, terms, label) as examples:
        model = _fit(examples, terms, _infer_family(rows, label))
    medians = [
        percentile_approx(contribution, 0.5).alias(name)
        for name, contribution in model.parts().items()
    ]
    labelled = rows.dropna(subset=label)
    return (
        replace(model, typical=labelled.agg(*medians).first().asDict())
        if medians
        else model
    )


def out_of_fold_score(
    rows: DataFrame, feature_cols: Sequence[str], label: str
) -> Column:
    """Return a column that scores each row with a model fitted without its ``fold``'s labels."""
    terms = derive_terms(rows, feature_cols)
    family = _infer_family(rows, label)
    with _cached_examples(rows, terms, label, "fold") as examples:
        models = fit_fold_models(
            examples, lambda train_df: _fit(train_df, terms, family)
        )
    return coalesce(
        *(when(col("fold") == fold, model.score()) for fold, model in enumerate(models))
    )


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert a binary classifier's log-odds score to a probability."""
    return 1 / (1 + exp(-log_odds))


def _infer_family(rows: DataFrame, label: str) -> str:
    return "binomial" if dict(rows.dtypes)[label] == "boolean" else "gaussian"


def _levels(terms: Sequence[Term]) -> dict[str, list[Term]]:
    level_terms = (term for term in terms if term.shape == "level")
    return {
        name: list(group)
        for name, group in groupby(level_terms, lambda term: term.evidence)
    }


def _with_features(rows: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Add a ``features`` vector of term values, with sparse one-hot encoding for categoricals."""
    numeric_exprs = {
        f"_{i}": expr(term.sql) for i, term in enumerate(terms) if term.shape != "level"
    }
    rows = rows.withColumns(numeric_exprs)
    input_cols = list(numeric_exprs)
    for name, levels in _levels(terms).items():
        # Map null to the index after the last level, which is the category the encoder drops.
        categories = [term.level for term in levels]
        index_col = f"_{name}_index"
        category_index = coalesce(
            array_position(lit(categories), col(name)) - 1, lit(len(categories))
        )
        nominal_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(categories) + 1}
        }
        indexed = rows.select(
            "*", category_index.alias(index_col, metadata=nominal_metadata)
        )
        rows = (
            OneHotEncoder(inputCol=index_col, outputCol=f"_{name}")
            .fit(indexed)
            .transform(indexed)
        )
        input_cols.append(f"_{name}")
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(rows)


@contextmanager
def _cached_examples(
    rows: DataFrame, terms: Sequence[Term], label: str, *also: str
) -> Iterator[DataFrame]:
    features_df = _with_features(rows.dropna(subset=label), terms)
    examples = features_df.select(
        col(label).cast("double").alias("label"), "features", *also
    )
    try:
        yield examples.persist()
    finally:
        examples.unpersist()


def _fit(examples: DataFrame, terms: Sequence[Term], family: str) -> AdditiveModel:
    count, mean, variance = examples.selectExpr(
        "count(1)", "avg(label)", "var_pop(label)"
    ).first()
    if not variance or not terms:
        return _intercept_only_model(count, mean or 0.0, family)
    penalty = RIDGE_PENALTY_ROWS / count
    if family == "gaussian":
        estimator = LinearRegression(regParam=penalty)
    elif len(terms) <= MAX_NEWTON_TERMS:
        estimator = GeneralizedLinearRegression(
            family=family, regParam=penalty / variance, tol=1e-3
        )
    else:
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
    model = estimator.fit(examples)
    return AdditiveModel(model.intercept, dict(zip(terms, model.coefficients.tolist())))


def _intercept_only_model(count: int, mean: float, family: str) -> AdditiveModel:
    """Return the fallback model for training data with no rows, no terms or a constant label."""
    if family == "gaussian":
        return AdditiveModel(mean, {})
    return AdditiveModel(
        math.log((count * mean + 0.5) / (count * (1 - mean) + 0.5)), {}
    )
