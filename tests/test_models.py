"""Tests for the ML jobs: held-out accuracy, data leakage and edge-case input."""

import csv
import math
from collections import Counter
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from meterhouse.models import (
    additive,
    forecast,
    load_profiles,
    stolen_energy,
    theft,
    use_class,
)
from meterhouse.plans.selections_sql import SELECTION_CTES
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    run_cases_concurrently,
    write_exports,
)

FOLD_EXPR = "(dense_rank() OVER (ORDER BY acct_nbr) - 1) % 5 AS fold"
JOBS = [
    theft.cross_validate_theft_model,
    theft.predict_theft,
    theft.explain_theft_scores,
    stolen_energy.estimate_stolen_energy,
    use_class.impute_use_class,
    load_profiles.cluster_load_profiles,
    forecast.forecast_meter_energy,
]


@pytest.fixture(scope="module")
def result(spark):
    """Return a function that gets a job's result for an input folder.

    The first call for a folder runs all jobs on it and caches the results.
    """

    @cache
    def run_all_jobs(folder):
        return run_cases_concurrently(lambda job: job(spark, folder), JOBS)

    return lambda job, folder: run_all_jobs(folder)[job].result()


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_theft_model_meets_cross_validated_auc_threshold(result, medium_tables):
    scored_pdf = to_pandas(result(theft.cross_validate_theft_model, medium_tables))
    assert compute_roc_auc(scored_pdf.theft, scored_pdf.score) >= 0.8


def test_theft_scores_do_not_leak_held_out_labels(
    spark, result, tmp_path, awkward_rows, awkward_tables
):
    scored_df = result(theft.cross_validate_theft_model, awkward_tables)
    expected_sql = f"""{SELECTION_CTES}
        SELECT DISTINCT acct_nbr, successor, {FOLD_EXPR}, theft
        FROM holder_records WHERE file_split = 'train'
    """
    assert_matches_sql(scored_df.drop("score"), awkward_tables, expected_sql)
    assert to_pandas(scored_df).score.between(0, 1).all()

    held_out = scored_df.where("fold = 0").drop("theft").collect()
    held_out_accounts = {row.acct_nbr for row in held_out}
    other_thefts = [
        row for row in awkward_rows["raw_thefts"] if row[0] not in held_out_accounts
    ]
    assert len(other_thefts) < len(awkward_rows["raw_thefts"])
    relabelled_dir = write_exports(
        tmp_path, **awkward_rows | {"raw_thefts": other_thefts}
    )
    rescored_df = theft.cross_validate_theft_model(spark, relabelled_dir)
    assert_same_rows(rescored_df.where("fold = 0").drop("theft"), held_out)


def test_predictions_are_calibrated_saved_and_explained(
    spark, result, tmp_path, medium_tables
):
    predictions = theft.predict_theft(spark, medium_tables, str(tmp_path)).collect()
    probabilities = np.array([row.prediction for row in predictions])
    base_rate_sql = f"{SELECTION_CTES} SELECT avg(theft::INT) FROM holder_records WHERE file_split = 'train'"
    [(base_rate,)] = run_sql(medium_tables, base_rate_sql)[1]
    assert base_rate / 2 <= probabilities.mean() <= base_rate * 2
    assert len(set(probabilities)) >= 100

    saved_probabilities = []
    for part_file in tmp_path.glob("theft_predictions/*.csv"):
        header, *lines = csv.reader(part_file.read_text().splitlines(), delimiter="|")
        assert header == ["ACCT_NBR", "SUCCESSOR", "PREDICTION"]
        saved_probabilities += [float(line[2]) for line in lines]
    assert sorted(saved_probabilities) == sorted(probabilities)

    assert_same_rows(
        theft.score_with_saved_model(spark, medium_tables, str(tmp_path)), predictions
    )

    explanations = result(theft.explain_theft_scores, medium_tables).collect()
    assert_same_rows({row[:3] for row in explanations}, set(predictions))
    reasons_pdf = pd.DataFrame([row.asDict() for row in explanations if row.evidence])
    assert set(reasons_pdf.evidence) <= set(theft.FEATURE_SPECS)
    assert (reasons_pdf.odds_factor > 1).all()
    for _, holder_pdf in reasons_pdf.sort_values("reason_rank").groupby(
        ["acct_nbr", "successor"]
    ):
        assert list(holder_pdf.reason_rank) == [1, 2, 3][: len(holder_pdf)]
        assert holder_pdf.odds_factor.is_monotonic_decreasing


def test_every_test_set_holder_gets_one_probability(
    result, awkward_tables, awkward_rows
):
    predictions = result(theft.predict_theft, awkward_tables).collect()
    expected_counts = Counter(row[:2] for row in awkward_rows["raw_tests"])
    assert Counter(row[:2] for row in predictions) == expected_counts
    assert all(0 <= row.prediction <= 1 for row in predictions)
    assert len(set(predictions)) == len(expected_counts)


def test_additive_model_fits_signal_and_ignores_noise(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        (x, noise, "it's", 2 * x + 1)
        for x, noise in rng.uniform(-1, 1, (400, 2)).tolist()
    ]
    df = create_literal_table(
        spark, rows, "x double, noise double, kind string, label double"
    )
    model = additive.fit(df, ["x", "noise", "kind"], "label")
    contributions = model.parts()
    scored = np.array(
        df.select("label", model.score(), *contributions.values()).collect()
    )
    assert scored[:, 1] == pytest.approx(scored[:, 0], abs=0.3)
    assert scored[:, 1] == pytest.approx(scored[:, 2:].sum(axis=1) + model.intercept)
    assert np.abs(scored[:, 2 + list(contributions).index("noise")]).max() < 0.05

    model.save(StoredTable(spark, tmp_path))
    assert additive.AdditiveModel.load(StoredTable(spark, tmp_path)) == model


def test_stolen_energy_estimate_beats_median_baseline(result, medium_tables):
    cases_pdf = to_pandas(
        result(stolen_energy.estimate_stolen_energy, medium_tables)
    ).dropna()
    mean_log_error = np.log(cases_pdf.estimate / cases_pdf.assessed).abs().mean()
    assert (
        mean_log_error
        <= 0.75 * np.log(cases_pdf.assessed.median() / cases_pdf.assessed).abs().mean()
    )


def test_every_holder_with_theft_gets_positive_estimate(result, awkward_tables):
    estimates_df = result(stolen_energy.estimate_stolen_energy, awkward_tables)
    expected_sql = f"""{SELECTION_CTES}
        SELECT acct_nbr, successor, {FOLD_EXPR},
            max(energy) FILTER (energy > 0 AND isfinite(energy)) AS assessed
        FROM thefts WHERE acct_nbr <> '' AND successor IS NOT NULL GROUP BY acct_nbr, successor
    """
    assert_matches_sql(estimates_df.drop("estimate"), awkward_tables, expected_sql)
    assert all(0 < row.estimate < math.inf for row in estimates_df.collect())


def test_use_classifier_beats_majority_class_baseline(result, medium_tables):
    holders_pdf = to_pandas(result(use_class.impute_use_class, medium_tables)).dropna(
        subset="declared_use"
    )
    baseline_error = (
        holders_pdf.declared_use != holders_pdf.declared_use.mode()[0]
    ).mean()
    assert (
        holders_pdf.predicted_use != holders_pdf.declared_use
    ).mean() <= 0.4 * baseline_error


def test_predicted_use_classes_come_from_training_folds(result, awkward_tables):
    predictions_df = result(use_class.impute_use_class, awkward_tables)
    expected_sql = f"""{SELECTION_CTES}
        SELECT acct_nbr, successor, {FOLD_EXPR}, min(use) FILTER (use NOT IN ('', '*')) AS declared_use
        FROM holder_records GROUP BY acct_nbr, successor
    """
    assert_matches_sql(
        predictions_df.drop("predicted_use"), awkward_tables, expected_sql
    )
    holders_pdf = to_pandas(predictions_df)
    for fold, fold_pdf in holders_pdf.groupby("fold"):
        training_labels = holders_pdf.declared_use[holders_pdf.fold != fold].dropna()
        assert set(fold_pdf.predicted_use) <= set(training_labels)


def test_load_profile_clusters_explain_most_variance(result, medium_tables):
    accounts_pdf = to_pandas(result(load_profiles.cluster_load_profiles, medium_tables))
    shapes = accounts_pdf[load_profiles.QUARTERS]
    residuals = shapes - shapes.groupby(accounts_pdf.profile).transform("mean")
    assert set(accounts_pdf.profile) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.5 * (
        (shapes - shapes.mean()) ** 2
    ).sum().sum()


def test_load_shapes_are_normalized_quarterly_means(result, awkward_tables):
    expected_sql = f"""{SELECTION_CTES}
        SELECT acct_nbr, m[1] / total AS q1, m[2] / total AS q2, m[3] / total AS q3,
            m[4] / total AS q4
        FROM (
            SELECT acct_nbr, list(mean ORDER BY part) AS m, sum(mean) AS total
            FROM (
                SELECT acct_nbr, quarter(date) AS part, avg(energy) AS mean FROM usable GROUP BY ALL
            )
            WHERE acct_nbr <> '' GROUP BY ALL HAVING count(*) = 4 AND total > 0
        )
    """
    clustered_df = result(load_profiles.cluster_load_profiles, awkward_tables)
    assert_matches_sql(clustered_df.drop("profile"), awkward_tables, expected_sql)


def test_forecasts_beat_previous_reading_baseline(result, medium_tables):
    meters_pdf = to_pandas(result(forecast.forecast_meter_energy, medium_tables))
    baseline_error = (meters_pdf.previous - meters_pdf.actual).abs().median()
    assert (
        meters_pdf.forecast - meters_pdf.actual
    ).abs().median() <= 0.7 * baseline_error


def test_forecasts_do_not_leak_held_out_readings(
    spark, result, tmp_path, awkward_rows, awkward_tables
):
    forecasts_df = result(forecast.forecast_meter_energy, awkward_tables)
    expected_sql = f"""{SELECTION_CTES}
        SELECT acct_nbr, ms_meter_nbr, max(date) AS date,
            list(energy ORDER BY date)[-1] AS actual, list(energy ORDER BY date)[-2] AS previous
        FROM kept GROUP BY ALL HAVING count(*) >= 6
    """
    assert_matches_sql(forecasts_df.drop("forecast"), awkward_tables, expected_sql)
    rows = forecasts_df.drop("actual").collect()
    assert all(0 <= row.forecast < math.inf for row in rows)

    held_out_keys = {row[:3] for row in rows}

    def perturb_if_held_out(
        account, successor, meter, rate, energy, day, *source_fields
    ):
        if (account, meter, day) in held_out_keys:
            successor, rate, energy = 99, "other", 123456.0
        return account, successor, meter, rate, energy, day, *source_fields

    readings = [
        perturb_if_held_out(*reading) for reading in awkward_rows["raw_consumptions"]
    ]
    perturbed_dir = write_exports(tmp_path, raw_consumptions=readings)
    assert_same_rows(
        forecast.forecast_meter_energy(spark, perturbed_dir).drop("actual"), rows
    )


def test_all_jobs_handle_single_holder_dataset(result, tmp_path):
    days = [date(2020, 1, 15) + timedelta(91 * i) for i in range(6)]
    folder = write_exports(
        tmp_path,
        raw_consumptions=[
            ("1", 0, "m", None, 5.0, day, "train", n) for n, day in enumerate(days)
        ],
        raw_records=[("1", 0, None, None, None, "9", None, None, None, "train")],
        raw_thefts=[("1", 0, None, None, None, None, None, None)],
        raw_tests=[(None, None, None)],
    )
    assert 0 < result(theft.cross_validate_theft_model, folder).first().score < 1
    assert 0 < result(theft.predict_theft, folder).first().prediction < 1
    assert result(theft.explain_theft_scores, folder).first().evidence is None
    assert result(stolen_energy.estimate_stolen_energy, folder).first().estimate > 0
    assert result(use_class.impute_use_class, folder).first().predicted_use is None
    assert result(load_profiles.cluster_load_profiles, folder).first().profile == 0
    assert result(
        forecast.forecast_meter_energy, folder
    ).first().forecast == pytest.approx(5)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(result, empty_tables, job):
    assert result(job, empty_tables).collect() == []


def test_explanations_are_independent_of_other_scored_holders(
    spark, result, tmp_path, awkward_rows, awkward_tables
):
    explanations = result(theft.explain_theft_scores, awkward_tables).collect()
    top_holder = max(explanations, key=lambda row: row.prediction)
    single_holder_dir = write_exports(
        tmp_path, **awkward_rows | {"raw_tests": [(*top_holder[:2], None)]}
    )
    reasons = [
        row.evidence
        for row in theft.explain_theft_scores(spark, single_holder_dir).collect()
    ]
    assert (
        reasons
        == [row.evidence for row in explanations if row[:2] == top_holder[:2]]
        != [None]
    )


def test_every_categorical_level_gets_a_weight(spark):
    rows = [(f"kind {n}", float(n)) for n in range(30) for _ in range(200 - 3 * n)]
    df = create_literal_table(spark, [*rows, (None, 15.0)], "kind string, label double")
    model = additive.fit(df, ["kind"], "label")
    scored = np.array(df.dropna().select("label", model.score()).distinct().collect())
    assert len(model.weights) == 30
    assert scored[:, 1] == pytest.approx(scored[:, 0], abs=0.2)


@pytest.mark.parametrize("label", ["id % 2 = 1", "id % 2 - 0.5D"])
def test_additive_model_supports_high_cardinality_features(spark, label):
    df = spark.range(20_000).selectExpr(
        "id", "string(id % 4200) AS kind", f"{label} AS label"
    )
    model = additive.fit(df, ["kind"], "label")
    assert len(model.weights) == 4200
    assert df.where((model.score() > 0) != (df.id % 2 == 1)).isEmpty()


def test_use_classifier_learns_rare_and_common_classes(spark):
    rows = [
        (f"use {n}", f"rate {n}", "1", "5", "0")
        for n in range(80)
        for _ in range(100 - n)
    ]
    schema = ", ".join(
        f"{name} string" for name in ["declared_use", *use_class.FEATURE_COLUMNS]
    )
    holders_df = create_literal_table(spark, rows, schema)
    predictions_df = use_class.UseClassifier.fit(holders_df).predict(holders_df)
    assert predictions_df.where("predicted_use != declared_use").isEmpty()


@pytest.mark.parametrize(
    "job, table, position, label, value",
    [
        (stolen_energy.estimate_stolen_energy, "raw_thefts", 5, "assessed", 123456.0),
        (use_class.impute_use_class, "raw_records", 5, "declared_use", "relabelled"),
    ],
    ids=["stolen energy", "use class"],
)
def test_estimates_do_not_leak_held_out_labels(
    spark,
    result,
    tmp_path,
    awkward_rows,
    awkward_tables,
    job,
    table,
    position,
    label,
    value,
):
    held_out = result(job, awkward_tables).where("fold = 0").drop(label).collect()
    held_out_accounts = {row.acct_nbr for row in held_out}
    relabelled_rows = [
        (
            (*row[:position], value, *row[position + 1 :])
            if row[0] in held_out_accounts
            else row
        )
        for row in awkward_rows[table]
    ]
    rerun_df = job(
        spark, write_exports(tmp_path, **awkward_rows | {table: relabelled_rows})
    ).where("fold = 0")
    assert rerun_df.select(label).distinct().collect() == [(value,)]
    assert_same_rows(rerun_df.drop(label), held_out)
