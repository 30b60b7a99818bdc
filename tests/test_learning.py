"""Tests for model convergence, held-out accuracy and edge-case inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import expected_table
from tests.tables import collect_sorted_rows, make_staging_df
from vigilake.learning import queries
from vigilake.learning.death_odds import fit_death_odds
from vigilake.learning.predictions import score_death_risk, estimate_hospital_days
from vigilake.learning.syndromes import cluster_reports
from vigilake.registry import get_package_queries
from vigilake.schemas import SYMPTOM_COLUMNS
from vigilake.sources.inputs import read_table, read_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_indicator_matrix(query_name, data_dir):
    """Pivot a reference query's (report, value) pairs into a binary indicator matrix."""
    pairs = expected_table(query_name, data_dir).to_pandas()
    return pd.crosstab(pairs.vaers_id, pairs.iloc[:, 1])


def test_penalised_loss_gradient_is_zero_at_fitted_odds_ratios(spark, data_dir):
    reports = expected_table("patient_terms", data_dir).to_pandas()
    vaccine_types = build_indicator_matrix("report_types", data_dir).add_prefix("type=")
    features = reports.set_index("vaers_id").join(vaccine_types).astype(float).fillna(0)
    died = features.pop("died")

    fitted = queries.death_odds_model(spark, data_dir).toPandas().set_index("term")
    assert fitted.reports.to_dict() == features.sum().to_dict()
    weights = np.log(fitted.odds_ratio)
    risk = 1 / (1 + np.exp(-features @ weights))
    gradient = features.T @ (risk - died) + weights * (weights.index != "intercept")
    assert gradient.abs().max() < 1e-7


def test_death_odds_converge_with_many_vaccine_types(spark):
    died = np.arange(2400) % 7 == 0
    reports = ({"vaers_id": i, "died": bool(fatal)} for i, fatal in enumerate(died))
    doses = ({"vaers_id": i, "vax_type": str(i % 600)} for i in range(len(died)))
    tables = make_staging_df(spark, "vaers_events", *reports), make_staging_df(
        spark, "vaers_vaccines", *doses
    )
    odds_ratios = dict(
        collect_sorted_rows(fit_death_odds(*tables), "term", "odds_ratio")
    )
    type_odds_ratios = np.array(
        [odds_ratios[f"type={type_id}"] for type_id in range(600)]
    )
    residuals = (
        1
        - 1 / (1 + odds_ratios["intercept"] * type_odds_ratios)
        - died.reshape(-1, 600)
    )
    assert (
        np.abs(
            [*residuals.sum(axis=0) + np.log(type_odds_ratios), residuals.sum()]
        ).max()
        < 1e-7
    )
    with pytest.raises(ValueError, match="more than 500 terms"):
        fit_death_odds(*tables, max_terms=500)


def test_death_odds_converge_under_perfect_separation(spark):
    events = [{"vaers_id": i, "died": i < 40} for i in range(4000)]
    doses_df = make_staging_df(
        spark, "vaers_vaccines", *({"vaers_id": i, "vax_type": "X"} for i in range(40))
    )
    fitted_df = fit_death_odds(
        make_staging_df(spark, "vaers_events", *events), doses_df
    )
    odds_ratios = dict(collect_sorted_rows(fitted_df, "term", "odds_ratio"))
    assert odds_ratios["type=X"] > 100
    assert odds_ratios["male"] == 1
    assert (
        fit_death_odds(
            make_staging_df(spark, "vaers_events", *events[40:]), doses_df
        ).collect()
        == []
    )


def test_shrinkage_prior_maximises_likelihood_over_all_cells(spark, data_dir):
    vaccine_types, symptoms = build_indicator_matrix("report_types", data_dir).align(
        build_indicator_matrix("report_symptoms", data_dir), join="inner", axis=0
    )
    counts = (
        vaccine_types.loc[:, vaccine_types.any()].T @ symptoms.loc[:, symptoms.any()]
    )
    observed = counts.to_numpy()
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()

    def log_likelihood(a):
        unique_counts, frequencies = np.unique(observed, return_counts=True)
        log_gamma_sum = sum(
            freq * (math.lgamma(n + a) - math.lgamma(a))
            for n, freq in zip(unique_counts, frequencies)
        )
        return (
            log_gamma_sum
            + (a * np.log(a / (a + expected)) - observed * np.log(a + expected)).sum()
        )

    actual = queries.signal_shrinkage(spark, data_dir).toPandas()
    (alpha,) = set(actual.alpha)
    candidate_alphas = np.clip(
        [*np.geomspace(0.01, 1000, 30), alpha * 0.9999, alpha * 1.0001], 0.01, 1000
    )
    assert log_likelihood(alpha) >= max(map(log_likelihood, candidate_alphas))

    indices = counts.index.get_indexer(actual.vax_type), counts.columns.get_indexer(
        actual.symptom
    )
    assert len(actual) == np.count_nonzero(observed)
    assert list(actual.reports) == list(observed[indices])
    assert actual.expected.to_numpy() == pytest.approx(expected[indices])
    assert actual.shrunk_ratio.to_numpy() == pytest.approx(
        (observed[indices] + alpha) / (expected[indices] + alpha)
    )


def test_death_risk_meets_held_out_auc_threshold(spark, sample_dir):
    scores = (
        queries.predict_drug_case_death(spark, sample_dir).toPandas().query("held_out")
    )
    positives = scores.died.sum()
    negatives = (~scores.died).sum()
    auc = (
        (scores.risk.rank()[scores.died].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
    assert auc >= 0.66
    assert scores.risk.mean() == pytest.approx(scores.died.mean(), abs=0.03)


def test_held_out_labels_do_not_leak_into_death_risk(spark, awkward_dir):
    table_names = (
        "faers_demographics",
        "faers_drugs",
        "faers_reactions",
        "faers_outcomes",
    )
    *inputs, outcomes_df = read_tables(spark, awkward_dir, *table_names)
    train_outcomes_df = outcomes_df.join(
        inputs[0].where("caseid % 5 != 0"), "primaryid", "left_semi"
    )
    baseline_risks, train_only_risks = (
        dict(
            collect_sorted_rows(
                score_death_risk(*inputs, labels_df), "primaryid", "risk"
            )
        )
        for labels_df in (outcomes_df, train_outcomes_df)
    )
    assert len(baseline_risks) == inputs[0].count()
    assert all(0 < risk < 1 for risk in baseline_risks.values())
    assert baseline_risks == pytest.approx(train_only_risks, rel=1e-9)


def test_hospital_days_model_outperforms_training_mean_baseline(spark, sample_dir):
    predictions = queries.predict_hospital_days(spark, sample_dir).toPandas()
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    error = np.linalg.norm(test.hospdays - test.predicted_days)
    assert error <= 0.8 * np.linalg.norm(test.hospdays - train.hospdays.mean())


def test_held_out_labels_do_not_leak_into_hospital_days_predictions(spark, awkward_dir):
    table_names = ("vaers_events", "vaers_vaccines", "vaers_symptoms")
    events_df, *child_dfs = read_tables(spark, awkward_dir, *table_names)
    perturbed_df = events_df.withColumn(
        "hospdays", F.expr("if(vaers_id % 5 = 0, 99, hospdays)")
    )
    baseline_predictions, perturbed_predictions = (
        dict(
            collect_sorted_rows(
                estimate_hospital_days(input_df, *child_dfs),
                "vaers_id",
                "predicted_days",
            )
        )
        for input_df in (events_df, perturbed_df)
    )
    assert len(baseline_predictions) == events_df.where("hospital").count()
    assert all(0 <= days < math.inf for days in baseline_predictions.values())
    assert baseline_predictions == pytest.approx(perturbed_predictions, rel=1e-9)


@pytest.mark.parametrize(("known_stay", "estimate"), [(-1, None), (0, 0.0), (4, 4.0)])
def test_hospital_days_with_at_most_one_training_example(spark, known_stay, estimate):
    reports = [{"vaers_id": 1, "hospdays": known_stay}, {"vaers_id": 5, "hospdays": 9}]
    events_df = make_staging_df(
        spark, "vaers_events", *(report | {"hospital": True} for report in reports)
    )
    predictions_df = estimate_hospital_days(
        events_df,
        make_staging_df(spark, "vaers_vaccines"),
        make_staging_df(spark, "vaers_symptoms"),
    )
    assert collect_sorted_rows(predictions_df, "predicted_days") == [(estimate,)] * 2


def test_death_risk_with_no_positive_training_examples(spark):
    cases = ({"primaryid": case_id, "caseid": case_id} for case_id in (1, 2, 5))
    reports_df = make_staging_df(spark, "faers_demographics", *cases)
    child_dfs = (
        make_staging_df(spark, f"faers_{feed}")
        for feed in ("drugs", "reactions", "outcomes")
    )
    assert (
        collect_sorted_rows(score_death_risk(reports_df, *child_dfs), "risk")
        == [(0.25,)] * 3
    )


def test_syndrome_clusters_are_compact_and_deterministic(spark, data_dir):
    clustered_df = queries.symptom_syndromes(spark, data_dir)
    repartitioned_df = read_table(spark, data_dir, "vaers_symptoms").repartition(7)
    assert collect_sorted_rows(clustered_df) == collect_sorted_rows(
        cluster_reports(repartitioned_df)
    )

    symptom_matrix = build_indicator_matrix("report_symptoms", data_dir)
    reports = clustered_df.toPandas().set_index("vaers_id").sort_index()
    assert reports.symptom_count.to_dict() == symptom_matrix.sum(axis=1).to_dict()
    assert set(reports.syndrome) <= set(range(8))
    symptom_set_keys = [row.tobytes() for row in symptom_matrix.to_numpy()]
    assert reports.syndrome.groupby(symptom_set_keys).nunique().max() == 1

    vectors = symptom_matrix.div(np.sqrt(reports.symptom_count), axis=0).to_numpy()
    clusters = [
        vectors[reports.syndrome == syndrome] for syndrome in set(reports.syndrome)
    ]
    total_sse, *within_cluster_sse = (
        ((rows - rows.mean(0)) ** 2).sum() for rows in (vectors, *clusters)
    )
    assert sum(within_cluster_sse) <= 0.9 * total_sse


def test_rare_symptoms_affect_cluster_assignment(spark):
    symptom_lists = [[f"common {n // 3}"] for n in range(3 * 2100)]
    rare_symptoms = ["rare 01", "rare 02", "rare 03", "rare 12", "rare 13", "rare 23"]
    symptom_lists += [
        ["seed", *(name for name in rare_symptoms if digit in name)] for digit in "0123"
    ] + [rare_symptoms[:5]]
    rows = (
        dict(zip(SYMPTOM_COLUMNS, symptoms), vaers_id=n)
        for n, symptoms in enumerate(symptom_lists)
    )
    actual = collect_sorted_rows(
        cluster_reports(make_staging_df(spark, "vaers_symptoms", *rows), clusters=2)
    )
    assert [row[2] for row in actual] == [0] * 6300 + [1] * 5


@pytest.mark.parametrize("name", get_package_queries("learning"))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert get_package_queries("learning")[name](spark, empty_dir).collect() == []
