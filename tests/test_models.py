"""Tests for model performance against baselines, data leakage and edge-case handling."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_numpy_columns,
    append_to_tables,
    create_df,
    simulate_interrupted_write,
    collect_sorted_rows,
    count_shuffled_rows,
    run_sql,
    transaction,
)
from txforge.models import classifiers, detector
from txforge.models.anomalies import unsupervised_anomaly_scores
from txforge.models.backtest import backtest_fraud_detector
from txforge.models.cards import infer_compromised_cards
from txforge.models.explanations import with_contributions
from txforge.models.features import describe_with_label_delay, with_amount_ratio
from txforge.models.generated import train_on_generated_data
from txforge.models.logistic import weighted_logistic_model
from txforge.models.point_in_time import describe_payments
from txforge.models.segments import customer_segments, with_segments
from txforge.plans.detection.baselines import load_payments_with_ratio
from txforge.sources.models import load_model, save_model
from txforge.sources.tables import TableReader
from txforge.statements import load_statement, with_shared_views
from txforge.streaming.scoring import stream_score_payments

TOY_FEATURES = {"a": (0, 1), "b": (0, 1), "c": (0,)}


def average_precision(scores: np.ndarray, is_fraud: np.ndarray) -> float:
    scores = np.nan_to_num(scores, nan=-np.inf)
    return np.mean([is_fraud[scores >= score].mean() for score in scores[is_fraud]])


def f1(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())


def assert_predicts_every_row(result_df, data_dir, condition: str) -> None:
    """Assert that the last column is finite and the other columns match the labelled payments."""
    *passthrough_cols, prediction_col = result_df.columns
    sql = with_shared_views(
        f"SELECT {', '.join(passthrough_cols)} FROM labelled WHERE {condition}"
    )
    assert_rows_equal(result_df.drop(prediction_col), run_sql(data_dir, sql))
    assert np.isfinite(
        collect_numpy_columns(result_df.select(prediction_col))[prediction_col]
    ).all()


@pytest.fixture(scope="module")
def toy_rows(spark):
    cases = itertools.product(
        [None, 0.5, 1.0, 2.0], [0.0, 1.0, 2.0], [0.0, 1.0], range(4)
    )
    rows = [(a, b, c, int((a or 0) * b + c > noise)) for a, b, c, noise in cases]
    return create_df(spark, rows, "a double, b double, c double, label int")


@pytest.fixture(scope="module")
def toy_model(toy_rows):
    return classifiers.fit_forest(toy_rows, TOY_FEATURES, "label")


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train a detector on the sample data and return its directory and the scored payments."""
    detector_dir = str(tmp_path_factory.mktemp("detector"))
    return detector_dir, detector.train_fraud_detector(
        spark, sample_dir, output_dir=detector_dir
    )


def test_detector_outperforms_amount_baseline(sample_dir, trained):
    _, scored_df = trained
    assert_predicts_every_row(scored_df, sample_dir, "tx_time_days > 147")
    columns = collect_numpy_columns(scored_df)
    baseline_ap = average_precision(columns["tx_amount"], columns["tx_fraud"] == 1)
    assert 0 <= columns["score"].min() and columns["score"].max() <= 1
    assert (
        average_precision(columns["score"], columns["tx_fraud"] == 1)
        > 0.3 + 0.7 * baseline_ap
    )


def test_scenario_classifier_exceeds_macro_f1_threshold(spark, sample_dir):
    columns = collect_numpy_columns(detector.classify_fraud_scenario(spark, sample_dir))
    actual = columns["tx_fraud_scenario"]
    predicted = columns["predicted_scenario"]
    assert np.mean([f1(actual == n, predicted == n) for n in range(4)]) > 0.6


def test_compromised_card_classifier_exceeds_f1_threshold(spark, sample_dir):
    columns = collect_numpy_columns(infer_compromised_cards(spark, sample_dir))
    assert f1(columns["is_compromised"], columns["predicted"]) > 0.85


def test_anomaly_scores_outperform_amount_baseline(spark, sample_dir):
    columns = collect_numpy_columns(unsupervised_anomaly_scores(spark, sample_dir))
    is_inflated = np.isin(columns["tx_fraud_scenario"], [1, 3])
    baseline_ap = average_precision(columns["tx_amount"], is_inflated)
    assert average_precision(columns["anomaly_score"], is_inflated) > baseline_ap + 0.05


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (detector.train_fraud_detector, "tx_time_days > 147"),
        (detector.classify_fraud_scenario, "tx_time_days > 147"),
        (train_on_generated_data, "tx_time_days > 147"),
        (unsupervised_anomaly_scores, "true"),
        (stream_score_payments, "load_day > 140"),
    ],
)
def test_predicts_every_row_of_edge_case_data(spark, request, dataset, job, condition):
    data_dir = request.getfixturevalue(dataset)
    assert_predicts_every_row(job(spark, data_dir), data_dir, condition)


def test_predicts_once_per_card_and_holdout_day(spark, awkward_dir, without_broadcast):
    sql = with_shared_views("""
        SELECT DISTINCT customer_id, tx_time_days, customer_hit, true
        FROM labelled WHERE customer_id IS NOT NULL AND tx_time_days > 140
    """)
    predictions_df = infer_compromised_cards(spark, awkward_dir)
    assert_rows_equal(
        predictions_df.withColumn("predicted", F.isnotnull("predicted")),
        run_sql(awkward_dir, sql),
    )


@pytest.mark.parametrize(
    "job",
    [
        detector.explain_fraud_alerts,
        infer_compromised_cards,
        weighted_logistic_model,
        customer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_features_do_not_leak_future_payments_or_recent_labels(spark, tmp_path):
    payments = [
        transaction(amount=90.0 if day == 20 else 10.0, day=day) for day in range(1, 30)
    ]
    data_dir = append_to_tables(
        tmp_path,
        card_transactions=payments,
        customer_profiles=[(1, 0.0, 0.0, 10.0, 5.0, 1.0)],
        compromised_terminals=[(1, None, 10, 10)],
    )
    feature_cols = ("terminal_fraud_streak", "card_high_share_today")
    first_days = (
        F.min(F.when(F.isnotnull(name), F.col("tx_time_days"))) for name in feature_cols
    )
    assert_rows_equal(describe_payments(spark, data_dir).agg(*first_days), [(17, 20)])


def test_late_arriving_data_does_not_change_earlier_features(spark, tmp_path):
    def append_and_collect_features(**tables):
        features_df = describe_payments(spark, append_to_tables(tmp_path, **tables))
        rows = collect_sorted_rows(
            features_df.select("tx_time_days", *features_df.columns[-6:])
        )
        return {day: features for day, *features in rows}

    before = append_and_collect_features(
        card_transactions=[transaction(day=day) for day in range(1, 45)],
        customer_profiles=[(1, 0.0, 0.0, 10.0, 5.0, 1.0)],
        compromised_terminals=[(1, None, 15, 15)],
    )
    after = append_and_collect_features(
        card_transactions=[transaction(amount=90.0, day=20, load_day=31)],
        compromised_terminals=[(1, None, 10, 31)],
        compromised_customers=[(1, None, 28, 31)],
    )
    assert min(day for day in before if before[day] != after[day]) == 31
    assert before[31] == [None, None, None, 10, 16, 17]
    assert after[31] == [1.0, 0.6, 11, 15, 21, 22]


def test_features_skip_shuffle_for_payments_without_fraud_signals(spark, tmp_path):
    payments = [
        transaction(id_, id_, day=day) for id_ in range(500) for day in range(1, 41)
    ]
    data_dir = append_to_tables(
        tmp_path,
        card_transactions=payments,
        customer_profiles=[(id_, 0.0, 0.0, 10.0, 5.0, 1.0) for id_ in range(500)],
        compromised_terminals=[(1, None, 10, 12)],
        compromised_customers=[(2, None, 10, 12)],
    )

    def compute_and_check_features():
        features_df = describe_payments(spark, data_dir)
        assert_matches_sql(features_df, data_dir, load_statement(describe_payments))

    assert (
        0 < count_shuffled_rows(spark, compute_and_check_features) < len(payments) / 4
    )


def test_label_delay_features_match_reference_sql(spark, any_dir):
    features_df = describe_with_label_delay(TableReader(spark, any_dir))
    assert_matches_sql(features_df, any_dir, load_statement(describe_with_label_delay))


def test_detector_trained_on_generated_data_generalises_to_observed_payments(
    spark, sample_dir
):
    scored_df = train_on_generated_data(spark, sample_dir)
    assert_predicts_every_row(scored_df, sample_dir, "tx_time_days > 147")
    columns = collect_numpy_columns(scored_df)
    baseline_ap = average_precision(columns["tx_amount"], columns["tx_fraud"] == 1)
    assert (
        average_precision(columns["score"], columns["tx_fraud"] == 1)
        > 0.3 + 0.7 * baseline_ap
    )


def test_aggregate_patterns_counts_every_row(toy_rows):
    patterns_df = classifiers.aggregate_patterns(
        toy_rows, {"a": (0, 1)}, [], F.count("*").alias("n_rows")
    )
    assert_rows_equal(patterns_df, [(None, 24), (0.5, 48), (2.0, 24)])


def test_fit_forest_is_independent_of_partitioning(toy_rows, toy_model):
    refit_model = classifiers.fit_forest(toy_rows.repartition(5), TOY_FEATURES, "label")
    assert_rows_equal(
        *(
            classifiers.with_predictions(toy_rows, model)
            for model in (toy_model, refit_model)
        )
    )


def test_load_model_skips_partially_written_version(
    spark, tmp_path, toy_rows, toy_model
):
    assert load_model(spark, str(tmp_path)) is None
    save_model(spark, toy_model, str(tmp_path))
    save_model(
        spark, classifiers.fit_forest(toy_rows, {"c": (0,)}, "label"), str(tmp_path)
    )
    simulate_interrupted_write(tmp_path / "version=2")
    models = (load_model(spark, str(tmp_path)), toy_model)
    assert_rows_equal(
        *(classifiers.with_predictions(toy_rows, model) for model in models)
    )


def test_contributions_match_exact_shapley_values(toy_rows, toy_model):
    features_df = toy_rows.drop("label").distinct()
    baseline = {"a": None, "b": 1.0, "c": 0.0}
    scores = {
        row[:3]: row[-1]
        for row in collect_sorted_rows(
            classifiers.with_predictions(features_df, toy_model)
        )
    }

    def compute_shapley_values(row):
        contributions = [0.0] * 3
        for permutation in itertools.permutations(range(3)):
            inputs = list(baseline.values())
            for index in permutation:
                previous_score, inputs[index] = scores[tuple(inputs)], row[index]
                contributions[index] += (scores[tuple(inputs)] - previous_score) / 6
        return contributions

    explained_df = with_contributions(features_df, toy_model, TOY_FEATURES, baseline)
    assert_rows_equal(
        explained_df, [(*row, *compute_shapley_values(row)) for row in scores]
    )


def test_explain_fraud_alerts_raises_without_trained_detector(
    spark, sample_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no trained detector"):
        detector.explain_fraud_alerts(spark, sample_dir, detector_dir=str(tmp_path))


def test_backtest_covers_each_period_and_selects_lowest_cost_candidate(
    spark, sample_dir
):
    trials = backtest_fraud_detector(
        spark, sample_dir, training_days=[140, 100]
    ).collect()
    sql = with_shared_views("""
        SELECT if(tx_time_days > 147, 140, 100), [count(*), sum(tx_fraud)::BIGINT]
        FROM labelled WHERE tx_time_days > 107 GROUP BY ALL
    """)
    period_counts = dict(collect_sorted_rows(run_sql(sample_dir, sql)))
    costs = defaultdict(float)
    for trial in trials:
        assert [trial.n_tx, trial.n_fraud] == period_counts[trial.last_training_day]
        assert trial.n_caught + trial.n_missed == trial.n_fraud and trial.roc_auc > 0.8
        costs[trial.model, trial.treatment] += trial.total_cost
    assert len(trials) == 12 and len(costs) == 6
    selected = [(trial.model, trial.treatment) for trial in trials if trial.is_selected]
    assert selected == [min(costs, key=costs.get)] * 2


def test_higher_false_alert_cost_reduces_alerts_for_every_candidate(spark, sample_dir):
    def count_alerts(cost):
        options = {"training_days": [140], "false_alert_cost": cost}
        trials_df = backtest_fraud_detector(spark, sample_dir, **options).sort(
            "model", "treatment"
        )
        return np.array(
            [trial.n_caught + trial.n_false for trial in trials_df.collect()]
        )

    assert (count_alerts(1_000.0) < count_alerts(2.0)).all()


@pytest.mark.parametrize(
    ("dataset", "n_trials"), [("awkward_dir", 6), ("empty_dir", 0)]
)
def test_backtest_handles_edge_case_data(spark, request, dataset, n_trials):
    trials_df = backtest_fraud_detector(
        spark, request.getfixturevalue(dataset), training_days=[140]
    )
    assert len(collect_sorted_rows(trials_df)) == n_trials


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_logistic_coefficients_match_newtons_method(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    columns = collect_numpy_columns(
        load_payments_with_ratio(TableReader(spark, data_dir))
    )
    amount = columns["tx_amount"]
    fraud = columns["tx_fraud"]
    terms = {
        "intercept": np.ones(len(fraud)),
        "log_amount": np.log1p(amount.clip(0)),
        "over_220": amount > 220,
        "ratio": columns["ratio"].clip(0, 10),
    }
    x = np.column_stack(list(terms.values()))
    weights = 0.5 / np.bincount(fraud)[fraud]
    coefficients = np.zeros(4)
    penalty = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - fraud)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty, gradient
        )
    actual = dict(collect_sorted_rows(weighted_logistic_model(spark, data_dir)))
    assert actual == pytest.approx(dict(zip(terms, coefficients)), abs=1e-6)


def test_single_class_input_returns_no_coefficients(spark, tmp_path):
    profiles = [(1, 0.0, 0.0, 10.0, 5.0, 1.0)]
    data_dir = append_to_tables(
        tmp_path, card_transactions=[transaction()], customer_profiles=profiles
    )
    assert weighted_logistic_model(spark, data_dir).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_root, scale):
    segments_df = customer_segments(spark, str(data_root / scale))
    sql = """
        SELECT customer_id, ln(count(*)), avg(ln(tx_amount)), count(DISTINCT terminal_id) / count(*)
        FROM card_transactions WHERE customer_id IS NOT NULL AND tx_amount > 0 GROUP BY ALL
    """
    assert_rows_equal(segments_df.drop("segment_no"), run_sql(data_root / scale, sql))
    columns = collect_numpy_columns(segments_df)
    points = np.column_stack(
        [columns[name] for name in ("activity", "spend", "variety")]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def assign_clusters(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    def compute_centroids(labels):
        membership = np.eye(5)[labels].T
        return membership @ points / membership.sum(axis=1, keepdims=True).clip(1)

    def compute_inertia(labels):
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    def run_kmeans(seed):
        labels = assign_clusters(np.random.default_rng(seed).permutation(points)[:5])
        for _ in range(20):
            labels = assign_clusters(compute_centroids(labels))
        return labels

    labels = columns["segment_no"]
    assert (
        set(labels) == set(range(5))
        and (assign_clusters(compute_centroids(labels)) == labels).mean() > 0.97
    )
    assert compute_inertia(labels) < 1.15 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(100)
    )


def test_k_distinct_points_get_separate_segments(spark):
    values = [0.0] * 500 + [1.0] * 500 + [30.0, 1e3, 1e5]
    df = create_df(
        spark, [(value, 0.1) for value in values], "value double, constant double"
    )
    segments_df = with_segments(df, ["value", "constant"], k=5, starts=2)
    assert_rows_equal(segments_df.distinct().select("segment_no"), zip(range(5)))


def test_initially_empty_stream_matches_batch_scores_from_saved_model(
    spark, sample_dir, tmp_path
):
    tables = TableReader(spark, sample_dir)
    data_path = tmp_path / "data"
    append_to_tables(
        data_path,
        customer_profiles=collect_sorted_rows(tables.customers),
        compromised_terminals=collect_sorted_rows(tables.reports.terminals),
        compromised_customers=collect_sorted_rows(tables.reports.customers),
    )
    transactions = collect_sorted_rows(tables.transactions)
    for batch in ([], transactions[::2], transactions[1::2]):
        data_dir = append_to_tables(data_path, card_transactions=batch)
        scored_df = stream_score_payments(spark, data_dir, output_dir=str(tmp_path))
    assert_predicts_every_row(scored_df, sample_dir, "load_day > 140")

    features_df = with_amount_ratio(scored_df.drop("score"), tables.customers)
    batch_scored_df = classifiers.with_predictions(
        features_df, load_model(spark, f"{tmp_path}/model")
    )
    assert_rows_equal(scored_df, batch_scored_df.select(*scored_df.columns))
    columns = collect_numpy_columns(scored_df)
    baseline_ap = average_precision(columns["tx_amount"], columns["tx_fraud"] == 1)
    assert average_precision(columns["score"], columns["tx_fraud"] == 1) > baseline_ap
