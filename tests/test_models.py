"""Tests for model-based features, evaluated against outcomes after the as-of time."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tarnwell import FeatureStore, Search
from tarnwell.jobs.bank import ACCOUNT
from tarnwell.jobs.models import predictions, similarity
from tarnwell.models.amounts import train_amount_model
from tarnwell.models.classifiers import (
    ablation_importance,
    train_classifier,
    with_probabilities,
)
from tarnwell.models.segments import train_clusters, with_clusters
from tests.comparison import assert_rows, connect

LABEL_WINDOW_SQL = "BETWEEN '2022-01-01' AND '2022-01-30 23:59:59.999999'"


@pytest.fixture(scope="module")
def bank(data_dir):
    return connect(data_dir(0.01))


@pytest.fixture(scope="module")
def without_future(bank, tmp_path_factory):
    """Write the datasets truncated at the as-of time and return their directory."""
    output_dir = tmp_path_factory.mktemp("without-future")
    cutoff_filters = {
        "stored_features": "timestamp <= '2022-01-01'",
        "account_targets": "timestamp < '2022-01-01'",
        "card_payments": "event_time < '2022-01-01'",
    }
    for name, condition in cutoff_filters.items():
        bank.sql(
            f"COPY (FROM {name} WHERE {condition}) TO '{output_dir}/{name}.parquet'"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def behaviour(bank):
    snapshot = bank.sql("FROM stored_features WHERE timestamp = '2022-01-01'").df()
    values = (
        snapshot.set_index("account_id")[list(similarity.BEHAVIOUR_FEATURE_NAMES)]
        .astype(float)
        .dropna()
    )
    return (values - values.mean()) / values.std(ddof=0)


def collect_by_account(df):
    return df.toPandas().set_index("account_id", verify_integrity=True)


def test_churn_scores_meet_auc_and_calibration_thresholds(
    spark, data_dir, bank, lake, without_future
):
    result = predictions.churn_propensity(spark, data_dir(0.01), lake=lake)
    scores = collect_by_account(result).churn_score
    churns = bank.sql(
        f"FROM account_targets WHERE target_id = 'churn' AND timestamp {LABEL_WINDOW_SQL}"
    ).df()
    churned = scores.index.isin(churns.account_id)
    assert len(scores) == len(
        bank.sql("FROM stored_features WHERE timestamp = '2022-01-01'").df()
    )
    assert (
        scores[churned].to_numpy()[:, None] > scores[~churned].to_numpy()
    ).mean() >= 0.72
    assert scores.between(0, 1).all() and abs(scores.mean() - churned.mean()) <= 0.04

    assert PipelineModel.load(lake.path("models", "churn")).stages
    assert (
        FeatureStore(lake, ACCOUNT)
        .catalog.search(Search(templates=["churn_score"]))
        .count()
        == 1
    )
    assert_rows(predictions.churn_propensity(spark, without_future), result.collect())


def test_next_product_model_meets_accuracy_threshold(
    spark, data_dir, bank, without_future
):
    result = predictions.next_product_model(spark, data_dir(0.01))
    predicted = collect_by_account(result)
    outcomes = bank.sql(
        "SELECT DISTINCT * FROM account_targets WHERE timestamp >= '2022-01-01'"
    ).df()
    outcomes = outcomes[outcomes.target_id.isin(predictions.PRODUCTS)].merge(
        predicted, on="account_id"
    )
    assert (outcomes.target_id == outcomes["product"]).mean() >= 0.42
    assert predicted.probability.between(0.25, 1).all()
    assert_rows(predictions.next_product_model(spark, without_future), result.collect())


def test_predicted_spend_correlates_with_actual_spend(
    spark, data_dir, bank, without_future
):
    result = predictions.future_spend_model(spark, data_dir(0.01))
    predicted = collect_by_account(result).predicted_spend
    future_payments = bank.sql(
        f"FROM card_payments WHERE event_time {LABEL_WINDOW_SQL}"
    ).df()
    actual = (
        future_payments.groupby("account_id")
        .amount.sum()
        .reindex(predicted.index, fill_value=0)
    )
    assert predicted.rank().corr(actual.rank()) >= 0.5
    assert predicted.min() >= 0 and 1 / 3 <= predicted.median() / actual.median() <= 3
    assert_rows(predictions.future_spend_model(spark, without_future), result.collect())


def test_clusters_have_low_within_cluster_variance(spark, data_dir, lake, behaviour):
    assignments = collect_by_account(
        similarity.account_clusters(spark, data_dir(0.01), lake=lake)
    )
    assert sorted(assignments.index) == sorted(behaviour.index) and set(
        assignments.cluster_id
    ) == set(range(5))
    points = behaviour.loc[assignments.index]
    means = points.groupby(assignments.cluster_id).transform("mean")
    assert ((points - means) ** 2).sum(axis=1).mean() <= 1.9

    centroids = (
        PipelineModel.load(lake.path("models", "clusters")).stages[-1].clusterCenters()
    )
    squared_distances = ((points.to_numpy()[:, None] - np.array(centroids)) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == assignments.cluster_id).all()
    assert np.allclose(squared_distances.min(axis=1), assignments.squared_distance)


def test_lookalike_scores_use_nearest_example(spark, data_dir, bank, behaviour):
    loans = bank.sql(
        "FROM account_targets WHERE target_id = 'loan_taken' AND timestamp < '2022-01-01'"
    )
    is_example = behaviour.index.isin(loans.df().account_id)
    scores = collect_by_account(similarity.lookalike_scores(spark, data_dir(0.01)))
    assert sorted(scores.index) == sorted(behaviour.index[~is_example])
    points = behaviour.loc[scores.index].to_numpy()
    examples = behaviour[is_example]
    min_distances = np.linalg.norm(points[:, None] - examples.to_numpy(), axis=2).min(
        axis=1
    )
    assert np.allclose(scores.distance, min_distances)
    assert np.allclose(
        np.linalg.norm(points - examples.loc[scores.example_id], axis=1), min_distances
    )


def test_feature_importance_ranks_all_stored_features(spark, data_dir):
    ranking = (
        predictions.feature_importance(spark, data_dir(0.01))
        .toPandas()
        .sort_values("rank")
    )
    assert list(ranking["rank"]) == list(range(1, 14))
    assert ranking.importance.is_monotonic_decreasing and ranking.keep.iloc[0]


def test_ablation_importance_identifies_predictive_feature(spark):
    df = spark.range(0, 4000, numPartitions=2).selectExpr(
        "id",
        "randn(1) AS signal",
        "randn(2) AS noise",
        "'same' AS constant",
        "randn(3) AS luck",
    )
    df = df.selectExpr("*", "signal + luck / 2 > 0 AS label")
    features = ["noise", "signal", "constant"]
    ranking = ablation_importance(
        df.where("id < 3000"), df.where("id >= 3000"), features, "label"
    )
    importance = {row.feature: row.importance for row in ranking.collect()}
    assert importance["signal"] > 0.2 and abs(importance["noise"]) < 0.01
    assert importance["constant"] == 0


@pytest.mark.parametrize("examples", [[], [(1.0, None, "a", 0)] * 3])
def test_models_handle_empty_or_constant_training_data(frame, examples):
    schema = "x double, flag boolean, text string, label int"
    test_df = frame(
        [(float("nan"), True, "new", 0), (None, None, None, 0), (2.0, False, "", 0)],
        schema,
    )
    classifier = train_classifier(
        frame(examples, schema), ["x", "flag", "text"], "label", classes=3
    )
    for row in with_probabilities(classifier, test_df).collect():
        assert len(row.probabilities) == 3 and sum(row.probabilities) == pytest.approx(
            1
        )
    regressor = train_amount_model(frame(examples, schema), ["x"], "label", "amount")
    assert all(0 <= row.amount <= 1 for row in regressor.transform(test_df).collect())


def test_identical_rows_form_one_cluster(frame):
    df = frame([(0.1, 5)] * 7, "x double, n int")
    assert_rows(
        with_clusters(train_clusters(df, ["x", "n"], 5), df), [(0.1, 5, 0, 0.0)] * 7
    )


def test_classifier_learns_all_categories_and_ablation_drops_noise(spark):
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "id",
        "concat('level ', id % 30) AS text",
        "hash(id) % 100 AS noise",
        "id % 30 % 2 = 0 AS label",
    )
    scored_df = with_probabilities(train_classifier(df, ["text", "noise"], "label"), df)
    assert scored_df.where("abs(probabilities[1] - double(label)) > 0.1").isEmpty()
    ranking = ablation_importance(
        df.where("id < 3000"), df.where("id >= 3000"), ["noise", "text"], "label"
    )
    assert_rows(
        ranking.select("feature", "rank", "keep"),
        [("text", 1, True), ("noise", 2, False)],
    )


def test_spend_model_trains_on_older_periods(spark, tmp_path):
    # Synthetic data: accounts that spent steadily until a year ago, plus one newly active account.
    historical_payments = spark.range(600).selectExpr(
        "id % 50 AS account_id",
        "TIMESTAMP_NTZ '2020-01-01' + (id div 50) * INTERVAL 30 DAYS AS event_time",
        "int(1000 * (1 + id % 50)) AS amount",
    )
    payments = historical_payments.union(
        spark.sql("SELECT 99, TIMESTAMP_NTZ '2021-12-25', 20000")
    )
    payments.write.parquet(str(tmp_path / "card_payments.parquet"))
    (forecast,) = predictions.future_spend_model(spark, str(tmp_path)).collect()
    assert 10_000 < forecast.predicted_spend < 30_000
