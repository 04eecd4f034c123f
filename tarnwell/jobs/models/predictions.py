"""Account-level predictions. Training only uses data from before the as-of time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from tarnwell.definitions import Feature
from tarnwell.functions.times import (
    Calendar,
    Instant,
    in_range,
    parse_instant,
    parse_window,
    time_literal,
)
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    PAYMENTS,
    SPEND,
    TARGET_SHIFT,
    get_or_seed_store,
    load_dataset,
)
from tarnwell.models.amounts import train_amount_model, with_next_value
from tarnwell.models.classifiers import (
    ablation_importance,
    train_classifier,
    with_probabilities,
)
from tarnwell.models.inputs import load_model, save_model
from tarnwell.operators.labels import features_before_targets, with_labels
from tarnwell.operators.windows import calendar_features
from tarnwell.sources.lake import Lake
from tarnwell.sources.scratch import cached
from tarnwell.store.features import FeatureStore

PREDICTION_HORIZON = "30d"
PRODUCTS = ("loan_taken", "savings_opened", "card_upgrade", "insurance_bought")

CHURN_SCORE = Feature(
    "churn_score", "Chance of leaving within 30 days", category="predictions"
)
NEXT_PRODUCT_FEATURES = [
    Feature(
        "product", "The product most likely to be taken next", category="predictions"
    ),
    Feature(
        "probability",
        "Chance that it is the next product taken",
        category="predictions",
    ),
]
PREDICTED_SPEND = Feature(
    "predicted_spend",
    "Expected spend in cents over the next 30 days",
    category="predictions",
)


def churn_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    train_until: str = "2021-12-01",
) -> DataFrame:
    """Train a 30-day churn classifier and publish each account's churn probability.

    Trains on feature rows up to ``train_until``. The model is saved, then reloaded to score every row
    at the as-of time, including rows with missing features. Returns the published scores.
    """
    lake = lake or Lake.sandbox(spark)
    examples, features = _build_churn_examples(spark, data_dir, train_until, as_of)
    save_model(train_classifier(examples, features, "churned"), lake, "churn")

    store = get_or_seed_store(lake, data_dir)
    scored = with_probabilities(load_model(lake, "churn"), store.at(as_of))
    scores = scored.selectExpr(*ACCOUNT.key, "probabilities[1] AS churn_score")
    store.publish(scores, [CHURN_SCORE], times=[as_of])
    return store.at(as_of).select(*scores.columns)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    train_until: str = "2021-10-01",
    test_until: str = "2021-12-01",
) -> DataFrame:
    """Rank stored features by ablation importance for a churn model on an out-of-time test set.

    Use this for feature selection. Returns each feature's ``rank``, ``importance`` (the increase in
    log loss without it), ``standard_error`` and ``keep`` (importance exceeds two standard errors).
    """
    examples, features = _build_churn_examples(spark, data_dir, test_until, as_of)
    is_training = col("timestamp") <= time_literal(train_until)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    return ablation_importance(train_df, test_df, features, "churned")


def next_product_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    products: Sequence[str] = PRODUCTS,
) -> DataFrame:
    """Train a multiclass classifier and publish each account's most likely next product.

    Each product event before the as-of time is a training example, joined to its features as of five
    days earlier. Returns the predicted product and its probability among the candidates.
    """
    lake = lake or Lake.sandbox(spark)
    history = load_dataset(spark, data_dir, "stored_features")
    features = history.drop(*ACCOUNT.key).columns
    class_labels = lit(list(products))
    product_events = load_dataset(spark, data_dir, "account_targets").filter(
        col("target_id").isin(*products) & (col("timestamp") < time_literal(as_of))
    )
    examples = (
        features_before_targets(
            product_events, history, ACCOUNT, TARGET_SHIFT, features
        )
        .filter("feature_time IS NOT NULL")
        .withColumn("choice", array_position(class_labels, col("target_id")) - 1)
    )
    model = train_classifier(examples, features, "choice", len(products))
    save_model(model, lake, "next_product")

    store = FeatureStore(lake, ACCOUNT)
    current_snapshot = history.filter(col("timestamp") == time_literal(as_of))
    max_probability = array_max("probabilities")
    product = element_at(
        class_labels, array_position("probabilities", max_probability).cast("int")
    )
    predictions = with_probabilities(model, current_snapshot).select(
        *ACCOUNT.key, product.alias("product"), max_probability.alias("probability")
    )
    store.publish(predictions, NEXT_PRODUCT_FEATURES, times=[as_of])
    return store.at(as_of).select(*predictions.columns)


def future_spend_model(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Train a model on historical window features and publish a 30-day spend forecast.

    Trains on snapshots 30 days apart, back to the earliest payment, each labelled with the next
    period's spend. Returns a forecast in cents for every account with a payment in the last 90 days.
    """
    lake = lake or Lake.sandbox(spark)
    horizon = parse_window(PREDICTION_HORIZON)
    end = parse_instant(as_of)
    payments = load_dataset(spark, data_dir, "card_payments")
    past_payments = payments.filter(in_range(col("event_time"), date.min, end))
    earliest = past_payments.agg(F.min("event_time")).first()[0] or end
    calendar = Calendar.between(
        earliest + (end - earliest) % horizon.length, end, every=PREDICTION_HORIZON
    )
    snapshots = calendar_features(
        payments, ACCOUNT, "event_time", calendar, [PAYMENTS, SPEND]
    )
    features = snapshots.drop(*ACCOUNT.key).columns

    store = FeatureStore(lake, ACCOUNT)
    with cached(snapshots):
        examples = with_next_value(snapshots, ACCOUNT, calendar, SPEND.name(horizon))
        model = train_amount_model(
            examples, features, "outcome", PREDICTED_SPEND.template
        )
        current_snapshot = snapshots.filter(col("timestamp") == time_literal(as_of))
        forecast = model.transform(current_snapshot).select(
            *ACCOUNT.key, PREDICTED_SPEND.template
        )
        store.publish(forecast, [PREDICTED_SPEND], times=[as_of])
    return store.at(as_of).select(*forecast.columns)


def _build_churn_examples(
    spark: SparkSession, data_dir: str, cutoff: Instant, as_of: Instant
) -> tuple[DataFrame, list[str]]:
    """Return feature rows up to ``cutoff``, labelled from events before ``as_of``, and the feature names."""
    timestamp = col("timestamp")
    history = load_dataset(spark, data_dir, "stored_features").filter(
        timestamp <= time_literal(cutoff)
    )
    past_targets = load_dataset(spark, data_dir, "account_targets").filter(
        timestamp < time_literal(as_of)
    )
    churn_events = past_targets.filter("target_id = 'churn'")
    examples = with_labels(
        history, churn_events, ACCOUNT, PREDICTION_HORIZON, {"churned": "churn"}
    )
    return examples, history.drop(*ACCOUNT.key).columns
