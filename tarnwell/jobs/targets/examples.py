"""Build training examples from precomputed features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.functions.times import time_literal
from tarnwell.jobs.bank import (
    ACCOUNT,
    AS_OF,
    TARGET_SHIFT,
    TARGETS_FROM,
    TARGETS_TO,
    load_dataset,
)
from tarnwell.operators.labels import (
    features_before_targets,
    select_targets,
    with_labels,
)
from tarnwell.sources.lake import Lake


def target_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    features: Sequence[str] = (
        "balance_avg_30d",
        "login_count_30d",
        "risk_score",
        "segment",
    ),
    date_from: str = TARGETS_FROM,
    date_to: str = TARGETS_TO,
    shift: str = TARGET_SHIFT,
) -> DataFrame:
    """As-of join label events to stored features and write the result.

    Produces training examples without recomputing features. All values come from the latest stored row
    at or before the shifted event time, regardless of its age. Features are null if no such row exists.
    """
    targets_df = select_targets(
        load_dataset(spark, data_dir, "account_targets"), ACCOUNT, date_from, date_to
    )
    history_df = load_dataset(spark, data_dir, "stored_features")
    table = (lake or Lake.sandbox(spark)).table("gold.target_features")
    table.overwrite(
        features_before_targets(targets_df, history_df, ACCOUNT, shift, features)
    )
    return table.read()


def labelled_snapshots(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF, horizon: str = "30d"
) -> DataFrame:
    """Label stored feature snapshots with their outcomes to produce positive and negative examples.

    ``churned`` is true if the account churned within the horizon, inclusive of the snapshot timestamp.
    The next target's timestamp and id are null if no event falls within the horizon.
    """
    history_df = load_dataset(spark, data_dir, "stored_features")
    snapshots_df = history_df.filter(col("timestamp") <= time_literal(as_of)).select(
        *ACCOUNT.key, "risk_score"
    )
    targets_df = load_dataset(spark, data_dir, "account_targets")
    return with_labels(snapshots_df, targets_df, ACCOUNT, horizon, {"churned": "churn"})
