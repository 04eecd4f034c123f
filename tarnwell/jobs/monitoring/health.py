"""Monitoring reports for all numeric features in the account feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnwell.jobs.bank import ACCOUNT, AS_OF, load_dataset
from tarnwell.monitoring.associations import pairwise_correlation, feature_target_auc
from tarnwell.monitoring.distributions import (
    approx_deciles,
    monthly_profile,
    population_stability,
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by month: coverage, distinct count, range, mean and spread.

    A spike in nulls or a collapsed range indicates a broken upstream job. Nulls and non-finite values
    are counted separately and excluded from the statistics.
    """
    return monthly_profile(load_dataset(spark, data_dir, "stored_features"), ACCOUNT)


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of each feature for histograms and filter ranges.

    Returns nine boundaries per feature, each an observed finite value, and the exact finite value count.
    """
    return approx_deciles(load_dataset(spark, data_dir, "stored_features"), ACCOUNT)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = "2021-10-01",
    current: str = AS_OF,
) -> DataFrame:
    """Measure each feature's drift with the population stability index (PSI).

    Both snapshots are binned at the exact deciles of the baseline. PSI is 0 for identical distributions,
    increases with drift, and is null if either snapshot has no finite values.
    """
    return population_stability(
        load_dataset(spark, data_dir, "stored_features"), ACCOUNT, base, current
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features.

    Each pair uses all rows where both values are finite. The coefficient is null if either
    feature is constant over those rows.
    """
    return pairwise_correlation(
        load_dataset(spark, data_dir, "stored_features"), ACCOUNT
    )


def feature_target_relevance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2021-12-01",
    horizon: str = "30d",
) -> DataFrame:
    """Measure each feature's univariate predictive power for each target.

    Returns the exact ROC AUC per target and feature: 0.5 means no signal, and values near 0 or 1 mean
    a strong signal. AUC is null unless there are both positive and negative accounts.
    """
    history = load_dataset(spark, data_dir, "stored_features")
    targets = load_dataset(spark, data_dir, "account_targets")
    return feature_target_auc(history, targets, ACCOUNT, as_of, horizon)
