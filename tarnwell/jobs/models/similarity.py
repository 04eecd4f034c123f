"""Account clustering and lookalike scoring based on balance, engagement, credit use and risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwell.definitions import Feature
from tarnwell.functions.times import time_literal
from tarnwell.jobs.bank import ACCOUNT, AS_OF, get_or_seed_store, load_dataset
from tarnwell.models.inputs import filter_complete_rows, save_model
from tarnwell.models.segments import find_lookalikes, train_clusters, with_clusters
from tarnwell.sources.lake import Lake

BEHAVIOUR_FEATURE_NAMES = (
    "balance_avg_90d",
    "login_count_90d",
    "credit_use",
    "risk_score",
)
CLUSTER_FEATURES = [
    Feature("cluster_id", "Behavioural group", category="segments"),
    Feature(
        "squared_distance",
        "Squared distance to the group's centre",
        category="segments",
    ),
]


def account_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    features: Sequence[str] = BEHAVIOUR_FEATURE_NAMES,
    clusters: int = 5,
) -> DataFrame:
    """Cluster accounts by behaviour and publish the cluster assignments as features.

    Accounts whose features are all finite are standardised and clustered with k-means. The centroids and
    scaler are saved together. Returns each account's cluster and squared distance to its centroid.
    """
    lake = lake or Lake.sandbox(spark)
    store = get_or_seed_store(lake, data_dir)
    complete_rows = filter_complete_rows(store.at(as_of), features).select(
        *ACCOUNT.key, *features
    )
    if complete_rows.isEmpty():
        return complete_rows.selectExpr(
            *ACCOUNT.key, "0 AS cluster_id", "0D AS squared_distance"
        )
    model = train_clusters(complete_rows, features, clusters)
    save_model(model, lake, "clusters")
    assignments = with_clusters(model, complete_rows).drop(*features)
    store.publish(assignments, CLUSTER_FEATURES, times=[as_of])
    return filter_complete_rows(store.at(as_of), features).select(*assignments.columns)


def lookalike_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    features: Sequence[str] = BEHAVIOUR_FEATURE_NAMES,
    target_id: str = "loan_taken",
    slack: float = 1.0,
) -> DataFrame:
    """Find each account's nearest seed account (one with the target event) for audience expansion.

    Accounts whose features are all finite are standardised. Returns each non-seed account with its
    nearest seed and their Euclidean distance; smaller means more similar. A ``slack`` such as 1.1
    speeds up the search by accepting an approximate neighbour within that factor of the nearest distance.
    """
    timestamp = col("timestamp")
    snapshot = load_dataset(spark, data_dir, "stored_features").filter(
        timestamp == time_literal(as_of)
    )
    seeds = load_dataset(spark, data_dir, "account_targets").filter(
        (col("target_id") == target_id) & (timestamp < time_literal(as_of))
    )
    return find_lookalikes(
        filter_complete_rows(snapshot, features), seeds, "account_id", features, slack
    )
