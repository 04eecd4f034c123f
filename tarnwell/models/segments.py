"""Entity clustering and lookalike search on standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit

from tarnwell.functions.sql import quote
from tarnwell.models.inputs import VECTOR_COLUMN, Scaling
from tarnwell.operators.neighbours import nearest_examples
from tarnwell.sources.scratch import materialize


def train_clusters(
    df: DataFrame, feature_cols: Sequence[str], n_clusters: int
) -> PipelineModel:
    """Fit k-means with at most ``n_clusters`` clusters. All feature values must be finite."""
    k_means = KMeans(
        featuresCol=VECTOR_COLUMN,
        predictionCol="cluster_id",
        k=n_clusters,
        seed=0,
        tol=0.01,
    )
    return Scaling.fit(df, _as_doubles(feature_cols)).train(k_means, df)


def with_clusters(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the ``squared_distance`` to it."""
    _, assembler, k_means = model.stages
    centroids = array(*(lit(centre.tolist()) for centre in k_means.clusterCenters()))
    centroid = get(centroids, "cluster_id")
    squared_diffs = (
        (col(name) - centroid[dim]) ** 2
        for dim, name in enumerate(assembler.getInputCols())
    )
    squared_distance = sum(squared_diffs).alias("squared_distance")
    return model.transform(df).select(
        *map(quote, df.columns), "cluster_id", squared_distance
    )


def find_lookalikes(
    df: DataFrame,
    example_ids: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    slack: float = 1.0,
) -> DataFrame:
    """Return the nearest example and its distance for each row not in ``example_ids``."""
    example_flags = example_ids.select(key).distinct().withColumn("_example", lit(True))
    flagged_df = df.select(key, *map(quote, feature_cols)).join(
        example_flags, key, "left"
    )
    flagged_df = materialize(flagged_df, "lookalike-inputs")
    scaling = Scaling.fit(flagged_df, _as_doubles(feature_cols))
    scaled_df = scaling.apply(flagged_df)
    candidates = scaled_df.filter("_example IS NULL")
    examples = scaled_df.filter("_example")
    return nearest_examples(candidates, examples, key, scaling.columns, slack=slack)


def _as_doubles(feature_cols: Sequence[str]) -> list[str]:
    return [f"double({quote(name)})" for name in feature_cols]
