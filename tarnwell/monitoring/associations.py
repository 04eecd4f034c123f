"""Feature-to-feature correlation and feature-to-target AUC."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, get, lit

from tarnwell.definitions import Entity
from tarnwell.functions.sql import column
from tarnwell.functions.times import Instant, parse_instant, parse_window, time_literal
from tarnwell.functions.values import finite_or_null
from tarnwell.monitoring.distributions import unpivot_finite_values
from tarnwell.operators.labels import select_targets
from tarnwell.operators.ranks import cumulative_counts
from tarnwell.operators.reshape import numeric_features, unpivot
from tarnwell.sources.literals import literal_rows


def pairwise_correlation(history: DataFrame, entity: Entity) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are finite.

    Moments are partially aggregated during the scan, so each task shuffles only one row per
    feature pair.
    """
    feature_names = sorted(numeric_features(history, entity))
    values = array(
        *(finite_or_null(column(name).cast("double")) for name in feature_names)
    )
    pairs = (
        history.select(values.alias("values"))
        .selectExpr("values", "posexplode(values) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode(values) AS (b, y)")
        .filter("a < b AND y IS NOT NULL")
    )
    # Rounding can give a constant feature a tiny variance, so compare min and max instead.
    correlation_sql = """
        if(min(x) < max(x) AND min(y) < max(y),
           try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"""
    # Add a null placeholder row per pair so pairs that are never both finite are still reported.
    placeholders = literal_rows(
        history.sparkSession, combinations(range(len(feature_names)), 2), "a int, b int"
    )
    correlations = (
        pairs.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(count("x").alias("pair_count"), expr(correlation_sql).alias("correlation"))
    )
    name_columns = (
        get(lit(feature_names), side).alias(f"feature_{side}") for side in "ab"
    )
    return correlations.select(*name_columns, "pair_count", "correlation")


def feature_target_auc(
    history: DataFrame, targets: DataFrame, entity: Entity, as_of: Instant, horizon: str
) -> DataFrame:
    """Compute the exact univariate ROC AUC for each feature and target.

    An entity is positive if it has a target event within the horizon after ``as_of``. The AUC is
    derived from the positives' mid-ranks (Mann-Whitney U), which avoids pairwise comparisons and
    lets all targets share one ranking per feature.
    """
    key = entity.id_column
    feature_names = numeric_features(history, entity)
    start = parse_instant(as_of)
    snapshot = history.filter(col(entity.time_column) == time_literal(start))
    unpivoted = unpivot_finite_values(snapshot, [], feature_names)
    histogram = unpivoted.groupBy("feature", "value").agg(count("value").alias("n"))
    # Doubling makes mid-ranks integers, and decimals keep their sums exact at any scale.
    ranks = cumulative_counts(histogram, ["feature"], "value", ["n"]).selectExpr(
        "feature", "value", "CAST(2 * n_below + n AS DECIMAL(20)) AS doubled_rank"
    )
    target_events = select_targets(
        targets, entity, start, start + parse_window(horizon).length
    )
    positives = snapshot.join(target_events.select(key, "target_id").distinct(), key)
    rank_sums = (
        unpivot(positives, ["target_id"], feature_names)
        .groupBy("target_id", "feature", "value")
        .agg(count("*").alias("hits"))
        .join(ranks, ["feature", "value"])
        .selectExpr(
            "target_id", "feature", "hits", "hits * doubled_rank AS doubled_ranks"
        )
    )
    placeholders = (
        targets.select("target_id")
        .distinct()
        .withColumn("feature", explode(lit(feature_names)))
    )
    sample_sizes = histogram.groupBy("feature").agg(F.sum("n").alias("size"))
    return (
        rank_sums.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("target_id", "feature")
        .agg(
            expr("nvl(sum(hits), 0) positives"),
            expr("sum(doubled_ranks) doubled_ranks"),
        )
        .join(sample_sizes, "feature")
        .withColumn("negatives", expr("size - positives"))
        .withColumn(
            "wins", expr("doubled_ranks - CAST(positives AS DECIMAL(19)) * positives")
        )
        .withColumn(
            "auc", expr("try_divide(CAST(wins AS DOUBLE), 2D * positives * negatives)")
        )
        .select("target_id", "feature", "positives", "negatives", "auc")
    )
