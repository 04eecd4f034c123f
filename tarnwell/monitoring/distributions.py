"""Feature distribution profiles and drift metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    percentile_approx,
    stddev_samp,
)

from tarnwell.definitions import Entity
from tarnwell.functions.times import Instant, month_start, time_literal
from tarnwell.functions.values import finite_or_null, is_finite
from tarnwell.operators.ranks import cumulative_counts
from tarnwell.operators.reshape import numeric_features, unpivot
from tarnwell.sources.literals import literal_rows

BINS = 10
# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def monthly_profile(history: DataFrame, entity: Entity) -> DataFrame:
    """Compute coverage, exact distinct count, min, max, mean and stddev per month and feature."""
    with_month = history.withColumn("month_start", month_start(col(entity.time_column)))
    unpivoted = unpivot(with_month, ["month_start"], numeric_features(history, entity))
    # Adding zero normalises -0.0 to 0.0.
    cleaned = unpivoted.withColumn("usable", finite_or_null(col("value")) + 0.0)
    return cleaned.groupBy("month_start", "feature").agg(
        count("*").alias("row_count"),
        (count("*") - count("value")).alias("null_count"),
        (count("value") - count("usable")).alias("non_finite_count"),
        count_distinct("usable").alias("distinct_count"),
        F.min("usable").alias("min_value"),
        F.max("usable").alias("max_value"),
        avg("usable").alias("mean_value"),
        stddev_samp("usable").alias("stddev_value"),
    )


def approx_deciles(
    history: DataFrame, entity: Entity, accuracy: int = 2000
) -> DataFrame:
    """Compute the nine approximate decile boundaries of each feature.

    Each boundary is an observed value with a rank error of at most ``n / accuracy``.
    """
    probabilities = [decile / BINS for decile in range(1, BINS)]
    summaries = (
        unpivot_finite_values(history, [], numeric_features(history, entity))
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, accuracy).alias("boundaries"),
        )
    )
    return summaries.withColumn(
        "decile", expr(f"explode(sequence(1, {BINS - 1}))")
    ).selectExpr(
        "feature", "decile", "value_count", "element_at(boundaries, decile) AS boundary"
    )


def population_stability(
    history: DataFrame, entity: Entity, base_time: Instant, current_time: Instant
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two snapshots.

    Bins are the exact deciles of the base snapshot, but their boundaries are never materialised.
    The i-th boundary is strictly below a value if and only if at least i tenths of the base values
    are, so a value's bin can be derived from its cumulative base count.
    """
    snapshot_time = col(entity.time_column)
    filters = {
        "base": snapshot_time == time_literal(base_time),
        "current": snapshot_time == time_literal(current_time),
    }
    snapshots = history.filter(filters["base"] | filters["current"])
    histogram = (
        unpivot_finite_values(
            snapshots, [entity.time_column], numeric_features(history, entity)
        )
        .groupBy("feature", "value")
        .agg(*(count_if(condition).alias(name) for name, condition in filters.items()))
    )
    binned = cumulative_counts(histogram, ["feature"], "value", ["base"]).withColumn(
        "bin",
        expr(f"least({BINS - 1}, {BINS} * base_below div greatest(base_total, 1))"),
    )

    def proportion_sql(count_column: str, bin_index: int) -> str:
        count_sql = f"sum(if(bin = {bin_index}, {count_column}, 0))"
        return f"(({count_sql} + {_SMOOTHING}D) / (sum({count_column}) + {BINS * _SMOOTHING}D))"

    proportions = [
        (proportion_sql("current", index), proportion_sql("base", index))
        for index in range(BINS)
    ]
    psi_sql = " + ".join(
        f"({current} - {base}) * ln({current} / {base})"
        for current, base in proportions
    )
    return binned.groupBy("feature").agg(
        F.sum("base").alias("base_count"),
        F.sum("current").alias("current_count"),
        expr(f"if(sum(base) > 0 AND sum(current) > 0, {psi_sql}, NULL)").alias("psi"),
    )


def unpivot_finite_values(
    df: DataFrame, id_columns: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Unpivot features to ``(feature, value)`` rows, keeping only finite values.

    One null placeholder row is added per feature so features with no finite values still appear.
    """
    placeholders = literal_rows(
        df.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    finite_values = unpivot(df, id_columns, feature_names).filter(
        is_finite(col("value"))
    )
    return finite_values.unionByName(placeholders, allowMissingColumns=True)
