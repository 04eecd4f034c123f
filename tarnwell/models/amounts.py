"""Forecast a non-negative amount, such as next month's spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, when

from tarnwell.definitions import Entity
from tarnwell.functions.sql import column, quote
from tarnwell.functions.times import Calendar, time_literal
from tarnwell.models.inputs import VECTOR_COLUMN, Scaling, is_known_sql
from tarnwell.sources.literals import literal_rows

_REG_PARAM = 0.01


def with_next_value(
    snapshots: DataFrame, entity: Entity, calendar: Calendar, feature_col: str
) -> DataFrame:
    """Add ``outcome``: the feature's value one calendar step later, or 0 if that row is missing.

    The calendar's last snapshot is dropped. If the feature's window equals the calendar step, the
    outcome covers the period immediately after the snapshot.
    """
    snapshot_time = col(entity.time_column)
    window = Window.partitionBy(entity.id_column).orderBy(snapshot_time)
    is_adjacent = lead(snapshot_time).over(window) == snapshot_time + lit(calendar.step)
    outcome = when(is_adjacent, lead(column(feature_col)).over(window)).otherwise(0)
    return snapshots.withColumn("outcome", outcome).filter(
        snapshot_time < time_literal(calendar.last)
    )


def train_amount_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, output_col: str
) -> PipelineModel:
    """Fit a ridge regression on cube-root-transformed features and labels.

    Cube roots make long-tailed amounts approximately normal and, unlike logarithms, handle the many
    exact zeros. Fitting takes a single pass over the data. Null and non-finite features are imputed
    with 0, and predictions are clipped at 0.
    """
    regression = LinearRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol="_label",
        predictionCol="_root",
        regParam=_REG_PARAM,
        solver="normal",
    )
    input_exprs = (
        f"if({is_known_sql(name)}, cbrt({quote(name)}), 0D)" for name in feature_cols
    )
    scaling = Scaling({f"_z{index}": sql for index, sql in enumerate(input_exprs)})
    labelled_df = train_df.selectExpr(
        *map(quote, feature_cols), f"cbrt({quote(label_col)}) AS _label"
    )
    # Two synthetic rows with small labels and null features keep the fit defined on empty input.
    prior_df = literal_rows(train_df.sparkSession, [(0.0,), (1.0,)], "_label double")
    model = scaling.train(
        regression, labelled_df.unionByName(prior_df, allowMissingColumns=True)
    )
    inverse_sql = (
        f"SELECT *, pow(greatest(_root, 0), 3) AS {quote(output_col)} FROM __THIS__"
    )
    return PipelineModel([*model.stages, SQLTransformer(statement=inverse_sql)])
