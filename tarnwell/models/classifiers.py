"""Binary and multiclass classification, and ablation-based feature importance."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    exp,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log1p,
    sort_array,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from tarnwell.functions.sql import column, quote
from tarnwell.models.inputs import (
    TEXT_BUCKETS,
    VECTOR_COLUMN,
    Scaling,
    encode,
    hash_texts,
)
from tarnwell.sources.literals import literal_rows
from tarnwell.sources.scratch import materialize

_REG_PARAM = 0.01
# Each class gets one low-weight row with null features, so unseen classes have a nonzero probability.
_PRIOR_WEIGHT = 0.01


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, classes: int = 2
) -> PipelineModel:
    """Fit an L2-regularised logistic regression. Labels are boolean or from 0 to ``classes - 1``."""
    return _train(train_df, feature_cols, label_col, classes)[0]


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``probabilities`` array with one entry per class. Rows with missing features are also scored."""
    probabilities = vector_to_array(F.col("_probability")).alias("probabilities")
    return model.transform(df).select(*map(quote, df.columns), probabilities)


def ablation_importance(
    train_df: DataFrame,
    holdout_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit one model on all features and rank them by how much ablating each increases holdout loss.

    ``importance`` is the increase in mean log loss when the feature is replaced by its training mean.
    ``keep`` is true if it exceeds twice its ``standard_error``, which is rare for noise features.
    The model is linear, so each ablation is a subtraction from the margin and all run in one pass.
    """
    model, scaling, input_to_feature = _train(train_df, feature_cols, label_col, 2)
    regression = model.stages[-1]
    terms_by_feature = defaultdict(list)
    numeric_weights, bucket_weights = np.split(
        regression.coefficients.toArray(), [len(scaling.columns)]
    )
    for name, weight in zip(scaling.columns, numeric_weights.tolist()):
        terms_by_feature[input_to_feature[name]].append(F.col(name) * weight)
    for name, weights in zip(
        scaling.buckets, bucket_weights.reshape(-1, TEXT_BUCKETS).tolist()
    ):
        terms_by_feature[input_to_feature[name]].append(
            from_json(lit(json.dumps(weights)), "array<double>")[F.col(name)]
        )
    contributions = {
        f"_part{index}": sum(terms)
        for index, terms in enumerate(terms_by_feature.values())
    }
    # Clamp means to [min, max] so rounding error cannot give a constant feature nonzero importance.
    mean_exprs = (
        least(greatest(avg(col), F.min(col)), F.max(col))
        for col in contributions.values()
    )
    means = scaling.apply(train_df).agg(*mean_exprs).first()
    margin = expr(" + ".join(contributions)) + regression.intercept

    def log_loss(logit: Column) -> Column:
        return log1p(
            exp(when(column(label_col).cast("boolean"), -logit).otherwise(logit))
        )

    entries = []
    for feature, col_name, mean in zip(terms_by_feature, contributions, means):
        loss_delta = log_loss(
            F.col("_margin") - (F.col(col_name) - (mean or 0.0))
        ) - log_loss(F.col("_margin"))
        std_error = try_divide(stddev(loss_delta), sqrt(count(loss_delta))).alias(
            "error"
        )
        entries.append(
            struct(
                avg(-loss_delta).alias("gain"), lit(feature).alias("name"), std_error
            )
        )
    scored_df = (
        scaling.apply(holdout_df)
        .withColumns(contributions)
        .withColumn("_margin", margin)
    )
    return (
        scored_df.select(sort_array(array(*entries)).alias("ranking"))
        .selectExpr("posexplode(ranking) AS (position, entry)")
        .selectExpr(
            "entry.name AS feature",
            "position + 1 AS rank",
            "0 - entry.gain AS importance",
            "entry.error AS standard_error",
            "nvl(0 - entry.gain > 2 * entry.error, false) AS keep",
        )
    )


def _train(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, classes: int
) -> tuple[PipelineModel, Scaling, dict[str, str]]:
    """Return the fitted model, its scaling, and a mapping from input columns to source features."""
    regression = LogisticRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol="_label",
        weightCol="_weight",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        regParam=_REG_PARAM,
        tol=1e-3,
    )
    prior_rows = [(float(index), _PRIOR_WEIGHT) for index in range(classes)]
    prior_df = literal_rows(
        train_df.sparkSession, prior_rows, "_label double, _weight double"
    ).coalesce(1)
    labelled_df = train_df.selectExpr(
        *map(quote, feature_cols),
        f"double({quote(label_col)}) AS _label",
        "1D AS _weight",
    )
    labelled_df = materialize(labelled_df, "training-examples")
    expr_to_feature = encode(labelled_df, feature_cols)
    hash_exprs = hash_texts(labelled_df, feature_cols)
    buckets = {f"_bucket{index}": sql for index, sql in enumerate(hash_exprs.values())}
    scaling = replace(Scaling.fit(labelled_df, list(expr_to_feature)), buckets=buckets)
    model = scaling.train(
        regression, labelled_df.unionByName(prior_df, allowMissingColumns=True)
    )
    return (
        model,
        scaling,
        dict(
            zip([*scaling.columns, *buckets], [*expr_to_feature.values(), *hash_exprs])
        ),
    )
