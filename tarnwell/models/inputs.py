"""Feature encoding, standardisation, and model pipelines that include their own scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit
from pyspark.sql.types import BooleanType, NumericType, StringType

from tarnwell.functions.sql import quote
from tarnwell.sources.lake import Lake

VECTOR_COLUMN = "_inputs"

# Number of hash buckets per string feature. Feature hashing avoids having to build a vocabulary.
TEXT_BUCKETS = 1 << 14


@dataclass(frozen=True)
class Scaling:
    """SQL expressions that convert inputs to z-scores, with the training statistics inlined.

    Missing values and constant inputs map to 0, which corresponds to the training mean. ``buckets``
    holds the expressions for categorical inputs, each producing an index below ``TEXT_BUCKETS``.
    """

    expressions: Mapping[str, str]
    buckets: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, input_exprs: Sequence[str]) -> Scaling:
        """Fit the mean and standard deviation of each numeric SQL expression in one pass."""
        # Detect constants with min and max, since rounding error can give them a nonzero stddev.
        stats_df = (
            df.selectExpr(f"posexplode(array({', '.join(input_exprs)})) AS (input, x)")
            .groupBy("input")
            .agg(avg("x"), expr("if(min(x) < max(x), stddev_pop(x), 0D)"))
        )
        z_score_exprs = {
            index: f"nvl((({input_exprs[index]}) - ({mean!r}D)) / {stddev!r}D, 0D)"
            for index, mean, stddev in stats_df.collect()
            if stddev
        }
        return cls(
            {
                f"_z{index}": z_score_exprs.get(index, "0D")
                for index in range(len(input_exprs))
            }
        )

    @property
    def columns(self) -> list[str]:
        return list(self.expressions)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._selection)

    def train(self, estimator: Estimator, df: DataFrame) -> PipelineModel:
        """Fit an estimator that reads ``VECTOR_COLUMN`` and return a pipeline including the scaling."""
        scaler = SQLTransformer(
            statement=f"SELECT {', '.join(self._selection)} FROM __THIS__"
        )
        encoders = []
        one_hot_cols = [f"{name}_flags" for name in self.buckets]
        if one_hot_cols:
            one_hot = OneHotEncoder(
                inputCols=list(self.buckets), outputCols=one_hot_cols, dropLast=False
            )
            max_indices = dict.fromkeys(self.buckets, lit(TEXT_BUCKETS - 1))
            encoders.append(
                one_hot.fit(
                    df.sparkSession.range(1, numPartitions=1).withColumns(max_indices)
                )
            )
        encoders.append(
            VectorAssembler(
                inputCols=self.columns + one_hot_cols, outputCol=VECTOR_COLUMN
            )
        )
        model = estimator.fit(PipelineModel(encoders).transform(self.apply(df)))
        return PipelineModel([scaler, *encoders, model])

    @property
    def _selection(self) -> list[str]:
        return [
            "*",
            *(
                f"{sql} AS {name}"
                for name, sql in {**self.expressions, **self.buckets}.items()
            ),
        ]


def is_known_sql(name: str) -> str:
    """Return a SQL predicate for finite values. NaN is excluded because Spark orders it above infinity."""
    return f"abs(double({quote(name)})) < double('inf')"


def filter_complete_rows(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Keep only the rows where all the given features are finite."""
    return df.filter(" AND ".join(map(is_known_sql, feature_cols)))


def encode(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, str]:
    """Encode features as numeric SQL expressions, each mapped to its source feature.

    Numeric features get a signed log transform to compress long tails, plus a missing-value
    indicator. Booleans become 0 or 1. Other types are skipped; see ``hash_texts`` for strings.
    """
    expr_to_feature = {}
    for name in feature_cols:
        quoted_col = quote(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, NumericType):
            is_finite = is_known_sql(name)
            signed_log = f"sign({quoted_col}) * log1p(abs(double({quoted_col})))"
            exprs = [f"if({is_finite}, {signed_log}, NULL)", f"if({is_finite}, 0D, 1D)"]
        elif isinstance(data_type, BooleanType):
            exprs = [f"double({quoted_col})"]
        else:
            exprs = []
        expr_to_feature.update(dict.fromkeys(exprs, name))
    return expr_to_feature


def hash_texts(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, str]:
    """Map each string feature to its hash bucket SQL expression, ignoring case and surrounding spaces."""
    return {
        name: f"pmod(xxhash64(nvl(lower(trim({quote(name)})), '')), {TEXT_BUCKETS})"
        for name in feature_cols
        if isinstance(df.schema[name].dataType, StringType)
    }


def save_model(model: PipelineModel, lake: Lake, name: str) -> None:
    model.write().overwrite().save(lake.path("models", name))


def load_model(lake: Lake, name: str) -> PipelineModel:
    return PipelineModel.load(lake.path("models", name))
