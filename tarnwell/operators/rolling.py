"""Trailing-window aggregates at arbitrary as-of times, with cost linear in the row count.

Each aggregate is expressed as running aggregates over a timeline instead of a range join between
as-of times and events, so it scales to entities that have large numbers of both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.errors import InvalidSetting
from tarnwell.functions.sql import column, quote
from tarnwell.functions.times import TimeWindow, epoch_days
from tarnwell.operators.fill import fill_features
from tarnwell.operators.skew import HotKeys, find_hot_keys, salted_join
from tarnwell.operators.timeline import RunningAggregate, fold_events, with_next_time
from tarnwell.operators.windows import windowed_columns

EXTREMES = {"min": F.min, "max": F.max}

# Variance and standard deviation in terms of the sum of squared deviations and the value count.
_DISPERSION_SQL = {
    "var_pop": "{squares} / {count}",
    "var_samp": "try_divide({squares}, {count} - 1)",
    "stddev_pop": "sqrt({squares} / {count})",
    "stddev_samp": "sqrt(try_divide({squares}, {count} - 1))",
}
_DISPERSION_SQL |= {
    "variance": _DISPERSION_SQL["var_samp"],
    "stddev": _DISPERSION_SQL["stddev_samp"],
}
# Decimal totals have a precision of 38, and Spark never rounds the first six decimal places. These
# input precision limits leave room to sum 10^10 values or their squares, respectively.
_SUMMED_DIGITS, _SQUARED_DIGITS = 28, 14

# Builds the SQL for a feature's value over a window, before ``Aggregate.finish`` is applied.
_ValueSql = Callable[[Feature, TimeWindow], str]


def is_additive(aggregate: Aggregate, events: DataFrame) -> bool:
    """Return whether subtracting running totals gives an exact result (floating-point sums do not)."""
    if aggregate.function not in ("sum", "avg", *_DISPERSION_SQL):
        return aggregate.function == "count"
    data_type = _value_type(aggregate, events)
    if isinstance(data_type, DecimalType):
        max_precision, max_scale = (
            (_SQUARED_DIGITS, 3)
            if aggregate.function in _DISPERSION_SQL
            else (_SUMMED_DIGITS, 6)
        )
        return data_type.precision <= max_precision and data_type.scale <= max_scale
    may_overflow = aggregate.function in _DISPERSION_SQL and isinstance(
        data_type, LongType
    )
    return isinstance(data_type, IntegralType) and not may_overflow


@dataclass(frozen=True)
class RollingAggregator:
    """Computes rolling-window features over an entity's events.

    Every public method returns one feature row per id and as-of time, with fill values applied.
    """

    events: DataFrame
    entity: Entity
    time_column: str
    spans: Sequence[TimeWindow]
    hot: HotKeys

    def totals(self, spine: DataFrame, features: Sequence[Feature]) -> DataFrame:
        """Compute additive features as the change in running totals from window start to as-of time."""
        terms = _AdditiveTerms(features, self.events)
        return self._differences(spine, self.events, self._moment, terms.values, terms)

    def totals_at_events(self, features: Sequence[Feature]) -> DataFrame:
        """Compute additive features as of each of an entity's distinct event timestamps.

        Non-hot keys are sorted once, and each window is the difference of two expanding window
        frames. Hot keys use the sliced timeline.
        """
        (key, as_of), terms = self.entity.key, _AdditiveTerms(features, self.events)
        timestamp_totals = (
            self.events.filter(col(key).isNotNull() & self._moment.isNotNull())
            .groupBy(key, self._moment.alias(as_of))
            .agg(*(F.sum(value).alias(alias) for alias, value in terms.values.items()))
        )

        def running_total_sql(alias: str, days: int) -> str:
            end = f"INTERVAL '{days} 00:00:00.000001' DAY TO SECOND PRECEDING"
            frame = (
                f"ORDER BY {quote(as_of)} RANGE BETWEEN UNBOUNDED PRECEDING AND {end}"
            )
            return f"sum({alias}) OVER (PARTITION BY {quote(key)} {frame}) AS {alias}_{days}"

        running_exprs = (
            running_total_sql(alias, days)
            for alias in terms.values
            for days in self._offsets
        )
        non_hot_df = timestamp_totals.filter(~self.hot.matches).selectExpr(
            "*", *running_exprs
        )
        value_sql = terms.reader(
            lambda alias, window: f"{alias}_0 - nvl({alias}_{window.days}, 0)"
        )
        features_df = self._selected(non_hot_df, features, value_sql)
        if not self.hot:
            return features_df
        hot_df = timestamp_totals.filter(self.hot.matches)
        sums = {alias: col(alias) for alias in terms.values}
        return features_df.unionByName(
            self._differences(
                hot_df.select(key, as_of), hot_df, self._as_of, sums, terms
            )
        )

    def totals_as_known(
        self,
        spine: DataFrame,
        features: Sequence[Feature],
        record_key: Column,
        arrival_time: Column,
    ) -> DataFrame:
        """Compute additive features from the latest version of each record known at the as-of time.

        A version is added to the totals once both its event time and arrival time have passed. It
        is retracted when it falls out of the window or the next version arrives.
        """
        key = self.entity.id_column
        terms = _AdditiveTerms(features, self.events)
        versions = self.events.select(
            key,
            record_key.alias("_record"),
            arrival_time.cast("timestamp_ntz").alias("_arrived"),
            self._moment.alias("_happened"),
            *(value.alias(alias) for alias, value in terms.values.items()),
        ).filter("_arrived IS NOT NULL")
        hot_records = find_hot_keys("_record", versions)
        version_intervals = with_next_time(
            versions.distinct(), "_arrived", "_replaced", hot_records
        )

        effective_time = greatest("_happened", "_arrived")
        change_times = {0: effective_time} | {
            window.days: greatest(
                effective_time, least("_replaced", col("_happened") + window.interval)
            )
            for window in self.spans
        }
        change_structs = (
            struct(lit(days).alias("_days"), ts.alias("_at"))
            for days, ts in change_times.items()
        )
        # Only explode versions that are in effect at some point in their entity's as-of time range.
        as_of_ranges = spine.groupBy(key).agg(
            F.min(self._as_of).alias("_from"), F.max(self._as_of).alias("_to")
        )
        changes = (
            salted_join(
                version_intervals.filter("_happened IS NOT NULL"),
                as_of_ranges,
                self.hot,
            )
            .filter(
                (effective_time < col("_to"))
                & (change_times[max(self._offsets)] >= col("_from"))
            )
            .select("*", inline(array(*change_structs)))
        )
        running_aggs = {
            f"{alias}_{window.days}": RunningAggregate(
                F.sum, expr(_signed_term_sql(alias, window))
            )
            for alias in terms.values
            for window in self.spans
        }
        totals = fold_events(
            spine, changes, key, self._as_of, col("_at"), running_aggs, hot=self.hot
        )
        return self._selected(
            totals,
            features,
            terms.reader(lambda alias, window: f"{alias}_{window.days}"),
        )

    def distinct_count(self, spine: DataFrame, feature: Feature) -> DataFrame:
        """Compute an exact distinct count by treating each occurrence of a value as superseding the last."""
        aggregate = feature.aggregate
        occurrences = self.events.filter(
            f"({aggregate.where}) AND ({aggregate.value}) IS NOT NULL"
        )
        count_feature = replace(
            feature, aggregate=Aggregate("count", finish=aggregate.finish)
        )
        record_key = struct(
            self.entity.id_column, expr(aggregate.value).alias("_value")
        )
        return replace(self, events=occurrences).totals_as_known(
            spine, [count_feature], record_key, self._moment
        )

    def extremes(self, spine: DataFrame, features: Sequence[Feature]) -> DataFrame:
        """Compute rolling minima and maxima, which cannot be derived by subtraction.

        Time is split into window-sized blocks, so each window is a suffix of one block plus a prefix
        of the next (van Herk, 1992). Both parts are running minima or maxima within a block.
        """
        key = self.entity.id_column
        window_days = explode(lit(self._offsets[1:]))
        aliases = {
            feature.template: f"_extreme{index}"
            for index, feature in enumerate(features)
        }
        running_aggs = {}
        for alias, aggregate in zip(
            aliases.values(), (feature.aggregate for feature in features)
        ):
            value = expr(f"if({aggregate.where}, {aggregate.value}, NULL)")
            running_aggs[alias] = RunningAggregate(EXTREMES[aggregate.function], value)

        def assign_blocks(df: DataFrame, timestamp: Column) -> DataFrame:
            block = struct(
                key,
                "_days",
                floor(epoch_days(timestamp) / col("_days")).alias("_number"),
            )
            return df.withColumn("_days", window_days).withColumn("_block", block)

        events = assign_blocks(self.events, self._moment)
        window_ends = assign_blocks(spine, self._as_of)
        window_starts = assign_blocks(spine, self._days_earlier)
        hot = find_hot_keys("_block", events, window_ends, window_starts)
        aggregate_blocks = partial(
            fold_events,
            key="_block",
            event_time=self._moment,
            folds=running_aggs,
            hot=hot,
        )
        prefix_df = aggregate_blocks(window_ends, events, probe_time=self._as_of)
        suffix_df = aggregate_blocks(
            window_starts,
            events,
            probe_time=self._days_earlier,
            forward=True,
            inclusive=True,
        )

        def min_max_sql(feature: Feature, window: TimeWindow) -> str:
            return Aggregate(
                feature.aggregate.function, aliases[feature.template]
            ).call(f"_days = {window.days}")

        return self._aggregated(prefix_df.union(suffix_df), features, min_max_sql)

    @property
    def _moment(self) -> Column:
        return column(self.time_column).cast("timestamp_ntz")

    @property
    def _as_of(self) -> Column:
        return col(self.entity.time_column)

    @property
    def _days_earlier(self) -> Column:
        return self._as_of - col("_days") * TimeWindow(1).interval

    @property
    def _offsets(self) -> list[int]:
        return [0, *(window.days for window in self.spans)]

    def _differences(
        self,
        spine: DataFrame,
        events: DataFrame,
        event_time: Column,
        values: Mapping[str, Column],
        terms: _AdditiveTerms,
    ) -> DataFrame:
        probes = spine.withColumn("_days", explode(lit(self._offsets)))
        running_aggs = {
            alias: RunningAggregate(F.sum, value) for alias, value in values.items()
        }
        key = self.entity.id_column
        running_totals = fold_events(
            probes,
            events,
            key,
            self._days_earlier,
            event_time,
            running_aggs,
            hot=self.hot,
        )
        value_sql = terms.reader(
            lambda alias, window: f"sum({_signed_term_sql(alias, window)})"
        )
        return self._aggregated(running_totals, terms.features, value_sql)

    def _selected(
        self, df: DataFrame, features: Sequence[Feature], value_sql: _ValueSql
    ) -> DataFrame:
        wide_df = df.select(*self.entity.key, *self._columns(features, value_sql))
        return fill_features(
            wide_df, self.entity, windowed_columns(features, self.spans)
        )

    def _aggregated(
        self, df: DataFrame, features: Sequence[Feature], value_sql: _ValueSql
    ) -> DataFrame:
        wide_df = df.groupBy(*self.entity.key).agg(*self._columns(features, value_sql))
        return fill_features(
            wide_df, self.entity, windowed_columns(features, self.spans)
        )

    def _columns(
        self, features: Sequence[Feature], value_sql: _ValueSql
    ) -> list[Column]:
        return [
            expr(
                f"{feature.aggregate.finished(value_sql(feature, window))} AS {quote(feature.name(window))}"
            )
            for feature in features
            for window in self.spans
        ]


class _AdditiveTerms:
    """Per-event terms (counts, values and squares) that are summed to compute additive features."""

    def __init__(self, features: Sequence[Feature], events: DataFrame):
        if not all(is_additive(feature.aggregate, events) for feature in features):
            raise InvalidSetting(
                "these features must be counts, or sums, means or spreads of exact numbers"
            )
        self._types = {
            feature.template: _value_type(feature.aggregate, events)
            for feature in features
        }
        terms = dict.fromkeys(
            term for feature in features for term in self._of(feature)
        )
        self._slots = {term: f"_term{index}" for index, term in enumerate(terms)}
        self.features = features
        self.values = {alias: expr(term) for term, alias in self._slots.items()}

    def reader(self, total_sql: Callable[[str, TimeWindow], str]) -> _ValueSql:
        """Return a SQL builder for feature values, given one for a term's total over a window."""

        def value_sql(feature: Feature, window: TimeWindow) -> str:
            function = feature.aggregate.function
            data_type = self._types[feature.template]
            first, *rest = (
                f"({total_sql(self._slots[term], window)})"
                for term in self._of(feature)
            )
            if function in _DISPERSION_SQL:
                return _dispersion_sql(
                    function, first, *rest, scale=getattr(data_type, "scale", 0)
                )
            if not rest:
                result = f"nvl({first}, 0)"
            else:
                result = f"if({rest[0]} > 0, {first}{'' if function == 'sum' else f' / {rest[0]}'}, NULL)"
            if function == "count" or not isinstance(data_type, DecimalType):
                return result
            # Match the result types of Spark's built-in decimal sum and avg.
            extra_precision, extra_scale = (10, 0) if function == "sum" else (4, 4)
            return f"CAST({result} AS decimal({data_type.precision + extra_precision}, {data_type.scale + extra_scale}))"

        return value_sql

    def _of(self, feature: Feature) -> list[str]:
        aggregate = feature.aggregate
        data_type = self._types[feature.template]
        exact_type = (
            data_type.simpleString() if isinstance(data_type, DecimalType) else "bigint"
        )
        count_term = (
            f"if(({aggregate.where}) AND ({aggregate.value}) IS NOT NULL, 1L, NULL)"
        )
        value_term = (
            f"if({aggregate.where}, CAST({aggregate.value} AS {exact_type}), NULL)"
        )
        if aggregate.function == "count":
            return [count_term]
        if aggregate.function in _DISPERSION_SQL:
            return [value_term, count_term, f"1BD * {value_term} * {value_term}"]
        # A sum only needs a count to distinguish an empty window from one that sums to 0.
        is_zero_when_empty = (
            aggregate.function,
            aggregate.finish,
            str(feature.fill),
        ) == ("sum", "{}", "0")
        return [value_term] if is_zero_when_empty else [value_term, count_term]


def _value_type(aggregate: Aggregate, events: DataFrame) -> DataType:
    return events.selectExpr(aggregate.value).schema[0].dataType


def _dispersion_sql(
    function: str, total: str, count: str, sum_of_squares: str, scale: int
) -> str:
    """Build variance or stddev SQL, rounding the mean to ``scale`` so large decimal terms cancel exactly."""
    mean = f"CAST(1BD * {total} / {count} AS decimal({_SQUARED_DIGITS}, {scale}))"
    residual = f"({total} - {mean} * {count})"
    centered_squares = f"{sum_of_squares} - {mean} * ({total} + {residual})"
    squared_deviations = (
        f"greatest(double({centered_squares}) - pow({residual}, 2) / {count}, 0D)"
    )
    return f"if({count} > 0, {_DISPERSION_SQL[function].format(squares=squared_deviations, count=count)}, NULL)"


def _signed_term_sql(alias: str, window: TimeWindow) -> str:
    return f"CASE _days WHEN 0 THEN {alias} WHEN {window.days} THEN -{alias} END"
