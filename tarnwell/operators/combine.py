"""Feature group merges, upserts and snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from tarnwell.definitions import Entity, validate_unique_names
from tarnwell.functions.sql import quote


def merge_feature_groups(groups: Sequence[DataFrame], entity: Entity) -> DataFrame:
    """Merge feature groups into one wide row per key, with nulls where a group lacks the key.

    A union followed by an aggregation needs one shuffle for any number of groups, whereas chained
    full outer joins add one per group. Feature names shared by two groups are rejected, and the
    job fails if a group contains duplicate keys.
    """
    feature_names = [
        name for group in groups for name in group.columns if name not in entity.key
    ]
    validate_unique_names(feature_names)
    if len(groups) == 1:
        return groups[0]
    tagged = (
        group.withColumn("_group", lit(index)) for index, group in enumerate(groups)
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    aggregates = (
        expr(f"any_value({quote(name)}, true) AS {quote(name)}")
        for name in feature_names
    )
    group_counts_sql = ", ".join(
        f"count_if(_group = {index})" for index in range(len(groups))
    )
    return (
        unioned.groupBy(*entity.key)
        .agg(expr(f"greatest({group_counts_sql}) AS _most"), *aggregates)
        .filter(
            "assert_true(_most = 1, 'a feature group holds a key more than once') IS NULL"
        )
        .drop("_most")
    )


def merge_cells(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, updating only the incoming columns.

    For matching keys, incoming values overwrite stored ones, even when null. Other values are
    preserved, new keys and columns are added, and values that were never computed are null.
    """

    def value_sql(name: str) -> str:
        old = f"old.{quote(name)}"
        new = f"new.{quote(name)}"
        if name not in incoming_columns:
            return old
        return f"if(_incoming, {new}, {old})" if name in stored_columns else new

    stored_columns = stored.columns
    incoming_columns = incoming.columns
    value_columns = [
        name
        for name in dict.fromkeys(stored_columns + incoming_columns)
        if name not in key
    ]
    flagged = incoming.withColumn("_incoming", lit(True))
    joined = stored.alias("old").join(flagged.alias("new"), list(key), "full")
    return joined.selectExpr(
        *map(quote, key),
        *(f"{value_sql(name)} AS {quote(name)}" for name in value_columns),
    )


def merge_few_cells(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert like ``merge_cells``, but merge only the stored rows that match an incoming key.

    The rest pass through an anti-join, which needs no shuffle as long as the incoming keys are
    small enough to broadcast.
    """
    matched, unmatched = (
        stored.join(incoming, list(key), how) for how in ("left_semi", "left_anti")
    )
    has_all_columns = set(incoming.columns) >= set(stored.columns)
    merged = incoming if has_all_columns else merge_cells(matched, incoming, key)
    return unmatched.unionByName(merged, allowMissingColumns=True)


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between two snapshots, with ``change_kind`` and the new values.

    ``change_kind`` is ``added``, ``removed`` or ``changed``. The comparison is null-safe.
    """
    values = struct(*map(quote, value_columns))
    joined = old.select(key, values.alias("_old")).join(
        new.select(key, values.alias("_new")), key, "full"
    )
    kind_sql = "CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' ELSE 'changed' END"
    changes = joined.filter("NOT _old <=> _new")
    return changes.selectExpr(quote(key), f"{kind_sql} AS change_kind", "_new.*")
