"""Build Spark sessions for the CLI, and clone sessions with config overrides."""

from __future__ import annotations

from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even if an aggregation on the same key then needs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk so that it is not limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing a Python call site per column dominates planning time for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build compiles more than the default 100 classes, so reruns would always miss the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_session_cache: WeakKeyDictionary[SparkSession, dict[tuple, SparkSession]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in UTC with adaptive execution. Cluster sizing is left to the launcher."""
    builder = SparkSession.builder.appName("tarnwell").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, without affecting concurrent jobs on the original.

    Executors recompile code and start new Python workers for every session, so a clone is cached
    and reused while the original's config is unchanged. Callers must not modify it.
    """
    clones = _session_cache.setdefault(spark, {})
    cache_key = (
        spark._jsparkSession.conf().getAll().toString(),
        *sorted(settings.items()),
    )
    if cache_key not in clones:
        clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        for key, value in settings.items():
            clone.conf.set(key, value)
        clones[cache_key] = clone
    return clones[cache_key]


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame so that another session in the same application plans and executes it."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )
