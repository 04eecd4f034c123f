"""Jobs that ingest raw files from the second card processor and the mobile app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnwell.functions.times import DEFAULT_WINDOWS, Windows
from tarnwell.jobs.bank import ACCOUNT, AS_OF, load_dataset, build_payment_stages
from tarnwell.plans.as_of import Snapshot
from tarnwell.plans.build import build_features
from tarnwell.plans.ingest import (
    load_csv_lines,
    load_json_lines,
    get_quarantine_table,
    write_quarantine,
)
from tarnwell.sources.lake import Lake
from tarnwell.sources.landing import land_lines, parse_csv_lines
from tarnwell.sources.schema import TableSchema
from tarnwell.store.features import FeatureStore

PROCESSOR_TABLE = "silver.processor_payments"
PROCESSOR_PAYMENT_SCHEMA = TableSchema(
    """payment_id bigint NOT NULL, account_id bigint NOT NULL, event_time timestamp_ntz NOT NULL,
    amount int, category string, note string"""
)
APP_VISIT_SCHEMA = TableSchema(
    """visit_id bigint NOT NULL, visitor_id string NOT NULL, account_id bigint,
    event_time timestamp_ntz NOT NULL, event_type string, dwell_ms int, campaign string,
    device struct<kind: string, os: string>, tags array<string>"""
)


def ingest_payment_csv(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Load the processor's CSV files into a deduplicated table and quarantine invalid lines.

    A valid line has six correctly typed fields, with a non-null payment id, account id and event time.
    Exact duplicates are dropped, so reloading the same files is idempotent. Returns the table.
    """
    lake = lake or Lake.sandbox(spark)
    lines = _land_dataset(lake, data_dir, "payment_csv")
    return load_csv_lines(lake, PROCESSOR_TABLE, lines, PROCESSOR_PAYMENT_SCHEMA).read()


def ingest_csv_quarantine(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Quarantine each invalid CSV line with its source file and reason so the sender can fix it.

    The reason is the first failed check among ``field_count``, ``bad_value`` and ``missing_required``.
    Returns the quarantine table, which preserves the raw text and duplicate lines.
    """
    lake = lake or Lake.sandbox(spark)
    quarantine = get_quarantine_table(lake, PROCESSOR_TABLE)
    write_quarantine(
        quarantine,
        parse_csv_lines(
            _land_dataset(lake, data_dir, "payment_csv"), PROCESSOR_PAYMENT_SCHEMA
        ),
    )
    return quarantine.read()


def ingest_visit_json(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Load the app's nested JSON files into a flat, typed table and quarantine invalid lines.

    A valid line is a single JSON object that matches the schema's types and has a visit id, visitor id
    and event time. Unknown fields are ignored. Returns one row per valid line.
    """
    lake = lake or Lake.sandbox(spark)
    lines = _land_dataset(lake, data_dir, "visit_json")
    table = load_json_lines(
        lake, "silver.app_visits", lines, APP_VISIT_SCHEMA, _flatten_device
    )
    return table.read().drop("file_name")


def raw_files_to_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    as_of: str = AS_OF,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Ingest the processor's raw files, then build, store and register payment features.

    Features are computed from the cleaned table, so rejected and duplicate lines do not affect them.
    Returns the contents of the feature store.
    """
    lake = lake or Lake.sandbox(spark)
    clean_payments = ingest_payment_csv(spark, data_dir, lake=lake)
    store = FeatureStore(lake, ACCOUNT)
    build_features(
        store, build_payment_stages(clean_payments), Snapshot(as_of), windows
    )
    return store.read()


def _land_dataset(lake: Lake, data_dir: str, name: str) -> DataFrame:
    return land_lines(
        load_dataset(lake.spark, data_dir, name), lake.path("landing", name)
    )


def _flatten_device(visits: DataFrame) -> DataFrame:
    flattened = {"device": ["device.kind AS device_kind", "device.os AS device_os"]}
    return visits.selectExpr(
        *(expr for name in visits.columns for expr in flattened.get(name, [name]))
    )
