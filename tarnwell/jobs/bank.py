"""Bank entities, datasets, standard features and default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.exports.metadata import CatalogLayout
from tarnwell.operators.latest import latest_rows
from tarnwell.plans.build import FeatureGroup, Stages
from tarnwell.plans.steps import FileDataset
from tarnwell.sources.files import read_files
from tarnwell.sources.lake import Lake
from tarnwell.store.catalog import FeatureCatalog
from tarnwell.store.features import FeatureStore

# Default as-of time, and default date range and time shift for label events.
AS_OF = "2022-01-01"
TARGETS_FROM = "2000-01-01"
TARGETS_TO = "2022-01-01"
TARGET_SHIFT = "-5d"

SESSION_GAP_MINUTES = 30

ACCOUNT = Entity("account", "account_id")
MERCHANT = Entity("merchant", "merchant_id")
VISITOR = Entity("visitor", "visitor_id", "string")
ENTITIES = {entity.name: entity for entity in (ACCOUNT, MERCHANT, VISITOR)}

PAYMENTS = Feature(
    "payments_{time_window}",
    "Card payments over the past {time_window}",
    Aggregate("count"),
    fill=0,
    category="totals",
)
SPEND = Feature(
    "spend_{time_window}",
    "Card spend in cents over the past {time_window}",
    Aggregate("sum", "amount"),
    fill=0,
    category="totals",
    tags=("money",),
)
DECLINED = Feature(
    "declined_{time_window}",
    "Declined card payments over the past {time_window}",
    Aggregate("count", where="status = 'declined'"),
    fill=0,
    category="failures",
)
VISITS = Feature(
    "visits_{time_window}",
    "Web visits over the past {time_window}",
    Aggregate("count"),
    fill=0,
    category="browsing",
)

CATALOG_LAYOUT = CatalogLayout(
    parents={
        "finance": ("balances", "credit", "settlement"),
        "engagement": ("logins", "support", "browsing"),
    }
)

SCHEMAS = {
    "card_payments": """
        payment_id bigint, account_id bigint, event_time timestamp_ntz, arrived_at timestamp_ntz,
        amount int, merchant_id bigint, category string, channel string, status string,
        note string""",
    "web_visits": """
        visit_id bigint, visitor_id string, account_id bigint, event_time timestamp_ntz,
        arrived_at timestamp_ntz, event_type string, url string, dwell_ms int,
        device struct<kind: string, os: string>, tags array<string>""",
    "payment_csv": "line_id bigint, file_name string, line string",
    "visit_json": "line_id bigint, file_name string, line string",
    "accounts": """
        account_id bigint, opened_on date, segment string, birth_year int,
        credit_limit decimal(12, 2), email string, consent boolean,
        address struct<city: string, postcode: string>, products array<string>""",
    "account_updates": """
        update_id bigint, account_id bigint, changed_at timestamp_ntz, arrived_at timestamp_ntz,
        segment string, credit_limit decimal(12, 2), consent boolean""",
    "account_targets": "account_id bigint, timestamp timestamp_ntz, target_id string",
    "target_dictionary": "target_id string, description string",
    "feature_catalog": """
        entity string, feature string, description string, feature_template string,
        category string, time_window string, dtype string, fill_value string, tags array<string>""",
    "feature_specs": """
        entity string, feature_template string, description_template string, category string,
        agg_kind string, input_column string, filter_column string, filter_value string,
        fill_value string, tags array<string>""",
    "export_requests": "export_name string, config string",
}


def source(data_dir: str, name: str) -> FileDataset:
    """Return a dataset definition. The schema is inferred from the files if it is not in ``SCHEMAS``."""
    return FileDataset("parquet", f"{data_dir}/{name}.parquet", SCHEMAS.get(name))


def load_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dataset = source(data_dir, name)
    return read_files(spark, dataset.file_format, dataset.path, dataset.schema)


def current_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments by ID, keeping the latest version by arrival time."""
    return latest_rows(payments, ["payment_id"], ["arrived_at"])


def build_payment_stages(payments: DataFrame) -> Stages:
    """Return the standard build stages, which compute payment count and spend per window."""
    return {
        "payments": [FeatureGroup.windowed(payments, "event_time", [PAYMENTS, SPEND])]
    }


def get_or_seed_store(lake: Lake, data_dir: str, grain: str = "month") -> FeatureStore:
    """Return the account feature store, seeding it from other teams' monthly snapshots if missing."""
    store = FeatureStore(lake, ACCOUNT, grain)
    store.table.write(load_dataset(lake.spark, data_dir, "stored_features"), "ignore")
    return store


def get_or_seed_catalog(lake: Lake, data_dir: str) -> FeatureCatalog:
    """Return the feature catalog, seeding it from other teams' entries if missing."""
    catalog = FeatureCatalog(lake)
    catalog.table.write(load_dataset(lake.spark, data_dir, "feature_catalog"), "ignore")
    return catalog
