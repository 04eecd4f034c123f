"""Lake tables and point-in-time features on Apache Spark."""

from tarnwell.definitions import Aggregate, Entity, Feature
from tarnwell.functions.times import Calendar
from tarnwell.plans.as_of import Backfill, BeforeTargets, Snapshot
from tarnwell.plans.steps import FileDataset, TableDataset, transformation
from tarnwell.session import build_session
from tarnwell.sources.files import read_files, write_files
from tarnwell.sources.lake import Lake
from tarnwell.sources.partitions import by_column, by_day, by_hash, by_month, by_year
from tarnwell.sources.schema import TableSchema
from tarnwell.sources.tables import Table
from tarnwell.store.catalog import FeatureCatalog, Search
from tarnwell.store.features import FeatureStore
from tarnwell.store.targets import TargetStore

__all__ = [
    "Aggregate",
    "Backfill",
    "BeforeTargets",
    "Calendar",
    "Entity",
    "Feature",
    "FeatureCatalog",
    "FeatureStore",
    "FileDataset",
    "Lake",
    "Search",
    "Snapshot",
    "Table",
    "TableDataset",
    "TableSchema",
    "TargetStore",
    "build_session",
    "by_column",
    "by_day",
    "by_hash",
    "by_month",
    "by_year",
    "read_files",
    "transformation",
    "write_files",
]
