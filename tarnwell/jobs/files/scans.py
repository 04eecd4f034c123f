"""File scans that use partition pruning or schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tarnwell.functions.times import in_range, month_start, parse_instant
from tarnwell.jobs.bank import AS_OF, load_dataset
from tarnwell.sources.files import read_files, write_files
from tarnwell.sources.lake import Lake
from tarnwell.sources.landing import count_json_fields, land_lines


def read_parquet_range(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    start: str = "2021-10-03",
    end: str = AS_OF,
) -> DataFrame:
    """Write payments partitioned by month, then aggregate a date range using partition pruning.

    Returns the payment count and total spend per date and channel in ``[start, end)``. Rows with a
    null channel form their own group.
    """
    path = (lake or Lake.sandbox(spark)).path("history", "card_payments")
    event_time = col("event_time")
    history = load_dataset(spark, data_dir, "card_payments").withColumn(
        "month", month_start(event_time)
    )
    write_files(history, "parquet", path, "overwrite", partition_by=["month"])

    partition_filter = in_range(
        col("month"), parse_instant(start).date().replace(day=1), end
    )
    return (
        read_files(spark, "parquet", path, history.schema)
        .filter(partition_filter & in_range(event_time, start, end))
        .groupBy(event_time.cast("date").alias("event_date"), "channel")
        .agg(count("*").alias("payments"), expr("nvl(sum(amount), 0) AS spend"))
    )


def read_csv_inferred(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write orders as gzipped, semicolon-delimited CSV and read them back with schema inference.

    This mirrors the first read of a partner's files: column names come from the headers and types are
    inferred from the values. Returns the orders as read, with no loss of numeric or timestamp precision.
    """
    path = (lake or Lake.sandbox(spark)).path("exchange", "orders")
    orders = load_dataset(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"
    )
    non_null_counts = orders.agg(
        *(count(name).alias(name) for name in orders.columns)
    ).first()
    # Gzip files are not splittable, so write enough of them to use every core on read.
    rows_per_file = (
        non_null_counts.o_orderkey // max(2, spark.sparkContext.defaultParallelism) + 1
    )
    write_files(
        orders,
        "csv",
        path,
        "overwrite",
        sep=";",
        compression="gzip",
        maxRecordsPerFile=rows_per_file,
    )
    inferred = read_files(spark, "csv", path, sep=";", inferSchema=True)
    # Schema inference picks the narrowest integer type that fits, and string for all-null columns.
    casts = {
        name: "bigint" for name, data_type in inferred.dtypes if data_type == "int"
    }
    casts |= {
        name: data_type
        for name, data_type in orders.dtypes
        if not non_null_counts[name]
    }
    return inferred.withColumns(
        {name: col(name).cast(data_type) for name, data_type in casts.items()}
    )


def read_json_inferred(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Profile the evolving schema of the app's JSON files, including rare and newly added fields.

    Use this to decide what an explicit schema should contain. Returns each top-level field with its
    non-null count. Lines that are not a single complete JSON object are ignored.
    """
    path = (lake or Lake.sandbox(spark)).path("landing", "visit_json")
    return count_json_fields(
        land_lines(load_dataset(spark, data_dir, "visit_json"), path)
    )
