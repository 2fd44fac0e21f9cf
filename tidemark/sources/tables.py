"""Reading and writing the three layers: raw change logs, cleaned state, metrics.

Tables live as Parquet under a data folder, one ``<name>.parquet`` path per
table (a file or a folder of part files). Raw tables written by the ingest job
are partitioned by ``_source_ts_day`` so that day-range scans prune partitions.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.specs import DAY_COLUMN, SHOP_TABLES, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table by name (raw, cleaned, metric or message table)."""
    return spark.read.parquet(table_path(data_dir, name))


def with_source_day(raw: DataFrame) -> DataFrame:
    """Add the raw tables' partition column, the UTC date of ``_source_ts``."""
    return raw.withColumn(DAY_COLUMN, F.to_date("_source_ts"))


def raw_day_range(raw: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows whose source day lies in [first_day, last_day], with the day column.

    On a table partitioned by ``_source_ts_day`` the filter is a partition
    filter and prunes folders; on an unpartitioned table it is a pushed-down
    range filter on ``_source_ts`` (row groups are skipped by their statistics).
    """
    start = F.lit(dt.datetime.combine(first_day, dt.time())).cast("timestamp_ntz")
    stop = F.lit(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())).cast(
        "timestamp_ntz"
    )
    if DAY_COLUMN in raw.columns:
        return raw.where(F.col(DAY_COLUMN).between(F.lit(first_day), F.lit(last_day)))
    in_range = raw.where((F.col("_source_ts") >= start) & (F.col("_source_ts") < stop))
    return with_source_day(in_range)


def create_raw_tables(
    spark: SparkSession,
    namespace: str,
    location: str,
    specs: tuple[TableSpec, ...] = SHOP_TABLES,
) -> list[str]:
    """Create the namespace and one day-partitioned Parquet raw table per spec.

    Safe to repeat: existing tables are left alone. Returns the qualified names.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}/_catalog'"
    )
    names = []
    for spec in specs:
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in spec.partitioned_schema().fields
        )
        name = f"{namespace}.{spec.raw_table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({DAY_COLUMN}) LOCATION '{location.rstrip('/')}/{spec.raw_table}'"
        )
        names.append(name)
    return names


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace a cleaned or metric table in full and return a scan of it.

    The returned scan reads the written files, so downstream steps start from
    stored data rather than recomputing the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a result as standard CSV with a header; NULL is an empty field.

    ``single_file`` writes one part file, which is what a user downloads; it
    routes the rows through one task, so use it for reports and chart series
    (one row per day, status or city), and ``single_file=False`` for anything
    that grows with the data, which writes one part per partition instead."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` (schema and table) stand for the Parquet files under ``path``, in one
    step. Readers by name see the old files or the new ones, and the old ones stay."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def append_raw(changes: DataFrame, path: str) -> None:
    """Append decoded changes to a batch-written raw table, one atomic job,
    partitioned by source day; an empty batch writes nothing. (Tables fed by
    the streaming ingest must only be written by it: its commit log decides
    which files exist.)"""
    if changes.isEmpty():
        return
    out = changes if DAY_COLUMN in changes.columns else with_source_day(changes)
    out.write.mode("append").partitionBy(DAY_COLUMN).parquet(path)


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ad-hoc Spark SQL over the given tables, registered as temp views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def collect_with_limit(df: DataFrame, seconds: float) -> list:
    """Collect a (small) ad-hoc result, cancelling its Spark jobs when they run
    longer than ``seconds``; raises when cancelled. The jobs run in a job group
    of their own (set on the calling thread), which a timer cancels."""
    sc = df.sparkSession.sparkContext
    group = f"tidemark-sql-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "ad-hoc SQL with a time limit", interruptOnCancel=True)
    timer = threading.Timer(seconds, sc.cancelJobGroup, args=(group,))
    timer.start()
    try:
        return df.collect()
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
        sc.setLocalProperty("spark.job.interruptOnCancel", None)
