"""Pipeline monitors over the raw layer: staleness, commits and change volume."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def millis_between(start: Column, end: Column) -> Column:
    """end - start in whole milliseconds, fractions dropped towards zero."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - micros % 1000) / 1000).cast("bigint")


def landing_lag(orders_raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: milliseconds from the newest landed source commit to as_of;
    NULL when the log is empty."""
    return orders_raw.agg(F.max("_source_ts").alias("_newest")).select(
        millis_between(F.col("_newest"), _ts(as_of)).alias("lag_ms")
    )


def commit_count(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row: total append commits, counting the distinct commit times of each
    readable raw table; NULL when no table is given."""
    per_table = [
        df.agg(F.count_distinct("_ingested_at").alias("commits")) for df in raw_tables.values()
    ]
    if not per_table:
        return _one_row_null("commits")
    union = reduce(DataFrame.unionByName, per_table)
    return union.agg(F.sum("commits").cast("bigint").alias("commits"))


def _one_row_null(name: str) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.lit(None).cast("bigint").alias(name))


def change_volume_by_day(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table, UTC source day and operation: changes, deletes and
    distinct non-NULL keys."""
    parts = [
        df.groupBy(F.lit(name).alias("raw_table"), F.to_date("_source_ts").alias("day"), F.col("_op").alias("op"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("_deleted")).alias("deleted"),
            F.count_distinct("id").alias("distinct_keys"),
        )
        for name, df in raw_tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def replay_duplicates_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: all rows, distinct rows, and distinct changes (rows
    distinct over every column except the commit time). NULLs compare equal.

    One aggregation per table: rows are grouped by every column except the
    commit time, so a group is one distinct change and its distinct commit
    times are its distinct rows; copies collapse in the partial aggregation
    before the single shuffle."""
    parts = []
    for name, df in raw_tables.items():
        change_columns = [c for c in df.columns if c != "_ingested_at"]
        commit = F.col("_ingested_at")
        groups = df.groupBy(*change_columns).agg(
            F.count(F.lit(1)).alias("_n"),
            (F.count_distinct(commit) + F.max(F.when(commit.isNull(), 1).otherwise(0))).alias("_d"),
        )
        parts.append(
            groups.agg(
                F.lit(name).alias("raw_table"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_changes"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def source_freshness(
    raw_tables: dict[str, DataFrame],
    as_of: dt.datetime,
    warn_after: dt.timedelta = dt.timedelta(hours=1),
    error_after: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """Per raw table: newest source commit time, its age at as_of in seconds,
    and 'pass', 'warn' or 'error'; an empty table is an error."""
    parts = []
    for name, df in raw_tables.items():
        newest = df.agg(F.max("_source_ts").alias("max_loaded_at"))
        age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), _ts(as_of)) / F.lit(1e6)
        parts.append(
            newest.select(F.lit(name).alias("table"), "max_loaded_at", age.alias("age_seconds"))
        )
    out = reduce(DataFrame.unionByName, parts)
    age = F.col("age_seconds")
    return out.withColumn(
        "status",
        F.when(age.isNull() | (age > error_after.total_seconds()), F.lit("error"))
        .when(age > warn_after.total_seconds(), F.lit("warn"))
        .otherwise(F.lit("pass")),
    )


def late_change_report(
    raw_tables: dict[str, DataFrame], late_after: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Per raw table and UTC source day: changes, changes that landed more than
    ``late_after`` after their source commit, and the mean and largest landing
    delay in seconds (commit time minus source time)."""
    parts = []
    for name, df in raw_tables.items():
        delay = F.timestamp_diff("MICROSECOND", F.col("_source_ts"), F.col("_ingested_at")) / F.lit(1e6)
        parts.append(
            df.groupBy(F.lit(name).alias("raw_table"), F.to_date("_source_ts").alias("day")).agg(
                F.count(F.lit(1)).alias("changes"),
                F.count_if(delay > late_after.total_seconds()).alias("late_changes"),
                F.avg(delay).alias("avg_delay_seconds"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def key_skew_report(
    columns: dict[str, tuple[DataFrame, list[str]]], top: int = 5
) -> DataFrame:
    """For each (table, key column): the ``top`` most frequent non-NULL keys,
    their row counts and share of the table's rows. Counts are partial
    aggregates, so the hottest key itself costs nothing extra; the ranking is
    a per-column top-k over one row per distinct key."""
    parts = []
    for table, (df, keys) in columns.items():
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        for key in keys:
            counts = (
                df.where(F.col(key).isNotNull())
                .groupBy(F.col(key).cast("string").alias("key"))
                .agg(F.count(F.lit(1)).alias("rows"))
            )
            rank = Window.orderBy(F.col("rows").desc(), F.col("key").asc())
            # The window runs over the top rows only (a take-ordered limit first).
            top_rows = counts.orderBy(F.col("rows").desc(), F.col("key").asc()).limit(top)
            parts.append(
                top_rows.crossJoin(total).select(
                    F.lit(table).alias("table"),
                    F.lit(key).alias("column"),
                    F.row_number().over(rank).alias("rank"),
                    "key",
                    "rows",
                    (F.col("rows") / F.col("_total")).alias("share"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def health_stats(
    lag: DataFrame, counters: DataFrame, commits: DataFrame, report: DataFrame | None = None
) -> DataFrame:
    """One row joining the one-row monitors and the last build's outcome."""
    row = lag.crossJoin(counters).crossJoin(commits.withColumnRenamed("commits", "commit_count"))
    if report is None:
        return row.select(
            "*",
            F.lit(None).cast("string").alias("last_build_status"),
            F.lit(None).cast("timestamp_ntz").alias("last_build_finished"),
        )
    run = report.where(F.col("kind") == "run").select(
        F.col("status").alias("last_build_status"),
        F.col("finished_at").alias("last_build_finished"),
    )
    return row.crossJoin(run.limit(1))
