"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_session, new_run_dir
from tidemark.sources.tables import read_table


# Rows that a Python worker receives at once; texts can be long.
ROWS_AT_ONCE = 1000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))
    return read_table(spark, data_dir, name)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Cuts the lineage, so a lost executor never repeats the work before it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_fold(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its key written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def number_rows(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    name: str,
    buckets: int = 256,
) -> DataFrame:
    """Number the rows of every group 0, 1, 2, ... without gaps, as column ``name``.

    Each group is split into ``buckets`` by a hash of the first order column. Rows
    are numbered inside their bucket, and the buckets' row counts give each bucket
    its first number, so no task ever holds a whole group. ``df`` is evaluated
    twice, once for no more than the groups and the first order column. Groups
    must not be null.
    """
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)).cast("int"))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order)
    numbered = hashed.withColumn("_place", F.row_number().over(inside) - 1)
    return numbered.join(starts, keys).select(
        *df.columns, (F.col("_start") + F.col("_place")).cast("long").alias(name)
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, regrouped so that every yielded frame is one group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, stop in pairwise(cuts):
            if start == stop:
                continue
            if held and held[0][key].iloc[0] != keys[start]:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(batch.iloc[start:stop])
    if held:
        yield pd.concat(held, ignore_index=True)
