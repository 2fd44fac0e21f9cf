"""Shared parameters and loaders of the packaged jobs.

Each packaged job takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs from ``data_dir`` and returns a DataFrame. The defaults below
fix a clock inside the captured span so that every job is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ensure_session, new_run_dir
from tidemark.sources.tables import materialize, read_table

# Default clock of the live views and monitors: midday on the last captured day.
AS_OF = dt.datetime(2026, 12, 31, 12, 0, 0)
# Default decode time, used as ingest time and as the last-resort source time.
DECODE_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
# Default live period.
PERIOD = "30d"
# Default commit cut-off splitting the order log into built state and new changes.
CUTOFF = dt.datetime(2026, 6, 30, 23, 59, 59)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_session(spark)
    return read_table(spark, data_dir, name)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and return its scan."""
    return materialize(df, new_run_dir(df.sparkSession, name))
