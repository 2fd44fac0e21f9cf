"""Ad-hoc SQL over every layer by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.build import MODELS, model_frame
from tidemark.plans.common import load
from tidemark.session import new_run_dir
from tidemark.sources.tables import materialize, publish, table_path
from tidemark.specs import RAW_TABLES

SCHEMA = "shop"

# Revenue, customers and their landed changes per city: one question to all layers.
# Changes are counted per customer first, so a busy customer is one row in the join.
CITY_ACTIVITY_SQL = """
SELECT r.city, r.revenue_usd, coalesce(c.customers, 0) AS customers, coalesce(c.changes, 0) AS changes
FROM revenue_by_city r
LEFT JOIN (
  SELECT p.city, count(*) AS customers, CAST(coalesce(sum(n.changes), 0) AS BIGINT) AS changes
  FROM customers p
  LEFT JOIN (SELECT id, count(*) AS changes FROM customers_raw GROUP BY id) n ON n.id = p.id
  GROUP BY p.city
) c ON c.city = r.city
"""


def register_layers(spark: SparkSession, data_dir: str) -> None:
    """Make the raw, cleaned and metric tables available in the schema ``shop``.

    Cleaned and metric tables are built and stored; the schema holds views of the stored
    files, which every call replaces. Tables that the schema already holds, such as raw
    tables that the ingest registered, stay as they are."""
    paths = {name: table_path(data_dir, name) for name in RAW_TABLES}
    built: dict[str, DataFrame] = {}
    for name, _ in MODELS:
        paths[name] = new_run_dir(spark, f"layer-{name}")
        built[name] = materialize(model_frame(name, spark, data_dir, built), paths[name])
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA}")
    own = {t.name for t in spark.catalog.listTables(SCHEMA) if t.tableType not in ("VIEW", "TEMPORARY")}
    for name, path in paths.items():
        if name not in own:
            publish(spark, f"{SCHEMA}.{name}", path)


def run_sql(spark: SparkSession, data_dir: str, sql: str = CITY_ACTIVITY_SQL) -> DataFrame:
    """The result of one SQL statement over the layers, by default activity per city."""
    load(spark, data_dir, RAW_TABLES[0])
    register_layers(spark, data_dir)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(SCHEMA)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
