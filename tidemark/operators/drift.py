"""What change messages really carry, against what their tables declare.

Undeclared fields are dropped when a message is decoded, and missing ones become NULL.
Neither leaves a trace in the raw tables, so a change of the source's schema shows here
first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decode import META_FIELDS, parse_object
from tidemark.specs import SHOP_TABLES, TableSpec

MISSING = "missing"
# Kinds by the type names that schema_of_variant reports; all others are numbers.
_KINDS = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def declared_fields(topic: Column, specs: tuple[TableSpec, ...] = SHOP_TABLES) -> Column:
    """Names that the topic's table declares; none for other topics."""
    out = F.array().cast("array<string>")
    for spec in specs:
        names = F.array(*[F.lit(name) for name in (*spec.column_names, *META_FIELDS)])
        out = F.when(topic == spec.topic, names).otherwise(out)
    return out


def _kind(entry: Column, text: Column) -> Column:
    """Kind of a field. Integers beyond 64 bits are stored like decimals, so the digits
    in the message's text tell them apart."""
    stored = F.schema_of_variant(entry["value"])
    written = F.filter(
        F.map_entries(F.from_json(text, "map<string,string>")), lambda other: other["key"] == entry["key"]
    )
    is_whole = F.element_at(written, -1)["value"].rlike(r"^-?[0-9]+\z")
    out = F.when(is_whole, F.lit("integer")).otherwise(F.lit("decimal"))
    for prefix in ("OBJECT", "ARRAY"):
        out = F.when(stored.startswith(prefix), F.lit(prefix.lower())).otherwise(out)
    for name, kind in _KINDS.items():
        out = F.when(stored == name, F.lit(kind)).otherwise(out)
    return F.when(stored.isNull(), F.lit("null")).otherwise(out)


def schema_drift(messages: DataFrame, specs: tuple[TableSpec, ...] = SHOP_TABLES) -> DataFrame:
    """Per topic, field and kind of value: whether the field is declared, the number of
    messages, and the first and last broker time.

    Messages whose value is no JSON object don't count, copies of a message count once.
    The kind ``missing`` stands for messages that lack a declared field. Messages are
    counted by their whole set of fields first, as few sets differ, and only those counts
    are spread over the single fields."""
    declared = declared_fields(F.col("topic"), specs)
    parsed = messages.select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("_text"),
        F.inline(F.array(F.struct(parse_object(F.col("value")).alias("_v")))),
    ).where(F.col("_v").isNotNull())
    entries = F.map_entries(F.try_variant_get("_v", "$", "map<string,variant>"))
    present = F.transform(
        entries, lambda e: F.struct(e["key"].alias("field"), _kind(e, F.col("_text")).alias("kind"))
    )
    absent = F.transform(
        F.array_except(declared, F.transform(entries, lambda e: e["key"])),
        lambda name: F.struct(name.alias("field"), F.lit(MISSING).alias("kind")),
    )
    shapes = parsed.select(
        "topic", "partition", "offset", "timestamp", F.array_sort(F.concat(present, absent)).alias("_shape")
    ).dropDuplicates(["topic", "partition", "offset"])
    counted = shapes.groupBy("topic", "_shape").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return (
        counted.select("topic", F.inline("_shape"), "messages", "first_seen", "last_seen")
        .groupBy("topic", "field", "kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "topic", "field", "kind", F.array_contains(declared, F.col("field")).alias("declared"),
            "messages", "first_seen", "last_seen",
        )
    )
