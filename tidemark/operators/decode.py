"""Decoding broker messages into raw change rows.

Messages arrive with the broker source's columns (``key, value, topic,
partition, offset, timestamp``). Every step here is a column expression, so it
runs inside whole-stage code generation and works unchanged on batch and
streaming DataFrames. Values are parsed once into Spark's binary VARIANT form;
field types are checked on the variant before anything is extracted, because a
plain cast would quietly turn ``1.9`` or ``true`` into an integer.

Each message gets a status, decided in this order:

1. ``unmapped_topic``: the topic is not one of the declared tables' topics
   (rejected even when the value is NULL);
2. ``tombstone``: a NULL value on a mapped topic, skipped and never stored;
3. ``bad_json``: empty, not UTF-8, not JSON, or not a JSON object;
4. ``bad_timestamp``: a declared time field that is neither a number of
   microseconds nor ISO-8601 text, or capture times that are not integers;
5. ``bad_lsn``: an LSN that is neither an integer nor a signed digit string;
6. ``bad_type``: a declared integer or text field, or the operation code,
   holding a value of another JSON type;
7. ``accepted``: everything else, including ``{}``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import times
from tidemark.specs import DAY_COLUMN, LONG, SHOP_TABLES, TEXT, TIME, TableSpec

ACCEPTED = "accepted"
TOMBSTONE = "tombstone"
UNMAPPED = "unmapped_topic"
BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"
BAD_LSN = "bad_lsn"
BAD_TYPE = "bad_type"

# Capture fields that the change connector adds to every row image.
META_FIELDS = ("__op", "__ts_ms", "__source_ts_ms", "__source_lsn", "__deleted")

# Type names that schema_of_variant reports for JSON values.
_INTEGER = "BIGINT"
_STRING = "STRING"
_NULL = "VOID"

_DIGITS = r"^[+-]?[0-9]+\z"

# Text that a lenient decoder reads as an integer.
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?\z"


def raw_table_of(topic: Column, specs: tuple[TableSpec, ...] = SHOP_TABLES) -> Column:
    """The raw table a topic lands in; exact, case-sensitive match, else NULL."""
    out = F.lit(None).cast("string")
    for spec in reversed(specs):
        out = F.when(topic == spec.topic, F.lit(spec.raw_table)).otherwise(out)
    return out


def route_by_topic(messages: DataFrame, specs: tuple[TableSpec, ...] = SHOP_TABLES) -> DataFrame:
    """topic, partition, offset and the raw table each message lands in."""
    return messages.select(
        "topic", "partition", "offset", raw_table_of(F.col("topic"), specs).alias("raw_table")
    )


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Messages with a value; an empty (zero-byte) value is not a tombstone."""
    return messages.where(F.col("value").isNotNull())


def parse_object(value: Column) -> Column:
    """The message value as a VARIANT when it is UTF-8 text holding one JSON
    object, else NULL.

    The parser stops after the first value. To reject text behind it, the value is
    parsed as the first of two array elements. The second is the value's own MD5, which
    no value can hold itself. Of repeated keys the last one counts (a session setting,
    see ``ensure_session``)."""
    text = value.cast("string")
    core = F.btrim(text, F.lit(" \t\n\r"))
    looks_like_object = F.is_valid_utf8(text) & core.startswith("{") & core.endswith("}")
    end = F.md5(value)
    marked = F.concat(F.lit("["), text, F.lit(', "'), end, F.lit('"]'))
    parsed = F.when(looks_like_object, F.try_parse_json(marked))
    alone = F.try_variant_get(parsed, "$[1]", "string") == end
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def _field_names(specs: tuple[TableSpec, ...]) -> list[str]:
    names: list[str] = []
    for spec in specs:
        for name in spec.column_names:
            if name not in names:
                names.append(name)
    return names + list(META_FIELDS)


def _fields_type(specs: tuple[TableSpec, ...]) -> str:
    return "struct<" + ", ".join(f"`{n}`: variant" for n in _field_names(specs)) + ">"


def _kind_col(name: str) -> str:
    return f"_k{name}"


def _kind(name: str) -> Column:
    """JSON type of a field: SQL NULL when missing, 'VOID' for JSON null."""
    return F.col(_kind_col(name))


def _field(name: str) -> Column:
    return F.col("_f").getField(name)


def _present(name: str) -> Column:
    """Present in the object and not JSON null."""
    return _kind(name).isNotNull() & (_kind(name) != _NULL)


def _is_number(name: str) -> Column:
    kind = _kind(name)
    return (kind == _INTEGER) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _as_bigint(field: Column) -> Column:
    return F.try_variant_get(field, "$", "bigint")


def _as_text(field: Column) -> Column:
    return F.try_variant_get(field, "$", "string")


def _text_col(name: str) -> str:
    return f"_s{name}"


def _int_col(name: str) -> str:
    return f"_i{name}"


def _num_col(name: str) -> str:
    return f"_n{name}"


def _extractions(time_fields: list[str]) -> list[Column]:
    """Each probed field read once, as text, integer or other number by its
    JSON type, so later expressions only refer to plain columns."""
    cols = []
    for name in time_fields + ["__source_lsn"]:
        cols.append(F.when(_kind(name) == _STRING, _as_text(_field(name))).alias(_text_col(name)))
    for name in time_fields + ["__ts_ms", "__source_ts_ms", "__source_lsn"]:
        cols.append(F.when(_kind(name) == _INTEGER, _as_bigint(_field(name))).alias(_int_col(name)))
    for name in time_fields:
        other_number = _is_number(name) & (_kind(name) != _INTEGER)
        cols.append(
            F.when(other_number, F.try_variant_get(_field(name), "$", "double")).alias(_num_col(name))
        )
    return cols


def _source_time(name: str) -> Column:
    """A declared time field: ISO-8601 text or epoch microseconds, to naive UTC."""
    micros = F.coalesce(F.col(_int_col(name)), F.col(_num_col(name)).cast("bigint"))
    return F.when(_is_number(name), times.from_epoch_us(micros)).when(
        _kind(name) == _STRING, times.iso_to_utc(F.col(_text_col(name)))
    )


def _epoch_ms(name: str) -> Column:
    value = F.col(_int_col(name))
    return F.when(times.epoch_ms_in_range(value), value)


def _lsn(name: str) -> Column:
    """The LSN from a JSON integer or a signed digit string."""
    text = F.col(_text_col(name))
    from_text = F.when(text.rlike(_DIGITS), text.try_cast("bigint"))
    return F.coalesce(F.col(_int_col(name)), from_text)


def _value_col(name: str) -> str:
    return f"_v{name}"


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & F.coalesce(c, F.lit(False))
    return out


def _reason(spec: TableSpec) -> Column:
    def ok_time(name: str) -> Column:
        return ~_present(name) | F.col(_value_col(name)).isNotNull()

    times_ok = [ok_time(c) for c, k in spec.columns if k == TIME]
    times_ok += [ok_time("__ts_ms"), ok_time("__source_ts_ms")]
    types_ok = [
        ~_present(c) | (_kind(c) == (_INTEGER if k == LONG else _STRING))
        for c, k in spec.columns
        if k in (LONG, TEXT)
    ]
    types_ok.append(~_present("__op") | (_kind("__op") == _STRING))
    return (
        F.when(~_all(times_ok), F.lit(BAD_TIMESTAMP))
        .when(~ok_time("__source_lsn"), F.lit(BAD_LSN))
        .when(~_all(types_ok), F.lit(BAD_TYPE))
        .otherwise(F.lit(ACCEPTED))
    )


def classify(messages: DataFrame, specs: tuple[TableSpec, ...] = SHOP_TABLES) -> DataFrame:
    """Add ``raw_table``, the parsed fields and the ``_status`` of each message.

    Work is staged in projections (parse, then each field's JSON type, then
    each field's typed value, then the status) so that every field is probed
    once and the generated code stays small."""
    names = _field_names(specs)
    time_fields = sorted({c for s in specs for c, k in s.columns if k == TIME})
    payload = parse_object(F.col("value"))
    parsed = _stage(
        messages,
        raw_table_of(F.col("topic"), specs).alias("raw_table"),
        F.try_variant_get(payload, "$", _fields_type(specs)).alias("_f"),
    )
    typed = parsed.select(
        "*",
        F.col("_f").isNotNull().alias("_is_object"),
        *[F.schema_of_variant(_field(n)).alias(_kind_col(n)) for n in names],
    )
    extracted = _stage(typed, *_extractions(time_fields))
    values = extracted.select(
        "*",
        *[_source_time(n).alias(_value_col(n)) for n in time_fields],
        _epoch_ms("__ts_ms").alias(_value_col("__ts_ms")),
        _epoch_ms("__source_ts_ms").alias(_value_col("__source_ts_ms")),
        _lsn("__source_lsn").alias(_value_col("__source_lsn")),
    )
    status = F.when(F.col("raw_table").isNull(), F.lit(UNMAPPED)).when(
        F.col("value").isNull(), F.lit(TOMBSTONE)
    ).when(~F.col("_is_object"), F.lit(BAD_JSON))
    for spec in specs:
        status = status.when(F.col("raw_table") == spec.raw_table, _reason(spec))
    return _stage(values, status.alias("_status"))


def _stage(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The columns are produced by a one-element generator, which the optimizer
    cannot merge with the projections and filters above it. Without this, a
    filter on a late stage (say, the status) is rewritten in terms of the raw
    value and repeats the JSON parse in every branch, which both wastes work
    and overflows the generated code."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def split_dead_letters(
    messages: DataFrame, specs: tuple[TableSpec, ...] = SHOP_TABLES
) -> DataFrame:
    """Rejected messages, untouched, with the first reason that applies."""
    return (
        classify(messages, specs)
        .where(~F.col("_status").isin(ACCEPTED, TOMBSTONE))
        .select("key", "value", "topic", "partition", "offset", F.col("_status").alias("reason"))
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason, with the first and last broker time."""
    return dead_letters.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _now(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp_ntz")


def _checked_text(name: str) -> Column:
    """A field's text, NULL for any other kind of value."""
    return F.when(_kind(name) == _STRING, _as_text(_field(name)))


def _lenient_integer(name: str) -> Column:
    """An integer, also from text like ``1234.00``; NULL for any other value."""
    text = _checked_text(name)
    number = F.when(text.rlike(_WHOLE_NUMBER), F.split_part(text, F.lit("."), F.lit(1)).try_cast("bigint"))
    return F.when(_kind(name) == _INTEGER, _as_bigint(_field(name))).otherwise(number)


def decoded_columns(
    spec: TableSpec, now: dt.datetime | Column | None = None, lenient: bool = False
) -> list[Column]:
    """Typed source columns and capture metadata of classified messages.

    Accepted messages hold nothing but values of the declared kinds. ``lenient`` also
    reads the others: a value that doesn't fit becomes NULL, or the integer that it
    spells out."""
    integer = _lenient_integer if lenient else lambda name: _as_bigint(_field(name))
    text = _checked_text if lenient else lambda name: _as_text(_field(name))
    readers = {LONG: integer, TEXT: text, TIME: lambda name: F.col(_value_col(name))}
    cols = [readers[kind](name).alias(name) for name, kind in spec.columns]
    op = text("__op")
    event_ts = times.from_epoch_ms(F.col(_value_col("__ts_ms")))
    source_ts = times.from_epoch_ms(F.col(_value_col("__source_ts_ms")))
    deleted_text = F.when(_kind("__deleted") == _STRING, _as_text(_field("__deleted")))
    clock = _now(now)
    cols += [
        op.alias("_op"),
        event_ts.alias("_event_ts"),
        F.coalesce(source_ts, event_ts, clock).alias("_source_ts"),
        F.col(_value_col("__source_lsn")).alias("_source_lsn"),
        (F.coalesce(deleted_text == "true", F.lit(False)) | F.coalesce(op == "d", F.lit(False))).alias(
            "_deleted"
        ),
        clock.alias("_ingested_at"),
    ]
    return cols


def decode_changes(
    classified: DataFrame, spec: TableSpec, now: dt.datetime | Column | None = None
) -> DataFrame:
    """Accepted messages of one table as typed raw rows with their message
    coordinates (topic, partition, offset) first."""
    accepted = classified.where(
        (F.col("raw_table") == spec.raw_table) & (F.col("_status") == ACCEPTED)
    )
    return accepted.select("topic", "partition", "offset", *decoded_columns(spec, now))


def decode_messages(
    messages: DataFrame, spec: TableSpec, now: dt.datetime | Column | None = None
) -> DataFrame:
    """Accepted messages of one table's topic as typed raw rows. The topic
    filter comes first (it reaches the scan), and only this table's fields are
    probed."""
    own = messages.where(F.col("topic") == spec.topic)
    return decode_changes(classify(own, (spec,)), spec, now)


def decode_leniently(
    messages: DataFrame, spec: TableSpec, now: dt.datetime | Column | None = None
) -> DataFrame:
    """Like ``decode_messages``, but of every message of the topic whose value is a JSON
    object: fields that would reject it are NULL, and whole numbers written as text are
    read."""
    own = classify(messages.where(F.col("topic") == spec.topic), (spec,))
    readable = own.where(~F.col("_status").isin(TOMBSTONE, BAD_JSON))
    return readable.select("topic", "partition", "offset", *decoded_columns(spec, now, lenient=True))


def to_raw_layout(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Decoded rows in stored raw-table layout: declared columns, metadata,
    the message coordinates as provenance, and the source-day partition column."""
    return decoded.select(
        *spec.raw_schema().fieldNames(),
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.to_date("_source_ts").alias(DAY_COLUMN),
    )


# Row image of an order inside a change envelope.
ENVELOPE_IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_cents", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)


def unwrap_envelope(envelopes: DataFrame, image_fields: list[str] | None = None) -> DataFrame:
    """Flatten ``{before, after, source, op, ts_ms}`` envelopes into flat row
    images plus the connector's ``__`` fields. Deletes take ``before``."""
    fields = image_fields or ENVELOPE_IMAGE.fieldNames()
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return envelopes.select(
        *[image.getField(name).alias(name) for name in fields],
        F.col("op").alias("__op"),
        F.col("ts_ms").alias("__ts_ms"),
        F.col("source.ts_ms").alias("__source_ts_ms"),
        F.col("source.lsn").alias("__source_lsn"),
        F.when(F.col("op") == "d", F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
    )


def normalize_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert source time columns to naive UTC: text columns are read as
    ISO-8601 (offset applied, none meaning UTC), integer columns as epoch
    microseconds. Unparseable text becomes NULL."""
    out = df
    for name in columns:
        kind = dict(df.dtypes)[name]
        if kind == "string":
            value = times.iso_to_utc(F.col(name))
        elif kind in ("bigint", "int"):
            value = times.from_epoch_us(F.col(name).cast("bigint"))
        else:
            value = F.col(name).cast("timestamp_ntz")
        out = out.withColumn(name, value)
    return out


def add_cdc_metadata(flat: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Replace typed connector fields (``__op``, ``__ts_ms``,
    ``__source_ts_ms``, ``__source_lsn``, ``__deleted``) with the raw tables'
    capture metadata and day partition column."""
    clock = _now(now)
    event_ts = times.from_epoch_ms(F.col("__ts_ms"))
    source_ts = F.coalesce(times.from_epoch_ms(F.col("__source_ts_ms")), event_ts, clock)
    deleted = F.coalesce(F.col("__deleted") == "true", F.lit(False)) | F.coalesce(
        F.col("__op") == "d", F.lit(False)
    )
    return flat.select(
        *[c for c in flat.columns if not c.startswith("__")],
        F.col("__op").alias("_op"),
        event_ts.alias("_event_ts"),
        source_ts.alias("_source_ts"),
        F.col("__source_lsn").alias("_source_lsn"),
        deleted.alias("_deleted"),
        clock.alias("_ingested_at"),
    ).withColumn(DAY_COLUMN, F.to_date("_source_ts"))


def envelopes_to_raw(
    envelopes: DataFrame, spec: TableSpec, now: dt.datetime | Column | None = None
) -> DataFrame:
    """Change envelopes as raw-table rows: flatten, convert the source times,
    add capture metadata (the batch path for envelope-form change logs)."""
    flat = unwrap_envelope(envelopes, spec.column_names)
    time_columns = [c for c, k in spec.columns if k == TIME]
    raw = add_cdc_metadata(normalize_timestamps(flat, time_columns), now)
    return raw.select(*spec.raw_schema().fieldNames(), DAY_COLUMN)


def flat_to_message(flat: DataFrame, spec: TableSpec) -> DataFrame:
    """Serialize flat row images as broker messages of the table's topic."""
    return flat.select(
        F.to_json(F.struct(F.col("id").alias("id"))).cast("binary").alias("key"),
        F.to_json(F.struct(*flat.columns)).cast("binary").alias("value"),
        F.lit(spec.topic).alias("topic"),
    )
