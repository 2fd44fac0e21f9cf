"""A plain-Python model of message decoding, written independently of the
Spark code from the decoding rules, used as the brute-force expectation."""

from __future__ import annotations

import datetime as dt
import json
import re

from tidemark.specs import LONG, SHOP_TABLES, TEXT, TIME

TOPICS = {s.topic: s for s in SHOP_TABLES}
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$"
)
EPOCH = dt.datetime(1970, 1, 1)
I64 = (-(2**63), 2**63 - 1)


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and I64[0] <= x <= I64[1]


def is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def parse_iso(text: str):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
            int((frac or "0")[:6].ljust(6, "0")),
        )
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


def micros(x):
    try:
        return EPOCH + dt.timedelta(microseconds=int(x))
    except OverflowError:
        return None


def millis(x):
    try:
        return EPOCH + dt.timedelta(milliseconds=x)
    except OverflowError:
        return None


def source_time(x):
    if x is None:
        return None
    if is_num(x):
        return micros(x)
    if isinstance(x, str):
        return parse_iso(x)
    return None


def lsn(x):
    if is_int(x):
        return x
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        v = int(x)
        return v if I64[0] <= v <= I64[1] else None
    return None


def status(topic, value) -> tuple[str, dict | None]:
    spec = TOPICS.get(topic)
    if spec is None:
        return "unmapped_topic", None
    if value is None:
        return "tombstone", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    for c, k in spec.columns:
        if k == TIME and obj.get(c) is not None and source_time(obj[c]) is None:
            return "bad_timestamp", obj
    for c in ("__ts_ms", "__source_ts_ms"):
        x = obj.get(c)
        if x is not None and not (is_int(x) and millis(x) is not None):
            return "bad_timestamp", obj
    if obj.get("__source_lsn") is not None and lsn(obj["__source_lsn"]) is None:
        return "bad_lsn", obj
    for c, k in spec.columns:
        x = obj.get(c)
        if x is None:
            continue
        if (k == LONG and not is_int(x)) or (k == TEXT and not isinstance(x, str)):
            return "bad_type", obj
    if obj.get("__op") is not None and not isinstance(obj["__op"], str):
        return "bad_type", obj
    return "accepted", obj


def decode(spec, obj, now):
    row = []
    for c, k in spec.columns:
        x = obj.get(c)
        row.append(source_time(x) if k == TIME else x)
    op = obj.get("__op")
    event = millis(obj["__ts_ms"]) if obj.get("__ts_ms") is not None else None
    source = millis(obj["__source_ts_ms"]) if obj.get("__source_ts_ms") is not None else None
    lsn_value = lsn(obj["__source_lsn"]) if obj.get("__source_lsn") is not None else None
    deleted = obj.get("__deleted") == "true" or op == "d"
    return row + [op, event, source or event or now, lsn_value, deleted, now]
