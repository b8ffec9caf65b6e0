"""A plain-Python decoder of topic payloads, used as the brute-force check of
the Spark decoding.  It follows the documented rules field by field."""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np

from encore import schemas

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


class RawNumber(str):
    """A JSON number kept as its source text."""


def _parse(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_int=RawNumber, parse_float=RawNumber,
                         parse_constant=lambda c: None)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, RawNumber):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _as_int(v):
    if isinstance(v, RawNumber) and re.fullmatch(r"-?\d+", v):
        n = int(v)
        if -2**31 <= n < 2**31:
            return n
    return None


def _as_float(v):
    if isinstance(v, RawNumber):
        return float(np.float32(float(v)))
    return None


def event_time(ts):
    if ts is None or not re.fullmatch(r"-?[0-9]{1,19}", ts):
        return None
    ms = int(ts)
    if not (-62135596800000 <= ms <= 253402300799999):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def timestamp_text(t):
    if t is None:
        return None
    base = t.strftime("%Y-%m-%d %H:%M:%S")
    if t.year < 1000:
        base = f"{t.year:04d}" + base[len(str(t.year)):]
    ms = t.microsecond // 1000
    return base if ms == 0 else base + "." + f"{ms:03d}".rstrip("0")


def decode(value: bytes | None, topic: str) -> dict:
    """One decoded, enriched row as a dict (lake column names)."""
    schema = schemas.TOPIC_SCHEMAS[topic]
    obj = _parse(value.decode("utf-8") if value is not None else None) or {}
    row = {}
    for f in schema.fields:
        v = obj.get(f.name)
        kind = f.dataType.simpleString()
        row[schemas.renamed(f.name)] = (_as_int(v) if kind == "int" else
                                        _as_float(v) if kind == "float" else _as_text(v))
    t = event_time(row["ts"])
    first, last = row.get("firstName"), row.get("lastName")
    row.update({
        "timestamp": timestamp_text(t),
        "year": t.year if t else None, "month": t.month if t else None,
        "day": t.day if t else None, "hour": t.hour + 1 if t else None,
        "full_name": f"{first} {last}" if first is not None and last is not None else None,
        "load_year": t.year if t else None, "load_month": MONTHS[t.month - 1] if t else None,
        "load_day": t.day if t else None, "load_hour": t.hour + 1 if t else None,
    })
    return row


def raw_object(value: bytes | None):
    """The payload's top-level object with raw values, or None when the payload
    is NULL, empty, broken or not an object."""
    return _parse(value.decode("utf-8") if value is not None else None)


def reasons(value: bytes | None, topic: str) -> list[str]:
    """Sorted reject reasons of one record, following the validation rules."""
    obj = raw_object(value)
    if obj is None:
        return ["unparsable"]
    row = decode(value, topic)
    out = set()
    if event_time(row["ts"]) is None:
        out.add("bad_ts")
    for f in schemas.TOPIC_SCHEMAS[topic].fields:
        if obj.get(f.name) is not None and row[schemas.renamed(f.name)] is None:
            out.add(f"mistyped:{f.name}")
    for name in schemas.REQUIRED_FIELDS[topic]:
        if row[schemas.renamed(name)] is None:
            out.add(f"missing:{name}")
    return sorted(out)
