"""A row-by-row Python statement of the job rules, used only to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from conveyor.schemas import MESSAGE_FIELDS, STAGING_COLUMNS
from pyspark.sql import types as T

_WS = " \t\n\r"
_FULL = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?")
_COMPACT = re.compile(r"(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z?")
EPOCH = dt.datetime(1970, 1, 1)
_TYPES = dict(MESSAGE_FIELDS)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def decode(value: bytes | None) -> dict | None:
    if value is None:
        return None
    text = value.decode("utf-8", "replace").lstrip(_WS)
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(text)
    except (ValueError, _Rejected):
        return None
    return obj if isinstance(obj, dict) else None


class _Rejected(Exception):
    pass


def _reject(name):
    raise _Rejected(name)


def field(obj: dict | None, name: str):
    if obj is None or name not in obj:
        return None
    v, t = obj[name], _TYPES[name]
    if v is None:
        return None
    if isinstance(t, T.LongType):
        if isinstance(v, bool) or not isinstance(v, int) or not (-2**63 <= v < 2**63):
            return None
        return v
    if isinstance(t, T.BooleanType):
        return v if isinstance(v, bool) else None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_time(s):
    if s is None:
        return None
    m = _FULL.fullmatch(s)
    try:
        if m:
            date, hh, mm, ss, frac, off = m.groups()
            y, mo, d = map(int, date.split("-"))
            t = dt.datetime(y, mo, d, int(hh), int(mm), int(ss), int((frac or "").ljust(6, "0") or 0))
            if off and off != "Z":
                sign = 1 if off[0] == "+" else -1
                oh, om = int(off[1:3]), int(off[4:6])
                if oh > 18 or om > 59 or (oh == 18 and om > 0):
                    return None
                t -= sign * dt.timedelta(hours=oh, minutes=om)
            return t
        m = _COMPACT.fullmatch(s)
        if m:
            return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return None


def shift(s, hours=3):
    t = parse_time(s)
    return None if t is None else (t + dt.timedelta(hours=hours)).replace(microsecond=0)


def expiry(s):
    s = s[:10] if s is not None else "1970-01-01"
    s = s.replace("2270", "2260")
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date(*map(int, s.split("-")))
    except ValueError:
        return None


def stage(obj):
    row = {}
    for c in STAGING_COLUMNS:
        v = field(obj, c.name)
        if c.name == "dt":
            v = shift(v) or EPOCH
        elif c.name == "expire_dt":
            d = expiry(v)
            v = dt.datetime(d.year, d.month, d.day) if d else EPOCH
        elif c.name in ("has_excise", "is_surplus"):
            v = 1 if v is True else 0
        elif c.dtype == "string":
            v = "" if v is None else v
        else:
            lo, hi = c.min_value, c.max_value
            if v is None or (lo is not None and v < lo) or (hi is not None and v > hi):
                v = 0
        row[c.name] = v
    return row


def current_volumes(dim_rows, as_of=None):
    best = {}
    for r in dim_rows:
        if as_of is not None and r["loaded_at"] > as_of:
            continue
        key = (r["version"], r["loaded_at"], -2**63 if r["vol"] is None else r["vol"])
        if r["nm_id"] not in best or key > best[r["nm_id"]][0]:
            best[r["nm_id"]] = (key, r["vol"])
    return {k: v for k, (_, v) in best.items()}


def reason(value):
    if value is None:
        return "null"
    if value.decode("utf-8", "replace").strip(_WS) == "":
        return "empty"
    obj = decode(value)
    if obj is None:
        return "not_object"
    if field(obj, "shk_id") is None:
        return "no_shk_id"
    if field(obj, "dt") is None:
        return "no_dt"
    return None
