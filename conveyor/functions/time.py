"""Event-time text to timestamps.

Accepted shapes, checked on the whole text: `yyyy-MM-dd`, then `T` or one space, `HH:mm:ss`, an optional
fraction of 1 to 6 digits and an optional offset `Z` or `+hh:mm` / `-hh:mm`; or the compact
`yyyyMMddTHHmmss` with an optional `Z`. No offset means UTC. Impossible calendar days or times, a time of
day alone and junk give null. The result is the UTC instant as wall-clock `TIMESTAMP_NTZ`, computed through
epoch microseconds so it never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z?\z"
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds to a wall-clock UTC `TIMESTAMP_NTZ`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def parse_iso_micros(text: Column | str) -> Column:
    """Epoch microseconds (UTC) of an ISO-8601 date-time text, or null when the shape or value is invalid."""
    s = _col(text)
    # In a text of the full shape only an offset ends in Z or has a sign six characters before the end.
    has_offset = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    canonical = (
        F.when(s.rlike(_FULL),
               F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 100), F.when(has_offset, F.lit("")).otherwise("Z")))
        .when(s.rlike(_COMPACT), F.regexp_replace(s, _COMPACT, "$1-$2-$3 $4:$5:$6Z"))
    )
    return F.unix_micros(F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def parse_iso_timestamp(text: Column | str) -> Column:
    """The UTC instant of an ISO-8601 date-time text as `TIMESTAMP_NTZ`, keeping microseconds."""
    return micros_to_ntz(parse_iso_micros(text))


def shift_timestamp(text: Column | str, hours: int = 3) -> Column:
    """Stored wall-clock time: the parsed UTC instant plus a fixed number of hours, cut to whole seconds.

    The shift is a constant, not a time-zone rule, so it is the same on every date. Truncation goes
    toward the past, also before 1970.
    """
    shifted = parse_iso_micros(text) + F.lit(hours * _MICROS_PER_HOUR)
    return micros_to_ntz(shifted - F.pmod(shifted, F.lit(_MICROS_PER_SECOND)))
