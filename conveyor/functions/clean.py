"""Value cleaning rules of the full job: expiry dates, 0/1 flags, non-null text, integer ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"

# Expiry text replacements applied before parsing: the sentinel year 2270 is stored as 2260.
EXPIRY_REMAP = ("2270", "2260")
EXPIRY_DEFAULT = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_expiry_date(text: Column | str, default: str = EXPIRY_DEFAULT,
                      remap: tuple[str, str] | None = EXPIRY_REMAP) -> Column:
    """Expiry text to a date, in four steps and in this order.

    1. keep the first 10 characters (times and offsets are cut off, never converted);
    2. a null becomes `default` (empty text is not null and stays empty);
    3. every occurrence of `remap[0]` becomes `remap[1]`;
    4. read `yyyy-MM-dd` with a four-digit year and a valid calendar day, else null.
    """
    s = F.coalesce(F.substring(_col(text), 1, 10), F.lit(default))
    if remap is not None:
        s = F.replace(s, F.lit(remap[0]), F.lit(remap[1]))
    return F.when(s.rlike(_DATE_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def to_flag(value: Column | str) -> Column:
    """1 when the value is boolean true, else 0 (false, null, or a value that failed to decode)."""
    return F.when(_col(value), F.lit(1)).otherwise(F.lit(0)).cast("smallint")


def fill_string(value: Column | str, default: str = "") -> Column:
    """Text of the value, or `default` when it is null."""
    return F.coalesce(_col(value).cast("string"), F.lit(default))


def in_range_or_default(value: Column | str, min_value: int | None, max_value: int | None,
                        default: object = 0) -> Column:
    """The value when it lies within [min_value, max_value] (open ends allowed), else `default`."""
    c = _col(value)
    cond = c.isNotNull()
    if min_value is not None:
        cond = cond & (c >= F.lit(min_value))
    if max_value is not None:
        cond = cond & (c <= F.lit(max_value))
    return F.when(cond, c).otherwise(F.lit(default))
