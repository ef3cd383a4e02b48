"""Conform cleaned rows to the staging types: defaults for nulls and range checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.functions.clean import fill_string, in_range_or_default
from conveyor.schemas import STAGING_COLUMNS, UNSIGNED_RANGES, StagingColumn


class StagingRangeError(ValueError):
    """Raised in strict mode when a value does not fit its unsigned staging type."""

    def __init__(self, column: str, value: int | None = None):
        self.column = column
        self.value = value
        super().__init__(f"value {value} of column {column} is outside its unsigned staging range")


@cache
def conform_column(spec: StagingColumn):
    """Expression that stores one column under its spec, made once; no result is ever null."""
    c = F.col(spec.name)
    if spec.dtype == "string":
        return fill_string(c, spec.default).alias(spec.name)
    if spec.dtype == "timestamp_ntz":
        return F.coalesce(c.cast("timestamp_ntz"),
                          F.lit(spec.default).cast("timestamp_ntz")).alias(spec.name)
    return in_range_or_default(c, spec.min_value, spec.max_value, spec.default).cast(spec.dtype).alias(spec.name)


def conform_schema(df: DataFrame, columns: Sequence[StagingColumn] = STAGING_COLUMNS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Select the staging columns by name, in spec order, typed and defaulted.

    Columns of `df` that are not in the spec (such as `wbsticker_id`) are dropped. Out-of-range integers
    take the default; use `range_violations` first to fail instead.
    """
    return df.select(*keep, *[conform_column(c) for c in columns])


def range_violations(df: DataFrame, ranges: Mapping[str, int | None] = UNSIGNED_RANGES,
                     keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per (row, column) whose integer value is negative or above the column's upper bound.

    Nulls are never violations. Each input row is visited once; only offending cells are emitted.
    """
    cells = []
    for name, upper in ranges.items():
        c = F.col(name)
        bad = c < 0 if upper is None else (c < 0) | (c > F.lit(upper))
        cells.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), c.cast("bigint").alias("bad_value"))))
    found = F.filter(F.array(*cells), lambda x: x.isNotNull())
    return df.select(*keep, F.inline(found))


def assert_in_range(df: DataFrame, ranges: Mapping[str, int | None] = UNSIGNED_RANGES) -> None:
    """Raise `StagingRangeError` naming an offending column when any value is out of range.

    Only the first violation is fetched, so a clean input costs one scan and a dirty one stops early.
    """
    first = range_violations(df, ranges, keep=()).limit(1).collect()
    if first:
        raise StagingRangeError(first[0]["column_name"], first[0]["bad_value"])
