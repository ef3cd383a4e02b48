"""Lookups that keep every left row exactly once and take at most one right row.

A plain left join multiplies rows when right keys repeat; these operators first reduce the right side to
one row per key (or to disjoint validity intervals per key), then join. The join is the same at every size:
Spark broadcasts the right side if its measured bytes are within `spark.sql.autoBroadcastJoinThreshold`, and
otherwise shuffles both sides and splits hot keys over several tasks (`spark.sql.adaptive.skewJoin`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_ROWS = "_rows"
_MATCHED = "_matched"


def key_counts(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows per key; partial aggregation on the map side keeps hot keys cheap."""
    return df.groupBy(*on).agg(F.count(F.lit(1)).alias(_ROWS))


def latest_version(df: DataFrame, keys: Sequence[str] = ("nm_id",),
                   order: Sequence[str] = ("version", "loaded_at", "vol"),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by `order` (a null counts as lowest).

    The whole row is taken as one struct, so columns never mix values from different rows, exact repeats
    count once and the result does not depend on row order. Applied to its own output it changes nothing.
    A partial aggregate runs before the shuffle, so a key with many versions costs one row per task.
    """
    keys = list(keys)
    out_cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    tail = [c for c in out_cols if c not in order]
    best = F.max(F.struct(*order, *tail)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best").getField(c).alias(c) for c in out_cols])


def semi_join_keys(dim: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of `dim` whose key occurs in `keys`, each as often as it is stored.

    `keys` should already be distinct (for example a `key_counts` result); Spark picks a broadcast or a
    shuffled semi join from its measured size.
    """
    return dim.join(keys.select(*on), list(on), "left_semi")


def left_join_skew_safe(left: DataFrame, right: DataFrame, on: Sequence[str],
                        condition: Column | None = None) -> DataFrame:
    """Left join on equal `on` keys (plus an optional extra `condition`), safe for hot left keys.

    The right side's columns other than `on` must not clash with the left side's. Output: the left columns,
    then the right side's non-key columns (null where nothing matched).

    The keys' hash is a second join key. A right side grouped by its keys would otherwise be joined where it
    lies, without a shuffle of its own, and Spark splits hot keys only between two shuffled sides.
    """
    values = [c for c in right.columns if c not in on]
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in on], *values)
    same = [F.col(k) == F.col(f"_r_{k}") for k in on]
    same.append(F.xxhash64(*on) == F.xxhash64(*[f"_r_{k}" for k in on]))
    if condition is not None:
        same.append(condition)
    return left.join(renamed, reduce(lambda a, b: a & b, same), "left").select(*left.columns, *values)


def _default_for(dtype: str):
    if dtype == "string":
        return ""
    if dtype == "boolean":
        return False
    return 0


def left_any_join(left: DataFrame, right: DataFrame, on: Sequence[str], values: Sequence[str],
                  order_by: Sequence[str] | None = None, fill: str = "default") -> DataFrame:
    """Attach at most one right row per left row; left rows are never multiplied or dropped.

    When `order_by` is given, repeated right keys are first collapsed to the greatest row by that order.
    `fill="default"` gives a miss the type default (0 or ''); `fill="null"` leaves it null. A matched row
    whose value is null stays null either way, because misses are told apart by a match marker.
    """
    on = list(on)
    if order_by:
        right = latest_version(right, on, order_by, columns=[c for c in right.columns if c not in on])
    r = right.select(*on, *values, F.lit(True).alias(_MATCHED))
    out = left_join_skew_safe(left, r, on)
    if fill == "default":
        types = dict(right.dtypes)
        out = out.withColumns({v: F.when(F.col(_MATCHED), F.col(v)).otherwise(F.lit(_default_for(types[v])))
                               for v in values})
    elif fill != "null":
        raise ValueError(f"fill must be 'default' or 'null', not {fill!r}")
    return out.drop(_MATCHED)


def self_any_join(df: DataFrame, key: str, columns: Sequence[str], order_by: Sequence[str],
                  suffix: str = "_new") -> DataFrame:
    """Give each row the `columns` of the first row, by `order_by`, that shares its key.

    The first row per key is found by a partial-then-final aggregate (no window over a whole hot key),
    then looked up with the skew-safe join. The row itself may be the first one.
    """
    first = (df.groupBy(key)
             .agg(F.min(F.struct(*order_by, *columns)).alias("_first"))
             .select(key, *[F.col("_first").getField(c).alias(c + suffix) for c in columns]))
    return left_join_skew_safe(df, first, [key])


def self_any_window(df: DataFrame, key: str, columns: Sequence[str], order_by: Sequence[str],
                    suffix: str = "_new") -> DataFrame:
    """What `self_any_join` gives, in one pass without a join; all rows of a key meet in one task, so `df` should be small."""
    first = F.min(F.struct(*order_by, *columns)).over(Window.partitionBy(key))
    return df.withColumn("_first", first).select(
        *df.columns, *[F.col("_first").getField(c).alias(c + suffix) for c in columns])


def as_of_intervals(dim: DataFrame, on: Sequence[str], time_col: str, order: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """Validity intervals of the current row per key: [valid_from, valid_to).

    At each load time the current row is the greatest by `order` among all rows loaded so far, so a later
    load of an older version does not replace a newer one. Rows loaded at the same time are pre-aggregated
    before the per-key window, which then sees one row per distinct load time.
    """
    on = list(on)
    tail = [c for c in values if c not in order]
    per_time = dim.groupBy(*on, time_col).agg(F.max(F.struct(*order, *tail)).alias("_best"))
    w = Window.partitionBy(*on).orderBy(time_col)
    run = per_time.select(
        *on,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(w).alias("valid_to"),
        F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cur"),
    )
    return run.select(*on, "valid_from", "valid_to", *[F.col("_cur").getField(v).alias(v) for v in values])


def as_of_join(left: DataFrame, left_time: str, intervals: DataFrame, on: Sequence[str], values: Sequence[str],
               fill: str = "default", bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Attach to each left row the interval values current at its `left_time` (at most one match).

    Both sides are cut into time buckets: a left row falls in one bucket, and an interval is copied only into
    those buckets that it overlaps and that hold left rows of its key. The join is then an equi-join on
    (key, bucket) with a range check, so a hot key is spread over its buckets instead of comparing every row
    of a key with every version.
    """
    on = list(on)
    types = dict(intervals.dtypes)

    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_micros))

    lhs = left.withColumn("_bucket", bucket(left_time))
    overlaps = (bucket("valid_from") <= F.col("_bucket")) & (
        F.col("valid_to").isNull() | (bucket("valid_to") >= F.col("_bucket")))
    right = (intervals.join(lhs.select(*on, "_bucket").distinct(), on).where(overlaps)
             .select(*on, "_bucket", "valid_from", "valid_to", *values, F.lit(True).alias(_MATCHED)))
    cond = (F.col(left_time) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(left_time) < F.col("valid_to")))
    out = left_join_skew_safe(lhs, right, [*on, "_bucket"], condition=cond)
    if fill == "default":
        out = out.withColumns({v: F.when(F.col(_MATCHED), F.col(v)).otherwise(F.lit(_default_for(types[v])))
                               for v in values})
    return out.drop(_MATCHED, "_bucket", "valid_from", "valid_to")
