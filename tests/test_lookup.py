"""Lookup operators: ANY semantics, version collapse, skew-safe joins, as-of lookups."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conveyor.operators.lookup import (as_of_intervals, as_of_join, latest_version, left_any_join,
                                       left_join_skew_safe, self_any_join, self_any_window)

T0 = dt.datetime(2026, 3, 1)


def _dim(spark, rows):
    return spark.createDataFrame(rows, "nm_id long, vol long, version int, loaded_at timestamp")


def test_latest_version_picks_newest_and_null_lowest(spark):
    rows = [(1, 5, 1, T0), (1, 50, 2, T0), (2, None, 3, T0), (2, 7, 3, T0), (3, 9, 1, T0), (3, 9, 1, T0),
            (4, 1, 2, T0), (4, 2, 2, T0 + dt.timedelta(hours=1)), (5, None, 1, T0)]
    got = {r.nm_id: (r.vol, r.version, r.loaded_at) for r in latest_version(_dim(spark, rows)).collect()}
    assert got == {1: (50, 2, T0), 2: (7, 3, T0), 3: (9, 1, T0), 4: (2, 2, T0 + dt.timedelta(hours=1)),
                   5: (None, 1, T0)}


def test_latest_version_is_idempotent(spark):
    rows = [(1, 5, 1, T0), (1, 50, 2, T0), (2, None, 3, T0)]
    once = latest_version(_dim(spark, rows))
    twice = latest_version(once)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request):
    if request.param == "shuffled":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_left_any_join_keeps_left_count(spark, either_join):
    left = spark.createDataFrame([(i, k) for i, k in enumerate([1, 1, 1, 2, 3, 0, 1])], "id long, nm_id long")
    right = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, None, 1), (9, 5, 1)], "nm_id long, vol long, version int")
    out = left_any_join(left, right, ["nm_id"], ["vol"], order_by=["version", "vol"])
    got = sorted((r.id, r.vol) for r in out.collect())
    assert got == [(0, 11), (1, 11), (2, 11), (3, None), (4, 0), (5, 0), (6, 11)]
    nulls = left_any_join(left, right, ["nm_id"], ["vol"], order_by=["version", "vol"], fill="null")
    assert sorted((r.id, r.vol) for r in nulls.collect())[4] == (4, None)


def test_join_plan_has_no_cartesian_product(spark):
    left = spark.range(200).select(F.col("id"), (F.col("id") % 3 == 0).cast("long").alias("k"))
    right = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    out = left_join_skew_safe(left, right, ["k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    got = {r.id: r.v for r in out.collect()}
    assert len(got) == 200 and all(got[i] == ("b" if i % 3 == 0 else "a") for i in range(200))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(-2, 2)), min_size=0, max_size=30),
       st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9))), max_size=12))
def test_any_join_property_matches_brute_force(spark, left_rows, right_rows):
    left = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(left_rows)], "id long, nm_id long, x long")
    right = spark.createDataFrame(right_rows, "nm_id long, version int, vol long")
    out = left_any_join(left, right, ["nm_id"], ["vol"], order_by=["version", "vol"])
    best = {}
    for k, ver, vol in right_rows:
        key = (ver, -1 if vol is None else vol)
        if k not in best or key > best[k][0]:
            best[k] = (key, vol)
    expected = sorted((i, best[k][1] if k in best else 0) for i, (k, _) in enumerate(left_rows))
    assert sorted((r.id, r.vol) for r in out.collect()) == expected


def test_self_any_join_first_by_order(spark, either_join):
    df = spark.createDataFrame([(0, 1, 1, 10), (0, 0, 1, 11), (1, 2, 2, 20), (0, 5, 0, 7), (0, 6, 0, 8)],
                               "partition int, offset long, shk_id long, chrt_id long")
    out = self_any_join(df, "shk_id", ["shk_id", "chrt_id"], ["partition", "offset"])
    got = sorted((r.offset, r.shk_id_new, r.chrt_id_new) for r in out.collect())
    assert got == [(0, 1, 11), (1, 1, 11), (2, 2, 20), (5, 0, 7), (6, 0, 7)]


def test_one_pass_gives_what_the_join_gives(spark):
    rows = [(5, 1, 0, 1), (5, 2, 0, 0), (5, None, 1, 0), (7, 9, 1, 1), (None, 3, 0, 2)]
    df = spark.createDataFrame(rows, "shk_id long, chrt_id long, partition int, offset long")
    out = self_any_window(df, "shk_id", ["shk_id", "chrt_id"], ["partition", "offset"]).collect()
    assert {(r.shk_id, r.chrt_id, r.chrt_id_new) for r in out} == {(5, 1, 2), (5, 2, 2), (5, None, 2), (7, 9, 9), (None, 3, 3)}


def test_as_of_join_uses_rows_loaded_before(spark, either_join):
    h = dt.timedelta(hours=1)
    dim = _dim(spark, [(1, 5, 1, T0), (1, 50, 2, T0 + 5 * h), (1, 40, 1, T0 + 7 * h),
                       (2, None, 1, T0 + 30 * h)])
    left = spark.createDataFrame([(0, 1, T0 - h), (1, 1, T0), (2, 1, T0 + 6 * h), (3, 1, T0 + 8 * h),
                                  (4, 2, T0 + 31 * h), (5, 2, T0), (6, 3, T0)], "id long, nm_id long, timestamp timestamp")
    intervals = as_of_intervals(dim, ["nm_id"], "loaded_at", ["version", "loaded_at", "vol"], ["vol"])
    out = as_of_join(left, "timestamp", intervals, ["nm_id"], ["vol"])
    got = sorted((r.id, r.vol) for r in out.collect())
    assert got == [(0, 0), (1, 5), (2, 50), (3, 50), (4, None), (5, 0), (6, 0)]
