"""Warehouse overlaps from hourly summaries, compared with the sets themselves."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from conveyor import overlap
from test_live_tables import clean


@pytest.mark.parametrize("since, until", [(None, None), (dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 9, 12))])
def test_warehouse_overlap(spark, data_dir, since, until):
    folder = data_dir / "odd"
    items, products = defaultdict(set), defaultdict(set)
    for m in bf.load(folder, "shk_create_raw"):
        payload = bf.decode(m["value"])
        hour = (bf.shift(bf.field(payload, "dt")) or bf.EPOCH).replace(minute=0, second=0)
        warehouse, item, product = (clean(payload, n) for n in ("wh_id", "shk_id", "nm_id"))
        if warehouse and item and (since is None or since <= hour < until):
            items[warehouse].add(item)
            products[warehouse].add(product)
    want = {(a, b, len(items[a] & items[b]), len(products[a] & products[b] - {0})) for a, b in combinations(sorted(items), 2)}
    summaries = overlap.hour_summaries(spark.read.parquet(f"{folder}/shk_create_raw.parquet"))
    got = overlap.warehouse_overlap(summaries, since, until)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 1


def test_estimates_of_large_sets(spark):
    # Two made-up warehouses with 400,000 ids each, half of them shared, over ten hours.
    hours = spark.range(0, 800_000).select(
        F.when(F.col("id") < 400_000, 1).otherwise(2).cast("long").alias("wh_id"), (F.col("id") % 10).alias("hour"),
        F.when(F.col("id") < 400_000, F.col("id")).otherwise(F.col("id") - 200_000).alias("shk_id"))
    summaries = hours.groupBy("wh_id", "hour").agg(F.theta_sketch_agg("shk_id", overlap.LOG_ENTRIES).alias("items")).withColumn("products", F.col("items"))
    found, = overlap.warehouse_overlap(summaries).collect()
    assert abs(found.shared_items - 200_000) < 0.02 * 600_000
