"""How many barcodes and products warehouses have in common, estimated from small summaries of their hours.

A summary holds theta sketches of the ids that a warehouse handled in an hour. Sketches of any hours can be
joined, and the intersection of two joined sketches estimated, without the messages. A sketch is exact up to
2**LOG_ENTRIES ids; beyond that its error is about 1 in 2**(LOG_ENTRIES / 2) of the ids that either side has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.sources.tables import read_table, spread
from conveyor.streaming.live_tables import handled_items
from conveyor.streaming.runner import stored

LOG_ENTRIES = 16


def hour_summaries(envelopes: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """wh_id, hour and the sketches `items` and `products` of every warehouse and hour with a message."""
    return handled_items(envelopes).where("wh_id <> 0").groupBy("wh_id", "hour").agg(
        F.theta_sketch_agg("shk_id", log_entries).alias("items"),
        F.theta_sketch_agg(F.nullif("nm_id", F.lit(0)), log_entries).alias("products"))


def warehouse_overlap(summaries: DataFrame, since: dt.datetime | None = None, until: dt.datetime | None = None,
                      log_entries: int = LOG_ENTRIES) -> DataFrame:
    """For each two warehouses with a message from hour `since` up to `until`: about how many ids both have.

    The hours of a warehouse are joined first, so the pairs are made of one small row for each warehouse.
    """
    chosen = summaries
    if since is not None:
        chosen = chosen.where(F.col("hour") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        chosen = chosen.where(F.col("hour") < F.lit(until).cast("timestamp_ntz"))
    whole = chosen.groupBy("wh_id").agg(F.theta_union_agg("items", log_entries).alias("items"),
                                        F.theta_union_agg("products", log_entries).alias("products"))
    a, b = whole.toDF("wh_a", "items_a", "products_a"), whole.toDF("wh_b", "items_b", "products_b")
    shared = lambda name: F.theta_sketch_estimate(F.theta_intersection(f"{name}_a", f"{name}_b")).alias(f"shared_{name}")
    return a.join(b, F.col("wh_a") < F.col("wh_b")).select("wh_a", "wh_b", shared("items"), shared("products"))


def overlap_of_all_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summaries of the whole topic and compare the warehouses over all hours."""
    return warehouse_overlap(stored(hour_summaries(spread(read_table(spark, folder, "shk_create_raw"))), "warehouse-hours"))
