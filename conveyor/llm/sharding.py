"""Sharding by a two-pass external shuffle: scatter rows into memory-sized buckets, then shuffle each bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyor.streaming.runner import work_folder

BUCKET_BYTES = 24 << 20


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A uniformly random order of 0 .. n-1: each place from the last on swaps with one at or before it."""
    order = np.arange(n)
    swaps = rng.integers(0, np.arange(n) + 1)
    for i in range(n - 1, 0, -1):
        j = swaps[i]
        order[i], order[j] = order[j], order[i]
    return order


def in_random_order(slim: DataFrame, buckets: int, seed: int) -> DataFrame:
    """doc_id, text and `at`, each row's place from 0 in one random order of all rows, shuffled bucket by bucket."""
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets))

    def shuffle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rng = np.random.default_rng([seed, rows.column("bucket")[0].as_py()])
        rows = rows.take(pa.array(fisher_yates(rows.num_rows, rng)))
        return rows.append_column("place", pa.array(np.arange(rows.num_rows)))

    # One row per bucket: the running count passes through a single task, whatever the number of rows.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (slim.select(bucket.alias("bucket")).groupBy("bucket").count()
              .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    shuffled = slim.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(
        shuffle, "doc_id long, text string, bucket long, place long")
    # The few rows of `firsts` are sent to every task, so that the texts are shuffled only once.
    return shuffled.join(F.broadcast(firsts), "bucket").select(
        "doc_id", "text", (F.col("first") + F.col("place")).alias("at"))


def write_shards(docs: DataFrame, shards: int = 40, folder: str | None = None, seed: int = 17,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Shuffle all rows into `shards` Parquet folders and return them read back: doc_id, text, shard, slot.

    The first pass scatters rows by a seeded hash of their id into buckets of about `bucket_bytes`, which one
    task holds in memory; the second shuffles each bucket. The buckets end to end are one random order of
    all rows, which is cut into shards whose row counts differ by one at most. `slot` is a row's place in its
    shard, without gaps. The same rows and seed give the same shards. Null texts are kept as null; repeated
    rows are kept each; an empty table gives no rows.
    """
    folder = folder or work_folder(docs.sparkSession, "shards")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total, n = slim.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16), F.count(F.lit(1))).first()
    buckets = (total or 0) // bucket_bytes + 1
    # Shard s holds the places from ceil(s * n / shards) up to the next shard's first.
    placed = (in_random_order(slim, buckets, seed)
              .withColumn("shard", F.expr(f"cast(at * {shards} div {max(n, 1)} as int)"))
              .withColumn("slot", F.expr(f"at - (cast(shard as long) * {n} + {shards - 1}) div {shards}")))
    placed.select("doc_id", "text", "slot", "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(folder)
