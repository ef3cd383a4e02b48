"""Reports on the barcode-creation topic: delays, repeats, gaps, missing volumes and unusual hours; repairs.

The functions over a folder read `shk_create_raw` and `nm_volume_versions`; the others take DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.functions.clean import in_range_or_default
from conveyor.functions.payload import payload_text
from conveyor.functions.time import parse_iso_micros
from conveyor.operators.decode import decode_messages
from conveyor.operators.lookup import left_any_join, left_join_skew_safe
from conveyor.plans import full_job
from conveyor.schemas import ENRICHED_DDL, MESSAGE_FIELDS
from conveyor.sources.tables import read_table, spread

PLACE = ("topic", "partition", "offset")
SECOND = 1_000_000


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shk_create_raw")


def hour_of(time: str) -> Column:
    """The start of the UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_seconds(F.col(time)) - F.pmod(F.unix_seconds(F.col(time)), F.lit(3600)))


def event_delays(spark: SparkSession, folder: str, bound_seconds: int = 600) -> DataFrame:
    """Per hour of arrival: messages whose event time lies more than the bound behind or ahead of the broker's time."""
    decoded = decode_messages(spread(_topic(spark, folder)), MESSAGE_FIELDS, ["dt"], ["timestamp"])
    lags = decoded.select(hour_of("timestamp").alias("hour"), (F.unix_micros("timestamp") - parse_iso_micros("dt")).alias("lag"))
    late, early = F.col("lag") > bound_seconds * SECOND, F.col("lag") < -bound_seconds * SECOND
    seconds = F.floor(F.abs("lag") / SECOND)
    return lags.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late"), F.count_if(early).alias("early"),
        F.count_if(F.col("lag").isNull()).alias("no_time"), F.max(F.when(late, seconds)).alias("max_late_s"),
        F.max(F.when(early, seconds)).alias("max_early_s"))


def volume_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival: messages whose product has no volume row, or had none yet when they arrived."""
    decoded = decode_messages(spread(_topic(spark, folder)), MESSAGE_FIELDS, ["nm_id"], ["timestamp"])
    messages = decoded.select("timestamp", in_range_or_default("nm_id", 0, None, 0).cast("bigint").alias("nm_id"))
    loaded = read_table(spark, folder, "nm_volume_versions").groupBy("nm_id").agg(F.min("loaded_at").alias("first_load"))
    named = F.col("nm_id") != 0
    counts = left_join_skew_safe(messages, loaded, ["nm_id"]).groupBy(hour_of("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~named).alias("no_product"),
        F.count_if(named & F.col("first_load").isNull()).alias("no_row"),
        F.count_if(named & (F.col("first_load") > F.col("timestamp"))).alias("not_yet_loaded"))
    return counts.withColumn("missing_share", F.try_divide("no_row", F.col("messages") - F.col("no_product")))


def repeated_payloads(topic: DataFrame) -> DataFrame:
    """Messages whose payload a message of the same topic had before, byte for byte, with the first one's position.

    Payloads are compared by their SHA-256, so no payload is shuffled. Null and empty ones are never listed.
    """
    held = topic.where(F.octet_length("value") > 0).select(*PLACE, "timestamp", F.sha2("value", 256).alias("payload"))
    first = F.min(F.struct("timestamp", "partition", "offset"))
    firsts = (held.groupBy("topic", "payload").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("topic", "payload", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset")))
    return left_join_skew_safe(held, firsts, ["topic", "payload"]).where(
        "partition <> first_partition or offset <> first_offset").select(*PLACE, "first_partition", "first_offset")


def payload_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What producers sent again: each repeat's position and that of the first message with the same bytes."""
    return repeated_payloads(_topic(spark, folder))


def offset_gaps(spark: SparkSession, folder: str, block: int = 1_000_000) -> DataFrame:
    """Runs of offsets that are missing between two stored messages of a topic partition.

    Offsets are put in order within blocks of `block` offsets, and the blocks' ends are then compared, so no
    task sorts a whole topic partition.
    """
    here = F.struct("offset", "timestamp")
    stored = _topic(spark, folder).select("topic", "partition", F.floor(F.col("offset") / block).alias("block"), here.alias("after"))
    keys = ["topic", "partition"]
    inside = stored.withColumn("before", F.lag("after").over(Window.partitionBy(*keys, "block").orderBy("after")))
    ends = stored.groupBy(*keys, "block").agg(F.min("after").alias("after"), F.max("after").alias("last"))
    between = ends.withColumn("before", F.lag("last").over(Window.partitionBy(*keys).orderBy("block")))
    steps = inside.select(*keys, "before", "after").unionByName(between.select(*keys, "before", "after"))
    return steps.where("after.offset - before.offset > 1").selectExpr(
        *keys, "before.offset + 1 AS first_missing", "after.offset - 1 AS last_missing",
        "after.offset - before.offset - 1 AS missing", "before.timestamp AS before_time", "after.timestamp AS after_time")


def office_hours(spark: SparkSession, folder: str, bound: float = 5.0) -> DataFrame:
    """Each office's messages per hour against what is usual there at that time of day, silent hours included.

    An hour is unusual if it differs from the median of its time of day by more than `bound` times the median
    difference, or times 1 if that is smaller.
    """
    topic = _topic(spark, folder)
    decoded = decode_messages(spread(topic), MESSAGE_FIELDS, ["office_id"], ["timestamp"])
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    counts = decoded.groupBy(in_range_or_default("office_id", 0, None, 0).cast("bigint").alias("office_id"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"))
    first, last = topic.agg(F.min(hour), F.max(hour)).first()
    every = counts.select("office_id").distinct().withColumn("hour", F.explode(F.sequence(
        F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))))
    full = every.join(counts, ["office_id", "hour"], "left").select(
        "office_id", "hour", (F.col("hour") % 24).alias("time"), F.coalesce("messages", F.lit(0)).alias("messages"))
    keys = ["office_id", "time"]
    off = F.abs(F.col("messages") - F.col("usual"))
    near = full.join(full.groupBy(*keys).agg(F.median("messages").alias("usual")), keys)
    both = near.join(near.groupBy(*keys).agg(F.median(off).alias("spread")), keys)
    return both.select("office_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "messages", "usual", "spread",
                       (off > bound * F.greatest("spread", F.lit(1.0))).alias("unusual"))


def field_types(topic: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Which top-level fields the payloads carry, by type of value: field, json_type, declared, messages, first_seen.

    Only payloads that start with a complete JSON object count. A name repeated in an object has its last
    value. A declared field that no message carries gives one row of type 'absent'.
    """
    values = F.from_json("text", "map<string,variant>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    kind = lambda v: F.coalesce(F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0), F.lit("VOID"))
    names = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string", "ARRAY": "array", "OBJECT": "object"}
    later = lambda i: F.slice("names", i + 2, F.size("names"))
    carried = (topic.select("timestamp", payload_text("value").alias("text")).select("timestamp", values.alias("values"))
               .select("timestamp", F.map_keys("values").alias("names"),
                       F.transform(F.map_entries("values"), lambda e: F.struct(
                           e["key"].alias("field"), kind(e["value"]).alias("kind"))).alias("fields"))
               .select("timestamp", F.inline(
                   F.when(F.size(F.array_distinct("names")) == F.size("names"), F.col("fields"))
                   .otherwise(F.filter("fields", lambda e, i: ~F.array_contains(later(i), e["field"]))))))
    json_type = F.coalesce(*(F.when(F.col("kind") == k, F.lit(name)) for k, name in names.items()), F.lit("number"))
    counts = carried.groupBy("field", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    known = topic.sparkSession.createDataFrame([(name,) for name in declared], "name string")
    every = counts.join(F.broadcast(known), F.col("field") == F.col("name"), "full")
    return every.select(F.coalesce("field", "name").alias("field"), F.coalesce("json_type", F.lit("absent")).alias("json_type"),
                        F.col("name").isNotNull().alias("declared"), F.coalesce("messages", F.lit(0)).alias("messages"), "first_seen")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """New, vanished and retyped payload fields, seen against the declared message schema."""
    return field_types(spread(_topic(spark, folder)), [name for name, _ in MESSAGE_FIELDS])


def repair_destination(found: DataFrame, topic: DataFrame, dimension: DataFrame, path: str) -> DataFrame:
    """Write the table that the full job should have left to `path`; return the rows lost or written too often.

    Each returned row differs in its number of copies: `expected` in the right table, `found` in the given one.
    """
    full_job.enrich(topic, dimension).write.parquet(path)
    right = found.sparkSession.read.schema(ENRICHED_DDL).parquet(path)
    both = right.withColumns({"expected": F.lit(1), "found": F.lit(0)}).unionByName(
        found.select(right.columns).withColumns({"expected": F.lit(0), "found": F.lit(1)}))
    return both.groupBy(*right.columns).agg(
        F.sum("expected").alias("expected"), F.sum("found").alias("found")).where("expected <> found")


def restate_volumes(stored: DataFrame, dimension: DataFrame, path: str) -> DataFrame:
    """Write `stored` with the products' current volumes to `path`; return the messages whose volume changed."""
    volumes = full_job.current_volumes(dimension).select("nm_id", F.col("vol").alias("current_volume"))
    both = left_any_join(stored, volumes, ["nm_id"], ["current_volume"])
    both.withColumn("volume_sm", F.col("current_volume")).select(stored.columns).write.parquet(path)
    return both.where(~F.col("volume_sm").eqNullSafe(F.col("current_volume"))).select(
        *PLACE, "nm_id", F.col("volume_sm").alias("stored_volume"), "current_volume")
