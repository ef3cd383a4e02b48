"""Tables that a stream keeps current, revising what late messages change: hourly volumes and work sessions.

A batch first stores the few columns that it needs of its messages, by day. It then counts anew only the hours or
sessions that it touches, from all messages stored for them, and writes these rows beside the earlier ones.
Readers take the latest revision. Batches may come in any order and be replayed; the tables end the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conveyor.functions.clean import in_range_or_default
from conveyor.functions.time import shift_timestamp
from conveyor.operators.decode import decode_messages
from conveyor.operators.lookup import left_join_skew_safe
from conveyor.plans import full_job
from conveyor.schemas import MESSAGE_FIELDS
from conveyor.sources.tables import read_written
from conveyor.streaming.runner import counted_batches, run_batches
from conveyor.streaming.sinks import BatchFileSink

ITEMS_DDL = "wh_id bigint, hour timestamp_ntz, shk_id bigint, nm_id bigint, batch_id bigint, day date"
HOURS_DDL = "wh_id bigint, hour timestamp_ntz, items bigint, no_volume bigint, volume decimal(38,0), batch_id bigint"
WORK_DDL = "employee_id bigint, dt timestamp_ntz, shk_id bigint, place_id bigint, batch_id bigint, day date"
SESSIONS_DDL = ("employee_id bigint, started timestamp_ntz, ended timestamp_ntz, messages bigint, items bigint, "
                "places bigint, batch_id bigint")
PAUSE_SECONDS = 3600


def cleaned_id(name: str) -> Column:
    """An id as the full job stores it: 0 when missing or negative."""
    return in_range_or_default(name, 0, None, 0).cast("bigint").alias(name)


def stored_time(name: str = "dt") -> Column:
    """A message's event time as the full job stores it: 1970-01-01 00:00:00 when it can't be read."""
    return F.coalesce(shift_timestamp(name, full_job.EVENT_TIME_SHIFT_HOURS), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def rows_where(df: DataFrame, condition: str) -> DataFrame:
    """The rows that meet a condition, through a generator: a filter would move below the decoding and repeat it."""
    return df.select(F.inline(F.when(F.expr(condition), F.array(F.struct(*df.columns)))))


def handled_items(envelopes: DataFrame) -> DataFrame:
    """wh_id, hour, shk_id and nm_id of every message that names an item."""
    decoded = decode_messages(envelopes, MESSAGE_FIELDS, ["wh_id", "dt", "shk_id", "nm_id"], keep=())
    return rows_where(decoded.select(cleaned_id("wh_id"), F.date_trunc("hour", stored_time()).cast("timestamp_ntz").alias("hour"),
                                     cleaned_id("shk_id"), cleaned_id("nm_id")), "shk_id <> 0")


def hourly_totals(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Items of each warehouse and hour, those without a volume, and the others' total volume.

    A pair of shk_id and nm_id counts once in an hour, however many messages repeat it.
    """
    volumes = full_job.current_volumes(dimension).select("nm_id", "vol")
    return left_join_skew_safe(items.distinct(), volumes, ["nm_id"]).groupBy("wh_id", "hour").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("vol").isNull()).alias("no_volume"),
        F.coalesce(F.sum(F.col("vol").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("volume"))


def start_hourly_volumes(messages: DataFrame, load_dimension: Callable[[], DataFrame], path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly volumes under `path` current from a stream of envelopes."""
    items, hours = BatchFileSink(f"{path}/items", partition_by=["day"]), BatchFileSink(f"{path}/hours")

    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        spark, keys = staged.sparkSession, ["day", "wh_id", "hour"]
        items.write(staged.withColumn("day", F.to_date("hour")), batch_id)
        stored = read_written(spark, items.path, ITEMS_DDL)
        touched = stored.where(F.col("batch_id") == batch_id).select(*keys).distinct()
        known = stored.join(touched, keys, "left_semi").select("wh_id", "hour", "shk_id", "nm_id")
        hours.write(hourly_totals(known, load_dimension()), batch_id)
    return run_batches(messages, counted_batches(handle, ("partition", "offset"), lambda m: handled_items(m).distinct()),
                       checkpoint, trigger)


def hourly_volumes(spark: SparkSession, path: str) -> DataFrame:
    """The latest totals of each warehouse and hour."""
    written = read_written(spark, f"{path}/hours", HOURS_DDL)
    latest = F.max_by(F.struct("items", "no_volume", "volume"), "batch_id").alias("latest")
    return written.groupBy("wh_id", "hour").agg(latest).select("wh_id", "hour", "latest.*")


def worked_messages(envelopes: DataFrame) -> DataFrame:
    """employee_id, dt, shk_id and place_id of every message that names an employee and a time."""
    decoded = decode_messages(envelopes, MESSAGE_FIELDS, ["employee_id", "dt", "shk_id", "place_id"], keep=())
    return rows_where(decoded.select(
        cleaned_id("employee_id"), shift_timestamp("dt", full_job.EVENT_TIME_SHIFT_HOURS).alias("dt"), cleaned_id("shk_id"),
        cleaned_id("place_id")), "employee_id <> 0 AND dt IS NOT NULL")


def seconds(time: str) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def joined_spans(spans: DataFrame, pause_seconds: int) -> DataFrame:
    """Spans (employee_id, started, ended, is_new) joined where no pause lies between them."""
    ordered = Window.partitionBy("employee_id").orderBy("started", "ended")
    before = F.max("ended").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("before", before).withColumn(
        "opens", F.coalesce((seconds("started") - seconds("before") > pause_seconds).cast("int"), F.lit(1)))
    return opens.withColumn("number", F.sum("opens").over(ordered)).groupBy("employee_id", "number").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.max("is_new").alias("is_new")).drop("number")


def start_work_sessions(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        pause_seconds: int = PAUSE_SECONDS) -> StreamingQuery:
    """Keep the employees' work sessions under `path` current from a stream of envelopes.

    Messages of one employee within one `pause_seconds` of the clock are always in one session. Only the first and
    last time of each such stretch are put in order, so an id with very many messages is no long task.
    """
    work, sessions = BatchFileSink(f"{path}/messages", partition_by=["day"]), BatchFileSink(f"{path}/sessions")

    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        spark = staged.sparkSession
        work.write(staged.withColumn("day", F.to_date("dt")), batch_id)
        stored = read_written(spark, work.path, WORK_DDL)
        stretch = F.floor(seconds("dt") / pause_seconds).alias("stretch")
        new = stored.where(F.col("batch_id") == batch_id).groupBy("employee_id", stretch).agg(
            F.min("dt").alias("started"), F.max("dt").alias("ended"), F.lit(True).alias("is_new")).drop("stretch")
        earlier = work_sessions(spark, path).join(new.select("employee_id").distinct(), "employee_id", "left_semi").select(
            "employee_id", "started", "ended", F.lit(False).alias("is_new"))
        changed = joined_spans(new.unionByName(earlier), pause_seconds).where("is_new").select(
            "employee_id", "started", "ended", F.explode(F.sequence(F.to_date("started"), F.to_date("ended"))).alias("day"))
        within = F.col("dt").between(F.col("started"), F.col("ended"))
        counted = left_join_skew_safe(stored, changed, ["employee_id", "day"], within).where("started is not null")
        sessions.write(counted.groupBy("employee_id", "started", "ended").agg(
            F.count(F.lit(1)).alias("messages"), F.count_distinct(F.nullif("shk_id", F.lit(0))).alias("items"),
            F.count_distinct(F.nullif("place_id", F.lit(0))).alias("places")), batch_id)
    return run_batches(messages, counted_batches(handle, ("partition", "offset"), worked_messages), checkpoint, trigger)


def work_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The current sessions. Messages only ever lengthen or join sessions, so a later revision covers those it replaces."""
    written = read_written(spark, f"{path}/sessions", SESSIONS_DDL)
    ordered = Window.partitionBy("employee_id").orderBy("started", F.desc("ended"), F.desc("batch_id"))
    covered = F.max("ended").over(ordered.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("started")
    return written.withColumn("covered", covered).where("covered is null or not covered").drop("covered", "batch_id")
