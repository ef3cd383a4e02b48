"""Streaming jobs: the full and simple jobs run as checkpointed micro-batch streams.

The live jobs read Kafka (`conveyor.sources.kafka_source`); the functions taking a feed folder replay the
topic tables through a topic archive instead, which gives the same capped, checkpointed, restartable
micro-batches without a broker. Every run works in a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import StreamingQueryException

from conveyor.plans import full_job, simple_job
from conveyor.schemas import ENRICHED_COLUMNS, ENRICHED_DDL, ENVELOPE_SCHEMA, SELF_LOOKUP_COLUMNS
from conveyor.sources.tables import dimension_loader, files_state, read_table, read_written, table_path
from conveyor.sources.topic import FILE_MESSAGES, files_per_batch, topic_archive_stream, write_topic_archive
from conveyor.streaming import held_back, live_tables
from conveyor.streaming.runner import checkpoint_location, counted_batches, run_batches, stored, work_folder
from conveyor.streaming.sinks import BatchFileSink, append_by_position


# Rate limits of the live jobs: messages per micro-batch and trigger interval.
FULL_JOB_BATCH_CAP = 500_000
FULL_JOB_TRIGGER = {"processingTime": "50 seconds"}
SIMPLE_JOB_BATCH_CAP = 50
SMALL_BATCH = 10_000
SIMPLE_JOB_TRIGGER = {"processingTime": "5 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}

APP = "conveyor"
TOPIC = "shk_create"
TEST_TOPIC = "shk_create_test"

OnWritten = Callable[[int], None]


class InjectedStop(RuntimeError):
    """Raised by `stop_after_write` to end a stream between a batch's write and its commit."""


def stop_after_write(batch_to_stop: int) -> OnWritten:
    """A hook that ends the stream once, right after batch `batch_to_stop` is written and before it commits."""
    fired = {"done": False}

    def hook(batch_id: int) -> None:
        if batch_id == batch_to_stop and not fired["done"]:
            fired["done"] = True
            raise InjectedStop(f"stopped after writing batch {batch_id}")
    return hook


def await_end(query: StreamingQuery, expect_stop: bool = False) -> bool:
    """Wait for a query to end; True when it ended by an injected stop."""
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        if expect_stop and "InjectedStop" in str(err):
            return True
        raise
    return False


def require_stop(stopped: bool, topic: DataFrame) -> None:
    """Raise if a run that was to be stopped ended by itself, unless its topic holds no message."""
    if not stopped and not topic.isEmpty():
        raise RuntimeError("the stream ended before the batch after which it was to stop")


# --- the full job --------------------------------------------------------------------------------------

def start_enrich_stream(messages: DataFrame, load_dimension: Callable[[], DataFrame], sink: BatchFileSink,
                        checkpoint: str, trigger: dict | None = None, fill: str = "default",
                        on_written: OnWritten | None = None) -> StreamingQuery:
    """Run the full job over a stream of envelopes.

    Each non-empty batch is decoded, cleaned and staged once, counted, enriched with the dimension read
    afresh for that batch, and written to `sink` (20 columns in order). Only the products that the batch names
    are collapsed to their current volumes. Empty batches do no work.
    """
    handle = enrich_batch_handler(load_dimension, sink, fill, on_written)
    return run_batches(messages, handle, checkpoint, trigger or FULL_JOB_TRIGGER)


def enrich_batch_handler(load_dimension: Callable[[], DataFrame], sink, fill: str = "default",
                         on_written: OnWritten | None = None) -> Callable[[DataFrame, int], None]:
    """The full job's per-batch function: clean, stage and count the batch, skip it when empty, enrich, write."""
    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        few = n <= FULL_JOB_BATCH_CAP
        named = full_job.volumes_for_keys(load_dimension(), staged, few)
        sink.write(full_job.tag(full_job.attach_volume(staged, F.broadcast(named) if few else named, fill)), batch_id)
        if on_written is not None:
            on_written(batch_id)
    return counted_batches(handle, spread_columns=("partition", "offset"), prepare=full_job.stage_messages)


def start_message_count_stream(messages: DataFrame, counts_sink: BatchFileSink, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Count the messages of each non-empty micro-batch (undecodable ones included)."""
    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        counts_sink.write(staged.sparkSession.createDataFrame([(batch_id, n)], "batch bigint, messages bigint"),
                          batch_id)
    return run_batches(messages, counted_batches(handle), checkpoint, trigger or FULL_JOB_TRIGGER)


def _archive(spark: SparkSession, envelopes: DataFrame, root: str, cap: int,
             mode: str = "errorifexists") -> Callable[[], DataFrame]:
    """Archive envelopes under `root`; the returned function streams the archive in batches of at most `cap` messages."""
    path, files = f"{root}/topic", files_per_batch(cap)
    write_topic_archive(envelopes, path, cap // files, mode)
    return lambda: topic_archive_stream(spark, path, files)


def current_volume_loader(spark: SparkSession, path: str) -> Callable[[], DataFrame]:
    """A function that gives the dimension's current rows, one per product, as the dimension is at every call.

    They are collapsed and stored when the dimension's files have changed since the last call, so a micro-batch
    doesn't read all versions of all products again. Every change leaves one such copy in a work folder.
    """
    load, seen, current = dimension_loader(spark, path), None, None

    def load_current() -> DataFrame:
        nonlocal seen, current
        state = files_state(spark, path)
        if state != seen:
            current = stored(full_job.current_volumes(load()), "current-volumes")
            seen = state
        return current
    return load_current


_SELF_LOOKUP_DDL = "shk_id BIGINT, chrt_id BIGINT, shk_id_new BIGINT, chrt_id_new BIGINT, entry STRING"


class _FeedRun:
    """Folders of one run over a feed folder: topic archive, checkpoints and outputs."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.root = work_folder(spark, name)

    def topic(self, table: str = "shk_create_raw") -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def dimension(self) -> Callable[[], DataFrame]:
        return current_volume_loader(self.spark, table_path(self.folder, "nm_volume_versions"))

    def checkpoint(self, topic: str = TOPIC, version: str = "v1") -> str:
        return checkpoint_location(f"{self.root}/checkpoints", APP, topic, version)

    def sink(self, version: str = "v1", columns=ENRICHED_COLUMNS) -> BatchFileSink:
        return BatchFileSink(f"{self.root}/output/{version}", columns)


def _small_cap(df: DataFrame, batches: int) -> int:
    return max(1, math.ceil(df.count() / batches))


def enrich_stream(spark: SparkSession, folder: str, cap: int = FULL_JOB_BATCH_CAP,
                  trigger: dict | None = None) -> DataFrame:
    """The full job as a stream over the whole topic, to the end of the input; returns what it wrote."""
    run = _FeedRun(spark, folder, "enrich-stream")
    stream = _archive(spark, run.topic(), run.root, cap)
    sink = run.sink()
    q = start_enrich_stream(stream(), run.dimension(), sink, run.checkpoint(),
                            trigger or BACKFILL_TRIGGER)
    await_end(q)
    return sink.read(spark, ENRICHED_DDL)


def message_counts_per_batch(spark: SparkSession, folder: str, cap: int = FULL_JOB_BATCH_CAP) -> DataFrame:
    """batch_id and message count of every non-empty micro-batch of the rate-limited topic stream."""
    run = _FeedRun(spark, folder, "batch-counts")
    stream = _archive(spark, run.topic(), run.root, cap)
    counts = BatchFileSink(f"{run.root}/counts", ["batch", "messages"])
    await_end(start_message_count_stream(stream(), counts, run.checkpoint(),
                                         BACKFILL_TRIGGER))
    return counts.read(spark, "batch bigint, messages bigint").select(
        F.col("batch").cast("bigint").alias("batch_id"), F.col("messages").cast("bigint"))


def enrich_stream_restart(spark: SparkSession, folder: str, batches: int = 4, stop_after: int = 0) -> DataFrame:
    """Stop the full stream after batch `stop_after` is written but not committed, restart it, run to the end.

    The restart replays the uncommitted batch, whose write replaces its earlier output.
    """
    run = _FeedRun(spark, folder, "enrich-restart")
    topic = run.topic()
    stream = _archive(spark, topic, run.root, _small_cap(topic, batches))
    sink = run.sink()
    first = start_enrich_stream(stream(), run.dimension(), sink, run.checkpoint(),
                                BACKFILL_TRIGGER, on_written=stop_after_write(stop_after))
    require_stop(await_end(first, expect_stop=True), topic)
    await_end(start_enrich_stream(stream(), run.dimension(), sink, run.checkpoint(),
                                  BACKFILL_TRIGGER))
    return sink.read(spark, ENRICHED_DDL)


def _cut_time(topic: DataFrame):
    row = topic.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def enrich_stream_incremental(spark: SparkSession, folder: str, cut=None, cap: int = FULL_JOB_BATCH_CAP) -> DataFrame:
    """Run the full stream over the messages before `cut`, stop, add the rest, resume with the same checkpoint.

    The resumed run reads only the files added after the stop; the destination ends with every message once.
    """
    run = _FeedRun(spark, folder, "enrich-incremental")
    topic = run.topic()
    cut = cut if cut is not None else _cut_time(topic)
    before = topic.where(F.col("timestamp") < F.lit(cut))
    after = topic.where(~(F.col("timestamp") < F.lit(cut)))
    stream = _archive(spark, before, run.root, cap)
    sink = run.sink()
    await_end(start_enrich_stream(stream(), run.dimension(), sink, run.checkpoint(),
                                  BACKFILL_TRIGGER))
    _archive(spark, after, run.root, cap, mode="append")
    await_end(start_enrich_stream(stream(), run.dimension(), sink, run.checkpoint(),
                                  BACKFILL_TRIGGER))
    return sink.read(spark, ENRICHED_DDL)


def enrich_stream_new_version(spark: SparkSession, folder: str, cap: int = FULL_JOB_BATCH_CAP) -> DataFrame:
    """Run the full stream under checkpoint v1 to the end, then under a fresh v2 that replays from the start.

    Each version writes to its own output folder; the rows written under v2 are returned.
    """
    run = _FeedRun(spark, folder, "enrich-versions")
    stream, dimension = _archive(spark, run.topic(), run.root, cap), run.dimension()
    for version in ("v1", "v2"):
        await_end(start_enrich_stream(stream(), dimension, run.sink(version),
                                      run.checkpoint(version=version), BACKFILL_TRIGGER))
    return run.sink("v2").read(spark, ENRICHED_DDL)


def _create_destination_table(spark: SparkSession, location: str) -> str:
    name = f"conveyor_enriched_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} ({ENRICHED_DDL}) USING parquet LOCATION '{location}'")
    return name


class TableSink:
    """Append each batch to a catalog table by column position (at least once: a replayed batch appends again)."""

    def __init__(self, table: str):
        self.table = table

    def write(self, df: DataFrame, batch_id: int) -> None:
        append_by_position(df.select(*ENRICHED_COLUMNS), self.table)


def enrich_stream_to_table(spark: SparkSession, folder: str, cap: int = FULL_JOB_BATCH_CAP) -> DataFrame:
    """The full stream appending into a 20-column table by position; returns the table's content.

    The catalog entry is dropped at the end of the run; its files stay in the run's folder.
    """
    run = _FeedRun(spark, folder, "enrich-table")
    stream = _archive(spark, run.topic(), run.root, cap)
    location = f"{run.root}/table"
    table = _create_destination_table(spark, location)
    try:
        await_end(start_enrich_stream(stream(), run.dimension(), TableSink(table),
                                      run.checkpoint(), BACKFILL_TRIGGER))
    finally:
        spark.sql(f"DROP TABLE {table}")
    return read_written(spark, location, ENRICHED_DDL)


def topic_replay(spark: SparkSession, folder: str, cap: int = FULL_JOB_BATCH_CAP) -> DataFrame:
    """Subscribe to the topic from its earliest message and deliver every envelope unchanged (file sink)."""
    run = _FeedRun(spark, folder, "topic")
    stream = _archive(spark, run.topic(), run.root, cap)
    out = f"{run.root}/envelopes"
    q = (stream().writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())
    await_end(q)
    return spark.read.parquet(out)


# --- the simple job ------------------------------------------------------------------------------------

def start_self_lookup_stream(messages: DataFrame, sink: BatchFileSink, checkpoint: str, trigger: dict | None = None,
                             on_written: OnWritten | None = None) -> StreamingQuery:
    """Run the simple job over a stream of test-topic envelopes; each batch is matched only against itself.

    A small batch, as the job's limit makes them, is matched by one task in one pass.
    """
    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        small = n <= SMALL_BATCH
        sink.write(simple_job.self_lookup(staged.coalesce(1) if small else staged, in_one_pass=small), batch_id)
        if on_written is not None:
            on_written(batch_id)
    return run_batches(simple_job.stage_test_messages(messages), counted_batches(handle), checkpoint,
                       trigger or SIMPLE_JOB_TRIGGER)


def self_lookup_stream(spark: SparkSession, folder: str, cap: int = SIMPLE_JOB_BATCH_CAP) -> DataFrame:
    """The simple job as a capped stream over the whole test topic; returns what it wrote."""
    run = _FeedRun(spark, folder, "self-lookup")
    stream = _archive(spark, run.topic("shk_test_raw"), run.root, cap)
    sink = run.sink(columns=SELF_LOOKUP_COLUMNS)
    await_end(start_self_lookup_stream(stream(), sink, run.checkpoint(TEST_TOPIC),
                                       BACKFILL_TRIGGER))
    return sink.read(spark, _SELF_LOOKUP_DDL)


def self_lookup_stream_restart(spark: SparkSession, folder: str, cap: int = SIMPLE_JOB_BATCH_CAP,
                               stop_after: int = 0) -> DataFrame:
    """Stop the simple stream between batch `stop_after`'s write and commit, restart it, run to the end."""
    run = _FeedRun(spark, folder, "self-lookup-restart")
    topic = run.topic("shk_test_raw")
    stream = _archive(spark, topic, run.root, cap)
    sink = run.sink(columns=SELF_LOOKUP_COLUMNS)
    ckpt = run.checkpoint(TEST_TOPIC)
    first = start_self_lookup_stream(stream(), sink, ckpt, BACKFILL_TRIGGER,
                                     on_written=stop_after_write(stop_after))
    require_stop(await_end(first, expect_stop=True), topic)
    await_end(start_self_lookup_stream(stream(), sink, ckpt, BACKFILL_TRIGGER))
    return sink.read(spark, _SELF_LOOKUP_DDL)


# --- the dimension -------------------------------------------------------------------------------------

def volume_merge_stream(spark: SparkSession, folder: str, files: int = 4) -> DataFrame:
    """Stream the versioned dimension in `files` arrival files and upsert it into a compacted table.

    Rows are spread over the files by a hash, so batches carry versions of a product in arbitrary order.
    Returns the final table: one current row per product.
    """
    from conveyor.streaming.merge import current_table, start_volume_merge, volume_update_stream

    run = _FeedRun(spark, folder, "volume-merge")
    arrivals = f"{run.root}/arrivals"
    dim = read_table(spark, folder, "nm_volume_versions").select("nm_id", "vol", "version", "loaded_at")
    dim.repartition(files, F.xxhash64("nm_id", "version", "loaded_at", "vol")).write.parquet(arrivals)
    table = f"{run.root}/current_volumes"
    await_end(start_volume_merge(volume_update_stream(spark, arrivals), table,
                                 checkpoint_location(f"{run.root}/checkpoints", APP, "nm_volume_versions"),
                                 BACKFILL_TRIGGER))
    return current_table(spark, table)


# --- tables kept current -------------------------------------------------------------------------------

def hourly_volume_stream(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Goods and volume per warehouse and hour, kept current over the whole topic in `batches` micro-batches."""
    run = _FeedRun(spark, folder, "hourly-volumes")
    topic, table = run.topic(), f"{run.root}/table"
    stream = _archive(spark, topic, run.root, _small_cap(topic, batches))
    await_end(live_tables.start_hourly_volumes(stream(), run.dimension(), table, run.checkpoint()))
    return live_tables.hourly_volumes(spark, table)


def work_session_stream(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Work sessions of employees, kept current over the whole topic in `batches` micro-batches."""
    run = _FeedRun(spark, folder, "work-sessions")
    topic, table = run.topic(), f"{run.root}/table"
    stream = _archive(spark, topic, run.root, _small_cap(topic, batches))
    await_end(live_tables.start_work_sessions(stream(), table, run.checkpoint()))
    return live_tables.work_sessions(spark, table)


# --- messages decided on by what comes before or after them --------------------------------------------

def steps_of(table: DataFrame, time: str, steps: int) -> list[Column]:
    """Conditions on a time that cut it into `steps` periods, each with about as many of the table's rows."""
    edges = table.agg(F.percentile_approx(time, [i / steps for i in range(1, steps)])).first()[0] or []
    edges = sorted(set(edges))
    after = [F.lit(True), *(F.col(time) > F.lit(e) for e in edges)]
    until = [*(F.col(time) <= F.lit(e) for e in edges), F.lit(True)]
    return [a & b for a, b in zip(after, until)]


def closing_message(topic: DataFrame, after: str) -> DataFrame:
    """An envelope without topic or payload, so long after the last message that nothing waits any more."""
    end = topic.agg(F.max("timestamp").alias("last")).where("last is not null").select((F.col("last") + F.expr(f"INTERVAL {after}")).alias("timestamp"))
    known = {"timestamp": F.col("timestamp"), "partition": F.lit(-1), "offset": F.lit(-1), "timestampType": F.lit(0)}
    return end.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA))


def distinct_topic_stream(spark: SparkSession, folder: str, steps: int = 4) -> DataFrame:
    """Copy the topic without payloads that were sent again, as it arrives in `steps` parts; returns the copy."""
    run = _FeedRun(spark, folder, "distinct-topic")
    topic, out = run.topic(), f"{run.root}/messages"
    parts = [topic.where(period) for period in steps_of(topic, "timestamp", steps)]
    for part in [*parts, closing_message(topic, "2 HOURS")]:
        write_topic_archive(part, f"{run.root}/topic", FILE_MESSAGES, mode="append")
        stream = topic_archive_stream(spark, f"{run.root}/topic", max_files_per_trigger=None)
        await_end(held_back.start_topic_without_repeats(stream, out, run.checkpoint()))
    return read_written(spark, out, ENVELOPE_SCHEMA)


AWAITED_DDL = f"topic string, partition int, offset bigint, written_at timestamp, {ENRICHED_DDL}"


def awaited_volume_stream(topic: DataFrame, volumes: DataFrame, steps: int = 4) -> DataFrame:
    """The full job with messages that wait for their product's volume, as both tables arrive in `steps` parts.

    `volumes` has the dimension's rows and their `arrived_at`. Returns what the stream wrote.
    """
    spark = topic.sparkSession
    root = work_folder(spark, "awaited-volumes")
    volumes = stored(volumes, "volume-arrivals")
    sink = BatchFileSink(f"{root}/output", [*held_back.PLACE, "written_at", *ENRICHED_COLUMNS])
    given = volumes.select("nm_id", F.col("arrived_at").alias("timestamp"))
    parts = [(topic.where(period), given.where(period)) for period in steps_of(topic, "timestamp", steps)]
    end = closing_message(topic, "30 DAYS").select(F.lit(-1).cast("bigint").alias("nm_id"), "timestamp")
    for messages, given in [*parts, (topic.limit(0), end)]:
        write_topic_archive(messages, f"{root}/topic", FILE_MESSAGES, mode="append")
        given.withColumnRenamed("timestamp", "arrived_at").write.mode("append").parquet(f"{root}/volumes")
        arriving = spark.readStream.schema("nm_id bigint, arrived_at timestamp").parquet(f"{root}/volumes")
        await_end(held_back.start_awaiting_enrich_stream(
            topic_archive_stream(spark, f"{root}/topic", max_files_per_trigger=None), arriving, lambda: volumes, sink,
            checkpoint_location(f"{root}/checkpoints", APP, TOPIC)))
    return sink.read(spark, AWAITED_DDL)
