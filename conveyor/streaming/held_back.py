"""Streams that decide on a message by what comes before or after it: repeated payloads, awaited volumes.

Both keep what they must remember in the stream's checkpoint and forget it once its time is over. They need
messages to arrive in the order of their times, apart from a delay that is a parameter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from conveyor.functions.clean import in_range_or_default
from conveyor.operators.decode import decode_messages
from conveyor.plans import full_job
from conveyor.schemas import ENVELOPE_SCHEMA, MESSAGE_FIELDS
from conveyor.streaming.runner import counted_batches, run_batches
from conveyor.streaming.sinks import BatchFileSink

DELAY = "10 minutes"
PLACE = ("topic", "partition", "offset")


# --- repeated payloads ------------------------------------------------------------------------------------

def without_repeats(messages: DataFrame, pause: str = "1 hour", delay: str = DELAY) -> DataFrame:
    """The stream's messages without those whose payload came again within `pause` of its last copy.

    Copies that follow each other within the pause form a session window, of which the first message is kept.
    It is passed on, and its payload forgotten, once the session is over. Null and empty payloads are no copies.
    """
    whose = F.when(F.octet_length("value") > 0, F.sha2("value", 256)).otherwise(F.concat_ws(":", "partition", "offset"))
    first = F.min(F.struct("timestamp", "partition", "offset", "key", "value", "timestampType")).alias("first")
    sessions = messages.withWatermark("timestamp", delay).groupBy("topic", whose.alias("payload"), F.session_window("timestamp", pause))
    return sessions.agg(first).select("topic", "first.*").select(*ENVELOPE_SCHEMA.fieldNames())


def start_topic_without_repeats(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                                pause: str = "1 hour", delay: str = DELAY) -> StreamingQuery:
    """Copy a stream of envelopes to Parquet files under `path`, each message once, without repeated payloads."""
    return (without_repeats(messages, pause, delay).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# --- awaited volumes --------------------------------------------------------------------------------------

WAIT_SECONDS = 86_400
# Products are dealt to BUCKETS, each with a state of its own; more products want more buckets. The messages of a
# bucket are dealt to PARTS, each of which knows the bucket's volumes, so that a hot product is no single task.
BUCKETS, PARTS = 32, 4
RELEASED = "topic string, partition int, offset long, value binary, written_at timestamp"
WAITING = ("products array<long>, volumes array<long>, "
           "waiting array<struct<nm_id:long,topic:string,partition:int,offset:long,value:binary,arrived:long>>")
MESSAGE = ["nm_id", *PLACE, "value", "arrived"]


def released(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, wait: int) -> Iterator[pd.DataFrame]:
    """The messages of some products that need not wait any longer, with the time at which they may go.

    A message goes when it arrives if a volume of its product has arrived by then, otherwise with the first
    volume, or `wait` microseconds after its arrival. The state has each product's first volume and the messages
    that still wait.
    """
    products, volumes, waiting = state.get if state.exists else ([], [], [])
    known = [pd.Series(volumes, index=products, dtype="int64")]
    held = [pd.DataFrame([tuple(w) for w in waiting], columns=MESSAGE)] if waiting else []
    for batch in [] if state.hasTimedOut else batches:
        given = batch[batch["is_volume"]]
        known.append(given.groupby("nm_id")["arrived"].min())
        held.append(batch.loc[~batch["is_volume"], MESSAGE])
    first = pd.concat(known).groupby(level=0).min()
    messages = pd.concat(held) if held else pd.DataFrame(columns=MESSAGE)
    arrived, passed = messages["arrived"].astype("int64"), state.getCurrentWatermarkMs() * 1000
    latest = arrived + wait
    volume = messages["nm_id"].map(first)
    goes = volume.notna() | (latest < passed)
    written = volume.fillna(latest).astype("int64").clip(lower=arrived, upper=latest)
    stay = messages[~goes]
    state.update((first.index.tolist(), first.tolist(), list(stay.itertuples(index=False, name=None))))
    if len(stay):
        state.setTimeoutTimestamp(int(max(latest[~goes].min(), passed) // 1000 + 2))
    if goes.any():
        yield messages.loc[goes, [*PLACE, "value"]].assign(written_at=pd.to_datetime(written[goes], unit="us", utc=True))


def awaited(messages: DataFrame, volumes: DataFrame, wait_seconds: int = WAIT_SECONDS, delay: str = DELAY) -> DataFrame:
    """topic, partition, offset, value and written_at of a stream's messages, each held back until its product has a volume.

    `volumes` is a stream of nm_id and arrived_at.
    """
    payload = decode_messages(messages, MESSAGE_FIELDS, ["nm_id"], [*PLACE, "value", "timestamp"])
    asked = payload.select(
        in_range_or_default("nm_id", 0, None, 0).cast("bigint").alias("nm_id"), F.pmod(F.xxhash64(*PLACE), F.lit(PARTS)).alias("part"),
        F.col("timestamp").alias("time"), F.lit(False).alias("is_volume"), *PLACE, "value")
    given = volumes.select(
        "nm_id", F.explode(F.array(*(F.lit(i).cast("long") for i in range(PARTS)))).alias("part"), F.col("arrived_at").alias("time"),
        F.lit(True).alias("is_volume"), F.lit(None).cast("string").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.lit(None).cast("binary").alias("value"))
    both = asked.unionByName(given).withWatermark("time", delay).withColumns({
        "arrived": F.unix_micros("time"), "bucket": F.pmod(F.xxhash64("nm_id"), F.lit(BUCKETS))})
    wait = wait_seconds * 1_000_000
    return both.groupBy("bucket", "part").applyInPandasWithState(
        lambda key, batches, state: released(key, batches, state, wait), RELEASED, WAITING, "append", GroupStateTimeout.EventTimeTimeout)


def start_awaiting_enrich_stream(messages: DataFrame, volumes: DataFrame, load_dimension: Callable[[], DataFrame],
                                 sink: BatchFileSink, checkpoint: str, trigger: dict | None = None,
                                 wait_seconds: int = WAIT_SECONDS, delay: str = DELAY) -> StreamingQuery:
    """The full job, where a message waits for the first volume of its product, `wait_seconds` at most.

    `load_dimension` gives the dimension rows with their `arrived_at`; a message gets the volume that was current
    when it was let go.
    """
    def stage(batch: DataFrame) -> DataFrame:
        return full_job.stage_messages(batch, [*PLACE, "written_at"])

    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        enriched = full_job.attach_volume_as_of(staged, load_dimension(), "written_at", arrival="arrived_at")
        sink.write(full_job.tag(enriched, [*PLACE, "written_at"]), batch_id)
    return run_batches(awaited(messages, volumes, wait_seconds, delay), counted_batches(handle, prepare=stage), checkpoint, trigger)
