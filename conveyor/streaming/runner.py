"""Run a transform over each micro-batch of a stream, with a checkpoint per app, topic and version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from conveyor.sources.tables import spread

BatchHandler = Callable[[DataFrame, int], None]
CountedHandler = Callable[[DataFrame, int, int], None]


def checkpoint_location(root: str, app: str, topic: str, version: str = "v1") -> str:
    """`<root>/<app>/<topic>/<version>`: a new version has no stream position and replays from the start."""
    return f"{root.rstrip('/')}/{app}/{topic}/{version}"


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    The folder is never removed by this library; it holds stream checkpoints and outputs of one run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{root.rstrip('/')}/conveyor/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new work folder and read back, so that what follows doesn't compute it again."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stage_batch(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist a batch so it is read once from the source and reused; released when the block ends.

    Lost cached blocks are recomputed from the batch's own offsets, so executor loss only costs time.
    """
    staged = df.persist(level)
    try:
        yield staged
    finally:
        staged.unpersist()


def counted_batches(handle: CountedHandler, spread_columns: tuple[str, ...] | None = None,
                    prepare: Callable[[DataFrame], DataFrame] | None = None) -> BatchHandler:
    """Wrap a handler: stage the batch, count it, and do no work at all for an empty batch.

    What `prepare` makes of the batch is staged in its place, so decoding and cleaning run once per batch.

    With `spread_columns`, a batch that arrives as fewer partitions than there are cores is hash-spread
    on those columns before staging, so the per-message work uses every core.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if spread_columns:
            batch = spread(batch, spread_columns)
        with stage_batch(prepare(batch) if prepare else batch) as staged:
            n = staged.count()
            if n == 0:
                return
            handle(staged, batch_id, n)
    return run


def run_batches(stream: DataFrame, handle: BatchHandler, checkpoint: str, trigger: dict | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Start `handle(batch, batch_id)` for every micro-batch; the position is kept in `checkpoint`.

    `trigger` is passed to `DataStreamWriter.trigger`, e.g. `{"processingTime": "50 seconds"}` for the live
    job or `{"availableNow": True}` for a backfill that stops when it has caught up.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
