"""Keep the current volume of every product up to date from a stream of versioned dimension rows.

A micro-batch appends its newest row of each product as a small part, whatever the size of the table. Readers
take the newest row per product from all parts, so a batch that is replayed changes nothing, nor does the whole
stream under a new checkpoint. Every few batches the parts are rewritten as one, from which readers then start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conveyor.plans.full_job import current_volumes
from conveyor.sources.tables import read_written
from conveyor.streaming.runner import counted_batches, run_batches

VOLUME_DDL = "nm_id bigint, vol bigint, version int, loaded_at timestamp"
COMPACT_AFTER = 100


def _generation(spark: SparkSession, path: str) -> int:
    return read_written(spark, f"{path}/compactions", "generation int").agg(F.max("generation")).first()[0] or 0


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """One current row per product. A storage error is raised, not taken for a missing table."""
    parts = read_written(spark, f"{path}/parts", f"{VOLUME_DDL}, generation int")
    return current_volumes(parts.where(F.col("generation") >= _generation(spark, path)))


def compact(spark: SparkSession, path: str) -> None:
    """Write the table's rows as one new generation; older parts are no longer read and may be removed."""
    generation = _generation(spark, path) + 1
    current_table(spark, path).write.mode("append").parquet(f"{path}/parts/generation={generation}")
    spark.createDataFrame([(generation,)], "generation int").coalesce(1).write.mode("append").parquet(f"{path}/compactions")


def start_volume_merge(updates: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                       on_written: Callable[[int], None] | None = None, compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    """Stream dimension rows into the table at `table_path`; its parts become one every `compact_after` batches."""
    path = table_path.rstrip("/")

    def handle(staged: DataFrame, batch_id: int, n: int) -> None:
        spark = staged.sparkSession
        current_volumes(staged).write.mode("append").parquet(f"{path}/parts/generation={_generation(spark, path)}")
        if (batch_id + 1) % compact_after == 0:
            compact(spark, path)
        if on_written is not None:
            on_written(batch_id)
    return run_batches(updates, counted_batches(handle), checkpoint, trigger)


def volume_update_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of dimension rows arriving as Parquet files in `path`."""
    return (spark.readStream.schema(VOLUME_DDL).option("maxFilesPerTrigger", int(max_files_per_trigger))
            .parquet(path))
