"""Batch tables of the feed, one Parquet dataset per table in a folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table `name` from `folder`; selecting `columns` lets the scan read only those."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What has been written to `path` so far: an empty frame if nothing was; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def dimension_loader(spark: SparkSession, path: str,
                     columns: Sequence[str] = ("nm_id", "vol", "version", "loaded_at")) -> Callable[[], DataFrame]:
    """A function that reads the dimension afresh on every call.

    A file DataFrame fixes its file listing when it is created, so a stream calls the loader once per
    micro-batch to see the dimension as it is when the batch runs.
    """
    def load() -> DataFrame:
        return spark.read.parquet(path).select(*columns)
    return load


def files_state(spark: SparkSession, path: str) -> Row:
    """Number and hash of a table's files by name, size and time of change: another value when the table has changed.

    The files' contents are not read.
    """
    file = F.xxhash64("path", "length", "modificationTime")
    return spark.read.format("binaryFile").load(path).agg(F.count(F.lit(1)), F.bit_xor(file)).first()


def spread(df: DataFrame, columns: Sequence[str] = ("partition", "offset"), min_partitions: int | None = None) -> DataFrame:
    """Hash-spread a frame that has fewer partitions than the cluster has cores.

    A topic table stored as few large row groups scans as few tasks, and JSON decoding would then run on
    those few cores only. Spreading by the message id is deterministic, so a retried task rebuilds the
    same partitions. Inputs that already scan as enough tasks are returned unchanged, with no shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *columns)
