"""Destinations of micro-batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.sources.tables import read_written


class BatchFileSink:
    """Parquet destination with one folder per micro-batch: `<path>/batch_id=<id>`.

    Writing a batch replaces that batch's folder, so a batch replayed after a crash between its write
    and its commit replaces its own earlier output instead of adding to it: each message is held once.
    Different checkpoint versions should use different paths so their outputs stay apart. With `partition_by`,
    a batch's folder is divided by these columns, so that readers skip the files they don't need. Rows of one
    division are brought together first, so that it has few files; Spark splits large ones over several tasks.
    """

    def __init__(self, path: str, columns: Sequence[str] | None = None, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.columns = list(columns) if columns is not None else None
        self.partition_by = list(partition_by)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={int(batch_id)}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*self.columns) if self.columns is not None else df
        if self.partition_by:
            out = out.hint("rebalance", *[F.col(c) for c in self.partition_by])
        out.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """Everything written so far, without the batch column; with a `schema`, an empty frame when nothing was written."""
        df = spark.read.parquet(self.path) if schema is None else read_written(spark, self.path, schema)
        cols = self.columns or [c for c in df.columns if c != "batch_id"]
        return df.select(*cols)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append to a catalog table, binding columns by position (INSERT INTO ... SELECT without a column list)."""
    df.write.insertInto(table)


def jdbc_column_names(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> list[str]:
    """Column names of a database table, in table order, read from an empty query."""
    probe = (spark.read.format("jdbc").option("url", url)
             .option("query", f"SELECT * FROM {table} WHERE 1 = 0"))
    for k, v in properties.items():
        probe = probe.option(k, v)
    return probe.load().columns


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                columns: Sequence[str] | None = None) -> None:
    """Append rows to a database table by column position, at least once.

    Credentials travel in `properties` (user, password, driver) and are never logged. The frame's columns
    are renamed to the table's, in order, so the first column lands in the first table column and so on.
    """
    spark = df.sparkSession
    target = list(columns) if columns is not None else jdbc_column_names(spark, url, table, properties)
    if len(target) != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns, the batch has {len(df.columns)}")
    df.toDF(*target).write.mode("append").jdbc(url, table, properties=dict(properties))
