"""Runnable batch jobs over a folder of feed tables.

Each function takes a SparkSession and the folder holding `shk_create_raw`, `shk_test_raw` and
`nm_volume_versions` (one Parquet dataset each) and returns a DataFrame; nothing is collected.
Streaming jobs are in `conveyor.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.clean import clean_expiry_date, fill_string, in_range_or_default, to_flag
from conveyor.functions.time import parse_iso_timestamp, shift_timestamp
from conveyor.operators.conform import range_violations
from conveyor.operators.decode import decode_messages
from conveyor.operators.validate import bad_message_report
from conveyor.plans import full_job, simple_job
from conveyor.schemas import MESSAGE_FIELDS
from conveyor.sources.tables import read_table, spread
from conveyor.streaming.runner import work_folder

TOPIC_TABLE = "shk_create_raw"
TEST_TOPIC_TABLE = "shk_test_raw"
VOLUME_TABLE = "nm_volume_versions"
ID = full_job.MESSAGE_ID


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, TOPIC_TABLE))


def _volumes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VOLUME_TABLE)


def _decoded(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    return decode_messages(_topic(spark, folder), MESSAGE_FIELDS, names, ID)


# --- decoding and cleaning, one row per message -------------------------------------------------------

def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded against the declared 43-field schema; bad payloads give rows of nulls."""
    return decode_messages(_topic(spark, folder), MESSAGE_FIELDS, None, ID)


def projected_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 19 fields the full job keeps, in the job's order, next to partition and offset; nothing cleaned."""
    return full_job.decode_kept_fields(_topic(spark, folder))


def event_time_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's event-time text and the UTC instant it denotes (null for unaccepted shapes)."""
    d = _decoded(spark, folder, "dt")
    return d.select(*ID, F.col("dt").alias("dt_text"), parse_iso_timestamp("dt").alias("dt_utc"))


def shifted_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's stored event time: UTC plus three hours, cut to whole seconds."""
    d = _decoded(spark, folder, "dt")
    return d.select(*ID, shift_timestamp("dt", full_job.EVENT_TIME_SHIFT_HOURS).alias("dt"))


def expiry_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's expiry text and its cleaned date."""
    d = _decoded(spark, folder, "expire_dt")
    return d.select(*ID, F.col("expire_dt").alias("expire_text"), clean_expiry_date("expire_dt").alias("expire_date"))


def excise_surplus_flags(spark: SparkSession, folder: str) -> DataFrame:
    """has_excise and is_surplus as stored 0/1 flags: 1 only for the JSON value true."""
    d = _decoded(spark, folder, "has_excise", "is_surplus")
    return d.select(*ID, to_flag("has_excise").alias("has_excise"), to_flag("is_surplus").alias("is_surplus"))


def filled_ext_ids(spark: SparkSession, folder: str) -> DataFrame:
    """ext_ids as non-null text: decoded value, nested values as compact JSON, '' when absent."""
    d = _decoded(spark, folder, "ext_ids")
    return d.select(*ID, fill_string("ext_ids").alias("ext_ids"))


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows: partition, offset and the 18 cleaned, typed, never-null columns, before any lookup."""
    return full_job.stage_messages(_topic(spark, folder))


def unsigned_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every (message, column) whose decoded value does not fit its unsigned staging type."""
    return range_violations(full_job.decode_kept_fields(_topic(spark, folder)))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the declared schema cannot fully accept, with the first reason that applies."""
    return bad_message_report(_topic(spark, folder))


# --- the volume dimension and the lookup --------------------------------------------------------------

def current_volume_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The volume dimension collapsed to one current row per product."""
    return full_job.current_volumes(_volumes(spark, folder))


def _staged_nm_ids(spark: SparkSession, folder: str) -> DataFrame:
    d = _decoded(spark, folder, "nm_id")
    return d.select(*ID, in_range_or_default("nm_id", 0, None, 0).cast("bigint").alias("nm_id"))


def volumes_of_named_products(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows of the products the messages name (cleaned nm_id), unchanged and before collapsing."""
    return full_job.volumes_for_keys(_volumes(spark, folder), _staged_nm_ids(spark, folder))


def message_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """partition, offset, cleaned nm_id and the product's current volume (0 without a dimension row)."""
    staged = _staged_nm_ids(spark, folder)
    return full_job.attach_volume(staged, _volumes(spark, folder)).select(*ID, "nm_id", "volume_sm")


# --- the full job as one batch -------------------------------------------------------------------------

def enrich_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The full job over the whole topic as one batch: 20 columns, one row per message."""
    return full_job.enrich(_topic(spark, folder), _volumes(spark, folder))


def enrich_backfill_null_misses(spark: SparkSession, folder: str) -> DataFrame:
    """The full job where a product without a dimension row gets a null volume instead of 0."""
    return full_job.enrich(_topic(spark, folder), _volumes(spark, folder), fill="null")


def enrich_backfill_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """The full job with the volume that was current at each message's broker timestamp."""
    staged = full_job.stage_messages(_topic(spark, folder), [*ID, "timestamp"])
    return full_job.tag(full_job.attach_volume_as_of(staged, _volumes(spark, folder), "timestamp"))


def enrich_backfill_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The full job in strict mode: an unsigned value out of range raises a `StagingRangeError` before any row is written."""
    return full_job.enrich(_topic(spark, folder), _volumes(spark, folder), strict=True)


def enrich_backfill_with_quarantine(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """The full job over accepted messages; rejected ones go to a quarantine table with reason and raw bytes.

    Messages are decoded once: the staged rows, with their reason, are written to a run folder under the
    checkpoint folder (which also cuts the lineage), then split into the quarantine table (at
    `quarantine_path`, or beside the staged rows) and the accepted rows that are enriched and returned.
    """
    root = work_folder(spark, "quarantine")
    staged_path = f"{root}/staged"
    full_job.stage_with_reasons(_topic(spark, folder)).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    path = quarantine_path or f"{root}/quarantine"
    staged.where(F.col("reason").isNotNull()).select(*ID, "reason", "value").write.parquet(path)
    accepted = staged.where(F.col("reason").isNull()).drop("reason", "value")
    return full_job.tag(full_job.attach_volume(accepted, _volumes(spark, folder)))


# --- the simple job as one batch -----------------------------------------------------------------------

def self_lookup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The simple job over the whole test topic: each message with the ids of the first message sharing its shk_id."""
    staged = simple_job.stage_test_messages(spread(read_table(spark, folder, TEST_TOPIC_TABLE)))
    return simple_job.self_lookup(staged)
