"""The full job: decode barcode-creation messages, clean and conform 18 fields, attach the product volume.

Every function maps DataFrames to DataFrames and does not know whether its input is a whole topic (a
backfill) or one micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.functions.clean import clean_expiry_date, fill_string, to_flag
from conveyor.functions.time import shift_timestamp
from conveyor.operators.conform import assert_in_range, conform_schema
from conveyor.operators.decode import decode_messages
from conveyor.operators.lookup import (as_of_intervals, as_of_join, key_counts, latest_version, left_any_join,
                                       semi_join_keys)
from conveyor.operators.validate import bad_message_reason
from conveyor.schemas import ENRICHED_COLUMNS, ENTRY_TAG, KEPT_FIELDS, MESSAGE_FIELDS, STAGING_COLUMNS, STAGING_NAMES

MESSAGE_ID = ("partition", "offset")
# Newest dimension row first by version, then load time, then the larger volume (a null volume lowest).
VOLUME_ORDER = ("version", "loaded_at", "vol")
EVENT_TIME_SHIFT_HOURS = 3

# The current row per product, stated as SQL: highest version, then latest load, then largest volume.
CURRENT_VOLUME_SQL = """
SELECT nm_id, vol, version, loaded_at
FROM (
    SELECT nm_id, vol, version, loaded_at,
           row_number() OVER (PARTITION BY nm_id
                              ORDER BY version DESC, loaded_at DESC, vol DESC NULLS LAST) AS rn
    FROM nm_volume_versions
) AS ranked
WHERE rn = 1
"""


def decode_kept_fields(raw: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """The 19 kept message fields, decoded with a schema pruned to them, next to `keep`."""
    return decode_messages(raw, MESSAGE_FIELDS, KEPT_FIELDS, keep)


def clean_fields(decoded: DataFrame, shift_hours: int = EVENT_TIME_SHIFT_HOURS) -> DataFrame:
    """Apply the job's cleaning rules to the decoded fields: event time, expiry, flags and external ids."""
    return decoded.withColumns({
        "dt": shift_timestamp("dt", shift_hours),
        "expire_dt": clean_expiry_date("expire_dt").cast("timestamp_ntz"),
        "has_excise": to_flag("has_excise"),
        "is_surplus": to_flag("is_surplus"),
        "ext_ids": fill_string("ext_ids"),
    })


def stage_messages(raw: DataFrame, keep: Sequence[str] = MESSAGE_ID, strict: bool = False) -> DataFrame:
    """Staging rows: `keep`, then the 18 staged columns, cleaned, typed and never null.

    With `strict=True` the input is checked first and a `StagingRangeError` names an offending column
    instead of letting out-of-range unsigned values become 0.
    """
    decoded = decode_kept_fields(raw, keep)
    if strict:
        assert_in_range(decoded)
    return conform_schema(clean_fields(decoded), STAGING_COLUMNS, keep)


def stage_with_reasons(raw: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Staging rows plus `reason` (why validation rejects the message, or null) and a rejected message's raw `value`.

    The reason reuses the decoded shk_id and dt, so accepted messages are parsed only once.
    """
    decoded = decode_messages(raw, MESSAGE_FIELDS, KEPT_FIELDS, [*keep, "value"])
    with_reason = decoded.withColumn(
        "reason", bad_message_reason(F.col("value"), [F.col("shk_id"), F.col("dt")])).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return conform_schema(clean_fields(with_reason), STAGING_COLUMNS, [*keep, "value", "reason"])


def current_volumes(dimension: DataFrame) -> DataFrame:
    """Current state of the versioned volume dimension: one row per product (nm_id, vol, version, loaded_at)."""
    return latest_version(dimension.select("nm_id", "vol", "version", "loaded_at"), ["nm_id"], VOLUME_ORDER)


def volumes_for_keys(dimension: DataFrame, staged: DataFrame, few: bool = False) -> DataFrame:
    """Dimension rows of the products the staged messages name, unchanged, before collapsing versions.

    With `few` messages their products are sent to every task, so that the dimension is read without a shuffle.
    """
    keys = key_counts(staged, ["nm_id"]).select("nm_id")
    return semi_join_keys(dimension, F.broadcast(keys) if few else keys, ["nm_id"])


def attach_volume(staged: DataFrame, dimension: DataFrame, fill: str = "default") -> DataFrame:
    """Staged rows plus `volume_sm`: the vol of the product's current dimension row.

    A product without any dimension row gets 0 (`fill="default"`) or null (`fill="null"`); a current row
    whose vol is null gives null. Rows are never multiplied.
    """
    right = current_volumes(dimension).select("nm_id", F.col("vol").alias("volume_sm"))
    return left_any_join(staged, right, ["nm_id"], ["volume_sm"], fill=fill)


def attach_volume_as_of(staged: DataFrame, dimension: DataFrame, time_col: str = "timestamp",
                        fill: str = "default", arrival: str = "loaded_at") -> DataFrame:
    """Staged rows plus the `volume_sm` that was current at each message's `time_col`.

    Only dimension rows whose `arrival` is at or before that time count; a message before the product's first
    one gets the miss value.
    """
    columns = dict.fromkeys(["nm_id", "vol", "version", "loaded_at", arrival])
    intervals = as_of_intervals(dimension.select(*columns), ["nm_id"], arrival, VOLUME_ORDER, ["vol"])
    intervals = intervals.withColumnRenamed("vol", "volume_sm")
    return as_of_join(staged, time_col, intervals, ["nm_id"], ["volume_sm"], fill=fill)


def tag(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 20 output columns in destination order (staged columns, volume_sm, entry), after `keep`."""
    return enriched.select(*keep, *STAGING_NAMES, "volume_sm", F.lit(ENTRY_TAG).alias("entry"))


def enrich(raw: DataFrame, dimension: DataFrame, fill: str = "default", strict: bool = False,
           keep: Sequence[str] = ()) -> DataFrame:
    """The whole job over envelopes: stage, attach the current volume, tag; 20 columns after `keep`."""
    staged = stage_messages(raw, MESSAGE_ID, strict=strict)
    return tag(attach_volume(staged, dimension, fill), keep)


__all__ = [
    "ENRICHED_COLUMNS", "MESSAGE_ID", "VOLUME_ORDER", "attach_volume", "attach_volume_as_of", "clean_fields",
    "current_volumes", "decode_kept_fields", "enrich", "stage_messages", "stage_with_reasons", "tag",
    "volumes_for_keys",
]
