"""Declared schemas of the barcode-creation feed.

One place holds what the message carries, which fields the jobs keep, and how each kept field is stored
(type, default and allowed range). Everything else derives from these lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Tag written into the `entry` column of every output row, naming where the rows came from.
ENTRY_TAG = "shkCreate_kafka"

# The broker envelope of one message, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_L, _S, _B = T.LongType(), T.StringType(), T.BooleanType()

# The 43 declared payload fields of a barcode-creation message, in declaration order.
# shk_id and dt are declared non-nullable; decoding does not enforce it (see validate.bad_message_reasons).
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("shk_id", _L), ("wbsticker_id", _L), ("barcode", _S), ("chrt_id", _L), ("nm_id", _L),
    ("dt", _S), ("employee_id", _L), ("place_id", _L), ("state_id", _S), ("office_id", _L),
    ("wh_id", _L), ("is_stock", _B), ("is_podsort", _B), ("box_id", _L), ("container_id", _L),
    ("transfer_box_id", _L), ("pallet_id", _L), ("place_name", _S), ("stage", _L), ("street", _L),
    ("section", _L), ("rack", _L), ("field", _L), ("place_type_id", _L), ("ext_barcode", _L),
    ("no_wb_sticker", _B), ("goods_sticker", _L), ("goods_sticker_type", _L), ("tare", _L), ("tare_type", _S),
    ("gi_id", _L), ("supplier_id", _L), ("imei", _L), ("serial_number", _L), ("fur_mark", _L),
    ("invdet_id", _L), ("expire_dt", _S), ("has_excise", _B), ("supplier_box_id", _L), ("is_surplus", _B),
    ("supplier_boxcode", _S), ("ext_ids", _S), ("correction_dt", _S),
]

# Fields declared non-nullable in the message schema.
REQUIRED_FIELDS = ("shk_id", "dt")

# The 19 fields the full job keeps from each message, in the job's order.
KEPT_FIELDS = (
    "shk_id", "wbsticker_id", "barcode", "chrt_id", "nm_id", "dt", "employee_id",
    "place_id", "state_id", "tare", "tare_type",
    "gi_id", "supplier_id", "invdet_id", "expire_dt", "has_excise",
    "supplier_box_id", "is_surplus", "ext_ids",
)

# The two fields of a test-topic message.
SIMPLE_FIELDS: list[tuple[str, T.DataType]] = [("shk_id", _L), ("chrt_id", _L)]

UINT32_MAX = 4294967295


@dataclass(frozen=True)
class StagingColumn:
    """How one kept field is stored: Spark type, value for null, and the allowed range of integers."""

    name: str
    dtype: str
    default: object
    min_value: int | None = None
    max_value: int | None = None


def _u64(name: str) -> StagingColumn:
    return StagingColumn(name, "bigint", 0, 0, None)


def _text(name: str) -> StagingColumn:
    return StagingColumn(name, "string", "")


# The 18 staged columns of the full job in stored order: unsigned ids are non-negative longs,
# supplier_id is a 32-bit unsigned value, supplier_box_id is signed, flags are 0/1.
STAGING_COLUMNS: tuple[StagingColumn, ...] = (
    _u64("shk_id"), _text("barcode"), _u64("chrt_id"), _u64("nm_id"),
    StagingColumn("dt", "timestamp_ntz", "1970-01-01 00:00:00"),
    _u64("employee_id"), _u64("place_id"), _text("state_id"), _u64("tare"), _text("tare_type"),
    _u64("gi_id"), StagingColumn("supplier_id", "bigint", 0, 0, UINT32_MAX), _u64("invdet_id"),
    StagingColumn("expire_dt", "timestamp_ntz", "1970-01-01 00:00:00"),
    StagingColumn("has_excise", "smallint", 0, 0, 1),
    StagingColumn("supplier_box_id", "bigint", 0),
    StagingColumn("is_surplus", "smallint", 0, 0, 1),
    _text("ext_ids"),
)

STAGING_NAMES = tuple(c.name for c in STAGING_COLUMNS)

# Output of the full job: the staged columns, the product volume and the source tag.
ENRICHED_COLUMNS = STAGING_NAMES + ("volume_sm", "entry")

ENRICHED_DDL = ", ".join([f"{c.name} {c.dtype}" for c in STAGING_COLUMNS] + ["volume_sm bigint", "entry string"])

# Output of the simple job.
SELF_LOOKUP_COLUMNS = ("shk_id", "chrt_id", "shk_id_new", "chrt_id_new", "entry")

# Integer columns whose stored type is unsigned, with their upper bound (None: any non-negative long).
UNSIGNED_RANGES: dict[str, int | None] = {
    c.name: c.max_value
    for c in STAGING_COLUMNS
    if c.dtype == "bigint" and c.min_value == 0
}


def struct_of(fields: list[tuple[str, T.DataType]], names: tuple[str, ...] | None = None) -> T.StructType:
    """A StructType of the given fields, optionally pruned to `names` (kept in `fields` order)."""
    keep = set(names) if names is not None else None
    return T.StructType([T.StructField(n, t) for n, t in fields if keep is None or n in keep])


MESSAGE_SCHEMA = struct_of(MESSAGE_FIELDS)
SIMPLE_SCHEMA = struct_of(SIMPLE_FIELDS)

# The dimension of product volumes: several versions per product.
VOLUME_COLUMNS = ("nm_id", "vol", "version", "loaded_at")
