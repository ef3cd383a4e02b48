"""Validation of message payloads against the declared message schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyor.functions.payload import decode_json, is_blank, is_json_object, payload_text
from conveyor.schemas import MESSAGE_FIELDS, REQUIRED_FIELDS, struct_of

# Reasons, in the order they are checked; the first that applies is reported.
REASONS = ("null", "empty", "not_object", "no_shk_id", "no_dt")


def bad_message_reason(value: Column, decoded_required: Sequence[Column] | None = None) -> Column:
    """Why a payload is rejected, or null when the declared schema accepts it fully.

    `decoded_required` are the decoded non-nullable fields (shk_id, dt) when the caller already has them;
    otherwise they are decoded here with a two-field schema.
    """
    text = payload_text(value)
    if decoded_required is None:
        parsed = decode_json(text, struct_of(MESSAGE_FIELDS, REQUIRED_FIELDS))
        decoded_required = [parsed.getField(n) for n in REQUIRED_FIELDS]
    shk_id, dt = decoded_required
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(is_blank(value), F.lit("empty"))
        .when(~is_json_object(text, list(decoded_required)), F.lit("not_object"))
        .when(shk_id.isNull(), F.lit("no_shk_id"))
        .when(dt.isNull(), F.lit("no_dt"))
    )


def bad_message_report(raw: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per rejected message with its reason; accepted messages are absent. A narrow map, no shuffle.

    Each message yields zero or one finding through a generator rather than a filter, so the parse stays
    where the input is (after any spreading repartition) instead of being pushed into the scan.
    """
    reason = bad_message_reason(F.col("value"))
    finding = F.when(reason.isNotNull(), F.struct(reason.alias("reason")))
    return raw.select(*keep, F.inline(F.filter(F.array(finding), lambda x: x.isNotNull())))
