"""Decode message envelopes into typed columns of the fields a job keeps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conveyor.functions.payload import checked_json, first_reading, payload_text
from conveyor.schemas import MESSAGE_FIELDS, struct_of

_TEXT = "_text"
_PARSED = "_payload"


@cache
def _checked(schema: T.StructType) -> Column:
    """The checked payload, made once per schema: it's so large an expression that making it takes most of a second."""
    return checked_json(_TEXT, _PARSED, schema).alias(_PARSED)


def decode_messages(raw: DataFrame, fields: list[tuple[str, T.DataType]] = MESSAGE_FIELDS,
                    names: Sequence[str] | None = None, keep: Sequence[str] = ("partition", "offset"),
                    value: str = "value") -> DataFrame:
    """One row per envelope: the `keep` columns, then the decoded payload fields.

    `names` prunes the parse schema to the fields actually needed (in the order given); the JSON parser
    then skips everything else, which keeps the per-row cost proportional to what the job uses.
    Undecodable payloads give rows of nulls, never fewer rows.
    """
    wanted = tuple(names) if names is not None else tuple(n for n, _ in fields)
    schema = struct_of(fields, wanted)
    texts = raw.select(*keep, payload_text(value).alias(_TEXT))
    read = texts.select(*keep, _TEXT, first_reading(_TEXT, schema).alias(_PARSED))
    parsed = read.select(*keep, _checked(schema))
    return parsed.select(*keep, *[F.col(_PARSED).getField(n).alias(n) for n in wanted])
