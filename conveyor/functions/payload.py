"""Message payloads: bytes to text, text to a typed struct.

Decoding follows a permissive JSON reading: a payload is accepted when it starts, after white space,
with one complete JSON object; anything after that object is ignored. Inside an accepted object a
missing, null or wrongly typed field is null on its own, unknown fields are ignored, names are
case-sensitive and a repeated name keeps its last value. A text field given a number, array or object
holds that value as compact JSON text. Spark's `from_json` reads so but for repeated names and for where an
object ends; the functions here see to these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space characters.
_WHITE_SPACE = " \t\n\r"
_MARK = "_unparsed"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column | str) -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def decode_json(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into `schema`; a payload that does not start with one complete JSON object gives null.

    The parser keeps the fields it read before an error, and marks such a row. Only marked rows are looked at
    again: a wrongly typed field leaves the object complete, a cut-off payload does not. If the object repeats a
    name, the parser may have kept an earlier value where the last one has the wrong type.
    """
    return checked_json(text, first_reading(text, schema), schema)


def _marked(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(_MARK, T.StringType())])


def first_reading(text: Column | str, schema: T.StructType) -> Column:
    """What the parser makes of the text, for `checked_json`."""
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, _marked(schema), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MARK, **_STRICT})


def checked_json(text: Column | str, parsed: Column | str, schema: T.StructType) -> Column:
    """`decode_json` from a `first_reading` of the text. Given as a stored column, that is parsed once per row."""
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    marked = _marked(schema)
    names = F.json_object_keys(col)
    return (F.when(parsed[_MARK].isNull(), parsed)
            .when(~is_json_object(col), F.lit(None).cast(marked))
            .when(F.size(F.array_distinct(names)) < F.size(names), _last_values(col, marked))
            .otherwise(parsed))


def _last_values(text: Column, schema: T.StructType) -> Column:
    """The object's fields by `schema`, each from the last entry of its name; a wrongly typed one is null."""
    kinds = F.map_entries(F.from_json(text, "map<string,variant>", _STRICT))
    texts = F.map_values(F.from_json(text, "map<string,string>", _STRICT))
    entries = F.reverse(F.transform(F.arrays_zip(kinds.alias("kinds"), texts.alias("texts")), lambda e: F.struct(
        e["kinds"]["key"].alias("name"), F.schema_of_variant(e["kinds"]["value"]).alias("kind"), e["texts"].alias("text"))))
    wanted = {T.LongType(): "BIGINT", T.BooleanType(): "BOOLEAN"}

    def value(found: Column, field: T.StructField) -> Column:
        last = F.get(F.filter(found, lambda e: e["name"] == field.name), F.lit(0))
        typed = last["text"].try_cast(field.dataType)
        kind = wanted.get(field.dataType)
        return (F.when(last["kind"] == kind, typed) if kind else typed).alias(field.name)

    # Through an array of one, so that the entries are made once for all fields.
    return F.get(F.transform(F.array(entries), lambda found: F.struct(*(value(found, f) for f in schema.fields))), F.lit(0))


def is_blank(value: Column | str) -> Column:
    """True when the payload has zero bytes or only white space."""
    col = F.col(value) if isinstance(value, str) else value
    return F.trim(col.cast("string"), F.lit(_WHITE_SPACE)) == F.lit("")


def is_json_object(text: Column | str, decoded_fields: list[Column] | None = None) -> Column:
    """True when the text starts, after white space, with one complete JSON object.

    When the already decoded fields are passed, the text is scanned only in rows where all of them are null,
    because `decode_json` yields a value only from a complete leading object.
    """
    col = F.col(text) if isinstance(text, str) else text
    complete = F.from_json(col, "map<string,variant>", _STRICT).isNotNull()
    return F.coalesce(*(F.when(f.isNotNull(), F.lit(True)) for f in decoded_fields or []), complete)
