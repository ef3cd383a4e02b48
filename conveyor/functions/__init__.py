"""Column-level functions: payload text and JSON decoding, event-time parsing, value cleaning.

Each function maps Columns to a Column with built-in Spark expressions only, so it stays inside
whole-stage code generation and works the same on tables and on micro-batches.
"""

from conveyor.functions.clean import clean_expiry_date, fill_string, in_range_or_default, to_flag
from conveyor.functions.payload import decode_json, is_blank, is_json_object, payload_text
from conveyor.functions.time import micros_to_ntz, parse_iso_micros, parse_iso_timestamp, shift_timestamp

__all__ = [
    "clean_expiry_date", "fill_string", "in_range_or_default", "to_flag",
    "decode_json", "is_blank", "is_json_object", "payload_text",
    "micros_to_ntz", "parse_iso_micros", "parse_iso_timestamp", "shift_timestamp",
]
