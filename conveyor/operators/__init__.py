"""DataFrame-level operators: decode, conform, validate and skew-aware lookups."""

from conveyor.operators.conform import StagingRangeError, assert_in_range, conform_schema, range_violations
from conveyor.operators.decode import decode_messages
from conveyor.operators.lookup import (as_of_intervals, as_of_join, key_counts, latest_version, left_any_join,
                                       left_join_skew_safe, self_any_join, self_any_window, semi_join_keys)
from conveyor.operators.validate import bad_message_reason, bad_message_report

__all__ = [
    "StagingRangeError", "assert_in_range", "conform_schema", "range_violations",
    "decode_messages",
    "as_of_intervals", "as_of_join", "key_counts", "latest_version", "left_any_join", "left_join_skew_safe",
    "self_any_join", "self_any_window", "semi_join_keys",
    "bad_message_reason", "bad_message_report",
]
