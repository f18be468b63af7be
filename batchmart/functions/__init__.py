"""Column expressions shared by the operators and jobs."""

from batchmart.functions.columns import (
    OPEN_END,
    OPEN_END_TEXT,
    batch_label,
    feed_file_kind,
    file_name,
    is_filled,
    landing_feed,
    parse_day,
    plain_differs,
    null_safe_differs,
)

__all__ = [
    "OPEN_END",
    "OPEN_END_TEXT",
    "batch_label",
    "feed_file_kind",
    "file_name",
    "is_filled",
    "landing_feed",
    "parse_day",
    "plain_differs",
    "null_safe_differs",
]
