"""Built-in column expressions for batch labels, dates, blanks and changes.

Everything here compiles to JVM expressions, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The validity end that marks an open (current) dimension version.
OPEN_END_TEXT = "9999-12-31"
OPEN_END = datetime.date(9999, 12, 31)

# Feed names and the file-name patterns of their files.
BOOKINGS = "bookings"
CUSTOMERS = "customers"
BOOKINGS_FILE = r"^bookings_.*\.csv$"
CUSTOMERS_FILE = r"^customers_.*\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def batch_label(path: str | Column) -> Column:
    """Batch label of a file: the text after its last '_', every '.csv' removed.

    The label is opaque: no date format is checked, and a path without '_'
    keeps its whole text.
    """
    return F.replace(F.substring_index(_col(path), "_", -1), F.lit(".csv"), F.lit(""))


def feed_file_kind(path: str | Column) -> Column:
    """'bookings' or 'customers' when the file name is a feed file, else NULL.

    Only ``bookings_*.csv`` and ``customers_*.csv`` count, so temporary uploads
    such as ``*.csv.tmp`` and markers such as ``_SUCCESS`` are not feed files.
    """
    name = file_name(path)
    return (F.when(name.rlike(BOOKINGS_FILE), F.lit(BOOKINGS))
            .when(name.rlike(CUSTOMERS_FILE), F.lit(CUSTOMERS)))


def landing_feed(path: str | Column) -> Column:
    """Feed of a landed object by its folder: booking-data or customer-data."""
    p = _col(path)
    return (F.when(p.contains("/booking-data/"), F.lit(BOOKINGS))
            .when(p.contains("/customer-data/"), F.lit(CUSTOMERS)))


def parse_day(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; anything else becomes NULL.

    The shape is checked first (four-digit year, two-digit month and day), and
    impossible days such as 2025-02-30 also give NULL instead of an error.
    """
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def is_filled(c: str | Column) -> Column:
    """True when text is non-NULL and not empty after stripping spaces.

    Only U+0020 is stripped; tabs and no-break spaces count as content.
    """
    v = _col(c)
    return v.isNotNull() & (F.trim(v) != F.lit(""))


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL being equal only to NULL."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def plain_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair is unequal with both sides non-NULL.

    This is SQL ``a != b OR ...`` read as a filter: a comparison involving
    NULL is never a difference.
    """
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | F.coalesce(a != b, F.lit(False))
    return out
