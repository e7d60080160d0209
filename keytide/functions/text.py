"""Text rendering of records, times and error messages.

These reproduce what the record sinks print: tuple text ``(key,value)``, the
JVM's ``Timestamp.toString`` form with trailing millisecond zeros trimmed, the
bad-data error text, and the wall-clock ``HH:mm:ss`` in a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Failure message templates; the second form has a space before the dots.
BAD_DATA_TEMPLATE = "Bad data [%d]..."
BAD_DATA_TEMPLATE_SPACED = "Bad data [%d] ..."


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def timestamp_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.`` plus milliseconds with trailing zeros removed,
    at least one digit kept: 0 ms -> ``.0``, 120 ms -> ``.12``, 5 ms -> ``.005``.
    Microseconds are truncated. Rendered in the session time zone."""
    full = F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(full, "0{1,2}$", "")


def clock_text(ts: str | Column, zone: str | Column | None = None) -> Column:
    """Wall-clock ``HH:mm:ss`` of ``ts`` in ``zone`` (a zone name or a column
    of names; the session zone when omitted)."""
    t = _c(ts)
    if zone is not None:
        z = F.lit(zone) if isinstance(zone, str) else zone
        t = F.from_utc_timestamp(t, z)
    return F.date_format(t, "HH:mm:ss")


def error_text(template: str | Column, value: str | Column) -> Column:
    """The template (a literal or a column) with its ``%d`` replaced by the value
    in decimal."""
    t = template if isinstance(template, Column) else F.lit(template)
    return F.replace(t, F.lit("%d"), _c(value).cast("string"))


def tuple_text(key: str | Column, value: str | Column) -> Column:
    """``(key,value)`` as a tuple prints; nulls print as ``null``."""
    return F.concat(
        F.lit("("),
        F.coalesce(_c(key).cast("string"), F.lit("null")),
        F.lit(","),
        F.coalesce(_c(value).cast("string"), F.lit("null")),
        F.lit(")"),
    )


def labelled(label: str, value: str | Column) -> Column:
    """A label followed by a number, as a keyed program logs its totals."""
    return F.concat(F.lit(label), _c(value).cast("string"))
