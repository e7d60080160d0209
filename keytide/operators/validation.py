"""Validation of raw records: valid rows pass, invalid ones carry a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The event span the producers promise: March 2026, UTC, in epoch milliseconds.
SPAN_START_MS = 1_772_323_200_000
SPAN_END_MS = 1_775_001_600_000


def validation_reason(
    event_key: Column, amount: Column, event_ms: Column, start_ms: int = SPAN_START_MS, end_ms: int = SPAN_END_MS
) -> Column:
    """The first reason a raw row is invalid, or null for a valid row:
    ``null_key`` (null or blank key), ``null_amount``, ``null_event_time``,
    ``event_time_out_of_range`` (outside ``[start_ms, end_ms)``)."""
    blank = F.regexp_replace(event_key, r"^\s+|\s+$", "") == F.lit("")
    return (
        F.when(event_key.isNull() | blank, F.lit("null_key"))
        .when(amount.isNull(), F.lit("null_amount"))
        .when(event_ms.isNull(), F.lit("null_event_time"))
        .when((event_ms < F.lit(start_ms)) | (event_ms >= F.lit(end_ms)), F.lit("event_time_out_of_range"))
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Every row with ``valid`` and ``reason`` (null when valid)."""
    reason = validation_reason(F.col("event_key"), F.col("amount"), F.col("event_ms"))
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
