"""Jobs over the shared clickstream table ``events``.

The table maps onto the library's record as key = ``user_id``, value = spend in
integer cents (``value * 100`` rounded half away from zero; summing integers
keeps totals independent of order), event time = ``ts`` read as UTC, and
arrival order = ``event_id``. A row is bad when ``event_type`` is exactly
``'error'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytide.operators.failures import failure_budget, failure_rate
from keytide.operators.keyed import prefix_sum
from keytide.operators.records import flag_late
from keytide.operators.timers import cumulative_with_reset_ts, event_time_timer, running_total_reset
from keytide.sources.tables import read_table


def events_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table as records: ``event_id, user_id, ts, cents, bad``."""
    ev = read_table(spark, data_dir, "events")
    return ev.select(
        "event_id",
        "user_id",
        F.col("ts").cast("timestamp").alias("ts"),
        F.round(F.col("value") * F.lit(100)).cast("bigint").alias("cents"),
        F.coalesce(F.col("event_type") == F.lit("error"), F.lit(False)).alias("bad"),
    )


def events_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's running spend in cents after every event, in event_id order.

    Events sharing an event_id share one total that includes all of them.
    """
    rec = events_records(spark, data_dir)
    out = prefix_sum(rec, "user_id", "event_id", "cents", "running_cents", peers_share=True)
    return out.select("event_id", "user_id", "ts", "running_cents")


def events_daily_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend per user that restarts at each UTC midnight."""
    rec = events_records(spark, data_dir).where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    out = running_total_reset(rec, "user_id", "day", "event_id", "cents", "running_cents", peers_share=True)
    return out.select("event_id", "user_id", "day", "running_cents")


def events_cumulative_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cumulative spend per user, reset at each UTC midnight, reported
    on every hour from the user's first active hour of the day to midnight."""
    rec = events_records(spark, data_dir)
    out = cumulative_with_reset_ts(rec, "user_id", "ts", "cents", 3600, 86400, "total_cents", "tick_end")
    return out.select("user_id", "tick_end", "total_cents")


def events_timer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and distinct one-hour event-time timer: spend at or before it."""
    rec = events_records(spark, data_dir)
    out = event_time_timer(rec, "user_id", "ts", "cents", 3600, "fire_ts", "total_cents")
    return out.select("user_id", "fire_ts", "total_cents")


def events_failure_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-error events of each user until its error events exceed the budget,
    for budgets 0 and 3. Errors are counted in event_id order, ties together."""
    rec = events_records(spark, data_dir)
    counted = failure_budget(rec, "user_id", "event_id", F.col("bad"), None, "failures_before", peers_share=True)
    return (
        counted.select(
            F.explode(F.array(F.lit(0), F.lit(3))).alias("budget"),
            "event_id",
            "user_id",
            F.col("failures_before").cast("bigint").alias("failures_before"),
        )
        .where(F.col("failures_before") <= F.col("budget"))
    )


def events_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every error event: the user's error events in the preceding day
    (both ends included), flagged above five."""
    rec = events_records(spark, data_dir).withColumn("_us", F.unix_micros("ts"))
    out = failure_rate(rec, "user_id", "_us", F.col("bad"), 86_400_000_000, 5)
    return out.select("event_id", "user_id", "ts", "failure_count", "exceeded")


def events_late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose derived arrival (ts + (event_id * 7 mod 11) s) puts them
    five seconds or more behind the processing-clock watermark."""
    rec = events_records(spark, data_dir).where(F.col("ts").isNotNull())
    arrived = rec.withColumn(
        "arrival_ts",
        F.col("ts") + F.make_interval(secs=F.pmod(F.col("event_id") * F.lit(7), F.lit(11)).cast("decimal(18,6)")),
    )
    out = flag_late(arrived, "ts", "arrival_ts", 5)
    return out.select("event_id", "user_id", "ts", "arrival_ts", "is_late")
