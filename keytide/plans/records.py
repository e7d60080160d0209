"""Batch jobs over the record stream table ``counter_events``.

Unless a job says otherwise it works on one delivery per record
(``first_deliveries``): the earliest arrival of each ``event_seq``, so replays
after restarts and duplicate deliveries count once. Keys are compared exactly
as stored, and a null key is a group of its own. A null amount adds 0.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytide.functions.text import error_text, timestamp_text
from keytide.functions.zones import local_date, with_zone
from keytide.operators.failures import bad_by_modulus, failure_budget, failure_rate, failures_so_far
from keytide.operators.keyed import prefix_sum
from keytide.operators.records import map_records
from keytide.operators.timers import cumulative_with_reset, timer_totals
from keytide.operators.validation import SPAN_END_MS, SPAN_START_MS
from keytide.sources.counter import sequence_source
from keytide.sources.tables import first_deliveries, read_table, ts_to_epoch_ms

LATE_AFTER_US = 5_000_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def counter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery per record, the earliest."""
    return first_deliveries(read_table(spark, data_dir, "counter_events"))


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row. Per-key row counts over it bound those of the
    first deliveries, so it finds hot keys without a de-duplication shuffle."""
    return read_table(spark, data_dir, "counter_events")


def _total(name: str = "total") -> Column:
    return F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0).cast("bigint")).alias(name)


def _event_ts() -> Column:
    return F.timestamp_millis(F.col("event_ms"))


def _arrival_us() -> Column:
    return F.unix_micros(F.col("arrival_ts"))


def _with_job_rules(records: DataFrame, jobs: DataFrame, *cols: str) -> DataFrame:
    """Attach per-job settings; ``job_configs`` is a fixed, tiny table."""
    return records.join(F.broadcast(jobs.select("job_id", *cols)), on="job_id", how="left")


# Up to this many profiles, every executor gets their zones.
PROFILES_IN_MEMORY = 4_000_000


def _with_profile_zone(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the zone of each record's key. Records stay where they are while the profiles
    fit into memory, so that a hot key's never gather in one task."""
    zoned = with_zone(profiles.select("event_key", "zone")).select("event_key", "zone_used")
    if profiles.count() <= PROFILES_IN_MEMORY:
        zoned = F.broadcast(zoned)
    return records.join(zoned, on="event_key", how="left").withColumn(
        "zone_used", F.coalesce(F.col("zone_used"), F.lit("UTC"))
    )


def status_norm(status: Column) -> Column:
    """Producer status without surrounding white space, lower-cased; values
    longer than 64 characters are junk."""
    trimmed = F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))
    return F.when(F.length(trimmed) > 64, F.lit("junk")).otherwise(trimmed)


# --- keyed sums --------------------------------------------------------------


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key running sum after every record in arrival order (batch form of
    the streaming running-sum job)."""
    rec = counter_records(spark, data_dir).select("event_seq", "event_key", "arrival_ts", "amount")
    out = prefix_sum(
        rec, "event_key", ["arrival_ts", "event_seq"], "amount", "running_total", stats_from=delivered_rows(spark, data_dir)
    )
    return out.select("event_seq", "event_key", "arrival_ts", "amount", "running_total")


def job_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (job, key): the keyed sum over a composite key."""
    rec = counter_records(spark, data_dir)
    return rec.groupBy("job_id", "event_key").agg(
        F.count(F.lit(1)).alias("records"),
        _total(),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def hourly_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling one-hour event-time totals per key; nothing is dropped."""
    rec = counter_records(spark, data_dir).where(F.col("event_ms").isNotNull())
    start_ms = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(HOUR_MS))
    out = rec.groupBy("event_key", start_ms.alias("_start")).agg(F.count(F.lit(1)).alias("records"), _total())
    return out.select(
        "event_key",
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(HOUR_MS)).alias("window_end"),
        "records",
        "total",
    )


def key_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key: first/last event and arrival, records, total, active
    UTC days and records that arrived 5 s or more after their event."""
    rec = counter_records(spark, data_dir)
    late = (_arrival_us() - F.col("event_ms") * F.lit(1000)) >= F.lit(LATE_AFTER_US)
    return rec.groupBy("event_key").agg(
        F.count(F.lit(1)).alias("records"),
        _total(),
        F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count_distinct(F.to_date(_event_ts())).alias("active_days"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_records"),
    )


def top_keys_by_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records and their share of all records.

    Counting is a partial aggregation; ordering keeps only the top ``k`` per
    partition (take-ordered), and the share divides by a scalar subquery.
    """
    counts = counter_records(spark, data_dir).groupBy("event_key").agg(F.count(F.lit(1)).alias("records"))
    all_records = counts.agg(F.sum("records")).scalar()
    top = counts.where(F.col("event_key").isNotNull()).orderBy(F.desc("records"), F.asc("event_key")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("records"), F.asc("event_key"))).cast("int").alias("rank"),
        "event_key",
        "records",
        (F.col("records") / all_records).cast("double").alias("share"),
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per job and normalized status, with the status's share."""
    rec = counter_records(spark, data_dir)
    counts = rec.groupBy("job_id", status_norm(F.col("status")).alias("status_norm")).agg(
        F.count(F.lit(1)).alias("records")
    )
    per_job = F.sum("records").over(Window.partitionBy("job_id"))
    return counts.withColumn("share", (F.col("records") / per_job).cast("double"))


def configured_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative totals per job and key with each job's own tick and period."""
    rec = counter_records(spark, data_dir)
    jobs = read_table(spark, data_dir, "job_configs")
    ruled = _with_job_rules(rec, jobs, "tick_ms", "period_ms")
    out = cumulative_with_reset(ruled, ["job_id", "event_key"], "event_ms", "amount", "tick_ms", "period_ms")
    return out.select("job_id", "event_key", "tick_end_ms", "total")


def cumulative_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cumulative totals per key reset at UTC midnight (batch form)."""
    rec = counter_records(spark, data_dir)
    out = cumulative_with_reset(rec, "event_key", "event_ms", "amount", HOUR_MS, DAY_MS)
    return out.select("event_key", F.timestamp_millis("tick_end_ms").alias("tick_end"), "total")


# --- local days ---------------------------------------------------------------


def daily_local_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and calendar day in the key's own zone: records and total."""
    rec = counter_records(spark, data_dir).where(F.col("event_ms").isNotNull())
    zoned = _with_profile_zone(rec, read_table(spark, data_dir, "key_profiles"))
    return zoned.groupBy(
        "event_key", "zone_used", local_date("event_ms", "zone_used").alias("local_date")
    ).agg(F.count(F.lit(1)).alias("records"), _total())


def with_local_date(records: DataFrame, data_dir: str) -> DataFrame:
    """Records that have an event time, with its date in the key's own zone."""
    profiles = read_table(records.sparkSession, data_dir, "key_profiles")
    return _with_profile_zone(records.where(F.col("event_ms").isNotNull()), profiles).select(
        "event_seq", "event_key", local_date("event_ms", "zone_used").alias("local_date"), "arrival_ts", "amount"
    )


def daily_reset_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per record, restarting at each local midnight of the key."""
    out = prefix_sum(
        with_local_date(counter_records(spark, data_dir), data_dir),
        ["event_key", "local_date"],
        ["arrival_ts", "event_seq"],
        "amount",
        "running_total",
        stats_from=delivered_rows(spark, data_dir),
        stats_keys=["event_key"],
    )
    return out.select("event_seq", "event_key", "local_date", "running_total")


# --- timers and lateness ------------------------------------------------------


def event_time_timer_totals(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Per key and distinct timer at event time + 5 s: total at or before it."""
    rec = counter_records(spark, data_dir)
    raw = delivered_rows(spark, data_dir)
    return timer_totals(rec, "event_key", "event_ms", "amount", delay_ms, "fire_ms", "total", stats_from=raw)


def processing_time_timer_totals(spark: SparkSession, data_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Per key and distinct timer at arrival + 5 s: total of records arrived by then."""
    rec = counter_records(spark, data_dir).withColumn("_us", _arrival_us())
    raw = delivered_rows(spark, data_dir).withColumn("_us", _arrival_us())
    out = timer_totals(rec, "event_key", "_us", "amount", delay_seconds * 1_000_000, "_fire", "total", stats_from=raw)
    return out.select("event_key", F.timestamp_micros("_fire").alias("fire_ts"), "total")


def late_row_flags(spark: SparkSession, data_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Flag records at or behind a watermark 5 s before their arrival."""
    rec = counter_records(spark, data_dir)
    wm = F.col("arrival_ts") - F.make_interval(secs=F.lit(delay_seconds))
    return rec.select(
        "event_seq",
        "event_key",
        _event_ts().alias("event_ts"),
        wm.alias("watermark_ts"),
        (_event_ts() <= wm).alias("is_late"),
    )


def watermark_lag_per_minute(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Per arrival minute: how far the event-time watermark (highest event time
    seen so far minus the delay) trails the end of the minute.

    The per-minute aggregate has one row per minute of the arrival span, so the
    running maximum over it runs on one small, bounded table.
    """
    rec = counter_records(spark, data_dir)
    counted = F.when(
        (F.col("event_ms") >= F.lit(SPAN_START_MS)) & (F.col("event_ms") < F.lit(SPAN_END_MS)), F.col("event_ms")
    )
    minutes = rec.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("arrived"), F.max(counted).alias("_max")
    )
    running = F.max("_max").over(Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0))
    end_ms = ts_to_epoch_ms(F.col("minute_start")) + F.lit(60_000)
    return (
        minutes.withColumn("max_event_ms", running)
        .withColumn("watermark_ms", F.col("max_event_ms") - F.lit(delay_ms))
        .select("minute_start", "arrived", "max_event_ms", "watermark_ms", (end_ms - F.col("watermark_ms")).alias("lag_ms"))
    )


# --- failures -----------------------------------------------------------------


def _bad_for_job(rec: DataFrame, jobs: DataFrame) -> DataFrame:
    ruled = _with_job_rules(rec, jobs, "bad_modulus", "max_restarts")
    return ruled.withColumn("_bad", bad_by_modulus("amount", "bad_modulus"))


def budget_restart_job(spark: SparkSession, data_dir: str, budget: int = 3) -> DataFrame:
    """Good records of each key until its bad records exceed the budget (per-key
    form of a fixed-delay restart policy with three restarts)."""
    rec = _bad_for_job(counter_records(spark, data_dir), read_table(spark, data_dir, "job_configs"))
    rec = rec.select("event_seq", "event_key", "arrival_ts", "amount", "_bad")
    out = failure_budget(
        rec, "event_key", ["arrival_ts", "event_seq"], F.col("_bad"), budget, stats_from=delivered_rows(spark, data_dir)
    )
    return out.select("event_seq", "event_key", "amount", F.col("failures_before").cast("int").alias("failures_before"))


def with_budget(records: DataFrame, data_dir: str) -> DataFrame:
    """Records with ``_bad``, by their job's rule, and the failure budget that holds for them."""
    spark = records.sparkSession
    rec = _bad_for_job(records, read_table(spark, data_dir, "job_configs"))
    profiles = read_table(spark, data_dir, "key_profiles").select("event_key", "max_failures")
    budget = F.coalesce(F.col("max_failures"), F.col("max_restarts")).alias("budget")
    return rec.join(profiles, on="event_key", how="left").select("event_seq", "event_key", "arrival_ts", "amount", "_bad", budget)


def key_failure_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records of each key until its bad records exceed the key's own
    budget, else its job's restart limit, else no limit."""
    budgeted = with_budget(counter_records(spark, data_dir), data_dir)
    out = failure_budget(
        budgeted, "event_key", ["arrival_ts", "event_seq"], F.col("_bad"), "budget", stats_from=delivered_rows(spark, data_dir)
    )
    return out.select(
        "event_seq",
        "event_key",
        "amount",
        F.col("failures_before").cast("int").alias("failures_before"),
        F.col("budget").cast("int").alias("budget"),
    )


def with_failure_time(records: DataFrame, data_dir: str) -> DataFrame:
    """Records with ``_bad``, by their job's rule, and their arrival in microseconds as ``_us``."""
    jobs = read_table(records.sparkSession, data_dir, "job_configs")
    return _bad_for_job(records, jobs).withColumn("_us", _arrival_us())


def failure_rate_job(spark: SparkSession, data_dir: str, interval_seconds: int = 5, max_failures: int = 5) -> DataFrame:
    """Bad records that bring a key above five failures within five seconds of
    processing time (the failure-rate restart policy as a per-key check)."""
    rec = with_failure_time(counter_records(spark, data_dir), data_dir)
    raw = delivered_rows(spark, data_dir).withColumn("_us", _arrival_us())
    out = failure_rate(
        rec, "event_key", "_us", F.col("_bad"), interval_seconds * 1_000_000, max_failures, stats_from=raw
    )
    return out.select("event_seq", "event_key", "arrival_ts", "failure_count", "exceeded")


# --- text ---------------------------------------------------------------------


def format_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text per record: the event's clock time in the key's zone, the
    processing timestamp text, and the error message of bad records."""
    rec = counter_records(spark, data_dir)
    jobs = read_table(spark, data_dir, "job_configs")
    zoned = _with_job_rules(
        _with_profile_zone(rec, read_table(spark, data_dir, "key_profiles")), jobs, "bad_modulus", "error_template"
    )
    clock = F.date_format(F.from_utc_timestamp(_event_ts(), F.col("zone_used")), "HH:mm:ss")
    message = F.when(bad_by_modulus("amount", "bad_modulus"), error_text(F.col("error_template"), "amount"))
    return zoned.select(
        "event_seq", clock.alias("clock"), timestamp_text("arrival_ts").alias("processed_at"), message.alias("message")
    )


# --- keys and profiles ----------------------------------------------------------


def orphan_key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key with no profile: records, total and first arrival."""
    rec = counter_records(spark, data_dir).where(F.col("event_key").isNotNull())
    profiles = read_table(spark, data_dir, "key_profiles").select("event_key")
    orphans = rec.join(profiles, on="event_key", how="left_anti")
    return orphans.groupBy("event_key").agg(
        F.count(F.lit(1)).alias("records"), _total(), F.min("arrival_ts").alias("first_arrival")
    )


def retired_key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose event happened at or after their key was retired."""
    rec = counter_records(spark, data_dir).where(F.col("event_ms").isNotNull())
    retired = (
        read_table(spark, data_dir, "key_profiles").where(F.col("retired_ts").isNotNull()).select("event_key", "retired_ts")
    )
    joined = rec.join(retired, on="event_key", how="inner")
    return joined.where(_event_ts() >= F.col("retired_ts")).select(
        "event_seq", "event_key", "event_ms", "retired_ts", "amount"
    )


def _norm_key(keys: pd.Series) -> pd.Series:
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFKC", k).strip().lower())


normalize_key = F.pandas_udf(_norm_key, T.StringType())


def key_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys that differ only in case, surrounding white space or
    Unicode width, grouped under their normal form.

    Records are first counted per stored key (partial aggregation); the Python
    normalization then runs once per distinct key, not once per record.
    """
    per_key = (
        counter_records(spark, data_dir)
        .where(F.col("event_key").isNotNull())
        .groupBy("event_key")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("norm_key", normalize_key(F.col("event_key")))
    )
    groups = per_key.groupBy("norm_key").agg(
        F.sort_array(F.collect_list("event_key")).alias("variants"),
        F.sum("records").alias("records"),
        F.min_by("event_key", F.struct(-F.col("records"), F.col("event_key"))).alias("main_key"),
    )
    return groups.where(F.size("variants") >= 2)


# --- delivery -----------------------------------------------------------------


def delivery_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and arrival day: delivered rows, distinct records, replayed rows,
    exact duplicate rows and late first deliveries.

    Rows are first collapsed to distinct whole rows with their multiplicity,
    then to records, then to (job, day): each step shrinks what the next
    shuffles.
    """
    rows = read_table(spark, data_dir, "counter_events")
    cols = rows.columns
    whole = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("day", F.to_date("arrival_ts"))
    late = (F.col("attempt") == 1) & ((_arrival_us() - F.col("event_ms") * F.lit(1000)) >= F.lit(LATE_AFTER_US))
    per_record = whole.groupBy("job_id", "day", "event_seq").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("attempt") > 1, F.col("_n")).otherwise(0)).alias("_replayed"),
        F.sum(F.col("_n") - F.lit(1)).alias("_dups"),
        F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("_late"),
    )
    return per_record.groupBy("job_id", "day").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_replayed").cast("bigint").alias("replayed_rows"),
        F.sum("_dups").cast("bigint").alias("duplicate_rows"),
        F.sum("_late").cast("bigint").alias("late_records"),
    )


def offset_gaps(spark: SparkSession, data_dir: str, bucket_offsets: int = 1_000_000) -> DataFrame:
    """Source offsets never delivered, as maximal missing ranges per partition.

    A source partition is a natural hot spot (a few partitions, billions of
    offsets each), so offsets are cut into fixed ranges: the next offset is
    found inside each range, and across ranges from a per-range min/max table
    with one row per non-empty range.
    """
    offs = read_table(spark, data_dir, "counter_events").select("source_partition", "source_offset").distinct()
    offs = offs.withColumn("_b", F.floor(F.col("source_offset") / F.lit(bucket_offsets)))
    inside = offs.withColumn(
        "_next", F.lead("source_offset").over(Window.partitionBy("source_partition", "_b").orderBy("source_offset"))
    ).select("source_partition", F.col("source_offset").alias("_lo"), "_next")
    ranges = offs.groupBy("source_partition", "_b").agg(F.min("source_offset").alias("_min"), F.max("source_offset").alias("_max"))
    across = ranges.withColumn(
        "_next", F.lead("_min").over(Window.partitionBy("source_partition").orderBy("_b"))
    ).select("source_partition", F.col("_max").alias("_lo"), "_next")
    gaps = inside.unionByName(across).where(F.col("_next") - F.col("_lo") > 1)
    return gaps.select(
        "source_partition",
        (F.col("_lo") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_lo") - 1).alias("missing"),
    )


def replay_overlap_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source partition: distinct offsets, offsets replayed after a restart,
    the longest redelivery delay and the delivered rows."""
    rows = read_table(spark, data_dir, "counter_events")
    per_offset = rows.groupBy("source_partition", "source_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("attempt") > 1).cast("int")).alias("_replayed"),
        F.max(F.unix_micros("arrival_ts")).alias("_hi"),
        F.min(F.unix_micros("arrival_ts")).alias("_lo"),
    )
    delay_ms = F.floor((F.col("_hi") - F.col("_lo")) / F.lit(1000)).cast("bigint")
    return per_offset.groupBy("source_partition").agg(
        F.count(F.lit(1)).alias("offsets"),
        F.sum("_replayed").cast("bigint").alias("replayed_offsets"),
        F.max(delay_ms).alias("max_redelivery_ms"),
        F.sum("_rows").cast("bigint").alias("deliveries"),
    )


# --- approximate ----------------------------------------------------------------


def approx_distinct_keys_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys active per UTC event hour.

    Counted exactly with a two-level aggregation (distinct (hour, key) pairs,
    then pairs per hour), each level combining map-side. A HyperLogLog sketch
    (``approx_count_distinct``) is cheaper per row, but on hours with a dozen
    keys a single register collision already misses by more than 5%.
    """
    rec = read_table(spark, data_dir, "counter_events").where(
        F.col("event_ms").isNotNull() & F.col("event_key").isNotNull()
    )
    start = F.timestamp_millis(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(HOUR_MS)))
    pairs = rec.select(start.alias("window_start"), "event_key").distinct()
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_keys"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per job (each a value that
    occurs; rank error far below 1%)."""
    rec = counter_records(spark, data_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10_000)
    out = rec.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "job_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all delivered rows, with their counts.

    Per-key counts are a partial aggregation (one row per key and map task), so
    they are exact at no extra cost; the threshold is a scalar subquery.
    """
    rows = read_table(spark, data_dir, "counter_events")
    n_rows = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.where(F.col("event_key").isNotNull()).groupBy("event_key").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= n_rows * F.lit(share))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of arrival delay behind event time, per job
    and UTC arrival day."""
    rec = counter_records(spark, data_dir).where(F.col("event_ms").isNotNull())
    delay = ts_to_epoch_ms(F.col("arrival_ts")) - F.col("event_ms")
    out = rec.groupBy("job_id", F.to_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(delay, [0.5, 0.99], 10_000).alias("_q")
    )
    return out.select("job_id", "day", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))


def sequence_counter_source(
    spark: SparkSession,
    data_dir: str,
    start_value: int = 1,
    step: int = 1,
    count: int = 10_000,
    spacing_ms: int = 100,
    start_ms: int = SPAN_START_MS,
) -> DataFrame:
    """The counter source for each job: key ``'key'``, value ``start + step*n``
    at ``start_ms + n*spacing_ms``, for n from 0 to ``count - 1``."""
    jobs = read_table(spark, data_dir, "job_configs").select("job_id")
    return sequence_source(spark, jobs, start_value, step, count, spacing_ms, start_ms)


def stream_late_drop_count(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Records a data-driven watermark drops, per key and event hour.

    The watermark before a record is the highest event time among records that
    arrived earlier, minus the delay; a record at or behind it is dropped. The
    highest-so-far is a prefix maximum in arrival order: per arrival minute
    first, carried across minutes on the small per-minute table, then inside
    each minute, so no task ever holds more than one minute of arrivals.
    """
    rec = counter_records(spark, data_dir).where(F.col("event_ms").isNotNull())
    rec = rec.withColumn("_minute", F.date_trunc("minute", "arrival_ts"))
    per_minute = rec.groupBy("_minute").agg(F.max("event_ms").alias("_mmax"))
    carried = per_minute.select(
        "_minute",
        F.max("_mmax").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inside = Window.partitionBy("_minute").orderBy("arrival_ts", "event_seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = rec.withColumn("_inside", F.max("event_ms").over(inside)).join(carried, on="_minute")
    highest = F.greatest(F.col("_inside"), F.col("_before"))
    dropped = seen.where(F.col("event_ms") <= highest - F.lit(delay_ms))
    hour = F.timestamp_millis(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(HOUR_MS)))
    return dropped.groupBy("event_key", hour.alias("window_start")).agg(F.count(F.lit(1)).alias("dropped"))


def _describe(batch: pd.DataFrame) -> pd.DataFrame:
    """Example user code: cents as 64-bit integers and a tidy key."""
    return pd.DataFrame(
        {
            "event_seq": batch["event_seq"],
            "key_tidy": batch["event_key"].str.strip().str.lower(),
            "amount_cents": batch["amount"].astype("Int64") * 100,
        }
    )


def user_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """User per-row code over every first delivery, one row in and one out,
    in Arrow batches; an exception in the code fails the job."""
    rec = counter_records(spark, data_dir).select("event_seq", "event_key", "amount")
    return map_records(rec, _describe, "event_seq bigint, key_tidy string, amount_cents bigint")


def zone_fallback_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose daily figures silently fall back to UTC because their
    profile zone is missing or not an IANA name, with their first-delivery
    record counts, so the profiles can be fixed before the reports are read."""
    profiles = with_zone(read_table(spark, data_dir, "key_profiles").select("event_key", "zone"))
    fallback = profiles.where(F.col("zone").isNull() | (F.col("zone_used") != F.col("zone")))
    counts = counter_records(spark, data_dir).groupBy("event_key").agg(F.count(F.lit(1)).alias("records"))
    return fallback.join(counts, on="event_key", how="left").select(
        "event_key",
        F.col("zone").alias("stored_zone"),
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
    )


def budget_exhausted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose bad records exceeded their failure budget (the key's own, else
    the job's restart limit): when the budget ran out and how many good
    records were held back after it."""
    rec = _bad_for_job(counter_records(spark, data_dir), read_table(spark, data_dir, "job_configs"))
    profiles = read_table(spark, data_dir, "key_profiles").select("event_key", "max_failures")
    budgeted = (
        rec.join(profiles, on="event_key", how="left")
        .withColumn("budget", F.coalesce(F.col("max_failures"), F.col("max_restarts")))
        .select("event_seq", "event_key", "arrival_ts", "_bad", "budget")
    )
    counted = failures_so_far(
        budgeted,
        "event_key",
        ["arrival_ts", "event_seq"],
        F.col("_bad"),
        "failures",
        stats_from=delivered_rows(spark, data_dir),
    )
    over = counted.where(F.col("budget").isNotNull() & (F.col("failures") > F.col("budget")))
    return over.groupBy("event_key").agg(
        F.max("budget").cast("int").alias("budget"),
        F.min_by("arrival_ts", F.struct("arrival_ts", "event_seq")).alias("exhausted_at"),
        F.count_if(F.col("_kt_is_bad") == 0).alias("held_back"),
    )


def version_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose sums differ between a job version that adds every delivery to 32-bit
    totals and one that adds each record once to 64-bit totals, and why they do."""
    rows = read_table(spark, data_dir, "counter_events").select("event_seq", "event_key", "amount", "arrival_ts", "attempt")
    amount = F.coalesce(F.col("amount").cast("bigint"), F.lit(0))
    order = Window.partitionBy("event_seq").orderBy("arrival_ts", "attempt")
    first = F.row_number().over(order) == 1
    sums = rows.select("event_key", amount.alias("amount"), first.alias("first")).groupBy("event_key").agg(
        F.sum("amount").alias("all_total"),
        F.sum(F.when(F.col("first"), F.col("amount")).otherwise(0)).alias("new_total"),
    )
    # What a 32-bit total holds after wrapping around.
    wrapped = (F.pmod(F.col("all_total") + (1 << 31), F.lit(1 << 32)) - (1 << 31)).cast("int")
    return sums.select(
        "event_key",
        wrapped.alias("old_total"),
        "new_total",
        (F.col("all_total") - F.col("new_total")).alias("repeated_total"),
        (~F.col("all_total").between(-(1 << 31), (1 << 31) - 1)).alias("overflowed"),
    ).where("old_total != new_total")
