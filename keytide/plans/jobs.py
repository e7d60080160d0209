"""Streaming and table-writing jobs over ``counter_events``.

Each function runs a restartable job on the record table (read as a file
stream with the declared schema), keeps its checkpoint and output under a new
folder of the cluster's shared checkpoint folder, and returns the job's final
table read back from storage. Where a job takes ``work``, a folder that all
executors reach, it keeps them there instead: the next call with the same folder
reads only record files that are new and continues where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytide.functions.text import timestamp_text, tuple_text
from keytide.operators.failures import bad_by_modulus
from keytide.operators.keyed import first_row_fields
from keytide.operators.records import map_or_set_aside
from keytide.plans.checkpoints import checkpoint_listing_job_of
from keytide.plans.records import with_budget, with_failure_time, with_local_date
from keytide.session import new_work_dir
from keytide.sources.checkpoint import list_checkpoint, pending_timers, state_partitions
from keytide.sources.tables import first_deliveries, read_table, table_path
from keytide.streaming.processors import SUMMED, ThresholdAlertProcessor
from keytide.streaming import jobs as J
from keytide.streaming import nightly as N
from keytide.streaming import policies as P
from keytide.streaming import running as R
from keytide.streaming import slots as S
from keytide.streaming import waiting as W
from keytide.streaming.changes import KEYED, change_stream, first_records, record_stream
from keytide.streaming.dedupe import first_deliveries_glob, first_delivery_table_stream
from keytide.streaming.parts import exists, standing_rows
from keytide.streaming.processors import NO_DEDUPE


def _source(data_dir: str) -> str:
    return table_path(data_dir, "counter_events")


def _first_deliveries(
    spark: SparkSession,
    data_dir: str,
    work: str,
    horizon_ms: int | None = None,
) -> str:
    """Stream the record table through the exact first-delivery stage; the
    returned path is the stream source of its output for the keyed stage."""
    first_delivery_table_stream(
        spark, _source(data_dir), f"{work}/firsts", f"{work}/firsts_checkpoint", horizon_ms=horizon_ms, columns=KEYED
    )
    return first_deliveries_glob(f"{work}/firsts")


def running_sum_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-key running sum emitted for every record as the stream reads it."""
    work = work or new_work_dir(spark, "running_sum")
    R.running_total_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint")
    return R.result_rows(spark, f"{work}/table").select("event_seq", "event_key", "arrival_ts", "amount", "running_total")


def cumulative_reset_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Hourly cumulative totals per key reset at UTC midnight, from a stream."""
    work = work or new_work_dir(spark, "cumulative_reset")
    S.cumulative_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint")
    return S.cumulative_table(spark, f"{work}/table")


def stream_cumulative_reset(spark: SparkSession, data_dir: str, late_ms: int = 5_000, work: str | None = None) -> DataFrame:
    """As ``cumulative_reset_job``, dropping rows behind the processing-clock
    watermark (event time at or before arrival minus five seconds)."""
    work = work or new_work_dir(spark, "stream_cumulative_reset")
    S.cumulative_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint", drop_late=True, delay_ms=late_ms)
    return S.cumulative_table(spark, f"{work}/table")


def day_close_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each key's daily total as published when the day closed, and as corrected by the
    records that came later."""
    work = work or new_work_dir(spark, "day_close")
    S.day_close_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint")
    return S.day_totals(spark, f"{work}/table")


def midnight_clear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of every record since the processing clock's last midnight, with the
    clock's text. Each key's sums at midnight are written beside it; the run leaves no checkpoint."""
    work = new_work_dir(spark, "midnight_clear")
    with J.transient_checkpoint(spark) as checkpoint:
        R.running_total_stream(
            spark,
            _source(data_dir),
            f"{work}/table",
            checkpoint,
            ["event_key", "arrival_day"],
            prepare=lambda rows: rows.withColumn("arrival_day", F.to_date("arrival_ts")),
            period="arrival_day",
        )
    sums = R.key_totals(spark, f"{work}/table", "event_key string, arrival_day date")
    over = F.col("arrival_day") < F.lit(sums.agg(F.max("arrival_day")).first()[0])
    sums.where(over).select("event_key", "arrival_day", "total").write.parquet(f"{work}/midnight_sums")
    rows = R.result_rows(spark, f"{work}/table")
    return rows.select("event_seq", "event_key", F.date_format("arrival_ts", "HH:mm:ss").alias("clock"), "running_total")


def restart_policy_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Good records of every job until its own restart policy gives up, with the attempt
    that handled them."""
    work = work or new_work_dir(spark, "restart_policy")
    policies = read_table(spark, data_dir, "job_configs")
    P.restart_policy_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint", policies)
    return P.passed_records(spark, f"{work}/table")


def stream_event_timer_totals(spark: SparkSession, data_dir: str, delay_ms: int = 5_000, work: str | None = None) -> DataFrame:
    """Event-time timers five seconds after each kept record; late rows are
    dropped and counted in the query's ``late_rows`` metric."""
    work = work or new_work_dir(spark, "stream_event_timers")
    firsts = _first_deliveries(spark, data_dir, work)
    J.timer_stream(spark, firsts, f"{work}/timers", f"{work}/checkpoint", delay_ms=delay_ms, horizon_ms=NO_DEDUPE)
    return J.timer_table(spark, f"{work}/timers")


def stream_dedupe_within_watermark(spark: SparkSession, data_dir: str, horizon_ms: int = 15 * 60 * 1000, work: str | None = None) -> DataFrame:
    """Each record's earliest delivery, with de-duplication state kept for
    fifteen minutes of arrival time."""
    work = work or new_work_dir(spark, "stream_dedupe")
    change_stream(spark, _source(data_dir), f"{work}/changes", f"{work}/checkpoint", horizon_ms=horizon_ms)
    return first_records(spark, f"{work}/changes")


def checkpointed_stamp_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Good records stamped with their processing time as text; bad records
    (amount divisible by 30) are set aside with their error text."""
    work = work or new_work_dir(spark, "checkpointed_stamp")
    bad = bad_by_modulus("amount", 30)
    error = F.replace(F.lit("Bad data [%d]..."), F.lit("%d"), F.col("amount").cast("string"))

    def stamped(records: DataFrame) -> DataFrame:
        time, text = F.when(~bad, timestamp_text("arrival_ts")), F.when(bad, error)
        return records.select("event_seq", "event_key", "amount", time.alias("processed_at"), text.alias("error"))

    record_stream(spark, _source(data_dir), f"{work}/out", f"{work}/checkpoint", stamped, columns=KEYED)
    return standing_rows(spark, f"{work}/out").where("error is null").select("event_seq", "event_key", "amount", "processed_at")


def ingest_validate_quarantine(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Raw rows split into a clean and a quarantine table, each invalid row
    with the first reason it failed; both tables together, read back."""
    work = work or new_work_dir(spark, "ingest_validate")
    J.validate_stream(spark, _source(data_dir), f"{work}/tables", f"{work}/checkpoint")
    both = spark.read.parquet(f"{work}/tables")
    return both.select("event_seq", "source_partition", "source_offset", "arrival_ts", "valid", "reason")


def guard_no_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded pass-through of ``(event_key, amount)``: the job stops, with no
    restart, on the first record whose amount is divisible by 20, raising
    ``BadRecordError('Bad data [v] ...')`` and committing nothing of the
    failing input. Returns the output when no record is bad."""
    work = new_work_dir(spark, "guard_no_restart")
    firsts = _first_deliveries(spark, data_dir, work)
    J.guarded_stream(spark, firsts, f"{work}/out", f"{work}/checkpoint", horizon_ms=NO_DEDUPE)
    return spark.read.schema("event_key string, amount int").parquet(f"{work}/out")


def _old_state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The latest checkpoint's operator-0 totals and the instant it covers
    (epoch microseconds)."""
    state = read_table(spark, data_dir, "state_rows").where(F.col("operator_id") == 0)
    latest = state.agg(F.max("checkpoint_id")).scalar()
    old = state.where(F.col("checkpoint_id") == latest).select("event_key", "total", "as_of_ts")
    as_of_us = old.agg(F.max(F.unix_micros("as_of_ts"))).first()[0]
    return old.select("event_key", "total"), as_of_us


def _ids_before(spark: SparkSession, data_dir: str, as_of_us: int) -> DataFrame:
    """Ids delivered before an instant: the old version has counted them."""
    return read_table(spark, data_dir, "counter_events").where(F.col("arrival_ts") < F.timestamp_micros(F.lit(as_of_us))).select("event_seq")


def carry_state_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """A changed job version started from the old version's per-key totals,
    continued with the records that arrived after the old checkpoint."""
    work = new_work_dir(spark, "carry_state")
    old, as_of = _old_state(spark, data_dir)
    R.seed_totals(spark, f"{work}/table", old)
    counted = _ids_before(spark, data_dir, as_of)
    R.running_total_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint", with_rows=False, since_us=as_of, counted=counted)
    carried = old.groupBy(F.struct("event_key").alias("_k")).agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("carried_total"))
    now = R.key_totals(spark, f"{work}/table").select(F.struct("event_key").alias("_k"), "total")
    before = F.coalesce("carried_total", F.lit(0).cast("bigint"))
    return now.join(carried, "_k", "left").select(
        "_k.event_key", before.alias("carried_total"), (F.col("total") - before).alias("new_total"), "total"
    )


def topology_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling per-key sum in a changed job version: its totals start
    from the old version's checkpointed totals, only records after the old
    checkpoint are read and added, each key keeps its first new record's event
    time, and the raw new records are written unchanged to a side output."""
    work = new_work_dir(spark, "topology_change")
    old, as_of = _old_state(spark, data_dir)
    R.seed_totals(spark, f"{work}/table", old)
    counted = _ids_before(spark, data_dir, as_of)
    R.running_total_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint", out="rolling_total", since_us=as_of, counted=counted)
    J.raw_copy_stream(spark, _source(data_dir), f"{work}/side", f"{work}/side_checkpoint", since_us=as_of)
    rows = R.result_rows(spark, f"{work}/table")
    firsts = first_row_fields(rows, ["event_key"], R.ORDER, ["event_ms"]).withColumnRenamed("event_ms", "first_event_ms")
    by_key = rows.withColumn(firsts.columns[0], F.struct("event_key")).join(firsts, firsts.columns[0])
    return by_key.select("event_seq", "event_key", "rolling_total", "first_event_ms")


def stream_daily_reset_total(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running total per record that restarts at each local midnight of the key, from a stream."""
    work = work or new_work_dir(spark, "stream_daily_reset")
    R.running_total_stream(
        spark,
        _source(data_dir),
        f"{work}/table",
        f"{work}/checkpoint",
        ["event_key", "local_date"],
        "amount",
        prepare=lambda rows: with_local_date(rows, data_dir),
        period="local_date",
    )
    return R.result_rows(spark, f"{work}/table").select("event_seq", "event_key", "local_date", "running_total")


def stream_failure_budget(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Good records of each key until its bad ones exceed the budget of the key,
    else of its job, from a stream."""
    work = work or new_work_dir(spark, "stream_failure_budget")
    R.failure_budget_stream(
        spark,
        _source(data_dir),
        f"{work}/table",
        f"{work}/checkpoint",
        F.col("_bad"),
        "budget",
        prepare=lambda rows: with_budget(rows, data_dir),
        columns=P.NEEDED,
    )
    out = R.result_rows(spark, f"{work}/table")
    return out.select("event_seq", "event_key", "amount", F.col("failures_before").cast("int"), F.col("budget").cast("int"))


def stream_failure_rate(
    spark: SparkSession, data_dir: str, interval_seconds: int = 5, max_failures: int = 5, work: str | None = None
) -> DataFrame:
    """Bad records with their key's number of failures in the five seconds before, and
    whether those are too many, from a stream."""
    work = work or new_work_dir(spark, "stream_failure_rate")
    R.failure_rate_stream(
        spark,
        _source(data_dir),
        f"{work}/table",
        f"{work}/checkpoint",
        "_us",
        F.col("_bad"),
        interval_seconds * 1_000_000,
        max_failures,
        prepare=lambda rows: with_failure_time(rows, data_dir),
    )
    out = R.result_rows(spark, f"{work}/table")
    return out.select("event_seq", "event_key", "arrival_ts", "failure_count", "exceeded")


def keyed_totals_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-key totals table merged from each micro-batch of the record stream."""
    work = work or new_work_dir(spark, "keyed_totals_upsert")
    R.running_total_stream(spark, _source(data_dir), f"{work}/table", f"{work}/checkpoint", with_rows=False)
    return R.key_totals(spark, f"{work}/table")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed totals job, stopped after every day of arrivals and started again from
    its checkpoint; the result is that of one run."""
    work = new_work_dir(spark, "resume_after_stop")
    rows = read_table(spark, data_dir, "counter_events").withColumn("_day", F.to_date("arrival_ts"))
    for day in [r[0] for r in rows.select("_day").distinct().orderBy("_day").collect()]:
        rows.where(F.col("_day") == F.lit(day)).drop("_day").write.mode("append").parquet(f"{work}/source")
        R.running_total_stream(spark, f"{work}/source", f"{work}/table", f"{work}/checkpoint", with_rows=False)
    return R.key_totals(spark, f"{work}/table").select("event_key", "total", "records")


def dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery per record (the earliest) with its delivery count, written
    to a table and read back."""
    work = new_work_dir(spark, "dedupe_replays")
    rows = read_table(spark, data_dir, "counter_events")
    counted = rows.withColumn("deliveries", F.count(F.lit(1)).over(Window.partitionBy("event_seq")))
    first_deliveries(counted).write.mode("overwrite").parquet(f"{work}/records")
    return spark.read.parquet(f"{work}/records")


def tuple_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row as tuple text ``(key,value)``, written to a text
    folder; returns the lines with their record ids."""
    work = new_work_dir(spark, "tuple_text")
    lines = read_table(spark, data_dir, "counter_events").select(
        "event_seq", tuple_text("event_key", "amount").alias("line")
    )
    lines.select("line").write.mode("overwrite").text(f"{work}/lines")
    return lines


def _guard(record: dict) -> dict:
    """Example user code: refuses missing amounts and multiples of ten."""
    amount = record["amount"]
    if amount is None:
        raise ValueError("No amount")
    if amount % 10 == 0:
        raise ValueError(f"Bad data [{amount}]...")
    return record


def user_code_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code over every record, where an exception costs one record: passed records
    go to the main table, the others with the error's text to a quarantine table."""
    work = new_work_dir(spark, "user_code")
    records = first_deliveries(read_table(spark, data_dir, "counter_events").select(*KEYED)).select("event_seq", "event_key", "amount")
    tried = map_or_set_aside(records, _guard, "event_seq long, event_key string, amount int")
    table = F.when(F.col("error").isNull(), F.lit("main")).otherwise(F.lit("quarantine"))
    tried.withColumn("table", table).write.partitionBy("table").parquet(f"{work}/tables")
    return spark.read.schema("event_seq long, event_key string, amount int, error string, table string").parquet(f"{work}/tables").drop("table")


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("running_total", T.LongType()),
        T.StructField("level", T.LongType()),
    ]
)


def user_keyed_process(spark: SparkSession, data_dir: str, step: int = 1_000_000, quiet_ms: int = 3_600_000, work: str | None = None) -> DataFrame:
    """User keyed code with per-key state and timers: an alert row whenever a
    key's running total crosses a new multiple of ``step``, and one without a
    record id when nothing has arrived for the key in an hour."""
    work = work or new_work_dir(spark, "user_keyed_process")
    J.keyed_process(
        spark,
        _first_deliveries(spark, data_dir, work),
        f"{work}/alerts",
        f"{work}/checkpoint",
        ThresholdAlertProcessor(step, NO_DEDUPE, quiet_ms),
        ALERT_SCHEMA,
        event_time="arrival_ts",
        columns=["event_key", *SUMMED],
    )
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts")


def live_checkpoint_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyed totals stream over the record table, then list its own
    checkpoint the way the listing jobs read a listing table: per operator and
    state partition, the latest state version, files and bytes."""
    work = new_work_dir(spark, "live_checkpoint")
    firsts = _first_deliveries(spark, data_dir, work)
    J.key_totals_stream(spark, firsts, f"{work}/out", f"{work}/checkpoint", horizon_ms=NO_DEDUPE)
    return checkpoint_listing_job_of(list_checkpoint(spark, f"{work}/checkpoint"))


def live_state_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyed totals stream over the record table, then read its keyed
    state back: keys and summed totals per state partition, to see skew."""
    work = new_work_dir(spark, "live_state")
    firsts = _first_deliveries(spark, data_dir, work)
    J.key_totals_stream(spark, firsts, f"{work}/out", f"{work}/checkpoint", horizon_ms=NO_DEDUPE)
    return state_partitions(spark, f"{work}/checkpoint")


def closed_hours_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Nightly runs that publish each key's hourly totals once the event-time watermark has
    passed the hour. How many records each run dropped as too late is written beside them."""
    work = work or new_work_dir(spark, "closed_hours")
    days = list(N.arrival_days(spark, _source(data_dir), f"{work}/days"))
    unread = [not exists(spark, f"{work}/dropped/arrival_day={day}") for day, _ in days]
    for (day, records), follows in zip(days, [*unread[1:], False], strict=True):
        dropped = N.closed_hours_run(spark, records, f"{work}/hours", f"{work}/checkpoint", catching_up=follows)
        report = spark.range(1).select(F.lit(dropped).cast("bigint").alias("dropped"))
        report.write.mode("append").parquet(f"{work}/dropped/arrival_day={day}")
    return spark.read.schema("event_key string, hour_start timestamp, total long, records long").parquet(f"{work}/hours")


def live_state_changes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The keys that each day's run of the keyed totals stream changed, and to what total,
    as read from the stream's own checkpoint."""
    work = work or new_work_dir(spark, "state_changes")
    for day, records in N.arrival_days(spark, _source(data_dir), f"{work}/days"):
        changed = N.key_sums_run(spark, records, f"{work}/checkpoint")
        if changed is not None:
            changed.write.mode("append").parquet(f"{work}/changes/arrival_day={day}")
    rows = spark.read.schema("event_key string, total long, arrival_day date").parquet(f"{work}/changes")
    return rows.select("arrival_day", "event_key", "total")


def live_pending_timers(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Timers still waiting in the keyed timer stream's own checkpoint when its input ends;
    they keep their keys' state alive."""
    work = work or new_work_dir(spark, "pending_timers")
    W.timer_requests(spark, _source(data_dir), f"{work}/timers", f"{work}/requests_checkpoint")
    W.waiting_timers_stream(spark, f"{work}/timers", f"{work}/checkpoint")
    return pending_timers(spark, f"{work}/checkpoint").select("key.event_key", "fire_ms")
