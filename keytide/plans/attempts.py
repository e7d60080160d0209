"""Jobs over ``job_attempts``: how guarded jobs fail, restart and give up.

An attempt is one start of a job run; its restarts are the run's later
attempts. A failure is an attempt whose outcome, trimmed and compared without
case, is ``FAILED``. Failure texts carry the bad value as ``Bad data [n]...``
(or ``Bad data [n] ...``), sometimes inside an exception name and stack lines.
Runs are small (tens of attempts), so per-run windows stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytide.operators.failures import failure_rate
from keytide.sources.tables import read_table

BAD_DATA_PATTERN = r"Bad data \[(-?[0-9]+)\]( \.\.\.|\.\.\.)?"


def outcome_norm(outcome: Column) -> Column:
    """Outcome without surrounding white space, upper-cased; null stays null."""
    return F.upper(F.regexp_replace(outcome, r"^\s+|\s+$", ""))


def is_failure(outcome: Column) -> Column:
    return F.coalesce(outcome_norm(outcome) == F.lit("FAILED"), F.lit(False))


def bad_value(error_text: Column) -> Column:
    """The signed number of the first ``Bad data [n]`` in the text, or null."""
    found = F.regexp_extract(error_text, BAD_DATA_PATTERN, 1)
    return F.when(found != F.lit(""), found.try_cast("bigint"))


def parse_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt: normalized outcome, error class, bad value and whether the
    message has a space before its dots."""
    att = read_table(spark, data_dir, "job_attempts")
    text = F.col("error_text")
    found = F.coalesce(F.regexp_extract(text, BAD_DATA_PATTERN, 1) != F.lit(""), F.lit(False))
    dots = F.regexp_extract(text, BAD_DATA_PATTERN, 2)
    return att.select(
        "attempt_id",
        "job_id",
        "run_id",
        outcome_norm(F.col("outcome")).alias("outcome_norm"),
        F.when(found, F.lit("bad_data")).when(text.isNotNull(), F.lit("other")).otherwise(F.lit("none")).alias(
            "error_class"
        ),
        F.when(found, bad_value(text)).alias("bad_value"),
        F.when(found & (dots == F.lit(" ...")), F.lit(True))
        .when(found & (dots == F.lit("...")), F.lit(False))
        .alias("spaced_dots"),
    )


def job_failure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures, bad-data failures and runs per job and start day."""
    att = read_table(spark, data_dir, "job_attempts")
    jobs = read_table(spark, data_dir, "job_configs").select("job_id", "job_name")
    failed = is_failure(F.col("outcome"))
    bad = failed & F.coalesce(F.col("error_text").contains("Bad data ["), F.lit(False))
    daily = att.groupBy("job_id", F.to_date("started_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failed"),
        F.count_if(bad).alias("bad_data_failures"),
        F.count_distinct("run_id").alias("runs"),
    )
    return daily.join(F.broadcast(jobs), on="job_id", how="left").select(
        "job_id", "job_name", "day", "attempts", "failed", "bad_data_failures", "runs"
    )


def mean_uptime_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: measured attempts, mean and longest uptime, failures per hour."""
    att = read_table(spark, data_dir, "job_attempts").where(F.col("ended_ts").isNotNull())
    uptime = (F.unix_micros("ended_ts") - F.unix_micros("started_ts")) / F.lit(1_000_000.0)
    per_job = att.withColumn("_up", uptime).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("measured"),
        F.avg("_up").alias("mean_uptime_s"),
        F.max("_up").alias("max_uptime_s"),
        F.count_if(is_failure(F.col("outcome"))).alias("_failures"),
        F.sum("_up").alias("_total"),
    )
    return per_job.select(
        "job_id",
        "measured",
        "mean_uptime_s",
        "max_uptime_s",
        F.when(F.col("_total") != 0, F.col("_failures") / (F.col("_total") / F.lit(3600.0))).alias("failures_per_hour"),
    )


def run_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: attempts, first start, last end, time lost between a failed
    attempt's end and the next start, and whether the last attempt runs."""
    att = read_table(spark, data_dir, "job_attempts")
    w = Window.partitionBy("run_id").orderBy("attempt_no")
    gap_ms = F.floor((F.unix_micros("started_ts") - F.unix_micros(F.lag("ended_ts").over(w))) / F.lit(1000)).cast("bigint")
    with_gap = att.withColumn("_gap", gap_ms)
    return with_gap.groupBy("run_id").agg(
        F.first("job_id").alias("job_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("started_ts").alias("first_start"),
        F.max_by("ended_ts", "attempt_no").alias("last_end"),
        F.coalesce(F.sum(F.when(F.col("_gap") > 0, F.col("_gap"))), F.lit(0).cast("bigint")).alias("downtime_ms"),
        F.max_by(F.col("ended_ts").isNull(), "attempt_no").alias("running"),
    )


def poison_record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose consecutive attempts fail again on the same bad value: the
    longest such streak per run (ties to the smaller value), when it is 2 or more."""
    att = read_table(spark, data_dir, "job_attempts")
    w = Window.partitionBy("run_id").orderBy("attempt_no")
    flagged = att.withColumn(
        "_v", F.when(is_failure(F.col("outcome")), bad_value(F.col("error_text")))
    )
    starts = flagged.withColumn(
        "_start", F.when(F.col("_v").isNotNull() & F.lag("_v").over(w).eqNullSafe(F.col("_v")), 0).otherwise(1)
    ).withColumn("_streak_id", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = (
        starts.where(F.col("_v").isNotNull())
        .groupBy("run_id", "job_id", "_streak_id", "_v")
        .agg(F.count(F.lit(1)).alias("streak"))
    )
    best = streaks.groupBy("run_id", "job_id").agg(
        F.min_by(F.struct("streak", "_v"), F.struct(-F.col("streak"), F.col("_v"))).alias("_best")
    )
    return best.select(
        "run_id", "job_id", F.col("_best._v").alias("bad_value"), F.col("_best.streak").alias("streak")
    ).where(F.col("streak") >= 2)


def restart_policy_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: its failures, the attempt at which the job's restart policy
    gives up, and the attempts recorded after that point.

    ``none`` and ``fixed_delay`` give up at failure ``max_restarts + 1``;
    ``default`` never does; ``failure_rate`` gives up at the first failure that
    brings the run above ``rate_max_failures`` failures within
    ``rate_interval_ms`` (window ends included).
    """
    att = read_table(spark, data_dir, "job_attempts")
    jobs = read_table(spark, data_dir, "job_configs").select(
        "job_id", "restart_policy", "max_restarts", "rate_max_failures", "rate_interval_ms"
    )
    ruled = att.join(F.broadcast(jobs), on="job_id", how="left")
    failures = ruled.where(is_failure(F.col("outcome"))).withColumn(
        "_t", F.unix_micros(F.coalesce(F.col("ended_ts"), F.col("started_ts")))
    )
    numbered = failures.withColumn("_n", F.row_number().over(Window.partitionBy("run_id").orderBy("attempt_no")))
    by_count = (
        numbered.where(
            F.col("restart_policy").isin("none", "fixed_delay") & (F.col("_n") == F.col("max_restarts") + F.lit(1))
        )
        .groupBy("run_id")
        .agg(F.min("attempt_no").alias("_count_stop"))
    )
    rated = failure_rate(
        failures.where(F.col("restart_policy") == F.lit("failure_rate")),
        "run_id",
        "_t",
        F.lit(True),
        F.col("rate_interval_ms") * F.lit(1000),
        F.col("rate_max_failures"),
        "_in_window",
        "_over",
    )
    by_rate = rated.where(F.col("_over")).groupBy("run_id").agg(F.min("attempt_no").alias("_rate_stop"))
    stops = by_count.join(by_rate, on="run_id", how="full").select(
        "run_id", F.coalesce(F.col("_count_stop"), F.col("_rate_stop")).cast("int").alias("gave_up_at")
    )
    judged = ruled.join(stops, on="run_id", how="left")
    return judged.groupBy("run_id").agg(
        F.first("job_id").alias("job_id"),
        F.count_if(is_failure(F.col("outcome"))).alias("failures"),
        F.max("gave_up_at").alias("gave_up_at"),
        F.count_if(F.coalesce(F.col("attempt_no") > F.col("gave_up_at"), F.lit(False))).alias("extra_attempts"),
    )
