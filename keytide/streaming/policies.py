"""Restart policies applied to a job's own record stream.

Every bad record is a failure of its job, after which the job restarts. Its policy says
when it gives up; nothing of the job passes after that failure:

* ``none``         -- at the first failure;
* ``fixed_delay``  -- at failure number ``max_restarts`` + 1;
* ``failure_rate`` -- at a failure that makes more than ``rate_max_failures`` within
  ``rate_interval_ms``;
* ``default``      -- never.

Failures are numbered per job by a running total. More than m failures lie within an interval exactly
if the one m numbers earlier does, so a failure looks back at one other by an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytide.operators.failures import bad_by_modulus
from keytide.streaming.parts import exists, standing_rows
from keytide.streaming.running import running_total_stream

NEEDED = ["event_seq", "event_key", "amount", "arrival_ts", "job_id", "attempt"]
STOPS = "job_id long, arrival_ts timestamp, event_seq long, failures long, error string"
POSITION = ["arrival_ts", "event_seq"]


def _gives_up(failures: DataFrame, earlier: DataFrame, policies: DataFrame) -> DataFrame:
    """Those ``failures`` at which their job's policy gives up; ``earlier`` holds them and
    all that came shortly before."""
    known = failures.join(F.broadcast(policies), "job_id").withColumn("_number", F.col("failures") - F.col("rate_max_failures"))
    number = F.col("failures")
    counted = known.where(
        ((F.col("restart_policy") == "none") & (number == 1)) | ((F.col("restart_policy") == "fixed_delay") & (number == F.col("max_restarts") + 1))
    )
    before = earlier.select("job_id", F.col("failures").alias("_number"), F.unix_micros("arrival_ts").alias("_us"))
    rated = known.where(F.col("restart_policy") == "failure_rate").join(before, ["job_id", "_number"])
    rated = rated.where(F.col("_us") >= F.unix_micros("arrival_ts") - F.col("rate_interval_ms") * 1000)
    return counted.select(*failures.columns).unionByName(rated.select(*failures.columns))


def restart_policy_stream(spark: SparkSession, source: str, table: str, checkpoint: str, policies: DataFrame, **stream) -> StreamingQuery:
    """Guard every job's records and restart or stop the job by its policy.

    ``policies`` holds one row per job, as the job table does. Records of jobs without one are never bad.
    Each micro-batch carries on the jobs' failure numbers and stopping points, so that a
    run continues where the last one ended.
    """
    message = F.replace(F.col("error_template"), F.lit("%d"), F.col("amount").cast("string"))

    def guarded(rows: DataFrame) -> DataFrame:
        known = rows.join(F.broadcast(policies.select("job_id", "bad_modulus", "error_template")), "job_id", "left")
        bad = bad_by_modulus("amount", "bad_modulus")
        return known.select("event_seq", "job_id", "event_key", "amount", "arrival_ts", bad.cast("int").alias("_is_bad"), F.when(bad, message).alias("error"))

    def stop(rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        failures = rows.where("_is_bad = 1").select("job_id", *POSITION, "failures", "error")
        widest = policies.agg(F.max("rate_interval_ms")).first()[0] or 0
        low = failures.agg(F.min(F.unix_micros("arrival_ts"))).first()[0] or 0
        recent = F.col("arrival_ts") >= F.timestamp_micros(F.lit(low - widest * 1000))
        near = standing_rows(spark, table, batch_id + 1).where((F.col("_is_bad") == 1) & recent)
        found = _gives_up(failures, near, policies)
        before = _stops(spark, table, batch_id)
        if before is not None:
            again = touched.select("_k.job_id", "since")
            stands = before.join(F.broadcast(again), before["job_id"].eqNullSafe(again["job_id"]), "left")
            found = found.unionByName(stands.where(F.col("since").isNull() | (F.col("arrival_ts") < F.col("since"))).select(*[before[c] for c in before.columns]))
        first = found.groupBy("job_id").agg(F.min(F.struct(*POSITION, "failures", "error")).alias("_f")).select("job_id", "_f.*")
        first.write.mode("overwrite").parquet(f"{table}/stops/batch_id={batch_id}")

    return running_total_stream(spark, source, table, checkpoint, "job_id", "_is_bad", "failures", guarded, then=stop, columns=NEEDED, **stream)


def _stops(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    path = f"{table}/stops/batch_id={before - 1}"
    return spark.read.schema(STOPS).parquet(path) if exists(spark, path) else None


def stopped_jobs(spark: SparkSession, table: str) -> DataFrame:
    """The failure at which each stopped job gave up: ``job_id, arrival_ts, event_seq,
    failures`` (its number) and ``error``."""
    stops = spark.read.schema(f"{STOPS}, batch_id long").parquet(f"{table}/stops")
    return stops.where(F.col("batch_id") == stops.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def _until_stopped(spark: SparkSession, table: str, upto: Column) -> DataFrame:
    stops = stopped_jobs(spark, table).select(F.col("job_id").alias("_job"), F.struct(*POSITION).alias("_stop"))
    rows = standing_rows(spark, table)
    return rows.join(F.broadcast(stops), F.col("job_id") == F.col("_job"), "left").where(F.col("_stop").isNull() | upto)


def passed_records(spark: SparkSession, table: str) -> DataFrame:
    """Good records of jobs that had not given up yet, with the attempt that handled them."""
    rows = _until_stopped(spark, table, F.struct(*POSITION) < F.col("_stop")).where("_is_bad = 0")
    return rows.select("event_seq", "job_id", "event_key", "amount", (F.col("failures") + 1).alias("attempt"))


def job_failures(spark: SparkSession, table: str) -> DataFrame:
    """Every failure up to the one at which its job gave up, with its message."""
    rows = _until_stopped(spark, table, F.struct(*POSITION) <= F.col("_stop")).where("_is_bad = 1")
    return rows.select("job_id", "failures", *POSITION, "error")
