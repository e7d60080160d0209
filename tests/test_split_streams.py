"""Streams give the result of one table, however their input is cut and ordered.

The record table arrives in parts, each taken up by a call of its own, the latest
deliveries first, so that a record's earliest delivery and the records that belong
before others come in later micro-batches.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keytide.plans import jobs
from keytide.streaming import policies, slots
from keytide.streaming.parts import Parts

JOBS = {
    jobs.running_sum_job: "running_sum_job",
    jobs.keyed_totals_upsert: "keyed_totals_upsert",
    jobs.cumulative_reset_job: "cumulative_reset_job",
    jobs.stream_cumulative_reset: "stream_cumulative_reset",
    jobs.day_close_job: "day_close_job",
    jobs.restart_policy_job: "restart_policy_job",
    jobs.checkpointed_stamp_job: "checkpointed_stamp_job",
    jobs.stream_daily_reset_total: "daily_reset_running_total",
    jobs.stream_failure_budget: "key_failure_budget",
    jobs.stream_failure_rate: "failure_rate_job",
    jobs.live_pending_timers: "live_pending_timers",
}


def arriving(folder, parts=3):
    """A folder like ``folder`` whose record table is empty, and functions that add its parts."""
    data = tempfile.mkdtemp(prefix="kt-arriving-")
    os.makedirs(f"{data}/counter_events.parquet")
    for name in ("key_profiles", "job_configs"):
        os.symlink(f"{folder}/{name}.parquet", f"{data}/{name}.parquet")
    table = pq.read_table(f"{folder}/counter_events.parquet").sort_by([("arrival_ts", "ascending"), ("event_seq", "ascending")])
    cuts = [table.num_rows * i // parts for i in range(parts + 1)]
    slices = [table.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
    for n, rows in enumerate(reversed(slices)):
        yield data, lambda: pq.write_table(rows, f"{data}/counter_events.parquet/part-{n}.parquet")


RECORD = "event_seq long, event_key string, amount int, event_s double, arrival_s double, job_id long, attempt int"


def add_records(spark, data, rows):
    """Append made-up records; times are seconds after 2026-03-01."""
    start = 1_772_323_200
    table = spark.createDataFrame(rows, RECORD).select(
        "event_seq",
        "event_key",
        "amount",
        ((F.col("event_s") + start) * 1000).cast("long").alias("event_ms"),
        F.timestamp_micros(((F.col("arrival_s") + start) * 1_000_000).cast("long")).alias("arrival_ts"),
        "job_id",
        F.lit(0).alias("source_partition"),
        F.col("event_seq").alias("source_offset"),
        "attempt",
        F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("payload"),
    )
    table.coalesce(1).write.mode("append").parquet(f"{data}/counter_events.parquet")


DAY = 86_400


def test_a_day_is_published_at_its_close_and_corrected_later(spark):
    data = tempfile.mkdtemp(prefix="kt-day-")
    day = lambda: [(r.event_key, r.closed_total, r.late_records, r.corrected_total) for r in jobs.day_close_job(spark, data, f"{data}/run").orderBy("day").collect()]
    published = lambda: slots.published_slots(spark, f"{data}/run/table", slots.DAY_SUMS)
    add_records(spark, data, [(1, "a", 5, 10.0, 11.0, 1, 1), (2, "a", 7, DAY - 1.0, DAY + 4.9, 1, 1)])
    assert day() == [("a", 12, 0, 12)] and published().count() == 0
    add_records(spark, data, [(3, "a", 100, float(DAY), DAY + 5.0, 1, 1)])
    assert day() == [("a", 12, 0, 12), ("a", 100, 0, 100)]
    assert [(r.closed_total, r.late_records) for r in published().collect()] == [(12, 0)]
    # One record comes 5 s after midnight to the microsecond; the second one's first delivery turns up too.
    add_records(spark, data, [(4, "a", None, 20.0, DAY + 5.0, 1, 1), (5, "a", 1, 20.0, DAY + 9.0, 1, 1), (5, "a", 1, 20.0, DAY + 4.0, 1, 0)])
    assert day() == [("a", 13, 1, 13), ("a", 100, 0, 100)]
    assert [(r.closed_total, r.late_records, r.corrected_total) for r in published().collect()] == [(13, 1, 13)]


@pytest.mark.parametrize("job", [jobs.cumulative_reset_job, jobs.stream_cumulative_reset])
def test_hours_that_close_at_once_are_stored_once(spark, job):
    data = tempfile.mkdtemp(prefix="kt-hours-")
    add_records(spark, data, [(1, "a", 5, 10.0, 11.0, 1, 1), (2, "a", 7, DAY + 10.0, DAY + 11.0, 1, 1)])
    assert job(spark, data, work=f"{data}/run").count() == 48
    assert [spark.read.parquet(f"{data}/run/table/{name}").count() for name in ("published", "open")] == [24, 24]


def test_jobs_stop_where_their_policy_gives_up(spark):
    data = tempfile.mkdtemp(prefix="kt-policy-")
    rows = [("none", 1, None, None), ("fixed_delay", 1, None, None), ("default", None, None, None), ("failure_rate", None, 1, 5_000)]
    kinds = "job_id long, bad_modulus int, restart_policy string, max_restarts int, rate_max_failures int, rate_interval_ms long, error_template string"
    spark.createDataFrame([(i, 10, *r, "Bad data [%d]...") for i, r in enumerate(rows)], kinds).write.parquet(f"{data}/job_configs.parquet")
    amounts = [1, 10, 2, 20, 3]
    passed = {}
    # Every second one of the records comes in a second run; bad ones follow each other by 8 s, for job 3 in the end by 5 s.
    for part in (0, 1):
        add_records(spark, data, [(100 * j + i, "k", a, 0.0, 4.0 * i, j, 1) for j in range(5) for i, a in enumerate(amounts) if i % 2 == part])
        out = jobs.restart_policy_job(spark, data, f"{data}/run").collect()
        passed = {j: sorted((r.event_seq % 100, r.attempt) for r in out if r.job_id == j) for j in range(5)}
    every = [(0, 1), (2, 2), (4, 3)]
    assert passed == {0: every[:1], 1: every[:2], 2: every, 3: every, 4: [(i, 1) for i in range(5)]}
    add_records(spark, data, [(350, "k", 30, 0.0, 7.0, 3, 1)])
    jobs.restart_policy_job(spark, data, f"{data}/run")
    stops = {r.job_id: (r.event_seq, r.failures, r.error) for r in policies.stopped_jobs(spark, f"{data}/run/table").collect()}
    assert stops == {0: (1, 1, "Bad data [10]..."), 1: (103, 2, "Bad data [20]..."), 3: (350, 2, "Bad data [30]...")}
    failures = policies.job_failures(spark, f"{data}/run/table")
    assert {(r.job_id, r.event_seq) for r in failures.collect()} == {(0, 1), (1, 101), (1, 103), (2, 201), (2, 203), (3, 301), (3, 350)}


def test_sums_at_midnight_and_no_checkpoint_left(spark):
    data = tempfile.mkdtemp(prefix="kt-midnight-")
    add_records(spark, data, [(1, "a", 5, 0.0, 1.0, 1, 1), (2, "a", 7, 0.0, DAY - 1.0, 1, 1), (3, "a", 1, 0.0, float(DAY), 1, 1), (4, None, 2, 0.0, 3.0, 1, 1)])
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file://")
    before = set(os.listdir(f"{root}/keytide")) if os.path.isdir(f"{root}/keytide") else set()
    found = {r.event_seq: (r.clock, r.running_total) for r in jobs.midnight_clear_job(spark, data).collect()}
    assert found == {1: ("00:00:01", 5), 2: ("23:59:59", 12), 3: ("00:00:00", 1), 4: ("00:00:03", 2)}
    (left,) = set(os.listdir(f"{root}/keytide")) - before
    sums = spark.read.parquet(f"{root}/keytide/{left}/midnight_sums").collect()
    assert {(r.event_key, str(r.arrival_day), r.total) for r in sums} == {("a", "2026-03-01", 12), (None, "2026-03-01", 2)}


def test_a_small_micro_batch_writes_few_parts(spark):
    data = tempfile.mkdtemp(prefix="kt-parts-")
    for batch in ([(i, f"k{i}", i, 0.0, float(i), 1, 1) for i in range(300)], [(1000, "k7", 1, 0.0, 400.0, 1, 1)]):
        add_records(spark, data, batch)
        totals = jobs.keyed_totals_upsert(spark, data, f"{data}/run")
    sums = f"{data}/run/table/sums"
    assert len([d for d in os.listdir(f"{sums}/batch_id=0") if d.startswith("part=")]) == 32
    assert len([d for d in os.listdir(f"{sums}/batch_id=1") if d.startswith("part=")]) == 1
    assert totals.count() == 300 and totals.where("event_key = 'k7'").first().total == 8


def test_old_parts_of_the_same_run_go(spark):
    folder = tempfile.mkdtemp(prefix="kt-versions-")
    earlier, state = Parts(spark, folder), Parts(spark, folder)
    rows = lambda *parts: spark.createDataFrame([(p, 1) for p in parts], "part string, n long")
    earlier.write(rows("a", "b"), 0)
    for batch in (1, 2, 3):
        state.write(rows("a"), batch)
    found = {(b, p) for b, p, _ in state._versions(None)}
    assert found == {(0, "a"), (0, "b"), (2, "a"), (3, "a")}  # 0 is not its own; 2 is there in case 3 runs again
    assert {r.part for r in state.read("n long").collect()} == {"a", "b"}
