"""Streams equal their batch forms, resume without loss or repeats, and keep
their guarantees across micro-batches.

Record files here are made up for the tests (key ``a``, small amounts) or cut
from the smallest record table.
"""

import datetime as dt
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keytide.plans import jobs as jobs_module
from keytide.plans import records
from keytide.sources.tables import COUNTER_EVENTS
from keytide.streaming import jobs as J
from keytide.streaming import running as R
from keytide.streaming import slots as S
from keytide.streaming.changes import KEYED, record_changes

from tables_dir import data_root
from oracle import assert_same

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ARROW_SCHEMA = pa.schema(
    [
        ("event_seq", pa.int64()),
        ("event_key", pa.string()),
        ("amount", pa.int32()),
        ("event_ms", pa.int64()),
        ("arrival_ts", pa.timestamp("us", tz="UTC")),
        ("job_id", pa.int64()),
        ("source_partition", pa.int32()),
        ("source_offset", pa.int64()),
        ("attempt", pa.int32()),
        ("status", pa.string()),
        ("payload", pa.string()),
    ]
)


def record(seq, amount, event_s, arrival_s, key="a", attempt=1):
    return {
        "event_seq": seq,
        "event_key": key,
        "amount": amount,
        "event_ms": int((BASE + dt.timedelta(seconds=event_s)).timestamp() * 1000),
        "arrival_ts": BASE + dt.timedelta(seconds=arrival_s),
        "job_id": 1,
        "source_partition": 0,
        "source_offset": seq,
        "attempt": attempt,
        "status": "ok",
        "payload": None,
    }


def write_batch(folder, n, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"batch-{n:04d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
    stamp = 1_700_000_000 + n * 10
    os.utime(path, (stamp, stamp))


def late_row_batches():
    # (amount, event second, arrival second); the last batch holds a late row
    # and a replay of the first record.
    return [
        [record(1, 1, 0, 0), record(2, 2, 1, 1)],
        [record(3, 4, 30, 30)],
        [record(4, 8, 60, 60)],
        [record(5, 16, 2, 61), record(1, 1, 0, 62, attempt=2)],
    ]


def test_running_total_across_batches_counts_late_rows(spark):
    work = tempfile.mkdtemp(prefix="kt-stream-")
    for n, rows in enumerate(late_row_batches()):
        write_batch(f"{work}/src", n, rows)
    J.running_sum_stream(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt", max_files=1)
    out = spark.read.parquet(f"{work}/out").orderBy("event_seq")
    assert [(r.event_seq, r.running_total) for r in out.collect()] == [(1, 1), (2, 3), (3, 7), (4, 15), (5, 31)]


def test_resume_continues_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="kt-resume-")
    batches = late_row_batches()
    for n, rows in enumerate(batches[:2]):
        write_batch(f"{work}/src", n, rows)
    J.running_sum_stream(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt")
    for n, rows in enumerate(batches[2:], start=2):
        write_batch(f"{work}/src", n, rows)
    J.running_sum_stream(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt")
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == 5
    assert sorted(r.running_total for r in out.collect()) == [1, 3, 7, 15, 31]


def split_table(data_dir, folder, parts=4):
    """The record table cut into ``parts`` files by arrival time."""
    table = pq.read_table(f"{data_dir}/counter_events.parquet").cast(ARROW_SCHEMA)
    table = table.sort_by([("arrival_ts", "ascending"), ("event_seq", "ascending")])
    os.makedirs(folder, exist_ok=True)
    bounds = [table.num_rows * i // parts for i in range(parts + 1)]
    for n in range(parts):
        path = os.path.join(folder, f"batch-{n:04d}.parquet")
        pq.write_table(table.slice(bounds[n], bounds[n + 1] - bounds[n]), path)
        stamp = 1_700_000_000 + n * 10
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def split_small(spark):
    folder = tempfile.mkdtemp(prefix="kt-split-")
    split_table(os.path.join(data_root(), "sf0.001"), f"{folder}/src")
    return folder


def test_stream_running_sum_equals_batch(spark, split_small):
    J.running_sum_stream(spark, f"{split_small}/src", f"{split_small}/rs", f"{split_small}/rs_ckpt", max_files=1)
    got = spark.read.parquet(f"{split_small}/rs").select("event_seq", "event_key", "arrival_ts", "amount", "running_total")
    expected = records.running_sum(spark, os.path.join(data_root(), "sf0.001"))
    assert_same(got.toPandas(), expected.toPandas())


def test_stream_timers_equal_batch_over_kept_rows(spark, split_small):
    query = J.timer_stream(spark, f"{split_small}/src", f"{split_small}/tm", f"{split_small}/tm_ckpt", max_files=1)
    got = J.timer_table(spark, f"{split_small}/tm")
    firsts = records.counter_records(spark, os.path.join(data_root(), "sf0.001"))
    late = J.late_behind_clock(5_000)
    kept = firsts.where(F.col("event_ms").isNotNull() & ~late)
    from keytide.operators.timers import timer_totals

    expected = timer_totals(kept, "event_key", "event_ms", "amount", 5_000, "fire_ms", "total")
    assert_same(got.toPandas(), expected.toPandas())
    dropped = firsts.where(F.col("event_ms").isNotNull() & late).count()
    assert J.late_rows_dropped(query) >= dropped


def test_stream_cumulative_equals_batch(spark, split_small):
    S.cumulative_stream(spark, f"{split_small}/src", f"{split_small}/cu", f"{split_small}/cu_ckpt", max_files=1)
    got = S.cumulative_table(spark, f"{split_small}/cu")
    expected = records.cumulative_reset(spark, os.path.join(data_root(), "sf0.001"))
    assert_same(got.toPandas(), expected.toPandas())


def totals_after(spark, parts):
    """The totals table after micro-batches ``(number, deliveries)``."""
    table = tempfile.mkdtemp(prefix="kt-upsert-")
    merge = R.running_totals(spark, table, with_rows=False)
    for batch_id, rows in parts:
        merge(record_changes(rows, batch_id, f"{table}/changes", KEYED), batch_id)
    return R.key_totals(spark, table)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_is_idempotent_and_split_independent(spark, folder):
    """Any split and order of the deliveries gives the same table, in every column."""
    data_dir = os.path.join(data_root(), folder)
    rows = spark.read.schema(COUNTER_EVENTS).parquet(f"{data_dir}/counter_events.parquet")
    late_first = rows.where("attempt > 1 or event_seq % 7 = 0")
    parts = [late_first, *rows.exceptAll(late_first).randomSplit([0.5, 0.5], seed=3)]
    split = totals_after(spark, [(n, parts[n]) for n in (0, 1, 1, 2)])
    assert_same(split.toPandas(), totals_after(spark, [(0, rows)]).toPandas())


def test_an_earlier_delivery_replaces_the_counted_one(spark):
    rows = spark.createDataFrame(
        [(1, "a", 5, 9, 2), (2, "a", 7, 4, 1), (3, "b", 1, 8, 2), (1, "a", 5, 3, 1), (3, "a", 2, 2, 1)],
        "event_seq long, event_key string, amount int, at long, attempt int",
    ).select("*", F.timestamp_seconds("at").alias("arrival_ts"), F.lit(0).cast("long").alias("event_ms"))
    totals = totals_after(spark, [(0, rows.where("attempt = 2")), (1, rows.where("attempt = 1"))])
    got = totals.select("event_key", "total", "records", F.unix_seconds("last_arrival_ts")).collect()
    assert [tuple(r) for r in got] == [("a", 14, 3, 4)]


def test_guard_stops_the_job_and_commits_nothing(spark):
    work = tempfile.mkdtemp(prefix="kt-guard-")
    write_batch(f"{work}/src", 0, [record(i, i, i, i) for i in range(1, 25)])
    with pytest.raises(J.BadRecordError, match=r"^Bad data \[20\] \.\.\.$"):
        J.guarded_stream(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt")
    committed = os.path.join(work, "out", "_spark_metadata")
    assert not os.path.exists(committed) or not [f for f in os.listdir(committed) if not f.startswith(".")]


def test_carried_state_continues(spark):
    work = tempfile.mkdtemp(prefix="kt-carry-")
    write_batch(f"{work}/src", 0, [record(10, 100, 90, 90)])
    initial = spark.createDataFrame([("a", 31, None, None)], "event_key string, total long, seq long, arrival_us long")
    J.key_totals_stream(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt", initial_totals=initial)
    assert [(r.event_key, r.total) for r in J.key_totals_table(spark, f"{work}/out").collect()] == [("a", 131)]


def test_carry_state_continues_a_running_sum(spark):
    work = tempfile.mkdtemp(prefix="kt-carry-rs-")
    write_batch(f"{work}/src", 0, [record(9, 5, 10, 10), record(10, 100, 90, 90)])
    old = spark.createDataFrame([("a", 31)], "event_key string, total long")
    since_us = int((BASE + dt.timedelta(seconds=60)).timestamp() * 1_000_000)
    J.carry_state(spark, old, f"{work}/src", f"{work}/out", f"{work}/ckpt", since_us)
    out = spark.read.parquet(f"{work}/out").collect()
    assert [(r.event_seq, r.running_total, r.first_event_ms) for r in out] == [(10, 131, record(10, 100, 90, 90)["event_ms"])]


def test_merged_running_rows_across_batches_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="kt-rows-")
    batches = late_row_batches()
    for n, rows in enumerate(batches[:2]):
        write_batch(f"{work}/src", n, rows)
    R.running_total_stream(spark, f"{work}/src", f"{work}/table", f"{work}/ckpt", max_files=1, horizon_ms=3_600_000)
    for n, rows in enumerate(batches[2:], start=2):
        write_batch(f"{work}/src", n, rows)
    R.running_total_stream(spark, f"{work}/src", f"{work}/table", f"{work}/ckpt", max_files=1, horizon_ms=3_600_000)
    out = R.result_rows(spark, f"{work}/table").orderBy("event_seq").collect()
    assert [(r.event_seq, r.running_total) for r in out] == [(1, 1), (2, 3), (3, 7), (4, 15), (5, 31)]


def test_manifest_text_must_be_one_object(spark):
    from keytide.functions.manifests import manifest_problem

    whole = '{"sstFiles":[{"localFileName":"a","dfsSstFileName":"b","sizeBytes":1}],"numKeys":2}'
    texts = [whole, whole + "\n", whole + " x", whole + "}", whole + "]", whole + "," + whole, whole[:30], ""]
    df = spark.createDataFrame([(i, "v1\n" + t) for i, t in enumerate(texts)], "i int, content string")
    got = [r[0] for r in df.orderBy("i").select(manifest_problem(F.col("content"))).collect()]
    assert got == [None, None] + ["bad_json"] * 6


def test_user_keyed_code_counts_records_of_slower_sources(spark):
    """The second file brings arrivals from before the first one's: they count, and
    the silence of key ``a``, reported after the first file, is not reported again."""
    from keytide.plans import jobs

    data = tempfile.mkdtemp(prefix="kt-slower-")
    first = [record(1, 60, 10, 10), record(2, 1, 100, 100, "b")]
    second = [record(3, 50, 5, 5), record(4, 99, 50, 50, "b"), record(5, 100, 40, 40, "c")]
    for n, rows in enumerate([first, second]):
        write_batch(f"{data}/counter_events.parquet", n, rows)
        alerts = jobs.user_keyed_process(spark, data, step=100, quiet_ms=20_000, work=f"{data}/work")
    found = [(a.event_key, a.event_seq, a.running_total) for a in alerts.collect()]
    expected = [("a", None, 60), ("a", 3, 110), ("b", 4, 100), ("c", 5, 100), ("c", None, 100)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_jobs_continue_in_the_callers_folder(spark):
    """A second call takes only new files; a replay in them changes nothing."""
    from keytide.plans import jobs

    data = tempfile.mkdtemp(prefix="kt-continue-")
    tables = {}
    for n, rows in enumerate([[record(1, 7, 1, 1), record(2, 30, 2, 2)], [record(1, 7, 1, 50, attempt=2), record(3, 8, 60, 60)]]):
        write_batch(f"{data}/counter_events.parquet", n, rows)
        for job in (jobs.running_sum_job, jobs.checkpointed_stamp_job, jobs.keyed_totals_upsert):
            tables[job.__name__] = job(spark, data, work=f"{data}/{job.__name__}")
    assert sorted(r.running_total for r in tables["running_sum_job"].collect()) == [7, 37, 45]
    assert sorted(r.event_seq for r in tables["checkpointed_stamp_job"].collect()) == [1, 3]
    assert [(r.total, r.records) for r in tables["keyed_totals_upsert"].collect()] == [(45, 3)]


def test_stateful_streams_run_without_an_installed_package(spark):
    """A process that only extends ``sys.path`` runs them, from any folder."""
    work = tempfile.mkdtemp(prefix="kt-fresh-")
    write_batch(f"{work}/data/counter_events.parquet", 0, [record(1, 7, 1, 1), record(2, 30, 2, 2, "b")])
    script = f"""
import sys
sys.path.insert(0, {str(Path(jobs_module.__file__).parents[2])!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", "{work}/shared").getOrCreate())
from keytide.plans import jobs
print([f(spark, "{work}/data").count() for f in (jobs.user_keyed_process, jobs.stream_event_timer_totals, jobs.live_state_partitions)])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=work, env=env, capture_output=True, text=True, timeout=600)
    assert "[0, 2, 2]" in done.stdout, done.stderr[-3000:]
