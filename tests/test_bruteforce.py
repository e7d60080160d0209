"""Jobs without a SQL statement, checked against plain Python over the same
rows."""

import datetime as dt
import os
import tempfile
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keytide.plans import jobs, records

from tables_dir import data_root
from oracle import duck

FIRSTS = """
WITH d AS (SELECT * FROM counter_events
           QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1)
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def first_rows(data_dir, cols):
    return duck(data_dir).execute(FIRSTS + f"SELECT {cols} FROM d ORDER BY arrival_ts, event_seq").fetchall()


def test_key_variant_groups(spark, data_dir):
    counts = defaultdict(int)
    for (key,) in first_rows(data_dir, "event_key"):
        if key is not None:
            counts[key] += 1
    groups = defaultdict(list)
    for key in counts:
        groups[unicodedata.normalize("NFKC", key).strip().lower()].append(key)
    expected = {}
    for norm, keys in groups.items():
        if len(keys) >= 2:
            ordered = sorted(keys, key=lambda k: k.encode("utf-8"))
            main = min(ordered, key=lambda k: (-counts[k], k.encode("utf-8")))
            expected[norm] = (ordered, sum(counts[k] for k in keys), main)
    got = {r.norm_key: (list(r.variants), r.records, r.main_key) for r in records.key_variant_groups(spark, data_dir).collect()}
    assert got == expected


def test_late_drops_against_a_loop(spark, data_dir):
    highest = None
    dropped = defaultdict(int)
    for key, event_ms in first_rows(data_dir, "event_key, event_ms"):
        if event_ms is None:
            continue
        if highest is not None and event_ms <= highest - 5000:
            dropped[(key, event_ms - event_ms % 3_600_000)] += 1
        highest = event_ms if highest is None else max(highest, event_ms)
    got = {
        (r.event_key, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): r.dropped
        for r in records.stream_late_drop_count(spark, data_dir).collect()
    }
    assert got == dict(dropped)


@pytest.mark.parametrize("parts", [1, 3])
def test_threshold_alerts_against_a_loop(spark, parts):
    """Alerts and silences are the same however many micro-batches the records come in."""
    folder, step, quiet = os.path.join(data_root(), "sf0.001"), 5_000, 3_600_000
    rows = first_rows(folder, "event_seq, event_key, amount, epoch_us(arrival_ts) // 1000")
    totals, latest, expected = defaultdict(int), {}, set()
    for seq, key, amount, ms in rows:
        before = totals[key]
        if key in latest and ms - latest[key] > quiet:
            expected.add((key, None, latest[key], before))
        totals[key] += amount or 0
        latest[key] = ms
        if totals[key] // step > before // step:
            expected.add((key, seq, ms, totals[key]))
    alerts = len([e for e in expected if e[1] is not None])
    expected |= {(k, None, ms, totals[k]) for k, ms in latest.items() if rows[-1][3] - ms > quiet + 1}
    data = tempfile.mkdtemp(prefix="kt-alerts-")
    os.makedirs(f"{data}/counter_events.parquet")
    table = pq.read_table(f"{folder}/counter_events.parquet").sort_by("arrival_ts")
    for n in range(parts):
        start, end = table.num_rows * n // parts, table.num_rows * (n + 1) // parts
        pq.write_table(table.slice(start, end - start), f"{data}/counter_events.parquet/part-{n}.parquet")
        found = jobs.user_keyed_process(spark, data, step, quiet, f"{data}/run")
    got = [(r.event_key, r.event_seq, r.ms, r.running_total) for r in found.withColumn("ms", F.unix_millis("arrival_ts")).collect()]
    assert alerts > 10 and len(expected) > alerts + 10
    assert set(got) == expected and len(got) == len(expected)


def test_user_map_records_keeps_every_row(spark, data_dir):
    rows = first_rows(data_dir, "event_seq, event_key, amount")
    got = {r.event_seq: (r.key_tidy, r.amount_cents) for r in records.user_map_records(spark, data_dir).collect()}
    assert len(got) == len(rows)
    for seq, key, amount in rows:
        assert got[seq] == (None if key is None else key.strip().lower(), None if amount is None else amount * 100)


def test_budget_exhausted_keys_against_a_loop(spark, data_dir):
    con = duck(data_dir)
    mod = dict(con.execute("SELECT job_id, bad_modulus FROM job_configs").fetchall())
    restarts = dict(con.execute("SELECT job_id, max_restarts FROM job_configs").fetchall())
    own = dict(con.execute("SELECT event_key, max_failures FROM key_profiles").fetchall())
    n = defaultdict(int)
    exhausted = {}
    held = defaultdict(int)
    budgets = {}
    for seq, key, amount, job, arrival in first_rows(data_dir, "event_seq, event_key, amount, job_id, arrival_ts"):
        budget = own.get(key) if own.get(key) is not None else restarts.get(job)
        bad = amount is not None and amount % mod[job] == 0
        n[key] += bad
        if budget is None or n[key] <= budget:
            continue
        budgets[key] = max(budgets.get(key, budget), budget)
        exhausted.setdefault(key, arrival)
        held[key] += not bad
    got = {r.event_key: (r.budget, r.exhausted_at, r.held_back) for r in records.budget_exhausted_keys(spark, data_dir).collect()}
    expected = {k: (budgets[k], exhausted[k].replace(tzinfo=None), held[k]) for k in exhausted}
    assert got == expected


def test_zone_fallback_keys(spark, data_dir):
    import zoneinfo

    valid = zoneinfo.available_timezones()
    con = duck(data_dir)
    counts = dict(con.execute(FIRSTS + "SELECT event_key, count(*) FROM d GROUP BY 1").fetchall())
    expected = {
        (k, z, counts.get(k, 0))
        for k, z in con.execute("SELECT event_key, zone FROM key_profiles").fetchall()
        if z is None or z not in valid
    }
    got = {(r.event_key, r.stored_zone, r.records) for r in records.zone_fallback_keys(spark, data_dir).collect()}
    assert got == expected
