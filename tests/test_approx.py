"""Approximate jobs stay within their error bounds, checked against exact
answers computed with DuckDB over the same tables."""

import os

import pytest

from keytide.plans import records

from tables_dir import data_root
from oracle import duck

FIRSTS = """
WITH d AS (SELECT * FROM counter_events
           QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1)
"""


def rank_overlaps(values, v, q):
    """The span of ranks ``v`` covers in sorted ``values`` (from the count
    below it to the count up to it) meets [(q-0.01)n, (q+0.01)n]."""
    n = len(values)
    ordered = sorted(values)
    first = ordered.index(v) + 1
    last = n - ordered[::-1].index(v)
    return first - 1 <= (q + 0.01) * n and last >= (q - 0.01) * n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_amount_quantiles(spark, data_dir):
    got = records.approx_amount_quantiles(spark, data_dir).collect()
    con = duck(data_dir)
    for row in got:
        amounts = [a for (a,) in con.execute(FIRSTS + f"SELECT amount FROM d WHERE job_id = {row.job_id} AND amount IS NOT NULL").fetchall()]
        assert row.n == len(amounts)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank_overlaps(amounts, v, q)


def test_lateness_quantiles(spark, data_dir):
    got = records.approx_lateness_quantiles(spark, data_dir).collect()
    con = duck(data_dir)
    sql = FIRSTS + """SELECT job_id, CAST(arrival_ts AS DATE) AS day, (epoch_us(arrival_ts) // 1000) - event_ms AS delay
                      FROM d WHERE event_ms IS NOT NULL"""
    groups = {}
    for job, day, delay in con.execute(sql).fetchall():
        groups.setdefault((job, day), []).append(delay)
    assert len(got) == len(groups)
    for row in got:
        delays = groups[(row.job_id, row.day)]
        assert row.n == len(delays)
        assert rank_overlaps(delays, row.p50_ms, 0.5) and rank_overlaps(delays, row.p99_ms, 0.99)


def test_distinct_keys_hourly(spark, data_dir):
    got = {r.window_start: r.distinct_keys for r in records.approx_distinct_keys_hourly(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute(
            """SELECT make_timestamp((event_ms - ((event_ms % 3600000) + 3600000) % 3600000) * 1000) AS h,
                      count(DISTINCT event_key) FROM counter_events
               WHERE event_ms IS NOT NULL AND event_key IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_heavy_keys(spark, data_dir):
    got = {r.event_key: r.est_rows for r in records.approx_heavy_keys(spark, data_dir).collect()}
    con = duck(data_dir)
    n = con.execute("SELECT count(*) FROM counter_events").fetchone()[0]
    counts = dict(con.execute("SELECT event_key, count(*) FROM counter_events WHERE event_key IS NOT NULL GROUP BY 1").fetchall())
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)
