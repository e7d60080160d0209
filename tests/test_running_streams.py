"""Running totals with reset, failure budgets and failure rates give the same rows
from a stream as from a table, however the stream is cut into micro-batches."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from keytide.plans import jobs, records

PAIRS = [
    (jobs.stream_daily_reset_total, records.daily_reset_running_total),
    (jobs.stream_failure_budget, records.key_failure_budget),
    (jobs.stream_failure_rate, records.failure_rate_job),
]


@pytest.mark.parametrize("shares", [(1.0,), (0.5, 1.0), (0.1, 0.15, 1.0)])
@pytest.mark.parametrize("streamed, whole", PAIRS, ids=lambda job: job.__name__)
def test_stream_equals_table(spark, sf0001, streamed, whole, shares):
    """The record table arrives in one to three parts, each taken up in a call of its own."""
    work = tempfile.mkdtemp(prefix="kt-running-")
    data = f"{work}/data"
    os.makedirs(f"{data}/counter_events.parquet")
    for name in ("key_profiles", "job_configs"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{data}/{name}.parquet")
    table = pq.read_table(f"{sf0001}/counter_events.parquet").sort_by([("arrival_ts", "ascending"), ("event_seq", "ascending")])
    start = 0
    for n, share in enumerate(shares):
        end = int(table.num_rows * share)
        while end < table.num_rows and table["arrival_ts"][end] == table["arrival_ts"][end - 1]:
            end += 1
        pq.write_table(table.slice(start, end - start), f"{data}/counter_events.parquet/part-{n}.parquet")
        start = end
        found = streamed(spark, data, work=f"{work}/run")
    expected = whole(spark, sf0001)
    assert found.columns == expected.columns
    assert expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
