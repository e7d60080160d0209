"""Every job that has a SQL statement of its result matches DuckDB on it."""

import os

import pytest

from keytide.plans import all_result_sql, attempts, checkpoints, events, jobs, records, state

from tables_dir import data_root
from oracle import check_query

MODULES = [jobs, events, records, attempts, state, checkpoints]
# Streaming jobs start several queries each; they are checked on the smallest tables.
SLOW = {
    "cumulative_reset_job",
    "stream_cumulative_reset",
    "running_sum_job",
    "topology_change_job",
    "carry_state_upgrade",
    "stream_event_timer_totals",
    "stream_dedupe_within_watermark",
    "checkpointed_stamp_job",
    "ingest_validate_quarantine",
    "keyed_totals_upsert",
    "resume_after_stop",
    "day_close_job",
    "midnight_clear_job",
    "restart_policy_job",
    "closed_hours_job",
    "live_state_changes",
    "live_pending_timers",
}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


CASES = sorted(all_result_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, name, sql):
    check_query(spark, job(name), sql, os.path.join(data_root(), "sf0.001"))


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] not in SLOW], ids=[c[0] for c in CASES if c[0] not in SLOW])
def test_odd_tables(spark, name, sql):
    # The odd tables hold nulls, repeated rows and repeated keys.
    check_query(spark, job(name), sql, os.path.join(data_root(), "odd"))
