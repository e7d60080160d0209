"""A live checkpoint read back as tables: its listing, manifests and state."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keytide.plans import jobs
from keytide.sources.tables import read_table
from keytide.streaming import jobs as J

from tables_dir import data_root
from test_streaming import record, write_batch


@pytest.fixture(scope="module")
def live(spark):
    work = tempfile.mkdtemp(prefix="kt-ckpt-")
    source = os.path.join(data_root(), "sf0.001", "counter_events.parquet")
    J.key_totals_stream(spark, source, f"{work}/out", f"{work}/ckpt")
    return f"{work}/ckpt"


def test_live_jobs_count_a_record_once_whatever_key_it_comes_under(spark):
    """Made-up records: the first is delivered again two hours later under another key."""
    data = tempfile.mkdtemp(prefix="kt-live-")
    write_batch(f"{data}/counter_events.parquet", 0, [record(1, 5, 0, 0), record(2, 7, 1, 1), record(1, 5, 0, 7200, "b", attempt=2)])
    held = jobs.live_state_partitions(spark, data).agg(F.sum("keys"), F.sum("total")).first()
    assert tuple(held) == (1, 12)
    listed = jobs.live_checkpoint_listing(spark, data)
    assert listed.count() > 0
