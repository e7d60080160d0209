"""Nightly runs and checkpoint cleanup. Records and listings here are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from keytide.plans.checkpoints import removable_files_of, restore_points_of
from keytide.sources.tables import COUNTER_EVENTS

from test_restore_and_user_code import listing

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def write_records(spark, folder, rows):
    """Rows of (id, key, amount, event hour, arrival hour), times in hours from the start."""
    at = lambda hours: START + dt.timedelta(hours=hours)
    full = [
        {"event_seq": s, "event_key": k, "amount": a, "event_ms": int(at(e).timestamp() * 1000), "arrival_ts": at(r), "attempt": 1}
        for s, k, a, e, r in rows
    ]
    spark.createDataFrame([tuple(r.get(c) for c in COUNTER_EVENTS.names) for r in full], COUNTER_EVENTS).write.mode("append").parquet(folder)


def test_cleanup_keeps_every_restore_point(spark):
    usual = {"versions": [1, 2, 3], "ssts": [1, 2, 3], "commits": [0, 1, 2], "offsets": [0, 1, 2, 3]}
    files = listing(spark, "s://c/whole/1", **usual).unionByName(listing(spark, "s://c/never/1", **(usual | {"commits": []})))
    # Table files are older than the versions.
    files = files.withColumn("modified_ts", F.timestamp_seconds(F.when(F.col("path").endswith(".sst"), 0).otherwise(60)))
    gone = removable_files_of(files)
    names = {r.path.removeprefix("s://c/whole/1/") for r in gone.collect()}
    state = {f"state/0/{p}/{f}" for p in (0, 1) for f in ("1.zip", "2.zip", "SSTs/1.sst", "SSTs/2.sst")}
    assert names == state | {"offsets/0", "offsets/1", "commits/0", "commits/1"}
    left = files.join(gone, "path", "left_anti")
    assert {r.restore_version for r in restore_points_of(left).collect()} == {3, None}
