"""The jobs give the same answers when every key is treated as hot: a tiny
rows-per-bucket setting sends the real tables through the bucket path."""

import os

import pytest
from pyspark.sql import functions as F

from keytide.operators.keyed import HOT_ROWS_CONF, bucket_of, hot_key_cuts, prefix_sum
from keytide.plans import events, jobs, records, result_sql

from tables_dir import data_root
from oracle import check_query

JOBS = [
    (events, "events_running_spend"),
    (events, "events_daily_reset"),
    (records, "daily_reset_running_total"),
    (records, "key_failure_budget"),
    (records, "event_time_timer_totals"),
    (records, "failure_rate_job"),
    (events, "events_failure_budget"),
    (events, "events_failure_rate"),
    (events, "events_timer_totals"),
    (records, "processing_time_timer_totals"),
    (records, "budget_restart_job"),
    (records, "budget_exhausted_keys"),
]


@pytest.fixture
def tiny_buckets(spark):
    spark.conf.set(HOT_ROWS_CONF, "7")
    yield
    spark.conf.unset(HOT_ROWS_CONF)


def test_streamed_running_sum_on_the_bucket_path(spark, tiny_buckets):
    check_query(spark, jobs.running_sum_job, result_sql("running_sum_job"), os.path.join(data_root(), "odd"))


def test_buckets_are_cut_by_rows_not_by_width(spark, capsys):
    """One hot key whose times lie close together, but for a few far away."""
    near = spark.range(5000).select(F.lit("hot").alias("k"), (F.lit(1_700_000_000_000) + F.col("id")).alias("t"))
    far = spark.createDataFrame([("hot", 0), ("hot", 4_102_444_800_000), ("hot", None), ("cold", 5), (None, 7)], "k string, t long")
    rows = near.unionAll(far).withColumn("v", F.lit(1))
    cuts = hot_key_cuts(rows, ["k"], "t", 100)
    placed = rows.withColumn("_kt_hot", F.struct("k")).join(cuts, "_kt_hot").withColumn("bucket", bucket_of(F.col("t").cast("double"), F.col("_kt_cuts")))
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert sum(sizes) == 5003 and len(sizes) >= 50 and max(sizes) <= 150

    summed = prefix_sum(rows, "k", "t", "v", "n", hot_rows=100)
    hot = [r["n"] for r in summed.where("k = 'hot'").orderBy(F.col("t").asc_nulls_first()).collect()]
    assert hot == list(range(1, 5004))
    assert {r["n"] for r in summed.where("k is null or k = 'cold'").collect()} == {1}
    # Rows are never dealt out by the raw key alone.
    summed.explain()
    assert "hashpartitioning(_kt_hot" not in capsys.readouterr().out.split("BroadcastExchange")[0]
