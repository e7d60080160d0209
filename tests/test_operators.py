"""Hand-checkable sequences for the batch operators, and the hot-key split.

All inputs are small rows built here; times are seconds after
2024-01-01 00:00:00 UTC unless a test says otherwise.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keytide.functions.text import timestamp_text, tuple_text
from keytide.operators.keyed import first_row_fields, keyed_totals, prefix_sum, rolling_sum
from keytide.operators.timers import cumulative_with_reset, running_total_reset, timer_totals

BASE_MS = 1_704_067_200_000


def rows_of(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_running_total_counts_up(spark):
    # The counter source with a constant value of 1 gives 1, 2, 3, ...
    df = spark.createDataFrame([("key", 1, i) for i in range(1, 8)], "key string, value int, seq long")
    out = prefix_sum(df, "key", "seq", "value", "total").orderBy("seq")
    assert [r.total for r in out.collect()] == list(range(1, 8))


def test_rolling_sum_keeps_first_fields_and_widens(spark):
    # Values 2, 3, 4, ... every 500 ms; the sum passes the int limit at 65,536.
    n = 65_535
    df = spark.range(n).select(
        F.lit("key").alias("key"),
        (F.col("id") + 2).cast("int").alias("value"),
        (F.lit(BASE_MS) + F.col("id") * 500).alias("ts_ms"),
        F.col("id").alias("seq"),
    )
    out = rolling_sum(df, "key", "seq", "value", "value", keep_first=["ts_ms"]).orderBy("seq")
    first = out.limit(4).collect()
    assert [r.value for r in first] == [2, 5, 9, 14]
    assert all(r.ts_ms == BASE_MS for r in first)
    last = out.orderBy(F.desc("seq")).first()
    assert last.value == 2_147_516_415


def test_null_key_is_a_group_and_null_value_adds_zero(spark):
    # Made up for the test: a null key, a null value and negative values.
    df = spark.createDataFrame(
        [(None, 5, 1), (None, None, 2), ("a", -3, 3), ("a", 4, 4), (None, 1, 5)],
        "key string, value int, seq long",
    )
    out = prefix_sum(df, "key", "seq", "value", "total")
    assert sorted(rows_of(out, "seq", "total")) == [(1, 5), (2, 5), (3, -3), (4, 1), (5, 6)]
    totals = {r.key: r.total for r in keyed_totals(df, "key").collect()}
    assert totals == {None: 6, "a": 1}


def test_peers_share_a_total(spark):
    df = spark.createDataFrame([("u", 1, 10), ("u", 1, 20), ("u", 2, 5)], "key string, id long, v long")
    out = prefix_sum(df, "key", "id", "v", "t", peers_share=True)
    assert sorted(rows_of(out, "id", "t")) == [(1, 30), (1, 30), (2, 35)]


@pytest.mark.parametrize("hot_rows", [1, 3, 17])
def test_hot_key_split_matches_one_window(spark, hot_rows):
    rng = random.Random(7)
    # Made up for the test: one hot key, a few cold ones, ties in time, nulls.
    data = []
    for i in range(400):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        t = rng.randrange(0, 50) if rng.random() > 0.05 else None
        v = rng.randrange(-100, 100) if rng.random() > 0.05 else None
        data.append((key, t, i, v))
    df = spark.createDataFrame(data, "key string, t long, seq long, v long")
    split = prefix_sum(df, "key", ["t", "seq"], "v", "total", hot_rows=hot_rows)
    w = Window.partitionBy("key").orderBy(F.col("t").asc_nulls_first(), "seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("total", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert sorted(rows_of(split, "seq", "total")) == sorted(rows_of(plain, "seq", "total"))
    shared = prefix_sum(df, "key", "t", "v", "total", peers_share=True, hot_rows=hot_rows)
    w2 = Window.partitionBy("key").orderBy(F.col("t").asc_nulls_first())
    plain2 = df.withColumn("total", F.sum(F.coalesce("v", F.lit(0))).over(w2))
    assert sorted(rows_of(shared, "seq", "total")) == sorted(rows_of(plain2, "seq", "total"))


def test_first_row_fields(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")], "k string, o int, f string")
    out = first_row_fields(df, ["k"], ["o"], ["f"])
    assert sorted((r["_kt_group"]["k"], r.f) for r in out.collect()) == [("a", "early"), ("b", "only")]


def late_row_input(spark):
    # (value, second): two rows, a gap, a later row and a late row.
    rows = [(1, 0), (2, 1), (4, 30), (8, 60)]
    return spark.createDataFrame(
        [("a", v, BASE_MS + s * 1000) for v, s in rows], "key string, value long, t long"
    )


def test_event_time_timers_see_only_due_rows(spark):
    out = timer_totals(late_row_input(spark), "key", "t", "value", 5_000, "fire", "total")
    got = sorted(((r.fire - BASE_MS) // 1000, r.total) for r in out.collect())
    assert got == [(5, 3), (6, 3), (35, 7), (65, 15)]


def test_equal_times_share_one_timer(spark):
    df = spark.createDataFrame([("a", 1, 1000), ("a", 2, 1000), ("a", 4, 9000)], "key string, value long, t long")
    out = timer_totals(df, "key", "t", "value", 5_000, "fire", "total")
    assert sorted(rows_of(out, "fire", "total")) == [(6000, 3), (14000, 7)]


def cumulative_input(spark):
    rows = [("a", 1, 0), ("a", 2, 1), ("b", 100, 4), ("a", 4, 12), ("a", 8, 19.999), ("a", 16, 20), ("a", 32, 31)]
    return spark.createDataFrame([(k, v, int(BASE_MS + s * 1000)) for k, v, s in rows], "key string, value long, t long")


def test_cumulative_with_reset_fills_quiet_ticks(spark):
    out = cumulative_with_reset(cumulative_input(spark), "key", "t", "value", 5_000, 20_000)
    got = sorted((r.key, (r.tick_end_ms - BASE_MS) // 1000, r.total) for r in out.collect())
    expected_a = [(5, 3), (10, 3), (15, 7), (20, 15), (25, 16), (30, 16), (35, 48), (40, 48)]
    expected_b = [(5, 100), (10, 100), (15, 100), (20, 100)]
    assert got == sorted([("a", s, t) for s, t in expected_a] + [("b", s, t) for s, t in expected_b])


def test_cumulative_with_reset_keeps_no_lists(spark):
    rows = cumulative_input(spark).withColumns({"tick": F.lit(5_000) + F.col("value") * 0, "period": F.lit(20_000) + F.col("value") * 0})
    fixed = cumulative_with_reset(rows, "key", "t", "value", 5_000, 20_000)
    named = cumulative_with_reset(rows, "key", "t", "value", "tick", "period")
    assert sorted(map(tuple, fixed.collect())) == sorted(map(tuple, named.collect()))
    plan = fixed._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "ObjectHashAggregate" not in plan


def test_running_total_resets_each_period(spark):
    df = cumulative_input(spark).withColumn("period", F.floor((F.col("t") - BASE_MS) / 20_000))
    out = running_total_reset(df, "key", "period", "t", "value", "rt")
    got = [r.rt for r in out.where(F.col("key") == "a").orderBy("t").collect()]
    assert got == [1, 3, 7, 15, 16, 48]


def budget_input(spark, every):
    return spark.createDataFrame(
        [("key", v, v, v % every == 0) for v in range(1, 201)], "key string, value long, seq long, bad boolean"
    )


def test_timestamp_text_trims_millisecond_zeros(spark):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    ms = [0, 100, 120, 123, 5]
    df = spark.createDataFrame([(base + dt.timedelta(milliseconds=m, microseconds=7),) for m in ms], "ts timestamp")
    got = [r.t for r in df.select(timestamp_text("ts").alias("t")).collect()]
    assert got == [f"2026-03-01 12:00:00{s}" for s in [".0", ".1", ".12", ".123", ".005"]]


def test_tuple_text(spark):
    df = spark.createDataFrame([(" key", -5), (None, 1), ("ＫＥＹ", None)], "k string, v int")
    got = [r.line for r in df.select(tuple_text("k", "v").alias("line")).collect()]
    assert got == ["( key,-5)", "(null,1)", "(ＫＥＹ,null)"]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "key string, t long, value long")
    out = cumulative_with_reset(empty, "key", "t", "value", 5_000, 20_000)
    assert out.count() == 0 and out.columns == ["key", "tick_end_ms", "total"]


def test_any_stats_source_gives_the_same_sums(spark):
    rng = random.Random(11)
    # Made up for the test: one hot key with a wide time range and some nulls.
    data = [("hot", rng.randrange(-500, 500) if rng.random() > 0.05 else None, i, rng.randrange(0, 9)) for i in range(300)]
    df = spark.createDataFrame(data, "key string, t long, seq long, v long")
    narrow = df.where("t between 0 and 50")
    split = prefix_sum(df, "key", ["t", "seq"], "v", "total", hot_rows=5, stats_from=narrow)
    w = Window.partitionBy("key").orderBy(F.col("t").asc_nulls_first(), "seq").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("total", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert sorted(rows_of(split, "seq", "total")) == sorted(rows_of(plain, "seq", "total"))
