"""Per-record operators: projection, time stamps, late flags, user maps, the
counter source and validation reasons."""

import datetime as dt
import os

import pandas as pd
import pytest
from keytide.operators.validation import validate_rows
from keytide.plans import records
from keytide.sources.counter import sequence_source
from keytide.sources.tables import first_deliveries

BASE = dt.datetime(2024, 1, 1)


def test_counter_source_variants(spark):
    owners = spark.createDataFrame([(1,), (2,)], "job_id long")
    rows = sequence_source(spark, owners, start_value=2, step=1, count=4, spacing_ms=500, start_ms=0).orderBy("job_id", "ts")
    got = [(r.job_id, r.value, r.ts) for r in rows.collect()]
    assert got[:4] == [(1, v, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=500 * i)) for i, v in enumerate([2, 3, 4, 5])]
    constant = sequence_source(spark, owners, start_value=1, step=0, count=3, spacing_ms=1000)
    assert {r.value for r in constant.collect()} == {1}


def test_validation_reasons_in_order(spark):
    # Made up for the test: blank and missing keys, missing values, odd times.
    rows = [
        (None, 1, 1_772_323_200_000),
        (" \t", None, None),
        ("k", None, None),
        ("k", 1, None),
        ("k", 1, 1_772_323_199_999),
        ("k", 1, 1_775_001_600_000),
        ("k", 1, 1_772_323_200_000),
    ]
    df = spark.createDataFrame(rows, "event_key string, amount int, event_ms long")
    got = [r.reason for r in validate_rows(df).collect()]
    assert got == [
        "null_key",
        "null_key",
        "null_amount",
        "null_event_time",
        "event_time_out_of_range",
        "event_time_out_of_range",
        None,
    ]


@pytest.mark.parametrize("job", [records.format_record_text, records.daily_reset_running_total])
def test_zones_come_to_the_records(spark, sf0001, job):
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, usual)
    assert "BroadcastHashJoin [event_key" in plan and "hashpartitioning(event_key" not in plan


def test_records_are_not_sorted_before_they_are_dealt_out(spark):
    rows = spark.createDataFrame([(1, 3, 1), (1, 2, 2), (1, 2, 1), (2, 9, 1), (2, None, 1)], "event_seq long, arrival_ts long, attempt int")
    firsts = first_deliveries(rows)
    assert sorted(map(tuple, firsts.collect())) == [(1, 2, 1), (2, 9, 1)]
    _, below = first_deliveries(rows)._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Sort" not in below and "WindowGroupLimit" not in below
