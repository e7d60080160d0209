"""Event-time timers per key that wait in a stream's checkpoint until the clock passes them.

The first stage turns each micro-batch of deliveries into timers to set, one row per key
and time with how many records ask for it, and leaves out those that the micro-batch's own
clock has already passed. A key that holds many rows is thus summed up before its state is
touched. The second stage registers the rest as timers in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytide.sources.tables import COUNTER_EVENTS, read_stream
from keytide.streaming.changes import KEYED, record_changes
from keytide.streaming.dedupe import first_deliveries_glob
from keytide.streaming.jobs import late_behind_clock, resumable_run, run_to_end
from keytide.streaming.processors import WaitingTimersProcessor

REQUESTS = "event_key string, fire_ms long, records long, clock timestamp"


def timer_requests(spark: SparkSession, source: str, table: str, checkpoint: str, delay_ms: int = 5_000, max_files: int | None = None) -> StreamingQuery:
    """Write the timers that records ask for, ``delay_ms`` after their event time.

    Late records, and those without an event time, ask for none. Where an earlier delivery
    of a record takes the place of a later one, the later one's request is taken back. Each
    micro-batch also writes one row without a timer, which moves the clock.
    """

    def request(batch: DataFrame, batch_id: int) -> None:
        clock_us = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        timely = F.col("event_ms").isNotNull() & ~late_behind_clock(delay_ms)
        asked = (
            record_changes(batch, batch_id, f"{table}/changes", KEYED)
            .where(timely)
            .groupBy("event_key", (F.col("event_ms") + delay_ms).alias("fire_ms"))
            .agg(F.sum("_sign").alias("records"))
            .where((F.col("records") != 0) & ((F.col("fire_ms") + delay_ms) * 1000 > F.lit(clock_us)))
        )
        tick = spark.range(1).select(F.lit(None).cast("string").alias("event_key"), F.lit(None).cast("bigint").alias("fire_ms"), F.lit(0).alias("records"))
        rows = asked.unionByName(tick).withColumn("clock", F.timestamp_micros(F.lit(clock_us)))
        rows.write.mode("overwrite").parquet(f"{table}/requests/batch_id={batch_id}")

    stream = read_stream(spark, source, COUNTER_EVENTS, max_files)
    return run_to_end(stream.writeStream.foreachBatch(request).option("checkpointLocation", checkpoint))


def waiting_timers_stream(spark: SparkSession, table: str, checkpoint: str, delay_ms: int = 5_000) -> StreamingQuery:
    """Register the requested timers and write those that fire, once the latest arrival is
    ``delay_ms`` past them, to ``<table>/fired``."""
    rows = read_stream(spark, first_deliveries_glob(f"{table}/requests"), REQUESTS)
    # Without the watermarked column Spark drops no row as late.
    clocked = rows.withWatermark("clock", f"{delay_ms} milliseconds").drop("clock")
    fired = clocked.groupBy("event_key").transformWithStateInPandas(WaitingTimersProcessor(), "event_key string, fire_ms long", "Append", "EventTime")
    return resumable_run(fired, f"{table}/fired", checkpoint)
