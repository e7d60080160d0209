"""Sums per key and time slot, published when the slot closes and corrected after that.

A slot, such as an hour or a day, closes once the stream's clock, the latest arrival so
far, is ``delay_ms`` past its end. Under the table folder a micro-batch writes

* ``open/batch_id=<b>``      -- what its records add to slots that stay open after it;
* ``published/batch_id=<b>`` -- the slots that close with it, summed over all micro-batches;
* ``corrected/batch_id=<b>`` -- the new sums of slots closed before to which it still adds
  something, if there are any;
* ``clock/batch_id=<b>``     -- its clock.

What was added to a slot is not read again once the slot is closed: a correction builds on
the published sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytide.operators.timers import cumulative_with_reset, period_start_ms
from keytide.sources.tables import ts_to_epoch_ms
from keytide.streaming.changes import KEYED, change_stream
from keytide.streaming.jobs import late_behind_clock
from keytide.streaming.parts import exists

DAY_MS, HOUR_MS = 86_400_000, 3_600_000
SLOT = ["_k", "slot_end_ms"]


def _schema(sums: Sequence[str], *more: str) -> str:
    return ", ".join(["_k struct<event_key: string>", "slot_end_ms long", *(f"{s} long" for s in [*sums, "records"]), *more])


def _summed(rows: DataFrame, sums: Sequence[str]) -> DataFrame:
    return rows.groupBy(*SLOT).agg(*[F.sum(s).alias(s) for s in [*sums, "records"]])


def _clock_before(spark: SparkSession, table: str, batch_id: int) -> int:
    """Latest arrival (epoch milliseconds) before a micro-batch; far in the past without any."""
    if not exists(spark, f"{table}/clock"):
        return -(1 << 62)
    earlier = spark.read.schema("clock_ms long, batch_id long").parquet(f"{table}/clock").where(F.col("batch_id") < batch_id)
    found = earlier.agg(F.max("clock_ms")).first()[0]
    return -(1 << 62) if found is None else found


def slot_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    contribute: Callable[[DataFrame], DataFrame],
    sums: Sequence[str],
    delay_ms: int = 5_000,
    columns: Sequence[str] = KEYED,
    **stream,
) -> StreamingQuery:
    """Publish sums per key and slot as slots close.

    ``contribute`` turns changes (records with ``_sign``) into one row per ``event_key``
    and ``slot_end_ms`` with the ``sums`` and ``records``, how many records they rest on. All
    of them are added up over micro-batches; slots without records are no slots.
    """

    def publish(changes: DataFrame, batch_id: int) -> None:
        before = _clock_before(spark, table, batch_id)
        latest = changes.agg(F.max(ts_to_epoch_ms("arrival_ts"))).first()[0]
        now = before if latest is None else max(before, latest)
        added = contribute(changes).select(F.struct("event_key").alias("_k"), "slot_end_ms", *sums, "records").persist()
        closed, closes = (F.col("slot_end_ms") + delay_ms <= clock for clock in (before, now))
        due = added.where(~closed & closes)
        if exists(spark, f"{table}/open"):
            waiting = spark.read.schema(_schema(sums, "batch_id long")).parquet(f"{table}/open").where(F.col("batch_id") < batch_id)
            due = _summed(due.unionByName(waiting.where(~closed & closes).drop("batch_id")), sums)
        due.write.mode("overwrite").parquet(f"{table}/published/batch_id={batch_id}")
        added.where(~closes).write.mode("overwrite").parquet(f"{table}/open/batch_id={batch_id}")
        late = added.where(closed)
        low = late.agg(F.min("slot_end_ms")).first()[0]
        if low is not None:
            stands = published_slots(spark, table, sums, batch_id)
            if stands is not None:
                touched = stands.where(F.col("slot_end_ms") >= low).join(late.select(*SLOT), SLOT, "left_semi")
                late = _summed(late.unionByName(touched), sums)
            late.write.mode("overwrite").parquet(f"{table}/corrected/batch_id={batch_id}")
        spark.range(1).select(F.lit(now).cast("bigint").alias("clock_ms")).write.mode("overwrite").parquet(f"{table}/clock/batch_id={batch_id}")
        added.unpersist()

    return change_stream(spark, source, f"{table}/changes", checkpoint, publish, columns, **stream)


def published_slots(spark: SparkSession, table: str, sums: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The latest published sums of every closed slot: ``_k, slot_end_ms``, the sums, ``records``."""
    if not exists(spark, f"{table}/published"):
        return None
    earlier = F.lit(True) if before is None else F.col("batch_id") < before
    published, corrected = (f"{table}/{name}" for name in ("published", "corrected"))
    rows = spark.read.schema(_schema(sums, "batch_id long")).parquet(published).where(earlier).drop("batch_id")
    if exists(spark, corrected):
        again = spark.read.schema(_schema(sums, "batch_id long")).parquet(corrected).where(earlier)
        latest = again.groupBy(*SLOT).agg(F.max_by(F.struct(*sums, "records"), "batch_id").alias("_v")).select(*SLOT, "_v.*")
        rows = rows.join(latest.select(*SLOT), SLOT, "left_anti").unionByName(latest)
    return rows


def slot_rows(spark: SparkSession, table: str, sums: Sequence[str], delay_ms: int = 5_000) -> DataFrame:
    """Every slot with records, ``event_key, slot_end_ms`` and the sums: the published ones,
    and those still open when the input ended."""
    clock = _clock_before(spark, table, 1 << 62)
    waiting = spark.read.schema(_schema(sums)).parquet(f"{table}/open").where(F.col("slot_end_ms") + delay_ms > clock)
    rows = published_slots(spark, table, sums).unionByName(_summed(waiting, sums))
    return rows.where("records > 0").select("_k.event_key", "slot_end_ms", *sums)


def cumulative_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    tick_ms: int = HOUR_MS,
    period_ms: int = DAY_MS,
    drop_late: bool = False,
    delay_ms: int = 5_000,
    **stream,
) -> StreamingQuery:
    """Cumulative per-key totals that reset every ``period_ms``, a row for each ``tick_ms``.

    ``drop_late`` leaves out records whose event time is ``delay_ms`` or more before their arrival.
    """

    def ticks(changes: DataFrame) -> DataFrame:
        kept = changes.where(F.col("event_ms").isNotNull() & (~late_behind_clock(delay_ms) if drop_late else F.lit(True)))
        return cumulative_with_reset(kept, "event_key", "event_ms", "amount", tick_ms, period_ms, "total", "slot_end_ms", sign="_sign")

    return slot_stream(spark, source, table, checkpoint, ticks, ["total"], delay_ms, **stream)


def cumulative_table(spark: SparkSession, table: str) -> DataFrame:
    """``event_key, tick_end, total`` of every tick."""
    return slot_rows(spark, table, ["total"]).select("event_key", F.timestamp_millis("slot_end_ms").alias("tick_end"), "total")


DAY_SUMS = ["closed_total", "late_records", "corrected_total"]


def day_close_stream(spark: SparkSession, source: str, table: str, checkpoint: str, delay_ms: int = 5_000, **stream) -> StreamingQuery:
    """Daily totals per key (UTC days of event time), published ``delay_ms`` after midnight
    and corrected as late records arrive.

    ``closed_total`` sums the records that arrived before their day closed,
    ``late_records`` counts the others, ``corrected_total`` sums all.
    """

    def days(changes: DataFrame) -> DataFrame:
        end = period_start_ms(F.col("event_ms"), DAY_MS) + DAY_MS
        # To the microsecond: a record arriving on the closing instant is late.
        late = F.unix_micros("arrival_ts") >= (end + delay_ms) * 1000
        amount = F.coalesce(F.col("amount").cast("bigint"), F.lit(0)) * F.col("_sign")
        return (
            changes.where(F.col("event_ms").isNotNull())
            .groupBy("event_key", end.alias("slot_end_ms"))
            .agg(
                F.sum(F.when(late, F.lit(0)).otherwise(amount)).alias("closed_total"),
                F.sum(F.when(late, F.col("_sign")).otherwise(0)).alias("late_records"),
                F.sum(amount).alias("corrected_total"),
                F.sum("_sign").alias("records"),
            )
        )

    return slot_stream(spark, source, table, checkpoint, days, DAY_SUMS, delay_ms, **stream)


def day_totals(spark: SparkSession, table: str) -> DataFrame:
    """``event_key, day`` and the day's three figures."""
    day = F.date_sub(F.to_date(F.timestamp_millis("slot_end_ms")), 1)
    return slot_rows(spark, table, DAY_SUMS).select("event_key", day.alias("day"), *DAY_SUMS)
