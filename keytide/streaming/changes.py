"""One delivery per record from a stream: the earliest, in whichever micro-batch it comes.

A stream may deliver a record's later copy first, when a slow source catches up. Each
micro-batch is therefore turned into changes: new records with ``_sign`` 1, and where an
earlier delivery of a known record turns up, that delivery with 1 and the one counted
before with -1. Sums stay right when each change counts with its sign.

The changes are kept under ``<folder>/batch_id=<b>`` and are the memory of what was
seen. A micro-batch is compared only with stored ids near its own (``near_ids``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytide.sources.tables import COUNTER_EVENTS, first_deliveries, read_stream
from keytide.streaming.jobs import run_to_end
from keytide.streaming.parts import exists, replace_rows, standing_rows, write_rows

RECORD = [f.name for f in COUNTER_EVENTS.fields]
# What sums per key need of a record.
KEYED = ["event_seq", "event_key", "amount", "event_ms", "arrival_ts", "attempt"]
DELIVERY = ["event_seq", "arrival_ts", "attempt"]


def log_schema(columns: Sequence[str]) -> T.StructType:
    """Record columns with the change's sign, and whether it belongs to a replacement."""
    return T.StructType([COUNTER_EVENTS[c] for c in columns] + [T.StructField("_sign", T.IntegerType()), T.StructField("_again", T.BooleanType())])


# The ids between a micro-batch's lowest and highest are cut into this many blocks.
ID_BLOCKS = 1 << 17


def near_ids(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Picks the stored rows whose id may be in a micro-batch, before they are shuffled.

    These lie between its lowest and highest id, which is pushed down to the stored files'
    statistics, and in a block of ids of which it has one. So where several sources number
    their records in ranges far apart, what lies between the ranges stays out.
    """
    ids = batch.agg(F.min("event_seq").alias("low"), F.max("event_seq").alias("high")).first()
    low, high = ids["low"], ids["high"]
    within = F.col("event_seq").between(F.lit(low), F.lit(high))
    if low is None or high - low < ID_BLOCKS:
        return lambda rows: rows.where(within)
    block = F.floor((F.col("event_seq") - low) / ((high - low) // ID_BLOCKS + 1)).alias("_block")
    blocks = F.broadcast(batch.select(block).distinct())
    return lambda rows: rows.where(within).withColumn("_block", block).join(blocks, "_block", "left_semi").drop("_block")


def record_changes(
    batch: DataFrame,
    batch_id: int,
    folder: str,
    columns: Sequence[str] = RECORD,
    horizon_ms: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Write and return what a micro-batch of deliveries changes.

    ``counted`` holds ids (``event_seq``) that were dealt with elsewhere before; they
    change nothing. With ``horizon_ms``, ids that arrived longer than that before the
    micro-batch's earliest arrival are forgotten and count anew.
    """
    spark, target = batch.sparkSession, f"{folder}/batch_id={batch_id}"
    firsts = first_deliveries(batch.select(*columns)).withColumn("_sign", F.lit(1))
    log = None
    if counted is not None or exists(spark, folder):
        near = near_ids(batch)
    if counted is not None:
        firsts = firsts.join(near(counted).select("event_seq"), "event_seq", "left_anti")
    if exists(spark, folder):
        schema = T.StructType([*log_schema(columns).fields, T.StructField("batch_id", T.LongType())])
        log = near(spark.read.schema(schema).parquet(folder).where(F.col("batch_id") < batch_id))
        seen = log
        if horizon_ms is not None:
            oldest = batch.agg(F.min(F.unix_micros("arrival_ts"))).first()[0] or 0
            seen = seen.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(oldest - horizon_ms * 1000)))
        known = seen.where("_sign = 1").groupBy("event_seq").agg(F.min(F.struct("arrival_ts", "attempt")).alias("_known"))
        firsts = firsts.join(known, "event_seq", "left")
        tie = F.col("arrival_ts") == F.col("_known.arrival_ts")
        earlier = (F.col("arrival_ts") < F.col("_known.arrival_ts")) | (tie & (F.col("attempt") < F.col("_known.attempt")))
        firsts = firsts.where(F.col("_known").isNull() | earlier).withColumn("_again", F.col("_known").isNotNull())
    else:
        firsts = firsts.withColumn("_again", F.lit(False))
    firsts.select(*columns, "_sign", "_again").write.mode("overwrite").parquet(target)
    written = spark.read.schema(log_schema(columns)).parquet(target)
    if log is not None:
        again = written.where("_again").select("event_seq")
        if not again.isEmpty():
            latest = standing_records(log.join(again, "event_seq", "left_semi"))
            latest.select(*columns, F.lit(-1).alias("_sign"), F.lit(True).alias("_again")).write.mode("append").parquet(target)
            written = spark.read.schema(log_schema(columns)).parquet(target)
    return written


def standing_records(log: DataFrame) -> DataFrame:
    """The deliveries that count after all changes of a log."""
    return log.where("_sign = 1").join(log.where("_sign = -1").select(*DELIVERY), DELIVERY, "left_anti")


def first_records(spark: SparkSession, folder: str, columns: Sequence[str] = RECORD, before: int | None = None) -> DataFrame:
    """One delivery per record, as the changes under ``folder`` left them."""
    schema = T.StructType([*log_schema(columns).fields, T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(schema).parquet(folder)
    return standing_records(log if before is None else log.where(F.col("batch_id") < before)).select(*columns)


def change_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    step: Callable[[DataFrame, int], None] | None = None,
    columns: Sequence[str] = RECORD,
    max_files: int | None = None,
    horizon_ms: int | None = None,
    since_us: int | None = None,
    counted: DataFrame | None = None,
) -> StreamingQuery:
    """Stream record files into changes and hand each micro-batch's to ``step``.

    ``since_us`` (epoch microseconds) skips deliveries that arrived earlier.
    """
    stream = read_stream(spark, source, COUNTER_EVENTS, max_files)
    if since_us is not None:
        stream = stream.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(since_us)))

    def change(batch: DataFrame, batch_id: int) -> None:
        changes = record_changes(batch, batch_id, folder, columns, horizon_ms, counted)
        if step is not None:
            step(changes, batch_id)

    return run_to_end(stream.writeStream.foreachBatch(change).option("checkpointLocation", checkpoint))


def record_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, result: Callable[[DataFrame], DataFrame], **stream
) -> StreamingQuery:
    """Write a result for every record by itself: ``result`` turns records into rows that
    keep ``event_seq``. The rows that hold are those of ``parts.standing_rows``."""

    def step(changes: DataFrame, batch_id: int) -> None:
        gone = changes.where("_sign = -1").select("event_seq")
        if not gone.isEmpty():
            replace_rows(standing_rows(spark, table, batch_id).join(gone, "event_seq", "left_semi"), table, batch_id)
        write_rows(result(changes.where("_sign = 1").drop("_sign", "_again")), table, batch_id)

    return change_stream(spark, source, f"{table}/changes", checkpoint, step, **stream)
