"""Restartable streaming jobs over record files.

Every job reads a folder (or one-file glob) of Parquet record files with the
declared record schema, keeps its source position and keyed state in a
checkpoint folder, and appends its output to a Parquet folder through the file
sink, which commits each micro-batch exactly once. Running a job again with the
same checkpoint processes only files it has not committed yet and continues
the keyed state, so a stopped job resumes without losing or repeating records.

``trigger(availableNow=True)`` processes what is there and stops; the same
code runs continuously with a processing-time trigger.

Jobs whose results are sums emit contributions (deltas) and a ``*_table``
function folds them into the final table with one aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keytide.operators.failures import bad_by_modulus, guard_records
from keytide.operators.validation import validate_rows
from keytide.session import new_work_dir, stored_path
from keytide.sources.tables import COUNTER_EVENTS, read_stream
from keytide.streaming import processors
from keytide.streaming.processors import (
    DEFAULT_HORIZON_MS,
    FirstDeliveryProcessor,
    KeyTotalsProcessor,
    RunningTotalProcessor,
    TimerTotalsProcessor,
)

# Spark also unpickles processors in a worker beside its driver, which does not get the
# files shipped to executors. So their code travels with them.
cloudpickle.register_pickle_by_value(processors)

RECORD_COLUMNS = [f.name for f in COUNTER_EVENTS.fields]


class BadRecordError(RuntimeError):
    """A guarded job met a bad record and stopped."""


def run_to_end(writer, timeout_s: int | None = None) -> StreamingQuery:
    """Start a stream on what is available now, wait for it, raise its error.

    It waits as long as the stream takes, unless the caller sets a time limit.
    """
    query = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error
    return query


def write_sink(df: DataFrame, output: str | None, checkpoint: str | None, partition_by: str | None = None, fmt: str = "parquet"):
    """A stream's writer: appended files in ``output`` (``fmt="console"`` prints
    rows for inspection instead). Files need a checkpoint; ``transient_checkpoint``
    gives one that goes when the run ends."""
    writer = df.writeStream.format(fmt).outputMode("append")
    if output is not None and fmt != "console":
        writer = writer.option("path", output)
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.partitionBy(partition_by) if partition_by else writer



@contextmanager
def transient_checkpoint(spark: SparkSession) -> Iterator[str]:
    """A new checkpoint folder on shared storage for one run, deleted when the run ends,
    however it ends."""
    folder = new_work_dir(spark, "transient")
    try:
        yield folder
    finally:
        path, store = stored_path(spark, folder)
        store.delete(path, True)


def resumable_run(
    df: DataFrame, output: str, checkpoint: str, partition_by: str | None = None, timeout_s: int | None = None
) -> StreamingQuery:
    """Run a stream over what is available and stop; its checkpoint keeps the
    source position and state, so the next run continues where this one ended
    and the file sink commits each micro-batch exactly once."""
    return run_to_end(write_sink(df, output, checkpoint, partition_by), timeout_s)


def _records(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, source, COUNTER_EVENTS, max_files)


def _firsts(spark: SparkSession, source: str, max_files: int | None, horizon_ms: int | None) -> DataFrame:
    """The stream's first deliveries: de-duplicated per key here, or taken as
    they are when ``horizon_ms`` is None (the source is already de-duplicated)."""
    stream = _records(spark, source, max_files)
    if horizon_ms is None:
        return stream
    return stream.groupBy("event_key").transformWithStateInPandas(
        FirstDeliveryProcessor(RECORD_COLUMNS, horizon_ms), COUNTER_EVENTS, "Append", "None"
    )


# --- running totals ----------------------------------------------------------------

RUNNING_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("running_total", T.LongType()),
        T.StructField("first_event_ms", T.LongType()),
    ]
)


def running_sum_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    initial_totals: DataFrame | None = None,
    horizon_ms: int | None = DEFAULT_HORIZON_MS,
    max_files: int | None = None,
    since_us: int | None = None,
) -> StreamingQuery:
    """Per-key running total after every record, in arrival order, appended as
    each micro-batch commits.

    ``horizon_ms=None`` skips de-duplication for an already de-duplicated
    source. ``initial_totals`` (``event_key, total``) starts keys from an earlier job
    version's state; ``since_us`` (epoch microseconds) skips records that arrived before that
    instant
    (they are already in the carried state).
    """
    stream = _records(spark, source, max_files)
    if since_us is not None:
        stream = stream.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(since_us)))
    grouped = stream.groupBy("event_key")
    initial = initial_totals.groupBy("event_key") if initial_totals is not None else None
    out = grouped.transformWithStateInPandas(
        RunningTotalProcessor([f.name for f in RUNNING_SCHEMA.fields], horizon_ms),
        RUNNING_SCHEMA,
        "Append",
        "None",
        initialState=initial,
    )
    return resumable_run(out, output, checkpoint)


def carry_state(
    spark: SparkSession,
    old_totals: DataFrame,
    source: str,
    output: str,
    checkpoint: str,
    since_us: int,
    horizon_ms: int | None = DEFAULT_HORIZON_MS,
) -> StreamingQuery:
    """Start a changed job version from an earlier version's per-key totals
    (``event_key, total``, e.g. read back with ``state_rows``): they become the
    new checkpoint's initial state, and only records that arrived from
    ``since_us`` on are read and added."""
    return running_sum_stream(
        spark, source, output, checkpoint, initial_totals=old_totals, horizon_ms=horizon_ms, since_us=since_us
    )


# --- key totals ---------------------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)


def key_totals_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    initial_totals: DataFrame | None = None,
    horizon_ms: int | None = DEFAULT_HORIZON_MS,
    max_files: int | None = None,
    since_us: int | None = None,
) -> StreamingQuery:
    """Per-key total and distinct-record count, emitted whenever they change.

    Without de-duplication (``horizon_ms=None``) rows are summed before they are shuffled, so
    that few of a hot key's reach its state.
    """
    stream = _records(spark, source, max_files)
    if since_us is not None:
        stream = stream.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(since_us)))
    initial = initial_totals.groupBy("event_key") if initial_totals is not None else None
    rows = stream.select("event_key", *processors.SUMMED)
    if horizon_ms is None:
        rows = rows.select("event_key", "amount").mapInPandas(processors.chunk_sums, "event_key string, amount long, records long")
    out = rows.groupBy("event_key").transformWithStateInPandas(
        KeyTotalsProcessor(horizon_ms), TOTALS_SCHEMA, "Append", "None", initialState=initial
    )
    return resumable_run(out, output, checkpoint)


def key_totals_table(spark: SparkSession, output: str) -> DataFrame:
    """Latest total per key from the emitted changes (record counts only grow)."""
    changes = spark.read.schema(TOTALS_SCHEMA).parquet(output)
    latest = changes.groupBy("event_key").agg(F.max_by(F.struct("total", "records"), "records").alias("_l"))
    return latest.select("event_key", F.col("_l.total").alias("total"), F.col("_l.records").alias("records"))


def late_behind_clock(delay_ms: int):
    """Rows at or behind a watermark ``delay_ms`` before their own arrival."""
    arrival_ms = (F.unix_micros("arrival_ts") - F.pmod(F.unix_micros("arrival_ts"), F.lit(1000))) / F.lit(1000)
    return F.col("event_ms") <= arrival_ms.cast("bigint") - F.lit(delay_ms)


# --- event-time timers ----------------------------------------------------------------

TIMER_SCHEMA = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("fire_ms", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def timer_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    delay_ms: int = 5_000,
    horizon_ms: int | None = DEFAULT_HORIZON_MS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Event-time timers ``delay_ms`` after each record under a watermark that
    follows the processing clock; late rows are dropped and counted in the
    observed metric ``late_rows``."""
    stream = _records(spark, source, max_files).where(F.col("event_ms").isNotNull())
    late = late_behind_clock(delay_ms)
    kept = stream.observe("late_rows", F.count_if(late).alias("late_rows")).where(~late)
    out = kept.select("event_key", *processors.SUMMED, "event_ms").groupBy("event_key").transformWithStateInPandas(
        TimerTotalsProcessor(delay_ms, horizon_ms), TIMER_SCHEMA, "Append", "None"
    )
    return resumable_run(out, output, checkpoint)


def timer_table(spark: SparkSession, output: str) -> DataFrame:
    """Fold timer contributions into one total per key and timer."""
    parts = spark.read.schema(TIMER_SCHEMA).parquet(output)
    return parts.groupBy("event_key", "fire_ms").agg(F.sum("total").alias("total"))


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows a query dropped as late, summed over its micro-batches."""
    total = 0
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get("late_rows")
        if metrics is not None:
            total += int(metrics["late_rows"])
    return total


def raw_copy_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, since_us: int | None = None
) -> StreamingQuery:
    """Side output: the raw records exactly as delivered (replays included)."""
    stream = _records(spark, source, None)
    if since_us is not None:
        stream = stream.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(since_us)))
    return resumable_run(stream, output, checkpoint)


# --- guarded jobs ------------------------------------------------------------------------


def guarded_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    modulus: int = 20,
    template: str = "Bad data [%d] ...",
    horizon_ms: int | None = DEFAULT_HORIZON_MS,
) -> StreamingQuery:
    """Pass ``(event_key, amount)`` of first deliveries through a guard that
    stops the job on a bad record, with no restart.

    The micro-batch holding the bad record fails before its output commits, so
    nothing of it is written; the error names the bad value. Raises
    ``BadRecordError`` with that message.
    """
    firsts = _firsts(spark, source, None, horizon_ms)
    message = F.replace(F.lit(template), F.lit("%d"), F.col("amount").cast("string"))
    guarded = guard_records(firsts, bad_by_modulus("amount", modulus), message).select("event_key", "amount")
    try:
        return resumable_run(guarded, output, checkpoint)
    except Exception as error:
        found = re.search(r"Bad data \[-?[0-9]+\][ ]?\.\.\.", str(error))
        if found:
            raise BadRecordError(found.group(0)) from None
        raise


# --- validation ----------------------------------------------------------------------------


def validate_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Split raw rows into ``output/table=clean`` and ``output/table=quarantine``
    (the latter with the first failing reason); nothing is dropped."""
    checked = validate_rows(_records(spark, source, max_files)).withColumn(
        "table", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    return resumable_run(checked, output, checkpoint, partition_by="table")


# --- user keyed code ---------------------------------------------------------------------


def keyed_process(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    processor,
    schema: T.StructType,
    key: str = "event_key",
    max_files: int | None = None,
    event_time: str | None = None,
    late_by: str = "0 seconds",
    columns: list[str] | None = None,
) -> StreamingQuery:
    """Run a user ``StatefulProcessor`` per key over the record stream and
    append whatever rows it emits.

    With ``event_time``, a timestamp column, the processor may set timers: they fire
    once the greatest value of that column less ``late_by`` has passed them. Rows
    further behind than that still reach the processor. ``columns`` names what the processor
    reads of a record (default: all); fewer of them make a hot key's rows smaller.
    """
    rows = _records(spark, source, max_files)
    if columns is not None:
        rows = rows.select(*columns)
    if event_time is not None:
        # Spark drops late rows by the watermarked column; without it, the watermark only moves the timers.
        rows = rows.withColumn("_clock", F.col(event_time)).withWatermark("_clock", late_by).drop("_clock")
    mode = "None" if event_time is None else "EventTime"
    return resumable_run(rows.groupBy(key).transformWithStateInPandas(processor, schema, "Append", mode), output, checkpoint)
