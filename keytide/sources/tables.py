"""Readers for the record, profile, job, attempt and checkpoint tables.

Schemas are declared, never inferred: a stream must know its schema up front,
and declaring it for batch reads as well keeps both forms identical. Reads only
name columns; Spark prunes the rest at the Parquet scan and pushes filters into
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytide.session import ROCKSDB_PROVIDER, ship_package, stored_path

COUNTER_EVENTS = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

KEY_PROFILES = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("max_failures", T.IntegerType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("retired_ts", T.TimestampType()),
    ]
)

JOB_CONFIGS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("bad_modulus", T.IntegerType()),
        T.StructField("restart_policy", T.StringType()),
        T.StructField("max_restarts", T.IntegerType()),
        T.StructField("restart_delay_ms", T.LongType()),
        T.StructField("rate_max_failures", T.IntegerType()),
        T.StructField("rate_interval_ms", T.LongType()),
        T.StructField("checkpoint_interval_ms", T.LongType()),
        T.StructField("retain_checkpoints", T.BooleanType()),
        T.StructField("watermark_delay_ms", T.LongType()),
        T.StructField("tick_ms", T.LongType()),
        T.StructField("period_ms", T.LongType()),
        T.StructField("error_template", T.StringType()),
    ]
)

JOB_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt_no", T.IntegerType()),
        T.StructField("started_ts", T.TimestampType()),
        T.StructField("ended_ts", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("last_seq", T.LongType()),
    ]
)

STATE_ROWS = T.StructType(
    [
        T.StructField("checkpoint_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("operator_id", T.IntegerType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("first_event_ms", T.LongType()),
        T.StructField("timer_ms", T.LongType()),
        T.StructField("as_of_ts", T.TimestampType()),
    ]
)

CHECKPOINT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# The shared clickstream table; its ``ts`` is stored without a zone.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "counter_events": COUNTER_EVENTS,
    "key_profiles": KEY_PROFILES,
    "job_configs": JOB_CONFIGS,
    "job_attempts": JOB_ATTEMPTS,
    "state_rows": STATE_ROWS,
    "checkpoint_files": CHECKPOINT_FILES,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema.

    The tables' times are UTC and every day, hour and text rendering here is
    too, so the session time zone is pinned to UTC before the read.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source watches a folder or a glob. A single file becomes a glob
    that matches only itself, by bracketing its last character.
    """
    found, store = stored_path(spark, path)
    if store.exists(found) and store.getFileStatus(found).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet file stream with a declared schema, on a UTC session with the
    RocksDB state store (keyed state spills to disk instead of the heap).

    ``max_files`` bounds each micro-batch (``maxFilesPerTrigger``), which keeps a
    hot key's share of one micro-batch bounded as well.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(spark, path))


def first_deliveries(records: DataFrame, record_id: str = "event_seq", arrival: str = "arrival_ts") -> DataFrame:
    """One delivery per record: the one with the earliest arrival.

    A record can be delivered again after a restart (same id and content, later
    arrival, higher attempt) or delivered twice as an exact copy. Equal earliest
    deliveries are copies, so any of them may stay.

    Rows are hashed on the record id, which is spread evenly even when one key
    holds a large share of the rows. They are dealt out before they are ranked:
    else Spark sorts each file split as well, to drop the few repeats in it, and
    splits of many short rows don't fit into memory.
    """
    order = [F.col(arrival).asc_nulls_last()]
    if "attempt" in records.columns:
        order.append(F.col("attempt").asc_nulls_last())
    w = Window.partitionBy(record_id).orderBy(*order)
    return (
        records.repartition(record_id)
        .withColumn("_delivery_rank", F.row_number().over(w))
        .where(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def ts_to_epoch_ms(col: Column | str) -> Column:
    """Timestamp as whole epoch milliseconds, rounded down."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("bigint")


def keyed_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str | list[str],
    value: str,
    time_ms: str | None = None,
    seq: str | None = None,
    stream: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Records of any table or file stream in the library's shape:
    ``key`` column(s) as they are, ``value`` widened to bigint, ``ts`` from
    epoch milliseconds and ``seq`` (arrival order). Only these columns are read."""
    df = read_stream(spark, path, schema, max_files) if stream else spark.read.schema(schema).parquet(path)
    keys = [key] if isinstance(key, str) else list(key)
    cols = [F.col(k) for k in keys] + [F.col(value).cast("bigint").alias("value")]
    if time_ms is not None:
        cols.append(F.timestamp_millis(F.col(time_ms)).alias("ts"))
    if seq is not None:
        cols.append(F.col(seq).alias("seq"))
    return df.select(*cols)
