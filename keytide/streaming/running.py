"""Running totals, failure budgets and failure rates over a record stream.

Each micro-batch goes through the batch operator, which splits hot keys over tasks,
and then adds what earlier micro-batches left under the table folder:

* ``changes/batch_id=<b>``     -- the records that it adds or takes back (``changes``);
* ``sums/batch_id=<b>/part=*`` -- sums of the keys in those parts that it changes;
* ``rows/batch_id=<b>``        -- its result rows;
* ``replaced/batch_id=<b>``    -- earlier rows that these replace.

Records count in order of arrival, whatever order the stream delivers them in. Where one
belongs before others of its key that were counted already, their rows are read back from
that moment on, summed again and replaced. So the result is that of one table, however it
was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytide.operators.failures import failure_rate, within_budget
from keytide.operators.keyed import _as_list, prefix_sum
from keytide.streaming.changes import KEYED, RECORD, change_stream, first_records
from keytide.streaming.parts import Parts, replace_rows, standing_rows, write_rows

ORDER = ["arrival_ts", "event_seq"]
PARTS = 32
INITIAL = -1


def _same(rows: DataFrame) -> DataFrame:
    return rows


def _signed(changes: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The prepared records that a micro-batch adds, and those it takes back."""
    added, gone = (changes.where(F.col("_sign") == sign).drop("_sign", "_again") for sign in (1, -1))
    return prepare(added), prepare(gone)


def _key_parts(group: Column) -> Column:
    return F.pmod(F.xxhash64(group), F.lit(PARTS)).cast("string")


def _sums_schema(rows: DataFrame, keys: Sequence[str]) -> str:
    fields = ", ".join(f"`{k}`: {dict(rows.dtypes)[k]}" for k in keys)
    return f"_k struct<{fields}>, total long, records long, last_arrival_ts timestamp"


def _last_arrivals(sums: DataFrame, gone: DataFrame, standing: DataFrame, group: Column) -> DataFrame:
    """Find the last arrival anew for keys that lost a delivery. A key without any is
    marked by null ``records``, so that its part is written even if nothing else is in it."""
    lost = gone.select(group.alias("_k")).distinct()
    last = lost.join(standing.select(group.alias("_k"), "arrival_ts"), "_k", "left").groupBy("_k").agg(F.max("arrival_ts").alias("_last"))
    found = sums.join(last.withColumn("_lost", F.lit(True)), "_k", "left")
    empty = F.col("_lost").isNotNull() & (F.col("records") == 0) & (F.col("total") == 0)
    last_arrival = F.when(F.col("_lost"), F.col("_last")).otherwise(F.col("last_arrival_ts"))
    return found.select("part", "_k", "total", F.when(~empty, F.col("records")).alias("records"), last_arrival.alias("last_arrival_ts"))


def running_totals(
    spark: SparkSession,
    table: str,
    keys: str | Sequence[str] = "event_key",
    value: str = "amount",
    out: str = "running_total",
    prepare: Callable[[DataFrame], DataFrame] = _same,
    keep: Column | None = None,
    period: str | None = None,
    with_rows: bool = True,
    then: Callable[[DataFrame, DataFrame, int], None] | None = None,
    columns: Sequence[str] = KEYED,
) -> Callable[[DataFrame, int], None]:
    """The step that merges a micro-batch's changes into the table.

    Adds ``out``, the running sum of ``value`` per ``keys``, to every record, and keeps
    every key's total (``key_totals``).

    ``prepare`` derives columns from records. ``keep`` picks the rows that ``result_rows``
    returns; the others still count. A null value adds 0, a null key is a group of its own.
    Where the sum restarts with a period, ``period`` names that one of the ``keys``: each
    period's sums are then kept by themselves and not touched again once it is over.
    ``with_rows=False`` keeps totals only. ``then`` gets a micro-batch's rows, the moment (``since``)
    from which each of its keys was counted again, and its number.
    """
    keys = _as_list(keys)
    group = F.struct(*keys)
    state = Parts(spark, f"{table}/sums")

    def merge(changes: DataFrame, batch_id: int) -> None:
        added, gone = _signed(changes, prepare)
        part = F.coalesce(F.col(period).cast("string"), F.lit("none")) if period else _key_parts(group)
        both = added.withColumn("_sign", F.lit(1)).unionByName(gone.withColumn("_sign", F.lit(-1)))
        amount = F.coalesce(F.col(value).cast("bigint"), F.lit(0))
        touched = (
            both.groupBy(part.alias("part"), group.alias("_k"))
            .agg(
                F.sum(amount * F.col("_sign")).alias("total"),
                F.sum("_sign").alias("records"),
                F.max(F.when(F.col("_sign") == 1, F.col("arrival_ts"))).alias("last_arrival_ts"),
                F.min("arrival_ts").alias("since"),
                F.count_if(F.col("_sign") == -1).alias("_gone"),
            )
            .persist()
        )
        found = touched.groupBy("part").agg(F.sum("_gone").alias("gone")).collect()
        parts, schema = [r["part"] for r in found], _sums_schema(added, keys)
        before = state.read(schema, parts, batch_id)
        sums = touched.select("part", "_k", "total", "records", "last_arrival_ts")
        if before is not None:
            sums = before.unionByName(sums).groupBy("part", "_k").agg(
                F.sum("total").alias("total"), F.sum("records").alias("records"), F.max("last_arrival_ts").alias("last_arrival_ts")
            )
        if any(r["gone"] for r in found):
            standing = prepare(first_records(spark, f"{table}/changes", columns, batch_id + 1))
            sums = _last_arrivals(sums, gone, standing, group)
        state.write(sums, batch_id)
        if with_rows:
            rows = added
            if before is not None:
                counted = before.select("_k", F.col("last_arrival_ts").alias("_counted"))
                rows = _with_later_rows(added, gone, touched.join(counted, "_k").where(F.col("since") <= F.col("_counted")), batch_id)
            total = F.col("_local")
            local = prefix_sum(rows, keys, ORDER, value, "_local")
            if before is not None:
                here = rows.groupBy(group.alias("_k")).agg(F.sum(amount).alias("_here"))
                offsets = state.read(schema, parts, batch_id + 1).join(here, "_k").select("_k", (F.col("total") - F.col("_here")).alias("_offset"))
                local = local.withColumn("_k", group).join(offsets, "_k")
                total = total + F.col("_offset")
            results = local.select(*added.columns, total.alias(out))
            write_rows(results if keep is None else results.withColumn("_kept", F.coalesce(keep, F.lit(False))), table, batch_id)
            if then is not None:
                then(spark.read.parquet(f"{table}/rows/batch_id={batch_id}"), touched.select("_k", "since"), batch_id)
        touched.unpersist()

    def _with_later_rows(added: DataFrame, gone: DataFrame, overtaken: DataFrame, batch_id: int) -> DataFrame:
        """``added`` with the stored rows that follow it in its keys."""
        low = overtaken.agg(F.min(F.unix_micros("since"))).first()[0]
        if low is None:
            return added
        stored = standing_rows(spark, table, batch_id).where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(low))).withColumn("_k", group)
        later = stored.join(overtaken.select("_k", "since"), "_k").where(F.col("arrival_ts") >= F.col("since"))
        replace_rows(later, table, batch_id)
        return added.unionByName(later.join(gone.select("event_seq"), "event_seq", "left_anti").select(*added.columns))

    return merge


def running_total_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    keys: str | Sequence[str] = "event_key",
    value: str = "amount",
    out: str = "running_total",
    prepare: Callable[[DataFrame], DataFrame] = _same,
    keep: Column | None = None,
    period: str | None = None,
    with_rows: bool = True,
    then: Callable[[DataFrame, DataFrame, int], None] | None = None,
    columns: Sequence[str] = KEYED,
    **stream,
) -> StreamingQuery:
    """Run ``running_totals`` over record files; ``stream`` goes to ``changes.change_stream``."""
    merge = running_totals(spark, table, keys, value, out, prepare, keep, period, with_rows, then, columns)
    return change_stream(spark, source, f"{table}/changes", checkpoint, merge, columns, **stream)


def seed_totals(spark: SparkSession, table: str, totals: DataFrame) -> None:
    """Start ``running_total_stream`` from carried per-key totals (``event_key, total``),
    for example an earlier job version's keyed state, before any micro-batch."""
    seed = totals.groupBy(F.struct("event_key").alias("_k")).agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"))
    none = F.lit(None).cast("timestamp").alias("last_arrival_ts")
    Parts(spark, f"{table}/sums").write(seed.select(_key_parts(F.col("_k")).alias("part"), "_k", "total", F.lit(0).cast("bigint").alias("records"), none), INITIAL)


def key_totals(spark: SparkSession, table: str, key_schema: str = "event_key string") -> DataFrame:
    """Every key's ``total``, ``records`` and ``last_arrival_ts``."""
    fields = ", ".join(f"{name}: {kind}" for name, kind in (field.split() for field in key_schema.split(", ")))
    sums = Parts(spark, f"{table}/sums").read(f"_k struct<{fields}>, total long, records long, last_arrival_ts timestamp")
    return sums.where("records is not null").select("_k.*", "total", "records", "last_arrival_ts")


def failure_budget_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    bad: Column,
    budget: int | str | Column | None,
    keys: str | Sequence[str] = "event_key",
    out: str = "failures_before",
    prepare: Callable[[DataFrame], DataFrame] = _same,
    **stream,
) -> StreamingQuery:
    """Pass the good records of each key until its bad ones exceed ``budget``, as
    ``operators.failures.failure_budget`` does over a table."""

    def flagged(rows: DataFrame) -> DataFrame:
        return prepare(rows).withColumn("_is_bad", F.coalesce(bad, F.lit(False)).cast("int"))

    keep = (F.col("_is_bad") == 0) & within_budget(F.col(out), budget)
    return running_total_stream(spark, source, table, checkpoint, keys, "_is_bad", out, flagged, keep, **stream)


def failure_rate_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    time: str,
    bad: Column,
    interval: int,
    max_failures: int | Column,
    keys: str | Sequence[str] = "event_key",
    prepare: Callable[[DataFrame], DataFrame] = _same,
    columns: Sequence[str] = RECORD,
    **stream,
) -> StreamingQuery:
    """Count, for each bad record, its key's bad records within ``interval`` before
    it, as ``operators.failures.failure_rate`` does over a table.

    A micro-batch reads back only those failures of its keys that it can change, and
    those that count for them.
    """
    keys = _as_list(keys)
    group = F.struct(*keys)

    def count(changes: DataFrame, batch_id: int) -> None:
        failed = F.coalesce(bad, F.lit(False)) & F.col(time).isNotNull()
        added, gone = (rows.where(failed) for rows in _signed(changes, prepare))
        both = added.withColumn("_new", F.lit(True))
        touched = added.unionByName(gone).groupBy(group.alias("_k")).agg(F.min(time).alias("since")).persist()
        low = touched.agg(F.min("since")).first()[0]
        stored = standing_rows(spark, table, batch_id)
        if stored is not None and low is not None:
            near = stored.where(F.col(time) >= low - interval).withColumn("_k", group).join(touched, "_k").where(F.col(time) >= F.col("since") - interval)
            near = near.withColumn("_new", F.col(time) >= F.col("since"))
            replace_rows(near.where("_new"), table, batch_id)
            both = both.unionByName(near.join(gone.select("event_seq"), "event_seq", "left_anti").select(*both.columns))
        counted = failure_rate(both, keys, time, F.lit(True), interval, max_failures)
        write_rows(counted.where("_new").drop("_new"), table, batch_id)
        touched.unpersist()

    return change_stream(spark, source, f"{table}/changes", checkpoint, count, columns, **stream)


def result_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows that hold after all micro-batches."""
    rows = standing_rows(spark, table).drop("batch_id")
    return rows.where("_kept").drop("_kept") if "_kept" in rows.columns else rows
