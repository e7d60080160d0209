"""Jobs over keyed state read back from checkpoints (``state_rows``).

One row per checkpoint, operator and key: operator 0 (``total``) holds running
totals, operator 1 (``first_row``) each key's first record time. These answer
restore-time questions: is state skewed across partitions, what changed
between checkpoints, how many timers will fire right after a restore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytide.sources.tables import first_deliveries, read_table, ts_to_epoch_ms

TOTALS_OPERATOR = 0


def totals_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_rows").where(F.col("operator_id") == TOTALS_OPERATOR)


def state_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpoint and state partition: keys, total, share of the
    checkpoint's keys and the largest key total."""
    per_part = totals_state(spark, data_dir).groupBy("checkpoint_id", "partition_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("total"), F.lit(0).cast("bigint")).alias("total"),
        F.max("total").alias("max_key_total"),
    )
    share = F.col("keys") / F.sum("keys").over(Window.partitionBy("checkpoint_id"))
    return per_part.select(
        "checkpoint_id", "partition_id", "keys", "total", share.cast("double").alias("key_share"), "max_key_total"
    )


def state_diff_between_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that entered, left or changed their total between each checkpoint
    and the one before it."""
    state = totals_state(spark, data_dir).select("checkpoint_id", "event_key", "total")
    # One row per checkpoint: a handful, however many keys there are.
    ids = state.select("checkpoint_id").distinct()
    pairs = ids.select(
        F.col("checkpoint_id").alias("_c"), F.lag("checkpoint_id").over(Window.orderBy("checkpoint_id")).alias("_p")
    ).where(F.col("_p").isNotNull())
    cur = state.join(F.broadcast(pairs), state["checkpoint_id"] == pairs["_c"]).select(
        F.col("_c"), F.struct("event_key").alias("_k"), F.col("total").alias("new_total"), F.lit(True).alias("_in_c")
    )
    prev = state.join(F.broadcast(pairs), state["checkpoint_id"] == pairs["_p"]).select(
        F.col("_c"), F.struct("event_key").alias("_k"), F.col("total").alias("old_total"), F.lit(True).alias("_in_p")
    )
    both = cur.join(prev, on=["_c", "_k"], how="full")
    change = (
        F.when(F.col("_in_p").isNull(), F.lit("added"))
        .when(F.col("_in_c").isNull(), F.lit("removed"))
        .when(~F.col("old_total").eqNullSafe(F.col("new_total")), F.lit("changed"))
    )
    return both.select(
        F.col("_c").alias("checkpoint_id"),
        F.col("_k.event_key").alias("event_key"),
        change.alias("change"),
        "old_total",
        "new_total",
    ).where(F.col("change").isNotNull())


def pending_timer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpoint and hour ahead of it: pending timers and distinct keys."""
    state = read_table(spark, data_dir, "state_rows").where(F.col("timer_ms").isNotNull())
    ahead = F.floor((F.col("timer_ms") - ts_to_epoch_ms(F.col("as_of_ts"))) / F.lit(3_600_000)).cast("bigint")
    return state.groupBy("checkpoint_id", ahead.alias("hours_ahead")).agg(
        F.count(F.lit(1)).alias("timers"), F.count_distinct("event_key").alias("keys")
    )


def state_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's change between neighbouring checkpoints beside the sum of the records
    that arrived between them; a difference means that state and input disagree.

    Everything is a signed contribution to a checkpoint and key, so one aggregation
    compares both sides without a join of the keys.
    """
    state = totals_state(spark, data_dir).select("checkpoint_id", "event_key", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"), "as_of_ts")
    # One row per checkpoint: a handful, however many keys there are.
    taken = state.groupBy("checkpoint_id").agg(F.max(F.unix_micros("as_of_ts")).alias("as_of")).orderBy("checkpoint_id").collect()
    spans = [(p["checkpoint_id"], c["checkpoint_id"], p["as_of"], c["as_of"]) for p, c in zip(taken, taken[1:])]
    pairs = F.broadcast(spark.createDataFrame(spans, "earlier long, later long, start long, end long"))
    none = F.lit(0).cast("bigint")
    own = state.join(pairs, state["checkpoint_id"] == pairs["later"]).select("later", "event_key", F.col("total").alias("state_change"), none.alias("input_change"))
    before = state.join(pairs, state["checkpoint_id"] == pairs["earlier"]).select("later", "event_key", -F.col("total"), none)
    arrived = F.unix_micros("arrival_ts")
    span = F.lit(None).cast("bigint")
    for _, later, start, end in reversed(spans):
        span = F.when((arrived >= start) & (arrived < end), F.lit(later)).otherwise(span)
    records = first_deliveries(read_table(spark, data_dir, "counter_events").select("event_seq", "event_key", "amount", "arrival_ts", "attempt"))
    between = records.select(span.alias("later"), "event_key", none, F.coalesce(F.col("amount"), F.lit(0)).cast("bigint")).where("later is not null")
    sums = own.unionAll(before).unionAll(between).groupBy(F.col("later").alias("checkpoint_id"), "event_key").agg(
        F.sum("state_change").alias("state_change"), F.sum("input_change").alias("input_change")
    )
    return sums.withColumn("difference", F.col("state_change") - F.col("input_change"))
