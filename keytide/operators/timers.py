"""Timers, periodic resets and cumulative totals.

A keyed program that sets a timer ``delay`` after each record and reads the
key's sum when the timer fires reports, per distinct timer, the sum over the
key's records at or before the fire time. In batch that is a prefix sum over
the union of "value points" and "timer points", with timers ordered after
values of the same instant so that ``<=`` holds. Timer points are distinct per
key, so a hot key's timers are bounded by its distinct times.

Cumulative totals with a reset report, for each key and period (a day, say),
the sum from the period start up to each tick end (every hour, say), on every
tick from the first one holding a record to the period end. They are computed
from per-tick partial sums, so the rows that reach the final step are bounded
by keys x periods x ticks-per-period no matter how many records there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytide.operators.keyed import DEFAULT_HOT_ROWS, _as_list, prefix_sum


def _lit_or_col(x: int | str | Column) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x).cast("bigint")


def timer_totals(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str,
    value: str | Column,
    delay: int,
    fire_col: str = "fire",
    out: str = "total",
    *,
    hot_rows: int = DEFAULT_HOT_ROWS,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Per key and distinct timer ``time + delay``: the sum of ``value`` over the
    key's rows with ``time <= fire``.

    ``time`` is a numeric column (epoch milliseconds or microseconds, matching
    ``delay``). Rows with a null time set no timer and add to no total. Each
    distinct (key, time) point yields a value row and a timer row in one
    generator, so the input is read once. ``stats_from`` (rows with the key and
    ``time`` columns, such as the table before de-duplication) finds hot keys
    without a second pass over ``df``.
    """
    keys = _as_list(keys)
    val = F.col(value) if isinstance(value, str) else value
    timed = df.where(F.col(time).isNotNull())
    points = timed.groupBy(*keys, F.col(time).alias("_kt_t")).agg(
        F.sum(F.coalesce(val.cast("bigint"), F.lit(0).cast("bigint"))).alias("_kt_amt")
    )
    both = points.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("_kt_t").alias("t"), F.col("_kt_amt").alias("a"), F.lit(0).alias("k")),
                F.struct(
                    (F.col("_kt_t") + F.lit(delay)).alias("t"), F.lit(0).cast("bigint").alias("a"), F.lit(1).alias("k")
                ),
            )
        ).alias("_kt_p"),
    ).select(*keys, F.col("_kt_p.t").alias("_kt_t"), F.col("_kt_p.a").alias("_kt_amt"), F.col("_kt_p.k").alias("_kt_kind"))
    stats = None if stats_from is None else stats_from.select(*keys, F.col(time).alias("_kt_t"))
    summed = prefix_sum(both, keys, ["_kt_t", "_kt_kind"], "_kt_amt", out, hot_rows=hot_rows, stats_from=stats)
    return summed.where(F.col("_kt_kind") == 1).select(*keys, F.col("_kt_t").alias(fire_col), out)


def event_time_timer(
    df: DataFrame,
    keys: str | Sequence[str],
    event_ts: str,
    value: str | Column,
    delay_seconds: float,
    fire_col: str = "fire_ts",
    out: str = "total",
    *,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``timer_totals`` on a timestamp column; ``fire_col`` is a timestamp."""
    keys = _as_list(keys)
    micros = df.withColumn("_kt_us", F.unix_micros(F.col(event_ts).cast("timestamp")))
    fired = timer_totals(micros, keys, "_kt_us", value, int(delay_seconds * 1_000_000), "_kt_fire", out, hot_rows=hot_rows)
    return fired.select(*keys, F.timestamp_micros("_kt_fire").alias(fire_col), out)


def period_start_ms(time_ms: Column, period_ms: int | str | Column) -> Column:
    """Start of the period holding ``time_ms``; an instant on a boundary starts
    the new period. Periods are aligned to the epoch (UTC midnight for days)."""
    p = _lit_or_col(period_ms)
    return time_ms - F.pmod(time_ms, p)


def cumulative_with_reset(
    df: DataFrame,
    keys: str | Sequence[str],
    time_ms: str,
    value: str | Column,
    tick_ms: int | str,
    period_ms: int | str,
    out: str = "total",
    tick_col: str = "tick_end_ms",
    sign: str | None = None,
) -> DataFrame:
    """Cumulative totals per key that reset at every period boundary.

    For each key and period with rows, one row per tick end from the end of the
    first tick holding a row through the period end, quiet ticks included:
    ``out`` = sum of ``value`` over the key's rows with
    ``period_start <= time < tick_end``. ``tick_ms`` must divide ``period_ms``;
    both may name columns (per-job settings). Rows with a null time are skipped.

    ``sign`` names a column with 1 for rows that count and -1 for rows taken back.
    The result then has a column ``records`` too: how many rows ``out`` rests on.
    """
    keys = _as_list(keys)
    val = F.col(value) if isinstance(value, str) else value
    weight = F.lit(1) if sign is None else F.col(sign)
    # Settings that are the same for all rows don't travel with them.
    settings = {"_kt_tick": tick_ms, "_kt_period": period_ms}
    per_row = [c for c, setting in settings.items() if not isinstance(setting, int)]
    tick, period = (F.col(c) if c in per_row else _lit_or_col(setting) for c, setting in settings.items())
    t = F.col(time_ms)
    per_tick = (
        df.where(t.isNotNull())
        .select(
            *keys,
            *[_lit_or_col(settings[c]).alias(c) for c in per_row],
            period_start_ms(t, period_ms).alias("_kt_pstart"),
            t.alias("_kt_t"),
            (F.coalesce(val.cast("bigint"), F.lit(0).cast("bigint")) * weight).alias("_kt_amt"),
            weight.alias("_kt_n"),
        )
        .withColumn("_kt_idx", F.floor((F.col("_kt_t") - F.col("_kt_pstart")) / tick).cast("bigint"))
        .groupBy(*keys, *per_row, "_kt_pstart", "_kt_idx")
        .agg(F.sum("_kt_amt").alias("_kt_amt"), F.sum("_kt_n").alias("_kt_n"))
    )
    # A tick's sums hold up to the next tick with rows, or the period end.
    ordered = Window.partitionBy(*keys, *per_row, "_kt_pstart").orderBy("_kt_idx")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (period / tick).cast("bigint") - F.lit(1)
    summed = per_tick.select(
        *keys,
        *per_row,
        "_kt_pstart",
        "_kt_idx",
        F.sum("_kt_amt").over(so_far).alias("_kt_sum"),
        F.sum("_kt_n").over(so_far).alias("_kt_records"),
        F.least(F.lead("_kt_idx").over(ordered) - F.lit(1), last).alias("_kt_until"),
    )
    ticks = summed.where(F.col("_kt_idx") <= F.col("_kt_until")).withColumn("_kt_i", F.explode(F.sequence("_kt_idx", "_kt_until")))
    return ticks.select(
        *keys,
        (F.col("_kt_pstart") + (F.col("_kt_i") + F.lit(1)) * tick).alias(tick_col),
        F.col("_kt_sum").alias(out),
        *([] if sign is None else [F.col("_kt_records").alias("records")]),
    )


def cumulative_with_reset_ts(
    df: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    value: str | Column,
    tick_seconds: int = 3600,
    period_seconds: int = 86400,
    out: str = "total",
    tick_col: str = "tick_end",
) -> DataFrame:
    """``cumulative_with_reset`` on a timestamp column, UTC-aligned periods;
    ``tick_col`` is a timestamp."""
    keys = _as_list(keys)
    with_ms = df.withColumn("_kt_ms", F.unix_micros(F.col(ts).cast("timestamp")))
    res = cumulative_with_reset(
        with_ms, keys, "_kt_ms", value, tick_seconds * 1_000_000, period_seconds * 1_000_000, out, "_kt_end"
    )
    return res.select(*keys, F.timestamp_micros("_kt_end").alias(tick_col), out)


def running_total_reset(
    df: DataFrame,
    keys: str | Sequence[str],
    period_col: str,
    order: str | Sequence[str],
    value: str | Column,
    out: str = "running_total",
    *,
    peers_share: bool = False,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Running total that restarts from zero in each period (``period_col``
    names the period, e.g. a local calendar date)."""
    return prefix_sum(
        df, _as_list(keys) + [period_col], order, value, out, peers_share=peers_share, hot_rows=hot_rows
    )
