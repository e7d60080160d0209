"""Keyed sums: totals per key, running totals per row, rolling sums.

The running total is the heart of the library: for every row, the sum of a
value over the rows of the same key up to and including it, in a given order.
A plain ``sum().over(Window.partitionBy(key).orderBy(...))`` puts each key on a
single task, so one hot key holding a third of all rows would run on one core.

``prefix_sum`` therefore looks for hot keys first: one aggregation counts rows
per key (partial aggregation, so only one small row per key and map task crosses
the network). Without keys above ``hot_rows`` rows the plain window is the plan.
Otherwise the order values of each hot key are cut at their own quantiles into
buckets of about ``hot_rows`` rows, however unevenly the values are spread. The
cuts are broadcast when they are small, so rows are shuffled once, by key and
bucket. Running sums are taken per (key, bucket), the bucket totals of hot keys
are summed into offsets, and the offsets are joined back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000_000
# Session setting that replaces the default rows-per-bucket of hot keys.
HOT_ROWS_CONF = "spark.keytide.hotRows"

_GROUP = "_kt_group"
_BUCKET = "_kt_bucket"
_HOT = "_kt_hot"
_CUTS = "_kt_cuts"
# A key is cut into at most this many buckets; beyond, its buckets grow with it.
MOST_BUCKETS = 4096
BROADCAST_BYTES = 64 << 20


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _numeric(c: Column, dtype: str) -> Column:
    """Order column as a number, so that it has quantiles."""
    if dtype.startswith("timestamp"):
        c = F.unix_micros(c.cast("timestamp"))
    elif dtype == "date":
        c = F.unix_date(c)
    return c.cast("double")


def hot_key_cuts(
    stats_from: DataFrame, keys: Sequence[str], first_order: str, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame | None:
    """Per key with more than ``hot_rows`` rows, the values of ``first_order``
    that cut it into buckets of about ``hot_rows`` rows; None without such keys.

    The cuts are a sorted list, itself cut into short lists, so that a row finds
    its bucket in two short steps. Any superset of the real rows (for example a
    table before de-duplication) gives valid cuts, since they only steer the work
    split. Rows that tie on ``first_order`` stay together.
    """
    order = _numeric(F.col(first_order), dict(stats_from.dtypes)[first_order])
    rows = stats_from.select(F.struct(*[F.col(k) for k in keys]).alias(_HOT), order.alias("_kt_pos"))
    counts = rows.groupBy(_HOT).agg(F.count(F.lit(1)).alias("_kt_rows"))
    found = counts.agg(F.max("_kt_rows").alias("most"), F.count_if(F.col("_kt_rows") > hot_rows).alias("keys")).first()
    if not found["keys"]:
        return None
    buckets = min(MOST_BUCKETS, -(-found["most"] // hot_rows))
    step = math.isqrt(buckets - 1) + 1
    hot = counts.where(F.col("_kt_rows") > hot_rows).select(_HOT)
    small = found["keys"] * buckets * 8 <= BROADCAST_BYTES
    shares = [i / buckets for i in range(1, buckets)]
    cuts = (
        rows.join(F.broadcast(hot) if small else hot, _HOT)
        .groupBy(_HOT)
        .agg(F.percentile_approx("_kt_pos", shares, 10 * max(buckets, 100)).alias("_kt_all"))
        .select(_HOT, F.transform(F.sequence(F.lit(1), F.lit(buckets - 1), F.lit(step)), lambda i: F.slice("_kt_all", i, step)).alias(_CUTS))
    )
    return F.broadcast(cuts) if small else cuts


def bucket_of(order: Column, cuts: Column) -> Column:
    """Bucket number that grows with ``order``: null for keys without cuts, -1 for
    rows without an order value, which sort first."""
    lists_begun = F.size(F.filter(cuts, lambda part: part[0] <= order))
    in_last = F.size(F.filter(F.get(cuts, lists_begun - 1), lambda cut: cut <= order))
    number = lists_begun * MOST_BUCKETS + F.when(lists_begun > 0, in_last).otherwise(0)
    return F.when(cuts.isNotNull(), F.when(order.isNull(), F.lit(-1)).otherwise(number))


def prefix_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    value: str | Column,
    out: str,
    *,
    peers_share: bool = False,
    hot_rows: int = DEFAULT_HOT_ROWS,
    stats_from: DataFrame | None = None,
    stats_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``.

    ``order`` lists sort columns, all ascending with nulls first; the first one
    must be numeric, a date or a timestamp. With ``peers_share`` rows that tie on
    every order column share one total that includes all of them; without it
    the order must be total within a key. A null ``value`` adds 0; a null key
    is a group of its own. The sum is a bigint; overflow raises in ANSI mode.

    ``hot_rows`` defaults to the session setting ``spark.keytide.hotRows``
    when it is set, else 2,000,000 rows per bucket.

    ``stats_from`` is a cheaper superset of ``df``'s rows to find hot keys on,
    such as the table before de-duplication; it needs the ``stats_keys``
    (default: all keys, else a leading subset of them) and the first order
    column. Coarser stats keys are fine: any cut of a key's order range into
    buckets gives the same sums, the stats only steer how work is split.
    The count of rows per key runs when this function is called. With hot keys,
    bucket totals come out of the same window pass as the running sums; when
    ``df`` holds only the key, order and value columns, the offsets branch
    reuses that pass's shuffle instead of evaluating ``df`` again.
    """
    keys = _as_list(keys)
    order = _as_list(order)
    if hot_rows == DEFAULT_HOT_ROWS:
        hot_rows = int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    val = F.col(value) if isinstance(value, str) else value
    stats_keys = keys if stats_keys is None else list(stats_keys)
    cuts = hot_key_cuts(df if stats_from is None else stats_from, stats_keys, order[0], hot_rows)

    # struct(...) is never null and compares null fields as equal, so it
    # groups and joins null keys like any other key. The key columns travel
    # inside it only, so both branches below need the same columns.
    columns = df.columns
    restored = [F.col(f"{_GROUP}.{c}").alias(c) if c in keys else F.col(c) for c in columns if c != out]
    rows = df.select(F.struct(*[F.col(k) for k in keys]).alias(_GROUP), *[c for c in columns if c not in keys])
    parts = [_GROUP]
    if cuts is not None:
        parts.append(_BUCKET)
        hot_of_row = F.struct(*[F.col(f"{_GROUP}.{k}").alias(k) for k in stats_keys])
        position = _numeric(F.col(order[0]), dict(df.dtypes)[order[0]])
        rows = rows.withColumn(_HOT, hot_of_row).join(cuts, on=_HOT, how="left")
        rows = rows.withColumn(_BUCKET, bucket_of(position, F.col(_CUTS))).drop(_HOT, _CUTS)
    # Summing the value column itself (nulls skipped, then 0) keeps the rows
    # below the window identical in both branches, so their shuffle is shared.
    amount = F.col(value) if isinstance(value, str) else val.cast("bigint")
    zero = F.lit(0).cast("bigint")
    ordered = Window.partitionBy(*parts).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = (
        ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if peers_share
        else ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = F.coalesce(F.sum(amount).over(upto).cast("bigint"), zero)
    if cuts is None:
        return rows.withColumn("_kt_local", local).select(*restored, F.col("_kt_local").alias(out))

    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = rows.withColumn("_kt_local", local).withColumn("_kt_bucket_total", F.coalesce(F.sum(amount).over(whole).cast("bigint"), zero))
    # One row per hot key and bucket, aggregated on the window's own partitioning,
    # so no further shuffle of the rows is needed. The filter on an aggregate stays
    # above the shuffle, which both branches can then share.
    bucket_totals = (
        summed.groupBy(_GROUP, _BUCKET)
        .agg(F.max("_kt_bucket_total").alias("_kt_bucket_total"), F.max(_BUCKET).alias("_kt_split"))
        .where(F.col("_kt_split").isNotNull())
    )
    earlier = Window.partitionBy(_GROUP).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(_GROUP, _BUCKET, F.sum("_kt_bucket_total").over(earlier).alias("_kt_offset"))
    joined = summed.join(offsets, on=[_GROUP, _BUCKET], how="left")
    return joined.select(*restored, (F.col("_kt_local") + F.coalesce(F.col("_kt_offset"), zero)).alias(out))


def keyed_totals(df: DataFrame, keys: str | Sequence[str], value: str = "value", out: str = "total") -> DataFrame:
    """One sum of ``value`` per key (a null value adds 0, a null key is a group).

    A hash aggregate with partial aggregation: each map task sends one row per
    key it saw, so a hot key costs nothing extra in the shuffle.
    """
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(out))


def running_total(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    value: str = "value",
    out: str = "running_total",
    *,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """The key's sum so far after every row, in ``order`` (ties not allowed)."""
    return prefix_sum(df, keys, order, value, out, hot_rows=hot_rows)


def rolling_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str],
    value: str = "value",
    out: str = "value",
    keep_first: Sequence[str] = (),
    *,
    initial: str | Column | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every row with ``out`` set to the running sum of ``value`` and the
    ``keep_first`` fields taken from the key's first row, as a stream's
    ``keyBy().sum()`` does.

    ``initial`` adds a per-row starting total, for example one carried over
    from an earlier job version's state.
    """
    keys = _as_list(keys)
    order = _as_list(order)
    summed = prefix_sum(df, keys, order, value, "_kt_rolling", hot_rows=hot_rows)
    if initial is not None:
        init = F.col(initial) if isinstance(initial, str) else initial
        summed = summed.withColumn(
            "_kt_rolling", F.col("_kt_rolling") + F.coalesce(init.cast("bigint"), F.lit(0).cast("bigint"))
        )
    if keep_first:
        firsts = first_row_fields(df, keys, order, keep_first)
        summed = (
            summed.withColumn(_GROUP, F.struct(*[F.col(k) for k in keys]))
            .drop(*[f for f in keep_first if f not in keys])
            .join(firsts, on=_GROUP, how="left")
            .drop(_GROUP)
        )
    if out in summed.columns:
        summed = summed.drop(out)
    return summed.withColumnRenamed("_kt_rolling", out)


def first_row_fields(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Fields of each key's first row in ``order``: one small row per key.

    ``min_by`` over a struct of the order columns is a plain aggregate, so it
    combines map-side and never gathers a key's rows on one task.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    grouped = df.withColumn(_GROUP, F.struct(*[F.col(k) for k in keys])).groupBy(_GROUP)
    return grouped.agg(*[F.min_by(F.col(f), ordering).alias(f) for f in fields if f not in keys])
