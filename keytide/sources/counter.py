"""The counter source: ``("key", n, time)`` records at a fixed pace.

Generated with ``spark.range`` so the rows are produced in parallel across
tasks, never built on the driver. One sequence per owner row (a job, say).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COUNTER_KEY = "key"


def sequence_source(
    spark: SparkSession,
    owners: DataFrame,
    start_value: int = 1,
    step: int = 1,
    count: int = 10_000,
    spacing_ms: int = 100,
    start_ms: int = 0,
    owner_col: str = "job_id",
) -> DataFrame:
    """``count`` records per owner: ``value = start_value + step * n`` at
    ``start_ms + n * spacing_ms`` (n = 0 .. count - 1), key ``"key"``.

    Variants of the source only change the parameters: counting from 1 every
    100 ms, from 2 every 500 ms, or a constant 1 every second (``step=0``).
    ``owners`` must be small (one row per job): it is numbered on one task and
    broadcast to the generated rows.
    """
    numbered = owners.select(owner_col).distinct().withColumn(
        "_kt_owner", F.row_number().over(Window.orderBy(owner_col)) - F.lit(1)
    )
    n_owners = numbered.agg(F.count(F.lit(1))).scalar()
    gen = spark.range(count).withColumnRenamed("id", "_kt_n")
    per_owner = gen.select(
        "_kt_n", F.explode(F.sequence(F.lit(0).cast("bigint"), n_owners - F.lit(1))).alias("_kt_owner")
    )
    joined = per_owner.join(F.broadcast(numbered), on="_kt_owner")
    return joined.select(
        F.col(owner_col),
        F.lit(COUNTER_KEY).alias("event_key"),
        (F.lit(start_value) + F.lit(step) * F.col("_kt_n")).cast("int").alias("value"),
        F.timestamp_millis(F.lit(start_ms) + F.col("_kt_n") * F.lit(spacing_ms)).alias("ts"),
    )
