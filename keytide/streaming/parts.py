"""Tables of a stream's own making: per-key state cut into parts, and row versions.

A micro-batch writes into folders that carry its number and reads only what earlier
ones wrote, so running it again after a failure gives the same tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytide.session import stored_path

_PART = re.compile(r"/batch_id=(-?\d+)/part=([^/]+)$")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    found, store = stored_path(spark, path)
    return store.exists(found)


class Parts:
    """State rows with a text column ``part``; a micro-batch replaces the parts it changes.

    The rest stays where an earlier micro-batch wrote it. Versions that this object wrote
    itself are deleted once a later micro-batch has been completed over them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._own: set[int] = set()

    def _versions(self, before: int | None) -> list[tuple[int, str, str]]:
        pattern, store = stored_path(self.spark, f"{self.folder}/batch_id=*/part=*")
        paths = [s.getPath().toString() for s in store.globStatus(pattern) or []]
        found = [(int(m[1]), m[2], p) for p in paths if (m := _PART.search(p))]
        return sorted(v for v in found if before is None or v[0] < before)

    def newest(self, before: int | None = None) -> dict[str, str]:
        """The folder that holds each part, as micro-batches before ``before`` left it."""
        return {part: path for _, part, path in self._versions(before)}

    def read(self, columns: str, parts: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The given parts (default: all) with ``part``; None where there are none yet."""
        newest = self.newest(before)
        paths = [newest[p] for p in (newest if parts is None else parts) if p in newest]
        if not paths:
            return None
        return self.spark.read.schema(f"{columns}, part string").option("basePath", self.folder).parquet(*paths).drop("batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the parts that ``rows`` names."""
        self._forget(batch_id)
        # Few files for small parts, several tasks for large ones.
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.folder}/batch_id={batch_id}")
        self._own.add(batch_id)

    def _forget(self, batch_id: int) -> None:
        """Delete own versions that no micro-batch from ``batch_id`` on reads."""
        kept = set(self.newest(batch_id).values())
        for number, _, path in self._versions(batch_id):
            if number in self._own and path not in kept:
                old, store = stored_path(self.spark, path)
                store.delete(old, True)


def write_rows(rows: DataFrame, table: str, batch_id: int) -> None:
    """Result rows of one micro-batch."""
    rows.write.mode("overwrite").parquet(f"{table}/rows/batch_id={batch_id}")


def replace_rows(old: DataFrame, table: str, batch_id: int) -> None:
    """Note that rows (``event_seq, batch_id``) of earlier micro-batches no longer hold."""
    old.select("event_seq", F.col("batch_id").alias("written_by")).write.mode("overwrite").parquet(f"{table}/replaced/batch_id={batch_id}")


def standing_rows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows that hold, with the ``batch_id`` that wrote them, as micro-batches
    before ``before`` left them; None before the first one."""
    if not exists(spark, f"{table}/rows"):
        return None
    rows = spark.read.parquet(f"{table}/rows")
    earlier = F.lit(True) if before is None else F.col("batch_id") < before
    if exists(spark, f"{table}/replaced"):
        gone = spark.read.schema("event_seq long, written_by int, batch_id int").parquet(f"{table}/replaced").where(earlier)
        rows = rows.join(gone.select("event_seq", F.col("written_by").alias("batch_id")), ["event_seq", "batch_id"], "left_anti")
    return rows.where(earlier)
