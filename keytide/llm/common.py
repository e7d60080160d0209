"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytide.session import new_work_dir, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def prepare(spark: SparkSession) -> SparkSession:
    """Make the package importable on the workers and keep Arrow batches of
    whole documents small (1,000 rows), so that long texts fit a worker."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Cuts the lineage of iterative jobs; the files outlive lost executors.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the rows (one in ``folds``) that no model may learn labels from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


_GAP = re.compile(r"\s")


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The whole of ``text`` in pieces of about ``size`` characters, cut at white
    space, so that a very long text never becomes one huge list of words."""
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


# Up to this many labels, every executor gets them all; beyond, the texts are shuffled to them.
LABELS_IN_MEMORY = 4_000_000


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str) -> DataFrame:
    """Every labelled text outside the held-out fold, as ``doc_id, y, text``."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("y")).where(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("y").isin(0, 1)
    )
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = known.distinct()
    return texts.join(F.broadcast(known) if labels.count() <= LABELS_IN_MEMORY else known, "doc_id")


def label_share(labelled: DataFrame) -> float:
    """Share of class 1 among labelled texts; 0 without rows."""
    return labelled.agg(F.avg("y")).first()[0] or 0.0


def finished(spark: SparkSession, pattern: str) -> str | None:
    """A folder that matches ``pattern`` and was written to its end."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    for status in found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []:
        return status.getPath().getParent().toString()
    return None
