"""Turn a table of raw documents into token ids for training.

Five stages, each over all that the one before kept: toxic documents go, then all
but one of equal texts, then all but one of near duplicates; small sources are
lifted by repeating their documents, and the rest is encoded. Every stage's
result is written to a shared folder and read back. A caller who names that folder
can start a failed run again: finished stages are then taken from it.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/tables", work="/shared/corpus-7")

Ids need not be unique. Rows are told apart by where they are stored, so a document
never goes because another one with its id does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytide.llm.common import finished, prepare, read_text_table
from keytide.llm.exact_dedup import exact_groups
from keytide.llm.mixing import mix_sources
from keytide.llm.sentencepiece import encode_documents, read_model
from keytide.llm.simhash import simhash_groups
from keytide.llm.toxicity import fit_toxicity
from keytide.session import new_work_dir


def _rows(docs: DataFrame) -> DataFrame:
    """Stored documents with ``_row``, which orders rows by id and is unique."""
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")]
    return docs.select("*", F.struct("doc_id", *place).alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not likelier toxic than not."""
    model = fit_toxicity(docs, read_text_table(spark, data_dir, "labels"))
    return docs.where(model.score(docs, docs["text"]) < 0.5)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id; one of them if it is repeated."""
    prepare(spark)
    rows = _rows(docs)
    gone = exact_groups(rows, "_row").where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return rows.join(gone, "_row", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    rows = _rows(docs)
    gone = simhash_groups(rows, "_row").where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row"))
    return rows.join(gone, "_row", "left_anti").select(*docs.columns)


def lift_small_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    rows = _rows(docs)
    uses = mix_sources(rows, "_row").groupBy(F.col("doc_id").alias("_row")).agg((F.max("pass_no") + 1).alias("_times"))
    repeated = rows.join(uses, "_row").withColumn("_use", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal_texts),
    ("near dedup", drop_near_duplicates),
    ("source mix", lift_small_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; returns the last one's result.

    ``work`` is a folder that all executors reach. Stages that an earlier run finished
    there are not run again.
    """
    work = work or new_work_dir(spark, "corpus")
    docs = read_text_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        folder = f"{work}/{number}-{name.replace(' ', '-')}"
        done = finished(spark, f"{folder}-*")
        if done is None:
            done = f"{folder}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, data_dir).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs
