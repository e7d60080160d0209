"""Ready-made jobs over the ``documents``, ``labels``, ``pages`` and ``embeddings``
tables; each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytide.llm.common import read_text_table
from keytide.llm.exact_dedup import exact_groups
from keytide.llm.language import identify_languages
from keytide.llm.mixing import mix_sources
from keytide.llm.pages import page_texts
from keytide.llm.quality import quality_scores
from keytide.llm.repeats import remove_repeats
from keytide.llm.sentencepiece import encode_documents, read_model
from keytide.llm.simhash import simhash_groups
from keytide.llm.token_counts import count_tokens, vocabulary
from keytide.llm.toxicity import toxicity_scores
from keytide.llm.vector_search import nearest_vectors


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for all equal texts."""
    return exact_groups(read_text_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    return toxicity_scores(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash_groups(read_text_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order that lifts small sources, each document used once or twice."""
    return mix_sources(read_text_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids of the 32,000-piece model, checked by decoding."""
    return encode_documents(read_text_table(spark, data_dir, "documents"), read_model())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of word pieces."""
    return count_tokens(read_text_table(spark, data_dir, "documents"), *vocabulary(read_model()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text."""
    return quality_scores(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "labels"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest_vectors(read_text_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere."""
    return remove_repeats(read_text_table(spark, data_dir, "documents")).drop("kept")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_text_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return identify_languages(read_text_table(spark, data_dir, "documents"))
