"""Exact duplicate texts by content-defined chunk recipes.

A text is cut into chunks at places that its own content decides, and becomes a
recipe: the ordered list of its chunks' identifiers. Each distinct chunk is
moved once, to verify that its identifier names no other chunk; from then on
only recipes are shuffled and compared, never long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytide.llm.common import ascii_lower, stored

# A chunk has 1,000 to 8,000 characters and ends after a vowel and white space,
# or where the text or the longest chunk ends.
CHUNK = r"(?s).{1000,8000}?[aeiou]\s|.{1,8000}"


def chunks(text: Column) -> Column:
    """The text as an array of content-defined chunks; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_chunks(pieces: DataFrame) -> DataFrame:
    """Of ``hash, chunk`` rows, those distinct chunks that share a hash with
    another, numbered from 0 within it: ``hash, chunk, variant``."""
    distinct = pieces.groupBy("hash", "chunk").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    shared = distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("hash")
    by_hash = Window.partitionBy("hash").orderBy("chunk")
    return distinct.join(shared, "hash").withColumn("variant", F.row_number().over(by_hash) - 1)


def exact_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``doc_id, keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and ``text_sha256``. Null texts count as empty, and
    all empty texts are equal. Rows that repeat an id count in ``group_size`` and
    share that id's fate. Other columns of the input play no part.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("text"))
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(chunk_hash(F.col("chunk")).alias("hash"), "chunk")
    ambiguous = stored(ambiguous_chunks(pieces), "ambiguous-chunks")
    recipes = texts.select(
        "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: chunk_hash(c)).alias("recipe"),
    )
    if not ambiguous.isEmpty():
        recipes = _with_variants(texts, ambiguous, chunk_hash)
    # Both tables are read back for the join, so that Spark can split a recipe that
    # a large part of all documents share.
    recipes = stored(recipes, "recipes")
    groups = stored(
        recipes.groupBy("recipe").agg(F.max("doc_id").alias("largest_id"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1), "shared-recipes"
    )
    return (
        recipes.join(groups, "recipe", "left")
        .withColumn("keep_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("largest_id")))
        .withColumn("group_size", F.coalesce("copies", F.lit(1).cast("bigint")))
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def _with_variants(texts: DataFrame, ambiguous: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Recipes whose identifiers tell apart the chunks that share a hash.

    Only texts holding such a chunk are taken apart and looked up; their recipe
    is the list of (hash, variant) pairs written as text, the others keep 0.
    """
    numbered = ambiguous.groupBy("hash").agg(F.map_from_entries(F.collect_list(F.struct("chunk", "variant"))).alias("variants"))
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "texts-with-shared-hashes")
    parts = rows.select("row", F.posexplode(chunks(F.col("text"))).alias("at", "chunk")).withColumn("hash", chunk_hash(F.col("chunk")))
    found = parts.join(numbered, "hash", "left").select(
        "row",
        F.struct("at", F.concat_ws(":", "hash", F.coalesce(F.element_at("variants", F.col("chunk")), F.lit(0)))).alias("part"),
    )
    lists = found.groupBy("row").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return rows.join(lists, "row", "left").select(
        "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.coalesce(F.transform("parts", lambda p: p["col2"]), F.array().cast("array<string>")).alias("recipe"),
    )
