"""Language identification by compression.

For each language that the labelled texts know, a piece of raw text serves as a
zstandard dictionary. A text is compressed once with each, in short blocks, and
belongs to the language whose dictionary makes it smallest. Where the runner-up
needs hardly more bytes, the answer is marked as not accepted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytide.llm.common import held_out, prepare

BLOCK = 1024
PIECE = 512
UNKNOWN = "und"
_GAPS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Lower-cased words between single spaces; empty if the text has no letter."""
    words = _GAPS.sub(" ", text.lower())
    return f" {words.strip()} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionaries by language, the commonest language first."""

    dictionaries: tuple[tuple[str, bytes], ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        # Matches of three bytes let short words count; the greedy search keeps that fast.
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=3, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        ready = []
        for _, content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            ready.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
        return ready

    def sizes(self, text: str | None, compressors: list[zstandard.ZstdCompressor]) -> list[int] | None:
        """The text's compressed size in each language; None without a letter."""
        raw = letters_only(text or "")
        if not raw or not compressors:
            return None
        blocks = [raw[at : at + BLOCK] for at in range(0, len(raw), BLOCK)]
        return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    sample_texts: int = 200,
    dictionary_bytes: int = 32768,
) -> LanguageModel:
    """Build the dictionaries from at most ``sample_texts`` texts of each language.

    The texts are those with the smallest id hash, so every run picks the same.
    One piece of 512 characters is taken from anywhere in each.
    """
    prepare(labelled.sparkSession)
    known = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")
    ).where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().collect()
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = known.select("lang", "id").withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= sample_texts)
    start = F.pmod(F.xxhash64("id", F.lit("piece")), F.greatest(F.length("text") - PIECE, F.lit(1))).cast("int") + 1
    pieces = (
        known.join(F.broadcast(picked.select("lang", "id").distinct()), ["lang", "id"])
        .select("lang", "id", F.substring("text", start, F.lit(PIECE)).alias("piece"))
        .dropDuplicates(["lang", "id"])
        .orderBy("lang", F.xxhash64("id"), "id")
        .collect()
    )
    content: dict[str, bytes] = {}
    for row in pieces:
        content[row["lang"]] = content.get(row["lang"], b"") + letters_only(row["piece"])
    order = sorted(counts, key=lambda r: (-r["count"], r["lang"]))
    return LanguageModel(tuple((r["lang"], content[r["lang"]][:dictionary_bytes]) for r in order if content.get(r["lang"])))


def languages(documents: DataFrame, model: LanguageModel, text: Column, accept: float) -> Column:
    """Struct column ``lang_pred, score, accepted`` of a text column."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, ready, found = [n for n, _ in shared.value.dictionaries], shared.value.compressors(), []
        for text in texts:
            sizes = shared.value.sizes(text, ready)
            if sizes is None:
                found.append((UNKNOWN, 0.0, False))
                continue
            best = int(np.argmin(sizes))
            score = float(1 / np.exp2(np.maximum(sizes[best] - np.array(sizes, dtype=float), -60)).sum())
            found.append((names[best], score, score >= accept))
        return pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])

    return identify(text)


def identify_languages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", accept: float = 0.75, **fit
) -> DataFrame:
    """The language of every whole text: ``doc_id, held_out, lang_pred, score, accepted``.

    Languages are learned from the rows outside the held-out fold (one in four). Each byte that the best
    dictionary saves over another one doubles the odds between the two; ``score``
    is the best one's share, and below ``accept`` the row is not accepted.

    One row per input row. A null text or one without any letter is ``und`` with
    score 0, and so is every text when no language is known. Equal sizes go to the
    language with more labelled texts, then by name.
    """
    out_of_reach = held_out(F.col(id_col), 4, 2)
    model = fit_languages(documents.where(~out_of_reach), text_col, lang_col, id_col, **fit)
    found = documents.select(
        F.col(id_col).alias("doc_id"), out_of_reach.alias("held_out"), languages(documents, model, F.col(text_col), accept).alias("_found")
    )
    return found.select("doc_id", "held_out", "_found.*")
