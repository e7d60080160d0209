"""Text quality by compression.

One zstandard dictionary is built from good texts and one from bad ones. A text
compresses better with the dictionary of its own kind, and the normalised
difference of the two sizes becomes a probability through a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytide.llm.calibrate import Logistic, constant, fit_logistic
from keytide.llm.common import held_out, label_share, labelled_texts, prepare

BLOCK = 4096


class SizeDifference:
    """Compressed sizes of a text under a good and a bad dictionary.

    Texts are compressed in blocks of 4,096 bytes, so that the dictionaries matter
    as much at the end of a long text as at its start.
    """

    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        self.good, self.bad, self.level = good, bad, level
        self._ready = None

    def __reduce__(self):
        return SizeDifference, (self.good, self.bad, self.level)

    def features(self, text: str) -> tuple[float, float]:
        """(bad - good) / (bad + good) size, and the share of its bytes that the
        text needs with the good dictionary; (0, 0) for an empty text."""
        if self._ready is None:
            self._ready = [
                zstandard.ZstdCompressor(level=self.level, dict_data=zstandard.ZstdCompressionDict(d), write_dict_id=False, write_content_size=False)
                for d in (self.good, self.bad)
            ]
        raw = (text or "").encode("utf-8", "surrogatepass")
        if not raw:
            return 0.0, 0.0
        good, bad = (sum(len(c.compress(raw[at : at + BLOCK])) for at in range(0, len(raw), BLOCK)) for c in self._ready)
        return (bad - good) / (bad + good), good / len(raw)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` makes a column of probabilities from a text column."""

    sizes: SizeDifference | None
    curve: Logistic

    def score(self, documents: DataFrame, text: Column) -> Column:
        model = documents.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def good_probability(texts: pd.Series) -> pd.Series:
            m = model.value
            x = [m.sizes.features(t) if m.sizes else (0.0, 0.0) for t in texts]
            return pd.Series(m.curve.probability(np.array(x).reshape(-1, 2)))

        return good_probability(text)


def _dictionary(blocks: list[bytes], size: int) -> bytes | None:
    """A dictionary of what occurs often in ``blocks``; None where they are too little text."""
    try:
        return zstandard.train_dictionary(size, blocks, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return None


def fit_dictionaries(blocks: DataFrame, size: int, group_blocks: int = 2000) -> dict[int, bytes | None]:
    """One dictionary per class ``y`` from all of its ``blocks`` (``y, id, block``).

    Where a class has over ``group_blocks`` blocks, Spark builds a dictionary from every group
    of about that many, and the dictionaries' own blocks take the place of the texts.
    """

    size_blocks = -(-size // BLOCK)
    group_blocks = max(group_blocks, 2 * size_blocks)

    def condense(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "block"])
        found = _dictionary(list(group["block"]), size) or b"".join(group["block"])
        cut = [found[at : at + BLOCK] for at in range(0, len(found), BLOCK)]
        number = int(group["group"].iloc[0])
        return pd.DataFrame({"y": group["y"].iloc[0], "id": [(number << 32) + at for at in range(len(cut))], "block": cut})

    most = blocks.groupBy("y").count().agg(F.max("count")).first()[0] or 0
    while most > group_blocks:
        groups = -(-most // group_blocks)
        numbered = blocks.withColumn("group", F.pmod(F.xxhash64("id", F.lit(groups)), F.lit(groups)))
        blocks = numbered.groupBy("y", "group").applyInPandas(condense, "y int, id long, block binary")
        most = groups * size_blocks
    rows = blocks.orderBy("id", "block").collect()
    return {y: _dictionary([bytes(r["block"]) for r in rows if r["y"] == y], size) for y in (0, 1)}


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    dictionary_bytes: int = 110_000,
) -> QualityModel:
    """Fit on every labelled text outside the held-out fold.

    The dictionaries are built from two thirds of them, in blocks of 4,096 characters; the
    other third fits the curve. Where a class has too little text for a dictionary or no
    text for the curve, every text scores the share of good labels (0 without any).
    """
    spark = prepare(documents.sparkSession)
    labelled = labelled_texts(documents, labels, label, id_col, text_col)
    part = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(3))
    cut = F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))).alias("at", "block")
    blocks = labelled.where(part != 0).select("y", "doc_id", cut).select("y", F.xxhash64("doc_id", "at").alias("id"), F.col("block").cast("binary").alias("block"))
    found = fit_dictionaries(blocks, dictionary_bytes)
    if None in found.values():
        return QualityModel(None, constant(label_share(labelled), 2))
    shared = spark.sparkContext.broadcast(SizeDifference(found[1], found[0]))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(shared.value.features(t)))

    curve = fit_logistic(labelled.where(part == 0).select("y", features("text").alias("x")))
    return QualityModel(shared.value, curve or constant(label_share(labelled), 2))


def quality_scores(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3, **fit
) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    One row per input row. Null and empty texts hold no evidence and get the
    curve's value at zero. Other columns of the input play no part.
    """
    model = fit_quality(documents, labels, id_col=id_col, text_col=text_col, **fit)
    scored = documents.select(
        F.col(id_col).alias("doc_id"),
        held_out(F.col(id_col)).alias("held_out"),
        model.score(documents, F.col(text_col)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
