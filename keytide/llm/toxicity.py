"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is counted on toxic texts and one on ordinary texts. Both predict the
letters of a word from the letters before it and share all lower-order counts,
so an expression that is rare in both classes gets the same probability from
both and says nothing. What is left is the difference of the length-normalised
log-likelihoods, which a logistic curve turns into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytide.llm.calibrate import Logistic, constant, fit_logistic
from keytide.llm.common import held_out, label_share, labelled_texts, prepare, slices

WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 300_000
# Log ratio from which a word is clear evidence, and the evidence per word below
# which differences no longer matter.
CLEAR, FLOOR = 3.0, 0.02


def word_grams(word: str, order: int) -> list[str]:
    """Every run of ``order`` letters that ends in a letter of the word or its end mark."""
    marked = "^" * (order - 1) + word + "$"
    return [marked[i : i + order] for i in range(len(marked) - order + 1)]


class ClassRatio(dict):
    """Word -> log P(word | toxic) - log P(word | ordinary), filled on demand.

    ``grams`` holds the log ratio of every n-gram seen in training, ``contexts``
    that of a new letter after a known context. After an unknown context both
    classes use the shared counts and the ratio is zero.
    """

    def __init__(self, order: int, grams: dict[str, float], contexts: dict[str, float]):
        super().__init__()
        self.order, self.grams, self.contexts = order, grams, contexts

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ratio = 0.0
        for gram in word_grams(word, self.order):
            known = self.grams.get(gram)
            ratio += self.contexts.get(gram[:-1], 0.0) if known is None else known
        self[word] = ratio
        return ratio

    def __reduce__(self):
        return ClassRatio, (self.order, self.grams, self.contexts)


def fit_class_ratio(ordinary: Counter, toxic: Counter, order: int = 5, discount: float = 0.9) -> ClassRatio:
    """Interpolated Kneser-Ney over the n-gram counts of the two classes.

    The highest order is counted per class. All lower orders are continuation
    counts over both classes together.
    """
    tops = [ordinary, toxic]
    levels: dict[int, tuple[Counter, Counter, Counter]] = {}
    seen = set(tops[0]) | set(tops[1])
    for k in range(order - 1, 0, -1):
        counts = Counter(gram[1:] for gram in seen)
        levels[k] = (counts, *_context_totals(counts))
        seen = set(counts)
    letters = max(1, len(seen))
    shared: dict[str, float] = {"": 1 / letters}

    def backoff(gram: str) -> float:
        if gram not in shared:
            counts, total, kinds = levels[len(gram)]
            context = gram[:-1]
            shared[gram] = (max(counts[gram] - discount, 0) + discount * kinds[context] * backoff(gram[1:])) / total[context]
        return shared[gram]

    totals = [_context_totals(top) for top in tops]
    contexts = {}
    for context in set(totals[0][0]) | set(totals[1][0]):
        left = [discount * kinds[context] / total[context] if context in total else 1.0 for total, kinds in totals]
        contexts[context] = math.log(left[1] / left[0])
    grams = {}
    for gram in set(tops[0]) | set(tops[1]):
        context, lower, p = gram[:-1], backoff(gram[1:]), []
        for top, (total, kinds) in zip(tops, totals, strict=True):
            p.append((max(top.get(gram, 0) - discount, 0) + discount * kinds[context] * lower) / total[context] if context in total else lower)
        grams[gram] = math.log(p[1] / p[0])
    return ClassRatio(order, grams, contexts)


def _context_totals(counts: Counter) -> tuple[Counter, Counter]:
    total: Counter = Counter()
    kinds: Counter = Counter()
    for gram, n in counts.items():
        total[gram[:-1]] += n
        kinds[gram[:-1]] += 1
    return total, kinds


def likelihood_features(ratio: ClassRatio, text: str) -> tuple[float, float]:
    """Two views of the length-normalised log-likelihood difference: its mean over
    all words, and the logarithm of the mean when only clear evidence counts
    (words at least e^3, about 20 times, likelier in toxic text)."""
    words, whole, strong = 0, 0.0, 0.0
    for piece in slices(text or ""):
        values = [ratio[w] for w in WORD.findall(piece.lower())]
        words += len(values)
        whole += sum(values)
        strong += sum([v for v in values if v > CLEAR])
    words = max(words, 1)
    return whole / words, math.log(FLOOR + strong / words)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; ``score`` makes a column of probabilities from a text column."""

    ratio: ClassRatio
    curve: Logistic

    def score(self, documents: DataFrame, text: Column) -> Column:
        model = documents.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def toxic_probability(texts: pd.Series) -> pd.Series:
            m = model.value
            x = np.array([likelihood_features(m.ratio, t) for t in texts]).reshape(-1, 2)
            return pd.Series(m.curve.probability(x))

        return toxic_probability(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 5,
) -> ToxicityModel:
    """Fit on every labelled text outside the held-out fold.

    Spark counts the words of four fifths of them per class; the last fifth,
    which the counts have not seen, fits the curve. Only the counts of different runs of
    ``order`` letters reach the driver. Unless both parts hold labels of both classes,
    every text scores the share of toxic labels (0 without any).
    """
    spark = prepare(documents.sparkSession)
    labelled = labelled_texts(documents, labels, label, id_col, text_col)
    part = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for y, texts in batch.groupby("y")["text"]:
                counts: Counter = Counter()
                for text in texts:
                    for piece in slices(text):
                        counts.update(WORD.findall(piece.lower()))
                yield pd.DataFrame({"y": y, "word": list(counts), "n": list(counts.values())})

    @F.pandas_udf("array<string>")
    def grams_of(words: pd.Series) -> pd.Series:
        return words.map(lambda w: word_grams(w, order))

    words = labelled.where(part != 0).select("y", "text").mapInPandas(count_words, "y int, word string, n long").groupBy("y", "word").agg(F.sum("n").alias("n"))
    counted = words.select("y", "n", F.explode(grams_of("word")).alias("gram")).groupBy("y", "gram").agg(F.sum("n").alias("n")).toPandas()
    by_class = [Counter(dict(zip(g["gram"], g["n"].tolist(), strict=True))) for g in (counted[counted["y"] == y] for y in (0, 1))]
    ratio = fit_class_ratio(*by_class, order=order)
    if not all(by_class):
        return ToxicityModel(ratio, constant(label_share(labelled), 2))
    shared = spark.sparkContext.broadcast(ratio)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(likelihood_features(shared.value, t)))

    curve = fit_logistic(labelled.where(part == 0).select("y", features("text").alias("x")))
    shared.destroy()
    return ToxicityModel(ratio, curve or constant(label_share(labelled), 2))


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
    **fit,
) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    One row per input row. Null and empty texts hold no evidence and get the
    curve's value at zero. Other columns of the input play no part.
    """
    model = fit_toxicity(documents, labels, id_col=id_col, text_col=text_col, **fit)
    scored = documents.select(
        F.col(id_col).alias("doc_id"),
        held_out(F.col(id_col)).alias("held_out"),
        model.score(documents, F.col(text_col)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
