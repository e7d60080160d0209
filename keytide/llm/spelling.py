"""Groups of spelling variants in a corpus vocabulary.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. A rare word's form is its most frequent near word, if that is frequent enough;
following forms leads to the word that stands for the whole group.

Near words agree in all but one stretch of letters. Each word is therefore filed
under its first half and under its second half, so that near words meet in at least one
file however large the vocabulary is. Within a file the acceptor of the differing
letters is composed with one edit and with itself (``acceptor``), which lists the near pairs
and no others. A file that grows too large is split by longer shared parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytide.llm.acceptor import Acceptor
from keytide.llm.common import ascii_lower, prepare, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
FILE = ["base", "start", "head", "tail"]


def word_counts(documents: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: how often each word occurs in all texts, A-Z lower-cased.

    Words are maximal runs of Latin letters; short and rare ones are left out.
    """
    words = F.explode(F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0)))
    found = documents.select(words.alias("word")).where(F.length("word") >= min_length)
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _filed(rows: DataFrame, frames: Column) -> DataFrame:
    """File words under what they share outside ``start`` to ``stop``. ``base`` is the length
    of the shorter word of a pair: a word's own, or one less when it is the longer one."""
    framed = rows.select("word", "n", F.explode(frames).alias("f")).select("word", "n", "f.*")
    return framed.select(
        "word",
        "n",
        "base",
        "start",
        F.expr("substring(word, 1, start)").alias("head"),
        F.expr("right(word, base - stop)").alias("tail"),
    )


def _frame(base: Column, start: Column, stop: Column) -> Column:
    return F.struct(base.cast("int").alias("base"), start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def _halves(base: Column, start: Column, stop: Column) -> list[Column]:
    middle = F.floor((start + stop) / 2)
    return [_frame(base, start, middle), _frame(base, middle, stop)]


def near_words(vocabulary: DataFrame, most_per_file: int = 20_000) -> DataFrame:
    """``word, near, near_n``: every near pair of a vocabulary (``word, n``), both ways round.

    Files with more than ``most_per_file`` words are split in half again, down to a
    single differing letter, where the alphabet bounds them.
    """
    prepare(vocabulary.sparkSession)
    length, none = F.length("word"), F.lit(0)
    frames = F.array(*_halves(length, none, length), *_halves(length - 1, none, length - 1))
    rows = _filed(vocabulary, F.filter(frames, lambda f: f["base"] > 0))
    stop = F.col("base") - F.length("tail")
    done = None
    while True:
        sizes = rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("_size"))
        large = sizes.where((F.col("_size") > most_per_file) & (stop - F.col("start") > 1)).select(FILE)
        if large.isEmpty():
            break
        large = stored(large, "large-word-files")
        small = rows.join(large, FILE, "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = _filed(rows.join(large, FILE, "left_semi").select("word", "n", *FILE), F.array(*_halves(F.col("base"), F.col("start"), stop)))
    rows = rows if done is None else rows.unionByName(done)
    files = rows.groupBy(FILE).agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
    inner = files.select("base", "start", stop.alias("stop"), F.col("words.word").alias("words"), F.col("words.n").alias("counts"))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for base, start, stop, words, counts in frame.itertuples(index=False):
                count = dict(zip(words, counts))
                head, tail = words[0][:start], words[0][len(words[0]) - (base - stop) :]
                middles = Acceptor([w[start : len(w) - (base - stop)] for w in words])
                for at, longer, shorter in middles.one_edit_pairs():
                    # Pairs of two longer words, and those that part beyond this stretch, are in other files.
                    if len(shorter) == stop - start and (at < stop - start or stop == base):
                        a, b = head + longer + tail, head + shorter + tail
                        out += [(a, b, count[b]), (b, a, count[a])]
            yield pd.DataFrame(out, columns=["word", "near", "near_n"])

    return inner.mapInPandas(pairs, "word string, near string, near_n long")


def _roots(links: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, root``: each link is followed to its end, twice as
    far in every step. Counts grow along links, so there are no circles."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "word-roots")
        if links.where("_moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(
    documents: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5, most_per_file: int = 20_000
) -> DataFrame:
    """One row per word of the corpus: ``word, form, root, n, n_near, form_n``.

    ``form`` is the near word with the largest count ``form_n`` (ties: the smallest in
    code-point order) if that is at least ``ratio`` times the word's own count ``n``, else
    null. ``root`` is where following forms ends, the word itself without a form.
    ``n_near`` counts near words. Null and empty texts have no words; an empty table
    gives an empty result. ``ratio`` must be over 1.
    """
    prepare(documents.sparkSession)
    vocabulary = stored(word_counts(documents, text_col, min_length, min_count), "vocabulary")
    best = near_words(vocabulary, most_per_file).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    )
    frequent = -F.col("_best.less") >= ratio * F.col("n")
    words = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("_best.near")).alias("form"),
            F.when(frequent, -F.col("_best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(words.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
