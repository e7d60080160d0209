"""Stretches of a text that repeat the same words with a fixed period.

A run is a stretch of words in which words ``period`` apart are identical, which
holds at least three periods and 24 words, and which no neighbouring word extends.
Menus, tables and machine-made text produce them.

The words of a group of documents become one sequence of numbers with an end mark
after each document. For every possible period the positions of a grid are compared
with the words one period on; the grid is so narrow that each run covers a whole
cell. What agrees there is extended exactly by longest common extensions over the
sequence's run-length grammar (``grammar``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytide.llm.common import prepare
from keytide.llm.grammar import Grammar

GROUP_WORDS = 1_000_000

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _candidates(ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows ``(position, period, cell)`` whose cell may agree one period on.

    Documents are ordered by falling length, so those long enough for a period lie
    in front.
    """
    found = []
    for period in range(1, int(lengths[0]) // min_repeats + 1):
        shortest = max(min_words, min_repeats * period)
        long_enough = int(np.searchsorted(-lengths, -shortest, side="right"))
        if not long_enough:
            break
        end = int(ends[long_enough - 1])
        cell = (shortest - period + 1) // 2
        last = end - period - cell + 1
        if last <= 0:
            continue
        at = np.flatnonzero(ids[0:last:cell] == ids[period : period + last : cell]) * cell
        for offset in (cell - 1, cell // 2, cell // 4):
            at = at[ids[at + offset] == ids[at + offset + period]]
        if len(at):
            found.append(np.column_stack([at, np.full(len(at), period), np.full(len(at), cell)]))
    return np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)


def _first_match(grammar: Grammar, at: np.ndarray, period: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Where the agreement that covers ``at`` begins; less than a cell before it."""
    low, high = np.maximum(at - cell, -1), at.copy()
    while (high - low > 1).any():
        middle = (low + high) // 2
        open_ = high - low > 1
        reaches = np.zeros(len(at), dtype=bool)
        reaches[open_] = grammar.common(middle[open_], middle[open_] + period[open_]) >= (at - middle)[open_]
        high = np.where(open_ & reaches, middle, high)
        low = np.where(open_ & ~reaches, middle, low)
    return high


def find_runs(ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a sequence of documents.

    ``ids`` holds the documents by falling length, each followed by a mark that occurs once; ``ends``
    are the marks' positions.
    """
    open_ = _candidates(ids, ends, lengths, min_words, min_repeats) if len(lengths) else np.empty((0, 3), dtype=np.int64)
    if not len(open_):
        return np.empty((0, 3), dtype=np.int64)
    grammar, found = Grammar(ids), []
    while len(open_):
        at, period, cell = open_.T
        # Of neighbouring cells only the first is extended; those that it reaches are done.
        heads = np.append(True, (period[1:] != period[:-1]) | (at[1:] != at[:-1] + cell[1:]))
        i, p, c = open_[heads].T
        reach = grammar.common(i, i + p)
        whole = reach >= c
        start = _first_match(grammar, i[whole], p[whole], c[whole])
        found.append(np.column_stack([start, (i + reach)[whole] + p[whole] - start, p[whole]]))
        done = np.where(whole, i + reach, 0)[np.cumsum(heads) - 1]
        open_ = open_[~heads & (at >= done)]
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    # A multiple of a run's period finds the same stretch again; the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[np.append(True, ~again)] if len(runs) else runs


def _group_runs(texts: list[str], min_words: int, min_repeats: int) -> list[tuple[int, list, str]]:
    """``n_words, runs, collapsed`` of each text, in the given order."""
    words = [t.encode("utf-8", "replace").split() for t in texts]  # bytes part at ASCII white space only
    order = sorted(range(len(texts)), key=lambda d: -len(words[d]))
    lengths = np.array([len(words[d]) for d in order], dtype=np.int64)
    long = [d for d, n in zip(order, lengths) if n >= min_words]
    lengths = lengths[: len(long)]
    runs, kept = [[] for _ in texts], {}
    if long:
        ends = np.cumsum(lengths + 1) - 1
        named, _ = pd.factorize(np.array([w for d in long for w in words[d]], dtype=object))
        ids = np.empty(ends[-1] + 1, dtype=np.int64)
        marks = np.zeros(len(ids), dtype=bool)
        marks[ends] = True
        ids[~marks], ids[marks] = named, len(named) + np.arange(len(ends))
        found = find_runs(ids, ends, lengths, min_words, min_repeats)
        which = np.searchsorted(ends, found[:, 0])
        for row, k in zip(found.tolist(), which.tolist()):
            begin = int(ends[k] - lengths[k])
            start, length, period = row
            d = long[k]
            runs[d].append((start - begin, length, period))
            stays = kept.setdefault(d, np.ones(len(words[d]), dtype=bool))
            stays[start - begin + period : start - begin + length] = False
    for d, stays in kept.items():
        words[d] = [w for w, stay in zip(words[d], stays) if stay]
    return [(len(words[d]), sorted(runs[d], key=lambda r: (r[0], r[2])), b" ".join(words[d]).decode()) for d in range(len(texts))]


def word_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """All periodic runs of every whole text: ``doc_id, n_kept, runs, collapsed``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest ``period`` in words, by
    start and period. ``collapsed`` holds the words joined by one space, without those that
    some run repeats after its first period; ``n_kept`` is their number. Words are separated
    by ASCII white space.

    One row per input row. A null or empty text has no runs and collapses to an empty one.
    Texts are worked on in groups of about a million words; a longer text is a group of its own.
    """
    prepare(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_kept", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            group = (frame["text"].str.len().cumsum() // (6 * GROUP_WORDS)).to_numpy()
            for g in np.unique(group):
                part = frame[group == g]
                out = pd.DataFrame(_group_runs(part["text"].tolist(), min_words, min_repeats), columns=["n_kept", "runs", "collapsed"])
                out["runs"] = out["runs"].map(lambda found: [{"start": s, "length": n, "period": p} for s, n, p in found])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    return rows.mapInPandas(find, schema)
