"""Word-piece token counts in linear time, without building the pieces.

A trie of the vocabulary gets a failure link per node: where matching goes on
when no child fits, and how many finished pieces are left behind on the way. One
walk over a word then yields the number of pieces that greedy longest-match-first
splitting would give, however long the word is.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytide.llm.common import prepare, slices
from keytide.llm.sentencepiece import MARKER, NORMAL, parse_model

# Words are runs of letters, digits and underscores; other marks stand alone.
WORD = re.compile(r"\w+|[^\w\s]")
CACHED_WORDS = 300_000
START, INSIDE = 0, 1


class PieceCounter(dict):
    """Word -> number of word pieces, 0 for a word that cannot be split.

    ``first`` holds the pieces that may start a word, ``later`` those that may
    continue one.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        super().__init__()
        # Node 0 is the start of a word, node 1 the place after a finished piece.
        self.next: list[dict[str, int]] = [{}, {}]
        final = [False, False]
        for root, pieces in ((START, first), (INSIDE, later)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        final.append(False)
                    node = self.next[node][letter]
                if piece:
                    final[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        waiting = deque([START, INSIDE])
        while waiting:
            parent = waiting.popleft()
            for letter, node in self.next[parent].items():
                waiting.append(node)
                if final[node]:
                    self.fail[node], self.popped[node] = INSIDE, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at is not None and letter not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[node], self.popped[node] = self.next[at][letter], popped

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: str) -> int:
        node, pieces = START, 0
        for letter in word:
            while letter not in self.next[node]:
                if self.fail[node] is None:
                    return 0
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][letter]
        while node != INSIDE:
            if self.fail[node] is None:
                return 0
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces


def vocabulary(model: bytes) -> tuple[list[str], list[str]]:
    """The pieces of a SentencePiece model that start a word, and the others."""
    pieces = [piece for piece, _, kind in parse_model(model).pieces if kind == NORMAL]
    return [p[1:] for p in pieces if p.startswith(MARKER) and len(p) > 1], [p for p in pieces if not p.startswith(MARKER)]


def count_tokens(documents: DataFrame, first: list[str], later: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the word pieces of every whole text.

    Returns one row per input row: ``doc_id, n_tokens, n_words, n_unknown``. A word
    that the vocabulary cannot split counts as one token and as unknown. Null and
    empty texts have no words.
    """
    shared = prepare(documents.sparkSession).sparkContext.broadcast((first, later))
    counters: list[PieceCounter] = []

    @F.pandas_udf("n_tokens bigint, n_words bigint, n_unknown bigint")
    def counted(texts: pd.Series) -> pd.DataFrame:
        if not counters:
            counters.append(PieceCounter(*shared.value))
        counter, rows = counters[0], []
        for text in texts:
            tokens = words = unknown = 0
            for piece in slices(text or ""):
                counts = [counter[w] for w in WORD.findall(piece)]
                missing = counts.count(0)
                tokens, words, unknown = tokens + sum(counts) + missing, words + len(counts), unknown + missing
            rows.append((tokens, words, unknown))
        return pd.DataFrame(rows, columns=["n_tokens", "n_words", "n_unknown"])

    return documents.select(F.col(id_col).alias("doc_id"), counted(F.col(text_col)).alias("n")).select("doc_id", "n.*")
