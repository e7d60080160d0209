"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is read as a protocol buffer and rebuilt from its parts:
normaliser, white-space marker, unigram scores or merge ranks, byte fallback.
Where no piece of the model crosses a word boundary, each distinct word is encoded
once per worker, in batches over native threads, and compared with what the
original library makes of it; texts are then put together from their words. Where
the model changes characters or white space first, whole texts are compared.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytide.llm.common import prepare

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (field number, value) pairs of one protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        length = {1: 8, 5: 4}.get(kind)
        if length is None:
            if kind != 2:
                raise ValueError(f"not a SentencePiece model: wire type {kind}")
            length = number()
        yield tag >> 3, data[at : at + length]
        at += length


@dataclass
class PieceModel:
    """What a ``.model`` file says, by its names in the published format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in message_fields(data):
        if number == 1:
            piece = dict(message_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(message_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normalizer = dict(message_fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.add_dummy_prefix = bool(normalizer.get(3, 1))
            model.remove_extra_whitespaces = bool(normalizer.get(4, 1))
            model.escape_whitespaces = bool(normalizer.get(5, 1))
    return model


def merge_ranks(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Merges of a BPE model, best first: each way to join two pieces into a third,
    ranked by the score of the result."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    merges = []
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                merges.append((-pieces[i][1], ids[left], ids[right], left, right))
    merges.sort(key=lambda m: m[:3])
    return [m[3:] for m in merges]


def build_tokenizer(model: PieceModel):
    """The same model as a ``tokenizers.Tokenizer``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.model_type == UNIGRAM:
        lowest = min((score for _, score, kind in model.pieces if kind == NORMAL), default=0.0)
        # Only ordinary pieces may be produced from text.
        scores = [(piece, score if kind in (NORMAL, USER_DEFINED) else lowest - 100) for piece, score, kind in model.pieces]
        core = models.Unigram(scores, unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.model_type == BPE:
        core = models.BPE(
            vocab={piece: i for i, (piece, _, _) in enumerate(model.pieces)},
            merges=merge_ranks(model.pieces),
            unk_token=None if unknown is None else model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
            cache_capacity=0,
        )
    else:
        raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER if model.escape_whitespaces else " "))
    if model.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tail = [decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return tokenizer


WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 100
WORDS_AT_ONCE = 500


class PieceTokenizer:
    """Encodes and decodes whole texts exactly as the original library does."""

    def __init__(self, data: bytes, threads: int = 2):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        import sentencepiece
        from tokenizers import pre_tokenizers

        self.model = parse_model(data)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = self.model.pieces
        self.by_word = self.model.escape_whitespaces and not any(MARKER in p.lstrip(MARKER) for p, _, kind in pieces if kind in (NORMAL, USER_DEFINED))
        self.plain = self.model.add_dummy_prefix and not self.model.charsmap and not self.model.remove_extra_whitespaces
        self.words = build_tokenizer(self.model)
        self.words.normalizer = None
        self.joined = build_tokenizer(self.model)
        self.joined.normalizer = None
        self.joined.pre_tokenizer = pre_tokenizers.Split(MARKER, "merged_with_next")
        self.starts_word = np.array([p.startswith(MARKER) for p, _, _ in pieces])
        # Word -> its ids as raw 32-bit integers: the words used last, and those before them.
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # The bytes each id stands for; control pieces stand for none.
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(MARKER, " ").encode() for p, _, kind in pieces
        ]
        self.unknown = {i for i, p in enumerate(pieces) if p[2] == UNKNOWN}

    @cached_property
    def whole(self):
        """The tokenizer for whole texts; models that go word by word rarely need it."""
        return build_tokenizer(self.model)

    def normalized(self, text: str) -> str:
        """The text as the model sees it: white space marked, with the leading marker."""
        if self.plain:
            return MARKER + text.replace(" ", MARKER) if text else ""
        return self.whole.normalizer.normalize_str(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; an empty text has none."""
        if not self.by_word:
            mine = [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            theirs = self.original.encode(texts, num_threads=1)
            return [np.array(self._checked(a, b), np.int32) for a, b in zip(mine, theirs, strict=True)]
        split = [WORD.findall(self.normalized(t)) for t in texts]
        self._learn(set().union(*split))
        ids_of = self.cache.__getitem__
        found = [np.frombuffer(b"".join(map(ids_of, words)), np.int32) for words in split]
        if not self.plain:
            # Words are known only after the model's own normalising: compare whole texts.
            for mine, theirs in zip(found, self.original.encode(texts, num_threads=1), strict=True):
                self._checked(mine.tolist(), theirs)
        return found

    def _learn(self, words: set[str]) -> None:
        """Put the words into the cache. When it is full it becomes the older one, whose
        words move back as they are met again, so only words out of use are forgotten."""
        if len(self.cache) > CACHED_WORDS // 2:
            self.older, self.cache = self.cache, {}
        missing = words - self.cache.keys()
        known = missing & self.older.keys()
        self.cache.update((w, self.older[w]) for w in known)
        new = missing - known
        # Words with one marker in front can be encoded together: a marker starts each.
        usual = [w for w in new if w[0] == MARKER and len(w) > 1 and w[1] != MARKER]
        groups = [usual[at : at + WORDS_AT_ONCE] for at in range(0, len(usual), WORDS_AT_ONCE)]
        encoded = self.joined.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded, strict=True):
            ids = found.ids
            if self.plain:
                # The original puts the first marker in front itself.
                self._checked(ids, self.original.encode("".join(group)[1:].replace(MARKER, " ")))
            flat = np.array(ids, np.int32)
            cuts = np.flatnonzero(self.starts_word[flat])
            if len(cuts) != len(group):
                continue  # the model has no marker of its own: word by word below
            raw, ends = flat.tobytes(), (4 * cuts).tolist()
            self.cache.update(zip(group, map(raw.__getitem__, map(slice, ends, [*ends[1:], len(raw)])), strict=True))
        rest = list(new - self.cache.keys())
        mine = [e.ids for e in self.words.encode_batch_fast(rest, add_special_tokens=False)]
        if rest and self.plain:
            # Behind a letter, the original keeps all markers of a word as they are.
            letter, *theirs = self.original.encode(["a", *("a" + w.replace(MARKER, " ") for w in rest)], num_threads=1)
            for a, b in zip(mine, theirs, strict=True):
                self._checked(letter + a, b)
        self.cache.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(rest, mine, strict=True))

    @staticmethod
    def _checked(mine: list[int], theirs: list[int]) -> list[int]:
        if mine != theirs:
            raise ValueError(f"the rebuilt model gives {mine[:20]}, the original {theirs[:20]}")
        return mine

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the leading marker's space."""
        if self.unknown.isdisjoint(ids):
            try:
                text = b"".join(map(self.bytes_of.__getitem__, ids)).decode()
                return text[1:] if self.model.add_dummy_prefix and text.startswith(" ") else text
            except UnicodeDecodeError:
                pass  # ids that are no whole text: the library marks the broken bytes
        return self.whole.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=4)
def tokenizer_for(data: bytes, threads: int) -> PieceTokenizer:
    """One tokenizer, with its cache of words, per model and Python worker."""
    return PieceTokenizer(data, threads)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", threads: int = 2) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id, n_tokens, token_ids`` and
    ``round_trip``, true where the decoded ids give the normalised text back.
    Null texts count as empty and have no tokens. Only the model's few hundred
    kilobytes are sent to the workers.
    """
    shared = prepare(documents.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("token_ids array<int>, round_trip boolean")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        tokenizer = tokenizer_for(shared.value, threads)
        given = texts.fillna("").tolist()
        ids = [i for at in range(0, len(given), TEXTS_AT_ONCE) for i in tokenizer.encode(given[at : at + TEXTS_AT_ONCE])]
        same = [tokenizer.normalized(tokenizer.decode(i.tolist())) == tokenizer.normalized(t) for i, t in zip(ids, given, strict=True)]
        return pd.DataFrame({"token_ids": ids, "round_trip": same})

    rows = documents.select(F.col(id_col).alias("doc_id"), encoded(F.col(text_col)).alias("out"))
    return rows.select("doc_id", F.size("out.token_ids").alias("n_tokens"), "out.token_ids", "out.round_trip")


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Texts of lists of ids: ``doc_id, text``; a null or empty list gives an empty text."""
    shared = prepare(encoded.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        tokenizer = tokenizer_for(shared.value, 2)
        return ids.map(lambda i: tokenizer.decode([] if i is None else i.tolist()))

    return encoded.select(F.col(id_col).alias("doc_id"), decoded(F.col(ids_col)).alias("text"))
