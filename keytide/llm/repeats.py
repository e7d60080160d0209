"""Remove passages that occur more than once in a corpus, to the byte.

A passage of ``length`` bytes that repeats is found in three steps. Every window
of that length is assigned to an anchor, a shorter string inside it that only the
window's content picks, so equal windows share their anchor. Anchors that occur
once are dropped. For each other anchor, the stretches of text around its
occurrences meet in one task, which sorts their suffixes: polynomial prefix hashes
and binary search find how far two suffixes agree, a merge sort orders them, and
neighbours that agree over the whole length are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytide.llm.common import prepare, stored

ANCHOR = 64
PIECE_BITS = 20
BASE = np.uint64(0x9E3779B97F4A7C15)
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
# Bytes of text that one round of suffix sorting works on.
SORT_BYTES = 1 << 20


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^size modulo 2^64."""
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def prefix_hashes(raw: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """Polynomial hash of every prefix; differences give the hash of any part."""
    size = max(len(raw), 1 << PIECE_BITS)
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(int(base), size)[: len(raw)], out=out[1:])
    return out


def part_hashes(raw: np.ndarray, length: int, base: np.uint64 = BASE) -> np.ndarray:
    """A 64-bit hash of each part of ``length`` bytes, equal for equal parts."""
    prefix = prefix_hashes(raw, base)
    size = 1 << PIECE_BITS
    parts = (prefix[length:] - prefix[:-length]) * powers(int(base), size)[size - np.arange(len(raw) - length + 1)]
    parts ^= parts >> np.uint64(32)
    parts *= np.uint64(0xD6E8FEB86659FD93)
    return parts ^ (parts >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(text: bytes, length: int, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` bytes: hash, position, and the first and
    last start of the windows that belong to it.

    A window's anchor is its part of ``anchor`` bytes with the smallest hash, the
    leftmost of equals. Long texts are taken in overlapping pieces.
    """
    out: list[list[np.ndarray]] = [[], [], [], []]
    piece = 1 << PIECE_BITS
    low_bits = np.uint64(piece - 1)
    raw = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(raw) - length + 1), piece - length + 1):
        part = raw[at : at + piece]
        hashes = part_hashes(part, anchor)
        ranked = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
        place = (window_minimum(ranked, length - anchor + 1) & low_bits).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(first[1:] - 1, len(place) - 1)
        place = place[first]
        for column, values in zip(out, (hashes[place], place + at, first + at, last + at), strict=True):
            column.append(values)
    return tuple(np.concatenate(c) if c else np.zeros(0, np.int64) for c in out)


class SuffixSorter:
    """Orders suffixes of one text by their first ``length`` bytes."""

    def __init__(self, text: bytes, length: int):
        self.length = length
        self.raw = np.frombuffer(text + bytes(length + 8), np.uint8)
        self.prefix = prefix_hashes(self.raw)
        self.power = powers(int(BASE), max(len(self.raw), 1 << PIECE_BITS))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share:
        binary search over the hashes of their beginnings."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            mid = (low + high + 1) >> 1
            same = (self.prefix[a + mid] - self.prefix[a]) * self.power[b] == (self.prefix[b + mid] - self.prefix[b]) * self.power[a]
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair of suffixes."""
        shared = self.common(a, b)
        order = np.sign(self.raw[a + shared].astype(np.int64) - self.raw[b + shared])
        return np.where(shared == self.length, 0, order)

    def merge_sort(self, suffix: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Sort within runs (equal neighbouring values of ``run``). All merges of one
        width happen together: an element moves by its rank in the opposite half."""
        suffix = suffix.copy()
        first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        size = np.diff(np.append(first, len(run)))
        start, end = np.repeat(first, size), np.repeat(first + size, size)
        unsorted = np.zeros(len(first), bool)
        inside = np.flatnonzero(run[1:] == run[:-1])
        wrong = inside[self.compare(suffix[inside], suffix[inside + 1]) > 0]
        unsorted[np.searchsorted(first, wrong, side="right") - 1] = True
        todo = np.flatnonzero(np.repeat(unsorted, size))
        width = 1
        while len(todo := todo[end[todo] - start[todo] > width]):
            local = todo - start[todo]
            pair = start[todo] + local // (2 * width) * (2 * width)
            middle, stop = np.minimum(pair + width, end[todo]), np.minimum(pair + 2 * width, end[todo])
            left = todo < middle
            base = np.where(left, middle, pair)
            low, high = base.copy(), np.where(left, stop, middle)
            while len(open_ := np.flatnonzero(low < high)):
                mid = (low[open_] + high[open_]) >> 1
                order = self.compare(suffix[mid], suffix[todo[open_]])
                before = (order < 0) | ((order == 0) & ~left[open_])
                low[open_] = np.where(before, mid + 1, low[open_])
                high[open_] = np.where(before, high[open_], mid)
            moved = pair + (todo - np.where(left, pair, middle)) + (low - base)
            suffix[moved] = suffix[todo]
            width *= 2
        return suffix

    def repeated(self, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Starts among ``suffix`` whose next ``length`` bytes also start elsewhere in
        the same ``group``."""
        words = np.lib.stride_tricks.sliding_window_view(self.raw, 8)
        head = words[suffix].copy().view(">u8").ravel()
        order = np.lexsort((head, group))
        suffix, group, head = suffix[order], group[order], head[order]
        run = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (head[1:] != head[:-1])))
        several = np.bincount(run)[run] > 1
        suffix, run = suffix[several], run[several]
        if not len(suffix):
            return suffix
        suffix = self.merge_sort(suffix, run)
        near = np.flatnonzero(run[1:] == run[:-1])
        near = near[self.common(suffix[near], suffix[near + 1]) == self.length]
        windows = np.lib.stride_tricks.sliding_window_view(self.raw, self.length)
        true = np.concatenate(
            [(windows[suffix[n]] == windows[suffix[n + 1]]).all(axis=1) for n in np.array_split(near, len(near) // 50_000 + 1)]
        )
        found = np.union1d(near[true], near[true] + 1)
        if true.all():
            return suffix[found]
        # Hashes that lied may have misplaced a suffix: settle their runs by the bytes.
        doubtful = np.isin(run, run[near[~true]])
        seen: dict[tuple[int, bytes], list[int]] = {}
        for s, r in zip(suffix[doubtful].tolist(), run[doubtful].tolist(), strict=True):
            seen.setdefault((r, windows[s].tobytes()), []).append(s)
        settled = [s for starts in seen.values() if len(starts) > 1 for s in starts]
        return np.union1d(suffix[found[~doubtful[found]]], np.array(settled, np.int64))


def repeated_ranges(groups: list[list[tuple[int, bytes, int]]], length: int) -> list[list[tuple[int, int] | None]]:
    """For every stretch (anchor offset, bytes, times it occurs) of every group: the
    first and last start of its windows that occur elsewhere in the group, or None.

    Windows in between need no answer: they lie within the two, which overlap.
    """
    results: list[list[tuple[int, int] | None]] = []
    text, starts, keys, owners = [], [], [], []
    size = 0
    distinct: list[dict[tuple[int, bytes], tuple[int, int] | None]] = []
    for g, group in enumerate(groups):
        counts: dict[tuple[int, bytes], int] = {}
        for offset, stretch, times in group:
            counts[offset, stretch] = counts.get((offset, stretch), 0) + times
        distinct.append({s: (0, len(s[1]) - length) if n > 1 else None for s, n in counts.items()})
        if len(counts) > 1 and None in distinct[-1].values():
            for offset, stretch in counts:
                own = np.arange(len(stretch) - length + 1)
                starts.append(own + size)
                keys.append((g << 20) + offset - own)
                owners.append((size, g, (offset, stretch)))
                text.append(stretch)
                size += len(stretch)
    if text:
        found = np.sort(SuffixSorter(b"".join(text), length).repeated(np.concatenate(starts), np.concatenate(keys)))
        begins = np.array([o[0] for o in owners])
        owner = np.searchsorted(begins, found, side="right") - 1
        edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(found) else []
        for a, b in zip(edges, np.append(edges[1:], len(found)) if len(found) else [], strict=True):
            begin, g, stretch = owners[owner[a]]
            if distinct[g][stretch] is None:  # a stretch with a copy of itself is covered already
                distinct[g][stretch] = (int(found[a] - begin), int(found[b - 1] - begin))
    for group, known in zip(groups, distinct, strict=True):
        results.append([known[s[:2]] for s in group])
    return results


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the bytes removed, and the maximal removed runs."""
    kept, at, removed, runs, end = [], 0, 0, 0, -1
    for a, b in sorted(spans):
        if a > end:
            runs += 1
        if b > end:
            kept.append(text[at : max(a, at)])
            removed += b - max(a, at)
            at = end = b
    kept.append(text[at:])
    return b"".join(kept), removed, runs


def remove_repeats(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    group_rows: int = 20_000,
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts
    anywhere else in the corpus, the same document included.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, kept`` (the remaining bytes). Matches never cross documents, and
    strings are judged on the input. Null texts count as empty. A row that is
    repeated is a copy like any other, and both lose what they share.

    An anchor with more than ``group_rows`` occurrences is too much for one task: its
    windows are counted one by one by two 64-bit hashes instead.
    """
    prepare(documents.sparkSession)
    # Rows are known by id and content, so ids need not be unique.
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("raw"))
    texts = texts.select(F.xxhash64("doc_id", "raw").alias("row"), "doc_id", "raw")

    @F.pandas_udf("array<struct<anchor: bigint, times: int>>")
    def anchor_hashes(raw: pd.Series) -> pd.Series:
        def counted(text: bytes) -> list[dict]:
            found, times = np.unique(anchors(text, length)[0].view(np.int64), return_counts=True)
            return [{"anchor": a, "times": n} for a, n in zip(found.tolist(), times.tolist(), strict=True)]

        return raw.map(counted)

    places = texts.select("row", F.explode(anchor_hashes("raw")).alias("at")).select("row", "at.*")
    counts = places.groupBy("anchor").agg(F.sum("times").alias("times")).where(F.col("times") > 1)
    counts = stored(counts.select("anchor", (F.col("times") > group_rows).alias("crowded")), "repeated-anchors")
    wanted = places.join(counts, "anchor").groupBy("row").agg(F.collect_set(F.struct("anchor", "crowded")).alias("wanted"))
    # ``wanted`` is null for a text without repeated anchors. With the same columns as
    # the last join, Spark shuffles the texts once for both.
    marked = texts.join(wanted, "row", "left").select("row", "doc_id", "raw", "wanted")

    def stretches(crowded: bool) -> DataFrame:
        """Each document's distinct stretches around its repeated anchors, with the
        places where they start."""

        def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for row, raw, chosen in zip(batch["row"], batch["raw"], batch["wanted"], strict=True):
                    chosen = set() if chosen is None else {c["anchor"] for c in chosen if c["crowded"] == crowded}
                    if not chosen:
                        continue
                    own: dict[tuple[int, int, bytes], list[int]] = {}
                    hashes, place, first, last = anchors(raw, length)
                    for h, p, a, b in zip(hashes.view(np.int64).tolist(), place.tolist(), first.tolist(), last.tolist(), strict=True):
                        if h in chosen:
                            own.setdefault((h, p - a, raw[a : b + length]), []).append(a)
                    rows += [(row, *stretch, starts) for stretch, starts in own.items()]
                yield pd.DataFrame(rows, columns=["row", "anchor", "offset", "stretch", "starts"])

        return marked.mapInPandas(around, "row bigint, anchor bigint, offset int, stretch binary, starts array<int>")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            edges = np.flatnonzero(np.append(True, np.diff(rows["anchor"].to_numpy()) != 0)).tolist() + [len(rows)]
            members = list(zip(rows["offset"].tolist(), rows["stretch"].tolist(), rows["starts"].map(len).tolist(), strict=True))
            ranges = repeated_ranges([members[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], length)
            found = [r for group in ranges for r in group]
            spans = [(row, s + r[0], s + r[1] + length) for row, starts, r in zip(rows["row"], rows["starts"], found, strict=True) if r for s in starts]
            yield pd.DataFrame(spans, columns=["row", "a", "b"])

    spans = stretches(False).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "row bigint, a int, b int")
    if not counts.where("crowded").isEmpty():
        spans = spans.unionAll(_crowded_spans(stretches(True), length))
    removed = spans.groupBy("row").agg(F.collect_list(F.struct("a", "b")).alias("spans"))

    @F.pandas_udf("n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    def cut(raw: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(raw, spans, strict=True):
            kept, n, runs = remove_spans(text, [] if found is None else [(s["a"], s["b"]) for s in found])
            out.append((n, runs, sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256", "kept"])

    joined = texts.join(removed, "row", "left")
    return joined.select("doc_id", F.length("raw").cast("bigint").alias("n_bytes"), cut("raw", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor, in frames of about ``SORT_BYTES`` that never part an anchor."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        while len(batch):
            cut = int(np.searchsorted(batch["stretch"].map(len).cumsum(), max(SORT_BYTES - size, 1))) + 1
            # The rest of the anchor at the cut belongs to this frame.
            last = batch["anchor"].iloc[min(cut, len(batch)) - 1]
            cut = int(np.searchsorted(batch["anchor"].to_numpy(), last, side="right"))
            if held and size >= SORT_BYTES and batch["anchor"].iloc[0] != held[-1]["anchor"].iloc[-1]:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
                continue
            held.append(batch.iloc[:cut])
            size += int(held[-1]["stretch"].map(len).sum())
            batch = batch.iloc[cut:]
    if held:
        yield pd.concat(held, ignore_index=True)


def _crowded_spans(around: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated windows of anchors with very many occurrences."""

    @F.pandas_udf("array<struct<h: bigint, g: bigint>>")
    def window_hashes(stretches: pd.Series) -> pd.Series:
        def both(stretch: bytes) -> list[dict]:
            raw = np.frombuffer(stretch, np.uint8)
            h, g = (part_hashes(raw, length, base).view(np.int64).tolist() for base in (BASE, OTHER_BASE))
            return [{"h": x, "g": y} for x, y in zip(h, g, strict=True)]

        return stretches.map(both)

    windows = around.select("row", "starts", F.posexplode(window_hashes("stretch")).alias("at", "window"))
    repeated = windows.groupBy("window").agg(F.sum(F.size("starts")).alias("times")).where(F.col("times") > 1).select("window")
    # First and last repeated window of each stretch; those in between lie within.
    ranges = windows.join(repeated, "window").groupBy("row", "starts").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return ranges.select("row", F.explode("starts").alias("start"), "first", "last").select(
        "row", (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + length).alias("b")
    )
