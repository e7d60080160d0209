"""Near duplicates by SimHash fingerprints within a small bit distance.

Two fingerprints that differ in at most ``radius`` bits agree in whole blocks of
bits, so they meet in a bucket of at least one choice of blocks. Inside a bucket
all fingerprints are compared exactly, in tiles: a tile pair is skipped when its
population counts alone put it beyond the radius. Only links that connect are
kept, never all pairs of a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytide.llm.common import ascii_lower, prepare, stored
from keytide.llm.components import connected_components

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def shingle_hashes(text: str, width: int = 4, seed: int = 42):
    """XXH64 of every ``width``-word shingle of the text's words, repeats included,
    as arrays of at most 65,536. Words are runs of anything but ASCII white space,
    joined by one space; a shorter text is one shingle, an empty one has none."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    keep = ~gap
    keep[1:] |= ~gap[:-1]  # and the first white space after each word
    kept, gap = raw[keep], gap[keep]
    kept = np.where(gap, np.uint8(32), kept)
    ends = np.flatnonzero(gap)
    if len(kept) and not gap[-1]:
        ends = np.append(ends, len(kept))
    if not len(ends):
        return
    joined = kept.tobytes()
    starts = np.append(0, ends[:-1] + 1)
    shift = min(width, len(ends)) - 1
    starts, ends = starts[: len(starts) - shift].tolist(), ends[shift:].tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        block = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=True)
        yield np.array([digest(joined[s:e], seed) for s, e in block], dtype="<u8")


def fingerprint(text: str, width: int = 4, seed: int = 42) -> int:
    """A bit is 1 where it is set in over half of the shingle hashes; 0 without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text, width, seed):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def near_links(prints: np.ndarray, radius: int, tile: int = 512) -> list[tuple[int, int]]:
    """(fingerprint, smallest of its group) for all that are linked, directly or
    in steps, within ``radius`` bits: exact comparison of distinct unsigned prints."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    group = np.arange(len(prints))
    for a in range(0, len(prints), tile):
        rows = prints[a : a + tile]
        for b in range(a, len(prints), tile):
            if ones[b] - ones[a + len(rows) - 1] > radius:
                break
            near = np.bitwise_count(rows[:, None] ^ prints[None, b : b + tile]) <= radius
            if a == b:
                np.fill_diagonal(near, False)
            for i in np.flatnonzero(near.any(axis=1)):
                others = group[b + np.flatnonzero(near[i])]
                others = others[others != group[a + i]]
                if len(others):
                    group[np.isin(group, others)] = group[a + i]
    links = []
    labels, sizes = np.unique(group, return_counts=True)
    for label in labels[sizes > 1]:
        members = prints[group == label]
        least = members.min()
        links += [(int(m), int(least)) for m in members if m != least]
    return links


def bucket_keys(value: Column, rows: int, radius: int, bucket_rows: int) -> Column:
    """Array of bucket keys of a 64-bit fingerprint.

    The bits are cut into ``radius + equal`` blocks; whatever ``radius`` bits
    differ, ``equal`` blocks stay the same, and each choice of them is a key.
    ``equal`` grows with the number of fingerprints, so that a bucket of evenly
    spread ones stays below ``bucket_rows``.
    """
    equal = 1
    while rows / 2 ** (BITS * equal // (radius + equal)) > bucket_rows and equal < 4:
        equal += 1
    cuts = [round(i * BITS / (radius + equal)) for i in range(radius + equal + 1)]
    keys = []
    for table, chosen in enumerate(combinations(range(radius + equal), equal)):
        mask = sum(((1 << (cuts[c + 1] - cuts[c])) - 1) << cuts[c] for c in chosen)
        signed = mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask
        keys.append(F.struct(F.lit(table).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, radius: int, bucket_rows: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``print``)
    within ``radius`` bits of each other.

    A bucket with more than ``bucket_rows`` prints is dealt into parts, and every
    pair of parts is compared by a task of its own, so nothing is left out.
    """
    count = prints.count()
    keyed = prints.select("print", F.explode(bucket_keys(F.col("print"), count, radius, bucket_rows)).alias("bucket"))
    large = stored(
        keyed.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")),
        "large-buckets",
    )
    if large.isEmpty():
        units = keyed.withColumn("unit", F.lit(0))
    else:
        part = F.pmod(F.xxhash64("print", F.lit("part")), F.col("parts")).cast("int")
        others = F.sequence(F.lit(0), F.col("parts") - 1)
        # The pair (i, j) of parts, i <= j, has the number i * parts + j.
        pairs = F.transform(others, lambda o: F.least(o, F.col("part")) * F.col("parts") + F.greatest(o, F.col("part")))
        units = (
            keyed.join(large, "bucket", "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", part)
            .select("print", "bucket", F.explode(pairs).alias("unit"))
        )
    gathered = units.groupBy("bucket", "unit").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def compared(buckets: pd.Series) -> pd.Series:
        signed = lambda v: v - (1 << BITS) if v >> (BITS - 1) else v
        return buckets.map(lambda p: [{"a": signed(a), "b": signed(b)} for a, b in near_links(np.asarray(p, np.int64).view(np.uint64), radius)])

    return gathered.select(F.explode(compared("prints")).alias("link")).select("link.a", "link.b").distinct()


def simhash_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 4,
    radius: int = 4,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Fingerprint every whole text and group those within ``radius`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, its own included.
    A-Z count as lower case. Null texts count as empty; texts without words have
    fingerprint zero and are linked like any other.
    """
    prepare(documents.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    prints = stored(documents.select(F.col(id_col).alias("doc_id"), simhash(ascii_lower(F.col(text_col))).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("print"), radius, bucket_rows))
    linked = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = linked.join(smallest, "component").select("print", "component_id")
    return prints.join(by_print, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
