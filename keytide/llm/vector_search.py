"""Exact nearest vectors by inner product, from an impact-ordered index.

Components are whole numbers. A block of vectors is indexed by dimension: each
posting list is cut into segments of similar impact. A query visits segments in
descending order of what they can add, keeps a lower and an upper bound for every
vector, and stops only when the bounds prove that all others are beaten; what is
left is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytide.llm.common import prepare, stored


class ImpactIndex:
    """Posting segments over the rows of a matrix of whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: int = 8):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        rows, dims = self.vectors.shape
        cuts = np.unique(np.linspace(0, rows, segments + 1).astype(int))
        self.postings, low, high = [], [], []
        for d in range(dims):
            by_value = np.argsort(self.vectors[:, d], kind="stable")
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rows_here = by_value[a:b]
                values = self.vectors[rows_here, d]
                self.postings.append((d, rows_here, values))
                low.append(values[0])
                high.append(values[-1])
        self.per_dim = len(cuts) - 1
        self.low = np.array(low, np.int64).reshape(dims, -1)
        self.high = np.array(high, np.int64).reshape(dims, -1)

    def search(self, query: np.ndarray, k: int, but: int | None = None, check_every: int = 32) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), ties to the smaller id, without the id ``but``."""
        query = query.astype(np.int64)
        least = np.minimum(query[:, None] * self.low, query[:, None] * self.high)
        most = np.maximum(query[:, None] * self.low, query[:, None] * self.high)
        # What a vector gets from a dimension before its segment there is visited lies
        # between these two; both tighten as segments are used up.
        floor, ceiling = least.min(axis=1), most.max(axis=1)
        impact = np.maximum(abs(least), abs(most))
        order = np.argsort(-impact, axis=None, kind="stable")
        # Sums hold exact products for visited postings, and bounds for the others.
        lower = np.full(len(self.ids), floor.sum())
        upper = np.full(len(self.ids), ceiling.sum())
        allowed = self.ids != but if but is not None else np.ones(len(self.ids), bool)
        wanted = min(k, int(allowed.sum()))
        if not wanted:
            return []
        alive = np.flatnonzero(allowed)
        for step, segment in enumerate(order, 1):
            d, rows, values = self.postings[segment]
            products = query[d] * values
            lower[rows] += products - floor[d]
            upper[rows] += products - ceiling[d]
            if step % check_every == 0:
                beaten = np.partition(lower[alive], len(alive) - wanted)[len(alive) - wanted]
                alive = alive[upper[alive] >= beaten]
                if len(alive) <= 4 * k:
                    break
        scores = self.vectors[alive] @ query
        best = np.lexsort((self.ids[alive], -scores))[:wanted]
        return [(int(scores[i]), int(self.ids[alive[i]])) for i in best]


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null where the vector is null or has a
    null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def one_per_id(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that repeat an id, the largest vector."""
    if len(np.unique(ids)) == len(ids):
        return ids, matrix
    order = np.lexsort((*matrix.T[::-1], ids))
    ids, matrix = ids[order], matrix[order]
    last = np.append(ids[1:] != ids[:-1], True)
    return ids[last], matrix[last]


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 16384,
    query_rows: int = 2048,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    ``is_query`` picks the queries among the rows of ``vectors``; candidates are all
    rows but the query's own. Returns ``query_id, rank`` (from 1), ``vec_id, score``,
    ties to the smaller id. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as filled up with zeros. Rows
    that repeat an id count once, with the largest of their vectors.

    Candidates are dealt into blocks of about ``block_rows`` and queries into
    blocks of about ``query_rows``. Each pair of blocks is one group of bounded size,
    which builds its own index and returns ``k`` rows per query.
    """
    prepare(vectors.sparkSession)
    rows = stored(
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole_components(F.col(vector_col)).alias("vector"))
        .where(F.col("vector").isNotNull() & F.col("id").isNotNull()),
        "vectors",
    )
    n = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asks")).first()
    blocks, query_blocks = -(-n["all"] // block_rows) or 1, -(-n["asks"] // query_rows) or 1
    place = F.xxhash64("id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("id", "vector", "asks", every(blocks).alias("block"), F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        width = group["vector"].map(len).max()
        matrix = np.zeros((len(group), width), np.int64)
        for i, v in enumerate(group["vector"]):
            matrix[i, : len(v)] = v
        asks, ids = group["asks"].to_numpy(), group["id"].to_numpy()
        # All rows of an id are in the same block.
        index = ImpactIndex(*one_per_id(ids[~asks], matrix[~asks]))
        queries = zip(*one_per_id(ids[asks], matrix[asks]), strict=True)
        found = [(q, i, s) for q, v in queries for s, i in index.search(v, k, q)] if len(index.ids) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = candidates.unionByName(queries).groupBy("block", "query_block").applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
