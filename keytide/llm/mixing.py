"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
natural shares, 0 makes all sources equal. The exponent is found by bisection
and the weights are then met by whole passes over each source, each in its own
random order, with the last pass cut where the source's budget ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytide.llm.common import stored


@dataclass(frozen=True)
class Mixture:
    """The exponent found, and the token budget it applies to."""

    exponent: float
    budget: float


def word_count(text: Column) -> Column:
    """Words of a text, at least 1, so that every document has a size."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("bigint")


def _powers(sources: DataFrame, exponents: list[float], largest: int) -> list[tuple[float, float]]:
    """Per exponent: the sum of (tokens / largest)^exponent over all sources, and
    the entropy (in nats) of the weights it gives. One pass over the sources."""
    log = F.log(F.col("tokens") / F.lit(largest))
    sums = []
    for i, e in enumerate(exponents):
        power = F.exp(log * e)
        sums += [F.sum(power).alias(f"z{i}"), F.sum(power * log).alias(f"l{i}")]
    row = sources.agg(*sums).first()
    return [(row[f"z{i}"], math.log(row[f"z{i}"]) - e * row[f"l{i}"] / row[f"z{i}"]) for i, e in enumerate(exponents)]


def find_mixture(
    sources: DataFrame,
    max_passes: float | None = None,
    entropy: float | None = None,
    budget: float | None = None,
    halvings: int = 32,
) -> Mixture:
    """Bisect the exponent for a table ``source, tokens``.

    ``entropy``: share (0 to 1) of the largest possible entropy that the weights
    must reach; the largest exponent that does is taken. ``max_passes``: most times
    a source may be repeated; the smallest exponent that keeps to it is taken, and
    with both given, the larger of the two. Without a ``budget`` the budget is the
    smallest one with which every document is used at least once.

    Four halvings are decided by each pass over the sources.
    """
    total = sources.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least"), F.count(F.lit(1)).alias("n")).first()
    if not total["n"]:
        return Mixture(1.0, 0.0)
    most, least = total["most"], total["least"]

    def needed(exponent: float, z: float) -> float:
        """The budget in force: tokens at which the largest source, the least repeated, is used once."""
        return budget if budget is not None else most * z

    def bisect(fits) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(halvings // 4):
            grid = [low + (high - low) * i / 16 for i in range(17)]
            good = [fits(e, *p) for e, p in zip(grid, _powers(sources, grid, most), strict=True)]
            first = next((i for i, g in enumerate(good) if g), 16)
            low, high = grid[max(first - 1, 0)], grid[first]
        return low, high

    exponent = 1.0 if max_passes is None and entropy is None else 0.0
    if entropy is not None and total["n"] > 1:
        goal = entropy * math.log(total["n"])
        exponent = bisect(lambda e, z, h: h < goal)[0]
    if max_passes is not None:
        # Passes over the smallest source: its weight's share of the budget.
        passes = lambda e, z, h: needed(e, z) * (least / most) ** e / z / least
        exponent = max(exponent, bisect(lambda e, z, h: passes(e, z, h) <= max_passes)[1])
    z = _powers(sources, [exponent], most)[0][0]
    return Mixture(exponent, needed(exponent, z))


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_passes: float | None = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    seed: int = 7,
) -> DataFrame:
    """The training order of a mixture: one row per use of a document.

    Returns ``doc_id, source, tokens, weight`` (the source's target), ``pass_no``
    from 0, and ``position`` in (0, 1]: sorted by it, every stretch of the stream
    holds the sources in their target weights. A null source is a source of its
    own; documents without words count as one token. Rows that repeat an id are
    used like separate documents.

    A source's last pass takes documents in that pass's random order while they
    fit its budget. The running sums behind that are taken within 4,096 slices of
    each source's order, so no task sorts a whole source.
    """
    rows = stored(
        documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("tokens")),
        "document-tokens",
    )
    sources = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    mixture = find_mixture(sources, max_passes, entropy, budget)
    most = sources.agg(F.max("tokens")).first()[0] or 1
    power = F.exp(F.log(F.col("tokens") / F.lit(most)) * mixture.exponent)
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    # Rounding may not push a whole pass just under its budget.
    passes = F.round(power / F.lit(norm) * F.lit(mixture.budget) / F.col("tokens"), 9)
    plan = sources.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"), (power / F.lit(norm)).alias("weight"), passes.alias("passes"))

    used = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    used = used.withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))))
    used = used.withColumn("key", F.xxhash64(F.lit(seed), "pass_no", "doc_id")).withColumn("slice", F.shiftrightunsigned("key", 52))
    in_slice = Window.partitionBy("source", "pass_no", "slice")
    sums = used.groupBy("source", "pass_no", "slice").agg(F.sum("tokens").alias("slice_tokens"))
    before = Window.partitionBy("source", "pass_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("of"), F.col("pass_no").alias("in_pass"), F.col("slice").alias("at"), F.coalesce(F.sum("slice_tokens").over(before), F.lit(0)).alias("before")
    )
    ordered = used.withColumn("within", F.sum("tokens").over(in_slice.orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    placed = ordered.join(
        sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("pass_no") == F.col("in_pass")) & (F.col("slice") == F.col("at"))
    ).withColumn("reached", F.col("pass_no") + (F.col("before") + F.col("within")) / F.col("source_tokens"))
    return placed.where(F.col("reached") <= F.col("passes") + 1e-9).select(
        "doc_id", "source", "tokens", "weight", "pass_no", (F.col("reached") / F.col("passes")).alias("position")
    )
