"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, then
normalised: 1 keeps the shares, 0 makes all sources equal.  The exponent is found by
bisection.  The weights are then realised by passes over each source: whole passes first, and
in the last pass blocks of documents in a new order until the source's budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.llm.storage import settle

DOCS_PER_BLOCK = 5000
#: Exponents tried at once; each round narrows the interval sixteenfold, as four bisections would.
STEPS, ROUNDS = 16, 6


def count_tokens(text: Column) -> Column:
    """Words parted by ASCII white space, and one for the end of the document."""
    return (F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def fit_exponent(sources: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None) -> float:
    """The exponent for ``sources`` (``source, tokens``) that just meets the given limit.

    With ``max_repeats`` it is the smallest exponent at which no source repeats more often,
    once every document is used; with ``min_entropy`` the largest at which the weights'
    entropy reaches that share of its maximum.  Both grow more even as the exponent falls.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    shares = sources.select((F.col("tokens") / F.sum("tokens").over(Window.partitionBy())).alias("p"))
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        measured = []
        for t in tried:
            if max_repeats is not None:
                measured.append(F.max(F.pow("p", F.lit(t - 1))) / F.min(F.pow("p", F.lit(t - 1))))
            else:
                total = F.sum(F.pow("p", F.lit(t)))
                entropy = F.log(total) - t * F.sum(F.pow("p", F.lit(t)) * F.log("p")) / total
                measured.append(F.coalesce(F.try_divide(entropy, F.log(F.count("p").cast("double"))), F.lit(1.0)))
        values = [x if x is not None else 1.0 for x in shares.agg(*measured).first()]
        if max_repeats is not None:
            fits = next((i for i, x in enumerate(values) if x <= max_repeats), STEPS)
            low, high = tried[max(0, fits - 1)], tried[fits]
        else:
            fits = next((i for i in range(STEPS, -1, -1) if values[i] >= min_entropy), 0)
            low, high = tried[fits], tried[min(STEPS, fits + 1)]
        if low == high:
            break
    return high if max_repeats is not None else low


def mix(docs: DataFrame, keep: list[str] | None = None, max_repeats: float | None = 2.0,
        min_entropy: float | None = None, budget: int | None = None, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", tokens_col: str | None = None) -> DataFrame:
    """One row for each use of a document in the mixture.

    Returns the columns ``keep`` (all by default) inside ``doc``, with ``n_tokens``, the
    source's ``weight``, the ``pass`` over the source from 0, and ``place`` from 0 to 1:
    ordered by it, the sources run side by side in the proportions of their weights.  Without
    ``budget`` the mixture is the smallest one that uses every document; with it, it has
    about that many tokens, and sources may be cut.  Null is a source of its own, and empty
    texts count one token.  ``tokens_col`` holds each document's number of tokens, such as
    ``n_tokens`` of its token file; without it, words are counted instead.
    """
    blocks = max(1, -(-docs.count() // DOCS_PER_BLOCK))
    tokens = count_tokens(F.col(text_col))
    if tokens_col is not None:
        tokens = F.greatest(F.col(tokens_col).cast("long"), F.lit(1))
    order = F.xxhash64(F.col(id_col), F.length(F.col(text_col)))
    rows = docs.select(
        F.struct(*(keep or docs.columns)).alias("doc"), tokens.alias("n_tokens"), order.alias("order"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.pmod(order, F.lit(blocks)).alias("block"))
    sizes = settle(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    totals = settle(sizes.groupBy("source").agg(F.sum("tokens").alias("total")), "sources")
    exponent = fit_exponent(totals.select("source", F.col("total").alias("tokens")), max_repeats, min_entropy)
    everything = Window.partitionBy()  # one row per source
    power = F.pow(F.col("total").cast("double"), F.lit(exponent))
    weighted = totals.select("source", "total", (power / F.sum(power).over(everything)).alias("weight"))
    whole = F.lit(budget) if budget is not None else F.max(F.col("total") / F.col("weight")).over(everything)
    plan = weighted.withColumn("wanted", F.ceil(F.col("weight") * whole - 0.5)).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("wanted") / F.col("total")) - 1, F.lit(0))
                                     .cast("int"))))
    # Every pass takes the source's blocks in an order of its own.
    shuffled = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass"), "block")
    starts = (sizes.join(plan, "source")
              .withColumn("block_start", F.sum("tokens").over(shuffled) - F.col("tokens")
                          + F.col("pass") * F.col("total"))
              .where("block_start < wanted")
              .select("source", "block", "pass", "block_start", "weight", "wanted"))
    inside = Window.partitionBy("source", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    start = F.col("block_start") + F.col("inside")
    return (placed.join(starts, ["source", "block"]).where(start < F.col("wanted"))
            .select("doc", "n_tokens", "weight", "pass", (start / F.col("wanted")).alias("place")))
