"""Mixing sources to target weights by choosing documents whose words fill a budget.

Only counts of documents by exact length are looked at to decide how many of each
length a source gives: all of them as often as the budget allows, then a fair share
of every length, then a subset-sum over lengths for what is left. Which documents of
a length are taken follows from a seeded hash, so the same input gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.tables import read

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Documents of one source and length are told apart in so many parts, to split large groups.
PARTS = 1024
#: The subset sum is solved exactly up to so many words.
EXACT_WORDS = 1 << 16


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``target`` words for every row of ``source``, ``source_size``.

    The weights go round the sources in code-point order, null last, and share all
    words. No target exceeds ``most`` times its source; what others would have had is
    shared by weight among the rest, which comes to one level that every uncapped
    source reaches per unit of weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    capped = weighed.withColumns({"cap": F.col("source_size") * F.lit(float(most)), "full_at": F.col("source_size") * F.lit(float(most)) / F.col("weight")})
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    reached = capped.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
    return reached.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come near to ``budget`` from below.

    ``budget`` is at most the words of all documents.
    """
    words = int((lengths * counts).sum())
    if budget <= 0 or not words:
        return np.zeros(len(lengths), np.int64)
    share = counts * (budget / words)
    taken = np.minimum(np.floor(share).astype(np.int64), counts)
    rest = budget - int((lengths * taken).sum())
    order = np.argsort(taken - share, kind="stable")  # those that rounding cost most come first
    for i in order:
        if rest <= EXACT_WORDS:
            break
        if taken[i] < counts[i] and 0 < lengths[i] <= rest:
            taken[i] += 1
            rest -= int(lengths[i])

    # Sums that can be reached are bits of a number; each step allows more of one length.
    reach, mask, steps = 1, (1 << rest + 1) - 1, []
    for i in order:
        left, some = int(min(counts[i] - taken[i], rest // max(int(lengths[i]), 1))), 1
        while lengths[i] and left > 0 and not reach >> rest & 1:
            some = min(some, left)
            more = (reach | reach << some * int(lengths[i])) & mask
            if more != reach:
                steps.append((i, some, reach))
                reach = more
            left -= some
            some *= 2
    at = reach.bit_length() - 1
    for i, some, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += some
            at -= some * int(lengths[i])
    return taken


def nearest(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """As `fill`, but above the budget where leaving documents out comes nearer to it than adding them."""
    below = fill(lengths, counts, budget)
    short = budget - int((lengths * below).sum())
    if short <= 0:
        return below
    above = counts - fill(lengths, counts, int((lengths * counts).sum()) - budget)
    return above if int((lengths * above).sum()) - budget < short else below


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    lengths, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    words, budget = int((lengths * counts).sum()), round(group["target"].iloc[0])
    copies = min(budget // words, MOST_COPIES) if words else 0
    more = nearest(lengths, counts, budget - copies * words) if copies < MOST_COPIES else 0
    return group.assign(copies=copies, more=more)[["key", "size", "source_size", "target", "copies", "more"]]


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns a struct ``row`` with all
    its columns, ``size`` (words), ``source_size``, ``target`` and ``copies``, from 0 to
    `MOST_COPIES`. A null source is a source of its own; documents without words add
    nothing and are taken as the rest of their source is.
    """
    pick = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source",
                       F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
                       word_count("text").alias("size"), pick.alias("pick"), F.pmod(F.shiftrightunsigned(pick, 32), F.lit(PARTS)).alias("part"))
    parts = rows.groupBy("key", "source", "size", "part").agg(F.count("*").alias("n"))
    wanted = targets(parts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))
    wanted = wanted.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"), "source_size", "target")
    plan = (parts.groupBy("key", "size").agg(F.sum("n").alias("n")).join(wanted, "key").groupBy("key")
            .applyInPandas(_plan, "key string, size long, source_size long, target double, copies long, more long"))

    earlier = F.sum("n").over(Window.partitionBy("key", "size").orderBy("part")) - F.col("n")
    shares = parts.select("key", "size", "part", "n", earlier.alias("earlier")).join(plan, ["key", "size"]).drop("n")
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("pick"))
    return rows.join(shares, ["key", "size", "part"]).select(
        "row", "size", "source_size", "target",
        (F.col("copies") + (F.col("earlier") + rank <= F.col("more")).cast("long")).alias("copies"))


def document_mix(spark, folder: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    return mix(docs).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
