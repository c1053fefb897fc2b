"""Phrases whose words stand together more often than chance, by rolling hashes.

Every run of one to three words gets a Rabin-Karp fingerprint: the difference of two
prefix sums of a polynomial over the word hashes. Texts lie in blocks, and each block
sends its fingerprints, cut to slots of 32 bits, to parts that add them up. A phrase can
be frequent only where its slot is, so a part tells each block which slots to look at
again. There the words themselves are compared, runs that merely share a slot fall apart,
and only phrases that may be frequent ever become text.

The number of blocks and parts grows with the texts, so a slot stays as rarely shared.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.hashing import Words, batches, counted, mix, positions, run_hashes
from chaintally.llm.tables import read, stored

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is dropped where so many percent of its occurrences lie within one longer phrase.
COVERED_PERCENT = 50
BEST = 2000
BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z; marks and line breaks end a piece, tabs are spaces.
_TEXT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_MARKS = np.uint64((1 << 24) - 1)


class Runs:
    """The words of a batch of texts, and the fingerprints of their runs within pieces."""

    def __init__(self, raws: list[bytes], seeds: np.ndarray):
        self.words = Words([r.translate(_TEXT) for r in raws])
        self.piece = np.searchsorted(np.flatnonzero(self.words.buffer == 10), self.words.start)
        self.seeds = seeds

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``size`` words starts, and its fingerprint; runs of different languages differ."""
        start = np.arange(max(len(self.piece) - size + 1, 0))
        start = start[self.piece[start] == self.piece[start + size - 1]]
        return start, mix(run_hashes(self.words.hash, start, start + size) ^ self.seeds[self.words.doc[start]])


def _runs(table: pa.Table):
    seeds = table.column("seed").to_numpy().view(np.uint64)
    for first, raws in batches(table.column("text").to_pylist()):
        yield first, Runs(raws, seeds[first:first + len(raws)])


def _slots(value: np.ndarray, parts: int) -> np.ndarray:
    """A fingerprint's part and slot in one number."""
    return (value % np.uint64(parts)) << np.uint64(32) | value >> np.uint64(32)


def _slot_counts(parts: int, least: int):
    def run(table: pa.Table) -> pa.Table:
        found = [_slots(runs.of(size)[1], parts) for _, runs in _runs(table) for size in range(1, LONGEST + 1)]
        slot, n = counted(np.concatenate(found))
        part = slot >> np.uint64(32)
        edge = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        return pa.table({
            "part": part[edge].astype(np.int64), "block": pa.repeat(table.column("block")[0], len(edge)),
            "slots": pa.array([x.astype("<u4").tobytes() for x in np.split(slot, edge[1:])][:len(edge)], pa.binary()),
            # A slot that is frequent in one block is frequent, however often it occurs.
            "counts": pa.array([x.astype("<u4").tobytes() for x in np.split(np.minimum(n, least), edge[1:])][:len(edge)], pa.binary())})

    return run


def _frequent(least: int):
    """For every block the slots of one part that are frequent in all blocks together."""
    def run(table: pa.Table) -> pa.Table:
        slots = [np.frombuffer(x, "<u4") for x in table.column("slots").to_pylist()]
        counts = [np.frombuffer(x, "<u4") for x in table.column("counts").to_pylist()]
        slot, n = counted(np.concatenate(slots), np.concatenate(counts).astype(np.int64))
        often = slot[n >= least]
        return table.select(["block", "part"]).append_column("slots", pa.array([x[positions(x, often) >= 0].tobytes() for x in slots], pa.binary()))

    return run


def _phrase_counts(parts: int):
    """Counts of the phrases of a block that may be frequent, and of all its words (as the phrase of 0 words)."""
    def run(table: pa.Table, frequent: pa.Table) -> pa.Table:
        often = [np.frombuffer(x, "<u4").astype(np.uint64) | np.uint64(p << 32) for p, x in zip(frequent.column("part").to_pylist(), frequent.column("slots").to_pylist())]
        often = np.sort(np.concatenate(often or [np.zeros(0, np.uint64)]))
        marked = np.zeros(int(_MARKS) + 1, bool)
        marked[often & _MARKS] = True
        lang = table.column("lang").combine_chunks().dictionary_encode()
        names, lang = lang.dictionary.to_pylist(), lang.indices.to_numpy()
        number = defaultdict()
        number.default_factory = number.__len__  # words are numbered as they come
        found, total = [[] for _ in range(LONGEST)], np.zeros(len(names), np.int64)
        for first, runs in _runs(table):
            word = np.fromiter(map(number.__getitem__, runs.words.buffer.tobytes().split()), np.int32, len(runs.piece))
            of = lang[first + runs.words.doc]
            total += np.bincount(of, minlength=len(names))
            for size in range(1, LONGEST + 1):
                start, value = runs.of(size)
                slot = _slots(value, parts)
                known = np.flatnonzero(marked[slot & _MARKS])  # most others fall out here, at less cost
                known = known[positions(slot[known], often) >= 0]
                found[size - 1].append((value[known], of[start[known]], *(word[start[known] + k] for k in range(size))))
        words = list(number)
        out = [(names, [0] * len(names), [b""] * len(names), total)]
        for size, some in enumerate(found, 1):
            value, *told = map(np.concatenate, zip(*some))
            order = np.argsort(value)
            told = [x[order] for x in told]
            first = np.flatnonzero(np.any([np.diff(x, prepend=-1) != 0 for x in told], 0))
            of, *parted = (x[first].tolist() for x in told)
            texts = [words[i] for i in parted[0]] if size == 1 else [b" ".join([words[i] for i in run]) for run in zip(*parted)]
            out.append(([names[i] for i in of], [size] * len(first), texts, np.diff(np.append(first, len(order)))))
        lang, size, phrase, n = (chain.from_iterable(x) for x in zip(*out))
        return pa.table({"lang": pa.array(lang, pa.string()), "size": pa.array(size, pa.int32()), "phrase": pa.array(phrase, pa.binary()), "n": pa.array(n, pa.int64())})

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of all runs of up to `LONGEST` words that occur ``least`` times or more.

    The row of size 0 has the number of all words of its language.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    rows = rows.select("lang", "text", F.xxhash64("lang").alias("seed"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    slots = rows.groupBy("block").applyInArrow(_slot_counts(blocks, least), "part long, block long, slots binary, counts binary")
    frequent = slots.groupBy("part").applyInArrow(_frequent(least), "block long, part long, slots binary")
    found = rows.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(_phrase_counts(blocks), "lang string, size int, phrase binary, n long")
    counts = found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words of every language.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (null: ``und``). Words are lower-cased
    (A-Z) and end at spaces and tabs; no phrase reaches over a mark of ``.,;:!?`` or a
    line break. A phrase that occurs ``a`` times is cut in two, whose parts occur ``l`` and
    ``r`` times, where that makes its score, a million times a * a / (l * r), lowest. Phrases
    that mostly stand within one longer phrase are left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Ties go to
    the more frequent phrase, then by its bytes. Null texts are empty, repeated rows count each.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    part = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def text(words):
        return F.array_join(words, " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", text(F.slice("words", F.lit(1), F.col("cut"))).alias("left"), text(F.slice("words", F.col("cut") + 1, F.lit(LONGEST))).alias("right"))
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    inner = [F.when((F.col("size") > size) & (F.col("size") > at + size - 2), text(F.slice("words", at, size)))
             for size in range(2, LONGEST) for at in range(1, LONGEST - size + 2)]
    within = phrases.where("size > 2").select("lang", F.explode(F.array_compact(F.array(*inner))).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = scored.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").select("lang", "n")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, folder: str) -> DataFrame:
    """The 2000 best phrases of every language of the documents."""
    return collocations(read(spark, folder, "documents").select("doc_id", "text", "lang"))
