"""Scoring texts with a class-based bigram model.

Words are put into classes by exchange clustering: a word moves to the class in
which the training text becomes likeliest, until no move helps. A token then has
the probability of its class after the previous token's class, times the word's
share of its class. Part of every class is set aside for words never seen in
training, in proportion to its words seen once; all unseen words count as one type.

The classes are found in two steps. First each word that makes up at least ``1 /
MAX_WORDS`` of the training tokens moves on its own, and all rarer words in groups of equal
endings: their pair counts fit one matrix at any corpus size. Then every rarer word seen
in training leaves its group for the class that makes its own occurrences likeliest, judged by the classes
that the first step gave its neighbours. The counts of words and of their neighbours'
classes stay distributed, and so do the classes themselves: each block of texts gets
those of its own words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.hashing import Words, batches, counted, positions
from chaintally.llm.tables import read, stored

MAX_WORDS = 1000
ENDINGS = 512
CLASSES = 40
PASSES = 12
BLOCK_BYTES = 16 << 20

#: Stands for the end of a text among the word hashes.
END = np.uint64(0xE0D0E0D0E0D0E0D1)
#: Stands for the class of words that training never saw.
UNSEEN = CLASSES
#: A word's hash without its last bits leaves room for the class of a neighbour.
_LOW_BITS = np.uint64(7)


@dataclass
class Seeds:
    """Classes of the words that move first, and how often each class follows another."""

    tokens: int
    types: int
    words: np.ndarray  # sorted hashes of the words that move on their own
    unit_class: np.ndarray  # class of each of those words, then of each ending
    pairs: np.ndarray


def endings(words: Words) -> np.ndarray:
    """The group of each word by its last three bytes."""
    code = np.zeros(len(words.start), np.int64)
    for back in (1, 2, 3):
        at = words.end - back
        code = code * 257 + np.where(at >= words.start, words.buffer[np.maximum(at, 0)].astype(np.int64) + 1, 0)
    return (code * 40503 >> 7) % ENDINGS


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes, endings and texts in order, with one end token after every text."""
    at = np.cumsum(words.per_text)
    return (np.insert(words.hash, at, END), np.insert(endings(words), at, 0),
            np.insert(words.doc, at, np.arange(words.count)))


def units(tokens: np.ndarray, ends: np.ndarray, own: np.ndarray) -> np.ndarray:
    at = positions(tokens, own)
    return np.where(at >= 0, at, len(own) + ends)


def _word_counts(table: pa.Table) -> pa.Table:
    """Distinct words of one block with their training counts; 0 for words of held-out texts alone."""
    train = ~np.array(table.column("held_out").to_numpy(), bool)
    hashes, ends, counts = [], [], []
    for first, raws in batches(table.column("text").to_pylist()):
        token, ending, text = with_ends(Words(raws))
        word, n = counted(token, train[first + text].astype(np.int64))
        at = np.argsort(token, kind="stable")
        hashes.append(word)
        ends.append(ending[at][np.searchsorted(token[at], word)])
        counts.append(n)
    token, ending = np.concatenate(hashes), np.concatenate(ends)
    order = np.argsort(token)
    word, first = np.unique(token[order], return_index=True)
    n = np.add.reduceat(np.concatenate(counts)[order], first)
    return pa.table({"block": pa.repeat(table.column("block")[0], len(word)), "word": word.view(np.int64),
                     "ending": ending[order][first].astype(np.int32), "n": n})


def _pair_counts(own: np.ndarray):
    size = len(own) + ENDINGS

    def run(parts):
        total = np.zeros(size * size, np.int64)
        for part in parts:
            for _, raws in batches(part.column("text").to_pylist()):
                token, ending, text = with_ends(Words(raws))
                unit = units(token, ending, own)
                before = np.concatenate((unit[-1:], unit[:-1]))  # a text starts after the end of another
                pair, n = counted(before * size + unit)
                total[pair] += n
        pair = np.flatnonzero(total)
        for k in range(0, len(pair), 100_000):
            some = pair[k:k + 100_000]
            yield pa.RecordBatch.from_pydict({"pair": some, "n": total[some]})

    return run


def exchange(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """Classes of units from their pair counts, by moving one unit at a time to its best class.

    The likelihood of a class bigram model depends on the class pair counts and
    the class sizes alone, so a move is judged by the rows and columns it changes.
    """
    size = len(pairs)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight, kind="stable")
    of = np.empty(size, np.int64)
    of[order] = np.arange(size) % classes
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    after, before = pairs @ member, pairs.T @ member  # of each unit: counts by the next and by the previous class
    joint = member.T @ after

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-9))

    for _ in range(passes):
        moved = 0
        for u in order:
            if not weight[u]:
                continue
            old, own = of[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= own
            into[old] -= own
            joint[old] -= out
            joint[:, old] -= into
            joint[old, old] -= own
            kept = f(joint)
            gain = (f(joint + out) - kept).sum(1) + (f(joint + into[:, None]) - kept).sum(0)
            d = np.diagonal(joint)
            gain += f(d + out + into + own) - f(d + out) - f(d + into) + f(d)
            left, right = joint.sum(1) + into, joint.sum(0) + out  # the other end of each pair stays in its class
            gain -= f(left + out.sum() + own) - f(left) + f(right + into.sum() + own) - f(right)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            joint[new] += out
            joint[:, new] += into
            joint[new, new] += own
            if new != old:
                of[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
                moved += 1
        if not moved:
            break
    return of


def find_seeds(docs: DataFrame, counts: DataFrame) -> Seeds:
    """Classes of frequent words and of endings in the rows of ``docs`` that aren't held out; ``counts`` as `word_table` returns it."""
    first = counts.where("first and total > 0")
    tokens, types = first.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    end = int(END.view(np.int64))
    large = first.where((F.col("total") * MAX_WORDS >= tokens) | (F.col("word") == end)).select("word").toArrow()
    own = np.sort(large.column("word").to_numpy().view(np.uint64))
    size = len(own) + ENDINGS
    pairs = np.zeros((size, size))
    found = (docs.where(~F.col("held_out")).select("text").mapInArrow(_pair_counts(own), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs.flat[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    of = exchange(pairs)
    member = np.zeros((size, CLASSES))
    member[np.arange(size), of] = 1
    return Seeds(tokens, types, own, of, member.T @ pairs @ member)


def following(pairs: np.ndarray) -> np.ndarray:
    """P(class | previous class) from the counts of class pairs."""
    return (pairs + 0.5) / (pairs.sum(1, keepdims=True) + 0.5 * CLASSES)


def _neighbours(seeds: Seeds, parts: int):
    """How often each word has a neighbour of each class before it (0 to `CLASSES` - 1) and after it (from `CLASSES` on)."""
    def run(tables):
        for table in tables:
            seen = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for _, raws in batches(table.column("text").to_pylist()):
                token, ending, _ = with_ends(Words(raws))
                of = seeds.unit_class[units(token, ending, seeds.words)].astype(np.uint64)
                word = token >> _LOW_BITS << _LOW_BITS
                seen.append(counted(np.concatenate((word | np.roll(of, 1), word | np.roll(of, -1) + np.uint64(CLASSES)))))
            value, n = counted(*(np.concatenate(x) for x in zip(*seen)))
            part = (value >> _LOW_BITS) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            value, n, part = value[order], n[order], part[order]
            edge = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            values, counts = (np.split(x, edge[1:])[:len(edge)] for x in (value, n.astype("<u4")))
            yield pa.RecordBatch.from_pydict({"part": part[edge].astype(np.int64), "seen": pa.array([x.tobytes() for x in values], pa.binary()),
                                              "counts": pa.array([x.tobytes() for x in counts], pa.binary())})

    return run


def best_classes(counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The likeliest class of words, given how often each has neighbours of every class before and after it."""
    chance, own = np.log(following(pairs)), counts[:, :CLASSES].sum(1, keepdims=True)
    return (counts @ np.concatenate((chance, chance.T)) - own * np.log(pairs.sum(0) + own)).argmax(1)


def _word_classes(seeds: Seeds):
    """The class of every word; those that have moved on their own keep theirs."""
    def run(table: pa.Table) -> pa.Table:
        value, n = counted(np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("seen").to_pylist()]),
                           np.concatenate([np.frombuffer(x, "<u4") for x in table.column("counts").to_pylist()]).astype(np.int64))
        word = value >> _LOW_BITS
        first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
        at = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
        found = [np.zeros(0, np.int64)]
        for low in range(0, len(first), 50_000):
            some = (at >= low) & (at < low + 50_000)
            full = np.zeros((min(50_000, len(first) - low), 2 * CLASSES))
            full[at[some] - low, (value[some] & np.uint64(127)).astype(np.int64)] = n[some]
            found.append(best_classes(full, seeds.pairs))
        own = positions(word[first], seeds.words >> _LOW_BITS)
        of = np.where(own >= 0, seeds.unit_class[own], np.concatenate(found))
        return pa.table({"stem": word[first].view(np.int64), "class": of.astype(np.int32)})

    return run


def with_classes(counts: DataFrame, docs: DataFrame, seeds: Seeds, parts: int) -> DataFrame:
    """``counts`` with the class of every word seen in training; others have none."""
    classes = (docs.where(~F.col("held_out")).select("text").mapInArrow(_neighbours(seeds, parts), "part long, seen binary, counts binary")
               .groupBy("part").applyInArrow(_word_classes(seeds), "stem long, class int"))
    stem = F.shiftrightunsigned("word", int(_LOW_BITS))
    return stored(counts.withColumn("stem", stem).join(classes, "stem", "left").select("block", "word", "total", "first", "class"), "word-classes")


def word_table(blocks: DataFrame) -> DataFrame:
    """Per block and distinct word: its count over all training rows (``total``); ``first`` marks one row a word."""
    found = blocks.groupBy("block").applyInArrow(_word_counts, "block long, word long, ending int, n long")
    same = Window.partitionBy("word")
    return stored(found.select(
        "block", "word", "ending", F.sum("n").over(same).alias("total"),
        (F.row_number().over(same.orderBy("block")) == 1).alias("first")), "word-counts")


def _classed(seeds: Seeds):
    """Every text as the classes of its tokens, with what its score owes to single words."""
    per_text = ("n_tokens", "n_known", "base_score", "shares")

    def run(table: pa.Table, words: pa.Table) -> pa.Table:
        known = words.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, total, of = known[order], words.column("total").to_numpy()[order], words.column("class").fill_null(UNSEEN).to_numpy()[order]
        out, classes = {c: [np.zeros(0)] for c in per_text}, []
        for _, raws in batches(table.column("text").to_pylist()):
            token, _, text = with_ends(Words(raws))
            at = np.searchsorted(known, token)
            n = total[at]
            base = np.log10((n + 0.1) / (seeds.tokens + 0.1 * (seeds.types + 1)))
            for name, value in (("n_tokens", None), ("n_known", n > 0), ("base_score", base), ("shares", np.log10(np.maximum(n, 1)))):
                out[name].append(np.bincount(text, value, minlength=len(raws)))
            ends = np.cumsum(out["n_tokens"][-1]).astype(np.int64).tolist()
            raw = np.where(n > 0, of[at], UNSEEN).astype(np.uint8).tobytes()
            classes += [raw[a:b] for a, b in zip([0, *ends], ends)]
        return pa.table({"row": table.column("row"), "classes": pa.array(classes, pa.binary()), **{c: np.concatenate(x).astype(float) for c, x in out.items()}})

    return run


def _moves(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, previous class and class of every token; a text starts after the end of another."""
    texts = part.column("classes").to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    of = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    before, ends = np.roll(of, 1), np.cumsum(sizes)
    before[ends - sizes] = of[ends - 1]  # every text has an end
    return np.repeat(np.arange(len(texts)), sizes), before, of


def _class_pairs(parts):
    total = np.zeros((UNSEEN + 1) ** 2, np.int64)
    for part in parts:
        if part.num_rows:
            _, before, of = _moves(part)
            total += np.bincount(before * (UNSEEN + 1) + of, minlength=len(total))
    pair = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})


def _scorer(chances: np.ndarray):
    def run(parts):
        for part in parts:
            score = part.column("shares").to_numpy()
            if part.num_rows:
                text, before, of = _moves(part)
                score = score + np.bincount(text, chances[before, of], minlength=part.num_rows)
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in ("row", "n_tokens", "n_known", "base_score")} | {"score": score})

    return run


def chance_table(pairs: np.ndarray, once: np.ndarray) -> np.ndarray:
    """log10 of what a token's class and the one before it add to its chance; `UNSEEN` stands for unseen words.

    ``pairs`` counts the class pairs in training, ``once`` the words of each class that occur once.
    """
    held, next_ = pairs.sum(0), following(pairs)
    next_ = np.concatenate((next_, ((once + 0.5) / (once + 0.5).sum())[None] @ next_))  # an unseen word is most like those seen once
    unseen = (np.minimum(once, held) + 0.5) / (held + 1)
    return np.column_stack((np.log10(next_) + np.log10((1 - unseen) / np.maximum(held, 1)), np.log10(next_ @ unseen)))


def class_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a class bigram model of the rows that aren't held out.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (an add-0.1 unigram model, for comparison)
    and ``score``. A null text is an empty one: its end is its only token. Repeated
    rows each count and each return. Without training rows every score is 0.
    """
    rows = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    blocks = rows.select(F.struct("doc_id", "held_out").alias("row"), "held_out", "text",
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-size // BLOCK_BYTES))).alias("block"))
    counts = word_table(blocks)
    seeds = find_seeds(rows, counts)
    words = with_classes(counts, rows, seeds, -(-size // BLOCK_BYTES))
    row_type = blocks.schema["row"].dataType.simpleString()
    numbers = "n_tokens double, n_known double, base_score double"
    classed = stored(blocks.groupBy("block").cogroup(words.select("block", "word", "total", "class").groupBy("block")).applyInArrow(
        _classed(seeds), f"row {row_type}, classes binary, {numbers}, shares double"), "classed-texts")

    pairs, once = np.zeros((UNSEEN + 1) ** 2), np.zeros(CLASSES)
    found = classed.where("not row.held_out").select("classes").mapInArrow(_class_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    single = words.where("first and total = 1").groupBy("class").count().toArrow()
    once[single.column("class").to_numpy()] = single.column("count").to_numpy()
    chances = chance_table(pairs.reshape(UNSEEN + 1, -1)[:CLASSES, :CLASSES], once)
    scored = classed.mapInArrow(_scorer(chances), f"row {row_type}, {numbers}, score double")
    score = F.col("score") if seeds.tokens else F.lit(0.0)
    return scored.select("row.*", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
                         F.lit(seeds.tokens).cast("long").alias("train_tokens"), "base_score", score.alias("score"))


def fold(column: str, parts: int) -> Column:
    """A stable part number, 0 to ``parts - 1``, from the text of an id (null: as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % parts


def document_scores(spark, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them by id is held out of the training."""
    return class_model_scores(read(spark, folder, "documents"), fold("doc_id", 10) == 0)
