"""A text quality classifier: an additive model of lookup tables over text features.

Every feature is cut into bins; every bin adds a learnt number to the score, and so
does every cell of a few feature pairs. The tables are sums of shallow trees, boosted
in turn over the features with a small step, so that no feature is favoured for its
place. Scoring a text is one table lookup per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.hashing import Words, batches
from chaintally.llm.tables import read
from chaintally.llm.class_lm import fold

#: At most so many labelled texts are learnt from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 24
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 300
STEP = 0.08
THRESHOLD = 0.7

FEATURES = ("letters", "upper", "digits", "spaces", "common_marks", "other_marks", "beyond_ascii", "newlines",
            "words", "word_length", "repeated_next", "repeated_second", "distinct_words", "shouted_ends", "marked_ends", "long_words")

_KIND = np.full(256, 5, np.int64)  # other marks
_KIND[[*range(97, 123)]] = 0
_KIND[[*range(65, 91)]] = 1
_KIND[[*range(48, 58)]] = 2
_KIND[[9, 11, 12, 13, 32]] = 3
_KIND[list(b".,;:'\"()-?")] = 4
_KIND[128:] = 6
_KIND[10] = 7


def _features(raws: list[bytes]) -> np.ndarray:
    """One row of `FEATURES` per text; shares are 0 where there is nothing to divide by."""
    words = Words(raws)
    n = words.count
    cased = np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)
    text = np.repeat(np.arange(n), words.text_end - words.text_start + 1)
    kinds = np.bincount(text * 8 + _KIND[cased], minlength=8 * n).reshape(n, 8).astype(float)
    kinds[:, 7] -= 1  # the newline that parts the texts
    size = np.maximum(words.text_end - words.text_start, 1)
    count = words.per_text
    some = np.maximum(count, 1)

    def per_word(value: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc, value, minlength=n) / some

    def same(gap: int) -> np.ndarray:
        out = np.zeros(len(words.hash), bool)
        out[gap:] = (words.hash[gap:] == words.hash[:-gap]) & (words.doc[gap:] == words.doc[:-gap])
        return out

    key = np.sort((words.doc.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
    distinct = np.bincount((key[np.concatenate(([True], key[1:] != key[:-1]))[:len(key)]] >> np.uint64(40)).astype(np.int64), minlength=n)
    last = cased[words.end - 1]
    length = words.end - words.start
    return np.column_stack((
        kinds[:, 0] / size, kinds[:, 1] / size, kinds[:, 2] / size, kinds[:, 3] / size, kinds[:, 4] / size, kinds[:, 5] / size,
        kinds[:, 6] / size, kinds[:, 7] / size, np.log1p(count), per_word(length), per_word(same(1)), per_word(same(2)),
        distinct / np.sqrt(some), per_word(last == 33), per_word(_KIND[last] == 5), per_word(length > 20)))


def features(texts: list[str | None]) -> np.ndarray:
    found = [_features(raws) for _, raws in batches(texts)]
    return np.concatenate(found) if found else np.zeros((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]
    start: float
    tables: np.ndarray  # feature, bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, coarse bin of one, coarse bin of the other

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        bins = self.bins(x)
        total = self.start + self.tables[np.arange(len(self.cuts)), bins].sum(1)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the best tree of this depth over ordered bins."""
    flat = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if not depth or len(gradient) < 2:
        return flat
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g * _leaf(g, w) + (gradient.sum() - g) * _leaf(gradient.sum() - g, weight.sum() - w)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= gradient.sum() * flat[0] + 1e-9:
        return flat
    return np.concatenate((_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values per cell of the best cross of one cut in each direction, and its gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for x in (g, w):
        low, right, down, all_ = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1], x[-1, -1]
        parts.append(np.stack((low, right - low, down - low, all_ - right - down + low)))
    gain = (parts[0] * _leaf(*parts)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaf = _leaf(parts[0][:, i, j], parts[1][:, i, j])
    rows, columns = np.arange(len(gradient)) > i, np.arange(gradient.shape[1]) > j
    return leaf[2 * rows[:, None] + columns[None]], float(gain[i, j])


def fit(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Boost the tables on rows of features with labels 0 and 1.

    With one label alone, or no rows, every text gets the share of label 1 (a half if none).
    """
    shares = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.unique(np.quantile(column, shares)) if len(x) else np.zeros(0) for column in x.T]
    share = (label.sum() + 1) / (len(label) + 2)
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not len(x) or label.min() == label.max():
        return model
    bins = model.bins(x)
    total = np.full(len(x), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(x.shape[1]):
            gradient, weight = slopes()
            step = STEP * _tree(np.bincount(bins[:, k], gradient, BINS), np.bincount(bins[:, k], weight, BINS))
            model.tables[k] += step
            total += step[bins[:, k]]

    coarse = _coarse(bins)
    cell = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(x.shape[1]), 2)}

    def pair(ab: tuple[int, int]) -> tuple[np.ndarray, float]:
        gradient, weight = slopes()
        return _pair_tree(*(np.bincount(cell[ab], v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in (gradient, weight)))

    model.pairs = sorted(cell, key=lambda ab: -pair(ab)[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 3):
        for k, ab in enumerate(model.pairs):
            step = STEP * pair(ab)[0]
            model.pair_tables[k] += step
            total += step.flat[cell[ab]]
    return model


def _feature_rows(parts):
    for part in parts:
        found = features(part.column("text").to_pylist())
        yield pa.RecordBatch.from_pydict({"label": part.column("label"), **{f: found[:, k] for k, f in enumerate(FEATURES)}})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from at most ``rows`` labelled texts (``labels``: ``doc_id``, ``label`` 0 or 1; nulls are passed over)."""
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
             .mapInArrow(_feature_rows, "label int, " + ", ".join(f"{f} double" for f in FEATURES)).toArrow())
    x = np.column_stack([found.column(f).to_numpy() for f in FEATURES])
    order = np.lexsort((found.column("label").to_numpy(), *x.T))  # the same sums whatever the order of rows
    return fit(x[order], found.column("label").to_numpy()[order].astype(float))


def _scorer(model: AdditiveModel):
    def run(parts):
        for part in parts:
            yield pa.RecordBatch.from_pydict({"row": part.column("row"), "score": model.score(features(part.column("text").to_pylist()))})

    return run


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, and ``score``: the probability that the text is good.

    A null text counts as an empty one, which gets a score like any other.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    return rows.mapInArrow(_scorer(model), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def held_out(column: str = "doc_id") -> Column:
    return fold(column, 4) == 2


def _trained(spark, folder: str, docs: DataFrame) -> AdditiveModel:
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return train(docs, labels)


def document_quality(spark, folder: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) of all documents; a quarter of the labels is never learnt."""
    docs = read(spark, folder, "documents")
    return quality_scores(docs.select("doc_id", "text"), _trained(spark, folder, docs)).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier takes for good, with their columns."""
    return quality_scores(docs, _trained(spark, folder, docs)).where(F.col("score") >= THRESHOLD).select("row.*")
