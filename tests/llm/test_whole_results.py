"""Whole results of the classifier, the mix and the near copies against plain versions, on made-up texts."""

import itertools
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chaintally.llm import mixing, near_copies, quality


def test_quality_never_learns_from_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = {r.doc_id: r for r in quality.document_quality(spark, base).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for i, r in found.items())
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    judged = [(found[r.doc_id].score, r.quality) for r in labels.collect() if r.doc_id in found and found[r.doc_id].held_out]
    good, bad = ([s for s, q in judged if q == k] for k in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad)) > 0.95

    turned = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.symlink(os.path.join(base, "documents.parquet"), os.path.join(turned, "documents.parquet"))
    labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(os.path.join(turned, "labels.parquet"))
    assert {r.doc_id: r.score for r in quality.document_quality(spark, turned).collect()} == {i: r.score for i, r in found.items()}


def shared_out(sizes):
    """Targets by sharing again and again: who is above the limit keeps it, the others share the rest by weight."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        target |= over or share
        free -= set(over or share)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 500, "é": 1, "Z": 0}, {"a": 1, "b": 2, "c": 3000, "d": 4}, {None: 7}, {"a": 0, "b": 0}])
def test_targets_by_repeated_sharing(spark, sizes):
    found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = shared_out(sizes)
    assert len(found) == len(sizes) and all(r.target == pytest.approx(want[r.source]) for r in found)


def test_long_texts_fill_a_large_budget_as_well_as_any_choice():
    dice = np.random.default_rng(5)
    for _ in range(5):
        lengths = np.unique(dice.integers(1, 20_000, 40))
        counts = dice.integers(1, 4, len(lengths))
        reach = 1
        for length in np.repeat(lengths, counts).tolist():
            reach |= reach << length
        budget = int((lengths * counts).sum() * 0.6)
        assert budget > mixing.EXACT_WORDS
        best = (reach & (1 << budget + 1) - 1).bit_length() - 1
        assert int((lengths * mixing.fill(lengths, counts, budget)).sum()) == best


def test_near_copies_are_all_pairs_at_the_limit(spark):
    dice = random.Random(3)
    texts = []
    for _ in range(40):  # families whose members differ in one stretch, so that likeness lies around the limit
        base = [f"w{dice.randrange(3000)}" for _ in range(dice.randrange(40, 200))]
        for _ in range(4):
            at, length = dice.randrange(len(base)), dice.randrange(1, len(base) // 14 + 2)
            texts.append(" ".join(base[:at] + [f"x{dice.randrange(3000)}" for _ in range(length)] + base[at + length:]))
    texts += ["a b a b " * 30, "a b a b " * 28, "a b a b " * 15]  # runs count as often as they come
    runs = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if runs[a] & runs[b] and (runs[a] & runs[b]).total() >= 0.8 * (runs[a] | runs[b]).total():
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 20 < sum(g != i for i, g in enumerate(group)) < 120
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.group_id for r in found} == dict(enumerate(group))
