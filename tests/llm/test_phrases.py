"""Collocations against plain counting; the texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pyarrow as pa

from chaintally.llm import phrases


def plain(rows, least, best):
    count, total = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        total[lang] += 0
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = collections.defaultdict(list)
    for (lang, *words), a in count.items():
        if len(words) < 2 or a < least:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = count[lang, *words[:k]], count[lang, *words[k:]]
            cuts.append((10**6 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        longer = [n for (other, *more), n in count.items() if other == lang and n >= least and len(more) == 3 and len(words) == 2 and words in (more[:2], more[1:])]
        if not any(100 * n >= 50 * a for n in longer):
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, some in found.items() for i, (s, a, p, l, r) in enumerate(sorted(some)[:best])}


def test_phrases_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 5000)
    r = random.Random(2)
    some = ["New York", "new york", "the", "of", "the river of gold", "a\tb", "é", "x.y", "Stone,", "zig zag zug", "!", "\n", "\x1f", "go  on"]
    rows = [(i, " ".join(r.choice(some) for _ in range(r.randrange(60))), r.choice(["en", "fr", None, "und"])) for i in range(400)]
    rows += [(500, None, "en"), (501, "", None), (502, "only", "de"), (503, "w" * 50_000 + " end" * 3000, "en"), (None, "new york " * 30, "en"), (None, "new york " * 30, "en")]
    docs = spark.createDataFrame([(*x, "p", 3) for x in rows], "doc_id long, text string, lang string, phrase string, n int")
    for best in (2000, 7):
        found = phrases.collocations(docs, best=best).collect()
        assert {tuple(x) for x in found} == plain(rows, 10, best) and len(found) == len({tuple(x) for x in found})
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_in_one_slot_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_slots", lambda value, parts: value % np.uint64(2))
    found = phrases._phrase_counts(1)
    table = pa.table({"text": ["red fox. blue fox. red fox"], "lang": ["en"], "seed": pa.array([5], pa.int64())})
    frequent = pa.table({"part": pa.array([0], pa.int64()), "slots": pa.array([np.array([0, 1], "<u4").tobytes()], pa.binary())})
    got = {(x["size"], x["phrase"]): x["n"] for x in found(table, frequent).to_pylist()}
    assert got == {(0, b""): 6, (1, b"red"): 2, (1, b"fox"): 3, (1, b"blue"): 1, (2, b"red fox"): 2, (2, b"blue fox"): 1}


def test_scores_beyond_64_bits(spark, monkeypatch):
    a, l, r = 4 * 10**9, 5 * 10**9, 7 * 10**9
    counts = spark.createDataFrame([("en", 0, "", 10**12), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)], "lang string, size int, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: counts)
    assert tuple(phrases.collocations(None).first()) == ("en", 1, "x y", a, l, r, 10**12, 10**6 * a * a // (l * r))
