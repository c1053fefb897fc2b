"""Every corpus operator on small made-up rows, against plain Python versions.

The texts, addresses and numbers are invented for the tests.
"""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chaintally.llm import class_lm, fingerprints, lines, mixing, near_copies, packing, pii, quality, topk, warc
from chaintally.llm.tables import new_folder

WORDS = "the of a house tree river stone cloud under over green seven walks sings often never bridge lamp".split()


def prose(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", ",", "s"]) for _ in range(words))


def documents(spark, rows):
    """Documents with further columns that are named like the operators' own."""
    made = [(i, t, s, "x", 1, "y", 2) for i, t, s in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, row string, key int, band string, size int")


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty, blank and very long texts, exact and near copies, a repeated row and a repeated id."""
    base = prose(1, 300)
    near = base.replace("river", "lake", 3)
    rows = [(1, base, "a"), (2, base, "b"), (3, near, None), (4, None, "a"), (5, "", "a"), (6, " \n\t ", "b"), (7, "one", "c"),
            (8, prose(2, 30_000), "c"), (9, prose(3, 60), None), (9, prose(3, 60), None), (9, prose(4, 60), "a"), (None, prose(5, 80), "a"), (None, None, None)]
    return rows + [(100 + i, prose(100 + i, 40 + i), "abc"[i % 3]) for i in range(20)]


def words(text):
    return (text or "").encode().lower().split()


def test_class_scores_count_all_tokens_and_beat_single_word_odds(spark, odd_rows):
    found = class_lm.class_model_scores(documents(spark, odd_rows), class_lm.fold("doc_id", 10) == 0).collect()
    out = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _, _ in odd_rows}
    seen = collections.Counter(w for i, t, _ in odd_rows if not out[i] for w in [*words(t), 0])
    total, types = sum(seen.values()), len(seen)
    want = collections.Counter((i, out[i], len(words(t)) + 1, sum(seen[w] > 0 for w in [*words(t), 0]),
                                round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (types + 1))) for w in [*words(t), 0]), 4)) for i, t, _ in odd_rows)
    assert collections.Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == want
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert class_lm.class_model_scores(documents(spark, []), F.lit(False)).count() == 0


def test_exchange_finds_two_kinds_of_words():
    pairs = np.zeros((9, 9))  # words of either kind follow those of the other, some more often
    pairs[:4, 4:] = np.arange(20).reshape(4, 5) + 5
    pairs[4:, :4] = np.arange(20).reshape(5, 4) + 9
    of = class_lm.exchange(pairs, classes=2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_quality_on_texts_not_learnt_from(spark):
    shout = [(i, " ".join(w.upper() + "!!" for w in prose(i, 50).split()), "a") for i in range(0, 300, 3)]
    rows = shout + [(i, prose(i, 50), "a") for i in range(300) if i % 3]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, label int")
    docs = documents(spark, rows + [(1000, None, None), (1001, "", "a")])
    model = quality.train(docs, labels)
    found = {r.row.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert all((found[i] >= quality.THRESHOLD) == (i % 3 > 0) for i in range(150, 300))
    assert 0 <= found[1000] == found[1001] <= 1
    assert quality.fit(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((1, 3)))[0] == 0.5


def test_archives_read_in_small_ranges_give_all_pages_once(spark):
    magic = "\x1f\x8b\x08"
    rows = [(i, f"http://x.example/{i}", prose(i, 200 + i) + magic) for i in range(40)] + [(40, None, None), (41, "u", ""), (42, "u", "same" * 400), (43, "u", "same" * 400), (43, "u", "same" * 400), (44, "a\nb", "short"), (45, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(2), new_folder(spark, "archives"))
    want = collections.Counter((i, (t or "").encode() if i != 42 else b"", "revisit" if i == 42 else "response", 43 if i == 42 else None, len((t or "").encode())) for i, _, t in rows)
    for size in (700, 1 << 20):
        found = warc.read_archives(files, range_bytes=size).collect()
        assert all(r.intact for r in found)
        assert collections.Counter((r.page_id, bytes(r.payload), r.record_type, r.refers_to, r.payload_bytes) for r in found) == want


def test_top_k_equals_all_scores_sorted(spark):
    r = random.Random(3)
    rows = [(i, [r.randrange(-2, 3) * r.randrange(2) for _ in range(6)]) for i in range(120)] + [(200, None), (None, [1])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = topk.top_k(table.where("id % 20 = 0"), table, k=7).collect()
    good = [(i, v) for i, v in rows if i is not None and v is not None]
    want = set()
    for q, v in good:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)[:7]
            want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(x) for x in found} == want and len(found) == len(want)
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, odd_rows):
    found = mixing.mix(documents(spark, odd_rows)).collect()
    assert len(found) == len(odd_rows) and all(r.row["size"] == 2 and r["size"] == len(words(r.row.text)) for r in found)
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.row.source] += r["size"] * r.copies
        target[r.row.source] = r.target
        assert 0 <= r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    longest = {s: max(r["size"] for r in found if r.row.source == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 for s in target)
    assert sorted(map(str, mixing.mix(documents(spark, odd_rows)).collect())) == sorted(map(str, found))
    assert mixing.mix(documents(spark, [])).count() == 0


def test_fill_reaches_the_best_sum():
    lengths, counts = np.array([0, 4, 6, 10]), np.array([2, 3, 2, 1])
    sums = {4 * a + 6 * b + 10 * c for a in range(4) for b in range(3) for c in range(2)}
    for budget in range(33):
        taken = mixing.fill(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() >= max(s for s in sums if s <= budget) - 4


def test_packed_pieces_hold_every_token_without_gaps(spark, odd_rows):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = odd_rows + [(300, "a  b \n c　 d   e ", "a"), (301, " x\n \ny", "b"),
                       (302, "<|endoftext|>", "a"), (303, "one  <|endoftext|>  two<|endoftext|><|endoftext|>\n <|endoftext |> three", "a")]
    want = collections.Counter()
    for i, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, packing.CLOSING_ID]
        for piece, (start, length) in enumerate(packing.cut(len(ids), 1024)):
            want[i, piece, start, length, zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())] += 1
    found = packing.pack(documents(spark, rows)).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    filled = collections.defaultdict(list)
    for r in found:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 1024
    assert packing.pack(documents(spark, [])).count() == 0


def test_best_fit_closes_the_fullest():
    assert packing.best_fit([6, 5, 4, 5], most=10, open_sequences=1) == ([0, 1, 1, 2], [0, 0, 5, 0])


def test_fingerprints_change_only_where_the_text_does():
    text = prose(7, 600)
    mark, changed = fingerprints.fingerprint_of(text), fingerprints.fingerprint_of(text[:2000] + "something else" + text[2000:])
    assert fingerprints.shared_in_order(mark, mark) == 1 and fingerprints.fingerprint_of(None) == ""
    assert fingerprints.shared_in_order(mark, changed) > 0.9
    assert fingerprints.shared_in_order(mark, fingerprints.fingerprint_of(prose(8, 600))) < 0.3
    assert fingerprints.shared_in_order("", mark) == 0


def test_short_texts_are_like_their_edited_ones():
    for seed in range(40):
        text, other = prose(seed, 10), prose(seed + 100, 10)
        edited = text[:len(text) * 2 // 3] + other[:len(text) // 3]
        assert fingerprints.shared_in_order(fingerprints.fingerprint_of(text), fingerprints.fingerprint_of(edited)) > 0


def without_repeats(rows, least):
    """The same deletion by comparing the lines of all runs."""
    runs, first, gone = [], {}, collections.defaultdict(set)
    for i, text in rows:
        kept = [(n, x, len(x.split())) for n, x in enumerate(text.split("\n")) if x.split()]
        found = set()
        for at in range(len(kept)):
            for step in (1, -1):
                to, count = at, kept[at][2]
                while count < least and 0 <= to + step < len(kept):
                    to += step
                    count += kept[to][2]
                if count >= least:
                    found.add((min(at, to), max(at, to)))
        runs += [(tuple(x[1] for x in kept[a:b + 1]), (i, a), kept[a][0], kept[b][0]) for a, b in found]
    for run, place, _, _ in runs:
        first[run] = min(first.get(run, place), place)
    for run, place, a, b in runs:
        if place != first[run] and (place[0] != first[run][0] or place[1] >= first[run][1] + len(run)):
            gone[place[0]] |= set(range(a, b + 1))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in rows}


def test_repeated_line_runs_go(spark, odd_rows):
    r = random.Random(5)
    some = ["a b", "c", "d e f", "", "g h i j", " ", "k"]
    rows = [(i, "\n".join(r.choice(some) for _ in range(r.randrange(1, 14)))) for i in range(60)]
    found = lines.without_repeated_lines(documents(spark, [(i, t, "a") for i, t in rows]), least=6).collect()
    assert {x.doc_id: x.text for x in found} == without_repeats(rows, 6)
    whole = lines.without_repeated_lines(documents(spark, odd_rows))
    texts = {x.doc_id: x.text for x in whole.collect()}
    assert whole.count() == len(odd_rows) and texts[1] == odd_rows[0][1] and texts[2] == "" and texts[4] is None
    assert lines.without_repeated_lines(documents(spark, [])).count() == 0


def test_repeated_rows_lose_runs_of_several_lines(spark):
    passage = "\n".join(f"line {i} of the passage" for i in range(12))
    rows = [(1, f"first\n{passage}", "a"), (2, f"second\n{passage}\nend", "a"), (2, f"second\n{passage}\nend", "a")]
    found = lines.without_repeated_lines(documents(spark, rows)).collect()
    assert sorted((x.doc_id, x.text, x.lines_removed) for x in found) == [(1, rows[0][1], 0), (2, "second\nend", 12), (2, "second\nend", 12)]


def test_near_copies_are_grouped(spark, odd_rows):
    found = near_copies.near_copy_groups(documents(spark, odd_rows)).collect()
    groups = collections.defaultdict(set)
    for x in found:
        groups[x.group_id].add(x.row.doc_id)
    assert len(found) == len(odd_rows) and groups[1] == {1, 2, 3} and groups[4] == {None, 4, 5}
    assert groups[8] == {8} and all(groups[i] == {i} for i in range(100, 120))
    assert near_copies.near_copy_groups(documents(spark, [])).count() == 0


def test_pairs_in_a_crowd_of_one_template_are_found(spark):
    r = random.Random(11)

    def some(n):
        return [f"w{r.randrange(10**6)}" for _ in range(n)]

    # Any two pages are alike at 0.78, and those of a pair at 0.82.
    template, rows = some(304), []
    for pair in range(150):
        common = some(8)
        rows += [(2 * pair + k, " ".join(template + common + some(34)), "a") for k in range(2)]
    found = near_copies.near_copy_groups(documents(spark, rows)).collect()
    assert {x.row.doc_id: x.group_id for x in found} == {i: i // 2 * 2 for i in range(300)}


def test_signatures_agree_as_often_as_texts_are_alike():
    base = prose(1, 400).split()
    texts = [" ".join(base), " ".join(base[:300] + prose(2, 100).split())]
    made = near_copies.Words([t.encode() for t in texts])
    value, text = near_copies.occurrences(made)
    kept = near_copies.signatures(value, text, 2, coordinates=2000)
    assert (kept[0] == kept[1]).mean() == pytest.approx(near_copies.similarity(value[text == 0], value[text == 1]), abs=0.05)


def test_personal_data_is_found_where_plain_patterns_find_it(spark):
    def luhn(digits):
        return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    def digits(x):
        return re.sub("[^0-9]", "", x)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) < 256 for n in x.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15)}
    r = random.Random(9)
    parts = ["a@b.c", "x_y@d-e.f.g", "@", ".", "1.2.3.4", "300.1.1.1", "4111111111111111", "4111 1111-1111 1111", "+1 (234) 555-0100", " ", "é", "-", "7", "\n", "+", "DE89370400440532013000"]
    rows = [(i, "".join(r.choice(parts) for _ in range(r.randrange(12))), "a") for i in range(400)] + [(400, None, None), (401, "1" * 50_000 + "@a.b", "a"), (402, "a@" + "b." * 20_000 + "c", "a")]
    found = {x.row.doc_id: x for x in pii.personal_data(documents(spark, rows)).collect()}
    for i, text, _ in rows:
        want = [] if i == 401 else [(k, m.start(), m.end()) for k, (p, valid) in kinds.items() for m in re.finditer(p, text or "") if valid(m.group())]
        assert i == 401 or [(s.kind, s.start, s.end) for s in found[i].base] == want, text
    alone = pii.personal_data(documents(spark, [(1, "iban DE89370400440532013000 or DE89370400440532013001", "a")])).first()
    assert [s.kind for s in alone.more] == ["iban"]


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.count() > 0 and (name == "pack" or docs.columns == columns)


def test_rare_words_join_the_class_of_like_neighbours():
    pairs = np.full((class_lm.CLASSES, class_lm.CLASSES), 5.0)
    pairs[3, 7] = pairs[7, 3] = 900
    pairs[4, 9] = pairs[9, 4] = 900
    counts = np.zeros((2, 2 * class_lm.CLASSES))
    counts[0, [3, class_lm.CLASSES + 3]] = 2  # stands between words of class 3, like those of class 7
    counts[1, [4, class_lm.CLASSES + 4]] = 1
    assert class_lm.best_classes(counts, pairs).tolist() == [7, 9]


def test_rare_words_get_classes_by_context_not_by_spelling(spark):
    r = random.Random(12)
    rare = [[f"{k}{i}" for i in range(1500)] for k in ("ra", "ta")]  # both kinds have equal endings
    common = [[f"{k}{i}" for i in range(5)] for k in "xy"]
    rows = [(i, " ".join(r.choice((common if r.random() < 0.5 else rare)[i % 2]) for _ in range(100)), "a") for i in range(300)]
    found = class_lm.class_model_scores(documents(spark, rows), F.col("doc_id") >= 250).where("held_out").collect()
    gain = sum(x.score - x.base_score for x in found) / sum(x.n_tokens for x in found)
    # To know the kind of every word is worth log10(2); with classes for common words alone, a quarter of that.
    assert gain > 0.15
