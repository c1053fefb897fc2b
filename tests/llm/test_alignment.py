"""Token alignment against sets of bytes; the texts are made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from chaintally.llm import alignment


def byte_sets(sizes):
    ends = np.cumsum(sizes)
    return [set(range(e - n, e)) for e, n in zip(ends.tolist(), sizes)]


def plain(rows):
    """The same figures token by token, with the ids of another library."""
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    a_of = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_of.encode_special_tokens = True
    b_of = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    marks = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    rest = [b for b in range(256) if b not in marks]
    value = {chr(b): b for b in marks} | {chr(256 + i): b for i, b in enumerate(rest)}

    def piece(i):
        p = b_of.id_to_piece(i)
        return bytes.fromhex(p[3:5]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()

    links, out = [], []
    for i, text in rows:
        a, b = (a_of.encode(" " + text, add_special_tokens=False).ids, b_of.encode(text)) if text else ([], [])
        sizes = [len(bytes(value[c] for c in a_of.id_to_token(x))) for x in a], [len(piece(x)) for x in b]
        if not text or b"".join(map(piece, b)) != b" " + text.encode():
            a, b, sizes = [], [], ([], [])
        covered = [byte_sets(s) for s in sizes]
        links.append([(a[x], b[y]) for x, p in enumerate(covered[0]) for y, q in enumerate(covered[1]) if p & q])
        common = sorted({max(p) for p in covered[0]} & {max(q) for q in covered[1]})
        groups = [[[ids[k] for k, p in enumerate(some) if low < max(p) <= high] for ids, some in zip((a, b), covered)] for low, high in zip([-1, *common], common)]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        out.append((i, len(a), len(b), len(groups), len(links[-1]), sum(len(x) * len(y) for x, y in groups), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    total = collections.Counter(x for some in links for x in some)
    most = collections.Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return collections.Counter((*x[:6], sum(total[p] == most[p[1]] for p in some), sum(total[p] for p in some), x[6]) for x, some in zip(out, links))


def test_alignment_equals_that_of_byte_sets(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    r = random.Random(6)
    some = ["the", "unbelievable", "Straße", "naïve", "<|endoftext|>", "<s>", "12345", "\n", "\t", "  ", "🙂", "漢字", "é", "é", "isn't", "x" * 30, "　", "."]
    rows = [(i, r.choice(["", " "]).join(r.choice(some) for _ in range(r.randrange(1, 40)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " "), (203, "a▁b"), (204, "<unk>"), (205, "a\0b"), (206, rows[0][1]), (206, rows[0][1]), (None, "no id")]
    docs = spark.createDataFrame([(*x, 1, "p", "b") for x in rows], "doc_id long, text string, block int, pair string, a string")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum", "groups_sha256"]
    found = alignment.token_alignment(docs)
    assert collections.Counter(map(tuple, found.select(*names).collect())) == plain(rows)
    assert alignment.token_alignment(docs.limit(0)).count() == 0


def test_products_equal_those_of_full_matrices():
    r = np.random.default_rng(3)
    x, y = r.random((20, 30)) < 0.2, r.random((30, 25)) < 0.2

    def rows(full):
        return alignment.Rows(np.concatenate(([0], np.cumsum(full.sum(1)))), np.nonzero(full)[1])

    row, column, value = alignment.product(rows(x), rows(y))
    full = np.zeros((20, 25), int)
    full[row, column] = value
    assert (full == x.astype(int) @ y.astype(int)).all() and len(row) == np.count_nonzero(full)
