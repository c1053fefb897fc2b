"""How the tokens of two tokenizers lie over each other in the same texts.

Both cut the same bytes. With one 0/1 matrix of tokens by bytes for each tokenizer, the
product of the first with the other transposed has an entry wherever two tokens overlap:
its links. Places where tokens of both end cut the text into groups, the smallest
stretches that both cover with whole tokens; the product of tokens by groups in the same
way has an entry for every two tokens of one group. The matrices are kept as compressed
rows and multiplied row by row.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.hashing import batches, counted
from chaintally.llm.packing import VOCABULARY, encoding, token_ids
from chaintally.llm.tables import read

PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 16 << 20


class Rows(NamedTuple):
    """A 0/1 matrix as compressed rows: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def row_sizes(left: Rows, right: Rows) -> np.ndarray:
    """For every entry of ``left``, how many entries of ``right`` it meets in a product."""
    return right.starts[left.columns + 1] - right.starts[left.columns]


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the entries of ``left`` times ``right``, in order.

    Every row of ``left`` gathers the rows of ``right`` that its entries name, and adds up
    what falls into one column.
    """
    sizes = row_sizes(left, right)
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    at = np.repeat(right.starts[left.columns] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(row))
    column = right.columns[at]
    width = int(right.columns.max(initial=0)) + 1
    entry = row * width + column
    if (entry[1:] < entry[:-1]).any():
        entry.sort()
    first = np.flatnonzero(np.diff(entry, prepend=-1))
    return entry[first] // width, entry[first] % width, np.diff(np.append(first, len(entry)))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


class Alignment:
    """Groups and links of two tokenizations of the same bytes, given the byte length of every token.

    A link is a pair of tokens ``a`` and ``b``, by number, that share bytes.
    """

    def __init__(self, a_sizes: np.ndarray, b_sizes: np.ndarray):
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        length = int(a_sizes.sum())
        of_bytes = Rows(np.arange(length + 1), np.repeat(np.arange(len(b_sizes)), b_sizes))
        self.a, self.b, self.shared_bytes = product(Rows(_starts(a_sizes), np.arange(length)), of_bytes)
        ends = np.zeros(length + 1, bool)
        ends[a_ends] = True
        common = b_ends[ends[b_ends]]
        self.a_group, self.b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        self.groups = len(common)

    def shared_groups(self) -> np.ndarray:
        """For every token of the first tokenizer, how many tokens of the other share its group."""
        return row_sizes(Rows(np.arange(len(self.a_group) + 1), self.a_group),
                         Rows(_starts(np.bincount(self.b_group, minlength=self.groups)), np.arange(len(self.b_group))))


class Tokenizers:
    """The two tokenizers, and what their ids stand for."""

    def __init__(self, folder: str):
        self.ranks = os.path.join(folder, VOCABULARY)
        self.a_sizes = encoding(self.ranks)[1]
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        byte = re.compile("<0x([0-9A-F]{2})>")
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        values = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.b_sizes = np.array([len(v) for v in values])
        self.b_starts, self.b_bytes = _starts(self.b_sizes), np.frombuffer(b"".join(values), np.uint8)
        self.width = len(values)
        self.kind = np.dtype("<u2" if max(len(self.a_sizes), self.width) <= 1 << 16 else "<u4")
        # An id followed by what may stand behind it.
        self.texts = [f"{i}{mark}".encode() for i in range(max(len(self.a_sizes), self.width)) for mark in ",|;"]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of every text by both tokenizers, none where they do not stand for a space and the text."""
        a, a_ends = token_ids([" " + t for t in texts], self.ranks)
        b = self.pieces.encode(texts, num_threads=1)
        b_ends = np.cumsum([len(x) for x in b])
        b = np.fromiter(chain.from_iterable(b), np.uint32, b_ends[-1])
        sizes = self.b_sizes[b]
        got = self.b_bytes[np.repeat(self.b_starts[b] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())].tobytes()
        ends, at, found = _starts(sizes)[b_ends].tolist(), 0, []
        for text, end, x, y in zip(texts, ends, np.split(a, a_ends[:-1]), np.split(b, b_ends[:-1])):
            same = text and got[at:end] == b" " + text.encode()
            found.append((x, y) if same else (x[:0], y[:0]))
            at = end
        return found


@cache
def tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def _encoded(folder: str):
    def run(parts):
        known = tokenizers(folder)
        for part in parts:
            texts = part.column("text").to_pylist()
            for first, raws in batches(texts):
                found = known.encode(texts[first:first + len(raws)])
                ids = [pa.array([x[k].astype(known.kind).tobytes() for x in found], pa.binary()) for k in (0, 1)]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").slice(first, len(raws)), "block": part.column("block").slice(first, len(raws)), "a": ids[0], "b": ids[1]})

    return run


class _Part:
    """Some texts of a block: their ids, alignment and the id pair of every link."""

    def __init__(self, table: pa.Table, known: Tokenizers):
        a, b = (table.column(c).to_pylist() for c in "ab")
        self.a_ends, self.b_ends = (np.cumsum([len(x) // known.kind.itemsize for x in some]) for some in (a, b))
        self.a, self.b = (np.frombuffer(b"".join(some), known.kind).astype(np.int64) for some in (a, b))
        self.aligned = Alignment(known.a_sizes[self.a], known.b_sizes[self.b])
        self.pairs = self.a[self.aligned.a] * known.width + self.b[self.aligned.b]


def _parts(table: pa.Table, known: Tokenizers):
    """A block some texts at a time, as their matrices have an entry per byte."""
    sizes = np.cumsum([len(x) for x in table.column("a").to_pylist()])
    low = 0
    while low < table.num_rows:
        high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + (1 << 20), "right")))
        yield low, _Part(table.slice(low, high - low), known)
        low = high


def _pair_counts(folder: str):
    def run(table: pa.Table) -> pa.Table:
        found = [counted(part.pairs) for _, part in _parts(table, tokenizers(folder))]
        pair, n = counted(*(np.concatenate(x) for x in zip(*found)))
        return pa.table({"block": pa.repeat(table.column("block")[0], len(pair)), "pair": pair, "n": n})

    return run


def _group_texts(part: _Part, known: Tokenizers) -> list[bytes]:
    """``a1,a2|b1;a3|b2,b3`` for every text: the ids of both tokenizers by groups."""
    a, b = part.aligned.a_group, part.aligned.b_group
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(b, a)] = 3 * part.a + (np.diff(a, append=-1) != 0)
    codes[np.arange(len(b)) + np.searchsorted(a, b, "right")] = 3 * part.b + 2 * (np.diff(b, append=-1) != 0)
    texts = list(map(known.texts.__getitem__, codes.tolist()))
    ends = (part.a_ends + part.b_ends).tolist()
    return [b"".join(texts[x:y])[:-1] for x, y in zip([0, *ends], ends)]


def _aligned(folder: str):
    def run(table: pa.Table, pairs: pa.Table) -> pa.Table:
        known = tokenizers(folder)
        order = np.argsort(pairs.column("pair").to_numpy())
        pair, total, best = (pairs.column(c).to_numpy()[order] for c in ("pair", "total", "best"))
        out = {c: [] for c in ("n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum")}
        hashes = []
        for _, part in _parts(table, known):
            at, links = np.searchsorted(pair, part.pairs), np.searchsorted(part.aligned.a, part.a_ends)
            groups = np.concatenate((part.aligned.a_group + 1, [0]))[part.a_ends - 1]
            for name, upto in (("n_a", part.a_ends), ("n_b", part.b_ends), ("n_groups", groups), ("n_links", links), ("n_shared", _starts(part.aligned.shared_groups())[part.a_ends]),
                               ("n_best", _starts(best[at])[links]), ("count_sum", _starts(total[at])[links])):
                out[name].append(np.diff(upto, prepend=0))
            hashes += [hashlib.sha256(x).hexdigest() if x else "" for x in _group_texts(part, known)]
        return pa.table({"doc_id": table.column("doc_id"), **{c: np.concatenate(x or [np.zeros(0)]).astype(np.int64) for c, x in out.items()}, "groups_sha256": pa.array(hashes, pa.string())})

    return run


def token_alignment(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How two tokenizers agree on every text of ``docs`` (``doc_id``, ``text``).

    ``folder`` holds both vocabularies; it is ``$TOKENIZER_DIR`` if not given. Returns
    per row ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (overlapping pairs),
    ``n_shared`` (pairs within a group), ``n_best`` (links whose pair of ids is the most
    frequent of its second id in all texts, ties included), ``count_sum`` (how often the
    pairs of its links are linked in all texts) and ``groups_sha256``, a hash of the ids by groups.
    A null or empty text has no tokens, like one that the second tokenizer alters. Repeated rows count each.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Both uses below are dealt by block, so the texts are encoded and moved once.
    ids = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).mapInArrow(_encoded(folder), f"doc_id {kind}, block long, a binary, b binary")
    found = ids.groupBy("block").applyInArrow(_pair_counts(folder), "block long, pair long, n long")
    width = tokenizers(folder).width
    totals = found.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % width)
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("int").alias("best"))
    known = found.select("block", "pair").join(totals, "pair")
    return ids.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _aligned(folder), f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_shared long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies overlap in all documents."""
    return token_alignment(read(spark, folder, "documents").select("doc_id", "text"))
