"""Packing tokenized documents into training sequences of fixed length.

Documents become token ids with a closing id; only those longer than a sequence are
cut. The pieces are packed by best fit with a fixed number of open sequences: open
ones are kept by their free space, whose values form the bits of one number, so the
tightest place for a piece is found with a shift. Where too many are open, the fullest
is closed. Long pieces come first, since short ones fill what they leave.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.hashing import batches, run_hashes
from chaintally.llm.tables import read, stored

SEQUENCE = 1024
CLOSING_ID = 2
OPEN_SEQUENCES = 32_768
#: Pieces are packed in groups of about so many, each by one task.
GROUP = 50_000
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's special token, which stands for its text wherever a document has it.
SPECIAL = {"<|endoftext|>": 50256}

#: Words with the space before them, numbers, marks and white space: no token crosses these.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A space amid white space, where the text can't be cut without changing tokens.
_AMID_SPACE = re.compile(r"\s (?:\s|\Z)")
#: First bytes of characters that may be white space; words with one after their space are encoded alone.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_FIRST = np.uint64(0xA5A5A5A5A5A5A5A5)
_TEXTS = 4 << 20


@cache
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a file of token ranks, and the bytes that each id stands for, counted."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL), sizes


def token_ids(texts: list[str], vocabulary: str, special: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and where each text's ids end.

    With ``special`` the text of a special token becomes its one id; otherwise it is plain text.

    No token reaches over the space before a word. So the distinct words are strung
    together and encoded once, and their ids copied to wherever the words stand.
    """
    tokenizer, sizes = encoding(vocabulary)
    encode = tokenizer.encode_ordinary
    whole = {i: encode(t) for i, t in enumerate(texts) if _AMID_SPACE.search(t)}
    if special:
        whole |= {i: tokenizer.encode(t, allowed_special="all") for i, t in enumerate(texts) if any(token in t for token in SPECIAL)}
    hashes, owners, words, buffers = [], [], [], []
    for first, raws in batches(["" if i in whole else t for i, t in enumerate(texts)]):
        joined = b" ".join(raws) + b" "
        buffer = np.frombuffer(joined, np.uint8)
        end = np.flatnonzero(buffer == 32)
        start = np.concatenate(([0], end[:-1] + 1))
        opening = np.zeros(len(end), bool)
        opening[np.searchsorted(start, np.cumsum([0] + [len(r) + 1 for r in raws[:-1]]))] = True
        alone = opening | _MAYBE_SPACE[buffer[start]]
        hashes.append(run_hashes(buffer, start, end) ^ np.where(opening, _FIRST, np.uint64(0)))
        owners.append(first + np.cumsum(opening) - 1)
        words.append(np.column_stack((np.full(len(end), len(buffers)), start - ~opening, end, alone)))
        buffers.append(joined)
    hashes, owners, words = np.concatenate(hashes), np.concatenate(owners), np.concatenate(words)

    order = np.argsort(hashes)
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    distinct = words[order[new]]
    strung = np.argsort(distinct[:, 3], kind="stable")  # those that must be encoded alone come last
    place = np.empty(len(strung), np.int64)
    place[strung] = np.arange(len(strung))
    word = np.empty(len(order), np.int64)
    word[order] = place[np.cumsum(new) - 1]
    distinct = distinct[strung]
    together = len(distinct) - int(distinct[:, 3].sum())
    ids = np.array(encode(b"".join([buffers[k][a:b] for k, a, b, _ in distinct[:together].tolist()]).decode()), np.uint32)
    ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(distinct[:together, 2] - distinct[:together, 1])) + 1
    rest = [encode(buffers[k][a:b].decode()) for k, a, b, _ in distinct[together:].tolist()]
    known_length = np.concatenate((np.diff(ends, prepend=0), np.fromiter(map(len, rest), np.int64, len(rest))))
    pool = np.concatenate((ids, np.fromiter(chain.from_iterable(rest), np.uint32)))

    length = known_length[word]
    from_ = (np.cumsum(known_length) - known_length)[word]
    ids = pool[np.repeat(from_ - (np.cumsum(length) - length), length) + np.arange(length.sum())]
    ends = np.cumsum(np.bincount(owners, length, minlength=len(texts)).astype(np.int64))
    if whole:
        parts = np.split(ids, ends[:-1])
        parts = [np.array(whole[i], np.uint32) if i in whole else p for i, p in enumerate(parts)]
        ids, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
    return ids, ends


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; all but the first are full."""
    first = (length - 1) % most + 1
    return [(0, first), *((at, most) for at in range(first, length, most))]


def _groups(texts: list[str]):
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > _TEXTS:
            yield first, i
            first, size = i, 0
        size += len(text)
    yield first, len(texts)


def _piece_rows(vocabulary: str, most: int):
    closing = np.array([CLOSING_ID], "<u4").tobytes()

    def run(parts):
        for part in parts:
            texts, docs = part.column("text").to_pylist(), part.column("doc_id")
            for low, high in _groups(texts) if texts else ():
                ids, ends = token_ids(texts[low:high], vocabulary, special=True)
                owner, rows, at = [], [], 0
                for k, end in enumerate(ends.tolist()):
                    for piece, (start, length) in enumerate(cut(end - at + 1, most)):
                        stop = at + start + length
                        check = zlib.crc32(ids[at + start:min(stop, end)].astype("<u4", copy=False))
                        rows.append((piece, start, length, zlib.crc32(closing, check) if stop > end else check))
                        owner.append(low + k)
                    at = end
                piece, start, length, check = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_pydict({"doc_id": docs.take(pa.array(owner)), "piece": piece.astype(np.int32), "start": start,
                                                  "length": length, "ids_crc32": check})

    return run


def pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's pieces; a null text is an empty one."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _piece_rows(vocabulary, most), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], most: int = SEQUENCE, open_sequences: int = OPEN_SEQUENCES) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and its place there."""
    spaces, by_space, open_, sequences = 0, [[] for _ in range(most + 1)], 0, 0
    sequence, offset = [], []
    for length in lengths:
        if fitting := spaces >> length:
            space = (fitting & -fitting).bit_length() - 1 + length
            into = by_space[space].pop()
            open_ -= 1
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, into = most, sequences
            sequences += 1
        sequence.append(into)
        offset.append(most - space)
        if left := space - length:
            by_space[left].append(into)
            spaces |= 1 << left
            open_ += 1
            if open_ > open_sequences:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                open_ -= 1
                if not by_space[fullest]:
                    spaces ^= 1 << fullest
    return sequence, offset


def _packer(most: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.take(np.argsort(-group.column("length").to_numpy(), kind="stable"))
        sequence, offset = best_fit(group.column("length").to_pylist(), most)
        base = group.column("part")[0].as_py() << 32
        return (group.drop_columns("part").append_column("sequence_id", pa.array(np.array(sequence, np.int64) + base))
                .append_column("offset", pa.array(offset, pa.int64())))

    return run


def pack(docs: DataFrame, vocabulary: str | None = None, most: int = SEQUENCE) -> DataFrame:
    """Place every piece of the documents (``doc_id``, ``text``) in a sequence of at most ``most`` ids.

    Returns the columns of `pieces` with ``sequence_id`` and ``offset``. Repeated rows
    are packed as often as they come; an empty text is its closing id alone.
    ``vocabulary`` is a file of token ranks, `VOCABULARY` in ``$TOKENIZER_DIR`` if not given.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = stored(pieces(docs, vocabulary, most), "pieces")
    parts = -(-found.count() // GROUP) or 1
    placed = found.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return placed.groupBy("part").applyInArrow(_packer(most), f"{columns}, sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents in sequences of 1024 ids."""
    return pack(read(spark, folder, "documents"))


def pack_mix(spark, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs)
