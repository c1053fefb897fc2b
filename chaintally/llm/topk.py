"""Exact nearest vectors by inner product, with inverted lists.

Vectors are indexed by component: a posting list holds, for one component, the rows
where it isn't zero and their values. A query goes through its own non-zero components
one at a time and adds its value times the postings into an array with one score per
row; what is left is to pick the best scores. Every pair of a query block and a row
block is one such task, and the blocks' best rows are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.tables import read

ROW_BLOCK = 16_384
QUERY_BLOCK = 4_096
_AT_ONCE = 64


def _matrix(table: pa.Table) -> np.ndarray:
    """Integer vectors of a block as a matrix; shorter ones are filled up with zeros."""
    column = table.column("vector").combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def postings(rows: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per component the rows that have it and their values; all rows, with zeros, where most have it."""
    found = []
    for column in rows.T:
        at = np.flatnonzero(column)
        found.append((slice(None), np.ascontiguousarray(column)) if 2 * len(at) > len(column) else (at, column[at]))
    return found


def accumulate(queries: np.ndarray, lists: list, rows: int) -> np.ndarray:
    """Scores of all rows for each query."""
    scores = np.zeros((len(queries), rows), np.int64)
    for query, score in zip(queries, scores):
        for term in np.flatnonzero(query[:len(lists)]):
            at, values = lists[term]
            score[at] += query[term] * values
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, all rows tied with the last among them."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
    return np.concatenate((above, tied[np.argsort(ids[tied], kind="stable")[:k - len(above)]]))


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            ids, asked = rows.column("id").to_numpy(), queries.column("id").to_numpy()
            matrix, wanted = _matrix(rows), _matrix(queries)
            # Narrow numbers are faster, where no score can leave their range.
            widest = max(matrix.shape[1], 1) * int(np.abs(matrix).max(initial=0)) * int(np.abs(wanted).max(initial=0))
            if widest < 1 << 31:
                matrix, wanted = matrix.astype(np.int32), wanted.astype(np.int32)
            lists = postings(matrix)
            for first in range(0, len(asked), _AT_ONCE):
                scores = accumulate(wanted[first:first + _AT_ONCE], lists, len(ids))
                for query, score in zip(asked[first:first + _AT_ONCE], scores):
                    others = np.flatnonzero(ids == query)
                    at = best(score, ids, k + len(others))
                    at = at[ids[at] != query]
                    out["query_id"].append(np.full(len(at), query))
                    out["vec_id"].append(ids[at])
                    out["score"].append(score[at])
        return pa.table({c: np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for c, x in out.items()})

    return run


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, among rows with another id.

    Both tables have ``id`` (long) and ``vector`` (array of long). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id,
    and a query has fewer rows only where there are fewer. Rows with a null id or
    vector take no part; a query id that is repeated is asked once, with one of its
    vectors, while repeated rows each count.
    """
    queries = queries.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    rows = rows.where("id is not null and vector is not null").select("id", "vector")
    row_blocks = -(-rows.count() // ROW_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    keys = ["query_block", "row_block"]
    found = (dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
             .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """For every twentieth embedding its 20 nearest others, on components in steps of 1/64."""
    found = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("x"))
    good = F.coalesce(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False))
    rows = found.where(good).select("id", F.transform("x", lambda v: F.floor(v * 64)).alias("vector"))
    return top_k(rows.where("id % 20 = 0"), rows)
