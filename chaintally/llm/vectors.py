"""Near copies among embedding vectors, by cross-polytope hashing.

A fast Hadamard transform after random sign flips acts as a random rotation; a
vector's hash is the axis, with its sign, that lies nearest to it then. `HASHES`
hashes make one place of a table. A vector also looks into the places next to its own,
where one hash takes the second nearest axis, so fewer tables find as many links: at a
cosine of 0.95, two vectors meet in half of the tables, and all `TABLES` miss one link
in 70,000. Vectors that meet are candidates, and each pair is checked exactly.

Equal vectors are handled as one with a weight. A pair that meets in several places is
counted only in the first, so links are summed up without being listed, and what leaves
a task grows with its vectors, not with their pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.components import components
from chaintally.llm.hashing import mix
from chaintally.llm.tables import read, stored

LEAST_COSINE = 0.95
TABLES, HASHES = 16, 3
#: Places with more vectors are split into parts of about so many; every two parts are compared in a task of their own.
PART = 4096
#: About so many vectors are compared in one call.
BIN = 20_000
_PAIRS = 100_000
_SEED = 20_11


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row, whose length is a power of two."""
    count, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(count, -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2)
        half *= 2
    return x.reshape(count, size)


def nearest_axes(x: np.ndarray, hashes: int = TABLES * HASHES) -> np.ndarray:
    """The nearest and the second nearest signed axis of every row after each of ``hashes`` random rotations."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    start = np.zeros((len(x), size), np.float32)
    start[:, :x.shape[1]] = x
    signs, row = np.random.default_rng(_SEED), np.arange(len(x))
    found = np.empty((len(x), hashes, 2), np.uint32)
    for k in range(hashes):
        turned = start
        for _ in range(3):
            turned = hadamard(turned * signs.choice(np.array([-1, 1], np.float32), size))
        length = np.abs(turned)
        for place in range(2):
            axis = length.argmax(1)
            found[:, k, place] = 2 * axis + (turned[row, axis] < 0)
            length[row, axis] = -1
    return found


def places(axes: np.ndarray) -> np.ndarray:
    """For every row and table its own place, then those next to it."""
    axes = axes.reshape(len(axes), -1, HASHES, 2)
    out = np.zeros((*axes.shape[:2], HASHES + 1), np.uint64) + np.arange(axes.shape[1], dtype=np.uint64)[:, None]
    for near in range(HASHES + 1):
        for k in range(HASHES):
            out[:, :, near] = mix(out[:, :, near] + axes[:, :, k, int(near == k + 1)])
    return out


def first_meeting(at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The place where rows ``a`` and ``b`` of ``at`` meet first, 0 for none: one's own place, which the other has or looks into."""
    found, left, none = np.zeros(len(a), np.uint64), np.arange(len(a)), np.uint64(2**64 - 1)
    for table in range(at.shape[1]):
        x, y = at[a[left], table], at[b[left], table]
        place = np.minimum(np.where((y == x[:, :1]).any(1), x[:, 0], none), np.where((x == y[:, :1]).any(1), y[:, 0], none))
        found[left] = np.where(place == none, 0, place)
        left = left[place == none]
    return found


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest row of each row's component) after linking rows ``a`` with ``b``."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, low, high = a[apart], b[apart], np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    size = max(map(len, vectors), default=8)
    return np.frombuffer(b"".join(v.ljust(size, b"\0") for v in vectors), np.float64).reshape(len(vectors), -1)


def _keyed(parts):
    """Unit vectors as bytes, with a key that equal vectors share."""
    for part in parts:
        units = []
        for vector in part.column("vector").to_pylist():
            if vector is not None:
                vector = np.array(vector, np.float64)
                vector = vector / np.abs(vector).max()  # squares of very large or small numbers leave the range
                vector = (vector / np.sqrt(vector @ vector) + 0.0).tobytes()
            units.append(vector)
        keys = [None if u is None else hashlib.md5(u).digest() for u in units]
        yield pa.RecordBatch.from_pydict({"vec_id": part.column("vec_id"), "key": pa.array(keys, pa.binary()), "unit": pa.array(units, pa.binary())})


def _hashed(parts):
    for part in parts:
        units = part.column("unit").to_pylist()
        axes, at = [b""] * len(units), [None] * len(units)
        for size in set(map(len, units)):  # vectors of different lengths never meet
            rows = [i for i, u in enumerate(units) if len(u) == size]
            found = nearest_axes(_matrix([units[i] for i in rows]))
            place = mix(places(found) + np.uint64(size)).reshape(len(rows), -1).view(np.int64)
            for i, one, spots in zip(rows, found, place):
                axes[i], at[i] = one.tobytes(), spots
        yield pa.RecordBatch.from_pydict({"key": part.column("key"), "n": part.column("n"), "unit": part.column("unit"), "axes": pa.array(axes, pa.binary()),
                                          "places": pa.array(at, pa.list_(pa.int64()))})


def _compared(least: float):
    """Per vector and spot: the vectors that it links with and first meets there, and a vector they lead to."""
    def run(group: pa.Table) -> pa.Table:
        group = group.take(np.argsort(group.column("spot").to_numpy(), kind="stable"))
        spot, side, n = (group.column(c).to_numpy() for c in ("spot", "side", "n"))
        units = group.column("unit").to_pylist()
        x, sizes = _matrix(units), np.fromiter(map(len, units), np.uint64, len(units))
        axes = np.frombuffer(b"".join(group.column("axes").to_pylist()), np.uint32).reshape(len(x), -1, 2)
        at, here = mix(places(axes) + sizes[:, None, None]), group.column("place").to_numpy().view(np.uint64)
        key = np.array(group.column("key").to_pylist(), "S16")
        row = np.arange(len(x))
        others = np.searchsorted(spot, spot, "right") - row - 1
        upto = np.cumsum(others)
        links, root, low = np.zeros(len(x), np.int64), row.copy(), 0
        while low < len(x):
            high = max(low + 1, int(np.searchsorted(upto, upto[low] - others[low] + _PAIRS, "right")))
            some = others[low:high]
            a = np.repeat(row[low:high], some)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(some) - some, some)
            good = ((side[a] < 0) | (side[a] != side[b])) & (key[a] != key[b])
            a, b = a[good], b[good]
            good = np.einsum("ij,ij->i", x[a], x[b]) >= least
            a, b = a[good], b[good]
            good = first_meeting(at, a, b) == here[a]
            a, b = a[good], b[good]
            np.add.at(links, a, n[b])
            np.add.at(links, b, n[a])
            root = join_roots(root, a, b)
            low = high
        linked = np.flatnonzero(links)
        return pa.table({"key": group.column("key").take(linked), "links": links[linked], "root": group.column("key").take(root[linked])})

    return run


def vector_groups(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and components of near copies among ``vectors`` (``vec_id``, ``embedding``).

    Two rows are linked at a cosine of ``least`` or more. Returns one row each:
    ``vec_id``, ``n_links`` (other rows linked with it), ``component_id`` (smallest id
    that links lead to) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero, or hold null or non-finite numbers, link with nothing, and neither do
    vectors of different lengths. Repeated rows link with each other, and rows that share
    an id count one by one. A null id takes part, but names no component unless all of its ids are null.
    """
    vector, kind = F.col("embedding").cast("array<double>"), vectors.schema["vec_id"].dataType.simpleString()
    usable = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    rows = stored(vectors.select("vec_id", F.when(usable, vector).alias("vector")).mapInArrow(_keyed, f"vec_id {kind}, key binary, unit binary"), "unit-vectors")
    distinct = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.min("vec_id").alias("least_id"), F.first("unit").alias("unit"))
    distinct = stored(distinct, "distinct-vectors")
    hashed = stored(distinct.select("key", "n", "unit").mapInArrow(_hashed, "key binary, n long, unit binary, axes binary, places array<long>"), "hashed-vectors")

    met = hashed.select("key", F.posexplode("places").alias("k", "place")).withColumn("own", F.col("k") % (HASHES + 1) == 0)
    shared = met.groupBy("place").agg(F.count("*").alias("members"), F.max("own").alias("owned")).where("owned and members > 1")
    shared = shared.select("place", F.ceil(F.col("members") / PART).alias("parts"))
    met = met.join(shared, "place").select("place", "key", "parts", F.pmod(F.xxhash64("key"), F.col("parts")).alias("part"))
    # Part p of a place is compared with itself and with all others: it goes to the spots (p, q) and (q, p).
    spots = met.select("place", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with")).select(
        "key", "place", F.xxhash64("place", F.least("part", "with"), F.greatest("part", "with")).alias("spot"),
        F.when(F.col("part") == F.col("with"), -1).when(F.col("part") < F.col("with"), 0).otherwise(1).alias("side"))
    spots = stored(spots, "meetings")
    bins = -(-spots.count() // BIN) or 1
    found = stored(spots.join(hashed.drop("places"), "key").withColumn("bin", F.pmod(F.xxhash64("spot"), F.lit(bins)))
                   .groupBy("bin").applyInArrow(_compared(least), "key binary, links long, root binary"), "vector-links")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")).distinct()).withColumnRenamed("node", "key")
    of_class = distinct.drop("unit").join(links, "key", "left").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least_ids = of_class.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of_class = of_class.join(least_ids, "root").select("key", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = F.col("key").isNull()
    return rows.select("vec_id", "key").join(of_class, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | F.col("vec_id").eqNullSafe(F.col("component_id"))).alias("kept"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Near copies among all embeddings, at a cosine of 0.95 or more."""
    return vector_groups(read(spark, folder, "embeddings").select("vec_id", "embedding"))
