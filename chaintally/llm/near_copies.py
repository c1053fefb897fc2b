"""Groups of near copies, by weighted MinHash over runs of five words.

Signatures come from thrown darts. Every occurrence of a word run in a text throws
darts at random times, the same in every text that has it, until about enough have
been thrown to hit all coordinates; each dart hits one coordinate, whose earliest dart
is kept. Two texts keep the same dart with the probability of their weighted Jaccard
similarity, at a cost that hardly depends on the number of coordinates.

Texts that share a band of coordinates are candidates. In each band all are compared
with the smallest one, and those that no link has brought to its group with their
neighbours in a random order. That joins most groups at little cost. Where a larger band
still holds several groups, all pairs of its texts that can be similar are found by
their rarest runs: with the runs of every text in one order, rare ones first, two texts
have at most as many runs in common as follow their first common one. A template that
many texts share comes last in that order and makes no pairs by itself.
Every link is checked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.components import components
from chaintally.llm.hashing import Words, batches, mix
from chaintally.llm.tables import read, stored

WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
#: Texts of a band are put in random order in parts of about so many.
PART = 500
#: How far apart in that order two texts are compared.
REACH = 3
#: Runs are ordered by how often their slot of so many occurs.
SLOTS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The smallest size of each class of text sizes: single sizes at first, then steps of about 3 %.
_SIZES = [1]
while _SIZES[-1] < 1 << 40:
    _SIZES.append(max(_SIZES[-1] + 1, int(_SIZES[-1] * 1.03)))
_SIZES = np.array(_SIZES)


def occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One value per occurrence of a word run, and its text; equal runs are numbered within a text.

    A text of fewer words than a run has one run of all its words.
    """
    per_text = words.per_text
    first = np.cumsum(per_text) - per_text
    runs = np.where(per_text > 0, np.maximum(per_text - WORDS + 1, 1), 0)
    text = np.repeat(np.arange(words.count), runs)
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    end = first[text] + per_text[text]
    value = np.zeros(len(text), np.uint64)
    for k in range(WORDS):
        at = start + k
        value = mix(value + np.where(at < end, words.hash[np.minimum(at, max(len(words.hash) - 1, 0))], np.uint64(k)))
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.concatenate(([True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])))[:len(value)]
    at = np.arange(len(value))
    number = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(value + number.astype(np.uint64) * _STEP), text


def signatures(value: np.ndarray, text: np.ndarray, count: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart at each coordinate for every text that has a run; zeros for others."""
    out = np.zeros((count, coordinates), np.uint64)
    until = coordinates * (np.log(coordinates) + 2) / np.maximum(np.bincount(text, minlength=count), 1)
    while len(value):
        dart, owner, time = value, text, np.zeros(len(value))
        darts, spots, times = [], [], []
        while len(dart):
            dart = mix(dart + _STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
            early = time < until[owner]
            dart, owner, time = dart[early], owner[early], time[early]
            thrown = mix(dart ^ _STEP)
            darts.append(thrown)
            spots.append(owner * coordinates + (thrown % np.uint64(coordinates)).astype(np.int64))
            times.append(time)
        order = np.argsort(-np.concatenate(times))  # the earliest is written last
        out.flat[np.concatenate(spots)[order]] = np.concatenate(darts)[order]
        missed = (out == 0).any(1)[text]  # a few texts need darts for longer
        until = until * 2
        value, text = value[missed], text[missed]
    return out


def _band_rows(parts):
    for part in parts:
        found = []
        for _, raws in batches(part.column("text").to_pylist()):
            words = Words(raws)
            kept = signatures(*occurrences(words), words.count).reshape(words.count, BANDS, ROWS)
            band = np.zeros(kept.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                band = mix(band + kept[:, :, k])
            found += [b.view(np.int64) if n else None for b, n in zip(band, words.per_text)]
        yield pa.RecordBatch.from_pydict({"id": part.column("id"), "key": part.column("key"), "bands": pa.array(found, pa.list_(pa.int64()))})


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts from their numbered runs."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(len(a) + len(b) - shared, 1)


def _checked(least: float):
    def runs(texts: list[str]) -> list[np.ndarray]:
        out = []
        for _, raws in batches(texts):
            value, text = occurrences(Words(raws))
            out += np.split(value, np.cumsum(np.bincount(text, minlength=len(raws)))[:-1])
        return out

    def run(parts):
        for part in parts:
            pairs = zip(runs(part.column("text_a").to_pylist()), runs(part.column("text_b").to_pylist()))
            yield pa.RecordBatch.from_pydict({"a": part.column("a"), "b": part.column("b"), "similar": [similarity(x, y) >= least for x, y in pairs]})

    return run


def _compare(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Whether the texts of each pair (``a``, ``b``) are similar."""
    side = {s: texts.select(F.col("key").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    return stored(pairs.join(side["b"], "b").join(side["a"], "a").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_checked(least), "a binary, b binary, similar boolean"), "compared")


def _slots(value: np.ndarray) -> np.ndarray:
    return (value % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(parts):
    total = np.zeros(SLOTS, np.int64)
    for part in parts:
        for _, raws in batches(part.column("text").to_pylist()):
            total += np.bincount(_slots(occurrences(Words(raws))[0]), minlength=SLOTS)
    slot = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"slot": slot, "n": total[slot]})


def places(value: np.ndarray, text: np.ndarray, often: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Where each run can be the first one in common with a similar text, by that text's class of sizes.

    Returns ``place`` (equal for equal runs and classes of both texts), ``longer`` (whether
    this text is the one of the larger class; texts of one class are on both sides),
    ``text``, ``size`` and ``left`` (runs of the text from this one on).
    """
    size = np.bincount(text)[text] if len(text) else text
    order = np.lexsort((value, often[_slots(value)], text))
    value, share = value[order], least / (1 + least)
    left = size - (np.arange(len(text)) - np.searchsorted(text, text))
    smallest, largest = np.ceil(least * size - 1e-6), np.floor(left / share - size + 1e-6)
    fits = np.flatnonzero((largest >= smallest) & (often[_slots(value)] > 1))
    first, last = (np.searchsorted(_SIZES, x[fits], "right") - 1 for x in (np.maximum(smallest, 1), largest))
    at = np.repeat(fits, last - first + 1)
    other = np.arange(len(at)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + np.repeat(first, last - first + 1)
    own = np.searchsorted(_SIZES, size[at], "right") - 1
    classes = (np.minimum(own, other) * len(_SIZES) + np.maximum(own, other)).astype(np.uint64)
    place, twice = mix(value[at] + classes * _STEP), np.flatnonzero(own == other)
    longer = np.concatenate((own > other, np.ones(len(twice), bool)))
    place, at = np.concatenate((place, place[twice])), np.concatenate((at, at[twice]))
    return place, longer, text[at], size[at], left[at]


def _place_rows(often: np.ndarray, least: float):
    def run(parts):
        for part in parts:
            for start, raws in batches(part.column("text").to_pylist()):
                place, longer, text, size, left = places(*occurrences(Words(raws)), often, least)
                of = pa.array(start + text)
                yield pa.RecordBatch.from_pydict({"place": place.view(np.int64), "longer": longer, "key": part.column("key").take(of),
                                                  "root": part.column("root").take(of), "size": size, "left": left})

    return run


def _possible_pairs(rooted: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """All pairs (``a``, ``b``) of texts of different groups that can be similar; ``rooted`` has ``key`` and ``root``.

    Groups are matched first, so that the pairs within a large group are never made.
    """
    members = texts.join(rooted, "key").select("key", "root", "text")
    counts = members.select("text").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    found = stored(members.mapInArrow(_place_rows(often, least), "place long, longer boolean, key binary, root binary, size long, left long"), "run-places")

    def enough(a: str, b: str):
        share = least / (1 + least)
        return F.least(f"left_{a}", f"left_{b}") + 1e-6 >= share * (F.col(f"size_{a}") + F.col(f"size_{b}"))

    def side(rows: DataFrame, longer: bool, name: str) -> DataFrame:
        return rows.where(F.col("longer") == longer).drop("longer").withColumnsRenamed({c: f"{c}_{name}" for c in ("key", "root", "size", "left")})

    groups = found.groupBy("place", "longer", "root").agg(F.min("size").alias("size"), F.max("left").alias("left"))
    met = side(groups, False, "a").join(side(groups, True, "b"), "place").where((F.col("root_a") != F.col("root_b")) & enough("a", "b")).select("place", "root_a", "root_b")
    pairs = met.join(side(found, False, "a"), ["place", "root_a"]).join(side(found, True, "b"), ["place", "root_b"]).where(enough("a", "b"))
    return pairs.select(F.greatest("key_a", "key_b").alias("a"), F.least("key_a", "key_b").alias("b")).distinct()


def _roots(bands: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``node`` and ``root`` of all texts that are linked; ``bands`` has ``key``, ``band``, ``hub`` and ``n``.

    Texts that other links have already brought to the group of their hub need no more
    comparisons.
    """
    to_hub = bands.where("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    roots = components(_compare(to_hub, texts, least).where("similar"))
    grouped = (bands.join(roots.select(F.col("node").alias("key"), "root"), "key", "left")
               .join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
               .withColumns({"root": F.coalesce("root", "key"), "hub_root": F.coalesce("hub_root", "hub")}))
    apart = stored(grouped.select("band", "key", "root", "n", (F.col("root") != F.col("hub_root")).alias("open"), (F.col("key") == F.col("hub")).alias("is_hub")), "grouped-bands")
    order = Window.partitionBy("band", "part").orderBy("place", "key")
    near = F.array_compact(F.array(*(F.lag(F.struct("key", "root", "open"), k).over(order) for k in range(1, REACH + 1))))
    others = (apart.where("not is_hub").join(apart.where("open").select("band").distinct(), "band", "left_semi")
              .withColumns({"part": F.pmod(F.xxhash64("key", "band"), F.ceil(F.col("n") / PART)), "place": F.xxhash64("band", "key")})
              .select("key", "root", "open", near.alias("near"))
              .select("key", F.explode(F.filter("near", lambda x: (x["root"] != F.col("root")) & (x["open"] | F.col("open")))).alias("other"))
              .select(F.greatest("key", "other.key").alias("a"), F.least("key", "other.key").alias("b")).distinct())
    roots = _joined(roots, _compare(others, texts, least))

    rooted = (bands.where(F.col("n") > REACH + 2).select("band", "key")  # in smaller bands all pairs have been compared
              .join(roots.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rest = stored(rooted.join(mixed, "band", "left_semi").select("key", "root").distinct(), "apart")
    if rest.isEmpty():
        return roots
    return _joined(roots, _compare(_possible_pairs(rest, texts, least), texts, least))


def _joined(roots: DataFrame, compared: DataFrame) -> DataFrame:
    """``roots`` after the links among the compared pairs."""
    more = compared.where("similar").select("a", "b")
    if more.isEmpty():
        return roots
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def near_copy_groups(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The group of near copies that each row belongs to.

    ``docs`` has ``doc_id`` and ``text``. Texts are linked at a weighted Jaccard
    similarity of ``least`` or more over runs of five words; groups are what links
    connect. Equal texts are always in one group, so all empty and null texts are.
    Returns a struct ``row`` of all columns, ``group_id`` (smallest id of the group),
    ``group_size`` (rows), and ``kept``: whether the row is of the text and id that
    stand for the group, the smallest by id.
    """
    # Only the text's hash moves with the rows; equal texts are handled once.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"), F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = rows.select("id", "key", "text").mapInArrow(_band_rows, f"id {kind}, key binary, bands array<long>")
    distinct = stored(signed.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("bands").alias("bands")), "signatures")

    bands = distinct.select("key", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = stored(bands.join(hubs, "band"), "bands")
    wanted = shared.select("key").distinct().join(distinct.select("key", F.col("id").alias("least")), "key")
    texts = stored(rows.select("key", "id", "text").join(wanted, "key").where(F.col("id").eqNullSafe(F.col("least")))
                   .groupBy("key").agg(F.first("text").alias("text")), "candidate-texts")
    roots = _roots(shared, texts, least)

    rooted = distinct.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = rooted.groupBy("root").agg(F.min("id").alias("group_id"), F.sum("n").alias("group_size"),
                                        F.min_by("key", F.struct(F.col("id").isNull(), F.col("id"), F.col("key"))).alias("best"))
    of_text = stored(rooted.select("key", "root").join(groups, "root").select("key", "group_id", "group_size", (F.col("key") == F.col("best")).alias("stands")), "groups")
    return rows.select("row", "id", "key").join(of_text, "key").select(
        "row", "group_id", "group_size", (F.col("stands") & F.col("id").eqNullSafe(F.col("group_id"))).alias("kept"), "key")


def document_groups(spark, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copy_groups(read(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "group_id", "group_size", "kept")


def drop_near_copies(spark, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copy_groups(docs).where("kept").dropDuplicates(["key"]).select("row.*")
