"""Deleting repeated runs of lines across documents.

Lines are symbols, and documents are strings over them. Prefix doubling gives every
run of 1, 2, 4, ... lines a name, made from the names of its halves, so that equal runs
have equal names wherever they stand. Any longer run is told by the names of its first
and last power of two. For every place this gives the interval of suffixes that share
its prefix of at least `LEAST_WORDS` words. An interval with several suffixes is a
repeated run: its first copy in the order of documents stays, and the lines of the
others are deleted. Longer repeats are covered by the intervals of all their places, so
a whole maximal run goes, and doubling can stop at the lines that the fewest words fill.

Only lines that occur more than once take part, and no step gathers the copies of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.mixing import word_count
from chaintally.llm.tables import read, stored

LEAST_WORDS = 50
_LINE_BREAK = "\n"


def _place(docs: DataFrame) -> DataFrame:
    """The columns that tell documents apart and order them: ``id`` (null first) and ``hash``."""
    return docs.withColumns({"id": F.coalesce(F.col("id"), F.lit(-(1 << 63))), "hash": F.xxhash64("text")})


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its number in the text (``line``) and among such lines (``at``), its ``name`` and ``words``."""
    numbered = F.transform(F.split("text", _LINE_BREAK, -1), lambda x, i: F.struct(i.alias("line"), x.alias("value")))
    filled = F.filter(numbered, lambda x: x["value"].rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("id", "hash", F.posexplode(filled).alias("at", "found")).withColumn("value", F.col("found.value"))
    return rows.select("id", "hash", F.col("at").cast("long").alias("at"), F.col("found.line").alias("line"),
                       F.xxhash64("value").alias("name"), word_count("value").alias("words"))


def _runs(lines: DataFrame, least: int) -> DataFrame:
    """From every line the shortest runs of ``least`` words that start and that end there.

    ``first`` and ``last`` number their lines; ``count``, ``head`` and ``tail`` are equal for equal runs.
    """
    rows = lines.withColumn("part", F.col("at") - F.row_number().over(Window.partitionBy("id", "hash").orderBy("at")))
    part = Window.partitionBy("id", "hash", "part")
    order = part.orderBy("at")
    rows = rows.withColumns({"upto": F.sum("words").over(order), "all": F.sum("words").over(part), "next1": F.col("name"), "back1": F.col("name")})
    size, sizes = 1, [1]
    while 2 * size <= least:
        rows = rows.withColumns({f"next{2 * size}": F.xxhash64(f"next{size}", F.lead(f"next{size}", size).over(order)),
                                 f"back{2 * size}": F.xxhash64(F.lag(f"back{size}", size).over(order), f"back{size}")})
        size *= 2
        sizes.append(size)
    rows = rows.select("id", "hash", "part", "at", "line", "upto", "all", (F.col("upto") - F.col("words")).alias("before"),
                       F.array(*(f"next{s}" for s in sizes)).alias("next"), F.array(*(f"back{s}" for s in sizes)).alias("back"))
    here = F.struct("at", "line", "next", "back")
    ahead = part.orderBy("before").rangeBetween(0, least - 1)
    behind = part.orderBy("upto").rangeBetween(1 - least, 0)
    rows = rows.select("id", "hash", "upto", "all", "before", here.alias("here"), F.last(here).over(ahead).alias("end"), F.first(here).over(behind).alias("start"))

    def run(start: Column, end: Column, long_enough: Column) -> Column:
        count = end["at"] - start["at"] + 1
        power = F.length(F.bin(count))  # one more than the power of two that fits in
        return F.when(long_enough, F.struct(start["at"].alias("at"), start["line"].alias("first"), end["line"].alias("last"), count.alias("count"),
                                            F.element_at(start["next"], power).alias("head"), F.element_at(end["back"], power).alias("tail")))

    both = F.array(run(F.col("here"), F.col("end"), F.col("all") - F.col("before") >= least), run(F.col("start"), F.col("here"), F.col("upto") >= least))
    return rows.select("id", "hash", F.explode(F.array_distinct(F.array_compact(both))).alias("run")).select("id", "hash", "run.*")


def without_repeated_lines(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted, and ``lines_removed``.

    A run counts if it has ``least`` words or more; the copy in the document with the
    smallest ``doc_id`` (null first), at its first place, stays. Copies that overlap
    the first one stay too. Every deleted line thus still stands somewhere before. A text of which all is
    deleted becomes empty; null texts stay null. Rows that repeat both id and text count as
    one document and keep the same lines. All other columns are passed on.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    rows = _place(rows)
    # Numbering the lines of a repeated row twice would tear its runs apart.
    once = rows.where("text is not null").groupBy("id", "hash").agg(F.first("text").alias("text"))
    lines = stored(_lines(once), "lines")
    repeated = lines.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    runs = stored(_runs(lines.join(repeated, "name", "left_semi"), least), "line-runs")

    kind, place = ["count", "head", "tail"], F.struct("id", "hash", "at")
    first = runs.groupBy(*kind).agg(F.min(place).alias("kept"), F.max(place).alias("latest")).where("kept < latest").drop("latest")
    same_text = (F.col("id") == F.col("kept.id")) & (F.col("hash") == F.col("kept.hash"))
    copies = runs.join(first, kind).where(~same_text | (F.col("at") >= F.col("kept.at") + F.col("count")))
    gone = (copies.select("id", "hash", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("id", "hash").agg(F.collect_set("line").alias("gone")))

    split = rows.join(gone, ["id", "hash"], "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", _LINE_BREAK, -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), _LINE_BREAK))
    found = split.select("row", text.alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns),
                        F.greatest("lines_removed", F.lit(0)).alias("lines_removed"))


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """All documents without the later copies of line runs of 50 words or more."""
    return without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with repeated line runs deleted, and ``n_chars`` brought up to date."""
    found = without_repeated_lines(docs).drop("lines_removed")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
