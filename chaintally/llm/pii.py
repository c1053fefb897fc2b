"""Finding personal data in texts, with column expressions alone.

A regular expression proposes spans of each kind, a validator confirms them (ranges for
addresses, the Luhn sum for cards, digit counts for phones, the remainder by 97 for bank
accounts), and words just before a span that name its kind raise its score. The four
wide patterns of `KINDS` come first; narrower ones then look for what those missed, such
as a card number right after a phone number, and need a score of `LEAST_SCORE`.

Patterns are written so that matching takes time in proportion to the text: a run of
characters is entered at its start only, and loops that can't help are not retried.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.tables import read

LEAST_SCORE = 0.5
#: What a word that names the kind adds, within so many characters before the span.
CONTEXT_SCORE, CONTEXT_CHARS = 0.3, 40

_SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


def luhn(value: Column) -> Column:
    """Whether the digits pass the check sum that cards carry: every second digit from the right counts twice."""
    backwards = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(backwards), F.lit(1))), F.lit(0), add) % 10 == 0


def remainder_by_97(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_MAIL = r"\b(e-?mail|mail|courriel|correo|contact|kontakt)"
_ADDRESS = r"\b(ip|host|server|address|adresse)\b"
_CARD = r"\b(card|visa|mastercard|carte|karte|tarjeta)\b"
_PHONE = r"\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono|llamar)"
_BYTES = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})([.]|$)){4}$"

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, _MAIL),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(_BYTES), 0.6, _ADDRESS),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])", luhn, 0.7, _CARD),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", digit_count(8, 15), 0.7, _PHONE),
)
MORE_KINDS = (
    Kind("card", r"(?<![0-9])[0-9]{16}(?![0-9])", luhn, 0.6, _CARD),
    Kind("phone", r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])", digit_count(8, 15), 0.6, _PHONE),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", remainder_by_97, 0.9, r"\b(iban|account|konto|compte|cuenta)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\b(ssn|social security)\b"),
)


def spans(text: Column, kind: Kind) -> Column:
    """The valid spans of one kind, in order; positions count characters.

    What stands between the matches gives their places: both come from the same
    search, so their lengths add up to each start.
    """
    pattern = F.lit(kind.pattern)
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        value, start = pair["value"], state["at"] + F.length(pair["before"])
        named = F.lower(F.right(pair["before"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(named, CONTEXT_SCORE).otherwise(0.0))
        end = start + F.coalesce(F.length(value), F.lit(0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"), score.alias("score"))
        valid = value.isNotNull() & kind.valid(value)
        return F.struct(end.alias("at"), F.when(valid, F.concat(state["found"], F.array(span))).otherwise(state["found"]).cast(_SPANS).alias("found"))

    return F.when(text.rlike(kind.pattern), F.aggregate(pairs, empty, add, lambda state: state["found"])).otherwise(F.array().cast(_SPANS))


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with ``base`` and ``more``: arrays of spans (kind, start, end, value, score).

    ``base`` holds every valid match of `KINDS`, by kind and place. ``more`` holds
    matches of `MORE_KINDS` that reach `LEAST_SCORE` and touch no base span. A null or
    empty text has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"))
    found = rows.select("row", F.concat(*(spans(F.col("text"), k) for k in KINDS)).alias("base"),
                        F.concat(*(spans(F.col("text"), k) for k in MORE_KINDS)).alias("more"))

    def fresh(span: Column) -> Column:
        return (span["score"] >= LEAST_SCORE) & ~F.exists("base", lambda b: (b["kind"] == span["kind"]) & (b["start"] < span["end"]) & (span["start"] < b["end"]))

    return found.withColumn("more", F.when(F.size("more") > 0, F.filter("more", fresh)).otherwise(F.col("more")))


def places(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by kind and place."""
    kinds = F.array(*(F.lit(k) for k in dict.fromkeys(k.name for k in KINDS + MORE_KINDS)))
    order = F.array_sort(F.transform(found, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def count(name: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select("row.doc_id", *(count(k.name) for k in KINDS), F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(F.concat("base", "more")).alias("spans"))
