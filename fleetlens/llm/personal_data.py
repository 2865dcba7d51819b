"""Personal data and secrets in texts, with Spark SQL functions only.

Regular expressions propose spans, validators confirm them (Luhn for payment
cards, modulo 97 for bank accounts, value ranges for addresses) and words just
before a span adjust its score. Kinds that many harmless strings look like
need such a word to be reported. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, named, table

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


class Kind(NamedTuple):
    """What proposes a span of this kind, what its text must hold to be worth a search, and how it is scored.

    A look-behind or a possessive quantifier only spares the matcher retries that can't succeed; it never changes
    which spans match.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]{2}|[0-9][ -][0-9]", 0.8, "card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", 0.3, "ssn|social|security"),
    Kind("secret", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+", "[0-9]", 0.2, "password|passwd|secret|token|key"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _checks(kind: str, found: Column) -> Column:
    """Whether a proposed span passes the validator of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        figure = lambda i: F.substr(digits, -i, F.lit(1)).cast("int")
        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                            lambda sum_, i: sum_ + F.when(i % 2 == 0, doubled(figure(i))).otherwise(figure(i)))
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)
    if kind == "iban":
        plain = F.translate(found, " ", "")
        turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
        value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
            (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
        return rest == 1
    if kind == "secret":
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return F.lit(True)


def _placed(text: Column, matches: Column, kind: Kind) -> Column:
    """Offsets of the matches, from the lengths of what lies between them."""
    start = F.array().cast("array<struct<start:int,end:int,found:string>>")
    gaps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("found"))
    step = lambda seen, x: F.struct(
        (seen["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
        F.when(x["found"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(F.struct(
            (seen["at"] + F.length(x["gap"])).alias("start"),
            (seen["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end"), x["found"].alias("found"))))).alias("spans"))
    return F.aggregate(gaps, F.struct(F.lit(0).alias("at"), start.alias("spans")), step, lambda seen: seen["spans"])


def _scored(text: Column, spans: Column, rank: int, kind: Kind) -> Column:
    """Spans that pass their validator, as (start, rank, end, kind, score)."""
    before = lambda x: F.lower(F.substr(text, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS))))
    score = lambda x: F.lit(kind.score) + F.when(before(x).rlike(rf"(?<![a-z])(?:{kind.context})"), 0.4).otherwise(0.0)
    if kind.name == "secret":  # access keys with a fixed beginning need no word before them
        plain = score
        score = lambda x: F.when(x["found"].rlike("^AKIA[0-9A-Z]{16}$"), 0.9).otherwise(plain(x))
    rows = F.transform(F.filter(spans, lambda x: _checks(kind.name, x["found"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind.name).alias("kind"),
        F.least(score(x), F.lit(1.0)).alias("score")))
    return rows if kind.name in BASE_KINDS else F.filter(rows, lambda x: x["score"] >= LEAST_SCORE)


def personal_data(docs: DataFrame, keep: Sequence[str], text: str = "text", spans: str = "spans") -> DataFrame:
    """The columns ``keep`` and, for each whole text, the array ``spans`` of (start, rank, end, kind, score).

    Spans are ordered by start, then in the order of KINDS; spans of one kind never overlap. Emails, IP addresses,
    cards and international phone numbers are reported whenever they pass their validator, the other kinds from a
    score of LEAST_SCORE on. A null or empty text has an empty array; repeated rows get equal arrays.
    """
    body = fresh(docs, "body")
    rows = docs.select(*(named(docs, c) for c in keep), F.coalesce(named(docs, text).cast("string"), F.lit("")).alias(body))
    names = {k.name: f"{body}_{k.name}" for k in KINDS}
    none = F.array().cast("array<string>")
    has = lambda k: F.col(body).contains("@") if k.hint == "@" else F.col(body).rlike(k.hint)
    # Each step is a projection of its own: Spark then works out every match once, and splits only texts that have one.
    rows = rows.select("*", *(F.when(has(k), F.regexp_extract_all(F.col(body), F.lit(k.pattern), F.lit(0))).otherwise(none).alias(names[k.name]) for k in KINDS))
    found = [F.when(F.size(names[k.name]) > 0, _scored(F.col(body), _placed(F.col(body), F.col(names[k.name]), k), i, k))
             .otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")) for i, k in enumerate(KINDS)]
    return rows.select(*(named(rows, c) for c in keep), F.array_sort(F.concat(*found)).alias(spans))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one. Null stays null."""
    step = lambda done, x: F.when(x["start"] < done["at"], F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["text"].alias("text"))).otherwise(
        F.struct(x["end"].alias("at"), F.concat(done["text"], F.substr(text, done["at"] + 1, x["start"] - done["at"]),
                                                F.lit("["), F.upper(x["kind"]), F.lit("]")).alias("text")))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1))))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, offsets and a digest of the personal data in every document."""
    docs = table(spark, base, "documents")
    found = personal_data(docs, ["doc_id"])
    of = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base_spans = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(of(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(line(base_spans).cast("binary"), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda x: x["score"]).alias("scores"))
