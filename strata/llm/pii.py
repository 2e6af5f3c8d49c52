"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a Spark SQL expression. Patterns are written so that Java's
matcher neither backtracks over long runs nor recurses on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

# Spans scoring at least this are reported.
LEAST_SCORE = 0.5
# Characters before a span that are searched for context words, and what one adds to the score.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CHUNK = 128

LABEL = "[A-Za-z0-9-]"
LOCAL = "[A-Za-z0-9._%+-]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` must match wherever ``pattern`` can, and is quick to test.
    ``recast``, a (pattern, character) pair, swaps single characters first so
    that ``pattern`` needs no repeated groups; offsets are unaffected.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    recast: tuple[str, str] | None = None


KINDS = [
    Kind(
        "email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{LABEL}++\.[A-Za-z0-9.-]++", "@", 0.9, "mail|contact",
        # Only dots inside a domain name stay dots.
        (rf"(?<!{LABEL})\.|\.(?!{LABEL})", "_"),
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "address|server|host|ip"),
    Kind(
        "card", r"[0-9][0-9\x20-]++", r"[0-9](?:[\x20-]?[0-9]){11}", 0.8, "card|visa|credit|payment",
        # Only blanks and hyphens between two digits stay.
        (r"(?<![0-9])[\x20-]|[\x20-](?![0-9])", "x"),
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank",
    ),
    Kind("ssn", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", 0.3, "ssn|social|security"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    n = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when((n - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number has valid ISO 7064 check digits (as in IBANs)."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) >= 65
        return F.when(letter, rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Array of (start, rank, end, kind, score) of one kind; offsets in characters, the end exclusive."""
    subject = F.regexp_replace(text, *kind.recast) if kind.recast else text
    matches = F.regexp_extract_all(subject, F.lit(kind.pattern), F.lit(0))
    # What lies between the matches gives their offsets.
    parts = F.arrays_zip(F.split(subject, kind.pattern, -1).alias("gap"), matches.alias("match"))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    # Appending copies an array, so texts with very many matches are placed chunk by chunk.
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / CHUNK)), lambda i: F.slice(parts, i.cast("int") * CHUNK + 1, CHUNK))

    def place_chunk(done: Column, chunk: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        return F.concat(done, F.array(F.aggregate(chunk, F.struct(at.alias("at"), empty.alias("out")), place)))

    nothing = F.array().cast("array<struct<at:int,out:array<struct<start:int,end:int,match:string>>>>")
    placed = F.flatten(F.transform(F.aggregate(chunks, nothing, place_chunk), lambda chunk: chunk["out"]))
    good = F.filter(placed, lambda s: _confirmed(kind.name, s["match"]))

    def scored(s: Column) -> Column:
        since = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.substring(text, since + 1, s["start"] - since).rlike(rf"(?i)\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    found = F.filter(F.transform(good, scored), lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.hint), found)


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``pii``: an array of (start, rank, end, kind, score) ordered by start, then by kind as listed.

    Matches of one kind never overlap; different kinds may. Null and empty
    texts have an empty array. An existing column ``pii`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    found = [F.coalesce(_spans(body, i, kind), none) for i, kind in enumerate(KINDS)]
    return docs.withColumn("pii", F.array_sort(F.concat(*found)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def pii_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_pii(docs).select("doc_id", "pii")
    counts = [_count(F.col("pii"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("pii", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans")
    )
