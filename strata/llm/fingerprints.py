"""Fingerprints of documents that tell how much of one text is held in another, however unequal their lengths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import content_hash, range_bucket
from strata.sources.tables import read_table

WORDS = 5
# Share of all possible hashes that a fingerprint keeps, and the least number kept of a short text.
FRACTION = 1 / 16
LEAST = 32
# Neighbouring documents that are sorted together, some MB of text.
TEXTS_PER_RANGE = 2000

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, words: int = WORDS, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """A text's sketch: struct of ``hashes``, ascending, and ``up_to``, the greatest hash it would have kept.

    Every ``words`` neighbouring words are hashed to 64 bits (a shorter text as
    a whole), and all distinct hashes in the lowest ``fraction`` of their range
    are kept. So the sketch grows with the text, two sketches kept at the same
    fraction can be compared and merged whatever the lengths of their texts,
    and equal texts have equal sketches. A text with fewer than ``least`` such
    hashes keeps its ``least`` lowest ones. A null text counts as empty; texts
    without words have no hashes. Everything runs in the JVM; a text is held in
    memory by its task.
    """
    cut = F.lit(_LOWEST + int(fraction * 2**64)).cast("long")
    blank = F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+")
    hashed = F.transform(F.filter(blank, lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        # Single elements are read in constant time; a slice would copy the whole array for every shingle.
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
        )

    def lowest(all_hashes: Column) -> Column:
        return _once(F.sort_array(F.array_distinct(all_hashes)), lambda s: F.struct(
            F.when(F.size(s) <= least, F.lit(_HIGHEST)).otherwise(F.element_at(s, F.least(F.size(s), F.lit(least)))).alias("up_to"),
            F.slice(s, 1, least).alias("hashes"),
        ))

    def sketch(all_hashes: Column) -> Column:
        low = F.array_distinct(F.filter(all_hashes, lambda h: h <= cut))
        return _once(low, lambda kept: F.when(
            F.size(kept) >= least, F.struct(cut.alias("up_to"), F.sort_array(kept).alias("hashes"))
        ).otherwise(lowest(all_hashes)))

    return _once(_once(hashed, shingles), sketch)


def _compared(a: Column, b: Column, use: Callable[[Column, Column, Column], Column]) -> Column:
    """``use`` over the range of hashes that both sketches cover: its end and the hashes of each sketch in it."""
    def inside(both: Column) -> Column:
        kept = [F.filter(both[s]["hashes"], lambda h: h <= both["up_to"]) for s in "ab"]
        return _once(F.struct(kept[0].alias("a"), kept[1].alias("b")), lambda k: use(both["up_to"], k["a"], k["b"]))

    return _once(F.struct(a.alias("a"), b.alias("b")), lambda pair: _once(
        F.struct(pair["a"].alias("a"), pair["b"].alias("b"), F.least(pair["a"]["up_to"], pair["b"]["up_to"]).alias("up_to")), inside
    ))


def containment(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of the smaller text's shingles that the other text holds too.

    Two texts without words are alike (1); a text without any hash in the common range is like no other (0).
    """
    def share(_: Column, x: Column, y: Column) -> Column:
        smaller = F.least(F.size(x), F.size(y))
        return F.when(smaller > 0, F.size(F.array_intersect(x, y)) / smaller).when(F.greatest(F.size(x), F.size(y)) > 0, 0.0).otherwise(1.0)

    return _compared(a, b, share)


def merged(a: Column, b: Column) -> Column:
    """The sketch of both texts together."""
    return _compared(a, b, lambda up_to, x, y: F.struct(up_to.alias("up_to"), F.sort_array(F.array_union(x, y)).alias("hashes")))


def as_text(sketch: Column) -> Column:
    """A sketch in hexadecimal: ``up_to``, a colon, and 16 digits for every hash."""
    digits = F.transform(sketch.getField("hashes"), lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.lower(F.concat(F.lpad(F.hex(sketch.getField("up_to")), 16, "0"), F.lit(":"), F.array_join(digits, "")))


def with_next(df: DataFrame, order: str, columns: dict[str, str], rows_per_range: int = TEXTS_PER_RANGE) -> DataFrame:
    """``df`` with ``columns`` (name: new name) of the next row by descending ``order``; after the last row comes the first.

    Each task sorts one range of rows, to which the first row of the range
    after it is lent. Rows without a value in ``order`` have no next row;
    rows with equal values stand by their content.
    """
    value, rows = F.col(f"`{order}`"), df.count()
    # Rows without a value need no order: they are dealt out by their content.
    apart = -1 - F.pmod(content_hash(df), F.lit(rows // rows_per_range + 1))
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), value.alias("value"), content_hash(df).alias("tie"),
        F.when(value.isNotNull(), range_bucket(df, order, rows, rows_per_range)).otherwise(apart).cast("long").alias("range"),
    )
    firsts = sorted(map(tuple, keyed.where("range >= 0").groupBy("range").agg(F.max("value")).collect()))
    # A range's highest row follows the lowest one of the range above; the very highest follows the very lowest.
    lent = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    kind = df.schema[order].dataType.simpleString()
    borrowers = F.broadcast(df.sparkSession.createDataFrame(lent, f"value {kind}, lent_to long"))  # a row per range
    dealt = keyed.join(borrowers, "value", "left").select(
        "row", "value", "tie", F.posexplode(F.array_compact(F.array("range", "lent_to"))).alias("lent", "range")
    )
    ordered = Window.partitionBy("range").orderBy("lent", F.desc("value"), "tie")
    following = [F.when(F.col("value").isNotNull(), F.lead(F.col("row")[c]).over(ordered)).alias(n) for c, n in columns.items()]
    return dealt.select("row", "lent", *following).where("lent = 0").select("row.*", *columns.values())


def documents_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, tried out on an edit: the last third of a text gives way to the next text's start.

    ``near_edited`` and ``near_next`` compare a document with its edited text and with the next document.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("sketch", fingerprint(F.col("text"))).withColumn("n_chars", F.char_length("text").cast("long"))
    paired = with_next(marked, "doc_id", {"text": "next_text", "sketch": "next_sketch"})
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left(F.coalesce("next_text", F.lit("")), third))
    return paired.withColumn("edited", edited).withColumn("edited_sketch", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
