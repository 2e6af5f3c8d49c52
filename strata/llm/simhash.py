"""Near-duplicate documents by SimHash fingerprints and an inverted index of their byte positions."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import components
from strata.llm.rows import settled, with_text_columns
from strata.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
POSITIONS = 8
# Fingerprints per task when the index is searched.
ROWS_PER_TASK = 50_000
# Links a search task keeps before it reduces them to one tree per component.
LINKS_HELD = 1_000_000


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased word shingles: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    last = ends[min(width, len(words)) - 1 :].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text: str = "text", width: int = SHINGLE_WORDS, carry=None) -> DataFrame:
    """``docs`` with ``simhash`` (a signed 64-bit integer) of every whole text; texts without words have 0."""
    fields = T.StructType([T.StructField("simhash", T.LongType())])
    return with_text_columns(docs, text, fields, lambda texts: [[fingerprint(t, width) for t in texts]], carry)


@cache
def index_terms(most_bits: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that close fingerprints agree on all positions of at least one set.

    Fingerprints that differ in b bits share at least 8 - b whole bytes, so
    the sets must meet every choice of 8 - b positions; they are picked greedily.
    """
    open_choices = set(combinations(range(POSITIONS), POSITIONS - most_bits))
    terms = []
    while open_choices:
        best = max(combinations(range(POSITIONS), size), key=lambda t: sum(set(t) <= set(c) for c in open_choices))
        terms.append(best)
        open_choices = {c for c in open_choices if not set(best) <= set(c)}
    return terms


def term_size(rows: int, most_bits: int) -> int:
    """Bytes per index term: enough that unrelated fingerprints seldom share one."""
    size = 2
    while 256**size < 8 * rows and size < POSITIONS - most_bits:
        size += 1
    return size


def _least_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least member of each node's component, for links between nodes 0 to n - 1."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def search_terms(term: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``most_bits`` of each other that share a term.

    Every pair with a common term is looked at: its equal bytes are tallied,
    pairs below the guaranteed number of matches are passed over, the others
    are verified on their differing bits. Of the links found only a spanning
    star per component is returned, never all pairs.
    """
    order = np.argsort(term, kind="stable")
    term, prints = term[order], prints[order]
    n = len(term)
    left, right, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    at, step = np.arange(n - 1), 1
    while True:
        at = at[at + step < n]
        at = at[term[at] == term[at + step]]
        if not len(at):
            break
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= POSITIONS - most_bits)
        near = near[np.bitwise_count(differ[near].view(np.uint64)) <= most_bits]
        left.append(at[near])
        right.append(at[near] + step)
        held += len(near)
        if held > LINKS_HELD:
            label = _least_labels(np.concatenate(left), np.concatenate(right), n)
            moved = np.flatnonzero(label != np.arange(n))
            left, right, held = [moved], [label[moved]], 0
        step += 1
    label = _least_labels(np.concatenate(left), np.concatenate(right), n)
    moved = np.flatnonzero(label != np.arange(n))
    return prints[moved], prints[label[moved]]


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(a, b): fingerprint pairs that connect everything within ``most_bits`` bits.

    ``prints`` has one column of distinct fingerprints. A single byte at a
    position would list 1/256 of all fingerprints, so the index terms join
    several positional bytes, chosen so that no pair within reach is lost.
    """
    rows = prints.count()
    size = term_size(rows, most_bits)
    terms = index_terms(most_bits, size)
    name = prints.columns[0]

    def term(k: int, positions: tuple[int, ...]) -> Column:
        mask = int.from_bytes(bytes(255 if i in positions else 0 for i in range(POSITIONS)), "big", signed=True)
        return F.xxhash64(F.lit(k), F.col(name).bitwiseAND(F.lit(mask)))

    indexed = prints.select(F.col(name).alias("simhash"), F.explode(F.array(*[term(k, t) for k, t in enumerate(terms)])).alias("term"))
    # Terms listing one fingerprint can't link anything; both steps use the same shuffle by term.
    tasks = max(1, rows * len(terms) // ROWS_PER_TASK)
    found = indexed.withColumn("task", F.pmod("term", F.lit(max(tasks, 64))))

    def search(table: pa.Table) -> pa.Table:
        a, b = search_terms(table["term"].to_numpy(), table["simhash"].to_numpy().astype(np.int64), most_bits)
        return pa.table({"a": a, "b": b})

    return found.groupBy("task").applyInArrow(search, "a long, b long").distinct()


def fingerprint_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(simhash, root): the group of each distinct fingerprint that has others within ``most_bits``, step by step."""
    return components(near_links(prints, most_bits)).toDF("simhash", "root")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """(doc_id, text_hash, simhash, group, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in ``most_bits`` bits or
    fewer; ``component_id`` is the least id reachable over links, itself
    included. Copies are reduced to their fingerprint before any comparison.
    ``group`` names the component by its least fingerprint; if no row of it has
    an id, ``component_id`` is null. Null, empty and blank texts have
    fingerprint 0 and link like any other. An empty table gives an empty result.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _text_hash(text).alias("text_hash"))
    prints = settled(with_fingerprints(narrow, width=width, carry=["doc_id", "text_hash"]))
    distinct = settled(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")))
    groups = components(near_links(distinct.select("simhash"), most_bits)).toDF("simhash", "root")
    member = distinct.join(groups, "simhash", "left").withColumn("group", F.coalesce("root", "simhash")).drop("root")
    least = member.groupBy("group").agg(F.min("least").alias("component_id"))
    named = member.join(least, "group").select("simhash", "group", "component_id")
    return prints.join(named, "simhash").select("doc_id", "text_hash", "simhash", "group", "component_id")


def _text_hash(text: str):
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least id (rows without an id come last)."""
    found, kind = near_duplicates(docs, text, doc_id, **options), docs.schema[doc_id].dataType
    no_id = F.lit("" if isinstance(kind, T.StringType) else 0).cast(kind)
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", no_id).alias("id"), "text_hash")
    rows = found.groupBy("group", key.alias("key")).agg(F.count("*").alias("rows"))
    stay = settled(rows.groupBy("group").agg(F.min(F.struct("key", "rows")).alias("first")).select("first.key.*", "first.rows"))
    keys = ["none", "id", "text_hash"]
    packed = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).isNull().alias("none"), F.coalesce(doc_id, no_id).alias("id"),
        _text_hash(text).alias("text_hash"),
    )
    kept = packed.join(stay.select(keys), keys, "left_semi")
    repeated = stay.agg(F.max("rows")).first()[0] or 0
    return (kept.dropDuplicates(keys) if repeated > 1 else kept).select("row.*")


def documents_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
