"""Removing passages that repeat across documents: MinHash banding of paragraphs, exact Jaccard, components.

Passages are copied into the middle of other text, so line breaks don't mark
them. Paragraphs are therefore placed where the text itself says so: around
words whose five-word shingle has the least hash for some distance. Equal
passages get equal places wherever they stand. Short pieces between and around
these places find equal text; paragraphs of 50 words around the pieces that
repeat also find passages with changed words, and the words where they end.

Few of these places stand in more than one text. They are counted first, by one
hash each, and only around those the words are gathered and compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.rows import settled, slices
from strata.sources.tables import read_table

SHINGLE = 5
# No two cuts are farther apart than this, so 22 shared words hold a common cut.
LONGEST = 18
# Words of the pieces before and after each cut: one of the two lies inside any 25 shared words.
BLOCK = 15
# One changed word leaves paragraphs of this many words a Jaccard similarity of 41 / 51 = 0.804.
# Those that similar always share 25 words in a row, so only paragraphs around repeated pieces count.
PARAGRAPH = 50
# Paragraphs begin so many words apart before a cut: 60 shared words hold a whole one.
STEP = 10
# One minimum per band: paragraphs with a Jaccard similarity of 0.8 share one of four with a
# chance of 1 - 0.2 ** 4 = 0.998. A passage has a paragraph for each of its cuts, hashed independently.
BANDS = 4
SIMILARITY = 0.8
# Repeated paragraphs with at most this many words between them form one passage, which is
# reported from this many words.
JOIN_WORDS = 6
LEAST_WORDS = 20


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _sliding(h: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done, out = 1, h
    while done < width:
        step = min(done, width - done)
        out = pick(out[: len(out) - step], out[step:])
        done += step
    return out


def _shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every five-word shingle, and which of them are cuts: the least of any ``LONGEST`` neighbours."""
    words = text.lower().split()
    n = max(0, len(words) - SHINGLE + 1)
    code = _mix(np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1))
    h = np.zeros(n, np.uint64)
    for i in range(SHINGLE if n else 0):
        h = _mix(h + code[i : n + i])
    if n < LONGEST:
        return h, np.zeros(0, np.int64)
    edge = np.zeros(LONGEST - 1, np.uint64)
    least = np.concatenate([edge, _sliding(h, LONGEST, np.minimum), edge])
    cuts = np.flatnonzero(_sliding(least, LONGEST, np.maximum) == h)
    # Text that repeats a few words over and over has one cut, not one per repeat.
    return h, cuts[np.append(True, h[cuts[1:]] != h[cuts[:-1]])]


def cut_hashes(text: bytes) -> tuple[np.ndarray]:
    """The different shingles at which the pieces of a text begin: its first one and those of its cuts."""
    h, cuts = _shingles(text)
    return (np.unique(np.append(h[:1], h[cuts])).view(np.int64),)


def surroundings(text: bytes, wanted: list[int]) -> tuple[np.ndarray, ...]:
    """(cut, start, last, after, digests, around) of the cuts of a text, and of its beginning, whose shingles are ``wanted``.

    ``after`` is the next cut or the text's end, ``last`` the text's last
    shingle. ``digests`` tell the three pieces of ``_piece_ends`` apart (0: the
    text has no such piece; at its beginning only the first counts). ``around``
    has three bytes of each shingle of all paragraphs around the cut and of
    ``STEP`` words on both sides. Beyond the text, its first or last shingle is repeated.
    """
    h, cuts = _shingles(text)
    words = len(h) + SHINGLE - 1
    edges = np.unique(np.concatenate([np.arange(min(len(h), 1)), cuts, [words]]))
    at = np.flatnonzero(np.isin(h[edges[:-1]].view(np.int64), wanted))
    cut, after = edges[at], edges[at + 1]
    start, end = _piece_ends(cut, after)
    whole = (start >= 0) & (end <= words) & (end - start >= SHINGLE)
    whole[:, 1:] &= np.isin(cut, cuts)[:, None]
    total = np.append(np.uint64(0), np.cumsum(_mix(h)))
    digests = np.where(whole, total[np.where(whole, end - SHINGLE + 1, 0)] - total[np.where(whole, start, 0)], np.uint64(0))
    near = cut[:, None] + np.arange(-PARAGRAPH, PARAGRAPH - SHINGLE + 1 + STEP)
    around = h[np.clip(near, 0, len(h) - 1)] if len(cut) else np.zeros(near.shape, np.uint64)
    around = np.ascontiguousarray(around).view(np.uint8).reshape(*near.shape, 8)[:, :, 5:].reshape(len(cut), 3 * near.shape[1])
    last = np.full(len(cut), len(h) - 1)
    return h[cut].view(np.int64), *(x.astype(np.int32) for x in (cut, last, after)), digests.view(np.int64), around


def _piece_ends(cut: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the pieces at each cut: up to the next one, and ``BLOCK`` words behind and before it."""
    return np.stack([cut, cut, cut + SHINGLE - BLOCK], 1), np.stack([after, cut + BLOCK, cut + SHINGLE], 1)


def _column(values: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(values)
    if values.ndim == 1:
        return pa.array(values)
    if values.dtype == np.uint8:
        return pa.array(map(bytes, values), pa.binary())
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _each_text(docs: DataFrame, measure: Callable[..., tuple[np.ndarray, ...]], carry: list[str], fields: str) -> DataFrame:
    """The rows that ``measure`` makes of each text (first column) and the columns that are not carried."""
    given = docs.select(F.encode("text", "UTF-8").alias("text"), *[c for c in docs.columns if c != "text"]).where("text is not null")
    names = [f.split()[0] for f in fields.split(", ")]
    inputs = ["text", *[c for c in given.columns if c not in ("text", *carry)]]

    def run(batches):
        for batch in batches:
            for part in slices(batch, 0):
                rows = [measure(*row) for row in zip(*[part.column(part.schema.get_field_index(c)).to_pylist() for c in inputs])]
                if not rows:
                    continue
                owner = pa.array(np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows]))
                kept = [part.column(part.schema.get_field_index(c)).take(owner) for c in carry]
                yield pa.RecordBatch.from_arrays([*kept, *map(_column, zip(*rows))], names=[*carry, *names])

    return given.mapInArrow(run, ", ".join([*[f"{c} {given.schema[c].dataType.simpleString()}" for c in carry], fields]))


def _rare_first(sets: np.ndarray) -> np.ndarray:
    """The members of every row renumbered by how few rows of the table have them, the rarest first."""
    _, member, often = np.unique(sets, return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int32)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often), dtype=np.int32)
    return np.sort(rank[member.reshape(sets.shape)], axis=1)


def similar_sets(ordered: list[list[int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Pairs that connect all sets with a Jaccard similarity of ``SIMILARITY`` or more, and the component of each set.

    Every set lists its rarest members first.

    Sets that similar share one of their few rarest members (a prefix filter),
    so even where all sets have a common member only few pairs are compared.
    """
    holders, root, links, sets = defaultdict(list), list(range(len(ordered))), [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, members in enumerate(ordered):
        own = set(members)
        if len(own) < len(members):
            members = list(dict.fromkeys(members))
        rare = members[: len(own) - math.ceil(SIMILARITY * len(own)) + 1]
        for j in {j for x in rare for j in holders[x]}:
            if find(i) != find(j):
                both = len(own & sets[j])
                if both >= SIMILARITY * (len(own) + len(sets[j]) - both):
                    links.append((i, j))
                    root[find(i)] = find(j)
        for x in rare:
            holders[x].append(i)
        sets.append(own)
    return links, [find(i) for i in range(len(ordered))]


def _members(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which values of each row of ``some`` the same row of ``others`` has."""
    parts = [(some[i : i + 500, :, None] == others[i : i + 500, None, :]).any(axis=2) for i in range(0, len(some), 500)]
    return np.concatenate([np.zeros((0, some.shape[1]), bool), *parts])


def _similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sets in the same rows of ``a`` and ``b`` have a Jaccard similarity of ``SIMILARITY`` or more."""
    a, b = np.sort(a, axis=1), np.sort(b, axis=1)
    new = [np.diff(x, axis=1, prepend=-1) != 0 for x in (a, b)]
    both = (_members(a, b) & new[0]).sum(axis=1)
    return both >= SIMILARITY * (new[0].sum(axis=1) + new[1].sum(axis=1) - both)


def _common_parts(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last shingle of paragraphs that similar ones share, followed beyond the paragraphs' ends."""
    size, at = own.shape[1], np.arange(own.shape[1])
    inner = _members(own[:, STEP:-STEP], other[:, STEP:-STEP])
    low, high = STEP + inner.argmax(axis=1), size - STEP - 1 - inner[:, ::-1].argmax(axis=1)
    apart = ~_members(own, other)
    low = np.where(apart & (at < low[:, None]), at, -1).max(axis=1) + 1
    high = np.where(apart & (at > high[:, None]), at, size).min(axis=1) - 1
    return low - STEP, high - STEP


def _extremes(key: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row the least ``low`` and the greatest ``high`` of the rows with its key."""
    if not len(key):
        return low, high
    _, group = np.unique(key, return_inverse=True)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    return np.minimum.reduceat(low[order], first)[group], np.maximum.reduceat(high[order], first)[group]


def _links(place: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all similar sets of the same place (two columns), and the component of each set."""
    root, order = np.arange(len(place)), np.argsort(place, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(place[order]) != 0)) if len(place) else root
    size = np.diff(np.append(first, len(place)))
    twos = np.stack([order[first[size == 2]], order[first[size == 2] + 1]], 1)
    twos = twos[_similar(sets[twos[:, 0]], sets[twos[:, 1]])]
    root[twos[:, 1]] = twos[:, 0]
    pairs = [twos]
    larger = order[np.repeat(size > 2, size)]
    ordered, begin = _rare_first(sets[larger]) if len(larger) else sets[:0], 0
    for n in size[size > 2]:
        own = larger[begin : begin + n]
        links, roots = similar_sets(ordered[begin : begin + n].tolist())
        pairs.append(own[np.array(links, np.int64).reshape(-1, 2)])
        root[own] = own[roots]
        begin += n
    return np.concatenate(pairs), root


def _near(place: np.ndarray, wide: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, low_at, high_at, least) of the paragraphs that are equal or similar to one of another document.

    ``low_at`` and ``high_at`` are the first and last shingle of the passage
    they share, ``least`` is the least document that has it.
    """
    own = wide[:, STEP:-STEP]
    digest = _mix(_mix(own.astype(np.uint64)).sum(axis=1, dtype=np.uint64) + place)
    low, high = _extremes(digest, low, high)
    # Equal paragraphs are compared once.
    _, one, which = np.unique(digest, return_index=True, return_inverse=True)
    place, wide, own, low, high = place[one], wide[one], own[one], low[one], high[one]
    # Only paragraphs that have a band value in common with a different one are compared.
    compared = np.zeros(len(one), bool)
    for b in range(BANDS):
        band = _mix(own.astype(np.uint64) + _mix(place + np.uint64(b + 1))[:, None]).min(axis=1, initial=np.uint64(2**64 - 1))
        _, group, often = np.unique(band, return_inverse=True, return_counts=True)
        compared |= often[group] > 1
    compared = np.flatnonzero(compared)
    pairs, roots = _links(place[compared], own[compared])
    root = np.arange(len(one))
    root[compared], pairs = compared[roots], compared[pairs]
    # Equal paragraphs of several documents are shared as a whole.
    whole = low != high
    low_at, high_at = np.where(whole, 0, PARAGRAPH), np.where(whole, PARAGRAPH - SHINGLE, -PARAGRAPH)
    for i, j in (pairs.T, pairs.T[::-1]):
        first, last = _common_parts(wide[i], wide[j])
        np.minimum.at(low_at, i, first)
        np.maximum.at(high_at, i, last)
    least, most = _extremes(root, low, high)
    row = np.flatnonzero((least != most)[which])
    return row, low_at[which[row]], high_at[which[row]], least[which[row]]


def _compare(table: pa.Table) -> pa.RecordBatch:
    """(id, body, start, end, low): what the texts share around their cuts with other documents.

    At each cut that is one span for what the text's own document has first,
    and one for what lesser documents have. Rows are sorted by cut.
    """
    cut, start, last, after, low, high = (table[c].to_numpy() for c in ("cut", "start", "last", "after", "low", "high"))
    digests = table["digests"].combine_chunks().flatten().to_numpy().reshape(len(cut), -1)
    packed = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(len(cut), -1, 3)
    around = np.zeros((*packed.shape[:2], 4), np.uint8)
    around[:, :, :3] = packed
    around = around.view(np.int32)[:, :, 0]
    starts, ends = _piece_ends(start, after)
    row, piece = np.nonzero(digests)
    least, most = _extremes(digests[row, piece], low[row], high[row])
    row, piece, least = (x[least != most] for x in (row, piece, least))
    found = [(row, starts[row, piece], ends[row, piece], least)]
    # Similar paragraphs share 25 words in a row, so only those around longer repeated pieces count.
    near = np.unique(row[found[0][2] - found[0][1] >= BLOCK])
    near = near[digests[near, 1:].any(axis=1)]
    for ahead in range(0, PARAGRAPH, STEP):
        place = _mix(cut[near].view(np.uint64) + np.uint64(ahead))
        begin = PARAGRAPH - STEP - ahead
        wide = around[near, begin : begin + PARAGRAPH - SHINGLE + 1 + 2 * STEP]
        row, low_at, high_at, least = _near(place, wide, low[near], high[near])
        row = near[row]
        at = lambda c: np.clip(start[row] - ahead + c, 0, last[row])
        found.append((row, at(low_at), at(high_at) + SHINGLE, least))
    # All of these hold the words at the cut, so they make one span.
    row, begin, end, least = (np.concatenate(x) for x in zip(*found))
    key = 2 * row + (least == low[row])
    begin, end = _extremes(key, begin, end)
    least, _ = _extremes(key, least, least)
    _, one = np.unique(key, return_index=True)
    row = row[one]
    columns = [pa.array(x, table["low"].type) for x in (low[row], least[one])]
    spans = [pa.array(x[one].astype(np.int32)) for x in (begin, end)]
    body = pa.array(table["body"].to_numpy()[row])
    return pa.RecordBatch.from_arrays([columns[0], body, *spans, columns[1]], names=["id", "body", "start", "end", "low"])


def _compare_cuts(batches):
    """``_compare`` over a stream of rows sorted by cut; only a cut that is not complete yet waits for the next batch."""
    waiting = []
    for batch in batches:
        cut = batch.column("cut").to_numpy()
        if not len(cut):
            continue
        last = int(np.searchsorted(cut, cut[-1]))
        if last or (waiting and waiting[-1].column("cut")[-1].as_py() != cut[0]):
            yield _compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _compare(pa.Table.from_batches(waiting))


def shared_spans(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, body, start, end, low): what different texts share around their cuts, for the least document of each text."""
    cuts = _each_text(docs.select("body", "text"), cut_hashes, ["body"], "cut long")
    # Nearly all cuts stand in one text only; the others are looked at with the words around them.
    same = Window.partitionBy("cut")
    mixed = cuts.withColumn("a", F.min("body").over(same)).withColumn("b", F.max("body").over(same)).where("a != b")
    wanted = mixed.groupBy("body").agg(F.collect_set("cut").alias("wanted")).join(texts.select("body", "low", "high"), "body")
    given = docs.join(wanted, "body").where("id = low").select("text", "body", "low", "high", "wanted")
    fields = "cut long, start int, last int, after int, digests array<long>, around binary"
    around = _each_text(given, surroundings, ["body", "low", "high"], fields)
    kind = docs.schema["id"].dataType.simpleString()
    # What shares a piece or has similar paragraphs at a cut has the cut in common, so each cut is whole within its task.
    placed = around.repartition("cut").sortWithinPartitions("cut")
    return placed.mapInArrow(_compare_cuts, f"id {kind}, body long, start int, end int, low {kind}")


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, start_word, end_word, first_doc_id, removed) for every passage that more than one document has.

    Words are counted from 0, the end is exclusive. Of each group of equal or
    similar passages the one in the document with the least id stays
    (``removed`` is false); the others can be cut. Repeats within one document
    are left alone. Null and short texts have no passages; rows without an id
    count as one document; an empty table gives an empty result. Ids other than
    whole numbers are taken as texts, in their order.
    """
    named_by, body = F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("string")
    if isinstance(docs.schema[doc_id].dataType, T.IntegralType):
        given, unnamed, back = named_by.cast("long"), F.lit(-(2**63)), lambda c: F.col(c)
    else:  # a mark before each id tells the empty one from none
        given, unnamed, back = F.concat(F.lit("="), named_by.cast("string")), F.lit(""), lambda c: F.substr(c, F.lit(2))
    docs = docs.select(F.coalesce(given, unnamed).alias("id"), F.xxhash64(body).alias("body"), body.alias("text"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    named_texts = docs.where("text is not null").select("id", "body", words)
    texts = named_texts.groupBy("body").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("words").alias("words"))
    shared = settled(shared_spans(docs, texts))
    # Copies of a text are shared as a whole; only the least document with it was compared with other texts.
    copied = texts.where("low != high").join(shared.groupBy("body").agg(F.min("low").alias("least")), "body", "left")
    first = F.when(F.col("id") == F.col("low"), F.col("low")).otherwise(F.least("low", "least"))
    copies = named_texts.select("id", "body").join(copied, "body").select(
        "id", F.lit(0).alias("start"), F.col("words").alias("end"), first.alias("low")
    )
    spans = shared.select("id", "start", "end", "low").union(copies).withColumn("removed", F.col("id") != F.col("low"))
    # One window per document: as many rows as it has repeated paragraphs.
    order = Window.partitionBy("id", "removed").orderBy("start", "end", "low")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("apart", (F.coalesce(F.col("start") - before, F.lit(JOIN_WORDS + 1)) > JOIN_WORDS).cast("int"))
    runs = settled(runs.withColumn("run", F.sum("apart").over(order)).groupBy("id", "removed", "run").agg(
        F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("low").alias("low")
    ).where(F.col("end_word") - F.col("start_word") >= LEAST_WORDS))
    # What stays as the first of its equals may still be similar to an earlier passage, and is then removed with it.
    kept, cut = runs.where("not removed").alias("k"), runs.where("removed").alias("c")
    inside = (F.col("k.id") == F.col("c.id")) & (F.col("k.start_word") >= F.col("c.start_word")) & (F.col("k.end_word") <= F.col("c.end_word"))
    runs = runs.where("removed").union(kept.join(cut, inside, "left_anti"))
    named = lambda c: F.when(F.col(c) != unnamed, back(c))
    return runs.select(named("id").alias("doc_id"), "start_word", "end_word", named("low").alias("first_doc_id"), "removed")


def passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of a document that another document repeats."""
    return repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
