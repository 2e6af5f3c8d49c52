"""Scoring text with context-tree weighting over bytes, beside a smoothed word-unigram score.

Each byte is eight binary decisions. Every decision has a tree of contexts,
the preceding 0 to ``DEPTH`` bytes; each context estimates the next bit by the
Krichevsky-Trofimov rule from its training counts, and the estimates of all
depths are mixed with the weights that context-tree weighting gives them.

The model is as large as the corpus is varied, so no task holds all of it:
documents are dealt into blocks, and a block is joined with just the n-grams
and words that it contains.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.rows import settled, with_text_columns
from strata.session import fresh_dir
from strata.sources.tables import read_table

DEPTH = 5
# Marks the start and the end of a text; the byte never occurs in UTF-8.
EDGE = 0xFF
# Text per block: the larger, the fewer n-grams and words are listed for several blocks.
BLOCK_BYTES = 48_000_000
# Text whose n-grams are handled at once, and n-grams per group when the context trees are computed:
# each n-gram takes some 700 bytes there.
PART_BYTES = 1_000_000
# N-grams a task holds before it adds up the repeated ones.
MOST_HELD = 3_000_000
GRAMS_PER_TASK = 50_000
# Added to every word's count.
SMOOTHING = 0.1


def grams(text: bytes) -> np.ndarray:
    """One integer per byte and the end: the preceding bytes, nearest first, then the byte itself in the lowest place."""
    edge = bytes([EDGE])
    data = np.frombuffer(edge * DEPTH + text + edge, np.uint8).astype(np.int64)
    n = len(text) + 1
    out = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        out |= data[DEPTH - back : DEPTH - back + n] << (8 * (DEPTH + 1 - back))
    return out


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers (Stirling's series after a shift)."""
    shifted = x + 7
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - np.log(np.prod([x + i for i in range(7)], axis=0))


def kt_log(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to a sequence with these bit counts."""
    return log_gamma(n0 + 0.5) + log_gamma(n1 + 0.5) - np.log(np.pi) - log_gamma(n0 + n1 + 1.0)


def own_share(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weighted probability of a context, half its own estimate and half its children's, and the own half's share."""
    both = np.logaddexp(own, below)
    return both - np.log(2), np.exp(own - both)


class Tree:
    """Contexts of depth 2 and more for a set of n-grams that holds whole depth-2 subtrees."""

    def __init__(self, gram: np.ndarray, count: np.ndarray):
        byte = (gram & 0xFF)[:, None]
        place = np.arange(8)
        node = (1 << place) | (byte >> (8 - place))
        bit = ((byte >> (7 - place)) & 1).astype(np.int8)
        ids = ((gram >> 8)[:, None] << 8 | node).ravel()
        ids, self.at = np.unique(ids, return_inverse=True)
        self.bit, self.at = bit, self.at.reshape(bit.shape)
        n1 = np.bincount(self.at.ravel(), (bit * count[:, None]).ravel(), len(ids))
        n0 = np.bincount(self.at.ravel(), ((1 - bit) * count[:, None]).ravel(), len(ids))
        self.levels, self.up = [], []
        below = None
        for depth in range(DEPTH, 1, -1):
            own = kt_log(n0, n1)
            weighted, share = (own, np.ones(len(ids))) if below is None else own_share(own, below)
            self.levels.append((share, (n1 + 0.5) / (n0 + n1 + 1), n0 + n1 > 0))
            # The parent context lacks the farthest byte, which stands just above the node.
            ids, up = np.unique(ids >> 16 << 8 | (ids & 0xFF), return_inverse=True)
            self.up.append(up)
            n0, n1, below = (np.bincount(up, x, len(ids)) for x in (n0, n1, weighted))
        self.top, self.n0, self.n1, self.below = ids, n0, n1, below

    def log10(self, top: Top) -> np.ndarray:
        """Log10 probability of each n-gram's last byte after the bytes before it.

        Contexts never seen in training aren't in the tree: the mixture ends above them.
        """
        at = self.at.ravel()
        one = deeper = None
        levels = [*self.levels, top.first(self.top)]
        for depth, (share, estimate, known) in enumerate(levels):
            if one is None:
                one = estimate[at]
            else:
                one = np.where(deeper, share[at] * estimate[at] + (1 - share[at]) * one, estimate[at])
            deeper = known[at]
            if depth < len(self.up):
                at = self.up[depth][at]
        share, estimate = top.root(self.top[at] & 0xFF)
        one = np.where(deeper, share * estimate + (1 - share) * one, estimate).reshape(self.bit.shape)
        return np.log10(np.where(self.bit == 1, one, 1 - one)).sum(axis=1)


class Top:
    """The contexts of no and of one byte: 255 and at most 65,280 decisions."""

    def __init__(self, ids: np.ndarray, n0: np.ndarray, n1: np.ndarray, below: np.ndarray):
        size = 1 << 16
        self.n0, self.n1, lower = (np.bincount(ids, x, size) for x in (n0, n1, below))
        weighted, self.share = own_share(kt_log(self.n0, self.n1), lower)
        node = np.arange(size) & 0xFF
        root0, root1, lower = (np.bincount(node, x, 256) for x in (self.n0, self.n1, weighted))
        self.root_share = own_share(kt_log(root0, root1), lower)[1]
        self.root_one = (root1 + 0.5) / (root0 + root1 + 1)

    def first(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n0, n1 = self.n0[ids], self.n1[ids]
        return self.share[ids], (n1 + 0.5) / (n0 + n1 + 1), n0 + n1 > 0

    def root(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.root_share[node], self.root_one[node]


def _packed(texts: Sequence[bytes]) -> list[list[bytes]]:
    return [[zlib.compress(text.lower(), 1) for text in texts]]


def _parts(bodies: pa.ChunkedArray):
    """(position of the first text, texts) for runs of texts of about ``PART_BYTES``."""
    texts, size, first = [], 0, 0
    for i, body in enumerate(bodies):
        texts.append(zlib.decompress(body.as_py()))
        size += len(texts[-1])
        if size >= PART_BYTES:
            yield first, texts
            texts, size, first = [], 0, i + 1
    if texts:
        yield first, texts


def _count(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(gram)
    gram, n = gram[order], n[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    return gram[first], np.add.reduceat(n, first)


def _take_stock(table: pa.Table) -> pa.Table:
    """What one block contains: its n-grams and words with their counts in training texts (0: only in others)."""
    block, trained = table["block"][0].as_py(), ~table["held_out"].to_numpy()
    words, found = Counter(), []
    for first, texts in _parts(table["body"]):
        each = [grams(t) for t in texts]
        use = trained[first : first + len(texts)]
        found.append(_count(np.concatenate(each), np.repeat(use, [len(g) for g in each]).astype(np.int64)))
        if sum(len(g) for g, _ in found) > MOST_HELD:
            found = [_count(*map(np.concatenate, zip(*found)))]
        for text, count in zip(texts, use):
            tokens = [*text.split(), b""]  # the empty word is the end
            words.update(tokens if count else dict.fromkeys(tokens, 0))
    gram, n = _count(*map(np.concatenate, zip(*found)))
    return pa.table({
        "block": pa.array(np.full(len(gram) + len(words), block, np.int32)),
        "gram": pa.concat_arrays([pa.array(gram), pa.nulls(len(words), pa.int64())]),
        "word": pa.concat_arrays([pa.nulls(len(gram), pa.binary()), pa.array(list(words), pa.binary())]),
        "n": pa.concat_arrays([pa.array(n), pa.array(list(words.values()), pa.int64())]),
    })


def _score(docs: pa.Table, known: pa.Table, train_tokens: int, distinct: int) -> pa.Table:
    """Scores of one block's texts from the n-grams (log10 probability) and words (count) it contains."""
    table = known.filter(known["gram"].is_valid())
    gram, value = table["gram"].to_numpy(), table["value"].to_numpy().astype(np.float64)
    order = np.argsort(gram)
    gram, value = gram[order], value[order]
    table = known.filter(known["word"].is_valid())
    count = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
    whole = train_tokens + SMOOTHING * (distinct + 1)
    log = {c: math.log10((c + SMOOTHING) / whole) for c in set(count.values())}
    rows = []
    for _, texts in _parts(docs["body"]):
        each = [grams(t) for t in texts]
        ends = np.cumsum([len(g) for g in each])
        sums = np.add.reduceat(value[np.searchsorted(gram, np.concatenate(each))], ends - [len(g) for g in each]).tolist()
        for text, score in zip(texts, sums):
            tokens = [*text.split(), b""]
            seen = [count[t] for t in tokens]
            rows.append((len(tokens), sum(c > 0 for c in seen), sum(map(log.__getitem__, seen)), score, -score / np.log10(2) / (len(text) + 1)))
    columns = [pa.array(c) for c in zip(*rows)]
    names = ["n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
    return pa.table([*(docs[c] for c in ("doc_id", "held_out")), *columns], ["doc_id", "held_out", *names])


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """(gram, value): log10 probability of every n-gram's last byte, from training counts (gram, n)."""
    tasks = max(32, counts.count() // GRAMS_PER_TASK)
    # All contexts that share their two nearest bytes are weighed in one task.
    dealt = counts.withColumn("task", F.pmod(F.xxhash64(F.shiftright("gram", 8 * (DEPTH - 1))), F.lit(tasks))).groupBy("task")

    def summarise(table: pa.Table) -> pa.Table:
        tree = Tree(table["gram"].to_numpy(), table["n"].to_numpy())
        return pa.table({"id": tree.top, "n0": tree.n0, "n1": tree.n1, "below": tree.below})

    sums = dealt.applyInArrow(summarise, "id long, n0 double, n1 double, below double").groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("n0", "n1", "below")]
    ).toArrow()  # at most 65,280 rows: a byte and a decision
    top = Top(*(sums[c].to_numpy() for c in ("id", "n0", "n1", "below")))

    def weigh(table: pa.Table) -> pa.Table:
        gram = table["gram"].to_numpy()
        return pa.table({"gram": gram, "value": Tree(gram, table["n"].to_numpy()).log10(top).astype(np.float32)})

    return dealt.applyInArrow(weigh, "gram long, value float")


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Scores of every whole text under models of the rows that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score and bits_per_byte. ASCII letters count as lower case. ``score`` is
    the log10 probability of all bytes and the end under context-tree
    weighting; ``base_score`` that of the words and the end under smoothed
    unigram counts. Null texts count as empty: their end alone is scored.
    Repeated rows are scored alike, an empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(12, size // BLOCK_BYTES)
    narrow = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"),
        F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).cast("int").alias("block"),
    )
    # Texts are shuffled twice, so they travel compressed.
    body = T.StructType([T.StructField("body", T.BinaryType())])
    dealt = with_text_columns(narrow, "text", body, _packed, ["doc_id", "held_out", "block"])
    path = fresh_dir(spark, "block-contents")
    dealt.groupBy("block").applyInArrow(_take_stock, "block int, gram long, word binary, n long").write.parquet(path)
    stock = spark.read.parquet(path)
    of_grams, of_words = stock.where("gram is not null"), stock.where("word is not null")
    words = settled(of_words.groupBy("word").agg(F.sum("n").alias("n")))
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    weighed = gram_probabilities(settled(of_grams.groupBy("gram").agg(F.sum("n").alias("n"))))
    known = of_grams.select("block", "gram").join(weighed, "gram").select("block", "gram", F.lit(None).cast("binary").alias("word"), "value", F.lit(None).cast("long").alias("n")).union(
        of_words.select("block", "word").join(words, "word").select("block", F.lit(None).cast("long"), "word", F.lit(None).cast("float"), "n")
    )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return _score(left, right, train_tokens, distinct)

    id_type = docs.schema[doc_id].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document, by models that never saw the held-out tenth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
