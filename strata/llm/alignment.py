"""Aligning the tokens of two tokenizers over a corpus, by the bytes they cover."""

from __future__ import annotations

import functools
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import settled, slices
from strata.session import fresh_dir
from strata.sources.tables import read_table

# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Token pairs that every task looks up in memory (some MB); rarer pairs are looked up by a join.
COMMON_PAIRS = 200_000

MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _bytes_of_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Token ids by a byte-level BPE vocabulary (the JSON form), special tokens taken as plain text."""

    def __init__(self, file: bytes):
        import tiktoken

        spec, byte = json.loads(file), _bytes_of_characters()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class PieceBpe:
    """Token ids by a piece model with byte fallback, which puts a space before the text itself."""

    def __init__(self, file: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Cuts a text's two token sequences wherever tokens of both end at the same byte."""

    def __init__(self, a: ByteBpe, b: PieceBpe):
        self.a, self.b = a, b
        self.lengths = [np.array([len(t) for t in tokenizer.tokens]) for tokenizer in (a, b)]
        self.kind = np.min_scalar_type(max(len(a.tokens), len(b.tokens)) - 1)
        numbers = [str(i) for i in range(max(len(a.tokens), len(b.tokens)))]
        self.written = np.array([n + mark for mark in ",|;" for n in numbers], dtype=object)

    def __call__(self, body: bytes) -> tuple[int, int, int, int, str, bytes]:
        """Tokens of both kinds, groups, links, the groups' text and the linked id pairs; a text that a tokenizer alters has none."""
        text, given = body.decode(), b" " + body
        a, b = (t.encode(text) if text else [] for t in (self.a, self.b))
        if not text or any(b"".join([t.tokens[i] for i in ids]) != given for t, ids in ((self.a, a), (self.b, b))):
            return 0, 0, 0, 0, "", b""
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        near = np.searchsorted(ends_b, ends_a)
        # The last token of each group; no token is empty, so these are also the only ones that end together.
        last_a = np.flatnonzero(ends_b[near] == ends_a)
        last_b = near[last_a]
        links = np.stack([a[last_a], b[last_b]]).astype(self.kind)
        return len(a), len(b), len(last_a), len(last_a), self._groups(a, b, last_a, last_b), links.tobytes()

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group in turn."""
        n, sizes_a, sizes_b = len(self.written) // 3, np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[last_a] += n
        marked_b[last_b] += 2 * n
        out = np.empty(len(a) + len(b), dtype=np.int64)
        out[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = marked_a
        out[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = marked_b
        return "".join(self.written[out].tolist())[:-1]


@functools.lru_cache(maxsize=2)
def aligner(byte_bpe: bytes, piece_bpe: bytes) -> Aligner:
    """Built once in each Python worker from the two vocabulary files."""
    return Aligner(ByteBpe(byte_bpe), PieceBpe(piece_bpe))


def _pairs(links: bytes, kind: np.dtype, width: int) -> np.ndarray:
    a, b = np.frombuffer(links, dtype=kind).reshape(2, -1).astype(np.int64)
    return a * width + b


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str, text: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``docs`` with the alignment of their tokens under two tokenizers, given by the paths of their files.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between bytes where
    tokens of both end, ``n_links`` the token pairs that end together;
    ``groups_sha256`` is the digest of the groups' ids. An id pair counts
    wherever the corpus links it: ``count_sum`` adds that up over a text's
    links, and ``n_best`` tells how many of them are the most frequent partner
    of their second id.

    Texts are shuffled whole to find equal ones; each distinct text is
    tokenised once and its pairs count as often as it occurs. Null and empty
    texts, and those that a tokenizer doesn't give back byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows each get their measures;
    an empty table gives an empty result. Columns named like new ones are
    replaced. The two files are read here and sent along, so the executors
    need no copy.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_bpe, piece_bpe):
        with open(path, "rb") as file:
            files.append(file.read())
    sent = spark.sparkContext.broadcast(files)  # two vocabulary files, some MB
    tools = aligner(*files)
    kind, width = tools.kind, len(tools.b.tokens)

    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.groupBy(body.alias("body")).agg(F.count("*").alias("copies"))

    def measure(batches):
        tool = aligner(*sent.value)
        for batch in batches:
            for part in slices(batch, 1):
                rows = [tool(t) for t in part.column(1).to_pylist()]
                digests = [hashlib.sha256(r[4].encode()).hexdigest() if r[0] else "" for r in rows]
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
                columns += [pa.array(digests), pa.array([r[5] for r in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), *columns],
                    names=["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                )

    path = fresh_dir(spark, "aligned-texts")
    texts.select(F.unhex(F.sha2("body", 256)).alias("text_key"), F.encode("body", "UTF-8"), "copies").mapInArrow(
        measure, f"text_key binary, copies long, {MEASURES}, links binary"
    ).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)

    def tally(batches):
        for batch in batches:
            pairs = [_pairs(v, kind, width) for v in batch.column(1).to_pylist()]
            weights = np.repeat(batch.column(0).to_numpy(), [len(p) for p in pairs])
            found, where = np.unique(np.concatenate(pairs), return_inverse=True)
            counts = np.zeros(len(found), dtype=np.int64)
            np.add.at(counts, where, weights)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["pair", "n"])

    counted = aligned.select("copies", "links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    partner = Window.partitionBy(F.col("pair") % width)  # at most one row for each id of the first vocabulary
    counts = settled(counted.withColumn("best", (F.col("n") == F.max("n").over(partner)).cast("long")))
    top = counts.orderBy(F.desc("n"), "pair").limit(common_pairs).orderBy("pair").toArrow()
    common = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches):
        known, n, best = common.value
        for batch in batches:
            sums, bests, rare = [], [], []
            for value in batch.column(0).to_pylist():
                pairs = _pairs(value, kind, width)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1) if len(pairs) else pairs
                hit = known[at] == pairs
                sums.append(int(n[at[hit]].sum()))
                bests.append(int(best[at[hit]].sum()))
                rare.append(pairs[~hit])
            columns = [pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=[*batch.schema.names[1:], "n_best", "count_sum", "rare"])

    measured = aligned.select("links", "text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").mapInArrow(
        look_up, f"text_key binary, {MEASURES}, n_best long, count_sum long, rare array<long>"
    )
    new = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if counts.count() > common_pairs:
        rest = measured.select("text_key", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("text_key").agg(
            F.sum("best").alias("more_best"), F.sum("n").alias("more_sum")
        )
        measured = measured.join(rest, "text_key", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
        })
    kept = [c for c in docs.columns if c not in new]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.unhex(F.sha2(body, 256)).alias("text_key"))
    return keyed.join(measured.select("text_key", *new), "text_key").select("row.*", *new)


def documents_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of ``documents`` align between a byte-level and a piece vocabulary of the folder ``tokenizers``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).drop("text")
