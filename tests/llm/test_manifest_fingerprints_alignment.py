"""Merkle manifests, document fingerprints and token alignment against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import alignment, fingerprints, manifest

# Columns named like internal ones, one with a dot.
SCHEMA = "doc_id long, text string, lang string, tree string, `a.b` string, text_key string, _range int, at int"
WORDS = [f"word{i}" for i in range(3000)]


def row(doc_id, text, lang="en"):
    return doc_id, text, lang, "t", "x", "k", 1, 2


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [row(i * 7 - 300, " ".join(rng.choices(WORDS, k=rng.randint(1, 90))), rng.choice(["en", "de", None])) for i in range(150)]
    rows += [rows[3], rows[3], row(5000, None, "fr"), row(5001, ""), row(None, "Without an id"), row(None, None, None)]
    rows += [row(6000, "Straße  \n\t 你好 🙂 <|endoftext|> <s>▁x "), row(6001, "ab " * 40_000), row(6002, rows[0][1])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [h(*digests[i : i + 8]) for i in range(0, len(digests), 8)]
    return digests[0]


@pytest.mark.parametrize("climb", [1, 4])
def test_manifest_matches_a_plain_tree_and_proves_every_row(docs, empty, monkeypatch, climb):
    monkeypatch.setattr(manifest, "CLIMB", climb)  # 1: blocks of eight leaves, so that high nodes are fetched
    monkeypatch.setattr(manifest, "BLOCK", 8**climb)
    columns = ["doc_id", "lang", "text", "a.b"]
    leaves, nodes, trees = manifest.build_manifest(docs, columns)
    groups = defaultdict(list)
    for r in docs.collect():
        digest = h(*["-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in columns])
        groups[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, digest))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: plain_root([d for *_, d in sorted(groups[g])]) for g in order}
    root = plain_root([subroots[g] for g in order])
    assert {r["group"]: (r["subroot"], r["root"]) for r in trees.collect()} == {g: (s, root) for g, s in subroots.items()}
    for wanted in (leaves, leaves.where("doc_id % 5 = 0")):
        proved = manifest.prove(wanted, nodes, trees).withColumn("up", manifest.folded(F.col("digest"), F.col("proof")))
        proved = proved.withColumn("forged", manifest.folded(F.sha2("digest", 256), F.col("proof"))).collect()
        assert len(proved) == wanted.count() and all(r["up"] == root != r["forged"] for r in proved)
    leaves, nodes, trees = manifest.build_manifest(empty, columns)
    assert manifest.prove(leaves, nodes, trees).count() == trees.count() == 0


def test_missing_nodes_are_the_fewest_that_prove_the_wanted_leaves():
    rng = random.Random(3)
    for _ in range(200):
        leaves = rng.randint(1, 300)
        wanted = rng.sample(range(leaves), rng.randint(1, min(leaves, 12)))
        need, width, level, known = set(), leaves, 0, set(wanted)
        while width > 1:
            over = {i // 8 for i in known}
            need |= {(level, i) for i in range(width) if i // 8 in over and i not in known}
            width, level, known = -(-width // 8), level + 1, over
        assert sorted(manifest.missing_nodes(wanted, leaves)) == sorted(need)


def test_fingerprints_estimate_containment(spark, docs, empty):
    rng = random.Random(9)
    words = [str(rng.random()) for _ in range(40_000)]
    texts = [(" ".join(words), " ".join(words[5000:7000]), " ".join(words[6000:8000]), " ".join(words[:20]), "one two", "")]
    s = [fingerprints.fingerprint(F.col(c)) for c in "abcdef"]
    big, part, half, short, tiny, none = range(6)
    pairs = [(big, part), (part, half), (big, tiny), (tiny, tiny), (none, none), (none, big), (short, short)]
    got = spark.createDataFrame(texts, "a string, b string, c string, d string, e string, f string").select(
        *[fingerprints.containment(s[x], s[y]) for x, y in pairs],
        fingerprints.merged(s[part], s[part]) == s[part], F.size(s[big]["hashes"]),
        fingerprints.containment(fingerprints.merged(s[part], s[half]), s[half]),
    ).first()
    assert got[0] > 0.99 and abs(got[1] - 0.5) < 0.15 and list(got[2:8]) == [0, 1, 1, 0, 1, True]
    assert abs(got[8] - 40_000 / 16) < 250 and got[9] == 1


@pytest.mark.parametrize("per_range", [20_000, 10])
def test_next_rows_follow_the_descending_order(docs, empty, per_range):
    once = docs.dropDuplicates(["doc_id"])
    paired = fingerprints.with_next(once, "doc_id", {"doc_id": "next_id", "text": "next_text"}, per_range).collect()
    texts = {r["doc_id"]: r["text"] for r in once.collect()}
    ids = sorted((i for i in texts if i is not None), reverse=True)
    want = {i: ids[(n + 1) % len(ids)] for n, i in enumerate(ids)} | {None: None}
    assert {r["doc_id"]: r["next_id"] for r in paired} == want and len(paired) == len(texts)
    assert all(r["next_text"] == texts[r["next_id"]] for r in paired if r["doc_id"] is not None)
    assert fingerprints.with_next(empty, "doc_id", {"text": "next_text"}).count() == 0


def plain_alignment(text, byte_bpe, pieces):
    """Token ids and ends by the vocabularies' own libraries."""
    sides = []
    byte = alignment._bytes_of_characters()
    a = byte_bpe.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    tokens = [bytes(byte[c] for c in t) for t in a.tokens], [
        bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces.id_to_piece(b))
    ]
    if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
        return None
    for ids, side in zip((a.ids, b), tokens):
        end, ends = 0, {}
        for i, token in zip(ids, side):
            end += len(token)
            ends[end] = i
        sides.append(ends)
    return sides


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 20])
def test_alignment_matches_a_plain_version(docs, empty, common):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    byte_bpe, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_bpe.encode_special_tokens = True
    rows = docs.collect()
    sides = [plain_alignment(r["text"] or "", byte_bpe, pieces) for r in rows]
    counts = Counter((s[0][e], s[1][e]) for s in sides if s for e in s[0].keys() & s[1].keys())
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = Counter()
    for r, s in zip(rows, sides):
        if s is None:
            want[r["doc_id"], 0, 0, 0, 0, 0, 0, ""] += 1
            continue
        ends, groups, last = sorted(s[0].keys() & s[1].keys()), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for e, i in side.items() if last < e <= end) for side in s) if len(s[0]) < 1000 else "")
            last = end
        links = [(s[0][e], s[1][e]) for e in ends]
        want[(
            r["doc_id"], len(s[0]), len(s[1]), len(ends), len(links), sum(counts[p] == best[p[1]] for p in links),
            sum(counts[p] for p in links), h(";".join(groups)) if len(s[0]) < 1000 else "long",
        )] += 1
    got = alignment.align(docs, *paths, common_pairs=common)
    assert got.columns == [*docs.columns, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter((
        r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"] if r["n_a"] < 1000 else "long"
    ) for r in got.collect()) == want
    assert alignment.align(empty, *paths).count() == 0
