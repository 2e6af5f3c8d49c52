"""The corpus operators against brute force, on small rows with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from strata.llm import decontaminate, lm, mixing, passages, pii, repetition, sharding, simhash, toxicity, urls
from strata.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, shard string, _id string, row string"
WORDS = [f"word{i}" for i in range(3000)]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: clean, copied, empty, null and very long ones, with columns named like internal ones."""
    rng = random.Random(7)
    shared = prose(rng, 60)
    rows = [(i, " ".join(prose(rng, 120)), "en", f"src{i % 3}", "x", "y", "z") for i in range(30)]
    rows += [(30 + i, " ".join(prose(rng, 40) + shared + prose(rng, 40)), None, "src1", None, None, None) for i in range(3)]
    rows += [(40, rows[0][1], "en", "src0", "x", "y", "z"), rows[1], rows[1]]
    rows += [(41, None, None, None, None, None, None), (42, "", "en", "src2", "x", "y", "z"), (None, "no id here", "en", None, "x", "y", "z")]
    rows += [(43, "a" * 200_000, "en", "src2", "x", "y", "z"), (44, " ".join(["same"] * 20_000), "en", "src2", "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_equal_and_mixed(docs, empty):
    rows = sharding.interleave(docs, 4).collect()
    counts = Counter(r["shard"] for r in rows)
    assert sum(counts.values()) == docs.count() and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    for source in ("src0", "src1"):
        per = Counter(r["shard"] for r in rows if r["source"] == source)
        assert max(per[s] for s in counts) - min(per[s] for s in counts) <= 2
    assert sharding.interleave(empty, 4).count() == 0


def test_shortages_go_to_siblings_before_ancestors(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "level0 string, level1 string, supply long")
    weights = [{"a": 0.5, "b": 0.5}, {"x": 1, "y": 1, "z": 1}]
    got = {r["level1"]: r["budget"] for r in mixing.leaf_budgets(supply, ["level0", "level1"], weights, 400, 2).collect()}
    assert got == pytest.approx({"x": 20, "y": 180, "z": 200})


def test_mix_reaches_its_budget(docs, empty):
    from pyspark.sql import functions as F

    levels = [F.col("lang"), F.col("source")]
    mixed = mixing.mix(docs.where("doc_id < 40"), levels, [{}, {}], budget=6000).select(mixing.n_tokens(F.col("text")).alias("n"))
    assert abs(mixed.agg(F.sum("n")).first()[0] - 6000) <= 4 * 140
    assert mixing.mix(empty, levels, [{}, {}]).count() == 0


def test_repeats_match_brute_force(docs, empty):
    rng = random.Random(1)
    for _ in range(60):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 120)))
        want = {}
        for i in range(len(text)):
            sizes = [n for n in range(8, len(text) - i + 1) if text.find(text[i : i + n]) != i or text.find(text[i : i + n], i + 1) >= 0]
            if sizes:
                want[i] = max(sizes)
        at, length = repetition.repeats(text, 8)
        assert dict(zip(at.tolist(), length.tolist())) == want
    kept = {r["doc_id"]: r["kept"] for r in repetition.judge_repetition(docs).collect()}
    assert all(kept[i] for i in range(33)) and not any(kept[i] for i in (41, 42, 43, 44))
    assert repetition.judge_repetition(empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(300)}
    prints |= {p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in list(prints)[:100] for _ in range(3)}
    ordered, root = sorted(prints), {}
    for p in ordered:
        near = {root[q] for q in root if ((p ^ q) & (2**64 - 1)).bit_count() <= 3}
        low = min([p, *near])
        root = {q: low if r in near else r for q, r in root.items()} | {p: low}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in ordered], "simhash long"))
    got = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    assert {p: got.get(p, p) for p in ordered} == root
    kept = simhash.drop_near_duplicates(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert {0, 1, 30, 31, 32, 41} <= set(ids) and not {40, 42} & set(ids)
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_items_are_found_despite_edits(spark, empty):
    rng = random.Random(3)
    items = [(i, " ".join(prose(rng, 30))) for i in range(20)] + [(99, None), (98, "too short")]
    texts = []
    for i, item in items[:20]:
        words = item.split()
        words[rng.randrange(30)] = "changed"
        texts.append((i, " ".join([*prose(rng, 50), *words, *prose(rng, 50)]).upper(), "own"))
    texts += [(100 + i, " ".join(prose(rng, 200)), None) for i in range(20)] + [(200, None, None), (201, "", None)]
    found = decontaminate.find_items(
        spark.createDataFrame(texts, "doc_id long, text string, leaks string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    hits = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found}
    assert sum(hits[i] == [i] for i in range(20)) >= 18 and not any(hits[i] for i in hits if i >= 100)
    assert decontaminate.drop_contaminated(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_every_exact_item_is_found_whatever_its_length():
    rng = random.Random(6)
    items = [" ".join(prose(rng, n)) for n in range(1, 40) for _ in range(8)] + ["人工智能的历史很长", "word1 word2"]
    index = decontaminate.ItemIndex([(i, t.encode()) for i, t in enumerate(items)])
    texts = [" ".join([*prose(rng, rng.randrange(30)), t.upper(), *prose(rng, rng.randrange(30))]) for t in items[:-2]]
    texts += ["关于人工智能的历史很长。", "Word1, word2!", "xword1 word2", "word1 word22", "Word1  word2 word3"]
    found = [{x["item_id"] for x in hits} for hits in index.search([t.encode() for t in texts])]
    assert all(i in hits for i, hits in enumerate(found[: len(items)]))
    last = len(items) - 1
    assert [last in hits for hits in found[-3:]] == [False, False, True]


def test_toxic_words_are_learnt(spark, empty):
    rng = random.Random(4)
    # Made-up insults mark the toxic documents.
    rows = [(i, " ".join([*prose(rng, 60), *(["grumblefink", "snotwhistle"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)) >= 190
    assert 0 <= model.score(b"") <= 1
    assert toxicity.score_toxicity(empty, toxicity.train(empty.select("doc_id", "text"), table.limit(0))).count() == 0


def test_base_score_matches_its_formula(docs, empty):
    from pyspark.sql import functions as F

    got = lm.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    texts = [(r["doc_id"], (r["text"] or "").lower().split()) for r in docs.collect()]
    count = Counter(w for i, words in texts if i is None or i % 2 for w in [*words, None])
    total = sum(count.values())
    log = lambda w: math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1)))
    want = {i: sum(map(log, [*words, None])) for i, words in texts}
    assert len(got) == len(texts) and all(r["train_tokens"] == total for r in got)
    assert all(r["base_score"] == pytest.approx(want[r["doc_id"]]) and r["score"] < 0 for r in got)
    assert lm.score_texts(empty, F.lit(False)).count() == 0


def test_next_bytes_have_probability_one():
    import numpy as np

    seen, n = np.unique(np.concatenate([lm.grams(t) for t in (b"abracadabra", b"abrasive", b"bar")]), return_counts=True)
    context = int(seen[5]) >> 8 << 8
    every = np.arange(256) | context
    gram = np.unique(np.concatenate([seen, every]))
    tree = lm.Tree(gram, np.where(np.isin(gram, seen), np.append(n, 0)[np.minimum(np.searchsorted(seen, gram), len(n))], 0))
    value = tree.log10(lm.Top(tree.top, tree.n0, tree.n1, tree.below))
    assert (10 ** value[np.isin(gram, every)]).sum() == pytest.approx(1)


def test_personal_data_is_located(spark):
    # Made-up contact data.
    text = "é mail bob.x@ex-a.org, host 10.0.0.1 not 10.0.0.999; card 4111 1111 1111 1111 or 4111 1111 1111 1112; call +44 (20) 7946 0000"
    rows = [(1, text), (2, None), (3, ""), (4, "IBAN GB82 WEST 1234 5698 7654 32"), (5, "ssn 123-45-6789"), (6, "part 123-45-6789")]
    found = {r["doc_id"]: r["pii"] for r in pii.find_pii(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]]
    assert spans == [("email", "bob.x@ex-a.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946 0000")]
    assert [[s["kind"] for s in found[i]] for i in (2, 3, 4, 5, 6)] == [[], [], ["iban"], ["ssn"], []]


def test_emails_match_the_plain_pattern(spark):
    rng = random.Random(5)
    bits = ["a", "b.", "@", "@", "c", ".", ".com", "_", "-", "é", " "]
    rows = [(i, "".join(rng.choice(bits) for _ in range(30))) for i in range(500)]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for r in pii.find_pii(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        assert [(s["start"], s["end"]) for s in r["pii"]] == [m.span() for m in plain.finditer(r["text"])]


def test_urls_follow_rules_then_links(spark):
    link = '<a href="https://bad.net/x">'
    rows = [
        (1, "https://www.Example.com/en/a?b", None), (2, "http://example.com/en/", None), (3, "http://bad.net/es/1", None),
        (4, "http://friend.org/1", link), (5, "http://other.org/", None), (6, None, None), (7, "no scheme", None), (8, "http://bad.net?x", None),
    ]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
           urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("bad.net", "/es/1", "net/es/", "block"), 4: ("friend.org", "/1", None, "block"), 5: ("other.org", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("bad.net", "", None, "block"),
    }


def test_distrust_follows_links_however_far_and_however_small_the_seed(spark):
    # Made-up hosts: each of a chain links to the next, the last to a small blocked one; another blocked host has most pages.
    rules = [("bad.org", "/", "block"), ("big.org", "/", "block")]
    link = '<a href="http://{}/">'.format
    chain = [f"h{i}.info" for i in range(25)]
    rows = [(i, f"http://{h}/", link(after)) for i, (h, after) in enumerate(zip(chain, [*chain[1:], "bad.org"]))]
    rows += [(100, "http://bad.org/", None), (101, "http://clean.info/", link("other.info"))]
    rows += [(200 + i, "http://big.org/", None) for i in range(3000)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules)
    verdict = {r["host"]: r["verdict"] for r in judged.select("host", "verdict").distinct().collect()}
    assert all(verdict[h] == "block" for h in [*chain, "bad.org", "big.org"]) and verdict["clean.info"] == "allow"


def test_shared_passages_are_found(docs, empty):
    found = passages.repeated_passages(docs).collect()
    spans = {r["doc_id"]: r for r in found}
    assert {30, 31, 32, 0, 40} <= set(spans) and set(spans) <= {30, 31, 32, 0, 40}
    assert not spans[30]["removed"] and spans[31]["removed"] and spans[31]["first_doc_id"] == 30
    assert passages.repeated_passages(empty).count() == 0


def planted(spark, lengths: list[int], change) -> tuple[int, list[int]]:
    """How many made-up passages are found in both of their documents, and by how many words the found ends are off."""
    rng, rows, places = random.Random(11), [], {}
    for i, n in enumerate(lengths):
        passage = prose(rng, n)
        for k, words in enumerate((passage, change(rng, passage))):
            before = rng.randrange(20, 90)
            places[2 * i + k] = (before, before + n)
            rows.append((2 * i + k, " ".join([*prose(rng, before), *words, *prose(rng, rng.randrange(20, 90))])))
    found = {r["doc_id"]: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    off = [max(abs(found[d]["start_word"] - a), abs(found[d]["end_word"] - b)) for d, (a, b) in places.items() if d in found]
    return sum(2 * i in found and 2 * i + 1 in found for i in range(len(lengths))), off


def test_every_shared_passage_of_51_words_is_found(spark):
    found, off = planted(spark, [51 + i % 10 for i in range(1000)], lambda rng, words: words)
    assert found == 1000
    assert sum(x == 0 for x in off) >= 0.95 * len(off)


def test_passages_with_a_changed_word_are_found(spark):
    def change(rng, words):
        at = rng.randrange(5, len(words) - 5)
        return [*words[:at], "changed", *words[at + 1 :]]

    found, off = planted(spark, [60 + i % 10 for i in range(500)], change)
    assert found == 500
    # Near an end, the changed word and at most STEP words behind it can be left out.
    assert sum(x == 0 for x in off) >= 0.9 * len(off) and max(off) <= passages.STEP + 1


def test_texts_that_share_nothing_take_no_disk(spark):
    """Pieces of text that occur once are neither stored nor shuffled: one hash a cut tells that they do."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(10**9)}" for _ in range(300))) for i in range(2000)]  # made-up words
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = stored()
    assert passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert stored() - before < 100_000


def test_copies_of_a_text_are_shared_as_a_whole(spark):
    words = [f"word{i * 37 % 101}" for i in range(60)]
    rows = [(1, " ".join(["before", "it", *words[:40]])), (5, " ".join(words)), (7, " ".join(words)), (7, " ".join(words)), (8, None)]
    found = {tuple(r) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {r for r in found if r[0] == 7} == {(7, 0, 60, 1, True)}
    assert (5, 0, 60, 5, False) in found and {r[3:] for r in found if r[0] == 1} == {(1, False)}


def test_passages_of_documents_with_text_ids(spark):
    shared = " ".join(f"word{i * 37 % 101}" for i in range(60))
    rows = [("b", f"before it {shared}"), ("", f"{shared} and after"), (None, f"elsewhere {shared}"), ("c", "nothing shared")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "`doc.id` string, text string"), doc_id="doc.id").collect()
    assert {(r["doc_id"], r["first_doc_id"], r["removed"]) for r in found} == {(None, None, False), ("", None, True), ("b", None, True)}
