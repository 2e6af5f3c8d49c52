"""Every operator and pipeline stage on awkward rows: nulls, empty texts, repeats, text ids, columns named like results."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from strata.llm import decontaminate, repetition, sharding, simhash, urls

NAMES = ["n_words", "covered", "kept", "leaks", "epoch", "_before", "earlier", "host_verdict", "a.b"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up documents from sources with and without a number; ids are texts."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(80)) for _ in range(30)] + [None, "", "short", "x" * 100_000]
    data = [(f"id{i}", t, "en", "wiki" if i % 2 else "src7", *NAMES) for i, t in enumerate(texts)]
    data += [data[0], data[0], (None, texts[5], None, None, *[None] * len(NAMES))]
    columns = ["doc_id", "text", "lang", "source", *NAMES]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns))


def test_the_pipeline_keeps_every_column_and_takes_any_row(spark, rows, tmp_path):
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(30)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (rows, rows.limit(0)):
        docs = given
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert docs.columns[: len(rows.columns)] == rows.columns, name
        found = docs.collect()
        assert all(r[c] == c for r in found for c in NAMES if r["lang"] is not None)
        assert {r["doc_id"] for r in found} <= {f"id{i}" for i in range(30)} and bool(found) == (given is rows)


def test_operators_take_awkward_columns(rows):
    assert repetition.judge_repetition(rows).count() == simhash.near_duplicates(rows).count() == rows.count()
    items = rows.sparkSession.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    assert decontaminate.find_items(rows, items).count() == rows.count()
    judged = urls.judge_urls(rows.withColumnRenamed("source", "url").withColumnRenamed("text", "html"))
    assert judged.count() == rows.count() and judged.first()["host_verdict"] == "host_verdict"


def test_rows_of_many_rare_sources_are_spread_over_all_shards(spark):
    rare = spark.range(4000).selectExpr("id as doc_id", "'t' as text", "concat('s', id) as source")
    cut = sharding.interleave(rare, 8).collect()
    assert set(Counter(r["shard"] for r in cut).values()) == {500}
    thirds = Counter((r["doc_id"] % 3, r["shard"]) for r in cut)
    assert min(thirds.values()) > 100
