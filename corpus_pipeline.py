"""From a raw document table to training shards: filter, deduplicate, decontaminate, mix, shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontaminate import drop_contaminated
from strata.llm.mixing import CORPUS_WEIGHTS, corpus_levels, mix
from strata.llm.repetition import judge_repetition
from strata.llm.rows import numbered
from strata.llm.sharding import SHARDS, interleave
from strata.llm.simhash import drop_near_duplicates
from strata.session import fresh_dir
from strata.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules on repetition."""
    plain, names, back = numbered(docs)
    return back(judge_repetition(plain, names["text"]).where("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    plain, names, back = numbered(docs)
    return back(drop_contaminated(plain, read_table(spark, sf_dir, "benchmark"), text=names["text"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until domains, languages and sources have their target weights."""
    plain, names, back = numbered(docs)
    levels = corpus_levels(names["lang"], names["source"])
    return back(mix(plain, levels, CORPUS_WEIGHTS, names["text"], names["doc_id"]))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its training shard and its slot there."""
    return interleave(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder and read by the next.

    Null and empty texts fail the quality rules. Repeated rows are
    near-duplicates, one of them stays. Extra columns of any name come along;
    only ``shard`` and ``slot`` are replaced. Empty tables give an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
