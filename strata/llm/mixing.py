"""Mixing sources to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import buckets_for, content_hash, group_key, running_sum, settled, small_or_shuffled
from strata.sources.tables import read_table

# Share of each domain; sources belong to domains in blocks of five by their number.
DOMAIN_WEIGHTS = {"0": 0.4, "1": 0.2, "2": 0.2, "3": 0.2}
# Languages and sources without a weight of their own count by their tokens to this power.
SMOOTHING = 0.7
MOST_EPOCHS = 4


def n_tokens(text: Column) -> Column:
    """Words separated by blanks or line breaks; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: int, weights: Sequence[Mapping[str, float]], name: str) -> Column:
    """A node's given weight, else its subtree's tokens to the power ``SMOOTHING``."""
    given = F.lit(None).cast("double")
    for value, weight in weights[level].items():
        given = F.when(F.col(name) == F.lit(value), F.lit(float(weight))).otherwise(given)
    return F.coalesce(given, F.lit(0.0)) if weights[level] else F.pow(F.col("supply"), F.lit(SMOOTHING))


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: float, epochs: float
) -> DataFrame:
    """(levels, supply, budget): tokens each leaf contributes to a mix of ``budget`` tokens.

    ``supply`` has a row per leaf with its tokens. From the root down, a node's
    budget is shared among its children by weight; a child takes at most
    ``epochs`` times its subtree's tokens, and what it can't take goes to its
    siblings by weight. Only what a whole subtree can't take reaches the
    siblings of its parent. Levels with given weights leave out other values.
    """
    parents = supply.groupBy().agg(F.least(F.lit(float(budget)), F.sum("supply") * float(epochs)).alias("budget"))
    above: list[str] = []
    for depth, name in enumerate(levels):
        at = [*above, name]
        weight = _weight(depth, weights, name)
        node = supply.groupBy(*at).agg(F.sum("supply").cast("double").alias("supply")).withColumn("w", weight).withColumn(
            "cap", F.when(F.col("w") > 0, F.col("supply") * float(epochs)).otherwise(0.0)
        )
        node = node.join(parents, above) if above else node.crossJoin(F.broadcast(parents))  # parents: one row
        siblings = Window.partitionBy(*above)
        ordered = siblings.orderBy("ratio", name)
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)
        onwards = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        node = node.withColumn("ratio", F.when(F.col("w") > 0, F.col("cap") / F.col("w")).otherwise(0.0))
        fits = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) * (1 + 1e-12)
        node = node.withColumn("full", F.col("ratio") * F.sum("w").over(onwards) <= fits)
        left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(siblings)
        share = F.when(F.col("full"), F.col("cap")).otherwise(F.col("w") * left / open_weight)
        parents = node.select(*at, "supply", share.alias("share")).withColumnRenamed("share", "budget")
        parents = parents if depth == len(levels) - 1 else parents.drop("supply")
        above = at
    return parents


def mix(
    docs: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str, float]], text: str = "text",
    doc_id: str = "doc_id", budget: float | None = None, epochs: int = MOST_EPOCHS, seed: int = 29,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` repeated or thinned to the leaf budgets, with ``epoch`` (from 0) of each copy.

    Every leaf reads its documents in seeded orders, a new one for each epoch,
    until its budget is used up: whole epochs first, then the token prefix of
    the next one, cut where it is nearest to the budget. Without ``budget`` the
    mix has as many tokens as ``docs``.

    Repeated rows are drawn one by one. A null level value is a value of its own. Texts without words cost nothing
    and come along wherever the prefix passes them. Empty tables give an empty
    result. A column named ``epoch`` is replaced.
    """
    kept = [c for c in docs.columns if c != "epoch"]
    names = [f"level{i}" for i in range(len(levels))]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels)],
        (n_tokens(F.col(text)) if tokens is None else tokens).alias("tokens"),
        F.col(doc_id).alias("id"), content_hash(docs).alias("tie"),
    )
    supply = settled(keyed.groupBy(*names).agg(F.sum("tokens").alias("supply"), F.count("*").alias("rows")))
    total = supply.agg(F.sum("supply"), F.sum("rows")).first()
    wanted = float(total[0] or 0) if budget is None else float(budget)
    budgets = leaf_budgets(supply, names, weights, wanted, epochs)
    whole = F.floor(F.col("budget") / F.greatest("supply", F.lit(1.0)) + 1e-9)
    leaves = settled(budgets.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("supply")).alias("rest")))
    buckets = buckets_for(total[1] or 0)
    drawn = keyed.join(small_or_shuffled(leaves), names).select(
        "row", "tokens", "whole", "rest", "tie", group_key(*names).alias("leaf"),
        F.xxhash64(F.lit(seed), "whole", "id", "tie").alias("h"),
    ).withColumn("bucket", F.pmod("h", F.lit(buckets)))
    placed = running_sum(drawn, "leaf", "bucket", ["h", "tie"], "tokens")
    in_prefix = (F.col("rest") > 0.5) & (F.col("_before") + F.col("tokens") / 2 <= F.col("rest"))
    copies = placed.withColumn("copies", (F.col("whole") + in_prefix.cast("int")).cast("int")).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")).select("row.*", "epoch")


def corpus_levels(lang: str = "lang", source: str = "source") -> list[Column]:
    """Domain, language and source of a document; a source without a number belongs to the first domain."""
    number = F.regexp_extract(F.col(source), r"([0-9]+)$", 1).try_cast("long")
    return [F.coalesce((F.floor(number / 5) % 4).cast("string"), F.lit("0")), F.col(lang), F.col(source)]


CORPUS_WEIGHTS = [DOMAIN_WEIGHTS, {}, {}]


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every copy of a document in a mix of the corpus's own size at the target weights."""
    docs = read_table(spark, sf_dir, "documents").withColumn("n_tokens", n_tokens(F.col("text")))
    return mix(docs, corpus_levels(), CORPUS_WEIGHTS, tokens=F.col("n_tokens"))
