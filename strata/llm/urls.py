"""Judging URLs by host and path rules, and the hosts no rule names by trust and distrust carried over links."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import settled, small_or_shuffled, unused
from strata.sources.tables import read_table

# (host, path, verdict): a rule fits its host and all subdomains where the path starts with the rule's.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Chance of following a link, and the part of a host's own rank below which what still arrives is ignored.
DAMPING = 0.6
LEAST_GAIN = 1e-3
# A host is blocked from this share of distrust in its trust plus distrust.
BLOCK_FROM = 0.5

LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    """Lower-cases ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path up to a query or fragment; both empty if the URL is null or has no ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each distinct host and path of ``urls`` that a rule fits; the longest rule wins.

    ``rules`` has the columns rule_host, rule_path and verdict. Every host is
    looked up by its domain suffixes, so the rule list may be of any size.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = urls.select("host", "path").distinct().select("host", "path", F.explode(suffixes).alias("rule_host"))
    rule = F.concat("rule_host", "rule_path")
    fits = sites.join(small_or_shuffled(rules), "rule_host").where(F.startswith("path", "rule_path"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """(src, dst) with their share of the source's links: hyperlinks between hosts, and subdomains with their parent host.

    A domain's owner runs its subdomains, so either vouches for the other.
    """
    linked = pages.select(F.col(host).alias("src"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("dst"))
    linked = linked.select("src", _lower("dst").alias("dst"))
    own = pages.select(F.col(host).alias("src")).distinct()
    parent = own.select("src", F.regexp_extract("src", r"^[^.]+\.(.+\..+\..+)$", 1).alias("dst"))
    both = parent.union(parent.select("dst", "src"))
    links = linked.union(both).where("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("n"))
    total = links.groupBy("src").agg(F.sum("n").alias("total"))
    return links.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, rank): personalised PageRank of each kind of seed over its own links.

    ``links`` has kind, src, dst and share, ``seeds`` kind, host and weight.
    What a walk of k steps adds falls with ``DAMPING`` to the power k. Steps go
    on until they reach no new host and add at most ``LEAST_GAIN`` of its rank
    to any host, however little rank a far or small part of the graph has.
    """
    links = settled(links)
    # ``new`` is what the last step added to a host's rank: only that moves on, and one table a step holds both.
    ranks = settled(seeds.select("kind", "host", F.col("weight").alias("rank"), F.col("weight").alias("new")))
    gain = 1.0
    while gain > LEAST_GAIN:
        moved = F.col("new") * F.col("share") * DAMPING
        moving = ranks.where("new > 0").withColumnRenamed("host", "src").join(links, ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), moved.alias("rank"), moved.alias("new")
        )
        ranks = settled(
            ranks.withColumn("new", F.lit(0.0)).union(moving).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("new").alias("new"))
        )
        gain = ranks.agg(F.max(F.col("new") / F.col("rank"))).first()[0] or 0.0
    return ranks.drop("new")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``, allow or block.

    Where no rule fits, the host decides: trust starts at hosts with allowed
    pages and follows links; distrust starts at hosts with blocked pages and
    follows links backwards, to those who point there. A host is blocked if
    distrust makes up ``BLOCK_FROM`` of both; hosts that neither reaches are
    allowed, as are null or unreadable URLs. Repeated pages get equal verdicts,
    an empty table an empty result. Existing columns with the names
    of the results are replaced.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    sited = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))
    ruled = settled(match_rules(sited, table))

    judged = sited.select("host", "path").join(ruled, ["host", "path"]).groupBy("verdict", "host").agg(F.count("*").alias("n"))
    total = judged.groupBy("verdict").agg(F.sum("n").alias("total"))
    seeds = judged.join(total, "verdict").select(F.col("verdict").alias("kind"), "host", (F.col("n") / F.col("total")).alias("weight"))
    links = settled(host_links(sited.select("host", F.col(html).alias("html"))))
    back = links.groupBy("dst").agg(F.sum("share").alias("total")).join(links, "dst").select(
        F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), (F.col("share") / F.col("total")).alias("share")
    )
    ranks = spread(links.select(F.lit("allow").alias("kind"), "src", "dst", "share").union(back), seeds)
    trust, distrust = (F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)) for kind in ("allow", "block"))
    hosts = ranks.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))
    by_host = unused(pages, "host_verdict")
    blocked = settled(hosts.where(F.col("distrust") >= BLOCK_FROM * (F.col("trust") + F.col("distrust"))).select(
        "host", F.lit("block").alias(by_host)
    ))
    out = sited.join(ruled, ["host", "path"], "left").join(small_or_shuffled(blocked), "host", "left")
    return out.select(*[F.col(f"`{c}`") for c in kept], "host", "path", "rule", F.coalesce("verdict", by_host, F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
