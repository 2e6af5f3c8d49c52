"""A Merkle manifest of a table: one root that vouches for every row, and a proof for each row."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import range_bucket, running_sum, settled, small_or_shuffled
from strata.sources.tables import read_table

# Nodes joined into their parent, and levels that one task climbs: a block holds 8**4 neighbouring leaves.
ARITY = 8
CLIMB = 4
BLOCK = ARITY**CLIMB
# The tree over the roots of all groups.
TOP = -1

NODES = "tree long, level int, at long, digest string"
PROOF = "array<struct<place int, siblings array<string>>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (hex) of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for a null."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined_digest(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until a single node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def parents(nodes: dict[int, str]) -> dict[int, str]:
    """The next level over a set of nodes that holds whole runs of siblings only."""
    runs: dict[int, list[str]] = {}
    for at in sorted(nodes):
        runs.setdefault(at // ARITY, []).append(nodes[at])
    return {run: joined_digest(digests) for run, digests in runs.items()}


def missing_nodes(wanted: Sequence[int], leaves: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that, with the wanted leaves themselves, prove all of them.

    A sibling is missing unless it is a wanted leaf or follows from nodes below it.
    """
    known, width, missing = set(wanted), leaves, []
    for level in range(height(leaves)):
        runs = {at // ARITY for at in known}
        missing += [
            (level, at) for run in sorted(runs) for at in range(run * ARITY, min(run * ARITY + ARITY, width)) if at not in known
        ]
        known, width = runs, -(-width // ARITY)
    return missing


def _climb(nodes: DataFrame, sizes: DataFrame, level: int) -> DataFrame:
    """The next ``CLIMB`` levels over all nodes of ``level``; every task climbs over blocks of its own."""

    def run(block: pa.Table) -> pa.Table:
        tree, width = block["tree"][0].as_py(), -(-block["leaves"][0].as_py() // ARITY**level)
        known, out = dict(zip(block["at"].to_pylist(), block["digest"].to_pylist())), []
        for up in range(level + 1, level + 1 + min(CLIMB, height(width))):
            known = parents(known)
            out += [(tree, up, at, digest) for at, digest in known.items()]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.string()]
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=["tree", "level", "at", "digest"])

    blocks = nodes.where(F.col("level") == level).join(small_or_shuffled(sizes), "tree")
    return blocks.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block").applyInArrow(run, NODES)


def grow(leaves: DataFrame, sizes: DataFrame) -> DataFrame:
    """All nodes (tree, level, at, digest) over ``leaves`` of that form; ``sizes`` has the ``leaves`` of each tree.

    Every ``ARITY`` neighbouring nodes become one node of the next level until one is left.
    """
    spark, most = leaves.sparkSession, sizes.agg(F.max("leaves")).first()[0] or 0
    nodes = leaves
    for level in range(0, height(most), CLIMB):
        above = settled(_climb(nodes, sizes, level))
        nodes = nodes.unionByName(above)
    return nodes if most else spark.createDataFrame([], NODES)


def _roots(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    top = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    return top.join(sizes.select("tree"), "tree")


def build_manifest(
    docs: DataFrame, columns: Sequence[str], group: str = "lang", order: str = "doc_id", carry: Sequence[Column] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The Merkle trees of ``docs``: (leaves, nodes, trees).

    Every row is a leaf, the :func:`row_digest` of ``columns``. Each value of
    ``group`` has a tree of its own over its leaves by ascending ``order``; the
    roots of these trees, by group (null first), are the leaves of a top tree.

    * leaves: ``order``, the ``carry`` columns, ``tree``, ``at`` (place in its tree) and ``digest``
    * nodes: every node of every tree, by tree, level and place
    * trees: per group its tree's number, ``leaves``, ``subroot``, and the ``root`` over all

    Rows with equal or null ``order`` stand by their digests, so repeated rows
    and any partitioning give the same root. Texts of any length are hashed in
    the JVM. An empty table has no trees and no root. Other columns are ignored.
    """
    hashed = settled(docs.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), row_digest(columns).alias("digest"), *carry
    ))
    # One row for each group: numbering them takes one small task.
    trees = settled(hashed.groupBy("group").agg(F.count("*").alias("leaves")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())).cast("long") - 1
    ))
    rows = trees.agg(F.sum("leaves")).first()[0] or 0
    numbered = hashed.join(small_or_shuffled(trees), hashed["group"].eqNullSafe(trees["group"])).drop("group", "leaves")
    placed = running_sum(
        numbered.withColumn("range", range_bucket(hashed, "order", rows)).withColumn("one", F.lit(1).cast("long")),
        "tree", "range", ["order", "digest"], "one",
    )
    leaves = settled(placed.withColumn("at", F.col("_before")).drop("_before", "_total", "range", "one"))
    nodes = grow(leaves.select("tree", F.lit(0).alias("level"), "at", "digest"), trees)
    subroots = settled(_roots(nodes, trees))
    top_size = trees.agg(F.lit(TOP).cast("long").alias("tree"), F.count("*").alias("leaves"))
    top = grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"), "digest"), top_size)
    root = top.orderBy(F.desc("level")).select("digest").first()
    trees = trees.join(subroots.withColumnRenamed("digest", "subroot"), "tree").withColumn("root", F.lit(root and root[0]))
    return leaves.withColumnRenamed("order", order), nodes.unionByName(top), trees


def prove(wanted: DataFrame, nodes: DataFrame, trees: DataFrame) -> DataFrame:
    """``wanted`` leaves with their ``proof``: level by level up to the root, their place in the run and its other digests.

    Wanted leaves are proved together, a block of neighbours at a time: the
    block lists the fewest nodes it can't derive, fetches each of them once,
    derives the nodes its leaves share, and only then writes out single proofs.
    """
    groups = trees.count()
    asked = wanted.join(small_or_shuffled(trees.select("tree", "leaves")), "tree").withColumn("block", F.expr(f"at div {BLOCK}"))

    def missing(block: pa.Table) -> pa.Table:
        tree, part, leaves = (block[c][0].as_py() for c in ("tree", "block", "leaves"))
        out = [(tree, *node) for node in missing_nodes(block["at"].to_pylist(), leaves)]
        out += [(TOP, *node) for node in missing_nodes([tree], groups)]
        columns = [[tree] * len(out), [part] * len(out), *([r[i] for r in out] for i in range(3))]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["for_tree", "block", "tree", "level", "at"])

    places = asked.select("tree", "block", "at", "leaves").groupBy("tree", "block").applyInArrow(
        missing, "for_tree long, block long, tree long, level int, at long"
    )
    # High nodes serve many blocks but are few; a node further down serves no more than some thousand blocks.
    high = (F.col("level") >= 2 * CLIMB) | (F.col("tree") == TOP)
    key = ["tree", "level", "at"]
    fetched = places.where(high).join(small_or_shuffled(nodes.where(high)), key).unionByName(
        places.where(~high).join(nodes.where(~high), key)
    )

    names = wanted.columns

    def expand(block: pa.Table, found: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table([*(block[c] for c in names), pa.array([], proof_type)], names=[*names, "proof"])
        tree, leaves = block["tree"][0].as_py(), block["leaves"][0].as_py()
        given: dict[tuple[int, int], dict[int, str]] = {}
        for t, level, at, digest in zip(*(found[c].to_pylist() for c in (*key, "digest"))):
            given.setdefault((t, level), {})[at] = digest
        ats = block["at"].to_pylist()
        runs = _runs(dict(zip(ats, block["digest"].to_pylist())), tree, height(leaves), given)
        above = _runs({tree: runs.pop()[0][0]}, TOP, height(groups), given)[:-1]
        proofs = [_path(at, runs) + _path(tree, above) for at in ats]
        return pa.table([*(block[c] for c in names), pa.array(proofs, proof_type)], names=[*names, "proof"])

    step = pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))])
    proof_type = pa.list_(step)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields)
    return asked.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInArrow(
        expand, f"{schema}, proof {PROOF}"
    )


def _runs(known: dict[int, str], tree: int, levels: int, given: dict) -> list[dict[int, list[str]]]:
    """Per level the runs of siblings over the known nodes, fetched ones filled in; last, the single node at the top."""
    out = []
    for level in range(levels):
        runs: dict[int, list[str]] = {}
        whole = known | given.get((tree, level), {})
        for at in sorted(whole):
            runs.setdefault(at // ARITY, []).append(whole[at])
        out.append(runs)
        known = {run: joined_digest(digests) for run, digests in runs.items()}
    return [*out, {0: list(known.values())}]


def _path(at: int, runs: list[dict[int, list[str]]]) -> list[tuple[int, list[str]]]:
    path = []
    for level in runs:
        run, place = level[at // ARITY], at % ARITY
        path.append({"place": place, "siblings": run[:place] + run[place + 1 :]})
        at //= ARITY
    return path


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def up(digest: Column, step: Column) -> Column:
        place, others = step.getField("place"), step.getField("siblings")
        left, right = F.slice(others, F.lit(1), place), F.slice(others, place + 1, F.greatest(F.size(others), F.lit(1)))
        return F.sha2(F.concat(F.array_join(left, ""), digest, F.array_join(right, "")), 256)

    return F.aggregate(proof, leaf, up)


def documents_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of ``documents`` put to the test: every row's proof, and what it says after some texts were changed.

    Every third row or so (by the checksum of its id) has the capitals of its
    text lower-cased before its proof is folded; ``verified`` tells whether the
    root still follows.
    """
    docs = read_table(spark, sf_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = F.when(hit, row_digest([*columns[:-1], lowered])).alias("found")
    leaves, nodes, trees = build_manifest(docs, columns, carry=[found])
    proved = prove(leaves, nodes, trees).join(small_or_shuffled(trees.select("tree", "subroot", "root")), "tree")
    others = F.flatten(F.transform("proof", lambda step: step.getField("siblings")))
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(F.array_join(others, ""), 256).alias("proof_sha256"),
        folded(F.coalesce("found", "digest"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
