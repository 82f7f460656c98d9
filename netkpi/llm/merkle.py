"""A Merkle manifest of a dataset: digests that prove which records it holds, and that none was altered.

Every record has a digest, its leaf. Leaves are ordered within their group; each run of eight makes a
digest one level up, until one is left, the group's subroot. The subroots of all groups make the root in
the same way. A record's path holds the digests beside it on the way to the root, so that anybody who
knows the root can check the record without the others.

Leaves are cut into aligned blocks of 512. A block keeps each of its levels as one string of hexadecimal
digests, where a parent is the hash of a substring of fixed width and a path consists of the substrings
beside a digest. The blocks' own digests are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.ordering import numbered
from netkpi.llm.tables import stored

#: Nodes that share a parent, as a power of two.
RUN_BITS = 3
#: Levels within a block.
LEVELS = 3
#: Hexadecimal characters of a digest.
WIDTH = 64
RUN = WIDTH << RUN_BITS

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of fields in a form that tells null, empty and shifted values apart: `-`, or length and value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests on a path, joined from the leaf's level up and from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _parents(level: str) -> Column:
    """The next level's digests, as one string (in bytes, which are cut without counting characters)."""
    runs = f"sequence(0, (octet_length({level}) - 1) div {RUN})"
    return F.expr(f"array_join(transform({runs}, run -> sha2(substring({level}, run * {RUN} + 1, {RUN}), 256)), '')").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes with their levels; `digest` is the block's top, `height` the levels below it."""
    row = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "position", "total")])
    blocks = nodes.groupBy("tree", "total", F.shiftright("position", RUN_BITS * LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(row)).alias("nodes")
    )
    # A tree that ends within its only block is done as soon as one node is left.
    height = sum((F.col("total") > (1 << RUN_BITS * k)).cast("int") for k in range(LEVELS))
    blocks = blocks.withColumn("height", height).withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(f"level{k}"))
    top = F.element_at(F.array(*[f"level{k}" for k in range(LEVELS + 1)]), F.col("height") + 1).cast("string")
    return blocks.withColumn("digest", top).drop(f"level{LEVELS}")


def _beside(k: int, place: Column) -> Column:
    """The digests of a run beside the one above the node at `place`, k levels up."""
    at = F.shiftright(place, RUN_BITS * k)
    first = F.shiftleft(F.shiftright(at, RUN_BITS), RUN_BITS)
    left = F.substring(F.col(f"level{k}"), first * WIDTH + 1, (at - first) * WIDTH)
    right = F.substring(F.col(f"level{k}"), (at + 1) * WIDTH + 1, (first + (1 << RUN_BITS) - 1 - at) * WIDTH)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def _proofs(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add `roots` and `path` to the nodes (tree, position, total, digest, more) of many trees.

    Each round turns blocks into nodes, until every tree has one node left; `finish` deals with those.
    """
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return finish(nodes)
    blocks = stored(_blocks(nodes), "blocks")
    total = F.shiftright(F.col("total") - 1, RUN_BITS * LEVELS) + 1
    upper = _proofs(blocks.select("tree", F.col("block").alias("position"), total.alias("total"), "digest"), finish)
    joined = blocks.drop("total", "digest").join(
        upper.select("tree", F.col("position").alias("block"), "roots", F.col("path").alias("upper")), ["tree", "block"]
    )

    def located(node: Column, place: Column) -> Column:
        own = F.slice(F.array(*[_beside(k, place) for k in range(LEVELS)]), F.lit(1), F.col("height"))
        return F.struct(node.alias("node"), F.concat(own, F.col("upper")).alias("path"))

    rows = joined.select("tree", "roots", F.inline(F.transform("nodes", located)))
    return rows.select("tree", "node.*", "roots", "path")


def _end(roots: DataFrame) -> DataFrame:
    path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    return roots.withColumns({"roots": F.array("digest"), "path": path})


def _join_groups(subroots: DataFrame) -> DataFrame:
    """The subroots of all groups as the leaves of one tree."""
    one_tree = subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest", F.struct("*").alias("node"))
    proofs = _proofs(numbered(one_tree, "tree", "name"), _end)
    return proofs.select("node.*", F.concat(F.array("digest"), "roots").alias("roots"), "path")


def manifest(records: DataFrame, leaf: Column, group: str, key: str, **carried: Column) -> DataFrame:
    """One row per record: its key, leaf, subroot, root, path (structs of left and right, from the leaf up) and `carried`.

    leaf: the record's digest. Groups are ordered by name, bytewise, a null one first; records by key, a null
    key first, and by leaf where keys repeat, so that repeated records are leaves of their own. An empty table
    gives no rows. Other columns of `records` are ignored, whatever their names, unless `leaf` reads them.
    """
    names = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    more = F.struct(F.lit(0).alias("_"), *[column.alias(name) for name, column in carried.items()])
    leaves = records.select(names.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), more.alias("more"))
    proofs = _proofs(numbered(stored(leaves, "leaves"), "tree", "key", "digest"), _join_groups)
    return proofs.select(
        F.col("key").alias(key),
        F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"),
        "path",
        *[F.col(f"more.`{name}`").alias(name) for name in carried],
    )


def document_manifest(documents: DataFrame) -> DataFrame:
    """The manifest of documents (doc_id, source, lang, n_chars, text), grouped by language: doc_id, leaf, subroot, root, path."""
    return manifest(documents, record_digest(*map(F.col, DOCUMENT_FIELDS)), "lang", "doc_id")


def check_received(documents: DataFrame, received: str) -> DataFrame:
    """Check texts as they were received, in column `received`, against the manifest of the documents.

    Per document: doc_id, leaf, subroot, root, a digest of the digests on its path, the root that follows from
    the document with its received text, and whether that is the root. A text that was lost (null) fails, unless
    it was null before.
    """
    fields = {name: F.col(name) for name in DOCUMENT_FIELDS}
    arrived = record_digest(*(fields | {"text": F.col(received)}).values())
    changed = F.when(~F.col("text").eqNullSafe(F.col(received)), arrived)
    proofs = manifest(documents, record_digest(*fields.values()), "lang", "doc_id", changed=changed)
    result = proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
