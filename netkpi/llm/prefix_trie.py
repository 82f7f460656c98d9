"""A prefix trie over conversations: which openings they share, and what sharing them would save.

Conversations that branch from one another repeat each other's first turns. Every distinct sequence of
first turns is a node of the trie. To build it, whole conversations that are equal are first collapsed
into one weighted sequence, which keeps the list of those that end there; sequences that are a proper
prefix of another drop out as leaves by an anti-join; then the weighted prefixes of all sequences are
aggregated into nodes.

Turns are known by two 64-bit hashes of role and text. Those of a sequence are combined by exclusive or, after
mixing in each turn's place, so that a prefix's 128-bit key follows from running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkpi.llm.ordering import numbered
from netkpi.llm.tables import stored

#: Conversation ids that are joined into one string, as a power of two.
PIECE_BITS = 12
#: Turns of a conversation over which one task forms running totals.
STRETCH = 1 << 16
NO_ENDS = hashlib.sha256().hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of conversations (conv_id, turn, role, text) as conv_id, place (from 0), a, b (hashes), size (bytes), total.

    A null turn comes first. Turns of the same number are ordered by role, then by the first 32 characters of
    the text, then by hash. A null role or text is empty; rows without a conv_id are left out. One
    conversation may hold most of the turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = conversations.filter("conv_id is not null").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 32).alias("opening"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    placed = numbered(stored(digests, "turns"), "conv_id", "turn", "role", "opening", "a", "b")
    return stored(placed.select("conv_id", F.col("position").alias("place"), "a", "b", "size", "total"), "turns")


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each sequence, which follow one another: its smallest conversation, weight, and hash of all ids.

    The hash is fed piece by piece, so that a sequence may have any number of conversations.
    """
    def row(key: tuple, ids: "hashlib._Hash", least: int, weight: int) -> dict:
        return dict(zip(("a", "b", "turns", "bytes"), key), sequence=least, weight=weight, ends=ids.hexdigest())

    schema = pa.schema([(n, pa.int64()) for n in ("a", "b", "turns", "bytes", "sequence", "weight")] + [("ends", pa.string())])
    key = ids = least = weight = None
    for batch in batches:
        done = []
        for a, b, turns, size, _, first, members, text in zip(*(column.to_pylist() for column in batch.columns)):
            if key == (a, b, turns, size):
                ids.update(b"," + text.encode())
                weight += members
                continue
            if key:
                done.append(row(key, ids, least, weight))
            key, ids, least, weight = (a, b, turns, size), hashlib.sha256(text.encode()), first, members
        yield pa.RecordBatch.from_pylist(done, schema)
    if key:
        yield pa.RecordBatch.from_pylist([row(key, ids, least, weight)], schema)


def _collapse(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Groups of equal conversations: a, b (key), turns, bytes, sequence (the smallest conv_id), weight, ends."""
    keys = turns.groupBy("conv_id").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("turns"), F.sum("size").alias("bytes")
    )
    everyone = conversations.select("conv_id").filter("conv_id is not null").distinct().join(keys, "conv_id", "left")
    everyone = everyone.fillna(0, ["a", "b", "turns", "bytes"])
    ids = F.sort_array(F.collect_list("conv_id"))
    pieces = everyone.groupBy("a", "b", "turns", "bytes", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.min("conv_id").alias("first"),
        F.count("*").alias("members"),
        F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids"),
    )
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return stored(ordered.mapInArrow(_digest_ends, "a long, b long, turns long, bytes long, sequence long, weight long, ends string"), "sequences")


def _prefixes(turns: DataFrame, sequences: DataFrame, stretch: int) -> DataFrame:
    """Every prefix of every sequence: its key (a, b), its parent's (c, d), depth, and the bytes before its last turn."""
    facts = sequences.select(F.col("sequence").alias("conv_id"), "turns", "bytes", "weight", "ends")
    rows = turns.join(facts, "conv_id").withColumn("stretch", F.floor(F.col("place") / stretch))
    # Long conversations are cut into stretches; each begins where those before it end.
    totals = rows.filter(F.col("turns") > stretch).groupBy("conv_id", "stretch").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size")
    )
    past = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        "conv_id",
        "stretch",
        F.bit_xor("a").over(past).alias("a0"),
        F.bit_xor("b").over(past).alias("b0"),
        F.sum("size").over(past).alias("size0"),
    )
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)

    def running(name: str) -> Column:
        return F.bit_xor(name).over(so_far).bitwiseXOR(F.coalesce(f"{name}0", F.lit(0)))

    last = F.col("place") + 1 == F.col("turns")
    steps = rows.join(earlier, ["conv_id", "stretch"], "left").select(
        F.col("conv_id").alias("sequence"),
        (F.col("place") + 1).alias("depth"),
        running("a").alias("a"),
        running("b").alias("b"),
        running("a").bitwiseXOR(F.col("a")).alias("c"),
        running("b").bitwiseXOR(F.col("b")).alias("d"),
        (F.sum("size").over(so_far) - F.col("size") + F.coalesce("size0", F.lit(0))).alias("before"),
        "turns",
        "bytes",
        "weight",
        F.when(last, F.col("ends")).alias("ends"),
    )
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = sequences.select(
        "sequence",
        zero.alias("depth"),
        zero.alias("a"),
        zero.alias("b"),
        none.alias("c"),
        none.alias("d"),
        zero.alias("before"),
        "turns",
        "bytes",
        "weight",
        F.when(F.col("turns") == 0, F.col("ends")).alias("ends"),
    )
    return stored(steps.unionByName(roots), "prefixes")


def prefix_trie(turns: DataFrame, conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per node of the trie over `turns`, which are laid out as by `ordered_turns`.

    conversations: a table whose conv_id column names all conversations; those without turns end at the
    root, which has depth 0. Without conversations there are no nodes. Other columns are ignored.

    conv_id: the node's smallest conversation; parent_conv_id: its parent's (root: null); n_convs: conversations
    that start with the node's turns; n_children; n_leaves: nodes without children in its subtree, itself
    included; saved_tokens: bytes of repeated turns in its subtree, had each been stored once; ends_sha256: hash
    of the comma-joined ids of conversations that end here.
    """
    mixed = turns.select(
        "conv_id", "place", F.xxhash64(F.lit(1), "place", "a").alias("a"), F.xxhash64(F.lit(2), "place", "b").alias("b"), "size"
    )
    sequences = _collapse(mixed, conversations)
    prefixes = _prefixes(mixed, sequences, stretch)

    proper = prefixes.filter("depth < turns").select("a", "b").distinct()
    leaves = sequences.join(proper, ["a", "b"], "left_anti").select("sequence", F.lit(1).alias("leaf"))
    # Each node belongs to the smallest sequence that passes it; a sequence owns its nodes from some byte on.
    owners = prefixes.groupBy("a", "b").agg(F.min("sequence").alias("sequence"), F.min("before").alias("before"))
    owned = owners.groupBy("sequence").agg(F.min("before").alias("start"))
    facts = sequences.select("sequence").join(leaves, "sequence", "left").join(owned, "sequence", "left")
    told_once = F.col("bytes") - F.greatest("before", F.coalesce("start", "bytes"))
    nodes = stored(
        prefixes.join(facts, "sequence")
        .groupBy("a", "b")
        .agg(
            F.min("sequence").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("c").alias("c"),
            F.min("d").alias("d"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum(F.col("weight") * (F.col("bytes") - F.col("before")) - told_once).alias("saved_tokens"),
            F.max("ends").alias("ends"),
        ),
        "nodes",
    )
    children = nodes.filter("depth > 0").groupBy(F.col("c").alias("a"), F.col("d").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("c"), F.col("b").alias("d"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(children, ["a", "b"], "left").join(parents, ["c", "d"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie over conversations (conv_id, turn, role, text) as they are; see `ordered_turns` and `prefix_trie`."""
    return prefix_trie(ordered_turns(conversations), conversations)
