"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the set of its five-word shingles; how often one occurs in it doesn't count. Every
shingle is a Poisson process, all with one rate: its arrivals fall on random registers, a register
keeps the shingle that arrives first, and a process ends once its next arrival is later than all
registers' values. So two documents keep the same shingle in a register with the Jaccard similarity
of their sets, which the exact test uses too. Documents that agree on all registers of a band are
candidates.

Equal texts are one node. In each band's bucket all nodes are compared with the bucket's hub, the
node with most bucket mates; then nodes that are still in different classes, with each other.
Copies of one text so cost one comparison each, not one for each pair of them. Of the other pairs,
most are ruled out by their parities: a set's parity tells for each of `PARITIES` groups of shingles
whether it has an odd number of them. Every group in which two sets differ holds a shingle that only
one of them has, so this never rules out a pair that the exact test would accept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.components import components
from netkpi.llm.tables import add_columns, stored, unused_name
from netkpi.llm.words import find_words, mixed, text_bytes, window_hashes, window_starts

SHINGLE = 5
#: Registers of a signature: BANDS bands of ROWS. At a similarity of 0.8, one pair in 16,000 shares no band.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Groups of shingles whose parity is kept, 64 to a number.
PARITIES = 768


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: its row and the shingle's hash. Fewer words are one shingle."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    at = np.flatnonzero(window_starts(words, SHINGLE))
    rows, hashes = [words.row_of[at]], [window_hashes(words.hashes, SHINGLE)[at] if len(at) else np.zeros(0, np.uint64)]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            rows.append(short)
            hashes.append(window_hashes(words.hashes, size)[words.rows[short]])
    row, value = np.concatenate(rows), np.concatenate(hashes)
    _, first = np.unique(value ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True)
    order = np.argsort(row[first], kind="stable")
    return row[first][order], value[first][order]


def signatures(row: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """The shingle that each register of each of `size` documents keeps; 0 without shingles."""
    first = np.full(size * REGISTERS, np.inf)
    kept = np.zeros(size * REGISTERS, np.uint64)
    single = np.bincount(row, minlength=size)[row] == 1
    kept.reshape(size, REGISTERS)[row[single]] = hashes[single, None]
    live = np.flatnonzero(~single)
    row, hashes, time = row[live], hashes[live], np.zeros(len(live))
    step = 0
    while len(row):
        step += 1
        draw = mixed(hashes + np.uint64((step * 0x9E3779B97F4A7C15) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
        place = row * REGISTERS + (mixed(draw ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        kept[place[won]] = hashes[won]
        rows, at = np.unique(row, return_inverse=True) if len(row) < size else (np.arange(size), row)
        on = time < first.reshape(size, REGISTERS)[rows].max(axis=1)[at]
        row, hashes, time = row[on], hashes[on], time[on]
    return kept.reshape(size, REGISTERS)


def describe(texts: pa.Array) -> dict[str, pa.Array]:
    """Band keys and parities of each text; a text without words has none."""
    row, hashes = shingles(texts)
    size = len(texts)
    kept = signatures(row, hashes, size)
    some = np.bincount(row, minlength=size) > 0
    keys = np.zeros((size, BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys ^ kept[:, k::ROWS]) + np.uint64(k)
    # Shingles are compared as 32-bit hashes, so their group depends on nothing else.
    group = (mixed(hashes & np.uint64(0xFFFFFFFF)) % np.uint64(PARITIES)).astype(np.int64)
    odd = (np.bincount(row * PARITIES + group, minlength=size * PARITIES) & 1).astype(np.uint8)
    parity = np.packbits(odd).view(np.uint64).reshape(size, PARITIES // 64)
    return {"bands": _lists(keys, some), "parity": _lists(parity, some)}


def _lists(values: np.ndarray, some: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(some * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[some].ravel().view(np.int64)))


def shingle_sets(texts: pa.Array) -> dict[str, pa.Array]:
    """The distinct shingles of each text, as 32-bit hashes."""
    row, hashes = shingles(texts)
    offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return {"shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.astype(np.uint32).view(np.int32)))}


def text_key(text: str = "text") -> Column:
    """The node of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether the sizes and parities of two sets of shingles leave it open that they are `similar`."""
    x, y = F.size(f"{a}.shingles"), F.size(f"{b}.shingles")
    apart = F.lit(0)
    for k in range(PARITIES // 64):
        apart = apart + F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k]))
    # Similar sets differ in at most this share of their shingles; the last term is for rounding.
    most = (x + y) * ((1 - similarity) / (1 + similarity)) + 1e-3
    return (F.abs(x - y) <= most) & (apart <= most)


def similar(x: str, y: str, similarity: float) -> Column:
    """Whether two sets of shingles have at least this Jaccard similarity."""
    shared = F.size(F.array_intersect(x, y))
    return shared >= similarity * (F.size(x) + F.size(y) - shared)


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (a, b) of nodes, those whose sets of shingles are similar, each once."""
    of_b = pairs.distinct().join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    both = of_b.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    return both.filter(similar("x", "y", similarity)).select("a", "b")


def duplicate_links(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links (a, b) between nodes, enough to join all near-duplicates; a node is a text's `text_key`."""
    texts = documents.select(text_key().alias("node"), "text")
    signed = add_columns(texts, "bands array<long>, parity array<long>", describe).drop("text")
    nodes = stored(signed.dropDuplicates(["node"]), "signatures")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    mates = stored(members.join(shared, "bucket"), "buckets")

    weight = mates.groupBy("node").agg(F.sum("size").alias("mates"))
    sets = add_columns(texts.join(weight.select("node"), "node", "left_semi").dropDuplicates(["node"]), "shingles array<int>", shingle_sets)
    sets = stored(sets.drop("text"), "shingles")
    hubs = mates.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("mates", "node")).alias("hub"))
    stars = mates.join(hubs, "bucket").select(F.col("hub.node").alias("a"), F.col("node").alias("b")).filter("a <> b")
    links = stored(verified(stars, sets, similarity), "links")

    classes = components(links)
    known = mates.join(classes, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed_up = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    known = known.join(mixed_up.select("bucket"), "bucket").join(nodes.select("node", "parity", "bands"), "node").join(sets, "node")
    left, right = known.alias("left"), known.alias("right")
    apart = (F.col("left.component") != F.col("right.component")) & (F.col("left.node") < F.col("right.node"))
    # Two nodes that share several buckets meet in one of them only.
    here = F.array_min(F.array_intersect("left.bands", "right.bands")) == F.col("left.bucket")
    # The exact test is the last part of the condition, so that only links leave the join.
    meet = (F.col("left.bucket") == F.col("right.bucket")) & apart & may_be_similar("left", "right", similarity) & here
    more = left.join(right, meet & similar("left.shingles", "right.shingles", similarity))
    more = more.select(F.col("left.node").alias("a"), F.col("right.node").alias("b"))
    return links.unionByName(more)


def duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Each node with its class: node, component. Nodes without near-duplicates are left out."""
    return components(duplicate_links(documents, similarity))


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id among its near-duplicates), class_size, is_duplicate.

    Documents are near-duplicates if their texts are equal, or if their sets of five-word shingles have at least
    this Jaccard similarity; classes join them through any number of such steps. Texts without words are
    duplicates of equal texts only; a null text counts as empty.
    """
    classes = duplicate_classes(documents, similarity)
    rows = documents.select("doc_id", text_key().alias("node"))
    per_node = rows.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")).join(classes, "node", "left")
    per_node = per_node.withColumn("component", F.coalesce("component", "node"))
    sizes = per_node.groupBy("component").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"))
    found = rows.join(per_node.select("node", "component").join(sizes, "component"), "node")
    return found.select("doc_id", "class_id", "class_size", (F.col("doc_id") != F.col("class_id")).alias("is_duplicate"))


def drop_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest doc_id, with all its columns.

    Of rows that share this id and text one stays; a null id counts as greater than any other.
    """
    node, component = unused_name(documents, "node"), unused_name(documents, "component")
    classes = duplicate_classes(documents, similarity).toDF(node, component)
    keyed = documents.withColumn(node, text_key())
    # Only ids and keys are gathered; the smallest id of each class then picks its row.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(node).alias("key"))
    least = keyed.groupBy(node).agg(F.min(order).alias("least")).join(classes, node, "left")
    least = least.groupBy(F.coalesce(component, node)).agg(F.min("least").alias("least"))
    least_id, least_key = unused_name(keyed, "least_id"), unused_name(keyed, "least_key")
    least = least.select(F.col("least.id").alias(least_id), F.col("least.key").alias(least_key))
    match = F.col("doc_id").eqNullSafe(F.col(least_id)) & (F.col(node) == F.col(least_key))
    return keyed.join(least, match, "left_semi").dropDuplicates(["doc_id", node]).select(*documents.columns)
