"""Remove passages that repeat anywhere in a corpus, found by hashing a fifth of its positions.

Anchors are runs of words that start at the positions of a difference cover: for any two windows
of `WIDTH` words there is a shift below `PERIOD` at which both have such a position, so equal
windows share an anchor. Anchors found twice mark where repeats may be; there the full windows
are hashed and compared in turn, which extends a match to exactly the words it covers.

Documents are dealt into groups of bounded size. A group sends each distinct hash once (twice if
it holds it more than once) to the hash's bucket, and hears back which of them repeat. So a
passage that half of all documents share costs no bucket more than one value for each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.llm.words import Words, covered, find_words, per_row, text_bytes, window_hashes, window_starts

#: Words in a window.
WIDTH = 35
#: Every difference modulo PERIOD is one of two members of COVER.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
ANCHOR = WIDTH - PERIOD + 1
#: Bytes of text in a group of documents, about.
GROUP_BYTES = 8 << 20
SENT = "bucket int, part int, hashes binary"


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words at which anchors start, and their hashes."""
    place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], words.counts)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & window_starts(words, ANCHOR))
    return at, window_hashes(words.hashes, ANCHOR)[at]


def windows(words: Words, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which windows with a shared anchor start, and the windows' hashes. shared: hashes of such anchors."""
    at, hashes = anchors(words)
    marks = np.zeros(len(words.hashes) + PERIOD + 1, np.int64)
    marks[at[np.isin(hashes, shared)] + 1] = 1
    marks = np.cumsum(marks)
    near = marks[PERIOD : PERIOD + len(words.hashes)] > marks[: len(words.hashes)]
    at = np.flatnonzero(near & window_starts(words, WIDTH))
    return at, window_hashes(words.hashes, WIDTH)[at] if len(at) else np.zeros(0, np.uint64)


def send(part: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """A group's hashes by bucket: each once, or twice if the group holds it more than once."""
    values, counts = np.unique(hashes, return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    blobs = [x.tobytes() for x in np.split(values[order], first[1:])] if len(first) else []
    return pa.table({"bucket": pa.array(numbers, pa.int32()), "part": pa.array([part] * len(blobs), pa.int32()), "hashes": pa.array(blobs, pa.binary())})


def received(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)


def repeated(sent: pa.Table) -> pa.Table:
    """Of a bucket's hashes, those that come twice, told to each group that sent them."""
    lists = [np.frombuffer(blob, np.uint64) for blob in sent.column("hashes").to_pylist()]
    _, value, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    twice = np.split(counts[value] > 1, np.cumsum([len(x) for x in lists])[:-1])
    # A group's hashes come in order, so that doubles are neighbours.
    told = [x[own & np.append(True, x[1:] != x[:-1])[: len(x)]].tobytes() for x, own in zip(lists, twice, strict=True)]
    return pa.table({"bucket": sent.column("bucket"), "part": sent.column("part"), "hashes": pa.array(told, pa.binary())}).filter(
        pa.array([len(x) > 0 for x in told], pa.bool_())
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and text, the words that stay, joined by one blank.

    A word goes if any window of WIDTH words over it also starts anywhere else, in the same document or another;
    windows are judged on the texts as given. A null text counts as empty; texts of fewer words stay whole.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / GROUP_BYTES))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    grouped = documents.select(part.alias("part"), "doc_id", "text").groupBy("part")

    def send_anchors(table: pa.Table) -> pa.Table:
        _, _, words = _words(table)
        return send(table.column("part")[0].as_py(), anchors(words)[1], parts)

    def send_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows or not told.num_rows:
            return send(0, np.zeros(0, np.uint64), parts)
        _, _, words = _words(table)
        return send(table.column("part")[0].as_py(), windows(words, received(told))[1], parts)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        data, bounds, words = _words(table)
        gone = np.zeros(len(words.hashes), bool)
        if told.num_rows:
            hashes = window_hashes(words.hashes, WIDTH)
            found = np.isin(hashes, received(told)) & window_starts(words, WIDTH)[: len(hashes)]
            gone = covered(np.flatnonzero(found), WIDTH, len(gone))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": words.counts,
                "n_removed": per_row(gone, words.rows),
                "text": pa.array(kept_texts(data, bounds, words, gone), pa.string()),
            }
        )

    shared = grouped.applyInArrow(send_anchors, SENT).groupBy("bucket").applyInArrow(repeated, SENT)
    sent = grouped.cogroup(shared.groupBy("part")).applyInArrow(send_windows, SENT)
    found = sent.groupBy("bucket").applyInArrow(repeated, SENT)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return grouped.cogroup(found.groupBy("part")).applyInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, Words]:
    texts = table.column("text").combine_chunks()
    data, bounds = text_bytes(texts)
    return data, bounds, find_words(data, bounds)


def kept_texts(data: np.ndarray, bounds: np.ndarray, words: Words, gone: np.ndarray) -> Iterator[bytes]:
    """The words of each text that aren't gone, joined by one blank."""
    for k, (i, j) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
        own = data[bounds[k] : bounds[k + 1]].tobytes().split()
        yield b" ".join(own if not gone[i:j].any() else [own[n] for n in np.flatnonzero(~gone[i:j])])


def repeat_free_digests(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and the SHA-256 digest of what is left of its text."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
