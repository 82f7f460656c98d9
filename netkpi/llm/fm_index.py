"""Find benchmark passages in documents with an FM-index over each shard's text.

A shard is a block of documents. Only words that some phrase holds can be part of a match, so the
shard's text is cut down to its runs of such words before it is indexed. Each phrase is searched
backwards, word by word, by ranks in a wavelet matrix over the Burrows-Wheeler transform; matches
are located from every `SAMPLE`-th suffix position, and their spans are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netkpi.llm.repetition import suffix_array
from netkpi.llm.tables import unused_name
from netkpi.llm.words import ALPHANUMERIC, blocks, covered, find_words, per_row, text_bytes

#: Every how many positions the index keeps where a suffix starts.
SAMPLE = 8
#: The first codes of an indexed text: its end, and the gap between two runs.
END, GAP = 0, 1
FOUND = (
    "n_words long, n_hit long, first array<long>, count array<long>, start array<long>, length array<long>, items array<string>"
)


@dataclass(frozen=True)
class Phrases:
    """Distinct word sequences to search for: rows of word codes, aligned at their end, and the items that hold them."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    items: tuple[tuple[str, ...], ...]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], width: int) -> Phrases:
        """All windows of `width` words of each item; an item of fewer words is one window, one without words none."""
        words = find_words(*text_bytes(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        holders: dict[tuple[int, ...], set[str]] = {}
        for (name, _), i, j in zip(items, words.rows[:-1], words.rows[1:], strict=True):
            for k in range(i, max(i + (j > i), j - width + 1)):
                holders.setdefault(tuple(codes[k : min(k + width, j)] + 2), set()).update([] if name is None else [name])
        table = np.zeros((len(holders), width), np.int64)
        for row, phrase in zip(table, holders, strict=True):
            row[width - len(phrase) :] = phrase
        lengths = np.array([len(phrase) for phrase in holders], np.int64)
        return cls(vocabulary, table, lengths, tuple(tuple(sorted(names)) for names in holders.values()))


class WaveletMatrix:
    """Ranks of codes in a sequence: how often a code stands before a position."""

    def __init__(self, codes: np.ndarray, top: int) -> None:
        self.levels: list[tuple[int, int, np.ndarray]] = []
        for shift in reversed(range(max(1, int(top).bit_length()))):
            ones = (codes >> shift) & 1
            before = np.zeros(len(codes) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, len(codes) - int(before[-1]), before))
            codes = np.concatenate([codes[ones == 0], codes[ones == 1]])

    def rank(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        begins = np.zeros_like(ends)
        for shift, zeros, before in self.levels:
            one = ((codes >> shift) & 1).astype(bool)
            begins, ends = (np.where(one, zeros + before[x], x - before[x]) for x in (begins, ends))
        return ends - begins


class FMIndex:
    """An index over a sequence of codes that ends with END, which it holds nowhere else."""

    def __init__(self, codes: np.ndarray) -> None:
        n = len(codes)
        suffixes, _ = suffix_array(codes, np.full(n, n))
        self.last = codes[suffixes - 1]
        top = int(codes.max())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, top)
        self.sampled = suffixes % SAMPLE == 0
        self.samples = suffixes[self.sampled]
        self.sample_of = np.cumsum(self.sampled) - 1

    def search(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; phrases are rows, aligned at their end."""
        low, high = np.zeros(len(codes), np.int64), np.full(len(codes), len(self.last))
        for k in range(codes.shape[1]):
            code = codes[:, -1 - k]
            live = np.flatnonzero((k < lengths) & (low < high))
            known = code[live] < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            for edge in (low, high):
                edge[live] = self.before[code[live]] + self.ranks.rank(code[live], edge[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these ranks start: step back to a sampled one and count the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(live := np.flatnonzero(~self.sampled[rows])):
            code = self.last[rows[live]]
            rows[live] = self.before[code] + self.ranks.rank(code, rows[live])
            steps[live] += 1
        return self.samples[self.sample_of[rows]] + steps


def find_phrases(hashes: np.ndarray, rows: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Each match in a shard's words: the number of its first word, and of its phrase. No match spans two rows."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.codes):
        return nothing
    code = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[code] == hashes
    first, last = known.copy(), known.copy()
    first[1:] &= ~known[:-1]
    last[:-1] &= ~known[1:]
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(hashes))]
    first[edges] = known[edges]
    last[edges - 1] = known[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    long = ends - starts >= phrases.lengths.min()
    starts, lengths = starts[long], (ends - starts)[long]
    if not len(starts):
        return nothing
    # Every run, followed by a gap; the last gap is the end.
    to = np.cumsum(lengths + 1)
    place = np.arange(to[-1]) + np.repeat(starts - (to - lengths - 1), lengths + 1)
    text = code[np.minimum(place, len(code) - 1)] + 2
    text[to - 1] = GAP
    text[-1] = END
    index = FMIndex(text)
    low, high = index.search(phrases.codes, phrases.lengths)
    found = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(found)), found)
    ranks = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(found) - found), found)
    return place[index.locate(ranks)], phrase


def _search(texts: pa.Array, phrases: Phrases, earlier: list[dict | None]) -> list[dict]:
    """What each text holds of the phrases, together with what was found earlier."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, ALPHANUMERIC)
    at, phrase = find_phrases(words.hashes, words.rows, phrases)
    lengths, row = phrases.lengths[phrase], np.searchsorted(words.rows, at, "right") - 1
    items: dict[int, set[str]] = {}
    for pair in np.unique(row * max(1, len(phrases.items)) + phrase).tolist():
        items.setdefault(pair // len(phrases.items), set()).update(phrases.items[pair % len(phrases.items)])
    for k, old in enumerate(earlier):
        if old and old["first"]:
            at = np.append(at, np.array(old["first"]) + words.rows[k])
            lengths = np.append(lengths, old["count"])
            items.setdefault(k, set()).update(old["items"])
    hit = covered(at, lengths, len(words.hashes))
    out = []
    for k, (i, j, n) in enumerate(zip(words.rows[:-1], words.rows[1:], per_row(hit, words.rows), strict=True)):
        found = {"n_words": int(j - i), "n_hit": int(n), "items": sorted(items.get(k, ()))}
        edges = np.flatnonzero(np.diff(hit[i:j].astype(np.int8), prepend=0, append=0)) if n else np.zeros(0, np.int64)
        first, end = edges[::2], edges[1::2]
        chars = np.cumsum((data[bounds[k] : bounds[k + 1]] & 0xC0) != 0x80) if n else edges
        start, stop = (words.starts[i + first] - bounds[k], words.ends[i + end - 1] - bounds[k]) if n else (edges, edges)
        found |= {"first": first, "count": end - first, "start": chars[start] - 1, "length": chars[stop - 1] - chars[start] + 1}
        out.append(found)
    return out


def mark_passages(documents: DataFrame, benchmark: DataFrame, found: str, width: int = 10, part_bytes: int = 4 << 20) -> DataFrame:
    """Add the struct `found`: what each text holds of the benchmark's windows of `width` words.

    Its fields: n_words, n_hit (words in any match), items (ids of the items with matches, as strings), and the
    merged spans of matches in words (first, count) and in characters (start from 0, length).
    The benchmark may be of any size: it is searched for in parts of about `part_bytes` bytes, one after the
    other over each block of documents. Null texts have no words; an item without an id marks words but is not listed.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    for k in range(parts):
        items = benchmark.filter((part == k) & F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
        documents = _mark(documents, Phrases.of([tuple(row) for row in items.collect()], width), found)
    return documents


def _mark(documents: DataFrame, phrases: Phrases, found: str) -> DataFrame:
    old = found in documents.columns
    kind = StructType.fromDDL(FOUND)
    schema = documents.schema if old else StructType([*documents.schema.fields]).add(found, kind)
    place = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for block in blocks(batches, place):
            columns = block.columns
            earlier = columns.pop().to_pylist() if old else []
            made = pa.array(_search(block.column(place), shared.value, earlier), to_arrow_type(kind))
            yield pa.RecordBatch.from_arrays([*columns, made], names=schema.names)

    return documents.mapInArrow(run, schema)


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items, items_sha256 (of the sorted ids) and contaminated."""
    marked = mark_passages(documents.select("doc_id", "text"), benchmark, "found", width)
    items = F.col("found.items")
    return marked.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        items.alias("items"),
    )


def without_spans(text: Column, start: Column, length: Column) -> Column:
    """The text without the given spans, which are in order and apart from each other."""
    ends = F.concat(F.array(F.lit(0).cast("long")), F.zip_with(start, length, lambda a, n: a + n))
    begins = F.concat(start, F.array(F.char_length(text).cast("long")))
    kept = F.zip_with(ends, begins, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size(start) > 0, F.array_join(kept, "")).otherwise(text)


def remove_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents with all their columns, benchmark passages cut out of their texts; n_chars, if there, follows."""
    found = unused_name(documents, "found")
    marked = mark_passages(documents, benchmark, found, width)
    columns = {"text": without_spans(F.col("text"), F.col(f"{found}.start"), F.col(f"{found}.length"))}
    if "n_chars" in documents.columns:
        changed = F.col(f"{found}.n_hit") > 0
        kind = documents.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changed, F.char_length(columns["text"]).cast(kind)).otherwise(F.col("n_chars"))
    return marked.withColumns(columns).drop(found)
