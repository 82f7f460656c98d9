"""Score texts with a probabilistic suffix tree over words, whose unknown words are spelled by one over bytes.

Each word is predicted from the words before it: from as many as make up a context that the corpus holds
often enough, and whose following words differ from those after the shorter context. `word_contexts` finds and
counts these contexts; their number grows with the corpus. Probabilities are smoothed along the suffixes.

Without context, a word has its (discounted) frequency, and a share of what the discounts free: its chance
under the byte tree. That tree predicts each byte of a word, and its end, from the bytes before it, so a word
never seen before gets a probability that fits its spelling. Its contexts grow byte by byte from those that
make up at least `LEAST` of the corpus, which bounds its size.

All documents' words are counted exactly. Groups of documents send their distinct words to buckets,
which add up the counts, score each word once and answer; see `substring_dedup` for the pattern.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.llm.tables import shuffles_freed, stored
from netkpi.llm.word_contexts import SENT as ASKED
from netkpi.llm.word_contexts import TOLD, Reader, count_followers, hear, messages
from netkpi.llm.words import (
    BYTE_VALUES,
    WHITE_SPACE,
    all_restored,
    blocks,
    byte_classes,
    find_words,
    ranked,
    restored,
    squeezed,
    text_bytes,
    window_hashes,
)

#: Words with A-Z lower-cased. Zero bytes, which texts hardly have, count as 0xFF.
LOWER = byte_classes([0, *WHITE_SPACE], lower=True)
LOWER[0] = 0xFF
#: A text's last token, a byte that UTF-8 never has; and the blank before and after each word.
END, BLANK = 0xFE, 0x20
#: The longest run of bytes that is counted, a context and the byte after it.
LONGEST = 9
#: The least share of all bytes that a counted run has.
LEAST = 5e-6
#: Weight of the shorter context, in observations.
PRIOR = 2.0
#: Nats by which a context must describe its next bytes better than its suffix does, in all.
DIVERGENCE = 10.0
#: Preceding words that a context has at most.
DEPTH = 2
#: The least power of ten that chances are multiplied at; the rest of a long unknown word's is added to the logarithm.
SMALLEST = -280.0
GROUP_BYTES = 8 << 20
#: Groups to a bucket of contexts.
GROUPS_PER_BUCKET = 2


def spelled(kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words as bytes, each followed by a blank."""
    sizes = ends - starts + 1
    to = np.cumsum(sizes)
    place = np.arange(to[-1] if len(to) else 0) + np.repeat(starts - (to - sizes), sizes)
    out = kinds[np.minimum(place, len(kinds) - 1)] if len(place) else np.zeros(0, np.uint8)
    out[to - 1] = BLANK
    return out.tobytes()


def number_words(texts: pa.Array, counted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of a group of texts, each text with END at its end, numbered from the most to the least frequent.

    Returns how many each text has, the number of each, how often each number comes in the texts to be counted, and
    the distinct words in this order as `spelled` bytes.
    """
    data, bounds = text_bytes(texts)
    kinds = LOWER[data]
    # Each text, a blank, END and another blank.
    sizes = np.diff(bounds) + 3
    to = np.cumsum(sizes)
    joined = np.full(int(to[-1]) if len(to) else 0, BLANK, np.uint8)
    joined[np.arange(len(data)) + np.repeat(3 * np.arange(len(texts)), np.diff(bounds))] = np.where(kinds == 0, BLANK, kinds)
    joined[to - 2] = END
    words = find_words(joined, np.concatenate([[0], to]))
    hashes, word = ranked(words.hashes)
    first = np.empty(len(hashes), np.int64)
    first[word] = np.arange(len(word))
    order = np.argsort(-np.bincount(word, minlength=len(hashes)), kind="stable")
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order))
    counts = np.bincount(word, np.repeat(counted, words.counts), minlength=len(hashes)).astype(np.int64)
    spelling = spelled(joined, words.starts[first[order]], words.ends[first[order]])
    return words.counts, number[word], counts[order], np.frombuffer(spelling, np.uint8)


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and an order of the words in which buckets ascend."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    return bucket, np.argsort(bucket, kind="stable")


def send(part: int, counts: np.ndarray, spelling: np.ndarray, buckets: int) -> pa.Table:
    """The distinct words of a group of texts by bucket, with their counts."""
    bucket, order = by_bucket(hashes_of(spelling), buckets)
    ends = np.flatnonzero(spelling == BLANK)
    starts = np.concatenate([[0], ends[:-1] + 1])
    rows = []
    numbers, begins = np.unique(bucket[order], return_index=True)
    for number, own in zip(numbers, np.split(order, begins[1:]), strict=len(numbers) > 0):
        words = spelled(spelling, starts[own], ends[own])
        rows.append({"bucket": int(number), "part": part, "words": words, "counts": counts[own].tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]))


SENT = "bucket int, part long, words binary, counts binary"


def hashes_of(blob: bytes | np.ndarray) -> np.ndarray:
    data = np.frombuffer(blob, np.uint8)
    return find_words(data, np.array([0, len(data)])).hashes


def merged(sent: pa.Table) -> pa.Table:
    """A bucket's words, each once, with their total counts."""
    data = np.frombuffer(b"".join(sent.column("words").to_pylist()), np.uint8)
    counts = np.frombuffer(b"".join(sent.column("counts").to_pylist()), np.int64)
    words = find_words(data, np.array([0, len(data)]))
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    total = np.bincount(word, counts).astype(np.int64)
    return pa.table(
        {
            "bucket": pa.array([sent.column("bucket")[0].as_py()], pa.int32()),
            "words": pa.array([spelled(data, words.starts[first], words.ends[first])], pa.binary()),
            "counts": pa.array([total.tobytes()], pa.binary()),
            "tokens": pa.array([int(total.sum())], pa.int64()),
            "known": pa.array([int((total > 0).sum())], pa.int64()),
            "once": pa.array([int((total == 1).sum())], pa.int64()),
            "twice": pa.array([int((total == 2).sum())], pa.int64()),
            "bytes": pa.array([int((total * (words.ends - words.starts + 1)[first]).sum())], pa.int64()),
        }
    )


MERGED = "bucket int, words binary, counts binary, tokens long, known long, once long, twice long, bytes long"


@dataclass
class Level:
    """Frequent runs of one length: their hashes in order, and how often each occurs."""

    hashes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each run, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class Runs:
    """Runs of bytes within the words of a list, from the blank before a word to the blank after it."""

    def __init__(self, words: bytes) -> None:
        self.data = np.frombuffer(bytes([BLANK]) + words, np.uint8)
        self.values = BYTE_VALUES[self.data]
        self.blanks = np.concatenate([[0], np.cumsum(self.data == BLANK)])

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and word number of each run of this length; blanks stand only at a run's ends."""
        n = max(0, len(self.data) - length + 1)
        at = np.arange(n)
        inner = self.blanks[at + max(1, length - 1)] - self.blanks[at + 1] if length > 1 else np.zeros(n, np.int64)
        # The blank alone is a word's end.
        at = at[(inner == 0) & ((at > 0) | (length > 1))]
        if length == 2:
            at = at[~((self.data[at] == BLANK) & (self.data[at + 1] == BLANK))]
        return at, window_hashes(self.values, length)[at], self.blanks[at + 1] - 1 - ((self.data[at] == BLANK) & (length == 1))


def grow(words: DataFrame, least: float) -> list[Level]:
    """Count runs of growing length, each made of two frequent runs that are one byte shorter."""
    levels: list[Level] = []
    for length in range(1, LONGEST + 1):
        shorter = levels[-1] if levels else None

        def count(rows: Iterable[pa.RecordBatch], length: int = length, shorter: Level | None = shorter) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for blob, counts in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                    runs = Runs(blob)
                    at, hashes, word = runs.of(length)
                    weight = np.frombuffer(counts, np.int64)[word]
                    seen = weight > 0
                    if shorter is not None:
                        parts = shorter.find(window_hashes(runs.values, length - 1)) >= 0
                        seen &= parts[at] & parts[at + 1]
                    found, run = np.unique(hashes[seen], return_inverse=True)
                    total = np.bincount(run, weight[seen], minlength=len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total)], names=["run", "n"])

        frequent = words.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        table = frequent.toArrow()
        hashes, counts = (table.column(c).to_numpy() for c in ("run", "n"))
        order = np.argsort(hashes.view(np.uint64))
        levels.append(Level(hashes.view(np.uint64)[order], counts[order]))
        if not len(hashes):
            break
    return levels


@dataclass
class SuffixTree:
    """For each length, frequent runs with their share after their context; kept contexts with the weight of their suffix."""

    runs: list[Level]
    contexts: list[Level]

    def score(self, words: bytes) -> np.ndarray:
        """The log10 probability of each word of a list, its end included."""
        runs = Runs(words)
        size = len(runs.data)
        chance = np.full(size, 1 / 257)
        live = np.arange(1, size)
        for length in range(1, len(self.runs) + 1):
            # The context is the length - 1 bytes before the one to predict, within its word.
            live = live[live >= length - 1]
            if length > 2:
                live = live[runs.blanks[live] - runs.blanks[live - length + 2] == 0]
            if length == 1:
                weight = np.full(len(live), self.contexts[0].counts[0])
            else:
                context = self.contexts[length - 1].find(window_hashes(runs.values, length - 1)[live - length + 1])
                live, context = live[context >= 0], context[context >= 0]
                weight = self.contexts[length - 1].counts[context]
            run = self.runs[length - 1].find(window_hashes(runs.values, length)[live - length + 1])
            share = np.where(run >= 0, self.runs[length - 1].counts[run], 0.0) if len(self.runs[length - 1].counts) else 0.0
            chance[live] = share + weight * chance[live]
        sums = np.concatenate([[0.0], np.cumsum(np.log10(chance[1:]))])
        ends = np.flatnonzero(runs.data[1:] == BLANK) + 1
        return np.diff(sums[ends], prepend=0.0)


def learn(words: DataFrame, n_bytes: int) -> SuffixTree:
    """Grow the frequent runs, then keep the contexts that pass the divergence test, with all their suffixes."""
    levels = grow(words, max(2.0, LEAST * n_bytes))
    spell = words.mapInArrow(_spellings(levels), "length int, run long, context long, suffix_run long, suffix long").distinct().toArrow()
    kind = {name: spell.column(name).to_numpy() for name in spell.column_names}
    total = max(1, n_bytes)
    shares = [Level(levels[0].hashes, levels[0].counts / (total + PRIOR))]
    rest = total - levels[0].counts.sum()
    contexts = [Level(np.zeros(1, np.uint64), np.array([(rest + PRIOR) / (total + PRIOR)]))]
    kept_before = None
    for length in range(2, len(levels) + 1):
        own = kind["length"] == length
        run, context, suffix_run, suffix = (kind[n][own].view(np.uint64) for n in ("run", "context", "suffix_run", "suffix"))
        counts = levels[length - 1].counts[levels[length - 1].find(run)]
        names, at = np.unique(context, return_inverse=True)
        sizes = levels[length - 2].counts[levels[length - 2].find(names)] if len(names) else np.zeros(0)
        # The shorter context's estimate of the same byte.
        shorter = levels[length - 2].counts[levels[length - 2].find(suffix_run)]
        of_suffix = levels[length - 3].counts[levels[length - 3].find(suffix)] if length > 2 else total
        gain = np.bincount(at, counts * np.log(np.maximum(counts / sizes[at], 1e-12) / (shorter / of_suffix)), minlength=len(names))
        kept = gain >= DIVERGENCE
        if kept_before is not None and len(names):
            back = np.zeros(len(names), np.uint64)
            back[at] = suffix
            kept &= np.isin(back, kept_before)
        known = np.bincount(at, counts, minlength=len(names))
        weight = (np.maximum(sizes - known, 0) + PRIOR) / (np.maximum(sizes, known) + PRIOR)
        contexts.append(Level(names[kept], weight[kept]))
        order = np.argsort(run)
        shares.append(Level(run[order], (counts / (np.maximum(sizes, known)[at] + PRIOR))[order]))
        kept_before = names[kept]
    return SuffixTree(shares, contexts)


def _spellings(levels: list[Level]):
    """Each frequent run of two bytes or more with its context, and both without their first byte."""

    def spell(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for blob in batch.column("words").to_pylist():
                runs = Runs(blob)
                hashes = [None, *(window_hashes(runs.values, k) for k in range(1, len(levels) + 1))]
                for length in range(2, len(levels) + 1):
                    at, own, _ = runs.of(length)
                    at = at[levels[length - 1].find(own) >= 0]
                    _, first = np.unique(hashes[length][at], return_index=True)
                    at = at[first]
                    suffix = hashes[length - 2][at + 1] if length > 2 else np.zeros(len(at), np.uint64)
                    columns = [hashes[length][at], hashes[length - 1][at], hashes[length - 1][at + 1], suffix]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), length, np.int32)), *(pa.array(c.view(np.int64)) for c in columns)],
                        names=["length", "run", "context", "suffix_run", "suffix"],
                    )

    return spell


def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in groups of about GROUP_BYTES of text, with their words as numbers, which are cheap to move and to read."""
    task, number = TaskContext.get().partitionId(), 0
    waiting: list[pa.RecordBatch] = []

    def group() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        learnt = 1 - table.column("held_out").to_numpy().astype(np.int64)
        sizes, *words = number_words(table.column("text").combine_chunks(), learnt)
        documents = table.drop("text").append_column("n_tokens", pa.array(sizes, pa.int64()))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(documents)
        values = [sink.getvalue().to_pybytes(), *map(squeezed, words)]
        columns = [pa.array([(task << 32) + number], pa.int64()), *(pa.array([x], pa.binary()) for x in values)]
        return pa.RecordBatch.from_arrays(columns, names=["part", "documents", "numbers", "counts", "spelling"])

    size = 0
    for block in blocks(batches, "text", GROUP_BYTES):
        if waiting and size + block.nbytes > GROUP_BYTES:
            yield group()
            number, size, waiting = number + 1, 0, []
        waiting.append(block)
        size += block.nbytes
    if waiting:
        yield group()


PACKED = "part long, documents binary, numbers binary, counts binary, spelling binary"


def score_texts(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from documents whose crc32(doc_id as text) modulo 5 is not 1; the others are held out. Tokens
    are the words, A-Z lower-cased, and one end. base_score adds up what the tokens' frequencies alone predict, and
    score is the model's log10 probability of the text. A null text has no words; a null doc_id is learnt from. Long
    texts are scored whole. Other columns are ignored, whatever their names.
    """
    with shuffles_freed(documents.sparkSession):
        return _score_texts(documents)


def _score_texts(documents: DataFrame) -> DataFrame:
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    groups = stored(documents.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(packed, PACKED), "groups")
    parts = max(1, groups.count())

    def tell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts, spelling = restored(row["counts"], np.int64), restored(row["spelling"], np.uint8)
                yield from send(row["part"], counts, spelling, parts).to_batches()

    distinct = groups.select("part", "counts", "spelling").mapInArrow(tell, SENT)
    words = stored(distinct.groupBy("bucket").applyInArrow(merged, MERGED), "words")
    totals = words.agg(*(F.sum(name) for name in ("tokens", "known", "once", "twice", "bytes"))).first()
    tokens, known, once, twice, n_bytes = (x or 0 for x in totals)
    # The usual estimate of how much a count overstates a word's frequency, from words found once and twice.
    discount = (once + 1) / (once + 2 * twice + 2)
    spare = (discount * known + 1) / (tokens + 1)
    tree = documents.sparkSession.sparkContext.broadcast(learn(words.select("words", "counts"), n_bytes))

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        blob = table.column("words")[0].as_py() if table.num_rows else b""
        counts = np.frombuffer(table.column("counts")[0].as_py(), np.int64) if table.num_rows else np.zeros(0, np.int64)
        hashes, scores = hashes_of(blob), tree.value.score(blob).astype(np.float32)
        order = np.argsort(hashes)
        found = [order[np.searchsorted(hashes[order], hashes_of(words))] for words in asked.column("words").to_pylist()]
        kinds = {"counts": [squeezed(counts[x]) for x in found], "totals": [squeezed(scores[x]) for x in found]}
        return pa.table({"part": asked.column("part"), "bucket": asked.column("bucket")} | {k: pa.array(v, pa.binary()) for k, v in kinds.items()})

    def read(group: pa.Table, told: pa.Table) -> tuple:
        """A group's documents, the first token of each (and the end), counts and what `SMALLEST` cuts off, and its reader after all answers."""
        documents = pa.ipc.open_stream(group.column("documents")[0].as_buffer()).read_all().combine_chunks()
        rows = np.concatenate([[0], np.cumsum(documents.column("n_tokens").to_numpy())])
        word = restored(group.column("numbers")[0].as_py(), np.uint32)
        hashes = hashes_of(restored(group.column("spelling")[0].as_py(), np.uint8))
        length = told.column("length").to_numpy()
        # Words were sent, and are answered, in this order.
        _, order = by_bucket(hashes, parts)
        first = told.filter(pa.array(length == 0)).sort_by("bucket")
        counts, scores = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
        counts[order] = all_restored(first.column("counts"), np.int64)[0]
        scores[order] = all_restored(first.column("totals"), np.float32)[0]
        scores += math.log10(spare)
        chance = np.maximum(counts - discount, 0) / (tokens + 1) + 10 ** np.maximum(scores, SMALLEST)
        beyond = np.where(counts > 0, 0, np.minimum(scores - SMALLEST, 0))
        reader = Reader(rows, hashes[word], counts[word], chance[word])
        for k in range(1, int(length.max(initial=0)) + 1):
            hear(reader, told.filter(pa.array(length == k)))
        return documents, rows, counts[word], beyond[word], reader

    def ask_contexts(group: pa.Table, told: pa.Table) -> pa.Table:
        table, rows, _, _, reader = read(group, told)
        learnt = 1 - table.column("held_out").to_numpy().astype(np.int64)
        return messages(group.column("part")[0].as_py(), reader, np.repeat(learnt, np.diff(rows)), -(-parts // GROUPS_PER_BUCKET))

    def add_up(group: pa.Table, told: pa.Table) -> pa.Table:
        table, rows, counts, beyond, reader = read(group, told)
        base = np.log10((counts + 0.5) / (tokens + 0.5 * (known + 1)))
        kinds = ((counts > 0).astype(np.int64), base, np.log10(reader.chance) + beyond)
        sums = [np.add.reduceat(x, rows[:-1]) if len(counts) else [] for x in kinds]
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "held_out": table.column("held_out"),
                "n_tokens": table.column("n_tokens"),
                "n_known": pa.array(sums[0], pa.int64()),
                "train_tokens": pa.array(np.full(table.num_rows, tokens), pa.int64()),
                "base_score": pa.array(sums[1], pa.float64()),
                "score": pa.array(sums[2], pa.float64()),
            }
        )

    grouped = groups.select("part", "documents", "numbers", "spelling").groupBy("part")
    asked = distinct.drop("counts").groupBy("bucket")
    told = asked.cogroup(words.select("bucket", "words", "counts").groupBy("bucket")).applyInArrow(answer, TOLD)
    told = stored(told.withColumn("length", F.lit(0)), "answers")
    for k in range(1, DEPTH + 1):
        questions = grouped.cogroup(told.groupBy("part")).applyInArrow(ask_contexts, ASKED)
        answers = questions.groupBy("bucket").applyInArrow(count_followers, TOLD).withColumn("length", F.lit(k))
        told = told.unionByName(stored(answers, "answers"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return grouped.cogroup(told.groupBy("part")).applyInArrow(add_up, fields)
