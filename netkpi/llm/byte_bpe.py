"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap. The chunks are pre-tokenised in parallel, each from
its own start, which may lie inside a token. Two neighbours are stitched at the first boundary
that both have in their overlap: from there on they agree. Where a token is longer than the
overlap, the left chunk is carried on until it meets a boundary of the right one. Then the pieces
are encoded, several at a time. A text of one chunk needs no stitching. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from netkpi.llm.tables import unused_name
from netkpi.llm.words import blocks

#: What the vocabulary's texts are split into before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A boundary this close to the end of a chunk may owe itself to the cut.
MARGIN = 4


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens: one a line, its bytes in base 64, then its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str) -> np.ndarray:
    """Where the pieces of a text start."""
    return np.fromiter((m.start() for m in regex.finditer(PATTERN, text)), np.int64)


def stitched(chunks: list[tuple[int, str, np.ndarray]], size: int) -> Iterator[str]:
    """The pieces of a text from its chunks: (start, text, boundaries within it), in order. size: the text's length."""
    start, text, cuts = chunks[0]
    for next_start, next_text, next_cuts in chunks[1:]:
        sure = cuts[cuts <= len(text) - MARGIN] if start + len(text) < size else cuts
        meet = np.intersect1d(sure + start, next_cuts + next_start)
        if len(meet):
            ends = sure[sure <= meet[0] - start]
            yield from (text[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True))
            skip = meet[0] - next_start
            start, text, cuts = meet[0], next_text[skip:], next_cuts[next_cuts >= skip] - skip
        else:
            yield from (text[i:j] for i, j in zip(sure[:-1], sure[1:], strict=True))
            last = int(sure[-1])
            text = text[last:] + next_text[start + len(text) - next_start :]
            start, cuts = start + last, boundaries(text)
    yield from (text[i:j] for i, j in zip(cuts, [*cuts[1:], len(text)], strict=True))


def encode_pieces(pieces: Iterable[str], own: tiktoken.Encoding) -> Iterator[int]:
    """The ids of a text's pieces.

    Pieces are joined up to the next blank after an ASCII character, where the encoder splits for certain. It then
    finds the pieces anew, so that its own tables decide what a letter is. Blanks alone are a piece to everybody,
    and are encoded as they are, since there may be millions of them.
    """
    held: list[str] = []
    for piece in pieces:
        blank = not piece.strip(" \t\r\n")
        if held and (blank or (piece[0] == " " and "!" <= held[-1][-1] <= "~")):
            yield from own.encode_ordinary("".join(held))
            held = []
        if blank:
            yield from own._encode_single_piece(piece)
        else:
            held.append(piece)
    yield from own.encode_ordinary("".join(held))


def encode(
    documents: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", chunk_chars: int = 1 << 16, overlap: int = 1 << 10
) -> DataFrame:
    """Add the column `tokens`, the ids of each whole text; a null text has none.

    All rows and columns are kept, repeated rows too. Texts of up to `chunk_chars` characters are encoded where
    they are; only the chunks of longer ones are shuffled. A column that is already called `tokens` is replaced;
    all others stay, whatever their names.
    """
    documents = documents.drop(tokens)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    place = documents.columns.index("text")
    kind = ArrayType(IntegerType(), False)
    schema = StructType([*documents.schema.fields]).add(tokens, kind)
    long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for block in blocks(batches, place):
            ids = [own.encode_to_numpy(text or "", disallowed_special=()) for text in block.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.columns, _lists(ids)], names=schema.names)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            cuts = [boundaries(text).tobytes() for text in block.column("text").to_pylist()]
            yield block.append_column("cuts", pa.array(cuts, pa.binary()))

    def join(chunks: pd.DataFrame) -> pd.DataFrame:
        own = encoder(shared.value)
        chunks = chunks.sort_values("start")
        parts = [(s, t, np.frombuffer(c, np.int64)) for s, t, c in zip(chunks["start"], chunks["text"], chunks["cuts"], strict=True)]
        pieces = stitched(parts, int(chunks["size"].iloc[0]))
        ids = list(encode_pieces(pieces, own))
        return pd.DataFrame({"key": [chunks["key"].iloc[0]], "ids": [np.array(ids, np.int32)]})

    short = documents.filter(~long).mapInArrow(whole, schema)
    starts = F.sequence(F.lit(0), F.char_length("text") - 1, F.lit(chunk_chars))
    key, found = unused_name(documents, "text_key"), unused_name(documents, "text_ids")
    ids = (
        documents.filter(long)
        .select(F.sha2("text", 256).alias("key"), "text", F.explode(starts).alias("start"))
        .select("key", "start", F.char_length("text").alias("size"), F.col("text").substr(F.col("start") + 1, F.lit(chunk_chars + overlap)).alias("text"))
        .dropDuplicates(["key", "start"])
        .mapInArrow(cut, "key string, start int, size int, text string, cuts binary")
        .groupBy("key")
        .applyInPandas(join, "key string, ids array<int>")
    )
    rest = documents.filter(long).withColumn(key, F.sha2("text", 256)).join(ids.toDF(key, found), key)
    return short.unionByName(rest.select(*documents.columns, F.col(found).alias(tokens)))


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) for x in ids], out=offsets[1:])
    values = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the column `decoded`, the bytes of each row's tokens; null tokens give no bytes."""
    parts = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        parts[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(parts)
    place = encoded.columns.index(tokens)
    schema = StructType([*encoded.schema.fields]).add(decoded, BinaryType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = [b"".join(map(token, ids or ())) for ids in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, n_tokens, and SHA-256 digests of the ids (joined by blanks) and of the decoded bytes."""
    encoded = encode(documents.select("doc_id", "text"), ranks).drop("text")
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
