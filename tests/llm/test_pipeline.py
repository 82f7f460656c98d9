"""The corpus pipeline as a whole, and operators on tables with unusual column names."""

import random

import pytest

import corpus_pipeline
from netkpi.llm import byte_bpe, near_duplicates
from netkpi.llm.jobs import rank_file

CLASHING = ("id", "key", "ids", "tokens", "text_key", "node", "component", "least", "replaced", "part", "bucket")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: prose, a copy, a near copy, a benchmark passage, an address, a short text and nulls."""
    dice = random.Random(11)
    words = ["".join(dice.choices("abcdefghij", k=dice.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(dice.sample(words, 120)) for _ in range(12)]
    leaked = " ".join(dice.sample(words, 20))
    texts = [*prose, prose[0], prose[1] + " end", f"{prose[2][::-1]} {leaked} {prose[3][::-1]}", prose[4][::-1] + " ann@mail.example.org", "too short", None]
    rows = [(k, t, "en", "web", len(t or ""), *["x"] * len(CLASHING)) for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, leaked


def test_pipeline(spark, corpus):
    folder, texts, leaked = corpus
    ranks = byte_bpe.read_ranks(rank_file())
    found = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(corpus_pipeline.run(spark, folder), ranks).collect()}
    assert sorted(found) == [*range(12), 14, 15]
    assert all(found[k] == texts[k] for k in range(12))
    assert leaked not in found[14] and found[14].split()[:100] == texts[14].split()[:100]
    assert "ann@" not in found[15] and found[15].endswith(".org")


def test_columns_of_any_name_stay(spark, corpus):
    documents = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = near_duplicates.drop_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(corpus[1]) - 2
    encoded = byte_bpe.encode(documents, byte_bpe.read_ranks(rank_file()), chunk_chars=300, overlap=50)
    assert sorted(encoded.columns) == sorted(documents.columns)
    assert all(r.id == r.key == "x" and (r.tokens or not r.text) for r in encoded.collect())


def test_long_texts_follow_the_encoders_own_letters(spark):
    ranks = byte_bpe.read_ranks(rank_file())
    # Letters of several ages of Unicode, where libraries differ on what a letter is.
    letters = [chr(c) for c in (0x1C89, 0xA7CB, 0xA7DA, 0x10D4A, 0x1E5D0, 0x2EBF0, 0x31350, 0x1E4D0, 0x105C0, 0xE9)]
    text = " ".join(f"x{c}'s {c}{c}'t 12{c}  \n {c}" for c in letters) * 20 + " " * 3000 + "end"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    expected = byte_bpe.encoder(ranks).encode_ordinary(text)
    assert list(byte_bpe.encode(frame, ranks, chunk_chars=500, overlap=100).first().tokens) == expected
