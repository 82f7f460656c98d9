"""Ready-to-run corpus jobs: each takes a session and the folder that holds documents.parquet and its companions."""

from __future__ import annotations

import os
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession

from netkpi.llm import (
    byte_bpe,
    fm_index,
    merkle,
    near_duplicates,
    prefix_trie,
    quality_classifier,
    repetition,
    secret_scan,
    substring_dedup,
    suffix_model,
    surrogates,
    toxicity,
)
from netkpi.llm import token_counts as counting


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def surrogate_key() -> bytes:
    """The secret that surrogates depend on: SURROGATE_KEY, or one made up for this run, which nobody can repeat."""
    return os.environ.get("SURROGATE_KEY", "").encode()[:64] or token_bytes(32)


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and decoded bytes of every document, as digests."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), byte_bpe.read_ranks(rank_file()))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of repetition, and the verdict of the quality rules, for every document."""
    return repetition.repetition_report(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark passages, and in which."""
    return fm_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy word pieces every document has."""
    return counting.token_counts(table(spark, folder, "documents"), list(byte_bpe.read_ranks(rank_file())))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels, with its offending sentences."""
    return toxicity.held_out_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat elsewhere in long passages, and a digest of the rest."""
    return substring_dedup.repeat_free_digests(table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets."""
    return surrogates.with_surrogates(table(spark, folder, "documents"), surrogate_key())


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model learnt from most documents finds the text of each."""
    return suffix_model.score_texts(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from heuristics that vote."""
    return quality_classifier.quality(table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, subroot, root and path in the manifest of the corpus."""
    return merkle.document_manifest(table(spark, folder, "documents"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The openings that conversations share."""
    return prefix_trie.conversation_trie(table(spark, folder, "conversations"))


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document, by patterns and by formats learnt from them."""
    return secret_scan.secret_spans(table(spark, folder, "documents"))
