"""Clean and tokenise a text corpus in five stages, each of which works on all that the one before kept.

    spark-submit corpus_pipeline.py /data/corpus /data/out/tokens

The input folder holds documents.parquet (doc_id, text, lang, source, n_chars) and benchmark.parquet
(item_id, text). The session needs spark.checkpoint.dir, a folder that the driver and all executors
share, where the stages' results are written. TOKENIZER_DIR names the folder of the vocabulary.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from netkpi.llm import byte_bpe, fm_index, near_duplicates, repetition, surrogates
from netkpi.llm.jobs import rank_file, surrogate_key, table
from netkpi.llm.tables import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or repeat themselves."""
    return repetition.keep_varied(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return fm_index.remove_passages(docs, table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return surrogates.replace_personal_data(docs, surrogate_key())


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; returns doc_id, lang, source, tokens and n_tokens."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks(rank_file()))
    return encoded.selectExpr("doc_id", "lang", "source", "tokens", "cast(size(tokens) as bigint) as n_tokens")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark passages", decontamination),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
