"""From raw documents to encoded training text, in five stages.

Each stage takes what the one before kept, written as Parquet and read again,
so a stopped run has its finished stages on disk. All but the last return the
columns of ``documents``; the last adds ``token_ids``.

Documents without text, or with fewer than fifty words, fail the quality rules and
go first. Rows that repeat an id are documents of their own. An empty table gives
an empty result with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playstats.llm import bpe, exact_dedup, mixing, ngram_join, quality_rules
from playstats.llm.storage import free_shuffle_files, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the current quality policy go."""
    return quality_rules.keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id stays."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that share at least 80% of their five-word shingles, one document stays."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every text gets its token ids, with the tokenizer file in ``$TOKENIZER_DIR``."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
        free_shuffle_files(spark)
    return docs
