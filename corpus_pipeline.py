"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
All stages except the last only filter rows, preserving every input column. Ids may be null or
duplicated, texts may be null or of any length, and empty input produces empty output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from waitmark.llm.common import load_encoder
from waitmark.llm.packing import SEQUENCE_TOKENS, tokenize_and_chunk, pack_pieces
from waitmark.llm.perplexity import filter_by_perplexity, select_trusted_documents
from waitmark.llm.quality_rules import filter_by_rules
from waitmark.llm.simhash import drop_near_duplicates
from waitmark.sources.storage import materialize, scratch_scope

# Executor heaps are at their peak by the last stage, which leaves less memory for the workers' word caches.
WORD_CACHE_BYTES = 16 * 1024 * 1024


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all texts from sources that mostly fail the quality rules.

    Texts with no source are evaluated individually. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words, and high-perplexity outliers under a model trained on texts labelled good.

    Texts in a language with no model are kept. Duplicate rows are either all kept or all dropped.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return filter_by_perplexity(docs, select_trusted_documents(docs, labels))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster of exact or near duplicates.

    Texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids, checksum and sequence position.

    A null or empty text yields one chunk containing only the end token. Input columns other than id and text are ignored.
    """
    encoder = load_encoder(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", cache_bytes=WORD_CACHE_BYTES
    )
    chunks = tokenize_and_chunk(docs, encoder, capacity=SEQUENCE_TOKENS, end_id=0)
    return pack_pieces(chunks, capacity=SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("token_bytes")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(materialize(stage(spark, docs, sf_dir)))
    return docs
