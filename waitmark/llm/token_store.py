"""Store a tokenized corpus as Parquet list columns, laid out for predicate pushdown and column pruning.

`tokens.parquet` holds one file per shard, with documents sorted by ascending `doc_id` across shards.
Row-group statistics and page indexes can therefore locate any id or token position, and a query that
omits `token_ids` reads no token data. `shards.parquet` records each shard's start offset in the global
token stream. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, xxhash64

from waitmark.llm.common import (
    Batches,
    CachingEncoder,
    load_encoder,
    lengths_to_offsets,
    prepare_workers,
    slices,
)
from waitmark.operators.skew import broadcast_if_small
from waitmark.sources.storage import new_scratch_path

# Parquet writer options for each supported integer encoding.
ENCODINGS = {
    "dictionary": {
        "parquet.enable.dictionary": True,
        "parquet.dictionary.page.size": 4 * 1024 * 1024,
    },
    "delta": {
        "parquet.enable.dictionary": False,
        "parquet.writer.version": "PARQUET_2_0",
    },
}


def stored_token_digests(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, token count and checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoder = load_encoder(
        tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    target = target or new_scratch_path(spark, "tokens")
    write_token_store(docs, target, encoder, end_id=end_id)

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = batch["token_ids"].flatten().to_numpy().astype("<u4")
            bounds = pairwise(
                lengths_to_offsets(batch["token_ids"].value_lengths().to_numpy())
            )
            checksums = pa.array(
                [zlib.crc32(token_ids[start:stop]) for start, stop in bounds],
                pa.int64(),
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    stored_docs = read_documents(spark, target)
    return stored_docs.mapInArrow(
        compute_checksums, stored_docs.drop("token_ids").schema.add("ids_crc32", "long")
    )


def write_token_store(
    docs: DataFrame,
    store_path: str,
    encoder: CachingEncoder,
    *,
    end_id: int | None = None,
    metadata: Sequence[str] = (),
    encoding: str = "dictionary",
    row_group_bytes: int = 32 * 1024 * 1024,
    page_bytes: int = 256 * 1024,
    page_rows: int = 128,
) -> None:
    """Tokenize each `text` in full, append `end_id` if given, and write a new store. Fails if one already exists.

    `encoding` is `dictionary` or `delta`. Smaller pages make selective reads cheaper but files larger.

    Null texts are treated as empty. Duplicate rows are preserved. Null ids sort first, and rows with the
    same id are ordered by a hash of their text. The `metadata` columns are nested in a struct, so they can
    have any name, and other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slices(batches, "text"):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"], end_id)
            token_columns = {
                "shard": np.full(len(batch), shard, np.int32),
                "offset": tokens_written + offsets[:-1],
                "end_offset": tokens_written + offsets[1:],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | token_columns
            )
            tokens_written += len(token_ids)

    # Text is smaller than its token ids, so sort first and tokenize after the shuffle.
    metadata_columns = [struct(*metadata).alias("metadata")] if metadata else []
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        docs.select("doc_id", *metadata_columns, "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    token_schema = (
        "shard int, offset long, end_offset long, n_tokens long, token_ids array<int>"
    )
    encoded_docs = sorted_docs.mapInArrow(
        encode_shard, f"{sorted_docs.drop('text').schema.toDDL()}, {token_schema}"
    )
    layout_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": page_rows,
        # Document lengths vary widely, so the writer must check the page size frequently.
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
    }
    encoded_docs.write.options(**ENCODINGS[encoding], **layout_options).parquet(
        f"{store_path}/tokens.parquet", compression="zstd"
    )

    # The unpartitioned window is safe because the running total covers only one row per file.
    (
        spark.read.parquet(f"{store_path}/tokens.parquet")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
        .withColumn(
            "shard_start",
            F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens"),
        )
        .write.parquet(f"{store_path}/shards.parquet")
    )


def read_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """Read `doc_id`, `start` (offset in the token stream), `n_tokens`, `token_ids` and any `metadata` from a store.

    Column selection and filters on `doc_id`, `n_tokens` and the metadata are pushed down to the Parquet scan.
    """
    shards = spark.read.parquet(f"{store_path}/shards.parquet").select(
        "shard", "shard_start"
    )
    tokens = spark.read.parquet(f"{store_path}/tokens.parquet")
    return tokens.join(broadcast_if_small(shards), "shard").select(
        "doc_id",
        (col("shard_start") + col("offset")).alias("start"),
        "n_tokens",
        "token_ids",
        *({"metadata"} & set(tokens.columns)),
    )


def read_token_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Read the range [`start`, `stop`) of the token stream as `doc_id`, `start` and `token_ids` per document."""
    shards = spark.read.parquet(f"{store_path}/shards.parquet")
    tokens = spark.read.parquet(f"{store_path}/tokens.parquet")
    shard = col("shard")
    shard_start = col("shard_start")

    # Filter directly on the stored columns so that the scan can skip row groups and pages.
    overlapping_shards = shards.filter(
        (shard_start < stop) & (shard_start + col("shard_tokens") > start)
    )
    shard_bounds = (
        overlapping_shards.agg(
            F.min(shard), F.min(shard_start), F.max(shard), F.max(shard_start)
        )
        .fillna(0)
        .first()
    )
    first_shard, first_shard_start, last_shard, last_shard_start = shard_bounds
    overlapping_docs = (
        tokens.filter(shard.between(first_shard, last_shard))
        .filter((shard > first_shard) | (col("end_offset") > start - first_shard_start))
        .filter((shard < last_shard) | (col("offset") < stop - last_shard_start))
    )
    document_start = shard_start + col("offset")
    slice_start = greatest(document_start, lit(start))
    slice_end = least(shard_start + col("end_offset"), lit(stop))
    tokens_in_range = F.slice(
        "token_ids", slice_start - document_start + 1, slice_end - slice_start
    )
    return (
        overlapping_docs.join(broadcast_if_small(overlapping_shards), "shard")
        .filter(slice_start < slice_end)
        .select(
            "doc_id", slice_start.alias("start"), tokens_in_range.alias("token_ids")
        )
    )
