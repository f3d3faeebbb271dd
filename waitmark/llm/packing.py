"""Bin-pack tokenized documents into training sequences, splitting only documents that exceed the capacity.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first by
greedy matching. The remaining pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable. The packing plan for the whole corpus is therefore computed
from its length histogram, whose size depends only on the capacity, and each piece is assigned a position
based on its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from waitmark.llm.common import (
    Batches,
    CachingEncoder,
    load_encoder,
    prepare_workers,
    slices,
    concat_ranges,
)
from waitmark.operators.skew import broadcast_if_small
from waitmark.sources.storage import materialize

SEQUENCE_TOKENS = 2048


class PlacementRun(NamedTuple):
    """Assignment of consecutively ranked pieces of equal length to consecutive sequences.

    Every sequence in the run receives `each` pieces, starting at `first_offset`.
    """

    piece_length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


# Bytes of text a task tokenizes per batch. Tokenization needs many times this amount of memory.
ENCODE_BATCH_BYTES = 1024 * 1024


def packed_pieces(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's checksum and position."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    encoder = load_encoder(
        tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    pieces_df = tokenize_and_chunk(docs_df, encoder, capacity=capacity, end_id=end_id)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_bytes")).drop("token_bytes"),
        capacity=capacity,
    )


def tokenize_and_chunk(
    docs_df: DataFrame, encoder: CachingEncoder, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the ids into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document, its `length`, and
    `token_bytes` (the token ids as little-endian uint32). Null or empty text yields a single piece containing
    only `end_id`. Rows are processed independently, even if `doc_id` is null or duplicated. Other columns are
    ignored, and empty input produces empty output.
    """
    prepare_workers(docs_df.sparkSession)
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_partition(batches: Batches) -> Batches:
        for batch in slices(batches, "text", ENCODE_BATCH_BYTES):
            token_ids, doc_offsets = broadcast_encoder.value.encode(
                batch["text"], end_id
            )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            buffers = [
                None,
                pa.py_buffer(4 * piece_offsets),
                pa.py_buffer(token_ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "token_bytes": pa.Array.from_buffers(
                        pa.large_binary(), len(row_indices), buffers
                    ).cast(pa.binary()),
                }
            )

    schema = f"{docs_df.select('doc_id').schema.toDDL()}, piece int, start long, length long, token_bytes binary"
    return docs_df.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


def pack_pieces(pieces_df: DataFrame, *, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Only `length` is read. Other columns pass through, except that existing `sequence_id` and `offset` columns
    are replaced. Pieces of equal length, including duplicates, are placed in input order. A piece whose length
    is null or outside [1, `capacity`] gets a null `sequence_id` and `offset`. Empty input produces empty output.
    """
    length, rank, first_rank, pieces_per_sequence = map(
        col, ("length", "rank", "first_rank", "each")
    )
    length_or_zero = when(length.between(1, capacity), length.cast("long")).otherwise(0)

    # Number rows within each partition and shuffle only the counts, so a common length does not become a hot key.
    numbered_df = materialize(
        pieces_df.drop("sequence_id", "offset")
        .select(struct("*").alias("piece"), length_or_zero.alias("length"))
        .sortWithinPartitions("length")
        .withColumns(
            {"block": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("size")
    partition_stats_df = materialize(
        numbered_df.groupBy("length", "block")
        .agg(count("*").alias("size"), F.min("number").alias("first"))
        .select(
            "length", "block", "size", (preceding_count - col("first")).alias("shift")
        )
    )
    ranked_df = numbered_df.join(
        broadcast_if_small(partition_stats_df), ["length", "block"]
    )
    ranked_df = ranked_df.select(
        "piece", "length", (col("number") + col("shift")).alias("rank")
    )

    histogram = (
        partition_stats_df.filter(length > 0).groupBy("length").sum("size").collect()
    )
    plan = np.array(plan_sequences(dict(histogram), capacity), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs_df = pieces_df.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, plan.T)))
    )

    join_condition = (
        (length == col("piece_length"))
        & (rank >= first_rank)
        & (rank < first_rank + col("sequences") * pieces_per_sequence)
    )
    return ranked_df.join(broadcast(runs_df), join_condition, "left").select(
        "piece.*",
        (
            col("first_sequence") + floor((rank - first_rank) / pieces_per_sequence)
        ).alias("sequence_id"),
        (
            col("first_offset") + (rank - first_rank) % pieces_per_sequence * length
        ).alias("offset"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Compute placement runs from a histogram that maps piece length to piece count.

    Sequences with the same layout are handled as one group. Only the last few steps for each length split a
    group, and each run reduces one group's free space, so the running time and the number of runs are bounded
    by the capacity alone.
    """
    runs, remaining = [], dict(histogram)

    def add_run(
        length: int,
        first_sequence: int,
        num_sequences: int,
        pieces_per_sequence: int,
        free_space: int,
    ) -> int:
        runs.append(
            PlacementRun(
                length,
                histogram[length] - remaining[length],
                first_sequence,
                num_sequences,
                pieces_per_sequence,
                capacity - free_space,
            )
        )
        remaining[length] -= num_sequences * pieces_per_sequence
        return free_space - pieces_per_sequence * length

    # Each group is a tuple of (free space, first sequence id, sequence count).
    groups, next_sequence_id = [], 0
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        # Pair the longest large piece with the longest one that fits in the remaining space, if any.
        longest = large_lengths[-1]
        matched_lengths, num_sequences = [longest], remaining[longest]
        if 2 * longest <= capacity and num_sequences > 1:
            matched_lengths, num_sequences = [longest, longest], num_sequences // 2
        elif num_candidates := bisect_right(
            large_lengths, capacity - longest, hi=len(large_lengths) - 1
        ):
            matched_lengths, num_sequences = [
                longest,
                large_lengths[num_candidates - 1],
            ], min(num_sequences, remaining[large_lengths[num_candidates - 1]])
        free_space = capacity
        for length in matched_lengths:
            free_space = add_run(length, next_sequence_id, num_sequences, 1, free_space)
            if not remaining[length]:
                del large_lengths[bisect_left(large_lengths, length)]
        insort(groups, (free_space, next_sequence_id, num_sequences))
        next_sequence_id += num_sequences

    groups.append((capacity, next_sequence_id, sum(remaining.values())))
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            free_space, first_sequence, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            # The best-fit sequence remains the best fit as it fills, so assign it as many pieces as it can hold.
            pieces_per_sequence = min(free_space // length, remaining[length])
            num_sequences = min(group_size, remaining[length] // pieces_per_sequence)
            insort(
                groups,
                (
                    add_run(
                        length,
                        first_sequence,
                        num_sequences,
                        pieces_per_sequence,
                        free_space,
                    ),
                    first_sequence,
                    num_sequences,
                ),
            )
            if group_size > num_sequences:
                insort(
                    groups,
                    (
                        free_space,
                        first_sequence + num_sequences,
                        group_size - num_sequences,
                    ),
                )
    return runs


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence with its `length`, `token_bytes` and `pieces`."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "token_bytes")
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(piece_struct)).alias("members"),
        )
        .select(
            "sequence_id",
            "length",
            aggregate(
                "members.token_bytes", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_bytes"),
            transform("members", lambda piece: piece.dropFields("token_bytes")).alias(
                "pieces"
            ),
        )
    )
