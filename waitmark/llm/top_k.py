"""Exact top-k inner-product search over quantised vectors, using a bit-sliced index.

Each dimension is stored as one bitmap (slice) per bit position, with one bit per row, so a single word
operation processes 64 rows (O'Neil and Quass, 1997). A query's scores are the weighted sum of those slices,
computed with bitmap arithmetic, and its top rows are selected by scanning from the most significant slice
down (Rinfret, O'Neil and O'Neil, 2001).

The index and the queries are partitioned into blocks of similar byte size, which minimises replication.
A task scores one query block against one index block, and only its top k rows per query are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from waitmark.llm.common import prepare_workers
from waitmark.operators.skew import get_shuffle_partitions
from waitmark.sources.storage import materialize

INDEX_SCHEMA = "row_block int, vec_ids binary, lows binary, digits int, slices binary"
SCORE_LIMITS = np.iinfo(np.int64)

# Output columns of a search task. `beyond` is 1 or -1 if the score is above or below the int64 range.
CANDIDATE_COLUMNS = ("query_id", "variant", "vec_id", "beyond", "score")


def nearest_embeddings(
    spark: SparkSession, folder: str, *, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top k neighbours by integer inner product for each embedding whose id is a multiple of `query_step`."""
    vectors = quantize(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % query_step == 0), k
    )


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each `embedding` to the integers `floor(scale * x)`, returning `vec_id` and `vector`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A component that
    does not fit in 62 bits after scaling fails the job. Other columns are ignored.
    """

    def quantize_component(x: Column) -> Column:
        overflow_message = concat(
            lit("Vector "), "vec_id", lit(f" does not fit 62 bits at scale {scale}")
        )
        scaled = scale * x.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled)).otherwise(
            raise_error(overflow_message)
        )

    return (
        embeddings.filter(col("vec_id").isNotNull())
        .filter(forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf))
        .select(
            col("vec_id").cast("long"),
            transform("embedding", quantize_component).alias("vector"),
        )
    )


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build a bit-sliced index over the output of `quantize`, in blocks of about `block_rows` rows.

    Each block is one row holding its sorted ids, the minimum of each dimension, and the bit slices of the
    offsets from those minima. The result can be stored like any other table.
    """

    def build_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = _to_padded_matrix(rows["vector"], 1)
        min_values = values.min(axis=0)
        offsets = (values - min_values).T
        bit_width = max(1, int(offsets.max()).bit_length())
        slices = np.stack(
            [
                _to_bitmaps((offsets >> bit & 1).astype(bool))
                for bit in range(bit_width)
            ],
            axis=1,
        )
        return pa.table(
            {
                "row_block": rows["row_block"][:1],
                "vec_ids": [rows["vec_id"].to_numpy().tobytes()],
                "lows": [min_values.tobytes()],
                "digits": pa.array([bit_width], pa.int32()),
                "slices": [slices.tobytes()],
            }
        )

    prepare_workers(vectors.sparkSession)
    # Assign blocks by a materialized row number so that even exact duplicate rows are distributed evenly.
    numbered_vectors = materialize(
        vectors.select(
            "vec_id", "vector", monotonically_increasing_id().alias("number")
        )
    )
    num_blocks = max(1, math.ceil(numbered_vectors.count() / block_rows))
    blocked_vectors = numbered_vectors.withColumn(
        "row_block", pmod(F.hash("number"), lit(num_blocks))
    )
    return materialize(
        blocked_vectors.groupBy("row_block").applyInArrow(build_block, INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return the top k inner products for each quantised query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties are broken by the smaller id, and a query with fewer than k candidates returns all of them. Shorter
    vectors are zero-padded. Duplicate index rows are separate candidates, while duplicate queries are
    answered once. Scores are exact, and a top-k score that does not fit in 64 bits fails the job. The result
    is empty if there are no queries or the index is empty.
    """

    def search_tile(query_batch: pa.Table, index_blocks: pa.Table) -> pa.Table:
        candidates = []
        for block in index_blocks.to_pylist() if len(query_batch) else []:
            vec_ids = np.frombuffer(block["vec_ids"], np.int64)
            min_values = np.frombuffer(block["lows"], np.int64).tolist()
            slices = np.frombuffer(block["slices"], np.uint64).reshape(
                len(min_values), block["digits"], -1
            )
            query_keys = zip(
                query_batch["vec_id"].to_pylist(), query_batch["variant"].to_pylist()
            )
            for (query_id, vector_hash), weights in zip(
                query_keys,
                _to_padded_matrix(query_batch["vector"], len(min_values))[
                    :, : len(min_values)
                ],
            ):
                score_slices, score_offset = _weighted_sum(slices, weights)
                score_offset += sum(map(mul, weights.tolist(), min_values))
                top_rows = _select_top_k_rows(
                    score_slices,
                    _to_bitmaps((vec_ids != query_id) | (not skip_own_id)),
                    k,
                )
                score_bits = (
                    score_slices[:, top_rows // 64] >> (top_rows % 64).astype(np.uint64)
                    & 1
                ).astype(bool)
                for vec_id, packed_score in zip(
                    vec_ids[top_rows],
                    np.packbits(score_bits.T, axis=1, bitorder="little"),
                ):
                    score = (
                        int.from_bytes(packed_score.tobytes(), "little") + score_offset
                    )
                    overflow_sign = (score > SCORE_LIMITS.max) - (
                        score < SCORE_LIMITS.min
                    )
                    candidates.append(
                        (
                            query_id,
                            vector_hash,
                            vec_id,
                            overflow_sign,
                            0 if overflow_sign else score,
                        )
                    )
        return pa.table(
            dict(
                zip(
                    CANDIDATE_COLUMNS,
                    np.array(candidates, np.int64)
                    .reshape(-1, len(CANDIDATE_COLUMNS))
                    .T,
                )
            )
        )

    spark = queries.sparkSession
    prepare_workers(spark)
    queries = materialize(
        queries.select(
            "vec_id", "vector", xxhash64("vector").alias("variant")
        ).distinct()
    )
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    last_row_block = index.agg(F.max("row_block")).first()[0] or 0
    query_tiles = queries.select(
        "*",
        pmod(F.hash("vec_id", "variant"), lit(num_query_blocks)).alias("query_block"),
        explode(sequence(lit(0), lit(last_row_block))).alias("row_block"),
    )
    index_tiles = index.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )

    # Tiles are small but CPU-intensive, so fix the partition count instead of deriving it from the data size.
    tile_keys = ("query_block", "row_block")
    query_tiles, index_tiles = (
        df.repartition(get_shuffle_partitions(spark), *tile_keys).groupBy(*tile_keys)
        for df in (query_tiles, index_tiles)
    )
    candidates = query_tiles.cogroup(index_tiles).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in CANDIDATE_COLUMNS)
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("beyond"), desc("score"), "vec_id"
    )
    overflow_message = format_string(
        "The score of query %d and vector %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = when(col("beyond") == 0, col("score")).otherwise(
        raise_error(overflow_message)
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to a common width of at least `min_width`."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Compute the integer-weighted sum of the dimensions, returning its bit slices and a constant offset to add.

    A negative weight is applied to the dimension's complement, which keeps every term non-negative.
    Multiplication is shift-and-add: each set bit of a weight adds the dimension's slices at the shifted bit
    positions. Full adders then reduce the bitmaps at each position to one and propagate the carries.
    """
    _, bit_width, num_words = slices.shape
    is_negative = weights < 0
    magnitudes = np.abs(weights)
    terms = slices ^ np.where(is_negative, ~np.uint64(0), np.uint64(0))[:, None, None]
    addends = defaultdict(list)
    for shift in range(int(magnitudes.max(initial=0)).bit_length()):
        selected_terms = terms[magnitudes >> shift & 1 == 1]
        for bit in range(bit_width):
            addends[shift + bit].append(selected_terms[:, bit])

    zero = np.zeros((1, num_words), np.uint64)
    sum_slices = []
    while addends:
        bitmaps = np.concatenate(addends.pop(len(sum_slices)))
        while len(bitmaps) > 1:
            if len(bitmaps) == 2:
                bitmaps = np.concatenate([bitmaps, zero])
            num_adders = len(bitmaps) // 3
            a, b, c = bitmaps[: 3 * num_adders].reshape(3, num_adders, num_words)
            a_xor_b = a ^ b
            addends[len(sum_slices) + 1].append(a & b | a_xor_b & c)
            c ^= a_xor_b
            bitmaps = bitmaps[2 * num_adders :]
        sum_slices.append(bitmaps if len(bitmaps) else zero)
    return np.concatenate([*sum_slices, zero]), sum(weights[is_negative].tolist()) * (
        2**bit_width - 1
    )


def _select_top_k_rows(
    score_slices: np.ndarray, eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the k eligible rows with the highest scores, unordered.

    Scanning from the most significant slice down, candidates with the bit set are selected if they all fit
    within k, and otherwise become the only candidates. Those remaining at the end are tied at the cutoff
    score, and the lowest indices are chosen.
    """
    selected, candidates = np.zeros_like(eligible), eligible
    for bit_slice in score_slices[::-1]:
        with_bit_set = candidates & bit_slice
        if np.bitwise_count(selected | with_bit_set).sum() > k:
            candidates = with_bit_set
        else:
            selected, candidates = selected | with_bit_set, candidates & ~bit_slice
    masks = (
        np.unpackbits(bitmap.view(np.uint8), bitorder="little")
        for bitmap in (selected, candidates)
    )
    selected_rows, tied_rows = map(np.flatnonzero, masks)
    return np.concatenate([selected_rows, tied_rows[: k - len(selected_rows)]])
