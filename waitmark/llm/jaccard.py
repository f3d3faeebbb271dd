"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Each distinct shingle set is a row of an incidence matrix A, so A @ A.T holds the overlap of every pair. Rows are
partitioned into blocks, and each task multiplies one block by a batch of probe rows (a tile). It accumulates the
overlap counts and drops pairs below the minimum overlap implied by their two set sizes.

Almost all of the product is zero or below the threshold, so prefix filtering selects which rows probe which blocks.
Columns are ordered by ascending frequency. The overlap of two rows cannot exceed the number of columns either has
left from their first shared column onward, so that column must be in both prefixes (Xiao et al., 2008). Frequent
shingles and shared passages sort last and generate no candidate pairs.

Connected components are computed in two passes. The first probes only with each column's *hub*, the row with the
smallest fraction of shingles before that column. This connects a large cluster of near-duplicates in linear time.
The second probes only with rows that are not yet connected to their hub.

Shingles are identified by a 64-bit hash and sets by a 128-bit hash. Collisions matter only within a pair of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from waitmark.llm.common import (
    Batches,
    tokenize_lowercase,
    lengths_to_offsets,
    prepare_workers,
    row_key,
    find_run_starts,
    slices,
    concat_ranges,
    hash_texts,
)
from waitmark.llm.simhash import find_connected_components
from waitmark.operators.order_statistics import range_partition_and_sort
from waitmark.operators.skew import skew_join
from waitmark.sources.storage import materialize, scratch_scope

# Target entry count and approximate row limit for each block and each batch of probe rows.
BLOCK_ENTRIES = 512 * 1024
BLOCK_ROWS = 2048

# The prefilter samples a fraction of the columns equal to this multiple of a row's allowed unmatched fraction.
PREFIX_SLACK_FACTOR = 2.5

# A column uses dense multiplication if it contributes to more than 1 / DENSE_THRESHOLD of a tile's cells.
DENSE_THRESHOLD = 256
COLUMNS_PER_STEP = 2048
PRODUCTS_PER_STEP = 2 * 1024 * 1024

# Multiplier for combining word hashes: an odd number close to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_groups(
    spark: SparkSession, folder: str, *, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate component."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return jaccard_components(docs, shingle_words=shingle_words, percent=percent)


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row of `doc_id` and `text`.

    Two texts match if their Jaccard similarity is at least `percent` (inclusive). A component's id is its smallest
    `doc_id`, and is null only if all of its ids are null. Texts are compared in full with A-Z lowercased, and a text
    shorter than a shingle counts as one shingle. Null texts and texts without words never match. Duplicate rows
    and ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    with scratch_scope() as scope:
        members, classes, matrix = _build_incidence_matrix(
            docs, shingle_words, percent, block_entries
        )
        prefix_entries = matrix.early_entries
        roots = find_connected_components(
            matrix.multiply(
                prefix_entries.filter(col("row") == col("hub")), spanning=True
            )
        )

        labeled_entries = materialize(
            prefix_entries.join(roots.toDF("row", "root"), "row", "left")
        )
        labeled_entries = skew_join(
            labeled_entries, roots.toDF("hub", "hub_root"), "hub", "left", salt="row"
        )
        unconnected_entries = materialize(
            labeled_entries.filter(
                coalesce("root", "row") != coalesce("hub_root", "hub")
            )
        )
        roots = find_connected_components(
            matrix.multiply(unconnected_entries, spanning=True)
            .select("a", "b")
            .union(roots)
        )

        class_roots = classes.join(roots.toDF("row", "root"), "row", "left").withColumn(
            "root", coalesce("root", "row")
        )
        class_roots = materialize(
            class_roots.select("digest", "root", "class_id", "copies")
        )
        component_stats = class_roots.groupBy("root").agg(
            F.min("class_id").alias("smallest"), F.sum("copies").alias("documents")
        )
        class_components = materialize(
            skew_join(
                class_roots.select("digest", "root"),
                component_stats,
                "root",
                salt="digest",
            )
        )
        result = skew_join(
            members, class_components, "digest", "left", salt="row"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("smallest", "doc_id").alias("component_id"),
            coalesce("documents", lit(1)).alias("component_size"),
        )
        return scope.keep(materialize(result))


def jaccard_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs behind `jaccard_components`, with identical shingle sets collapsed into classes.

    The first DataFrame has each row's `doc_id`, `n_shingles` and `class_id` (the smallest id with the same shingle
    set, or null if the row has no shingles). The second has one row per matching pair of classes: their ids `a`
    and `b` in ascending order, `overlap` and `union`.
    """
    members, classes, matrix = _build_incidence_matrix(
        docs, shingle_words, percent, block_entries
    )
    pairs = materialize(matrix.multiply(matrix.early_entries, spanning=False))
    for join_key, salt_column in ("ab", "ba"):
        pairs = skew_join(
            pairs,
            classes.select("row", "class_id").toDF(join_key, f"{join_key}_id"),
            join_key,
            salt=salt_column,
        )
    membership = skew_join(
        members, classes.select("digest", "class_id"), "digest", "left", salt="row"
    )
    sorted_ids = sort_array(array("a_id", "b_id"))
    return (
        membership.select("doc_id", "n_shingles", "class_id"),
        pairs.select(
            sorted_ids[0].alias("a"), sorted_ids[1].alias("b"), "overlap", "union"
        ),
    )


def compute_shingle_sets(
    texts: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with the `size` and `digest` of its full shingle set, and a hash-based sample of `shingles`."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            shingles, offsets = _distinct_shingles(batch["text"], shingle_words)
            digests = [
                xxhash.xxh128_hexdigest(shingles[start:end]) if start < end else None
                for start, end in pairwise(offsets)
            ]
            sampled_indices = np.flatnonzero((shingles & 1023) < sample_fraction * 1024)
            shingle_lists = pa.ListArray.from_arrays(
                np.searchsorted(sampled_indices, offsets).astype(np.int32),
                shingles[sampled_indices],
            )
            passthrough_columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                passthrough_columns
                | {
                    "size": np.diff(offsets),
                    "digest": pa.array(digests, pa.string()),
                    "shingles": shingle_lists,
                }
            )

    prepare_workers(texts.sparkSession)
    return texts.mapInArrow(
        shingle_batches,
        f"{texts.drop('text').schema.toDDL()}, size long, digest string, shingles array<long>",
    )


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes in one flat array, along with per-text offsets."""
    words = tokenize_lowercase(texts)
    shingle_counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)

    # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
    starts = lengths_to_offsets(words.per_text + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.per_text)] = hash_texts(words.vocabulary)[
        words.ids
    ]
    window_hashes = padded
    for shift in range(1, shingle_words):
        window_hashes = window_hashes[:-1] * HASH_MULTIPLIER + padded[shift:]

    hashes = window_hashes[concat_ranges(starts[:-1], shingle_counts)].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_incidence_matrix(
    docs: DataFrame, shingle_words: int, percent: int, block_entries: int
) -> tuple[DataFrame, DataFrame, BlockedMatrix]:
    """Return all documents with their set digests, the classes of identical sets, and the matrix of candidate sets."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    keyed_docs = docs.select(
        row_key(docs["doc_id"], docs["text"]).alias("row_key"), "text"
    )
    sampled_sets = compute_shingle_sets(
        keyed_docs, shingle_words, PREFIX_SLACK_FACTOR * max(100 - percent, 1) / 100
    )
    with scratch_scope() as scope:
        indexed_sets = materialize(
            sampled_sets.withColumn("row", monotonically_increasing_id())
        )
        members = materialize(
            indexed_sets.select(
                "row", "row_key.doc_id", col("size").alias("n_shingles"), "digest"
            )
        )
        classes = materialize(
            indexed_sets.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("row").alias("row"),
                F.min("row_key").alias("row_key"),
                F.min("row_key.doc_id").alias("class_id"),
                count("*").alias("copies"),
            )
        )
        distinct_sets = materialize(
            indexed_sets.select("row", "shingles").join(classes, "row", "left_semi")
        )
        scope.free(indexed_sets)

        # Prefilter: the sampled columns alone show that most rows have too many unique shingles to match any other row.
        unmatched_counts = (
            distinct_sets.select("row", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row").alias("row"), count("*").alias("rows"))
            .filter(col("rows") == 1)
            .groupBy("row")
            .count()
        )
        is_candidate = 100 * (col("size") - zeroifnull("count")) >= percent * col(
            "size"
        )
        candidates = materialize(
            classes.join(unmatched_counts, "row", "left")
            .filter(is_candidate)
            .select("row_key", "row")
        )
        members, classes, candidates = map(scope.keep, (members, classes, candidates))

    texts = (
        keyed_docs.join(candidates, "row_key")
        .select("row", "text")
        .dropDuplicates(["row"])
    )
    rows = materialize(compute_shingle_sets(texts, shingle_words).drop("digest"))
    return members, classes, BlockedMatrix.of(rows, percent, block_entries)


@dataclass(frozen=True)
class BlockedMatrix:
    """A sparse matrix: its `rows`, their assignment to `blocks`, and their prefix entries (`early_entries`).

    A prefix entry is one that could be the first shared column of a matching pair. Its `reach` is the size of the
    largest row that can match through it.
    """

    rows: DataFrame
    blocks: DataFrame
    early_entries: DataFrame
    percent: int
    block_entries: int

    @classmethod
    def of(cls, rows: DataFrame, percent: int, block_entries: int) -> BlockedMatrix:
        """Build the matrix from `row`, `size` and `shingles` columns. Rows are clustered by hub and sorted by size."""
        size, remaining = col("size"), col("left")
        entries = rows.select("row", size, explode("shingles").alias("shingle"))
        shared_shingles = materialize(
            entries.groupBy("shingle").count().filter(col("count") > 1)
        )
        frequency_desc_window = Window.partitionBy("row").orderBy(
            desc("count"), desc("shingle")
        )
        prefix_entries = materialize(
            skew_join(entries, shared_shingles, "shingle", salt="row")
            .select(
                "shingle",
                "row",
                size,
                row_number().over(frequency_desc_window).cast("long").alias("left"),
            )
            .filter(100 * remaining >= percent * size)
            .withColumn(
                "reach",
                call_function("div", remaining * (100 + percent), lit(percent)) - size,
            )
        )
        hubs = materialize(
            prefix_entries.groupBy("shingle")
            .agg(
                max_by("row", struct(remaining / size, "row")).alias("hub"),
                count("*").alias("rows"),
            )
            .filter(col("rows") > 1)
            .drop("rows")
        )
        prefix_entries = materialize(
            skew_join(prefix_entries.drop("left"), hubs, "shingle", salt="row")
        )

        sorted_rows = range_partition_and_sort(
            prefix_entries.groupBy("row", size).agg(F.min("hub").alias("hub")),
            ["hub", "size", "row"],
        )
        cumulative_weight = F.sum(_weight(block_entries)).over(
            Window.partitionBy("range_id").orderBy("number")
        )
        block_id = shiftleft(col("range_id").cast("long"), 32) + floor(
            cumulative_weight / block_entries
        )
        blocks = materialize(sorted_rows.select("row", block_id.alias("block")))
        return cls(
            rows,
            blocks,
            materialize(prefix_entries.join(blocks, "row")),
            percent,
            block_entries,
        )

    def multiply(self, probes: DataFrame, *, spanning: bool) -> DataFrame:
        """Return matching row pairs `a`, `b`, including every pair whose first shared column is an entry in `probes`.

        With `spanning`, each tile returns only a spanning forest, which preserves its connected components.
        Otherwise it returns each pair with `a` < `b`, along with its `overlap` and `union`.
        """
        block_index = self.early_entries.groupBy("shingle", "block").agg(
            F.min("size"), F.max("reach")
        )
        block_index = materialize(
            block_index.toDF("shingle", "block", "smallest", "farthest")
        )
        block_probes = materialize(
            skew_join(
                probes.select("shingle", "row", "size", "reach"),
                block_index,
                "shingle",
                salt="row",
            )
            .filter(
                (col("smallest") <= col("reach")) & (col("size") <= col("farthest"))
            )
            .select("block", "row", "size")
            .distinct()
        )
        num_tiles = ceil(F.sum(_weight(self.block_entries)) / self.block_entries)
        tile_counts = materialize(
            block_probes.groupBy("block").agg(num_tiles.alias("tiles"))
        )
        vectors = self.rows.drop("size")
        probe_rows = skew_join(
            block_probes, tile_counts, "block", salt="row"
        ).withColumn("tile", pmod(xxhash64("row"), "tiles"))
        tile_ids = explode(sequence(lit(0), col("tiles") - 1))
        block_rows = self.blocks.join(tile_counts, "block").withColumn("tile", tile_ids)
        probe_rows, block_rows = (
            side.select("block", "tile", "row")
            .join(vectors, "row")
            .toDF("row", "block", "tile", "shingles")
            for side in (probe_rows, block_rows)
        )
        percent = self.percent

        def multiply_tile(probe_table: pa.Table, block_table: pa.Table) -> pa.Table:
            left = _CscBlock(probe_table["shingles"])
            right = _CscBlock(block_table["shingles"])
            counts = _count_overlaps(left, right)
            left_idx, right_idx = np.nonzero(
                (100 + percent) * counts
                >= percent * np.add.outer(left.sizes, right.sizes)
            )
            a = probe_table["row"].to_numpy()
            b = block_table["row"].to_numpy()
            if spanning:
                nodes, node_idx = np.unique(np.concatenate([a, b]), return_inverse=True)
                return pa.table(
                    {
                        "a": nodes,
                        "b": nodes[
                            _find_component_roots(
                                len(nodes),
                                node_idx[left_idx],
                                node_idx[len(a) + right_idx],
                            )
                        ],
                    }
                )
            overlap = counts[left_idx, right_idx]
            union = left.sizes[left_idx] + right.sizes[right_idx] - overlap
            return pa.table(
                {
                    "a": a[left_idx],
                    "b": b[right_idx],
                    "overlap": overlap,
                    "union": union,
                }
            ).filter(a[left_idx] < b[right_idx])

        schema = (
            "a long, b long" if spanning else "a long, b long, overlap long, union long"
        )
        cogrouped = probe_rows.groupBy("block", "tile").cogroup(
            block_rows.groupBy("block", "tile")
        )
        return cogrouped.applyInArrow(multiply_tile, schema)


def _weight(block_entries: int) -> Column:
    """Return a row's weight within a block. Short rows get a minimum weight, which bounds the cells per tile."""
    return greatest("size", lit(block_entries // BLOCK_ROWS))


class _CscBlock:
    """A block of matrix rows in compressed sparse column (CSC) format."""

    def __init__(self, vectors: pa.ChunkedArray):
        vectors = vectors.combine_chunks()
        shingles = vectors.flatten().to_numpy()
        order = np.argsort(shingles)
        self.sizes = vectors.value_lengths().to_numpy().astype(np.int64)
        self._rows = np.repeat(np.arange(len(vectors)), self.sizes)[order]
        self._starts = find_run_starts(shingles[order])
        self.shingles = shingles[order[self._starts]]
        self.heights = np.diff(self._starts, append=len(shingles))

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), len(self.sizes)), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.heights[columns]),
            self.rows_in(columns),
        ] = 1
        return matrix


def _count_overlaps(left: _CscBlock, right: _CscBlock) -> np.ndarray:
    """Compute pairwise overlap counts as `left @ right.T`, accumulating over chunks of their shared columns."""
    _, left_cols, right_cols = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    product_counts = left.heights[left_cols] * right.heights[right_cols]
    is_dense = product_counts * DENSE_THRESHOLD > counts.size
    dense_idx = np.flatnonzero(is_dense)
    sparse_idx = np.flatnonzero(~is_dense)

    for chunk in np.split(
        dense_idx, range(COLUMNS_PER_STEP, len(dense_idx), COLUMNS_PER_STEP)
    ):
        counts += (
            left.dense(left_cols[chunk]).T @ right.dense(right_cols[chunk])
        ).astype(np.int32)
    for chunk in np.split(
        sparse_idx,
        find_run_starts(np.cumsum(product_counts[sparse_idx]) // PRODUCTS_PER_STEP)[1:],
    ):
        repeated_right_cols = np.repeat(
            right_cols[chunk], left.heights[left_cols[chunk]]
        )
        row_starts = np.repeat(
            left.rows_in(left_cols[chunk]) * len(right.sizes),
            right.heights[repeated_right_cols],
        )
        counts += np.bincount(
            row_starts + right.rows_in(repeated_right_cols), minlength=counts.size
        ).reshape(counts.shape)
    return counts


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
