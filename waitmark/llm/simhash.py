"""Near-duplicate detection: group documents connected, directly or transitively, by similar SimHash fingerprints.

Fingerprints within a small Hamming distance are found with a self-join on a binary trie. A node pair
represents all pairs of fingerprints in its two subtrees. The traversal descends both nodes together,
accumulates the Hamming distance between their prefixes, and prunes the pair once that exceeds the error budget.

Allowing all k errors from the root would prune almost nothing at shallow depths. Instead, the bits are split
into k + 1 blocks: in cyclic order from a suitable block, the first j blocks of any matching pair contain fewer
than j errors (the pigeonring principle; Qin and Xiao, 2018). One trie is therefore traversed per starting block,
with a budget that starts at zero and grows by one per block, and no matching pair is missed.

The upper levels are traversed with Spark joins. A node pair is assigned to a task only once it is small enough,
so a dense cluster of similar fingerprints is split at a greater depth. Identical fingerprints are deduplicated first.
"""

from __future__ import annotations

from functools import cache, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from waitmark.llm.common import (
    WORD_PATTERN,
    Batches,
    lengths_to_offsets,
    prepare_workers,
    row_key,
    slices,
)
from waitmark.operators.skew import broadcast_if_small, skew_join
from waitmark.sources.storage import materialize, scratch_scope

FINGERPRINT_BITS = 64
LEVELS_PER_JOIN = 4

# Maximum number of fingerprints per task, and of node pairs processed per traversal step.
TASK_SIZE = 131_072
PAIRS_PER_STEP = 32_768

# Sized so that the hashes stay in the CPU cache while each of their 64 bits is counted.
HASHES_PER_STEP = 32_768


def simhash_groups(
    spark: SparkSession, folder: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint, and the smallest id and size of its near-duplicate group."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one representative row per `near_duplicates` group, with all its columns.

    Documents are joined only to the keys of dropped or repeated rows, so that side of the join scales with
    the number of duplicates.
    """
    key_counts = (
        near_duplicates(docs, **options)
        .filter(col("component_size") > 1)
        .groupBy("row_key", "leads")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(
        row_key(docs["doc_id"], docs["text"]).alias("row_key"),
        struct("*").alias("document"),
    )
    deduped = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    if not (repeated_keys := duplicate_keys.filter(col("leads"))).isEmpty():
        deduped = deduped.union(
            keyed_docs.join(
                broadcast_if_small(repeated_keys), "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return deduped.select("document.*")


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each row of `doc_id` and `text` to a near-duplicate group.

    Returns `doc_id`, `fingerprint`, `component_id` (the group's smallest id), `component_size`, `row_key`
    and `leads` (whether the row is the group's representative). Null texts and texts without words are grouped
    like any other. Null ids sort last, so `component_id` is null only if every id in the group is null. Ties on
    id are broken by a hash of the text, and rows with the representative's id and text all have `leads` set.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with scratch_scope() as scope:
        min_key = F.min(
            struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
        )
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                min_key.alias("first"), count("*").alias("copies")
            )
        )
        roots = find_connected_components(
            build_spanning_edges(distinct, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        membership = roots.union(roots.select("root").distinct().select("root", "root"))
        # Most documents are singletons. They are their own representative, so the tables below omit them.
        non_singletons = materialize(
            distinct.join(membership, "fingerprint", "left")
            .filter(col("root").isNotNull() | (col("copies") > 1))
            .withColumn("root", coalesce("root", "fingerprint"))
        )
        components = non_singletons.groupBy("root").agg(
            F.min("first")["row_key"].alias("leader"),
            F.sum("copies").alias("component_size"),
        )
        assignments = skew_join(
            non_singletons.select("fingerprint", "root"),
            components,
            "root",
            salt="fingerprint",
        )
        assignments = scope.keep(materialize(assignments.drop("root")))
    representative = coalesce("leader", "row_key")
    return skew_join(
        fingerprints, assignments, "fingerprint", "left", salt="row_key"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        "row_key",
        (col("row_key") == representative).alias("leads"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `row_key` and signed 64-bit SimHash `fingerprint` of each row.

    A bit is set if it is set in the XXH64 hash of more than half of the full text's shingles, counting repeats,
    after ASCII lowercasing. A text shorter than a shingle is treated as a single shingle. Null texts and texts
    without words have a fingerprint of zero.
    """

    def simhash_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            fingerprints = []
            for chunk in slices([batch], "hashes", HASHES_PER_STEP):
                hashes, counts = (
                    chunk["hashes"].flatten().to_numpy(),
                    chunk["hashes"].value_lengths().to_numpy(),
                )
                starts = lengths_to_offsets(counts)[:-1]
                bit_counts = np.stack(
                    [
                        np.add.reduceat((hashes >> bit) & 1, starts)
                        for bit in range(FINGERPRINT_BITS)
                    ],
                    axis=1,
                )
                fingerprints.append(
                    np.packbits(
                        2 * bit_counts > counts[:, None], bitorder="little"
                    ).view("<i8")
                )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": np.concatenate(fingerprints),
                }
            )

    lower_text = translate("text", ascii_uppercase, ascii_lowercase)
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(concat_ws(" ", F.slice(words, start, shingle_words))),
    )
    hashed_docs = docs.select(
        row_key(docs["doc_id"], docs["text"]).alias("row_key"),
        regexp_extract_all(lower_text, lit(WORD_PATTERN), 0).alias("words"),
    ).select(
        "row_key",
        when(size(words) > 0, hashes).otherwise(array(lit(0))).alias("hashes"),
    )
    prepare_workers(docs.sparkSession)
    return hashed_docs.mapInArrow(
        simhash_batches, hashed_docs.select("row_key").schema.add("fingerprint", "long")
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_size: int = TASK_SIZE
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct `fingerprint` values.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    Each task holds at most `task_size` fingerprints and returns fewer than `task_size` edges.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or task_size < 2:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1}, and a task must hold two fingerprints"
        )
    num_blocks = max_distance + 1
    error_budget = [
        min(depth // (FINGERPRINT_BITS // num_blocks), max_distance)
        for depth in range(FINGERPRINT_BITS)
    ]

    # Each trie holds the fingerprints rotated so that a different block comes first.
    rotations = explode(
        lit([FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks)])
    ).alias("turn")
    keys = fingerprints.select(rotations, "fingerprint").select(
        "turn", _rotate_left("fingerprint", col("turn")).alias("key")
    )
    large_pairs = fingerprints.sparkSession.range(1).select(
        rotations, col("id").alias("low"), col("id").alias("high")
    )
    pair_nodes = explode(array_distinct(array("low", "high"))).alias("node")

    task_inputs = []
    for depth in range(LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, LEVELS_PER_JOIN):
        node_keys = keys.select(
            "turn",
            "key",
            shiftrightunsigned("key", FINGERPRINT_BITS - depth).alias("node"),
        )
        pairs = materialize(
            _expand_child_pairs(large_pairs, node_keys, error_budget[depth - 1])
        )
        small_pairs = pairs.filter(col("size") <= task_size)
        large_pairs = pairs.filter(col("size") > task_size)
        pair_keys = node_keys.join(
            broadcast_if_small(small_pairs.select("*", pair_nodes), pairs),
            ["turn", "node"],
        )
        task_inputs.append(
            pair_keys.select("turn", lit(depth).alias("depth"), "low", "high", "key")
        )
        if large_pairs.isEmpty():
            break
        nodes_to_split = broadcast_if_small(
            large_pairs.select("turn", pair_nodes), pairs
        )
        keys = materialize(
            node_keys.join(nodes_to_split, ["turn", "node"], "left_semi")
        )

    def build_local_edges(group: pa.Table) -> pa.Table:
        sorted_keys = np.sort(group["key"].to_numpy().view(np.uint64))
        roots = _traverse_subtrees(sorted_keys, group["depth"][0].as_py(), error_budget)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        signed_keys = sorted_keys.view(np.int64)
        return pa.table(
            {
                "turn": group["turn"][: len(non_roots)],
                "a": signed_keys[non_roots],
                "b": signed_keys[roots[non_roots]],
            }
        )

    prepare_workers(fingerprints.sparkSession)
    node_pairs = reduce(DataFrame.union, task_inputs).groupBy(
        "turn", "depth", "low", "high"
    )
    edges = node_pairs.applyInArrow(build_local_edges, "turn int, a long, b long")
    return edges.select(
        *(
            _rotate_left(endpoint, FINGERPRINT_BITS - col("turn")).alias(endpoint)
            for endpoint in "ab"
        )
    )


def _rotate_left(col_name: str, bits: Column) -> Column:
    left = call_function("shiftleft", col_name, bits)
    return left.bitwiseOR(
        call_function("shiftrightunsigned", col_name, FINGERPRINT_BITS - bits)
    )


def _expand_child_pairs(
    pairs: DataFrame, node_keys: DataFrame, max_errors: int
) -> DataFrame:
    """Expand node pairs into their non-empty child pairs within `max_errors`, each with its key count."""
    children = (
        node_keys.groupBy("turn", "node")
        .count()
        .groupBy("turn", shiftrightunsigned("node", LEVELS_PER_JOIN))
        .agg(collect_list(struct("node", "count")))
    )
    low_child = col("one")
    high_child = col("other")
    return (
        pairs.join(children.toDF("turn", "low", "lows"), ["turn", "low"])
        .join(children.toDF("turn", "high", "highs"), ["turn", "high"])
        .withColumn("one", explode("lows"))
        .withColumn("other", explode("highs"))
        .filter((low_child["node"] <= high_child["node"]) | (col("low") != col("high")))
        .filter(
            bit_count(low_child["node"].bitwiseXOR(high_child["node"])) <= max_errors
        )
        .select(
            "turn",
            low_child["node"].alias("low"),
            high_child["node"].alias("high"),
            (
                low_child["count"]
                + when(low_child["node"] == high_child["node"], 0).otherwise(
                    high_child["count"]
                )
            ).alias("size"),
        )
    )


def _traverse_subtrees(
    keys: np.ndarray, depth: int, error_budget: list[int]
) -> np.ndarray:
    """Traverse the subtrees of one node pair and return, for each sorted key, the smallest index in its component.

    A node is an index range of `keys`. Each column of `pairs` holds two ranges and their accumulated error count.
    """

    @cache
    def cumulative_zero_counts(level: int) -> np.ndarray:
        return np.cumsum(
            np.append(False, (keys >> (FINGERPRINT_BITS - 1 - level)) & 1 == 0),
            dtype=np.int32,
        )

    prefixes = keys >> (FINGERPRINT_BITS - depth)
    num_keys = len(keys)
    split = int(np.searchsorted(prefixes, prefixes[0], "right"))
    stack = [
        (
            depth,
            np.array(
                [
                    [0],
                    [split],
                    [split % num_keys],
                    [num_keys],
                    [int(prefixes[0] ^ prefixes[-1]).bit_count()],
                ]
            ),
        )
    ]
    roots = np.arange(num_keys)
    run_ids = np.arange(num_keys)
    while stack:
        level, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        is_match = is_leaf_pair & (
            np.bitwise_count(keys[a] ^ keys[b]) <= error_budget[-1]
        )
        while (
            (a_roots := roots[a[is_match]]) != (b_roots := roots[b[is_match]])
        ).any():
            np.minimum.at(
                roots, np.maximum(a_roots, b_roots), np.minimum(a_roots, b_roots)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
            run_ids = np.cumsum(np.append(False, roots[1:] != roots[:-1]))

        # Prune pairs whose keys are already all in one component, which keeps dense clusters cheap.
        is_connected = (
            (roots[a] == roots[b])
            & (run_ids[a] == run_ids[a_end - 1])
            & (run_ids[b] == run_ids[b_end - 1])
        )
        a, a_end, b, b_end, errors = pairs[:, ~(is_leaf_pair | is_connected)]
        if not len(a):
            continue
        zero_counts = cumulative_zero_counts(level)
        a_split = a + zero_counts[a_end] - zero_counts[a]
        b_split = b + zero_counts[b_end] - zero_counts[b]
        combinations = (
            (a, a_split, b, b_split, errors),
            (a_split, a_end, b_split, b_end, errors),
            (a, a_split, b_split, b_end, errors + 1),
            (a_split, a_end, b, b_split, errors + 1),
        )
        a, a_end, b, b_end, errors = child_pairs = np.concatenate(combinations, axis=1)
        child_pairs = child_pairs[
            :, (a < a_end) & (b < b_end) & (a <= b) & (errors <= error_budget[level])
        ]
        chunk_starts = range(0, child_pairs.shape[1], PAIRS_PER_STEP)
        stack += [
            (level + 1, child_pairs[:, start : start + PAIRS_PER_STEP])
            for start in reversed(chunk_starts)
        ]
    return roots


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a long chain converges in roughly
    logarithmically many rounds. Minima are aggregated before the shuffle and high-degree nodes are salted.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(oriented_edges.filter(col("node") != col("root")).distinct())
    while True:
        # The graph has converged to disjoint stars once every node that points to a smaller one has degree 1.
        endpoints = edges.select(
            posexplode(array("root", "node")).alias("points", "node")
        )
        degrees = endpoints.groupBy("node").agg(
            F.max("points").alias("points"), count("*").alias("degree")
        )
        if degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0:
            return edges

        with scratch_scope() as scope:
            # Large-star: connect each node's larger neighbours to its smallest neighbour.
            parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
            large_star = skew_join(edges, parents, "root", "left", salt="node")
            large_star = materialize(
                large_star.select("node", coalesce("smallest", "root").alias("root"))
            )

            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            min_neighbours = large_star.groupBy("node").agg(
                F.min("root").alias("smallest")
            )
            source_node = when(col("root") == col("smallest"), col("node")).otherwise(
                col("root")
            )
            small_star = skew_join(large_star, min_neighbours, "node", salt="root")
            small_star = small_star.select(
                source_node.alias("node"), col("smallest").alias("root")
            )
            edges = scope.keep(materialize(small_star.distinct()))
