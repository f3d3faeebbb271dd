"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm import simhash


def fingerprint_by_hand(text):
    words = [word.encode().lower() for word in corpus.split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Return, for each fingerprint, the smallest index in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    return labels.tolist()


def test_sample_corpus_groups_match_reference(spark, medium_data):
    table = (
        pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    fingerprints = list(map(fingerprint_by_hand, table["text"]))
    component_ids = [
        table["doc_id"][root_index]
        for root_index in reference_components(fingerprints, 4)
    ]
    assert len(set(component_ids)) < len(set(fingerprints)) < len(fingerprints)
    actual = collect_rows(
        simhash.simhash_groups(spark, medium_data),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sorted(actual) == list(
        zip(table["doc_id"], map("{:016x}".format, fingerprints), component_ids)
    )


@pytest.mark.parametrize(
    ("distance", "task_size"), [(0, 10_000), (4, 10_000), (4, 150), (7, 10_000)]
)
def test_trie_traversal_connects_exactly_the_fingerprints_within_hamming_distance(
    spark, distance, task_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 1_500:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.choice([1, distance, distance, distance + 1])
            )
        )
        fingerprints.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    rng.choice(fingerprints),
                    fingerprints[-1],
                    fingerprints[0],
                ]
            )
            ^ flip_mask
        )
    fingerprints = sorted(set(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = simhash.build_spanning_edges(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"),
        distance,
        task_size,
    )

    labels = np.arange(len(fingerprints))
    index_by_fingerprint = {
        value: index for index, value in enumerate(signed_fingerprints)
    }
    for a, b in edges_df.distinct().collect():
        low, high = sorted(labels[[index_by_fingerprint[a], index_by_fingerprint[b]]])
        labels[labels == high] = low
    assert labels.tolist() == reference_components(fingerprints, distance)


def test_connected_components_map_long_chains_and_hubs_to_smallest_node(
    spark, without_broadcasts
):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 3_000)),
        (-1, -1),
    ]
    components_df = simhash.find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert sorted(collect_rows(components_df)) == [
        *((n, 0) for n in range(1, 100)),
        *((n, 1_000) for n in [*range(1_001, 3_000), 5_000]),
    ]


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.generate_fuzz_texts(0, 200),
        "a b c d e",
        "É A",
        "é a",
        corpus.generate_prose(0, 70_000),
    ]
    actual = collect_rows(
        simhash.compute_fingerprints(corpus.documents(spark, texts)),
        "row_key.doc_id",
        "fingerprint",
    )
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(fingerprint_by_hand, texts)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, without_broadcasts):
    long_text, other_text, null_id_text, shared_id_text = (
        corpus.generate_prose(seed, 5_000) for seed in range(4)
    )
    expected = [
        (1, long_text),
        (4, other_text),
        (None, null_id_text),
        (1, shared_id_text),
        (6, None),
    ]
    duplicates = [
        (2, long_text.upper()),
        (3, long_text + " more"),
        (None, long_text),
        (4, other_text),
        (None, null_id_text),
        (7, ""),
        (8, " "),
    ]
    docs_df = corpus.with_conflicting_columns(
        spark.createDataFrame(duplicates + expected, "doc_id long, text string")
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(corpus.documents(spark, [])).collect() == []
