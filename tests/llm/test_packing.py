"""Tests for sequence packing against a reference bin packer that places one chunk at a time."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm.common import load_encoder
from waitmark.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    packed_pieces,
    plan_sequences,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_sizes = []
    while large_lengths:
        bin_sizes.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if length + bin_sizes[-1] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_sizes[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def reference_pieces(doc_ids, texts, capacity):
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            corpus.checksum(ids[start : start + capacity]),
        )
        for doc_id, ids in zip(
            doc_ids, corpus.reference_token_ids(TOKENIZER_FILE, texts, 0)
        )
        for start in range(0, len(ids), capacity)
    ]


def assert_packing_matches_reference(placements, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    sequence_lengths = sorted(sum(chunks[-1]) for chunks in sequences.values())
    assert sequence_lengths == reference_sequence_lengths(
        [length for _, _, length in placements], capacity
    )


@pytest.mark.parametrize("capacity", [1, 2, 3, 9, 10, 64, 2048])
def test_histogram_plan_matches_reference_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        length_pool = [rng.randint(1, capacity) for _ in range(rng.choice([1, 3, 50]))]
        histogram = Counter(rng.choices(length_pool, k=rng.randint(0, 120)))
        placements = [
            (
                run.first_sequence + i // run.each,
                run.first_offset + i % run.each * run.piece_length,
                run[0],
            )
            for run in plan_sequences(histogram, capacity)
            for i in range(run.sequences * run.each)
        ]
        assert Counter(length for _, _, length in placements) == histogram
        assert_packing_matches_reference(placements, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_sequences(
                {length: rng.randint(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 10 * 2048
    )


def test_packs_all_tokens_of_all_documents(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    packed = packed_pieces(spark, small_data).collect()
    assert_same_rows(
        [row[:5] for row in packed],
        reference_pieces(table["doc_id"], table["text"], 2048),
    )
    assert_packing_matches_reference(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048
    )


def test_chunks_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "again")] * 40,
        (60, corpus.generate_prose(0, 9_000)),
    ]
    rows += [(70 + extra, "a " * (62 + extra)) for extra in range(3)]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    chunks = tokenize_and_chunk(
        docs, load_encoder(corpus.tokenizer_path(TOKENIZER_FILE)), capacity=64, end_id=0
    )
    packed = pack_pieces(corpus.with_conflicting_columns(chunks), capacity=64)
    actual = collect_rows(
        packed, "doc_id", "piece", "start", "length", crc32("token_bytes")
    )
    assert_same_rows(actual, reference_pieces(*zip(*rows), 64))
    assert_packing_matches_reference(
        collect_rows(packed, "sequence_id", "offset", "length"), 64
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.token_bytes, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length].tobytes()
            == row.token_bytes
        )


@pytest.mark.parametrize("lengths", [[], [None, 0, 11]])
def test_invalid_chunk_lengths_get_null_placement(spark, lengths):
    packed = pack_pieces(
        spark.createDataFrame([(length,) for length in lengths], "length int"),
        capacity=10,
    )
    assert_same_rows(packed.collect(), [(length, None, None) for length in lengths])
