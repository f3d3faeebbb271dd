"""Test the encoding and decoding transducers against the SentencePiece library."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    read_piece_model,
    sentence_piece_ids,
)

# Serialized protobuf fields that override the model type and whitespace handling when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORDS = b"\x12\x02\x18\x03"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
SQUEEZING = b"\x1a\x02\x20\x01"
ESCAPING = b"\x1a\x02\x28\x01"
NFKC_NORMALIZER_SPEC = (
    SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto() + ESCAPING
)


def user_defined(*symbols):
    """Fields that add user-defined pieces to a model file."""
    pieces = (
        b"\x0a" + bytes([len(symbol.encode())]) + symbol.encode() + b"\x18\x04"
        for symbol in symbols
    )
    return b"".join(b"\x0a" + bytes([len(piece)]) + piece for piece in pieces)


# These symbols overlap each other, occur inside ordinary words, and contain characters that normalization would change.
USER_DEFINED_SYMBOLS = user_defined(
    "<|endoftext|>", "<|end", "|><", "\n\n", "heing", "ﬁ.", "▁12"
)
CROSS_WORD_SYMBOLS = user_defined("the▁the", ".\n")


@pytest.fixture(scope="module")
def model_file():
    return corpus.tokenizer_path("piece_bpe_32k.model")


def test_sample_corpus_ids_match_sentencepiece(spark, small_data, model_file):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    encoded = SentencePieceProcessor(model_file=model_file).encode(
        table["text"], num_threads=1
    )
    expected = [
        (doc_id, ids, len(ids), True) for doc_id, ids in zip(table["doc_id"], encoded)
    ]
    assert_same_rows(sentence_piece_ids(spark, small_data).collect(), expected)


@pytest.mark.parametrize(
    "changes",
    [
        pytest.param(b"", id="as given"),
        pytest.param(AS_UNIGRAM, id="unigram"),
        pytest.param(WITHOUT_PREFIX, id="no prefix"),
        pytest.param(SQUEEZING, id="squeezed spaces"),
        pytest.param(NFKC_NORMALIZER_SPEC, id="folded characters"),
        pytest.param(USER_DEFINED_SYMBOLS, id="user-defined pieces"),
        pytest.param(
            USER_DEFINED_SYMBOLS + CROSS_WORD_SYMBOLS,
            id="user-defined pieces across words",
        ),
        pytest.param(
            USER_DEFINED_SYMBOLS + NFKC_NORMALIZER_SPEC,
            id="user-defined pieces among folded characters",
        ),
    ],
)
def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, model_file, tmp_path, changes
):
    (tmp_path / "changed.model").write_bytes(Path(model_file).read_bytes() + changes)
    processor = SentencePieceProcessor(model_file=f"{tmp_path}/changed.model")
    model = read_piece_model(f"{tmp_path}/changed.model")
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        *corpus.generate_fuzz_texts(0, 1_500),
        corpus.generate_prose(0, 30_000),
        "ab" * 5_000,
    ]
    docs_df = (
        corpus.with_conflicting_columns(corpus.documents(spark, texts))
        .withColumnRenamed("lang", "piece_ids")
        .coalesce(2)
    )
    encoded_df = encode_pieces(docs_df, model)
    assert set(encoded_df.columns) == {*docs_df.columns, "round_trip"}
    actual = collect_rows(encoded_df, "text", "piece_ids", "round_trip")
    assert len(actual) == len(texts)
    for text, ids, round_trip in actual:
        expected = processor.encode(text or "")
        if changes == AS_UNIGRAM:
            # SentencePiece accumulates scores in single precision, so it can miss the best path on long texts.
            assert processor.decode(ids) == processor.decode(expected)
            assert sum(map(processor.get_score, ids)) >= sum(
                map(processor.get_score, expected)
            )
        else:
            assert ids == expected, text
        assert round_trip == (processor.decode(expected) == (text or ""))

    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randint(0, 8))]
        for _ in range(1_500)
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(
            zip([*id_lists, None, [None, -1, 99_999]]), "piece_ids array<int>"
        ),
        model,
    )
    assert [text for (text,) in collect_rows(decoded_df, "decoded")] == [
        *map(processor.decode, id_lists),
        "",
        processor.decode([0] * 3),
    ]


def test_unigram_user_defined_symbols_match_sentencepiece(spark, model_file, tmp_path):
    (tmp_path / "changed.model").write_bytes(
        Path(model_file).read_bytes() + AS_UNIGRAM + USER_DEFINED_SYMBOLS
    )
    texts = [
        "a<|endoftext|>b",
        "<|endless",
        "one\n\ntwo",
        "sheing",
        "ﬁ. 12 123",
        "<|endoftext|><|end",
        "plain words",
    ]
    encoded_df = encode_pieces(
        corpus.documents(spark, texts), read_piece_model(f"{tmp_path}/changed.model")
    )
    processor = SentencePieceProcessor(model_file=f"{tmp_path}/changed.model")
    assert dict(collect_rows(encoded_df, "text", "piece_ids")) == {
        text: processor.encode(text) for text in texts
    }


def test_empty_input_returns_no_rows(spark, model_file):
    model = read_piece_model(model_file)
    assert (
        decode_pieces(
            encode_pieces(corpus.documents(spark, []), model), model
        ).collect()
        == []
    )


def test_unsupported_model_type_raises(model_file, tmp_path):
    (tmp_path / "words.model").write_bytes(Path(model_file).read_bytes() + AS_WORDS)
    with pytest.raises(ValueError, match="not supported"):
        read_piece_model(f"{tmp_path}/words.model")
