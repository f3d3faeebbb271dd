"""Tests that cached per-word encoding matches full-text encoding by the `tokenizers` library."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from waitmark.llm import common


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "cache_bytes", [common.WORD_CACHE_BYTES, 10_000], ids=["roomy cache", "full cache"]
)
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(common, "WORD_CACHE_BYTES", cache_bytes)
    encoder = common.load_encoder(corpus.tokenizer_path(name))
    assert encoder.by_word

    rng = random.Random(0)
    suffixes = ["", "", "..", "'s", *common.TRAILING_PUNCTUATION]
    words = [
        "".join(rng.choices(common.LETTERS, k=rng.randint(1, 6))) + rng.choice(suffixes)
        for _ in range(20_000)
    ]
    for texts in (
        corpus.EDGE_CASE_TEXTS,
        corpus.generate_fuzz_texts(1, 3_000),
        [" ".join(words)],
        [],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == corpus.reference_token_ids(name, texts, 2)


def test_recognizes_added_token_inside_word(tmp_path):
    tokenizer = Tokenizer.from_file(corpus.tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["qzx"])
    tokenizer.save(f"{tmp_path}/added.json")
    ids, _ = common.load_encoder(f"{tmp_path}/added.json").encode(
        pa.array(["one aqzxb two."])
    )
    assert (
        ids.tolist() == tokenizer.encode("one aqzxb two.", add_special_tokens=False).ids
    )
