"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row_key key hash words lines count kept host content document fingerprint hashes root node piece length start "
    "offset shard rank number vector tokens path rule verdict payload original row encoded level _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "ΟΔΟΣ İstanbul café 中文 🙂\u00a0x\u2028y\x0bz\x00",
    "it's <|endoftext|> they'll\n\n  indented \n",
    "a b c a b c a b c\na b c a b c a b c\n \n \n# $ %",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words, vocab_size=400, prefix="w"):
    """Generate language-like text from a Markov chain in which each word has a few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(num_words):
        word_id = (
            (7 * word_id + rng.randint(1, 6)) % vocab_size
            if rng.random() < 0.8
            else rng.randrange(vocab_size)
        )
        words.append(f"{prefix}{word_id}")
    return " ".join(words)


def generate_fuzz_texts(seed, count):
    """Generate short random texts with many of the characters that tokenizers split on."""
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "the",
        "The",
        "ing",
        "'s",
        "'",
        "12",
        ".",
        "é",
        "\u0301",
        "Σ",
        "中",
        "🙂",
    ]
    fragments += [
        "\u00a0",
        "\u3000",
        "▁",
        "\x00",
        "ﬁ",
        "<s>",
        "<|endoftext|>",
        "aaaa",
        "-----",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def documents(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(tokenizer_file, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
