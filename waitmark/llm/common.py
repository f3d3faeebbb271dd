"""Shared helpers for corpus operators: document row keys, and NumPy and Arrow utilities that run inside tasks."""

from __future__ import annotations

import ctypes
import io
import os
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise, repeat
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import struct, xxhash64
from tokenizers import Tokenizer

import waitmark
from waitmark.sources.storage import Location, new_scratch_path

Batches = Iterator[pa.RecordBatch]

# A word is a run of characters delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# Matches the seed of Spark's `xxhash64`, so Python workers and the JVM produce the same hash for a text.
HASH_SEED = 42

# Approximate amount of column data a task processes at a time, regardless of Spark's batch size.
SLICE_SIZE = 4 * 1024 * 1024

# Each batch is copied off-heap several times on its way to a task, so Spark's 64 MB default strains executor memory.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 16 * 1024 * 1024

WORD_CACHE_BYTES = 48 * 1024 * 1024
WORDS_PER_CALL = 2_000

# Most words consist of Latin letters and an optional trailing punctuation mark.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
TRAILING_PUNCTUATION = ".,;:!?"

# Lookup table of UTF-8 lead bytes that never start a whitespace character or a whitespace marker.
_IS_NON_SPACE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Word-by-word tokenization is enabled only if it matches whole-text tokenization on this sample.
_PROBE_TEXT = "It's 12 345 of the ΟΔΟΣ, in a cafe\u0301 \u0301x.\nEnd.\n\n  New \u00a0line!\r\n\t- 中文 字 \n) }\n"

_prepared_contexts = WeakSet()

# `malloc_trim` is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
)


def row_key(doc_id: Column, *content_columns: Column) -> Column:
    """Build a key from the id and a content hash, which distinguishes documents even with null or duplicate ids.

    Spark's hash functions skip nulls, so each value is preceded by a null flag.
    """
    hash_inputs = [
        expr
        for column in (doc_id, *content_columns)
        for expr in (column.isNull(), column)
    ]
    return struct(doc_id.alias("doc_id"), xxhash64(*hash_inputs).alias("hash"))


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already sets it, and ship this package to the Python workers."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(waitmark.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    location = Location(spark, f"{new_scratch_path(spark, 'scratch')}.zip")
    location.create_file(zip_buffer.getvalue())
    location.mark_as_scratch()
    spark.sparkContext.addPyFile(location.uri())
    _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Batches:
    """Split batches on row boundaries into slices of about `size` bytes or elements of `column`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // size), len(batch)]
        ):
            yield batch.slice(start, stop - start)
        release_memory()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones_like(values[:1], bool), values[1:] != values[:-1]])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last span."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and each text's offset. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order: `ids` index into `vocabulary`, and `pieces` gives each word's segment."""

    vocabulary: pa.Array
    ids: np.ndarray
    pieces: np.ndarray
    per_text: np.ndarray


def tokenize_lowercase(texts: pa.Array, delimiters: bytes = b"") -> TokenizedWords:
    """Lowercase A-Z and split on whitespace. The ASCII `delimiters` also split words, and end the current segment."""
    data, text_offsets = get_text_buffers(texts)
    lowered = data.tobytes().lower()
    word_class, space_class, delimiter_class = range(3)
    table = bytes(
        (
            delimiter_class
            if byte in delimiters
            else space_class if byte in WHITE_SPACE else word_class
        )
        for byte in range(256)
    )
    byte_classes = np.frombuffer(lowered.translate(table), np.uint8)

    in_word = byte_classes == word_class
    after_separator = np.append(True, ~in_word)
    after_separator[text_offsets] = True
    is_word_start = in_word & after_separator[:-1]
    word_bytes = np.frombuffer(lowered, np.uint8)[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)],
    )

    encoded = words.dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    segment_ends = np.searchsorted(
        starts, np.append(np.flatnonzero(byte_classes == delimiter_class), text_offsets)
    )
    segment_ids = np.cumsum(np.bincount(segment_ends, minlength=len(starts) + 1))[:-1]
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_ids,
        np.diff(np.searchsorted(starts, text_offsets)),
    )


def load_encoder(
    path: str, by_word: bool = True, cache_bytes: int | None = None
) -> CachingEncoder:
    """Load an encoder from a `tokenizers` file. The file is read only on the driver.

    Special tokens, padding and truncation are disabled. If tokens can span a word and the whitespace
    after it, the encoder falls back to tokenizing whole texts, as with `by_word=False`.
    `cache_bytes` trades per-worker memory for speed and does not affect the token ids.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encoder = CachingEncoder(WordTokenizer(tokenizer), cache_bytes=cache_bytes)
    if by_word and [
        encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist()
    ] == _encode_with_tokenizer(tokenizer, [_PROBE_TEXT]):
        return encoder
    return CachingEncoder(partial(_encode_with_tokenizer, tokenizer), by_word=False)


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Disable parallelism because each task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class WordTokenizer:
    """Tokenizes plain words directly with the tokenizer's model, and all other words with the full pipeline.

    Normalization and pre-tokenization cost several times as much as the model, but for plain words they reduce to
    a per-character mapping. The eligible letters and their mappings are found by probing the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            pre_tokenizer = tokenizer.pre_tokenizer
            return (
                [text]
                if pre_tokenizer is None
                else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        space_marker = "".join(pre_tokenize(" a")).removesuffix("a")
        char_map = {}
        for letter in LETTERS:
            normalized = "".join(pre_tokenize(f" {letter}")).removeprefix(space_marker)
            if pre_tokenize(f" {letter}a{letter * 2}") == [
                f"{space_marker}{normalized}a{normalized * 2}"
            ]:
                char_map[letter] = normalized
        punctuation = [
            mark
            for mark in TRAILING_PUNCTUATION
            if pre_tokenize(f" a{mark}") == [f"{space_marker}a", mark]
        ]

        # Added tokens are matched before the model runs, so disable the fast path if one could occur in a plain word.
        plain_chars = set(f" {LETTERS}{TRAILING_PUNCTUATION}{space_marker}").union(
            *char_map.values()
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        use_fast_path = char_map and not any(
            set(token.content) <= plain_chars for token in added_tokens
        )
        plain_pattern = (
            f"( [{''.join(char_map)}]+)({'|'.join(map(re.escape, ['', *punctuation]))})"
        )

        self._tokenizer = tokenizer
        self._plain = re.compile(plain_pattern) if use_fast_path else None
        self._spellings = str.maketrans(char_map | {" ": space_marker})
        self._closings = {"": []} | {
            mark: [token.id for token in tokenizer.model.tokenize(mark)]
            for mark in punctuation
        }

    def __call__(self, words: list[str]) -> list[list[int]]:
        matches = [self._plain and self._plain.fullmatch(word) for word in words]
        fallback_ids = iter(
            _encode_with_tokenizer(
                self._tokenizer,
                [word for word, match in zip(words, matches) if not match],
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(match[1].translate(self._spellings))]
                + self._closings[match[2]]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]


class CachingEncoder:
    """Encodes texts using a bounded cache of token ids per word. When broadcast, the cache persists across tasks."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
        by_word: bool = True,
        cache_bytes: int | None = None,
    ):
        self.by_word = by_word
        self._cache_bytes = cache_bytes
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Any `end_id` is appended to each text. Nulls count as empty."""
        words, first_word_indices = self._cut_words(texts)
        encoded = words.dictionary_encode()
        slots = self._slots(encoded.dictionary)[encoded.indices.to_numpy()]
        starts = self._offsets[slots]
        lengths = self._offsets[slots + 1] - starts
        ids = self._ids[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)[first_word_indices]

        # Evict the newer half of a full cache. Frequent words tend to appear early, so they stay cached.
        while self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > (
            self._cache_bytes or WORD_CACHE_BYTES
        ):
            num_retained = len(self._words) // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each space or newline that follows non-whitespace. Also return each text's first word index."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            space_positions = (
                np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
            )
            prev_char_starts = space_positions - 1
            for _ in range(3):
                prev_char_starts -= ((data[prev_char_starts] & 0xC0) == 0x80) & (
                    prev_char_starts > 0
                )
            is_boundary[space_positions[_IS_NON_SPACE_BYTE[data[prev_char_starts]]]] = (
                True
            )
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        slots = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        id_chunks = [self._ids]
        lengths = []
        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = new_words.slice(start, WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode_words(
                [word.decode(errors="replace") for word in batch]
            )
            id_chunks.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths += map(len, encoded)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate(id_chunks)
        return slots
