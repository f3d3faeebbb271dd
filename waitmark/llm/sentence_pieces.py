"""SentencePiece encoding and decoding with weighted finite-state transducers, matching the reference library.

A model file is compiled into a transducer cascade over the tropical semiring:

    text ∘ Normalizer ∘ Lexicon ∘ MergeFilter

The composition with the input text is expanded lazily, and its shortest path gives the token IDs. In a
unigram model, arc costs are negative log probabilities. BPE scores are merge ranks, which cannot be summed,
so the merge filter selects the path instead: a segmentation is the BPE result if and only if every adjacent
pair of pieces is (Berglund and van der Merwe, 2023), and all other arcs have infinite cost.
User-defined pieces, such as chat markers, bypass normalization. Their arcs have near-zero cost in a unigram
model. Under BPE they are the only arcs wherever they match, using leftmost-longest matching.

The compiled model is broadcast, and its size is bounded by the vocabulary. Neither encoding nor decoding shuffles.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from waitmark.llm.common import (
    SLICE_SIZE,
    CachingEncoder,
    lengths_to_offsets,
    prepare_workers,
    slices,
)

# Enum values for model types and piece types in the SentencePiece model protobuf.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

SPACE_SYMBOL = "▁"
INVALID_UTF8_BYTE = b"\xff"
UNKNOWN_PENALTY = 10.0
USER_DEFINED_COST = 0.1
MAX_CACHED_ARCS = 500_000

# Arc label for an out-of-vocabulary character. Also the merge filter's initial state and its state after such an arc.
FALLBACK_ID = -1


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by ID, and the settings that affect encoding and decoding."""

    pieces: list[Piece]
    model_type: int
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @property
    def user_defined_pattern(self) -> str:
        """A regex that captures the longest matching user-defined piece, or an empty string if there are none."""
        texts = sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )
        return f"({'|'.join(map(re.escape, texts))})" if texts else ""


def sentence_piece_ids(
    spark: SparkSession, folder: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = read_piece_model(
        model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    encoded = encode_pieces(docs, model)
    return encoded.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full `text` into `piece_ids` by taking the shortest path through the model's transducer.

    Normalization can be lossy, so the IDs are decoded again and `round_trip` records whether they reproduce
    the text. Null or empty text yields no IDs, and invalid UTF-8 is first replaced with U+FFFD. Ties between
    paths go to the one with the longest final piece. Rows are encoded independently, so duplicates are kept and
    empty input gives empty output. Existing `piece_ids` and `round_trip` columns are overwritten and all other
    columns are preserved.
    """
    lexicon = Lexicon(model)
    prepare_workers(docs.sparkSession)
    cascade = (
        Normalizer(model),
        CachingEncoder(lexicon, lexicon.splits_words),
        PieceDecoder(model),
    )
    broadcast_cascade = docs.sparkSession.sparkContext.broadcast(cascade)

    @arrow_udf("struct<piece_ids: array<int>, round_trip: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        normalizer, encoder, decoder = broadcast_cascade.value
        results = []
        for batch in slices(
            [pa.record_batch({"text": texts.cast(pa.string()).fill_null("")})], "text"
        ):
            ids, offsets = encoder.encode(normalizer(batch["text"]))
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            round_trip = pc.equal(decoder(id_lists), batch["text"])
            results.append(
                pa.StructArray.from_arrays(
                    [id_lists, round_trip], ["piece_ids", "round_trip"]
                )
            )
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not inline it into each downstream use and re-encode every text.
    encoded = encode.asNondeterministic()(make_valid_utf8("text"))
    nested_df = docs.drop("piece_ids", "round_trip").select(
        F.struct("*").alias("row"), encoded.alias("encoded")
    )
    return nested_df.select("row.*", "encoded.*")


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each `piece_ids` list into a `decoded` text column using the inverse transducer.

    A null or empty list decodes to an empty string. Control pieces produce no output, null or out-of-range
    IDs are treated as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD. An existing `decoded`
    column is overwritten and all other columns are preserved.
    """
    prepare_workers(df.sparkSession)
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(PieceDecoder(model))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"ids": id_lists})], "ids", SLICE_SIZE // 8)
        return pa.concat_arrays(
            [broadcast_decoder.value(batch["ids"]) for batch in batches]
        )

    return df.withColumn("decoded", decode("piece_ids"))


def read_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model file. Raise `ValueError` if its IDs cannot be reproduced exactly."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    piece_protos = (
        dict(_iter_protobuf_fields(value)) for number, value in fields if number == 1
    )
    pieces = [
        Piece(proto[1].decode(), proto.get(2, 0.0), proto.get(3, NORMAL))
        for proto in piece_protos
    ]
    raw_specs = (
        b"".join(value for number, value in fields if number == spec_number)
        for spec_number in (2, 3, 5)
    )
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(spec)) for spec in raw_specs
    )
    unsupported = {
        "a word or character vocabulary": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
        "white space as a suffix": trainer.get(24),
        "unescaped white space": not normalizer.get(5, True),
        "a denormaliser": denormalizer.get(2),
        "unused pieces": any(piece.kind == UNUSED for piece in pieces),
        "user-defined pieces with plain spaces": any(
            kind == USER_DEFINED and " " in text for text, _, kind in pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"{path} uses {' and '.join(found)}, which is not supported")
    return PieceModel(
        pieces,
        model_type=trainer.get(3, UNIGRAM),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        dummy_prefix=bool(normalizer.get(3, True)),
        squeeze_spaces=bool(normalizer.get(4, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers_by_wire_type = {
        0: read_varint,
        1: lambda: struct.unpack("<d", stream.read(8))[0],
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, readers_by_wire_type[wire_type]()


class Normalizer:
    """Deterministic first transducer that applies longest-match character rules, then whitespace rules."""

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        (trie_size,) = struct.unpack_from("<I", model.character_map or bytes(4))
        self._states = array("I", model.character_map[4 : 4 + trie_size])
        self._outputs = model.character_map[4 + trie_size :]
        self._verbatim = (
            re.compile(pattern.encode())
            if (pattern := model.user_defined_pattern)
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalize the texts. Spaces are left unescaped; the lexicon converts them to `SPACE_SYMBOL`."""
        texts = base_texts = texts.cast(pa.string()).fill_null("")
        if self._states:
            texts = pa.array(
                [self._rewrite(text.encode()) for text in texts.to_pylist()],
                pa.string(),
            )
        if self._squeeze_spaces:
            collapsed = pc.replace_substring_regex(texts, "  +", " ")
            texts = base_texts = pc.utf8_rtrim(
                pc.utf8_ltrim(collapsed, " "), f" {SPACE_SYMBOL}"
            )
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(base_texts, ""),
                "",
                pc.binary_join_element_wise(" ", texts, ""),
            )
        return texts

    def _rewrite(self, text: bytes) -> str:
        """Apply the model's character map, a double-array trie whose final states point to their replacements."""
        states = self._states
        normalized = bytearray()
        start = 0

        def get_base(state: int) -> int:
            return state ^ (states[state] >> 10 << ((states[state] & 0x200) >> 6))

        while start < len(text):
            if self._verbatim and (piece_match := self._verbatim.match(text, start)):
                normalized += piece_match[0]
                start = piece_match.end()
                continue
            state, replacement, end = get_base(0), text[start : start + 1], start + 1
            for i in range(start, len(text)):
                state ^= text[i]
                if states[state] & 0x800000FF != text[i]:
                    break
                is_final, state = states[state] & 0x100, get_base(state)
                if is_final:
                    offset = states[state] & 0x7FFFFFFF
                    replacement = self._outputs[offset : self._outputs.index(0, offset)]
                    end = i + 1
            normalized += replacement
            start = end
        return normalized.decode()


class MergeFilter(dict):
    """Acceptor whose state is the previous piece. Lazily caches arc weights, keyed by `state * vocab_size + piece`."""

    def __init__(self, model: PieceModel):
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }

    def __missing__(self, arc: int) -> float:
        if len(self) >= MAX_CACHED_ARCS:
            self.clear()
        adjacent_pieces = [
            self._texts[piece_id]
            for piece_id in divmod(arc, len(self._texts))
            if piece_id != FALLBACK_ID
        ]
        symbols = list("".join(adjacent_pieces))
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores, default=-inf)) == -inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        self[arc] = 0.0 if symbols == adjacent_pieces else inf
        return self[arc]


class Lexicon:
    """Trie transducer from characters to pieces. Resets after each piece and has a fallback for unknown characters."""

    def __init__(self, model: PieceModel):
        normal_pieces = {
            index: piece
            for index, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._filter = MergeFilter(model) if model.model_type == BPE else None
        self._costs = [
            1.0 if model.model_type == BPE else -piece.score for piece in model.pieces
        ]
        self._fallback_cost = (
            max((self._costs[index] for index in normal_pieces), default=0)
            + UNKNOWN_PENALTY
        )
        self._unknown = next(
            index for index, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
        )
        self._bytes = {
            int(text[1:-1], 16): index
            for index, (text, _, kind) in enumerate(model.pieces)
            if kind == BYTE
        }

        self._user_defined = {
            text: index
            for index, (text, _, kind) in enumerate(model.pieces)
            if kind == USER_DEFINED
        }
        for index in self._user_defined.values():
            self._costs[index] = USER_DEFINED_COST
        has_forced_arcs = self._user_defined and model.model_type == BPE
        self._forced = (
            re.compile(model.user_defined_pattern) if has_forced_arcs else None
        )
        piece_to_id = {
            piece.text: index for index, piece in normal_pieces.items()
        } | self._user_defined
        self._characters = {text for text in piece_to_id if len(text) == 1}

        # Each state maps a character to the next state, and the empty string to the ID of the piece ending there.
        self._start = {}
        for text, index in piece_to_id.items():
            state = self._start
            for character in text:
                state = state.setdefault(character, {})
            state[""] = index

        # If no piece spans from a word into whitespace, every path returns to the start state at each word boundary.
        separators = {SPACE_SYMBOL, "\n"}
        self.splits_words = not any(
            separators & set(text.lstrip("".join(separators))) for text in piece_to_id
        )

    def __call__(self, texts: list[str]) -> list[list[int]]:
        find_path = (
            self._path_through_forced_arcs if self._forced else self._shortest_path
        )
        return [find_path(text.replace(" ", SPACE_SYMBOL)) for text in texts]

    def _path_through_forced_arcs(self, text: str) -> list[int]:
        """Every path takes the user-defined pieces, so only the stretches between them are searched."""
        ids = []
        for i, segment in enumerate(self._forced.split(text)):
            ids += (
                [self._user_defined[segment]] if i % 2 else self._shortest_path(segment)
            )
        return ids

    def _shortest_path(self, text: str) -> list[int]:
        """Return the piece IDs on the shortest path, relaxing the composition's arcs from left to right (Viterbi).

        One label per position is enough because the merge filter allows only one path to reach each position.
        """
        length = len(text)
        costs = self._costs
        merge_filter = self._filter
        distances = [0.0] + [inf] * length
        labels = [FALLBACK_ID] * (length + 1)
        backpointers = [0] * (length + 1)
        for start, character in enumerate(text):
            state = self._start
            prefix_cost = distances[start]
            arc_offset = labels[start] * len(costs)
            end = start
            while end < length and (state := state.get(text[end])):
                end += 1
                if (piece_id := state.get("")) is not None and (
                    cost := prefix_cost + costs[piece_id]
                ) < distances[end]:
                    if (
                        merge_filter is None
                        or merge_filter[arc_offset + piece_id] < inf
                    ):
                        distances[end], labels[end], backpointers[end] = (
                            cost,
                            piece_id,
                            start,
                        )
            if (
                character not in self._characters
                and (cost := prefix_cost + self._fallback_cost) < distances[start + 1]
            ):
                distances[start + 1], labels[start + 1], backpointers[start + 1] = (
                    cost,
                    FALLBACK_ID,
                    start,
                )

        ids, end = [], length
        while end:
            if labels[end] != FALLBACK_ID:
                ids.append(labels[end])
            elif self._bytes:
                ids += [self._bytes[byte] for byte in reversed(text[end - 1].encode())]
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
            end = backpointers[end]
        return ids[::-1]


class PieceDecoder:
    """Inverse transducer from IDs to text. It has two states because a text's leading `SPACE_SYMBOL` is dropped."""

    def __init__(self, model: PieceModel):
        special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_surface.encode()}

        def decode_piece(text: str, kind: int) -> bytes:
            return (
                bytes([int(text[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_SYMBOL, " ").encode()
                )
            )

        prefix_to_strip = (
            SPACE_SYMBOL if model.dummy_prefix or model.squeeze_spaces else ""
        )
        surfaces = [decode_piece(text, kind) for text, _, kind in model.pieces]
        initial_surfaces = [
            decode_piece(text.removeprefix(prefix_to_strip), kind)
            for text, _, kind in model.pieces
        ]
        self._spellings = pa.array(
            [*surfaces, *initial_surfaces, INVALID_UTF8_BYTE], pa.binary()
        )
        self._silent = np.array([not text for text in surfaces])
        self._continues = np.array([b"\x80" <= text <= b"\xbf" for text in surfaces])
        self._opens = np.array(
            [
                bool(text)
                for text in (initial_surfaces if model.squeeze_spaces else surfaces)
            ]
        )
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._opens)
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < vocab_size), ids, self._unknown)
        offsets = lengths_to_offsets(lengths)
        nonempty_cumsum = lengths_to_offsets(self._opens[ids])
        at_start = nonempty_cumsum[:-1] == np.repeat(
            nonempty_cumsum[offsets[:-1]], lengths
        )
        arcs = ids + vocab_size * at_start
        # A control piece produces no output, but the bytes on either side of it must not combine into one character.
        after_control = np.flatnonzero(self._silent[ids[:-1]]) + 1
        arcs[after_control[self._continues[ids[after_control]]]] = 2 * vocab_size
        decoded_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(arcs)), b""
        )
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )
