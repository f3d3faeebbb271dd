"""Batched, multi-hop shuffle of n-grams to language model shards.

Shuffling one row per n-gram would move more data than the corpus itself, so all n-grams that an input slice sends to
one destination are encoded as a single compressed payload (the `parcel` column). For a large model, one payload per
shard would fragment each slice into many tiny rows. Each slice therefore targets a bounded number of destinations,
each a contiguous shard range. A relay stage then merges the payloads from many slices into a full batch and
repartitions it into narrower ranges, until each range is a single shard. Each hop costs one shuffle, and the number
of hops is logarithmic in the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitmark.llm.common import SLICE_SIZE, Batches, release_memory, find_run_starts

PAYLOAD_SCHEMA = "lang string, shard int, kind int, parcel binary"

# Payloads with the same routing key go to the same task. A hot shard range is spread across several replicas.
ROUTING_KEY = ("lang", "shard", "replica")

# Maximum number of payloads that one input slice or relay batch is split into.
FAN_OUT = 128

# Approximate number of n-grams a relay merges per batch, matching the number in one slice of text.
LOAD_SIZE = 600_000

Rows = Iterator[dict]


@dataclass(frozen=True)
class ShardRouter:
    """Multi-hop routing plan for each language's shards.

    `widths` maps each language to its shard count, and `runs` holds the number of shards per range at each hop.
    """

    widths: dict[str, int]
    runs: tuple[int, ...]
    shard_of: Callable[[np.ndarray, np.ndarray, int], np.ndarray]

    @classmethod
    def plan(
        cls, shard_counts: dict[str, int], shard_fn: Callable, fan_out: int = FAN_OUT
    ) -> ShardRouter:
        """Build a router that reaches every shard in the fewest hops, with a uniform branching factor <= `fan_out`."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        max_shards = max(shard_counts.values(), default=1)
        num_hops = next(
            num_hops for num_hops in count(1) if fan_out**num_hops >= max_shards
        )
        branching_factor = next(
            factor for factor in count(1) if factor**num_hops >= max_shards
        )
        return cls(
            shard_counts,
            tuple(
                branching_factor**remaining_hops
                for remaining_hops in reversed(range(num_hops))
            ),
            shard_fn,
        )

    @property
    def relays(self) -> range:
        """Indices of the relay hops (every hop after the first)."""
        return range(1, len(self.runs))

    def deal(
        self, hop: int, lang: str, first: np.ndarray, last: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition word pairs by shard range at `hop`, yielding each range id and its pair indices in input order."""
        num_shards = self.widths[lang]
        range_ids = (self.shard_of(first, last, num_shards) // self.runs[hop]).astype(
            np.min_scalar_type(num_shards)
        )
        sort_indices = np.argsort(range_ids, kind="stable")
        for start, stop in pairwise(
            [*find_run_starts(range_ids[sort_indices]), len(sort_indices)]
        ):
            yield int(range_ids[sort_indices[start]]), sort_indices[start:stop]


def shuffle_and_apply(
    payloads_df: DataFrame,
    partition_keys: Sequence[str],
    sort_keys: Sequence[str],
    partition_fn: Callable[[Batches], Rows],
    schema: str,
) -> DataFrame:
    """Repartition payloads by key, sort within partitions, and return the payloads that `partition_fn` produces."""
    return (
        payloads_df.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, *sort_keys)
        .mapInArrow(with_arrow_batching(partition_fn, schema), schema)
    )


def relay(
    batches: Batches, kind: int, forward: Callable[[str, list[dict]], Rows]
) -> Rows:
    """Call `forward` on bounded batches of `kind` payloads for each routing key. Other kinds pass through unchanged."""
    for (lang, *_), rows in groupby(iter_rows(batches), itemgetter(*ROUTING_KEY)):
        buffered_rows, num_ngrams = [], 0
        for row in rows:
            if row["kind"] != kind:
                yield row
                continue
            buffered_rows.append(row)
            num_ngrams += _read_header(row)[1]
            if num_ngrams >= LOAD_SIZE:
                yield from forward(lang, buffered_rows)
                buffered_rows, num_ngrams = [], 0
        if buffered_rows:
            yield from forward(lang, buffered_rows)


def encode_payload(
    lang: str, shard: int, kind: int, *columns: np.ndarray, in_order: bool = False
) -> dict:
    """Encode equal-length columns into a payload row as 32-bit values, compressed one byte plane at a time.

    Values are stored incremented by one. Zero marks an out-of-range value, which is stored as int64 after the planes.
    Set `in_order` if the first two columns are sorted word pairs, to delta-encode them for better compression.
    """
    if in_order:
        columns = (
            _delta_encode(columns[0], [0]),
            _delta_encode(columns[1], find_run_starts(columns[0])),
            *columns[2:],
        )

    # Byte planes have skewed frequencies but few true repeats, so short matches would only increase the output size.
    compression_params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(
        compression_params=compression_params
    ).compressobj()
    parts = [np.array([len(columns), len(columns[0]), in_order], "<u4").tobytes()]
    overflow_parts = []
    for column in columns:
        values = (
            column.astype("<f4").view("<u4") if column.dtype.kind == "f" else column
        ).astype("<i8", copy=False)
        in_range = (values >= 0) & (values < np.iinfo(np.uint32).max)
        overflow_parts.append(values[~in_range].tobytes())
        for plane in (
            ((values + 1).astype("<u4") * in_range).view(np.uint8).reshape(-1, 4).T
        ):
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    parts += compressor.compress(b"".join(overflow_parts)), compressor.flush()
    return {"lang": lang, "shard": shard, "kind": kind, "parcel": b"".join(parts)}


def unpack(row: dict) -> np.ndarray:
    """Decode a payload into an int64 matrix with one row per encoded column. Floats remain float32 bit patterns."""
    num_columns, column_length, in_order = _read_header(row)
    decompressed = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(row["parcel"][12:]),
        np.uint8,
    )
    planes, overflow_bytes = np.split(decompressed, [num_columns * 4 * column_length])
    columns = np.empty((num_columns, column_length), np.int64)
    for column, column_planes in zip(
        columns, planes.reshape(num_columns, 4, column_length)
    ):
        column[:] = np.stack(list(column_planes), axis=1).view("<u4")[:, 0]
    columns -= 1
    columns[columns < 0] = overflow_bytes.view("<i8")
    if in_order:
        columns[0] = _delta_decode(columns[0], [0])
        columns[1] = _delta_decode(columns[1], find_run_starts(columns[0]))
    return columns


def decode_floats(column: np.ndarray) -> np.ndarray:
    """Reinterpret the bit patterns in an unpacked column as float32 values."""
    return column.astype(np.uint32).view(np.float32)


def iter_rows(batches: Batches) -> Rows:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def with_arrow_batching(
    partition_fn: Callable[[Batches], Rows], schema: str
) -> Callable[[Batches], Batches]:
    """Wrap `partition_fn` to emit its payload rows as Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffered_rows, buffered_bytes = [], 0
        for row in partition_fn(batches):
            buffered_rows.append(row)
            buffered_bytes += 1024 + len(row["parcel"])
            if buffered_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        release_memory()
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return process_partition


def _read_header(row: dict) -> list[int]:
    """Return a payload's column count, column length and `in_order` flag."""
    return np.frombuffer(row["parcel"], "<u4", 3).tolist()


def _delta_encode(words: np.ndarray, run_starts: Sequence[int]) -> np.ndarray:
    """Delta-encode in-vocabulary word ids, which must ascend within each run beginning at `run_starts`."""
    previous = np.maximum(np.roll(words, 1), 0)
    previous[run_starts] = 0
    return words - previous


def _delta_decode(deltas: np.ndarray, run_starts: Sequence[int]) -> np.ndarray:
    """Restore the word ids encoded by `_delta_encode`."""
    increments = np.maximum(deltas, 0)
    prefix_sums = np.cumsum(increments) - increments
    return (
        deltas
        + prefix_sums
        - np.repeat(prefix_sums[run_starts], np.diff(run_starts, append=len(deltas)))
    )
