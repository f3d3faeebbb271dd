"""Fill-in-the-middle (FIM) examples: split a text in three and move the middle to the end (Bavarian et al., 2022).

Candidate split points are stored in a Roaring-style set (Lemire et al., 2016). Offsets with the same upper bits
share a container, which stores the lower 16 bits as a sorted array, a bitmap or a list of runs, whichever is
smallest. Typically lines use arrays, words in long texts use bitmaps, and characters use runs. Each container
records how many boundaries precede it, so a lookup is a binary search for the container plus a select within it.

The set is a regular column. It is built with NumPy and everything else is a native Spark expression, so a corpus
stored with its boundary sets can be re-split for each epoch without Python workers. No step requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    sha2,
    shiftleft,
    substr,
    substring,
    substring_index,
    try_element_at,
    when,
    zeroifnull,
)

from waitmark.llm.common import (
    WHITE_SPACE,
    Batches,
    lengths_to_offsets,
    prepare_workers,
    find_run_starts,
    slices,
    get_text_buffers,
)

# Sentinel tokens that precede the prefix, suffix and middle, respectively.
SENTINELS = ("<P>", "<S>", "<M>")

SPLIT_UNITS = ("line", "word", "character")
CONTAINER_TYPES = ("array", "bitmap", "run")
LOW_BITS = 16
BITMAP_WORDS = 1024

# `lows` holds an array container's values or the first value of each run. `ranks` holds the number of values in
# the container before each run or bitmap word. Both are interpreted as unsigned.
CONTAINER_SCHEMA = "high int, kind string, before int, size int, lows array<short>, ranks array<short>, words array<long>"

# Every character can be a boundary, so use smaller slices than the default.
SLICE_BYTES = 1024 * 1024


def fill_in_middle_digests(
    spark: SparkSession, folder: str, *, unit: str = "line", seed: int = 7
) -> DataFrame:
    """Return each document's FIM split and format, with checksums of the example and of the restored text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    restored = restore_text(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return (
        fill_in_middle(with_boundaries(docs, unit), seed=seed)
        .withColumns(digests)
        .drop("output")
    )


def with_boundaries(docs: DataFrame, unit: str = "line") -> DataFrame:
    """Return each row's `doc_id`, `text` and `boundaries`, the end offset of each unit in code points.

    A line includes its newline, and a word includes its trailing whitespace. Leading whitespace counts as a separate
    word. Null text becomes an empty string, which has no boundaries. Texts can be any length. Duplicate rows are
    preserved, other columns are dropped, and empty input produces empty output.
    """
    if unit not in SPLIT_UNITS:
        raise ValueError(f"The unit must be one of {', '.join(SPLIT_UNITS)}")

    def append_boundaries(batches: Batches) -> Batches:
        for batch in slices(batches, "text", SLICE_BYTES):
            yield batch.append_column(
                "boundaries",
                _build_containers(*_find_unit_ends(batch["text"], unit), len(batch)),
            )

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    prepare_workers(docs.sparkSession)
    return texts.mapInArrow(
        append_boundaries,
        f"{texts.schema.toDDL()}, boundaries array<struct<{CONTAINER_SCHEMA}>>",
    )


def _find_unit_ends(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and end offset of every unit in the texts, in order."""
    data, _ = get_text_buffers(texts)
    lead_bytes = data[(data & 0xC0) != 0x80]
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_end = np.ones(len(lead_bytes) + 1, bool)
    if unit == "line":
        is_end[1:] = lead_bytes == ord("\n")
    elif unit == "word":
        is_whitespace = np.isin(lead_bytes, list(WHITE_SPACE))
        is_end[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    is_end[text_offsets] = True
    ends = np.flatnonzero(is_end)[1:]
    row_indices = np.searchsorted(text_offsets, ends) - 1
    return row_indices, ends - text_offsets[row_indices]


def _build_containers(
    row_indices: np.ndarray, offsets: np.ndarray, num_rows: int
) -> pa.Array:
    """Encode each row's ascending offsets as a list of containers."""
    lows = offsets & ((1 << LOW_BITS) - 1)
    starts = find_run_starts((row_indices << LOW_BITS) | (offsets >> LOW_BITS))
    sizes = np.diff(starts, append=len(offsets))
    container_ids = np.repeat(np.arange(len(starts)), sizes)
    ranks = np.arange(len(offsets)) - starts[container_ids]

    is_run_start = (ranks == 0) | (np.diff(lows, prepend=0) != 1)
    run_counts = np.bincount(container_ids[is_run_start], minlength=len(starts))
    kinds = np.argmin(
        [2 * sizes, np.full_like(sizes, 10 * BITMAP_WORDS), 4 * run_counts], axis=0
    )
    is_array, is_bitmap, is_run = (
        kinds == kind for kind in range(len(CONTAINER_TYPES))
    )
    is_run_start &= is_run[container_ids]

    bits = np.zeros((is_bitmap.sum(), 1 << LOW_BITS), bool)
    in_bitmap = is_bitmap[container_ids]
    bits[(np.cumsum(is_bitmap) - 1)[container_ids[in_bitmap]], lows[in_bitmap]] = True
    words = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    popcounts = np.bitwise_count(words)

    rank_counts = run_counts * is_run + BITMAP_WORDS * is_bitmap
    stored_ranks = np.empty(rank_counts.sum(), np.uint16)
    is_bitmap_rank = np.repeat(is_bitmap, rank_counts)
    stored_ranks[is_bitmap_rank], stored_ranks[~is_bitmap_rank] = (
        popcounts.cumsum(axis=1) - popcounts
    ).ravel(), ranks[is_run_start]

    def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), values
        )

    fields = {
        "high": (offsets[starts] >> LOW_BITS).astype(np.int32),
        "kind": pa.array(CONTAINER_TYPES).take(kinds),
        "before": (starts - np.searchsorted(row_indices, row_indices[starts])).astype(
            np.int32
        ),
        "size": sizes.astype(np.int32),
        "lows": to_list_array(
            sizes * is_array + run_counts * is_run,
            lows[is_array[container_ids] | is_run_start].astype(np.int16),
        ),
        "ranks": to_list_array(rank_counts, stored_ranks.view(np.int16)),
        "words": to_list_array(BITMAP_WORDS * is_bitmap, words.ravel().view(np.int64)),
    }
    return to_list_array(
        np.bincount(row_indices[starts], minlength=num_rows),
        pa.record_batch(fields).to_struct_array(),
    )


def cardinality(boundaries: Column) -> Column:
    """Return the number of offsets in a boundary set."""
    last_container = try_element_at(boundaries, lit(-1))
    return zeroifnull(last_container["before"] + last_container["size"])


def select_boundary(boundaries: Column, rank: Column) -> Column:
    """Return the offset at zero-based `rank` in a boundary set. The rank must be less than the cardinality."""

    def get_unsigned(values: Column, index: Column) -> Column:
        return get(values, index).cast("int").bitwiseAND((1 << LOW_BITS) - 1)

    def select_in_container(index: Column) -> Column:
        container = get(boundaries, index)
        kind = container["kind"]
        lows = container["lows"]
        ranks = container["ranks"]
        local_rank = rank - container["before"]

        def select_in_run_or_word(entry_index: Column) -> Column:
            remaining_rank = local_rank - get_unsigned(ranks, entry_index)
            word = get(container["words"], entry_index)
            bit = _binary_search(
                lambda i: bit_count(call_function("shiftleft", word, 64 - i)),
                remaining_rank,
                6,
            )
            return when(
                kind == "run", get_unsigned(lows, entry_index) + remaining_rank
            ).otherwise(64 * entry_index + bit)

        run_or_bitmap_low = _binary_search(
            lambda i: get_unsigned(ranks, i),
            local_rank,
            LOW_BITS,
            select_in_run_or_word,
        )
        low = when(kind == "array", get_unsigned(lows, local_rank)).otherwise(
            run_or_bitmap_low
        )
        return shiftleft(container["high"], LOW_BITS) + low

    rank = rank.cast("int")
    return _binary_search(
        lambda i: get(boundaries, i)["before"], rank, LOW_BITS, select_in_container
    )


def _binary_search(
    count_before: Callable[[Column], Column],
    rank: Column,
    bits: int,
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Find the last index below 2 ** `bits` with at most `rank` values before it, then apply `finish` if given."""
    steps = lit([1 << bit for bit in reversed(range(bits))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(count_before(acc + step) <= rank, acc + step).otherwise(
            acc
        ),
        finish,
    )


def fill_in_middle(
    docs: DataFrame,
    *,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Build FIM examples from the output of `with_boundaries`.

    Returns `doc_id`, `n` (the unit count), `form`, `prefix_chars`, `middle_chars` and `output`.

    The SHA-256 of `<seed>:<doc_id>` determines the two split points, whether the row is in the `percent` sampled for
    FIM, and whether the suffix (`spm`) or the prefix (`psm`) comes first. Reruns and duplicate rows therefore produce
    the same example, and a null id hashes like an empty one. Equal split points give an empty middle. Texts that are
    empty, contain a sentinel or are not sampled stay `plain`, with null lengths. `restore_text` inverts every form.
    """
    _validate_sentinels(sentinels)
    text = col("text")
    boundaries = col("boundaries")
    n = col("n")
    form = col("form")
    split_hash_a, split_hash_b, sample_hash, order_hash = (
        conv(substring("draws", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    is_plain = (
        (n == 0)
        | greatest(*map(text.contains, sentinels))
        | (sample_hash % 100 >= percent)
    )

    def get_split_offset(num_units: Column) -> Column:
        offset = when(num_units == 0, 0).otherwise(
            select_boundary(boundaries, num_units - 1)
        )
        return when(form != "plain", offset)

    start, end = col("start"), col("end")
    prefix = concat(lit(sentinels[0]), left(text, start))
    suffix = concat(lit(sentinels[1]), substr(text, end + 1))
    middle = concat(lit(sentinels[2]), substr(text, start + 1, end - start))
    context = when(form == "psm", concat(prefix, suffix)).otherwise(
        concat(suffix, prefix)
    )
    split_points = split_hash_a % (n + 1), split_hash_b % (n + 1)
    return (
        docs.select(
            "doc_id", text, boundaries, cardinality(boundaries).cast("long").alias("n")
        )
        .withColumn(
            "draws",
            sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256),
        )
        .withColumn(
            "form",
            when(is_plain, "plain")
            .when(order_hash % 100 < suffix_first_percent, "spm")
            .otherwise("psm"),
        )
        .withColumns(
            {
                "start": get_split_offset(least(*split_points)),
                "end": get_split_offset(greatest(*split_points)),
            }
        )
        .select(
            "doc_id",
            n,
            form,
            start.cast("long").alias("prefix_chars"),
            (end - start).cast("long").alias("middle_chars"),
            when(form == "plain", text)
            .otherwise(concat(context, middle))
            .alias("output"),
        )
    )


def restore_text(
    output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS
) -> Column:
    """Reconstruct the original text from a FIM example."""
    prefix, suffix, middle = sentinels

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, opening, -1), closing, 1)

    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _validate_sentinels(sentinels: tuple[str, str, str]) -> None:
    """Reject nested or overlapping sentinels: adjacent text could form another one and make parsing ambiguous."""
    is_nested = any(a in b for a, b in permutations(sentinels, 2))
    pairs = product(sentinels, repeat=2)
    if is_nested or any(
        b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
    ):
        raise ValueError("No sentinel may contain another, or end as one begins")
