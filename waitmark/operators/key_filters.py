"""Runtime filters, built from a set of integer keys, that prune a large table at scan time.

A join filters by key only after the table has been read and, unless the keys can be broadcast, shuffled.
These predicates are applied before the join. They have no false negatives, and their size is bounded
regardless of the number of keys, so they do not require a broadcast join.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    lit,
    rint,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# Up to this many keys are pushed down as an IN list, which the scan checks against each row group's Bloom filter.
LISTED_KEYS = 10_000

# Every key set is also summarized as at most this many ranges, which are used to skip row groups and pages.
MAX_KEY_RANGES = 32

# Larger key sets use a blocked Bloom filter of 64-bit words, capped at 8 MB. Each key sets a few bits in one word.
FILTER_WORDS = 1024 * 1024
KEYS_PER_WORD = 4
HASHES_PER_KEY = 4

# Above this many keys per word, the Bloom filter passes most rows and is not worth building.
SATURATED_WORD_THRESHOLD = 24

# Rows per row group for tables that are looked up by key. The Bloom filter uses four bytes per row.
GROUP_ROWS = 128 * 1024


def bloom_filter_options(key: str) -> dict[str, object]:
    """Return Parquet writer options that enable a Bloom filter on `key`, sized adaptively for each row group.

    A row group is read if any key in the IN list might be present, so the false positive rate must be far lower
    than usual. A lookup of 1,000 absent keys reads about 3% of row groups unnecessarily.
    """
    return {
        "parquet.block.row.count.limit": GROUP_ROWS,
        "parquet.bloom.filter.max.bytes": 4 * GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{key}": 8,
    }


def build_in_filter(key: str, values: Iterable[int]) -> Column:
    """Build a `key IN (values)` predicate that can be pushed down to Parquet for data skipping."""
    if not (values := sorted(set(map(int, values)))):
        return lit(False)
    widest_gaps = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )[: MAX_KEY_RANGES - 1]
    boundaries = [
        0,
        *sorted(i for i in widest_gaps if values[i] - values[i - 1] > 1),
        len(values),
    ]
    # Use a SQL expression because `isin` makes one JVM call per value.
    in_list = expr(f"`{key}` IN ({', '.join(f'{value}L' for value in values)})")
    return (
        _in_ranges(
            key,
            ((values[start], values[end - 1]) for start, end in pairwise(boundaries)),
        )
        & in_list
    )


def build_approx_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every `key` value in `keys_df`, with few false positives.

    Small key sets use an exact IN list. Larger ones use range predicates and a Bloom filter.
    """
    keys_df = keys_df.select(key).dropna()
    if len(key_rows := keys_df.distinct().take(LISTED_KEYS + 1)) <= LISTED_KEYS:
        return build_in_filter(key, (value for (value,) in key_rows))

    min_key, max_key, num_keys = keys_df.agg(
        F.min(key), F.max(key), approx_count_distinct(key)
    ).first()
    bucket = rint(
        (col(key).cast("double") - min_key) / ((max_key - min_key + 1) / MAX_KEY_RANGES)
    )
    in_ranges = _in_ranges(
        key,
        (
            row[1:]
            for row in keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        ),
    )
    if num_keys > SATURATED_WORD_THRESHOLD * FILTER_WORDS:
        return in_ranges
    return in_ranges & _in_bloom_filter(
        keys_df, key, min(ceil(num_keys / KEYS_PER_WORD), FILTER_WORDS)
    )


def _in_ranges(key: str, ranges: Iterable[tuple[int, int]]) -> Column:
    return reduce(or_, (col(key).between(lower, upper) for lower, upper in ranges))


def _in_bloom_filter(keys_df: DataFrame, key: str, size: int) -> Column:
    """Test `key` against a Bloom filter subquery, which Spark evaluates just before the scan and sends to tasks."""
    key_hash = xxhash64(col(key).cast("long"))
    word_index = shiftrightunsigned(key_hash, 6 * HASHES_PER_KEY) % size
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(HASHES_PER_KEY)
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), map(_bit_mask, bit_positions))
    words = (
        keys_df.select(word_index.alias("place"), mask.alias("word"))
        .union(keys_df.sparkSession.range(size).withColumn("word", lit(0)))
        .groupBy("place")
        .agg(bit_or("word").alias("word"))
        .agg(sort_array(collect_list(struct("place", "word")))["word"])
    )
    return get(words.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return call_function("shiftleft", lit(1).cast("long"), position)
