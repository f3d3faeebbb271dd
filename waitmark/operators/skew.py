"""Skew-resistant joins and the size checks that decide when to broadcast."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from waitmark.operators.key_filters import build_approx_key_filter
from waitmark.sources.storage import materialize

# Join sides that are usually tiny, such as lookup tables and offsets, are broadcast up to this size on disk.
SMALL_TABLE_BYTES = 8 * 1024 * 1024

# In-memory overhead per row, excluding its values.
ROW_HEADER_BYTES = 8

# A key is hot if it accounts for at least this fraction of the sampled rows and meets the minimum sample count.
HOT_KEY_FRACTION = 0.001
HOT_KEY_SAMPLE_FRACTION = 0.02
MIN_HOT_KEY_SAMPLES = 5

# Hot keys are salted so that the rows of this many salt values add up to an average task.
SALTS_PER_TASK = 32

# Minimum compressed input size that justifies a separate task.
TASK_BYTES = 192 * 1024

# Scans up to this size on disk are aggregated directly. Larger ones are first split by key into smaller partitions.
UNGATHERED_BYTES = 32 * 1024 * 1024
PIECE_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and is very large when no statistics exist."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a join side that grows with the data is still within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _exceeds_broadcast_threshold(side: DataFrame, count: int) -> bool:
    """Return whether `count` uncompressed rows of `side` would exceed the session's broadcast threshold."""
    sql_conf = side.sparkSession._jsparkSession.sessionState().conf()
    return (
        count * (ROW_HEADER_BYTES + side._jdf.schema().defaultSize())
        > sql_conf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(
    side: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if `side`, or a table known to bound its size, is small. Otherwise let Spark decide."""
    size_bytes = estimated_bytes(side if no_larger_than is None else no_larger_than)
    return broadcast(side) if size_bytes <= SMALL_TABLE_BYTES else side


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to use the available cores, before expensive per-row work.

    Scans with enough splits, the usual case at scale, are returned unchanged.
    """
    partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // TASK_BYTES,
    )
    return (
        df.repartition(partitions)
        if partitions > 2 and partitions > 2 * df.rdd.getNumPartitions()
        else df
    )


def colocate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate the rows of each key before a high-cardinality aggregation with few rows per key.

    Partial aggregation keeps an entry for every key a task sees. If a key's rows are scattered across the table,
    that is nearly one entry per input row, with little reduction. Adaptive execution balances the resulting
    partitions and splits those with a hot key. Small scans are returned unchanged.
    """
    if (size_bytes := estimated_bytes(df)) <= UNGATHERED_BYTES:
        return df
    partitions = max(
        get_shuffle_partitions(df.sparkSession), ceil(size_bytes / PIECE_BYTES)
    )
    # Partitioning on the keys directly would let the aggregate rely on that distribution, preventing skew splits.
    hashed_df = df.withColumn(
        "_piece", pmod(xxhash64(*keys), lit(SALTS_PER_TASK * partitions))
    )
    return hashed_df.hint("rebalance", partitions, "_piece").drop("_piece")


def skew_join(
    df: DataFrame,
    side: DataFrame,
    key: str | list[str],
    how: str = "inner",
    *,
    salt: str,
    side_rows: int | None = None,
) -> DataFrame:
    """Perform a skew-resistant inner, left, semi or anti join on rows that cannot be pre-aggregated.

    `side` is broadcast if it is small enough. Otherwise rows with hot or null keys are salted with a hash
    of their `salt` column, using more salt values for hotter keys, and only the hot keys' rows in `side`
    are replicated. Hot keys are detected by sampling, which affects partition balance but never the result.
    For a composite join key, skew is measured on the first column.

    Highly compressed data is far larger in memory than on disk. If `side_rows` gives the row count of
    `side`, its estimated in-memory size must also fit the broadcast threshold.
    """
    if side_rows is not None and _exceeds_broadcast_threshold(side, side_rows):
        # Without the hint, Spark would still broadcast it based on its compressed size.
        side = side.hint("merge")
    elif fits_broadcast(side):
        return df.join(broadcast(side), key, how)

    first_key, *other_keys = [key] if isinstance(key, str) else key
    key_counts_df = (
        df.select(first_key)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup(first_key)
        .count()
    )
    top_keys = key_counts_df.orderBy(desc("count")).take(
        round(1 / HOT_KEY_FRACTION) + 1
    )
    sample_size = max((count for _, count in top_keys), default=0)
    threshold = max(HOT_KEY_FRACTION * sample_size, MIN_HOT_KEY_SAMPLES)
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hot_salts = {
        k: ceil(max_salts * count / sample_size)
        for k, count in top_keys
        if k is not None and count >= threshold
    }

    num_salts = lit(1)
    if hot_salts:
        position = array_position(lit(list(hot_salts)), col(first_key)).cast("int")
        num_salts = when(
            col(first_key).isin(list(hot_salts)),
            element_at(lit(list(hot_salts.values())), position),
        ).otherwise(1)
    salted_df = df.withColumn(
        "_salt",
        pmod(
            F.hash(salt), when(col(first_key).isNull(), max_salts).otherwise(num_salts)
        ),
    )
    replicated_df = side.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [first_key, *other_keys, "_salt"], how).drop(
        "_salt"
    )


def flag_unmatched_keys(
    df: DataFrame,
    known_df: DataFrame,
    key: str,
    flag_col: str,
    *,
    salt: str,
    grows: bool = True,
) -> DataFrame:
    """Add a boolean column marking rows whose key is non-null and absent from `known_df`, which must have distinct keys.

    If the known keys are too large to broadcast, the unmatched keys are computed first. There are usually
    few, so `df` itself needs no shuffle. Set `grows` to false for a fixed-size lookup table.
    """
    known_df = known_df.select(key)
    if (
        fits_broadcast(known_df)
        if grows
        else estimated_bytes(known_df) <= SMALL_TABLE_BYTES
    ):
        joined_df = df.join(
            broadcast(known_df.withColumn(flag_col, lit(False))), key, "left"
        )
        return joined_df.withColumn(flag_col, coalesce(flag_col, col(key).isNotNull()))
    unmatched_df = materialize(
        df.select(key).dropna().distinct().join(known_df, key, "left_anti")
    )
    flags_df = unmatched_df.withColumn(flag_col, lit(True))
    if estimated_bytes(flags_df) <= SMALL_TABLE_BYTES:
        return df.join(broadcast(flags_df), key, "left").fillna({flag_col: False})
    return skew_join(df, flags_df, key, "left", salt=salt).fillna({flag_col: False})


def prefilter_by_batch_keys(
    stored: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Drop rows of a stored table whose integer key cannot match the batch, before joining the two.

    A large table gets a pushdown predicate that skips row groups and pages and removes nearly all other non-matching
    rows before any shuffle. If the batch keys can be broadcast, a semi join filters the remainder.
    """
    keys_df = batch_df.select(key)
    if not (fits_broadcast(stored) and fits_broadcast(keys_df)):
        stored = stored.filter(build_approx_key_filter(keys_df, key))
    return (
        stored.join(broadcast(keys_df), key, "left_semi")
        if fits_broadcast(keys_df)
        else stored
    )


def anti_join_batch_keys(stored: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose integer key is not in the batch.

    If the batch keys are too large to broadcast, only the rows that might match are shuffled for the join.
    """
    keys_df = batch_df.select(key)
    if fits_broadcast(keys_df):
        return stored.join(broadcast(keys_df), key, "left_anti")
    might_match = col(key).isNotNull() & build_approx_key_filter(keys_df, key)
    return (
        stored.filter(might_match)
        .join(keys_df, key, "left_anti")
        .unionByName(stored.filter(~might_match))
    )
