"""Find collocations, phrases whose words co-occur far more often than they appear apart, by dynamic itemset counting.

The corpus is split into shards that are scanned cyclically, one per *stop* (Brin et al., 1997). Single words are
counted from the first stop. A longer phrase becomes active at the stop after both its prefix (without the last word)
and its suffix (without the first) have reached the threshold. Phrases of all lengths are therefore counted
concurrently, each for exactly one cycle, after which its count is complete and it is pruned if below the threshold.

Active phrases are never enumerated, since any two frequent words form one. Tasks identify them with a fixed-size
activation table that stores, for each hash bucket, the first stop at which any of its phrases was frequent. A hash
collision can only start a phrase's cycle early. Counters are keyed by phrase, so counts are exact at any table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bitmap_construct_agg,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    xxhash64,
)

from waitmark.functions.measures import WIDE_DECIMAL_TYPE
from waitmark.llm.common import (
    Batches,
    tokenize_lowercase,
    prepare_workers,
    slices,
    hash_texts,
)
from waitmark.operators.order_statistics import with_position
from waitmark.operators.skew import skew_join
from waitmark.sources.storage import materialize, scratch_scope

# Phrases never span any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# `last_stop` is the stop that completes a phrase's cycle.
COUNTER_SCHEMA = "lang string, phrase string, count long, last_stop short"

# Each bucket stores a stop number in one byte. This sentinel means none of its phrases is frequent yet.
NEVER_ACTIVE = 255

# A phrase's hash is its last word's hash XORed with its prefix's hash shifted right by this many bits.
HASH_SHIFT = 7

# Number of bits in a Spark bitmap.
BITMAP_BITS = 32_768


def top_collocations(
    spark: SparkSession, folder: str, *, min_count: int = 10, top: int = 2000
) -> DataFrame:
    """Return the highest-scoring bigrams and trigrams for each language in the documents."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    return rank_collocations(
        score_collocations(find_frequent_phrases(docs_df, min_count=min_count)), top
    )


def find_frequent_phrases(
    docs_df: DataFrame,
    *,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 3,
    cell_bits: int = 25,
) -> DataFrame:
    """Return `lang`, `phrase` and exact `count` for phrases of up to `max_words` words with at least `min_count` hits.

    Texts are processed in full, only ASCII letters are lowercased, and phrases never span punctuation or line breaks.
    Overlapping occurrences and duplicate rows are all counted. The empty phrase holds its language's total word count.
    A null text has no words, and a null language becomes `und`. Columns other than `text` and `lang` are ignored, and
    empty input produces empty output.

    The activation table uses 2 ** `cell_bits` bytes. It prunes best with several buckets per frequent phrase, and
    once it saturates every phrase is simply counted for one cycle. Neither its size nor `shards` affects the result.
    """
    if min(min_count, max_words, shards) < 1 or shards * max_words >= NEVER_ACTIVE:
        raise ValueError(
            f"Counts must be positive, and shards times words below {NEVER_ACTIVE}"
        )
    spark = docs_df.sparkSession
    count = col("count")
    prepare_workers(spark)
    texts_df = docs_df.select(
        make_valid_utf8(coalesce("lang", lit(UNDETERMINED_LANGUAGE))).alias("lang"),
        make_valid_utf8("text").alias("text"),
        (monotonically_increasing_id() % shards).alias("shard"),
    )
    with scratch_scope() as scope:
        sharded_df = materialize(texts_df, partitionBy="shard")
        activation_table = np.full(1 << cell_bits, NEVER_ACTIVE, np.uint8)
        counters_df, stop, total_stops = (
            spark.createDataFrame([], COUNTER_SCHEMA).limit(0),
            0,
            shards,
        )
        while stop < total_stops:
            activation_broadcast = spark.sparkContext.broadcast(activation_table)
            shard_counts_df = _count_active_phrases(
                sharded_df.filter(col("shard") == stop % shards),
                activation_broadcast,
                stop,
                shards,
                max_words,
            )
            previous_df, counters_df = counters_df, materialize(
                counters_df.union(shard_counts_df)
                .groupBy("lang", "phrase")
                .agg(F.sum(count).alias("count"), F.max("last_stop").alias("last_stop"))
                .filter((count >= min_count) | (col("last_stop") > stop))
            )
            scope.free(previous_df)
            activation_broadcast.destroy()
            stop += 1

            frequent_mask = _build_prefix_filter(
                counters_df.filter(count >= min_count), max_words, len(activation_table)
            )
            if (activated := frequent_mask & (activation_table == NEVER_ACTIVE)).any():
                activation_table[activated], total_stops = stop, stop + shards
        return scope.keep(counters_df).drop("last_stop")


def _count_active_phrases(
    shard_df: DataFrame,
    activation_broadcast: Broadcast,
    stop: int,
    shards: int,
    max_words: int,
) -> DataFrame:
    """Count the shard's phrases that are active at this stop, pre-aggregating within each batch slice."""

    def count_slice(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        words = tokenize_lowercase(batch["text"], PHRASE_DELIMITERS)
        langs = batch["lang"].dictionary_encode()
        vocabulary = words.vocabulary.cast(pa.string())
        activation_table = activation_broadcast.value
        lang_ids = np.repeat(langs.indices.to_numpy(), words.per_text)
        word_hashes = hash_texts(vocabulary)[words.ids]

        def count_ngrams(length: int, first_stops: np.ndarray) -> pa.Table:
            starts = np.flatnonzero(
                (first_stops <= stop) & (first_stops > stop - shards)
            )
            starts = starts[
                words.pieces[starts] == words.pieces[starts + max(length - 1, 0)]
            ]
            word_id_columns = {
                f"word_{offset}": words.ids[starts + offset] for offset in range(length)
            }
            keys = {
                "lang": lang_ids[starts],
                "last_stop": first_stops[starts].astype(np.int16) + (shards - 1),
                **word_id_columns,
            }
            counts = (
                pa.table(keys)
                .group_by(list(keys), use_threads=False)
                .aggregate([([], "count_all")])
            )
            decoded_words = [
                vocabulary.take(counts[column]) for column in word_id_columns
            ] or [pa.repeat("", len(counts))]
            decoded_keys = {
                "lang": langs.dictionary.take(counts["lang"]),
                "phrase": pc.binary_join_element_wise(*decoded_words, " "),
            }
            return pa.table(
                decoded_keys
                | {"count": counts["count_all"], "last_stop": counts["last_stop"]}
            )

        # Index i refers to the phrase of the current length that starts at word i.
        hashes, first_stops = hash_texts(langs.dictionary)[lang_ids], np.zeros(
            len(lang_ids), np.uint8
        )
        yield count_ngrams(0, first_stops)
        for length in range(1, max_words):
            yield count_ngrams(length, first_stops)
            hashes = (hashes[: len(first_stops)] >> HASH_SHIFT) ^ word_hashes[
                length - 1 :
            ]
            subphrase_stops = activation_table[
                hashes.view(np.int64) & (len(activation_table) - 1)
            ]
            first_stops = np.maximum(subphrase_stops[:-1], subphrase_stops[1:])
        yield count_ngrams(max_words, first_stops)

    def count_partition(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            for counters in filter(len, count_slice(batch)):
                yield from counters.to_batches()

    return shard_df.select("lang", "text").mapInArrow(count_partition, COUNTER_SCHEMA)


def _build_prefix_filter(
    frequent_df: DataFrame, max_words: int, num_buckets: int
) -> np.ndarray:
    """Return a boolean mask of the hash buckets that contain a frequent phrase shorter than `max_words`."""

    def extend_hash(prefix_hash: Column, word: Column) -> Column:
        return shiftrightunsigned(prefix_hash, HASH_SHIFT).bitwiseXOR(xxhash64(word))

    words = split("phrase", " ")
    phrase_hash = aggregate(words, xxhash64("lang"), extend_hash)
    bitmaps_df = (
        frequent_df.filter((col("phrase") != "") & (size(words) < max_words))
        .select(phrase_hash.bitwiseAND(num_buckets - 1).alias("cell"))
        .groupBy(floor(col("cell") / BITMAP_BITS))
        .agg(bitmap_construct_agg(col("cell") % BITMAP_BITS))
    )
    packed_bits = np.zeros((num_buckets // BITMAP_BITS + 1, BITMAP_BITS // 8), np.uint8)
    for bitmap_index, bitmap in bitmaps_df.collect():
        packed_bits[bitmap_index] = np.frombuffer(bitmap, np.uint8)
    return np.unpackbits(packed_bits, count=num_buckets, bitorder="little").view(bool)


def score_collocations(
    phrases_df: DataFrame, *, absorbed_percent: int = 50
) -> DataFrame:
    """Score multi-word phrases from `find_frequent_phrases`, returning `lang`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A phrase that occurs `a` times, split into parts that occur `l` and `r` times, scores 1,000,000 * a^2 / (l * r),
    rounded down in exact arithmetic. The lowest-scoring split is used, with ties going to the first. `n` is the total
    word count of the language. A phrase is dropped if a longer phrase containing it has at least `absorbed_percent`
    percent of its count.
    """
    words = col("words")
    num_words = size("words")
    phrase_count = col("a")

    def subphrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, start, length), " ")

    def with_count(df: DataFrame, phrase_column: str, count_column: str) -> DataFrame:
        counts_df = phrases_df.select(
            "lang", col("phrase").alias(phrase_column), col("count").alias(count_column)
        )
        return skew_join(df, counts_df, [phrase_column, "lang"], salt="phrase")

    candidates_df = phrases_df.select(
        "lang", "phrase", col("count").alias("a"), split("phrase", " ").alias("words")
    )
    splits_df = (
        candidates_df.filter(num_words > 1)
        .withColumn("cut", explode(sequence(lit(1), num_words - 1)))
        .withColumns(
            {
                "left": subphrase(1, col("cut")),
                "right": subphrase(col("cut") + 1, num_words),
            }
        )
        .drop("words")
    )
    score = call_function(
        "div",
        phrase_count.cast(WIDE_DECIMAL_TYPE) * phrase_count * SCORE_SCALE,
        col("l").cast(WIDE_DECIMAL_TYPE) * col("r"),
    )
    min_scores_df = (
        with_count(materialize(with_count(splits_df, "left", "l")), "right", "r")
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    )
    subphrases_df = (
        candidates_df.filter(num_words > 2)
        .withColumn("length", explode(sequence(lit(2), num_words - 1)))
        .withColumn("start", explode(sequence(lit(1), num_words - col("length") + 1)))
        .groupBy("lang", subphrase(col("start"), col("length")).alias("phrase"))
        .agg(F.max("a").alias("enclosing"))
    )
    retained_df = materialize(
        min_scores_df.join(subphrases_df, ["lang", "phrase"], "left").filter(
            col("enclosing").isNull()
            | (
                col("enclosing").cast(WIDE_DECIMAL_TYPE) * 100
                < phrase_count.cast(WIDE_DECIMAL_TYPE) * absorbed_percent
            )
        )
    )
    totals_df = phrases_df.filter(col("phrase") == "").select(
        "lang", col("count").alias("n")
    )
    scored_df = skew_join(retained_df, materialize(totals_df), "lang", salt="phrase")
    return scored_df.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def rank_collocations(scored_df: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language with their `rank`. Ties are broken by higher count, then by byte order.

    Ranks are computed over sorted range partitions, so no single task sorts an entire language.
    """
    ranked_df = with_position(
        scored_df, ["lang"], [desc("score"), desc("a"), "phrase"]
    ).filter(col("position") <= top)
    return ranked_df.select(
        "lang", col("position").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
