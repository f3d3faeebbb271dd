"""Perplexity filter: reject documents with unusually high perplexity under a model of trusted text.

Each language has an interpolated modified Kneser-Ney model of word trigrams (Chen and Goodman, 1998).
With discounts D, and M(uv) the sum of the discounts of all trigrams that start with u v,

    P(w | u v) = backoff(uv) * ((count(uvw) - D) / M(uv) + P(w | v)),    backoff(uv) = M(uv) / count(uv).

A text's probability is a product, so each backoff weight can be applied one position early, where u v are
the last two words. Every lookup for a position is then keyed by its last two words. Training therefore
partitions trigrams by their first two words for counting and smoothing, then repartitions by their last two.
Scoring joins the texts' trigrams to those shards and sums the partial scores for each text.

The backoff from P(w | v) to P(w) is also applied early, so v's statistics are needed only where v w was seen.
Statistics for a bounded vocabulary of frequent words are replicated to every shard, and all bigrams ending in
a given out-of-vocabulary (OOV) word share one shard. Beyond that vocabulary, a shard therefore needs only its
own words, however many distinct words the corpus has.

No task holds a whole model. A language's shard count grows with its trusted text, and each shard is replicated
in proportion to its expected scoring load. Trigrams are shuffled as packed payloads (see `parcels`), through
intermediate relay stages if there are many shards, and the responses follow the same route in reverse.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    exp,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    percentile,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitmark.llm.common import (
    WORD_PATTERN,
    Batches,
    lengths_to_offsets,
    prepare_workers,
    release_memory,
    row_key,
    find_run_starts,
    slices,
    hash_texts,
)
from waitmark.llm.parcels import (
    ROUTING_KEY,
    FAN_OUT,
    PAYLOAD_SCHEMA,
    ShardRouter,
    Rows,
    with_arrow_batching,
    shuffle_and_apply,
    iter_rows,
    decode_floats,
    encode_payload,
    relay,
    unpack,
)
from waitmark.operators.skew import broadcast_if_small, skew_join
from waitmark.sources.storage import materialize, scratch_scope

# P(w) is interpolated with a uniform distribution over max(WORD_ID_SPACE, distinct words + 1) word ids.
WORD_ID_SPACE = 1 << 21

# Together these bound the size of the broadcast vocabulary.
MAX_VOCAB_SIZE = 1 << 18
MAX_VOCAB_WORD_BYTES = 64

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Target bytes of training text per shard, and of input text per scoring task.
SHARD_BYTES = 8 * 1024 * 1024
TASK_BYTES = 64 * 1024 * 1024

# Split small models into about this many shards, down to this size, so no language bottlenecks on a single task.
MIN_SHARDS = 16
MIN_SHARD_BYTES = 128 * 1024

# Payload kinds, in the order a task must read them.
WORDS, TRIGRAMS, CONTEXTS, REQUESTS, TEXTS, SENDERS, ANSWERS = range(7)
NUM_WORD_PAYLOADS = 32
ALL_SHARDS = -1

TRAINING_PAYLOAD_SCHEMA = (
    f"{PAYLOAD_SCHEMA}, replica int, uses long, rarities array<long>"
)
SCORING_PAYLOAD_SCHEMA = f"{PAYLOAD_SCHEMA}, replica int, hop int, origin long"


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on the documents labelled good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return evaluate_perplexity(docs, select_trusted_documents(docs, labels)).drop(
        "row_key"
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang` and `text` for documents with at least one good label and no bad or toxic label."""
    is_bad_or_toxic = col("quality").eqNullSafe(0) | col("toxic").eqNullSafe(1)
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(
            (bool_or(col("quality") == 1) & ~bool_or(is_bad_or_toxic)).alias("trusted")
        )
        .where(col("trusted"))
    )
    return docs.select("doc_id", "lang", "text").join(
        broadcast_if_small(trusted_ids, labels), "doc_id", "left_semi"
    )


def filter_by_perplexity(
    docs: DataFrame, trusted_docs: DataFrame, **options
) -> DataFrame:
    """Return the rows that pass `evaluate_perplexity`, with all their columns."""
    rejected = materialize(
        evaluate_perplexity(docs, trusted_docs, **options)
        .where(~col("kept"))
        .select("row_key")
    )
    is_rejected = (
        row_key(docs["doc_id"], docs["text"], docs["lang"]) == rejected["row_key"]
    )
    return docs.join(broadcast_if_small(rejected), is_rejected, "left_anti")


def evaluate_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    *,
    quantiles: tuple[float, float] = (0.25, 0.75),
    reach: float = 3,
    margin: float = 2,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each row of `doc_id`, `lang` and `text` with a model trained on the `trusted_docs` in its language.

    Texts are split into two folds by hash, and each fold is scored by a model trained on the other fold's
    trusted text. This prevents leakage: no text is scored by a model that has seen it or an exact duplicate.

    A language's `threshold` is derived from two quantiles of the log perplexities of its distinct texts.
    It lies `reach` times the interquantile range above the upper quantile, and at least a factor of `margin`
    above it, so a clean corpus does not lose a fixed fraction of its rows. With `reach=0, margin=1` it equals
    the upper quantile.

    Returns `doc_id`, `lang`, `perplexity`, `threshold`, `kept` and `row_key`. Long texts are not truncated,
    and a text exactly at the threshold is kept. A text that is null or has no words gets a null perplexity and
    is rejected. A text whose language has no model also gets a null perplexity, but is kept. Null and empty
    languages count as one language. Duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output.
    """
    keyed = docs.select(
        row_key(docs["doc_id"], docs["text"], docs["lang"]).alias("row_key"),
        "lang",
        "text",
    ).withColumn("key", col("row_key.hash"))

    fold = pmod(xxhash64("text"), lit(2))
    fold_scores = []
    for held_out in (0, 1):
        with scratch_scope() as scope:
            model = train_language_model(
                trusted_docs.where(fold != held_out), shard_bytes=shard_bytes
            )
            totals = score_texts(keyed.where(fold == held_out), model)
            log_perplexity = F.round(-col("log_probability") / col("tokens"), 6)
            fold_scores.append(
                scope.keep(
                    materialize(totals.select("key", log_perplexity.alias("surprise")))
                )
            )

    doc_metadata = keyed.select(
        "key",
        "row_key",
        "lang",
        coalesce("lang", lit("")).alias("language"),
        xxhash64("text").alias("content"),
        col("text").rlike(WORD_PATTERN).alias("has_words"),
    )
    scored = materialize(
        doc_metadata.join(fold_scores[0].union(fold_scores[1]), "key", "left")
    )

    # Buckets of width 0.001 keep each language's histogram small, regardless of the number of texts.
    bucket = F.round("surprise", 3)
    low, high = (
        percentile("step", float(quantile), col("texts")) for quantile in quantiles
    )
    thresholds = materialize(
        scored.where(col("surprise").isNotNull())
        .groupBy("language", bucket.alias("step"))
        .agg(count_distinct("content").alias("texts"))
        .groupBy("language")
        .agg(
            (high + greatest(reach * (high - low), lit(math.log(margin)))).alias(
                "limit"
            )
        )
    )
    return skew_join(scored, thresholds, "language", "left", salt="key").select(
        "row_key.doc_id",
        "lang",
        exp("surprise").alias("perplexity"),
        exp("limit").alias("threshold"),
        coalesce(bucket <= col("limit"), "has_words", lit(False)).alias("kept"),
        "row_key",
    )


@dataclass(frozen=True)
class UnigramStats:
    """A language's unigram `discounts`, redistributed mass per word (`spare`) and number of distinct `bigrams`."""

    discounts: np.ndarray
    spare: float
    bigrams: int


@dataclass(frozen=True)
class LanguageModel:
    """Materialized `shards` and `words` payloads, with each shard's fraction of its language's trigrams."""

    listed: Broadcast
    route: ShardRouter
    shards: DataFrame
    words: DataFrame
    shares: dict[str, np.ndarray]
    bigram_discounts: dict[str, np.ndarray]
    unigrams: dict[str, UnigramStats]


def train_language_model(
    corpus: DataFrame,
    *,
    shard_bytes: int = SHARD_BYTES,
    listed_words: int = MAX_VOCAB_SIZE,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train an unpruned model per `lang` on the lower-cased `text`. A null language is treated as its own language.

    The `listed_words` most frequent words use their rank as id, which encodes compactly. Every other word gets a
    negative id built from 63 bits of its hash, so the vocabulary size affects performance but not the scores.
    The same holds for `shard_bytes` and `fan_out`, the maximum number of payloads per slice of text.
    """
    spark = corpus.sparkSession
    prepare_workers(spark)

    def count_words(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            yield pa.record_batch(
                _split_words(batch["text"])[0].value_counts().flatten(),
                names=["word", "uses"],
            )

    def count_trigrams(batches: Batches) -> Rows:
        for lang, batch in _split_by_language(batches, shard_counts):
            _, u, v, w = _trigrams(batch["text"], vocab.value)
            occurrences = np.stack([u, v, w, np.ones_like(w)])[:, v | w != 0]
            yield from _partition_trigrams(
                router, 0, lang, _sum_trigram_counts([occurrences]), in_order=True
            )

    def merge_counts(batches: Batches) -> Rows:
        for (lang, shard), rows in groupby(
            iter_rows(batches), itemgetter("lang", "shard")
        ):
            buffer, pending_size = [], 0
            for counts in map(unpack, rows):
                buffer.append(counts)
                pending_size += counts.size
                if pending_size > 4 * buffer[0].size:
                    buffer = [_sum_trigram_counts(buffer)]
                    pending_size = 0
            counts = _sum_trigram_counts(buffer)
            yield encode_payload(lang, shard, TRIGRAMS, *counts, in_order=True) | {
                "rarities": _count_of_counts(counts[3])
            }

    def smooth(batches: Batches) -> Rows:
        for row in iter_rows(batches):
            lang, (u, v, w, counts) = row["lang"], unpack(row)
            starts = _find_group_starts(u, v)
            discounts = trigram_discounts[lang][np.minimum(counts, 3)]
            discount_mass = np.add.reduceat(discounts, starts)
            backoffs = discount_mass / np.add.reduceat(counts, starts)
            yield encode_payload(
                lang,
                row["shard"],
                CONTEXTS,
                u[starts],
                v[starts],
                backoffs,
                in_order=True,
            )
            weights = (counts - discounts) / np.repeat(
                discount_mass, np.diff(starts, append=len(counts))
            )
            yield from _partition_trigrams(router, 0, lang, [v, w, u, weights, counts])

    def build_shards(batches: Batches) -> Rows:
        for (lang, shard, kind), rows in groupby(
            iter_rows(batches), itemgetter("lang", "shard", "kind")
        ):
            if kind == CONTEXTS:
                yield from rows
                continue
            *columns, counts = _concat_and_sort(list(map(unpack, rows)))
            count_of_counts = _count_of_counts(_continuation_counts(*columns[:2])[1])
            yield encode_payload(lang, shard, kind, *columns, in_order=True) | {
                "uses": counts.sum(),
                "rarities": count_of_counts,
            }

    def compute_word_stats(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            v, w = unpack(row)[:2]
            starts, counts = _continuation_counts(v, w)
            word_ids, inverse = np.unique(
                np.concatenate([v[starts], w[starts]]), return_inverse=True
            )
            v, w = inverse.reshape(2, -1)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(row["lang"], len(word_ids)),
                    "shard": np.full(len(word_ids), row["shard"], np.int32),
                    "word": word_ids,
                    "endings": np.bincount(w, minlength=len(word_ids)),
                    "total": np.bincount(v, counts, len(word_ids)),
                    "mass": np.bincount(
                        v,
                        bigram_discounts[row["lang"]][np.minimum(counts, 3)],
                        len(word_ids),
                    ),
                }
            )

    def encode_word_stats(words: pa.Table) -> pa.Table:
        columns = (
            column.to_numpy()
            for column in words.select(["word", *stat_columns]).sort_by("word").columns
        )
        payload = encode_payload(
            words["lang"][0].as_py(), words["shard"][0].as_py(), WORDS, *columns
        )
        return pa.Table.from_pylist([payload], arrow_schema)

    with scratch_scope() as scope:
        texts = materialize(
            corpus.select("lang", make_valid_utf8("text").alias("text")).fillna("")
        )
        lang_bytes = texts.groupBy("lang").agg(F.sum(octet_length("text"))).collect()
        shard_bytes = min(
            shard_bytes,
            max(MIN_SHARD_BYTES, sum(size for _, size in lang_bytes) // MIN_SHARDS),
        )
        shard_counts = {
            lang: max(1, math.ceil(size / shard_bytes)) for lang, size in lang_bytes
        }
        router = ShardRouter.plan(shard_counts, _assign_shards, fan_out)

        frequencies = materialize(
            texts.select("text")
            .mapInArrow(count_words, "word binary, uses long")
            .where(length("word") <= MAX_VOCAB_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
        )
        # N tokens have fewer than sqrt(2N) distinct frequencies. Words tied across the cutoff get hashed ids.
        rank = F.sum("count").over(Window.orderBy(desc("uses")))
        oov_freqs = (
            frequencies.groupBy("uses")
            .count()
            .withColumn("rank", rank)
            .where(col("rank") > listed_words)
        )
        frequent_words = frequencies.where(
            col("uses") > (oov_freqs.agg(F.max("uses")).first()[0] or 0)
        ).toArrow()
        sorted_words = frequent_words.sort_by(
            [("uses", "descending"), ("word", "ascending")]
        )
        vocab = spark.sparkContext.broadcast(
            sorted_words["word"].combine_chunks().cast(pa.binary())
        )

        schema = TRAINING_PAYLOAD_SCHEMA
        shard_key = ("lang", "shard")
        by_context = _shuffle_trigrams_to_shards(
            texts.mapInArrow(with_arrow_batching(count_trigrams, schema), schema),
            router,
            _sum_trigram_counts,
        )
        trigram_counts = materialize(
            shuffle_and_apply(by_context, shard_key, [], merge_counts, schema)
        )
        trigram_discounts = _discounts_by_language(trigram_counts)

        by_suffix = _shuffle_trigrams_to_shards(
            trigram_counts.mapInArrow(with_arrow_batching(smooth, schema), schema),
            router,
            _concat_and_sort,
        )
        shards = scope.keep(
            materialize(
                shuffle_and_apply(by_suffix, shard_key, ["kind"], build_shards, schema)
            )
        )

    trigrams = shards.where(col("kind") == TRIGRAMS)
    bigram_discounts = _discounts_by_language(trigrams)
    stat_columns = ("endings", "total", "mass")
    arrow_schema = to_arrow_schema(StructType.fromDDL(PAYLOAD_SCHEMA))
    with scratch_scope() as scope:
        # Keep one row per vocabulary word, shared by all shards. An OOV word keeps one per shard whose bigrams use it.
        word_window = Window.partitionBy("lang", "word")
        in_vocab = col("word") >= 0
        stats_schema = (
            "lang string, shard int, word long, endings long, total double, mass double"
        )
        word_stats = materialize(
            trigrams.mapInArrow(compute_word_stats, stats_schema)
            .withColumns({name: F.sum(name).over(word_window) for name in stat_columns})
            .withColumn("is_first", col("shard") == F.min("shard").over(word_window))
            .where(col("is_first") | ~in_vocab)
        )
        word_payloads = (
            word_stats.withColumn(
                "shard", when(in_vocab, ALL_SHARDS).otherwise(col("shard"))
            )
            .withColumn("part", pmod("word", lit(NUM_WORD_PAYLOADS)))
            .groupBy("lang", "shard", "part")
            .applyInArrow(encode_word_stats, PAYLOAD_SCHEMA)
        )
        words = scope.keep(materialize(word_payloads))
        lang_stats = (
            word_stats.where(col("is_first"))
            .groupBy("lang")
            .agg(
                F.count("*"),
                F.sum("endings"),
                *(count_if(col("endings") == count) for count in (1, 2, 3, 4)),
            )
            .collect()
        )

    unigrams = {}
    for lang, size, num_bigrams, *count_of_counts in lang_stats:
        discounts = _estimate_discounts(count_of_counts)
        discount_mass = discounts[1:] @ [
            count_of_counts[0],
            count_of_counts[1],
            size - count_of_counts[0] - count_of_counts[1],
        ]
        unigrams[lang] = UnigramStats(
            discounts, discount_mass / max(WORD_ID_SPACE, size + 1), num_bigrams
        )
    trigrams_per_shard = {
        lang: np.zeros(shard_counts[lang]) for lang in bigram_discounts
    }
    for lang, shard, count in trigrams.select("lang", "shard", "uses").collect():
        trigrams_per_shard[lang][shard] = count
    shares = {
        lang: counts / counts.sum() for lang, counts in trigrams_per_shard.items()
    }
    return LanguageModel(
        vocab, router, shards, words, shares, bigram_discounts, unigrams
    )


def _partition_trigrams(
    router: ShardRouter,
    hop: int,
    lang: str,
    columns: Sequence[np.ndarray],
    in_order: bool = False,
) -> Rows:
    """Partition trigrams by their first two columns. Each shard range gets one relay per shard to balance the load."""
    replica = TaskContext.get().partitionId() % min(
        router.runs[hop], router.widths[lang]
    )
    for shard_range, indices in router.deal(hop, lang, *columns[:2]):
        yield encode_payload(
            lang,
            shard_range,
            TRIGRAMS,
            *(column[indices] for column in columns),
            in_order=in_order,
        ) | {"replica": replica}


def _shuffle_trigrams_to_shards(
    payloads: DataFrame,
    router: ShardRouter,
    merge: Callable[[list[np.ndarray]], np.ndarray],
) -> DataFrame:
    """Shuffle trigrams through the relays, applying `merge` to each batch, until every payload targets one shard."""

    def forward(hop: int, lang: str, rows: list[dict]) -> Rows:
        return _partition_trigrams(
            router, hop, lang, merge(list(map(unpack, rows))), in_order=True
        )

    for hop in router.relays:
        relay_fn = partial(relay, kind=TRIGRAMS, forward=partial(forward, hop))
        payloads = shuffle_and_apply(
            payloads, ROUTING_KEY, [], relay_fn, TRAINING_PAYLOAD_SCHEMA
        )
    return payloads


def score_texts(
    texts: DataFrame, model: LanguageModel, *, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return the natural `log_probability` and number of predicted `tokens` for each `key`.

    `texts` must have a long `key`, `lang` and `text`. Texts with no words, or in a language with no model,
    are omitted. Rows that share a key are summed.
    """
    texts = texts.select("key", "lang", make_valid_utf8("text").alias("text")).fillna(
        ""
    )
    lang_bytes = dict(texts.groupBy("lang").agg(F.sum(octet_length("text"))).collect())
    replicas = _plan_replicas(model, lang_bytes, task_bytes)
    vocab = model.listed
    router = model.route
    discounts = model.bigram_discounts
    unigrams = model.unigrams

    def route_requests(
        hop: int, origin: int, metadata: dict, columns: Sequence[np.ndarray]
    ) -> Rows:
        """Partition sorted requests, assigning a task's slices or batches round-robin to a shard range's replicas.

        The `metadata` identifying their texts is not needed until the responses return, so it can go to any range.
        """
        lang = metadata["lang"]
        rotation = (origin >> 32) + (origin & 0xFFFFFFFF)
        yield metadata | {
            "shard": rotation % len(replicas[hop][lang]),
            "replica": 0,
            "hop": hop,
            "origin": origin,
        }
        for shard_range, indices in router.deal(hop, lang, *columns[:2]):
            request = encode_payload(
                lang,
                shard_range,
                REQUESTS,
                *(column[indices] for column in columns),
                in_order=True,
            )
            yield request | {
                "replica": rotation % replicas[hop][lang][shard_range],
                "hop": hop,
                "origin": origin,
            }

    def build_requests(batches: Batches) -> Rows:
        """For each slice of texts, emit their keys and lookup requests for their trigrams, counted per text."""
        partition_id = TaskContext.get().partitionId()
        for origin, (lang, batch) in enumerate(
            _split_by_language(batches, discounts), partition_id << 32
        ):
            text_ids, u, v, w = _trigrams(batch["text"], vocab.value)
            key_halves = batch["key"].to_numpy().view(np.uint32).reshape(-1, 2).T
            token_counts = np.bincount(text_ids[v | w != 0], minlength=len(batch))
            metadata = encode_payload(lang, 0, TEXTS, *key_halves, token_counts)

            order = _argsort_ngrams(v, w, u)
            starts = _find_group_starts(v[order], w[order], u[order], text_ids[order])
            distinct = order[starts]
            counts = np.diff(starts, append=len(order))
            yield from route_requests(
                0,
                origin,
                metadata,
                [v[distinct], w[distinct], u[distinct], text_ids[distinct], counts],
            )

    def relay_requests(hop: int, batches: Batches) -> Rows:
        """Merge requests under new text ids, and emit a mapping from each new id to its sender and previous id."""
        partition_id = TaskContext.get().partitionId()
        origins = iter(range(partition_id << 32, (partition_id + 1) << 32))

        def forward(lang: str, rows: list[dict]) -> Rows:
            origin = next(origins)
            requests = list(map(unpack, rows))
            senders = []
            id_offset = 0
            for row, request in zip(rows, requests):
                text_ids, inverse = np.unique(request[3], return_inverse=True)
                senders.append(
                    np.stack([np.full_like(text_ids, row["origin"]), text_ids])
                )
                request[3] = id_offset + inverse
                id_offset += len(text_ids)
            yield from route_requests(
                hop,
                origin,
                encode_payload(lang, 0, SENDERS, *np.hstack(senders)),
                _concat_and_sort(requests),
            )

        return relay(batches, REQUESTS, forward)

    def replicate(batches: Batches) -> Rows:
        for row in iter_rows(batches):
            replica_counts = replicas[-1][row["lang"]]
            for shard in (
                range(len(replica_counts))
                if row["shard"] == ALL_SHARDS
                else [row["shard"]]
            ):
                yield from (
                    row | {"shard": shard, "replica": replica}
                    for replica in range(replica_counts[shard])
                )

    def score_requests(batches: Batches) -> Rows:
        """Load a shard from the leading rows of each group, then stream the remaining requests against it."""
        for (lang, shard_id, _), rows in groupby(
            iter_rows(batches), itemgetter("lang", "shard", "replica")
        ):
            column_counts = {WORDS: 4, TRIGRAMS: 4, CONTEXTS: 3}
            chunks, shard = {
                kind: [np.zeros((width, 0), np.int64)]
                for kind, width in column_counts.items()
            }, None
            release_memory()
            for row in rows:
                if row["kind"] in (TEXTS, SENDERS):
                    yield row
                elif row["kind"] != REQUESTS:
                    chunks[row["kind"]].append(unpack(row))
                else:
                    if shard is None:
                        tables = (np.hstack(chunks.pop(kind)) for kind in column_counts)
                        shard = ModelShard(*tables, discounts[lang], unigrams[lang])
                        release_memory()
                    v, w, u, text_ids, counts = unpack(row)
                    scores = np.bincount(text_ids, counts * shard.log_factors(u, v, w))
                    yield row | encode_payload(
                        lang,
                        shard_id,
                        ANSWERS,
                        np.flatnonzero(scores),
                        scores[scores != 0],
                    )

    def relay_responses(hop: int, batches: Batches) -> Rows:
        """Sum the responses to each batch merged at this hop, and return each text's total to its sender."""
        for (origin_hop, _), rows in groupby(
            iter_rows(batches), itemgetter("hop", "origin")
        ):
            if origin_hop != hop:
                yield from rows
                continue
            origins, text_ids = unpack(metadata := next(rows))
            totals = _totals(rows, len(text_ids))
            for start, stop in pairwise([*find_run_starts(origins), len(origins)]):
                response = encode_payload(
                    metadata["lang"],
                    -1,
                    ANSWERS,
                    text_ids[start:stop],
                    totals[start:stop],
                )
                yield response | {"hop": hop - 1, "origin": origins[start]}

    def aggregate_scores(batches: Batches) -> Batches:
        for _, rows in groupby(iter_rows(batches), itemgetter("origin")):
            *key_halves, token_counts = unpack(next(rows))
            totals = _totals(rows, len(token_counts))
            keys = np.stack(key_halves, axis=1).astype(np.uint32).view(np.int64).ravel()
            yield pa.record_batch(
                {"key": keys, "log_probability": totals, "tokens": token_counts}
            )

    # Responses identify a text by its index in a slice or batch. Sorting keeps those deterministic on task retry.
    schema = SCORING_PAYLOAD_SCHEMA
    payloads = texts.sortWithinPartitions("key").mapInArrow(
        with_arrow_batching(build_requests, schema), schema
    )
    for hop in router.relays:
        payloads = shuffle_and_apply(
            payloads, ROUTING_KEY, ["origin"], partial(relay_requests, hop), schema
        )
    model_df = model.shards.unionByName(model.words, allowMissingColumns=True).select(
        "lang", "shard", "kind", "parcel"
    )
    replicated_df = model_df.mapInArrow(with_arrow_batching(replicate, schema), schema)
    payloads = shuffle_and_apply(
        replicated_df.union(payloads), ROUTING_KEY, ["kind"], score_requests, schema
    )
    for hop in reversed(router.relays):
        payloads = shuffle_and_apply(
            payloads, ["hop", "origin"], ["kind"], partial(relay_responses, hop), schema
        )
    return (
        payloads.repartition("origin")
        .sortWithinPartitions("origin", "kind")
        .mapInArrow(aggregate_scores, "key long, log_probability double, tokens long")
        .where(col("tokens") > 0)
        .groupBy("key")
        .agg(
            F.sum("log_probability").alias("log_probability"),
            F.sum("tokens").alias("tokens"),
        )
    )


def _plan_replicas(
    model: LanguageModel, lang_bytes: dict[str, int], task_bytes: int
) -> list[dict[str, np.ndarray]]:
    """Return the replica count for each shard range at each hop.

    No task's expected load exceeds `task_bytes` or twice the mean load per shard.
    """
    expected_bytes = {
        lang: shares * lang_bytes.get(lang, 0) for lang, shares in model.shares.items()
    }
    mean_bytes = sum(map(np.sum, expected_bytes.values())) / max(
        1, sum(map(len, expected_bytes.values()))
    )
    max_bytes = max(1, min(task_bytes, 2 * mean_bytes))

    def count_replicas(per_shard: np.ndarray, range_size: int) -> np.ndarray:
        per_range = np.add.reduceat(per_shard, np.arange(0, len(per_shard), range_size))
        return np.maximum(1, np.ceil(per_range / max_bytes).astype(int))

    return [
        {
            lang: count_replicas(per_shard, range_size)
            for lang, per_shard in expected_bytes.items()
        }
        for range_size in model.route.runs
    ]


def _totals(responses: Rows, num_texts: int) -> np.ndarray:
    """Sum the partial scores in `responses` for each of `num_texts` texts."""
    totals = np.zeros(num_texts)
    for text_ids, scores in map(unpack, responses):
        totals[text_ids] += decode_floats(scores)
    return totals


class ModelShard:
    """One partition of a model, which scores the positions whose last two words are routed to it.

    Words and bigrams get ordered shard-local indices, so every n-gram has a collision-free integer key.
    """

    def __init__(
        self,
        words: np.ndarray,
        trigrams: np.ndarray,
        contexts: np.ndarray,
        bigram_discounts: np.ndarray,
        unigrams: UnigramStats,
    ):
        word_ids, continuations, totals, masses = words
        id_columns = word_ids, trigrams[2], *contexts[:2]
        self._unlisted = np.sort(
            pc.unique(
                np.concatenate([column[column < 0] for column in id_columns])
            ).to_numpy()
        )
        self._size = (
            len(self._unlisted)
            + max(column.max(initial=0) for column in id_columns)
            + 2
        )
        release_memory()

        starts, counts = _continuation_counts(*trigrams[:2])
        self._bigrams = self._numbers(trigrams[0][starts]) * self._size + self._numbers(
            trigrams[1][starts]
        )
        self._trigrams = np.repeat(
            np.arange(len(starts)) * self._size, counts
        ) + self._numbers(trigrams[2])
        self._contexts = self._numbers(contexts[0]) * self._size + self._numbers(
            contexts[1]
        )

        # The last entry of each table is the default for unseen keys.
        self._kept = np.append(counts - bigram_discounts[np.minimum(counts, 3)], 0)
        self._gains = np.append(decode_floats(trigrams[3]), np.float32(0))
        self._backoffs = np.append(decode_floats(contexts[2]), np.float32(1))

        # P(w) comes from the number of distinct bigrams that end in w, interpolated with a uniform distribution.
        local_ids = self._numbers(word_ids)
        self._unigrams = np.full(self._size, unigrams.spare)
        self._unigrams[local_ids] += (
            continuations - unigrams.discounts[np.minimum(continuations, 3)]
        )
        self._unigrams /= unigrams.bigrams
        self._totals, self._masses = np.ones((2, self._size))
        self._totals[local_ids], self._masses[local_ids] = decode_floats(
            totals
        ), decode_floats(masses)

    def log_factors(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each position's contribution to its text's log probability. Pure padding adds only its backoff.

        The end-of-text marker shares the padding id, so its position carries the backoff to the first word's P(w).
        """
        is_padding = v | w == 0
        u, v, w = map(self._numbers, (u, v, w))
        bigram_keys = v * self._size + w
        bigram_indices = _find_key_indices(self._bigrams, bigram_keys)
        weights = self._gains[
            _find_key_indices(self._trigrams, bigram_indices * self._size + u)
        ]
        base_factors = (
            weights * self._totals[v] + self._kept[bigram_indices]
        ) / self._masses[v] + self._unigrams[w]
        factors = np.where(
            is_padding, 1, base_factors * self._masses[w] / self._totals[w]
        )
        return np.log(
            factors * self._backoffs[_find_key_indices(self._contexts, bigram_keys)]
        )

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """Map word ids to shard-local indices. Vocabulary ids are offset past the OOV ids and need no search."""
        unseen_id = self._size - 1
        local_ids = np.minimum(words + len(self._unlisted), unseen_id)
        oov_indices = np.flatnonzero(words < 0)
        # Search in ascending order for CPU cache locality.
        oov_indices = oov_indices[np.argsort(words[oov_indices])]
        matches = _find_key_indices(self._unlisted, words[oov_indices])
        local_ids[oov_indices] = np.where(
            matches < len(self._unlisted), matches, unseen_id
        )
        return local_ids


def _discounts_by_language(shards: DataFrame) -> dict[str, np.ndarray]:
    totals = shards.groupBy("lang").agg(
        *(F.sum(col("rarities")[index]) for index in range(4))
    )
    return {
        lang: _estimate_discounts(count_of_counts)
        for lang, *count_of_counts in totals.collect()
    }


def _count_of_counts(counts: np.ndarray) -> list[int]:
    """Count the n-grams that occur exactly one, two, three and four times."""
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()


def _estimate_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            count
            - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _continuation_counts(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's start index and number of distinct preceding words.

    `v` and `w` must be the sorted last two words of distinct trigrams.
    """
    starts = _find_group_starts(v, w)
    return starts, np.diff(starts, append=len(v))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased words of all texts, and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def _trigrams(texts: pa.Array, vocab: pa.Array) -> list[np.ndarray]:
    """Return the row index and three word ids for each position, skipping texts with no words.

    A text of n words has n + 2 positions: one of pure padding, one per word, and one for its end.
    Id 0 is both the start padding and the end-of-text marker.
    """
    words, row_indices = _split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = np.zeros(len(encoded.dictionary), np.int64)
    matches = pc.index_in(vocab, encoded.dictionary).fill_null(-1).to_numpy()
    word_ids[matches[matches >= 0]] = np.flatnonzero(matches >= 0) + 1
    oov_indices = np.flatnonzero(word_ids == 0)
    word_ids[oov_indices] = (
        hash_texts(encoded.dictionary.take(oov_indices)).view(np.int64)
        | np.iinfo(np.int64).min
    )

    padded_lengths = np.bincount(row_indices, minlength=len(texts)) + 3
    tokens = np.zeros(padded_lengths.sum() + 2, np.int64)
    tokens[np.arange(len(row_indices)) + 3 * (row_indices + 1)] = word_ids[
        encoded.indices.to_numpy()
    ]
    mask = np.repeat(padded_lengths > 3, padded_lengths)
    mask[lengths_to_offsets(padded_lengths)[1:] - 1] = False
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), padded_lengths)
    return [
        column[mask] for column in (text_ids, tokens[:-2], tokens[1:-1], tokens[2:])
    ]


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def _argsort_ngrams(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of word ids in ascending order.

    Sorting plain integers is several times faster than `lexsort`. So from the last column to the first, each
    word's rank and its row's current position are packed into the high and low halves of one int64 and sorted.
    """
    order = positions = np.arange(len(columns[0]))
    for word_ids in reversed(columns):
        ranks = word_ids[order]
        oov_indices = np.flatnonzero(ranks < 0)
        hashes, inverse = np.unique(ranks[oov_indices], return_inverse=True)
        ranks[oov_indices] = inverse - len(hashes)
        ranks <<= 32
        ranks |= positions
        ranks.sort()
        ranks &= 0xFFFFFFFF
        order = order[ranks]
    return order


def _concat_and_sort(matrices: list[np.ndarray]) -> np.ndarray:
    """Concatenate matrices horizontally and sort by the word ids in their first three rows."""
    merged = np.hstack(matrices)
    order = _argsort_ngrams(*merged[:3])
    for column in merged:
        column[:] = column[order]
    return merged


def _sum_trigram_counts(counted: list[np.ndarray]) -> np.ndarray:
    """Merge matrices whose rows are three word ids and a count into sorted distinct trigrams with total counts."""
    merged = _concat_and_sort(counted)
    starts = _find_group_starts(*merged[:3])
    merged[3, starts] = np.add.reduceat(merged[3], starts)
    return merged.take(starts, axis=1)


def _find_key_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or `len(sorted_keys)` if it is absent."""
    indices = np.searchsorted(sorted_keys, lookup_keys)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != lookup_keys] = len(
            sorted_keys
        )
    return indices


def _split_by_language(
    batches: Batches, known_langs: dict
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in filter(
            known_langs.__contains__, batch["lang"].unique().to_pylist()
        ):
            yield from (
                (lang, chunk)
                for chunk in slices(
                    [batch.filter(pc.equal(batch["lang"], lang))], "text"
                )
            )


def _assign_shards(first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Hash-partition bigrams into `width` shards.

    A bigram ending in an OOV word is partitioned by that word alone, which co-locates it with the word's statistics.
    """
    partition_keys = np.where(last < 0, last, first * WORD_ID_SPACE + last)
    hashes = partition_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return hashes * width >> 32
