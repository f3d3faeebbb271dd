"""Tests for the sharded language model against a reference Kneser-Ney model, and for the filter on held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm import perplexity


def extract_trigrams(text):
    padded = ["", "", *corpus.split_words(text.lower()), ""]
    return list(zip(padded, padded[1:], padded[2:]))


def build_interpolated_model(counts, lower_order):
    """Return a function giving P(last word | context), interpolating discounted counts with the lower-order model."""
    n = Counter(counts.values())
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = [
        0,
        *(count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)),
    ]
    context_totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        if not context_totals[ngram[:-1]]:
            return lower_order(ngram[1:])
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass[ngram[:-1]] * lower_order(ngram[1:])
        ) / context_totals[ngram[:-1]]

    return probability


def build_reference_model(texts):
    trigrams = Counter(ngram for text in texts for ngram in extract_trigrams(text))
    bigrams = Counter(ngram[1:] for ngram in trigrams)
    unigrams = Counter(ngram[1:] for ngram in bigrams)
    return build_interpolated_model(
        trigrams,
        build_interpolated_model(
            bigrams,
            build_interpolated_model(unigrams, lambda _: 1 / perplexity.WORD_ID_SPACE),
        ),
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(128, 1), (2, 3)])
def test_sharded_replicated_model_matches_reference_scores(spark, fan_out, hops):
    rng = random.Random(0)

    def generate_text(lang):
        words = rng.choices(
            range(600),
            [1 / (rank + 1) ** 1.2 for rank in range(600)],
            k=rng.choice([1, 2, 90, 200]),
        )
        return " ".join(f"{rng.choice('wW')}{lang}{word}" for word in words)

    train_rows = [
        (lang, generate_text(lang)) for lang in ("en", "fr", None) for _ in range(80)
    ]
    eval_rows = [
        *(
            (lang, generate_text(lang))
            for lang in ("en", "fr", None)
            for _ in range(15)
        ),
        train_rows[0],
        ("en", "never seen"),
    ]
    reference_models = {
        lang: build_reference_model(
            [text for text_lang, text in train_rows if text_lang == lang]
        )
        for lang, _ in train_rows[::80]
    }
    model = perplexity.train_language_model(
        spark.createDataFrame(train_rows, "lang string, text string"),
        shard_bytes=5_000,
        fan_out=fan_out,
    )
    assert len(model.route.runs) >= hops
    assert all(len(shares) > 3 for shares in model.shares.values())

    rows = [
        (key, *row)
        for key, row in enumerate(
            [*eval_rows, ("en", None), ("en", " "), ("de", "no model")]
        )
    ]
    scored = perplexity.score_texts(
        spark.createDataFrame(rows, "key long, lang string, text string"),
        model,
        task_bytes=300,
    )
    assert sorted(collect_rows(scored)) == [
        (
            key,
            pytest.approx(
                sum(
                    math.log(reference_models[lang](ngram))
                    for ngram in extract_trigrams(text)
                ),
                rel=1e-6,
            ),
            len(extract_trigrams(text)),
        )
        for key, (lang, text) in enumerate(eval_rows)
    ]


def test_out_of_vocabulary_and_unseen_words_match_reference_scores(spark):
    rng = random.Random(0)
    words = rng.choices(
        range(60_000), [1 / (rank + 1) for rank in range(60_000)], k=62_000
    )
    texts = [
        " ".join(f"w{word}" for word in words[start : start + 200])
        for start in range(0, len(words), 200)
    ]
    train_texts = [*texts[:300], f"{'long' * 30} w1 {'long' * 30}"]
    eval_texts = [
        *texts[298:],
        train_texts[-1],
        " ".join(f"junk{i}" for i in range(3_000)),
    ]
    model = perplexity.train_language_model(
        corpus.documents(spark, train_texts), shard_bytes=30_000, listed_words=50
    )
    scored = perplexity.score_texts(
        corpus.documents(spark, eval_texts).withColumnRenamed("doc_id", "key"), model
    )
    reference_model = build_reference_model(train_texts)
    assert sorted(collect_rows(scored, "key", "log_probability")) == [
        (
            key,
            pytest.approx(
                sum(
                    math.log(reference_model(ngram)) for ngram in extract_trigrams(text)
                ),
                rel=1e-6,
            ),
        )
        for key, text in enumerate(eval_texts)
    ]


@pytest.mark.parametrize("rows", [0, 1, 5_000])
def test_argsort_ngrams_matches_stable_sort(rows):
    ids = [-(1 << 63), -(1 << 40), -1, 0, 1, 7, perplexity.MAX_VOCAB_SIZE]
    columns = np.random.default_rng(0).choice(ids, (3, rows))
    assert (
        perplexity._argsort_ngrams(*columns).tolist()
        == np.lexsort(columns[::-1]).tolist()
    )


def test_small_model_is_sharded_and_hot_shard_is_replicated(spark):
    texts = [
        f"{corpus.generate_prose(seed, 300, 5_000)} {'same old ' * 300}"
        for seed in range(300)
    ]
    model = perplexity.train_language_model(corpus.documents(spark, texts))
    ((lang, shares),) = model.shares.items()
    replicas = perplexity._plan_replicas(
        model, {lang: sum(map(len, texts))}, perplexity.TASK_BYTES
    )[-1][lang]
    assert len(shares) >= 8 and shares.max() > 0.3
    assert (shares / replicas).max() <= 2 / len(shares) and replicas.sum() <= 1.5 * len(
        shares
    )


def test_keeps_clean_and_drops_high_perplexity_held_out_documents(spark, medium_data):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    is_train = col("doc_id") % 3 > 0
    evaluated = perplexity.evaluate_perplexity(
        docs, perplexity.select_trusted_documents(docs, labels.filter(is_train))
    )
    held_out = evaluated.join(
        labels.filter(~is_train | (col("quality") == 0)), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.7


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark):
    good = [(corpus.generate_prose(seed, 150, 40), "en") for seed in range(60)]
    good += [(corpus.generate_prose(seed, 150, 900, "m"), None) for seed in range(60)]
    good += [
        (corpus.generate_prose(99, 100_000, 40), "en"),
        ("no model for this language", "xx"),
    ]
    bad = [
        (corpus.generate_prose(1, 150, 900, "m"), "en"),
        (None, "en"),
        ("", "xx"),
        (" \n", None),
    ]
    rows = [
        (doc_id, text, lang, None) for doc_id, (text, lang) in enumerate(good + bad)
    ]
    expected = [*rows[: len(good)], rows[0], (None, *rows[1][1:])]
    rows += [*expected[-2:], (0, *bad[0], None), (None, None, None, None)]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, corpus.DOCUMENT_SCHEMA)
    )
    filtered = perplexity.filter_by_perplexity(
        docs, docs.filter(col("doc_id").between(1, 119))
    )
    assert filtered.columns == docs.columns
    assert_same_rows([row[:4] for row in filtered.collect()], expected)


def test_threshold_uses_quartiles_of_distinct_texts(spark):
    texts = [
        corpus.generate_prose(seed, 60, 40 + 20 * (seed % 7)) for seed in range(50)
    ]
    docs = corpus.documents(spark, texts + texts[:1] * 30)
    results = perplexity.evaluate_perplexity(docs, docs, reach=0.1, margin=1).collect()
    q1, q3 = np.quantile(
        [round(math.log(row.perplexity), 3) for row in results if row.doc_id < 50],
        [0.25, 0.75],
    )
    threshold = math.exp(q3 + 0.1 * (q3 - q1))
    assert all(
        row.threshold == pytest.approx(threshold)
        and row.kept == (row.perplexity < threshold)
        for row in results
    )
    assert {row.kept for row in results} == {True, False}


def test_any_negative_label_makes_document_untrusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    trusted = perplexity.select_trusted_documents(
        corpus.documents(spark, list("abcdef")),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert sorted(collect_rows(trusted, "text")) == [("a",), ("b",)]


@pytest.mark.parametrize("texts", [[], ["some words", None, " "]])
def test_keeps_all_non_blank_texts_without_training_data(spark, texts):
    docs = corpus.documents(spark, texts)
    evaluated = perplexity.evaluate_perplexity(docs, docs.filter(col("doc_id") > 0))
    assert sorted(collect_rows(evaluated, "doc_id", "perplexity", "kept")) == [
        (n, None, n == 0) for n in range(len(texts))
    ]
