"""Test quality metrics against a reference implementation, and verdicts on hosts with known failure rates."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm.quality_rules import (
    METRIC_COLUMNS,
    filter_by_rules,
    fit_beta_prior,
    evaluate_quality,
    quality_verdicts,
)


def reference_text_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_sample_corpus_metrics_match_reference(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    verdicts = quality_verdicts(spark, small_data).collect()
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(row["doc_id"], *reference_text_metrics(row["text"])) for row in docs],
    )
    assert all(row.kept != row.base_failed for row in verdicts)


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.generate_fuzz_texts(0, 200),
        corpus.generate_prose(0, 150_000, 5_000),
        "x " * 20_000,
    ]
    texts += [" ".join(rng.choices("abc\n", k=rng.randint(0, 14))) for _ in range(300)]
    half_repeated = [*range(13), *range(100, 126), *range(13)]
    texts += [
        " ".join(map(str, words))
        for words in (range(49), range(50), half_repeated, [*half_repeated, 100])
    ]
    evaluated_df = evaluate_quality(
        corpus.with_conflicting_columns(corpus.documents(spark, texts))
    )
    expected = [
        (doc_id, *reference_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_rows(evaluated_df, "doc_id", *METRIC_COLUMNS, "base_failed"))
        == expected
    )
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert not re.search(
        "Python|Pandas|Arrow",
        evaluated_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    text_counts = rng.integers(1, 200, 5_000)
    failure_counts = rng.binomial(text_counts, rng.beta(2, 8, len(text_counts)))
    hosts_df = spark.createDataFrame(
        list(zip(text_counts.tolist(), failure_counts.tolist())),
        "texts long, failures long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_host_filter_drops_valid_documents_only_with_sufficient_evidence(spark):
    valid_texts = iter(corpus.generate_prose(seed, 80) for seed in range(1_000))
    host_texts = [
        (f"site{site}", next(valid_texts) if page >= site % 4 else f"{page}")
        for site in range(20)
        for page in range(20)
    ]
    host_texts += [("farm", f"spam {page}") for page in range(60)] + [
        ("farm", next(valid_texts))
    ]
    host_texts += [("tiny", "short"), ("tiny", next(valid_texts))]
    host_texts += [("mirror", "not found")] * 200 + [
        ("mirror", next(valid_texts)) for _ in range(5)
    ]
    host_texts += [(None, f"short {page}") for page in range(30)] + [
        (None, next(valid_texts))
    ]
    rows = [
        (doc_id, text, None, host) for doc_id, (host, text) in enumerate(host_texts)
    ]
    rows += [(None, next(valid_texts), None, "site0")] * 2 + [
        (None, None, None, "site0"),
        (0, "same id", None, "site0"),
    ]
    docs_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, corpus.DOCUMENT_SCHEMA)
    )

    rates = dict(collect_rows(evaluate_quality(docs_df), "host", "host_failure_rate"))
    assert (
        0 < rates["site4"] < rates["tiny"] < 0.5 < rates["farm"] < 60 / 61
        and rates[None] is None
    )
    filtered_df = filter_by_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        row
        for row in rows
        if not reference_text_metrics(row[1])[-1] and row[3] != "farm"
    ]
    assert_same_rows([row[:4] for row in filtered_df.collect()], expected)


def test_smoothed_failure_rates_match_hand_computed_values(spark):
    # The rates 0.2, 0.5 and 0.8 have variance 0.09, of which 0.025 is sampling noise, so the prior strength is 0.16 / 0.065 texts.
    failures_by_host = {"good": 2, "mixed": 5, "bad": 8}
    rows = [
        (
            page,
            f"{page}" if page < failure_count else corpus.generate_prose(page, 80),
            None,
            host,
        )
        for host, failure_count in failures_by_host.items()
        for page in range(10)
    ]
    rates = dict(
        collect_rows(
            evaluate_quality(spark.createDataFrame(rows, corpus.DOCUMENT_SCHEMA)),
            "host",
            "host_failure_rate",
        )
    )
    assert rates == pytest.approx({"good": 7 / 27, "mixed": 1 / 2, "bad": 20 / 27})


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(corpus.documents(spark, [])).collect() == []
