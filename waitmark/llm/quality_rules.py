"""Rule-based quality filtering for documents and the hosts they come from.

A host's failure rate is the fraction of its distinct texts that fail any rule. Rates for small hosts are
noisy, so each rate is shrunk towards a beta prior fitted to the rates of all hosts. If a host's smoothed
rate is too high, all its documents are rejected, including those that pass the rules. The module uses only
the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from waitmark.llm.common import WORD_PATTERN, row_key
from waitmark.operators.skew import broadcast_if_small, skew_join
from waitmark.sources.storage import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Lower and upper bounds on the prior strength, as an equivalent number of texts.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, max_failure_rate: float = 0.5
) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level checks."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = evaluate_quality(docs, max_failure_rate=max_failure_rate)
    return results.withColumn("broken_rules", array_join("broken_rules", " ")).drop(
        "row_key"
    )


def filter_by_rules(docs: DataFrame, *, host: str = "source", **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    rejected = materialize(
        evaluate_quality(docs, host=host, **options)
        .filter(~col("kept"))
        .select("row_key")
    )
    is_rejected = (
        row_key(docs["doc_id"], docs["text"], docs[host]) == rejected["row_key"]
    )
    return docs.join(broadcast_if_small(rejected), is_rejected, "left_anti")


def evaluate_quality(
    docs: DataFrame,
    *,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    host_rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Apply the quality rules to each row of `doc_id` and `text`. `host` names the domain or source column.

    A document that is too short or too repetitive is rejected directly. The `host_rules` are conditions on the
    `METRIC_COLUMNS` that only count towards the host's failure rate; by default they flag excessive symbols
    and duplicate lines.

    Returns `doc_id`, the `METRIC_COLUMNS`, `base_failed`, `kept`, `broken_rules`, `host`, the smoothed
    `host_failure_rate`, `host_blocked` and `row_key`. A null or empty text has no words, and long texts are
    not truncated. A document with a null host is subject only to the document-level rules. A rate equal to
    the maximum passes. Duplicate rows are preserved but count once towards their host, other columns are
    ignored, and empty input gives empty output.
    """
    n_words = col("n_words")
    too_short = n_words < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    if host_rules is None:
        host_rules = {
            "many_symbols": 100 * col("n_symbols") > 10 * n_words,
            "repeated_lines": 100 * col("n_dup_lines") > 2 * n_words,
        }
    rules = {"too_short": too_short, "repetitive": repetitive, **host_rules}
    failed_rules = array_compact(
        array(*(when(rule, name) for name, rule in rules.items()))
    )

    key = row_key(docs["doc_id"], docs["text"], docs[host])
    texts = docs.select(
        key.alias("row_key"),
        docs[host].alias("host"),
        xxhash64("text").alias("content"),
        "text",
    )
    metrics = materialize(compute_text_metrics(texts))
    rule_results = metrics.withColumns(
        {"broken_rules": failed_rules, "base_failed": too_short | repetitive}
    )

    # Deduplicate per host: copies of a text are not independent samples and must not get the host blocked.
    host_stats = materialize(
        rule_results.filter(col("host").isNotNull())
        .select("host", "content", (size("broken_rules") > 0).alias("failed"))
        .distinct()
        .groupBy("host")
        .agg(count("*").alias("texts"), count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("texts") + prior_strength
    )
    host_rates = host_stats.select("host", smoothed_rate.alias("host_failure_rate"))

    is_blocked = coalesce(col("host_failure_rate") > max_failure_rate, lit(False))
    return skew_join(rule_results, host_rates, "host", "left", salt="row_key").select(
        "row_key.doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~col("base_failed") & ~is_blocked).alias("kept"),
        "broken_rules",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        "row_key",
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to `failures` / `texts` by the method of moments. Return its mean and strength (alpha + beta).

    Hosts are weighted equally, regardless of size. The sampling variance is subtracted, so hosts that differ
    only by chance give a strong prior. With fewer than two hosts, the strength is `WEAKEST_PRIOR`.
    """
    rate = col("failures") / col("texts")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("texts"))
    ).first()
    if variance is None:
        return mean or 0.0, WEAKEST_PRIOR
    max_variance = mean * (1 - mean)
    if mean_inverse_size == 1 or variance <= max_variance * mean_inverse_size:
        return mean, STRONGEST_PRIOR
    strength = (max_variance - variance) / (variance - max_variance * mean_inverse_size)
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace `text` with the `METRIC_COLUMNS`, all computed per row without a shuffle.

    To find repeated n-grams, each n-gram's hash and start index are packed into one long. Sorting those is
    cheap, and leaves only a few candidates whose words need an exact comparison.
    """
    passthrough_columns = [column for column in texts.columns if column != "text"]
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    starts = col("starts")

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def find_duplicates(sorted_col: str, key_fn: Callable[[Column], Column]) -> Column:
        return F.filter(
            sorted_col,
            lambda x, i: key_fn(x).isin(
                key_fn(get(sorted_col, i - 1)), key_fn(get(sorted_col, i + 1))
            ),
        )

    ngram_starts = when(
        size(words) > WINDOW_WORDS, sequence(lit(0), size(words) - WINDOW_WORDS)
    )
    packed = transform(
        ngram_starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        find_duplicates("packed", lambda x: shiftright(x, 32)), decode_ngram
    )
    duplicates = find_duplicates("suspects", lambda candidate: candidate["phrase"])
    span_lengths = transform(
        starts, lambda start, i: least(lit(WINDOW_WORDS), get(starts, i + 1) - start)
    )
    return (
        texts.withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("packed", sort_array(packed))
        .withColumn("suspects", sort_array(candidates))
        .withColumn("starts", sort_array(duplicates["start"]))
        .select(
            *passthrough_columns,
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            (size(lines) - size(array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            zeroifnull(aggregate(span_lengths, lit(0), lambda acc, x: acc + x))
            .cast("long")
            .alias("n_repeat_words"),
        )
    )
