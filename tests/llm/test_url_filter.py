"""Test URL rule mining and matching against brute-force reference implementations. All URLs are synthetic."""

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm.url_filter import (
    CURATED_URL_RULES,
    classify_urls,
    mine_url_rules,
    url_verdicts,
)

LABELLED_URL_SCHEMA = "url string, unwanted boolean"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://a.net",
    "http://a.NET/",
    "http://internet/x",
]
EDGE_CASE_URLS += [
    "ftp://net/?://org/fr/",
    "https://WWW.Example.net/en/a?b#c",
    "https://example.net/EN/",
]
EDGE_CASE_URLS += [
    "http://badexample.net/en/",
    "http://É.org/fr/\n",
    "http://example.net:80/en/",
    "http://a.org#/fr/",
]
EDGE_CASE_URLS += ["http://" + "a." * 5_000 + "example.com/de/" + "b/" * 5_000]


def reference_url_parts(url):
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    return host.encode().lower().decode(), path, query


def reference_url_tokens(url):
    parts = zip(("host", "path", "query"), reference_url_parts(url))
    return {
        f"{part_name}:{word}"
        for part_name, part in parts
        for word in re.findall(r"[^\W_]+", part.lower())
    }


def reference_blocklist_match(url):
    host, path, _ = reference_url_parts(url)
    parsed_rules = {rule: rule.partition("/") for rule in CURATED_URL_RULES}
    matching_rules = [
        rule
        for rule, (domain, _, path_prefix) in parsed_rules.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def generate_labelled_urls(seed, count):
    """Generate URLs labelled unwanted only if they contain both `free` and `pills`, with 5% of the labels flipped."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["free", "news", "shop"])
        topic = rng.choice(["pills", "maps", "books"])
        examples.append(
            (
                f"https://{host}.test/{topic}?n={seed}x{i}",
                ((host, topic) == ("free", "pills")) != (i % 20 == 0),
            )
        )
    return examples


def reference_rules(examples, longest):
    """Mine rules of up to `longest` tokens by counting every token combination."""
    itemset_counts, rule_counts = Counter(), Counter()
    token_counts = Counter(
        token for url, _ in examples for token in reference_url_tokens(url)
    )
    transactions = Counter(
        (
            tuple(
                sorted(
                    token
                    for token in reference_url_tokens(url)
                    if token_counts[token] >= 20
                )
            ),
            unwanted,
        )
        for url, unwanted in examples
    )
    for (tokens, unwanted), count in transactions.items():
        for subset in (
            subset
            for size in range(1, longest + 1)
            for subset in combinations(tokens, size)
        ):
            itemset_counts[subset] += count
            rule_counts[subset, "block" if unwanted else "allow"] += count
    confidences = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= 20
    }

    @cache
    def is_significant(tokens):
        for parent in combinations(tokens, len(tokens) - 1) if len(tokens) > 1 else []:
            sample_size = itemset_counts[tokens]
            block_rate = rule_counts[parent, "block"] / itemset_counts[parent]
            stddev = (
                sample_size
                * block_rate
                * (1 - block_rate)
                * (1 - sample_size / itemset_counts[parent])
            ) ** 0.5
            if (
                abs(rule_counts[tokens, "block"] - sample_size * block_rate)
                < 4 * stddev
            ):
                return False
        return len(tokens) <= 3 or all(
            map(is_significant, combinations(tokens, len(tokens) - 1))
        )

    return [
        (
            list(tokens),
            verdict,
            confidence,
            rule_counts[tokens, verdict] / len(examples),
        )
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.8
        and all(
            confidences.get((parent, verdict), 0) < confidence
            for parent in combinations(tokens, len(tokens) - 1)
        )
        and is_significant(tokens)
    ]


@pytest.fixture
def listed(spark):
    return spark.createDataFrame(
        list(CURATED_URL_RULES.items()), "rule string, verdict string"
    )


def test_sample_page_verdicts_match_curated_rules(spark, medium_data):
    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    verdicts = url_verdicts(spark, medium_data).collect()
    assert_same_rows(
        [row[:4] for row in verdicts],
        [(page["page_id"], *reference_blocklist_match(page["url"])) for page in pages],
    )
    assert all(
        (
            row.verdict == CURATED_URL_RULES[row.rule]
            if row.rule
            else row.verdict in ("allow", "block")
        )
        for row in verdicts
    )


def test_mined_rules_match_reference_and_classify_unseen_urls(
    spark, listed, without_broadcasts
):
    examples = generate_labelled_urls(0, 900)
    expected = reference_rules(examples, longest=5)
    edge_cases = [*[examples[1]] * 500, (None, True), ("https://free.test/", None)]
    mined_rules_df = mine_url_rules(
        corpus.with_conflicting_columns(
            spark.createDataFrame(examples + edge_cases, LABELLED_URL_SCHEMA)
        )
    )
    assert_same_rows(mined_rules_df.collect(), expected)
    assert [rule[0] for rule in expected if rule[1] == "block"] == [
        ["host:free", "path:pills"]
    ]

    unseen_urls = [url for url, _ in generate_labelled_urls(1, 400)]
    classified_df = classify_urls(
        spark.createDataFrame(list(enumerate(unseen_urls)), "page_id long, url string"),
        listed,
        mined_rules_df,
    )
    for page_id, verdict, confidence in collect_rows(
        classified_df, "page_id", "verdict", "mined_confidence"
    ):
        tokens = reference_url_tokens(unseen_urls[page_id])
        assert confidence == pytest.approx(
            max(rule[2] for rule in expected if tokens.issuperset(rule[0]))
        )
        assert (verdict == "block") == tokens.issuperset(["host:free", "path:pills"])


def test_mines_all_rules_from_urls_with_many_frequent_tokens(spark, listed):
    # `red` and `big` are not predictive on their own, while each of the eleven template tokens is weakly predictive.
    rng = random.Random(0)
    template = "/".join("abcdefghij")
    examples = []
    for i in range(400):
        colour = rng.choice(["red", "blue"])
        size = rng.choice(["big", "small"])
        unwanted = (colour == "red") == (size == "big")
        examples.append(
            (
                f"https://shop.test/{template}/{colour}/{size}/{i}",
                unwanted != (i % 20 == 0),
            )
        )
        examples.append(
            (f"https://news.test/{rng.choice('abc')}/{colour}/{size}/{i}", i % 25 == 0)
        )
    mined_rules_df = mine_url_rules(
        spark.createDataFrame(examples, LABELLED_URL_SCHEMA)
    )
    assert_same_rows(mined_rules_df.collect(), reference_rules(examples, longest=14))

    unseen_pages = [
        (0, f"https://shop.test/{template}/red/big"),
        (1, f"https://shop.test/{template}/red/small"),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(unseen_pages, "page_id long, url string"),
        listed,
        mined_rules_df,
    )
    assert sorted(collect_rows(classified_df, "page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
    ]


def test_mines_only_the_injected_four_token_rule_from_random_parameters(spark):
    rng, examples = random.Random(0), []
    for _ in range(10_000):
        values = [rng.randrange(2) for _ in range(20)]
        query = "&".join(f"p{i}v{value}" for i, value in enumerate(values))
        examples.append(
            (f"https://a.test/?{query}", all(values[:4]) or rng.random() < 0.4)
        )
    mined_rules_df = mine_url_rules(
        spark.createDataFrame(examples, LABELLED_URL_SCHEMA)
    )
    assert collect_rows(mined_rules_df, "tokens", "verdict") == [
        ([f"query:p{i}v1" for i in range(4)], "block")
    ]


def test_mines_long_template_without_enumerating_subsets(spark):
    # Each token also appears alone in one URL, so any two tokens imply the template but no single token does.
    template = [f"t{i}" for i in range(40)]
    examples = [(f"https://a.test/{token}", False) for token in template]
    examples += [
        (f"https://a.test/{'/'.join(template)}/{topic}/{i}", topic == "pills")
        for topic, count in (("pills", 170), ("maps", 30))
        for i in range(count)
    ]
    mined_rules_df = mine_url_rules(
        spark.createDataFrame(examples, LABELLED_URL_SCHEMA)
    )
    assert_same_rows(mined_rules_df.collect(), reference_rules(examples, longest=3))


@pytest.mark.parametrize("urls", [[], EDGE_CASE_URLS], ids=["empty", "odd"])
def test_longest_matching_curated_rule_applies_without_labels(spark, listed, urls):
    rows = [*enumerate(urls), *enumerate(urls), *((None, url) for url in urls)]
    pages_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    classified_df = classify_urls(
        pages_df, listed, mine_url_rules(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    )
    expected = [
        (
            page_id,
            *reference_blocklist_match(url),
            CURATED_URL_RULES.get(reference_blocklist_match(url)[2], "allow"),
        )
        for page_id, url in rows
    ]
    assert_same_rows([row[:5] for row in classified_df.collect()], expected)
