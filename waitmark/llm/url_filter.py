"""Classify URLs with a curated allow/block list, falling back to mined association rules.

FP-growth mines combinations of URL tokens that predict a label. Rules with enough confidence and support
go into an inverted index, which narrows each URL down to a few candidate rules. The implementation uses only
the DataFrame API, and each distinct URL is classified once regardless of how many pages share it.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from waitmark.operators.skew import skew_join
from waitmark.sources.storage import materialize

# Maps a host followed by a path prefix to its verdict.
CURATED_URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

VERDICTS = ("allow", "block")

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL, using the curated list and rules mined from the labelled pages.

    Pages are joined to labels on the document id in their URL path. Low-quality or toxic pages are `unwanted`.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rule_map = create_map(*map(lit, chain.from_iterable(CURATED_URL_RULES.items())))
    curated_rules = spark.range(1).select(explode(rule_map).alias("rule", "verdict"))

    is_unwanted = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(bool_or(is_unwanted).alias("unwanted"))
    doc_id = regexp_extract(url_parts()["path"], "/([0-9]+)", 1).try_cast("long")
    labelled_pages = skew_join(
        pages.select("page_id", "url", doc_id.alias("doc_id")),
        doc_labels,
        "doc_id",
        salt="page_id",
    )
    return classify_urls(pages, curated_rules, mine_url_rules(labelled_pages))


def url_parts() -> dict[str, Column]:
    """Return columns derived from `url`: a short hash `url_key`, the `host`, the `path` and the distinct `tokens`.

    The host follows the first `://` and is ASCII-lowercased. A token is a lowercased word from the host,
    path or query, prefixed with the name of that component.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url, "://[^/?#]*+([^?#]*)", 1)
    query = regexp_extract(url, "://[^?#]*+([^#]*)", 1)

    def tokenize(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(TOKEN_PATTERN), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    tokens = array_distinct(
        concat(
            tokenize("host:", host), tokenize("path:", path), tokenize("query:", query)
        )
    )
    return {
        "url_key": substring(sha2(url, 256), 1, 32),
        "host": host,
        "path": path,
        "tokens": tokens,
    }


def mine_url_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.002,
    min_urls: int = 20,
    min_confidence: float = 0.8,
    min_deviations: float = 4.0,
) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `confidence`, `support`) from all rows of `url` and the boolean `unwanted`.

    Each distinct URL counts once and is labelled by majority vote, with ties counted as unwanted. Null URLs
    and labels are ignored, and too few URLs give no rules. A rule's support must reach both the fraction
    `min_support` and the count `min_urls`.

    A multi-token pattern is *significant* if its fraction of unwanted URLs is at least `min_deviations` standard
    deviations from that of each parent pattern (a subset with one token fewer). A rule must be significant and
    have higher confidence than its parents. All its subsets of three or more tokens must also be significant, which
    avoids trying every combination of uninformative tokens. With `min_deviations=0`, any confidence gain counts.

    All frequent tokens of every URL are used. MLlib's FP-growth would enumerate all subsets of a long URL
    template, so pattern growth is implemented here and pruned where extensions can only yield rejected rules:
    at a pattern whose URLs all share one verdict, and at one that matches the same URLs as a parent.
    """
    majority_unwanted = 2 * count_if("unwanted") >= count("*")
    url_labels = (
        labelled_urls.select("url", "unwanted")
        .dropna()
        .groupBy("url")
        .agg(majority_unwanted.alias("unwanted"))
    )
    urls = materialize(
        url_labels.withColumns(url_parts()).select("url_key", "tokens", "unwanted")
    )
    num_urls = urls.count()
    # The epsilon stops floating-point error from rounding the support count up too far.
    min_count = max(min_urls, ceil(min_support * num_urls - 1e-6), 1)

    # A conditional pattern base has one branch per distinct list of remaining tokens (`rest`), sorted rarest first.
    url_tokens = urls.select("url_key", "unwanted", explode("tokens").alias("token"))
    frequent_tokens = materialize(
        url_tokens.groupBy("token").count().filter(col("count") >= min_count)
    )
    branches = materialize(
        skew_join(url_tokens, frequent_tokens, "token", salt="url_key")
        .groupBy("url_key", "unwanted")
        .agg(sort_array(collect_list(struct("count", "token")))["token"].alias("rest"))
        .groupBy("rest")
        .agg(
            count_if("unwanted").alias("block"),
            count_if(~col("unwanted")).alias("allow"),
        )
        .withColumns(
            {
                "prefix": array().cast("array<string>"),
                "branch": monotonically_increasing_id(),
            }
        )
    )

    verdict_sums = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    url_count = col("allow") + col("block")
    extended_prefix = sort_array(array_append("prefix", col("token")))
    levels, frontier = [], None
    while frontier is None or not branches.isEmpty():
        branch_tokens = branches.select(
            "branch", "prefix", *VERDICTS, posexplode("rest").alias("place", "token")
        )
        patterns = (
            branch_tokens.groupBy("prefix", "token")
            .agg(*verdict_sums)
            .filter(greatest(*VERDICTS) >= min_count)
            .withColumn("tokens", extended_prefix)
        )
        if frontier is None:
            patterns = patterns.withColumns(
                {f"{verdict}_to_beat": lit(0.0) for verdict in VERDICTS}
            )
            patterns = patterns.withColumn("significant", lit(True))
        else:
            # Keep a pattern only if all its parents are in the frontier and match more URLs than it does.
            parent_patterns = frontier.select(
                col("tokens").alias("fewer"),
                url_count.alias("holders"),
                *(
                    (col(verdict) / url_count).alias(f"{verdict}_to_beat")
                    for verdict in VERDICTS
                ),
            )
            subsets = transform("tokens", lambda token: array_remove("tokens", token))
            # Null hypothesis: the pattern's URLs are sampled without replacement from its parent's (hypergeometric).
            deviation = col("block") - url_count * col("block_to_beat")
            variance = (
                url_count
                * col("block_to_beat")
                * col("allow_to_beat")
                * (1 - url_count / col("holders"))
            )
            patterns = (
                patterns.withColumn("fewer", explode(subsets))
                .join(parent_patterns, "fewer")
                .filter(col("holders") > url_count)
                .groupBy("prefix", "token", "tokens", *VERDICTS)
                .agg(
                    count("*").alias("subsets"),
                    bool_and(deviation**2 >= min_deviations**2 * variance).alias(
                        "significant"
                    ),
                    *(
                        F.max(f"{verdict}_to_beat").alias(f"{verdict}_to_beat")
                        for verdict in VERDICTS
                    ),
                )
                .filter(col("subsets") == size("tokens"))
                .drop("subsets")
            )
        levels.append(materialize(patterns))
        frontier = levels[-1].filter(
            (least(*VERDICTS) > 0) & (col("significant") | (size("tokens") < 3))
        )

        # Keep the tokens that extend a branch's prefix to a frontier pattern, and project each onto its suffix.
        suffix = F.slice("rest", col("place") + 2, size("rest"))
        branches = materialize(
            skew_join(
                branch_tokens,
                frontier.select("token", "prefix"),
                ["token", "prefix"],
                "left_semi",
                salt="branch",
            )
            .groupBy("branch", "prefix", *VERDICTS)
            .agg(
                sort_array(collect_list(struct("place", "token")))["token"].alias(
                    "rest"
                )
            )
            .select("*", posexplode("rest").alias("place", "token"))
            .filter(col("place") < size("rest") - 1)
            .select(extended_prefix.alias("prefix"), suffix.alias("rest"), *VERDICTS)
            .groupBy("prefix", "rest")
            .agg(*verdict_sums)
            .withColumn("branch", monotonically_increasing_id())
        )

    confidence = col("agreeing") / col("holders")
    parent_confidence = when(col("verdict") == "block", col("block_to_beat")).otherwise(
        col("allow_to_beat")
    )
    return materialize(
        reduce(lambda acc, df: acc.unionByName(df), levels)
        .filter(col("significant"))
        .withColumn("holders", url_count)
        .unpivot(
            ["tokens", "holders", "allow_to_beat", "block_to_beat"],
            VERDICTS,
            "verdict",
            "agreeing",
        )
        .filter(
            (col("agreeing") >= min_count)
            & (confidence >= min_confidence)
            & (confidence > parent_confidence)
        )
        .select(
            "tokens",
            "verdict",
            confidence.alias("confidence"),
            (col("agreeing") / num_urls).alias("support"),
        )
    )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Assign a verdict, `allow` or `block`, to each row of `page_id` and `url`.

    A `rule` in `curated_rules` matches URLs on its host or any subdomain whose path starts with its path prefix.
    Precedence goes to the longest rule, then the longest host, then `block`. If none matches, `mined_rules`
    apply, ranked by confidence, then support, then `block`. A URL that matches no rule is allowed.

    Returns `page_id`, `host`, `path`, the curated `rule`, `verdict`, and the `mined_tokens` and
    `mined_confidence` of the best mined rule. A URL that is null or has no `://` has an empty host and
    path. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    urls = materialize(
        pages.select(coalesce("url", lit("")).alias("url"))
        .distinct()
        .withColumns(url_parts())
    )

    # Join each host on its domain suffixes, up to the maximum number of domain labels in the curated list.
    rule_host = substring_index("rule", "/", 1)
    curated_rule = struct(
        length("rule").alias("size"),
        length(rule_host).alias("host_size"),
        "verdict",
        "rule",
        substr("rule", length(rule_host) + 1).alias("prefix"),
    )
    domain_rules = materialize(
        curated_rules.dropna(subset=["rule", "verdict"]).select(
            translate(rule_host, ascii_uppercase, ascii_lowercase).alias("domain"),
            curated_rule.alias("listed"),
        )
    )
    depths = sequence(
        lit(1),
        lit(domain_rules.agg(F.max(size(split("domain", "[.]")))).first()[0] or 1),
    )
    domain_suffixes = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    url_domains = urls.select(
        "url_key", "path", explode(array_distinct(domain_suffixes)).alias("domain")
    )
    curated_matches = (
        skew_join(url_domains, domain_rules, "domain", salt="url_key")
        .filter(col("path").startswith(col("listed.prefix")))
        .select("url_key", "listed")
    )

    # The inverted index contains every rule token, but posts each rule only under its token used by the fewest rules.
    # A token that appears in most URLs therefore yields few candidates.
    mined_rule = struct("confidence", "support", "verdict", "tokens")
    postings = mined_rules.select(
        mined_rule.alias("rule"), explode("tokens").alias("token")
    )
    is_rarest = (
        row_number().over(Window.partitionBy("rule").orderBy("count", "token")) == 1
    )
    inverted_index = materialize(
        postings.join(postings.groupBy("token").count(), "token")
        .withColumn("filed", when(is_rarest, col("rule")))
        .groupBy("token")
        .agg(collect_list("filed").alias("rules"))
    )
    matching_rules = F.filter(
        "candidates", lambda rule: size(array_except(rule["tokens"], "held")) == 0
    )
    mined_matches = (
        skew_join(
            urls.select("url_key", explode("tokens").alias("token")),
            inverted_index,
            "token",
            salt="url_key",
        )
        .groupBy("url_key")
        .agg(
            collect_list("token").alias("held"),
            flatten(collect_list("rules")).alias("candidates"),
        )
        .select("url_key", array_max(matching_rules).alias("mined"))
    )

    best_matches = (
        curated_matches.unionByName(mined_matches, allowMissingColumns=True)
        .groupBy("url_key")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )
    keyed_pages = (
        pages.select("page_id", "url")
        .withColumns(url_parts())
        .select("page_id", "url_key", "host", "path")
    )
    return skew_join(
        keyed_pages, best_matches, "url_key", "left", salt="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit("allow")).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_tokens"),
        col("mined.confidence").alias("mined_confidence"),
    )
