"""Substring and fuzzy search on hospital names, backed by a trigram index.

The index has one row per hospital and distinct trigram of its lowercased name, sorted by trigram so that a search
reads only the entries for its query. The n-grams starting at a name's last two characters are shorter than three,
so every occurrence of a one- or two-character query is a prefix of some n-gram.

An index is tied to one version of the hospitals table. A stale index is never picked up, so results stay correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    size,
    substr,
    transform,
)

from waitmark.operators.key_filters import GROUP_ROWS
from waitmark.operators.skew import prefilter_by_batch_keys
from waitmark.reporting.views import HOSPITAL_PERFORMANCE_CARD
from waitmark.schema import HOSPITALS
from waitmark.sources.lookups import scan_waits_for_hospitals
from waitmark.sources.storage import (
    Location,
    build_if_absent,
    get_derived_path,
    materialize,
    read_table,
)

# `size` is the number of distinct full-length trigrams in the hospital's name.
TRIGRAM_SCHEMA = "trigram string, hospital_id bigint, size int"
COUNT_SCHEMA = "trigram string, count bigint"

# A search looks up only the query's rarest trigrams. Names containing all of them are then verified against the query.
NUM_RAREST_TRIGRAMS = 3

CARD_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "province_code",
    "bed_count",
    "total_patients_10yr",
    "avg_p90_wait_days",
    "avg_benchmark_pct",
    "performance_grade",
)


def index_hospital_names(
    spark: SparkSession, warehouse: str, *, index: str | None = None
) -> DataFrame:
    """Build the trigram index of hospital names if missing from `index`, and return the hospital count per trigram."""

    def build_index(staging_path: str) -> None:
        (
            read_table(spark, warehouse, HOSPITALS)
            .select("hospital_id", lower("hospital_name").alias("name"))
            .select("hospital_id", _extract_ngrams(col("name")).alias("runs"))
            .withColumn("size", size(_filter_full_trigrams(col("runs"))))
            .select(explode("runs").alias("trigram"), "hospital_id", "size")
            .orderBy("trigram", "hospital_id")
            .write.option("parquet.block.row.count.limit", GROUP_ROWS)
            .parquet(f"{staging_path}/name_trigrams.parquet")
        )
        index_df = spark.read.schema(TRIGRAM_SCHEMA).parquet(
            f"{staging_path}/name_trigrams.parquet"
        )
        index_df.groupBy("trigram").count().orderBy("trigram").write.parquet(
            f"{staging_path}/trigram_counts.parquet"
        )

    build_if_absent(
        spark, folder := _index_folder(spark, warehouse, index), build_index
    )
    counts_df = spark.read.schema(COUNT_SCHEMA).parquet(
        f"{folder}/trigram_counts.parquet"
    )
    return counts_df.withColumnRenamed("count", "hospitals")


def search_hospitals_indexed(
    spark: SparkSession,
    warehouse: str,
    *,
    text: str = "HÔPITAL",
    index: str | None = None,
) -> DataFrame:
    """Run the same search as `search_hospitals`, building the trigram index first if it is missing."""
    index_hospital_names(spark, warehouse, index=index)
    return find_matching_cards(spark, warehouse, text, index)


def similar_hospital_names(
    spark: SparkSession,
    warehouse: str,
    *,
    text: str = "Hopital Generale",
    top: int = 20,
    index: str | None = None,
) -> DataFrame:
    """Return the `top` hospitals whose names best match `text`, tolerating misspellings and missing accents.

    `similarity` is the Jaccard similarity of the two trigram sets. Ties are broken by lowest id, and
    a query shorter than three characters matches nothing.
    """
    index_hospital_names(spark, warehouse, index=index)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    folder = _index_folder(spark, warehouse, index)
    index_df = spark.read.schema(TRIGRAM_SCHEMA).parquet(
        f"{folder}/name_trigrams.parquet"
    )
    _, trigrams = _tokenize_query(spark, text)
    intersection_size = count("*")
    top_matches = materialize(
        index_df.filter(col("trigram").isin(trigrams))
        .groupBy("hospital_id")
        .agg(
            (
                intersection_size / (F.max("size") + len(trigrams) - intersection_size)
            ).alias("similarity")
        )
        .orderBy(desc("similarity"), "hospital_id")
        .limit(top)
    )
    return (
        prefilter_by_batch_keys(hospitals, top_matches, "hospital_id")
        .join(top_matches, "hospital_id")
        .select("hospital_id", "hospital_name", "province_code", "city", "similarity")
        .orderBy(desc("similarity"), "hospital_id")
    )


def find_matching_cards(
    spark: SparkSession, warehouse: str, text: str, index: str | None
) -> DataFrame:
    """Return the performance cards of hospitals whose name contains `text`, aggregating only their records."""
    hospitals = read_table(spark, warehouse, HOSPITALS)
    folder = _index_folder(spark, warehouse, index)
    if text and Location(spark, folder).exists():
        hospitals = prefilter_by_batch_keys(
            hospitals,
            materialize(find_name_candidates(spark, folder, text)),
            "hospital_id",
        )
    matches = materialize(
        hospitals.filter(lower("hospital_name").contains(lower(lit(text))))
    )
    waits = scan_waits_for_hospitals(matches, warehouse)
    return spark.sql(
        HOSPITAL_PERFORMANCE_CARD, fact_wait_times=waits, dim_hospitals=matches
    ).select(*CARD_COLUMNS)


def find_name_candidates(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Return the ids of all hospitals whose name contains the non-empty `text`, possibly with false positives."""
    index_df = spark.read.schema(TRIGRAM_SCHEMA).parquet(
        f"{folder}/name_trigrams.parquet"
    )
    counts_df = spark.read.schema(COUNT_SCHEMA).parquet(
        f"{folder}/trigram_counts.parquet"
    )
    (lower_text, trigrams), trigram_col = _tokenize_query(spark, text), col("trigram")
    if not trigrams:
        return (
            index_df.filter(trigram_col.startswith(lower_text))
            .select("hospital_id")
            .distinct()
        )
    frequencies = dict(counts_df.filter(trigram_col.isin(trigrams)).collect())
    rarest_trigrams = sorted(trigrams, key=lambda trigram: frequencies.get(trigram, 0))[
        :NUM_RAREST_TRIGRAMS
    ]
    match_counts = (
        index_df.filter(trigram_col.isin(rarest_trigrams))
        .groupBy("hospital_id")
        .count()
    )
    return match_counts.filter(col("count") == len(rarest_trigrams)).select(
        "hospital_id"
    )


def _index_folder(spark: SparkSession, warehouse: str, index: str | None) -> str:
    return get_derived_path(
        spark, "hospital_names", [f"{warehouse}/dim_hospitals.parquet"], index
    )


def _tokenize_query(spark: SparkSession, text: str) -> tuple[str, list[str]]:
    """Return the lowercased text and its full-length trigrams, computed in Spark for consistency with the index."""
    lower_text = lower(lit(text))
    return tuple(
        spark.range(1, numPartitions=1)
        .select(lower_text, _filter_full_trigrams(_extract_ngrams(lower_text)))
        .first()
    )


def _extract_ngrams(text: Column) -> Column:
    start_positions = sequence(lit(1), greatest(length(text), lit(1)))
    return array_distinct(
        transform(start_positions, lambda start: substr(text, start, lit(3)))
    )


def _filter_full_trigrams(ngrams: Column) -> Column:
    return F.filter(ngrams, lambda ngram: length(ngram) == 3)
