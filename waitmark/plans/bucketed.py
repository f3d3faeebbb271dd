"""Co-bucketed copies of the two fact tables, so that waits and financials join without a shuffle.

Both are bucketed and sorted by hospital, period and `share`, a salt column. Most hospital years use only salt 0. One
with too many records for a bucket is split across several salts, which hash to different buckets, and its financial
row is replicated for each. Salt 0 is never empty, so it represents the hospital year wherever that must count once.

The copy is tied to one version of the fact tables. It is reused until either table changes, and is then rebuilt.
"""

from __future__ import annotations

import uuid
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from waitmark.analyses.finance import HOSPITAL_YEAR_KEY, rank_spend_per_patient
from waitmark.functions.measures import wait_total_aggs
from waitmark.operators.skew import broadcast_if_small, estimated_bytes
from waitmark.reporting.catalog import create_namespace, drop_external_tables, quoted
from waitmark.reporting.views import build_province_year_summary_sql
from waitmark.schema import FACTS, FINANCIALS, HOSPITALS, PERIODS, WAITS
from waitmark.sources.storage import (
    Location,
    build_if_absent,
    get_derived_path,
    materialize,
    read_table,
)

BUCKETED_TABLE_NAMES = {FINANCIALS: "bucketed_financials", WAITS: "bucketed_wait_times"}
BUCKET_KEY = [*HOSPITAL_YEAR_KEY, "share"]

# Default target size of a bucket of wait facts. One task sorts and joins a whole bucket, whose rows are over
# ten times larger in memory. The maximum bucket count is Spark's limit.
BUCKET_BYTES = 12 * 1024 * 1024
FEWEST_BUCKETS, MOST_BUCKETS = 16, 100_000

# Each salt of a hospital year holds at most roughly 1 / SALTS_PER_BUCKET of an average bucket.
SALTS_PER_BUCKET = 16

# Skewed hospital years are detected from a sample sized to contain this many records per full salt.
SAMPLES_PER_SALT = 400


def write_bucketed(
    spark: SparkSession,
    warehouse: str,
    *,
    index: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the co-bucketed fact tables unless `index` already has them, and return each table's bucket statistics.

    The tables are registered in `namespace`, where SQL clients can join them `USING (hospital_id, period_id, share)`.
    """

    def get_bucket_stats(name: str, df: DataFrame) -> DataFrame:
        salted_key = when(col("share") > 0, struct(*HOSPITAL_YEAR_KEY))
        bucket_sizes_df = df.groupBy("_metadata.file_name").count()
        totals_df = df.agg(
            count("*").alias("row_count"),
            count_distinct(salted_key).alias("split_hospital_years"),
        )
        skew_df = bucket_sizes_df.agg(
            struct(
                count("*").alias("buckets"), F.max("count").alias("largest_bucket_rows")
            )
        )
        stats_df = totals_df.select(
            lit(name).alias("table_name"), "*", skew_df.scalar().alias("spread")
        )
        return stats_df.select("table_name", *totals_df.columns, "spread.*")

    bucketed_dfs = load_bucketed_facts(spark, warehouse, index, namespace, buckets)
    return reduce(
        DataFrame.union,
        map(get_bucket_stats, BUCKETED_TABLE_NAMES.values(), bucketed_dfs),
    )


def bucketed_province_year_summary(
    spark: SparkSession,
    warehouse: str,
    *,
    finances_once: bool = False,
    index: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compute `vw_province_year_summary` from the bucketed fact tables, building them first if needed."""
    financials, waits = load_bucketed_facts(spark, warehouse, index, buckets=buckets)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    query = build_province_year_summary_sql(finances_once=finances_once, in_shares=True)
    return spark.sql(
        query,
        fact_wait_times=waits,
        fact_financials=financials,
        dim_hospitals=hospitals,
        dim_periods=periods,
    )


def bucketed_spend_per_patient(
    spark: SparkSession,
    warehouse: str,
    *,
    top: int = 50,
    index: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compute `spend_per_patient` from the bucketed fact tables, building them first if needed."""
    financials, waits = load_bucketed_facts(spark, warehouse, index, buckets=buckets)
    joined_df = financials.join(
        waits.groupBy(*BUCKET_KEY).agg(*wait_total_aggs()), BUCKET_KEY, "left"
    )
    return rank_spend_per_patient(joined_df, warehouse, top)


def load_bucketed_facts(
    spark: SparkSession,
    warehouse: str,
    index: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> list[DataFrame]:
    """Return the bucketed financials and waits, registered in a namespace because bucketing needs catalog metadata."""
    paths = [f"{warehouse}/{table.name}.parquet" for table in FACTS]
    waits, financials = (read_table(spark, warehouse, table) for table in FACTS)
    buckets = buckets or min(
        max(ceil(estimated_bytes(waits) / BUCKET_BYTES), FEWEST_BUCKETS), MOST_BUCKETS
    )
    output_dir = get_derived_path(spark, f"buckets_{buckets}", paths, index)
    # The default namespace is derived from the output path, so its tables never need repointing to another copy.
    if namespace:
        drop_external_tables(
            spark, [f"{namespace}.{name}" for name in BUCKETED_TABLE_NAMES.values()]
        )
    namespace = (
        namespace
        or f"buckets_{uuid.uuid5(uuid.NAMESPACE_URL, Location(spark, output_dir).uri()).hex}"
    )
    create_namespace(spark, namespace)

    def write_tables(staging_dir: str) -> None:
        for (table, name), df in zip(
            BUCKETED_TABLE_NAMES.items(), _salt_facts(financials, waits, buckets)
        ):
            # Spark uses the same hash for partitioning and bucketing, so each bucket is written as one file.
            partitioned_df = df.repartition(buckets, *BUCKET_KEY)
            staging_table = f"{namespace}.draft_{uuid.uuid4().hex}"
            writer = (
                partitioned_df.select(*table.columns, "share")
                .write.bucketBy(buckets, BUCKET_KEY)
                .sortBy(BUCKET_KEY)
            )
            writer.saveAsTable(
                staging_table, "parquet", path=f"{staging_dir}/{name}.parquet"
            )
            drop_external_tables(spark, [staging_table])

    build_if_absent(spark, output_dir, write_tables)
    key_sql = ", ".join(BUCKET_KEY)
    for table, name in BUCKETED_TABLE_NAMES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({table.schema}, share int) USING parquet "
            f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {buckets} BUCKETS "
            f"LOCATION {quoted(Location(spark, f'{output_dir}/{name}.parquet').absolute())}"
        )
    return [
        spark.table(f"{namespace}.{name}") for name in BUCKETED_TABLE_NAMES.values()
    ]


def _salt_facts(
    financials: DataFrame, waits: DataFrame, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Add the `share` salt to both tables. At most `SALTS_PER_BUCKET` hospital years per bucket need multiple salts."""
    rows_per_salt = max(1, ceil(waits.count() / buckets / SALTS_PER_BUCKET))
    candidates_df = waits
    if rows_per_salt > SAMPLES_PER_SALT:
        sample_df = waits.select(HOSPITAL_YEAR_KEY).sample(
            SAMPLES_PER_SALT / rows_per_salt, seed=0
        )
        frequent_keys_df = materialize(
            sample_df.groupBy(HOSPITAL_YEAR_KEY)
            .count()
            .filter(col("count") > SAMPLES_PER_SALT / 2)
        )
        candidates_df = waits.join(
            broadcast_if_small(frequent_keys_df), HOSPITAL_YEAR_KEY, "left_semi"
        )
    hot_keys_df = materialize(
        candidates_df.groupBy(*HOSPITAL_YEAR_KEY)
        .agg(
            F.ceil(count("*") / rows_per_salt).cast("int").alias("shares"),
            F.min("record_id").alias("first_record"),
        )
        .filter(col("shares") > 1)
    )
    financials, waits = (
        df.join(broadcast_if_small(hot_keys_df), HOSPITAL_YEAR_KEY, "left")
        for df in (financials, waits)
    )
    num_salts = coalesce("shares", lit(1))
    salt = pmod(
        F.hash("record_id").cast("long") - F.hash("first_record"), num_salts
    ).cast("int")
    return financials.withColumn(
        "share", explode(sequence(lit(0), num_salts - 1))
    ), waits.withColumn("share", salt)
