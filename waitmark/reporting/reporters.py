"""Exact distinct counts of reporting hospitals for any slice of the fact table, using precomputed, mergeable bitmaps.

Distinct counts are not additive, so each new slice would need another fact table scan. Instead, the set of hospitals
reporting on each procedure in each period is stored once as bitmaps, and a slice is the union of the relevant ones.

Each bit represents a hospital's position within its province and urban/rural setting rather than its id. Bitmaps are
therefore dense however sparse the 64-bit ids are, and each is specific to one province and setting. A bitmap covers
one `bucket` of 32,768 positions, so a large province is spread across many rows and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    inline,
    lit,
    struct,
    zeroifnull,
)

from waitmark.functions.measures import percentage
from waitmark.operators.order_statistics import with_position
from waitmark.operators.skew import broadcast_if_small
from waitmark.reporting.dashboard import (
    FINEST_GRAIN,
    GROUPING_SETS,
    filter_selection_column,
)
from waitmark.schema import HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.storage import build_if_absent, get_derived_path, read_table

BUCKET_KEY = ["province_code", "urban_rural", "bucket"]
BITMAP_SCHEMA = "province_code string, urban_rural string, bucket bigint, procedure_id bigint, period_id bigint, bitmap binary"


def exact_reporting_hospitals(
    spark: SparkSession, warehouse: str, *, index: str | None = None
) -> DataFrame:
    """Count reporting hospitals per province for every combination of the dashboard's year and category filters."""
    bucket_cols = BUCKET_KEY[1:]
    return (
        load_reporter_bitmaps(spark, warehouse, index)
        .groupingSets(
            [[*grouping_set, *bucket_cols] for grouping_set in GROUPING_SETS],
            *FINEST_GRAIN,
            *bucket_cols,
        )
        .agg(
            filter_selection_column().alias("choice"),
            bitmap_count(bitmap_or_agg("bitmap")).alias("hospitals"),
        )
        .groupBy("province_code", "choice")
        .agg(F.sum("hospitals").alias("reporting_hospitals"))
        .select("province_code", "choice.*", "reporting_hospitals")
    )


def reporter_turnover(
    spark: SparkSession, warehouse: str, *, index: str | None = None
) -> DataFrame:
    """Count the hospitals that continued, started or stopped reporting, for each province and year with reports.

    An average wait can shift just because the set of reporting hospitals changed, and this shows where it might have.
    Each year is compared with the previous fiscal year, so after a year without reports all hospitals count as new.
    """
    by_year = load_reporter_bitmaps(spark, warehouse, index).groupBy(
        *BUCKET_KEY, "fiscal_year"
    )
    # Each year's bitmap feeds its own year ("now"), the following year ("before") and both years' unions ("either").
    offset_roles = [(0, "now"), (0, "either"), (1, "before"), (1, "either")]
    offset_roles = array(
        *(
            struct(lit(offset).alias("later"), lit(role).alias("role"))
            for offset, role in offset_roles
        )
    )
    bitmaps = (
        by_year.agg(bitmap_or_agg("bitmap").alias("bitmap"))
        .select("*", inline(offset_roles))
        .withColumn("fiscal_year", col("fiscal_year") + col("later"))
    )
    current_count = col("now")
    previous_count = zeroifnull("before")
    union_count = col("either")
    return (
        count_reporters(bitmaps, ["province_code", "fiscal_year", "role"])
        .groupBy("province_code", "fiscal_year")
        .pivot("role", ["now", "before", "either"])
        .sum("reporting_hospitals")
        .filter(current_count.isNotNull())
        .select(
            "province_code",
            "fiscal_year",
            current_count.alias("reporting_hospitals"),
            (current_count + previous_count - union_count).alias("continuing"),
            (union_count - previous_count).alias("started"),
            (union_count - current_count).alias("stopped"),
            percentage(
                current_count + previous_count - union_count, previous_count, 1
            ).alias("retention_pct"),
        )
    )


def count_reporters(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The exact number of `reporting_hospitals` for each group of some rows of `reporter_bitmaps`."""
    return (
        bitmaps.groupBy(*dict.fromkeys([*group_cols, *BUCKET_KEY]))
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("hospitals"))
        .groupBy(*group_cols)
        .agg(F.sum("hospitals").alias("reporting_hospitals"))
    )


def load_reporter_bitmaps(
    spark: SparkSession, warehouse: str, index: str | None = None
) -> DataFrame:
    """Load the bitmaps joined to the procedure and period dimensions, building them in `index` first if missing.

    Stored bitmaps are tied to one version of the fact and hospital tables, and are rebuilt when either changes.
    """
    source_paths = [f"{warehouse}/{table.name}.parquet" for table in (WAITS, HOSPITALS)]
    folder = get_derived_path(spark, "reporters", source_paths, index)
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    build_if_absent(
        spark,
        folder,
        lambda staging_path: _build_bitmaps(waits, hospitals).write.parquet(
            f"{staging_path}/bitmaps.parquet"
        ),
    )

    bitmaps = spark.read.schema(BITMAP_SCHEMA).parquet(f"{folder}/bitmaps.parquet")
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    return bitmaps.join(broadcast_if_small(procedures), "procedure_id").join(
        broadcast_if_small(periods), "period_id"
    )


def _build_bitmaps(waits: DataFrame, hospitals: DataFrame) -> DataFrame:
    partition_cols = BUCKET_KEY[:2]
    group_cols = [*BUCKET_KEY, "procedure_id", "period_id"]
    hospital_positions = with_position(
        hospitals.select("hospital_id", *partition_cols),
        partition_cols,
        ["hospital_id"],
    )
    return (
        waits.select("hospital_id", "procedure_id", "period_id")
        .distinct()
        .join(hospital_positions, "hospital_id")
        .withColumn("bucket", bitmap_bucket_number("position"))
        # A bitmap takes 4 kB however few bits are set, so repartition first to avoid shuffling partial bitmaps.
        .repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(bitmap_construct_agg(bitmap_bit_position("position")).alias("bitmap"))
    )
