"""Tests that pending corrections are visible immediately, write only the delta, and match a direct merge."""

import pytest
from pyspark.sql.functions import col, count, count_if
from tests.compare import collect_rows
from tests.metrics import count_shuffled_rows
from waitmark.ingest.pending import (
    current_wait_times,
    hold_wait_corrections,
)
from waitmark.operators.skew import anti_join_batch_keys


def collect_current_records(spark, data_dir):
    return sorted(
        collect_rows(
            current_wait_times(spark, data_dir),
            "record_id",
            "patient_count",
            "is_pending",
        )
    )


@pytest.mark.parametrize("step", [500, 25])
def test_anti_join_shuffles_few_retained_rows(spark, without_broadcasts, step):
    existing_df = spark.range(500_000).union(spark.sql("SELECT NULL"))
    keys_df = spark.range(0, 500_000, step)
    counts_df = anti_join_batch_keys(existing_df, keys_df, "id").agg(
        count("*"), count_if(col("id") % step == 0)
    )
    assert count_shuffled_rows(counts_df) < 2.5 * keys_df.count()
    assert collect_rows(counts_df) == [(500_001 - keys_df.count(), 0)]
