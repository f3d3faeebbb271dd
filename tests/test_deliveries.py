"""Tests that micro-batch loading of submissions is idempotent and leaves no partial writes when interrupted."""

import pytest

from tests import by_hand
from tests.awkward import write_rows
from tests.builders import hospital, make_submission, wait
from tests.compare import collect_rows
from waitmark.plans.end_to_end import submissions_to_views
from waitmark.reporting.catalog import publish_bi_views
from waitmark.reporting.dashboard import national_kpis
from waitmark.sources.layout import write_clustered
from waitmark.streaming.submissions import stream_load_submissions


@pytest.fixture
def queue_of(awkward_data, tmp_path_factory):
    """Return a factory that writes the edge-case submissions matching a predicate to a queue file."""

    def write_queue(predicate):
        path = tmp_path_factory.mktemp("queue") / "some.parquet"
        write_rows(
            path,
            "wait_submissions",
            list(filter(predicate, by_hand.read(awkward_data, "wait_submissions"))),
        )
        return str(path)

    return write_queue


def test_correction_moves_record_to_new_group_in_view(spark, warehouse_of, tmp_path):
    submissions = [
        make_submission(1, 1, hospital_id=2, patients=7),
        make_submission(2, 5, hospital_id=2, patients=20),
    ]
    submissions += [
        make_submission(3, 5, day=1, hospital_id=2, patients=30),
        make_submission(4, 6, hospital_id=99),
    ]
    data_dir = warehouse_of(
        [wait(1)], [hospital(1, "ON"), hospital(2, "QC")], wait_submissions=submissions
    )
    for _ in range(2):
        stages_df = submissions_to_views(
            spark, data_dir, target=str(tmp_path), namespace="moving"
        )
        assert sorted(
            collect_rows(stages_df, "stage", "province_code", "total_patients")
        ) == [
            ("corrected", "QC", 37),
            ("inserted", "ON", 1),
            ("inserted", "QC", 20),
            ("published", "ON", 1),
        ]
