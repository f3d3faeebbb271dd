"""End-to-end tests of the corpus pipeline, plus edge-case and empty input tests for each stage."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.test_packing import assert_packing_matches_reference, reference_pieces
from waitmark.cli import discover_jobs, main

CLEAN_TEXTS = [
    corpus.generate_prose(seed, 1_500 if seed < 3 else 200, 200) for seed in range(60)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of clean documents followed by documents that each of the three filters must drop."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rejected_texts = [
        None,
        "too short",
        "spam and eggs " * 40,
        corpus.generate_prose(0, 200, 5_000, "junk"),
        CLEAN_TEXTS[5],
        CLEAN_TEXTS[0] + " w1",
    ]
    corpus.with_conflicting_columns(
        corpus.documents(spark, CLEAN_TEXTS + rejected_texts)
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in range(40)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_packs_exactly_the_clean_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    actual = collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert_same_rows(
        actual, reference_pieces(range(len(CLEAN_TEXTS)), CLEAN_TEXTS, 2048)
    )
    assert_packing_matches_reference(
        collect_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 50, 50, 53]),
        ("quality_classifier", [None, 50, 50, 53]),
        ("near_dedup", [None, 50, 51, 53]),
        ("packing", [None, 50, 50, 51, 52, 53]),
    ],
)
def test_stage_handles_edge_case_and_empty_input(spark, folder, name, kept):
    rows = [
        (None, CLEAN_TEXTS[7], None, None),
        *[(50, CLEAN_TEXTS[8], "en", "a")] * 2,
        (51, None, None, None),
        (52, "", "en", None),
    ]
    rows.append((53, corpus.generate_prose(1, 50_000, 100_000), "en", "a"))
    docs_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, corpus.DOCUMENT_SCHEMA)
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, folder)
    assert_same_rows(
        [(row.doc_id,) for row in result_df.collect() if row.piece in ("extra", 0)],
        zip(kept),
    )
    assert name == "packing" or result_df.columns == docs_df.columns
    assert stage(spark, corpus.documents(spark, []), folder).collect() == []


def test_every_operator_has_a_cli_job(spark, folder, tmp_path):
    assert len({job.__module__ for job in discover_jobs(["llm"]).values()}) == 13
    main(
        [
            "quality_verdicts",
            folder,
            "--max-failure-rate",
            "0",
            "--output",
            str(tmp_path),
        ],
        packages=["llm"],
    )
    assert set(
        collect_rows(spark.read.parquet(f"{tmp_path}/quality_verdicts.parquet"), "kept")
    ) == {(False,)}
