from __future__ import annotations

import pytest

import corpus_pipeline
from clicksieve.llm.corpus import read_documents, read_labels, store
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.llm.test_packing import validate_and_count_sequence_tokens


def test_each_stage_returns_subset_of_its_input(spark, samples):
    data_dir = str(samples / "sf0.01")
    documents_df = read_documents(spark, data_dir)
    rows_by_stage = {}
    edge_cases_df = make_corpus(
        spark,
        [*EDGE_CASE_TEXTS, "a", "nameless"],
        [*range(-len(EDGE_CASE_TEXTS), 0), -5, None],
    )
    documents_df = with_conflicting_columns(
        documents_df.unionByName(edge_cases_df, allowMissingColumns=True)
    )
    rows, expected_dtypes = set(documents_df.collect()), documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = store(stage(spark, documents_df, data_dir))
        rows_by_stage[name] = documents_df.collect()
        assert (
            documents_df.dtypes == expected_dtypes and set(rows_by_stage[name]) < rows
        )
        rows = set(rows_by_stage[name])

    retained_ids = {row["doc_id"] for row in rows_by_stage["toxicity"]}
    misclassified = [
        row
        for row in read_labels(spark, data_dir).collect()
        if row["toxic"] == (row["doc_id"] in retained_ids)
    ]
    assert len(misclassified) < 20 and all(row["toxic"] for row in misclassified)
    assert len({row["text"] for row in rows_by_stage["exact_dedup"]}) == len(
        rows_by_stage["exact_dedup"]
    )
    assert (
        len(rows_by_stage["mixing"])
        == len(rows)
        == pytest.approx(0.6 * len(rows_by_stage["near_dedup"]), rel=0.1)
    )

    pieces = corpus_pipeline.pack_sequences(spark, documents_df, data_dir).collect()
    validate_and_count_sequence_tokens(pieces, 4096)
    assert {piece["doc_id"] for piece in pieces} == {row["doc_id"] for row in rows}


def test_empty_tables_produce_empty_output(spark, samples, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{samples}/sf0.001/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
