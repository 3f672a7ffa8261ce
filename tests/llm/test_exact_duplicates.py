from __future__ import annotations

from hashlib import sha256

from pyspark.sql.functions import left, lit

from clicksieve.llm import jobs, jobs_sql
from clicksieve.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_no_python_udfs,
    collect_by_id,
    make_corpus,
    with_conflicting_columns,
)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = ["ab", "a b", "a\tb", "A b", "a\u00a0b", None, "", " \r\n\x0b\x0c"]
    groups = find_exact_duplicate_groups(
        with_conflicting_columns(make_corpus(spark, texts))
    )
    assert_no_python_udfs(groups)
    actual = collect_by_id(groups, "keep_id", "group_size", "kept", "text_sha256")
    assert [actual[doc_id][:2] for doc_id in range(8)] == [(1, 3)] * 3 + [
        (3, 1),
        (4, 1),
    ] + [(7, 3)] * 3
    assert {doc_id for doc_id, row in actual.items() if row[2]} == {1, 3, 4, 7}
    assert (actual[2][3], actual[5][3]) == (
        sha256(b"ab").hexdigest(),
        sha256(b"").hexdigest(),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    documents = make_corpus(
        spark, ["one text"] * 200 + ["a nother", "another", "a third text"]
    )
    groups = find_exact_duplicate_groups(
        documents, content_hash=lambda digest: left(digest, lit(0))
    )
    expected = dict.fromkeys(range(200), (0, 200)) | {
        200: (200, 2),
        201: (200, 2),
        202: (202, 1),
    }
    assert collect_by_id(groups, "keep_id", "group_size") == expected


def test_deduplication_preserves_columns_and_keeps_one_row_per_id(spark):
    texts = [*EDGE_CASE_TEXTS, "x " * 70_000, "twice", "twice", "nameless"]
    documents = with_conflicting_columns(
        make_corpus(spark, texts, [*range(11), 10, None])
    )
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_by_id(deduplicated, "text") == {
        doc_id: texts[doc_id] for doc_id in (3, 4, 5, 6, 7, 9, 10)
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_sql(
        jobs.exact_duplicates(spark, str(data_dir)), data_dir, jobs_sql.EXACT_DUPLICATES
    )
