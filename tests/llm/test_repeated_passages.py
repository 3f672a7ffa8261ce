from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from clicksieve.llm import jobs, jobs_sql
from clicksieve.llm.recurrence import build_occurrences
from clicksieve.llm.repeated_passages import DifferenceCover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    make_corpus,
    generate_words,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(ngrams)
    return retained_words


def assert_matches_brute_force(
    spark, texts: dict[int, str | None], window: int = 50, **options
) -> None:
    documents_df = with_conflicting_columns(
        make_corpus(spark, list(texts.values()), list(texts))
    )
    actual = collect_by_id(
        remove_repeated_passages(documents_df, window, **options),
        "text",
        "n_words",
        "n_removed",
        "removed",
    )
    assert {
        doc_id: split_words(row[0]) for doc_id, row in actual.items()
    } == brute_force_retained_words(texts, window)
    for doc_id, (text, n_words, n_removed, ranges) in actual.items():
        assert n_words == len(split_words(texts[doc_id]))
        assert (
            n_removed
            == n_words - len(split_words(text))
            == sum(end - start for start, end in ranges)
        )


def test_detects_single_repeated_window_at_every_offset_pair(spark):
    random, texts = Random(0), []
    for first_offset in range(31):
        for length in (49, 50):
            passage = generate_words(random, length)
            texts.append(generate_words(random, first_offset) + passage)
            texts += [
                generate_words(random, second_offset)
                + passage
                + generate_words(random, second_offset % 3)
                for second_offset in range(0, 31, 5)
            ]
        for second_offset in range(31):
            passage = generate_words(random, 50)
            texts += [
                generate_words(random, first_offset) + passage,
                generate_words(random, second_offset) + passage,
            ]
    texts = list(enumerate(map(" ".join, texts)))
    random.shuffle(texts)
    assert_matches_brute_force(spark, dict(texts))


def test_overlapping_repeats_with_custom_difference_cover(spark):
    random = Random(1)
    texts = {
        random.randrange(-(2**62), 2**62): " ".join(
            generate_words(random, random.randrange(90), 2)
        )
        for _ in range(120)
    }
    assert_matches_brute_force(spark, texts, 13, cover=DifferenceCover(7, (0, 1, 3)))


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    random = Random(2)
    long_doc = generate_words(random, 150_000)
    common = " ".join(generate_words(random, 60))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(["new", *long_doc[-80:]]),
        "la " * 300,
        "la " * 70,
        f"{common} {common}",
    ]
    assert_matches_brute_force(
        spark, dict(enumerate(texts + [f"{i} {common} end" for i in range(300)]))
    )


def test_preserves_whitespace_around_removed_passage(spark):
    passage = " ".join(generate_words(Random(3), 50))
    cleaned_df = remove_repeated_passages(
        make_corpus(spark, [passage, f" Title\n\n{passage}\n a\tb ", f"{passage}\n"])
    )
    expected = {0: (passage, []), 1: (" Title\n\na\tb ", [(1, 51)]), 2: ("", [(0, 50)])}
    assert collect_by_id(cleaned_df, "text", "removed") == expected


def test_deduplicates_by_id_and_handles_empty_corpus(spark):
    passage = " ".join(generate_words(Random(4), 60))
    assert collect_by_id(
        remove_repeated_passages(make_corpus(spark, [passage] * 3, [7, 7, None])),
        "n_removed",
    ) == {7: 0}
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0


def test_hot_key_is_emitted_once_per_chunk():
    occurrences = build_occurrences(
        np.array([5] * 1000 + [6], np.uint64), np.arange(1001), np.ones(1001, int)
    )
    assert len(set(occurrences["key"])) == 1001 and {5, 6} <= set(occurrences["key"])
    assert occurrences["settled"].tolist() == [True] * 1000 + [False]


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError):
        DifferenceCover(7, (0, 1, 2))


def test_job_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.001"
    assert_matches_sql(
        jobs.repeated_passage_removal(spark, str(data_dir)),
        data_dir,
        jobs_sql.REPEATED_PASSAGE_REMOVAL,
    )
