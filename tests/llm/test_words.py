from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm.corpus import deduplicate_by_id
from clicksieve.llm.runtime import map_chunks
from clicksieve.llm.words import Words, ngram_hashes
from tests.llm.support import make_corpus, with_conflicting_columns


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"ab \t\n\x0b\x00\x1fé\u00a0", "a" * 7, "a" * 31])
        ).map("".join),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert decode_words(words) == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(decode_words(words), words.hashes())))
        == len(set(decode_words(words)))
        == len(set(words.hashes()))
    )


def test_terms_are_lowercased_and_split_from_punctuation():
    terms = Words.terms_of(pa.array(["You,“ÉTÉ”!! a1🙂b", ""]))
    assert decode_words(terms) == ["you", ",“", "été", "”!!", "a1", "🙂", "b"]


def test_ngram_hashes_depend_on_every_value_and_position():
    values = np.random.default_rng(0).integers(1, 3, 5000).astype(np.uint64)
    for length in (1, 5, 11):
        ngrams = [
            values[start : start + length].tobytes() for start in range(len(values))
        ]
        hashes = ngram_hashes(values, length)
        assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_map_chunks_bounds_chunk_size_and_processes_every_row(spark):
    documents_df = make_corpus(spark, ["x" * 40] * 30 + ["y" * 500, None])
    chunk_sizes_df = map_chunks(
        documents_df,
        lambda chunk: {"rows": [chunk.num_rows]},
        "rows int",
        chunk_bytes=100,
    )
    assert chunk_sizes_df.selectExpr("sum(rows)", "max(rows)").first() == (32, 3)


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    documents_df = with_conflicting_columns(
        make_corpus(spark, ["a", "b", None, None, None, "c"], [1, 1, 1, 2, 2, None])
    )
    deduplicated_df = deduplicate_by_id(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]
