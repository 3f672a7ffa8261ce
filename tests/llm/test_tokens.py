from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
import tokenizers
from sentencepiece import SentencePieceProcessor

from clicksieve.llm import jobs, tokenizer
from clicksieve.llm.token_counts import count_tokens, find_single_token_strings
from clicksieve.llm.tokenizer import TokenizerFile, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r.,;'!<|>-_aAsz09éΣİß▁語🙂\x00\x1c\x85\u00a0\u0301\u0338\u3000\ufffd",
    *[
        "  ",
        " " * 17,
        "the",
        " the",
        "'ll",
        "ing",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
        "<|endoftext|>",
        "</w>",
        ");\r",
    ],
]


def encode_with_reference_tokenizer(
    tokenizer_file: TokenizerFile, texts: list[str | None]
) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if tokenizer_file.suffix == ".model":
        return SentencePieceProcessor(model_proto=tokenizer_file.content).encode(texts)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
    return [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def generate_fuzz_texts(count: int) -> list[str]:
    random = Random(0)
    return [
        "".join(random.choices(FRAGMENTS, k=random.randrange(25))) for _ in range(count)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 4000)
    tokenizer_file = TokenizerFile.read(name)
    texts = generate_fuzz_texts(6000)
    assert (
        len(
            load_tokenizer(tokenizer_file).pre_tokens(pa.array(["three short words"]))[
                0
            ]
        )
        >= 3
    )
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        assert load_tokenizer(tokenizer_file).ids(
            pa.array(batch)
        ).to_pylist() == encode_with_reference_tokenizer(tokenizer_file, batch)


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_token_counts_match_reference(spark, name):
    tokenizer_file = TokenizerFile.read(name)
    texts = [*EDGE_CASE_TEXTS, "the end. " * 100_000, *generate_fuzz_texts(500)]
    counts_df = count_tokens(
        with_conflicting_columns(make_corpus(spark, texts)), tokenizer_file
    )
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(
            texts, encode_with_reference_tokenizer(tokenizer_file, texts)
        )
    ]
    actual = collect_by_id(counts_df, "n_bytes", "n_tokens", "n_whole")
    assert [actual[doc_id][:2] for doc_id in range(len(texts))] == expected
    assert actual[len(EDGE_CASE_TEXTS)][2] >= 300_000


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    reference_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    loaded_tokenizer = load_tokenizer(
        TokenizerFile(".json", reference_tokenizer.to_str().encode())
    )
    assert find_single_token_strings(loaded_tokenizer) == ["a", "ab", "b", "bc", "c"]
    assert loaded_tokenizer.ids(pa.array(["a b.c"])).to_pylist() == [
        reference_tokenizer.encode("a b.c").ids
    ]


def test_counts_every_row_and_handles_empty_corpus(spark):
    tokenizer_file = TokenizerFile.read(TOKENIZER_FILES[0])
    counts_df = count_tokens(
        make_corpus(spark, ["the"] * 3, [1, 1, None]), tokenizer_file
    )
    assert [row["n_tokens"] for row in counts_df.collect()] == [1] * 3
    assert count_tokens(make_corpus(spark, []), tokenizer_file).count() == 0


def test_job_flags_texts_exceeding_sequence_length(spark, samples):
    rows = read_sample_rows(samples / "sf0.001")
    token_ids = encode_with_reference_tokenizer(
        TokenizerFile.read(jobs.COUNTING_TOKENIZER), [row["text"] for row in rows]
    )
    expected = {
        row["doc_id"]: (len(tokens), len(tokens) > 4096)
        for row, tokens in zip(rows, token_ids)
    }
    assert (
        collect_by_id(
            jobs.document_token_counts(spark, str(samples / "sf0.001")),
            "n_tokens",
            "over_limit",
        )
        == expected
    )
