from __future__ import annotations

from collections import Counter
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest

from clicksieve.llm import jobs
from clicksieve.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
    place_by_sum_of_squares,
)
from clicksieve.llm.tokenizer import TokenizerFile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_tokens import encode_with_reference_tokenizer


def validate_and_count_sequence_tokens(pieces: list, capacity: int) -> Counter:
    """Assert that each sequence's pieces are contiguous and within capacity, and return token counts by sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_each_placement_minimises_sum_of_squares():
    random, capacity, gaps = Random(0), 12, []
    lengths = [random.randint(1, capacity) for _ in range(400)]

    def compute_placement_cost(sequence: int, length: int) -> int:
        updated_gaps = gaps + [capacity] * (sequence == len(gaps))
        updated_gaps[sequence] -= length
        return sum(count**2 for gap, count in Counter(updated_gaps).items() if gap)

    for length, chosen in zip(lengths, place_by_sum_of_squares(lengths, capacity)[0]):
        candidates = [sequence for sequence, gap in enumerate(gaps) if gap >= length]
        if not candidates or len(gaps) < ceil(sum(lengths) / capacity):
            candidates.append(len(gaps))
        assert chosen in candidates
        assert compute_placement_cost(chosen, length) == min(
            compute_placement_cost(candidate, length) for candidate in candidates
        )
        gaps += [capacity] * (chosen == len(gaps))
        gaps[chosen] -= length


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer_file = TokenizerFile.read(jobs.PACKING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, *("go " * n_words for n_words in range(28, 70))]
    packed_df = pack_sequences(
        tokenize_and_split(
            with_conflicting_columns(make_corpus(spark, texts)), tokenizer_file, 32, 1
        ),
        32,
        pieces_per_shard=100,
    )
    pieces = packed_df.orderBy("piece").collect()
    sequences = collect_by_id(assemble_sequences(packed_df), "ids")
    validate_and_count_sequence_tokens(pieces, 32)
    restored_ids = [[] for _ in texts]
    for piece in pieces:
        assert (
            piece["start"] == 32 * piece["piece"] == len(restored_ids[piece["doc_id"]])
        )
        ids = np.frombuffer(
            sequences[piece["sequence_id"]], "<u4", piece["length"], 4 * piece["offset"]
        )
        restored_ids[piece["doc_id"]] += ids.tolist()
    assert restored_ids == [
        [*ids, 1] for ids in encode_with_reference_tokenizer(tokenizer_file, texts)
    ]


def test_duplicate_rows_are_all_packed_and_distributed_across_shards(spark):
    columns = (
        "if(id = 0, NULL, 7) AS doc_id",
        "5L AS length",
        "'own' AS shard",
        "-1 AS offset",
    )
    pieces = pack_sequences(
        spark.range(900).selectExpr(*columns), 10, pieces_per_shard=300
    ).collect()
    assert len(pieces) == 900 and {piece["shard"] for piece in pieces} == {"own"}
    assert len(validate_and_count_sequence_tokens(pieces, 10)) <= 452
    assert max(Counter(piece["sequence_id"] >> 32 for piece in pieces).values()) < 400


def test_handles_empty_corpus_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_plan(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            spark.createDataFrame([(11,), (None,), (0,), (10,)], "length long"), 10
        )


def test_job_packs_all_tokens_with_low_padding_overhead(spark, samples):
    rows = read_sample_rows(samples / "sf0.01")
    encoded = encode_with_reference_tokenizer(
        TokenizerFile.read(jobs.PACKING_TOKENIZER), [row["text"] for row in rows]
    )
    token_ids = {
        row["doc_id"]: np.array([*tokens, 1], "<u4")
        for row, tokens in zip(rows, encoded)
    }
    pieces = jobs.sequence_packing(spark, str(samples / "sf0.01")).collect()
    starts = [
        (doc_id, start)
        for doc_id in sorted(token_ids)
        for start in range(0, len(token_ids[doc_id]), 4096)
    ]
    expected = [
        (doc_id, start, crc32(token_ids[doc_id][start : start + 4096]))
        for doc_id, start in starts
    ]
    assert (
        sorted(
            (piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in pieces
        )
        == expected
    )
    assert (
        len(validate_and_count_sequence_tokens(pieces, 4096))
        <= ceil(sum(map(len, token_ids.values())) / 4096) + 2
    )
