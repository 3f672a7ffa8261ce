"""Token counting with a fast path for pre-tokens known to encode as a single token.

Being in the vocabulary does not guarantee this, since the merge order can split a string differently. Every
vocabulary string is therefore encoded once up front, and only those that yield one token skip the merge step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicksieve.llm.corpus import select_texts
from clicksieve.llm.runtime import Columns, map_chunks
from clicksieve.llm.tokenizer import (
    TOKENIZER_CHUNK_BYTES,
    Tokenizer,
    TokenizerFile,
    load_tokenizer,
)
from clicksieve.llm.words import counts_to_offsets


def find_single_token_strings(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary strings that encode as exactly one token in isolation."""
    candidates = sorted(set(tokenizer.vocabulary()))
    return [
        string
        for string, token_ids in zip(candidates, tokenizer.encode(candidates))
        if len(token_ids) == 1
    ]


def count_tokens(documents_df: DataFrame, tokenizer_file: TokenizerFile) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, and ``n_whole`` (tokens that skipped merging).

    Counts match the tokenizer library's own encoding, excluding BOS and EOS tokens. No shuffle is needed: the
    tokenizer and its single-token strings (bounded by the vocabulary size) are broadcast. Null text is treated as
    empty and has no tokens. Each input row yields one output row regardless of its id, and other columns are ignored.
    """
    single_token_strings = pa.array(
        find_single_token_strings(load_tokenizer(tokenizer_file)), pa.string()
    )
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (tokenizer_file, single_token_strings)
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        tokenizer_file, single_token_strings = tokenizer_broadcast.value
        tokenizer = load_tokenizer(tokenizer_file)
        pre_tokens, doc_offsets = tokenizer.pre_tokens(chunk["text"])
        is_single_token = pc.is_in(
            pre_tokens.dictionary, single_token_strings
        ).to_numpy(zero_copy_only=False)
        token_counts = np.ones(len(is_single_token), np.int32)
        token_counts[~is_single_token] = (
            tokenizer.merge(pre_tokens.dictionary.filter(~is_single_token))
            .value_lengths()
            .to_numpy()
        )
        dictionary_indices = pre_tokens.indices.to_numpy()
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": np.diff(
                counts_to_offsets(token_counts[dictionary_indices])[doc_offsets]
            ),
            "n_whole": np.diff(
                counts_to_offsets(is_single_token[dictionary_indices])[doc_offsets]
            ),
        }

    schema = "doc_id long, n_bytes long, n_tokens long, n_whole long"
    return map_chunks(
        select_texts(documents_df), count_chunk_tokens, schema, TOKENIZER_CHUNK_BYTES
    )
