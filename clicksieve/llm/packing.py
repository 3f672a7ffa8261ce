"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Uses the sum-of-squares bin packing algorithm (Csirik et al., 2006). With N(g) open sequences that have room for g more
tokens, each piece is placed to minimize the sum of N(g)^2. This keeps many different gap sizes available, so that
later pieces can find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64

from clicksieve.llm.corpus import store, select_texts
from clicksieve.llm.runtime import Columns, map_chunks, map_groups
from clicksieve.llm.tokenizer import (
    TOKENIZER_CHUNK_BYTES,
    TokenizerFile,
    load_tokenizer,
)
from clicksieve.llm.words import counts_to_offsets, offsets_to_group_ids

# Each shard is packed by one task and wastes about one sequence.
PIECES_PER_SHARD = 20_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ROW_ID_COL = "_packing_row"


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: TokenizerFile, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the document's tokens, and
    its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token. Every row
    is tokenized, including duplicates and rows with a null id; other columns are ignored.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_file)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        encoded = load_tokenizer(tokenizer_broadcast.value).ids(chunk["text"])
        token_ids = np.insert(
            encoded.values.to_numpy().astype("<u4"),
            encoded.offsets.to_numpy()[1:],
            eos_id,
        )
        doc_lengths = encoded.value_lengths().to_numpy() + 1
        piece_offsets = counts_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_group_ids(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(token_ids.itemsize * lengths)),
            pa.py_buffer(token_ids),
        ]
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers),
        }

    return map_chunks(
        select_texts(documents), tokenize_chunk, _PIECE_SCHEMA, TOKENIZER_CHUNK_BYTES
    )


def pack_sequences(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Rows are sharded evenly regardless of their ids or lengths, and only lengths are sent to the packing tasks.
    Other columns are preserved, but any existing ``sequence_id`` and ``offset`` are replaced. Duplicate rows are all
    packed, and rows of equal length are placed in input order. Raises ``ValueError`` for a length outside 1 to
    ``capacity``.
    """
    indexed = store(
        pieces.drop("sequence_id", "offset").withColumn(
            _ROW_ID_COL, monotonically_increasing_id()
        )
    )
    n_pieces, n_valid = indexed.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces are empty or longer than {capacity}"
        )

    shard = pmod(
        xxhash64(_ROW_ID_COL), lit(max(1, ceil(n_pieces / pieces_per_shard)))
    ).alias("shard")
    shards = indexed.select(_ROW_ID_COL, "length", shard).groupBy("shard")
    placements = map_groups(
        shards,
        partial(_pack_shard, capacity),
        f"{_ROW_ID_COL} long, sequence_id long, offset long",
    )
    return indexed.join(placements, _ROW_ID_COL).drop(_ROW_ID_COL)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated binary ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    concatenated_ids = (
        "aggregate(parts.ids, binary(''), (front, part) -> concat(front, part)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_parts)
    return sequences.selectExpr(
        "sequence_id",
        concatenated_ids,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack ``lengths`` in order and return their sequence indices and offsets. Ties go to the smallest gap.

    Once the sequence count reaches the minimum for the total length, a new one is opened only if a piece fits nowhere.
    """
    min_sequences = ceil(sum(lengths) / capacity)
    n_sequences = 0
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = defaultdict(list)
    sequence_ids, offsets = [], []
    for length in lengths:
        gap = capacity
        gaps = gap_counts[length:].nonzero()[0] + length
        if len(gaps):
            # The old gap's count drops by one and the new gap's rises by one, unless the sequence becomes full.
            cost_deltas = (
                2 * (gap_counts[gaps - length] - gap_counts[gaps])
                + 2
                - (gaps == length)
            )
            best = cost_deltas.argmin()
            if (
                n_sequences >= min_sequences
                or cost_deltas[best] <= 2 * gap_counts[capacity - length] + 1
            ):
                gap = int(gaps[best])
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def _pack_shard(capacity: int, shard: pa.Table) -> Columns:
    shard = shard.sort_by([("length", "descending"), (_ROW_ID_COL, "ascending")])
    sequence_ids, offsets = place_by_sum_of_squares(
        shard["length"].to_pylist(), capacity
    )
    return {
        _ROW_ID_COL: shard[_ROW_ID_COL],
        "sequence_id": (shard["shard"].to_numpy() << 32) + sequence_ids,
        "offset": offsets,
    }
