"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of offsets modulo a period such that, for any two positions, some small common shift
puts both in the set. Two copies of a window therefore share an anchor: a shorter n-gram that starts on the cover
in both. Only anchors are hashed across the whole corpus, at about a fifth of all positions. Repeated anchors are
expanded to their surrounding windows, and only those windows are compared. Document pairs are never generated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from clicksieve.llm.corpus import deduplicate_by_id, store, select_texts
from clicksieve.llm.recurrence import (
    OCCURRENCE_SCHEMA,
    build_occurrences,
    find_repeated_occurrences,
    salt_keys,
)
from clicksieve.llm.runtime import Columns, map_chunks
from clicksieve.llm.words import (
    Words,
    counts_to_offsets,
    combine_hashes,
    ranges_to_mask,
    mix64,
    ngram_hashes,
    from_utf8_buffer,
)

_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class DifferenceCover:
    """Offsets whose pairwise differences cover every residue modulo ``period``. Defaults to a perfect difference set."""

    period: int = 31
    offsets: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.offsets for b in self.offsets})
            != self.period
        ):
            raise ValueError(
                f"{self.offsets} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), np.mod(self.offsets, self.period))[
            positions % self.period
        ]


def remove_repeated_passages(
    documents_df: DataFrame,
    window: int = 50,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Sequences are matched against the original input using
    128-bit hashes. Returns each document's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed``, and
    ``removed`` (half-open ranges of word indices). Whitespace between the remaining words is preserved.

    Null text is treated as empty. Texts shorter than the window and repeats within a single document are unchanged.
    Rows with a null id are dropped, rows sharing an id are deduplicated (see ``deduplicate_by_id``), and other
    columns are ignored.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    texts_df = deduplicate_by_id(select_texts(documents_df))

    anchors_df = map_chunks(
        texts_df, partial(_anchor_occurrences, window, cover), OCCURRENCE_SCHEMA
    )
    candidates_df = texts_df.join(
        _group_positions_by_document(find_repeated_occurrences(anchors_df)), "doc_id"
    )

    windows_df = map_chunks(
        candidates_df,
        partial(_expand_anchors_to_windows, window, cover),
        f"{OCCURRENCE_SCHEMA}, check long, echoes array<int>",
    )
    with_earliest_df = windows_df.selectExpr(
        "*", "min(doc_id) OVER (PARTITION BY key, check) AS earliest"
    )
    all_positions_expr = (
        "explode(array_append(nvl(echoes, array()), position)) AS position"
    )
    duplicates_df = _group_positions_by_document(
        with_earliest_df.filter("settled OR earliest < doc_id").selectExpr(
            "doc_id", all_positions_expr
        )
    )

    return map_chunks(
        texts_df.join(duplicates_df, "doc_id", "left"),
        partial(_remove_windows, window),
        _CLEANED_SCHEMA,
    )


def _group_positions_by_document(occurrences_df: DataFrame) -> DataFrame:
    """Collect the positions for each document and materialize the result.

    Position lists compress so well that their stored size could wrongly trigger a broadcast join, hence the
    sort-merge hint.
    """
    return store(
        occurrences_df.groupBy("doc_id").agg(
            collect_list("position").alias("positions")
        )
    ).hint("merge")


def _anchor_occurrences(
    window: int, cover: DifferenceCover, chunk: pa.RecordBatch
) -> Columns:
    words = Words.of(chunk["text"])
    anchor_length = window - cover.period + 1
    starts = np.flatnonzero(
        cover.holds(words.positions) & _valid_run_starts(words, anchor_length)
    )
    doc_ids = chunk["doc_id"].to_numpy()[words.owners[starts]]
    return build_occurrences(
        ngram_hashes(words.hashes(), anchor_length)[starts],
        doc_ids,
        words.positions[starts],
    )


def _expand_anchors_to_windows(
    window: int, cover: DifferenceCover, chunk: pa.RecordBatch
) -> Columns:
    """Hash each window that contains a repeated anchor.

    A window is flagged as ``settled`` if an earlier document in the chunk also contains it. Repeats within the
    earliest such document are collapsed into one row, with the extra positions listed in ``echoes``.
    """
    words = Words.of(chunk["text"])
    anchors = _to_global_word_indices(words, chunk["positions"])
    lookback = np.minimum(words.positions[anchors], cover.period - 1)
    starts = np.flatnonzero(
        ranges_to_mask(anchors - lookback, anchors + 1, len(words))
        & _valid_run_starts(words, window)
    )
    doc_ids = chunk["doc_id"].to_numpy()[words.owners[starts]]
    positions = words.positions[starts]

    hashes = words.hashes()
    keys = ngram_hashes(hashes, window)[starts]
    check_hashes = ngram_hashes(mix64(hashes), window)[starts]
    unique_hashes, group_ids = np.unique(
        combine_hashes(keys, check_hashes), return_inverse=True
    )
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    canonical_idx = np.zeros(len(unique_hashes), np.int64)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    in_later_doc = min_doc_ids[group_ids] < doc_ids
    canonical_idx[group_ids[~in_later_doc]] = np.flatnonzero(~in_later_doc)
    canonical_idx = canonical_idx[group_ids]
    is_duplicate = (keys == keys[canonical_idx]) & (
        canonical_idx != np.arange(len(starts))
    )
    is_cross_doc_duplicate = is_duplicate & in_later_doc
    is_same_doc_duplicate = is_duplicate & ~in_later_doc
    extra_counts = np.bincount(
        canonical_idx[is_same_doc_duplicate], minlength=len(starts)
    )[~is_same_doc_duplicate]
    extra_positions = positions[is_same_doc_duplicate][
        np.argsort(canonical_idx[is_same_doc_duplicate], kind="stable")
    ]
    columns = {
        "key": salt_keys(keys, is_cross_doc_duplicate, doc_ids, positions // window),
        "check": np.where(is_cross_doc_duplicate, 0, check_hashes.view(np.int64)),
        "doc_id": doc_ids,
        "position": positions,
        "settled": is_cross_doc_duplicate,
    }
    extra_position_lists = pa.ListArray.from_arrays(
        counts_to_offsets(extra_counts),
        extra_positions,
        mask=pa.array(extra_counts == 0),
    )
    return {
        name: column[~is_same_doc_duplicate] for name, column in columns.items()
    } | {"echoes": extra_position_lists}


def _remove_windows(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    window_starts = _to_global_word_indices(words, chunk["positions"])
    is_removed = ranges_to_mask(window_starts, window_starts + window, len(words))
    is_continuation = is_removed & np.roll(is_removed, 1) & (words.positions > 0)
    first_idx = np.flatnonzero(is_removed & ~is_continuation)
    last_idx = np.flatnonzero(is_removed & ~np.roll(is_continuation, -1))
    ranges = pa.StructArray.from_arrays(
        [
            words.positions[first_idx].astype(np.int32),
            words.positions[last_idx].astype(np.int32) + 1,
        ],
        ["start", "end"],
    )

    # Drop each passage with its trailing whitespace, as well as the separator space between texts.
    separators = words.text_bounds[1:] - 1
    end_offsets = np.minimum(
        np.append(words.starts, len(words.data))[last_idx + 1],
        separators[words.owners[last_idx]],
    )
    keep_mask = ~ranges_to_mask(words.starts[first_idx], end_offsets, len(words.data))
    keep_mask[separators] = False
    cumulative_removed_bytes = np.append(
        0, np.cumsum(end_offsets - words.starts[first_idx])
    )
    range_offsets = np.searchsorted(first_idx, words.bounds)
    text_offsets = (
        words.text_bounds
        - cumulative_removed_bytes[range_offsets]
        - np.arange(len(range_offsets))
    )
    return {
        "doc_id": chunk["doc_id"],
        "text": from_utf8_buffer(words.data[keep_mask], text_offsets),
        "n_words": words.counts,
        "n_removed": np.bincount(words.owners[is_removed], minlength=chunk.num_rows),
        "removed": pa.ListArray.from_arrays(range_offsets, ranges),
    }


def _valid_run_starts(words: Words, length: int) -> np.ndarray:
    """Return a mask of the words where an n-gram of ``length`` can start without running past the end of its text."""
    return words.positions + length <= np.repeat(words.counts, words.counts)


def _to_global_word_indices(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text position lists to indices into the flattened words of all texts."""
    position_counts = positions.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(words.bounds[:-1], position_counts) + positions.flatten().to_numpy()
    )
