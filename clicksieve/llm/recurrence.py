"""Skew-resistant detection of hashed phrases that occur more than once in a corpus.

Each chunk of documents first flags its local duplicates as ``settled`` and sends each key to the shuffle only once.
The remaining occurrences of that key are salted. As with a partial aggregate, the task handling a hot key receives
only one row per chunk, even if the phrase appears in a third of all documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from clicksieve.llm.runtime import Columns
from clicksieve.llm.words import combine_hashes

OCCURRENCE_SCHEMA = "key long, doc_id long, position int, settled boolean"


def build_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> Columns:
    """Build one chunk's input rows for ``find_repeated_occurrences``."""
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_local_duplicate, salt_mask = np.zeros((2, len(keys)), bool)
    is_local_duplicate[order[duplicate_idx]] = is_local_duplicate[
        order[duplicate_idx + 1]
    ] = salt_mask[order[duplicate_idx + 1]] = True
    return {
        "key": salt_keys(keys, salt_mask, doc_ids, positions),
        "doc_id": doc_ids,
        "position": positions,
        "settled": is_local_duplicate,
    }


def salt_keys(
    keys: np.ndarray, salt_mask: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Replace the masked keys with a hash of document id and position, and return all keys as Spark's signed longs."""
    return np.where(salt_mask, combine_hashes(doc_ids, positions), keys).view(np.int64)


def find_repeated_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of every occurrence whose key appears more than once."""
    counted_df = occurrences_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY key) AS chunks"
    )
    return counted_df.filter("settled OR chunks > 1").select("doc_id", "position")
