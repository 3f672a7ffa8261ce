"""A text classifier that predicts membership probabilities over domains such as languages, sources or junk."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from clicksieve.llm.corpus import (
    deduplicate_by_id,
    sample_labels,
    select_texts,
    sanitize_text,
)
from clicksieve.llm.fitting import log_softmax, minimise
from clicksieve.llm.runtime import Columns, map_chunks
from clicksieve.llm.tokenizer import (
    TOKENIZER_CHUNK_BYTES,
    TokenizerFile,
    load_tokenizer,
)
from clicksieve.llm.words import Words, mix64

MAX_EXAMPLES = 5_000

_NUM_BUCKETS = 1024
_BYTE_PAIR_BUCKETS = (
    mix64(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(_NUM_BUCKETS)
).astype(np.int32)
_NUM_FEATURES = _NUM_BUCKETS + 2
_L2_PENALTY = 0.003


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression. A domain with no training examples has a ``log_prior`` of ``-inf``."""

    domains: tuple[str, ...]
    weights: np.ndarray
    log_prior: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        return np.exp(
            log_softmax(_extract_features(texts) @ self.weights + self.log_prior)
        )


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Fit a classifier for ``domains`` on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``).

    Rows with a null or unlisted domain are ignored. With no training examples, all domains are equally likely.
    """
    sample = sample_labels(
        labels.select("doc_id", "domain").filter(col("domain").isin(*domains)),
        max_examples,
    )
    examples = deduplicate_by_id(select_texts(documents)).join(
        broadcast(sample), "doc_id"
    )

    def featurize(chunk: pa.RecordBatch) -> Columns:
        features = pa.FixedSizeListArray.from_arrays(
            _extract_features(chunk["text"]).ravel(), _NUM_FEATURES
        )
        return {
            "doc_id": chunk["doc_id"],
            "domain": chunk["domain"],
            "features": features,
        }

    table = map_chunks(
        examples, featurize, "doc_id long, domain string, features array<float>"
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    targets = np.eye(len(domains))[
        pc.index_in(table["domain"], pa.array(domains)).to_numpy()
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(
            (features @ params.reshape(_NUM_FEATURES, -1).astype(np.float32)).astype(
                np.float64
            )
        )
        gradient = ((np.exp(log_probs) - targets).astype(np.float32).T @ features).T
        return (
            _L2_PENALTY / 2 * (params @ params) - (targets * log_probs).sum(),
            gradient.ravel() + _L2_PENALTY * params,
        )

    weights = minimise(objective, _NUM_FEATURES * len(domains)).reshape(
        _NUM_FEATURES, -1
    )
    domain_mask = targets.any(axis=0) | (len(targets) == 0)
    return DomainClassifier(
        tuple(domains), weights.astype(np.float32), np.where(domain_mask, 0, -np.inf)
    )


def predict_domain_memberships(
    documents: DataFrame, classifier: DomainClassifier, tokenizer: TokenizerFile
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens`` and ``posteriors`` (in domain order) for each document.

    Null text is treated as empty. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), and other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def classify(chunk: pa.RecordBatch) -> Columns:
        posteriors = classifier.posteriors(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "source": chunk["source"],
            "n_tokens": load_tokenizer(broadcast_tokenizer.value)
            .ids(chunk["text"])
            .value_lengths(),
            "posteriors": pa.FixedSizeListArray.from_arrays(
                posteriors.ravel(), len(classifier.domains)
            ),
        }

    input_df = documents.select(
        col("doc_id").cast("long"), col("source").cast("string"), sanitize_text()
    )
    schema = "doc_id long, source string, n_tokens long, posteriors array<double>"
    return map_chunks(
        deduplicate_by_id(input_df), classify, schema, TOKENIZER_CHUNK_BYTES
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of hashed byte-bigram frequencies, the consecutive word repeat rate, and a bias term."""
    words = Words.of(texts)
    sizes = np.diff(words.text_bounds)
    buckets = _BYTE_PAIR_BUCKETS[
        np.roll(words.data, 1).astype(np.uint16) << 8 | words.data
    ]
    buckets += np.repeat(np.arange(len(texts), dtype=np.int32) * _NUM_FEATURES, sizes)
    features = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    np.add.at(features, buckets, np.float32(1))
    features = np.sqrt(
        features.reshape(-1, _NUM_FEATURES) / sizes[:, None].astype(np.float32)
    )

    hashes = words.hashes(first_bytes=8)
    is_repeat = (hashes == np.roll(hashes, 1)) & (words.positions > 0)
    features[:, -2] = np.bincount(
        words.owners[is_repeat], minlength=len(texts)
    ) / np.maximum(words.counts, 1)
    features[:, -1] = 1
    return features
