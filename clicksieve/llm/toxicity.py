"""Toxicity scoring with a classifier chain (Read et al., 2011), using one linear model per category.

Each model takes a text's term features and the predicted probabilities of the previous categories. Training uses
out-of-fold probabilities, so that later models do not overestimate how reliable they are on unseen texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, sqrt

from clicksieve.llm.corpus import (
    deduplicate_by_id,
    sample_labels,
    store,
    select_texts,
    sanitize_text,
)
from clicksieve.llm.fitting import minimise, sigmoid
from clicksieve.llm.runtime import Columns, map_chunks, make_text_udf
from clicksieve.llm.words import Words, combine_hashes, mix64

MAX_EXAMPLES = 20_000
TERMS_PER_CATEGORY = 2_000
NUM_FOLDS = 4

_STEM_BYTES = 5
_L2_PENALTY = 0.1


class TermMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


class CategoryClassifier(NamedTuple):
    """A logistic regression model for one category."""

    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, features: TermMatrix, previous_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            features.times(self.term_weights)
            + previous_probs @ self.earlier_weights
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: a vocabulary of term hashes and one classifier per category. Typically tens of kilobytes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts, self.vocabulary)
        probs = np.empty((len(texts), len(self.links)))
        for i, classifier in enumerate(self.links):
            probs[:, i] = classifier.predict(features, probs[:, :i])
        return probs


def fit_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> ClassifierChain:
    """Fit a chain over ``categories``, in order, from boolean or 0/1 columns of ``labels``, keyed by ``doc_id``.

    Uses a stratified sample of at most ``max_examples`` labeled documents. Up to half come from the last (most
    important) category, and sample weights correct for that bias. Term extraction and feature selection run in Spark,
    so only the selected features are collected for fitting. Texts are deduplicated. A null label excludes a row from
    that category only, and a category with no positive examples is never predicted.
    """
    label_cols = [f"flag_{i}" for i in range(len(categories))]
    labels = labels.select(
        "doc_id",
        *(
            col(name).cast("int").alias(label)
            for name, label in zip(categories, label_cols)
        ),
    )
    examples = store(
        _sample_training_examples(documents, labels, label_cols, max_examples // 2)
    )
    vocabulary = _select_vocabulary(examples, label_cols)

    def featurize_chunk(chunk: pa.RecordBatch) -> Columns:
        features = _extract_features(chunk["text"], vocabulary)
        offsets = np.searchsorted(features.rows, np.arange(chunk.num_rows + 1))
        columns, values = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (features.columns, features.values)
        )
        return {"columns": columns, "values": values} | {
            name: chunk[name] for name in ("doc_id", "weight", *label_cols)
        }

    schema = f"doc_id long, weight double, columns array<int>, values array<float>, {' int, '.join(label_cols)} int"
    table = (
        map_chunks(examples, featurize_chunk, schema)
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    features = TermMatrix(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        (table.num_rows, len(vocabulary)),
    )
    targets = np.column_stack(
        [table[label].fill_null(-1).to_numpy() for label in label_cols]
    )
    folds = mix64(table["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(NUM_FOLDS)
    return ClassifierChain(
        tuple(categories),
        vocabulary,
        fit_category_classifiers(features, targets, table["weight"].to_numpy(), folds),
    )


def with_probabilities(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace a ``p_<category>`` column for each category, without a shuffle.

    Texts are scored in full, with nulls treated as empty. Each row is scored independently, regardless of its id.
    """
    columns = {
        f"p_{name}": col("_chain_scores")[i] for i, name in enumerate(chain.categories)
    }
    return (
        documents.withColumn("_chain_scores", _predict_probabilities(chain))
        .withColumns(columns)
        .drop("_chain_scores")
    )


def drop_flagged(
    documents: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows with a probability of at least ``threshold`` in any of ``categories``. Other rows are unchanged."""
    category_indices = [chain.categories.index(name) for name in categories]
    flagged = F.filter(
        _predict_probabilities(chain),
        lambda prob, i: i.isin(category_indices) & (prob >= threshold),
    )
    return documents.filter(F.size(flagged) == 0)


def fit_category_classifiers(
    features: TermMatrix, targets: np.ndarray, weights: np.ndarray, folds: np.ndarray
) -> tuple[CategoryClassifier, ...]:
    """Fit one classifier per column of ``targets``, whose values are 1, 0, or -1 for a missing label."""
    classifiers = []
    out_of_fold_probs = np.zeros(targets.shape)
    for i, target in enumerate(targets.T):
        previous_probs = out_of_fold_probs[:, :i]
        labeled_weights = weights * (target >= 0)
        classifiers.append(
            _fit_category_classifier(
                features, previous_probs, target == 1, labeled_weights
            )
        )
        for fold in np.unique(folds) if i + 1 < targets.shape[1] else ():
            held_out = folds == fold
            classifier = _fit_category_classifier(
                features, previous_probs, target == 1, labeled_weights * ~held_out
            )
            out_of_fold_probs[held_out, i] = classifier.predict(
                features, previous_probs
            )[held_out]
    return tuple(classifiers)


def _fit_category_classifier(
    features: TermMatrix,
    previous_probs: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression with weaker L2 regularization on terms that are individually more predictive."""
    train_mask = weights > 0
    num_terms = features.shape[1]
    if not (train_mask & target).any() or not (train_mask & ~target).any():
        return CategoryClassifier(
            np.zeros(num_terms),
            np.zeros(previous_probs.shape[1]),
            np.inf if (train_mask & target).any() else -np.inf,
        )
    weights = weights / weights[train_mask].mean()
    scale = _estimate_log_ratios(features, train_mask & target, train_mask & ~target)
    entry_mask = train_mask[features.rows] & (scale[features.columns] > 0)
    features = TermMatrix(
        *(array[entry_mask] for array in features[:3]), features.shape
    )

    def build_classifier(parameters: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier(
            scale * parameters[:num_terms], parameters[num_terms:-1], parameters[-1]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        classifier = build_classifier(parameters)
        logits = (
            features.times(classifier.term_weights)
            + previous_probs @ classifier.earlier_weights
            + classifier.bias
        )
        errors = weights * (sigmoid(logits) - target)
        regularized = np.append(parameters[:-1], 0)
        loss = weights @ (
            np.logaddexp(0, logits) - target * logits
        ) + _L2_PENALTY / 2 * (regularized @ regularized)
        gradient = np.concatenate(
            [
                scale * features.transposed_times(errors),
                errors @ previous_probs,
                [errors.sum()],
            ]
        )
        return loss, gradient + _L2_PENALTY * regularized

    return build_classifier(
        minimise(objective, num_terms + previous_probs.shape[1] + 1)
    )


def _estimate_log_ratios(
    features: TermMatrix, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return a lower confidence bound on each term's positive-to-negative log frequency ratio, clipped at zero."""
    positive_rate = is_positive.sum() / (is_positive.sum() + is_negative.sum())
    positive_counts = (
        np.bincount(features.columns, is_positive[features.rows], features.shape[1])
        + positive_rate
    )
    negative_counts = (
        np.bincount(features.columns, is_negative[features.rows], features.shape[1])
        + 1
        - positive_rate
    )
    log_ratio = np.log(
        positive_counts / negative_counts * (1 - positive_rate) / positive_rate
    )
    return np.maximum(
        log_ratio - 2 * np.sqrt(1 / positive_counts + 1 / negative_counts), 0
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_per_stratum: int,
) -> DataFrame:
    """Sample distinct labeled texts, stratified by the last category and weighted by inverse sampling rate."""
    is_positive = col(label_cols[-1]).eqNullSafe(1)
    stratum_sizes = labels.select(count_if(is_positive), count_if(~is_positive)).first()
    positives, others = (
        sample_labels(labels.filter(stratum), max_per_stratum).withColumn(
            "weight", lit(max(size / max_per_stratum, 1.0))
        )
        for stratum, size in zip((is_positive, ~is_positive), stratum_sizes)
    )
    labeled = deduplicate_by_id(select_texts(documents)).join(
        broadcast(positives.unionByName(others)), "doc_id"
    )
    return labeled.groupBy("text").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "weight", *label_cols))
    )


def _select_vocabulary(examples: DataFrame, label_cols: Sequence[str]) -> np.ndarray:
    """Return the sorted hashes of the most overrepresented terms in each category."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        hashes, text_indices, _ = _hash_terms(chunk["text"])
        terms, term_indices = np.unique(hashes, return_inverse=True)
        pairs, _ = np.unique(
            text_indices * len(terms) + term_indices, return_counts=True
        )
        text_indices, term_indices = np.divmod(pairs, max(len(terms), 1))
        occurrences = {"texts": term_indices} | {
            label: term_indices[chunk[label].fill_null(0).to_numpy()[text_indices] == 1]
            for label in label_cols
        }
        return {"term": terms} | {
            name: np.bincount(indices, minlength=len(terms))
            for name, indices in occurrences.items()
        }

    label_sums = [F.sum(name).alias(name) for name in label_cols]
    partial_counts = map_chunks(
        examples,
        count_doc_frequencies,
        f"term long, texts long, {' long, '.join(label_cols)} long",
    )
    counts = store(
        partial_counts.groupBy("term")
        .agg(F.sum("texts").alias("texts"), *label_sums)
        .filter("texts > 1")
    )
    totals = examples.agg(count("*").alias("texts"), *label_sums).first()
    terms = set()
    for label in (label for label in label_cols if totals[label]):
        score = (col(label) - col("texts") * (totals[label] / totals["texts"])) / sqrt(
            "texts"
        )
        top_terms = (
            counts.filter(score > 0)
            .orderBy(score.desc(), "term")
            .limit(TERMS_PER_CATEGORY)
        )
        terms.update(row["term"] for row in top_terms.collect())
    return np.array(sorted(terms), np.int64)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and stem hashes, the text index of each hash, and the word count of each text."""
    words = Words.terms_of(texts)
    has_stem = words.ends - words.starts >= _STEM_BYTES
    stems = combine_hashes(words.hashes(_STEM_BYTES)[has_stem], 1)
    hashes = np.concatenate([words.hashes(), stems]).view(np.int64)
    return hashes, np.concatenate([words.owners, words.owners[has_stem]]), words.counts


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> TermMatrix:
    """Compute sublinear term frequencies, length-normalized because long texts contain more terms by chance."""
    hashes, text_indices, word_counts = _hash_terms(texts)
    columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocab = columns >= 0
    flat_indices, counts = np.unique(
        text_indices[in_vocab] * len(vocabulary) + columns[in_vocab], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    values = np.sqrt(counts) / (1 + word_counts[rows] / 100) ** 0.25
    return TermMatrix(
        rows, columns, values.astype(np.float32), (len(texts), len(vocabulary))
    )


def _predict_probabilities(chain: ClassifierChain) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            chain.probabilities(texts).ravel(), len(chain.links)
        )

    return make_text_udf(score_texts, "array<double>")(sanitize_text())
