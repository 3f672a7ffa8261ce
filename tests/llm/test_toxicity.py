"""Tests for toxicity classification. The insults are mild placeholders made up for these tests."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clicksieve.llm.corpus import read_documents, read_labels
from clicksieve.llm.toxicity import (
    TermMatrix,
    drop_flagged,
    fit_classifier_chain,
    fit_category_classifiers,
    with_probabilities,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    random, texts, labels = Random(0), [], []
    for doc_id in range(600):
        is_insult = random.random() < 0.15
        is_threat = random.random() < 0.1
        texts.append(
            " ".join(
                generate_words(random, 40, 300)
                + ["nincompoop"] * is_insult
                + ["smite"] * is_threat
            )
        )
        labels.append(
            (
                doc_id,
                int(is_insult),
                None if doc_id % 10 == 0 else int(is_threat),
                int(is_insult or is_threat),
            )
        )
    labels = spark.createDataFrame(
        [*labels, *labels[:5], (None, 1, 1, 1), (600, None, None, None)], LABEL_SCHEMA
    )
    return fit_classifier_chain(
        with_conflicting_columns(make_corpus(spark, [*texts, None])),
        labels,
        CATEGORIES,
        max_examples=500,
    )


def test_classifier_chain_learns_each_category(chain):
    texts = ["w1 w2 “NINCOMPOOP”!", "w1 smite,w2", "w1 w2 w3", ""]
    expected = [[True, False, True], [False, True, True], [False] * 3, [False] * 3]
    assert (chain.probabilities(pa.array(texts)) > 0.5).tolist() == expected
    assert (chain.links[2].earlier_weights > 0).all()


def test_overfit_upstream_classifier_gets_no_positive_weight():
    labels = np.arange(400) // 40 % 2
    rows = np.arange(400)
    # Each term occurs in 40 rows, all in one fold, so it has no predictive value for out-of-fold rows.
    features = TermMatrix(rows, rows // 40, np.ones(400), (400, 10))
    labels[160:] = 0
    targets = np.column_stack([labels, labels])
    weights = np.ones(400)
    grouped_model, interleaved_model = (
        fit_category_classifiers(features, targets, weights, folds)[1]
        for folds in (rows // 80 % 4, rows % 4)
    )
    assert grouped_model.earlier_weights[0] <= 0 < interleaved_model.earlier_weights[0]


def test_classifies_rows_independently_and_preserves_columns(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        "w5 " * 200_000,
        "fine",
        "fine",
        "nincompoop",
        "w5 " * 5000 + "smite " * 40,
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, texts, [None, *range(10), 9, 10, 11])
    )
    filtered_df = drop_flagged(documents_df, chain, ["toxic"])
    assert filtered_df.columns == documents_df.columns
    assert filtered_df.collect() == documents_df.collect()[:-2]
    scored_df = with_probabilities(with_probabilities(documents_df, chain), chain)
    assert scored_df.columns == [
        *documents_df.columns,
        "p_insult",
        "p_threat",
        "p_toxic",
    ]


def test_empty_training_set_flags_no_documents(spark):
    chain = fit_classifier_chain(
        make_corpus(spark, []), spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert (
        drop_flagged(make_corpus(spark, ["nincompoop"]), chain, CATEGORIES).count() == 1
    )
    assert with_probabilities(make_corpus(spark, []), chain).collect() == []


def test_held_out_precision_and_recall(spark, samples):
    documents_df, labels_df = (
        read(spark, str(samples / "sf0.1")) for read in (read_documents, read_labels)
    )
    chain = fit_classifier_chain(
        documents_df, labels_df.filter("doc_id % 4 != 0"), ["junk", "toxic"]
    )
    held_out_df = with_probabilities(
        documents_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    count_exprs = (
        "count_if(toxic AND p_toxic >= 0.5)",
        "count_if(p_toxic >= 0.5)",
        "count_if(toxic)",
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        *count_exprs
    ).first()
    assert (
        true_positives >= 0.97 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )
