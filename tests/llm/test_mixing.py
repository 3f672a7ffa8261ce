from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clicksieve.llm import jobs, mixing
from clicksieve.llm.domains import predict_domain_memberships, fit_domain_classifier
from clicksieve.llm.mixing import MixtureConfig, fit_sampling_rates, resample
from clicksieve.llm.tokenizer import TokenizerFile
from corpus_pipeline import MIXTURE_WITHOUT_UPSAMPLING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    read_sample_rows,
    with_conflicting_columns,
)

MEMBERSHIP_SCHEMA = (
    "doc_id long, source string, n_tokens long, posteriors array<double>"
)
UNIFORM_WITHOUT_UPSAMPLING = replace(MIXTURE_WITHOUT_UPSAMPLING, weights=[1, 1])


@pytest.fixture
def tokenizer():
    return TokenizerFile.read(jobs.COUNTING_TOKENIZER)


def fit(
    spark,
    sources: list,
    tokens: np.ndarray,
    posteriors: np.ndarray,
    config: MixtureConfig,
) -> pa.Table:
    columns = {
        "doc_id": range(len(tokens)),
        "source": sources,
        "n_tokens": tokens,
        "posteriors": posteriors.tolist(),
    }
    return (
        fit_sampling_rates(spark.createDataFrame(pa.table(columns)), config)
        .toArrow()
        .sort_by("doc_id")
    )


def test_expected_token_shares_match_targets_with_soft_membership(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 6000)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 6000)
    fitted = fit(
        spark, ["one"] * 6000, tokens, posteriors, MixtureConfig([3, 4, 3], budget=0.8)
    )
    rates = fitted["rate"].to_numpy()
    copies = fitted["copies"].to_numpy()
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * tokens) @ posteriors / (0.8 * tokens.sum()) == pytest.approx(
        [0.3, 0.4, 0.3], abs=0.0005
    )
    assert (copies * tokens) @ posteriors / (0.8 * tokens.sum()) == pytest.approx(
        [0.3, 0.4, 0.3], abs=0.015
    )
    assert (np.abs(copies - rates) < 1).all()


def test_meets_source_and_domain_targets_jointly(spark):
    sources = np.array(
        ["dominant"] * 2500 + [None] * 100 + [f"small-{i}" for i in range(70)] * 4
    )
    posteriors = np.random.default_rng(1).dirichlet([0.3, 0.1], len(sources))
    config = MixtureConfig([2, 1], source_exponent=0.5, budget=0.25)
    rates = fit(spark, list(sources), np.full(len(sources), 10), posteriors, config)[
        "rate"
    ].to_numpy()
    shares = rates / (0.25 * len(sources))
    assert shares @ posteriors == pytest.approx([2 / 3, 1 / 3], abs=0.001)
    assert np.add.reduceat(shares, [0, 2500, 2600]) == pytest.approx(
        [0.25, 0.05, 0.7], abs=0.001
    )


def test_high_cardinality_sources_are_weighted_individually(spark):
    tokens = np.arange(100, 1100)
    sources = [None, *map(str, tokens[1:])]
    posteriors = np.full((1000, 2), 0.5)
    rates = fit(
        spark, sources, tokens, posteriors, MixtureConfig([1, 1], source_exponent=0.5)
    )["rate"].to_numpy()
    assert rates * tokens / tokens.sum() == pytest.approx(
        np.sqrt(tokens) / np.sqrt(tokens).sum()
    )


@pytest.mark.filterwarnings("error:after .* passes")
@pytest.mark.parametrize("broadcast", [True, False])
def test_many_sources_with_different_domain_distributions_meet_targets(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(2)
    source_ids = np.repeat(np.arange(120), 40)
    domain_priors = rng.dirichlet([4, 2, 2], 120)
    tokens = rng.integers(20, 200, 4800)
    posteriors = np.array(
        [rng.dirichlet(domain_priors[source_id] / 4) for source_id in source_ids]
    )
    sources = [f"source-{source_id}" if source_id else None for source_id in source_ids]
    rates = fit(
        spark,
        sources,
        tokens,
        posteriors,
        MixtureConfig([5, 4, 1], source_exponent=0.7),
    )["rate"].to_numpy()
    shares = rates * tokens / tokens.sum()
    weights = np.bincount(source_ids, tokens) ** 0.7
    assert np.bincount(source_ids, shares) == pytest.approx(
        weights / weights.sum(), rel=0.01
    )
    assert shares @ posteriors == pytest.approx([0.5, 0.4, 0.1], abs=0.0005)


def test_warns_when_small_source_misses_target(spark):
    tokens = np.array([10_000] * 100 + [10])
    with pytest.warns(UserWarning, match="1 of 101 sources"):
        fit(
            spark,
            list(map(str, range(101))),
            tokens,
            np.full((101, 2), 0.5),
            MixtureConfig([1, 1], source_exponent=0.7),
        )


@pytest.mark.filterwarnings("error:after .* passes")
@pytest.mark.parametrize(
    ("sources", "tokens", "posteriors", "largest"),
    [
        ("aa", [500, 500], [[1.0, 0.0], [0.0, 1.0]], 1.0),
        ("aa", [800, 200], [[1.0, 0.0], [0.0, 1.0]], 0.4),
        ("aa", [800, 200], [[0.9, 0.1], [0.1, 0.9]], 0.4),
        ("ab", [900, 100], [[0.5, 0.5], [0.5, 0.5]], 0.1 * (1 + 9**0.7)),
    ],
)
def test_maximizes_retained_tokens_without_upsampling(
    spark, sources, tokens, posteriors, largest
):
    tokens = np.array(tokens)
    posteriors = np.array(posteriors)
    retained_tokens = (
        fit(spark, list(sources), tokens, posteriors, UNIFORM_WITHOUT_UPSAMPLING)[
            "rate"
        ].to_numpy()
        * tokens
    )
    assert (
        retained_tokens <= tokens
    ).all() and retained_tokens.sum() / tokens.sum() == pytest.approx(
        largest, abs=0.002
    )
    assert retained_tokens @ posteriors / retained_tokens.sum() == pytest.approx(
        [0.5, 0.5], abs=0.001
    )


def test_undersized_source_does_not_limit_budget(spark):
    with pytest.warns(UserWarning, match="1 of 2 sources are too small"):
        fitted = fit(
            spark,
            ["large", None],
            np.array([100_000, 50]),
            np.full((2, 2), 0.5),
            UNIFORM_WITHOUT_UPSAMPLING,
        )
    assert fitted["rate"].to_numpy() == pytest.approx([1, 1])


@pytest.mark.parametrize(("sources", "tokens"), [("aa", [999, 1]), ("ab", [800, 200])])
def test_rare_domain_or_conflicting_targets_do_not_empty_corpus(spark, sources, tokens):
    with pytest.warns(UserWarning, match="the mixture has"):
        fitted = fit(
            spark,
            list(sources),
            np.array(tokens),
            np.eye(2),
            UNIFORM_WITHOUT_UPSAMPLING,
        )
    assert fitted["rate"].to_numpy() @ tokens > 399


def test_warns_when_target_exceeds_available_tokens(spark):
    rows = [
        (0, "a", 900, [1.0, 0.0, 0.0]),
        (1, "a", 100, [0.0, 1.0, 0.0]),
        (2, None, None, None),
    ]
    with pytest.warns(UserWarning, match="the mixture has"):
        fitted = fit_sampling_rates(
            spark.createDataFrame(rows, MEMBERSHIP_SCHEMA),
            MixtureConfig([0.45, 0.45, 0.1], max_rate=2),
        )
    assert collect_by_id(fitted, "rate") == pytest.approx({0: 0.5, 1: 2, 2: 1})


@pytest.mark.filterwarnings("ignore:after .* passes")
def test_resampled_row_counts_match_copies_for_edge_case_documents(spark, tokenizer):
    texts = ["aaa aab aba"] * 6 + ["zzz zyz"] * 3 + EDGE_CASE_TEXTS
    documents = with_conflicting_columns(
        make_corpus(
            spark, [*texts, texts[0], "nameless"], [*range(len(texts)), 0, None]
        )
    )
    documents = documents.withColumn("source", lit(None).cast("string"))
    labels = spark.createDataFrame(
        [(0, "a"), (6, "z"), (9, None), (None, "a"), (7, "?")],
        "doc_id long, domain string",
    )
    memberships = predict_domain_memberships(
        documents,
        fit_domain_classifier(documents, labels, ["a", "z", "unseen"]),
        tokenizer,
    )
    rates = fit_sampling_rates(memberships, MixtureConfig([1, 2, 0]))
    rows_by_id = collect_by_id(rates, "copies", "posteriors")
    assert len(rows_by_id) == len(texts)
    assert all(
        sum(posteriors) == pytest.approx(1) and posteriors[2] == 0
        for _, posteriors in rows_by_id.values()
    )
    resampled = resample(documents, rates)
    assert resampled.columns == documents.columns
    assert collect_by_id(resampled.groupBy("doc_id").count(), "count") == {
        doc_id: row[0] for doc_id, row in rows_by_id.items() if row[0]
    }


def test_handles_empty_documents_and_labels(spark, tokenizer):
    documents = make_corpus(spark, []).withColumn("source", lit("none"))
    classifier = fit_domain_classifier(
        documents, spark.createDataFrame([], "doc_id long, domain string"), ["a", "b"]
    )
    rates = fit_sampling_rates(
        predict_domain_memberships(documents, classifier, tokenizer),
        MixtureConfig([1, 1]),
    )
    assert resample(documents, rates).count() == 0


def test_job_meets_target_weights_and_classifies_unlabeled_documents(spark, samples):
    mixture = (
        jobs.domain_mixture(spark, str(samples / "sf0.01"))
        .toPandas()
        .set_index("doc_id")
    )
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        share = (
            mixture["rate"] * mixture["n_tokens"] * mixture[f"p_{domain}"]
        ).sum() / mixture["n_tokens"].sum()
        assert share == pytest.approx(weight, abs=0.001)
    labeled_ids = {
        row["doc_id"] for row in read_sample_rows(samples / "sf0.01", "labels")
    }
    unlabeled_rows = [
        row
        for row in read_sample_rows(samples / "sf0.01")
        if row["doc_id"] not in labeled_ids
    ]
    non_junk_rows = [
        row for row in unlabeled_rows if mixture["domain"][row["doc_id"]] != "junk"
    ]
    assert len(non_junk_rows) > 0.75 * len(unlabeled_rows)
    assert (
        np.mean(
            [mixture["domain"][row["doc_id"]] == row["lang"] for row in non_junk_rows]
        )
        > 0.95
    )
