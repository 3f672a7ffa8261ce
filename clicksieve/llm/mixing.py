"""Resample a corpus to target mixture weights when documents have soft domain assignments.

A document with t tokens, posteriors p and sampling rate r contributes r * t * p[d] expected tokens to domain d. Rates
are fitted by accelerated projected gradient descent on the squared errors between these sums and the targets, each
divided by the domain's available tokens. With that scaling, and distances between rates weighted by tokens, a step
size of 1 is always stable, and a rate's update is the dot product of its posteriors with a vector shared by all
documents. Rates therefore need not be stored between iterations: every task replays the step history and returns one
sum per domain.

Every source, however many there are, is initialized to the rate that gives it exactly its weight. The fit maintains
these weights by treating sources as additional domains with hard assignments. As every token then counts twice, the
step size is halved. Per-source totals and gradients stay in a DataFrame, which each iteration joins to the documents.

The maximum feasible budget is approached from above. Interpreted as dual prices, each gradient gives an upper bound:
the dual value of any mixture, and so of feasible targets, cannot exceed that of sampling all positive-value documents
at the maximum rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from warnings import warn

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    first,
    least,
    lit,
    percentile,
    when,
)

from clicksieve.llm.corpus import deduplicate_by_id, store
from clicksieve.llm.runtime import Columns, map_chunks
from clicksieve.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_salted,
)

_SOURCES_PER_TASK = 1000
_ROUNDING = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: a weight per domain, and a token ``budget`` as a multiple of the corpus size.

    A budget of None selects the largest one at which rates up to ``max_rate`` meet the targets. It is not limited by
    domains with under ``stray_share`` of the tokens, nor by the smallest sources that together have at most that
    share. If the targets conflict, it falls back to what the scarcest domain or source can supply. In either case,
    missed targets trigger a warning.

    If ``source_exponent`` is set, sources are also weighted, in proportion to their token count raised to that power:
    1 preserves their current shares, and 0 weights them equally.
    """

    weights: Sequence[float]
    source_exponent: float | None = None
    budget: float | None = 1.0
    max_rate: float = 4.0
    # Maximum deviation of a domain or source from its target, as a fraction of the budget.
    tolerance: float = 0.0005
    max_passes: int = 100
    seed: int = 0
    # Maximum deviation of a source as a fraction of its own target, so that small sources are also constrained.
    source_tolerance: float = 0.01
    stray_share: float = 0.01
    # Replaces max_passes during the budget search, which converges more slowly because most rates are at a bound.
    max_search_passes: int = 500

    def __post_init__(self) -> None:
        budget = self.max_rate if self.budget is None else self.budget
        if min(self.weights) < 0 or min(sum(self.weights), budget, self.max_rate) <= 0:
            raise ValueError(
                "weights cannot be negative, and their sum, the budget and max_rate must be positive"
            )


@dataclass(frozen=True)
class _DescentState:
    """History of (momentum, per-domain gradient) steps, replayed with the source gradients to compute row rates."""

    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, chunk: pa.RecordBatch) -> np.ndarray:
        posteriors = _to_matrix(chunk["posteriors"])
        rates = prev_rates = chunk["start"].to_numpy()
        for (momentum, gradient), source_gradient in zip(
            self.steps, _to_matrix(chunk["gradients"]).T, strict=True
        ):
            unclipped = (
                rates
                + momentum * (rates - prev_rates)
                - posteriors @ gradient
                - source_gradient
            )
            rates, prev_rates = unclipped.clip(0, self.max_rate), rates
        return rates

    def worth(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Return each row's dual value: its token count times its negated latest gradient, floored at 0."""
        if not self.steps:
            return np.zeros(chunk.num_rows)
        gradient = (
            _to_matrix(chunk["posteriors"]) @ self.steps[-1][1]
            + _to_matrix(chunk["gradients"])[:, -1]
        )
        return np.maximum(-gradient, 0) * chunk["n_tokens"].to_numpy()


@dataclass(frozen=True)
class _Corpus:
    """Domain memberships, plus the available tokens and quota (target at a budget of 1) of each domain and source."""

    memberships: DataFrame
    supply: np.ndarray
    quotas: np.ndarray
    sources: DataFrame
    n_sources: int

    @classmethod
    def of(cls, memberships: DataFrame, config: MixtureConfig) -> _Corpus:
        weights = np.divide(config.weights, sum(config.weights))
        supply_exprs = (
            expr(f"nvl(sum(n_tokens * posteriors[{domain}]), 0)")
            for domain in range(len(weights))
        )
        supply = np.array(memberships.agg(*supply_exprs).first())
        sources = _compute_source_quotas(memberships, config.source_exponent)
        return cls(
            memberships, supply, weights * supply.sum(), sources, sources.count()
        )

    def with_steps(self, sources: DataFrame, state: _DescentState) -> DataFrame:
        """Join each row to its source's ``start`` and ``gradients``. An array join key makes the join null-safe."""
        join_key = array("source").alias("source_key")
        rows = self.memberships.select("*", join_key)
        lookup = sources.select(join_key, "start", "gradients")
        # Four gradients take as much memory as one narrow row.
        if self.n_sources * (1 + len(state.steps) / 4) <= MAX_BROADCAST_ROWS:
            return rows.join(broadcast(lookup), "source_key").drop("source_key")
        return join_salted(rows, lookup, ["source_key"]).drop("source_key")


def fit_sampling_rates(memberships: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a sampling ``rate`` and ``copies`` count to each row (``doc_id``, ``source``, ``n_tokens``, ``posteriors``).

    ``copies`` is the rate stochastically rounded using a hash of the id, so it is unbiased and deterministic. Rows
    with the same source and posteriors get the same rate. Infeasible targets are met as closely as possible, with a
    warning. Rows without posteriors belong to no domain, null token counts are treated as 0, and a null source is
    treated like any other source.
    """
    posteriors = array(
        *(
            expr(f"nvl(get(posteriors, {domain}), 0D)")
            for domain in range(len(config.weights))
        )
    )
    n_tokens = expr("bigint(nvl(n_tokens, 0)) AS n_tokens")
    memberships = store(
        memberships.select("doc_id", "source", n_tokens, posteriors.alias("posteriors"))
    )

    corpus = _Corpus.of(memberships, config)
    state, sources = (
        _fit_max_budget(corpus, config)
        if config.budget is None
        else _run_gradient_descent(corpus, config)
    )

    def add_rate(chunk: pa.RecordBatch) -> Columns:
        return dict(zip(chunk.column_names, chunk.columns), rate=state.rates(chunk))

    schema = "doc_id long, source string, n_tokens long, posteriors array<double>, rate double"
    rates = map_chunks(corpus.with_steps(sources, state), add_rate, schema)
    uniform_expr = f"shiftrightunsigned(xxhash64(doc_id, 'copies', {config.seed}), 11) / pow(2, 53)"
    return rates.selectExpr(
        "*", f"int(rate) + int({uniform_expr} < rate - int(rate)) AS copies"
    )


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document according to its ``copies`` in ``rates``, preserving all columns."""
    documents = deduplicate_by_id(documents)
    sampled_ids = broadcast_if_small(
        store(rates.selectExpr("explode(array_repeat(doc_id, copies)) AS doc_id"))
    )
    return documents.join(
        sampled_ids, documents["doc_id"] == sampled_ids["doc_id"]
    ).select(documents["*"])


def _compute_source_quotas(memberships: DataFrame, exponent: float | None) -> DataFrame:
    """Return ``tokens`` and ``quota`` per ``source``. The quota is null if there are no tokens or no exponent."""
    sizes = store(
        memberships.groupBy("source").agg(
            expr("sum(n_tokens) FILTER (WHERE n_tokens > 0) AS tokens")
        )
    )
    weight = F.pow("tokens", lit(exponent).cast("double"))
    total_weight, total_tokens = sizes.agg(F.sum(weight), F.sum("tokens")).first()
    return sizes.withColumn("quota", weight / total_weight * total_tokens)


def _fit_max_budget(
    corpus: _Corpus, config: MixtureConfig
) -> tuple[_DescentState, DataFrame]:
    """Fit the maximum budget, starting from what the scarcest non-negligible domain or source can supply."""
    has_quota = corpus.quotas > 0
    budget_limits = (
        config.max_rate * corpus.supply[has_quota] / corpus.quotas[has_quota]
    )
    is_negligible = corpus.supply[has_quota] < config.stray_share * corpus.supply.sum()
    corpus, budget = _cap_budget_by_sources(
        corpus,
        float(budget_limits[~is_negligible].min(initial=config.max_rate)),
        config,
    )
    return _run_gradient_descent(
        corpus,
        replace(config, budget=budget),
        search=bool((budget_limits >= budget).all()),
    )


def _cap_budget_by_sources(
    corpus: _Corpus, budget: float, config: MixtureConfig
) -> tuple[_Corpus, float]:
    """Cap the budget at what the sources can supply, redistributing the shortfall of negligible sources to the rest."""
    max_tokens = config.max_rate * col("tokens")
    quota = col("quota")
    budget_limit = max_tokens / quota
    weighted = corpus.sources.filter(quota.isNotNull())
    cap = weighted.agg(
        least(
            percentile(budget_limit, float(config.stray_share), col("tokens")),
            lit(budget),
        )
    )
    cap = cap.first()[0]
    n_capped, capped_tokens = (
        weighted.filter(budget_limit < cap).agg(count("*"), F.sum(max_tokens)).first()
    )
    if not n_capped:
        return corpus, cap

    warn(
        f"{n_capped} of {corpus.n_sources} sources are too small for their weights, which are cut to what they have"
    )
    min_limit, uncapped_quota = (
        weighted.filter(budget_limit >= cap)
        .agg(F.min(budget_limit), F.sum(quota))
        .first()
    )
    total_quota = weighted.agg(F.sum(quota)).first()[0]
    budget = min(budget, (capped_tokens + min_limit * uncapped_quota) / total_quota)
    target = when(budget_limit < cap, max_tokens).otherwise(
        quota * (budget * total_quota - capped_tokens) / uncapped_quota
    )
    return (
        replace(corpus, sources=corpus.sources.withColumn("quota", target / budget)),
        budget,
    )


def _run_gradient_descent(
    corpus: _Corpus, config: MixtureConfig, search: bool = False
) -> tuple[_DescentState, DataFrame]:
    """Fit the rates and return the domain steps and source gradients. With ``search``, lower the budget as needed."""
    state = _DescentState(config.max_rate)
    budget = float(config.budget)
    initial_rate = least(budget * expr("nvl(quota / tokens, 1)"), lit(config.max_rate))
    empty_gradients = array().cast("array<double>")
    sources = corpus.sources.withColumns(
        {"start": initial_rate, "gradients": empty_gradients, "total": lit(0.0)}
    )
    step_size = 1 if config.source_exponent is None else 0.5
    # A domain with less than one token in the whole corpus cannot be fitted, so it gets a zero gradient.
    inverse_supply = (corpus.supply >= 1) / np.maximum(corpus.supply, 1)

    totals = np.zeros(len(corpus.supply))
    momentum_steps = 0
    while True:
        targets = budget * corpus.quotas
        abs_tolerance = config.tolerance * targets.sum()
        sources = _compute_expected_tokens(corpus, sources, state)
        stats = _summarize_iteration(sources, budget, abs_tolerance, config)
        totals, prev_totals = np.array(stats["totals"]), totals
        max_error = max(np.abs(totals - targets).max(), stats["miss"])
        if max_error <= abs_tolerance and not stats["off_target"]:
            return state, sources
        if len(state.steps) >= (
            config.max_search_passes if search else config.max_passes
        ):
            break
        if state.steps:
            quota_dual_value = (
                stats["worth_of_quotas"] - state.steps[-1][1] @ corpus.quotas
            )
            if search and quota_dual_value > _ROUNDING * corpus.quotas.sum():
                upper_bound = config.max_rate * stats["worth"] / quota_dual_value
                if upper_bound <= config.stray_share:
                    return _run_gradient_descent(corpus, config)
                budget = min(budget, upper_bound)
            # A budget search never stops early on slow progress: it either meets its targets or lowers them.
            stalled = (
                not search
                and np.abs(totals - prev_totals).max() <= abs_tolerance / 100
                and not stats["moving"]
            )
            if stalled and momentum_steps == 0:
                break
            loss_delta = (
                (totals - targets) ** 2 - (prev_totals - targets) ** 2
            ) @ inverse_supply + stats["added_loss"]
            momentum_steps = 0 if stalled or loss_delta > 0 else momentum_steps + 1

        momentum = momentum_steps / (momentum_steps + 3)
        gradient = (
            step_size
            * (totals + momentum * (totals - prev_totals) - budget * corpus.quotas)
            * inverse_supply
        )
        state = replace(state, steps=(*state.steps, (momentum, gradient)))
        source_gradient = f"{step_size}D * (total + {momentum}D * (total - before) - {budget}D * quota) / tokens"
        sources = sources.withColumn(
            "gradients", expr(f"array_append(gradients, nvl({source_gradient}, 0))")
        )

    warn(
        f"after {len(state.steps)} passes the mixture has missed a target by {max_error / targets.sum():.2%} of its "
        f"budget, and {stats['off_target']} of {corpus.n_sources} sources are off their targets"
    )
    return state, sources


def _compute_expected_tokens(
    corpus: _Corpus, sources: DataFrame, state: _DescentState
) -> DataFrame:
    """Compute expected tokens per source (``total``, ``by_domain``) in one pass; ``before`` is the previous total."""

    def compute_partial_sums(chunk: pa.RecordBatch) -> Columns:
        encoded = chunk["source"].dictionary_encode(null_encoding="encode")
        source_indices = encoded.indices.to_numpy()
        expected = state.rates(chunk) * chunk["n_tokens"].to_numpy()
        by_domain = np.column_stack(
            [
                np.bincount(source_indices, expected * probs)
                for probs in _to_matrix(chunk["posteriors"]).T
            ]
        )
        return {
            "source": encoded.dictionary,
            "total": np.bincount(source_indices, expected),
            "worth": np.bincount(source_indices, state.worth(chunk)),
            "by_domain": pa.FixedSizeListArray.from_arrays(
                by_domain.ravel(), by_domain.shape[1]
            ),
        }

    schema = "source string, total double, worth double, by_domain array<double>"
    partial_sums = map_chunks(
        corpus.with_steps(sources, state).drop("doc_id"), compute_partial_sums, schema
    )
    previous = sources.selectExpr(
        "source", "tokens", "quota", "start", "gradients", "total AS before"
    )
    passthrough = (
        first(column, ignorenulls=True).alias(column) for column in previous.columns[1:]
    )
    by_domain = array(
        *(F.sum(col("by_domain")[domain]) for domain in range(len(corpus.supply)))
    )
    sums = (
        F.sum("total").alias("total"),
        F.sum("worth").alias("worth"),
        by_domain.alias("by_domain"),
    )
    aggregated = (
        partial_sums.unionByName(previous, allowMissingColumns=True)
        .groupBy("source")
        .agg(*passthrough, *sums)
    )
    return store(aggregated.coalesce(1 + corpus.n_sources // _SOURCES_PER_TASK))


def _summarize_iteration(
    sources: DataFrame, budget: float, abs_tolerance: float, config: MixtureConfig
) -> Row:
    """Return the per-domain ``totals`` and source convergence metrics after an iteration."""
    target = f"{budget}D * quota"
    tolerance = f"least({abs_tolerance}D, {float(config.source_tolerance)}D * {target})"
    totals = ", ".join(
        f"nvl(sum(by_domain[{domain}]), 0)" for domain in range(len(config.weights))
    )
    return sources.selectExpr(
        f"array({totals}) AS totals",
        f"nvl(max(abs(total - {target})), 0) AS miss",
        f"count_if(abs(total - {target}) > {tolerance}) AS off_target",
        f"count_if(quota IS NOT NULL AND abs(total - before) > {tolerance} / 100) AS moving",
        f"nvl(sum((pow(total - {target}, 2) - pow(before - {target}, 2)) / tokens), 0) AS added_loss",
        "nvl(sum(worth), 0) AS worth",
        "nvl(-sum(try_element_at(gradients, -1) * quota), 0) AS worth_of_quotas",
    ).first()


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
