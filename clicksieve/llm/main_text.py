"""Main text extraction from web pages, using a conditional random field (CRF) over each page's DOM tree.

Each node has a binary label: content if it contains any main text, boilerplate otherwise. Its features define a
unary potential, and a pairwise potential links it to its parent, so a one-word paragraph inside an article is kept
while a long one inside a sidebar is dropped. On a tree, one upward and one downward pass of sum-product message
passing give exact marginals, which are used both for extraction and for maximum-likelihood training.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from clicksieve.llm.corpus import sanitize_text
from clicksieve.llm.dom import Page, parse
from clicksieve.llm.fitting import log_softmax, minimise
from clicksieve.llm.page_features import NUM_EDGE_KINDS, extract_node_features
from clicksieve.llm.runtime import Columns, map_chunks
from clicksieve.llm.words import counts_to_offsets

MAX_EXAMPLES = 2_000

_L2_PENALTY = 2.0
_CHUNK_BYTES = 512 << 10
_TREE_SCHEMA = "parents array<int>, depths array<int>, edge_kinds array<int>, features array<array<string>>"


class Marginals(NamedTuple):
    """Marginal probabilities of each node's two states and each parent-child edge's four joint states."""

    nodes: np.ndarray
    edges: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class Forest:
    """A batch of page trees stored as flat arrays, so message passing is vectorized across nodes at each depth."""

    parents: np.ndarray
    edge_kinds: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, trees: Mapping[str, pa.Array] | pa.Table) -> Forest:
        sizes = pc.list_value_length(trees["parents"]).to_numpy()
        columns = (trees[name] for name in ("parents", "depths", "edge_kinds"))
        parents, depths, edge_kinds = (
            pc.list_flatten(column).to_numpy() for column in columns
        )
        levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        return cls(
            parents + np.repeat(counts_to_offsets(sizes)[:-1], sizes),
            edge_kinds,
            levels,
        )

    def marginals(self, node_scores: np.ndarray, edge_scores: np.ndarray) -> Marginals:
        """Run sum-product, given a content log-potential per node and a 2 x 2 log-potential table per edge kind."""
        roots = self.levels[0]
        pairwise = edge_scores[self.edge_kinds]
        subtree_scores = np.column_stack([np.zeros(len(node_scores)), node_scores])
        edges = np.zeros(pairwise.shape)
        nodes = np.zeros(subtree_scores.shape)
        for level in reversed(self.levels[1:]):
            joint = pairwise[level] + subtree_scores[level, None, :]
            messages = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(subtree_scores, self.parents[level], messages)
            edges[level] = np.exp(joint - messages[:, :, None])

        nodes[roots] = np.exp(log_softmax(subtree_scores[roots]))
        for level in self.levels[1:]:
            edges[level] *= nodes[self.parents[level], :, None]
            nodes[level] = edges[level].sum(axis=1)
        return Marginals(
            nodes,
            edges,
            np.logaddexp(subtree_scores[roots, 0], subtree_scores[roots, 1]).sum(),
        )


@dataclass(frozen=True)
class ContentModel:
    """Fitted CRF parameters: a weight for each of a few hundred features and a log-potential table per edge kind."""

    features: list[str]
    weights: np.ndarray
    edge_scores: np.ndarray

    def blocks(self, htmls: list[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks with their content probabilities."""
        pages = [parse(html) for html in htmls]
        trees = _encode_trees(pages)
        node_features = trees["features"].flatten()
        feature_ids = (
            pc.index_in(node_features.flatten(), pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        scores = np.bincount(
            node_features.value_parent_indices().to_numpy(),
            np.append(self.weights, 0)[feature_ids],
        )
        content_probs = (
            Forest.of(trees).marginals(scores, self.edge_scores).nodes[:, 1].tolist()
        )
        return [
            [
                (node.text, content_probs[offset + node.number])
                for node in page.nodes
                if node.text
            ]
            for page, offset in zip(pages, trees["parents"].offsets.to_pylist())
        ]


def fit_content_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ContentModel:
    """Fit the model on at most ``max_examples`` labelled pages: ``html`` and its main ``text``, one block per line."""
    examples = examples.select(sanitize_text("html"), sanitize_text()).withColumn(
        "pick", xxhash64("html", "text")
    )
    sample_keys = examples.select("pick").distinct().orderBy("pick").limit(max_examples)
    sample = examples.join(broadcast(sample_keys), "pick").dropDuplicates(["pick"])
    trees = map_chunks(
        sample,
        _build_labelled_trees,
        f"pick long, {_TREE_SCHEMA}, content array<int>",
        _CHUNK_BYTES,
    ).toArrow()
    if not trees.num_rows:
        raise ValueError("there is no labelled page to learn from")
    return _fit_potentials(trees.sort_by("pick"))


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with the ``marginals`` of the retained blocks.

    The text contains the blocks whose marginal exceeds ``threshold``, one per line in document order, with character
    references decoded and whitespace collapsed. It is empty for null HTML or a page without content. Malformed HTML
    is parsed best-effort. Each input row yields one output row with no shuffle, and other columns are ignored.
    """

    def extract(chunk: pa.RecordBatch) -> Columns:
        scored = model.blocks(chunk["html"].to_pylist())
        content_blocks = [
            [(text, marginal) for text, marginal in blocks if marginal > threshold]
            for blocks in scored
        ]
        return {
            "page_id": chunk["page_id"],
            "url": chunk["url"],
            "text": [
                "\n".join(text for text, _ in blocks) for blocks in content_blocks
            ],
            "marginals": [
                [marginal for _, marginal in blocks] for blocks in content_blocks
            ],
        }

    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return map_chunks(
        pages,
        extract,
        "page_id long, url string, text string, marginals array<float>",
        _CHUNK_BYTES,
    )


def _fit_potentials(trees: pa.Table) -> ContentModel:
    """Fit potentials by L2-penalized maximum likelihood, matching expected to observed feature and state-pair counts."""
    forest = Forest.of(trees)
    labels = pc.list_flatten(trees["content"]).to_numpy()
    node_features = pc.list_flatten(trees["features"]).combine_chunks()
    node_ids = node_features.value_parent_indices().to_numpy()
    encoded = node_features.flatten().dictionary_encode()
    feature_ids = encoded.indices.to_numpy()
    n_features = len(encoded.dictionary)
    children = np.concatenate([np.zeros(0, int), *forest.levels[1:]])
    observed_edges = np.zeros((NUM_EDGE_KINDS, 2, 2))
    np.add.at(
        observed_edges,
        (
            forest.edge_kinds[children],
            labels[forest.parents[children]],
            labels[children],
        ),
        1,
    )
    observed = np.append(
        np.bincount(feature_ids, labels[node_ids], n_features), observed_edges
    )
    kind_one_hot = np.eye(NUM_EDGE_KINDS)[:, forest.edge_kinds]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals = forest.marginals(
            np.bincount(node_ids, weights[feature_ids]),
            weights[n_features:].reshape(-1, 2, 2),
        )
        expected = np.append(
            np.bincount(feature_ids, marginals.nodes[node_ids, 1], n_features),
            kind_one_hot @ marginals.edges.reshape(-1, 4),
        )
        loss = (
            marginals.log_partition
            - weights @ observed
            + _L2_PENALTY / 2 * (weights @ weights)
        )
        return loss, expected - observed + _L2_PENALTY * weights

    weights = minimise(objective, len(observed))
    return ContentModel(
        encoded.dictionary.to_pylist(),
        weights[:n_features],
        weights[n_features:].reshape(-1, 2, 2),
    )


def _encode_trees(pages: list[Page]) -> dict[str, pa.Array]:
    columns = {"parents": [], "depths": [], "edge_kinds": [], "features": []}
    for page in pages:
        parents = [0, *(node.parent.number for node in page.nodes[1:])]
        depths = [0]
        for parent in parents[1:]:
            depths.append(depths[parent] + 1)
        features, edge_kinds = extract_node_features(page)
        for column, values in zip(
            columns.values(), (parents, depths, edge_kinds, features)
        ):
            column.append(values)
    return {name: pa.array(column) for name, column in columns.items()}


def _build_labelled_trees(chunk: pa.RecordBatch) -> Columns:
    """Build training trees, labelling the main text blocks and all their ancestors as content."""
    pages = [parse(html) for html in chunk["html"].to_pylist()]
    labels = []
    for page, text in zip(pages, chunk["text"].to_pylist()):
        lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
        is_content = [int(node.text in lines) for node in page.nodes]
        for node in reversed(page.nodes[1:]):
            is_content[node.parent.number] |= is_content[node.number]
        labels.append(is_content)
    return _encode_trees(pages) | {"pick": chunk["pick"], "content": labels}
