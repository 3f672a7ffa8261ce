"""Near-duplicate clustering: generate candidates with Order MinHash and verify them with banded alignment.

Documents that share a sketch form a bucket, and buckets with the same minimum document id (the pivot) form a
candidate group. Groups are processed in tiles of bounded size, each of which emits only the edges that merge two
clusters. Most groups fit in one tile. An oversized group is split into slightly overlapping tiles that all include
its centre, the member whose sketches are the most frequent. This connects large sets of near duplicates in linear
time, whether they resemble each other or only their original. Members still in different clusters are then compared
exhaustively, so no candidate is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, first
from xxhash import xxh3_128_digest

from clicksieve.llm.alignment import banded_edit_distance
from clicksieve.llm.classes import find_connected_components
from clicksieve.llm.corpus import deduplicate_by_id, store, select_texts, filter_by_ids
from clicksieve.llm.order_minhash import Shingles, build_labelled_shingles, sketches
from clicksieve.llm.recurrence import (
    OCCURRENCE_SCHEMA,
    build_occurrences,
    find_repeated_occurrences,
)
from clicksieve.llm.runtime import Columns, map_chunks, map_groups
from clicksieve.llm.words import Words, offsets_to_group_ids
from clicksieve.operators.skew import (
    broadcast_if_small,
    join_lookup,
    join_salted,
    replicate_rows,
)

WORDS_PER_TILE = 50_000

# Approximate minimum documents per tile (even if they are very long), and how many also go to a second tile.
_LEAST_MEMBERS, _SHARED_MEMBERS = 4, 8

# Maximum number of tiles to which a single task replicates a centre's text.
_TILES_PER_SENDER = 256

# Floating-point tolerance, so that a similarity exactly at the threshold is not rounded below it.
_SLACK = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and candidate generation settings. Words are compared in lower case.

    Two texts match if their distinct shingles have a Jaccard similarity of at least ``shingle_similarity`` and their
    word edit distance is at most ``1 - edit_similarity`` times the longer text's length. For a pair whose shared
    shingles are in the same order, the false negative rate is about ``(1 - similarity ** sample) ** sketches``: with
    the defaults, three in a million at the threshold, and up to one in 200 for texts of under ten words.
    """

    shingle_words: int = 5
    shingle_similarity: float = 0.8
    edit_similarity: float = 0.8
    sketches: int = 24
    sample: int = 4


def cluster_near_duplicates(
    documents: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    words_per_tile: int = WORDS_PER_TILE,
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``, the minimum id in its cluster of near duplicates.

    The last column, ``kept``, is true where the two ids are equal. Texts with identical words always share a cluster
    and are compared only once. Null texts are treated as empty, and all blank texts form one cluster. Rows with a
    null id are dropped, rows that share an id are deduplicated (see ``deduplicate_by_id``), and other columns are
    ignored.
    """
    texts = deduplicate_by_id(select_texts(documents))
    schema = (
        "doc_id long, digest binary, size long, shingles long, sketches array<long>"
    )
    signatures = store(map_chunks(texts, partial(_compute_sketches, nearness), schema))
    candidate_groups = store(_build_candidate_groups(signatures, words_per_tile))

    edges = _links_in_tiles(_build_overlapping_tiles(candidate_groups, texts), nearness)
    clusters = store(find_connected_components(edges))

    unresolved = _find_unresolved_members(
        candidate_groups, clusters, signatures, texts, nearness
    )
    if unresolved is not None:
        tiles = _join_texts(
            store(_build_all_pairs_tiles(unresolved, words_per_tile // 2)), texts
        )
        clusters = find_connected_components(
            edges.unionByName(_links_in_tiles(tiles, nearness))
        )

    representatives = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id")
    )
    by_digest = representatives.join(
        clusters.toDF("first_id", "class_id"), "first_id", "left"
    )
    by_digest = by_digest.selectExpr("digest", "nvl(class_id, first_id) AS class_id")
    members = join_salted(signatures.select("doc_id", "digest"), by_digest, ["digest"])
    return members.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def drop_near_duplicates(
    documents: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id per cluster (see ``cluster_near_duplicates``), preserving all columns."""
    return deduplicate_by_id(
        filter_by_ids(
            documents, cluster_near_duplicates(documents, nearness).filter("kept")
        )
    )


def _build_candidate_groups(signatures: DataFrame, words_per_tile: int) -> DataFrame:
    """Return each member's ``doc_id`` and ``size``, with its group's ``pivot``, ``centre``, ``members``, ``tiles``."""
    distinct_docs = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        first("size").alias("size"),
        first("sketches").alias("sketches"),
    )
    entries = distinct_docs.selectExpr("doc_id", "size", "explode(sketches) AS sketch")
    buckets = entries.groupBy("sketch").agg(
        F.min("doc_id").alias("pivot"), count("size").alias("members")
    )
    collisions = join_lookup(entries, buckets.filter("members > 1"), ["sketch"])
    by_document = collisions.groupBy("doc_id", "size").agg(
        F.sum("members").alias("company"), collect_set("pivot").alias("pivots")
    )
    members = store(
        by_document.selectExpr("explode(pivots) AS pivot", "doc_id", "size", "company")
    )
    layouts = members.groupBy("pivot").agg(
        expr("max(struct(company, doc_id)).doc_id AS centre"),
        expr("count(*) AS members"),
        expr(
            f"ceil(least(sum(size) / {words_per_tile}, count(*) / {_LEAST_MEMBERS})) AS tiles"
        ),
    )
    return join_lookup(members.drop("company"), layouts, ["pivot"])


def _build_overlapping_tiles(
    candidate_groups: DataFrame, texts: DataFrame
) -> DataFrame:
    """Hash-partition each group's texts into tiles, assigning some to two tiles and replicating the centre to all."""
    is_replicated = expr("doc_id = centre AND tiles > 1")
    centres = _join_texts(
        candidate_groups.filter(is_replicated).select("doc_id", "pivot", "tiles"), texts
    )
    replicas = replicate_rows(centres, "tiles", _TILES_PER_SENDER)
    replicas = replicas.selectExpr("doc_id", "text", "pivot", "copy_no - 1 AS tile")

    primary, secondary = (
        f"pmod(xxhash64(doc_id, pivot, {seed}), tiles)" for seed in (1, 2)
    )
    is_shared = f"pmod(xxhash64(doc_id, pivot), members) < {_SHARED_MEMBERS} * tiles"
    tile = f"explode(array_distinct(array({primary}, if({is_shared}, {secondary}, {primary})))) AS tile"
    partitioned = _join_texts(
        candidate_groups.filter(~is_replicated).selectExpr("doc_id", "pivot", tile),
        texts,
    )
    return partitioned.unionByName(replicas).withColumn("class_id", col("doc_id"))


def _find_unresolved_members(
    candidate_groups: DataFrame,
    clusters: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    nearness: SimilarityConfig,
) -> DataFrame | None:
    """Return members of multi-tile groups that may still have missing edges, or None if all groups are resolved.

    Shared boilerplate can inflate a group with otherwise dissimilar documents. Most of them have too many unique
    shingles to match anything and are pruned in one linear pass.
    """
    oversized_groups = candidate_groups.filter("tiles > 1")
    if oversized_groups.count() == 0:
        return None
    members = oversized_groups.join(broadcast_if_small(clusters), "doc_id", "left")
    members = members.selectExpr(
        "pivot", "doc_id", "size", "nvl(class_id, doc_id) AS class_id"
    )
    unresolved = store(
        members.groupBy("pivot")
        .agg(expr("min(class_id) < max(class_id) AS divided"))
        .filter("divided")
    )
    if unresolved.count() == 0:
        return None
    members = members.join(broadcast_if_small(unresolved), "pivot", "left_semi")

    shingles = map_chunks(
        filter_by_ids(texts, members),
        partial(_shingle_occurrences, nearness),
        OCCURRENCE_SCHEMA,
    )
    shared_counts = (
        find_repeated_occurrences(shingles)
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )
    threshold = f"{nearness.shingle_similarity - _SLACK}D"
    eligible = shared_counts.join(
        signatures.select("doc_id", "shingles"), "doc_id"
    ).filter(f"shared >= {threshold} * shingles")
    members = store(members.join(eligible, "doc_id"))

    # Jaccard upper bound: any other document adds to the union at least its unique shingles, and at least those
    # in excess of this document's shared count.
    minima = members.groupBy("pivot").agg(
        expr("min(shingles - shared) AS own"), expr("min(shingles) AS total")
    )
    return join_lookup(members, minima, ["pivot"]).filter(
        f"shared >= {threshold} * (shingles + greatest(own, total - shared))"
    )


def _build_all_pairs_tiles(members: DataFrame, words_per_block: int) -> DataFrame:
    """Build tiles that cover every pair in a candidate group, except pairs already in its largest cluster.

    Members outside that cluster fill the first ``outer`` blocks, and the cluster fills the rest. Each tile pairs two
    blocks, at least one of which is an outer block.
    """
    cluster_sizes = members.groupBy("pivot", "class_id").agg(
        F.sum("size").alias("size")
    )
    layouts = cluster_sizes.groupBy("pivot").agg(
        expr("max(struct(size, class_id)).class_id AS largest"),
        expr(f"ceil((sum(size) - max(size)) / {words_per_block}) AS outer"),
        expr(f"ceil(max(size) / {words_per_block}) AS inner"),
    )
    block_pairs = join_lookup(
        members, layouts.filter("outer > 0"), ["pivot"]
    ).selectExpr(
        "*",
        "if(class_id = largest, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer)) AS block",
        "explode(sequence(0L, if(class_id = largest, outer, outer + inner) - 1)) AS partner",
    )
    tile = "least(block, partner) * (outer + inner) + greatest(block, partner) AS tile"
    return block_pairs.selectExpr("doc_id", "class_id", "pivot", tile)


def _join_texts(materialized: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(materialized), "doc_id")


def _links_in_tiles(tiles: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    return store(
        map_groups(
            tiles.groupBy("pivot", "tile"),
            partial(_link_similar_texts, nearness),
            "a long, b long",
        )
    )


def _read(
    texts: pa.Array, nearness: SimilarityConfig
) -> tuple[list[np.ndarray], Shingles]:
    """Return the word hashes of each lowercased text, and the labelled shingles of the whole batch."""
    words = Words.of(pc.utf8_lower(texts))
    hashes = words.hashes()
    hashes_by_text = [
        hashes[start:end] for start, end in pairwise(words.bounds.tolist())
    ]
    return hashes_by_text, build_labelled_shingles(
        hashes, words.counts, nearness.shingle_words
    )


def _compute_sketches(nearness: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    word_hashes, shingles = _read(chunk["text"], nearness)
    signatures = sketches(shingles, nearness.sketches, nearness.sample).view(np.int64)
    return {
        "doc_id": chunk["doc_id"],
        "digest": [xxh3_128_digest(hashes) for hashes in word_hashes],
        "size": np.diff(shingles.bounds),
        "shingles": np.add.reduceat(
            shingles.labels == 0, shingles.bounds[:-1], dtype=np.int64
        ),
        "sketches": pa.FixedSizeListArray.from_arrays(
            signatures.ravel(), nearness.sketches
        ),
    }


def _shingle_occurrences(nearness: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingles = _read(chunk["text"], nearness)[1].distinct()
    doc_indices = offsets_to_group_ids(shingles.bounds)
    positions = np.arange(len(doc_indices)) - shingles.bounds[doc_indices]
    return build_occurrences(
        shingles.hashes, chunk["doc_id"].to_numpy()[doc_indices], positions
    )


def _link_similar_texts(nearness: SimilarityConfig, tile: pa.Table) -> Columns:
    """Return the edges of a spanning forest that connects the matching clusters within one tile.

    Each cluster is expanded by comparing its members with unvisited texts only, so once the first of many near
    duplicates has been processed, the others have nothing left to compare.
    """
    tile = tile.sort_by("doc_id")
    cluster_ids = tile["class_id"].to_numpy()
    words, labelled = _read(tile["text"].combine_chunks(), nearness)
    shingles = labelled.distinct()
    sizes = np.diff(shingles.bounds)
    threshold = nearness.shingle_similarity - _SLACK
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    doc_indices = offsets_to_group_ids(shingles.bounds)[is_shared]
    unvisited = np.bincount(doc_indices, minlength=len(sizes)) >= threshold * sizes

    def visit_cluster(doc_index: int) -> list[int]:
        members = np.flatnonzero(unvisited & (cluster_ids == cluster_ids[doc_index]))
        unvisited[members] = False
        return members.tolist()

    edges, frontier = {"a": [], "b": []}, []
    while unvisited.any():
        frontier = frontier or visit_cluster(unvisited.argmax())
        current = frontier.pop()
        is_pending = unvisited[doc_indices]
        shared_ids = shared_ids[is_pending]
        doc_indices = doc_indices[is_pending]
        in_current = np.zeros(len(doc_freqs), bool)
        in_current[
            shingle_ids[shingles.bounds[current] : shingles.bounds[current + 1]]
        ] = True
        intersection_sizes = np.bincount(
            doc_indices[in_current[shared_ids]], minlength=len(sizes)
        )
        for candidate in np.flatnonzero(
            intersection_sizes
            >= threshold * (sizes + sizes[current] - intersection_sizes)
        ):
            max_edits = int(
                (1 - nearness.edit_similarity + _SLACK)
                * max(len(words[current]), len(words[candidate]))
            )
            if (
                unvisited[candidate]
                and banded_edit_distance(words[current], words[candidate], max_edits)
                is not None
            ):
                edges["a"].append(cluster_ids[current])
                edges["b"].append(cluster_ids[candidate])
                frontier += visit_cluster(candidate)
    return edges
