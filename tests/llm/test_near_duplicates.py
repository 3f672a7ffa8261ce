from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm import jobs, near_duplicates
from clicksieve.llm.alignment import banded_edit_distance
from clicksieve.llm.classes import find_connected_components
from clicksieve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from clicksieve.llm.order_minhash import build_labelled_shingles, sketches
from clicksieve.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)


def edit_distance(left: list, right: list) -> int:
    offsets = np.arange(len(right) + 1)
    right = np.array(right)
    row = offsets
    for i, item in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    words = [text.lower().split() for text in texts]
    shingles = [
        {tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1))} for doc in words
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 5 * len(
            shingles[a] & shingles[b]
        ) >= 4 * len(shingles[a] | shingles[b]):
            if 5 * edit_distance(words[a], words[b]) <= max(
                len(words[a]), len(words[b])
            ):
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(random: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = random.randrange(len(words))
        words[position : position + random.randint(0, 1)] = generate_words(
            random, random.randint(0, 1)
        )
    return words


def make_near_duplicate_corpus() -> list[str]:
    """Build a corpus with near-threshold groups, a chain of edits, a large cluster, and partially overlapping texts."""
    random, texts = Random(0), []
    for _ in range(12):
        original = generate_words(random, random.choice([12, 60, 200]))
        texts += [
            apply_random_edits(random, original, random.randrange(7)) for _ in range(5)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(random, texts[-1], 1))
    large_cluster_base = generate_words(random, 120)
    passage = generate_words(random, 70)
    texts += [
        apply_random_edits(random, large_cluster_base, random.randrange(5))
        for _ in range(90)
    ]
    for _ in range(30):
        texts.append(passage + generate_words(random, random.randrange(4, 50)))
        texts += [
            apply_random_edits(random, texts[-1], 1) for _ in range(random.randrange(2))
        ]
    random.shuffle(texts)
    return list(map(" ".join, texts))


@settings(database=None, deadline=None, max_examples=400)
@given(
    *[st.lists(st.integers(0, 2), max_size=14)] * 2, st.integers(0, 16), st.booleans()
)
def test_banded_edit_distance_matches_full_edit_distance(left, right, band, long_match):
    left, right = (
        [*side[:3], *[1] * 150 * long_match, *side[3:]] for side in (left, right)
    )
    distance = edit_distance(left, right)
    assert banded_edit_distance(np.array(left), np.array(right), band) == (
        distance if distance <= band else None
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    halves = np.arange(1, 201), np.arange(201, 401)
    texts = [
        np.concatenate(halves),
        np.concatenate(halves),
        np.concatenate(halves[::-1]),
        np.tile(halves, 3).ravel(),
    ]
    shingles = build_labelled_shingles(
        mix64(np.concatenate(texts).astype(np.uint64)),
        np.array(list(map(len, texts))),
        5,
    )
    original, *others = sketches(shingles, 400, 4)
    identical_score, swapped_score, repeated_score = (
        (original == other).mean() for other in others
    )
    assert identical_score == 1 and 0.06 < swapped_score < 0.2 and repeated_score < 0.05


@pytest.mark.parametrize("words_per_tile", [50_000, 150])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, words_per_tile):
    texts = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), words_per_tile=words_per_tile
    )
    assert collect_by_id(clusters_df, "class_id") == brute_force_clusters(texts)


def copies_near_each_other(random: Random, count: int) -> list[list[str]]:
    original = generate_words(random, 100)
    return [original + generate_words(random, 1) for _ in range(count)]


def copies_near_only_their_original(random: Random, count: int) -> list[list[str]]:
    original = generate_words(random, 100)
    copies = [original + generate_words(random, 18) for _ in range(count - 1)]
    copies.insert(count // 2, original)
    return copies


@pytest.mark.parametrize(
    ("flood", "deals"),
    [(copies_near_each_other, 3), (copies_near_only_their_original, 6)],
)
def test_large_cluster_is_connected_in_one_pass_over_small_tiles(
    spark, monkeypatch, flood, deals
):
    tile_sizes_by_pass = []
    original_links_in_tiles = near_duplicates._links_in_tiles
    texts = list(map(" ".join, flood(Random(3), 3000)))

    def record_tile_sizes(tiles, *args):
        tile_sizes_by_pass.append(
            [row["count"] for row in tiles.groupBy("pivot", "tile").count().collect()]
        )
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", record_tile_sizes)
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), words_per_tile=5000
    )
    assert collect_by_id(clusters_df, "class_id") == dict.fromkeys(range(3000), 0)
    (tile_sizes,) = tile_sizes_by_pass
    assert max(tile_sizes) < 100 and sum(tile_sizes) < deals * 3000


def test_threshold_is_inclusive_and_reordered_text_is_not_a_duplicate(spark):
    first, second, third = (generate_words(Random(seed), 104) for seed in range(3))
    texts = [first, first[:84], second, second[:83], third, third[35:] + third[:35]]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, list(map(" ".join, texts)))
    )
    assert collect_by_id(clusters_df, "class_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    random = Random(1)
    long_doc = generate_words(random, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(apply_random_edits(random, long_doc, 300)),
        "A",
        "twice",
        "twice",
        "nameless",
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, texts, [*range(13), 12, None])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_by_id(deduplicated_df, "text") == {
        doc_id: texts[doc_id] for doc_id in (0, 4, 5, 6, 7, 8, 9, 12)
    }


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("batches", [1, 30])
def test_connected_components_label_chains_and_stars_with_min_id(spark, batches):
    chain_nodes = Random(2).sample(range(-10, 10), 20)
    star_edges = [(150, leaf) for leaf in range(100, 140)]
    edges_df = spark.createDataFrame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges], "a long, b long"
    )
    expected = dict.fromkeys(chain_nodes, -10) | dict.fromkeys(
        [*range(100, 140), 150], 100
    )
    assert (
        collect_by_id(
            find_connected_components(edges_df.repartition(batches)), "class_id"
        )
        == expected
    )


def test_job_matches_brute_force(spark, samples):
    rows = sorted(read_sample_rows(samples / "sf0.001"), key=lambda row: row["doc_id"])
    expected = brute_force_clusters([row["text"] for row in rows])
    actual = collect_by_id(
        jobs.near_duplicates(spark, str(samples / "sf0.001")), "class_id"
    )
    assert actual == {
        rows[member]["doc_id"]: rows[root]["doc_id"]
        for member, root in expected.items()
    }
