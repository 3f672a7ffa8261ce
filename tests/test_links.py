"""Tests for click rings (connected components) and hop distances on graphs with long chains, ties and a high-degree IP."""

from __future__ import annotations

from clicksieve.operators import links
from clicksieve.operators.links import (
    click_addresses,
    compute_hop_distances,
    find_click_rings,
)
from tests.support import Event, assert_same_rows, create_dataframe


def build_user_ip_pairs(spark, clicks):
    return click_addresses(
        create_dataframe(spark, [Event(uid, "click", 0, ip) for uid, ip in clicks])
    )


def chain(prefix: str, length: int) -> list[tuple[str, str]]:
    return [
        (f"{prefix}-{i:04}", f"{prefix}-ip-{i + offset}")
        for i in range(length)
        for offset in (0, 1)
    ]


def test_rings_include_long_chains_and_high_degree_ips(spark):
    shared_ip_clicks = [(f"crowd-{i:04}", "gateway") for i in range(3000)]
    ignored_clicks = [
        ("loner", "unknown"),
        ("crowd-0000", "unknown"),
        ("", "gateway"),
        (None, "gateway"),
        ("no ip", None),
    ]
    assert_same_rows(
        find_click_rings(
            build_user_ip_pairs(
                spark,
                chain("chain", 500)
                + shared_ip_clicks
                + ignored_clicks
                + [("loner", "home"), ("loner", "work")],
            )
        ),
        [(f"chain-{i:04}", "chain-0000", 500, 501) for i in range(500)]
        + [(uid, "crowd-0000", 3000, 1) for uid, _ in shared_ip_clicks]
        + [("loner", "loner", 1, 2)],
    )


def test_hop_distances_traverse_high_degree_ip_and_chain_without_broadcast(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(links, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(links, "FEW_BRIDGES", 0)
    shared_ip_clicks = [(f"crowd-{i:04}", "chain-ip-2") for i in range(5000)]
    distances_df = compute_hop_distances(
        build_user_ip_pairs(session, chain("chain", 9) + shared_ip_clicks),
        create_dataframe(session, [("chain-0000",)], "uid_reviews"),
    )
    expected = [(f"chain-{hops:04}", hops) for hops in range(9)] + [
        (uid, 2) for uid, _ in shared_ip_clicks
    ]
    assert_same_rows(distances_df, [(*row, "chain-0000") for row in expected])


def test_hop_distances_use_nearest_source_and_break_ties_by_smallest_uid(spark):
    sources_df = create_dataframe(
        spark,
        [("chain-0000",), ("chain-0024",), ("alone",), ("never clicked",)],
        "uid_reviews",
    )
    expected = [
        (f"chain-{n:04}", min(n, 24 - n), "chain-0000" if n <= 12 else "chain-0024")
        for n in range(25)
    ]
    distances_df = compute_hop_distances(
        build_user_ip_pairs(
            spark, chain("chain", 25) + chain("clean", 3) + [("alone", "home")]
        ),
        sources_df,
    )
    assert_same_rows(distances_df, [*expected, ("alone", 0, "alone")])
