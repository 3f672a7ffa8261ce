"""Graph operations on users who click from the same IP addresses.

An IP with n users implies n^2 user-to-user edges. These are never materialized: the graph is kept as a bipartite
edge list of (``uid``, ``ip``) pairs, and labels propagate through an IP with one aggregation and one join.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clicksieve.functions.events import IS_CLICK
from clicksieve.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from clicksieve.storage import materialize, new_scratch_path

# Number of hash shards. Stored pairs are sorted by the shard of their key so lookups can skip most files.
SHARDS = 1024

# Up to this many bridge users, tracking the visited ones costs more than it saves.
FEW_BRIDGES = 100_000


def click_addresses(events: DataFrame) -> DataFrame:
    """Return the distinct (``uid``, ``ip``) pairs of click events, excluding placeholder values."""
    return (
        events.filter(f"{IS_CLICK} AND uid != '' AND ip NOT IN ('', 'unknown')")
        .select("uid", "ip")
        .distinct()
    )


def find_click_rings(pairs: DataFrame) -> DataFrame:
    """Assign each uid to a ring (connected component), identified by its smallest uid, with its uid and IP counts."""
    pairs = materialize(pairs)
    # Linking every user of an IP to one anchor user yields the same components as linking all pairs of users.
    anchors = pairs.groupBy("ip").agg(expr("min(uid) AS anchor"))
    anchor_edges = materialize(
        join_lookup(pairs, anchors, ["ip"]).select("uid", "anchor")
    )
    labels = connected_components(
        anchor_edges.filter("uid != anchor").toDF("a", "b")
    ).withColumnRenamed("node", "uid")
    members = materialize(
        anchor_edges.groupBy("uid")
        .agg(expr("count_if(uid = anchor) AS anchored_ips"))
        .join(labels, "uid", "left")
        .selectExpr("uid", "anchored_ips", "nvl(label, uid) AS label")
    )
    ring_totals = members.groupBy("label").agg(
        expr("min(uid) AS ring_id"),
        expr("count(*) AS ring_uids"),
        expr("sum(anchored_ips) AS ring_ips"),
    )
    return join_lookup(members, ring_totals, ["label"]).select(
        "uid", "ring_id", "ring_uids", "ring_ips"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with a representative node of its component as ``label``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node with the lowest
    hash among itself and its neighbours, and the edges are relabelled. With a new hash seed per iteration, the
    graph shrinks by a constant factor, so even a long chain needs only a logarithmic number of iterations.
    """
    label_mappings = []
    for seed in count():
        neighbours = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        candidates_sql = ", ".join(
            f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS name)"
            for endpoint in "ab"
        )
        label = expr(f"min(least({candidates_sql})).name AS label")
        mapping = materialize(neighbours.groupBy(expr("a AS node")).agg(label))
        label_mappings.append(mapping)
        for endpoint, other in ("ab", "ba"):
            edges = join_lookup(
                edges, mapping.toDF(endpoint, "label"), [endpoint]
            ).selectExpr(other, f"label AS {endpoint}")
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = join_lookup(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = resolved.selectExpr("node", "nvl(final, label) AS label")
    return labels


def compute_hop_distances(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable uid's minimum ``hops`` to a source and its ``nearest`` source (smallest uid on ties).

    Runs a breadth-first search over IPs until no new ones are reached. Only bridge users, those with multiple
    shared IPs, can extend a path, so the search skips all other users. Their distances are derived from their
    IPs at the end.
    """
    spark = pairs.sparkSession
    pairs = materialize(pairs)
    source_pairs = materialize(
        join_lookup(pairs, sources.select("uid"), ["uid"], "left_semi")
    )
    shared_ip_pairs = materialize(
        join_lookup(pairs, _find_repeated_keys(pairs, "ip"), ["ip"])
    )
    bridge_user_edges = _ShardedEdges(
        join_lookup(
            shared_ip_pairs, _find_repeated_keys(shared_ip_pairs, "uid"), ["uid"]
        )
    )

    scratch_path = new_scratch_path(spark, "hops")
    schema = "ip string, nearest string"
    level = source_pairs.groupBy("ip").agg(expr("min(uid) AS nearest"))
    for hops in count(1):
        level.write.parquet(f"{scratch_path}/hops={hops}")
        frontier = _Frontier.of(
            spark.read.schema(schema).parquet(f"{scratch_path}/hops={hops}"), "ip"
        )
        if not frontier.size:
            break
        # The graph is undirected, so any visited neighbour must be in the current or previous level.
        visited = spark.read.schema(schema).parquet(
            *{f"{scratch_path}/hops={depth}" for depth in (hops, max(hops - 1, 1))}
        )
        level = bridge_user_edges.cross(frontier).join(visited, "ip", "left_anti")

    ip_distances = spark.read.schema(f"{schema}, hops int").parquet(scratch_path)
    candidates = join_lookup(shared_ip_pairs, ip_distances, ["ip"]).unionByName(
        source_pairs.selectExpr("*", "uid AS nearest", "0 AS hops")
    )
    return (
        candidates.groupBy("uid")
        .agg(expr("min(struct(hops, nearest)) AS best"))
        .select("uid", "best.*")
    )


def _find_repeated_keys(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(key).count().filter("count > 1").select(key)


def _shard_id_sql(key: str) -> str:
    return f"int(pmod(xxhash64({key}), {SHARDS}))"


class _Frontier(NamedTuple):
    """BFS frontier of at most ``size`` uids or IPs (per ``key``), with their ``nearest`` sources and a shard filter."""

    rows: DataFrame
    key: str
    size: int
    in_shards: str = "true"

    @classmethod
    def of(cls, materialized_df: DataFrame, key: str) -> _Frontier:
        size, shards = materialized_df.selectExpr(
            "count(*)", f"collect_set({_shard_id_sql(key)})"
        ).first()
        return cls(
            materialized_df,
            key,
            size,
            f"shard IN ({', '.join(map(str, shards)) or 'NULL'})",
        )


class _ShardedEdges:
    """An edge list materialized twice, once sorted by uid shard and once by IP shard.

    Each step reads only the shards of its frontier. Visited users are pruned whenever they exceed half the total.
    """

    def __init__(self, pairs: DataFrame):
        self._store(pairs)

    def cross(self, ip_frontier: _Frontier) -> DataFrame:
        """Return the IPs that share a user with a frontier IP, each with its smallest source uid."""
        if self._size <= FEW_BRIDGES:
            return self._step(_Frontier(self._step(ip_frontier), "uid", self._size))
        self._crossed.append(_Frontier.of(materialize(self._step(ip_frontier)), "uid"))
        neighbour_ips = self._step(self._crossed[-1])
        if 2 * sum(frontier.size for frontier in self._crossed) > self._size:
            visited_uids = reduce(
                DataFrame.union,
                (frontier.rows.select("uid") for frontier in self._crossed),
            )
            self._store(
                join_lookup(self._by["uid"], visited_uids, ["uid"], "left_anti")
            )
        return neighbour_ips

    def _store(self, pairs: DataFrame) -> None:
        self._by, self._crossed = {}, []
        for key in ("uid", "ip"):
            sharded = pairs.selectExpr("uid", "ip", f"{_shard_id_sql(key)} AS shard")
            self._by[key] = pairs = materialize(
                sharded.hint("rebalance", "shard").sortWithinPartitions("shard")
            )
        self._size = pairs.select("uid").distinct().count()

    def _step(self, frontier: _Frontier) -> DataFrame:
        pairs = self._by[frontier.key].filter(frontier.in_shards)
        if frontier.size <= MAX_BROADCAST_ROWS:
            joined = pairs.join(broadcast(frontier.rows), frontier.key)
        else:
            joined = join_lookup(pairs, frontier.rows, [frontier.key])
        return joined.groupBy("ip" if frontier.key == "uid" else "uid").agg(
            expr("min(nearest) AS nearest")
        )
