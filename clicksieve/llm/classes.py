"""Group linked documents into connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.corpus import store
from clicksieve.llm.runtime import Columns, map_chunks
from clicksieve.operators.links import connected_components
from clicksieve.operators.skew import join_lookup, join_salted


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the edges (``a``, ``b``) with the minimum id in its component, as ``class_id``.

    Before any shuffle, each batch of edges is reduced to local components, each rooted at its minimum id.
    A document in several local components connects their roots, and only this much smaller graph is
    contracted in distributed passes. No task holds more than one batch, regardless of component size.
    """
    local_roots_df = store(map_chunks(links, _find_roots, "doc_id long, root long"))
    min_roots_df = store(
        local_roots_df.groupBy("doc_id").agg(F.min("root").alias("node"))
    )
    root_edges_df = (
        join_lookup(local_roots_df, min_roots_df, ["doc_id"])
        .filter("node < root")
        .selectExpr("node AS a", "root AS b")
    )
    labels_df = store(connected_components(store(root_edges_df.distinct())))
    components_df = join_lookup(
        labels_df,
        labels_df.groupBy("label").agg(F.min("node").alias("class_id")),
        ["label"],
    )
    return join_salted(min_roots_df, components_df, ["node"], "left").selectExpr(
        "doc_id", "nvl(class_id, node) AS class_id"
    )


def _find_roots(links: pa.RecordBatch) -> Columns:
    ids, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"doc_id": ids, "root": ids[roots]}
