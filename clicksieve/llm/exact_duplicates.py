"""Exact deduplication of texts, ignoring whitespace. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    unhex,
)

from clicksieve.llm.corpus import deduplicate_by_id, store, select_texts, filter_by_ids
from clicksieve.operators.skew import broadcast_if_small, join_salted


def first_128_bits(sha256: Column) -> Column:
    return unhex(left(sha256, lit(32)))


def find_exact_duplicate_groups(
    documents: DataFrame, content_hash: Callable[[Column], Column] = first_128_bits
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    The canonical document of a group has the most code points, with ties broken by smallest ``doc_id``. Returns
    every ``doc_id`` with its canonical ``keep_id``, the ``group_size``, a ``kept`` flag, and ``text_sha256``, the
    digest of its text without whitespace.

    Documents are grouped by a ``content_hash`` derived from that digest, which avoids shuffling text. The bytes
    within each group are then compared, and any group with a hash collision is split by its actual text.

    Null text is treated as empty, and all blank texts form one group. Rows with a null id are dropped, the rest are
    deduplicated by id (see ``deduplicate_by_id``), and other columns are ignored.
    """
    texts = deduplicate_by_id(select_texts(documents))
    n_chars = length("text").alias("n_chars")
    digests = texts.select(
        "doc_id", n_chars, sha2(_normalized_text(), 256).alias("text_sha256")
    )
    groups = store(
        _assign_canonical_ids(
            store(digests.withColumn("key", content_hash(col("text_sha256"))))
        )
    )

    candidates = broadcast_if_small(
        groups.filter("group_size > 1").select("doc_id", "keep_id")
    )
    candidate_texts = texts.join(candidates, "doc_id").select(
        "doc_id", "keep_id", n_chars, _normalized_text().alias("key")
    )
    # With map-side deduplication, each task shuffles a text only once, however many copies it reads.
    distinct_counts = (
        candidate_texts.select("keep_id", "key").distinct().groupBy("keep_id").count()
    )
    collisions = store(distinct_counts.filter("count > 1").select("keep_id"))
    if collisions.count():
        colliding_docs = candidate_texts.join(
            collisions, "keep_id", "left_semi"
        ).withColumn("text_sha256", sha2("key", 256))
        groups = groups.join(collisions, "keep_id", "left_anti").unionByName(
            _assign_canonical_ids(colliding_docs.drop("keep_id"))
        )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the canonical document of each group from ``find_exact_duplicate_groups``, with all columns unchanged."""
    return deduplicate_by_id(
        filter_by_ids(documents, find_exact_duplicate_groups(documents).filter("kept"))
    )


def _normalized_text() -> Column:
    """Remove whitespace from the text. Spaces are the most common case and are cheaper to remove without a regex."""
    return regexp_replace(replace("text", lit(" ")), r"[\x09-\x0D]+", "").cast("binary")


def _assign_canonical_ids(digests: DataFrame) -> DataFrame:
    canonical_id = expr("min(struct(-n_chars AS shortness, doc_id)).doc_id AS keep_id")
    groups = (
        digests.groupBy("key")
        .agg(canonical_id, expr("count(*) AS group_size"))
        .filter("group_size > 1")
    )
    return join_salted(digests, groups, ["key"], "left").selectExpr(
        "doc_id",
        "text_sha256",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1) AS group_size",
    )
