from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from clicksieve.llm.fingerprints import (
    DEFAULT_WIDTH,
    diff_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    generate_words,
    with_conflicting_columns,
)


def hash_paragraphs(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        (xxh64_intdigest(paragraph.encode(), 42) + 2**63) % 2**64 - 2**63
        for paragraph in paragraphs
    }


def assert_change_metrics(change, old: str | None, new: str | None) -> None:
    old = hash_paragraphs(old)
    new = hash_paragraphs(new)
    assert (change["removed"], change["added"]) == (
        sorted(old - new),
        sorted(new - old),
    )
    assert change["likeness"] == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )


def make_version_pairs(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "id int, old string, new string")


def test_decoding_recovers_exact_paragraph_diff(spark):
    rng = Random(0)
    pairs = [
        (old, new)
        for old in EDGE_CASE_TEXTS
        for new in (None, "a", "a\r\n\n a\nb", old)
    ]
    for _ in range(150):
        common, removed, added = (
            generate_words(rng, rng.choice([0, 1, 5, 30, 150])) for _ in range(3)
        )
        pairs.append(
            ("\n".join(removed + common), "\n\n".join(common[::-1] + added + added))
        )
    comparison = compare_versions(
        with_conflicting_columns(make_version_pairs(spark, pairs)), "old", ["new"]
    )
    changes = collect_by_id(comparison, "new_change")
    for pair_id, pair in enumerate(pairs):
        assert_change_metrics(changes[pair_id], *pair)
    assert {change["width"] for change in changes.values()} >= {
        DEFAULT_WIDTH,
        8 * DEFAULT_WIDTH,
    }


def test_default_width_decodes_small_diff_in_long_text(spark):
    lines = [f"line {i}" for i in range(30_000)]
    pairs = [
        ("\n".join(lines), "\n".join([*lines[3:], "new"])),
        ("\n".join(lines[:5000]), "\n".join(lines[2500:7500])),
    ]
    actual = collect_by_id(
        compare_versions(make_version_pairs(spark, pairs), "old", ["new"]),
        "new_change",
        "old_fingerprint",
    )
    for pair_id, pair in enumerate(pairs):
        assert_change_metrics(actual[pair_id][0], *pair)
    assert actual[0][0]["width"] == DEFAULT_WIDTH and len(actual[0][1]) < 4000


def test_diffs_stored_fingerprints_without_source_text(spark):
    long_text = "\n".join(map(str, range(500)))
    pairs = [
        ("a\nb\nc", "b\nc\nd\ne"),
        (None, ""),
        (long_text, f"{long_text}\nmore"),
        (long_text, ""),
    ]
    comparison = compare_versions(
        make_version_pairs(spark, pairs), "old", ["new"]
    ).withColumn("again", fingerprint(col("old")))
    assert comparison.filter("again != old_fingerprint").count() == 0
    stored = spark.createDataFrame(
        comparison.select("id", "old_fingerprint", "new_fingerprint").toArrow()
    )
    changes = collect_by_id(
        stored.withColumn("change", diff_fingerprints(stored[1], stored[2])), "change"
    )
    for pair_id in range(3):
        assert_change_metrics(changes[pair_id], *pairs[pair_id])
    assert changes[3] is None


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    comparison = compare_versions(
        spark.range(0).selectExpr("string(id) AS old", "'' AS new"), "old", ["new"]
    )
    assert comparison.columns == [
        "old",
        "new",
        "old_fingerprint",
        "new_fingerprint",
        "new_change",
    ]
    assert_no_python_udfs(comparison)
    assert comparison.collect() == []
