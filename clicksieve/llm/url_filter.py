"""URL filtering with explicit allow/block rules, falling back to a learned tree of path templates per host.

Numbers and long hexadecimal ids in a path are first replaced with wildcards. The tree is then built level by level.
A branch keeps its literal segment only if enough URLs use it and its labels do not show it to be similar to its
siblings; other branches are merged into ``*`` along with their subtrees. A template is blocked when its bad-URL rate,
smoothed towards the rest of the host, reaches a threshold, so a few labels generalize to many unlabeled URLs.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from clicksieve.llm.corpus import store
from clicksieve.operators.skew import join_salted

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LONG_ID = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
# Fixed-size key for (host, template). Repeating both in every segment row would take space quadratic in path length.
_FAMILY_KEY = "unhex(sha2(concat(host, template), 256)) AS family"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree."""

    # Segments shared by fewer URLs than this become wildcards.
    min_urls: int = 5
    # Merge a branch if both it and its siblings have min_labels and their bad rates are within max_deviations (z-score).
    min_labels: int = 5
    max_deviations: float = 2.0
    # Optional maximum depth. At this level, the rest of the path is treated as one segment.
    levels: int | None = None
    # The prior's weight as a pseudo-count of labels, and the minimum smoothed bad rate at which a template is blocked.
    smoothing: float = 2.0
    reject_from: float = 0.8


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each row (``page_id``, ``url``, ``bad``), where ``bad`` is a label that is null for most rows.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the ``verdict`` (``allow`` or
    ``block``), and the URL's ``template`` with its ``purity`` (smoothed bad rate). Block rules win ties in length.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends at ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``. Without labels, no template is blocked. Every row is classified and counted,
    including duplicates. Other columns are ignored.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), col("bad").cast("boolean")
    )
    normalized_path = regexp_replace(
        regexp_replace("path", _LONG_ID, "{id}"), "[0-9]+", "{n}"
    )
    urls = store(urls.withColumn("shape", normalized_path))

    scored = join_salted(
        urls, learn_path_templates(urls, settings), ["host", "shape"]
    ).withColumn("fit", _longest_matching_rule(rules))
    template_verdict = f"if(purity >= {settings.reject_from}D, 'block', 'allow')"
    verdict = f"nvl(fit.verdict, {template_verdict}) AS verdict"
    return scored.selectExpr(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def learn_path_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` for each ``host`` and ``shape`` (a path with numbers and ids masked)."""
    counts = (
        expr("count(*) AS urls"),
        expr("count(bad) AS labels"),
        expr("count_if(bad) AS bad"),
    )
    segments = f"split(substr(shape, 2), '/', {settings.levels or -1}) AS segments"
    roots = (
        urls.groupBy("host", "shape")
        .agg(*counts)
        .selectExpr("*", segments, "'' AS template")
    )
    pending = store(
        roots.selectExpr("*", "monotonically_increasing_id() AS shape_id", _FAMILY_KEY)
    )
    global_bad_rate = pending.selectExpr(
        "nvl(sum(bad) / (sum(labels) + 1), 0)"
    ).first()[0]
    completed = pending.limit(0)
    while not pending.isEmpty():
        extended = store(_extend_templates(pending, settings))
        completed = completed.unionByName(extended.filter("size(segments) = 0"))
        pending = extended.filter("size(segments) > 0")

    template_counts = completed.groupBy("host", "template").agg(
        *_sum_columns("labels", "bad")
    )
    host_counts = completed.groupBy("host").agg(
        *_sum_columns("labels", "bad", prefix="host_")
    )
    prior_weight = f"{float(settings.smoothing)}D"
    prior = f"(host_bad - bad + {prior_weight} * {global_bad_rate}D) / (host_labels - labels + {prior_weight})"
    purities = join_salted(template_counts, host_counts, ["host"]).selectExpr(
        "host",
        "template",
        f"(bad + {prior_weight} * {prior}) / (labels + {prior_weight}) AS purity",
    )
    return join_salted(
        completed.select("host", "shape", "template"), purities, ["host", "template"]
    )


def _extend_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Move ``segments`` into each template, as literals or wildcards, up to and including the next branch point.

    Shapes that share a host and template (a ``family``) stay together until a literal branch splits them, so all
    levels up to that point are evaluated at once. A path needs one pass per branch point, regardless of its depth.
    """
    parent_keys = ["family", "level"]
    segments = shapes.selectExpr(
        "shape_id",
        "family",
        "urls",
        "labels",
        "bad",
        "posexplode(segments) AS (level, segment)",
    )
    branches = store(
        segments.groupBy(*parent_keys, "segment").agg(
            *_sum_columns("urls", "labels", "bad")
        )
    )
    family_counts = branches.groupBy(*parent_keys).agg(
        *_sum_columns("urls", "labels", "bad", prefix="family_")
    )

    # Two-proportion z-test of each branch against its siblings combined.
    sibling_labels = "(family_labels - labels)"
    pooled_rate = "(family_bad / family_labels)"
    rate_diff = f"bad / labels - (family_bad - bad) / {sibling_labels}"
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / labels + 1 / {sibling_labels}))"
    is_significant = (
        f"abs({rate_diff}) > {float(settings.max_deviations)}D * {std_error}"
    )
    literals = join_salted(
        branches.filter(f"urls >= {settings.min_urls}"), family_counts, parent_keys
    )
    literals = store(
        literals.filter(
            f"if(least(labels, {sibling_labels}) < {max(settings.min_labels, 1)}, true, {is_significant})"
        )
    )
    branch_points = (
        literals.filter("urls < family_urls")
        .groupBy("family")
        .agg(F.min("level").alias("fork"))
    )

    segments = join_salted(
        segments,
        literals.selectExpr(*parent_keys, "segment", "segment AS name"),
        [*parent_keys, "segment"],
        "left",
    )
    names = segments.groupBy("shape_id").agg(
        expr("sort_array(collect_list((level, nvl(name, '*') AS name))) AS names")
    )
    extended = join_salted(shapes, branch_points, ["family"], "left").join(
        names, "shape_id"
    )
    num_consumed = "nvl(fork + 1, size(segments))"
    template = expr(f"concat_ws('/', template, slice(names.name, 1, {num_consumed}))")
    remaining_segments = expr(f"slice(segments, {num_consumed} + 1, size(segments))")
    extended = extended.withColumns(
        {"template": template, "segments": remaining_segments}
    )
    return extended.select(*shapes.columns).drop("family").selectExpr("*", _FAMILY_KEY)


def _sum_columns(*columns: str, prefix: str = "") -> list[Column]:
    return [F.sum(column).alias(prefix + column) for column in columns]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the longest ``rule`` matching ``host`` and ``path`` and its ``verdict``, or null."""
    matches = []
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        host_matches = (col("host") == host.lower()) | col("host").endswith(
            f".{host.lower()}"
        )
        rule_struct = struct(lit(len(host + path)), lit(verdict), lit(host + path))
        matches.append(when(host_matches & col("path").startswith(path), rule_struct))
    return array_max(
        array(*matches).cast(
            "array<struct<length: int, verdict: string, rule: string>>"
        )
    )
