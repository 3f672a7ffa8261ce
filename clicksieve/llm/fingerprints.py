"""Fingerprints for computing paragraph-level diffs between texts. Runs entirely in the JVM.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Each paragraph's digest is
inserted into three cells, which hold a count, the XOR of their digests and the XOR of checksums. Subtracting two
tables cancels all common paragraphs. A pure cell, one with a single digest left, yields that digest, and removing
it from its other cells exposes more pure cells. If the difference is too large for the table, this peeling stalls
and is retried with larger tables.

Tables are sparse and their cells are merged by sort-based aggregation, so no step is quadratic in text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clicksieve.llm.corpus import sanitize_text

# Cells in each of the three subtables. A table can decode a difference of up to about twice this many paragraphs.
DEFAULT_WIDTH = 32

_NUM_SUBTABLES = 3
_GROWTH_BITS = 3
_MAX_RETRIES = 16
# Peeling that exceeds this many steps is treated as stalled; a larger table needs fewer steps.
_MAX_PEELING_STEPS = 24
_SIGNED_DIGESTS_TYPE = "array<struct<digest: bigint, sign: int>>"


def compare_versions(
    df: DataFrame,
    base_col: str,
    version_cols: Sequence[str],
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Fingerprint the text columns of each row, and compare each of ``version_cols`` with ``base_col``.

    Adds ``<column>_fingerprint`` for every text column and ``<column>_change`` for every version. The latter holds
    the digests of ``removed`` and ``added`` paragraphs, the Jaccard similarity (``likeness``), and the table
    ``width`` at which decoding succeeded. Existing columns with those names are replaced; all others are kept.

    A paragraph is a non-blank line trimmed of spaces and tabs; duplicates and order are ignored. Null text is
    treated as empty, and two texts without paragraphs have similarity 1. Rows are processed independently.
    """
    digests = {
        f"_{name}_digests": paragraph_digests(sanitize_text(name))
        for name in (base_col, *version_cols)
    }
    tables = {
        f"_{name}_table": _table(col(f"_{name}_digests"), lit(width))
        for name in (base_col, *version_cols)
    }

    def make_diff_input(name: str) -> Column:
        return struct(
            col(f"_{name}_digests").alias("digests"),
            col(f"_{name}_table").alias("table"),
        )

    results = {
        f"{name}_fingerprint": _serialize_fingerprint(col(f"_{name}_table"), width)
        for name in (base_col, *version_cols)
    }
    results |= {
        f"{name}_change": _reconcile(
            make_diff_input(base_col), make_diff_input(name), width
        )
        for name in version_cols
    }
    return (
        df.withColumns(digests)
        .withColumns(tables)
        .withColumns(results)
        .drop(*digests, *tables)
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_distinct(
        transform(F.filter(lines, lambda line: line != ""), lambda line: xxhash64(line))
    )


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's IBLT as ``width``, then the index, count, digest and checksum of each non-empty cell."""
    return _serialize_fingerprint(
        _table(paragraph_digests(coalesce(text, lit(""))), lit(width)), width
    )


def diff_fingerprints(before: Column, after: Column) -> Column:
    """Diff two serialized fingerprints without their texts. Returns null if the widths differ or are too small."""

    def compute_diff(pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        n_paragraphs = (
            aggregate(old["table"], lit(0), lambda acc, cell: acc + cell["count"])
            / _NUM_SUBTABLES
        )
        return _let(
            _peel(old["table"], new["table"], old["width"]),
            lambda peeled: when(
                _is_fully_peeled(peeled) & (old["width"] == new["width"]),
                _change(peeled, n_paragraphs),
            ),
        )

    return _let(
        struct(
            _parse_fingerprint(before).alias("old"),
            _parse_fingerprint(after).alias("new"),
        ),
        compute_diff,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Map a digest to one cell in each subtable."""
    indices = (
        pmod(xxhash64(digest, lit(subtable)), width) + subtable * width
        for subtable in range(_NUM_SUBTABLES)
    )
    return array(
        *(_make_cell(index, count, digest, F.hash(digest)) for index in indices)
    )


def _table(digests: Column, width: Column) -> Column:
    return _merge_cells(
        flatten(
            transform(digests, lambda digest: _digest_to_cells(digest, lit(1), width))
        )
    )


def _merge_cells(cells: Column) -> Column:
    """Merge cells with the same index and drop those that cancel to zero."""

    def add_cells(acc: Column, cell: Column) -> Column:
        digest, checksum = (
            acc[field].bitwiseXOR(cell[field]) for field in ("digest", "checksum")
        )
        return _make_cell(acc["place"], acc["count"] + cell["count"], digest, checksum)

    def sum_runs(sorted_cells: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return coalesce(
                get(sorted_cells, i)["place"] != get(sorted_cells, i - 1)["place"],
                lit(True),
            )

        def sum_run(start: Column, end: Column) -> Column:
            tail_indices = sequence(start + 1, end - 1)
            run_sum = aggregate(
                tail_indices,
                sorted_cells[start],
                lambda acc, i: add_cells(acc, sorted_cells[i]),
            )
            return when(end == start + 1, sorted_cells[start]).when(
                end.isNotNull(), run_sum
            )

        return _let(
            F.filter(sequence(lit(0), size(sorted_cells)), is_boundary),
            lambda boundaries: transform(
                boundaries, lambda start, i: sum_run(start, get(boundaries, i + 1))
            ),
        )

    sums = _let(sort_array(cells), sum_runs)
    return F.filter(
        sums,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _peel(old: Column, new: Column, width: Column) -> Column:
    """Subtract two tables and peel, returning the decoded signed digests (``found``) and residual cells (``left``)."""

    def make_state(remaining: Column, decoded: Column, stalled: bool) -> Column:
        return struct(
            remaining.alias("left"),
            decoded.alias("found"),
            lit(stalled).alias("stuck"),
            width.alias("width"),
        )

    def decode_pure_cells(cells: Column) -> Column:
        def select_by_sign(sign: int) -> Column:
            pure_cells = F.filter(
                cells,
                lambda cell: (cell["count"] == sign)
                & (cell["checksum"] == F.hash(cell["digest"])),
            )
            digests = array_distinct(pure_cells["digest"])
            return transform(
                digests,
                lambda digest: struct(digest.alias("digest"), lit(sign).alias("sign")),
            )

        return concat(select_by_sign(1), select_by_sign(-1))

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            deltas = flatten(
                transform(
                    decoded,
                    lambda entry: _digest_to_cells(
                        entry["digest"], -entry["sign"], width
                    ),
                )
            )
            next_state = make_state(
                _merge_cells(concat(state["left"], deltas)),
                concat(state["found"], decoded),
                False,
            )
            return when(size(decoded) > 0, next_state).otherwise(
                make_state(state["left"], state["found"], True)
            )

        return when(state["stuck"], state).otherwise(
            _let(decode_pure_cells(state["left"]), remove_digests)
        )

    negated = transform(
        new,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    initial_state = make_state(
        _merge_cells(concat(old, negated)), array().cast(_SIGNED_DIGESTS_TYPE), False
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PEELING_STEPS)), initial_state, peel_step
    )


def _is_fully_peeled(peeled: Column) -> Column:
    return size(peeled["left"]) == 0


def _reconcile(old: Column, new: Column, width: int) -> Column:
    """Decode the difference of two tables, retrying with larger tables rebuilt from the digests if peeling stalls."""
    initial_width = lit(width).cast("long")

    def reconcile(pair: Column) -> Column:
        def peel_at_width(new_width: Column) -> Column:
            return _peel(
                _table(pair["old"]["digests"], new_width),
                _table(pair["new"]["digests"], new_width),
                new_width,
            )

        def retry(state: Column, _: Column) -> Column:
            new_width = shiftleft(state["width"], _GROWTH_BITS)
            return when(_is_fully_peeled(state), state).otherwise(
                _let(new_width, peel_at_width)
            )

        def finish(state: Column) -> Column:
            return when(
                _is_fully_peeled(state), _change(state, size(pair["old"]["digests"]))
            )

        initial_state = _peel(pair["old"]["table"], pair["new"]["table"], initial_width)
        return aggregate(
            sequence(lit(1), lit(_MAX_RETRIES)), initial_state, retry, finish
        )

    return _let(struct(old.alias("old"), new.alias("new")), reconcile)


def _change(peeled: Column, n_old_paragraphs: Column) -> Column:
    def select_by_sign(sign: int) -> Column:
        return sort_array(
            F.filter(peeled["found"], lambda entry: entry["sign"] == sign)["digest"]
        )

    removed = select_by_sign(1)
    added = select_by_sign(-1)
    jaccard = coalesce(
        try_divide(n_old_paragraphs - size(removed), n_old_paragraphs + size(added)),
        lit(1.0),
    )
    width = peeled["width"]
    return struct(
        removed.alias("removed"),
        added.alias("added"),
        jaccard.alias("likeness"),
        width.alias("width"),
    )


def _serialize_fingerprint(table: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        unsigned_checksum = cell["checksum"].cast("long") + (1 << 31)
        return concat_ws(
            ".",
            *map(
                F.hex, (cell["place"], cell["count"], cell["digest"], unsigned_checksum)
            ),
        )

    return concat_ws(" ", lit(str(width)), transform(table, serialize_cell))


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(cell: Column) -> Column:
        index, count, digest, checksum = (
            conv(split_part(cell, lit("."), lit(field)), 16, -10).cast("long")
            for field in range(1, 5)
        )
        return _make_cell(
            index, count.cast("int"), digest, (checksum - (1 << 31)).cast("int")
        )

    cells = F.filter(split(serialized, " "), lambda _, i: i > 0)
    width = substring_index(serialized, " ", 1).cast("long")
    return struct(width.alias("width"), transform(cells, parse_cell).alias("table"))
