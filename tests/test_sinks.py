"""Tests for text file sinks, compaction, aggregate tables and keyed tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicksieve import RollingPolicy, schemas
from clicksieve.plans.files import import_anomaly_lines
from clicksieve.sinks.compaction import compact_lines
from clicksieve.sinks.keyed import KeyedTable, TableLayout
from clicksieve.sinks.lines import write_anomaly_lines
from clicksieve.sinks.totals import AggregateSpec, AggregateTable
from clicksieve.sources.text import read_lines
from clicksieve.storage import StoragePath
from tests.brute_force import EDGE_CASE_UIDS
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    read_sorted_lines,
    failing_rename,
    get_file_mtimes,
    to_sorted_rows,
    read_published_files,
)


def anomalies(spark, rows):
    """Build a DataFrame of CTR anomalies from (uid, window end in seconds since midnight, value) tuples."""
    anomaly_rows = [
        (
            uid,
            MIDNIGHT_EPOCH_SECONDS + end - 1800,
            MIDNIGHT_EPOCH_SECONDS + end,
            "ctr",
            value,
        )
        for uid, end, value in rows
    ]
    return spark.createDataFrame(anomaly_rows, schemas.ANOMALY)


def write_file(path: str, lines: list[str]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_discard_only_deletes_paths_created_as_drafts(spark, output):
    write_file(f"{output}/theirs/file.txt", ["kept"])
    root = StoragePath(spark, output)
    with root.draft() as draft:
        draft.add_text_file("note", "made in this run")
        published_path = draft.move_to(root / "ours")
    published_path.discard()
    with pytest.raises(PermissionError):
        (root / "theirs").discard()
    assert root.names() == ["theirs"]


class TestLines:
    def test_values_use_shortest_representation(self, spark, output):
        formatted_values = [
            "2.0",
            "-0.25",
            "0.0",
            "0.001",
            "5.0E-4",
            "9999999.5",
            "1.0E7",
            "-1.7418E9",
            "0.3333333333333333",
        ]
        write_anomaly_lines(
            anomalies(spark, [("u", 0, float(text)) for text in formatted_values]),
            output,
            batch_id=0,
        )
        assert read_sorted_lines(output) == sorted(
            f"(u,{text})" for text in formatted_values
        )

    def test_escaped_lines_round_trip(self, spark, output):
        uids = [
            *EDGE_CASE_UIDS,
            r"two\nlines",
            "two\\\nlines",
            r"two\\nlines",
            "\r",
            r"\r",
        ]
        rows = [(uid, 0, (i - 4) / 7e3) for i, uid in enumerate(uids)]
        write_anomaly_lines(
            anomalies(spark, rows), f"{output}/lines", batch_id=0, escape=True
        )
        assert len(read_sorted_lines(f"{output}/lines")) == len(uids)
        totals_df = import_anomaly_lines(
            spark, f"{output}/lines", f"{output}/rejects", escape=True
        )
        assert to_sorted_rows(totals_df) == sorted(
            (uid, 1, value, "2025-03-13--00", "2025-03-13--00")
            for uid, _, value in rows
        )
        assert spark.read.parquet(f"{output}/rejects").isEmpty()

    def test_writes_are_idempotent_per_batch_id(self, spark, output):
        for batch_id in (0, 0, 1):
            write_anomaly_lines(anomalies(spark, [("u", 0, 1.0)]), output, batch_id)
        assert read_sorted_lines(output) == ["(u,1.0)"] * 2

    def test_no_file_exceeds_the_size_limit(self, spark, output):
        over_limit_rows = [("é" * (i % 40), 0, 1.0) for i in range(300)]
        at_limit_rows = [("x" * 93, 3600, 1.0)] * 10
        write_anomaly_lines(
            anomalies(spark, over_limit_rows + at_limit_rows),
            output,
            0,
            RollingPolicy(max_bytes=1000),
        )
        sizes = {
            name: Path(output, name).stat().st_size
            for name in read_published_files(output)
        }
        assert max(sizes.values()) <= 1000
        assert [size for name, size in sizes.items() if "--01/" in name] == [1000]
        assert read_sorted_lines(output) == sorted(
            f"({uid},1.0)" for uid, _, _ in over_limit_rows + at_limit_rows
        )

    def test_import_quarantines_malformed_lines(self, spark, output):
        # These lines are corrupted on purpose.
        malformed = ["", "u,1.0", "(u)", "(u,)", "(u,one)", "(u,1.0) ", "(u,1.0"]
        write_file(
            f"{output}/lines/ctr/2025-03-13--00/a.txt",
            ["(a,b,0.5)", "(,5.0E-4)", *malformed],
        )
        write_file(
            f"{output}/lines/ctr/2025-03-14--07/a.txt", ["(a,b,2.0)", "(a,b,2.0)"]
        )
        assert to_sorted_rows(
            import_anomaly_lines(spark, f"{output}/lines", f"{output}/rejects")
        ) == [
            ("", 1, 0.0005, "2025-03-13--00", "2025-03-13--00"),
            ("a,b", 3, 2.0, "2025-03-13--00", "2025-03-14--07"),
        ]
        assert sorted(
            row.line for row in spark.read.parquet(f"{output}/rejects").collect()
        ) == sorted(malformed)


class TestCompaction:
    @pytest.fixture
    def source(self, tmp_path) -> str:
        for i in range(24):
            bucket_dir = f"{tmp_path}/small/{'ctr' if i % 2 else 'click_delay'}/2025-03-13--0{i % 3}"
            write_file(f"{bucket_dir}/part-{i}.txt", ["(same,1.0)", f"(user-é{i},0.5)"])
        return f"{tmp_path}/small"

    def test_writes_one_file_per_bucket_and_is_idempotent(self, spark, source, output):
        source_mtimes = get_file_mtimes(source)
        compact_lines(spark, source, output)
        compacted_mtimes = get_file_mtimes(output)
        compact_lines(spark, source, output)
        assert len(compacted_mtimes) == 6
        assert (get_file_mtimes(source), get_file_mtimes(output)) == (
            source_mtimes,
            compacted_mtimes,
        )
        assert to_sorted_rows(
            read_lines(spark, output).drop("file_name")
        ) == to_sorted_rows(read_lines(spark, source).drop("file_name"))

    def test_resumes_interrupted_run_and_includes_new_files(
        self, spark, source, output
    ):
        with failing_rename("output/ctr", after=1), pytest.raises(
            Exception, match="storage is unavailable"
        ):
            compact_lines(spark, source, output, max_bytes=64)
        write_file(f"{source}/ctr/2025-03-13--00/part-late.txt", ["(late,1.0)"])
        compact_lines(spark, source, output, max_bytes=64)
        assert read_sorted_lines(output) == read_sorted_lines(source)
        assert max(file.stat().st_size for file in get_file_mtimes(output)) <= 64

    @pytest.mark.parametrize(
        "failing", ["output/_staged", "output/_replaced", "output/ctr"]
    )
    def test_recompacts_bucket_with_new_files_after_failure(
        self, spark, source, output, failing
    ):
        compact_lines(spark, source, output)
        unaffected_mtimes = get_file_mtimes(f"{output}/click_delay")
        write_file(f"{source}/ctr/2025-03-13--00/part-late.txt", ["(late,1.0)"])
        with failing_rename(failing), pytest.raises(
            Exception, match="storage is unavailable"
        ):
            compact_lines(spark, source, output)
        compact_lines(spark, source, output)
        assert len(read_published_files(output)) == 6
        assert sorted(
            row.line for row in read_lines(spark, output).collect()
        ) == read_sorted_lines(source)
        assert get_file_mtimes(f"{output}/click_delay") == unaffected_mtimes


class TestTotalsTable:
    TOTALS = AggregateSpec(
        "id bigint, visits bigint", ("id",), ("sum(visits) AS visits",)
    )

    def visits(self, spark, num_users):
        return spark.range(num_users).selectExpr("id", "1L AS visits")

    def test_batch_writes_only_incremental_changes(self, spark, output):
        table = AggregateTable(spark, output, self.TOTALS)
        table.add(self.visits(spark, 100_000), batch_id=0)
        mtimes_before = get_file_mtimes(output)
        table.add(self.visits(spark, 200), batch_id=1)
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in get_file_mtimes(output).keys() - mtimes_before.keys()
            )
            == 200
        )
        assert to_sorted_rows(table.read().groupBy("visits").count()) == [
            (1, 99_800),
            (2, 200),
        ]
        assert to_sorted_rows(table.read(of=spark.range(199, 201))) == [
            (199, 2),
            (200, 1),
        ]

    def test_compacts_segments_without_double_counting_batches(self, spark, output):
        AggregateTable(spark, output, self.TOTALS).add(
            self.visits(spark, 1), batch_id=0
        )
        table = AggregateTable(spark, output, self.TOTALS, pieces_per_fold=2)
        with failing_rename("0-2-1"), pytest.raises(OSError):
            table.add(self.visits(spark, 1), batch_id=2)
        for batch_id in (2, 3, 7, 7, 8):
            table.add(self.visits(spark, 1), batch_id)
        assert to_sorted_rows(AggregateTable(spark, output, self.TOTALS).read()) == [
            (0, 5)
        ]
        assert sorted(
            segment.name for segment in Path(output, "_pieces").iterdir()
        ) == ["0-0-0", "0-7-2", "8-8-0"]
        with pytest.raises(ValueError, match="another history"):
            table.add(self.visits(spark, 1), batch_id=3)


class TestKeyedTable:
    LAYOUT = TableLayout(
        "day int, name string, amount int", ("day", "name"), "part", "day"
    )

    def upsert(self, spark, table, rows, **options):
        table.upsert(spark.createDataFrame(rows, self.LAYOUT.schema), **options)

    def test_inserts_updates_and_deletes(self, spark, output):
        table = KeyedTable(spark, output, self.LAYOUT)
        assert table.is_new and table.read().isEmpty()
        self.upsert(spark, table, [(1, "a", 1), (1, None, 1), (2, "a", 1), (3, "a", 1)])
        self.upsert(
            spark,
            table,
            [(1, None, 2), (2, "a", None), (4, "a", 2), (5, "a", None)],
            delete_where="amount IS NULL",
        )
        assert to_sorted_rows(KeyedTable(spark, output, self.LAYOUT).read()) == [
            (1, "a", 1),
            (1, None, 2),
            (3, "a", 1),
            (4, "a", 2),
        ]
        assert len(list(Path(output).rglob("part=3"))) == 1

    def test_ignores_replayed_version_and_rejects_older_version(self, spark, output):
        table = KeyedTable(spark, output, self.LAYOUT)
        self.upsert(spark, table, [(1, "a", 1)], version=5)
        self.upsert(spark, table, [(1, "a", 2)], version=5)
        assert to_sorted_rows(table.read()) == [(1, "a", 1)]
        with pytest.raises(ValueError, match="another history"):
            self.upsert(spark, table, [(1, "a", 3)], version=4)

    def test_writer_only_cleans_up_its_own_superseded_versions(self, spark, output):
        self.upsert(spark, KeyedTable(spark, output, self.LAYOUT), [(1, "a", 0)])
        table = KeyedTable(spark, output, self.LAYOUT)
        for day, amount in [(2, 1), (1, 2), (1, 3), (1, 4)]:
            self.upsert(spark, table, [(day, "a", amount)])
        assert sorted(
            version_dir.name for version_dir in Path(output, "_versions").iterdir()
        ) == [f"version={version}" for version in (0, 1, 3, 4)]
        assert to_sorted_rows(table.read()) == [(1, "a", 4), (2, "a", 1)]
