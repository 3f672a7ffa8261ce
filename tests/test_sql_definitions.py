"""Tests that every job with a SQL definition returns the same result as that SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from clicksieve.cli import jobs
from tests.datasets import write_edge_case_tables
from tests.support import assert_matches_sql, write_tables

JOBS = jobs()

# A job's SQL definition is the upper-case constant of the same name in the sibling `<module>_sql` module.
SQL_DEFINITIONS = {
    name: definition
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        definition := getattr(
            import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


def test_only_approximate_ml_and_clock_dependent_jobs_lack_sql_definition():
    assert JOBS.keys() - SQL_DEFINITIONS.keys() == {
        "anomaly_detection_wall_clock",
        "anomaly_file_rolling",
        "ctr_anomalies_by_run",
        "heavy_clickers_approx",
        "measure_quantiles_approx",
        "window_audience_approx",
        "behaviour_clusters",
        "bot_classifier",
        "outlier_scores",
        "stored_model_scores",
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, tmp_path_factory):
    """Yield futures for all selected comparisons, run concurrently because one small job leaves most cores idle."""
    data_dirs = {
        "sample": str(samples / "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]),
            data_dirs[tables],
            SQL_DEFINITIONS[name],
        )

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
