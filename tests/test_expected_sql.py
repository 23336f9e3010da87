"""Tests that compare each query with its DuckDB reference SQL on generated and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_source
from tests.duck import assert_same_rows, run_sql
from tillhouse import expected_sql
from tillhouse.catalog import JOBS

STATEMENTS = expected_sql.build_all_statements()
TESTED_SEPARATELY = {
    "raw_event_log",
    "raw_log_to_regions",
    "paged_feed_load",
    "cost_sheet_intake",
    "integrity_audit",
}


@pytest.fixture(scope="module")
def sources(sample, tmp_path_factory):
    return {
        "sample": sample,
        "empty": write_source(
            tmp_path_factory.mktemp("empty"), stores=[], lookup_rules=[]
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name, data):
        return JOBS[name](spark, sources[data]).toArrow()

    selected_cases = (
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "empty"])
def test_query_matches_reference_sql(results, sources, name, data):
    assert_same_rows(
        results[name, data].result(), run_sql(STATEMENTS[name], sources[data])
    )


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - STATEMENTS.keys() - TESTED_SEPARATELY)
)
@pytest.mark.parametrize("data", ["empty"])
def test_query_without_reference_sql_handles_empty_tables(results, name, data):
    result = results[name, data].result()
    if name.startswith("approx_"):
        assert result["orders"].to_pylist() == [0], "only the row for everything"
    else:
        assert result.num_rows == 0
