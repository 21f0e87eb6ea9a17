"""Test that each report with a SQL equivalent returns the same rows as its DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lullcast.cli import find_reports
from lullcast.statements import build_statement, find_statement_files
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, data_folder, connect_duckdb_tables

REPORTS = find_reports()
REPORTS_WITH_SQL = sorted(REPORTS.keys() & find_statement_files().keys())
EXPENSIVE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "sample": data_folder("sf0.001"),
    }

    def compare(name, tables):
        result_df = REPORTS[name](spark, data_dirs[tables])
        assert_matches_sql(
            result_df, connect_duckdb_tables(data_dirs[tables]), build_statement(name)
        )
        return result_df

    selected_tests = [
        test for test in request.session.items if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(request, comparisons, capsys, name, tables):
    comparisons[request.node.name].result().explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in EXPENSIVE_OPERATORS if operator in plan]
