"""Check that every query with a SQL equivalent matches DuckDB's result for that statement."""

from surveystar.catalog import PACKAGES, get_all_queries, get_package_queries
from surveystar.statements import has_statement, load_statement
from tests.helpers import POPULATED_DATASETS, assert_matches_sql, parametrize_queries

STATEMENTS = {
    name: load_statement(f"{package}/{name}")
    for package in PACKAGES
    for name in get_package_queries(package)
    if has_statement(f"{package}/{name}")
}


@parametrize_queries(*STATEMENTS, tables=[*POPULATED_DATASETS, "empty"])
def test_query_matches_reference_sql(result, folder, name):
    assert_matches_sql(result, folder, STATEMENTS[name])
