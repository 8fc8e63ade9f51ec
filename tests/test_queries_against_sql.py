"""Each query with a reference SQL statement matches its columns, types and rows."""

import inspect

import pytest

from loanloom.queries import dashboard, reports, underwriting, warehouse
from loanloom.queries.catalogue import queries
from tests.results import assert_matches_sql, column

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

REPORTS = [
    name
    for name, (query, _) in QUERIES_WITH_SQL.items()
    if inspect.getmodule(query) in (reports, dashboard, underwriting)
]

# Queries that return rows or write tables even when the input has no loans.
EMPTY_INPUT_QUERIES = (
    "profile_raw_csv",
    "check_clean_loans",
    "control_totals",
    "risk_kpis",
    "profit_waterfall",
    "dashboard_refresh",
    "merge_servicing_updates",
    "stream_review_queue",
    "stream_latest_status",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_typical_and_edge_case_rows(spark, mixed_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, mixed_dir), mixed_dir, statement)


@pytest.mark.parametrize("name", REPORTS)
def test_null_sums_and_zero_divisors(spark, sparse_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, sparse_dir), sparse_dir, statement)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_tables(spark, empty_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, empty_dir), empty_dir, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (warehouse.clean_loans, warehouse.CLEAN_LOANS_WITHOUT_LOAN_ID_SQL),
        (warehouse.build_star_schema, warehouse.FACT_WITHOUT_LOAN_ID_SQL),
        (warehouse.export_serving_tables, warehouse.LEAN_FACT_WITHOUT_LOAN_ID_SQL),
        (warehouse.score_and_report, warehouse.SCORED_FACT_WITHOUT_LOAN_ID_SQL),
        (warehouse.incremental_star_load, warehouse.LOADED_FACT_WITHOUT_LOAN_ID_SQL),
    ],
    ids=["clean", "fact", "lean", "scored", "loaded"],
)
def test_tables_with_sequential_loan_ids(spark, mixed_dir, query, statement):
    result_df = query(spark, mixed_dir)
    assert_matches_sql(result_df.drop("loan_id"), mixed_dir, statement)
    assert column(result_df, "loan_id", "loan_id") == list(
        range(1, result_df.count() + 1)
    )
