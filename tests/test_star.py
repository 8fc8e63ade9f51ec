"""Tests for the star schema and its data quality checks."""

from datetime import date

import pytest
from pyspark.sql import Row

from loanloom.operators import quality, star
from loanloom.plans import modelling
from loanloom.plans.dashboard import check_overview
from loanloom.plans.warehouse import STAR_TABLES, Warehouse
from loanloom.sources import folders
from tests.results import read_csv_rows, sort_rows, get_physical_plan
from tests.rows import make_loan, make_raw_loans_df

LOANS = [
    make_loan(grade="A", sub_grade=None),
    make_loan(grade="B", sub_grade=None, loan_status="Default"),
    make_loan(purpose=None, addr_state=None, dti=None),
]


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    target = Warehouse(folder)
    modelling.write_star(
        modelling.store_clean(make_raw_loans_df(spark, LOANS), target), target
    )
    return target


def test_calendar_includes_start_and_end_dates(spark):
    assert sort_rows(star.calendar(spark, (date(2016, 2, 29), date(2016, 3, 1)))) == [
        (date(2016, 2, 29), 2016, 1, 2, "Feb", "2016-02"),
        (date(2016, 3, 1), 2016, 1, 3, "Mar", "2016-03"),
    ]


def test_sub_grade_shared_by_two_grades_does_not_duplicate_loans(spark, warehouse):
    expected_grades = [(1, "B", "B1"), (2, "A", "Unknown"), (3, "B", "Unknown")]
    assert sort_rows(spark.table("dim_grade")) == expected_grades
    assert sort_rows(warehouse.star.fact().select("id", "grade_key")) == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    assert all(spark.catalog.tableExists(name) for name in STAR_TABLES)
    assert spark.table("fact_loans").filter("issue_year = 2015").count() == 3

    modelling.check_star(warehouse)
    modelling.check_clean_table(warehouse)
    rates_by_grade = read_csv_rows(warehouse.checks / "default_rate_by_grade")
    assert [(row["grade"], row["default_pct"]) for row in rates_by_grade] == [
        ("A", "0.0"),
        ("B", "50.0"),
    ]
    assert (
        read_csv_rows(warehouse.checks / "star_default_rate_by_grade") == rates_by_grade
    )
    assert read_csv_rows(warehouse.checks / "loans_per_year") == [
        {"issue_year": "2015", "n": "3"}
    ]


def test_detects_missing_dimension_members(spark, warehouse):
    incomplete_dim_df = spark.sql(
        "VALUES (1L, 'B', 'B1') AS dim(grade_key, grade, sub_grade)"
    )
    with warehouse.star.revised() as draft:
        draft.write("dim_grade", incomplete_dim_df)
    with pytest.raises(modelling.DataQualityError, match="'no_grade': 2"):
        modelling.check_star(warehouse)
    assert sort_rows(modelling.reconcile_default_rates(warehouse)) == [
        ("A", 1, None, 0.0, None, False),
        ("B", 2, 1, 50.0, 0.0, False),
    ]


def test_dimensions_too_large_to_broadcast_produce_same_fact(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(folders, "SMALL_TABLE_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with Warehouse(warehouse.root / "other").star.revised() as draft:
            modelling.store_dimensions(warehouse.clean.read(), draft)
        fact_df = star.build_fact(
            modelling.join_dimension_keys(warehouse.clean.read(), draft)
        )
        assert sort_rows(fact_df) == sort_rows(warehouse.star.fact())
        assert "Broadcast" not in get_physical_plan(fact_df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_detects_duplicate_and_null_loan_ids(spark):
    loan_id_expr = (
        "explode(array(0L, 1, 1, 1, -1, 32767, 32768, 65536, NULL)) AS loan_id"
    )
    other_exprs = [
        "0 AS is_default",
        "1 AS is_closed",
        "1 AS annual_inc",
        "1 AS issue_date",
    ]
    loans_df = spark.range(1).selectExpr(
        loan_id_expr, "double(NULL) AS dti", *other_exprs
    )
    assert quality.clean_table_summary(loans_df).first() == (9, 0, 9, 3, None, 9, None)


def test_overview_check_raises_on_control_total_mismatch():
    totals = Row(
        fact_rows=2, total_funded=101.0, total_interest=None, default_rate_pct=33.33
    )
    valid_kpis = {
        "loans": 2,
        "total_funded": 100.5,
        "interest_income": None,
        "default_rate": 1 / 3,
    }
    check_overview(Row(**valid_kpis), totals)
    invalid_kpis = {
        "loans": 3,
        "total_funded": 100.49,
        "interest_income": 0.0,
        "default_rate": 0.3334,
    }
    for name, value in invalid_kpis.items():
        with pytest.raises(modelling.DataQualityError, match=name):
            check_overview(Row(**{**valid_kpis, name: value}), totals)
