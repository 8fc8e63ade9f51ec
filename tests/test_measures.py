"""Tests for measures, filters and budgets on small loan books with hand-computed results."""

from datetime import date

import pytest

from loanloom.operators import budget, reports
from loanloom.operators.measures import (
    MEASURES,
    evaluate_measures,
    build_loan_book,
    roll_up,
)
from loanloom.queries import inputs
from tests.results import assert_same_rows, sort_rows
from tests.rows import make_loan, make_raw_loans_df


def make_loan_book(spark, loans):
    return build_loan_book(make_raw_loans_df(spark, loans))


@pytest.fixture
def gapped_book(spark):
    funding = {"Jan-2015": 1025.0, "Feb-2015": 2000.0, "Jan-2016": 1000.0}
    loans = [
        make_loan(issue_d=month, funded_amnt=amount)
        for month, amount in funding.items()
    ]
    return make_loan_book(
        spark, [*loans, make_loan(issue_d="Mar-2016", funded_amnt=500.0, grade="C")]
    )


def test_avg_rate_is_unweighted_in_reports_and_funding_weighted_in_measures(spark):
    book_df = make_loan_book(
        spark,
        [make_loan(funded_amnt=1000.0), make_loan(funded_amnt=3000.0, int_rate=20.0)],
    )
    assert reports.profit_by_grade(book_df).first().avg_int_rate == 15.0
    assert evaluate_measures(book_df, ["avg_interest_rate"]).first() == (0.175,)


def test_closed_funded_includes_loans_with_null_profit(spark):
    book_df = make_loan_book(
        spark,
        [make_loan(), make_loan(recoveries=None), make_loan(loan_status="Current")],
    )
    assert evaluate_measures(book_df, ["roi", "closed_funded"]).first() == (
        0.075,
        20000.0,
    )


def test_vintage_with_only_open_loans_has_null_default_rate(spark):
    book_df = make_loan_book(spark, [make_loan(loan_status="Current")])
    assert reports.vintage_report(book_df).first() == (2015, "B", 1, 0, 0, None, 100.0)
    assert reports.profit_by_grade(book_df).isEmpty()


def test_rollup_matches_loan_level_results(spark, mixed_dir):
    book_df = inputs.book(spark, mixed_dir)
    rollup_df = roll_up(book_df, ["grade", "issue_year", "risk_segment"])
    assert_same_rows(
        evaluate_measures(rollup_df, MEASURES, ["grade"]),
        evaluate_measures(book_df, MEASURES, ["grade"]),
    )
    assert_same_rows(
        reports.profit_by_grade(rollup_df), reports.profit_by_grade(book_df)
    )


def test_filters_select_values_or_null_and_can_be_ignored(spark):
    book_df = make_loan_book(
        spark, [make_loan(), make_loan(grade="C"), make_loan(issue_d="pending")]
    )
    measures = ["loans", "total_funded"]
    filters = {"grade": ["B"], "issue_year": [2015]}
    assert evaluate_measures(book_df, measures, filters=filters).first() == (1, 10000)
    assert evaluate_measures(
        book_df, measures, filters=filters, ignore=["grade"]
    ).first() == (2, 20000)
    assert evaluate_measures(
        book_df, measures, filters={"issue_year": [None]}
    ).first() == (1, 10000)
    assert evaluate_measures(book_df, measures, filters={"grade": []}).first() == (
        0,
        None,
    )


def test_high_risk_share_counts_high_risk_loans_across_segments(spark):
    book_df = make_loan_book(
        spark, [make_loan(), make_loan(grade="G"), make_loan(grade="G")]
    )
    measures = ["high_risk_share"]
    assert sort_rows(evaluate_measures(book_df, measures, ["risk_segment"])) == [
        ("1. Low", 2.0),
        ("3. High", 1.0),
    ]
    assert evaluate_measures(
        book_df, measures, filters={"risk_segment": ["1. Low"]}
    ).first() == (2.0,)


def test_budget_requires_loans_in_current_and_prior_year_month(gapped_book):
    assert sort_rows(budget.budget_monthly(gapped_book)) == [(date(2016, 1, 1), 1128.0)]
    assert sort_rows(budget.budget_monthly(gapped_book, 1.02)) == [
        (date(2016, 1, 1), 1046.0)
    ]


def test_prior_year_funding_includes_loans_outside_year_filter(gapped_book):
    targets_df = budget.budget_monthly(gapped_book)
    (year_row,) = budget.compute_time_measures(
        gapped_book, targets_df, ["year"], {"issue_year": [2016]}
    ).collect()
    assert (year_row.total_funded, year_row.funded_ly, year_row.variance) == (
        1500,
        3025,
        372,
    )
    assert year_row.variance_color == budget.GREEN


def test_grade_filter_applies_to_actuals_but_not_budget(gapped_book):
    targets_df = budget.budget_monthly(gapped_book)
    monthly_df = budget.compute_time_measures(
        gapped_book, targets_df, ["month"], {"grade": ["C"]}
    )
    result_df = monthly_df.select(
        "period_start", "total_funded", "variance", "variance_color"
    )
    assert sort_rows(result_df) == [
        (date(2016, 1, 1), None, -1128.0, budget.RED),
        (date(2016, 3, 1), 500.0, 500.0, budget.GREEN),
    ]
