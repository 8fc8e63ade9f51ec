"""Funding over time: monthly budgets, year-over-year growth, and variance from budget or plan.

Loans and targets are pre-aggregated by period before being combined, so targets never fan out per
loan and only a few rows per month are shuffled.
"""

from collections.abc import Collection, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from loanloom.functions.money import (
    cents,
    cents_to_dollars,
    variance_from_target,
    rounded_ratio,
)
from loanloom.functions.text import literal, array_literal
from loanloom.grouping import aggregate, get_last_per_key
from loanloom.operators.measures import Filters, apply_filters, roll_up
from loanloom.rules import CALENDAR_RANGE, UNKNOWN

GROWTH_FACTOR = 1.10
GRAINS = ("month", "quarter", "year")
BUDGET_YEARS = (2016, 2017, 2018)
FUNDING_MEASURES = ("loan_count", "funded_cents")

# Font colors for missed (red) and met (green) budgets.
RED = "#C62828"
GREEN = "#2E7D32"


def aggregate_monthly_funding(book: DataFrame) -> DataFrame:
    """Sum funding by issue month, grouping undated loans under a null month."""
    total = cents_to_dollars("sum(funded_cents)")
    return aggregate(book, ["issue_date AS month_start"], f"{total} AS funded")


def _compute_monthly_budget(book: DataFrame, growth: float) -> DataFrame:
    factor = Fraction(str(growth))
    month_window = "OVER (PARTITION BY month(month_start) ORDER BY month_start)"
    has_prior_year = f"add_months(lag(month_start) {month_window}, 12) = month_start"
    prior_year_cents = f"lag(funded_cents) {month_window}"
    budget_expr = rounded_ratio(
        prior_year_cents, str(100 * factor.denominator), 0, factor.numerator
    )
    monthly_funding = roll_up(book, ["issue_date AS month_start"], ["funded_cents"])
    return monthly_funding.selectExpr(
        "*",
        f"{has_prior_year} AS has_budget",
        f"if({has_prior_year}, {budget_expr}, NULL) AS budget_funded",
    )


def budget_monthly(book: DataFrame, growth: float = GROWTH_FACTOR) -> DataFrame:
    """Compute each month's budget as ``growth`` times its prior-year funding, in whole dollars.

    A month has a budget only if both it and the same month of the prior year have loans.
    """
    budgeted_months = _compute_monthly_budget(book, growth).filter("has_budget")
    return budgeted_months.selectExpr("month_start", "budget_funded")


def variance_columns(actual_cents: str, target_cents: str) -> list[str]:
    """Return SQL for ``variance`` in dollars and ``variance_pct`` as a fraction of the target."""
    variance_cents = variance_from_target(actual_cents, target_cents)
    return [
        f"{cents_to_dollars(variance_cents)} AS variance",
        f"try_divide({variance_cents}, {target_cents}) AS variance_pct",
    ]


def compute_budget_progress(
    book: DataFrame, growth: float = GROWTH_FACTOR
) -> DataFrame:
    """Return each month's funding, with its budget and variance where a budget exists."""
    return _compute_monthly_budget(book, growth).selectExpr(
        "month_start",
        f"{cents_to_dollars('funded_cents')} AS funded",
        "budget_funded AS budget",
        *variance_columns("funded_cents", cents("budget_funded")),
    )


def _build_monthly_entries(book: DataFrame, budget: DataFrame | None) -> DataFrame:
    """Build separate rows for each month's funding, prior-year funding and budget."""
    entries = roll_up(book, ["issue_date"], FUNDING_MEASURES).selectExpr(
        """stack(2,
            issue_date, true, loan_count, funded_cents, NULL,
            add_months(issue_date, 12), false, NULL, NULL, funded_cents
        ) AS (month_start, reported, loan_count, funded_cents, last_year_cents)""",
        "bigint(NULL) AS budget_cents",
    )
    if budget is None:
        return entries
    budget_entries = budget.selectExpr(
        "month_start", "true AS reported", f"{cents('budget_funded')} AS budget_cents"
    )
    return entries.unionByName(budget_entries, allowMissingColumns=True)


def compute_time_measures(
    book: DataFrame,
    budget: DataFrame | None = None,
    grains: Sequence[str] = GRAINS,
    filters: Filters | None = None,
    days: tuple[date, date] | None = CALENDAR_RANGE,
) -> DataFrame:
    """Compare funding with the prior year and the budget for each period with loans or a budget.

    Includes loans issued in the date range ``days``, or all dated loans if it is None. A filter on
    ``issue_year`` selects the output periods without restricting the prior-year lookback.
    Other filters apply only to loans, because month is the budget's only dimension.
    """
    loan_filters = dict(filters or {})
    period_filters = (
        {"issue_year": loan_filters.pop("issue_year")}
        if "issue_year" in loan_filters
        else {}
    )
    date_predicate = (
        f"BETWEEN DATE '{days[0]}' AND DATE '{days[1]}'" if days else "IS NOT NULL"
    )
    filtered_book = apply_filters(book, loan_filters).filter(
        f"issue_date {date_predicate}"
    )

    entries = _build_monthly_entries(filtered_book, budget).filter(
        f"month_start {date_predicate}"
    )
    entries = entries.selectExpr(
        "*",
        "year(month_start) AS issue_year",
        f"explode({array_literal(grains)}) AS grain",
    )
    measure_cols = ("loan_count", "funded_cents", "last_year_cents", "budget_cents")
    period_totals = aggregate(
        apply_filters(entries, period_filters),
        ["grain", "trunc(month_start, grain) AS period_start"],
        "bool_or(reported) AS reported",
        *(f"sum({name}) AS {name}" for name in measure_cols),
    )
    return period_totals.filter("reported").selectExpr(
        "grain",
        "period_start",
        "coalesce(loan_count, 0) AS loans",
        f"{cents_to_dollars('funded_cents')} AS total_funded",
        f"{cents_to_dollars('last_year_cents')} AS funded_ly",
        f"try_divide({variance_from_target('funded_cents', 'last_year_cents')}, last_year_cents) AS funded_yoy",
        f"{cents_to_dollars('budget_cents')} AS budget",
        *variance_columns("funded_cents", "budget_cents"),
        f"if(variance_pct < 0, {literal(RED)}, {literal(GREEN)}) AS variance_color",
    )


def funding_by_year(
    book: DataFrame,
    filters: Filters | None = None,
    days: tuple[date, date] | None = CALENDAR_RANGE,
) -> DataFrame:
    """Return loan count, funding and YoY growth by year, even if the prior year is filtered out."""
    return compute_time_measures(
        book, grains=["year"], filters=filters, days=days
    ).selectExpr(
        "year(period_start) AS year", "loans", "total_funded", "funded_ly", "funded_yoy"
    )


def budget_variance(
    book: DataFrame,
    budget: DataFrame,
    filters: Filters | None = None,
    years: Collection[int] = BUDGET_YEARS,
) -> DataFrame:
    """Compare filtered funding with the full annual budget for each year in ``years``."""
    filters = dict(filters or {})
    filters["issue_year"] = [
        year for year in years if year in filters.get("issue_year", years)
    ]
    yearly_measures = compute_time_measures(book, budget, ["year"], filters, days=None)
    return yearly_measures.selectExpr(
        "year(period_start) AS year",
        "total_funded",
        "budget",
        "variance",
        "variance_pct",
        "variance_color",
    )


def compute_plan_variance(book: DataFrame, plan_log: DataFrame) -> DataFrame:
    """Compare funding with the plan by year and grade, using the latest entry for each plan line."""
    latest_plan = get_last_per_key(plan_log, ["line_id"], ["entry_id"]).selectExpr(
        "year(month_start) AS year",
        f"coalesce(grade, {literal(UNKNOWN)}) AS grade",
        f"{cents('planned_funded')} AS planned_cents",
    )
    actuals = book.selectExpr("issue_year AS year", "grade", "funded_cents").filter(
        "year IS NOT NULL"
    )
    return aggregate(
        actuals.unionByName(latest_plan, allowMissingColumns=True),
        ["year", "grade"],
        f"{cents_to_dollars('sum(funded_cents)')} AS total_funded",
        f"{cents_to_dollars('sum(planned_cents)')} AS planned",
        *variance_columns("sum(funded_cents)", "sum(planned_cents)"),
    )
