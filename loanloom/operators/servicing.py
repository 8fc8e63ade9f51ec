"""Loan histories built from a servicer feed with late-arriving, corrected and duplicate updates.

The feed is always reduced to the latest update per loan and day, or month, before any window or
join. This also removes duplicates and bounds skew, since each loan has at most one row per date.
"""

from pyspark.sql import DataFrame

from loanloom.functions import outcomes
from loanloom.functions.money import cents, cents_to_dollars
from loanloom.grouping import aggregate, get_last_per_key
from loanloom.rules import STANDARD_RULES, Rules

# Updates are ordered by effective date, with the update ID as the tiebreaker.
MESSAGE_ORDER = ("as_of_date", "update_id")


def filter_valid_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Drop updates with a null loan ID or date; select the ID, ordering columns and ``columns``."""
    valid_updates = updates.filter("id IS NOT NULL AND as_of_date IS NOT NULL")
    return valid_updates.selectExpr("id", *MESSAGE_ORDER, *columns)


def _latest_monthly_updates(updates: DataFrame, *columns: str) -> DataFrame:
    valid_updates = filter_valid_updates(
        updates, "last_day(as_of_date) AS month_end", *columns
    )
    return get_last_per_key(valid_updates, ["id", "month_end"], MESSAGE_ORDER)


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of loan status, each row valid until the next status change."""
    status_updates = filter_valid_updates(
        updates.filter("loan_status IS NOT NULL"), "loan_status"
    )
    loan_window = "OVER (PARTITION BY id ORDER BY as_of_date)"
    daily = get_last_per_key(
        status_updates, ["id", "as_of_date"], ["update_id"]
    ).selectExpr(
        "*",
        f"loan_status IS DISTINCT FROM lag(loan_status) {loan_window} AS starts_run",
        f"row_number() {loan_window} AS report_no",
        "count(*) OVER (PARTITION BY id) AS all_reports",
    )
    return daily.filter("starts_run").selectExpr(
        "id",
        "as_of_date AS valid_from",
        f"lead(as_of_date) {loan_window} AS valid_to",
        "loan_status",
        f"coalesce(lead(report_no) {loan_window}, all_reports + 1) - report_no AS reports",
    )


def count_status_transitions(updates: DataFrame) -> DataFrame:
    """Count status transitions between consecutive months, including unchanged statuses."""
    loan_window = "OVER (PARTITION BY id ORDER BY month_end)"
    monthly = _latest_monthly_updates(
        updates.filter("loan_status IS NOT NULL"), "loan_status"
    )
    transitions = monthly.selectExpr(
        f"lag(loan_status) {loan_window} AS from_status",
        "loan_status AS to_status",
        f"last_day(lag(month_end) {loan_window} + 1) = month_end AS adjacent",
    )
    return aggregate(
        transitions.filter("adjacent"),
        ["from_status", "to_status"],
        "count(*) AS moves",
    )


def roll_rates(transitions: DataFrame) -> DataFrame:
    """Add ``roll_rate``, each transition's share of all transitions from the same status."""
    return transitions.selectExpr(
        "*", "moves / sum(moves) OVER (PARTITION BY from_status) AS roll_rate"
    )


def _delinquency_exprs(rules: Rules) -> dict[str, str]:
    """Return SQL expressions for a loan's contribution to each delinquency metric."""
    is_open = f"NOT {outcomes.is_closed_status('loan_status', rules)}"
    return {
        "open_loans": f"int({is_open})",
        "late_loans": f"if({is_open} AND startswith(loan_status, 'Late'), 1, 0)",
        "defaulted_loans": f"int({outcomes.is_default_status('loan_status', rules)})",
        "balances": f"int({is_open} AND out_prncp IS NOT NULL)",
        "balance_cents": f"if({is_open}, coalesce({cents('out_prncp')}, 0), 0)",
    }


def month_end_delinquency(
    loans: DataFrame, updates: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build a month-end portfolio snapshot by grade for every month in the feed.

    To avoid exploding loans by month, each monthly update is converted to a delta from the loan's
    previous state, and a running sum applies the deltas to the opening totals.
    """
    metrics = _delinquency_exprs(rules)
    state = (
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in metrics.items())})"
    )
    opening = loans.selectExpr("id", "grade", f"{state} AS opening")
    latest_updates = _latest_monthly_updates(updates, "loan_status", "out_prncp")

    states = latest_updates.selectExpr("id", "month_end", f"{state} AS now").join(
        opening, "id"
    )
    states = states.selectExpr(
        "*",
        "coalesce(lag(now) OVER (PARTITION BY id ORDER BY month_end), opening) AS before",
    )
    deltas = states.selectExpr(
        "grade",
        "month_end",
        *(f"now.{name} - before.{name} AS {name}" for name in metrics),
    )

    months = aggregate(
        filter_valid_updates(updates), ["last_day(as_of_date) AS month_end"], "count(*)"
    )
    month_ends = months.selectExpr("array_sort(collect_list(month_end))").scalar()
    by_grade = aggregate(
        opening, ["grade"], *(f"sum(opening.{name}) AS {name}" for name in metrics)
    )
    month_spine = by_grade.withColumn("month_ends", month_ends).selectExpr(
        "*", "posexplode(month_ends) AS (month_no, month_end)"
    )
    opening_totals = month_spine.selectExpr(
        "grade",
        "month_end",
        *(f"if(month_no = 0, {name}, 0) AS {name}" for name in metrics),
    )

    monthly = aggregate(
        opening_totals.union(deltas),
        ["month_end", "grade"],
        *(f"sum({m}) AS {m}" for m in metrics),
    )
    window = "OVER (PARTITION BY grade ORDER BY month_end)"
    totals = monthly.selectExpr(
        "month_end", "grade", *(f"sum({m}) {window} AS {m}" for m in metrics)
    )
    return totals.selectExpr(
        "* EXCEPT (balances, balance_cents)",
        f"if(balances > 0, {cents_to_dollars('balance_cents')}, NULL) AS outstanding",
    )
