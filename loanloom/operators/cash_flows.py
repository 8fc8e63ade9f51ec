"""Historical monthly collections and scheduled cash flow forecasts for open loans."""

from pyspark.sql import DataFrame

from loanloom.functions.money import cents, cents_to_dollars
from loanloom.functions.text import case_when
from loanloom.grouping import aggregate
from loanloom.operators.servicing import MESSAGE_ORDER, filter_valid_updates

FORECAST_MONTHS = 60

# Maps each collection type to its cumulative source column.
COLLECTION_COLUMNS = {
    "principal": "total_rec_prncp",
    "interest": "total_rec_int",
    "late_fees": "total_rec_late_fee",
    "recoveries": "recoveries",
}


def monthly_collections(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute collections by month and grade from the deltas of each loan's running totals.

    Each total is tracked independently from its opening value in ``loans``, using the latest value
    per month. Nulls are ignored, and corrections can produce negative collections.
    Updates are aggregated to one row per loan and month before the join and the window function.
    """
    total_cols = COLLECTION_COLUMNS.values()
    sort_key = f"struct({', '.join(MESSAGE_ORDER)})"
    monthly_totals = aggregate(
        filter_valid_updates(updates, *total_cols),
        ["id", "trunc(as_of_date, 'month') AS month_start"],
        *(
            f"max_by({cents(c)}, if({c} IS NULL, NULL, {sort_key})) AS {c}"
            for c in total_cols
        ),
    )
    opening_totals = loans.selectExpr(
        "id", "grade", *(f"{cents(c)} AS opening_{c}" for c in total_cols)
    )
    lag_window = "IGNORE NULLS OVER (PARTITION BY id ORDER BY month_start)"
    deltas = monthly_totals.join(opening_totals, "id").selectExpr(
        "month_start",
        "grade",
        *(
            f"{c} - coalesce(lag({c}) {lag_window}, opening_{c}) AS change_{c}"
            for c in total_cols
        ),
    )
    sum_exprs = {
        name: f"coalesce(sum(change_{c}), 0)" for name, c in COLLECTION_COLUMNS.items()
    }
    sum_exprs["collected"] = " + ".join(sum_exprs.values())
    amount_exprs = (
        f"{cents_to_dollars(expr)} AS {name}" for name, expr in sum_exprs.items()
    )
    return aggregate(
        deltas, ["month_start", "grade"], "count(*) AS loans_reported", *amount_exprs
    )


def forecast_cash_flows(
    loans: DataFrame, horizon_months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast monthly interest, principal and remaining balance of open loans by grade.

    Assumes scheduled installments until payoff, with no defaults or prepayments. Until the payoff
    month, the balance is linear in outstanding principal and installment, so loans with the same
    rate and payoff month are pooled before projection.
    """
    open_loans = loans.filter(
        "is_closed = 0 AND out_prncp > 0 AND installment > 0 AND int_rate BETWEEN 0 AND 100"
    ).selectExpr("grade", "out_prncp", "installment", "int_rate / 1200 AS rate")
    months_to_payoff = case_when(
        [
            ("rate = 0", "out_prncp / installment"),
            (
                "rate * out_prncp < installment",
                "-log1p(-rate * out_prncp / installment) / log1p(rate)",
            ),
        ]
    )
    pools = aggregate(
        open_loans,
        [
            "grade",
            "rate",
            f"ceil(least({months_to_payoff}, {horizon_months + 1})) AS last_month",
        ],
        "sum(out_prncp) AS owed",
        "sum(installment) AS paid",
    )

    def build_balance_expr(month: str) -> str:
        compound_rate = f"expm1(({month}) * log1p(rate))"
        balance = f"owed * (1 + {compound_rate}) - paid * if(rate = 0, {month}, {compound_rate} / rate)"
        return f"if({month} < last_month, {balance}, 0)"

    opening_balance = build_balance_expr("months_ahead - 1")
    closing_balance = build_balance_expr("months_ahead")
    return aggregate(
        pools.selectExpr(
            "*", f"explode(sequence(1, {horizon_months})) AS months_ahead"
        ),
        ["grade", "months_ahead"],
        f"sum({opening_balance} * rate) AS interest",
        f"sum({opening_balance} - {closing_balance}) AS principal",
        f"sum({closing_balance}) AS balance",
    )
