"""Tests for IRR, default probabilities and cash flow forecasts against monthly simulations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.operators import absorption
from loanloom.operators.cash_flows import forecast_cash_flows
from loanloom.operators.cleaning import parse_loans
from loanloom.operators.lifetimes import irr_by_grade
from loanloom.queries import servicing, sql, underwriting
from tests.results import assert_same_rows, sort_rows, run_sql
from tests.rows import make_df, make_loan, make_raw_loans_df


def test_npv_is_zero_at_irr(spark, mixed_dir):
    _, loans = run_sql(
        mixed_dir,
        f"""WITH {sql.LOANS_CTE}
        SELECT grade, funded_amnt, total_pymnt,
          greatest(date_diff('month', issue_date, {sql.parse_month("last_pymnt_d")}), 1)
        FROM loans
        WHERE is_closed = 1 AND issue_date IS NOT NULL AND funded > 0 AND total_pymnt >= 0""",
    )
    cash_flows = defaultdict(
        lambda: np.zeros(1 + max(months_on_book for *_, months_on_book in loans))
    )
    for grade, funded, repaid, months_on_book in loans:
        cash_flows[grade][0] -= funded
        cash_flows[grade][1 : months_on_book + 1] += repaid / months_on_book

    def compute_npv(grade: str, rate: float) -> float:
        amounts = np.trim_zeros(cash_flows[grade], "b")
        return amounts @ (1 + rate) ** -np.arange(len(amounts))

    rates = underwriting.irr_by_grade(spark, mixed_dir).collect()
    assert {row.grade: row.closed_loans for row in rates} == Counter(
        row[0] for row in loans
    )
    for grade, _, monthly_irr, annual_irr in rates:
        if monthly_irr is None:
            assert not cash_flows[grade][1:].any()
        else:
            tolerance = 1e-10 * (1 + abs(monthly_irr))
            assert (
                compute_npv(grade, monthly_irr - tolerance)
                > 0
                > compute_npv(grade, monthly_irr + tolerance)
            )
            assert annual_irr == pytest.approx((1 + monthly_irr) ** 12 - 1)


def test_irr_edge_cases(spark):
    loans = [
        make_loan(grade="even", total_pymnt=10000.0),
        make_loan(grade="gain", total_pymnt=20000.0, last_pymnt_d=None),
        make_loan(grade="loss", total_pymnt=0.01, last_pymnt_d="Jan-2010"),
        make_loan(grade="nothing", total_pymnt=0.0),
    ]
    assert_same_rows(
        irr_by_grade(parse_loans(make_raw_loans_df(spark, loans))),
        [
            ("even", 1, 0.0, 0.0),
            ("gain", 1, 1.0, 4095.0),
            ("loss", 1, -0.999999, -1.0),
            ("nothing", 1, None, None),
        ],
    )


def simulate_default_probabilities(
    transitions: list[tuple[str, str, int]],
) -> list[tuple]:
    def is_default(status: str) -> bool:
        return "Charged Off" in status or status == "Default"

    open_transitions = [
        t for t in transitions if not is_default(t[0]) and "Fully Paid" not in t[0]
    ]
    totals = Counter()
    for source, _, count in open_transitions:
        totals[source] += count
    history = [Counter()]
    for _ in range(3000):
        probabilities = Counter()
        for source, target, count in open_transitions:
            probabilities[source] += (
                count / totals[source] * (is_default(target) or history[-1][target])
            )
        history.append(probabilities)
    return [
        (status, n, history[12][status], history[-1][status])
        for status, n in totals.items()
    ]


def test_default_probabilities_match_roll_rate_simulation(spark, mixed_dir):
    _, roll_rates = run_sql(mixed_dir, servicing.STATUS_ROLL_RATES_SQL)
    result_df = servicing.eventual_default_probability(spark, mixed_dir)
    assert_same_rows(
        result_df, simulate_default_probabilities([row[:3] for row in roll_rates])
    )


def compute_default_probabilities(spark, transitions: list[tuple[str, str, int]]):
    schema = {"from_status": "string", "to_status": "string", "moves": "bigint"}
    return absorption.default_chances(
        make_df(spark, (dict(zip(schema, t)) for t in transitions), schema)
    )


def test_cycle_with_low_exit_probability_converges_in_few_joins(spark, monkeypatch):
    join_calls, original_join = [], absorption._then
    monkeypatch.setattr(
        absorption, "_then", lambda *args: join_calls.append(1) or original_join(*args)
    )
    transitions = [
        ("Current", "Late", 99_999),
        ("Current", "Default", 1),
        ("Late", "Current", 1),
    ]
    probability_12m = 1 - (1 - 1e-5) ** 6
    expected = [
        ("Current", 100_000, probability_12m, 1.0),
        ("Late", 1, probability_12m, 1.0),
    ]
    assert_same_rows(compute_default_probabilities(spark, transitions), expected)
    assert len(join_calls) < 30


def test_default_probabilities_handle_cycles_and_absorbing_states(spark):
    transitions = [
        ("Current", "Current", 900),
        ("Current", "Late", 1),
        ("Current", "Fully Paid", 98),
        ("Current", "ping", 1),
        ("Late", "Current", 1),
        ("Late", "Default", 8),
        ("Late", "vanished", 1),
        ("Default", "Current", 5),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
        ("stuck", "stuck", 4),
    ]
    assert_same_rows(
        compute_default_probabilities(spark, transitions),
        simulate_default_probabilities(transitions),
    )


def test_default_probabilities_are_empty_without_transitions(spark, empty_dir):
    assert sort_rows(servicing.eventual_default_probability(spark, empty_dir)) == []


def simulate_monthly_payments(loans) -> dict[tuple, np.ndarray]:
    totals = defaultdict(lambda: np.zeros(3))
    for grade, balance, installment, rate in loans:
        for month in range(1, 61):
            interest = balance * rate / 1200
            principal = min(installment, balance + interest) - interest
            balance -= principal
            totals[grade, month] += (interest, principal, balance)
    return totals


def assert_forecast(forecast_df, loans) -> None:
    expected = simulate_monthly_payments(loans)
    assert {row[:2]: row[2:] for row in forecast_df.collect()} == {
        key: pytest.approx(tuple(sums), rel=1e-9, abs=1e-5)
        for key, sums in expected.items()
    }


def test_cash_forecast_matches_monthly_amortization_of_open_loans(spark, mixed_dir):
    open_loans_sql = f"""WITH {sql.LOANS_CTE} SELECT grade, out_prncp, installment, int_rate FROM loans
        WHERE is_closed = 0 AND out_prncp > 0 AND installment > 0 AND int_rate BETWEEN 0 AND 100"""
    forecast_df = underwriting.open_book_cash_forecast(spark, mixed_dir)
    assert_forecast(forecast_df, run_sql(mixed_dir, open_loans_sql)[1])


def test_forecast_handles_zero_interest_non_amortizing_and_nearly_repaid_loans(spark):
    terms = [
        (300.0, 100.0, 0.0),
        (1000.0, 10.0, 12.0),
        (1000.0, 1.0, 100.0),
        (5.0, 100.0, 9.5),
    ]
    loans = [(str(n), *amounts) for n, amounts in enumerate(terms)]
    fields = ("grade", "out_prncp", "installment", "int_rate")
    raw_df = make_raw_loans_df(
        spark, [make_loan(loan_status=None, **dict(zip(fields, row))) for row in loans]
    )
    assert_forecast(forecast_cash_flows(parse_loans(raw_df)), loans)
