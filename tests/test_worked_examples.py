"""Compare reports on a synthetic portfolio of six loans with hand-calculated results."""

from datetime import date
from math import log

import pytest

from loanloom.operators.cleaning import parse_loans
from loanloom.operators.quality import run_consistency_checks
from loanloom.queries.catalogue import queries
from loanloom.sources.schemas import CORE_COLUMNS
from tests.results import assert_same_rows, sort_rows
from tests.rows import (
    csv_text,
    make_loan,
    make_raw_loans_df,
    records,
    make_update,
    write_table,
)

LATE = "Late (16-30 days)"
GRADE_A = {"grade": "A", "sub_grade": "A1"}
HIGH_RISK_BORROWER = {
    "annual_inc": 30000.0,
    "dti": 25.0,
    "fico_range_low": 660.0,
    "fico_range_high": 664.0,
}


def make_funded_loan(
    number, issued, last_paid, status, amount, rate, principal, interest, **fields
) -> dict:
    dates = {"issue_d": issued, "last_pymnt_d": last_paid}
    payments = {"total_rec_prncp": principal, "total_rec_int": interest}
    terms = {"loan_amnt": amount, "funded_amnt": amount, "int_rate": rate}
    return make_loan(
        id=number, loan_status=status, **dates, **payments, **terms, **fields
    )


# Risk points are 3, 3, 4, 7, 4 and 4. Net profits on the closed loans are 3000, 1500, -3500 and 1000.
LOANS = [
    make_funded_loan(
        1, "Jan-2015", "Jan-2018", "Fully Paid", 10000, 5, 10000, 3000, **GRADE_A
    ),
    make_funded_loan(
        2, "Jan-2016", "Jan-2017", "Current", 20000, 6, 5000, 500, **GRADE_A
    )
    | {"out_prncp": 15000, "addr_state": "NY", "purpose": "car"},
    make_funded_loan(3, "Jan-2015", "Jan-2018", "Fully Paid", 10000, 10, 10000, 1500),
    make_funded_loan(
        4,
        "Jan-2016",
        "Jan-2017",
        "Charged Off",
        10000,
        12,
        4000,
        1000,
        **HIGH_RISK_BORROWER
    )
    | {"recoveries": 1500, "addr_state": "TX"},
    make_funded_loan(5, "Jan-2016", "Jan-2018", "Fully Paid", 10000, 11, 10000, 1000)
    | {"term": " 60 months", "purpose": "car"},
    make_funded_loan(6, "Feb-2016", "Feb-2018", LATE, 40000, 14, 10000, 2000)
    | {"term": " 60 months", "out_prncp": 30000, "sub_grade": "A1"},
]
INCOMING_LOANS = [
    LOANS[0],
    LOANS[0],
    LOANS[0] | {"dti": None, "loan_status": "Default"},
    make_loan(id=9),
]
UPDATES = [
    make_update(1, 2, "2019-02-10", "Current", total_rec_prncp=6000, out_prncp=14000),
    make_update(2, 2, "2019-03-10", "Current", total_rec_prncp=7000, out_prncp=13000),
    make_update(3, 2, "2019-04-10", LATE, total_rec_prncp=None, out_prncp=13000),
    make_update(4, 6, "2019-02-10", LATE, total_rec_prncp=10000, out_prncp=30000),
    make_update(5, 6, "2019-03-10", "Current", total_rec_prncp=12000, out_prncp=28000),
    make_update(6, 6, "2019-03-10", "Default", total_rec_prncp=9500, out_prncp=30500),
]
REJECTED_APPLICATION_DEFAULTS = {
    "application_date": date(2016, 3, 1),
    "amount_requested": 500,
    "addr_state": "CA",
}
REJECTED_APPLICATIONS = [
    *[REJECTED_APPLICATION_DEFAULTS | {"risk_score": 600, "dti_text": "25%"}] * 2,
    {"application_date": date(2017, 1, 1), "dti_text": "n/a"},
]
FUNDING_PLAN = [
    dict(zip(("entry_id", "line_id", "month_start", "grade", "planned_funded"), entry))
    for entry in (
        (1, 1, date(2016, 1, 1), "A", 5000),
        (2, 1, date(2016, 1, 1), "A", 25000),
        (3, 2, date(2017, 1, 1), None, 1000),
    )
]

FEB, MAR, APR = (date(2019, month, 10) for month in (2, 3, 4))
BASELINE_BANDS = ("2. 40-70k", "2. 10-20", "3. 700-739")
HIGH_RISK_BANDS = ("1. <40k", "3. 20-30", "1. <670")
BAND_COLUMNS = ("risk_segment", "income_band", "dti_band", "fico_band")

EXPECTED = {
    "top_states": [("CA", 70000, 1), ("NY", 20000, 2), ("TX", 10000, 3)],
    "vintage_pivot": [
        (2015, 0, 0, *[None] * 5, True),
        (2016, None, 50, *[None] * 5, True),
    ],
    "vintage_open_share": [(2015, 0), (2016, 100)],
    "risk_segment_summary": [
        ("1. Low", 5, 3, 0, 9.2, 18.33),
        ("2. Medium", 1, 1, 100, 12, -35),
    ],
    "funding_by_year": [(2015, 2, 20000, None, None), (2016, 4, 80000, 20000, 3)],
    "funding_by_purpose": [("car", 30000, 0.3), ("travel", 70000, 0.7)],
    "term_split": [
        ("A", 36, 2, 30000, 1),
        ("B", 36, 2, 20000, 2 / 7),
        ("B", 60, 2, 50000, 5 / 7),
        (None, 36, 4, 50000, 0.5),
        (None, 60, 2, 50000, 0.5),
    ],
    "default_rate_by_band": [
        *((*band, 3, 0, 0) for band in zip(BAND_COLUMNS, ("1. Low", *BASELINE_BANDS))),
        *(
            (*band, 1, 1, 1)
            for band in zip(BAND_COLUMNS, ("2. Medium", *HIGH_RISK_BANDS))
        ),
    ],
    "grade_fico_heatmap": [
        ("A", None, None, 0, None, None),
        ("B", 1, None, 0, None, None),
    ],
    "profit_waterfall": [
        (1, "A", 3000, 0, 3000, 1.5),
        (2, "B", -1000, 3000, 2000, -0.5),
        (3, None, 2000, 0, 2000, 1),
    ],
    "budget_variance": [(2016, 80000, 22000, 58000, 58 / 22, "#2E7D32")],
    "interest_vs_loss": [("A", 3500, None), ("B", 5500, 6000)],
    "plan_variance_by_grade": [
        (2015, "A", 10000, None, 10000, None),
        (2015, "B", 10000, None, 10000, None),
        (2016, "A", 20000, 25000, -5000, -0.2),
        (2016, "B", 60000, None, 60000, None),
        (2017, "Unknown", None, 1000, -1000, -1),
    ],
    "check_slim_extract": [("Fully Paid", 3, 1, 4), ("Default", 1, 2, 4)],
    "duplicate_source_ids": [(1, 3, 2, 1, 3)],
    "sub_grade_conflicts": [("A1", "A", 2, 2, 2), ("A1", "B", 1, 2, 1)],
    "delivery_restatements": [
        (name, 1, *{"dti": (1, 1), "loan_status": (1, 0)}.get(name, (0, 0)))
        for name in CORE_COLUMNS
    ],
    "loan_status_history": [
        (2, FEB, APR, "Current", 2),
        (2, APR, None, LATE, 1),
        (6, FEB, MAR, LATE, 1),
        (6, MAR, None, "Default", 1),
    ],
    "status_roll_rates": [
        ("Current", "Current", 1, 0.5),
        ("Current", LATE, 1, 0.5),
        (LATE, "Default", 1, 1),
    ],
    "month_end_delinquency": [
        (date(2019, 2, 28), "A", 1, 0, 0, 14000),
        (date(2019, 2, 28), "B", 1, 1, 1, 30000),
        (date(2019, 3, 31), "A", 1, 0, 0, 13000),
        (date(2019, 3, 31), "B", 0, 0, 2, None),
        (date(2019, 4, 30), "A", 1, 1, 0, 13000),
        (date(2019, 4, 30), "B", 0, 0, 2, None),
    ],
    "monthly_collections": [
        (date(2019, 2, 1), "A", 1, 1000, 1000, 0, 0, 2000),
        (date(2019, 2, 1), "B", 1, 0, -500, 0, 0, -500),
        (date(2019, 3, 1), "A", 1, 1000, 0, 0, 0, 1000),
        (date(2019, 3, 1), "B", 1, -500, 0, 0, 0, -500),
        (date(2019, 4, 1), "A", 1, 0, 0, 0, 0, 0),
    ],
    "borrower_profile_ranking": [
        ("A", *BASELINE_BANDS, 1, 0, 0, None, None),
        ("B", *BASELINE_BANDS, 2, 0, 0, 0, None),
        ("B", *HIGH_RISK_BANDS, 1, 1, 1, 3, None),
    ],
    "risk_cutoff_backtest": [
        (3, 1, 0.25, 0, 3000, 0.3),
        (4, 3, 0.75, 0, 5500, 55 / 300),
        (7, 4, 1, 0.25, 2000, 0.05),
    ],
    "risk_score_validation": [(2015, 2, 0, None, None), (2016, 2, 1, 1, 1)],
    "risk_score_drift": [(2015, 2, 3.5, None), (2016, 4, 4.5, log(2) / 4)],
    "break_even_rates": [
        ("A", 36, 1, 5, 0.3, 0),
        ("B", 36, 2, 11, -0.1, 19.8),
        ("B", 60, 1, 11, 0.1, 0),
    ],
    "funding_concentration": [
        (2015, "purpose", 1, "travel", 1, 1),
        (2015, "state", 1, "CA", 1, 1),
        (2016, "purpose", 2, "travel", 0.625, 0.53125),
        (2016, "state", 3, "CA", 0.625, 0.46875),
    ],
    "vintage_mix_adjusted": [(2015, 2, 0, 0.5, 0), (2016, 2, 1, 0.5, 2)],
    "open_book_expected_loss": [
        ("A", 1, 15000, 0, None, None),
        ("B", 1, 30000, 1 / 3, 0.75, 7500.0),
    ],
    "cohort_default_curves": [
        *((2015, age, 2, 0, 0, 0) for age in range(61)),
        *((2016, age, 4, 0, 0, 0) for age in range(12)),
        (2016, 12, 4, 1, 1, 0.25),
        *((2016, age, 4, 0, 1, 0.25) for age in range(13, 61)),
    ],
    "default_survival_curves": [
        ("A", 12, 2, 0, 1.0),
        ("A", 36, 1, 0, 1.0),
        ("B", 12, 4, 1, 0.75),
        ("B", 24, 3, 0, 0.75),
        ("B", 36, 1, 0, 0.75),
    ],
    "approval_rates": [
        (2015, "CA", 2, 0, 1, 20000, None),
        (2016, "CA", 2, 2, 0.5, 50000, 1000),
        (2016, "NY", 1, 0, 1, 20000, None),
        (2016, "TX", 1, 0, 1, 10000, None),
        (2017, "Unknown", 0, 1, 0, None, None),
    ],
    "approval_rates_by_band": [
        ("1. <670", "3. 20-30", 1, 2, 1 / 3),
        ("3. 700-739", "2. 10-20", 5, 0, 1),
        ("Unknown", "Unknown", 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    write_table(data_dir, "loans_raw", LOANS)
    write_table(
        data_dir,
        "loan_csv_records",
        records([*map(csv_text, INCOMING_LOANS), "made-up junk"]),
    )
    write_table(data_dir, "loan_updates", UPDATES)
    write_table(data_dir, "loans_rejected", REJECTED_APPLICATIONS)
    write_table(data_dir, "funding_plan", FUNDING_PLAN)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_rows(spark, worked_dir, name):
    assert_same_rows(queries()[name](spark, worked_dir), EXPECTED[name])


def test_slicer_cube_aggregates_at_every_grain(spark, worked_dir):
    cube_df = queries()["slicer_measure_cube"](spark, worked_dir)
    grand_totals = (
        6,
        100000,
        9000,
        100000 / 6,
        4,
        1,
        0.25,
        2000,
        40000,
        0.05,
        0.106,
        0,
        6000,
        0.15,
    )
    assert_same_rows(
        cube_df.filter("grain = 'all'"), [("all", None, None, *grand_totals)]
    )
    assert sort_rows(
        cube_df.select("grain", "issue_year", "grade", "loans", "net_profit")
    ) == [
        ("all", None, None, 6, 2000),
        ("grade", None, "A", 2, 3000),
        ("grade", None, "B", 4, -1000),
        ("year", 2015, None, 2, 4500),
        ("year", 2016, None, 4, -2500),
        ("year_grade", 2015, "A", 1, 3000),
        ("year_grade", 2015, "B", 1, 1500),
        ("year_grade", 2016, "A", 1, None),
        ("year_grade", 2016, "B", 3, -2500),
    ]


def test_each_consistency_check_flags_only_the_violating_loan(spark):
    no_principal_repaid = {"total_rec_prncp": 0.0, "total_pymnt": 1500.0}
    violations = {
        "payments_do_not_add_up": make_loan(total_pymnt=11500.01),
        "nothing_funded": make_loan(funded_amnt=0.0, **no_principal_repaid),
        "funded_above_request": make_loan(loan_amnt=9999.99),
        "principal_above_funding": make_loan(funded_amnt=9999.99),
        "repaid_but_owing": make_loan(out_prncp=0.01),
        "paid_before_issue": make_loan(last_pymnt_d="Nov-2015"),
        "sub_grade_of_other_grade": make_loan(sub_grade="C1"),
        "fico_range_reversed": make_loan(fico_range_low=705.0),
        "negative_dti": make_loan(dti=-1.0),
    }
    valid = make_loan(
        dti=0.0, fico_range_low=704.0, last_pymnt_d="Dec-2015", sub_grade=None
    )
    result_df = run_consistency_checks(
        parse_loans(make_raw_loans_df(spark, [*violations.values(), valid]))
    )
    assert sort_rows(result_df) == sorted(
        (name, 1, n) for n, name in enumerate(violations, 1)
    )
