"""Edge-case rows for every input table: unusual text, boundary values, ties, duplicates and key skew.

All data is synthetic, including the malformed CSV.
"""

import csv
from datetime import date, datetime, timedelta
from random import Random

from loanloom.sources import schemas
from tests.rows import csv_text, make_loan, records, make_update

FIRST_ID = 2**62
TEXT_VALUES = [
    None,
    "",
    " ",
    "Unknown",
    "unknown",
    "null",
    "é",
    "é",
    "～",
    "\U0001f600",
]
TEXT_VALUES += [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "\n",
    "#x",
    "it's ${x}",
]
STATUSES = [
    None,
    "",
    "Current",
    "current",
    "Default",
    "Default ",
    "default",
    "Charged Off",
]
STATUSES += [
    "Fully Paid",
    "Late (31-120 days)",
    "Late, then Fully Paid",
    "Old: Charged Off",
]
MONTHS = [
    "Jan-2015",
    "JAN-2016",
    "fEb-2016",
    "Feb-2017",
    "Dec-2006",
    "Dec-2007",
    "Mar-2019",
]
MONTHS += [
    "Jan-1000",
    "Jan-1001",
    "Oct-1582",
    "Dec-9998",
    "Dec-9999",
    "Jan-0999",
    "Dec-15",
    "",
]
MONTHS += [
    " Dec-2015",
    "Dec-2015 ",
    "Dec-2015\n",
    "Dec 2015",
    "Dez-2015",
    "Dec-+201",
    "Dec-201 ",
]
MONTHS += ["ſep-2015", "Dec-٢٠", "June-2015", "2015/12", "a,b-2015", None]
AMOUNTS = [None, 0.0, -0.0, 0.01, -12.34, 1025.0, 1000.05, 9999.99, 123456789012.35]

LOAN_VALUES = {
    **dict.fromkeys(
        ("loan_amnt", "funded_amnt", "installment", *schemas.PAYMENT_COLUMNS), AMOUNTS
    ),
    **dict.fromkeys(
        ("sub_grade", "purpose", "addr_state", "emp_length", "description"), TEXT_VALUES
    ),
    **dict.fromkeys(
        ("home_ownership", "verification_status", "application_type"), TEXT_VALUES
    ),
    "grade": ["A", "C", "G", "H", "a", " A", "AA", *TEXT_VALUES],
    "term": [None, "", "n/a", "60", "x007y9", "2147483647", "2147483648", "٣٦", "-36"],
    "int_rate": [None, 0.0, 10.01, 10.02, 99.99],
    "issue_d": MONTHS,
    "last_pymnt_d": MONTHS,
    "annual_inc": [None, -1.0, 0.0, 39999.99, 40000.0, 70000.0, 100000.0, 1e9],
    "dti": [None, -1.0, 9.99, 10.0, 20.0, 30.0, 999.0],
    "fico_range_low": [None, 635.0, 636.0, 695.0, 696.0, 776.0],
}


def _edge_case_loan(rng: Random) -> dict:
    columns = rng.sample(sorted(LOAN_VALUES), 5)
    overrides = {name: rng.choice(LOAN_VALUES[name]) for name in columns}
    return make_loan(loan_status=rng.choice(STATUSES), **overrides)


def _make_csv_records(rng: Random) -> list[dict]:
    ids = [
        *range(FIRST_ID + 550, FIRST_ID + 650),
        None,
        "007",
        "7",
        "-0",
        "0",
        "1.0",
        "+7",
        2**63,
    ]
    csv_rows = [
        csv_text(
            {**_edge_case_loan(rng), "id": rng.choice(ids)},
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        for _ in range(250)
    ]
    numbers = [
        "1e3",
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "NaN",
        "1,000",
        "13.5%",
        "١",
        "-",
        "01.50",
    ]
    csv_rows += [
        csv_text(make_loan(id=5, dti=text, recoveries=text)) for text in numbers
    ]
    csv_rows += [
        csv_text(make_loan(id=6, recoveries=zero)) for zero in ("0", "-0.0", "0.00")
    ]
    csv_rows += [
        csv_text(
            make_loan(id=8, bureau_70=2**63, bureau_71=-(2**63), settlement_07="x,y")
        )
    ]
    valid_row = csv_text(make_loan(id=9, emp_title="@"))
    csv_rows += [
        valid_row.replace("@", malformed)
        for malformed in ('"open', 'a"b', '"a"b', ' "a"', "a\nb")
    ]
    csv_rows += [
        "",
        ",",
        valid_row + ",",
        valid_row[:-1],
        valid_row + "\n",
        "," * 150,
        "id" + "," * 150,
    ]
    return records([*csv_rows, *csv_rows[:20]], FIRST_ID)


def _make_updates(rng: Random) -> list[dict]:
    dates = [None, "2018-12-31", "2019-01-01", "2020-02-29", "2020-06-07", "2020-06-08"]
    dates += [
        f"2019-{month:02d}-{day:02d}" for month in range(2, 8) for day in (1, 15, 28)
    ]
    loan_ids = range(FIRST_ID, FIRST_ID + 650)
    messages = []
    for i in range(900):
        loan_id = rng.choice([FIRST_ID, None, *rng.sample(loan_ids, 2)])
        overrides = {
            name: rng.choice(AMOUNTS) for name in rng.sample(schemas.PAYMENT_COLUMNS, 2)
        }
        message = make_update(
            FIRST_ID + i, loan_id, rng.choice(dates), rng.choice(STATUSES)
        )
        delay = timedelta(days=rng.choice([-1, 0, 7, 7.49, 7.5, 70]))
        messages.append(
            {**message, **overrides, "posted_at": message["posted_at"] + delay}
        )
    messages += rng.choices(messages, k=100) + [messages[0]] * 300
    rng.shuffle(messages)
    return messages


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table, with keys that do not overlap the sample data."""
    rng = Random(seed)
    dti_values = [
        None,
        "",
        "%",
        "10",
        "10%",
        "10%%",
        "-1%",
        "1,250%",
        "9.99%",
        ".5%",
        " 20%",
        "30%\n",
    ]
    return {
        "loans_raw": [{**_edge_case_loan(rng), "id": FIRST_ID + n} for n in range(600)]
        + [{"id": -1}],
        "loan_csv_records": _make_csv_records(rng),
        "loan_updates": _make_updates(rng),
        "loans_rejected": [
            {
                "application_date": rng.choice(
                    [None, date(2015, 12, 31), date(2030, 1, 1)]
                ),
                "amount_requested": rng.choice(AMOUNTS),
                "risk_score": rng.choice([None, 669.99, 670.0, 700.0, 740.0]),
                "dti_text": rng.choice(dti_values),
                "addr_state": rng.choice(TEXT_VALUES),
            }
            for _ in range(200)
        ],
        "funding_plan": [
            {
                "entry_id": FIRST_ID + 200 - n,
                "line_id": FIRST_ID + rng.choice([0, rng.randrange(60)]),
                "month_start": datetime(rng.choice([2015, 2016, 2031]), 3, 1).date(),
                "grade": rng.choice(["B", *TEXT_VALUES[:5]]),
                "planned_funded": rng.choice(AMOUNTS),
            }
            for n in range(200)
        ],
    }


def make_sparse_tables(seed: int = 3) -> dict[str, list[dict]]:
    """Generate tiny tables with many nulls and zeros to exercise null sums and division by zero."""
    rng = Random(seed)
    amounts = [None, None, 0.0, 0.0, 100.0, -100.0, 1025.0, 0.05]
    column_values = {
        **dict.fromkeys(
            ("funded_amnt", "total_rec_prncp", "total_rec_int", "out_prncp"), amounts
        ),
        "grade": ["A", "A", "C", "G", ""],
        "issue_d": [
            "Feb-2016",
            "Feb-2017",
            "x",
            *(f"Jan-{year}" for year in range(2014, 2020)),
        ],
        "loan_status": ["Fully Paid", "Default", "Late", None],
        "term": [" 36 months", None],
        "int_rate": [None, 10.01, 10.02],
        "addr_state": [None, "CA", "TX"],
    }
    tables = {
        name: rng.sample(rows, 12) for name, rows in make_edge_case_tables(seed).items()
    }
    tables["loans_raw"] = [
        make_loan(
            id=FIRST_ID + n,
            **{name: rng.choice(values) for name, values in column_values.items()},
        )
        for n in range(24)
    ]
    return tables
