"""Tests for row-level expressions against hand-computed values and Python reference results."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from loanloom.functions import money, outcomes, parsing, risk
from loanloom.functions.text import literal
from loanloom.rules import STANDARD_RULES, Bands, Rules
from tests.awkward import TEXT_VALUES
from tests.results import column
from tests.rows import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Evaluate a SQL expression over ``x`` and optionally ``y``, with ANSI mode on and off."""

    def evaluate_expression(expression: str, data_type: str, inputs) -> list:
        pairs = (
            value if isinstance(value, tuple) else (value, None) for value in inputs
        )
        rows = ({"id": n, "x": x, "y": y} for n, (x, y) in enumerate(pairs))
        df = make_df(spark, rows, {"id": "int", "x": data_type, "y": data_type})
        return column(df.selectExpr("id", f"{expression} AS result"), "result")

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield evaluate_expression
    spark.conf.unset("spark.sql.ansi.enabled")


def test_term_months_extracts_first_ascii_digit_sequence(evaluate):
    cases = {
        " 36 months": 36,
        "60 MONTHS (3 deferred)": 60,
        "-007": 7,
        "2147483647": 2147483647,
    }
    cases |= dict.fromkeys(["2147483648", "n/a", "", "٣٦", None])
    assert evaluate(parsing.term_months("x"), "string", cases) == list(cases.values())


def test_month_start_requires_exact_format(evaluate):
    cases = {
        f"{name}-2015": date(2015, n, 1) for n, name in enumerate(parsing.MONTHS, 1)
    }
    cases |= {"DEC-9999": date(9999, 12, 1), "mAy-1000": date(1000, 5, 1)}
    cases |= dict.fromkeys(
        ["Dec-15", "Dec-0999", " Dec-2015", "Dec-2015\n", "Dec- 201", "", None]
    )
    cases |= dict.fromkeys(["2015/12", "Dec 2015", "Dez-2015", "Dec-20e2", "ſep-2015"])
    assert evaluate(parsing.month_start("x"), "string", cases) == list(cases.values())


def test_parse_percent(evaluate):
    cases = {"17.8%": 17.8, "17.8": 17.8, "-1%": -1.0}
    cases |= dict.fromkeys(
        ["1,250%", "5%%", "%", "", ".5%", "5 %", "5%\n", "n/a", None]
    )
    assert evaluate(parsing.parse_percent("x"), "string", cases) == list(cases.values())


def test_integers_must_fit_64_bits(evaluate):
    cases = {"007": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys([str(2**63), "1.0", "+1", " 1", ""])
    assert evaluate(parsing.parse_integer("x"), "string", cases) == list(cases.values())


def test_status_matching_is_case_sensitive(evaluate):
    cases = {
        "Fully Paid": [True, False],
        "Charged Off": [True, True],
        "Does not meet the credit policy. Status:Charged Off": [True, True],
        "Default": [True, True],
    }
    cases |= dict.fromkeys(
        ["Default ", "default", "fully paid", "Current", None], [False, False]
    )
    flags_expr = (
        f"array({outcomes.is_closed_status('x')}, {outcomes.is_default_status('x')})"
    )
    assert evaluate(flags_expr, "string", cases) == list(cases.values())


def test_band_lower_bound_is_inclusive(evaluate):
    cases = {
        -1: "1. <10",
        9.99: "1. <10",
        10: "2. 10-20",
        30: "4. 30+",
        None: "Unknown",
    }
    actual = evaluate(risk.assign_band("x", STANDARD_RULES.dti_bands), "double", cases)
    assert actual == list(cases.values())


@pytest.mark.parametrize("places", [0, 1, 2])
def test_percent_rounds_exact_ratio_half_up(evaluate, places):
    rng = Random(places)
    pairs = [
        (201, 20000),
        (-201, 20000),
        (1, -8),
        (-1, 10**9),
        (10**18 + 1, 2 * 10**18),
        (0, 5),
    ]
    pairs += [
        (rng.randint(-999, 999), rng.choice([8, 16, 40, 400, 7])) for _ in range(300)
    ]
    with localcontext(prec=60):
        step = Decimal(10) ** -places
        expected = [
            float((Decimal(100 * x) / y).quantize(step, ROUND_HALF_UP))
            for x, y in pairs
        ]
    actual = evaluate(
        money.percent("x", "y", places), "bigint", [*pairs, (1, 0), (None, 1)]
    )
    assert actual == [*expected, None, None]
    assert "-0.0" not in map(str, actual)


def test_cents_to_dollars_round_trip_is_lossless(evaluate):
    rng = Random(1)
    amounts = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(1, 16)
        for _ in "abcd"
    ]
    assert (
        evaluate(money.cents(money.cents_to_dollars("x")), "bigint", amounts) == amounts
    )


def test_variance_from_target_treats_single_null_operand_as_zero(evaluate):
    pairs = [(5, 3), (5, None), (None, 3), (None, None)]
    assert evaluate(money.variance_from_target("x", "y"), "bigint", pairs) == [
        2,
        5,
        -3,
        None,
    ]


def test_literal_escapes_arbitrary_strings(spark):
    texts = [text for text in TEXT_VALUES if text is not None] + [
        "${spark.app.name}",
        "\\u0041",
        "\\%",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_rejects_inconsistent_rules():
    with pytest.raises(ValueError, match="one more label"):
        Bands((1, 2), ("a", "b"))
    with pytest.raises(ValueError, match="must rise"):
        Bands((2, 1), ("a", "b", "c"))
    with pytest.raises(ValueError, match="one value per band"):
        Rules(fico_points=(1, 2))
