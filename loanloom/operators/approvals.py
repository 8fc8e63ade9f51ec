"""Approval rates from accepted loans and rejected applications.

The two datasets have no join key, so they are unioned and counted in a single aggregation.
"""

from pyspark.sql import DataFrame

from loanloom.functions.money import cents, cents_to_dollars
from loanloom.functions.parsing import parse_percent
from loanloom.functions.risk import assign_band
from loanloom.functions.text import literal
from loanloom.grouping import aggregate
from loanloom.rules import STANDARD_RULES, UNKNOWN, Rules

DECISION_AGGREGATES = (
    "count_if(approved) AS accepted",
    "count_if(NOT approved) AS rejected",
    "count_if(approved) / count(*) AS approval_rate",
)


def union_applications(loans: DataFrame, rejected_applications: DataFrame) -> DataFrame:
    """Union typed loans and rejected applications into a common schema with an ``approved`` flag."""
    state_expr = f"coalesce(addr_state, {literal(UNKNOWN)}) AS state"
    accepted_df = loans.selectExpr(
        "true AS approved",
        "issue_year AS year",
        state_expr,
        "loan_amnt AS amount",
        "fico_mid AS fico",
        "dti",
    )
    rejected_df = rejected_applications.selectExpr(
        "false AS approved",
        "year(application_date) AS year",
        state_expr,
        "amount_requested AS amount",
        "risk_score AS fico",
        f"{parse_percent('dti_text')} AS dti",
    )
    return accepted_df.unionByName(rejected_df)


def rates_by_year_and_state(applications: DataFrame) -> DataFrame:
    """Aggregate decisions and requested amounts by year and state, excluding undated applications."""
    total_cents = f"sum({cents('amount')})"
    return aggregate(
        applications.filter("year IS NOT NULL"),
        ["year", "state"],
        *DECISION_AGGREGATES,
        f"{cents_to_dollars(f'{total_cents} FILTER (WHERE approved)')} AS accepted_amount",
        f"{cents_to_dollars(f'{total_cents} FILTER (WHERE NOT approved)')} AS rejected_amount",
    )


def rates_by_band(applications: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Aggregate decisions by FICO band and DTI band."""
    band_exprs = [
        f"{assign_band('fico', rules.fico_bands)} AS fico_band",
        f"{assign_band('dti', rules.dti_bands)} AS dti_band",
    ]
    return aggregate(applications, band_exprs, *DECISION_AGGREGATES)
