"""Parse and clean raw loan listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import outcomes, parsing, risk
from loanloom.functions.text import literal
from loanloom.operators.numbering import with_sequential_ids
from loanloom.rules import STANDARD_RULES, UNKNOWN, Rules
from loanloom.sources.schemas import CORE_COLUMNS, PAYMENT_COLUMNS, REQUIRED_FIELDS

CLEAN_COLUMNS = (
    "id",
    "loan_id",
    "loan_amnt",
    "funded_amnt",
    "term_months",
    "int_rate",
    "installment",
    "grade",
    "sub_grade",
    "purpose",
    "issue_date",
    "loan_status",
    "annual_inc",
    "dti",
    "emp_length",
    "home_ownership",
    "verification_status",
    "addr_state",
    "fico_mid",
    *PAYMENT_COLUMNS,
    "is_default",
    "is_closed",
    "issue_year",
    "income_band",
    "dti_band",
    "fico_band",
    "net_profit",
)

# Maps each band column to its numeric source column.
BAND_SOURCE_COLUMNS = {
    "income_band": "annual_inc",
    "dti_band": "dti",
    "fico_band": "fico_mid",
}

# Fill value for nulls in each categorical column.
CATEGORY_FILL_VALUES = {
    "sub_grade": UNKNOWN,
    "purpose": "unknown",
    "home_ownership": UNKNOWN,
    "verification_status": UNKNOWN,
    "emp_length": UNKNOWN,
}


def select_core_columns(raw_df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Select the identifier columns in ``keep``, followed by the 24 core columns."""
    return raw_df.selectExpr(*keep, *CORE_COLUMNS)


def filter_required_fields(
    raw_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null required field. Duplicates are kept because they are distinct loans."""
    return raw_df.filter(" AND ".join(f"{name} IS NOT NULL" for name in fields))


def with_outcome(loans: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add ``is_default`` and ``is_closed`` as 0 or 1, and ``net_profit`` for closed loans."""
    is_closed = outcomes.is_closed_status("loan_status", rules)
    return loans.selectExpr(
        "*",
        f"CAST({outcomes.is_default_status('loan_status', rules)} AS INT) AS is_default",
        f"CAST({is_closed} AS INT) AS is_closed",
        f"{outcomes.net_profit(is_closed)} AS net_profit",
    )


def with_derived(df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add the parsed term and issue month, outcome flags, bands and net profit.

    Null values fall in the top band until ``fill_unknown`` reassigns them to the unknown band.
    """
    parsed_df = with_outcome(df, rules).selectExpr(
        "*",
        f"{parsing.term_months('term')} AS term_months",
        f"{parsing.month_start('issue_d')} AS issue_date",
        f"{risk.fico_midpoint()} AS fico_mid",
    )
    band_specs = (rules.income_bands, rules.dti_bands, rules.fico_bands)
    band_exprs = [
        f"{risk.assign_band(source, band_spec, missing=band_spec.labels[-1])} AS {name}"
        for (name, source), band_spec in zip(BAND_SOURCE_COLUMNS.items(), band_specs)
    ]
    return parsed_df.selectExpr("*", "year(issue_date) AS issue_year", *band_exprs)


def parse_loans(raw_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the valid loans in ``raw_df`` with all derived columns, but without a ``loan_id``.

    This needs no shuffle, so it also works on streaming DataFrames, and Spark can prune the
    columns that downstream queries do not use.
    """
    return with_derived(filter_required_fields(raw_df), rules)


def clean_loans(raw_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Build the cleaned, typed loans table with a consecutive ``loan_id`` starting at 1."""
    numbered_df = with_sequential_ids(
        select_core_columns(filter_required_fields(raw_df)), "loan_id"
    )
    return with_derived(numbered_df, rules).selectExpr(*CLEAN_COLUMNS)


def fill_unknown(loans: DataFrame) -> DataFrame:
    """Map null categories, and bands with a null source value, to the unknown dimension member.

    Also adds ``addr_state`` as ``state``, its name in the star schema.
    """
    unknown = literal(UNKNOWN)
    fill_exprs = {
        name: f"coalesce({name}, {literal(value)})"
        for name, value in CATEGORY_FILL_VALUES.items()
    }
    fill_exprs |= {
        name: f"if({source} IS NULL, {unknown}, {name})"
        for name, source in BAND_SOURCE_COLUMNS.items()
    }
    return loans.selectExpr(
        f"* EXCEPT ({', '.join(fill_exprs)})",
        *(f"{expr} AS {name}" for name, expr in fill_exprs.items()),
        f"coalesce(addr_state, {unknown}) AS state",
    )


def find_parse_failures(raw_df: DataFrame, key_col: str = "id") -> DataFrame:
    """Every term and issue month of a loan that is given but cannot be read, with its text."""
    parsers = {"term": parsing.term_months, "issue_d": parsing.month_start}
    stack_args = ", ".join(
        f"{literal(name)}, if({parse(name)} IS NULL, {name}, NULL)"
        for name, parse in parsers.items()
    )
    unpivoted_df = filter_required_fields(raw_df).selectExpr(
        key_col, f"stack({len(parsers)}, {stack_args}) AS (field_name, raw_value)"
    )
    return unpivoted_df.filter("raw_value IS NOT NULL")
