"""Datasets for the dashboard's KPI cards and charts.

Each query takes a loan book (see ``measures``) and ``filters``, the current slicer selections.
Window functions here run over per-category aggregates, never over loan-level rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, try_divide

from loanloom.functions.money import cents_to_dollars
from loanloom.grouping import aggregate
from loanloom.operators.measures import (
    Filters,
    apply_filters,
    evaluate_measures,
    roll_up,
)
from loanloom.rules import STANDARD_RULES, UNKNOWN, Bands

RISK_ATTRIBUTES = ("risk_segment", "income_band", "dti_band", "fico_band")


def overview_kpis(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return the headline portfolio KPIs as a single row."""
    measures = ["total_funded", "interest_income", "default_rate", "roi", "loans"]
    return evaluate_measures(book, measures, filters=filters)


def loan_kpis(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return the loan count, total funding, average amount and funding-weighted interest rate."""
    measures = ["loans", "total_funded", "avg_loan_amount", "avg_interest_rate"]
    return evaluate_measures(book, measures, filters=filters)


def risk_kpis(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return the default rate, default count, gross loss and share of high-risk loans."""
    measures = ["default_rate", "defaulted_loans", "gross_loss", "high_risk_share"]
    return evaluate_measures(book, measures, filters=filters)


def finance_kpis(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return profit and loss, in dollars and relative to the funded amount of closed loans."""
    measures = ["net_profit", "roi", "gross_loss", "loss_rate"]
    return evaluate_measures(book, measures, filters=filters)


def grade_summary(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return loan volume, average interest rate, default rate and ROI by grade."""
    measures = ["loans", "total_funded", "avg_interest_rate", "default_rate", "roi"]
    return evaluate_measures(book, measures, ["grade"], filters)


def interest_vs_loss(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return interest income and gross principal loss by grade."""
    return evaluate_measures(
        book, ["interest_income", "gross_loss"], ["grade"], filters
    )


def funding_by_purpose(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return the funded amount and share of total funding for each loan purpose."""
    by_purpose = roll_up(apply_filters(book, filters), ["purpose"], ["funded_cents"])
    total_funded_cents = by_purpose.selectExpr("sum(funded_cents)").scalar()
    return by_purpose.select(
        "purpose",
        expr(f"{cents_to_dollars('funded_cents')} AS total_funded"),
        try_divide("funded_cents", total_funded_cents).alias("funded_share"),
    )


def top_states(
    book: DataFrame, filters: Filters | None = None, count: int = 10
) -> DataFrame:
    """Return the top ``count`` states by funded amount, breaking ties alphabetically."""
    by_state = evaluate_measures(book, ["total_funded"], ["state"], filters)
    top_n = by_state.orderBy(desc("total_funded"), "state").limit(count)
    return top_n.selectExpr(
        "*", "row_number() OVER (ORDER BY total_funded DESC, state) AS place"
    )


def term_split(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return loan count and funding by grade and term; all-grade totals have a null grade."""
    metrics = ("loan_count", "funded_cents")
    exploded = roll_up(
        apply_filters(book, filters), ["grade", "term_months"], metrics
    ).selectExpr("explode(array(grade, NULL)) AS grade", "term_months", *metrics)
    return roll_up(
        exploded.repartition("grade"), ["grade", "term_months"], metrics
    ).selectExpr(
        "grade",
        "term_months",
        "loan_count AS loans",
        f"{cents_to_dollars('funded_cents')} AS total_funded",
        "try_divide(funded_cents, sum(funded_cents) OVER (PARTITION BY grade)) AS funded_share",
    )


def default_rate_by_band(
    book: DataFrame,
    filters: Filters | None = None,
    attributes: Sequence[str] = RISK_ATTRIBUTES,
) -> DataFrame:
    """Compute the default rate for every band of each attribute in a single scan."""
    metrics = ["closed_count", "default_count"]
    rolled_up = roll_up(apply_filters(book, filters), attributes, metrics)
    unpivoted = rolled_up.unpivot(metrics, list(attributes), "attribute", "band")
    measures = ["closed_loans", "defaulted_loans", "default_rate"]
    return evaluate_measures(unpivoted, measures, ["attribute", "band"])


def fico_column_names(bands: Bands) -> Mapping[str, str]:
    """Map each FICO band label to a column name, such as ``fico_670_699``."""
    edges = [f"{edge:g}" for edge in bands.edges]
    inner_ranges = [
        f"{low:g}_{high - 1:g}" for low, high in zip(bands.edges, bands.edges[1:])
    ]
    ranges = (
        [f"under_{edges[0]}", *inner_ranges, f"{edges[-1]}_plus"]
        if edges
        else ["known"]
    )
    label_suffixes = zip((*bands.labels, UNKNOWN), (*ranges, "unknown"))
    return {label: f"fico_{suffix}" for label, suffix in label_suffixes}


def grade_fico_heatmap(
    book: DataFrame,
    filters: Filters | None = None,
    bands: Bands = STANDARD_RULES.fico_bands,
) -> DataFrame:
    """Pivot default rates to one row per grade and one column per FICO band."""
    columns = fico_column_names(bands)
    rates = evaluate_measures(book, ["default_rate"], ["grade", "fico_band"], filters)
    pivoted = (
        rates.groupBy("grade")
        .pivot("fico_band", list(columns))
        .agg(F.max("default_rate"))
    )
    return pivoted.toDF("grade", *columns.values())


def profit_waterfall(book: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Return waterfall chart steps for profit by grade, ending in a total row with a null grade."""
    by_grade = roll_up(apply_filters(book, filters), ["grade"], ["profit_cents"])
    total = aggregate(
        by_grade, [], "string(NULL) AS grade", "sum(profit_cents) AS profit_cents"
    )
    order_clause = "ORDER BY grade NULLS LAST"
    preceding_total = (
        f"sum(profit_cents) OVER ({order_clause}) - coalesce(profit_cents, 0)"
    )
    steps = by_grade.union(total).selectExpr(
        "*",
        f"row_number() OVER ({order_clause}) AS step",
        f"if(grade IS NULL, 0, coalesce({preceding_total}, 0)) AS start_cents",
        "max(if(grade IS NULL, profit_cents, NULL)) OVER () AS total_cents",
    )
    return steps.selectExpr(
        "step",
        "grade",
        f"{cents_to_dollars('profit_cents')} AS net_profit",
        f"{cents_to_dollars('start_cents')} AS running_start",
        f"{cents_to_dollars('start_cents + coalesce(profit_cents, 0)')} AS running_end",
        "try_divide(profit_cents, total_cents) AS profit_share",
    )
