"""Management reports on vintages, profit and risk segments.

Each report takes a loan book (see ``measures``). The output is for display, so percentages are
rounded and on a 0-100 scale. Default rates always use closed loans as the denominator, since
including open loans would understate them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import percent, rounded_ratio
from loanloom.functions.text import literal
from loanloom.grouping import aggregate
from loanloom.rules import GRADES

CENTS_PER_MILLION = 100_000_000

# Earlier vintages are too small to chart, and later ones are mostly still open.
CHARTED_YEARS = (2009, 2016)

DEFAULT_PCT = f"{percent('sum(default_count)', 'sum(closed_count)', 1)} AS default_pct"
ROI_PCT = f"{percent('sum(profit_cents)', 'sum(closed_funded_cents)', 2)} AS roi_pct"


def _avg_rate_expr(bps_col: str, count_col: str) -> str:
    return f"{rounded_ratio(f'sum({bps_col})', f'100 * sum({count_col})', 2)} AS avg_int_rate"


def vintage_report(book: DataFrame, period: str = "issue_year") -> DataFrame:
    """Return defaults and the percentage of loans still open, by issue period and grade."""
    open_pct = percent("sum(loan_count) - sum(closed_count)", "sum(loan_count)", 1)
    return aggregate(
        book,
        [period, "grade"],
        "sum(loan_count) AS loans",
        "sum(closed_count) AS closed",
        "sum(default_count) AS defaults",
        DEFAULT_PCT,
        f"{open_pct} AS pct_still_open",
    )


def vintage_pivot(
    vintages: DataFrame,
    grades: Sequence[str] = GRADES,
    charted_years: tuple[int, int] = CHARTED_YEARS,
) -> DataFrame:
    """Pivot a vintage report's default rates to one row per year and one column per grade."""
    dated = vintages.filter("issue_year IS NOT NULL")
    pivoted = (
        dated.groupBy("issue_year")
        .pivot("grade", list(grades))
        .agg(F.max("default_pct"))
    )
    return pivoted.selectExpr(
        "issue_year",
        *(f"`{grade}` AS `grade_{grade.lower()}`" for grade in grades),
        f"issue_year BETWEEN {charted_years[0]} AND {charted_years[1]} AS charted",
    )


def vintage_open_share(vintages: DataFrame, grade: str = "A") -> DataFrame:
    """Return the percentage of one grade's loans still open per vintage, to gauge its maturity."""
    return vintages.filter(f"grade = {literal(grade)}").selectExpr(
        "issue_year", "pct_still_open"
    )


def profit_by_grade(book: DataFrame) -> DataFrame:
    """Return average interest rate, default rate, net profit and ROI of closed loans by grade."""
    return aggregate(
        book.filter("closed_count > 0"),
        ["grade"],
        "sum(closed_count) AS closed_loans",
        _avg_rate_expr("closed_rate_bps", "closed_rated_count"),
        DEFAULT_PCT,
        f"{rounded_ratio('sum(profit_cents)', str(CENTS_PER_MILLION), 1)} AS net_profit_musd",
        ROI_PCT,
    )


def risk_segment_summary(book: DataFrame) -> DataFrame:
    """Return loan count, average interest rate, and closed-loan default rate and ROI by segment."""
    return aggregate(
        book,
        ["risk_segment"],
        "sum(loan_count) AS loans",
        "sum(closed_count) AS closed",
        DEFAULT_PCT,
        _avg_rate_expr("rate_bps", "rated_count"),
        ROI_PCT,
    )
