"""Management reports on vintages, profit, risk segments and the budget."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import budget, reports
from loanloom.plans import publishing
from loanloom.queries import inputs, sql
from loanloom.rules import GRADES
from loanloom.sources.tables import funding_plan


def _publish_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    book = inputs.book(spark, data_dir)
    return publishing.publish_report(name, book, inputs.new_warehouse(spark))


def profit_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit net of default losses by grade and write it to CSV."""
    return _publish_report(spark, data_dir, "profit_by_grade")


PROFIT_REPORT = f"""
SELECT grade, {sql.CLOSED_COUNT} AS closed_loans,
  {sql.rounded_ratio("sum(rate)", "count(rate)", 2)} AS avg_int_rate,
  {sql.DEFAULT_PCT} AS default_pct,
  {sql.rounded_ratio("sum(profit)", "1000000", 1)} AS net_profit_musd,
  {sql.ROI_PCT} AS roi_pct
FROM loans WHERE is_closed = 1 GROUP BY grade
"""

PROFIT_BY_GRADE_SQL = f"WITH {sql.LOANS_CTE} {PROFIT_REPORT}"


def vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defaults and open loan share by issue year and grade, and write them to CSV."""
    return _publish_report(spark, data_dir, "vintage_report")


VINTAGE_REPORT_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT issue_year, grade, count(*) AS loans, {sql.CLOSED_COUNT} AS closed, {sql.DEFAULT_COUNT} AS defaults,
  {sql.DEFAULT_PCT} AS default_pct, {sql.OPEN_PCT} AS pct_still_open
FROM loans GROUP BY issue_year, grade
"""


def vintage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each vintage's default rates on grade, flagging vintages mature enough to chart."""
    return reports.vintage_pivot(reports.vintage_report(inputs.book(spark, data_dir)))


VINTAGE_PIVOT_SQL = f"""
SELECT issue_year,
  {", ".join(f"max(default_pct) FILTER (grade = '{g}') AS grade_{g.lower()}" for g in GRADES)},
  issue_year BETWEEN 2009 AND 2016 AS charted
FROM ({VINTAGE_REPORT_SQL}) WHERE issue_year IS NOT NULL GROUP BY issue_year
"""


def vintage_open_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of grade A loans still open in each vintage, as a measure of maturity."""
    return reports.vintage_open_share(
        reports.vintage_report(inputs.book(spark, data_dir))
    )


VINTAGE_OPEN_SHARE_SQL = f"""
SELECT issue_year, pct_still_open FROM ({VINTAGE_REPORT_SQL}) WHERE grade = 'A'
"""


def risk_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, default rate, interest rate and ROI by risk segment, and write them to CSV."""
    return _publish_report(spark, data_dir, "risk_segment_summary")


RISK_SEGMENT_SUMMARY_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT risk_segment, count(*) AS loans, {sql.CLOSED_COUNT} AS closed, {sql.DEFAULT_PCT} AS default_pct,
  {sql.rounded_ratio("sum(rate)", "count(rate)", 2)} AS avg_int_rate, {sql.ROI_PCT} AS roi_pct
FROM loans GROUP BY risk_segment
"""


def monthly_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total funding by issue month."""
    return budget.aggregate_monthly_funding(inputs.book(spark, data_dir))


MONTHLY_FUNDED_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.BUDGET_CTE} SELECT month_start, funded::DOUBLE AS funded FROM months
"""


def budget_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly budget: funding for the same month of the prior year, plus 10%."""
    return publishing.publish_budget(
        inputs.book(spark, data_dir), inputs.new_warehouse(spark)
    )


BUDGET_MONTHLY_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.BUDGET_CTE} SELECT month_start, budget::DOUBLE AS budget_funded FROM budgets
"""


def plan_variance_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual funding to the latest revision of the funding plan, by year and grade."""
    return budget.compute_plan_variance(
        inputs.book(spark, data_dir), funding_plan(spark, data_dir)
    )


PLAN_VARIANCE_BY_GRADE_SQL = f"""
WITH {sql.LOANS_CTE}, actual AS (
  SELECT issue_year AS year, grade, sum(funded) AS funded
  FROM loans WHERE issue_year IS NOT NULL GROUP BY ALL
), plan AS (
  SELECT year(month_start)::INT AS year, ifnull(grade, 'Unknown') AS grade,
    sum({sql.exact("planned_funded")}) AS target
  FROM funding_plan
  WHERE entry_id IN (SELECT max(entry_id) FROM funding_plan GROUP BY line_id) GROUP BY 1, 2
)
SELECT year, grade, funded::DOUBLE AS total_funded, target::DOUBLE AS planned,
  {sql.null_safe_subtract("funded", "target")}::DOUBLE AS variance,
  {sql.safe_divide("variance", "target")} AS variance_pct
FROM actual FULL JOIN plan USING (year, grade)
"""
