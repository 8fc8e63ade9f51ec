"""Dashboard dataset queries and full dashboard refreshes, with and without slicers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import budget, dashboard, measures
from loanloom.operators.measures import Visual
from loanloom.plans import publishing
from loanloom.plans.dashboard import (
    publish_dashboard,
    refresh_dashboard,
    read_dashboard_metrics,
)
from loanloom.queries import inputs, sql
from loanloom.queries.reports import RISK_SEGMENT_SUMMARY_SQL, VINTAGE_PIVOT_SQL
from loanloom.sources.scratch import checkpoint_dataframe


def _monthly_funding(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Aggregate and checkpoint monthly funding so actuals and budget share a single scan."""
    book = inputs.book(spark, data_dir)
    return checkpoint_dataframe(
        measures.roll_up(book, ["issue_date", *by], budget.FUNDING_MEASURES)
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total funding, interest income, default rate, ROI and loan count."""
    return dashboard.overview_kpis(inputs.book(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT {sql.TOTAL_FUNDED} AS total_funded, sum(interest)::DOUBLE AS interest_income,
  {sql.DEFAULT_RATE} AS default_rate, {sql.ROI} AS roi, count(*) AS loans
FROM loans
"""


def loan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, total funding, average loan amount and funding-weighted interest rate."""
    return dashboard.loan_kpis(inputs.book(spark, data_dir))


LOAN_KPIS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT count(*) AS loans, {sql.TOTAL_FUNDED} AS total_funded, avg(loan_amnt) AS avg_loan_amount,
  {sql.WEIGHTED_RATE} / 100 AS avg_interest_rate
FROM loans
"""


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rate, default count, gross loss and the share of high-risk loans."""
    return dashboard.risk_kpis(inputs.book(spark, data_dir))


RISK_KPIS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT {sql.DEFAULT_RATE} AS default_rate, {sql.DEFAULT_COUNT} AS defaulted_loans,
  sum(loss)::DOUBLE AS gross_loss, {sql.HIGH_RISK_SHARE} AS high_risk_share
FROM loans
"""


def finance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net profit, ROI, gross loss and loss rate."""
    return dashboard.finance_kpis(inputs.book(spark, data_dir))


FINANCE_KPIS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT sum(profit)::DOUBLE AS net_profit, {sql.ROI} AS roi, sum(loss)::DOUBLE AS gross_loss,
  {sql.LOSS_RATE} AS loss_rate
FROM loans
"""


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, funding, weighted interest rate, default rate and ROI by grade."""
    return dashboard.grade_summary(inputs.book(spark, data_dir))


GRADE_SUMMARY_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT grade, count(*) AS loans, {sql.TOTAL_FUNDED} AS total_funded,
  {sql.WEIGHTED_RATE} / 100 AS avg_interest_rate, {sql.DEFAULT_RATE} AS default_rate,
  {sql.ROI} AS roi
FROM loans GROUP BY grade
"""


def interest_vs_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interest income and gross principal loss by grade."""
    return dashboard.interest_vs_loss(inputs.book(spark, data_dir))


INTEREST_VS_LOSS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT grade, sum(interest)::DOUBLE AS interest_income, sum(loss)::DOUBLE AS gross_loss
FROM loans GROUP BY grade
"""


def funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count and funding by calendar year, with year-over-year growth."""
    return budget.funding_by_year(inputs.book(spark, data_dir))


FUNDING_BY_YEAR_SQL = f"""
WITH {sql.LOANS_CTE}, years AS (
  SELECT issue_year AS year, count(*) AS loans, sum(funded) AS funded
  FROM loans WHERE issue_year BETWEEN 2007 AND 2018 GROUP BY ALL
)
SELECT y.year, y.loans, y.funded::DOUBLE AS total_funded, before.funded::DOUBLE AS funded_ly,
  {sql.safe_divide("coalesce(y.funded, 0) - before.funded", "before.funded")} AS funded_yoy
FROM years y LEFT JOIN years before ON before.year = y.year - 1
"""


def funding_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funding and share of total funding by loan purpose."""
    return dashboard.funding_by_purpose(inputs.book(spark, data_dir))


FUNDING_BY_PURPOSE_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT purpose, {sql.TOTAL_FUNDED} AS total_funded,
  {sql.safe_divide("sum(funded)", "(SELECT sum(funded) FROM loans)")} AS funded_share
FROM loans GROUP BY purpose
"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most funding."""
    return dashboard.top_states(inputs.book(spark, data_dir))


TOP_STATES_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT state, {sql.TOTAL_FUNDED} AS total_funded,
  (row_number() OVER (ORDER BY sum(funded) DESC NULLS LAST, state))::INT AS place
FROM loans GROUP BY state QUALIFY place <= 10
"""


def term_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count and funding by term, per grade and overall."""
    return dashboard.term_split(inputs.book(spark, data_dir))


TERM_SPLIT_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT grade, term_months, count(*) AS loans, {sql.TOTAL_FUNDED} AS total_funded,
  {sql.safe_divide("sum(funded)", "sum(sum(funded)) OVER (PARTITION BY grade)")} AS funded_share
FROM loans GROUP BY GROUPING SETS ((grade, term_months), (term_months))
"""


def default_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by risk segment and by income, DTI and FICO band."""
    return dashboard.default_rate_by_band(inputs.book(spark, data_dir))


DEFAULT_RATE_BY_BAND_SQL = f"""
WITH {sql.LOANS_CTE}, bands AS (
  UNPIVOT loans ON risk_segment, income_band, dti_band, fico_band INTO NAME attribute VALUE band
)
SELECT attribute, band, {sql.CLOSED_COUNT} AS closed_loans, {sql.DEFAULT_COUNT} AS defaulted_loans,
  {sql.DEFAULT_RATE} AS default_rate
FROM bands GROUP BY attribute, band
"""


def grade_fico_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by grade, pivoted on FICO band."""
    return dashboard.grade_fico_heatmap(inputs.book(spark, data_dir))


GRADE_FICO_HEATMAP_SQL = f"""
WITH {sql.LOANS_CTE}, outcomes AS (
  SELECT grade, fico_mid, if(is_closed = 1, is_default, NULL) AS lost FROM loans
)
SELECT grade,
  avg(lost) FILTER (fico_mid < 670) AS fico_under_670,
  avg(lost) FILTER (fico_mid >= 670 AND fico_mid < 700) AS fico_670_699,
  avg(lost) FILTER (fico_mid >= 700 AND fico_mid < 740) AS fico_700_739,
  avg(lost) FILTER (fico_mid >= 740) AS fico_740_plus,
  avg(lost) FILTER (fico_mid IS NULL) AS fico_unknown
FROM outcomes GROUP BY grade
"""


def profit_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's contribution to total net profit."""
    return dashboard.profit_waterfall(inputs.book(spark, data_dir))


PROFIT_WATERFALL_SQL = f"""
WITH {sql.LOANS_CTE}, steps AS (
  SELECT grade, sum(profit) AS gain FROM loans GROUP BY ROLLUP (grade)
), placed AS (
  SELECT *, (SELECT coalesce(sum(gain), 0) FROM steps e WHERE e.grade < s.grade) AS reached
  FROM steps s
)
SELECT (row_number() OVER (ORDER BY grade NULLS LAST))::INT AS step, grade,
  gain::DOUBLE AS net_profit, reached::DOUBLE AS running_start,
  (reached + coalesce(gain, 0))::DOUBLE AS running_end,
  {sql.safe_divide("gain", "(SELECT sum(profit) FROM loans)")} AS profit_share
FROM placed
"""


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annual funding to budget for 2016-2018, flagging shortfalls in red."""
    monthly_funding = _monthly_funding(spark, data_dir)
    return budget.budget_variance(
        monthly_funding, budget.budget_monthly(monthly_funding)
    )


_VARIANCE = f"""target::DOUBLE AS budget, {sql.null_safe_subtract("actual", "target")}::DOUBLE AS variance,
  {sql.safe_divide("variance", "target")} AS variance_pct,
  if(variance_pct < 0, '#C62828', '#2E7D32') AS variance_color"""

BUDGET_VARIANCE_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.BUDGET_CTE}, years AS (
  SELECT year(month_start)::INT AS year, sum(funded) AS actual, sum(budget) AS target
  FROM months LEFT JOIN budgets USING (month_start) GROUP BY 1
)
SELECT year, actual::DOUBLE AS total_funded, {_VARIANCE}
FROM years WHERE year BETWEEN 2016 AND 2018
"""


def slicer_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fourteen measures for every combination of the year and grade slicers."""
    return measures.build_slicer_cube(inputs.book(spark, data_dir))


SLICER_MEASURE_CUBE_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT ['year_grade', 'year', 'grade', 'all'][1 + grouping(issue_year, grade)] AS grain,
  issue_year, grade, count(*) AS loans, {sql.TOTAL_FUNDED} AS total_funded,
  sum(interest)::DOUBLE AS interest_income, avg(loan_amnt) AS avg_loan_amount,
  {sql.CLOSED_COUNT} AS closed_loans, {sql.DEFAULT_COUNT} AS defaulted_loans,
  {sql.DEFAULT_RATE} AS default_rate, sum(profit)::DOUBLE AS net_profit,
  sum(closed_funding)::DOUBLE AS closed_funded, {sql.ROI} AS roi,
  {sql.WEIGHTED_RATE} / 100 AS avg_interest_rate, {sql.HIGH_RISK_SHARE} AS high_risk_share,
  sum(loss)::DOUBLE AS gross_loss, {sql.LOSS_RATE} AS loss_rate
FROM loans GROUP BY CUBE (issue_year, grade) HAVING count(*) > 0
"""


def sliced_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth and budget measures by month, quarter and year for grades A-C in 2013-2018."""
    slicers = {"issue_year": range(2013, 2019), "grade": ("A", "B", "C")}
    monthly_funding = _monthly_funding(spark, data_dir, "grade")
    monthly_budget = budget.budget_monthly(monthly_funding)
    return budget.compute_time_measures(
        monthly_funding, monthly_budget, filters=slicers
    ).drop("loans")


SLICED_TIME_MEASURES_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.BUDGET_CTE}, funding AS (
  SELECT grain, date_trunc(grain, issue_date)::DATE AS period_start, sum(funded) AS actual
  FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM loans)
  WHERE grade IN ('A', 'B', 'C') GROUP BY ALL
), targets AS (
  SELECT grain, date_trunc(grain, month_start)::DATE AS period_start, sum(budget) AS target
  FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM budgets) GROUP BY ALL
), shifted AS (
  SELECT grain, (period_start + INTERVAL 12 MONTH)::DATE AS period_start, actual AS earlier
  FROM funding
)
SELECT grain, period_start, actual::DOUBLE AS total_funded, earlier::DOUBLE AS funded_ly,
  {sql.safe_divide(sql.null_safe_subtract("actual", "earlier"), "earlier")} AS funded_yoy, {_VARIANCE}
FROM funding FULL JOIN targets USING (grain, period_start)
  LEFT JOIN shifted USING (grain, period_start)
WHERE year(period_start) BETWEEN 2013 AND 2018
"""


def sliced_visuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three visuals for grades C-E in 2015-2016; the grade chart ignores the grade slicer."""
    return measures.evaluate_visuals(
        inputs.book(spark, data_dir),
        ["loans", "total_funded", "default_rate", "roi", "high_risk_share"],
        [
            Visual("card"),
            Visual("by_segment", by="risk_segment"),
            Visual("by_grade", by="grade", ignore=("grade",)),
        ],
        {"issue_year": (2015, 2016), "grade": ("C", "D", "E")},
    )


SLICED_VISUALS_SQL = f"""
WITH {sql.LOANS_CTE}, in_years AS (
  SELECT * FROM loans WHERE issue_year IN (2015, 2016)
), selected AS (
  SELECT * FROM in_years WHERE grade IN ('C', 'D', 'E')
), shown AS (
  SELECT 'card' AS visual, 'All' AS label, * FROM selected
  UNION ALL SELECT 'by_segment', risk_segment, * FROM selected
  UNION ALL SELECT 'by_grade', grade, * FROM in_years
)
SELECT visual, label, count(*) AS loans, {sql.TOTAL_FUNDED} AS total_funded,
  {sql.DEFAULT_RATE} AS default_rate, {sql.ROI} AS roi,
  if(visual = 'by_segment', (SELECT count(*) FROM selected WHERE risk_points >= 8) / count(*),
     {sql.HIGH_RISK_SHARE}) AS high_risk_share
FROM shown GROUP BY visual, label
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all sixteen datasets from the serving tables; return their pages and row counts."""
    warehouse = inputs.new_warehouse(spark)
    publishing.publish_scored_star(inputs.loans_with_ids(spark, data_dir), warehouse)
    return refresh_dashboard(warehouse)


_PAGES = {
    "overview": {
        "overview_kpis": OVERVIEW_KPIS_SQL,
        "grade_summary": GRADE_SUMMARY_SQL,
        "funding_by_year": FUNDING_BY_YEAR_SQL,
    },
    "loans": {
        "loan_kpis": LOAN_KPIS_SQL,
        "funding_by_purpose": FUNDING_BY_PURPOSE_SQL,
        "top_states": TOP_STATES_SQL,
        "term_split": TERM_SPLIT_SQL,
    },
    "risk": {
        "risk_kpis": RISK_KPIS_SQL,
        "default_rate_by_band": DEFAULT_RATE_BY_BAND_SQL,
        "grade_fico_heatmap": GRADE_FICO_HEATMAP_SQL,
        "risk_segment_summary": RISK_SEGMENT_SUMMARY_SQL,
        "vintage_pivot": VINTAGE_PIVOT_SQL,
    },
    "finance": {
        "finance_kpis": FINANCE_KPIS_SQL,
        "profit_waterfall": PROFIT_WATERFALL_SQL,
        "budget_variance": BUDGET_VARIANCE_SQL,
        "interest_vs_loss": INTEREST_VS_LOSS_SQL,
    },
}

DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, '{page}' AS page, count(*) AS row_count FROM ({statement})"
    for page, datasets in _PAGES.items()
    for name, statement in datasets.items()
)


def sliced_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all dashboard metrics for grades B, C and E in 2016, 2018 and 2019."""
    warehouse = inputs.new_warehouse(spark)
    slicers = {"issue_year": (2016, 2018, 2019), "grade": ("B", "C", "E")}
    date_range = date(2007, 1, 1), date(2019, 12, 31)
    publish_dashboard(
        inputs.loans_with_ids(spark, data_dir), warehouse, slicers, date_range
    )
    return read_dashboard_metrics(warehouse)


_IN_YEARS = f"year({sql.parse_month('issue_d')}) IN (2016, 2018, 2019)"
_IN_GRADES = "grade IN ('B', 'C', 'E')"

# (source filter, query) overrides for datasets that do not apply both slicers to their input.
_EXCEPTIONS = {
    "grade_summary": (_IN_YEARS, GRADE_SUMMARY_SQL),
    "funding_by_year": (
        _IN_GRADES,
        f"FROM ({FUNDING_BY_YEAR_SQL.replace('2018', '2019')}) WHERE year IN (2016, 2018, 2019)",
    ),
    "budget_variance": (
        "true",
        f"""WITH {sql.LOANS_CTE}, {sql.BUDGET_CTE}
        SELECT year, actual::DOUBLE AS total_funded, {_VARIANCE}
        FROM (SELECT issue_year AS year, sum(funded) AS actual FROM loans WHERE {_IN_GRADES} GROUP BY 1)
        FULL JOIN (SELECT year(month_start) AS year, sum(budget) AS target FROM budgets GROUP BY 1)
          USING (year)
        WHERE year IN (2016, 2018)""",
    ),
}
_KEYS = {
    **dict.fromkeys(
        ("grade_summary", "grade_fico_heatmap", "interest_vs_loss"), ("grade", "NULL")
    ),
    **dict.fromkeys(("funding_by_year", "budget_variance"), ("year", "NULL")),
    "funding_by_purpose": ("purpose", "NULL"),
    "top_states": ("state", "NULL"),
    "term_split": ("grade", "term_months"),
    "default_rate_by_band": ("attribute", "band"),
    "risk_segment_summary": ("risk_segment", "NULL"),
    "vintage_pivot": ("issue_year", "NULL"),
    "profit_waterfall": ("step", "NULL"),
}


def _sliced_metrics_sql(name: str, statement: str) -> str:
    source_filter, statement = _EXCEPTIONS.get(
        name, (f"{_IN_YEARS} AND {_IN_GRADES}", statement)
    )
    key_1, key_2 = _KEYS.get(name, ("NULL", "NULL"))
    non_measure_columns = (key_1, key_2, "grade", "charted", "variance_color")
    return f"""
    SELECT '{name}' AS dataset, key_1, key_2, measure, value FROM (
      WITH loans_raw AS (FROM main.loans_raw WHERE {source_filter})
      SELECT {key_1}::TEXT AS key_1, {key_2}::TEXT AS key_2,
        COLUMNS(lambda c: c NOT IN {non_measure_columns})::DOUBLE
      FROM ({statement})
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (key_1, key_2))))"""


SLICED_DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    _sliced_metrics_sql(*dataset)
    for datasets in _PAGES.values()
    for dataset in datasets.items()
)
