"""Underwriting queries: default risk and timing, pricing, approval rates and profiling."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import (
    approvals,
    cash_flows,
    lifetimes,
    profiling,
    sampling,
    underwriting,
)
from loanloom.queries import inputs, sql
from loanloom.sources.tables import read_raw_loans, read_rejected_applications

ESTIMATION_CAP = 1000


def borrower_profile_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank borrower profiles (grade plus income, DTI and FICO bands) by default rate."""
    return underwriting.rank_borrower_profiles(inputs.book(spark, data_dir))


BORROWER_PROFILE_RANKING_SQL = f"""
WITH {sql.LOANS_CTE}, profiles AS (
  SELECT grade, income_band, dti_band, fico_band, count(*) AS closed_loans,
    {sql.DEFAULT_COUNT} AS defaults, {sql.DEFAULT_RATE} AS default_rate
  FROM loans WHERE is_closed = 1 GROUP BY ALL
), grades AS (
  SELECT grade, {sql.DEFAULT_RATE} AS grade_rate FROM loans GROUP BY grade
)
SELECT p.*, {sql.safe_divide("default_rate", "grade_rate")} AS lift,
  if(closed_loans < 30, NULL,
     (SELECT 1 + count(*) FROM profiles o
      WHERE o.closed_loans >= 30 AND o.default_rate > p.default_rate))::INT AS risk_rank
FROM profiles p JOIN grades USING (grade)
"""


def risk_cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each risk score cutoff on closed loans, reporting volume, default rate and profit."""
    return underwriting.backtest_cutoffs(inputs.book(spark, data_dir))


RISK_CUTOFF_BACKTEST_SQL = f"""
WITH {sql.LOANS_CTE}, closed AS (SELECT * FROM loans WHERE is_closed = 1)
SELECT cutoff, count(*) AS kept_loans, count(*) / (SELECT count(*) FROM closed) AS kept_share,
  {sql.DEFAULT_RATE} AS default_rate, sum(profit)::DOUBLE AS net_profit, {sql.ROI} AS roi
FROM (SELECT DISTINCT risk_points AS cutoff FROM closed) JOIN closed ON risk_points <= cutoff
GROUP BY cutoff
"""


def risk_score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk score's discriminatory power (AUC and KS) on closed loans by issue year."""
    dated_df = inputs.book(spark, data_dir).filter("issue_year IS NOT NULL")
    return underwriting.risk_score_discrimination(dated_df, ["issue_year"])


RISK_SCORE_VALIDATION_SQL = f"""
WITH {sql.LOANS_CTE}, ranked AS (
  SELECT issue_year, is_default, (rank() OVER upto + count(*) OVER upto) / 2 AS mean_rank,
    {sql.safe_divide("sum(is_default) OVER upto", "sum(is_default) OVER whole")}
      - {sql.safe_divide("sum(1 - is_default) OVER upto", "sum(1 - is_default) OVER whole")} AS gap
  FROM loans WHERE is_closed = 1 AND issue_year IS NOT NULL
  WINDOW whole AS (PARTITION BY issue_year), upto AS (PARTITION BY issue_year ORDER BY risk_points)
)
SELECT issue_year, count(*) AS closed_loans, {sql.DEFAULT_COUNT} AS defaults,
  (sum(mean_rank * is_default) - defaults * (defaults + 1) / 2)
    / nullif(defaults * (closed_loans - defaults), 0) AS auc,
  max(abs(gap)) AS ks
FROM ranked GROUP BY issue_year
"""


def risk_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year risk score drift with the population stability index (PSI)."""
    return underwriting.points_drift(inputs.book(spark, data_dir))


RISK_SCORE_DRIFT_SQL = f"""
WITH {sql.LOANS_CTE}, years AS (
  SELECT issue_year, count(*) AS loans, avg(risk_points) AS mean_points,
    histogram(risk_points) AS mix
  FROM loans WHERE issue_year IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT y.*, e.loans AS earlier_loans, e.mix AS earlier_mix,
    unnest(list_distinct(list_concat(map_keys(y.mix), map_keys(e.mix)))) AS points
  FROM years y LEFT JOIN years e ON e.issue_year = y.issue_year - 1
), shares AS (
  SELECT *, ifnull(mix[points], 0.5) / loans AS p,
    ifnull(earlier_mix[points], 0.5) / earlier_loans AS q
  FROM levels
)
SELECT issue_year, loans, mean_points, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
"""


def break_even_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even interest rate by grade and term."""
    return underwriting.break_even_rates(inputs.book(spark, data_dir))


BREAK_EVEN_RATES_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT grade, term_months, count(*) AS closed_loans, {sql.WEIGHTED_RATE} AS avg_int_rate,
  {sql.ROI} AS roi,
  avg_int_rate * (1 - {sql.safe_divide("sum(profit)", "sum(interest)")}) AS break_even_rate
FROM loans WHERE profit IS NOT NULL AND rate IS NOT NULL GROUP BY grade, term_months
"""


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each issue year's funding concentration by state and by purpose."""
    return underwriting.funding_concentration(inputs.book(spark, data_dir))


FUNDING_CONCENTRATION_SQL = f"""
WITH {sql.LOANS_CTE}, shares AS (
  SELECT issue_year, dimension, member,
    sum(funded) / sum(sum(funded)) OVER (PARTITION BY issue_year, dimension) AS share
  FROM (UNPIVOT loans ON state, purpose INTO NAME dimension VALUE member)
  WHERE funded > 0 AND issue_year IS NOT NULL GROUP BY issue_year, dimension, member
)
SELECT issue_year, dimension, count(*) AS members,
  first(member ORDER BY share DESC, member) AS top_member, max(share) AS top_share,
  sum(share * share) AS hhi
FROM shares GROUP BY ALL
"""


def vintage_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vintage's actual defaults with those expected from its grade and term mix."""
    return underwriting.mix_adjusted_vintages(inputs.book(spark, data_dir))


VINTAGE_MIX_ADJUSTED_SQL = f"""
WITH {sql.LOANS_CTE}, rated AS (
  SELECT *, avg(is_default) OVER (PARTITION BY grade, term_months) AS peer_rate
  FROM loans WHERE is_closed = 1 AND issue_year IS NOT NULL
)
SELECT issue_year, count(*) AS closed_loans, {sql.DEFAULT_COUNT} AS defaults,
  fsum(peer_rate) AS expected_defaults,
  {sql.safe_divide("defaults", "expected_defaults")} AS actual_to_expected
FROM rated GROUP BY issue_year
"""


def open_book_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected loss on open loans by grade."""
    return underwriting.expected_loss(inputs.book(spark, data_dir))


OPEN_BOOK_EXPECTED_LOSS_SQL = f"""
WITH {sql.LOANS_CTE}, severities AS (
  SELECT grade, 1 - {sql.safe_divide(f"sum({sql.exact('recoveries')})", "sum(loss)")} AS severity
  FROM loans WHERE loss IS NOT NULL AND recoveries IS NOT NULL GROUP BY grade
), grades AS (
  SELECT grade, count(*) FILTER (is_closed = 0) AS open_loans,
    (sum({sql.exact("out_prncp")}) FILTER (is_closed = 0))::DOUBLE AS exposure,
    {sql.DEFAULT_RATE} AS default_rate
  FROM loans GROUP BY grade HAVING open_loans > 0
)
SELECT *, exposure * default_rate * severity AS expected_loss
FROM grades LEFT JOIN severities USING (grade)
"""


def open_book_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast scheduled interest and principal on open loans by grade for the next 60 months."""
    return cash_flows.forecast_cash_flows(inputs.loans(spark, data_dir))


def cohort_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue year's cumulative default rate by months since issue."""
    return lifetimes.cohort_curves(inputs.loans(spark, data_dir))


_AGED = f"""{sql.LOANS_CTE}, aged AS (
  SELECT *, greatest(date_diff('month', issue_date, {sql.parse_month("last_pymnt_d")}), 0)::INT AS age
  FROM loans WHERE issue_date IS NOT NULL
)"""

COHORT_DEFAULT_CURVES_SQL = f"""
WITH {_AGED}
SELECT issue_year, age_months, count(*) AS loans,
  count(*) FILTER (is_default = 1 AND least(age, 60) = age_months) AS defaults,
  count(*) FILTER (is_default = 1 AND least(age, 60) <= age_months) AS cumulative_defaults,
  cumulative_defaults / count(*) AS cumulative_rate
FROM (SELECT issue_year, is_default, age, unnest(range(61))::INT AS age_months FROM aged)
GROUP BY issue_year, age_months
"""


def default_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves by grade, censoring open loans to avoid understating risk."""
    return lifetimes.survival_curves(inputs.loans(spark, data_dir))


DEFAULT_SURVIVAL_CURVES_SQL = f"""
WITH {_AGED}, steps AS (
  SELECT grade, age_months, count(*) AS at_risk,
    count(*) FILTER (is_default = 1 AND age = age_months) AS defaults
  FROM (SELECT DISTINCT grade, age AS age_months FROM aged) JOIN aged USING (grade)
  WHERE age >= age_months GROUP BY ALL
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY grade ORDER BY age_months) AS survival
FROM steps
"""


def irr_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and annual internal rate of return (IRR) by grade."""
    return lifetimes.irr_by_grade(inputs.loans(spark, data_dir))


def _load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected_df = read_rejected_applications(spark, data_dir)
    return approvals.union_applications(inputs.loans(spark, data_dir), rejected_df)


def approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rates and requested amounts by year and state."""
    return approvals.rates_by_year_and_state(_load_applications(spark, data_dir))


APPROVAL_RATES_SQL = f"""
WITH {sql.LOANS_CTE}, granted AS (
  SELECT issue_year AS year, state, count(*) AS n, sum({sql.exact("loan_amnt")}) AS amount
  FROM loans GROUP BY ALL
), declined AS (
  SELECT year(application_date)::INT AS year, ifnull(addr_state, 'Unknown') AS state,
    count(*) AS n, sum({sql.exact("amount_requested")}) AS amount
  FROM loans_rejected GROUP BY ALL
)
SELECT year, state, ifnull(granted.n, 0) AS accepted, ifnull(declined.n, 0) AS rejected,
  accepted / (accepted + rejected) AS approval_rate,
  granted.amount::DOUBLE AS accepted_amount, declined.amount::DOUBLE AS rejected_amount
FROM granted FULL JOIN declined USING (year, state) WHERE year IS NOT NULL
"""


def approval_rates_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rates by FICO band and DTI band."""
    return approvals.rates_by_band(_load_applications(spark, data_dir))


APPROVAL_RATES_BY_BAND_SQL = rf"""
WITH {sql.LOANS_CTE}, declined AS (
  SELECT risk_score,
    if(dti_text SIMILAR TO '-?[0-9]+(\.[0-9]+)?%?', rtrim(dti_text, '%'), NULL)::DOUBLE AS dti
  FROM loans_rejected
), applied AS (
  SELECT fico_band, dti_band, 1 AS approved FROM loans
  UNION ALL SELECT {sql.fico_band("risk_score")}, {sql.dti_band("dti")}, 0 FROM declined
)
SELECT fico_band, dti_band, count(*) FILTER (approved = 1) AS accepted,
  count(*) FILTER (approved = 0) AS rejected, avg(approved) AS approval_rate
FROM applied GROUP BY ALL
"""


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and approximate distinct counts for every raw column."""
    return profiling.profile_columns(read_raw_loans(spark, data_dir))


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of income, DTI, loan amount and credit score by grade."""
    return profiling.approx_quantiles(inputs.loans(spark, data_dir))


def sample_estimated_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly funding and defaults from a sample of up to 1,000 loans per year."""
    sample_df = sampling.yearly_sample(
        inputs.loans(spark, data_dir), ESTIMATION_CAP, unique_key="id"
    )
    return sampling.estimate_totals(sample_df)
