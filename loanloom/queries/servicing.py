"""Loan analytics and incremental table updates based on the servicing feed."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import cash_flows, servicing
from loanloom.operators.absorption import default_chances
from loanloom.operators.cleaning import filter_required_fields
from loanloom.plans import servicing as merges
from loanloom.queries import inputs, sql
from loanloom.sources.schemas import PAYMENT_COLUMNS
from loanloom.sources.scratch import new_scratch_folder
from loanloom.sources.tables import loan_updates, read_raw_loans

POSTING_BATCHES = 3


def merge_servicing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the servicing feed into the loans table in batches and return the result."""
    loans_table = merges.loans_table(new_scratch_folder(spark, "serviced"))
    merges.store_loans(
        read_raw_loans(spark, data_dir),
        loans_table,
        inputs.loan_bucket_count(spark, data_dir),
    )
    batches = merges.split_by_posting_time(
        loan_updates(spark, data_dir), POSTING_BATCHES
    )
    for batch_id, batch in enumerate(batches, 1):
        merges.merge_batch(batch, loans_table, str(batch_id))
    return loans_table.read().selectExpr(
        "id",
        "as_of_date",
        "loan_status",
        *PAYMENT_COLUMNS,
        "is_default",
        "is_closed",
        "net_profit",
    )


_SERVICED = f"""{sql.LOANS_CTE}, {sql.MESSAGES_CTE}, states AS (
  SELECT id, as_of_date, update_id, loan_status, {sql.PAYMENTS} FROM messages
  UNION ALL SELECT id, NULL, NULL, loan_status, {sql.PAYMENTS} FROM loans
), serviced AS (
  SELECT s.*, issue_year, grade, funded_amnt,
    l.is_default AS was_default, l.is_closed AS was_closed,
    {sql.default_flag("s.loan_status")} AS is_default, {sql.closed_flag("s.loan_status")} AS is_closed
  FROM states s JOIN loans l USING (id)
  WINDOW newest_first AS (PARTITION BY id ORDER BY as_of_date DESC NULLS LAST, update_id DESC)
  QUALIFY row_number() OVER newest_first = 1
)"""

MERGE_SERVICING_UPDATES_SQL = f"""
WITH {_SERVICED}
SELECT id, as_of_date, loan_status, {sql.PAYMENTS}, is_default, is_closed,
  if(is_closed = 1, {sql.PROFIT}, NULL)::DOUBLE AS net_profit
FROM serviced
"""


def incremental_vintage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored vintage report using only the changed loans."""
    folder = new_scratch_folder(spark, "vintages")
    loans_table = merges.loans_table(folder / "loans")
    report_table = merges.vintage_table(folder / "report")
    merges.store_loans(
        read_raw_loans(spark, data_dir),
        loans_table,
        inputs.loan_bucket_count(spark, data_dir),
    )
    merges.refresh_vintages(loans_table, report_table)
    merges.apply_updates(loan_updates(spark, data_dir), loans_table)
    merges.refresh_vintages(loans_table, report_table)
    return report_table.read()


INCREMENTAL_VINTAGE_REFRESH_SQL = f"""
WITH {_SERVICED}
SELECT issue_year, grade, count(*) AS loans, {sql.CLOSED_COUNT} AS closed, {sql.DEFAULT_COUNT} AS defaults,
  {sql.DEFAULT_PCT} AS default_pct, sum(is_closed - was_closed)::BIGINT AS closed_change,
  sum(is_default - was_default)::BIGINT AS defaults_change
FROM serviced GROUP BY issue_year, grade
"""


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history, with one validity period per run of a loan's status."""
    history = servicing.status_history(loan_updates(spark, data_dir))
    return new_scratch_folder(spark, "status-history").write(history)


LOAN_STATUS_HISTORY_SQL = f"""
WITH {sql.MESSAGES_CTE}, days AS (
  SELECT id, as_of_date, arg_max(loan_status, update_id) AS loan_status
  FROM messages WHERE loan_status IS NOT NULL GROUP BY ALL
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY as_of_date)
    - row_number() OVER (PARTITION BY id, loan_status ORDER BY as_of_date) AS island
  FROM days
)
SELECT id, min(as_of_date) AS valid_from,
  lead(min(as_of_date)) OVER (PARTITION BY id ORDER BY min(as_of_date)) AS valid_to,
  loan_status, count(*) AS reports
FROM islands GROUP BY id, loan_status, island
"""


def month_end_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, late and defaulted loan counts and outstanding principal by month end and grade."""
    loans = filter_required_fields(read_raw_loans(spark, data_dir))
    return servicing.month_end_delinquency(loans, loan_updates(spark, data_dir))


MONTH_END_DELINQUENCY_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.MESSAGES_CTE}, days AS (
  SELECT DISTINCT ON (id, as_of_date) * FROM messages ORDER BY update_id DESC
), loan_months AS (
  SELECT id, grade, loan_status, out_prncp,
    unnest((SELECT list(DISTINCT last_day(as_of_date)) FROM messages)) AS month_end
  FROM loans
), standing AS (
  SELECT month_end, grade, if(d.id IS NULL, l.loan_status, d.loan_status) AS status,
    if(d.id IS NULL, l.out_prncp, d.out_prncp) AS owed, {sql.closed_flag("status")} = 0 AS is_open
  FROM loan_months l ASOF LEFT JOIN days d ON l.id = d.id AND l.month_end >= d.as_of_date
)
SELECT month_end, grade, count(*) FILTER (is_open) AS open_loans,
  count(*) FILTER (is_open AND status LIKE 'Late%') AS late_loans,
  count(*) FILTER ({sql.default_flag("status")} = 1) AS defaulted_loans,
  (sum({sql.exact("owed")}) FILTER (is_open))::DOUBLE AS outstanding
FROM standing GROUP BY ALL
"""


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan status roll rates between consecutive months."""
    return servicing.roll_rates(
        servicing.count_status_transitions(loan_updates(spark, data_dir))
    )


STATUS_ROLL_RATES_SQL = f"""
WITH {sql.MESSAGES_CTE}, months AS (
  SELECT id, 12 * year(as_of_date) + month(as_of_date) AS month_no,
    last(loan_status ORDER BY as_of_date, update_id) AS status
  FROM messages WHERE loan_status IS NOT NULL GROUP BY ALL
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves,
  count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS roll_rate
FROM months a JOIN months b ON a.id = b.id AND b.month_no = a.month_no + 1
GROUP BY a.status, b.status
"""


def eventual_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12-month and lifetime default probabilities for each open status."""
    return default_chances(
        servicing.count_status_transitions(loan_updates(spark, data_dir))
    )


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected principal, interest, late fees and recoveries by month and grade."""
    loans = filter_required_fields(read_raw_loans(spark, data_dir))
    return cash_flows.monthly_collections(loans, loan_updates(spark, data_dir))


def _monthly_collections_sql(column: str) -> str:
    def cumulative_total_before(cutoff_date: str) -> str:
        latest = f"arg_max(m.{column}, (m.as_of_date, m.update_id)) FILTER (m.as_of_date < {cutoff_date})"
        return sql.exact(f"coalesce({latest}, any_value(typed.{column}))")

    return f"ifnull({cumulative_total_before('month_start + INTERVAL 1 MONTH')} - {cumulative_total_before('month_start')}, 0)"


MONTHLY_COLLECTIONS_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.MESSAGES_CTE}, reported AS (
  SELECT DISTINCT id, date_trunc('month', as_of_date)::DATE AS month_start FROM messages
), changes AS (
  SELECT month_start, grade, {_monthly_collections_sql("total_rec_prncp")} AS p, {_monthly_collections_sql("total_rec_int")} AS i,
    {_monthly_collections_sql("total_rec_late_fee")} AS f, {_monthly_collections_sql("recoveries")} AS r
  FROM reported JOIN typed USING (id) JOIN messages m USING (id) GROUP BY id, month_start, grade
)
SELECT month_start, grade, count(*) AS loans_reported, sum(p)::DOUBLE AS principal,
  sum(i)::DOUBLE AS interest, sum(f)::DOUBLE AS late_fees, sum(r)::DOUBLE AS recoveries,
  sum(p + i + f + r)::DOUBLE AS collected
FROM changes GROUP BY month_start, grade
"""
