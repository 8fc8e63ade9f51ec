"""Streaming backfills: each replays a full table through a streaming job and returns the output."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.queries import inputs, sql
from loanloom.sources.schemas import CSV_RECORD_SCHEMA, TABLE_SCHEMAS, to_ddl
from loanloom.sources.scratch import new_scratch_folder
from loanloom.sources.tables import table_folder
from loanloom.streaming import loans, servicing
from loanloom.streaming.backfill import backfill


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Iterable[str],
    job: Callable,
) -> DataFrame:
    schema = to_ddl({name: TABLE_SCHEMAS[table][name] for name in columns})
    return backfill(
        table_folder(spark, data_dir, table),
        schema,
        job,
        new_scratch_folder(spark, "stream"),
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table from the CSV records, ingesting each loan exactly once."""
    clean_df = _run_backfill(
        spark, data_dir, "loan_csv_records", CSV_RECORD_SCHEMA, loans.csv_ingest
    )
    loan_columns = ("grade", "funded_amnt", "term_months", "issue_date")
    return clean_df.selectExpr(
        "record_id", *loan_columns, "is_default", "is_closed", "net_profit"
    )


STREAM_CSV_INGEST_SQL = f"""
WITH {sql.DELIVERED_LOANS_CTE}
SELECT record_id, grade, funded_amnt, term_months, issue_date, is_default, is_closed,
  profit::DOUBLE AS net_profit
FROM loans
"""


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the manual review queue from the raw loans."""
    return _run_backfill(
        spark, data_dir, "loans_raw", loans.REVIEW_INPUT_COLUMNS, loans.review_queue
    )


STREAM_REVIEW_QUEUE_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT id, grade, loan_amnt, addr_state, risk_points FROM loans WHERE risk_points >= 8
"""


def stream_vintage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly vintage metrics by grade from the raw loans."""
    return _run_backfill(
        spark, data_dir, "loans_raw", loans.VINTAGE_INPUT_COLUMNS, loans.vintage_monitor
    )


STREAM_VINTAGE_MONITOR_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT issue_date AS month_start, grade, count(*) AS loans, {sql.CLOSED_COUNT} AS closed,
  {sql.DEFAULT_COUNT} AS defaults, {sql.DEFAULT_PCT} AS default_pct, {sql.OPEN_PCT} AS pct_still_open
FROM loans WHERE issue_date IS NOT NULL GROUP BY issue_date, grade
"""


def stream_budget_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly funding versus budget, including late-arriving loans."""
    return _run_backfill(
        spark, data_dir, "loans_raw", loans.BUDGET_INPUT_COLUMNS, loans.budget_tracking
    )


STREAM_BUDGET_TRACKING_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.BUDGET_CTE}
SELECT month_start, funded::DOUBLE AS funded, budget::DOUBLE AS budget,
  {sql.null_safe_subtract("months.funded", "budgets.budget")}::DOUBLE AS variance,
  {sql.safe_divide("variance", "budgets.budget")} AS variance_pct
FROM months LEFT JOIN budgets USING (month_start) WHERE month_start IS NOT NULL
"""


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest status of each loan from the servicing feed."""
    job = servicing.latest_status
    return _run_backfill(
        spark, data_dir, "loan_updates", servicing.LATEST_INPUT_COLUMNS, job
    )


STREAM_LATEST_STATUS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT id, update_id, as_of_date, loan_status, out_prncp, count(*) OVER (PARTITION BY id) AS updates
FROM messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of_date DESC, update_id DESC) = 1
"""


def stream_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill default alerts from the servicing feed, one per newly defaulted loan."""
    job = partial(servicing.default_alerts, loans=inputs.loans(spark, data_dir))
    return _run_backfill(
        spark, data_dir, "loan_updates", servicing.ALERT_INPUT_COLUMNS, job
    )


STREAM_DEFAULT_ALERTS_SQL = f"""
WITH {sql.LOANS_CTE}, {sql.MESSAGES_CTE}
SELECT id, update_id, as_of_date AS default_date, grade, addr_state,
  (funded - {sql.exact("m.total_rec_prncp")})::DOUBLE AS gross_loss
FROM messages m JOIN loans USING (id)
WHERE is_default = 0 AND {sql.default_flag("m.loan_status")} = 1
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of_date, update_id) = 1
"""


def stream_weekly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill update counts, late update counts and reported principal by week and status."""
    job = servicing.weekly_status_counts
    return _run_backfill(
        spark, data_dir, "loan_updates", servicing.WEEKLY_INPUT_COLUMNS, job
    )


STREAM_WEEKLY_STATUS_COUNTS_SQL = f"""
SELECT date_trunc('week', as_of_date)::DATE AS week_start, loan_status, count(*) AS updates,
  count(*) FILTER (posted_at::DATE - as_of_date > 7) AS late_updates,
  sum({sql.exact("out_prncp")})::DOUBLE AS reported_principal
FROM (SELECT DISTINCT * FROM loan_updates) WHERE as_of_date IS NOT NULL GROUP BY ALL
"""
