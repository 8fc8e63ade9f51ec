"""Queries that build, validate and publish the clean table, star schema and serving tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from loanloom.operators import quality, sampling, star
from loanloom.operators.cleaning import fill_unknown, find_parse_failures
from loanloom.operators.scoring import SCORED_COLUMNS
from loanloom.plans import modelling, publishing
from loanloom.plans.refresh import RefreshPipeline, RefreshStopped
from loanloom.plans.samples import write_samples
from loanloom.plans.star_loads import load_delivery
from loanloom.plans.warehouse import CALENDAR_TABLE, Warehouse
from loanloom.queries import inputs, sql
from loanloom.queries.reports import PROFIT_REPORT
from loanloom.sources.scratch import new_scratch_folder
from loanloom.sources.tables import (
    read_csv_records,
    read_raw_loans,
    read_raw_loans_for_numbering,
    table_folder,
)

log = logging.getLogger(__name__)

WIDE_VIEW = "loans_wide"
SAMPLE_CAPS = (sampling.YEARLY_CAP, 100)


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.new_warehouse(spark)
    modelling.write_star(inputs.loans_with_ids(spark, data_dir), warehouse)
    return warehouse


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    return star.build_dimension(fill_unknown(inputs.loans(spark, data_dir)), dimension)


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table, with loan IDs, parsed fields, outcomes, bands and profit."""
    return modelling.store_clean(
        read_raw_loans_for_numbering(spark, data_dir), inputs.new_warehouse(spark)
    )


CLEAN_LOANS_WITHOUT_LOAN_ID_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT id, loan_amnt, funded_amnt, term_months, int_rate, installment, grade, sub_grade, purpose,
  issue_date, loan_status, annual_inc, dti, emp_length, home_ownership, verification_status,
  addr_state, fico_mid, {sql.PAYMENTS}, is_default, is_closed, issue_year,
  {sql.income_band("ifnull(annual_inc, 'inf')")} AS income_band,
  {sql.dti_band("ifnull(dti, 'inf')")} AS dti_band,
  {sql.fico_band("ifnull(fico_mid, 'inf')")} AS fico_band,
  profit::DOUBLE AS net_profit
FROM typed
"""


def strict_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term and issue month values that cause cleaning to fail in strict mode."""
    raw_df = read_raw_loans(spark, data_dir)
    try:
        modelling.store_clean(raw_df, inputs.new_warehouse(spark), strict=True)
    except modelling.LoanParseError as exc:
        log.info("nothing was published: %s", exc)
        return exc.failures
    return find_parse_failures(raw_df)


STRICT_PARSE_FAILURES_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT id, 'term' AS field_name, term AS raw_value
FROM loans WHERE term IS NOT NULL AND term_months IS NULL
UNION ALL
SELECT id, 'issue_d', issue_d FROM loans WHERE issue_date IS NULL
"""


def check_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and count its outcomes, duplicate loan IDs and nulls."""
    warehouse = inputs.new_warehouse(spark)
    modelling.store_clean(read_raw_loans_for_numbering(spark, data_dir), warehouse)
    return modelling.check_clean_table(warehouse)


CHECK_CLEAN_LOANS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT count(*) AS row_count, sum(is_default)::BIGINT AS defaults, sum(is_closed)::BIGINT AS closed,
  0::BIGINT AS duplicates,
  nullif(row_count - count(annual_inc), 0) AS null_income,
  nullif(row_count - count(dti), 0) AS null_dti,
  nullif(row_count - count(issue_date), 0) AS null_date
FROM loans
"""


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of closed loans that defaulted, by grade."""
    return quality.default_rate_by_grade(inputs.loans(spark, data_dir))


DEFAULT_RATE_BY_GRADE_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT grade, {sql.CLOSED_COUNT} AS closed_loans, {sql.DEFAULT_PCT} AS default_pct
FROM loans GROUP BY grade HAVING closed_loans > 0
"""


def loans_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans per issue year to detect missing or duplicate loads."""
    return quality.loans_per_year(inputs.loans(spark, data_dir))


LOANS_PER_YEAR_SQL = (
    f"WITH {sql.LOANS_CTE} SELECT issue_year, count(*) AS n FROM loans GROUP BY ALL"
)


def contradictory_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans that fail each cross-field consistency check, with an example ID per check."""
    return quality.run_consistency_checks(inputs.loans(spark, data_dir))


CONTRADICTORY_LOANS_SQL = f"WITH {sql.LOANS_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS loans, min(id) AS first_id FROM typed WHERE {predicate}"
    for name, predicate in {
        "nothing_funded": "NOT funded > 0",
        "funded_above_request": f"funded - {sql.exact('loan_amnt')} > 0",
        "principal_above_funding": f"funded - {sql.exact('total_rec_prncp')} < 0",
        "repaid_but_owing": "is_closed > is_default AND sign(out_prncp) = 1",
        "fico_range_reversed": "fico_mid > fico_range_high",
        "negative_dti": "sign(dti) = -1",
        "payments_do_not_add_up": f"{sql.TOTAL_RECEIVED} != {sql.exact('total_pymnt')}",
        "paid_before_issue": f"{sql.parse_month('last_pymnt_d')} < issue_date",
        "sub_grade_of_other_grade": "left(sub_grade, length(grade)) != grade",
    }.items()
)


def sub_grade_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-grades that map to more than one grade."""
    return quality.sub_grade_conflicts(fill_unknown(inputs.loans(spark, data_dir)))


SUB_GRADE_CONFLICTS_SQL = f"""
WITH {sql.LOANS_CTE}, shared AS (
  SELECT sub_grade, count(DISTINCT grade) AS grades FROM loans GROUP BY ALL HAVING grades > 1
)
SELECT sub_grade, grade, count(*) AS loans, grades, sum(grades - 1)::BIGINT AS extra_rows
FROM loans JOIN shared USING (sub_grade) GROUP BY ALL
"""


def dim_date_with_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it with the number of loans issued each day."""
    calendar_df = new_scratch_folder(spark, CALENDAR_TABLE).write(star.calendar(spark))
    return star.loans_per_day(calendar_df, inputs.loans(spark, data_dir))


DIM_DATE_WITH_LOANS_SQL = f"""
WITH {sql.LOANS_CTE}, days AS (SELECT DATE '2007-01-01' + range::INT AS date FROM range(4383))
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month_num,
  monthname(date)[:3] AS month_name, left(date::TEXT, 7) AS year_month, count(id) AS loans
FROM days LEFT JOIN loans ON issue_date = date GROUP BY date
"""


def dim_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of (grade, sub-grade) pairs, with surrogate keys in sub-grade order."""
    return _build_dimension(spark, data_dir, star.GRADE)


_KEYED = f"""{sql.LOANS_CTE}, keyed AS (
  SELECT *,
    dense_rank() OVER (ORDER BY sub_grade, grade) AS grade_key,
    dense_rank() OVER (ORDER BY purpose) AS purpose_key,
    dense_rank() OVER (ORDER BY state) AS state_key,
    dense_rank() OVER (ORDER BY {sql.BORROWER_COLUMNS}) AS borrower_key,
    profit::DOUBLE AS net_profit,
    loss::DOUBLE AS gross_loss
  FROM loans
)"""

DIM_GRADE_SQL = f"WITH {_KEYED} SELECT DISTINCT grade_key, grade, sub_grade FROM keyed"


def dim_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan purpose dimension, with surrogate keys in sort order."""
    return _build_dimension(spark, data_dir, star.PURPOSE)


DIM_PURPOSE_SQL = f"WITH {_KEYED} SELECT DISTINCT purpose_key, purpose FROM keyed"


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borrower state dimension, with surrogate keys in sort order."""
    return _build_dimension(spark, data_dir, star.STATE)


DIM_STATE_SQL = f"WITH {_KEYED} SELECT DISTINCT state_key, state FROM keyed"


def dim_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of observed borrower attribute combinations, keyed in sort order."""
    return _build_dimension(spark, data_dir, star.BORROWER)


DIM_BORROWER_SQL = (
    f"WITH {_KEYED} SELECT DISTINCT borrower_key, {sql.BORROWER_COLUMNS} FROM keyed"
)


def _fact_sql(*columns: str) -> str:
    return f"WITH {_KEYED} SELECT {', '.join(c for c in columns if c != 'loan_id')} FROM keyed"


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the clean table, validate it and return the stored fact table."""
    warehouse = inputs.new_warehouse(spark)
    clean_df = modelling.store_clean(
        read_raw_loans_for_numbering(spark, data_dir), warehouse
    )
    fact_df = modelling.write_star(clean_df, warehouse)
    modelling.check_star(warehouse)
    return fact_df


FACT_WITHOUT_LOAN_ID_SQL = _fact_sql(*star.FACT_COLUMNS)


def check_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table and the fact rows with orphaned foreign keys."""
    return modelling.build_star_checks(_build_star_warehouse(spark, data_dir).star)


CHECK_STAR_SCHEMA_SQL = f"""
WITH {_KEYED}, checks AS (
  SELECT count(*) AS fact_loans, 4383 AS dim_date,
    count(DISTINCT grade_key) AS dim_grade, count(DISTINCT purpose_key) AS dim_purpose,
    count(DISTINCT state_key) AS dim_state, count(DISTINCT borrower_key) AS dim_borrower,
    0 AS no_grade, 0 AS no_purpose, 0 AS no_state, 0 AS no_borrower
  FROM keyed
)
UNPIVOT checks ON COLUMNS(*) INTO NAME check_name VALUE n
"""


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile default rates by grade between the stored clean table and the star schema."""
    warehouse = inputs.new_warehouse(spark)
    modelling.write_star(
        modelling.store_clean(read_raw_loans_for_numbering(spark, data_dir), warehouse),
        warehouse,
    )
    return modelling.reconcile_default_rates(warehouse)


STAR_RECONCILIATION_SQL = f"""
SELECT grade, closed_loans AS flat_closed, closed_loans AS star_closed,
  default_pct AS flat_default_pct, default_pct AS star_default_pct, true AS agrees
FROM ({DEFAULT_RATE_BY_GRADE_SQL})
"""


def star_join_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with their dimension attributes via the denormalized ``loans_wide`` view."""
    star_tables = _build_star_warehouse(spark, data_dir).star
    star.star_join(star_tables.fact(), star_tables.lookups()).createOrReplaceTempView(
        WIDE_VIEW
    )
    attributes = (
        name for dimension in star.DIMENSIONS for name in dimension.attributes
    )
    return spark.table(WIDE_VIEW).selectExpr("id", "funded_amnt", *attributes)


STAR_JOIN_LOANS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT id, funded_amnt, grade, sub_grade, purpose, state, {sql.BORROWER_COLUMNS} FROM loans
"""


def export_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lean fact, dimensions, fallback sample and control totals, and return the fact."""
    return publishing.export_serving(_build_star_warehouse(spark, data_dir))


LEAN_FACT_WITHOUT_LOAN_ID_SQL = _fact_sql(*star.LEAN_COLUMNS)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four control totals that the dashboard must match after a load."""
    return quality.control_totals(inputs.loans(spark, data_dir))


CONTROL_TOTALS_SQL = f"""
WITH {sql.LOANS_CTE}
SELECT count(*) AS fact_rows, round(sum(funded))::DOUBLE AS total_funded,
  round(sum(interest))::DOUBLE AS total_interest,
  {sql.rounded_ratio("100 * sum(is_default)", "sum(is_closed)", 2)} AS default_rate_pct
FROM loans
"""


def score_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the serving fact with risk scores. Also write the reports and budget."""
    warehouse = inputs.new_warehouse(spark)
    publishing.publish_lean_star(inputs.loans_with_ids(spark, data_dir), warehouse)
    scored_df = publishing.score_serving_fact(warehouse)
    publishing.publish_analysis(warehouse)
    return scored_df


SCORED_FACT_WITHOUT_LOAN_ID_SQL = _fact_sql(
    *star.LEAN_COLUMNS, "risk_points", "risk_segment"
)


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the CSV delivery into the published fact table and return the result."""
    warehouse = inputs.new_warehouse(spark)
    publishing.publish_scored_star(inputs.loans_with_ids(spark, data_dir), warehouse)
    load_delivery(read_csv_records(spark, data_dir), warehouse)
    return (
        warehouse.serving.fact()
        .withColumn("issue_year", year("issue_date"))
        .select(*_LOADED)
    )


_LOADED = (*SCORED_COLUMNS[:3], "issue_year", *SCORED_COLUMNS[3:])
_MEMBERS = {
    "grade_key": "sub_grade, grade",
    "purpose_key": "purpose",
    "state_key": "state",
    "borrower_key": sql.BORROWER_COLUMNS,
}
_IS_NEW = (
    f"min(is_new) OVER (PARTITION BY {cols}) AS new_{key}"
    for key, cols in _MEMBERS.items()
)
_KEYS = (
    f"dense_rank() OVER (ORDER BY new_{key}, {cols}) AS {key}"
    for key, cols in _MEMBERS.items()
)

LOADED_FACT_WITHOUT_LOAN_ID_SQL = f"""
WITH versions AS (
  (WITH {sql.LOANS_CTE} SELECT *, false AS is_new FROM loans)
  UNION ALL BY NAME
  (WITH {sql.DELIVERED_LOANS_CTE}
   SELECT DISTINCT ON (id) *, true AS is_new FROM loans WHERE id IS NOT NULL
   ORDER BY id, record_id DESC)
), keyed AS (
  SELECT *, {", ".join(_KEYS)}, profit::DOUBLE AS net_profit, loss::DOUBLE AS gross_loss
  FROM (SELECT *, {", ".join(_IS_NEW)} FROM versions)
)
SELECT {", ".join(name for name in _LOADED if name != "loan_id")}
FROM keyed QUALIFY is_new = max(is_new) OVER (PARTITION BY id)
"""


def yearly_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lean fact samples capped at 35,000 and 100 loans per year, and return their union."""
    samples = write_samples(
        read_raw_loans_for_numbering(spark, data_dir),
        inputs.new_warehouse(spark),
        SAMPLE_CAPS,
    )
    exprs = (
        "year(issue_date) AS issue_year",
        "draw_no",
        "year_loans",
        "id",
        "funded_amnt",
    )
    large_df, small_df = (
        df.selectExpr(f"{cap} AS cap", *exprs) for cap, df in samples.items()
    )
    return large_df.union(small_df)


def _refresh(spark: SparkSession, data_dir: str, output: str) -> RefreshPipeline:
    return RefreshPipeline(
        spark, table_folder(spark, data_dir, "loan_csv_records").path, output
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the CSV delivery and return the published profit report."""
    pipeline = _refresh(spark, data_dir, new_scratch_folder(spark, "refresh").path)
    pipeline.run()
    return pipeline.report("profit_by_grade")


FULL_REFRESH_SQL = f"WITH {sql.DELIVERED_LOANS_CTE} {PROFIT_REPORT}"


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop a refresh during export, resume it and list which run wrote each table."""
    output_path = new_scratch_folder(spark, "refresh").path
    try:
        _refresh(spark, data_dir, output_path).run(
            stop_if=lambda stage: stage == "export"
        )
    except RefreshStopped as exc:
        log.info("%s", exc)
    resumed_pipeline = _refresh(spark, data_dir, output_path)
    resumed_pipeline.run(resume=True)
    return resumed_pipeline.inventory()


RESUME_REFRESH_SQL = f"""
WITH {sql.DELIVERED_LOANS_CTE}, {sql.BUDGET_CTE}, years AS (
  SELECT least(count(*), 35000) AS drawn FROM loans GROUP BY issue_year
)
SELECT 'loans_slim' AS table_name, count(*) AS row_count, 1 AS written_by_run FROM good
UNION ALL SELECT unnest(['loans_clean', 'fact_loans']), count(*), 1 FROM loans
UNION ALL SELECT 'dim_date', 4383, 1
UNION ALL SELECT 'dim_grade', count(DISTINCT (grade, sub_grade)), 1 FROM loans
UNION ALL SELECT 'dim_purpose', count(DISTINCT purpose), 1 FROM loans
UNION ALL SELECT 'dim_state', count(DISTINCT state), 1 FROM loans
UNION ALL SELECT 'dim_borrower', count(DISTINCT ({sql.BORROWER_COLUMNS})), 1 FROM loans
UNION ALL SELECT 'fact_scored', count(*), 2 FROM loans
UNION ALL SELECT 'fact_sample', coalesce(sum(drawn), 0)::BIGINT, 2 FROM years
UNION ALL SELECT 'budget_monthly', count(*), 2 FROM budgets
"""
