"""Streaming jobs for new loans, and the raw input columns that each job requires.

These jobs use no watermarks: a loan may arrive years after its issue month and must still be
counted. State stays small because it holds only one row per month, or per month and grade.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from loanloom.functions import outcomes, risk
from loanloom.functions.money import cents
from loanloom.functions.parsing import month_start
from loanloom.functions.text import literal
from loanloom.grouping import aggregate
from loanloom.operators.budget import GROWTH_FACTOR, compute_budget_progress
from loanloom.operators.cleaning import (
    CLEAN_COLUMNS,
    filter_required_fields,
    with_derived,
)
from loanloom.operators.delivery import QUARANTINE_COLUMNS, parse_records
from loanloom.operators.reports import vintage_report
from loanloom.operators.scoring import with_risk_score
from loanloom.rules import HIGH_RISK, STANDARD_RULES, Rules
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import REQUIRED_FIELDS
from loanloom.streaming.sinks import StreamJob, append_job, report_job

REVIEW_INPUT_COLUMNS = (
    "id",
    *REQUIRED_FIELDS,
    "addr_state",
    "dti",
    "fico_range_low",
    "fico_range_high",
)
VINTAGE_INPUT_COLUMNS = (*REQUIRED_FIELDS, "loan_status")
BUDGET_INPUT_COLUMNS = (*REQUIRED_FIELDS, "funded_amnt")

INGESTED_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name != "loan_id")
BUDGET_PROGRESS_SCHEMA = "month_start date, funded double, budget double, variance double, variance_pct double"


def csv_ingest(
    records: DataFrame, folder: Folder, rules: Rules = STANDARD_RULES
) -> StreamJob:
    """Build a job that appends clean loans and quarantines invalid CSV records with their raw text.

    Both outputs are partitions of one table, ``outcome=clean`` and ``outcome=quarantine``, so each
    record is parsed once and each batch commits to both atomically.
    """
    routed_df = with_derived(parse_records(records), rules).selectExpr(
        *(name for name in QUARANTINE_COLUMNS if name != "record_text"),
        "if(is_loan, NULL, record_text) AS record_text",
        *INGESTED_COLUMNS,
        "if(is_loan, 'clean', 'quarantine') AS outcome",
    )
    job = append_job(routed_df, folder, ["outcome"])

    def read_clean_loans() -> DataFrame:
        return (
            job.read()
            .filter("outcome = 'clean'")
            .selectExpr("record_id", *INGESTED_COLUMNS)
        )

    return replace(job, read=read_clean_loans)


def read_quarantined_records(folder: Folder) -> DataFrame:
    """Read the records quarantined by the ``csv_ingest`` job in ``folder``."""
    return (
        (folder / "table")
        .read()
        .filter("outcome = 'quarantine'")
        .selectExpr(*QUARANTINE_COLUMNS)
    )


def review_queue(
    raw: DataFrame, folder: Folder, rules: Rules = STANDARD_RULES
) -> StreamJob:
    """Build a job that appends every high-risk loan to a manual review queue."""
    banded_df = filter_required_fields(raw).selectExpr(
        "*",
        f"{risk.assign_band(risk.fico_midpoint(), rules.fico_bands)} AS fico_band",
        f"{risk.assign_band('dti', rules.dti_bands)} AS dti_band",
    )
    high_risk_df = with_risk_score(banded_df, rules).filter(
        f"risk_segment = {literal(HIGH_RISK)}"
    )
    queue_df = high_risk_df.selectExpr(
        "id", "grade", "loan_amnt", "addr_state", "risk_points"
    )
    return append_job(queue_df, folder)


def _loans_with_issue_date(raw: DataFrame) -> DataFrame:
    loans_df = filter_required_fields(raw).selectExpr(
        "*", f"{month_start('issue_d')} AS issue_date"
    )
    return loans_df.filter("issue_date IS NOT NULL")


def vintage_monitor(
    raw: DataFrame, folder: Folder, rules: Rules = STANDARD_RULES
) -> StreamJob:
    """Build a job that maintains the vintage report by issue month and grade."""
    loan_counts_df = _loans_with_issue_date(raw).selectExpr(
        "issue_date AS month_start",
        "grade",
        "1 AS loan_count",
        f"int({outcomes.is_closed_status('loan_status', rules)}) AS closed_count",
        f"int({outcomes.is_default_status('loan_status', rules)}) AS default_count",
    )
    return report_job(vintage_report(loan_counts_df, "month_start"), folder)


def budget_tracking(
    raw: DataFrame, folder: Folder, growth: float = GROWTH_FACTOR
) -> StreamJob:
    """Build a job that maintains monthly funding totals and budget variance.

    A late-arriving loan also changes the following year's budget.
    """
    funded_expr = f"sum({cents('funded_amnt')}) AS funded_cents"
    monthly_df = aggregate(_loans_with_issue_date(raw), ["issue_date"], funded_expr)
    return report_job(
        monthly_df,
        folder,
        lambda df: compute_budget_progress(df, growth),
        BUDGET_PROGRESS_SCHEMA,
    )
