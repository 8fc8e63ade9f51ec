"""Publish the serving tables, sample and reports used by the dashboard and its consumers."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.functions.money import exact_cents
from loanloom.operators import quality, reports
from loanloom.operators.budget import GROWTH_FACTOR, budget_monthly
from loanloom.operators.measures import (
    EXACT_BASE_METRICS,
    BASE_METRICS,
    roll_up,
    compute_base_metrics,
)
from loanloom.operators.sampling import SEED, YEARLY_CAP, yearly_sample
from loanloom.operators.scoring import SCORED_COLUMNS, scored_fact, with_risk_score
from loanloom.operators.star import (
    BORROWER,
    GRADE,
    LEAN_COLUMNS,
    lean_fact,
    star_join,
    with_gross_loss,
)
from loanloom.plans.modelling import store_dimensions
from loanloom.plans.warehouse import BUDGET_TABLE, StoredStar, Warehouse
from loanloom.rules import CALENDAR_RANGE, STANDARD_RULES, Rules
from loanloom.sources.csv_tables import read_csv, write_csv, write_report
from loanloom.sources.scratch import checkpoint_dataframe, staging_scope

log = logging.getLogger(__name__)

# Maps each report name to its builder function and sort columns.
REPORTS = {
    "vintage_report": (reports.vintage_report, ("issue_year", "grade")),
    "profit_by_grade": (reports.profit_by_grade, ("grade",)),
    "risk_segment_summary": (reports.risk_segment_summary, ("risk_segment",)),
}


def copy_dimensions(source: StoredStar, draft: StoredStar) -> None:
    """Copy all five dimension tables from a stored star schema to a draft release."""
    copy_tasks = (
        partial(draft.write, name, df) for name, df in source.dimension_tables().items()
    )
    run_concurrently(draft.release.root.spark, *copy_tasks)


@staging_scope()
def report_control_totals(fact: DataFrame, warehouse: Warehouse) -> None:
    """Write and log the control totals used to reconcile the dashboard."""
    totals_df = quality.control_totals(fact, exact_cents)
    (totals_row,) = write_report(
        totals_df, warehouse.checks / "control_totals"
    ).collect()
    log.info("control totals: %s", totals_row.asDict())


def publish_sample(
    fact: DataFrame,
    warehouse: Warehouse,
    cap: int,
    seed: int = SEED,
    unique_key: str = "id",
) -> None:
    """Overwrite the fallback sample. Sampling by ``unique_key`` is independent of row order."""
    warehouse.sample.write(
        yearly_sample(fact, cap, seed, unique_key).selectExpr(*LEAN_COLUMNS)
    )


def export_serving(
    warehouse: Warehouse, cap: int = YEARLY_CAP, seed: int = SEED
) -> DataFrame:
    """Publish the lean fact table, dimensions, sample and control totals; return the fact table."""
    source_star = warehouse.star
    lean_df = lean_fact(source_star.fact())
    with warehouse.serving.revised() as draft:
        published_df, *_ = run_concurrently(
            warehouse.spark,
            partial(draft.write_fact, lean_df),
            partial(copy_dimensions, source_star, draft),
            partial(publish_sample, lean_df, warehouse, cap, seed),
        )
    report_control_totals(published_df, warehouse)
    return published_df


def publish_lean_star(clean: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the dimensions and lean fact table from cleaned loans, skipping the full star schema."""
    with warehouse.serving.revised() as draft:
        store_dimensions(clean, draft, as_fact=lean_fact)
    return draft.fact()


def score_serving_fact(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Replace the published fact table with a risk-scored version and return it.

    The new version is written once, alongside the previous one, which readers continue to see
    until the write completes.
    """
    with warehouse.serving.revised() as draft:
        return draft.write_fact(
            scored_fact(draft.fact(), draft.lookups(GRADE, BORROWER), rules)
        )


def publish_report(name: str, metrics_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one of ``REPORTS`` as a sorted CSV and return it."""
    build_report, sort_columns = REPORTS[name]
    return write_report(
        build_report(metrics_df), warehouse.reports / name, sort_columns
    )


def publish_budget(
    metrics_df: DataFrame, warehouse: Warehouse, growth: float = GROWTH_FACTOR
) -> DataFrame:
    """Write the monthly budget to the serving layer and return it."""
    with warehouse.serving.revised() as draft:
        return draft.write(BUDGET_TABLE, budget_monthly(metrics_df, growth))


def build_report_book(
    warehouse: Warehouse, tallies: Mapping[str, str] = BASE_METRICS
) -> DataFrame:
    """Aggregate the published scored fact table to the grain needed by the reports and budget."""
    serving = warehouse.serving
    loans_df = compute_base_metrics(
        star_join(serving.fact(), serving.lookups(GRADE)), tallies
    )
    monthly_df = roll_up(
        loans_df, ["issue_date", "grade", "risk_segment"], EXACT_BASE_METRICS.keys()
    )
    return monthly_df.selectExpr("*", "year(issue_date) AS issue_year")


@staging_scope()
def publish_analysis(
    warehouse: Warehouse,
    growth: float = GROWTH_FACTOR,
    tallies: Mapping[str, str] = BASE_METRICS,
) -> None:
    """Write the three reports and the budget from one scan of the published scored fact table."""
    metrics_df = checkpoint_dataframe(build_report_book(warehouse, tallies))

    def export_report(name: str) -> None:
        build_report, sort_columns = REPORTS[name]
        write_csv(
            build_report(metrics_df).orderBy(*sort_columns), warehouse.reports / name
        )

    def export_budget() -> None:
        log.info(
            "budget rows: %d", publish_budget(metrics_df, warehouse, growth).count()
        )

    run_concurrently(
        warehouse.spark,
        *(partial(export_report, name) for name in REPORTS),
        export_budget,
    )


def read_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Read the published CSV for one of ``REPORTS``."""
    build_report, _ = REPORTS[name]
    return read_csv(
        warehouse.reports / name,
        dict(build_report(build_report_book(warehouse)).dtypes),
    )


def publish_scored_star(
    clean: DataFrame,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    growth: float = GROWTH_FACTOR,
    days: tuple[date, date] = CALENDAR_RANGE,
) -> DataFrame:
    """Publish the scored fact table, dimensions and budget directly from cleaned loans."""

    def build_scored_fact(keyed_df: DataFrame) -> DataFrame:
        return with_risk_score(with_gross_loss(keyed_df), rules).selectExpr(
            *SCORED_COLUMNS
        )

    funding_df = clean.selectExpr(
        "issue_date", f"{BASE_METRICS['funded_cents']} AS funded_cents"
    )
    with warehouse.serving.revised() as draft:
        run_concurrently(
            warehouse.spark,
            partial(store_dimensions, clean, draft, days, build_scored_fact),
            partial(draft.write, BUDGET_TABLE, budget_monthly(funding_df, growth)),
        )
    return draft.fact()
