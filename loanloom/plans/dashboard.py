"""Refresh all datasets for the four dashboard pages from the serving tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from math import isclose

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType

from loanloom.concurrency import run_concurrently
from loanloom.functions.text import literal
from loanloom.operators import budget, dashboard, quality, reports
from loanloom.operators.measures import (
    BASE_METRICS,
    Filters,
    apply_filters,
    roll_up,
    compute_base_metrics,
)
from loanloom.operators.sampling import YEARLY_CAP
from loanloom.operators.star import star_join
from loanloom.plans.modelling import DataQualityError
from loanloom.plans.publishing import publish_sample, publish_scored_star
from loanloom.plans.warehouse import StoredStar, Warehouse, Years
from loanloom.rules import CALENDAR_RANGE, STANDARD_RULES, Rules
from loanloom.sources.scratch import checkpoint_dataframe, staging_scope

# Datasets read these small rollups instead of the fact table. Each entry is (grain, metrics).
ROLLUPS = {
    "months": (
        ("issue_date", "issue_year", "grade", "term_months", "risk_segment"),
        BASE_METRICS,
    ),
    "borrowers": (
        ("grade", *dashboard.RISK_ATTRIBUTES),
        ("closed_count", "default_count"),
    ),
    "markets": (("purpose", "state"), ("funded_cents",)),
}


@dataclass(frozen=True)
class Dataset:
    """The dataset for one visual: its page, source rollup, key columns and ignored filters."""

    page: str
    book: str
    key: tuple[str, ...] = ()
    ignores: tuple[str, ...] = ()


DATASETS = {
    "overview_kpis": Dataset("overview", "months"),
    "grade_summary": Dataset("overview", "months", ("grade",), ignores=("grade",)),
    "funding_by_year": Dataset("overview", "months", ("year",)),
    "loan_kpis": Dataset("loans", "months"),
    "funding_by_purpose": Dataset("loans", "markets", ("purpose",)),
    "top_states": Dataset("loans", "markets", ("state",)),
    "term_split": Dataset("loans", "months", ("grade", "term_months")),
    "risk_kpis": Dataset("risk", "months"),
    "default_rate_by_band": Dataset("risk", "borrowers", ("attribute", "band")),
    "grade_fico_heatmap": Dataset("risk", "borrowers", ("grade",)),
    "risk_segment_summary": Dataset("risk", "months", ("risk_segment",)),
    "vintage_pivot": Dataset("risk", "months", ("issue_year",)),
    "finance_kpis": Dataset("finance", "months"),
    "profit_waterfall": Dataset("finance", "months", ("step",)),
    "budget_variance": Dataset("finance", "months", ("year",)),
    "interest_vs_loss": Dataset("finance", "months", ("grade",)),
}


def _dataset_builders(
    serving: StoredStar, rules: Rules, budget_years: Collection[int]
) -> dict[str, Callable[[DataFrame, Filters], DataFrame]]:
    """Map each dataset name to the function that builds it from a rollup and filters."""

    def build_vintage_pivot(rollup: DataFrame, filters: Filters) -> DataFrame:
        return reports.vintage_pivot(
            reports.vintage_report(apply_filters(rollup, filters))
        )

    def build_risk_segment_summary(rollup: DataFrame, filters: Filters) -> DataFrame:
        return reports.risk_segment_summary(apply_filters(rollup, filters))

    def build_budget_variance(rollup: DataFrame, filters: Filters) -> DataFrame:
        return budget.budget_variance(rollup, serving.budget(), filters, budget_years)

    overrides = {
        "funding_by_year": partial(budget.funding_by_year, days=serving.days()),
        "grade_fico_heatmap": partial(
            dashboard.grade_fico_heatmap, bands=rules.fico_bands
        ),
        "risk_segment_summary": build_risk_segment_summary,
        "vintage_pivot": build_vintage_pivot,
        "budget_variance": build_budget_variance,
    }
    return {name: overrides.get(name) or getattr(dashboard, name) for name in DATASETS}


def check_overview(overview: Row, totals: Row) -> None:
    """Fail unless the overview KPIs match the control totals within rounding tolerance."""
    rate_pct = None if overview.default_rate is None else 100 * overview.default_rate
    checks = {
        "loans": (overview.loans, totals.fact_rows, 0),
        "total_funded": (overview.total_funded, totals.total_funded, 0.5),
        "interest_income": (overview.interest_income, totals.total_interest, 0.5),
        "default_rate": (rate_pct, totals.default_rate_pct, 0.005),
    }
    for name, (actual, expected, tolerance) in checks.items():
        if actual is None or expected is None:
            matches = actual is expected
        else:
            matches = isclose(actual, expected, rel_tol=1e-15, abs_tol=tolerance + 1e-9)
        if not matches:
            raise DataQualityError(
                f"the overview shows {name} {actual}, the control total is {expected}"
            )


def _read_loans(
    serving: StoredStar, attributes: Collection[str], years: Years | None
) -> DataFrame:
    """Read the fact partitions for ``years``, joining only the dimensions with ``attributes``."""
    lookups = {
        d: table
        for d, table in serving.lookups().items()
        if set(d.attributes) & set(attributes)
    }
    return star_join(serving.fact(years), lookups).selectExpr(
        "*", "year(issue_date) AS issue_year"
    )


@staging_scope()
def refresh_dashboard(
    warehouse: Warehouse,
    filters: Filters | None = None,
    rules: Rules = STANDARD_RULES,
    budget_years: Collection[int] = budget.BUDGET_YEARS,
) -> DataFrame:
    """Write all datasets with ``filters`` applied and return each one's page and row count.

    Datasets use the published date dimension. An ``issue_year`` filter prunes the scan to those
    years, plus the preceding years for prior-year funding. The budget is never filtered. The
    overview is validated against the control totals of the selected loans.
    """
    spark, serving, filters = warehouse.spark, warehouse.serving, filters or {}
    years = filters.get("issue_year")
    years_with_prior = years and {*years, *(year - 1 for year in years if year)}

    def build_rollup(name: str) -> DataFrame:
        grain, metrics = ROLLUPS[name]
        grain = list(dict.fromkeys([*grain, *filters]))
        loans = _read_loans(
            serving, grain, years_with_prior if name == "months" else years
        )
        return checkpoint_dataframe(
            roll_up(compute_base_metrics(loans), grain, metrics)
        )

    builders, totals, *rollup_dfs = run_concurrently(
        spark,
        partial(_dataset_builders, serving, rules, budget_years),
        quality.control_totals(
            apply_filters(_read_loans(serving, filters, years), filters)
        ).first,
        *(partial(build_rollup, name) for name in ROLLUPS),
    )
    rollups = dict(zip(ROLLUPS, rollup_dfs))

    def write_dataset(name: str, dataset: Dataset) -> str:
        active_filters = {
            key: values for key, values in filters.items() if key not in dataset.ignores
        }
        df = (warehouse.dashboard / name).write(
            builders[name](rollups[dataset.book], active_filters)
        )
        if name == "overview_kpis":
            check_overview(df.first(), totals)
        return f"({literal(name)}, {literal(dataset.page)}, {df.count()}L)"

    sql_rows = run_concurrently(
        spark, *(partial(write_dataset, *item) for item in DATASETS.items())
    )
    return spark.sql(
        f"VALUES {', '.join(sql_rows)} AS datasets(dataset, page, row_count)"
    )


def publish_dashboard(
    clean_df: DataFrame,
    warehouse: Warehouse,
    filters: Filters | None = None,
    days: tuple[date, date] = CALENDAR_RANGE,
    growth_factor: float = budget.GROWTH_FACTOR,
    sample_cap: int = YEARLY_CAP,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Publish all clean loans, the date dimension, budget and sample, then refresh the dashboard."""
    fact = publish_scored_star(clean_df, warehouse, rules, growth_factor, days)
    return run_concurrently(
        warehouse.spark,
        partial(refresh_dashboard, warehouse, filters, rules),
        partial(publish_sample, fact, warehouse, sample_cap),
    )[0]


def read_dashboard_metrics(warehouse: Warehouse) -> DataFrame:
    """Read every stored dataset's metrics in long format so that two refreshes can be compared."""

    def read_metrics(name: str, dataset: Dataset) -> DataFrame:
        df = (warehouse.dashboard / name).read()
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        keys = (*dataset.key, "NULL", "NULL")[:2]
        wide_df = df.selectExpr(
            f"{literal(name)} AS dataset",
            *(f"string({key}) AS key_{index}" for index, key in enumerate(keys, 1)),
            *(
                f"double({col}) AS {col}"
                for col in numeric_cols
                if col not in dataset.key
            ),
        )
        return wide_df.unpivot(["dataset", "key_1", "key_2"], None, "measure", "value")

    dfs = run_concurrently(
        warehouse.spark, *(partial(read_metrics, *item) for item in DATASETS.items())
    )
    return reduce(DataFrame.union, dfs)
