"""Incrementally load a delivery into the published star schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.grouping import get_last_per_key
from loanloom.operators import quality, star
from loanloom.operators.budget import GROWTH_FACTOR, budget_monthly
from loanloom.operators.cleaning import (
    fill_unknown,
    filter_required_fields,
    with_derived,
)
from loanloom.operators.delivery import get_valid_records
from loanloom.operators.joins import prefilter_by_keys
from loanloom.operators.measures import EXACT_BASE_METRICS, compute_base_metrics
from loanloom.operators.numbering import with_sequential_ids
from loanloom.operators.scoring import SCORED_COLUMNS, with_risk_score
from loanloom.plans.modelling import assert_no_orphans
from loanloom.plans.publishing import report_control_totals
from loanloom.plans.warehouse import BUDGET_TABLE, StoredStar, Warehouse
from loanloom.rules import STANDARD_RULES, Rules
from loanloom.sources.schemas import DELIVERY_LAYOUT
from loanloom.sources.scratch import staging_scope, stored


@staging_scope()
def load_delivery(
    records: DataFrame,
    warehouse: Warehouse,
    layout: Sequence[str] = DELIVERY_LAYOUT,
    rules: Rules = STANDARD_RULES,
    growth: float = GROWTH_FACTOR,
) -> None:
    """Upsert the last record per ID in a delivery into the published scored fact table.

    Existing surrogate keys and loan IDs are preserved; new dimension members and loans get the
    next values in sequence. Only issue year partitions with added, removed or updated loans are
    rewritten. The fact table, dimensions and budget are validated and then published atomically,
    so a failed load is never visible to readers.
    """
    serving = warehouse.serving
    valid_df = filter_required_fields(get_valid_records(records, layout)).filter(
        "id IS NOT NULL"
    )
    latest_df = stored(
        get_last_per_key(valid_df, ["id"], ["record_id"]), "delivered-loans"
    )
    loans = fill_unknown(with_derived(_with_loan_ids(latest_df, serving.fact()), rules))
    years_expr = (
        "explode(array(issue_year, if(is_new, issue_year, year(earlier_date))))"
    )

    with serving.revised() as draft:
        affected_years, _ = run_concurrently(
            warehouse.spark,
            lambda: [
                year for (year,) in loans.selectExpr(years_expr).distinct().collect()
            ],
            partial(_extend_dimensions, loans, draft),
        )
        changed_df = with_risk_score(
            star.with_gross_loss(star.with_dimension_keys(loans, draft.lookups())),
            rules,
        )
        candidates_df, unmatched_df = prefilter_by_keys(
            serving.fact(affected_years), latest_df, "id"
        )
        unchanged_df = unmatched_df.unionByName(
            candidates_df.join(latest_df, "id", "left_anti")
        )
        fact_df = draft.write_fact(
            unchanged_df.unionByName(changed_df.selectExpr(*SCORED_COLUMNS)),
            affected_years,
        )
        run_concurrently(
            warehouse.spark,
            lambda: draft.write(
                BUDGET_TABLE,
                budget_monthly(
                    compute_base_metrics(fact_df, EXACT_BASE_METRICS), growth
                ),
            ),
            lambda: assert_no_orphans(
                quality.count_orphan_keys(fact_df, draft.lookups()).first().asDict()
            ),
        )
    report_control_totals(fact_df, warehouse)


def _with_loan_ids(latest_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Add ``loan_id``, ``is_new`` and ``earlier_date`` (an existing loan's previous issue date)."""
    existing_df, _ = prefilter_by_keys(
        fact_df.selectExpr("id", "loan_id", "issue_date AS earlier_date"),
        latest_df,
        "id",
    )
    joined_df = latest_df.join(existing_df, "id", "left").selectExpr(
        "*", "loan_id IS NULL AS is_new"
    )
    joined_df = stored(joined_df, "matched-loans")
    max_loan_id = fact_df.selectExpr("coalesce(max(loan_id), 0)").first()[0]
    new_loans_df = with_sequential_ids(
        joined_df.filter("is_new").drop("loan_id"), "loan_id", after=max_loan_id
    )
    return joined_df.filter("NOT is_new").unionByName(new_loans_df)


def _extend_dimensions(loans: DataFrame, draft: StoredStar) -> None:
    def append_new_members(dimension: star.Dimension, incoming_df: DataFrame) -> None:
        existing_df = draft.release.read(dimension.name)
        max_key = existing_df.selectExpr(f"coalesce(max({dimension.key}), 0)").first()[
            0
        ]
        draft.write(
            dimension.name,
            existing_df.union(
                star.find_new_members(existing_df, incoming_df, dimension, max_key)
            ),
        )

    members_by_dimension = star.find_dimension_members(loans)
    run_concurrently(
        loans.sparkSession,
        *(
            partial(append_new_members, dim, members.rows)
            for dim, members in members_by_dimension.items()
        ),
    )
