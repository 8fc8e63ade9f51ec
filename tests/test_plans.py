"""Tests for the physical plan shapes and partitioning that keep queries fast on large tables."""

import re

import pytest

from loanloom.operators import delivery
from loanloom.plans import modelling
from loanloom.plans.warehouse import Warehouse
from loanloom.queries import inputs
from loanloom.queries.catalogue import queries
from loanloom.sources.tables import read_csv_records
from tests.results import column, get_physical_plan

SINGLE_PASS_QUERIES = (
    "overview_kpis",
    "risk_kpis",
    "control_totals",
    "grade_summary",
    "default_rate_by_band",
    "term_split",
    "funding_by_year",
    "slicer_measure_cube",
    "vintage_pivot",
    "borrower_profile_ranking",
    "risk_score_validation",
    "cohort_default_curves",
    "irr_by_grade",
    "approx_column_profile",
    "status_roll_rates",
)


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_reports_scan_once_and_aggregate_before_any_shuffle(spark, small_dir, name):
    plan = get_physical_plan(queries()[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python", plan)
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(
        queries()["default_rate_by_grade"](spark, small_dir), "formatted"
    )
    assert (
        "struct<loan_amnt:double,grade:string,issue_d:string,loan_status:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(loan_amnt), IsNotNull(issue_d), IsNotNull(grade)]"
        in plan
    )


def test_month_end_delinquency_avoids_cross_join(spark, small_dir):
    plan = get_physical_plan(queries()["month_end_delinquency"](spark, small_dir))
    assert plan.count("Join") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_csv_records_are_tokenized_once(spark, small_dir):
    loans_df = delivery.get_valid_records(read_csv_records(spark, small_dir)).filter(
        "grade = 'A' AND dti > 0"
    )
    assert get_physical_plan(loans_df).count("regexp_extract_all") == 1


def test_dimension_keys_are_joined_without_shuffling_loans(spark, small_dir, folder):
    clean_df = (folder / "clean").write(inputs.loans_with_ids(spark, small_dir))
    with Warehouse(folder).star.revised() as staging:
        modelling.store_dimensions(clean_df, staging)
    plan = get_physical_plan(modelling.join_dimension_keys(clean_df, staging))
    assert plan.count("BroadcastHashJoin") == 4
    assert "hashpartitioning" not in plan


def test_id_assignment_is_pruned_when_loan_id_is_unused(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        inputs.loans_with_ids(spark, small_dir).select("grade")
    )


def test_id_assignment_shuffles_only_per_split_counts(spark, small_dir):
    plan = get_physical_plan(inputs.loans_with_ids(spark, small_dir))
    shuffle_inputs = re.findall(r"\bExchange .*\n(.*)", plan)
    assert len(shuffle_inputs) == 1 and "partial_count" in shuffle_inputs[0]


def test_small_file_gets_contiguous_ids_across_partitions(
    spark, small_dir, monkeypatch
):
    expected = column(inputs.loans(spark, small_dir), "id")
    monkeypatch.setattr("loanloom.sources.folders.COSTLY_TASK_BYTES", 1)
    loans_df = inputs.loans_with_ids(spark, small_dir)
    assert all(name.endswith("loans_raw.parquet") for name in loans_df.inputFiles())
    assert column(loans_df, "id") == expected
    assert column(loans_df, "loan_id", "loan_id") == list(range(1, len(expected) + 1))
    partition_count = loans_df.selectExpr("spark_partition_id()").distinct().count()
    assert partition_count == min(spark.sparkContext.defaultParallelism, 4)
