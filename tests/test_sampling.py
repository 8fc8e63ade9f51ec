"""Samples stratified by year have exact sizes, are deterministic for a given seed, and are unbiased."""

from collections import Counter
from math import sqrt

import pytest

from loanloom.operators.sampling import yearly_sample
from loanloom.plans.publishing import publish_lean_star
from loanloom.plans.samples import write_samples
from loanloom.plans.warehouse import Warehouse
from loanloom.queries import inputs, sql
from loanloom.queries.underwriting import sample_estimated_kpis
from loanloom.queries.warehouse import yearly_capped_sample
from loanloom.sources import folders
from loanloom.sources.tables import read_raw_loans
from tests.results import sort_rows, run_sql


@pytest.fixture
def loans(spark):
    """Return 3 loans issued in 2014, 7 with a null issue date and 29,990 issued in 2015."""
    issue_date_expr = "CASE WHEN id < 3 THEN DATE '2014-05-01' WHEN id >= 10 THEN DATE '2015-01-01' END"
    return spark.range(30_000).selectExpr(
        "id AS loan_id", f"{issue_date_expr} AS issue_date"
    )


@pytest.mark.parametrize("cap", [1, 7, 1000])
def test_sample_matches_full_sort_per_year(loans, cap):
    sort_key = "shiftrightunsigned(xxhash64(5L, loan_id), 1)"
    ranked_df = loans.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY year(issue_date)) AS year_loans",
        f"row_number() OVER (PARTITION BY year(issue_date) ORDER BY {sort_key}) AS draw_no",
    )
    sample_df = yearly_sample(loans.repartition(5), cap, seed=5)
    assert sort_rows(sample_df) == sort_rows(ranked_df.filter(f"draw_no <= {cap}"))


def test_sample_is_uniform_and_varies_with_seed(loans):
    first_ids, second_ids = (
        {row[0] for row in yearly_sample(loans, 3000, s).collect()} for s in (1, 2)
    )
    decile_counts = Counter(loan_id // 3000 for loan_id in first_ids)
    assert all(abs(decile_counts[decile] - 300) < 4 * sqrt(300) for decile in range(10))
    assert abs(len(first_ids & second_ids) - 310) < 4 * sqrt(300)


def test_stored_samples_contain_expected_number_of_source_loans(spark, mixed_dir):
    _, rows = run_sql(
        mixed_dir, f"WITH {sql.LOANS_CTE} SELECT id, issue_year, funded_amnt FROM loans"
    )
    counts_by_year = Counter(year for _, year, _ in rows)
    sample_rows = yearly_capped_sample(spark, mixed_dir).collect()
    assert {(row.id, row.issue_year, row.funded_amnt) for row in sample_rows} <= set(
        rows
    )
    assert len({(row.cap, row.id) for row in sample_rows}) == len(sample_rows)
    assert sort_rows(row[:4] for row in sample_rows) == sort_rows(
        (cap, year, draw_no, loan_count)
        for cap in (35_000, 100)
        for year, loan_count in counts_by_year.items()
        for draw_no in range(1, min(cap, loan_count) + 1)
    )


def test_stored_sample_is_subset_of_lean_fact(spark, small_dir, folder):
    write_samples(read_raw_loans(spark, small_dir), Warehouse(folder), [5])
    sample_rows = (folder / "sample" / "cap_5").read().collect()
    fact_df = publish_lean_star(
        inputs.loans_with_ids(spark, small_dir), Warehouse(folder)
    )
    assert sample_rows and set(sample_rows) <= set(fact_df.collect())


def test_sample_preserves_loan_ids_when_input_is_split_across_tasks(
    spark, small_dir, folder, monkeypatch
):
    monkeypatch.setattr(folders, "COSTLY_TASK_BYTES", 1)
    monkeypatch.setattr(inputs, "new_warehouse", lambda session: Warehouse(folder))
    yearly_capped_sample(spark, small_dir)
    sample_rows = (folder / "sample" / "cap_100").read().collect()
    fact_df = publish_lean_star(
        inputs.loans_with_ids(spark, small_dir), Warehouse(folder)
    )
    assert sample_rows and set(sample_rows) <= set(fact_df.collect())


def test_estimates_are_within_sampling_error_and_exact_for_fully_sampled_years(
    spark, medium_dir
):
    _, yearly_stats = run_sql(
        medium_dir,
        f"""WITH {sql.LOANS_CTE}
        SELECT issue_year, count(*), {sql.TOTAL_FUNDED}, stddev_pop(ifnull(funded_amnt, 0)),
          {sql.DEFAULT_COUNT}, stddev_pop(is_default)
        FROM loans GROUP BY ALL""",
    )
    estimates = {
        row.issue_year: row
        for row in sample_estimated_kpis(spark, medium_dir).collect()
    }
    assert len(estimates) == len(yearly_stats)
    for (
        year,
        loan_count,
        funded,
        funded_stddev,
        defaults,
        default_stddev,
    ) in yearly_stats:
        estimate = estimates[year]
        assert (estimate.loans, estimate.sampled) == (loan_count, min(loan_count, 1000))
        tolerance_factor = 4 * loan_count / sqrt(1000) if loan_count > 1000 else 0
        assert abs(estimate.est_funded - funded) <= tolerance_factor * funded_stddev
        assert (
            abs(estimate.est_defaults - defaults) <= tolerance_factor * default_stddev
        )
