"""Tests for approximate column profiles against exact counts and ranks."""

from bisect import bisect_left, bisect_right

from loanloom.operators.profiling import PERCENTILES, profile_columns
from loanloom.queries import sql
from loanloom.queries.underwriting import approx_column_profile, approx_grade_quantiles
from loanloom.sources.schemas import RAW_LOAN_SCHEMA
from tests.results import sort_rows, run_sql


def test_distinct_counts_are_within_three_percent(spark, medium_dir):
    count_exprs = ", ".join(
        f"[count(*), count({name}), count(DISTINCT {name})]" for name in RAW_LOAN_SCHEMA
    )
    _, [exact_counts] = run_sql(medium_dir, f"SELECT {count_exprs} FROM loans_raw")
    profile = approx_column_profile(spark, medium_dir).collect()
    assert [row.column_name for row in profile] == list(RAW_LOAN_SCHEMA)
    for actual, (row_count, non_null_count, distinct_count) in zip(
        profile, exact_counts
    ):
        assert (actual.row_count, actual.null_count) == (
            row_count,
            row_count - non_null_count,
        )
        assert abs(actual.approx_distinct - distinct_count) <= 0.03 * distinct_count


def test_profile_treats_empty_strings_as_non_null_and_signed_zeros_as_equal(spark):
    df = spark.sql(
        "VALUES ('', 0D, string(NULL)), (' ', -0D, NULL), (NULL, 0D, NULL) AS t(`a.b`, zero, blank)"
    )
    expected = [("a.b", 3, 1, 2), ("blank", 3, 3, 0), ("zero", 3, 0, 1)]
    assert sort_rows(profile_columns(df)) == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    _, groups = run_sql(
        medium_dir,
        f"""WITH {sql.LOANS_CTE}
        SELECT grade, measure, list(value ORDER BY value)
        FROM (UNPIVOT loans ON annual_inc, dti, funded_amnt, fico_mid INTO NAME measure VALUE value)
        GROUP BY ALL""",
    )
    values_by_group = {(grade, measure): values for grade, measure, values in groups}
    estimates = approx_grade_quantiles(spark, medium_dir).collect()
    assert {row[:3] for row in estimates} == {
        (*key, p) for key in values_by_group for p in PERCENTILES
    }
    for grade, measure, pct, n, estimate in estimates:
        values = values_by_group[grade, measure]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert n == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct + 0.2) / 100 * n + 1
            and upper_rank >= (pct - 0.2) / 100 * n - 1
        )
