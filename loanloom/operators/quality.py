"""Data quality checks for load completeness and cross-table consistency."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions.money import net_amount, cents, percent, rounded_ratio
from loanloom.functions.outcomes import RECEIPT_COLUMNS
from loanloom.functions.parsing import month_start
from loanloom.functions.text import literal, array_literal
from loanloom.grouping import aggregate
from loanloom.operators.joins import LookupTable
from loanloom.operators.star import GRADE, Dimension, star_join
from loanloom.sources.scratch import checkpoint_dataframe

# Each predicate is true for loans that fail the check.
CONSISTENCY_CHECKS = {
    "payments_do_not_add_up": f"{net_amount(RECEIPT_COLUMNS, 'total_pymnt')} != 0",
    "nothing_funded": "funded_amnt <= 0",
    "funded_above_request": "funded_amnt > loan_amnt",
    "principal_above_funding": "total_rec_prncp > funded_amnt",
    "repaid_but_owing": "is_closed = 1 AND is_default = 0 AND out_prncp > 0",
    "paid_before_issue": f"{month_start('last_pymnt_d')} < issue_date",
    "sub_grade_of_other_grade": "NOT startswith(sub_grade, grade)",
    "fico_range_reversed": "fico_range_low > fico_range_high",
    "negative_dti": "dti < 0",
}


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for inspection."""
    return df.limit(num_rows)


def status_distribution(extract: DataFrame) -> DataFrame:
    """Count rows per loan status, most frequent first, alongside the extract's total row count.

    A corrupt delivery can contain any number of statuses, so the ranking window runs over their
    distinct counts, of which there are at most sqrt(2N) for N rows.
    """
    status_counts = checkpoint_dataframe(
        aggregate(extract, ["loan_status"], "count(*) AS n")
    )
    ranks = aggregate(status_counts, ["n"], "count(*) AS ties").selectExpr(
        "n",
        "int(sum(ties) OVER (ORDER BY n DESC) - ties + 1) AS size_rank",
        "sum(n * ties) OVER () AS total_rows",
    )
    ranked = status_counts.join(ranks, "n").selectExpr(
        "loan_status", "n", "size_rank", "total_rows"
    )
    return ranked.orderBy("size_rank", "loan_status")


def clean_table_summary(clean_loans: DataFrame) -> DataFrame:
    """Return one row with outcome totals and counts of duplicate or missing loan ids and of nulls.

    A null count of 0 is reported as null, so that columns with missing values stand out.
    """
    null_checks = {
        "null_income": "annual_inc",
        "null_dti": "dti",
        "null_date": "issue_date",
    }
    agg_exprs = {
        "row_count": "count(*)",
        "defaults": "sum(is_default)",
        "closed": "sum(is_closed)",
        "ids": "bitmap_count(bitmap_construct_agg(pmod(loan_id, 32768)))",
        **{name: f"count_if({column} IS NULL)" for name, column in null_checks.items()},
    }
    # Ids are dense, so a bitmap per 32,768-id bucket gives an exact distinct count at a bit per loan.
    buckets = aggregate(
        clean_loans,
        ["shiftright(loan_id, 15)"],
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
    )
    return buckets.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "sum(defaults) AS defaults",
        "sum(closed) AS closed",
        "coalesce(sum(row_count - ids), 0) AS duplicates",
        *(f"nullif(sum({name}), 0) AS {name}" for name in null_checks),
    )


def default_rate_by_grade(loans: DataFrame) -> DataFrame:
    """Return the percentage of closed loans that defaulted, by grade."""
    return aggregate(
        loans.filter("is_closed = 1"),
        ["grade"],
        "count(*) AS closed_loans",
        f"{percent('sum(is_default)', 'count(*)', 1)} AS default_pct",
    )


def loans_per_year(loans: DataFrame) -> DataFrame:
    """Count loans per issue year, to help spot missing or duplicate loads."""
    return aggregate(loans, ["issue_year"], "count(*) AS n")


def run_consistency_checks(
    loans: DataFrame, checks: Mapping[str, str] = CONSISTENCY_CHECKS
) -> DataFrame:
    """Return each check's failure count and lowest failing id, in a single scan of typed loans."""
    failing_ids = loans.selectExpr(
        *(f"if({predicate}, id, NULL) AS {name}" for name, predicate in checks.items())
    )
    result_structs = ", ".join(
        f"struct({literal(name)} AS check_name, count({name}) AS loans, min({name}) AS first_id)"
        for name in checks
    )
    return failing_ids.selectExpr(f"array({result_structs}) AS findings").selectExpr(
        "inline(findings)"
    )


def sub_grade_conflicts(loans: DataFrame) -> DataFrame:
    """Find sub-grades that map to multiple grades, and the join fan-out they would cause."""
    pairs = aggregate(loans, ["sub_grade", "grade"], "count(*) AS loans")
    with_grade_count = pairs.selectExpr(
        "*", "count(*) OVER (PARTITION BY sub_grade) AS grades"
    )
    return with_grade_count.filter("grades > 1").selectExpr(
        "*", "loans * (grades - 1) AS extra_rows"
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each named table in a single job."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.sql(
        f"SELECT explode({array_literal(tables)}) AS table_name, 0 AS counted"
    )
    tagged_tables = (
        table.selectExpr(literal(name), "1") for name, table in tables.items()
    )
    return aggregate(
        reduce(DataFrame.union, tagged_tables, zero_counts),
        ["table_name"],
        "sum(counted) AS row_count",
    )


def _orphan_column_name(dimension: Dimension) -> str:
    return f"no_{dimension.key.removesuffix('_key')}"


def audit_fact(
    fact: DataFrame, dimensions: Mapping[Dimension, LookupTable]
) -> DataFrame:
    """Return fact row counts, outcomes and counts of null or orphaned foreign keys by grade."""
    for dimension, lookup in dimensions.items():
        fact = lookup.join_to(fact, [dimension.key], "loan_id", "left")
    return aggregate(
        fact,
        ["grade"],
        "count(*) AS fact_rows",
        "sum(is_closed) AS closed_loans",
        f"{percent('sum(is_default)', 'sum(is_closed)', 1)} AS default_pct",
        *(
            f"count_if({d.attributes[0]} IS NULL) AS {_orphan_column_name(d)}"
            for d in dimensions
        ),
    )


def audit_totals(audit: DataFrame) -> DataFrame:
    """Sum an audit's ``fact_rows`` and per-dimension orphan counts into a single row."""
    count_cols = [
        name for name in audit.columns if name == "fact_rows" or name.startswith("no_")
    ]
    return audit.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)
    )


def count_orphan_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, LookupTable]
) -> DataFrame:
    """Return one row counting the fact rows with a null or orphaned foreign key, per dimension."""
    return audit_totals(audit_fact(fact, dimensions)).drop("fact_rows")


def reconcile_star(
    clean_loans: DataFrame, fact: DataFrame, grade_lookup: LookupTable
) -> DataFrame:
    """Reconcile default rates by grade between the flat table and the star schema."""
    flat_rates = default_rate_by_grade(clean_loans).toDF(
        "grade", "flat_closed", "flat_default_pct"
    )
    fact_rates = default_rate_by_grade(star_join(fact, {GRADE: grade_lookup}))
    star_rates = fact_rates.toDF("grade", "star_closed", "star_default_pct")
    return flat_rates.join(star_rates, "grade", "full").selectExpr(
        "grade",
        "flat_closed",
        "star_closed",
        "flat_default_pct",
        "star_default_pct",
        "flat_closed <=> star_closed AND flat_default_pct <=> star_default_pct AS agrees",
    )


def control_totals(
    fact: DataFrame, to_cents: Callable[[str], str] = cents
) -> DataFrame:
    """Return the four control totals that a dashboard must match after loading the fact table."""

    def sum_to_whole_dollars(amount_col: str) -> str:
        return rounded_ratio(f"sum({to_cents(amount_col)})", "100", 0)

    return fact.selectExpr(
        "count(*) AS fact_rows",
        f"{sum_to_whole_dollars('funded_amnt')} AS total_funded",
        f"{sum_to_whole_dollars('total_rec_int')} AS total_interest",
        f"{percent('sum(is_default)', 'sum(is_closed)', 2)} AS default_rate_pct",
    )
