"""Write and validate the clean table and the star schema built from it."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.operators import quality, star
from loanloom.operators.cleaning import clean_loans, fill_unknown, find_parse_failures
from loanloom.operators.star import GRADE
from loanloom.plans.warehouse import (
    CALENDAR_TABLE,
    FACT_TABLE,
    STAR_TABLES,
    StoredStar,
    Warehouse,
)
from loanloom.rules import CALENDAR_RANGE, STANDARD_RULES, Rules
from loanloom.sources.csv_tables import write_csv, write_report
from loanloom.sources.scratch import checkpoint_dataframe, staging_scope

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a stored table fails a data quality check."""


class LoanParseError(ValueError):
    """Raised when values cannot be parsed in strict mode; ``failures`` lists all of them."""

    def __init__(self, failures: DataFrame):
        super().__init__("some loans have a term or an issue month that cannot be read")
        self.failures = failures


@staging_scope()
def store_clean(
    raw: DataFrame,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    key: str = "id",
    strict: bool = False,
) -> DataFrame:
    """Create or replace ``loans_clean`` and return it.

    The catalog table and the Parquet export share the same files, so they stay consistent. In
    strict mode, an unparseable term or issue month raises before anything is written, identifying
    the rows by ``key``; otherwise such values become null.
    """
    if strict:
        failures = find_parse_failures(raw, key)
        if not failures.isEmpty():
            raise LoanParseError(failures)
    clean = warehouse.clean.write(clean_loans(raw, rules))
    warehouse.clean.name_in_catalog(warehouse.table_name("loans_clean"), clean.schema)
    return clean


def check_clean_table(warehouse: Warehouse) -> DataFrame:
    """Write data quality reports for the stored clean table and return the one-row summary."""
    clean = warehouse.clean.read()
    by_grade = quality.default_rate_by_grade(clean).orderBy("grade")
    by_year = quality.loans_per_year(clean).orderBy("issue_year")
    summary, *_ = run_concurrently(
        warehouse.spark,
        partial(
            write_report,
            quality.clean_table_summary(clean),
            warehouse.checks / "clean_table",
        ),
        partial(write_csv, by_grade, warehouse.checks / "default_rate_by_grade"),
        partial(write_csv, by_year, warehouse.checks / "loans_per_year"),
    )
    return summary


@staging_scope()
def store_dimensions(
    clean: DataFrame,
    draft: StoredStar,
    days: tuple[date, date] = CALENDAR_RANGE,
    as_fact: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write the date dimension and the four dimensions built from one scan of the clean loans.

    Surrogate keys shift when a new member appears, so a fact table must be in the same release as
    its dimensions. If given, ``as_fact`` builds the fact table from the keyed loans, and the result
    is written concurrently.
    """
    spark = clean.sparkSession
    loans = fill_unknown(clean)

    def write_keyed_tables() -> None:
        lookups = star.build_dimensions(loans)
        writes = [
            partial(draft.write, d.name, members.rows) for d, members in lookups.items()
        ]
        if as_fact:
            writes.insert(
                0,
                partial(
                    draft.write_fact, as_fact(star.with_dimension_keys(loans, lookups))
                ),
            )
        run_concurrently(spark, *writes)

    run_concurrently(
        spark,
        write_keyed_tables,
        lambda: draft.write(CALENDAR_TABLE, star.calendar(spark, days)),
    )


def join_dimension_keys(clean: DataFrame, stored_star: StoredStar) -> DataFrame:
    """Apply ``fill_unknown`` to clean loans and add the stored dimensions' surrogate keys."""
    return star.with_dimension_keys(fill_unknown(clean), stored_star.lookups())


def write_star(
    clean: DataFrame, warehouse: Warehouse, days: tuple[date, date] = CALENDAR_RANGE
) -> DataFrame:
    """Create or replace the six star schema tables in Parquet and the catalog; return the fact."""
    with warehouse.star.revised() as draft:
        store_dimensions(clean, draft, days, star.build_fact)

    def register_table(name: str) -> None:
        schema = draft.release.schema(name)
        partition_ddl = "issue_year int" if name == FACT_TABLE else ""
        draft.release.written(name).name_in_catalog(
            warehouse.table_name(name), schema, partition_ddl
        )

    run_concurrently(
        warehouse.spark, *(partial(register_table, name) for name in STAR_TABLES)
    )
    return draft.fact()


def build_star_checks(
    stored_star: StoredStar, audit: DataFrame | None = None
) -> DataFrame:
    """Return each table's row count and each dimension's orphan count, one row per check."""
    audit = (
        quality.audit_fact(stored_star.fact(), stored_star.lookups())
        if audit is None
        else audit
    )
    totals = quality.audit_totals(audit).withColumnRenamed("fact_rows", FACT_TABLE)
    row_counts = quality.count_table_rows(stored_star.dimension_tables())
    return totals.unpivot([], None, "check_name", "n").union(row_counts)


def assert_no_orphans(counts: Mapping[str, int]) -> None:
    """Fail if any referential integrity check (named ``no_...``) found orphaned fact rows."""
    if orphans := {
        name: n for name, n in counts.items() if name.startswith("no_") and n
    }:
        raise DataQualityError(f"fact rows without a dimension member: {orphans}")


def check_star(warehouse: Warehouse) -> DataFrame:
    """Write star schema quality reports from one fact table scan, and fail on orphaned rows."""
    stored_star = warehouse.star
    audit = checkpoint_dataframe(
        quality.audit_fact(stored_star.fact(), stored_star.lookups()).orderBy("grade")
    )
    by_grade = audit.filter("grade IS NOT NULL AND closed_loans > 0")
    by_grade = by_grade.select("grade", "closed_loans", "default_pct")
    checks, _ = run_concurrently(
        warehouse.spark,
        lambda: write_report(
            build_star_checks(stored_star, audit), warehouse.checks / "star_schema"
        ),
        partial(write_csv, by_grade, warehouse.checks / "star_default_rate_by_grade"),
    )
    counts = dict(checks.collect())
    log.info("star schema: %s", counts)
    assert_no_orphans(counts)
    return checks


def reconcile_default_rates(warehouse: Warehouse) -> DataFrame:
    """Compare default rates by grade between the stored clean table and the star schema."""
    stored_star = warehouse.star
    grade_lookup = stored_star.lookups(GRADE)[GRADE]
    return quality.reconcile_star(
        warehouse.clean.read(), stored_star.fact(), grade_lookup
    )
