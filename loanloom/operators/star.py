"""The star schema: a loan fact table, four surrogate-keyed dimensions and a date dimension."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import outcomes
from loanloom.grouping import aggregate
from loanloom.operators.joins import LookupTable
from loanloom.operators.numbering import assign_surrogate_keys
from loanloom.rules import CALENDAR_RANGE
from loanloom.sources.schemas import PAYMENT_COLUMNS, to_ddl


@dataclass(frozen=True)
class Dimension:
    """A table of distinct string ``attributes``, with a surrogate ``key`` in ``sort_by`` order."""

    name: str
    key: str
    attributes: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns used to assign surrogate keys."""
        return self.sort_by or self.attributes

    @property
    def schema(self) -> str:
        """The DDL schema of the dimension table."""
        return to_ddl({self.key: "bigint", **dict.fromkeys(self.attributes, "string")})


GRADE = Dimension(
    "dim_grade", "grade_key", ("grade", "sub_grade"), ("sub_grade", "grade")
)
PURPOSE = Dimension("dim_purpose", "purpose_key", ("purpose",))
STATE = Dimension("dim_state", "state_key", ("state",))
BORROWER = Dimension(
    "dim_borrower",
    "borrower_key",
    (
        "home_ownership",
        "verification_status",
        "emp_length",
        "income_band",
        "dti_band",
        "fico_band",
    ),
)
DIMENSIONS = (GRADE, PURPOSE, STATE, BORROWER)

FACT_COLUMNS = (
    "id",
    "loan_id",
    "issue_date",
    *(dimension.key for dimension in DIMENSIONS),
    "loan_status",
    "term_months",
    "loan_amnt",
    "funded_amnt",
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "fico_mid",
    *PAYMENT_COLUMNS,
    "is_default",
    "is_closed",
    "net_profit",
)

# Detail columns that no dashboard measure uses.
DETAIL_COLUMNS = ("installment", "annual_inc", "dti", "fico_mid", "total_pymnt")
LEAN_COLUMNS = (
    *(name for name in FACT_COLUMNS if name not in DETAIL_COLUMNS),
    "gross_loss",
)


def calendar(
    spark: SparkSession, days: tuple[date, date] = CALENDAR_RANGE
) -> DataFrame:
    """Build the date dimension, with one row per day in the inclusive range ``days``."""
    start_date, end_date = days
    dates = spark.range((end_date - start_date).days + 1, numPartitions=1).selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS date"
    )
    return dates.selectExpr(
        "date",
        "year(date) AS year",
        "quarter(date) AS quarter",
        "month(date) AS month_num",
        "monthname(date) AS month_name",
        "substr(string(date), 1, 7) AS year_month",
    )


def loans_per_day(days: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the number of loans issued each day to the date dimension."""
    daily_counts = aggregate(loans, ["issue_date AS date"], "count(*) AS issued")
    return days.join(daily_counts, "date", "left").selectExpr(
        "* EXCEPT (issued)", "coalesce(issued, 0) AS loans"
    )


def find_dimension_members(
    loans: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, LookupTable]:
    """Find each dimension's distinct members in a single scan. Apply ``fill_unknown`` first."""
    groupings = [dimension.attributes for dimension in dimensions]
    members = LookupTable.of(
        loans.groupingSets(groupings, *sum(groupings, ())).count(), "members"
    )
    return {
        dimension: replace(
            members, rows=members.rows.select(*dimension.attributes).dropna()
        )
        for dimension in dimensions
    }


def build_dimensions(
    loans: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, LookupTable]:
    """Build each dimension with surrogate keys that start at 1 and are stable across reads."""
    return {
        dimension: replace(
            members, rows=assign_surrogate_keys(members, dimension.key, dimension.order)
        )
        for dimension, members in find_dimension_members(loans, dimensions).items()
    }


def build_dimension(loans: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a single dimension, reading only its attribute columns."""
    return build_dimensions(loans, [dimension])[dimension].rows


def find_new_members(
    existing: DataFrame, incoming: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    """Return the ``incoming`` members not in ``existing``, with keys starting at ``after`` + 1.

    ``incoming`` must already be deduplicated.
    """
    unmatched = incoming.join(existing, list(dimension.attributes), "left_anti")
    members = LookupTable.of(unmatched.selectExpr(*dimension.attributes), "members")
    return assign_surrogate_keys(members, dimension.key, dimension.order, after)


def with_dimension_keys(
    loans: DataFrame, dimensions: Mapping[Dimension, LookupTable]
) -> DataFrame:
    """Add each dimension's surrogate key to the loans. Apply ``fill_unknown`` first.

    The join key includes all of the dimension's attributes. Joining on sub-grade alone would
    duplicate the loans of any sub-grade that appears under two grades.
    """
    for dimension, members in dimensions.items():
        loans = members.join_to(loans, dimension.attributes, "loan_id", "left")
    return loans


def build_fact(keyed_loans: DataFrame) -> DataFrame:
    """Build the fact table: one row per loan, with surrogate keys in place of the attributes."""
    return keyed_loans.selectExpr(*FACT_COLUMNS)


def star_join(
    fact: DataFrame, dimensions: Mapping[Dimension, LookupTable]
) -> DataFrame:
    """Join the fact table to the given dimensions on their surrogate keys."""
    for dimension, members in dimensions.items():
        fact = members.join_to(fact, [dimension.key], "loan_id")
    return fact


def with_gross_loss(loans: DataFrame) -> DataFrame:
    """Add ``gross_loss``, the unpaid principal on a defaulted loan."""
    return loans.selectExpr(
        "*", f"{outcomes.gross_loss('is_default = 1')} AS gross_loss"
    )


def lean_fact(fact: DataFrame) -> DataFrame:
    """Build the dashboard fact table by dropping unused columns and adding ``gross_loss``."""
    return with_gross_loss(fact).selectExpr(*LEAN_COLUMNS)
