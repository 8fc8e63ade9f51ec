"""Storage layout of all job outputs under a single warehouse root."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.joins import LookupTable
from loanloom.operators.star import DIMENSIONS, Dimension
from loanloom.sources.folders import Folder
from loanloom.sources.releases import Release

Years = Collection[int | None]

FACT_TABLE = "fact_loans"
CALENDAR_TABLE = "dim_date"
BUDGET_TABLE = "budget_monthly"
STAR_TABLES = (
    FACT_TABLE,
    CALENDAR_TABLE,
    *(dimension.name for dimension in DIMENSIONS),
)


@dataclass(frozen=True)
class StoredStar:
    """A star schema's fact and dimension tables as of a single release."""

    release: Release

    def fact(self, years: Years | None = None) -> DataFrame:
        """Read the fact table with its stored schema, optionally pruned to the given issue years."""
        return self.release.read(FACT_TABLE, years)

    def budget(self) -> DataFrame:
        """Read the monthly budget, which is published alongside a scored fact table."""
        return self.release.read(BUDGET_TABLE)

    def days(self) -> tuple[date, date]:
        """Return the first and last dates in the date dimension."""
        return tuple(
            self.release.read(CALENDAR_TABLE)
            .selectExpr("min(date)", "max(date)")
            .first()
        )

    def dimension_tables(self) -> dict[str, DataFrame]:
        """Return the date dimension and the four surrogate-keyed dimensions by table name."""
        return {
            name: self.release.read(name) for name in STAR_TABLES if name != FACT_TABLE
        }

    def lookups(self, *dimensions: Dimension) -> dict[Dimension, LookupTable]:
        """Return lookups for ``dimensions`` (default: all four), marking small ones for broadcast."""
        return {
            dim: LookupTable(
                self.release.read(dim.name),
                self.release.folders(dim.name)[0].is_small(),
            )
            for dim in dimensions or DIMENSIONS
        }

    @contextmanager
    def revised(self) -> Iterator[StoredStar]:
        """Yield a writable draft that is published atomically, and only if the block succeeds."""
        with self.release.revised() as draft:
            yield StoredStar(draft)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dimension table or the budget table in a draft."""
        return self.release.write(name, df)

    def write_fact(self, fact_df: DataFrame, years: Years | None = None) -> DataFrame:
        """Overwrite a draft's fact table, or only the given ``issue_year`` partitions."""
        with_year_df = fact_df.selectExpr("*", "year(issue_date) AS issue_year")
        return self.release.write(FACT_TABLE, with_year_df, "issue_year", years)


@dataclass(frozen=True)
class Warehouse:
    """Output locations for all jobs. Catalog tables use ``database``, or the current one if unset."""

    root: Folder
    database: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def extract(self) -> Folder:
        return self.root / "extract" / "loans_slim"

    @property
    def quarantine(self) -> Folder:
        return self.root / "quarantine" / "rejected_records"

    @property
    def clean(self) -> Folder:
        return self.root / "clean" / "loans_clean"

    @property
    def star(self) -> StoredStar:
        return StoredStar(Release.latest(self.root / "star"))

    @property
    def serving(self) -> StoredStar:
        return StoredStar(Release.latest(self.root / "serving"))

    @property
    def sample(self) -> Folder:
        return self.root / "sample" / "fact_sample"

    @property
    def reports(self) -> Folder:
        return self.root / "reports"

    @property
    def checks(self) -> Folder:
        return self.root / "checks"

    @property
    def dashboard(self) -> Folder:
        return self.root / "dashboard"

    @property
    def merged(self) -> Folder:
        return self.root / "merged"

    @property
    def streams(self) -> Folder:
        return self.root / "streams"

    def table_name(self, name: str) -> str:
        """Return the catalog table name, qualified with ``database`` if set."""
        return f"{self.database}.{name}" if self.database else name
