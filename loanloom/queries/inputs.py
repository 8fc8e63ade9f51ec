"""Shared query inputs."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.cleaning import clean_loans, parse_loans
from loanloom.operators.measures import build_loan_book
from loanloom.plans.warehouse import Warehouse
from loanloom.sources.buckets import estimate_bucket_count
from loanloom.sources.scratch import new_scratch_folder
from loanloom.sources.tables import (
    read_raw_loans,
    read_raw_loans_for_numbering,
    table_folder,
)


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loans and parse them into typed columns."""
    return parse_loans(read_raw_loans(spark, data_dir))


def loans_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned loans without writing them to a table."""
    return clean_loans(read_raw_loans_for_numbering(spark, data_dir))


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored loan book used to compute measures."""
    return build_loan_book(read_raw_loans(spark, data_dir))


def loan_bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate the bucket count for a table with one row per loan."""
    return estimate_bucket_count(table_folder(spark, data_dir, "loans_raw"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(new_scratch_folder(spark, "warehouse"))
