"""Readers for the five input tables, each a Parquet file or folder under one data folder."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    CSV_RECORD_SCHEMA,
    RAW_LOAN_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of the input table ``name``."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table_folder(spark, data_dir, name).read(to_ddl(TABLE_SCHEMAS[name]))


def read_raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned loans: one row per accepted loan, with a unique ``id``."""
    return _read_table(spark, data_dir, "loans_raw")


def read_raw_loans_for_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw loans for row numbering and a full write, sharding small inputs across tasks."""
    return table_folder(spark, data_dir, "loans_raw").read_in_shares(
        to_ddl(RAW_LOAN_SCHEMA)
    )


def read_raw_loans_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw loans for a full write, repartitioning small inputs for parallelism."""
    return table_folder(spark, data_dir, "loans_raw").read_spread(
        to_ddl(RAW_LOAN_SCHEMA), "id"
    )


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a loan delivery as CSV text, one row per record; a higher ``record_id`` is later."""
    folder = table_folder(spark, data_dir, "loan_csv_records")
    return folder.read_spread(to_ddl(CSV_RECORD_SCHEMA), "record_id")


def loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read servicer statuses and running totals; rows sharing an ``update_id`` are duplicates."""
    return _read_table(spark, data_dir, "loan_updates")


def read_rejected_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rejected applications: one row per application, with no primary key."""
    return _read_table(spark, data_dir, "loans_rejected")


def funding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the funding target log; a plan line's latest entry supersedes its earlier ones."""
    return _read_table(spark, data_dir, "funding_plan")
