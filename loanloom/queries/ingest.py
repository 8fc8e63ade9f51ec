"""CSV delivery ingestion: profiling, extraction, quarantine and upsert."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import delivery, quality
from loanloom.operators.cleaning import fill_unknown, select_core_columns
from loanloom.operators.star import BORROWER, build_dimension
from loanloom.plans import deliveries
from loanloom.queries import inputs, sql
from loanloom.sources.csv_tables import read_csv, write_csv, write_report
from loanloom.sources.schemas import CORE_SCHEMA, DELIVERY_LAYOUT
from loanloom.sources.scratch import new_scratch_folder
from loanloom.sources.tables import (
    read_csv_records,
    read_raw_loans,
    read_raw_loans_for_write,
)

log = logging.getLogger(__name__)


def profile_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's inferred column types and write them to CSV."""
    column_types = delivery.infer_column_types(read_csv_records(spark, data_dir))
    return write_report(
        column_types, new_scratch_folder(spark, "columns"), ["field_no"]
    )


PROFILE_RAW_CSV_SQL = rf"""
WITH {sql.RECORDS_CTE}, cells AS (
  SELECT unnest(f) AS value, generate_subscripts(f, 1) AS field_no FROM good
), layout AS (
  SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS field_no
  FROM (SELECT {list(DELIVERY_LAYOUT)} AS names)
)
SELECT field_no::INT AS field_no, column_name,
  CASE WHEN bool_and(value SIMILAR TO '-?[0-9]+' AND try_cast(value AS BIGINT) IS NOT NULL)
         THEN 'bigint'
       WHEN bool_and(value SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
       ELSE 'string' END AS column_type
FROM layout JOIN cells USING (field_no) WHERE value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT field_no::INT, column_name, 'string' FROM layout
WHERE field_no NOT IN (SELECT field_no FROM cells WHERE value IS NOT NULL)
"""


def extract_slim_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core columns of the delivery's valid records to CSV and read them back."""
    folder = new_scratch_folder(spark, "extract")
    write_csv(
        select_core_columns(
            delivery.get_valid_records(read_csv_records(spark, data_dir)), keep=()
        ),
        folder,
    )
    return read_csv(folder, CORE_SCHEMA)


EXTRACT_SLIM_LOANS_SQL = f"WITH {sql.RECORDS_CTE} SELECT {sql.CORE_COLUMNS} FROM good"


def check_slim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log five rows of a new extract; return its row count and status counts, largest first."""
    extract = extract_slim_loans(spark, data_dir)
    for row in quality.preview(extract).collect():
        log.info("extract row: %s", row.asDict())
    return quality.status_distribution(extract)


CHECK_SLIM_EXTRACT_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT loan_status, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INT AS size_rank,
  (SELECT count(*) FROM good) AS total_rows
FROM good GROUP BY loan_status
"""


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their raw text and return the rejection reason for each."""
    rejected = delivery.get_rejected_records(read_csv_records(spark, data_dir))
    return new_scratch_folder(spark, "quarantine").write(rejected).drop("record_text")


CSV_REJECTED_RECORDS_SQL = f"""
WITH {sql.RECORDS_CTE}, verdicts AS (
  SELECT record_id, file_name,
    CASE WHEN len(f) != {len(DELIVERY_LAYOUT)} THEN ['field_count']
         WHEN bad_number IS NULL AND f[2] || f[7] || f[14] IS NOT NULL THEN NULL
         WHEN f[1] = 'id' THEN ['header']
         WHEN bad_number IS NOT NULL THEN ['bad_number', bad_number]
         WHEN f[2] IS NULL THEN ['missing_required', 'loan_amnt']
         WHEN f[7] IS NULL THEN ['missing_required', 'grade']
         WHEN f[14] IS NULL THEN ['missing_required', 'issue_d'] END AS verdict
  FROM numbers
)
SELECT record_id, file_name, verdict[1] AS reason, verdict[2] AS field_name
FROM verdicts WHERE verdict IS NOT NULL
"""


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's valid loans and its rejected records by reason."""
    return delivery.summarize_files(read_csv_records(spark, data_dir))


DELIVERY_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS records, count(*) - count(reason) AS loans,
  {", ".join(f"count(*) FILTER (reason = '{reason}') AS {reason}" for reason in delivery.REASONS)}
FROM loan_csv_records LEFT JOIN ({CSV_REJECTED_RECORDS_SQL}) USING (record_id, file_name)
GROUP BY file_name
"""


def duplicate_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs in the delivery, whether exact duplicates or conflicting versions."""
    return delivery.find_duplicate_ids(
        delivery.get_valid_records(read_csv_records(spark, data_dir))
    )


DUPLICATE_SOURCE_IDS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT id, count(*) AS records, count(DISTINCT row({sql.CORE_COLUMNS})) AS versions,
  min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM good WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def slim_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the core loan columns through CSV; lossless except that empty strings become null."""
    folder = new_scratch_folder(spark, "core-columns")
    write_csv(select_core_columns(read_raw_loans_for_write(spark, data_dir)), folder)
    return read_csv(folder, {"id": "bigint", **CORE_SCHEMA})


SLIM_CSV_ROUND_TRIP_SQL = "SELECT id, {} FROM loans_raw".format(
    ", ".join(
        f"nullif({c}, '') AS {c}" if dtype == "string" else c
        for c, dtype in CORE_SCHEMA.items()
    )
)


def delivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's changes to existing loans by column, for review before merging."""
    valid_records = delivery.get_valid_records(read_csv_records(spark, data_dir))
    return delivery.count_restated_fields(
        valid_records, read_raw_loans(spark, data_dir)
    )


_BOOK_AND_DELIVERY = f"""{sql.LOANS_CTE}, delivered AS (
  WITH {sql.DELIVERED_LOANS_CTE}
  SELECT DISTINCT ON (id) * FROM typed WHERE id IS NOT NULL ORDER BY id, record_id DESC
)"""

DELIVERY_RESTATEMENTS_SQL = f"WITH {_BOOK_AND_DELIVERY} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) AS restated_loans,
      count(*) FILTER (d.{name} IS DISTINCT FROM t.{name}) AS changed,
      count(t.{name}) FILTER (d.{name} IS NULL) AS blanked
    FROM delivered d JOIN typed t USING (id)""" for name in CORE_SCHEMA
)


def upsert_loan_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored loan book and return the updated table."""
    book_table = deliveries.book_table(new_scratch_folder(spark, "book"))
    deliveries.store_book(
        read_raw_loans(spark, data_dir),
        book_table,
        inputs.loan_bucket_count(spark, data_dir),
    )
    deliveries.merge_delivery(read_csv_records(spark, data_dir), book_table, "delivery")
    return book_table.read()


UPSERT_LOAN_DELIVERY_SQL = f"""
WITH {_BOOK_AND_DELIVERY}
SELECT id, {sql.CORE_COLUMNS}, 'kept' AS origin FROM typed ANTI JOIN delivered USING (id)
UNION ALL
SELECT id, {sql.CORE_COLUMNS}, if(id IN (SELECT id FROM typed), 'replaced', 'inserted')
FROM delivered
"""


def extend_borrower_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the delivery's new profiles to the borrower dimension with the next surrogate keys."""
    table = deliveries.dimension_table(
        new_scratch_folder(spark, BORROWER.name), BORROWER
    )
    table.replace(
        build_dimension(fill_unknown(inputs.loans(spark, data_dir)), BORROWER)
    )
    valid_records = delivery.get_valid_records(read_csv_records(spark, data_dir))
    return deliveries.extend_dimension(valid_records, table, BORROWER)


EXTEND_BORROWER_DIMENSION_SQL = f"""
WITH sightings AS (
  (WITH {sql.LOANS_CTE} SELECT {sql.BORROWER_COLUMNS}, false AS delivered FROM loans)
  UNION ALL
  (WITH {sql.DELIVERED_LOANS_CTE} SELECT {sql.BORROWER_COLUMNS}, true FROM loans)
), members AS (
  SELECT {sql.BORROWER_COLUMNS}, bool_and(delivered) AS is_new,
    count(*) FILTER (delivered) AS delivered_loans
  FROM sightings GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY is_new, {sql.BORROWER_COLUMNS}) AS borrower_key, * FROM members
"""
