"""Factories for small test inputs. All rows are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

REPAID_LOAN = {
    "loan_amnt": 10000.0,
    "funded_amnt": 10000.0,
    "term": " 36 months",
    "int_rate": 10.0,
    "installment": 322.67,
    "grade": "B",
    "sub_grade": "B1",
    "emp_length": "2 years",
    "home_ownership": "RENT",
    "annual_inc": 50000.0,
    "verification_status": "Verified",
    "issue_d": "Dec-2015",
    "loan_status": "Fully Paid",
    "purpose": "travel",
    "addr_state": "CA",
    "dti": 15.0,
    "fico_range_low": 700.0,
    "fico_range_high": 704.0,
    "total_pymnt": 11500.0,
    "total_rec_prncp": 10000.0,
    "total_rec_int": 1500.0,
    "total_rec_late_fee": 0.0,
    "recoveries": 0.0,
    "out_prncp": 0.0,
    "last_pymnt_d": "Dec-2018",
}


def make_loan(**overrides) -> dict:
    """Build a fully paid $10,000 grade B loan with the given field overrides."""
    return {**REPAID_LOAN, **overrides}


def make_update(
    update_number: int,
    loan_id: int | None,
    as_of_iso: str | None,
    status: str | None,
    **overrides,
) -> dict:
    """Build a servicing update. ``posted_at`` defaults to noon on its as-of date."""
    as_of = as_of_iso and date.fromisoformat(as_of_iso)
    posted_at = datetime.combine(as_of or date(2019, 6, 1), time(12))
    payments = {name: REPAID_LOAN[name] for name in schemas.PAYMENT_COLUMNS}
    fields = {
        "update_id": update_number,
        "id": loan_id,
        "as_of_date": as_of,
        "loan_status": status,
    }
    return {**payments, **fields, "posted_at": posted_at, **overrides}


def csv_text(
    fields: Mapping, layout: Iterable[str] = schemas.DELIVERY_LAYOUT, **dialect
) -> str:
    """Serialize ``fields`` as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerow([fields.get(name) for name in layout])
    return buffer.getvalue().removesuffix("\r\n")


def make_arrow_table(
    rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> pa.Table:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, column_types), schemas.to_ddl(column_types)
    )


def make_raw_loans_df(spark: SparkSession, loans: Iterable[Mapping]) -> DataFrame:
    """Build a raw loans DataFrame. Each ``id`` defaults to the row's 1-based position."""
    return make_df(
        spark,
        ({"id": n, **row} for n, row in enumerate(loans, 1)),
        schemas.RAW_LOAN_SCHEMA,
    )


def make_updates_df(spark: SparkSession, updates: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, updates, schemas.LOAN_UPDATE_SCHEMA)


def records(texts: Iterable[str], first_id: int = 1) -> list[dict]:
    numbered = enumerate(texts, first_id)
    return [
        {"record_id": n, "file_name": "made_up.csv", "record_text": t}
        for n, t in numbered
    ]


def make_csv_records_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return make_df(spark, records(texts), schemas.CSV_RECORD_SCHEMA)


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> Path:
    """Write ``rows`` to Parquet as the input table ``name`` and return its path."""
    path = data_dir / f"{name}.parquet"
    pq.write_table(
        make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]), path, row_group_size=500
    )
    return path
