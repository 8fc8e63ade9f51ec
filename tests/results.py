"""Reading and comparing results."""

import csv
import io
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from loanloom.sources.folders import Folder
from loanloom.sources.schemas import TABLE_SCHEMAS

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """The columns and rows of a DuckDB statement over the input tables."""
    with duckdb.connect() as database:
        for name in TABLE_SCHEMAS:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = database.execute(statement)
        types = ((name, str(kind)) for name, kind, *_ in result.description)
        columns = [(name, DUCKDB_TYPES.get(kind, kind.lower())) for name, kind in types]
        return columns, result.fetchall()


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Rows as tuples, sorted with nulls last and without regard to rounding noise."""

    def sort_key(row: tuple) -> list:
        return [
            (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
        ]

    found = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, found), key=sort_key)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-11, abs=1e-12)
        if isinstance(value, float)
        else value
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or found == tuple(map(_approx_if_float, wanted))


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert result.dtypes == columns
    assert_same_rows(result, expected)


def column(rows: DataFrame, name: str, order_by: str = "id") -> list:
    return [row[name] for row in rows.orderBy(order_by).collect()]


def read_csv_rows(folder: Folder) -> list[dict]:
    """The rows of a folder of CSV files, in order, as another program would read them."""
    rows = []
    for path in sorted(Path(folder.path).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def file_states(folder: Folder) -> dict[Path, int]:
    """When each data file below ``folder`` was written."""
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("part-*")}


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as shown:
        rows.explain(mode)
    return shown.getvalue()
