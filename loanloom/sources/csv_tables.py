"""Read and write CSV files with headers using Spark's built-in CSV data source.

Spark's defaults trim whitespace, treat backslashes as escapes and rewrite line endings. The
options here follow RFC 4180 instead, so text is preserved in a round trip.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.sources.folders import Folder
from loanloom.sources.schemas import to_ddl
from loanloom.sources.scratch import checkpoint_dataframe

RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so limit the output file size.
ROWS_PER_FILE = 500_000


def write_csv(rows: DataFrame, folder: Folder) -> None:
    """Overwrite the CSV files in ``folder``. Nulls and empty strings are both written as empty."""
    options = {
        "format": "csv",
        "lineSep": "\n",
        "maxRecordsPerFile": ROWS_PER_FILE,
        **RFC_4180_OPTIONS,
    }
    folder.replace(lambda target: target.writer(rows).save(**options))


def write_report(
    report: DataFrame, folder: Folder, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a report as CSV, optionally sorted, and return it checkpointed to avoid recomputation."""
    report = checkpoint_dataframe(report.orderBy(*order_by) if order_by else report)
    write_csv(report, folder)
    return report


def infer_types(
    folder: Folder, sample_fraction: float = 1.0, multi_line: bool = True
) -> dict[str, str]:
    """Return the column types that Spark infers from all rows or a sampled fraction."""
    df = folder.spark.read.csv(
        folder.pattern,
        inferSchema=True,
        samplingRatio=sample_fraction,
        multiLine=multi_line,
        **RFC_4180_OPTIONS,
    )
    return dict(df.dtypes)


def read_csv(
    folder: Folder,
    types: Mapping[str, str] | None = None,
    overrides: Mapping[str, str] | None = None,
    skip_malformed: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files using ``types`` or an inferred schema, with ``overrides`` applied.

    A row with the wrong number of fields or a value of the wrong type fails the read, or is
    dropped if ``skip_malformed`` is set. Disable ``multi_line`` for files without quoted line
    breaks so Spark can split large files across tasks.
    """
    column_types = {
        **(types or infer_types(folder, multi_line=multi_line)),
        **(overrides or {}),
    }
    df = folder.spark.read.csv(
        folder.pattern,
        schema=to_ddl(column_types),
        enforceSchema=False,
        mode="DROPMALFORMED" if skip_malformed else "FAILFAST",
        multiLine=multi_line,
        **RFC_4180_OPTIONS,
    )
    # Observe every column to prevent column pruning, so malformed row detection does not depend
    # on which columns a query uses.
    non_null_count = expr(" + ".join(f"count(`{name}`)" for name in column_types))
    return df.observe(f"values read from CSV {uuid.uuid4()}", non_null_count)
