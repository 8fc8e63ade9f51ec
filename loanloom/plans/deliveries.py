"""Profile an incoming CSV delivery and upsert it into the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.grouping import aggregate, get_last_per_key
from loanloom.operators.cleaning import (
    fill_unknown,
    filter_required_fields,
    select_core_columns,
    parse_loans,
)
from loanloom.operators.delivery import (
    QUARANTINE_COLUMNS,
    infer_column_types,
    summarize_files,
    parse_records,
    get_rejected_records,
)
from loanloom.operators.star import Dimension, find_new_members
from loanloom.plans.modelling import DataQualityError
from loanloom.plans.warehouse import Warehouse
from loanloom.rules import STANDARD_RULES, Rules
from loanloom.sources.csv_tables import write_csv, write_report
from loanloom.sources.deliveries import read_delivery
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import CORE_SCHEMA, DELIVERY_LAYOUT, to_ddl
from loanloom.sources.scratch import checkpoint_dataframe, staged, staging_scope
from loanloom.sources.versioned import VersionedTable

BOOK_SCHEMA = to_ddl({"id": "bigint", **CORE_SCHEMA, "origin": "string"})


def inspect_delivery(source: Folder, warehouse: Warehouse) -> DataFrame:
    """Write a delivery's column types, rejected records and file summary; return the summary."""
    delivery = read_delivery(source)
    records = delivery.records
    layout = delivery.layout
    file_stats = summarize_files(records, layout)
    column_types = infer_column_types(records, layout)
    summary, *_ = run_concurrently(
        source.spark,
        lambda: write_report(
            file_stats, warehouse.checks / "delivered_files", ["file_name"]
        ),
        lambda: write_csv(
            column_types.orderBy("field_no"), warehouse.checks / "delivered_columns"
        ),
        lambda: warehouse.quarantine.write(get_rejected_records(records, layout)),
    )
    return summary


def book_table(folder: Folder) -> VersionedTable:
    """Return the loan book table: core columns plus ``origin`` relative to the initial load."""
    return VersionedTable.at(folder, BOOK_SCHEMA)


def store_book(raw: DataFrame, book: VersionedTable, buckets: int = 1) -> None:
    """Initialize the loan book from raw loans, with ``origin`` set to ``kept``.

    See ``estimate_bucket_count`` to choose ``buckets`` for a large table.
    """
    loans = select_core_columns(filter_required_fields(raw)).selectExpr(
        "*", "'kept' AS origin"
    )
    book.replace(loans, buckets=buckets)


@staging_scope()
def merge_delivery(
    records: DataFrame,
    book: VersionedTable,
    name: str,
    layout: Sequence[str] = DELIVERY_LAYOUT,
) -> None:
    """Upsert a delivery's loans by ID and quarantine its rejected records under ``name``.

    Records are deduplicated by ID, keeping the last. Loans from the initial load are marked
    ``replaced`` and all others ``inserted``, so the merge is idempotent. Only the loan book's IDs
    and origins are read, and only delivered loans are written.
    """
    reason = "coalesce(reason, if(id IS NULL, 'missing_id', NULL))"
    parsed = parse_records(records, layout).selectExpr(
        "* EXCEPT (reason, record_text)",
        f"{reason} AS reason",
        f"if({reason} IS NULL, NULL, record_text) AS record_text",
    )
    parsed = staged(parsed, "delivery").read(parsed.schema)

    def upsert() -> None:
        valid_df = select_core_columns(
            parsed.filter("reason IS NULL"), keep=("id", "record_id")
        )
        latest_df = get_last_per_key(valid_df, ["id"], ["record_id"])
        origin = "if(stored.origin != 'inserted', 'replaced', 'inserted') AS origin"
        book.upsert(book.look_up(latest_df, ["origin"]).selectExpr("*", origin))

    def quarantine_rejected() -> None:
        rejected_df = parsed.filter("reason IS NOT NULL").selectExpr(
            *QUARANTINE_COLUMNS
        )
        book.set_aside(name).write(rejected_df)

    run_concurrently(records.sparkSession, upsert, quarantine_rejected)


def dimension_table(folder: Folder, dimension: Dimension) -> VersionedTable:
    """Return a versioned dimension table that supports adding new members."""
    return VersionedTable.at(folder, dimension.schema, dimension.key)


def extend_dimension(
    raw_loans: DataFrame,
    table: VersionedTable,
    dimension: Dimension,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Insert new dimension members from ``raw_loans``, preserving existing surrogate keys.

    Returns the whole dimension with ``is_new`` and the number of ``delivered_loans`` per member.
    """
    attributes = list(dimension.attributes)
    loans = fill_unknown(parse_loans(raw_loans, rules))
    incoming = checkpoint_dataframe(aggregate(loans, attributes, "count(*) AS loans"))

    existing = table.read()
    max_key = existing.selectExpr(f"coalesce(max({dimension.key}), 0)").first()[0]
    with staging_scope():
        table.upsert(find_new_members(existing, incoming, dimension, after=max_key))

    updated = table.read()
    if not incoming.join(updated, attributes, "left_anti").isEmpty():
        raise DataQualityError(f"some delivered loans find no key in {dimension.name}")
    return updated.join(incoming, attributes, "left").selectExpr(
        dimension.key,
        *attributes,
        f"{dimension.key} > {max_key} AS is_new",
        "coalesce(loans, 0) AS delivered_loans",
    )
