"""Parse and validate loans from a CSV delivery, loaded as one row of raw text per record.

A record is valid (``is_good``) if its field count matches the layout and every numeric core field
is empty or a plain decimal. It is a loan (``is_loan``) if the required fields are also populated.
Whitespace is not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import parsing
from loanloom.functions.csv_fields import parse_field, extract_leading_fields
from loanloom.functions.text import case_when, literal, array_literal, regex_full_match
from loanloom.grouping import aggregate, get_last_per_key
from loanloom.operators.cleaning import filter_required_fields
from loanloom.sources.schemas import (
    CORE_SCHEMA,
    CORE_COLUMNS,
    DELIVERY_LAYOUT,
    REQUIRED_FIELDS,
)

# Ordered from narrowest to widest; inference picks the widest type any value in the field needs.
COLUMN_TYPES = ("bigint", "double", "string")

NUMBER_OR_EMPTY = f"(?:{parsing.DECIMAL_PATTERN})?"
REASONS = ("field_count", "header", "bad_number", "missing_required")
QUARANTINE_COLUMNS = ("record_id", "file_name", "reason", "field_name", "record_text")


def _field_positions(layout: Sequence[str]) -> dict[str, int]:
    """Map the core columns, and ``id`` if present, to their positions, in layout order."""
    if missing := [name for name in CORE_COLUMNS if name not in layout]:
        raise ValueError(f"the delivery's layout lacks {', '.join(missing)}")
    return {
        name: pos
        for pos, name in enumerate(layout)
        if name in CORE_SCHEMA or name == "id"
    }


def _field_exprs(layout: Sequence[str]) -> dict[str, str]:
    return {
        name: f"get(record.fields, {pos})"
        for name, pos in _field_positions(layout).items()
    }


def _split_records(
    records: DataFrame, width: int, num_leading_fields: int
) -> DataFrame:
    """Return a single ``record`` struct column with the input columns and the leading ``fields``.

    A one-row generator is used because Spark would inline a plain projection into every filter
    that references it. Using a single column lets codegen split the later steps into separate
    methods; combined, they are too large for the JVM to compile.
    """
    fields = extract_leading_fields("record_text", width, num_leading_fields)
    return records.selectExpr(
        f"explode(array(struct(*, {fields} AS fields))) AS record"
    )


def _validation_exprs(layout: Sequence[str]) -> dict[str, str]:
    """Build the validation expressions for a split record; later ones reference earlier ones."""
    fields = _field_exprs(layout)
    numeric = {
        name: field
        for name, field in fields.items()
        if CORE_SCHEMA.get(name) == "double"
    }
    required = {
        name: field for name, field in fields.items() if name in REQUIRED_FIELDS
    }
    numeric_args = ", ".join(numeric.values())
    all_numbers_valid = regex_full_match(
        f"concat_ws(',', {numeric_args})", ",".join([NUMBER_OR_EMPTY] * len(numeric))
    )
    valid_flags = f"transform(array({numeric_args}), number -> {regex_full_match('number', NUMBER_OR_EMPTY)})"
    first_invalid = (
        f"get({array_literal(numeric)}, int(array_position({valid_flags}, false)) - 1)"
    )
    first_missing = case_when(
        (f"{field} = ''", literal(name)) for name, field in required.items()
    )
    return {
        "is_good": f"size(record.fields) > 0 AND {all_numbers_valid}",
        "is_loan": f"is_good AND {first_missing} IS NULL",
        "reason": f"""CASE
            WHEN is_loan THEN NULL
            WHEN size(record.fields) = 0 THEN 'field_count'
            WHEN get(record.fields, 0) = {literal(layout[0])} THEN 'header'
            WHEN NOT is_good THEN 'bad_number'
            ELSE 'missing_required' END""",
        "field_name": f"""CASE reason
            WHEN 'bad_number' THEN {first_invalid}
            WHEN 'missing_required' THEN {first_missing} END""",
    }


def parse_records(
    records: DataFrame, layout: Sequence[str] = DELIVERY_LAYOUT
) -> DataFrame:
    """Return every record with its validation result, ``id`` (if an integer) and core columns.

    The result is ``is_good``, ``is_loan`` and ``reason``, the first of ``REASONS`` that applies.
    For an invalid number or a missing field, ``field_name`` is the first field that failed. The
    core columns are only meaningful for valid records.
    """
    fields = _field_exprs(layout)
    return _split_records(
        records, len(layout), max(_field_positions(layout).values()) + 1
    ).selectExpr(
        *(f"record.{name} AS {name}" for name in records.columns),
        *(f"{expr} AS {name}" for name, expr in _validation_exprs(layout).items()),
        f"{parsing.parse_integer(fields.get('id', 'NULL'))} AS id",
        *(
            f"{parse_field(fields[name], dtype)} AS {name}"
            for name, dtype in CORE_SCHEMA.items()
        ),
    )


def get_valid_records(
    records: DataFrame, layout: Sequence[str] = DELIVERY_LAYOUT
) -> DataFrame:
    """Return ``record_id``, ``id`` and the core columns of valid records, including duplicates."""
    parsed = parse_records(records, layout)
    return parsed.filter("is_good").selectExpr("record_id", "id", *CORE_COLUMNS)


def get_rejected_records(
    records: DataFrame, layout: Sequence[str] = DELIVERY_LAYOUT
) -> DataFrame:
    """Return the records that are not loans, with the rejection reason and original text."""
    parsed = parse_records(records, layout)
    return parsed.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS)


def infer_column_types(
    records: DataFrame, layout: Sequence[str] = DELIVERY_LAYOUT
) -> DataFrame:
    """Infer the type of each field in the layout from its values across all valid records."""
    valid_records = _split_records(records, len(layout), len(layout)).filter(
        _validation_exprs(layout)["is_good"]
    )
    values = valid_records.selectExpr("posexplode(record.fields) AS (position, value)")
    is_single_digit = "octet_length(value) = 1 AND value >= '0' AND value <= '9'"
    type_rank = case_when(
        [
            (f"({is_single_digit}) OR {parsing.parse_integer('value')} IS NOT NULL", 1),
            (regex_full_match("value", parsing.DECIMAL_PATTERN), 2),
        ],
        3,
    )
    observed_types = values.filter("value != ''").selectExpr(
        "position", f"{type_rank} AS width"
    )
    all_fields = records.sparkSession.range(len(layout), numPartitions=1).selectExpr(
        "int(id) AS position", "int(NULL) AS width"
    )
    widest_types = aggregate(
        observed_types.union(all_fields), ["position"], "max(width) AS width"
    )
    return widest_types.selectExpr(
        "position + 1 AS field_no",
        f"{array_literal(layout)}[position] AS column_name",
        f"element_at({array_literal(COLUMN_TYPES)}, coalesce(width, 3)) AS column_type",
    )


def find_duplicate_ids(valid_records: DataFrame) -> DataFrame:
    """Return duplicated source ids with the number of distinct loan versions for each."""
    versions = aggregate(
        valid_records.filter("id IS NOT NULL"),
        ["id", *CORE_COLUMNS],
        "count(*) AS records",
        "min(record_id) AS first_record_id",
        "max(record_id) AS last_record_id",
    )
    return aggregate(
        versions,
        ["id"],
        "sum(records) AS records",
        "count(*) AS versions",
        "min(first_record_id) AS first_record_id",
        "max(last_record_id) AS last_record_id",
    ).filter("records > 1")


def summarize_files(
    records: DataFrame, layout: Sequence[str] = DELIVERY_LAYOUT
) -> DataFrame:
    """Count each file's records by validation result, to help spot corrupt or truncated files."""
    return aggregate(
        parse_records(records, layout),
        ["file_name"],
        "count(*) AS records",
        "count_if(reason IS NULL) AS loans",
        *(f"count_if(reason = {literal(reason)}) AS {reason}" for reason in REASONS),
    )


def count_restated_fields(valid_records: DataFrame, raw: DataFrame) -> DataFrame:
    """For each core column, count the existing values the delivery would change or set to null."""
    incoming = get_last_per_key(
        filter_required_fields(valid_records).filter("id IS NOT NULL"),
        ["id"],
        ["record_id"],
    )
    matched = incoming.alias("new").join(filter_required_fields(raw).alias("old"), "id")
    count_structs = ", ".join(
        f"""struct(
            {literal(name)} AS field_name,
            count(*) AS restated_loans,
            count_if(new.{name} IS DISTINCT FROM old.{name}) AS changed,
            count_if(new.{name} IS NULL AND old.{name} IS NOT NULL) AS blanked)"""
        for name in CORE_COLUMNS
    )
    return matched.selectExpr(f"array({count_structs}) AS fields").selectExpr(
        "inline(fields)"
    )
