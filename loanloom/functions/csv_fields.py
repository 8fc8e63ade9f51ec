"""Parse the fields of an RFC 4180 record stored in a string column.

``from_csv`` silently repairs broken quoting, which would shift values into the wrong columns.
These expressions reject such records instead.
"""

from loanloom.functions.text import case_when, literal

# Matches an unquoted field, or consecutive quoted segments to allow for escaped (doubled) quotes.
FIELD_PATTERN = r'(?:[^",\r\n]*|(?:"[^"]*")++)'

# Matches the content between a field's enclosing quotes.
QUOTED_TEXT_PATTERN = r'[^"]*(?:""[^"]*)*+'


def extract_leading_fields(record: str, width: int, num_leading: int) -> str:
    """Return an array that starts with the first ``num_leading`` fields, enclosing quotes removed.

    The array is empty unless the record has exactly ``width`` well-formed fields. Most records have
    no quotes or line breaks and take a fast path that skips regex matching.
    """
    record_pattern = literal(
        rf"^((?:{FIELD_PATTERN},){{{num_leading}}}+)(?:{FIELD_PATTERN},){{{width - num_leading}}}+\z"
    )
    leading_text = f"regexp_extract(concat({record}, ','), {record_pattern}, 1)"
    content_pattern = literal(rf'"?+((?<="){QUOTED_TEXT_PATTERN}|[^,]*)"?+,')
    has_special_chars = " OR ".join(
        f"contains({record}, {literal(char)})" for char in '"\n\r'
    )
    prefix_length = f"octet_length(substring_index({record}, ',', {width - 1}))"
    last_field_length = f"octet_length(substring_index({record}, ',', -1))"
    has_expected_width = (
        f"{prefix_length} + 1 + {last_field_length} = octet_length({record})"
    )
    return case_when(
        [
            (
                has_special_chars,
                f"regexp_extract_all({leading_text}, {content_pattern}, 1)",
            ),
            (has_expected_width, f"split({record}, ',', {num_leading + 1})"),
        ],
        "array()",
    )


def parse_field(field: str, data_type: str) -> str:
    """Parse a field from ``extract_leading_fields`` as ``data_type``; empty fields become null."""
    if data_type == "string":
        return f"""if({field} = '', NULL, replace({field}, '""', '"'))"""
    return f"if({field} = '', NULL, try_cast({field} AS {data_type}))"
