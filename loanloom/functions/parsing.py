"""Parse the string fields of loan listings into typed values. Malformed input returns null."""

from string import ascii_lowercase, ascii_uppercase

from loanloom.functions.text import case_when, regex_full_match

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
STANDARD_TERM_MONTHS = (36, 60)

INTEGER = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def term_months(term: str) -> str:
    """Parse the first digit sequence in a term such as ``" 36 months"``; null on INT overflow."""
    standard_branches = (
        (f"{term} = ' {months} months'", months) for months in STANDARD_TERM_MONTHS
    )
    return case_when(
        standard_branches, f"try_cast(regexp_substr({term}, '[0-9]+') AS INT)"
    )


def month_start(text: str) -> str:
    """Return the first day of a month formatted exactly like ``Dec-2015`` (case-insensitive).

    Most reports evaluate this once per loan. Comparing prefixes is several times faster than
    ``to_date``, and does not depend on the time zone or the session's parser policy.
    """
    year = f"try_cast(substr({text}, 5, 4) AS INT)"
    prefix = (
        f"translate(substr({text}, 1, 4), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    month_prefixes = ",".join(f"{name.lower()}-" for name in MONTHS)
    month = case_when(
        (
            (f"startswith({text}, '{name}-')", number)
            for number, name in enumerate(MONTHS, 1)
        ),
        f"nullif(find_in_set({prefix}, '{month_prefixes}'), 0)",
    )
    return f"if(octet_length({text}) = 8 AND {year} >= 1000, make_date({year}, {month}, 1), NULL)"


def months_since(start: str, end: str) -> str:
    """Count the calendar months from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def parse_integer(text: str) -> str:
    """Parse digits with an optional minus sign as a BIGINT; null on overflow."""
    return f"if({regex_full_match(text, INTEGER)}, try_cast({text} AS BIGINT), NULL)"


def parse_percent(text: str) -> str:
    """Parse a plain decimal with an optional percent sign, e.g. ``17.8%`` as 17.8."""
    is_valid = regex_full_match(text, DECIMAL_PATTERN + "%?")
    return f"if({is_valid}, CAST(replace({text}, '%', '') AS DOUBLE), NULL)"
