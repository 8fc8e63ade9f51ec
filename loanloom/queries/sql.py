"""Shared SQL fragments for the DuckDB reference queries.

To validate the library independently, they reuse none of its formulas and use decimals, not cents.
"""

from loanloom.sources.schemas import CORE_SCHEMA, DELIVERY_LAYOUT


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the exact quotient of two decimals, rounded half away from zero."""
    dividend, divisor = (
        f"(100 * ({value}))::HUGEINT" for value in (numerator, denominator)
    )
    scaled_quotient = f"((2 * {10**scale} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    return f"(sign({dividend}) * sign({divisor}) * {scaled_quotient})::DOUBLE / {10**scale}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


def null_safe_subtract(left: str, right: str) -> str:
    """Return SQL for a subtraction that treats null as 0 but yields null if both sides are null."""
    return f"if({left} IS NULL AND {right} IS NULL, NULL, ifnull({left}, 0) - ifnull({right}, 0))"


def parse_month(column: str) -> str:
    """Return SQL that parses a string like ``Dec-2015`` to the first day of that month."""
    matches_format = f"regexp_full_match({column}, '[A-Za-z]{{3}}-[1-9][0-9]{{3}}')"
    return f"if({matches_format}, try_strptime({column}, '%b-%Y')::DATE, NULL)"


def default_flag(status: str) -> str:
    """Return SQL that yields 1 for a defaulted status and 0 otherwise."""
    return f"coalesce(regexp_matches({status}, 'Charged Off|^Default$'), false)::INT"


def closed_flag(status: str) -> str:
    """Return SQL that yields 1 for a terminal status and 0 otherwise."""
    return f"coalesce(regexp_matches({status}, 'Fully Paid|Charged Off|^Default$'), false)::INT"


def exact(amount: str) -> str:
    """Return SQL that casts an amount to ``DECIMAL(18, 2)``."""
    return f"{amount}::DECIMAL(18, 2)"


def _band_index(column: str, *edges: int) -> str:
    return "(" + " + ".join(f"({column} >= {edge})::INT" for edge in edges) + ")"


def fico_band(score: str) -> str:
    """Return SQL that maps a FICO score to its band."""
    index = _band_index(score, 670, 700, 740)
    return f"coalesce(['1. <670', '2. 670-699', '3. 700-739', '4. 740+'][1 + {index}], 'Unknown')"


def dti_band(dti: str) -> str:
    """Return SQL that maps a debt-to-income ratio to its band."""
    index = _band_index(dti, 10, 20, 30)
    return f"coalesce(['1. <10', '2. 10-20', '3. 20-30', '4. 30+'][1 + {index}], 'Unknown')"


def income_band(income: str) -> str:
    """Return SQL that maps an annual income to its band."""
    index = _band_index(income, 40000, 70000, 100000)
    return f"coalesce(['1. <40k', '2. 40-70k', '3. 70-100k', '4. 100k+'][1 + {index}], 'Unknown')"


TOTAL_RECEIVED = " + ".join(
    map(exact, ("total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries"))
)
PROFIT = f"({TOTAL_RECEIVED} - {exact('funded_amnt')})"


def build_loans_cte(source: str) -> str:
    """Build the ``typed`` (parsed) and ``loans`` (scored, null categories filled) CTEs."""
    return f"""
typed AS (
  SELECT *,
    try_cast(regexp_extract(term, '[0-9]+') AS INT) AS term_months,
    {parse_month("issue_d")} AS issue_date,
    year(issue_date)::INT AS issue_year,
    0.5 * (fico_range_low + fico_range_high) AS fico_mid,
    {default_flag("loan_status")} AS is_default,
    {closed_flag("loan_status")} AS is_closed,
    {exact("funded_amnt")} AS funded,
    {exact("int_rate")} AS rate,
    {exact("total_rec_int")} AS interest,
    if(is_closed = 1, funded, NULL) AS closed_funding,
    if(is_closed = 1, {PROFIT}, NULL) AS profit,
    if(is_default = 1, funded - {exact("total_rec_prncp")}, NULL) AS loss
  FROM {source}
  WHERE COLUMNS('^(loan_amnt|issue_d|grade)$') IS NOT NULL
), loans AS (
  SELECT * REPLACE (
      ifnull(sub_grade, 'Unknown') AS sub_grade,
      ifnull(purpose, 'unknown') AS purpose,
      ifnull(home_ownership, 'Unknown') AS home_ownership,
      ifnull(verification_status, 'Unknown') AS verification_status,
      ifnull(emp_length, 'Unknown') AS emp_length),
    ifnull(addr_state, 'Unknown') AS state,
    {income_band("annual_inc")} AS income_band,
    {dti_band("dti")} AS dti_band,
    {fico_band("fico_mid")} AS fico_band,
    greatest(unicode(grade), 0) - 64
      + coalesce(3 - {_band_index("fico_mid", 670, 700, 740)}, 1)
      + coalesce({_band_index("dti", 10, 20, 30)}, 1) AS risk_points,
    ['1. Low', '2. Medium', '3. High'][1 + {_band_index("risk_points", 5, 8)}] AS risk_segment
  FROM typed
)"""


LOANS_CTE = build_loans_cte("loans_raw")

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_FIELD_EXPRS = {
    name: f"f[{position}]" for position, name in enumerate(DELIVERY_LAYOUT, 1)
}
_BAD_NUMBER_CASES = " ".join(
    rf"WHEN NOT regexp_full_match({field}, '-?[0-9]+(\.[0-9]+)?') THEN '{name}'"
    for name, field in _FIELD_EXPRS.items()
    if CORE_SCHEMA.get(name) == "double"
)

# ``parsed`` splits every CSV record into fields; ``good`` casts the valid records to the schema.
RECORDS_CTE = f"""
parsed AS (
  SELECT *,
    if(regexp_full_match(record_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'),
       [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
        FOR x IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)],
       []) AS f
  FROM loan_csv_records
), numbers AS (
  SELECT *, CASE {_BAD_NUMBER_CASES} END AS bad_number FROM parsed
), good AS (
  SELECT record_id, f,
    if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
    {", ".join(f"try_cast({_FIELD_EXPRS[name]} AS {dtype}) AS {name}" for name, dtype in CORE_SCHEMA.items())}
  FROM numbers
  WHERE len(f) = {len(DELIVERY_LAYOUT)} AND bad_number IS NULL
)"""

DELIVERED_LOANS_CTE = f"{RECORDS_CTE}, {build_loans_cte('good')}"

# Monthly funding and the budget derived from it.
BUDGET_CTE = """
months AS (
  SELECT issue_date AS month_start, sum(funded) AS funded FROM loans GROUP BY ALL
), budgets AS (
  SELECT (month_start + INTERVAL 12 MONTH)::DATE AS month_start, round(1.1 * funded) AS budget
  FROM months
  WHERE months.month_start + INTERVAL 12 MONTH IN (SELECT month_start FROM months)
)"""

# Deduplicated servicing updates with a non-null loan ID and as-of date.
MESSAGES_CTE = """
messages AS (
  SELECT DISTINCT * FROM loan_updates WHERE id IS NOT NULL AND as_of_date IS NOT NULL
)"""

CORE_COLUMNS = ", ".join(CORE_SCHEMA)
BORROWER_COLUMNS = (
    "home_ownership, verification_status, emp_length, income_band, dti_band, fico_band"
)
PAYMENTS = "total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, out_prncp"

CLOSED_COUNT = "coalesce(sum(is_closed), 0)::BIGINT"
DEFAULT_COUNT = "coalesce(sum(is_default), 0)::BIGINT"
TOTAL_FUNDED = "sum(funded)::DOUBLE"
DEFAULT_RATE = safe_divide("sum(is_default)", "sum(is_closed)")
DEFAULT_PCT = rounded_ratio("100 * sum(is_default)", "sum(is_closed)", 1)
OPEN_PCT = rounded_ratio("100 * sum(1 - is_closed)", "count(*)", 1)
ROI = safe_divide("sum(profit)", "sum(closed_funding)")
ROI_PCT = rounded_ratio("100 * sum(profit)", "sum(closed_funding)", 2)
LOSS_RATE = safe_divide("sum(loss)", "sum(closed_funding)")
WEIGHTED_RATE = safe_divide("sum(int_rate * funded_amnt)", "sum(funded)")
HIGH_RISK_SHARE = "avg((risk_points >= 8)::INT)"
