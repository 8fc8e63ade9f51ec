"""Input table schemas. Declaring them avoids a schema inference pass on every read."""

from collections.abc import Mapping

RAW_LOAN_SCHEMA = {
    "id": "bigint",
    "loan_amnt": "double",
    "funded_amnt": "double",
    "term": "string",
    "int_rate": "double",
    "installment": "double",
    "grade": "string",
    "sub_grade": "string",
    "emp_title": "string",
    "emp_length": "string",
    "home_ownership": "string",
    "annual_inc": "double",
    "verification_status": "string",
    "issue_d": "string",
    "loan_status": "string",
    "description": "string",
    "purpose": "string",
    "zip_code": "string",
    "addr_state": "string",
    "dti": "double",
    "delinq_2yrs": "double",
    "fico_range_low": "double",
    "fico_range_high": "double",
    "inq_last_6mths": "double",
    "revol_util": "double",
    "total_pymnt": "double",
    "total_rec_prncp": "double",
    "total_rec_int": "double",
    "total_rec_late_fee": "double",
    "recoveries": "double",
    "out_prncp": "double",
    "last_pymnt_d": "string",
    "application_type": "string",
}

# A loan's cumulative payment totals and outstanding principal.
PAYMENT_COLUMNS = (
    "total_pymnt",
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "recoveries",
    "out_prncp",
)

# The 24 columns used in the analysis, in extract order.
CORE_COLUMNS = (
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "sub_grade",
    "purpose",
    "issue_d",
    "loan_status",
    "annual_inc",
    "dti",
    "emp_length",
    "home_ownership",
    "verification_status",
    "addr_state",
    "fico_range_low",
    "fico_range_high",
    *PAYMENT_COLUMNS,
)
CORE_SCHEMA = {name: RAW_LOAN_SCHEMA[name] for name in CORE_COLUMNS}

# A row missing any of these fields is not a valid loan.
REQUIRED_FIELDS = ("loan_amnt", "issue_d", "grade")

# A CSV delivery has the raw loan columns followed by these numbered groups of sparse fields.
SPARSE_GROUPS = {"bureau": 78, "joint": 16, "hardship": 17, "settlement": 7}
DELIVERY_LAYOUT = (
    *RAW_LOAN_SCHEMA,
    *(
        f"{group}_{n:02d}"
        for group, size in SPARSE_GROUPS.items()
        for n in range(1, size + 1)
    ),
)

CSV_RECORD_SCHEMA = {
    "record_id": "bigint",
    "file_name": "string",
    "record_text": "string",
}

LOAN_UPDATE_SCHEMA = {
    "update_id": "bigint",
    "id": "bigint",
    "as_of_date": "date",
    "posted_at": "timestamp_ntz",
    "loan_status": "string",
    **dict.fromkeys(PAYMENT_COLUMNS, "double"),
    "remark": "string",
}

REJECTED_APPLICATION_SCHEMA = {
    "application_date": "date",
    "amount_requested": "double",
    "loan_title": "string",
    "risk_score": "double",
    "dti_text": "string",
    "zip_code": "string",
    "addr_state": "string",
    "emp_length": "string",
}

PLAN_ENTRY_SCHEMA = {
    "entry_id": "bigint",
    "line_id": "bigint",
    "month_start": "date",
    "grade": "string",
    "planned_funded": "double",
}

TABLE_SCHEMAS = {
    "loans_raw": RAW_LOAN_SCHEMA,
    "loan_csv_records": CSV_RECORD_SCHEMA,
    "loan_updates": LOAN_UPDATE_SCHEMA,
    "loans_rejected": REJECTED_APPLICATION_SCHEMA,
    "funding_plan": PLAN_ENTRY_SCHEMA,
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
