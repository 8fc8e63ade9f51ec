"""Incrementally update the loans table and its vintage report from the servicing feed."""

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.functions.money import percent
from loanloom.grouping import aggregate, get_last_per_key
from loanloom.operators.cleaning import parse_loans, with_outcome
from loanloom.operators.joins import salted_join, prefilter_by_keys
from loanloom.operators.servicing import MESSAGE_ORDER, filter_valid_updates
from loanloom.rules import STANDARD_RULES, Rules
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import PAYMENT_COLUMNS, to_ddl
from loanloom.sources.scratch import staging_scope, stored
from loanloom.sources.versioned import VersionedTable

ORIGINATION_SCHEMA = {"issue_year": "int", "grade": "string", "funded_amnt": "double"}

# ``was_closed`` and ``was_default`` hold the flag values before the row's last update, so reports
# can be refreshed incrementally from the changed rows alone.
SERVICED_LOAN_SCHEMA = {
    "id": "bigint",
    **ORIGINATION_SCHEMA,
    "as_of_date": "date",
    "update_id": "bigint",
    "loan_status": "string",
    **dict.fromkeys(PAYMENT_COLUMNS, "double"),
    "is_default": "int",
    "is_closed": "int",
    "net_profit": "double",
    "was_default": "int",
    "was_closed": "int",
}

VINTAGE_SCHEMA = {
    "issue_year": "int",
    "grade": "string",
    "loans": "bigint",
    "closed": "bigint",
    "defaults": "bigint",
    "default_pct": "double",
    "closed_change": "bigint",
    "defaults_change": "bigint",
}
VINTAGE_COUNT_COLUMNS = [
    name for name, dtype in VINTAGE_SCHEMA.items() if dtype == "bigint"
]


def loans_table(folder: Folder) -> VersionedTable:
    """Return the versioned table holding the latest servicing state of each loan."""
    return VersionedTable.at(folder, to_ddl(SERVICED_LOAN_SCHEMA))


def store_loans(
    raw: DataFrame,
    loans: VersionedTable,
    buckets: int = 1,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Run the initial load from raw loans; see ``estimate_bucket_count`` to size a large table."""
    initial_df = parse_loans(raw, rules).selectExpr(
        "*",
        "date(NULL) AS as_of_date",
        "bigint(NULL) AS update_id",
        "is_default AS was_default",
        "is_closed AS was_closed",
    )
    loans.replace(initial_df, buckets=buckets)


def _join_latest_updates(updates: DataFrame, loans: VersionedTable) -> DataFrame:
    """Return the latest update per ID, with the existing loan, if any, in the ``stored`` column."""
    latest_df = get_last_per_key(
        filter_valid_updates(updates, "loan_status", *PAYMENT_COLUMNS),
        ["id"],
        MESSAGE_ORDER,
    )
    return loans.look_up(
        latest_df, [*ORIGINATION_SCHEMA, *MESSAGE_ORDER, "is_default", "is_closed"]
    )


def _upsert_newer_updates(
    joined_df: DataFrame, loans: VersionedTable, rules: Rules
) -> None:
    incoming_order, stored_order = (
        ", ".join(prefix + name for name in MESSAGE_ORDER) for prefix in ("", "stored.")
    )
    changed_df = joined_df.filter(
        f"stored IS NOT NULL AND ({incoming_order}) > ({stored_order})"
    ).selectExpr(
        "*",
        *(f"stored.{name}" for name in ORIGINATION_SCHEMA),
        "stored.is_default AS was_default",
        "stored.is_closed AS was_closed",
    )
    loans.upsert(with_outcome(changed_df, rules))


def apply_updates(
    updates: DataFrame, loans: VersionedTable, rules: Rules = STANDARD_RULES
) -> None:
    """Commit each loan's latest update if it is newer than the one already applied.

    This check makes the merge idempotent and independent of batch boundaries and batch order.
    Only changed loans are written.
    """
    _upsert_newer_updates(_join_latest_updates(updates, loans), loans, rules)


@staging_scope()
def merge_batch(
    updates: DataFrame, loans: VersionedTable, name: str, rules: Rules = STANDARD_RULES
) -> None:
    """Apply a batch like ``apply_updates`` and quarantine rejected updates under ``name``.

    Both steps share one lookup against the loans table. To find unmatched updates, only rows that
    pass a Bloom filter of the unknown IDs are shuffled.
    """
    joined_df = stored(_join_latest_updates(updates, loans), "matched-updates")

    def quarantine_rejected_updates() -> None:
        incomplete_condition = "id IS NULL OR as_of_date IS NULL"
        reason_expr = "if(id IS NULL, 'missing_id', 'missing_date') AS reason"
        unknown_ids_df = joined_df.filter("stored IS NULL").selectExpr(
            "id", "'unknown_loan' AS reason"
        )
        candidates_df, _ = prefilter_by_keys(
            updates.filter(f"NOT ({incomplete_condition})"), unknown_ids_df, "id"
        )
        unmatched_df = salted_join(candidates_df, unknown_ids_df, ["id"], "update_id")
        rejected_df = (
            updates.filter(incomplete_condition)
            .selectExpr("*", reason_expr)
            .unionByName(unmatched_df)
        )
        loans.set_aside(name).write(rejected_df)

    run_concurrently(
        updates.sparkSession,
        quarantine_rejected_updates,
        lambda: _upsert_newer_updates(joined_df, loans, rules),
    )


def split_by_posting_time(updates: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split updates by ``posted_at`` into at most ``max_batches`` batches of roughly equal size."""
    if max_batches < 2:
        return [updates]
    fractions = ", ".join(f"{n / max_batches}D" for n in range(1, max_batches))
    quantiles_expr = f"percentile_approx(posted_at, array({fractions}), 100)"
    quantiles = (
        updates.selectExpr(f"CAST({quantiles_expr} AS ARRAY<STRING>)").first()[0] or []
    )
    boundaries = [
        f"TIMESTAMP_NTZ '{quantile}'" for quantile in dict.fromkeys(quantiles)
    ]
    lower_bounds = ["true", *(f"posted_at >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"posted_at < {boundary}" for boundary in boundaries), "true"]
    return [
        updates.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def vintage_table(folder: Folder) -> VersionedTable:
    """Return the vintage report table, whose version is the last loans version it processed."""
    return VersionedTable.at(folder, to_ddl(VINTAGE_SCHEMA))


def refresh_vintages(loans: VersionedTable, report: VersionedTable) -> None:
    """Rebuild the vintage report after a full load of loans, otherwise update it incrementally.

    The change columns are cumulative since the last rebuild. If a refresh is missed or
    interrupted, the next one catches up.
    """
    loans_version = loans.version()
    report_version = report.version()
    if loans.replaced_since(report_version):
        counts_df = loans.read().selectExpr(
            "issue_year",
            "grade",
            "1 AS loans",
            "is_closed AS closed",
            "is_default AS defaults",
            "0 AS closed_change",
            "0 AS defaults_change",
        )
    elif (changed_df := loans.changes_since(report_version)) is not None:
        deltas_df = changed_df.filter(f"_version <= {loans_version}").selectExpr(
            "issue_year",
            "grade",
            "is_closed - was_closed AS closed",
            "is_default - was_default AS defaults",
            "closed AS closed_change",
            "defaults AS defaults_change",
        )
        counts_df = report.read().unionByName(deltas_df, allowMissingColumns=True)
    else:
        return
    totals_df = aggregate(
        counts_df,
        ["issue_year", "grade"],
        *(f"sum({name}) AS {name}" for name in VINTAGE_COUNT_COLUMNS),
    )
    default_rate_expr = percent("defaults", "closed", 1)
    report.replace(
        totals_df.selectExpr("*", f"{default_rate_expr} AS default_pct"), loans_version
    )
