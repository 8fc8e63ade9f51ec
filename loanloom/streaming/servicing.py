"""Streaming jobs for the servicer feed, which has late, out-of-order and duplicate messages.

Arbitrarily late messages must be processed, so there are no watermarks. State grows with the feed
and is stored in RocksDB across the cluster; each batch reads and writes only its own keys.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from loanloom.functions import outcomes
from loanloom.functions.money import cents, cents_to_dollars
from loanloom.grouping import aggregate, get_first_per_key, get_last_per_key
from loanloom.operators.joins import LookupTable
from loanloom.operators.servicing import MESSAGE_ORDER, filter_valid_updates
from loanloom.rules import STANDARD_RULES, Rules
from loanloom.sources.folders import Folder
from loanloom.sources.sorted_tables import SortedTable
from loanloom.streaming.sinks import LARGE_STATE_CONF, StreamJob, report_job, upsert_job

MESSAGE_COLUMNS = ("update_id", "as_of_date", "loan_status")
LATEST_INPUT_COLUMNS = (*MESSAGE_COLUMNS, "id", "out_prncp")
ALERT_INPUT_COLUMNS = (*MESSAGE_COLUMNS, "id", "total_rec_prncp")
WEEKLY_INPUT_COLUMNS = (*MESSAGE_COLUMNS, "posted_at", "out_prncp")

LATE_AFTER_DAYS = 7
ALERT_SCHEMA = (
    "id bigint, update_id bigint, default_date date, grade string, addr_state string, "
    "gross_loss double"
)


def deduplicate_messages(updates: DataFrame) -> DataFrame:
    """Deduplicate messages by ``update_id``, however far apart the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all duplicates of a message to one task. Deduplicating
    within each Arrow batch first limits the skew caused by a message that is resent in a loop.
    """

    def deduplicate_within_batches(batches):
        import numpy as np

        for batch in batches:
            _, first_indices = np.unique(
                batch["update_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return updates.mapInArrow(
        deduplicate_within_batches, updates.schema
    ).dropDuplicates(["update_id"])


def latest_status(updates: DataFrame, folder: Folder) -> StreamJob:
    """Build a job that upserts each loan's latest message and distinct message count."""
    messages_df = deduplicate_messages(
        filter_valid_updates(updates, "loan_status", "out_prncp")
    )
    latest_df = get_last_per_key(
        messages_df, ["id"], MESSAGE_ORDER, "count(*) AS updates"
    )
    columns = ("id", "update_id", "as_of_date", "loan_status", "out_prncp", "updates")
    return upsert_job(latest_df.selectExpr(*columns), folder)


def default_alerts(
    updates: DataFrame, folder: Folder, loans: DataFrame, rules: Rules = STANDARD_RULES
) -> StreamJob:
    """Build a job that upserts one alert per newly defaulted loan in the typed ``loans``.

    Each alert uses the earliest default message, so a late arrival can correct it. The monitored
    loans are written to the job's folder, sorted by id, when the job is first defined. Each batch
    reads only the files that could contain its defaulted loans, and none if it has no defaults.
    """
    default_updates_df = filter_valid_updates(
        updates.filter(outcomes.is_default_status("loan_status", rules)),
        "total_rec_prncp",
    )
    non_defaulted_df = loans.filter("is_default = 0").select(
        "id", "grade", "addr_state", "funded_amnt"
    )
    monitored_loans = SortedTable(
        folder / "watched_loans", non_defaulted_df.schema, "id"
    )
    if not monitored_loans.exists():
        monitored_loans.write(non_defaulted_df)

    def enrich_alerts(batch_df: DataFrame) -> DataFrame:
        defaults_lookup = LookupTable.of(batch_df, "defaults")
        matched_df = defaults_lookup.join_to(
            monitored_loans.read_around(defaults_lookup.rows), ["id"], "id"
        )
        loss_expr = outcomes.UNPAID_PRINCIPAL
        return matched_df.selectExpr(
            "*", "as_of_date AS default_date", f"{loss_expr} AS gross_loss"
        )

    return upsert_job(
        get_first_per_key(default_updates_df, ["id"], MESSAGE_ORDER),
        folder,
        enrich_alerts,
        ALERT_SCHEMA,
    )


def weekly_status_counts(updates: DataFrame, folder: Folder) -> StreamJob:
    """Build a job that totals messages, late messages and reported principal by week and status."""
    dated_updates_df = updates.filter("as_of_date IS NOT NULL").selectExpr(
        "update_id",
        "trunc(as_of_date, 'week') AS week_start",
        "loan_status",
        f"datediff(date(posted_at), as_of_date) > {LATE_AFTER_DAYS} AS is_late",
        f"{cents('out_prncp')} AS principal_cents",
    )
    weekly_df = aggregate(
        deduplicate_messages(dated_updates_df),
        ["week_start", "loan_status"],
        "count(*) AS updates",
        "count_if(is_late) AS late_updates",
        f"{cents_to_dollars('sum(principal_cents)')} AS reported_principal",
    )
    return replace(report_job(weekly_df, folder), settings=LARGE_STATE_CONF)
