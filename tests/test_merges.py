"""Tests that merges are idempotent and independent of batch boundaries and order."""

import pytest

from loanloom.operators import joins
from loanloom.operators.cleaning import fill_unknown, parse_loans
from loanloom.operators.star import BORROWER, build_dimension
from loanloom.plans import deliveries, servicing
from tests.results import column, sort_rows
from tests.rows import (
    csv_text,
    make_loan,
    make_raw_loans_df,
    make_csv_records_df,
    make_update,
    make_updates_df,
)


def test_merge_delivery_is_idempotent(spark, folder):
    book = deliveries.book_table(folder / "book")
    deliveries.store_book(
        make_raw_loans_df(spark, [make_loan(), make_loan(), make_loan(grade=None)]),
        book,
    )
    incoming = [
        make_loan(id=2, dti=1),
        make_loan(id=2, dti=None),
        make_loan(id=3),
        make_loan(),
        make_loan(id=1, dti="n/a"),
    ]
    records_df = make_csv_records_df(spark, map(csv_text, incoming))
    for _ in range(2):
        deliveries.merge_delivery(records_df, book, "june")
        assert sort_rows(book.read().select("id", "dti", "origin")) == [
            (1, 15.0, "kept"),
            (2, None, "replaced"),
            (3, 15.0, "inserted"),
        ]
        quarantined_df = (
            book.set_aside("june").read().select("record_id", "reason", "record_text")
        )
        assert sort_rows(quarantined_df) == [
            (4, "missing_id", csv_text(incoming[3])),
            (5, "bad_number", csv_text(incoming[4])),
        ]


def test_new_dimension_members_get_next_surrogate_keys_once(spark, folder):
    table = deliveries.dimension_table(folder, BORROWER)
    table.replace(
        build_dimension(
            fill_unknown(parse_loans(make_raw_loans_df(spark, [make_loan()]))), BORROWER
        )
    )
    incoming_df = make_raw_loans_df(
        spark, [make_loan(home_ownership=h) for h in ("OWN", None, "OWN")]
    )
    columns = ("borrower_key", "home_ownership", "is_new", "delivered_loans")
    for first_run in (True, False):
        extended_df = deliveries.extend_dimension(incoming_df, table, BORROWER)
        assert sort_rows(extended_df.select(*columns)) == [
            (1, "RENT", False, 0),
            (2, "OWN", first_run, 2),
            (3, "Unknown", first_run, 1),
        ]


@pytest.fixture
def loans(spark, folder):
    table = servicing.loans_table(folder / "loans")
    servicing.store_loans(
        make_raw_loans_df(spark, [make_loan(loan_status="Current"), make_loan()]), table
    )
    return table


def test_late_arriving_update_does_not_overwrite_newer_update(spark, loans):
    newer_df = make_updates_df(spark, [make_update(5, 1, "2019-04-01", "Fully Paid")])
    stale_updates = [
        make_update(9, 1, "2019-03-01", "Default"),
        make_update(4, 1, "2019-04-01", "Default"),
    ]
    for batch_df in (newer_df, make_updates_df(spark, stale_updates), newer_df):
        servicing.apply_updates(batch_df, loans)
        assert column(loans.read(), "update_id") == [5, None]
        assert column(loans.read(), "net_profit") == [1500, 1500]
    assert loans.changes_since(1).isEmpty()


@pytest.mark.parametrize(
    "sieve_words", [joins.SIEVE_WORDS, 1], ids=["few ids", "full sieve"]
)
def test_invalid_and_unmatched_updates_are_quarantined(
    spark, loans, configure, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    day = "2019-03-01"
    batch = [
        make_update(1, 1, day, None),
        make_update(2, 7, day, ""),
        make_update(3, None, day, ""),
    ]
    batch += [
        make_update(4, 2, None, ""),
        *(make_update(n, n, day, "") for n in range(10, 300)),
    ]
    servicing.merge_batch(make_updates_df(spark, batch), loans, "march")
    assert column(loans.read(), "loan_status") == [None, "Fully Paid"]
    assert sort_rows(loans.set_aside("march").read().select("update_id", "reason")) == [
        (2, "unknown_loan"),
        (3, "missing_id"),
        (4, "missing_date"),
        *((n, "unknown_loan") for n in range(10, 300)),
    ]


def test_posting_batches_contain_each_update_exactly_once(spark):
    days = ["2019-02-01"] * 5 + [f"2019-03-{day:02d}" for day in range(1, 8)]
    updates_df = make_updates_df(
        spark, [make_update(n, 1, day, "Current") for n, day in enumerate(days)]
    )
    batch_dfs = servicing.split_by_posting_time(updates_df, 4)
    ids_per_batch = [
        column(batch_df, "update_id", "update_id") for batch_df in batch_dfs
    ]
    assert sum(ids_per_batch, []) == list(range(12))
    assert sum(map(bool, ids_per_batch)) > 1


def test_vintage_refresh_applies_unprocessed_commits(spark, folder, loans):
    report = servicing.vintage_table(folder / "report")
    servicing.refresh_vintages(loans, report)
    assert sort_rows(report.read()) == [(2015, "B", 2, 1, 0, 0.0, 0, 0)]

    first_batch = [
        make_update(1, 1, "2019-02-01", "Fully Paid"),
        make_update(2, 2, "2019-02-01", None),
    ]
    second_batch = [make_update(3, 1, "2019-03-01", "Charged Off")]
    for _ in range(2):
        servicing.apply_updates(make_updates_df(spark, first_batch), loans)
        servicing.apply_updates(make_updates_df(spark, second_batch), loans)
        loans.compact()
        servicing.refresh_vintages(loans, report)
        assert sort_rows(report.read()) == [(2015, "B", 2, 1, 1, 100.0, 0, 1)]


def test_vintage_report_is_rebuilt_after_full_reload(spark, folder, loans):
    report = servicing.vintage_table(folder / "report")
    servicing.refresh_vintages(loans, report)
    servicing.store_loans(make_raw_loans_df(spark, [make_loan(grade="C")]), loans)
    servicing.refresh_vintages(loans, report)
    assert sort_rows(report.read()) == [(2015, "C", 1, 1, 0, 0.0, 0, 0)]
