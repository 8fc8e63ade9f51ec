"""Tests for streaming jobs with late data, duplicate messages, restarts and replayed batches."""

import os
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.operators.cleaning import parse_loans
from loanloom.queries import streams
from loanloom.queries.catalogue import queries
from loanloom.sources import schemas
from loanloom.streaming import loans, servicing
from loanloom.streaming.backfill import backfill, read_parquet_stream
from tests.results import assert_matches_sql, column, sort_rows
from tests.rows import (
    make_arrow_table,
    csv_text,
    make_loan,
    make_raw_loans_df,
    records,
    make_update,
    write_table,
)


class StreamingJobHarness:
    """Writes one file at a time to a landing directory and restarts the job to process it."""

    def __init__(self, folder, column_types, job_factory):
        self.landing = folder / "landing"
        self.home = folder / "job"
        self.types = column_types
        self.define = job_factory
        self.files = 0
        self.landing.create()

    def land(self, *rows):
        self.files += 1
        pq.write_table(
            make_arrow_table(rows, self.types),
            f"{self.landing.path}/{self.files}.parquet",
        )

    def send(self, *rows):
        self.land(*rows)
        job = self.define(
            read_parquet_stream(self.landing, schemas.to_ddl(self.types)), self.home
        )
        job.catch_up()
        return job.read()

    def forget_last_batch(self):
        """Simulate a crash after the table write but before the checkpoint commit."""
        for path in (Path(self.home.path) / "checkpoint" / "commits").glob(
            f"*{self.files - 1}*"
        ):
            path.unlink()


@pytest.fixture
def feed(folder):
    return partial(StreamingJobHarness, folder)


def test_each_record_is_ingested_or_quarantined_exactly_once(feed):
    harness = feed(schemas.CSV_RECORD_SCHEMA, loans.csv_ingest)
    harness.send(*records([csv_text(make_loan()), "made-up junk"]))
    harness.forget_last_batch()
    clean_df = harness.send(*records([csv_text(make_loan())], first_id=3))
    assert column(clean_df, "record_id", "record_id") == [1, 3]
    quarantine_df = loans.read_quarantined_records(harness.home).select(
        "record_id", "reason", "record_text"
    )
    assert sort_rows(quarantine_df) == [(2, "field_count", "made-up junk")]


def test_high_risk_loans_differing_only_by_id_are_each_queued(feed):
    harness = feed(schemas.RAW_LOAN_SCHEMA, loans.review_queue)
    harness.send(make_loan(id=1, grade="F"), make_loan(id=2, grade="E"))
    harness.forget_last_batch()
    assert column(harness.send(make_loan(id=3, grade="F")), "id") == [1, 3]


def test_vintage_metrics_update_after_every_batch(feed):
    harness = feed(schemas.RAW_LOAN_SCHEMA, loans.vintage_monitor)
    month = date(2015, 12, 1)
    assert sort_rows(harness.send(make_loan(loan_status=None))) == [
        (month, "B", 1, 0, 0, None, 100.0)
    ]
    harness.forget_last_batch()
    result_df = harness.send(
        make_loan(loan_status="Default"), make_loan(issue_d="pending")
    )
    assert sort_rows(result_df) == [(month, "B", 2, 1, 1, 100.0, 50.0)]


def test_late_arriving_loan_updates_following_year_budget(feed):
    harness = feed(schemas.RAW_LOAN_SCHEMA, loans.budget_tracking)
    assert column(
        harness.send(make_loan(issue_d="Dec-2016")), "budget", "month_start"
    ) == [None]
    result_df = harness.send(make_loan(funded_amnt=1025.0))
    assert sort_rows(result_df.select("funded", "budget", "variance")) == [
        (1025.0, None, 1025.0),
        (10000.0, 1128.0, 8872.0),
    ]


def test_duplicate_and_stale_messages_do_not_overwrite_latest_status(feed):
    harness = feed(schemas.LOAN_UPDATE_SCHEMA, servicing.latest_status)
    latest_update = make_update(5, 1, "2019-04-01", None)
    harness.send(
        latest_update, latest_update, make_update(6, 2, "2019-04-01", "Current")
    )
    harness.forget_last_batch()
    result_df = harness.send(
        *[latest_update] * 30_000, make_update(9, 1, "2019-03-01", "Default")
    )
    status_df = result_df.select("id", "update_id", "loan_status", "updates")
    assert sort_rows(status_df) == [(1, 5, None, 2), (2, 6, "Current", 1)]
    assert column((harness.home / "table" / "0000000001.changes.1").read(), "id") == [1]


def test_late_arriving_earlier_default_corrects_alert(spark, feed):
    raw_df = make_raw_loans_df(
        spark, [make_loan(loan_status="Current"), make_loan(loan_status="Default")]
    )
    harness = feed(
        schemas.LOAN_UPDATE_SCHEMA,
        partial(servicing.default_alerts, loans=parse_loans(raw_df)),
    )
    initial_df = harness.send(
        *(make_update(n, n, "2019-05-01", "Charged Off") for n in (1, 2, 3))
    )
    assert sort_rows(initial_df) == [(1, 1, date(2019, 5, 1), "B", "CA", 0.0)]
    earlier_default = make_update(
        8, 1, "2019-04-01", "Default", total_rec_prncp=2500.01
    )
    corrected_df = harness.send(
        earlier_default, make_update(9, 1, "2019-04-01", "Current")
    )
    assert sort_rows(corrected_df) == [(1, 8, date(2019, 4, 1), "B", "CA", 7499.99)]


def test_weekly_counts_deduplicate_across_batches(feed):
    harness = feed(schemas.LOAN_UPDATE_SCHEMA, servicing.weekly_status_counts)
    sunday_update = make_update(1, None, "2019-03-10", "Current", out_prncp=0.1)
    harness.send(sunday_update)
    result_df = harness.send(
        sunday_update, make_update(2, 1, "2019-03-04", "Current", out_prncp=0.2)
    )
    assert sort_rows(result_df) == [(date(2019, 3, 4), "Current", 2, 0, 0.3)]


def test_backfill_resumes_after_stop_and_rerun_processes_only_new_files(spark, feed):
    harness = feed(schemas.RAW_LOAN_SCHEMA, None)
    for _ in range(6):
        harness.land(make_loan(), make_loan())
    original_conf = dict(spark.conf.getAll)
    schema = schemas.to_ddl(schemas.RAW_LOAN_SCHEMA)
    counts_at_startup = []

    def create_monitor(raw_df, job_dir):
        job = loans.vintage_monitor(raw_df, job_dir)
        counts_at_startup.append(column(job.read(), "loans", "grade"))
        return job

    assert column(
        backfill(harness.landing, schema, create_monitor, harness.home),
        "loans",
        "grade",
    ) == [12]
    assert counts_at_startup == [[], [1]]
    assert len(list((harness.home / "table").names_descending())) == 4
    assert dict(spark.conf.getAll) == original_conf

    harness.files = -1
    harness.land(make_loan(), make_loan())
    os.utime(f"{harness.landing.path}/0.parquet", (0, 0))
    assert column(
        backfill(harness.landing, schema, create_monitor, harness.home),
        "loans",
        "grade",
    ) == [14]


PARTITIONED_BY = {
    "loans_raw": "grade",
    "loan_updates": "loan_status",
    "loan_csv_records": "file_name",
}


@pytest.fixture(scope="module", params=["many files", "partitioned"])
def laid_out_dir(request, spark, small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("layout")
    (data_dir / "plain").mkdir()
    for name, partition_column in PARTITIONED_BY.items():
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        # Partition directory names do not distinguish empty strings from nulls.
        df = df.filter(f"{partition_column} IS NULL OR {partition_column} != ''")
        pq.write_table(df.toArrow(), data_dir / "plain" / f"{name}.parquet")
        is_partitioned = request.param == "partitioned"
        writer = (
            df.write.partitionBy(partition_column)
            if is_partitioned
            else df.repartition(4).write
        )
        writer.parquet(f"{data_dir}/{name}.parquet")
    for name in schemas.TABLE_SCHEMAS.keys() - PARTITIONED_BY:
        write_table(data_dir / "plain", name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name in queries() if name.startswith("stream_")]
)
def test_stream_matches_batch_result_for_every_file_layout(
    spark, laid_out_dir, monkeypatch, name
):
    monkeypatch.setattr("loanloom.streaming.backfill.MIN_BATCHES", 2)
    statement = getattr(streams, f"{name.upper()}_SQL")
    assert_matches_sql(
        queries()[name](spark, laid_out_dir), f"{laid_out_dir}/plain", statement
    )
