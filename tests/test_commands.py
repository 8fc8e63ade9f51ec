"""Test the CLI commands for queries, merges, streams and refreshes."""

import shutil

import pytest

from loanloom import cli
from loanloom.plans import deliveries, servicing
from loanloom.plans.warehouse import Warehouse
from loanloom.queries import ingest, streams
from loanloom.queries.servicing import INCREMENTAL_VINTAGE_REFRESH_SQL
from loanloom.sources.versioned import VersionedTable
from loanloom.streaming.servicing import ALERT_SCHEMA
from tests.results import assert_matches_sql
from tests.rows import csv_text, make_loan, records, write_table


def test_queries_can_be_listed_shown_and_saved(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert (
        "top_states: The ten states with the most funding." in capsys.readouterr().out
    )
    cli.main(["query", "top_states", small_dir])
    assert "total_funded" in capsys.readouterr().out
    cli.main(["query", "top_states", small_dir, "--output", str(tmp_path / "states")])
    assert spark.read.parquet(str(tmp_path / "states")).count() == 10


def test_merge_delivery_requires_loans_option_only_on_first_run(small_dir, folder):
    source = f"{small_dir}/loan_csv_records.parquet"
    merge_args = ["merge-delivery", source, folder.path, "--name", "a/b"]
    with pytest.raises(SystemExit, match="--loans"):
        cli.main(merge_args)
    cli.main([*merge_args, "--loans", f"{small_dir}/loans_raw.parquet"])
    cli.main(merge_args)
    book = deliveries.book_table(Warehouse(folder).merged / "book")
    assert_matches_sql(book.read(), small_dir, ingest.UPSERT_LOAN_DELIVERY_SQL)


def test_merge_updates_is_idempotent(small_dir, folder):
    merge_args = [
        "merge-updates",
        f"{small_dir}/loan_updates.parquet",
        folder.path,
        "--name",
        "2019",
    ]
    for _ in range(2):
        cli.main([*merge_args, "--loans", f"{small_dir}/loans_raw.parquet"])
    vintages = servicing.vintage_table(Warehouse(folder).merged / "vintages")
    assert_matches_sql(vintages.read(), small_dir, INCREMENTAL_VINTAGE_REFRESH_SQL)


def test_stream_job_processes_landing_folder_backlog(small_dir, folder):
    landing = folder / "landing"
    landing.create()
    shutil.copyfile(f"{small_dir}/loan_updates.parquet", f"{landing.path}/feed.parquet")
    job_args = ["--job", "default_alerts", "--loans", f"{small_dir}/loans_raw.parquet"]
    cli.main(["stream", landing.path, folder.path, *job_args])
    alerts = VersionedTable.at(
        Warehouse(folder).streams / "default_alerts" / "table", ALERT_SCHEMA
    )
    assert_matches_sql(alerts.read(), small_dir, streams.STREAM_DEFAULT_ALERTS_SQL)


def test_strict_refresh_reports_unparseable_values(folder, tmp_path, capsys):
    source = write_table(
        tmp_path, "loan_csv_records", records([csv_text(make_loan(term="a while"))])
    )
    with pytest.raises(SystemExit, match="cannot be read"):
        cli.main(["refresh", str(source), folder.path, "--strict"])
    assert "a while" in capsys.readouterr().out
    assert not Warehouse(folder).clean.exists()
