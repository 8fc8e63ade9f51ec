"""Updates to the published star schema are atomic and rewrite only the affected data."""

import shutil
from datetime import date

import pytest

from loanloom.operators.cleaning import clean_loans
from loanloom.operators.dashboard import overview_kpis
from loanloom.operators.measures import build_loan_book
from loanloom.plans import publishing, star_loads
from loanloom.plans.dashboard import refresh_dashboard
from loanloom.plans.warehouse import FACT_TABLE, Warehouse
from tests.results import file_states, sort_rows
from tests.rows import csv_text, make_loan, make_raw_loans_df, make_csv_records_df

LOANS = [
    make_loan(issue_d="Dec-2013"),
    make_loan(issue_d="Dec-2014", purpose="wedding"),
    make_loan(issue_d="Dec-2015"),
    make_loan(issue_d="Dec-2015", grade="C"),
    make_loan(issue_d="Dec-2016", funded_amnt=4000.0),
    make_loan(issue_d="pending"),
]
INCOMING_LOANS = [
    make_loan(id=2, purpose="superseded"),
    make_loan(id=2, issue_d="Dec-2016", purpose="car"),
    make_loan(id=70, issue_d="soon", purpose="boat"),
    make_loan(purpose="without an id"),
]


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    publishing.publish_scored_star(
        clean_loans(make_raw_loans_df(spark, LOANS)), Warehouse(folder)
    )
    return Warehouse(folder)


def read_published_tables(warehouse: Warehouse) -> dict[str, list]:
    release = warehouse.serving.release
    return {name: sort_rows(release.read(name)) for name in release.tables}


def with_task_failure(transform):
    """Wrap ``transform`` so that the DataFrame it returns fails during task execution."""
    return lambda *args: transform(*args).filter(
        "isnull(raise_error('made-up failure'))"
    )


def test_rescore_is_atomic_and_writes_fact_once(warehouse, monkeypatch):
    before = read_published_tables(warehouse)
    snapshot_df = warehouse.serving.fact()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            publishing, "scored_fact", with_task_failure(publishing.scored_fact)
        )
        publishing.score_serving_fact(warehouse)
    assert read_published_tables(warehouse) == before

    files_before = file_states(warehouse.root)
    scored_df = publishing.score_serving_fact(warehouse)
    assert len(file_states(warehouse.root).keys() - files_before.keys()) == len(
        scored_df.inputFiles()
    )
    assert sort_rows(snapshot_df) == sort_rows(scored_df) == before[FACT_TABLE]


def test_load_is_atomic_and_preserves_keys_and_unaffected_partitions(
    spark, warehouse, monkeypatch
):
    records_df = make_csv_records_df(spark, map(csv_text, INCOMING_LOANS))
    before = read_published_tables(warehouse)
    initial_star = warehouse.serving
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            star_loads, "budget_monthly", with_task_failure(star_loads.budget_monthly)
        )
        star_loads.load_delivery(records_df, warehouse)
    assert read_published_tables(warehouse) == before

    star_loads.load_delivery(records_df, warehouse)
    after = read_published_tables(warehouse)
    updated_star = warehouse.serving
    assert after["dim_purpose"] == [
        (1, "travel"),
        (2, "wedding"),
        (3, "boat"),
        (4, "car"),
    ]
    assert [row[:2] for row in after[FACT_TABLE]] == [
        *(row[:2] for row in before[FACT_TABLE]),
        (70, 7),
    ]
    assert after["budget_monthly"] == [(date(2016, 12, 1), 22000.0)]
    assert (
        updated_star.fact([2013, 2015]).inputFiles()
        == initial_star.fact([2013, 2015]).inputFiles()
    )
    assert [updated_star.fact([year]).count() for year in (2014, 2016, None)] == [
        0,
        2,
        2,
    ]

    star_loads.load_delivery(records_df, warehouse)
    assert read_published_tables(warehouse) == after


def test_conflicting_commit_is_rejected(spark, folder):
    base_star = Warehouse(folder).serving
    with base_star.revised() as draft:
        draft.write("notes", spark.range(1))
    with pytest.raises(OSError, match="cannot move"), base_star.revised() as draft:
        draft.write("notes", spark.range(2))
    assert Warehouse(folder).serving.release.read("notes").count() == 1


def test_slicers_prune_partitions_and_preserve_prior_year_and_full_budget(warehouse):
    for partition_dir in warehouse.serving.release.folders(
        FACT_TABLE, [2013, 2014, None]
    ):
        shutil.rmtree(partition_dir.path)
    refresh_dashboard(
        warehouse, {"issue_year": [2016], "grade": ["B"], "purpose": ["travel"]}
    )
    datasets = {
        name: (warehouse.dashboard / name).read()
        for name in ("funding_by_year", "budget_variance")
    }
    assert sort_rows(datasets["funding_by_year"]) == [(2016, 1, 4000.0, 10000.0, -0.6)]
    assert datasets["budget_variance"].first()[:4] == (2016, 4000.0, 22000.0, -18000.0)


def test_dataset_accepts_slicers_on_any_attribute(spark):
    loan_book = build_loan_book(make_raw_loans_df(spark, LOANS))
    assert (
        overview_kpis(loan_book, {"issue_year": [2015, None], "grade": ["B"]})
        .first()
        .loans
        == 2
    )
