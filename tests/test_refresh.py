"""End-to-end tests for the CSV refresh pipeline, restart recovery, dashboard and CLI."""

from pathlib import Path

import pytest

from loanloom import cli
from loanloom.operators.scoring import SCORED_COLUMNS
from loanloom.operators.star import LEAN_COLUMNS
from loanloom.plans import publishing
from loanloom.plans.dashboard import refresh_dashboard
from loanloom.plans.refresh import (
    StageJournal,
    RefreshPipeline,
    RefreshStopped,
    RefreshConfig,
)
from loanloom.plans.warehouse import Warehouse
from loanloom.queries import dashboard, inputs, reports
from loanloom.sources.schemas import CORE_COLUMNS
from tests.results import assert_matches_sql, read_csv_rows, file_states, sort_rows
from tests.rows import csv_text, make_loan

CSV_COLUMNS = ("note", *sorted(CORE_COLUMNS), "id")
LOANS = [
    make_loan(id=1, note='two\nlines, "quoted"'),
    make_loan(id=1, issue_d="Dec-2016"),
    make_loan(grade="G", loan_status="Charged Off", total_rec_prncp=1000.0),
    make_loan(id=4, int_rate="13.5%"),
    make_loan(id=5, grade=None),
]


def write_loans_csv(path: Path, loans: list[dict]) -> str:
    """Write a synthetic source CSV with a custom column order and a footer, and return its path."""
    lines = [
        ",".join(CSV_COLUMNS),
        *(csv_text(row, CSV_COLUMNS) for row in loans),
        "End of listing",
    ]
    path.write_text("\n".join(lines))
    return str(path)


@pytest.fixture
def refresh(spark, tmp_path) -> RefreshPipeline:
    source_path = write_loans_csv(tmp_path / "delivery.csv", LOANS)
    return RefreshPipeline(
        spark, source_path, str(tmp_path / "out"), RefreshConfig(sample_cap=1)
    )


def finished(pipeline: RefreshPipeline) -> dict[str, int]:
    return StageJournal(pipeline.warehouse.root / "_refresh.json").finished


def run_until_stage(
    pipeline: RefreshPipeline, stage: str, resume: bool = True
) -> dict[str, int]:
    with pytest.raises(RefreshStopped):
        pipeline.run(resume, stop_if=lambda name: name == stage)
    return finished(pipeline)


def test_refresh_publishes_outputs_and_cli_rerun_overwrites_them(refresh, capsys):
    refresh.run()
    warehouse = refresh.warehouse
    assert warehouse.serving.fact().columns == list(SCORED_COLUMNS)
    assert warehouse.sample.read().columns == list(LEAN_COLUMNS)
    row_counts = {name: count for name, count, _ in refresh.inventory().collect()}
    tables = (
        "loans_slim",
        "loans_clean",
        "fact_scored",
        "fact_sample",
        "budget_monthly",
    )
    assert [row_counts[name] for name in tables] == [4, 3, 3, 2, 1]
    profit_rows = read_csv_rows(warehouse.reports / "profit_by_grade")
    assert [(row["grade"], row["roi_pct"]) for row in profit_rows] == [
        ("B", "15.0"),
        ("G", "-75.0"),
    ]
    assert (
        read_csv_rows(warehouse.checks / "control_totals")[0]["total_funded"]
        == "30000.0"
    )

    cli.main(
        [
            "refresh",
            write_loans_csv(Path(refresh.source.path), LOANS[:1]),
            warehouse.root.path,
        ]
    )
    cli.main(["check", warehouse.root.path])
    assert "roi_pct" in capsys.readouterr().out
    row_counts = {name: count for name, count, _ in refresh.inventory().collect()}
    assert [row_counts[name] for name in tables] == [1, 1, 1, 1, 0]
    assert all(
        len(read_csv_rows(warehouse.reports / name)) == 1 for name in publishing.REPORTS
    )


def test_inspect_command_accounts_for_every_record(refresh):
    warehouse = refresh.warehouse
    cli.main(["inspect", refresh.source.path, warehouse.root.path])
    (summary,) = read_csv_rows(warehouse.checks / "delivered_files")
    assert list(summary.values()) == ["delivery.csv", "7", "3", "1", "1", "1", "1"]
    assert warehouse.quarantine.read().count() == 4
    column_profiles = read_csv_rows(warehouse.checks / "delivered_columns")
    assert tuple(row["column_name"] for row in column_profiles) == CSV_COLUMNS


def test_resume_after_export_failure_skips_completed_stages(
    spark, refresh, monkeypatch
):
    warehouse = refresh.warehouse

    def raise_write_error(*_):
        raise OSError("the sample cannot be written")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publishing, "yearly_sample", raise_write_error)
        refresh.run()
    assert not warehouse.serving.release.tables
    completed_dirs = [warehouse.extract, warehouse.clean, warehouse.star.release.root]
    files_before = list(map(file_states, completed_dirs))

    refresh.run(resume=True)
    assert list(map(file_states, completed_dirs)) == files_before
    assert finished(refresh) == {
        "extract": 1,
        "clean": 1,
        "star": 1,
        "export": 2,
        "analysis": 2,
    }
    assert warehouse.serving.fact().count() == 3

    files_before = file_states(warehouse.root)
    published_rows = sort_rows(refresh.report("vintage_report"))
    new_pipeline = RefreshPipeline(
        spark, refresh.source.path, warehouse.root.path, refresh.settings
    )
    new_pipeline.run(resume=True)
    assert file_states(warehouse.root) == files_before
    assert sort_rows(new_pipeline.report("vintage_report")) == published_rows


def test_stages_are_invalidated_by_incomplete_output_or_changed_input(refresh):
    assert run_until_stage(refresh, "clean") == {"extract": 1}
    assert run_until_stage(refresh, "clean") == {"extract": 1}
    (Path(refresh.warehouse.extract.path) / "_SUCCESS").unlink()
    assert run_until_stage(refresh, "clean") == {"extract": 3}
    write_loans_csv(Path(refresh.source.path), LOANS[:2])
    assert run_until_stage(refresh, "clean") == {"extract": 4}
    assert run_until_stage(refresh, "extract", resume=False) == {}


def test_truncated_journal_is_treated_as_empty(folder):
    (folder / "journal").write_text('{"run": 1, "finished": {"extr')
    assert StageJournal(folder / "journal").finished == {}


def test_stored_datasets_match_sql_on_raw_loans(spark, folder, mixed_dir):
    warehouse = Warehouse(folder)
    (warehouse.dashboard / "top_states").write(spark.range(99))
    publishing.publish_scored_star(inputs.loans_with_ids(spark, mixed_dir), warehouse)
    inventory = refresh_dashboard(warehouse).collect()
    assert len(inventory) == 16
    statements = vars(reports) | vars(dashboard)
    for name, _, _ in inventory:
        stored_df = (warehouse.dashboard / name).read()
        assert_matches_sql(stored_df, mixed_dir, statements[f"{name.upper()}_SQL"])


def test_modified_file_with_same_size_is_reextracted(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pipeline = RefreshPipeline(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for run_number, grade in enumerate("AG", 1):
        write_loans_csv(tmp_path / "in" / "june.csv", [make_loan(grade=grade)])
        assert run_until_stage(pipeline, "clean") == {"extract": run_number}
        assert pipeline.warehouse.clean.read().first().grade == grade


def test_high_precision_decimals_and_large_amounts_are_reported_exactly(refresh):
    large_amt = "1" + "0" * 19
    loans = [
        make_loan(int_rate="10.125"),
        make_loan(grade="C", loan_status="Current", funded_amnt=large_amt),
    ]
    loans.append(
        make_loan(
            grade="D", funded_amnt="1", total_rec_prncp="1.00005", total_rec_int="0.004"
        )
    )
    loans.append(
        make_loan(
            grade="E", funded_amnt=large_amt, total_rec_prncp="0", total_rec_int="0"
        )
    )
    write_loans_csv(Path(refresh.source.path), loans)
    refresh.run()
    report_df = refresh.report("profit_by_grade")
    assert sort_rows(
        report_df.select("grade", "avg_int_rate", "net_profit_musd", "roi_pct")
    ) == [
        ("B", 10.13, 0.0, 15.0),
        ("D", 10.0, 0.0, 0.41),
        ("E", 10.0, -1e13, -100.0),
    ]


def test_dashboard_command_uses_refresh_calendar(refresh):
    warehouse = refresh.warehouse
    source_path = write_loans_csv(
        Path(refresh.source.path), [make_loan(id=1, issue_d="Jan-2018")]
    )
    cli.main(
        ["refresh", source_path, warehouse.root.path, "--calendar", "2018", "2019"]
    )
    new_loans = [
        make_loan(id=n, grade=grade, issue_d="Jan-2019")
        for n, grade in ((2, "B"), (3, "C"))
    ]
    cli.main(
        [
            "load",
            write_loans_csv(Path(source_path), new_loans),
            warehouse.root.path,
            "--growth",
            "1.5",
        ]
    )
    slicer_args = ["--years", "2019", "--grades", "B", "--budget-years", "2019"]
    cli.main(["dashboard", warehouse.root.path, *slicer_args])
    assert sort_rows((warehouse.dashboard / "funding_by_year").read()) == [
        (2019, 1, 10000, 10000, 0)
    ]
    assert (warehouse.dashboard / "budget_variance").read().first()[:4] == (
        2019,
        10000,
        15000,
        -5000,
    )
