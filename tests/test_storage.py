"""Tests for shared storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loanloom.concurrency import run_concurrently
from loanloom.sources import scratch, sorted_tables, versioned
from loanloom.sources.csv_tables import write_csv
from loanloom.sources.folders import Folder
from loanloom.sources.versioned import VersionedTable
from tests.results import (
    column,
    read_csv_rows,
    file_states,
    sort_rows,
    get_physical_plan,
)


@pytest.fixture
def table(folder) -> VersionedTable:
    return VersionedTable.at(folder / "odd [name]", "id bigint, note string")


def make_notes_df(spark, note: str, *range_args: int):
    return spark.range(*range_args, numPartitions=1).selectExpr(
        "id", f"'{note}' AS note"
    )


def test_upsert_replaces_rows_by_key_without_rewriting_existing_files(spark, table):
    assert (table.version(), sort_rows(table.read())) == (-1, [])
    table.replace(make_notes_df(spark, "first", 3))
    snapshot_df = table.read()
    files_before = file_states(table.folder)
    table.upsert(make_notes_df(spark, "second", 1, 4))
    table.upsert(make_notes_df(spark, "third", 2, 3))
    assert sort_rows(table.read()) == [
        (0, "first"),
        (1, "second"),
        (2, "third"),
        (3, "second"),
    ]
    assert sort_rows(table.changes_since(1)) == [(2, "third", 2)]
    assert sort_rows(snapshot_df) == [(0, "first"), (1, "first"), (2, "first")]
    assert files_before.items() <= file_states(table.folder).items()


def test_changes_are_compacted_at_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table.upsert(make_notes_df(spark, "first", 2))
    table.upsert(make_notes_df(spark, "second", 1, 3))
    assert all(".snapshot." in path for path in table.read().inputFiles())
    assert sort_rows(table.read()) == [(0, "first"), (1, "second"), (2, "second")]
    assert table.version() == 1


def test_bucketed_snapshot_uses_bucketed_scan(spark, folder):
    table = VersionedTable.at(folder / "two words", "id bigint, note string")
    tables_before = spark.catalog.listTables()
    table.replace(make_notes_df(spark, "first", 100), buckets=3)
    table.upsert(make_notes_df(spark, "second", 1, 2))
    table.upsert(make_notes_df(spark, "third", 1, 3))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookup_df = table.look_up(spark.range(-1, 2).distinct(), ["note"])
        for df in (lookup_df, table.read()):
            assert "SelectedBucketsCount: 3 out of 3" in get_physical_plan(df)
        assert column(lookup_df.select("id", "stored.note"), "note") == [
            None,
            "first",
            "third",
        ]
        assert table.read().count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.catalog.listTables() == tables_before


def test_failed_commit_leaves_table_unchanged(spark, table):
    table.replace(make_notes_df(spark, "first", 1))
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "id", "if(id = 3, raise_error('lost'), 'half') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert (table.version(), sort_rows(table.read())) == (0, [(0, "first")])
    table.upsert(make_notes_df(spark, "retried", 1, 2))
    assert sort_rows(table.read()) == [(0, "first"), (1, "retried")]


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_use_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    first_path, second_path = (
        scratch.new_scratch_folder(cluster_session, "job").path for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/") and first_path != second_path


def test_checkpoint_root_falls_back_to_local_dir_only_in_local_mode():
    assert Path(scratch.get_checkpoint_root(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_fake_session("yarn", {}))


def test_staging_scope_deletes_only_its_own_staged_data(spark):
    outer_dir = scratch.staged(spark.range(1), "earlier")
    with scratch.staging_scope():
        result_dir = scratch.new_scratch_folder(spark, "result")
        (inner_dir,) = run_concurrently(
            spark, lambda: scratch.staged(spark.range(1), "inner")
        )
        result_dir.write(inner_dir.read())
    assert [folder.exists() for folder in (outer_dir, result_dir, inner_dir)] == [
        True,
        True,
        False,
    ]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_materialize_result_deletes_checkpoints_and_keeps_result(spark):
    def list_checkpoints() -> set[Path]:
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    checkpoints_before = list_checkpoints()
    result_df = scratch.materialize_result(
        lambda: scratch.checkpoint_dataframe(spark.range(3)), "result"
    )
    assert result_df.count() == 3 and list_checkpoints() == checkpoints_before


def test_failed_write_preserves_existing_table(spark, folder):
    table_dir = folder / "table"
    table_dir.write(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table_dir.write(
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
        )
    assert column(table_dir.read(), "id") == [0, 1]
    assert column(
        table_dir.write(table_dir.read().selectExpr("id + 5 AS id")), "id"
    ) == [5, 6]


def test_overwrite_backs_up_replaced_files(spark, folder):
    report_dir = folder / "report"
    (report_dir / "notes.txt").write_text("put here by hand")
    write_csv(spark.range(1), report_dir)
    assert (
        read_csv_rows(report_dir) == [{"id": "0"}]
        and not (report_dir / "notes.txt").exists()
    )
    (backup_path,) = Path(folder.path).glob("_replaced/report-*/old/notes.txt")
    assert backup_path.read_text() == "put here by hand"


def test_sorted_table_lookup_prunes_files_by_key(spark, folder, monkeypatch):
    monkeypatch.setattr(sorted_tables, "ROWS_PER_FILE", 10)
    df = spark.range(100).repartition(3)
    table = sorted_tables.SortedTable(folder, df.schema, "id")
    table.write(df)
    pruned_df = table.read_around(spark.sql("SELECT explode(array(-4L, 50, 59)) AS id"))
    assert column(pruned_df, "id") == [*range(10), *range(50, 60)]
    assert len(pruned_df.inputFiles()) == 2
    assert table.read_around(spark.range(0)).inputFiles() == []


def test_overwrite_rolls_back_when_rename_fails(spark, folder, monkeypatch):
    table_dir = folder / "table"
    original_move_to = Folder.move_to
    table_dir.write(spark.range(3))

    def fail_move_of_new_dir(source: Folder, target: Folder) -> None:
        if source.path.endswith("/new"):
            raise OSError("rename refused")
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_move_of_new_dir)
    with pytest.raises(OSError, match="rename refused"):
        table_dir.write(spark.range(5))
    assert table_dir.read().count() == 3
