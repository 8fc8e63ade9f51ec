"""Test loan-level cleaning, id assignment and risk scoring."""

import os
from dataclasses import replace
from datetime import date
from random import Random

import pytest

from loanloom.operators.cleaning import clean_loans, parse_loans
from loanloom.operators.joins import LookupTable
from loanloom.operators.measures import build_loan_book
from loanloom.operators.numbering import with_sequential_ids, assign_surrogate_keys
from loanloom.plans.modelling import LoanParseError, store_clean
from loanloom.plans.warehouse import Warehouse
from loanloom.rules import STANDARD_RULES
from loanloom.sources import folders
from tests.results import assert_same_rows, column, sort_rows
from tests.rows import make_df, make_loan, make_raw_loans_df


def test_derives_columns_for_repaid_loan(spark):
    row = build_loan_book(make_raw_loans_df(spark, [make_loan()])).first()
    assert (row.term_months, row.issue_date, row.issue_year) == (
        36,
        date(2015, 12, 1),
        2015,
    )
    assert (row.income_band, row.dti_band, row.fico_band) == (
        "2. 40-70k",
        "2. 10-20",
        "3. 700-739",
    )
    assert (row.fico_mid, row.net_profit, row.gross_loss) == (702, 1500, None)
    assert (row.risk_points, row.risk_segment) == (4, "1. Low")


def test_profit_and_loss_are_exact_and_null_when_undefined(spark):
    partial_payments = {
        "total_rec_prncp": 4000.1,
        "total_rec_int": 1200.2,
        "total_rec_late_fee": 15.3,
    }
    loans = [
        make_loan(loan_status="Charged Off", recoveries=500.0, **partial_payments),
        make_loan(loan_status="Current"),
        make_loan(recoveries=None),
    ]
    book_df = build_loan_book(make_raw_loans_df(spark, loans))
    assert column(book_df, "net_profit") == [-4284.4, None, None]
    assert column(book_df, "gross_loss") == [5999.9, None, None]


def test_null_values_fall_in_top_band_until_filled(spark):
    raw_df = make_raw_loans_df(
        spark, [make_loan(annual_inc=None, dti=None, fico_range_low=None, purpose=None)]
    )
    columns = ("income_band", "dti_band", "fico_band", "purpose")
    assert parse_loans(raw_df).select(*columns).first() == (
        "4. 100k+",
        "4. 30+",
        "4. 740+",
        None,
    )
    filled = build_loan_book(raw_df).select(*columns, "risk_points").first()
    assert filled == ("Unknown", "Unknown", "Unknown", "unknown", 4)


def test_risk_points_and_segments(spark):
    best = make_loan(grade="A", fico_range_low=750.0, fico_range_high=754.0, dti=5.0)
    worst = make_loan(grade="G", fico_range_low=660.0, fico_range_high=664.0, dti=35.0)
    book_df = build_loan_book(
        make_raw_loans_df(spark, [best, *(make_loan(grade=g) for g in "BCEF"), worst])
    )
    assert column(book_df, "risk_points") == [1, 4, 5, 7, 8, 13]
    assert [segment[0] for segment in column(book_df, "risk_segment")] == list("112233")


def test_custom_rules_change_default_flag_and_risk_score(spark):
    rules = replace(
        STANDARD_RULES,
        default_phrases=("Late",),
        grade_points={"B": 9},
        segment_cuts=(10, 11),
    )
    row = build_loan_book(
        make_raw_loans_df(spark, [make_loan(loan_status="Late (31-120 days)")]), rules
    ).first()
    assert (row.is_default, row.risk_points, row.risk_segment) == (1, 11, "2. Medium")


def test_keeps_duplicates_and_drops_incomplete_rows_without_id_gaps(spark):
    rows = [
        make_loan(),
        make_loan(grade=None),
        make_loan(),
        make_loan(loan_amnt=None),
        make_loan(issue_d=None),
        make_loan(),
    ]
    clean_df = clean_loans(make_raw_loans_df(spark, rows))
    assert column(clean_df, "id") == [1, 3, 6]
    assert sorted(column(clean_df, "loan_id")) == [1, 2, 3]


def test_sequential_ids_are_contiguous_across_files_and_splits(
    spark, folder, configure
):
    keys_df = spark.range(40_000, numPartitions=7).selectExpr(
        "id * id AS key", "id % 3 AS part"
    )
    keys_df.write.option("parquet.block.size", 2000).partitionBy("part").parquet(
        f"{folder.path}/keys"
    )
    configure("spark.sql.files.maxPartitionBytes", 6000)
    source_df = (folder / "keys").read().filter("key % 4 = 0")
    numbered_df = with_sequential_ids(source_df, "n", after=10)
    assert source_df.rdd.getNumPartitions() > len(source_df.inputFiles()) == 21
    assert set(numbered_df.inputFiles()) == set(source_df.inputFiles())
    all_rows = sort_rows(numbered_df)
    assert sorted(n for _, _, n in all_rows) == list(range(11, 20_011))
    assert sort_rows(numbered_df.filter("part = 1")) == [
        row for row in all_rows if row[1] == 1
    ]


def test_sequential_ids_support_non_file_sources(spark):
    numbered_df = with_sequential_ids(
        spark.range(5000, numPartitions=3).selectExpr("'same' AS value"), "n"
    )
    assert numbered_df.columns == ["value", "n"]
    assert column(numbered_df, "n", "n") == list(range(1, 5001))


@pytest.mark.parametrize(
    "small_table_bytes", [2**30, 0], ids=["one task", "many files"]
)
def test_surrogate_keys_follow_code_point_order(spark, monkeypatch, small_table_bytes):
    monkeypatch.setattr(folders, "SMALL_TABLE_BYTES", small_table_bytes)
    rng = Random(3)
    names = {"".join(rng.choices("aB é～\U0001f600", k=5)) for _ in range(2000)} | {""}
    members_df = make_df(spark, ({"name": name} for name in names), {"name": "string"})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed_rows = sort_rows(
            assign_surrogate_keys(
                LookupTable.of(members_df, "members"), "key", ["name"], after=10
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert keyed_rows == list(enumerate(sorted(names), 11))


def test_overwrites_table_and_export_under_relative_path(spark, tmp_path):
    warehouse = Warehouse(folders.Folder(spark, os.path.relpath(tmp_path)))
    store_clean(make_raw_loans_df(spark, [make_loan()] * 5), warehouse)
    store_clean(
        make_raw_loans_df(spark, [make_loan(), make_loan(term=None)]),
        warehouse,
        strict=True,
    )
    assert warehouse.clean.read().count() == 2
    assert_same_rows(spark.table("loans_clean"), warehouse.clean.read())


def test_strict_mode_publishes_nothing_on_parse_errors(spark, folder):
    raw_df = make_raw_loans_df(
        spark,
        [
            make_loan(),
            make_loan(term="n/a", issue_d="2015/12"),
            make_loan(term="", grade=None),
        ],
    )
    with pytest.raises(LoanParseError) as exc_info:
        store_clean(raw_df, Warehouse(folder), strict=True)
    assert sort_rows(exc_info.value.failures) == [
        (2, "issue_d", "2015/12"),
        (2, "term", "n/a"),
    ]
    assert not Warehouse(folder).clean.exists()
