"""Tests for reading and writing CSV. All malformed input is synthetic."""

import csv
import gzip
import re
from random import Random

import pytest

from loanloom.functions.csv_fields import parse_field, extract_leading_fields
from loanloom.operators import delivery
from loanloom.sources import deliveries
from loanloom.sources.csv_tables import infer_types, read_csv, write_csv, write_report
from loanloom.sources.schemas import CORE_COLUMNS, DELIVERY_LAYOUT
from tests.awkward import TEXT_VALUES
from tests.results import column, read_csv_rows, sort_rows, get_physical_plan
from tests.rows import csv_text, make_df, make_loan, make_csv_records_df

MALFORMED_CSV = 'id,rate,note\n1,1.5,"a,b"\n2,2.5\n3,3.5,x,extra\n4,4.5,"two\nlines"\n'


def random_string(rng: Random, alphabet: str = 'ab ,,""\n\r\\é\U0001f600') -> str:
    return "".join(rng.choices(alphabet, k=rng.choice([0, 0, 1, 2, 5])))


def test_parsed_fields_match_written_values(spark):
    rng = Random(11)
    rows = [[random_string(rng) for _ in range(4)] for _ in range(2000)]
    rows.append(['x",' * 30_000, "", "y" * 100_000, '""'])
    quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    texts = [
        csv_text(dict(enumerate(r)), range(4), quoting=rng.choice(quoting))
        for r in rows
    ]
    parse_expr = parse_field("field", "string")
    parsed_df = make_csv_records_df(spark, texts).selectExpr(
        "record_id",
        f"transform({extract_leading_fields('record_text', 4, 4)}, field -> {parse_expr}) AS fields",
        f"{extract_leading_fields('record_text', 3, 2)} || {extract_leading_fields('record_text', 5, 2)} AS other",
    )
    assert column(parsed_df, "fields", "record_id") == [
        [field or None for field in r] for r in rows
    ]
    assert not any(column(parsed_df, "other", "record_id"))


def test_rejected_records_report_first_failed_check(spark):
    valid_record = csv_text(make_loan(id=1, emp_title="@"))
    texts = [
        valid_record,
        ",".join(DELIVERY_LAYOUT),
        "",
        valid_record + ",",
        valid_record.replace("@", '5" nail'),
        valid_record.replace("@", '"unclosed'),
        csv_text(make_loan(grade=None, dti="high", int_rate="13.5%")),
        csv_text(make_loan(issue_d=None, grade="")),
    ]
    rejected_df = delivery.get_rejected_records(
        make_csv_records_df(spark, [*texts, csv_text(make_loan(id="id"))])
    )
    assert sort_rows(rejected_df.select("record_id", "reason", "field_name")) == [
        (2, "header", None),
        *((record_id, "field_count", None) for record_id in (3, 4, 5, 6)),
        (7, "bad_number", "int_rate"),
        (8, "missing_required", "grade"),
    ]
    assert column(rejected_df, "record_text", "record_id") == texts[1:]


def test_layout_requires_core_columns_but_not_id(spark):
    records_df = make_csv_records_df(
        spark, [",".join(CORE_COLUMNS), csv_text(make_loan(), CORE_COLUMNS)]
    )
    valid_df = delivery.get_valid_records(records_df, CORE_COLUMNS)
    assert sort_rows(valid_df) == [
        (2, None, *(make_loan()[name] for name in CORE_COLUMNS))
    ]
    with pytest.raises(ValueError, match="lacks loan_amnt"):
        delivery.get_valid_records(records_df, CORE_COLUMNS[1:])


def test_round_trip_preserves_strings_and_numbers(spark, folder):
    rng = Random(5)
    texts = [*TEXT_VALUES, "\r\n", "a\r", "\t", "\x00", "﻿x", "x" * 50_000]
    texts += [random_string(rng) for _ in range(1000)]
    schema = {"head": "string", "id": "bigint", "amount": "double", "tail": "string"}
    rows = [
        (text, n, [None, 1e7 + 0.01, -0.25][n % 3], text)
        for n, text in enumerate(texts)
    ]
    write_csv(spark.range(3), folder / "out")
    write_csv(
        make_df(spark, (dict(zip(schema, row)) for row in rows), schema), folder / "out"
    )
    expected = [
        (head or None, n, amount, tail or None) for head, n, amount, tail in rows
    ]
    assert sort_rows(read_csv(folder / "out", schema)) == sort_rows(expected)


def test_infers_schema_applies_overrides_and_skips_malformed_rows(folder, tmp_path):
    (tmp_path / "dirty.csv").write_text(MALFORMED_CSV)
    assert infer_types(folder) == {"id": "int", "rate": "double", "note": "string"}
    df = read_csv(folder, overrides={"rate": "string"}, skip_malformed=True)
    assert sort_rows(df) == [(1, "1.5", "a,b"), (4, "4.5", "two\nlines")]
    assert df.count() == 2
    assert column(df.select("id"), "id") == [1, 4]


@pytest.mark.parametrize("row", ["2,words,x", "2,2.5"])
def test_strict_read_fails_on_malformed_unused_column(folder, tmp_path, row):
    (tmp_path / "dirty.csv").write_text(f"id,rate,note\n1,1.5,x\n{row}\n")
    df = read_csv(folder, {"id": "int", "rate": "double", "note": "string"})
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        df.groupBy("id").count().collect()


def test_reports_are_written_in_order(spark, folder):
    report_df = spark.range(50, numPartitions=5).selectExpr("pmod(id * 7, 50) AS place")
    write_report(report_df, folder / "report", ["place"])
    assert [int(row["place"]) for row in read_csv_rows(folder / "report")] == list(
        range(50)
    )


@pytest.fixture
def tiny_splits(configure):
    """Reduce the partition size so that records cross file split boundaries."""
    configure("spark.sql.files.maxPartitionBytes", 300)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
def test_records_are_reassembled_across_file_splits(
    folder, tmp_path, tiny_splits, line_end
):
    rng = Random(2)
    files = [
        [
            "a,b,c",
            *(
                csv_text({n: random_string(rng) for n in "abc"}, "abc")
                for _ in range(size)
            ),
        ]
        for size in (600, 50)
    ]
    (tmp_path / "first.csv").write_bytes((line_end.join(files[0]) + line_end).encode())
    (tmp_path / "second.csv.gz").write_bytes(
        gzip.compress(line_end.join(files[1]).encode())
    )
    result = deliveries.read_delivery(folder)
    assert result.layout == ("a", "b", "c")
    assert column(result.records, "record_text", "record_id") == files[0] + files[1]


@pytest.mark.parametrize("split_bytes", [7, 30, 1000])
def test_unbalanced_quote_does_not_affect_other_records(
    folder, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    texts = ["a,b,c", '1,"never closed,x', "2,fine,x", '3,"\nstarts on a new line",x']
    texts += ['4,5" nail,x', "", "5,fine,x", '6,"a,b\n\nc",x', '7,x,"cut off']
    (tmp_path / "broken.csv").write_text("\n".join(texts))
    assert (
        column(deliveries.read_delivery(folder).records, "record_text", "record_id")
        == texts
    )


def test_rejects_files_with_mismatched_headers(folder, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="same header"):
        deliveries.read_delivery(folder)


@pytest.mark.parametrize("split_bytes", [20_000, 2**27])
def test_row_embedded_in_long_quoted_field_is_not_parsed_as_loan(
    folder, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = ["text"] * 15_000 + [csv_text(make_loan(id=777))] + ['a "quote"'] * 4_999
    texts = [
        csv_text(make_loan(id=n, description="\n".join(lines) * (n == 2)))
        for n in (1, 2, 3)
    ]
    (tmp_path / "long.csv").write_text("\n".join([",".join(DELIVERY_LAYOUT), *texts]))
    records_df = deliveries.read_delivery(folder).records
    assert sort_rows(
        delivery.get_valid_records(records_df).select("record_id", "id")
    ) == [
        (2, 1),
        (3, 2),
        (20_003, 3),
    ]
    assert column(records_df, "record_text", "record_id")[1:] == texts


def test_only_lines_of_records_that_cross_splits_are_shuffled(
    folder, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", 10)
    (tmp_path / "split.csv").write_text('a,b\n1,"first line\nsecond line"\n2,single\n')
    plan = get_physical_plan(deliveries.read_delivery(folder).records)
    _, shuffle_input_plan = re.split(r"\bExchange ", plan)
    assert "Filter isnotnull(part" in shuffle_input_plan
