"""Read a CSV delivery as one text row per record, from CSV files or from a table of records.

In multiline mode, Spark's CSV reader assigns each file to a single task. This module instead reads
files line by line, which keeps them splittable, and each task assembles the records in its split.
A first pass finds the records that span split boundaries. Only their lines are shuffled, no data
is copied, and a record may have any number of lines.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.grouping import aggregate
from loanloom.sources import csv_lines
from loanloom.sources.csv_tables import RFC_4180_OPTIONS
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import CSV_RECORD_SCHEMA, DELIVERY_LAYOUT, to_ddl
from loanloom.sources.splits import pin_file_splits

SPLIT_PLAN_SCHEMA = """path string, split_start bigint,
    first_line bigint, head_lines bigint, head_record bigint, tail_start bigint, lines bigint"""


@dataclass(frozen=True)
class Delivery:
    """Raw CSV records (``record_id``, ``file_name``, ``record_text``) and their field names."""

    records: DataFrame
    layout: Sequence[str]


def read_delivery(source: Folder) -> Delivery:
    """Read ``source`` as a table of records if it ends in ``.parquet``, otherwise as CSV files.

    CSV files may have any fields in any order, but must all share the same header. A record's id
    is the line number of its first line, counted across all files in path order.
    """
    spark = source.spark
    if source.path.rstrip("/").endswith(".parquet"):
        return Delivery(
            source.read_spread(to_ddl(CSV_RECORD_SCHEMA), "record_id"), DELIVERY_LAYOUT
        )

    field_names = tuple(spark.read.csv(source.pattern, **RFC_4180_OPTIONS).columns)
    pin_file_splits(spark)
    lines_df = spark.read.text(source.pattern, lineSep="\n").selectExpr(
        "binary(value) AS line",
        "_metadata.file_path AS path",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS split_start",
    )
    # Boundaries and plans fit on the driver: one row per split, like Spark's own task list.
    boundaries = lines_df.select("path", "split_start", "line")
    boundaries = _map_in_arrow(
        boundaries,
        csv_lines.describe_splits,
        csv_lines.SPLIT_BOUNDARIES_SCHEMA,
        len(field_names),
    ).collect()
    plans = pa.Table.from_pylist(
        list(_plan_splits(boundaries, len(field_names))),
        _arrow_schema(SPLIT_PLAN_SCHEMA),
    )
    if (
        len({bytes(split.header) for split in boundaries if split.header is not None})
        > 1
    ):
        raise ValueError(f"the files in {source.path} do not all have the same header")
    return Delivery(
        _assemble_records(lines_df, spark.createDataFrame(plans), len(field_names)),
        field_names,
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _map_in_arrow(df: DataFrame, func, schema: str, width: int) -> DataFrame:
    return df.mapInArrow(
        partial(func, width=width, shape=_arrow_schema(schema)), schema
    )


def _plan_splits(boundaries: Iterable[Mapping], width: int) -> Iterator[dict]:
    """Yield a ``SPLIT_PLAN_SCHEMA`` row per split, marking the lines of cross-split records."""
    next_line = 1
    sorted_splits = sorted(
        boundaries, key=lambda split: (split["path"], split["split_start"])
    )
    for path, splits in groupby(sorted_splits, lambda split: split["path"]):
        plans = []
        spanned_plans = []
        record_start = None
        separator_count = 0
        for split in splits:
            line_count = split["lines"]
            head_end = split["head_end"]
            head_separators = split["head_separators"]
            plan = {
                "path": path,
                "split_start": split["split_start"],
                "first_line": next_line,
            }
            plan |= {
                "head_lines": 0,
                "head_record": 0,
                "tail_start": line_count,
                "lines": line_count,
            }
            plans.append(plan)
            next_line += line_count

            continues_record = record_start is not None and head_separators is not None
            if continues_record and head_end is None:
                spanned_plans = [*spanned_plans, plan]
                separator_count = separator_count + head_separators
                continue
            completes_record = (
                continues_record and separator_count + head_separators == width - 1
            )
            if completes_record:
                first_plan, *middle_plans = spanned_plans
                first_plan["tail_start"] = record_start
                for continuation in (*middle_plans, plan):
                    continuation["head_record"] = (
                        first_plan["first_line"] + record_start
                    )
                    continuation["head_lines"] = (
                        head_end + 1 if continuation is plan else continuation["lines"]
                    )
            spanned_plans, (record_start, separator_count) = [plan], split[
                "after_head" if completes_record else "alone"
            ]
        yield from plans


def _assemble_records(
    lines_df: DataFrame, plans_df: DataFrame, width: int
) -> DataFrame:
    def build_fragments(split_plans_df: DataFrame) -> DataFrame:
        joined_df = lines_df.join(broadcast(split_plans_df), ["path", "split_start"])
        plan_columns = "first_line", "head_lines", "head_record", "tail_start"
        input_df = joined_df.select("line", "file_name", *plan_columns)
        return _map_in_arrow(
            input_df, csv_lines.assemble, csv_lines.FRAGMENT_SCHEMA, width
        )

    complete_df = build_fragments(plans_df).where("part IS NULL")
    fragments_df = build_fragments(
        plans_df.where("head_lines > 0 OR tail_start < lines")
    ).where("part IS NOT NULL")
    text_expr = r"array_join(array_sort(collect_list(struct(part, string(text) AS line))).line, '\n')"
    cross_split_df = aggregate(
        fragments_df,
        ["record_id", "file_name"],
        rf"regexp_replace({text_expr}, '\r\\z', '')",
    )
    return complete_df.selectExpr(
        "record_id", "file_name", "string(text) AS record_text"
    ).union(cross_split_df)
