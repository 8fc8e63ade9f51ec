"""Small test corpora and helpers. All text is synthetic, including the insults."""

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.results import DUCKDB_TYPES, assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éa İ \u212a ẞ",
    "éa İ \u212a ẞ",
    "no\u00a0break\u2028space\x85 and \x1c\x00 controls",
    "\U0001f600 a\u0301 \U0001f600 漢字",
    "line\nline\n\n \nline\r\nline",
    "x" * 30_000,
    " ".join(f"w{n % 7919}" for n in range(30_000)),
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "score",
    "label",
    "group",
    "digest",
    "words",
    "shard",
    "identity",
    "a.b",
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = ("ka", "lo", "mi", "ren", "ta", "vo", "sil", "en", "ur", "pe", "nod")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, null IDs and one ID with two texts."""
    duplicate_row = (first_id - 1, "a row that is there twice")
    shared_id = first_id - 2
    id_cases = [
        (None, "no id"),
        (None, "NO ID"),
        (shared_id, "first text"),
        (shared_id, "second text"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *id_cases,
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, lang]) rows, adding columns with conflicting names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "n_chars": pa.array(
            [row[1] and len(row[1]) or None for row in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        cursor = conn.execute(sql)
        dtypes = [
            (name, DUCKDB_TYPES.get(str(t), str(t).lower()))
            for name, t, *_ in cursor.description
        ]
        assert actual_df.dtypes == dtypes
        assert_same_rows(actual_df, cursor.fetchall())
