"""Read corpus tables from a data directory and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.texts import limit_arrow_batch_size
from loanloom.sources.tables import table_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document texts with their ``doc_id``, ``lang``, ``source`` and ``n_chars``.

    Also applies ``limit_arrow_batch_size`` to the session.
    """
    limit_arrow_batch_size(spark)
    return table_folder(spark, data_dir, "documents").read_spread(None, "doc_id")


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for labeled documents; ``label_col`` is ``quality`` or ``toxic``."""
    return (
        table_folder(spark, data_dir, "labels")
        .read()
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read web pages with their ``page_id`` and ``url``."""
    return table_folder(spark, data_dir, "pages").read()


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat messages with their ``conv_id``, ``turn``, ``role`` and ``text``."""
    return table_folder(spark, data_dir, "conversations").read()


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
