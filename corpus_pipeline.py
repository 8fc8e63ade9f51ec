"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
classifiers are trained on the labelled documents in ``sf_dir``, so a document's prediction does not
depend on the rest of ``docs``. Filter stages return rows of ``docs`` unchanged, including any extra
columns. Null texts are treated as empty, rows with a null or duplicate ``doc_id`` are processed
like any other, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import tables
from loanloom.llm.exact_dedup import drop_copies
from loanloom.llm.jaccard_join import drop_near_copies
from loanloom.llm.queries import (
    PREDICTION_THRESHOLD,
    build_packing_plan,
    train_quality_classifier,
    train_toxicity_classifier,
)
from loanloom.sources.scratch import materialize_result


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Keeps all rows if there are no labels."""
    return docs.filter(
        train_quality_classifier(spark, sf_dir).score() >= PREDICTION_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keeps all rows if there are no labels."""
    return docs.filter(
        train_toxicity_classifier(spark, sf_dir).score() < PREDICTION_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts."""
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ``ids`` and position in a 4,096-token sequence."""
    return build_packing_plan(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage's is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return tables.read_documents(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
