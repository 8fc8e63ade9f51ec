"""Write yearly samples of the lean fact table without building the full table first."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.functions.parsing import month_start
from loanloom.operators.cleaning import (
    filter_required_fields,
    select_core_columns,
    with_derived,
)
from loanloom.operators.numbering import with_sequential_ids
from loanloom.operators.sampling import SEED, yearly_sample
from loanloom.operators.star import LEAN_COLUMNS, with_gross_loss
from loanloom.plans.modelling import join_dimension_keys, store_dimensions
from loanloom.plans.warehouse import StoredStar, Warehouse
from loanloom.rules import STANDARD_RULES, Rules
from loanloom.sources.releases import Release
from loanloom.sources.scratch import stored


def write_samples(
    raw_df: DataFrame,
    warehouse: Warehouse,
    caps: Sequence[int],
    seed: int = SEED,
    rules: Rules = STANDARD_RULES,
) -> dict[int, DataFrame]:
    """Write the dimensions and one sample per cap; return the samples, including ``draw_no``.

    Sampled loans get the same ``loan_id`` and dimension keys as in the full fact table. The input
    is scanned four times: once to assign IDs, twice to sample and once to build the dimensions.
    Only sampled loans are shuffled, and every sample is a subset of the one with the largest cap.
    """
    spark = raw_df.sparkSession
    loans_df = select_core_columns(filter_required_fields(raw_df))
    dated_df = with_sequential_ids(loans_df, "loan_id").selectExpr(
        "*", f"{month_start('issue_d')} AS issue_date"
    )
    sampled_loans_df = yearly_sample(dated_df, max(caps), seed, unique_key="id").drop(
        "issue_date"
    )
    with StoredStar(
        Release.latest(warehouse.root / "sample" / "dimensions")
    ).revised() as draft:
        sampled_loans_df, _ = run_concurrently(
            spark,
            partial(stored, sampled_loans_df, "draws"),
            lambda: store_dimensions(with_derived(loans_df, rules), draft),
        )
    sampled_fact_df = with_gross_loss(
        join_dimension_keys(with_derived(sampled_loans_df, rules), draft)
    )

    def write_sample(cap: int) -> DataFrame:
        sample_df = sampled_fact_df.filter(f"draw_no <= {cap}")
        (warehouse.root / "sample" / f"cap_{cap}").write(
            sample_df.selectExpr(*LEAN_COLUMNS)
        )
        return sample_df

    return dict(
        zip(
            caps, run_concurrently(spark, *(partial(write_sample, cap) for cap in caps))
        )
    )
