"""Single-pass data profiling using sketches whose size does not grow with the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.text import literal
from loanloom.grouping import aggregate

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

SPREAD_MEASURES = ("annual_inc", "dti", "funded_amnt", "fico_mid")
PERCENTILES = (10, 25, 50, 75, 90, 99)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact null count and approximate distinct count of every column."""
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    hash_exprs = (
        f"if({column} IS NULL, NULL, xxhash64({column}))" for column in quoted_cols
    )
    hashes = df.selectExpr(*(f"{expr} AS h{i}" for i, expr in enumerate(hash_exprs)))
    profile_structs = ", ".join(
        f"""struct(
            {literal(name)} AS column_name,
            count(*) AS row_count,
            count(*) - count(h{i}) AS null_count,
            hll_sketch_estimate(hll_sketch_agg(h{i}, {SKETCH_BITS})) AS approx_distinct)"""
        for i, name in enumerate(df.columns)
    )
    return hashes.selectExpr(f"array({profile_structs}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def approx_quantiles(
    loans: DataFrame,
    group_by: str = "grade",
    measures: Sequence[str] = SPREAD_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles and the exact non-null count of each measure per group."""
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    quantile_structs = ", ".join(
        f"""struct(
            {literal(name)} AS measure,
            count({name}) AS n,
            percentile_approx({name}, array({fractions}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name in measures
    )
    groups = aggregate(loans, [group_by], f"array({quantile_structs}) AS spreads")
    estimates = groups.selectExpr(group_by, "inline(spreads)").selectExpr(
        "*", "posexplode(estimates) AS (position, estimate)"
    )
    pct_expr = f"array({', '.join(map(str, percentiles))})[position] AS pct"
    return estimates.selectExpr(group_by, "measure", pct_expr, "n", "estimate")
