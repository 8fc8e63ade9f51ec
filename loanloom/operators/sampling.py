"""Reproducible stratified sampling with an exact number of loans per issue year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.money import cents, cents_to_dollars
from loanloom.grouping import aggregate

YEARLY_CAP = 35_000
SEED = 2007

# Each hash tier is about a fifth as wide as all lower tiers combined.
TIERS_PER_DOUBLING = 4


def yearly_sample(
    loans: DataFrame,
    cap: int = YEARLY_CAP,
    seed: int = SEED,
    unique_key: str = "loan_id",
) -> DataFrame:
    """Sample up to ``cap`` loans per issue year, adding ``draw_no`` and the total ``year_loans``.

    Each loan's key is hashed with the seed, and the lowest hashes in each year are selected.
    Loans with a null issue date form their own stratum. For the same seed, a smaller sample is a
    prefix of a larger one.

    To avoid sorting a whole year, a first pass counts hashes in tiers of geometrically increasing
    width to determine exactly how many tiers each year needs to reach the cap. Only the loans in
    those tiers, at most about 1.2 times the cap, are shuffled.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({seed}L, {unique_key}), 1)"
    hashed = loans.selectExpr(
        "*",
        "coalesce(year(issue_date), 0) AS _year",
        f"{hash_expr} AS _ticket",
        f"int({TIERS_PER_DOUBLING} * log2({hash_expr} + 1D)) AS _tier",
    )
    tiers = aggregate(hashed, ["_year", "_tier"], "count(*) AS size").selectExpr(
        "_year",
        "_tier",
        "sum(size) OVER (PARTITION BY _year ORDER BY _tier) - size AS _below",
        "sum(size) OVER (PARTITION BY _year) AS year_loans",
    )
    # Safe to broadcast: each year has at most 253 tiers, regardless of the number of loans.
    candidates = hashed.join(
        broadcast(tiers.filter(f"_below < {cap}")), ["_year", "_tier"]
    )
    rank_in_tier = (
        f"row_number() OVER (PARTITION BY _year, _tier ORDER BY _ticket, {unique_key})"
    )
    ranked = candidates.selectExpr(
        "* EXCEPT (_year, _ticket, _tier, _below)",
        f"int(_below) + {rank_in_tier} AS draw_no",
    )
    return ranked.filter(f"draw_no <= {cap}")


def estimate_totals(sample: DataFrame) -> DataFrame:
    """Estimate each year's total funding and defaults by applying sampling weights to a sample."""
    weight = "(max(year_loans) / count(*))"
    funded = cents_to_dollars(f"coalesce(sum({cents('funded_amnt')}), 0)")
    return aggregate(
        sample,
        ["year(issue_date) AS issue_year"],
        "max(year_loans) AS loans",
        "count(*) AS sampled",
        f"{funded} * {weight} AS est_funded",
        f"sum(is_default) * {weight} AS est_defaults",
    )
