"""Risk scoring and segmentation for loans and the fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.operators.joins import LookupTable
from loanloom.operators.star import BORROWER, GRADE, LEAN_COLUMNS, Dimension, star_join
from loanloom.rules import STANDARD_RULES, Rules

SCORED_COLUMNS = (*LEAN_COLUMNS, "risk_points", "risk_segment")


def with_risk_score(loans: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add ``risk_points`` and ``risk_segment``.

    Apply ``fill_unknown`` first, or a missing value would be scored as the top band.
    """
    points = risk.risk_points("grade", "fico_band", "dti_band", rules)
    return loans.selectExpr("*", f"{points} AS risk_points").selectExpr(
        "*", f"{risk.risk_segment('risk_points', rules)} AS risk_segment"
    )


def scored_fact(
    lean: DataFrame,
    dimensions: Mapping[Dimension, LookupTable],
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Score the lean fact table in one pass with two lookups, replacing any existing score."""
    lookups = {dimension: dimensions[dimension] for dimension in (GRADE, BORROWER)}
    enriched = star_join(lean.selectExpr(*LEAN_COLUMNS), lookups)
    return with_risk_score(enriched, rules).selectExpr(*SCORED_COLUMNS)
