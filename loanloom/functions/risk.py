"""Borrower bands and the points-based risk score."""

from collections.abc import Sequence

from loanloom.functions.text import case_when, literal
from loanloom.rules import SEGMENTS, STANDARD_RULES, UNKNOWN, Bands, Rules


def fico_midpoint(low: str = "fico_range_low", high: str = "fico_range_high") -> str:
    """Return the midpoint of a FICO score range, or null if either bound is null."""
    return f"(({low} + {high}) / 2)"


def assign_band(value: str, bands: Bands, missing: str = UNKNOWN) -> str:
    """Return the label of the band containing ``value``, or ``missing`` if it is null."""
    band_branches = [
        (f"{value} < {edge}D", literal(label))
        for edge, label in zip(bands.edges, bands.labels)
    ]
    return case_when(
        [(f"{value} IS NULL", literal(missing)), *band_branches],
        literal(bands.labels[-1]),
    )


def band_points(label: str, bands: Bands, points: Sequence[int]) -> str:
    """Map a band label to its points; unrecognized labels score the same as a missing value."""
    branches = (
        (f"{label} = {literal(name)}", value)
        for name, value in zip(bands.labels, points)
    )
    return case_when(branches, points[-1])


def grade_points(grade: str, rules: Rules = STANDARD_RULES) -> str:
    """Map a grade to its points: 1 for A through 7 for G, unless overridden by ``rules``."""
    branches = (
        (f"{grade} = {literal(name)}", value)
        for name, value in rules.grade_points.items()
    )
    if rules.other_grade_points is None:
        return case_when(branches, f"(ascii({grade}) - ascii('A') + 1)")
    return case_when(branches, rules.other_grade_points)


def risk_points(
    grade: str, fico_band: str, dti_band: str, rules: Rules = STANDARD_RULES
) -> str:
    """Sum the points for grade, FICO band and debt-to-income band; higher means riskier."""
    components = (
        grade_points(grade, rules),
        band_points(fico_band, rules.fico_bands, rules.fico_points),
        band_points(dti_band, rules.dti_bands, rules.dti_points),
    )
    return f"({' + '.join(components)})"


def risk_segment(points: str, rules: Rules = STANDARD_RULES) -> str:
    """Map risk points to the low, medium or high risk segment."""
    branches = (
        (f"{points} <= {cutoff}", literal(name))
        for cutoff, name in zip(rules.segment_cuts, SEGMENTS)
    )
    return case_when(branches, literal(SEGMENTS[-1]))
