"""Business rules for loan outcomes, bands and risk scoring.

Every operator that depends on these rules takes a ``rules`` argument. Use
``dataclasses.replace(STANDARD_RULES, ...)`` to define a custom lending policy.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

UNKNOWN = "Unknown"
GRADES = ("A", "B", "C", "D", "E", "F", "G")
SEGMENTS = ("1. Low", "2. Medium", "3. High")
HIGH_RISK = SEGMENTS[-1]

# First and last day of the reporting calendar.
CALENDAR_RANGE = (date(2007, 1, 1), date(2018, 12, 31))


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins. A value equal to an edge belongs to the higher band."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need one more label than edges")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("band edges must rise")


@dataclass(frozen=True)
class Rules:
    """Loan classification and scoring rules.

    A status is defaulted if it contains one of ``default_phrases`` or equals one of
    ``default_statuses``, and closed if it is defaulted or contains one of ``repaid_phrases``.

    ``fico_points`` and ``dti_points`` hold one value per band in ascending order, followed by one
    for missing values. A grade not in ``grade_points`` gets ``other_grade_points``, or its
    alphabetical position if that is None. ``segment_cuts`` are the inclusive upper bounds on
    points for the low and medium risk segments.
    """

    default_phrases: tuple[str, ...] = ("Charged Off",)
    default_statuses: tuple[str, ...] = ("Default",)
    repaid_phrases: tuple[str, ...] = ("Fully Paid",)

    income_bands: Bands = Bands(
        (40_000, 70_000, 100_000), ("1. <40k", "2. 40-70k", "3. 70-100k", "4. 100k+")
    )
    dti_bands: Bands = Bands((10, 20, 30), ("1. <10", "2. 10-20", "3. 20-30", "4. 30+"))
    fico_bands: Bands = Bands(
        (670, 700, 740), ("1. <670", "2. 670-699", "3. 700-739", "4. 740+")
    )

    grade_points: Mapping[str, int] = field(default_factory=dict)
    other_grade_points: int | None = None
    fico_points: tuple[int, ...] = (3, 2, 1, 0, 1)
    dti_points: tuple[int, ...] = (0, 1, 2, 3, 1)
    segment_cuts: tuple[int, int] = (4, 7)

    def __post_init__(self) -> None:
        band_points = (
            (self.fico_bands, self.fico_points),
            (self.dti_bands, self.dti_points),
        )
        if any(len(points) != len(bands.labels) + 1 for bands, points in band_points):
            raise ValueError(
                "points need one value per band and one for a missing number"
            )


STANDARD_RULES = Rules()
