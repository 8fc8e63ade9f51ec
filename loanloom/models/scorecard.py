"""Refit the risk scorecard's band edges, points and segment cutoffs on closed loans.

Loans are scanned once and aggregated by grade and fine-grained FICO and DTI bins; everything else is
fitted on those counts. Points for each grade are stored in a lookup table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate
from math import inf, log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import risk
from loanloom.functions.text import case_when, literal
from loanloom.grouping import aggregate
from loanloom.models.defaults import DEFAULT_REG_PARAM
from loanloom.models.features import build_woe_table, with_woe
from loanloom.operators.joins import LookupTable
from loanloom.operators.measures import evaluate_measures
from loanloom.rules import STANDARD_RULES, UNKNOWN, Bands, Rules
from loanloom.sources.scratch import checkpoint_dataframe

# Score increase that corresponds to doubling the odds of default (PDO).
POINTS_TO_DOUBLE_ODDS = 4

# Minimum share of loans per band and per segment.
MIN_BAND_SHARE = 0.05
MIN_SEGMENT_SHARE = 0.10

CHARACTERISTICS = ("grade", "fico_band", "dti_band")
COUNT_AGGREGATES = ("sum(loans) AS loans", "sum(defaults) AS defaults")

# Maps each value to its (closed loan count, default count).
Histogram = Mapping[object, tuple[int, int]]


@dataclass(frozen=True)
class Scorecard:
    """Scoring rules and an optional lookup table of ``grade_points`` overrides by ``grade``."""

    rules: Rules
    grades: LookupTable | None = None

    def score(
        self,
        df: DataFrame,
        fico_col: str = "fico_mid",
        dti_col: str = "dti",
        spread_by: str = "id",
    ) -> DataFrame:
        """Add this scorecard's bands, their points, ``risk_points`` and ``risk_segment`` to ``df``."""
        rules = self.rules
        grade_points_expr = risk.grade_points("grade", self.rules)
        if self.grades:
            df = self.grades.join_to(df, ["grade"], spread_by, "left")
            grade_points_expr = f"coalesce(grade_points, {grade_points_expr})"
        for name, expr in {
            "fico_band": risk.assign_band(fico_col, rules.fico_bands),
            "dti_band": risk.assign_band(dti_col, rules.dti_bands),
            "grade_points": grade_points_expr,
            "fico_points": risk.band_points(
                "fico_band", rules.fico_bands, rules.fico_points
            ),
            "dti_points": risk.band_points(
                "dti_band", rules.dti_bands, rules.dti_points
            ),
            "risk_points": "grade_points + fico_points + dti_points",
            "risk_segment": risk.risk_segment("risk_points", rules),
        }.items():
            df = df.withColumn(name, F.expr(expr))
        return df


def count_outcomes(loans: DataFrame) -> DataFrame:
    """Count closed loans and defaults by grade, 5-point FICO bin and 1-point DTI bin."""

    def bucketize(column: str, low: int, high: int, width: int) -> str:
        bin_start = f"int(least(greatest({column}, {low}), {high}) / {width}) * {width}"
        return f"if({column} IS NULL, NULL, {bin_start})"

    group_keys = [
        "grade",
        f"{bucketize('fico_mid', 300, 850, 5)} AS fico",
        f"{bucketize('dti', 0, 60, 1)} AS dti",
    ]
    count_exprs = ("count(*) AS loans", "sum(is_default) AS defaults")
    return checkpoint_dataframe(
        aggregate(loans.filter("is_closed = 1"), group_keys, *count_exprs)
    )


def find_optimal_edges(histogram: Histogram, bands: int, min_share: float) -> list:
    """Find up to ``bands - 1`` edges that best separate defaults; each edge starts a new band.

    Maximizes the binomial likelihood exactly, with at least ``min_share`` of loans in each band.
    """
    values = sorted(value for value in histogram if value is not None)
    cum_loans = [0, *accumulate(histogram[value][0] for value in values)]
    cum_defaults = [0, *accumulate(histogram[value][1] for value in values)]

    def log_likelihood(start: int, end: int) -> float:
        loan_count = cum_loans[end] - cum_loans[start]
        default_count = cum_defaults[end] - cum_defaults[start]
        if loan_count < min_share * cum_loans[-1]:
            return -inf
        return sum(
            count * log(count / loan_count)
            for count in (default_count, loan_count - default_count)
            if count
        )

    @cache
    def find_best_split(start: int, remaining_bands: int) -> tuple[float, tuple]:
        candidates = [(log_likelihood(start, len(values)), ())]
        for edge_index in range(start + 1, len(values)) if remaining_bands > 1 else ():
            tail_score, tail_edges = find_best_split(edge_index, remaining_bands - 1)
            candidates.append(
                (
                    log_likelihood(start, edge_index) + tail_score,
                    (values[edge_index], *tail_edges),
                )
            )
        return max(candidates, key=lambda candidate: candidate[0])

    return list(find_best_split(0, bands)[1])


def _collect_histogram(counts: DataFrame, column: str) -> Histogram:
    totals = aggregate(counts, [f"{column} AS value"], *COUNT_AGGREGATES)
    return {row.value: (row.loans, row.defaults) for row in totals.collect()}


def _build_bands(edges: Sequence[int]) -> Bands:
    inner_labels = (f"{low}-{high}" for low, high in zip(edges, edges[1:]))
    labels = [f"<{edges[0]}", *inner_labels, f"{edges[-1]}+"] if edges else ["any"]
    return Bands(
        tuple(edges), tuple(f"{i}. {label}" for i, label in enumerate(labels, 1))
    )


def _fit_joint_weights(banded_counts: DataFrame, woe_table: LookupTable) -> list[float]:
    """Fit a logistic regression on the WoE columns and return one coefficient per characteristic."""
    woe_cols = [f"w_{name}" for name in CHARACTERISTICS]
    grouped_df = aggregate(
        with_woe(banded_counts, woe_table, CHARACTERISTICS, "grade"),
        woe_cols,
        *COUNT_AGGREGATES,
    )
    grouped_df = checkpoint_dataframe(
        grouped_df.selectExpr("*", "defaults / loans AS label")
    )
    assembler = VectorAssembler(inputCols=woe_cols, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="loans", regParam=DEFAULT_REG_PARAM, tol=1e-3
    )
    return (
        regression.fit(assembler.transform(grouped_df)).coefficients.toArray().tolist()
    )


def fit_scorecard(
    counts: DataFrame, base_rules: Rules = STANDARD_RULES, bands: int = 4
) -> Scorecard:
    """Fit a scorecard on ``count_outcomes`` output, keeping ``base_rules`` if a class is missing."""
    fico_histogram = _collect_histogram(counts, "fico")
    dti_histogram = _collect_histogram(counts, "dti")
    loan_count, default_count = (
        sum(totals[i] for totals in fico_histogram.values()) for i in (0, 1)
    )
    if not 0 < default_count < loan_count:
        return Scorecard(base_rules)
    default_rate = default_count / loan_count

    fico_bands = _build_bands(find_optimal_edges(fico_histogram, bands, MIN_BAND_SHARE))
    dti_bands = _build_bands(find_optimal_edges(dti_histogram, bands, MIN_BAND_SHARE))
    banded_counts = counts.selectExpr(
        "*",
        f"{risk.assign_band('fico', fico_bands)} AS fico_band",
        f"{risk.assign_band('dti', dti_bands)} AS dti_band",
    )
    woe_table = build_woe_table(banded_counts, CHARACTERISTICS, default_rate)
    scale_factor = case_when(
        (f"category = {literal(name)}", f"{coef * POINTS_TO_DOUBLE_ODDS / log(2)!r}D")
        for name, coef in zip(
            CHARACTERISTICS, _fit_joint_weights(banded_counts, woe_table)
        )
    )
    # Offset points so the lowest-risk value scores 0; unseen values are treated as average risk.
    raw_points = woe_table.rows.selectExpr(
        "category", "value", f"weight * {scale_factor} AS points"
    )
    min_points = dict(
        aggregate(raw_points, ["category"], "least(min(points), 0)").collect()
    )
    points_by_band = {
        (c, value): points
        for c, value, points in raw_points.filter("category != 'grade'").collect()
    }

    def get_band_points(name: str, band_spec: Bands) -> tuple[int, ...]:
        labels = (*band_spec.labels, UNKNOWN)
        return tuple(
            round(points_by_band.get((name, label), 0) - min_points[name])
            for label in labels
        )

    grade_points_df = raw_points.filter("category = 'grade'").selectExpr(
        "value AS grade",
        f"int(rint(points - ({min_points['grade']!r}D))) AS grade_points",
    )
    rules = replace(
        base_rules,
        fico_bands=fico_bands,
        dti_bands=dti_bands,
        grade_points={},
        other_grade_points=round(-min_points["grade"]),
        fico_points=get_band_points("fico_band", fico_bands),
        dti_points=get_band_points("dti_band", dti_bands),
    )
    scorecard = Scorecard(rules, replace(woe_table, rows=grade_points_df))
    score_histogram = _collect_histogram(
        scorecard.score(counts, "fico", spread_by="fico"), "risk_points"
    )
    cutoffs = [
        edge - 1 for edge in find_optimal_edges(score_histogram, 3, MIN_SEGMENT_SHARE)
    ]
    return replace(
        scorecard,
        rules=replace(
            rules,
            segment_cuts=(*cutoffs, max(score_histogram), max(score_histogram))[:2],
        ),
    )


def describe_scorecard(counts: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Summarize the scorecard's points for each grade, band and segment.

    Each row includes its closed loan count and observed default rate.
    """
    unpivoted_df = scorecard.score(counts, "fico", spread_by="fico").selectExpr(
        "loans",
        "defaults",
        """stack(4,
            1, 'grade', grade, grade_points,
            2, 'fico', fico_band, fico_points,
            3, 'dti', dti_band, dti_points,
            4, 'segment', risk_segment, risk_points
        ) AS (section, characteristic, band, points)""",
    )
    return aggregate(
        unpivoted_df,
        ["section", "characteristic", "band"],
        "min(points) AS min_points",
        "max(points) AS max_points",
        "sum(loans) AS closed_loans",
        "sum(defaults) AS defaults",
        "sum(defaults) / sum(loans) AS default_rate",
    ).orderBy("section", "band")


def compute_swap_set(book: DataFrame, challenger: Scorecard) -> DataFrame:
    """Compute loan performance by current and ``challenger`` segment, including unchanged loans.

    ``book`` has one row per loan, scored with the current rules.
    """
    rescored_df = challenger.score(
        book.withColumnRenamed("risk_segment", "old_segment")
    )
    rescored_df = rescored_df.withColumnRenamed("risk_segment", "new_segment")
    rescored_df = rescored_df.withColumnRenamed("old_segment", "risk_segment")
    measures = ["closed_loans", "default_rate", "net_profit", "roi"]
    return evaluate_measures(rescored_df, measures, ["risk_segment", "new_segment"])
