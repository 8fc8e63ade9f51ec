"""Named portfolio measures that can be evaluated for any grouping and filter.

Measures are computed from a *loan book*: any DataFrame of loan attributes and the additive
``BASE_METRICS``. A book may be at loan grain or pre-aggregated to far fewer rows; every measure and
report gives the same result on both. This lets many reports share one scan and ensures that no
ratio is computed as an average of ratios.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.functions.money import cents, cents_to_dollars, exact_cents
from loanloom.functions.outcomes import RECEIPT_COLUMNS
from loanloom.functions.text import case_when, literal
from loanloom.grouping import aggregate
from loanloom.operators.cleaning import fill_unknown, parse_loans
from loanloom.operators.scoring import with_risk_score
from loanloom.operators.star import with_gross_loss
from loanloom.rules import HIGH_RISK, STANDARD_RULES, Rules
from loanloom.sources.scratch import checkpoint_dataframe

Filters = Mapping[str, Collection]

# Additive per-loan metrics. Rate times funding would overflow a bigint, so it is a double.
BASE_METRICS = {
    "loan_count": "1",
    "closed_count": "is_closed",
    "default_count": "is_default",
    "high_risk_count": f"int(risk_segment = {literal(HIGH_RISK)})",
    "requested_cents": cents("loan_amnt"),
    "funded_cents": cents("funded_amnt"),
    "closed_funded_cents": f"if(is_closed = 1, {cents('funded_amnt')}, NULL)",
    "interest_cents": cents("total_rec_int"),
    "profit_cents": cents("net_profit"),
    "loss_cents": cents("gross_loss"),
    "rated_count": "int(int_rate IS NOT NULL)",
    "rate_bps": cents("int_rate"),
    "closed_rated_count": "is_closed * int(int_rate IS NOT NULL)",
    "closed_rate_bps": f"if(is_closed = 1, {cents('int_rate')}, NULL)",
    "rate_bps_times_funded_cents": "rint(int_rate * 100) * rint(funded_amnt * 100)",
}

# Base metrics for the published reports. Amounts parsed from CSV text may have any magnitude and
# more than two decimal places. Decimal sums are several times slower.
_EXACT_PROFIT = (
    f"{' + '.join(map(exact_cents, RECEIPT_COLUMNS))} - {exact_cents('funded_amnt')}"
)
EXACT_BASE_METRICS = {
    name: expr for name, expr in BASE_METRICS.items() if name.endswith("_count")
} | {
    "funded_cents": exact_cents("funded_amnt"),
    "closed_funded_cents": f"if(is_closed = 1, {exact_cents('funded_amnt')}, NULL)",
    "profit_cents": f"if(is_closed = 1, {_EXACT_PROFIT}, NULL)",
    "rate_bps": exact_cents("int_rate"),
    "closed_rate_bps": f"if(is_closed = 1, {exact_cents('int_rate')}, NULL)",
}

# With no matching rows, counts are 0 and sums null. Ratios are fractions, null on division by zero.
MEASURES = {
    "loans": "coalesce(sum(loan_count), 0)",
    "total_funded": cents_to_dollars("sum(funded_cents)"),
    "interest_income": cents_to_dollars("sum(interest_cents)"),
    "avg_loan_amount": cents_to_dollars(
        "try_divide(sum(requested_cents), sum(loan_count))"
    ),
    "closed_loans": "coalesce(sum(closed_count), 0)",
    "defaulted_loans": "coalesce(sum(default_count), 0)",
    "default_rate": "try_divide(sum(default_count), sum(closed_count))",
    "net_profit": cents_to_dollars("sum(profit_cents)"),
    "closed_funded": cents_to_dollars("sum(closed_funded_cents)"),
    "roi": "try_divide(sum(profit_cents), sum(closed_funded_cents))",
    "avg_interest_rate": "try_divide(sum(rate_bps_times_funded_cents), sum(funded_cents)) / 10000",
    "high_risk_share": "try_divide(sum(high_risk_count), sum(loan_count))",
    "gross_loss": cents_to_dollars("sum(loss_cents)"),
    "loss_rate": "try_divide(sum(loss_cents), sum(closed_funded_cents))",
}


def compute_base_metrics(
    scored_loans: DataFrame, metrics: Mapping[str, str] = BASE_METRICS
) -> DataFrame:
    """Build a loan book by adding ``metrics`` to loans with an outcome, loss and risk segment."""
    return scored_loans.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in metrics.items())
    )


def build_loan_book(raw: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Build a loan book with one row per loan directly from raw rows, without a shuffle."""
    return compute_base_metrics(
        with_risk_score(with_gross_loss(fill_unknown(parse_loans(raw, rules))), rules)
    )


def roll_up(
    book: DataFrame, group_by: Sequence[str], metrics: Collection[str] = BASE_METRICS
) -> DataFrame:
    """Aggregate a loan book to one row per combination of the ``group_by`` attributes."""
    return aggregate(book, group_by, *(f"sum({name}) AS {name}" for name in metrics))


def apply_filters(book: DataFrame, filters: Filters | None) -> DataFrame:
    """Keep rows that match a selected value in every filter; a value of None matches null."""
    for attribute, values in (filters or {}).items():
        is_selected = col(attribute).isin(
            [value for value in values if value is not None]
        )
        book = book.filter(
            is_selected | col(attribute).isNull() if None in values else is_selected
        )
    return book


def evaluate_measures(
    book: DataFrame,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    filters: Filters | None = None,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Compute the named ``measures`` per group, applying all ``filters`` not listed in ``ignore``.

    ``high_risk_share`` counts high-risk loans across all segments: grouping or filtering by
    ``risk_segment`` changes only its denominator.
    """
    measure_exprs = {name: MEASURES[name] for name in measures}
    active_filters = {
        name: values for name, values in (filters or {}).items() if name not in ignore
    }
    segment_filter = (
        {"risk_segment": active_filters.pop("risk_segment")}
        if "risk_segment" in active_filters
        else {}
    )
    book = apply_filters(book, active_filters)

    if "high_risk_share" in measure_exprs and (
        segment_filter or "risk_segment" in group_by
    ):
        partition_cols = [name for name in group_by if name != "risk_segment"]
        window = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        book = roll_up(book, [*partition_cols, "risk_segment"]).selectExpr(
            "*", f"sum(high_risk_count) OVER ({window}) AS high_risk_peers"
        )
        measure_exprs["high_risk_share"] = (
            "try_divide(max(high_risk_peers), sum(loan_count))"
        )

    agg_exprs = (f"{expr} AS {name}" for name, expr in measure_exprs.items())
    return aggregate(apply_filters(book, segment_filter), group_by, *agg_exprs)


@dataclass(frozen=True)
class Visual:
    """A dashboard chart or card, with its optional grouping column and the filters it ignores."""

    name: str
    by: str | None = None
    ignore: tuple[str, ...] = ()


def evaluate_visuals(
    book: DataFrame,
    measures: Sequence[str],
    visuals: Sequence[Visual],
    filters: Filters,
) -> DataFrame:
    """Compute ``measures`` for every visual on a page under shared filters, in a single scan."""
    ignored_names = {name for visual in visuals for name in visual.ignore}
    common_filters = {
        name: values for name, values in filters.items() if name not in ignored_names
    }
    optional_filters = {
        name: values for name, values in filters.items() if name in ignored_names
    }
    grain = {
        "risk_segment",
        *optional_filters,
        *(visual.by for visual in visuals if visual.by),
    }
    page_book = checkpoint_dataframe(
        roll_up(apply_filters(book, common_filters), sorted(grain))
    )

    def evaluate_visual(visual: Visual) -> DataFrame:
        label = f"string({visual.by})" if visual.by else "'All'"
        visual_book = page_book.selectExpr("*", f"{literal(visual.name)} AS visual")
        group_by = ["visual", visual.by] if visual.by else ["visual"]
        result = evaluate_measures(
            visual_book, measures, group_by, optional_filters, visual.ignore
        )
        return result.selectExpr("visual", f"{label} AS label", *measures)

    return reduce(DataFrame.union, map(evaluate_visual, visuals))


def build_slicer_cube(
    book: DataFrame, measures: Collection[str] = MEASURES
) -> DataFrame:
    """Cube ``measures`` over the year and grade slicers; ``grain`` identifies the grouping set."""
    grains = ("year_grade", "year", "grade", "all")
    grain = case_when(
        (f"grouping_id() = {i}", literal(name)) for i, name in enumerate(grains)
    )
    agg_exprs = [
        f"{grain} AS grain",
        *(f"{MEASURES[name]} AS {name}" for name in measures),
    ]
    slicers = ("issue_year", "grade")
    cube = roll_up(book, slicers).cube(*slicers).agg(*map(F.expr, agg_exprs))
    return cube.selectExpr("grain", *slicers, *measures)
