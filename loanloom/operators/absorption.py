"""Default probability by open status, modeling monthly status transitions as a Markov chain.

The sparse transition matrix is squared repeatedly, so each join doubles the number of months
covered. Even a status with a one-in-a-billion exit probability converges in about 40 iterations.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions import outcomes
from loanloom.grouping import aggregate
from loanloom.rules import STANDARD_RULES, Rules
from loanloom.sources.scratch import stored, materialize_result

HORIZON_MONTHS = 12

# Convergence threshold for the probability mass left in statuses that can still reach default.
TOLERANCE = 1e-13


def default_chances(moves: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute 12-month and lifetime default probabilities for each open status with transitions.

    Closed statuses are absorbing, as are open statuses with no observed outgoing transitions.
    """

    def compute_probabilities() -> DataFrame:
        monthly_transitions = moves.filter(
            f"NOT {outcomes.is_closed_status('from_status', rules)}"
        ).selectExpr(
            "from_status AS source",
            "to_status AS target",
            f"{outcomes.is_default_status('to_status', rules)} AS defaults",
            "moves / sum(moves) OVER (PARTITION BY from_status) AS chance",
            "moves",
        )
        powers = list(
            _iter_transition_powers(stored(monthly_transitions, "transitions"))
        )
        horizon_transitions = reduce(
            _then,
            (power for bit, power in enumerate(powers) if HORIZON_MONTHS >> bit & 1),
        )
        parts = (
            powers[0].selectExpr("source", "moves", "0D AS soon", "0D AS ever"),
            horizon_transitions.filter("defaults").selectExpr(
                "source", "0", "chance", "0"
            ),
            powers[-1].filter("defaults").selectExpr("source", "0", "0", "chance"),
        )
        return aggregate(
            reduce(DataFrame.union, parts),
            ["source AS loan_status"],
            "sum(moves) AS moves",
            "least(sum(soon), 1) AS default_12m",
            "least(greatest(sum(ever), sum(soon)), 1) AS default_ever",
        )

    return materialize_result(compute_probabilities, "default-chances")


def _iter_transition_powers(matrix: DataFrame) -> Iterator[DataFrame]:
    """Yield transition matrices for 1, 2, 4, ... months until they cover the horizon and converge."""
    months, default_entries = 1, None
    yield matrix
    while True:
        matrix = stored(_then(matrix, matrix), "transitions")
        months = 2 * months
        prev_entries = default_entries
        yield matrix
        default_entries, residual = matrix.selectExpr(
            "count_if(defaults)", "max(undecided)"
        ).first()
        if (
            2 * months > HORIZON_MONTHS
            and default_entries == prev_entries
            and (residual or 0) <= TOLERANCE
        ):
            return


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    """Multiply transition matrix ``first`` by ``second``, merging absorbing states into a null target.

    ``undecided`` is the probability mass in intermediate statuses that can lead to default.
    Probabilities are renormalized per source; otherwise rounding errors would double at each squaring.
    """
    next_transitions = second.selectExpr(
        "source AS target",
        "struct(target, defaults, chance) AS next",
        "max(defaults) OVER (PARTITION BY source) AS may_default",
    )
    product_df = aggregate(
        first.join(next_transitions, "target", "left"),
        [
            "source",
            "next.target AS target",
            "coalesce(next.defaults, defaults) AS defaults",
        ],
        "sum(chance * coalesce(next.chance, 1)) AS total",
        "sum(if(may_default, chance * next.chance, 0)) AS undecided",
    )
    probability_expr = "total / sum(total) OVER (PARTITION BY source) AS chance"
    return product_df.filter("total > 0").selectExpr(
        "source", "target", "defaults", probability_expr, "undecided"
    )
