"""Exact arithmetic on monetary amounts with two decimal places.

Amounts are stored as dollars and summed as integer cents. Integer sums are independent of partition
completion order, are much cheaper than decimal sums, and can hold up to 92 quadrillion dollars.
"""

from collections.abc import Iterable


def cents(amount: str) -> str:
    """Convert dollars to integer cents, or a percentage rate to basis points."""
    return f"CAST(rint(({amount}) * 100) AS BIGINT)"


def exact_cents(amount: str) -> str:
    """Convert a source amount to decimal cents; supports 24 integer digits and 8 decimal places."""
    return f"CAST(CAST({amount} AS DECIMAL(32, 8)) * 100 AS DECIMAL(32, 6))"


def cents_to_dollars(amount_in_cents: str) -> str:
    """Convert cents to dollars, as the nearest double."""
    return f"(({amount_in_cents}) / 100D)"


def net_amount(inflows: Iterable[str], outflow: str) -> str:
    """Return the sum of a row's ``inflows`` minus its ``outflow``, exact to the cent.

    Cents are kept as doubles so that an extreme amount cannot overflow and fail a load.
    """
    inflow_cents = " + ".join(f"rint({amount} * 100)" for amount in inflows)
    return cents_to_dollars(f"0D + {inflow_cents} - rint({outflow} * 100)")


def rounded_ratio(
    numerator: str, denominator: str, decimal_places: int, times: int = 1
) -> str:
    """Compute ``times * numerator / denominator``, rounded half away from zero.

    Operands are integers or decimals. The quotient is truncated after one guard digit and rounded
    as an integer, so ties are decided on the exact value. Returns null if an operand is null or
    the denominator is zero.
    """
    scale_factor = 10 ** (decimal_places + 1)
    scaled = f"({numerator}) * {times * scale_factor}BD"
    divisor = f"nullif({denominator}, 0)"
    return (
        f"(round(({scaled} - {scaled} % {divisor}) / {divisor}, -1) / {scale_factor}D)"
    )


def percent(numerator: str, denominator: str, decimal_places: int) -> str:
    """Return ``numerator`` as a rounded percentage of ``denominator``."""
    return rounded_ratio(numerator, denominator, decimal_places, times=100)


def variance_from_target(actual: str, target: str) -> str:
    """Return ``actual - target``, treating one null operand as zero; null if both are null."""
    return f"coalesce(({actual}) - ({target}), {actual}, -({target}))"
