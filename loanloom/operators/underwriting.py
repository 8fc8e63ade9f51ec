"""Underwriting analytics: default risk, pricing and risk concentration.

Loans are aggregated by category first, so window functions only run over aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.money import cents, cents_to_dollars
from loanloom.grouping import aggregate
from loanloom.operators.measures import roll_up

PROFILE_COLUMNS = ("grade", "income_band", "dti_band", "fico_band")
OUTCOME_METRICS = ("closed_count", "default_count")


def _aggregate_closed_loans(
    metrics_df: DataFrame, group_by: Sequence[str], *extra_metrics: str
) -> DataFrame:
    return roll_up(
        metrics_df.filter("closed_count > 0"),
        group_by,
        (*OUTCOME_METRICS, *extra_metrics),
    )


def rank_borrower_profiles(metrics_df: DataFrame, min_closed: int = 30) -> DataFrame:
    """Rank borrower profiles by default rate and compute their lift over the grade's overall rate.

    Profiles with fewer than ``min_closed`` closed loans are included with a null rank.
    """
    grade_window = "OVER (PARTITION BY grade)"
    profiles = _aggregate_closed_loans(metrics_df, PROFILE_COLUMNS).selectExpr(
        *PROFILE_COLUMNS,
        "closed_count AS closed_loans",
        "default_count AS defaults",
        "default_count / closed_count AS default_rate",
        f"sum(default_count) {grade_window} / sum(closed_count) {grade_window} AS grade_rate",
    )
    eligible = f"closed_loans >= {min_closed}"
    return profiles.selectExpr(
        "* EXCEPT (grade_rate)",
        "try_divide(default_rate, grade_rate) AS lift",
        f"if({eligible}, rank() OVER (ORDER BY {eligible} DESC, default_rate DESC), NULL) AS risk_rank",
    )


def backtest_cutoffs(metrics_df: DataFrame) -> DataFrame:
    """Compute the performance of closed loans at or below each risk score cutoff."""
    amounts = ("profit_cents", "closed_funded_cents")
    cumulative = _aggregate_closed_loans(
        metrics_df, ["risk_points AS cutoff"], *amounts
    ).selectExpr(
        "cutoff",
        "sum(closed_count) OVER () AS all_closed",
        *(
            f"sum({name}) OVER (ORDER BY cutoff) AS {name}"
            for name in OUTCOME_METRICS + amounts
        ),
    )
    return cumulative.selectExpr(
        "cutoff",
        "closed_count AS kept_loans",
        "closed_count / all_closed AS kept_share",
        "default_count / closed_count AS default_rate",
        f"{cents_to_dollars('profit_cents')} AS net_profit",
        "try_divide(profit_cents, closed_funded_cents) AS roi",
    )


def risk_score_discrimination(
    metrics_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the risk score's exact AUC and KS for defaulted versus repaid loans in each group.

    Both are derived from counts per score, avoiding pairwise loan comparisons. They are null
    unless the group has both outcomes.
    """
    partition_by = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    score_counts = _aggregate_closed_loans(
        metrics_df, [*group_by, "risk_points"]
    ).selectExpr("*", "closed_count - default_count AS repaid_count")

    def share_expr(numerator: str, count_col: str) -> str:
        return f"try_divide({numerator}, sum({count_col}) OVER ({partition_by}))"

    def cumulative_share_expr(count_col: str) -> str:
        return share_expr(
            f"sum({count_col}) OVER ({partition_by} ORDER BY risk_points)", count_col
        )

    shares = score_counts.selectExpr(
        "*",
        f"{share_expr('default_count', 'default_count')} AS defaulted_here",
        f"{share_expr('repaid_count', 'repaid_count')} AS repaid_here",
        f"{cumulative_share_expr('default_count')} AS defaulted_so_far",
        f"{cumulative_share_expr('repaid_count')} AS repaid_so_far",
    )
    return aggregate(
        shares,
        group_by,
        "coalesce(sum(closed_count), 0) AS closed_loans",
        "coalesce(sum(default_count), 0) AS defaults",
        "sum(defaulted_here * (repaid_so_far - repaid_here / 2)) AS auc",
        "max(abs(defaulted_so_far - repaid_so_far)) AS ks",
    )


def points_drift(metrics_df: DataFrame) -> DataFrame:
    """Measure year-over-year drift in the risk score distribution.

    ``psi`` is the population stability index; values above 0.1 usually warrant investigation.
    A score present in only one of the two years gets a pseudocount of 0.5 in the other.
    """
    dated = metrics_df.filter("issue_year IS NOT NULL")
    stacked = roll_up(dated, ["issue_year", "risk_points"], ["loan_count"]).selectExpr(
        "risk_points",
        """stack(2, issue_year, loan_count, 0L, issue_year + 1, 0L, loan_count)
            AS (issue_year, now, before)""",
    )
    score_counts = roll_up(stacked, ["issue_year", "risk_points"], ["now", "before"])
    shares = score_counts.selectExpr(
        "*",
        *(
            f"try_divide(greatest({c}, 0.5D), sum({c}) OVER (PARTITION BY issue_year)) AS share_{c}"
            for c in ("now", "before")
        ),
    )
    return aggregate(
        shares,
        ["issue_year"],
        "sum(now) AS loans",
        "try_divide(sum(now * risk_points), sum(now)) AS mean_points",
        "sum((share_now - share_before) * ln(share_now / share_before)) AS psi",
    ).filter("loans > 0")


def mix_adjusted_vintages(metrics_df: DataFrame) -> DataFrame:
    """Compare each vintage's actual defaults with those expected from its grade and term mix."""
    peer_window = "OVER (PARTITION BY grade, term_months)"
    dated = metrics_df.filter("issue_year IS NOT NULL")
    cohorts = _aggregate_closed_loans(
        dated, ["issue_year", "grade", "term_months"]
    ).selectExpr(
        "*",
        f"sum(default_count) {peer_window} / sum(closed_count) {peer_window} AS peer_rate",
    )
    by_year = aggregate(
        cohorts,
        ["issue_year"],
        "sum(closed_count) AS closed_loans",
        "sum(default_count) AS defaults",
        "sum(closed_count * peer_rate) AS expected_defaults",
    )
    return by_year.selectExpr(
        "*", "try_divide(defaults, expected_defaults) AS actual_to_expected"
    )


def break_even_rates(loans: DataFrame) -> DataFrame:
    """Compute the break-even interest rate for each grade and term from loan-level metrics.

    Assumes that interest income is proportional to the rate and that losses stay constant.
    """
    priced_loans = loans.filter("net_profit IS NOT NULL AND int_rate IS NOT NULL")
    avg_rate = "try_divide(sum(rate_bps_times_funded_cents), sum(funded_cents)) / 100"
    break_even_ratio = (
        "try_divide(sum(interest_cents) - sum(profit_cents), sum(interest_cents))"
    )
    return aggregate(
        priced_loans,
        ["grade", "term_months"],
        "count(*) AS closed_loans",
        f"{avg_rate} AS avg_int_rate",
        "try_divide(sum(profit_cents), sum(funded_cents)) AS roi",
        f"{avg_rate} * {break_even_ratio} AS break_even_rate",
    )


def expected_loss(loans: DataFrame) -> DataFrame:
    """Compute the expected loss on each grade's open loans from loan-level metrics.

    Expected loss is the product of outstanding principal, the grade's historical default rate and
    its loss given default (the share of unpaid principal not recovered after those defaults).
    """
    non_null_filter = "FILTER (WHERE loss_cents IS NOT NULL AND recoveries IS NOT NULL)"
    net_loss = f"sum(loss_cents - {cents('recoveries')})"
    by_grade = aggregate(
        loans,
        ["grade"],
        "count_if(is_closed = 0) AS open_loans",
        cents_to_dollars(f"sum({cents('out_prncp')}) FILTER (WHERE is_closed = 0)")
        + " AS exposure",
        "try_divide(sum(is_default), sum(is_closed)) AS default_rate",
        f"try_divide({net_loss}, sum(loss_cents) {non_null_filter}) AS severity",
    )
    return by_grade.filter("open_loans > 0").selectExpr(
        "*", "exposure * default_rate * severity AS expected_loss"
    )


def funding_concentration(
    loans: DataFrame, dimensions: Sequence[str] = ("state", "purpose")
) -> DataFrame:
    """Compute the top member's funding share and the Herfindahl index per year and dimension.

    ``loans`` holds loan-level metrics; loans without funding or an issue month are excluded.
    """
    funded_loans = loans.filter("funded_amnt > 0 AND issue_year IS NOT NULL")
    unpivoted = funded_loans.unpivot(
        ["issue_year", "funded_cents"], list(dimensions), "dimension", "member"
    )
    return aggregate(
        roll_up(unpivoted, ["issue_year", "dimension", "member"], ["funded_cents"]),
        ["issue_year", "dimension"],
        "count(*) AS members",
        "min_by(member, struct(-funded_cents, member)) AS top_member",
        "try_divide(max(funded_cents), sum(funded_cents)) AS top_share",
        "try_divide(sum(power(funded_cents, 2)), power(sum(funded_cents), 2)) AS hhi",
    )
