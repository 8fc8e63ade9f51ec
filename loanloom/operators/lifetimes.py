"""Loan lifetime analytics: default timing and annualized returns.

Each analysis takes typed loans that still include ``last_pymnt_d`` and first aggregates them to one
row per group and age in months. Later steps scale with the number of months, not of loans.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from loanloom.functions.money import cents
from loanloom.functions.parsing import month_start, months_since
from loanloom.grouping import aggregate

# Enough iterations to narrow any initial interval to double precision.
BISECTION_STEPS = 64


def with_age(loans: DataFrame) -> DataFrame:
    """Drop undated loans and add ``age``, the months from issue to last payment (0 if none)."""
    dated = loans.filter("issue_date IS NOT NULL")
    with_last_paid = dated.selectExpr(
        "*", f"{month_start('last_pymnt_d')} AS last_paid"
    )
    return with_last_paid.selectExpr(
        "*", f"greatest({months_since('issue_date', 'last_paid')}, 0) AS age"
    )


def cohort_curves(loans: DataFrame, horizon: int = 60) -> DataFrame:
    """Compute cumulative default rates by issue year and age in months.

    Defaults after ``horizon`` are counted in the final month.
    """
    by_age = aggregate(
        with_age(loans),
        ["issue_year", f"least(age, {horizon}) AS age"],
        "count(*) AS loans",
        "sum(is_default) AS defaults",
    )
    cohorts = aggregate(
        by_age,
        ["issue_year"],
        "sum(loans) AS loans",
        "map_from_entries(collect_list(struct(age, defaults))) AS defaults_by_age",
    )
    cohort_months = cohorts.selectExpr(
        "*", f"explode(sequence(0, {horizon})) AS age_months"
    )
    defaults = "coalesce(defaults_by_age[age_months], 0)"
    cumulative_window = "OVER (PARTITION BY issue_year ORDER BY age_months)"
    curves = cohort_months.selectExpr(
        "issue_year",
        "age_months",
        "loans",
        f"{defaults} AS defaults",
        f"sum({defaults}) {cumulative_window} AS cumulative_defaults",
    )
    return curves.selectExpr("*", "cumulative_defaults / loans AS cumulative_rate")


def survival_curves(loans: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves by grade. Non-defaulted loans are right-censored at their age."""
    by_age = aggregate(
        with_age(loans),
        ["grade", "age AS age_months"],
        "count(*) AS leaving",
        "sum(is_default) AS defaults",
    )
    risk_sets = by_age.selectExpr(
        "grade",
        "age_months",
        "sum(leaving) OVER (PARTITION BY grade ORDER BY age_months DESC) AS at_risk",
        "defaults",
    )
    cumulative_window = Window.partitionBy("grade").orderBy("age_months")
    return risk_sets.withColumn(
        "survival", product(expr("1 - defaults / at_risk")).over(cumulative_window)
    )


def irr_by_grade(loans: DataFrame) -> DataFrame:
    """Compute the monthly and annual internal rate of return of closed loans by grade.

    Each loan is assumed to repay in equal installments, so loans with the same lifetime form an
    annuity. The rate is solved by bisection on ``ln(1 + rate)``, which lies between 0 and
    ``ln(repaid / funded)``.
    """
    eligible_loans = loans.filter(
        "is_closed = 1 AND funded_amnt > 0 AND total_pymnt >= 0"
    )
    annuities = aggregate(
        with_age(eligible_loans),
        ["grade", "greatest(age, 1) AS life"],
        "count(*) AS loans",
        f"sum({cents('funded_amnt')}) AS funded",
        f"sum({cents('total_pymnt')}) AS repaid",
    )
    by_grade = aggregate(
        annuities,
        ["grade"],
        "sum(loans) AS closed_loans",
        "sum(funded) AS funded",
        "ln(sum(repaid) / sum(funded)) AS bound",
        "collect_list(struct(life, repaid / life AS payment)) FILTER (WHERE repaid > 0) AS flows",
    )
    midpoint = "((span[0] + span[1]) / 2)"
    present_value = f"""aggregate(flows, 0D, (total, flow) ->
        total - flow.payment * try_divide(expm1(-{midpoint} * flow.life), expm1({midpoint})))"""
    log_rate = f"""aggregate(
        sequence(1, {BISECTION_STEPS}),
        array(least(bound, 0D), greatest(bound, 0D)),
        (span, step) -> if(
            {present_value} > funded, array({midpoint}, span[1]), array(span[0], {midpoint})),
        span -> {midpoint})"""
    solved = by_grade.selectExpr(
        "*", f"if(bound IS NULL, NULL, {log_rate}) AS log_rate"
    )
    return solved.selectExpr(
        "grade",
        "closed_loans",
        "expm1(log_rate) AS monthly_irr",
        "expm1(12 * log_rate) AS annual_irr",
    )
