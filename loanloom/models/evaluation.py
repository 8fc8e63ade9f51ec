"""AUC and calibration metrics for default risk scores on holdout loans."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom.concurrency import run_concurrently
from loanloom.grouping import aggregate
from loanloom.models.defaults import DefaultModel, fit_logistic, with_probability

# Number of equal-width buckets used to rank probabilities in parallel.
NUM_SCORE_BUCKETS = 2**16


def _concordant_pairs(window_spec: str) -> str:
    """Return SQL that counts pairs of a row's defaulted loans with repaid loans in preceding rows."""
    return f"double(defaults) * (sum(repaid) OVER ({window_spec}) - repaid)"


def compare_model_and_rule_auc(holdout: DataFrame) -> DataFrame:
    """Compute the exact AUC of ``probability`` and ``risk_points`` on the same closed loans.

    Pairs are counted among tied scores, then within each score bucket, then across buckets, so
    each sort covers at most one bucket. AUC is null unless both classes are present.
    """
    scores = holdout.selectExpr(
        "is_default",
        f"""stack(2,
            'rule', bigint(risk_points), double(risk_points),
            'model', floor(probability * {NUM_SCORE_BUCKETS}), probability
        ) AS (scorer, score_range, score)""",
    )
    score_counts = aggregate(
        scores,
        ["scorer", "score_range", "score"],
        "sum(is_default) AS defaults",
        "sum(1 - is_default) AS repaid",
    )
    within_bucket_pairs = _concordant_pairs(
        "PARTITION BY scorer, score_range ORDER BY score"
    )
    sum_exprs = [f"sum({name}) AS {name}" for name in ("defaults", "repaid", "wins")]
    bucket_totals = aggregate(
        score_counts.selectExpr(
            "*", f"{within_bucket_pairs} + double(defaults) * repaid / 2 AS wins"
        ),
        ["scorer", "score_range"],
        *sum_exprs,
    )
    cross_bucket_pairs = _concordant_pairs("PARTITION BY scorer ORDER BY score_range")
    scorer_totals = aggregate(
        bucket_totals.selectExpr(
            "* EXCEPT (wins)", f"wins + {cross_bucket_pairs} AS wins"
        ),
        ["scorer"],
        *sum_exprs,
    )
    auc = "max(try_divide(wins, double(defaults) * repaid))"
    return scorer_totals.selectExpr(
        "coalesce(max(defaults + repaid), 0) AS holdout_loans",
        "coalesce(max(defaults), 0) AS holdout_defaults",
        f"{auc} FILTER (WHERE scorer = 'rule') AS rule_auc",
        f"{auc} FILTER (WHERE scorer = 'model') AS model_auc",
    )


def evaluate_challenger(
    training: DataFrame,
    holdout: DataFrame,
    fit_model: Callable[[DataFrame], DefaultModel] = fit_logistic,
) -> DataFrame:
    """Fit a model on ``training`` only and compare its AUC with the rule-based score on ``holdout``."""
    label_stats = training.selectExpr("count(*)", "min(is_default) < max(is_default)")
    (loan_count, has_both_outcomes), model = run_concurrently(
        training.sparkSession, label_stats.first, lambda: fit_model(training)
    )
    model_auc = "model_auc" if has_both_outcomes else "double(NULL)"
    return compare_model_and_rule_auc(with_probability(holdout, model)).selectExpr(
        f"{loan_count}L AS train_loans",
        "* EXCEPT (model_auc)",
        f"{model_auc} AS model_auc",
        f"{model_auc} - rule_auc AS auc_gain",
    )


def calibration(holdout: DataFrame, bands: int = 20) -> DataFrame:
    """Compare predicted and observed default rates in equal-width ``probability`` bands."""
    band_index = f"least(floor(probability * {bands}), {bands - 1})"
    return aggregate(
        holdout,
        [f"{band_index} / {bands} AS probability_from"],
        "count(*) AS closed_loans",
        "avg(probability) AS predicted_rate",
        "avg(is_default) AS observed_rate",
    )
