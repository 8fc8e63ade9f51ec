"""Train default prediction models and evaluate them against the rule-based risk score."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.models import defaults, scorecard
from loanloom.models.evaluation import calibration, evaluate_challenger
from loanloom.models.features import BASIC_FEATURES
from loanloom.operators.cleaning import fill_unknown
from loanloom.operators.scoring import with_risk_score
from loanloom.plans import open_loans
from loanloom.queries import inputs
from loanloom.sources.scratch import new_scratch_folder


def _predict_defaults(holdout: DataFrame, model: defaults.DefaultModel) -> DataFrame:
    return defaults.with_probability(holdout, model).selectExpr(
        "id", "is_default", "probability"
    )


def default_model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout default probabilities with unregularized logistic regression on five features."""
    training, holdout = defaults.split_by_year(inputs.loans(spark, data_dir))
    return _predict_defaults(
        holdout, defaults.fit_logistic(training, BASIC_FEATURES, penalty=0.0)
    )


def default_model_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout default probabilities with gradient-boosted trees on origination features."""
    training, holdout = defaults.split_by_year(inputs.loans(spark, data_dir))
    return _predict_defaults(holdout, defaults.fit_boosted(training))


def model_vs_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of a trained model and the rule-based risk score on the same holdout set."""
    scored = with_risk_score(fill_unknown(inputs.loans(spark, data_dir)))
    return evaluate_challenger(*defaults.split_by_year(scored))


def default_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates on the out-of-time holdout set."""
    training, holdout = defaults.split_by_year(inputs.loans(spark, data_dir))
    return calibration(
        defaults.with_probability(holdout, defaults.fit_logistic(training))
    )


def score_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each open loan's default probability and principal at risk."""
    loans = inputs.loans(spark, data_dir)
    folder = new_scratch_folder(spark, "open-loans")
    open_loans.train_model(loans, folder)
    return open_loans.score_open_loans(loans, folder)


def learned_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard's band edges, points and segment cutoffs on closed loans."""
    counts = scorecard.count_outcomes(inputs.loans(spark, data_dir))
    return scorecard.describe_scorecard(counts, scorecard.fit_scorecard(counts))


def scorecard_swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defaults and ROI for holdout loans a refitted scorecard would reclassify or retain."""
    training, holdout = defaults.split_by_year(inputs.book(spark, data_dir))
    return scorecard.compute_swap_set(
        holdout, scorecard.fit_scorecard(scorecard.count_outcomes(training))
    )
