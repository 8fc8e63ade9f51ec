"""Train and save the probability-of-default model, and use it to score open loans."""

from pyspark.sql import DataFrame

from loanloom.models.defaults import DefaultModel, fit_logistic, with_probability
from loanloom.sources.folders import Folder

MODEL_DIR = "default_model"
SCORES_TABLE = "open_loan_scores"


def train_model(loans: DataFrame, base_dir: Folder) -> None:
    """Fit the model on all parsed ``loans`` that are closed, overwriting any saved model."""
    fit_logistic(loans.filter("is_closed = 1")).save(base_dir / MODEL_DIR)


def score_open_loans(loans: DataFrame, base_dir: Folder) -> DataFrame:
    """Write and return each open loan's probability of default, using the model in ``base_dir``."""
    model = DefaultModel.load(base_dir / MODEL_DIR)
    scored = with_probability(loans.filter("is_closed = 0"), model).selectExpr(
        "id",
        "grade",
        "out_prncp",
        "probability",
        "probability * out_prncp AS principal_at_risk",
    )
    return (base_dir / SCORES_TABLE).write(scored)
