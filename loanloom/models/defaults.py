"""Probability of default models.

A model is a standard ``PipelineModel`` plus a weight of evidence (WoE) lookup table covering every
categorical value seen in training. The table is joined to the loans before the pipeline runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from loanloom.grouping import compute_num_partitions
from loanloom.models.features import (
    EXTENDED_FEATURES,
    FeatureEncoding,
    FeatureSet,
    fit_encoding,
    with_woe,
)
from loanloom.operators.joins import LookupTable
from loanloom.sources.folders import Folder

HOLDOUT_FROM_YEAR = 2016

# Enough regularization to keep coefficients finite on small or perfectly separable datasets.
DEFAULT_REG_PARAM = 1e-4

# Minimum and maximum training loans per partition; the minimum amortizes task overhead.
LOANS_PER_PARTITION = (15_000, 2_000_000)


@dataclass(frozen=True)
class DefaultModel:
    """A fitted probability of default pipeline and the WoE table for its categorical features."""

    pipeline: PipelineModel
    categories: tuple[str, ...] = ()
    evidence: LookupTable | None = None

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``, replacing all existing artifacts as a unit."""

        def write_artifacts(target: Folder) -> None:
            if self.categories:
                (target / "evidence").write(self.evidence.rows)
            (target / "categories.txt").write_text("\n".join(self.categories))
            self.pipeline.save((target / "pipeline").path)

        folder.replace(write_artifacts)

    @classmethod
    def load(cls, folder: Folder) -> DefaultModel:
        """Load a saved model from ``folder``."""
        categories = (folder / "categories.txt").read_text().split()
        woe_folder = folder / "evidence"
        woe_table = (
            LookupTable(woe_folder.read(), woe_folder.is_small())
            if categories
            else None
        )
        return cls(
            PipelineModel.load((folder / "pipeline").path), tuple(categories), woe_table
        )


def split_by_year(
    loans: DataFrame, year: int = HOLDOUT_FROM_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split closed loans into training (issued before ``year``) and holdout (``year`` onward) sets."""
    closed_loans = loans.filter("is_closed = 1")
    return closed_loans.filter(f"issue_year < {year}"), closed_loans.filter(
        f"issue_year >= {year}"
    )


def _build_sql_transformer(*exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _build_assembler(encoding: FeatureEncoding) -> VectorAssembler:
    return VectorAssembler(inputCols=list(encoding.columns), outputCol="features")


def _build_constant_model(encoding: FeatureEncoding) -> DefaultModel:
    """Build a fallback that predicts the observed default rate when training data lacks a class."""
    return DefaultModel(
        PipelineModel(
            [_build_sql_transformer(f"{encoding.default_rate}D AS probability")]
        )
    )


def _train(
    estimator: Estimator, training: DataFrame, encoding: FeatureEncoding
) -> Model:
    """Fit ``estimator`` on the encoded loans, caching them across iterations.

    Rows are partitioned and sorted by id, so the model does not depend on the input partitioning.
    """
    num_partitions = compute_num_partitions(
        training.sparkSession, encoding.loans, *LOANS_PER_PARTITION
    )
    woe_df = with_woe(training, encoding.evidence, encoding.categories)
    encoded_df = woe_df.selectExpr(
        "id", "double(is_default) AS label", *encoding.selection()
    )
    partitioned_df = encoded_df.repartition(num_partitions, "id").sortWithinPartitions(
        "id"
    )
    examples = (
        _build_assembler(encoding)
        .transform(partitioned_df)
        .select("label", "features")
        .persist()
    )
    try:
        return estimator.fit(examples)
    finally:
        examples.unpersist()


def fit_logistic(
    training: DataFrame,
    features: FeatureSet = EXTENDED_FEATURES,
    penalty: float = DEFAULT_REG_PARAM,
) -> DefaultModel:
    """Fit a logistic regression using Newton's method, which converges in about six iterations.

    The fitted model is a single SQL expression, so scoring needs no feature vectors.
    """
    encoding = fit_encoding(training, features)
    if not encoding.has_both_outcomes:
        return _build_constant_model(encoding)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-8, maxIter=50
    )
    model = _train(regression, training, encoding)
    terms = zip(model.coefficients.toArray().tolist(), encoding.columns.values())
    log_odds = " + ".join(
        [f"{model.intercept!r}D", *(f"{coef!r}D * {expr}" for coef, expr in terms)]
    )
    pipeline = PipelineModel(
        [_build_sql_transformer(f"1 / (1 + exp(-({log_odds}))) AS probability")]
    )
    return DefaultModel(pipeline, encoding.categories, encoding.evidence)


def fit_boosted(
    training: DataFrame,
    features: FeatureSet = EXTENDED_FEATURES,
    trees: int = 12,
    depth: int = 2,
    learning_rate: float = 0.3,
) -> DefaultModel:
    """Fit gradient-boosted trees, kept shallow because the features only weakly predict default."""
    encoding = fit_encoding(training, features)
    if not encoding.has_both_outcomes:
        return _build_constant_model(encoding)
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        minInstancesPerNode=50,
        seed=1,
    )
    model = _train(classifier.setProbabilityCol("outcome_chances"), training, encoding)
    pipeline = PipelineModel(
        [
            _build_sql_transformer(*encoding.selection()),
            _build_assembler(encoding),
            model,
        ]
    )
    return DefaultModel(pipeline, encoding.categories, encoding.evidence)


def with_probability(loans: DataFrame, model: DefaultModel) -> DataFrame:
    """Add each loan's ``probability`` of default."""
    predictions = model.pipeline.transform(
        with_woe(loans, model.evidence, model.categories)
    )
    if "outcome_chances" in predictions.columns:
        predictions = predictions.withColumn(
            "probability", vector_to_array("outcome_chances")[1]
        )
    return predictions.selectExpr(*loans.columns, "probability")
