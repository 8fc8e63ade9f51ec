"""Model features. All are known at loan origination; none is an ID, a date or an outcome."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import frexp, log

from pyspark.sql import DataFrame

from loanloom.functions.text import case_when, literal
from loanloom.grouping import aggregate
from loanloom.operators.joins import LookupTable

# Pseudo-count used to smooth each category value's default rate towards the overall mean.
PRIOR_LOANS = 20


def _clamp(expr: str, low: float, high: float) -> str:
    return case_when([(f"{expr} < {low}", low), (f"{expr} > {high}", high)], expr)


def _safe_log1p(expr: str) -> str:
    return f"log1p(if({expr} < 0, 0, {expr}))"


@dataclass(frozen=True)
class FeatureSet:
    """Numeric features, as named SQL expressions over typed loans, and categorical column names."""

    numbers: Mapping[str, str]
    categories: tuple[str, ...] = ()


BASIC_FEATURES = FeatureSet(
    {
        "rate": "int_rate",
        "amount": "loan_amnt",
        "fico": "fico_mid",
        "debt_load": _clamp("dti", 0, 60),
        "log_income": _safe_log1p("annual_inc"),
    }
)

EXTENDED_FEATURES = FeatureSet(
    {
        "rate": _clamp("int_rate", 0, 50),
        "log_amount": _safe_log1p("loan_amnt"),
        "months": _clamp("term_months", 0, 120),
        "fico": _clamp("fico_mid", 300, 850),
        "debt_load": _clamp("dti", 0, 60),
        "log_income": _clamp(_safe_log1p("annual_inc"), 8, 14),
        "payment_burden": _clamp("try_divide(12 * installment, annual_inc)", 0, 0.5),
        "delinquencies": _clamp("delinq_2yrs", 0, 10),
        "inquiries": _clamp("inq_last_6mths", 0, 10),
        "credit_use": _clamp("revol_util", 0, 150),
    },
    (
        "grade",
        "purpose",
        "home_ownership",
        "verification_status",
        "emp_length",
        "application_type",
    ),
)


def evidence(loans: str, defaults: str, base_rate: float) -> str:
    """Build SQL for weight of evidence (WoE): smoothed group minus overall log-odds of default."""
    if not 0 < base_rate < 1:
        return "0D"
    smoothed_defaults = f"{defaults} + {PRIOR_LOANS * base_rate!r}D"
    smoothed_non_defaults = f"{loans} - {defaults} + {PRIOR_LOANS * (1 - base_rate)!r}D"
    return f"(ln(({smoothed_defaults}) / ({smoothed_non_defaults})) - ({log(base_rate / (1 - base_rate))!r}D))"


def build_woe_table(
    counts_df: DataFrame, categorical_cols: Sequence[str], base_rate: float
) -> LookupTable:
    """Compute the WoE ``weight`` per ``category`` and ``value`` from ``loans`` and ``defaults``."""
    unpivoted_df = counts_df.unpivot(
        ["loans", "defaults"], list(categorical_cols), "category", "value"
    )
    woe_expr = f"{evidence('sum(loans)', 'sum(defaults)', base_rate)} AS weight"
    return LookupTable.of(
        aggregate(unpivoted_df.dropna(), ["category", "value"], woe_expr), "evidence"
    )


def with_woe(
    df: DataFrame,
    woe_table: LookupTable | None,
    categorical_cols: Sequence[str],
    salt_by: str = "id",
) -> DataFrame:
    """Add a ``w_<category>`` WoE column per categorical column, using 0 for null or unseen values."""
    for name in categorical_cols:
        category_df = woe_table.rows.filter(f"category = {literal(name)}")
        lookup = replace(
            woe_table,
            rows=category_df.selectExpr(f"value AS {name}", f"weight AS w_{name}"),
        )
        df = lookup.join_to(df, [name], salt_by, "left")
    return df.fillna(0.0, [f"w_{name}" for name in categorical_cols])


def _impute_and_scale(expr: str, mean: float) -> str:
    """Mean-impute and scale to a mean near 1, so solver tolerance is comparable across features."""
    scale = 2.0 ** frexp(mean)[1]
    return f"(coalesce({expr}, {mean!r}D) / {scale!r}D)"


@dataclass(frozen=True)
class FeatureEncoding:
    """An encoding fitted on the training loans, with one non-null SQL expression per feature.

    The expressions expect ``with_woe`` to have been applied to ``categories``, at any cardinality.
    """

    loans: int
    default_rate: float
    columns: Mapping[str, str]
    categories: tuple[str, ...]
    evidence: LookupTable | None

    @property
    def has_both_outcomes(self) -> bool:
        """Whether the training set contains both defaulted and non-defaulted loans."""
        return 0 < self.default_rate < 1

    def selection(self) -> list[str]:
        """Return the feature expressions aliased to their column names."""
        return [f"{expr} AS {name}" for name, expr in self.columns.items()]


def fit_encoding(train_df: DataFrame, features: FeatureSet) -> FeatureEncoding:
    """Fit mean imputation and scaling for numeric features, and WoE for categorical features."""
    mean_exprs = (f"avg({expr})" for expr in ("is_default", *features.numbers.values()))
    loans, default_rate, *means = train_df.selectExpr("count(*)", *mean_exprs).first()
    default_rate = default_rate or 0.0
    columns = {
        f"x_{name}": _impute_and_scale(expr, mean or 0.0)
        for (name, expr), mean in zip(features.numbers.items(), means)
    }
    columns |= {f"x_{name}": f"w_{name}" for name in features.categories}
    counts_df = train_df.selectExpr(
        *features.categories, "1 AS loans", "is_default AS defaults"
    )
    woe_table = (
        build_woe_table(counts_df, features.categories, default_rate)
        if features.categories
        else None
    )
    return FeatureEncoding(loans, default_rate, columns, features.categories, woe_table)
