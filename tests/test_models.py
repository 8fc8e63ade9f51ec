"""Tests for models against brute-force reference calculations and on holdout loans."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanloom.models import defaults, scorecard
from loanloom.models.evaluation import evaluate_challenger, compare_model_and_rule_auc
from loanloom.models.features import BASIC_FEATURES, EXTENDED_FEATURES
from loanloom.operators.cleaning import parse_loans
from loanloom.operators.measures import build_loan_book
from loanloom.operators.underwriting import risk_score_discrimination
from loanloom.queries import inputs, models, sql
from loanloom.rules import STANDARD_RULES
from loanloom.sources import folders
from loanloom.sources.schemas import PAYMENT_COLUMNS
from loanloom.sources.tables import read_raw_loans
from tests.results import assert_same_rows, column, sort_rows, run_sql
from tests.rows import make_df, make_loan, make_raw_loans_df, write_table


def pairwise_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def closed_loans(data_dir: str, columns: str, year_filter: str) -> np.ndarray:
    query = f"SELECT {columns} FROM loans WHERE is_closed = 1 AND issue_year {year_filter} ORDER BY id"
    return np.array(run_sql(data_dir, f"WITH {sql.LOANS_CTE} {query}")[1], dtype=float)


def test_unregularized_logistic_regression_matches_maximum_likelihood_fit(
    spark, medium_dir
):
    columns = "is_default, 1, int_rate, loan_amnt, fico_mid, dti, annual_inc"
    train, holdout = (
        closed_loans(medium_dir, columns, y) for y in ("< 2016", ">= 2016")
    )
    for dataset in (train, holdout):
        dataset[:, 5] = np.clip(dataset[:, 5], 0, 60)
        dataset[:, 6] = np.log1p(np.maximum(dataset[:, 6], 0))
    means = np.nanmean(train, axis=0)
    x_train, x_holdout = (
        np.where(np.isnan(t), means, t)[:, 1:] for t in (train, holdout)
    )
    weights = np.zeros(6)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probabilities * (1 - probabilities)) @ x_train
        weights += np.linalg.solve(hessian, x_train.T @ (train[:, 0] - probabilities))

    predictions_df = models.default_model_logistic(spark, medium_dir)
    assert column(predictions_df, "is_default") == holdout[:, 0].tolist()
    expected = 1 / (1 + np.exp(-x_holdout @ weights))
    assert column(predictions_df, "probability") == pytest.approx(
        expected.tolist(), rel=1e-9
    )


def test_outlier_amount_does_not_cause_premature_convergence(spark, small_dir):
    train_df, _ = defaults.split_by_year(inputs.loans(spark, small_dir))
    outlier_df = parse_loans(make_raw_loans_df(spark, [make_loan(loan_amnt=1e13)]))
    model = defaults.fit_logistic(
        train_df.union(outlier_df), BASIC_FEATURES, penalty=0.0
    )
    assert defaults.with_probability(outlier_df, model).first().probability < 1e-6


def test_boosted_trees_rank_well_without_holdout_label_leakage(
    spark, medium_dir, tmp_path
):
    labels, rates = closed_loans(
        medium_dir, "is_default, ifnull(int_rate, 0)", ">= 2016"
    ).T
    probabilities = column(
        models.default_model_boosted(spark, medium_dir), "probability"
    )
    assert pairwise_auc(labels, probabilities) > pairwise_auc(labels, rates) - 0.01

    flipped_statuses = {"Fully Paid": "Charged Off", "Charged Off": "Fully Paid"}
    rows = pq.read_table(f"{medium_dir}/loans_raw.parquet").to_pylist()
    for row in rows:
        if (row["issue_d"] or "")[-4:] >= "2016":
            row["loan_status"] = flipped_statuses.get(
                row["loan_status"], row["loan_status"]
            )
    write_table(tmp_path, "loans_raw", reversed(rows))
    refit_probabilities = column(
        models.default_model_boosted(spark, str(tmp_path)), "probability"
    )
    assert refit_probabilities == pytest.approx(probabilities, rel=1e-9)


def test_features_use_only_columns_known_at_origination(spark):
    outcome_columns = (
        "loan_status",
        "last_pymnt_d",
        "is_default",
        "is_closed",
        "net_profit",
    )
    excluded_columns = (
        "id",
        "issue_d",
        "issue_date",
        "issue_year",
        *outcome_columns,
        *PAYMENT_COLUMNS,
    )
    origination_df = parse_loans(make_raw_loans_df(spark, [make_loan()])).drop(
        *excluded_columns
    )
    assert (
        origination_df.selectExpr(
            *EXTENDED_FEATURES.numbers.values(), *EXTENDED_FEATURES.categories
        ).count()
        == 1
    )


@pytest.mark.parametrize("fit", [defaults.fit_logistic, defaults.fit_boosted])
@pytest.mark.parametrize(
    "statuses", [[], ["Default"], ["Default", "Fully Paid"]], ids=len
)
def test_insufficient_training_data_still_yields_valid_probabilities(
    spark, fit, statuses
):
    train_rows = [
        make_loan(loan_status=status, int_rate=20.0 - n)
        for n, status in enumerate(statuses)
    ]
    edge_cases = [
        {"loan_amnt": -5.0, "issue_d": "", "grade": "it's"},
        make_loan(annual_inc=0.0, dti=999.0),
    ]
    model = fit(parse_loans(make_raw_loans_df(spark, train_rows)))
    scored_df = defaults.with_probability(
        parse_loans(make_raw_loans_df(spark, edge_cases)), model
    )
    assert [
        0 <= probability <= 1 for probability in column(scored_df, "probability")
    ] == [True, True]


def test_auc_matches_pairwise_reference(spark):
    rng = Random(4)
    scores = [
        0.0,
        1.0,
        0.25,
        *(0.25 + n * 1e-7 for n in range(9)),
        *(n / 17 for n in range(17)),
    ]
    rows = [tuple(map(rng.choice, ((0, 1), scores, range(-2, 10)))) for _ in range(500)]
    schema = {"is_default": "int", "probability": "double", "risk_points": "int"}
    result_df = compare_model_and_rule_auc(
        make_df(spark, (dict(zip(schema, row)) for row in rows), schema)
    )
    labels, probabilities, points = zip(*rows)
    aucs = (pairwise_auc(labels, points), pairwise_auc(labels, probabilities))
    assert_same_rows(result_df, [(500, sum(labels), *aucs)])


def test_model_outperforms_rule_score_on_holdout(spark, medium_dir):
    labels, points = closed_loans(medium_dir, "is_default, risk_points", ">= 2016").T
    result = models.model_vs_rule_score(spark, medium_dir).first()
    assert result[:3] == (
        len(closed_loans(medium_dir, "1", "< 2016")),
        len(points),
        sum(labels),
    )
    assert result.rule_auc == pytest.approx(pairwise_auc(labels, points))
    assert result.auc_gain == result.model_auc - result.rule_auc > 0


def test_predicted_default_rates_are_calibrated(spark, medium_dir):
    bands = models.default_model_calibration(spark, medium_dir).collect()
    assert sum(row.closed_loans for row in bands) == len(
        closed_loans(medium_dir, "1", ">= 2016")
    )
    for lower_bound, loan_count, predicted, observed in bands:
        assert lower_bound <= predicted < lower_bound + 0.05
        assert (
            abs(observed - predicted)
            < 4 * (predicted * (1 - predicted) / loan_count) ** 0.5
        )


def test_model_auc_is_null_for_single_class_training_data(spark):
    holdout_rows = [
        make_loan(issue_d="Jan-2016"),
        make_loan(issue_d="Jan-2016", grade="G", loan_status="Default"),
    ]
    book_df = build_loan_book(make_raw_loans_df(spark, [make_loan(), *holdout_rows]))
    assert evaluate_challenger(*defaults.split_by_year(book_df)).first() == (
        1,
        2,
        1,
        1.0,
        None,
        None,
    )


def test_every_open_loan_is_scored_and_riskier_grades_score_higher(spark, mixed_dir):
    scored_df = models.score_open_loans(spark, mixed_dir)
    open_loans_sql = f"WITH {sql.LOANS_CTE} SELECT id, grade, out_prncp FROM loans WHERE is_closed = 0"
    assert_same_rows(
        scored_df.select("id", "grade", "out_prncp"),
        run_sql(mixed_dir, open_loans_sql)[1],
    )
    for _, _, balance, probability, at_risk in scored_df.collect():
        assert 0 <= probability <= 1 and at_risk == (
            None if balance is None else probability * balance
        )
    means = dict(scored_df.groupBy("grade").avg("probability").collect())
    assert means["A"] < means["C"] < means["E"]


def test_optimal_band_edges_match_exhaustive_search():
    rng = Random(8)
    sizes = [rng.randint(5, 60) for _ in range(10)]
    histogram = {
        value: (size, rng.randint(1, size - 1)) for value, size in enumerate(sizes)
    }

    def log_likelihood(edges: tuple[int, ...]) -> float:
        result = 0.0
        for start, end in zip((0, *edges), (*edges, 10)):
            size, default_count = map(
                sum, zip(*(histogram[value] for value in range(start, end)))
            )
            if size < 0.15 * sum(sizes):
                return -np.inf
            result += default_count * log(default_count / size) + (
                size - default_count
            ) * log(1 - default_count / size)
        return result

    candidates = [
        edges for count in range(4) for edges in combinations(range(1, 10), count)
    ]
    assert tuple(scorecard.find_optimal_edges(histogram, 4, 0.15)) == max(
        candidates, key=log_likelihood
    )


def test_fitted_scorecard_generalizes_to_holdout(spark, medium_dir):
    train_df, _ = defaults.split_by_year(inputs.loans(spark, medium_dir))
    model = scorecard.fit_scorecard(scorecard.count_outcomes(train_df))
    _, holdout_df = defaults.split_by_year(inputs.book(spark, medium_dir))
    aucs = [
        risk_score_discrimination(scored_df).first().auc
        for scored_df in (model.score(holdout_df), holdout_df)
    ]
    assert aucs[0] > aucs[1] - 0.01
    segments_df = model.score(holdout_df).groupBy("risk_segment").avg("is_default")
    rates = [rate for _, rate in sort_rows(segments_df)]
    assert len(rates) == 3 and rates == sorted(rates)


def test_each_scorecard_characteristic_covers_all_closed_loans(spark, mixed_dir):
    totals_sql = f"WITH {sql.LOANS_CTE} SELECT {sql.CLOSED_COUNT}, {sql.DEFAULT_COUNT} FROM loans"
    _, [totals] = run_sql(mixed_dir, totals_sql)
    scorecard_df = models.learned_risk_scorecard(spark, mixed_dir)
    actual = sort_rows(
        scorecard_df.groupBy("characteristic").sum("closed_loans", "defaults")
    )
    assert actual == [(name, *totals) for name in ("dti", "fico", "grade", "segment")]


def test_swap_set_matches_holdout_scored_under_each_policy(spark, medium_dir):
    train_df, _ = defaults.split_by_year(inputs.loans(spark, medium_dir))
    model = scorecard.fit_scorecard(scorecard.count_outcomes(train_df))
    policies = (
        STANDARD_RULES,
        replace(model.rules, grade_points=dict(model.grades.rows.collect())),
    )
    book_dfs = (
        build_loan_book(read_raw_loans(spark, medium_dir), rules) for rules in policies
    )
    transitions = Counter(
        zip(*(column(defaults.split_by_year(df)[1], "risk_segment") for df in book_dfs))
    )
    swaps = models.scorecard_swap_set(spark, medium_dir).collect()
    assert {row[:2]: row.closed_loans for row in swaps} == transitions


def test_scorecard_falls_back_to_standard_rules_without_defaulted_loans(spark):
    counts = scorecard.count_outcomes(
        parse_loans(make_raw_loans_df(spark, [make_loan()]))
    )
    assert scorecard.fit_scorecard(counts) == scorecard.Scorecard(STANDARD_RULES)


@pytest.fixture
def hundred_grades(tmp_path) -> str:
    """Write loans in 100 grades, where the two rarest default at 10% and 60% and the rest at 20%."""
    counts_by_grade = {f"g{n}": (1005, 201) for n in range(98)} | {
        "safe": (1000, 100),
        "risky": (1000, 600),
    }
    rows = [
        make_loan(grade=grade, loan_status=status)
        for grade, (closed_count, default_count) in counts_by_grade.items()
        for status in ["Default"] * default_count
        + ["Fully Paid"] * (closed_count - default_count)
        + ["Current"] * 100
    ]
    write_table(tmp_path, "loans_raw", (row | {"id": n} for n, row in enumerate(rows)))
    return str(tmp_path)


def test_rare_grades_retain_predictive_signal_at_high_cardinality(
    spark, hundred_grades
):
    scored_df = models.score_open_loans(spark, hundred_grades)
    means = dict(scored_df.groupBy("grade").avg("probability").collect())
    assert [means[g] for g in ("safe", "g0", "risky")] == pytest.approx(
        [0.1, 0.2, 0.6], abs=0.01
    )
    scorecard_df = models.learned_risk_scorecard(spark, hundred_grades).filter(
        "characteristic = 'grade'"
    )
    points = dict(scorecard_df.select("band", "min_points").collect())
    assert len(points) == 100 and 0 == points["safe"] < points["g0"] < points["risky"]


def test_scores_are_unchanged_when_encoding_table_is_too_large_to_broadcast(
    spark, small_dir, folder, monkeypatch
):
    train_df, holdout_df = defaults.split_by_year(inputs.loans(spark, small_dir))
    model = defaults.fit_logistic(
        train_df, replace(BASIC_FEATURES, categories=("grade", "purpose"))
    )
    model.save(folder)
    monkeypatch.setattr(folders, "SMALL_TABLE_BYTES", 0)
    loaded_model = defaults.DefaultModel.load(folder)
    assert not loaded_model.evidence.is_small
    assert_same_rows(
        *(defaults.with_probability(holdout_df, m) for m in (loaded_model, model))
    )
