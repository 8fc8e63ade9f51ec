"""Tests for the toxicity and quality classifiers: their components and accuracy on unseen text."""

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from loanloom.llm import queries
from loanloom.llm.boosting import BoostedTrees, IsotonicCalibrator
from loanloom.llm.factorisation import (
    GradientDescentParams,
    FactorisationMachine,
    SparseRows,
)
from loanloom.llm.quality_classifier import fit_quality
from loanloom.llm.toxicity import Lexicon, fit_toxicity
from loanloom.llm.training import sample_by_hash, sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.results import sort_rows


def collect_scores(spark, model, rows) -> list[float]:
    return [
        row[0] for row in make_documents(spark, rows).select(model.score()).collect()
    ]


def test_sample_is_bounded_deterministic_and_excludes_ambiguous_labels(spark):
    rows = [(n, f"text {n}") for n in range(100)] + [
        (100, "text 5"),
        (6, "text 6"),
        (None, "none"),
    ]
    labels_df = labels(
        spark,
        [(1, 0), (None, 1), (500, 1), *((n, 1 if n else None) for n in range(101))],
    )
    docs_df = make_documents(spark, rows)
    assert [
        row[0] for row in sort_rows(sample_labelled_documents(docs_df, labels_df, 1000))
    ] == list(range(2, 100))
    first, second = (
        sort_rows(sample_labelled_documents(df, labels_df, 10))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second and 9 <= len(first) <= 10


@pytest.mark.parametrize("size", [1, 300, 30_000])
def test_sample_by_hash_matches_full_sort(spark, size):
    df = spark.range(20_000)
    sorted_df = df.orderBy(shiftrightunsigned(xxhash64("id"), 1))
    assert sample_by_hash(df, "id", size).collect() == sorted_df.take(size)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = BoostedTrees.fit(features[:3000], targets[:3000])
    assert ((model.margins(features[3000:]) > 0) == targets[3000:]).mean() > 0.95


def test_isotonic_rates_match_max_min_formula():
    targets = (np.random.default_rng(2).random(40) < np.linspace(0, 1, 40)).astype(int)
    expected = {
        max(min(targets[a:b].mean() for b in range(n + 1, 41)) for a in range(n + 1))
        for n in range(40)
    }
    assert IsotonicCalibrator.fit(np.arange(40.0), targets).rates == pytest.approx(
        sorted(expected)
    )


def test_lexicon_features_are_independent_of_batching():
    lexicon = Lexicon(pa.array(["grum"]), np.array([0.9]))
    texts = [
        "thank you",
        "grumble",
        *(text or "" for text in EDGE_CASE_TEXTS),
        "you 1d1ot!",
    ]
    unbatched_features = np.vstack(
        [lexicon.features(pa.array([text])) for text in texts]
    )
    assert np.array_equal(lexicon.features(pa.array(texts)), unbatched_features)


def test_toxicity_model_learns_stems_obfuscations_and_insult_targets(spark):
    rng = Random(3)

    def make_text_with(phrase: str) -> str:
        return f"{generate_text(rng, rng.randint(6, 60))} {phrase} {generate_text(rng, 20)}"

    def make_example(n: int) -> str:
        synthetic_insult = f"zorg{rng.choice('abcdefgh')}"
        return make_text_with(
            [synthetic_insult, "you clown", "", f"you {generate_text(rng, 9)} clown"][
                n % 4
            ]
        )

    rows = [(n, make_example(n)) for n in range(800)] + edge_case_rows()
    label_rows = [(n, int(n % 4 < 2)) for n in range(800)] + [
        (n, 0) for n, _ in edge_case_rows()
    ]
    model = fit_toxicity(make_documents(spark, rows), labels(spark, label_rows))
    test_texts = [make_example(n) for n in range(200)] + [
        make_text_with("ZORGZ!"),
        make_text_with("z0rga"),
    ]
    predictions = np.array(collect_scores(spark, model, enumerate(test_texts))) >= 0.3
    assert (predictions == (np.arange(202) % 4 < 2)).mean() > 0.98 and predictions[
        200:
    ].all()
    edge_case_scores = collect_scores(spark, model, edge_case_rows())
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score < 0.3 for score in edge_case_scores
    )


def test_lexicon_learns_stems_from_distinct_forms_not_repetition(spark):
    # The insults are made up for this test.
    rows = [
        (1, "zorga zorgb zorgc zorgd zorge zorgf"),
        (2, "blarn " * 50),
        (3, "a calm remark"),
    ]
    lexicon = fit_toxicity(
        make_documents(spark, rows), labels(spark, [(1, 1), (2, 1), (3, 0)])
    ).lexicon
    assert dict(zip(lexicon.terms.to_pylist(), lexicon.strengths)) == {
        "zor": 0.75,
        "zorg": 0.75,
    }


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(4)
    params = rng.normal(size=(4, 20))
    values = rng.normal(size=12)
    rows = SparseRows(rng.permutation(20)[:12], values, np.array([0, 1, 5, 12]))
    terms = params[:, rows.features] * values
    expected = [
        terms[0, indices].sum()
        + sum(terms[1:, i] @ terms[1:, j] for i, j in combinations(indices, 2))
        for indices in np.split(np.arange(12), [1, 5])
    ]
    assert FactorisationMachine(params).margins(rows) == pytest.approx(expected)


def test_factorisation_machine_learns_feature_interaction():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    targets = np.array([1, 0, 0, 1])
    initial_params = np.random.default_rng(5).normal(0, 0.01, (9, 4))
    fitted_params = FactorisationMachine(initial_params).descend(
        rows, targets, GradientDescentParams(), seed=0
    )
    assert (
        FactorisationMachine(fitted_params).margins(rows) * (2 * targets - 1)
    ).min() > 1


def test_quality_model_learns_from_words_structure_and_metadata_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr("loanloom.llm.factorisation.SHARD_VALUES", 30_000)
    rng = Random(6)

    def make_example(n: int) -> tuple:
        text = generate_text(rng, rng.randint(20, 80))
        low_quality_texts = [
            text.replace(" ", " ### "),
            f"{text} buy cheap pills now",
            text,
        ]
        return (
            n,
            low_quality_texts[n % 6] if n % 6 < 3 else text,
            "scraped" if n % 6 == 2 else None,
        )

    docs_df = make_documents(
        spark, [make_example(n) for n in range(1200)] + edge_case_rows()
    )
    model = fit_quality(
        docs_df, labels(spark, ((n, int(n % 6 > 2)) for n in range(1200))), ["lang"]
    )
    predictions = (
        np.array(collect_scores(spark, model, map(make_example, range(300)))) >= 0.5
    )
    assert (predictions == (np.arange(300) % 6 > 2)).mean() > 0.97
    edge_case_scores = collect_scores(spark, model, edge_case_rows())
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


@pytest.mark.parametrize(("fit", "score"), [(fit_toxicity, 0.0), (fit_quality, 0.5)])
def test_model_fitted_without_labels_returns_default_score(spark, fit, score):
    model = fit(make_documents(spark, edge_case_rows()), labels(spark, []))
    assert set(collect_scores(spark, model, edge_case_rows())) == {score}


@pytest.mark.parametrize(
    ("query", "aspect", "holdout", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", (4, 2), 0.93),
        (queries.quality_scores, "quality", (5, 0), 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_holdout_accuracy_meets_threshold(
    spark, medium_dir, query, aspect, holdout, least_accuracy
):
    true_labels = dict(read_sample_rows(medium_dir, "labels", ("doc_id", aspect)))
    rows = query(spark, medium_dir).collect()
    assert len(rows) == len(read_sample_rows(medium_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % holdout[0] == holdout[1])
        assert predicted == (score >= 0.3)
    correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(correct) >= least_accuracy
