"""Test quality signals against a Python reference, and certified cutoffs against an exhaustive grid search."""

import re
from collections import Counter
from fractions import Fraction
from itertools import product
from math import comb, lgamma, log
from random import Random

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.quality_rules import (
    RiskControl,
    QualityRule,
    calibrate_cutoffs,
    apply_quality_rules,
    log_binomial_tail,
    compute_quality_signals,
)
from tests.llm.corpora import (
    make_documents,
    labels,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.results import sort_rows, get_physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def binomial_cdf(events: int, trials: int, prob: Fraction) -> Fraction:
    return sum(
        comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
        for k in range(events + 1)
    )


def test_counts_match_reference_without_python_udfs_or_shuffle(spark):
    rng = Random(3)
    noise = (
        "".join(rng.choices(["a ", "a ", "#b ", "a\n"], k=n % 70)) for n in range(300)
    )
    rows = [*enumerate(noise), *edge_case_rows()]
    signals_df = compute_quality_signals(make_documents(spark, rows), ["lang"])
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in rows]
    assert sort_rows(signals_df.select("doc_id", *COUNT_COLUMNS)) == sort_rows(expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(signals_df))


def test_log_binomial_tail_is_accurate_where_doubles_underflow(spark):
    cases = [
        (0, 0),
        (0, 10),
        (1, 10),
        (10, 10),
        (7, 400),
        (30, 20_000),
        (45, 3000),
        (390, 400),
    ]
    cases_df = spark.sql(
        f"VALUES {', '.join(f'({k}L, {n}L)' for k, n in cases)} AS cases(k, n)"
    )
    tails = (binomial_cdf(*case, Fraction(1, 20)) for case in cases)
    expected = [log(tail.numerator) - log(tail.denominator) for tail in tails]
    actual = [
        row[0] for row in cases_df.select(log_binomial_tail("k", "n", 0.05)).collect()
    ]
    assert actual == pytest.approx(expected, abs=1e-9)


def test_log_binomial_tail_scales_to_billions_of_trials(spark):
    events, trials = 499_900_000, 10**10
    counts = np.arange(events - 200_000, events + 1)
    log_coefficients = [
        lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) for k in counts
    ]
    expected = np.logaddexp.reduce(
        log_coefficients + counts * log(0.05) + (trials - counts) * log(0.95)
    )
    tail = log_binomial_tail(f"{events}L", f"{trials}L", 0.05)
    assert spark.range(1).select(tail).first()[0] == pytest.approx(expected, abs=1e-3)


def make_noisy_corpus(
    rng: Random, first_id: int, stratum_sizes: dict
) -> tuple[list[tuple], dict]:
    """Return rows and labels: good texts have 0-20 symbols and bad ones 10-40, doubled in the 'code' stratum."""
    rows, is_good = [], {}
    for stratum, size in stratum_sizes.items():
        for doc_id in range(first_id + len(rows), first_id + len(rows) + size):
            is_good[doc_id] = rng.random() < 0.4
            n_symbols = rng.randint(0, 20) if is_good[doc_id] else rng.randint(10, 40)
            noise = "#" * n_symbols * (1 + (stratum == "code")) + "A" * rng.randint(
                0, 9
            )
            rows.append((doc_id, f"{generate_text(rng, 25)}{noise}", stratum))
    return rows, is_good


RULES = {
    "symbols": QualityRule("n_symbols", range(12, 44, 2)),
    "capitals": QualityRule("n_capitals", (5, 9, 20)),
}
RISK_CONTROL = RiskControl(false_rejection=0.2, confidence=0.9, rules=RULES)


def test_calibration_selects_best_certified_cutoffs(spark):
    rows, is_good = make_noisy_corpus(
        Random(4), 0, {"code": 1500, None: 1500, "rare": 30}
    )
    signals_df = compute_quality_signals(make_documents(spark, rows), ["lang"])
    cutoffs_df = calibrate_cutoffs(
        signals_df,
        labels(spark, ((n, int(g)) for n, g in is_good.items())),
        RISK_CONTROL,
    )
    grid = list(product(*([*rule.cutoffs, None] for rule in RULES.values())))

    expected, signals = [], signals_df.collect()
    for stratum in {row.stratum for row in signals}:
        samples = [
            (is_good[r.doc_id], r.n_symbols, r.n_capitals)
            for r in signals
            if r.stratum == stratum
        ]
        n_good = sum(row[0] for row in samples)
        certified = []
        for leniency, cutoffs in enumerate(grid):
            rejected = [
                label
                for label, *xs in samples
                if any(c is not None and x > c for x, c in zip(xs, cutoffs))
            ]
            if sum(rejected) < n_good / 5 and binomial_cdf(
                sum(rejected), n_good, Fraction(1, 5)
            ) <= 0.1 / 3 / len(grid):
                certified.append(
                    (
                        len(rejected) - 2 * sum(rejected),
                        leniency,
                        (*cutoffs, n_good, sum(rejected)),
                    )
                )
        expected += [(stratum, *max(certified)[2])] if certified else []
    assert len(expected) == 2 and sort_rows(cutoffs_df.drop("p_value")) == sort_rows(
        expected
    )


def test_false_rejection_bound_holds_on_unlabelled_documents(spark):
    stratum_sizes = {"code": 1000, None: 1000, "rare": 30}
    calibration_rows, calibration_labels = make_noisy_corpus(
        Random(5), 0, stratum_sizes
    )
    unlabelled_rows, is_good = make_noisy_corpus(Random(6), 3000, stratum_sizes)
    labels_df = labels(
        spark,
        [
            *((n, int(g)) for n, g in calibration_labels.items()),
            (None, 1),
            (3000, None),
        ],
    )
    docs = make_documents(spark, calibration_rows + unlabelled_rows + edge_case_rows())
    results = apply_quality_rules(docs, labels_df, ["lang"], RISK_CONTROL).collect()
    is_kept = {row.doc_id: row.kept for row in results}
    assert len(results) == docs.count() and not any(
        row.kept and row.base_failed for row in results
    )

    def rejection_rate(stratum: str | None, label: bool) -> float:
        verdicts = [
            is_kept[n]
            for n, _, lang in unlabelled_rows
            if lang == stratum and is_good[n] == label
        ]
        return 1 - sum(verdicts) / len(verdicts)

    assert all(
        rejection_rate(stratum, True) <= 0.2 < 0.6 < rejection_rate(stratum, False)
        for stratum in ("code", None)
    )
    assert rejection_rate("rare", True) == rejection_rate("rare", False) == 0


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, []), labels(spark, [])).isEmpty()


def test_query_returns_counts_for_every_document(spark, small_dir):
    actual_df = queries.quality_rule_verdicts(spark, small_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sort_rows(actual_df) == [
        (n, *expected_counts(text)) for n, text in sorted(read_sample_rows(small_dir))
    ]
