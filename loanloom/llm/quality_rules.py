"""Rule-based quality filtering with a bounded false rejection rate, using only Spark SQL functions.

Each rule has a few candidate cutoffs, fixed in advance. For every stratum and cutoff combination,
an exact binomial test on labelled holdout documents checks the null hypothesis "this combination
rejects more than the allowed fraction of good documents". With a Bonferroni correction over all
tests, the bound holds simultaneously for all combinations that pass, so the best can be picked freely.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log, log1p, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, lit, max_by, struct, to_json

from loanloom.llm.texts import sanitize_text
from loanloom.llm.training import get_consistent_labels
from loanloom.operators.joins import LookupTable
from loanloom.sources.scratch import stored

WHITE_SPACE = r"\\x20\\x09-\\x0D"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Documents with fewer words, or a higher percentage of words in repeated windows, always fail.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal`` exceeds the value selected from the ascending ``cutoffs``."""

    signal: str
    cutoffs: Sequence[float]


RULES = {
    "symbols": QualityRule("try_divide(n_symbols, n_words)", (0.1, 0.2, 0.4, 0.8)),
    "duplicate_lines": QualityRule(
        "try_divide(n_dup_lines, n_lines)", (0.2, 0.3, 0.5, 0.7)
    ),
    "repeated_words": QualityRule(
        "1 - try_divide(n_distinct_words, n_words)", (0.6, 0.7, 0.8, 0.9)
    ),
    "capitals": QualityRule("try_divide(n_capitals, word_chars)", (0.1, 0.2, 0.4, 0.6)),
    "long_words": QualityRule("try_divide(word_chars, n_words)", (8, 10, 15, 30)),
}


@dataclass(frozen=True)
class RiskControl:
    """With probability ``confidence``, the rules reject at most a ``false_rejection`` fraction of
    the good documents that pass the base checks, in all strata simultaneously."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Mapping[str, QualityRule] = field(default_factory=RULES.copy)


def compute_quality_signals(docs: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words in 8-word windows that occur at least twice. A null text has no words.
    """
    stratum = to_json(struct(*strata)) if strata else lit("{}")
    tokenized = docs.select(
        "doc_id", stratum.alias("stratum"), sanitize_text().alias("text")
    ).selectExpr(
        "*",
        f"array_remove(split(text, '[{WHITE_SPACE}]'), '') AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE '[^{WHITE_SPACE}]') AS lines",
    )
    signals = _with_repeat_words(tokenized).selectExpr(
        "doc_id",
        "stratum",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        f"bigint(regexp_count(text, '{SYMBOLS}')) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(array_distinct(words))) AS n_distinct_words",
        r"bigint(regexp_count(text, '\\p{Lu}')) AS n_capitals",
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return signals.selectExpr(
        "*", f"n_words < {MIN_WORDS} OR {is_repetitive} AS base_failed"
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, sorting and comparing windows only for texts with a duplicate window hash.

    Each step references the previous column at least twice, so Spark does not inline it in a lambda.
    """
    window = f"slice(words, start, {WINDOW_WORDS})"
    column_exprs = {
        "starts": f"""if(size(words) > {WINDOW_WORDS},
            sequence(1, size(words) - {WINDOW_WORDS - 1}), array())""",
        "windows": f"""if(
            size(array_distinct(transform(starts, start -> xxhash64({window})))) < size(starts),
            sort_array(transform(starts, start -> struct(xxhash64({window}), {window} AS w, start))),
            array())""",
        "repeated": """sort_array(filter(windows,
            (this, i) -> this.w = get(windows, i - 1).w OR this.w = get(windows, i + 1).w).start)""",
        "n_repeat_words": f"""aggregate(
            transform(repeated, (start, i) -> least({WINDOW_WORDS}, get(repeated, i + 1) - start)),
            0L, (total, covered) -> total + covered)""",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def _log_factorial(number: str) -> str:
    """Return SQL for ln n!, using Stirling's series above 20, where the next term is below 1e-12."""
    n = f"double({number})"
    series = f"1 / (12 * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    stirling = f"{n} * (ln({n}) - 1) + ln(2 * pi() * {n}) / 2 + {series}"
    return f"if({n} <= 20, ln(factorial(int({n}))), {stirling})"


def log_binomial_tail(events: str, trials: str, probability: float) -> Column:
    """Return the binomial log CDF, ln P(at most ``events`` in ``trials``), summed in log space.

    Below the mean, terms decay at an increasing rate. Those too small to affect a double are skipped,
    so billions of trials need only a few terms, or O(sqrt(trials)) terms near the mean.
    """

    def log_term_ratio(k: str) -> str:
        return f"ln(({trials} - {k} + 1) / {k}) + {log(probability) - log1p(-probability)}D"

    above_mean = f"greatest({events} - {trials} * {probability}D, 0)"
    n_terms = f"ceil({above_mean} + 50 / greatest({log_term_ratio(events)}, 1 / sqrt({trials})))"
    log_coefficient = " - ".join(
        map(_log_factorial, (trials, "low", f"{trials} - low"))
    )
    log_first_term = f"{log_coefficient} + low * {log(probability)}D + ({trials} - low) * {log1p(-probability)}D"
    log_ratio = f"{log_term_ratio('k')} + rest"
    log_relative_sum = f"""aggregate(sequence({events}, low + 1, -1L), 0D,
        (rest, k) -> greatest({log_ratio}, 0D) + log1p(exp(-abs({log_ratio}))))"""
    log_tail = f"transform(array(greatest({events} - {n_terms}, 0L)), low -> {log_first_term} + {log_relative_sum})[0]"
    return F.expr(f"if({events} > 0, {log_tail}, {trials} * {log1p(-probability)}D)")


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, risk=RiskControl()
) -> DataFrame:
    """Return each rule's ``max_<rule>`` cutoff (null if disabled) and test statistics per ``stratum``.

    Selects the certified combination that misclassifies the fewest labelled documents, preferring
    the most lenient on ties. A stratum with too few good documents to certify any has no row.
    """
    rules = risk.rules
    holdout = signals.filter("NOT base_failed").join(
        get_consistent_labels(labels), "doc_id"
    )
    # A document's level for a rule is the number of that rule's cutoffs it exceeds.
    levels = [
        F.expr(" + ".join(f"int({rule.signal} > {c}D)" for c in rule.cutoffs)).alias(
            name
        )
        for name, rule in rules.items()
    ]
    label_aggs = F.sum("label").alias("good"), F.expr("sum(1 - label) AS bad")
    level_counts = stored(
        holdout.groupBy("stratum", *levels).agg(*label_aggs), "rule-levels"
    )

    grid = level_counts.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    n_tests = max(grid.count(), 1) * prod(
        len(rule.cutoffs) + 1 for rule in rules.values()
    )
    for name, rule in rules.items():
        grid = grid.withColumn(
            name, F.expr(f"explode(sequence(0, {len(rule.cutoffs)}))")
        )
    # Cumulative sums over each rule's levels give the number of documents each combination keeps.
    grid = grid.join(level_counts, ["stratum", *rules], "left").fillna(
        0, ["good", "bad"]
    )
    for name in rules:
        partition_cols = ", ".join(
            ["stratum", *(other for other in rules if other != name)]
        )
        over_clause = f"OVER (PARTITION BY {partition_cols} ORDER BY {name})"
        grid = grid.withColumns(
            {n: F.expr(f"sum({n}) {over_clause}") for n in ("good", "bad")}
        )

    certified = (
        grid.withColumn("good_rejected", F.expr("n_good - good"))
        .filter(f"good_rejected <= n_good * {risk.false_rejection}")
        .withColumn(
            "log_p", log_binomial_tail("good_rejected", "n_good", risk.false_rejection)
        )
        .filter(col("log_p") <= log((1 - risk.confidence) / n_tests))
    )
    cutoffs = [
        get(lit([float(c) for c in rule.cutoffs]), name).alias(f"max_{name}")
        for name, rule in rules.items()
    ]
    candidate = struct(
        *cutoffs, "n_good", "good_rejected", exp("log_p").alias("p_value")
    )
    ranking_key = struct(F.expr("good - bad"), F.expr(" + ".join(rules)), *rules)
    best = certified.groupBy("stratum").agg(
        max_by(candidate, ranking_key).alias("choice")
    )
    return best.select("stratum", "choice.*")


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str] = (), risk=RiskControl()
) -> DataFrame:
    """Return the ``compute_quality_signals`` columns plus ``broken_rules`` and ``kept`` for every row.

    ``labels`` (``doc_id``, ``label``: 1 if good) must not have been used to design the rules; null
    and conflicting labels are ignored. Null is a valid stratum value. In strata with no certified
    combination, only the base checks apply. Duplicate rows get the same result and are counted each
    time, and columns not named here are ignored.
    """
    signals = stored(compute_quality_signals(docs, strata), "quality-signals")
    cutoffs = LookupTable.of(
        calibrate_cutoffs(signals, labels, risk), "quality-cutoffs"
    )
    joined = cutoffs.join_to(signals, ["stratum"], "doc_id", "left")
    violations = ", ".join(
        f"if({r.signal} > max_{n}, '{n}', NULL)" for n, r in risk.rules.items()
    )
    return joined.selectExpr(
        *signals.columns,
        f"if(base_failed, array(), array_compact(array({violations}))) AS broken_rules",
        "NOT base_failed AND size(broken_rules) = 0 AS kept",
    )
