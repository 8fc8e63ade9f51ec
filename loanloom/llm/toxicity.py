"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities.

Spark counts the words and stems associated with toxic examples, so the lexicon adapts to the
language of the corpus. To avoid target leakage, each example's features use a lexicon fitted on
the other folds, and the calibrator is fitted on out-of-fold margins only.
Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, pmod, xxhash64

from loanloom.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    reduce_rows,
    row_sums,
)
from loanloom.llm.boosting import BoostedTrees, BoostingParams, IsotonicCalibrator
from loanloom.llm.texts import (
    EncodedWords,
    byte_class_ratios,
    iter_chunks,
    apply_text_udf,
)
from loanloom.llm.training import MAX_TRAINING_ROWS, sample_labelled_documents
from loanloom.sources.scratch import staging_scope, stored

# Common English insults, counted even when there is too little labelled data to learn them.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "coward",
        "creep",
        "disgusting",
        "dumb",
        "fool",
    ),
    *(
        "freak",
        "garbage",
        "idiot",
        "imbecile",
        "jerk",
        "liar",
        "loser",
        "moron",
        "pathetic",
    ),
    *("scum", "stupid", "trash", "ugly", "useless", "worthless"),
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros"),
)
# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
OBFUSCATION_PATTERN = r"\pL[0-9@$*._-]+\pL|^[0-9@$]\pL{3}"
TRAILING_PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"
LEADING_PUNCTUATION = "".join(
    char for char in TRAILING_PUNCTUATION if char not in LEETSPEAK_MAP
)
# Capitals, exclamation marks, question marks, sentence punctuation and masking symbols.
CHARACTER_CLASSES = (string.ascii_uppercase.encode(), b"!", b"?", b".,;:", b"*#@$%&")

NUM_FOLDS = 4
STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_TERM_LENGTH = 64
# A term's strength is the toxic fraction of its occurrences, after adding SMOOTHING_COUNT clean ones.
# It counts once per distinct spelling or form in an example, so a stem can be learned from few
# examples while exact repeats add nothing. Densities are computed at each strength threshold.
SMOOTHING_COUNT = 2
STRENGTH_THRESHOLDS = (0.5, 0.7, 0.85)
# Examples with more distinct words than this are down-weighted, as each word is less informative.
FULL_WEIGHT_WORDS = 100
# Hostile words are counted within each of these distances from a second-person pronoun.
PROXIMITY_WINDOWS = (1, 4)
# Toxic examples are rare, so deeper trees would overfit to their length and punctuation.
DEFAULT_BOOSTING_PARAMS = BoostingParams(trees=40, depth=2, learning_rate=0.15, l2=5.0)


def _plain_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, punctuation-trimmed, deobfuscated words and a mask of the obfuscated ones."""
    words = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(words), TRAILING_PUNCTUATION), LEADING_PUNCTUATION
    )
    is_obfuscated = pc.match_substring_regex(words, OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        words.filter(is_obfuscated), r"[*._-]", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(words, is_obfuscated, deobfuscated), np.asarray(
        is_obfuscated
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words with a trailing space, then their stems of each length (null if too short)."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in STEM_LENGTHS
    ]
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    return [pc.binary_join_element_wise(words, empty, space), *stems]


@dataclass(frozen=True)
class Lexicon:
    """Learned terms with their strengths, and a fixed list of insults."""

    terms: pa.Array
    strengths: np.ndarray
    insults: Sequence[str] = INSULTS

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a dense feature matrix with one row per text."""
        words = EncodedWords.of(texts)
        normalised, is_obfuscated = _plain_words(words.distinct)
        indices = (
            pc.index_in(pa.concat_arrays(_extract_terms(normalised)), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_strengths = np.append(self.strengths, 0)[indices].reshape(
            len(STEM_LENGTHS) + 1, len(normalised)
        )
        word_strength = term_strengths[0]
        max_strength = term_strengths.max(axis=0)
        is_insult, is_pronoun = (
            np.asarray(pc.is_in(normalised, pa.array(word_list, pa.string())))
            for word_list in (self.insults, SECOND_PERSON)
        )
        is_hostile = is_insult | (max_strength >= STRENGTH_THRESHOLDS[1])

        # Trees break ties by feature order, so stems go first: they generalise to unseen word forms.
        threshold_masks = [
            s >= threshold
            for s in (max_strength, word_strength)
            for threshold in STRENGTH_THRESHOLDS
        ]
        masks = [
            *threshold_masks,
            is_insult,
            is_hostile,
            is_pronoun,
            is_obfuscated,
            is_obfuscated & is_hostile,
        ]
        hits = [mask[words.codes] for mask in masks]
        near_pronoun = [
            _proximity_mask(is_pronoun[words.codes], words.offsets, window)
            for window in PROXIMITY_WINDOWS
        ]
        # Learned terms can be false positives, so the fixed insults are also counted separately.
        hits += (
            mask[words.codes] & is_near
            for mask in (is_insult, is_hostile)
            for is_near in near_pronoun
        )
        counts = np.column_stack([row_sums(hit, words.offsets) for hit in hits])
        densities = counts / np.maximum(words.counts, 1)[:, None]
        maxima = [
            reduce_rows(np.maximum, s[words.codes], words.offsets)
            for s in (max_strength, word_strength)
        ]
        return np.column_stack(
            [
                counts,
                densities,
                *maxima,
                byte_class_ratios(texts, CHARACTER_CLASSES),
                words.counts,
            ]
        )

    def feature_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``features`` as an Arrow list array."""
        features = self.features(texts)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )


def _proximity_mask(
    is_anchor: np.ndarray, offsets: np.ndarray, distance: int
) -> np.ndarray:
    """Return a mask of the words within ``distance`` of an anchor word in the same text."""
    positions = np.flatnonzero(is_anchor)[:, None]
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    windows = positions + np.arange(-distance, distance + 1)
    mask = np.zeros(len(is_anchor), bool)
    mask[np.clip(windows, offsets[text_indices], offsets[text_indices + 1] - 1)] = True
    return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees trained on its features, and a probability calibrator."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null text is treated as empty."""
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(self.trees.margins(self.lexicon.features(texts)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 50_000,
    insults: Sequence[str] = INSULTS,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``: 1 if toxic) and the texts in ``docs``.

    At most ``max_rows`` examples and the ``max_terms`` strongest terms are used, which bounds the
    model size and the data collected to the driver. Null and conflicting labels are ignored, and
    rows are deduplicated. With no training examples, the model scores every text 0.
    """
    with staging_scope():
        sample_df = sample_labelled_documents(docs, labels, max_rows)
        sample_df = stored(
            sample_df.withColumn("fold", pmod(xxhash64("text"), NUM_FOLDS)), "examples"
        )
        full_lexicon, *out_of_fold_lexicons = _fit_lexicons(
            sample_df, max_terms, insults
        )
        feature_dfs = (
            sample_df.filter(f"fold = {fold}").withColumn(
                "features", apply_text_udf(lexicon.feature_lists, "array<double>")
            )
            for fold, lexicon in enumerate(out_of_fold_lexicons)
        )
        table = (
            reduce(DataFrame.union, feature_dfs)
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )

    n_features = full_lexicon.features(pa.array([""])).shape[1]
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, n_features)
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    margins = np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        holdout = folds == fold
        margins[holdout] = BoostedTrees.fit(
            features[~holdout], targets[~holdout], boosting
        ).margins(features[holdout])
    trees = BoostedTrees.fit(features, targets, boosting)
    return ToxicityModel(full_lexicon, trees, IsotonicCalibrator.fit(margins, targets))


def _example_weights(distinct_word_counts: np.ndarray) -> np.ndarray:
    """Return example weights as multiples of 1/64, so that sums are exact in any order."""
    return (
        np.ceil(
            64
            * np.sqrt(FULL_WEIGHT_WORDS / distinct_word_counts.clip(FULL_WEIGHT_WORDS))
        )
        / 64
    )


def _fit_lexicons(
    sample_df: DataFrame, max_terms: int, insults: Sequence[str]
) -> list[Lexicon]:
    """Return the lexicon fitted on all examples, followed by one per held-out fold."""
    count_cols = [
        f"{label}{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = EncodedWords.of(batch["text"])
            word_ids, _, offsets = words.bags()
            row_indices = offsets_to_row_indices(offsets)
            col_indices = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
                row_indices
            ]
            weights = _example_weights(np.diff(offsets))[row_indices]
            for terms in _extract_terms(_plain_words(words.distinct)[0]):
                encoded = pc.dictionary_encode(terms, null_encoding="encode")
                term_ids = encoded.indices.to_numpy()[word_ids]
                n_terms = len(encoded.dictionary)
                counts = np.bincount(
                    col_indices * n_terms + term_ids, weights, len(count_cols) * n_terms
                ).astype(float)
                columns = [
                    encoded.dictionary,
                    *counts.reshape(len(count_cols), n_terms),
                ]
                yield pa.record_batch(columns, ["term", *count_cols])

    def build_strength_expr(holdout_fold: int | None) -> str:
        folds = [fold for fold in range(NUM_FOLDS) if fold != holdout_fold]
        clean, toxic = (
            " + ".join(f"{label}{n}" for n in folds) for label in ("clean", "toxic")
        )
        return f"({toxic}) / ({toxic} + {clean} + {SMOOTHING_COUNT})"

    strength_exprs = ", ".join(
        build_strength_expr(holdout_fold) for holdout_fold in (None, *range(NUM_FOLDS))
    )
    table = (
        sample_df.mapInArrow(
            count_terms, "term string, " + ", ".join(f"{c} double" for c in count_cols)
        )
        .filter(f"length(term) BETWEEN 2 AND {MAX_TERM_LENGTH}")
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .selectExpr("term", f"array({strength_exprs}) AS strengths")
        .filter(f"array_max(strengths) >= {STRENGTH_THRESHOLDS[0]}")
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = table["term"].combine_chunks()
    strengths = (
        pc.list_flatten(table["strengths"]).to_numpy().reshape(-1, NUM_FOLDS + 1).T
    )
    return [
        Lexicon(
            terms.filter(s >= STRENGTH_THRESHOLDS[0]),
            s[s >= STRENGTH_THRESHOLDS[0]],
            insults,
        )
        for s in strengths
    ]
