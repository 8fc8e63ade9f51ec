"""Score texts with a Brown class bigram model: P(word | previous) = P(class | class) P(word | class).

A text is tokenized into ASCII-lowercased words followed by an end token. Every token in the
training texts is counted, and exchange clustering assigns each word a class. Clustering operates on
*units*: a word that reaches a minimum count is its own unit, while rarer words, which have too
little context to cluster reliably, are bucketed by suffix. Unknown words also use their suffix's class.

Counts and classes of frequent words are shipped in the task closure. The rest are looked up with
joins, so no frequent word is ever a join key. Words are identified by their ``xxhash64``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
)

from loanloom.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    row_sums,
    count_unique,
)
from loanloom.llm.tallies import SPARSE_COUNTS_SCHEMA, merge_sparse_counts
from loanloom.llm.texts import chunk_ranges, iter_chunks, flatten_bytes, sanitize_text
from loanloom.llm.transport import (
    encode_blobs,
    encode_varints,
    decode_blobs,
    decode_varints,
)
from loanloom.llm.word_classes import BigramIndexer, WordClasses, cluster_words
from loanloom.llm.word_keys import WordHashIndex, hash_spans, find_word_spans
from loanloom.operators.joins import LookupTable, prefiltered_join
from loanloom.operators.numbering import assign_surrogate_keys
from loanloom.sources.scratch import staging_scope, stored, materialize_result

# Unit ids start with the suffix hash buckets, followed by the end token and then the frequent words.
SUFFIX_BYTES = 3
NUM_SUFFIX_BUCKETS = 1024
END_UNIT = NUM_SUFFIX_BUCKETS

# Tokens whose words are not shipped in the task closure, and their positions within the row.
_RARE_WORDS_SCHEMA = "other_words array<long>, other_places array<int>"
_EXPLODE_RARE_WORDS_EXPR = (
    "inline(arrays_zip(other_words, other_places)) AS (word, place)"
)


@dataclass(frozen=True)
class LanguageModelParams:
    """Clustering and smoothing hyperparameters.

    A word is its own unit if it occurs at least ``unit_count`` times, regardless of corpus size.
    Its count and class are shipped in the task closure if it makes up at least ``carried_share`` of
    all tokens. This threshold never affects scores, and at most ``1 / carried_share`` words reach it.
    """

    classes: int = 48
    unit_count: int = 20
    carried_share: float = 2**-21
    rounds: int = 8
    added_word_count: float = 0.1
    added_class_count: float = 1.0


@dataclass(frozen=True)
class Tokens:
    """A chunk's tokens as hashed ``words`` and as spans of ``data``, with per-text ``offsets``."""

    words: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``. The end token is the empty word, which cannot occur in a text."""
        # Append a placeholder word to each text, then truncate it to form the end token.
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.binary()), b". ", b" "
        )
        data, byte_offsets = flatten_bytes(terminated)
        starts, lengths = find_word_spans(data)
        offsets = np.searchsorted(starts, byte_offsets)
        lengths[offsets[1:] - 1] = 0
        return cls(hash_spans(data, starts, lengths), offsets, data, starts, lengths)

    def endings(self, indices: np.ndarray) -> np.ndarray:
        """Return the suffix bucket of each token at ``indices``, or ``END_UNIT`` for an end token."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        suffixes = np.zeros(len(indices), np.uint64)
        for from_end in range(1, SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8 | self.data[starts + np.maximum(lengths - from_end, 0)]
            )
        return np.where(
            lengths > 0,
            (mix64(suffixes) % NUM_SUFFIX_BUCKETS).astype(np.int64),
            END_UNIT,
        )

    def units(self, unit_words: WordHashIndex) -> np.ndarray:
        """Return each token's unit, falling back to its suffix bucket if it is not in ``unit_words``."""
        units = END_UNIT + 1 + unit_words.places(self.words)
        unmatched = np.flatnonzero(units == END_UNIT)
        units[unmatched] = self.endings(unmatched)
        return units

    def others(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Return per-text word hashes and positions for the tokens at the ascending ``indices``."""
        row_offsets = np.searchsorted(indices, self.offsets)
        positions = indices - np.repeat(self.offsets[:-1], np.diff(row_offsets))
        return {
            "other_words": to_list_array(self.words[indices], row_offsets),
            "other_places": to_list_array(positions.astype(np.int32), row_offsets),
        }


@dataclass(frozen=True)
class FrequentWords:
    """The bounded, in-memory part of a model: sorted words, their counts, and each unit's class."""

    words: WordHashIndex
    counts: np.ndarray
    unit_words: WordHashIndex
    class_of: np.ndarray
    # log10(P(next class | class) / smoothed count of the next class's words).
    steps: np.ndarray
    added_word_count: float

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch with rare words treated as unknown, and list them in ``other_words`` for lookup."""
        tokens = Tokens.of(batch["text"])
        offsets = tokens.offsets
        word_indices = self.words.places(tokens.words)
        log_counts = np.log10(np.append(self.counts, 0) + self.added_word_count)[
            word_indices
        ]
        classes = self.class_of[tokens.units(self.unit_words)]
        rare_words = tokens.others(np.flatnonzero(word_indices < 0))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets)
                - rare_words["other_words"].value_lengths().to_numpy(),
                "word_score": row_sums(log_counts, offsets),
                "classes": encode_blobs(classes, offsets),
                **rare_words,
            }
        )

    def class_score(self, encoded_classes: pa.Array, corrections: pa.Array) -> pa.Array:
        """Apply the looked-up class corrections, then sum each text's transition scores (``steps``)."""
        classes, offsets = decode_blobs(
            pa.chunked_array([encoded_classes]), self.class_of.dtype
        )
        classes = _apply_corrections(classes, offsets, corrections)
        # Every text is preceded by an end token, including the first because np.roll wraps around.
        return pa.array(row_sums(self.steps[np.roll(classes, 1), classes], offsets))


def _deterministic_sum(value_expr: str) -> Column:
    """Sum log values independently of row order by adding their high and low fixed-point bits separately."""
    fixed_point = f"bigint({value_expr} * {2**52}D)"
    return expr(
        f"sum({fixed_point} >> 30) / {2**22}D + sum({fixed_point} & {2**30 - 1}) / {2**52}D"
    )


def _collect_corrections(value_expr: str) -> Column:
    """Collect non-null values of ``value_expr``, each packed with its ``place`` in the high 32 bits."""
    return expr(f"collect_list(shiftleft(bigint(place), 32) + {value_expr})").alias(
        "corrections"
    )


def _apply_corrections(
    values: np.ndarray, offsets: np.ndarray, corrections: pa.Array
) -> np.ndarray:
    """Return a copy of the ragged ``values`` with each row's ``_collect_corrections`` output applied."""
    values, (packed, correction_offsets) = values.copy(), from_list_array(corrections)
    values[np.repeat(offsets[:-1], np.diff(correction_offsets)) + (packed >> 32)] = (
        packed & 0xFFFFFFFF
    )
    return values


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model: materialized word counts, vocabulary size, token total and frequent words.

    ``other_classes`` holds the class (``home``) of each remaining ``word`` that is its own unit.
    """

    counts: DataFrame
    n_words: int
    n_tokens: int
    frequent: FrequentWords
    other_classes: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

        Both scores are log10 probabilities of the whole text; the first ignores word order. A null
        or empty text consists of only the end token. Every row is scored, even with a null or
        duplicate id, and other columns are ignored.
        """
        frequent = self.frequent
        pseudocount = self.frequent.added_word_count

        def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(frequent.score, iter_chunks(batches))

        def compute_class_score(
            encoded_classes: pa.Array, corrections: pa.Array
        ) -> pa.Array:
            return frequent.class_score(encoded_classes, corrections)

        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        totals_ddl = "n_tokens long, n_known long, word_score double"
        partial = texts.mapInArrow(
            score_chunks,
            f"doc_id long, {totals_ddl}, classes binary, {_RARE_WORDS_SCHEMA}",
        )
        partial = stored(
            partial.withColumn("row", monotonically_increasing_id()), "scores"
        )

        rare_words = partial.selectExpr("row", _EXPLODE_RARE_WORDS_EXPR)
        vocabulary = self.counts.select("word", "count").join(
            self.other_classes, "word", "left"
        )
        aggs = count("*").alias("found"), _deterministic_sum(
            f"log10(1 + count / {pseudocount}D)"
        ).alias("gain")
        # Repartition first: a task sees too few words per row for map-side aggregation to help.
        matched = rare_words.join(vocabulary, "word").repartition("row")
        matched = matched.groupBy("row").agg(*aggs, _collect_corrections("home"))
        class_score = arrow_udf(compute_class_score, "double")("classes", "corrections")
        scored = partial.join(matched, "row", "left").withColumn(
            "class_score", class_score
        )
        word_score_expr = "word_score + coalesce(gain, 0)"
        return scored.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(found, 0) AS n_known",
            f"{word_score_expr} - n_tokens * ({log10(self.n_tokens + pseudocount * (self.n_words + 1))}D)"
            " AS unigram_score",
            f"{word_score_expr} + class_score AS score",
            "pow(10, -score / n_tokens) AS perplexity",
        )


def fit_class_model(
    docs: DataFrame, shape: LanguageModelParams = LanguageModelParams()
) -> ClassBigramModel:
    """Fit a class bigram model on the ``text`` column of ``docs``, without deduplicating rows.

    Word counts are smoothed within their class by ``added_word_count``, with one unknown word per
    suffix bucket. Class transitions are smoothed towards the marginal class frequencies. With no
    training text, all tokens are unknown and equally likely.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = stored(_count_words(texts), "word-counts")
    has_own_unit = (col("count") >= shape.unit_count) & (col("ending") != END_UNIT)
    suffix_stats = (
        counts.groupBy("ending")
        .agg(count("*"), F.sum("count"), count_if(~has_own_unit))
        .collect()
    )
    n_words, n_tokens = (sum(row[column] for row in suffix_stats) for column in (1, 2))
    is_frequent = col("count") >= shape.carried_share * n_tokens
    frequent_counts = counts.filter(is_frequent).select(
        "word", "count", has_own_unit.alias("is_unit")
    )
    words, word_counts, is_unit = (
        c.to_numpy() for c in frequent_counts.toArrow().sort_by("word")
    )
    words, unit_words = WordHashIndex(words), WordHashIndex(words[is_unit])

    # Assign unit ids by descending count, so they do not depend on which words are in the closure.
    ranks = np.argsort(np.argsort(-word_counts[is_unit], kind="stable"))
    unit_ids = np.r_[np.arange(END_UNIT + 1), END_UNIT + 1 + ranks].astype(np.int32)
    # The end token stays in a dedicated class.
    initial = np.r_[
        np.arange(NUM_SUFFIX_BUCKETS) % shape.classes,
        shape.classes,
        np.arange(len(ranks)) % shape.classes,
    ]
    initial = initial.astype(np.min_scalar_type(shape.classes))
    outer_context = copy_context()
    with staging_scope():
        rare_units = LookupTable.of(
            counts.filter(has_own_unit & ~is_frequent).selectExpr(
                "word", "-count rarity"
            ),
            "units",
        )
        rare_units = stored(
            assign_surrogate_keys(
                rare_units, "unit", ["rarity", "word"], len(initial) - 1
            ),
            "unit-numbers",
        )
        indexer = BigramIndexer(len(initial) + rare_units.count(), n_tokens)
        bigram_counts = materialize_result(
            lambda: _count_bigrams(
                texts, words, unit_words, unit_ids, rare_units, indexer
            ),
            "pairs",
        )
        assignments = rare_units.selectExpr(
            "unit AS word", f"(unit - {END_UNIT + 1}) % {shape.classes} AS home"
        )
        classes, assignments = cluster_words(
            bigram_counts, indexer, initial, assignments, shape.classes, shape.rounds
        )
        assignments = rare_units.join(
            assignments.withColumnRenamed("word", "unit"), "unit"
        ).select("word", "home")
        rare_classes = outer_context.run(stored, assignments, "word-classes")

    unit_sizes = np.ones(len(initial), np.int64)
    for bucket, _, _, n_bucketed in suffix_stats:
        unit_sizes[bucket] += n_bucketed * (bucket != END_UNIT)
    class_sizes = np.bincount(classes.class_of, unit_sizes)
    for class_id, size in rare_classes.groupBy("home").count().collect():
        class_sizes[class_id] += size
    log_transitions = _compute_log_transitions(classes, class_sizes, shape)
    frequent = FrequentWords(
        words,
        word_counts,
        unit_words,
        classes.class_of[unit_ids],
        log_transitions,
        shape.added_word_count,
    )
    return ClassBigramModel(counts, n_words, n_tokens, frequent, rare_classes)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            tokens = Tokens.of(batch["text"])
            words, counts = count_unique(tokens.words)
            token_indices = np.empty(len(words), np.int64)
            token_indices[WordHashIndex(words).places(tokens.words)] = np.arange(
                len(tokens.words)
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": tokens.endings(token_indices),
                    "count": counts,
                }
            )

    partial = texts.mapInArrow(count_chunks, "word long, ending long, count long")
    return partial.groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("count").alias("count")
    )


def _count_bigrams(
    texts: DataFrame,
    frequent_words: WordHashIndex,
    unit_words: WordHashIndex,
    unit_ids: np.ndarray,
    rare_units: DataFrame,
    indexer: BigramIndexer,
) -> DataFrame:
    """Count unit bigrams, resolving ids from the in-memory ``unit_ids`` or by joining ``rare_units``."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            tokens = Tokens.of(batch["text"])
            provisional_units = tokens.units(unit_words)
            bucketed = np.flatnonzero(provisional_units < END_UNIT)
            rare_words = tokens.others(
                bucketed[frequent_words.places(tokens.words[bucketed]) < 0]
            )
            yield pa.record_batch(
                {
                    "units": encode_varints(
                        unit_ids[provisional_units], tokens.offsets
                    ),
                    **rare_words,
                }
            )

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_ranges(batch["units"])
        ):
            resolved_units = _apply_corrections(
                *decode_varints(chunk["units"]), chunk["corrections"]
            )
            yield indexer.tallies(np.roll(resolved_units, 1), resolved_units)

    encoded = texts.mapInArrow(encode_chunks, f"units binary, {_RARE_WORDS_SCHEMA}")
    encoded = stored(
        encoded.withColumn("row", monotonically_increasing_id()), "encoded"
    )
    # Prefilter, as most rare words are not units. Matches per row and task are too few for map-side aggregation.
    matched = prefiltered_join(
        encoded.selectExpr("row", _EXPLODE_RARE_WORDS_EXPR), rare_units, "word"
    ).repartition("row")
    joined = encoded.join(
        matched.groupBy("row").agg(_collect_corrections("unit")), "row", "left"
    )
    return merge_sparse_counts(
        joined.select("units", "corrections").mapInArrow(
            count_chunks, SPARSE_COUNTS_SCHEMA
        ),
        indexer.span,
    )


def _compute_log_transitions(
    classes: WordClasses, class_sizes: np.ndarray, shape: LanguageModelParams
) -> np.ndarray:
    mass = classes.bigrams.sum(axis=0) + shape.added_word_count * class_sizes
    smoothed = classes.bigrams + shape.added_class_count * len(mass) * mass / mass.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log10(
        np.divide(transitions, mass, out=np.ones_like(transitions), where=mass > 0)
    )
