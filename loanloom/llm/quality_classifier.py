"""Quality scores from a factorisation machine over hashed words, structure and metadata.

Feature interactions let one signal depend on another: few distinct words are normal in a short text
and suspicious in a long one. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat_ws, lit

from loanloom.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    reduce_rows,
    row_sums,
    sigmoid,
)
from loanloom.llm.factorisation import (
    GradientDescentParams,
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from loanloom.llm.texts import (
    EncodedWords,
    byte_class_ratios,
    chunk_ranges,
    hash_texts,
    sanitize_text,
)
from loanloom.llm.training import MAX_TRAINING_ROWS, sample_labelled_documents
from loanloom.sources.scratch import staging_scope, stored

# Feature indices span three ranges: hashed words, hashed metadata and structure statistics.
WORD_FEATURES = 2**16
METADATA_FEATURES = 2**10
STRUCTURE_FEATURES = 16
WIDTH = WORD_FEATURES + METADATA_FEATURES + STRUCTURE_FEATURES

# Uppercase, digits, sentence punctuation, emphasis, symbols, and table or markup characters.
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(b".,;:", b"!?", b"#*$%&@^~", b"|<>{}[]=\\"),
)
# Rescales the ratio features, which are mostly small, to match the other features.
SHARE_SCALE = 3.0


def _extract_structure_features(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    """Return each text's bias term, three length features, and repetition and character ratios."""
    num_words = np.maximum(words.counts, 1)
    _, term_counts, bag_offsets = words.bags()
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    is_consecutive_repeat = (
        np.diff(offsets_to_row_indices(words.offsets) << 32 | words.codes, prepend=-1)
        == 0
    )
    lines = EncodedWords.from_parts(pc.split_pattern(texts, "\n"))
    num_lines = np.maximum(lines.counts, 1)
    ratios = [
        (words.counts - np.diff(bag_offsets)) / num_words,
        np.maximum(reduce_rows(np.maximum, term_counts, bag_offsets) - 1, 0)
        / num_words,
        row_sums(is_consecutive_repeat, words.offsets) / num_words,
        row_sums(word_lengths <= 3, words.offsets) / num_words,
        row_sums(word_lengths > 20, words.offsets) / num_words,
        (lines.counts - np.diff(lines.bags()[2])) / num_lines,
        byte_class_ratios(texts, CHARACTER_CLASSES),
    ]
    length_features = [
        words.counts,
        words.counts / num_lines,
        row_sums(word_lengths, words.offsets) / num_words,
    ]
    scaled = np.log1p(np.column_stack(length_features)) / 4, SHARE_SCALE * np.sqrt(
        np.column_stack(ratios)
    )
    return np.column_stack([np.ones(len(texts)), *scaled])


def _hash_bag_of_words(
    words: EncodedWords, vocabulary: pa.Array, start_index: int, width: int
) -> SparseRows:
    """Hash each text into an L2-normalised vector of ``width`` features from ``start_index``."""
    buckets, counts, offsets = words.bags(hash_texts(vocabulary) % width)
    return SparseRows(
        start_index + buckets,
        np.sqrt(counts / words.counts[offsets_to_row_indices(offsets)]),
        offsets,
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature vector from each text and its ``name=value`` metadata."""
    words = EncodedWords.of(texts)
    tags = EncodedWords.from_parts(metadata)
    feature_blocks = (
        _hash_bag_of_words(words, pc.utf8_lower(words.distinct), 0, WORD_FEATURES),
        _hash_bag_of_words(tags, tags.distinct, WORD_FEATURES, METADATA_FEATURES),
        SparseRows(
            np.tile(np.arange(WIDTH - STRUCTURE_FEATURES, WIDTH), len(texts)),
            _extract_structure_features(texts, words).ravel(),
            np.arange(len(texts) + 1) * STRUCTURE_FEATURES,
        ),
    )
    sort_indices = np.argsort(
        np.concatenate(
            [offsets_to_row_indices(block.offsets) for block in feature_blocks]
        ),
        kind="stable",
    )
    return SparseRows(
        np.concatenate([block.features for block in feature_blocks], dtype=np.int32)[
            sort_indices
        ],
        np.concatenate([block.values for block in feature_blocks], dtype=np.float32)[
            sort_indices
        ],
        sum(block.offsets for block in feature_blocks),
    )


def _build_metadata_tags(metadata: Sequence[str]) -> Column:
    tags = [concat_ws("=", lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    return array(*tags).cast("array<string>")


def _apply_feature_udf(
    transform: Callable[[SparseRows], pa.Array], return_type: str, tags
) -> Column:
    def process_batches(
        batches: Iterator[Tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            for chunk in chunk_ranges(texts):
                yield transform(extract_features(texts[chunk], metadata[chunk]))

    return arrow_udf(process_batches, return_type)(sanitize_text(), tags)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    def score(self) -> Column:
        """Return the probability that the full ``text`` is high quality, treating null as empty."""
        return _apply_feature_udf(
            self._scores, "double", _build_metadata_tags(self.metadata)
        )

    def _scores(self, rows: SparseRows) -> pa.Array:
        return pa.array(sigmoid(self.machine.margins(rows)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    descent: GradientDescentParams = GradientDescentParams(),
) -> QualityModel:
    """Train a classifier on ``docs`` and ``labels`` (``doc_id``, ``label``: 1 if high quality).

    ``metadata`` lists categorical SQL expressions over ``docs``; null is its own category.
    At most ``max_rows`` examples are used. Null and conflicting labels are ignored, and duplicate
    rows count once. With no training examples, the model scores every text 0.5.
    """

    def to_struct_array(rows: SparseRows) -> pa.Array:
        list_arrays = [
            to_list_array(flat_array, rows.offsets)
            for flat_array in (rows.features, rows.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    with staging_scope():
        sample_df = sample_labelled_documents(
            docs, labels, max_rows, tags=_build_metadata_tags(metadata)
        )
        features_col = _apply_feature_udf(
            to_struct_array, "features array<int>, values array<float>", "tags"
        )
        examples_df = sample_df.select("doc_id", "label", features_col.alias("row"))
        examples_df = stored(examples_df.select("doc_id", "label", "row.*"), "examples")
        return QualityModel(
            fit_factorisation_machine(examples_df, WIDTH, descent), tuple(metadata)
        )
