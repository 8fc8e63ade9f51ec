"""Brown word classes by distributed exchange clustering.

The classes maximise the likelihood of a class bigram model. In each round, Spark aggregates the
class bigram counts, and tasks evaluate every class for each word and propose the highest-gain move.
Moves are evaluated independently, so a random half of the words is updated in one round and the
other half in the next. The assignments from the best round are returned.

Classes of the lowest word ids are shipped in task closures ("in-memory" words). The rest are stored
in a table ("distributed" words), and each of those words propagates its class to its neighbours.
The result depends neither on the number of in-memory words nor on how words are partitioned.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import mix64, find_sorted_indices, run_offsets, count_unique
from loanloom.llm.tallies import (
    SPARSE_COUNTS_SCHEMA,
    merge_sparse_counts,
    encode_sparse_counts,
    iter_sparse_counts,
    sum_by_cell,
)
from loanloom.operators.joins import get_shuffle_partitions
from loanloom.sources.scratch import staging_scope, stored

WORDS_PER_STEP = 128
WORDS_PER_SHARD = 4096
PAIRS_PER_SHARD = 2**20
LINKS_PER_BLOCK = 2**19
SEED = 7


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.divmod`` using floor division, which is vectorised while ``np.divmod`` is not."""
    quotients = values // divisor
    return quotients, quotients * -divisor + values


@dataclass(frozen=True)
class BigramIndexer:
    """Maps bigrams over ``n_words`` words to sparse cell indices, for a corpus of ``n_tokens``.

    The shard depends on both words, which spreads a frequent word's bigrams over all shards.
    """

    n_words: int
    n_tokens: int

    @property
    def shards(self) -> int:
        return min(self.n_tokens // PAIRS_PER_SHARD + 1, self.n_words)

    @property
    def width(self) -> int:
        return -(-self.n_words // self.shards)

    @property
    def span(self) -> int:
        return self.n_words * self.width

    def tallies(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Return the sparse counts of the given bigrams."""
        cells = _fast_divmod(first + second, self.shards)[1] * self.span
        cells += first * self.width
        cells += second // self.shards
        cells, counts = count_unique(cells)
        return encode_sparse_counts(cells, counts, self.span)

    def words(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode cell indices into the first and second word of each bigram."""
        row, column = _fast_divmod(cells, self.width)
        shard, first = _fast_divmod(row, self.n_words)
        return first, column * self.shards + _fast_divmod(shard - first, self.shards)[1]


@dataclass(frozen=True)
class _ShardLayout:
    """Cell indexing for a row-sharded matrix with one row per word and ``width`` columns."""

    n_words: int
    shards: int
    width: int

    @property
    def height(self) -> int:
        return -(-self.n_words // self.shards)

    @property
    def span(self) -> int:
        return self.height * self.width

    def cells(self, words: np.ndarray, columns: np.ndarray) -> np.ndarray:
        row, shard = _fast_divmod(words, self.shards)
        return shard * self.span + row * self.width + columns

    def places(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode cell indices into words and columns. Shard ids wrap around modulo ``shards``."""
        global_rows, columns = _fast_divmod(cells, self.width)
        shard, row = _fast_divmod(global_rows, self.height)
        return row * self.shards + _fast_divmod(shard, self.shards)[1], columns


@dataclass(frozen=True)
class WordClasses:
    """Class assignments of the in-memory words, and the class bigram count matrix."""

    class_of: np.ndarray
    bigrams: np.ndarray

    @property
    def likelihood(self) -> float:
        """The part of the corpus's log-likelihood that depends on the classes."""
        marginals = self.bigrams.sum(axis=0), self.bigrams.sum(axis=1)
        return float(
            _xlogx(self.bigrams).sum()
            - sum(_xlogx(totals).sum() for totals in marginals)
        )

    def gains(
        self,
        assignments: np.ndarray,
        after: np.ndarray,
        before: np.ndarray,
        self_loops: np.ndarray,
    ) -> np.ndarray:
        """Return the change in ``likelihood`` from moving each word from its current class to each class.

        ``after`` and ``before`` count its neighbours by class, excluding ``self_loops`` (bigrams with itself).
        """
        bigrams = self.bigrams.astype(float)
        self_loops = self_loops[:, None]
        one_hot = np.eye(len(bigrams))[assignments]
        diag = bigrams.diagonal() - one_hot * (after + before + self_loops)
        gains = (
            _xlogx_delta(diag, after + before + self_loops)
            - _xlogx_delta(diag, after)
            - _xlogx_delta(diag, before)
        )
        for matrix, context, opposite_context in (
            (bigrams.T, after, before),
            (bigrams, before, after),
        ):
            words, classes = np.nonzero(context)
            counts = context[words, classes]
            assigned = assignments[words]
            # Outside a word's current class, the delta depends only on the neighbour class and count.
            keys, inverse = np.unique(
                counts.astype(np.int64) * len(matrix) + classes, return_inverse=True
            )
            deltas = _xlogx_delta(
                matrix[keys % len(matrix)], (keys // len(matrix))[:, None]
            )[inverse]
            deltas[np.arange(len(words)), assigned] = _xlogx_delta(
                matrix[classes, assigned] - counts, counts
            )
            same_class = np.flatnonzero(classes == assigned)
            removed_counts = (opposite_context + one_hot * (context + self_loops))[
                words[same_class]
            ]
            deltas[same_class] = _xlogx_delta(
                matrix[assigned[same_class]] - removed_counts, counts[same_class, None]
            )
            starts = run_offsets(words)[:-1]
            gains[words[starts]] += np.add.reduceat(deltas, starts)
            total = context.sum(axis=1, keepdims=True) + self_loops
            gains -= _xlogx_delta(matrix.sum(axis=0) - one_hot * total, total)
        return gains - gains[np.arange(len(assignments)), assignments, None]


def _xlogx(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(np.log(logs, out=logs), counts, out=logs)


def _xlogx_delta(counts: np.ndarray, increment) -> np.ndarray:
    return _xlogx(counts + increment) - _xlogx(counts)


def cluster_words(
    bigrams_df: DataFrame,
    indexer: BigramIndexer,
    start: np.ndarray,
    others: DataFrame,
    n_open_classes: int,
    rounds: int,
) -> tuple[WordClasses, DataFrame]:
    """Refine the assignments ``start`` and ``others`` by moving words among the first ``n_open_classes``.

    ``bigrams_df`` holds the materialised, aggregated bigram counts encoded by ``indexer``. ``others``
    holds the class (``home``) of each ``word`` from ``len(start)`` on, without gaps. It is returned as
    a materialised table; only the in-memory words' classes and the class bigram counts are collected.
    """
    size = int(max(start.max() + 1, n_open_classes))
    n_words = indexer.n_words
    n_shards = max(
        -(-n_words // WORDS_PER_SHARD),
        bigrams_df.sparkSession.sparkContext.defaultParallelism,
    )
    n_links = 2 * _count_cells(bigrams_df)
    # Use a multiple of the shard count, so each block of adjacency lists maps to one context shard.
    n_blocks = n_shards * (n_links // (n_shards * LINKS_PER_BLOCK) + 1)
    link_layout = _ShardLayout(n_words, n_blocks, 2 * n_words)
    context_layout = _ShardLayout(n_words, n_shards, 3 * size + 1)
    links_df = stored(
        _count_neighbours(bigrams_df, indexer, link_layout, len(start)),
        "word-neighbours",
    )
    class_of = start
    best = None
    outer_scope = copy_context()
    with _persist_by_shard(
        links_df.filter(f"shard >= {n_blocks}"), n_shards
    ) as cached_links_df:
        for round_index in range(rounds + 1):
            with staging_scope():
                contexts_df = _contexts(
                    links_df,
                    cached_links_df,
                    link_layout,
                    class_of,
                    others,
                    size,
                    context_layout,
                )
                contexts_df = stored(contexts_df, "word-contexts")
                current = _build_word_classes(
                    contexts_df, class_of, size, context_layout
                )
                if best is None or current.likelihood > best[0].likelihood:
                    best = current, others
                if round_index < rounds:
                    reassigned_df = _reassign_classes(
                        contexts_df,
                        current,
                        round_index,
                        n_open_classes,
                        context_layout,
                    )
                    assignments_df = outer_scope.run(
                        stored, reassigned_df, "word-homes"
                    )
                    collected, class_of = (
                        assignments_df.filter(f"word < {len(start)}").toArrow(),
                        class_of.copy(),
                    )
                    class_of[collected["word"].to_numpy()] = collected[
                        "home"
                    ].to_numpy()
                    others = assignments_df.filter(f"word >= {len(start)}")
    return best


def _count_cells(tallies: DataFrame) -> int:
    return tallies.agg(F.sum("size")).first()[0] or 0


@contextmanager
def _persist_by_shard(tallies: DataFrame, most_tasks: int) -> Iterator[DataFrame]:
    """Shuffle and cache materialised ``tallies`` once for all rounds. Lost partitions are recomputed."""
    n_partitions = min(
        most_tasks,
        get_shuffle_partitions(tallies),
        _count_cells(tallies) // LINKS_PER_BLOCK + 1,
    )
    cached_df = tallies.repartition(n_partitions, "shard").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # The planner only uses a cache's partitioning once the cache is materialised.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _count_neighbours(
    bigrams_df: DataFrame, indexer: BigramIndexer, lists: _ShardLayout, n_in_memory: int
) -> DataFrame:
    """Count each word's neighbours, encoded as ``2 * neighbour``, plus one if it precedes the word.

    An in-memory word lists only in-memory neighbours, which bounds its adjacency list. Distributed
    words propagate their class to all neighbours, and their lists follow in separate blocks.
    """

    def build_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, counts in iter_sparse_counts(batches):
            first, second = indexer.words(cells)
            for precedes, (words, neighbour_ids) in enumerate(
                [(first, second), (second, first)]
            ):
                is_distributed = words >= n_in_memory
                links = lists.cells(
                    words, 2 * neighbour_ids + precedes
                ) + is_distributed * (lists.shards * lists.span)
                mask = is_distributed | (neighbour_ids < n_in_memory)
                yield encode_sparse_counts(
                    *sum_by_cell(links[mask], counts[mask]), lists.span
                )

    return merge_sparse_counts(
        bigrams_df.mapInArrow(build_links, SPARSE_COUNTS_SCHEMA), lists.span
    )


def _contexts(
    neighbours: DataFrame,
    staying: DataFrame,
    lists: _ShardLayout,
    class_of: np.ndarray,
    others: DataFrame,
    size: int,
    lines: _ShardLayout,
) -> DataFrame:
    """Build a sparse context count matrix per shard, with one row per word.

    A row holds the counts of following and preceding classes, the word's one-hot class (distributed
    words only), and its self-loop count. ``staying`` holds the adjacency lists of ``others``.
    """

    def iter_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for cells, counts in iter_sparse_counts(batches):
            words, columns = lists.places(cells)
            yield words, columns >> 1, columns & 1, counts

    def count_neighbour_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A sentinel column discards distributed neighbours (counted separately) and duplicate self-loops.
        sentinel = lines.width
        column_lookup = np.append(np.add.outer(class_of, [0, size]), sentinel).astype(
            np.min_scalar_type(sentinel)
        )
        for cells, counts in iter_sparse_counts(batches):
            starts = (
                cells[0] // lists.span * lists.span
                + np.arange(lists.height) * lists.width
            )
            words = lists.places(starts)[0]
            lengths = np.diff(cells.searchsorted(starts), append=len(cells))
            columns = column_lookup.take(
                np.repeat(-starts, lengths) + cells, mode="clip"
            )
            for precedes, column in enumerate([3 * size, sentinel]):
                self_loop_indices = find_sorted_indices(
                    cells, starts + 2 * words + precedes
                )
                columns[self_loop_indices[self_loop_indices >= 0]] = column
            words = words[lengths > 0]
            lengths = lengths[lengths > 0]
            flat_indices = (
                np.repeat(np.arange(len(words)) * (sentinel + 1), lengths) + columns
            )
            totals = np.bincount(flat_indices, counts)
            totals[sentinel :: sentinel + 1] = 0
            nonzero = np.flatnonzero(totals > 0)
            rows, columns = _fast_divmod(nonzero, sentinel + 1)
            context_cells = lines.cells(words, 0)[rows] + columns
            yield encode_sparse_counts(
                context_cells, totals[nonzero].astype(np.int64), lines.span
            )

    def propagate_classes(block: pa.Table, assignment_table: pa.Table) -> pa.Table:
        block_words = assignment_table["word"].to_numpy()
        assignments = assignment_table["home"].to_numpy()
        class_by_row = np.zeros(lists.height, np.int64)
        class_by_row[block_words // lists.shards] = assignments
        cells = lines.cells(block_words, 2 * size + assignments)
        totals = np.ones(len(assignments), np.int64)
        for words, neighbour_ids, precedes, counts in iter_links(block.to_batches()):
            target_cells = lines.cells(
                neighbour_ids,
                (1 - precedes) * size + class_by_row[words // lists.shards],
            )
            not_self_loop = neighbour_ids != words
            cells = np.append(cells, target_cells[not_self_loop])
            totals = np.append(totals, counts[not_self_loop])
        return pa.table(encode_sparse_counts(*sum_by_cell(cells, totals), lines.span))

    shard_expr = f"bigint(word) % {lists.shards} + {lists.shards} AS shard"
    classes_by_shard = others.selectExpr(
        shard_expr, "bigint(word) AS word", "bigint(home) AS home"
    ).groupBy("shard")
    propagated_df = (
        staying.groupBy("shard")
        .cogroup(classes_by_shard)
        .applyInArrow(propagate_classes, SPARSE_COUNTS_SCHEMA)
    )
    return merge_sparse_counts(
        neighbours.mapInArrow(count_neighbour_classes, SPARSE_COUNTS_SCHEMA).union(
            propagated_df
        ),
        lines.span,
    )


def _iter_shard_contexts(
    batches: Iterator[pa.RecordBatch],
    class_of: np.ndarray,
    size: int,
    lines: _ShardLayout,
) -> Iterator[tuple]:
    """Yield each shard's words, assignments, following and preceding class counts, and self-loop counts."""
    for cells, counts in iter_sparse_counts(batches):
        shard = cells[0] // lines.span
        matrix = np.zeros((lines.height, lines.width))
        matrix.ravel()[cells - shard * lines.span] = counts
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        after, before, one_hot, self_loops = np.hsplit(
            matrix[nonzero_rows], [size, 2 * size, 3 * size]
        )
        words = nonzero_rows * lines.shards + shard
        assignments = np.where(
            words < len(class_of),
            class_of.take(words, mode="clip"),
            one_hot.argmax(axis=1),
        )
        yield words, assignments, after, before, self_loops[:, 0]


def _build_word_classes(
    contexts_df: DataFrame, class_of: np.ndarray, size: int, lines: _ShardLayout
) -> WordClasses:
    def count_class_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size, size))
        for _, assignments, after, _, self_loops in _iter_shard_contexts(
            batches, class_of, size, lines
        ):
            np.add.at(totals, assignments, after)
            np.add.at(totals, (assignments, assignments), self_loops)
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "count": totals.ravel()[cells].astype(np.int64)}
        )

    partial_counts_df = contexts_df.mapInArrow(
        count_class_bigrams, "cell long, count long"
    )
    table = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    bigrams = np.zeros(size * size, np.int64)
    bigrams[table["cell"].to_numpy()] = table["count"].to_numpy()
    return WordClasses(class_of, bigrams.reshape(size, size))


def _reassign_classes(
    contexts_df: DataFrame,
    classes: WordClasses,
    number: int,
    n_open_classes: int,
    lines: _ShardLayout,
) -> DataFrame:
    """Move this round's active words to their best class and return each ``word``'s class as ``home``."""
    salt = np.random.default_rng([SEED, number // 2]).integers(2**63, dtype=np.uint64)

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, assignments, *context in _iter_shard_contexts(
            batches, classes.class_of, len(classes.bigrams), lines
        ):
            is_active = mix64(words.astype(np.uint64) + salt) % 2 == number % 2
            candidates = np.flatnonzero(is_active & (assignments < n_open_classes))
            for offset in range(0, len(candidates), WORDS_PER_STEP):
                chunk = candidates[offset : offset + WORDS_PER_STEP]
                gains = classes.gains(
                    assignments[chunk], *(counts[chunk] for counts in context)
                )[:, :n_open_classes]
                assignments[chunk] = np.where(
                    gains.max(axis=1) > 0, gains.argmax(axis=1), assignments[chunk]
                )
            yield pa.record_batch({"word": words, "home": assignments})

    return contexts_df.mapInArrow(reassign_partition, "word long, home long")
