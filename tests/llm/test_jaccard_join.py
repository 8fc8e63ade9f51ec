"""Tests for the token-group Jaccard join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from loanloom.llm import components, jaccard_join, queries
from loanloom.llm.components import connected_components
from loanloom.llm.jaccard_join import GroupIndex, drop_near_copies, find_near_duplicates
from loanloom.llm.shingles import SimilarityParams
from tests.llm.corpora import (
    assert_matches_sql,
    make_documents,
    ascii_lower,
    edge_case_rows,
    split_words,
)
from tests.results import sort_rows


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def parts_of(num_nodes: int, edges: list[tuple]) -> list[set[int]]:
    """Return the connected component of each node."""
    clusters = [{n} for n in range(num_nodes)]
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for node in clusters[b]:
                clusters[node] = clusters[a]
    return clusters


def brute_force_jaccard_join(
    rows: list[tuple], similarity: SimilarityParams
) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected components and link counts by comparing all document pairs."""
    shingle_sets = [get_shingles(text, similarity.words) for _, text in rows]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    clusters = parts_of(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    component_rows = zip(
        (doc_id for doc_id, _ in rows),
        map(len, shingle_sets),
        component_ids,
        map(len, clusters),
    )
    return sort_rows(component_rows), sort_rows(
        (doc_id, degrees[n]) for n, (doc_id, _) in enumerate(rows)
    )


def random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


def make_near_duplicate_corpus(rng: Random) -> list[tuple]:
    """Generate rows with cumulative edits near the threshold, a long chain, a shared passage and edge cases."""
    texts = [random_words(rng, rng.randint(3, 90)) for _ in range(40)]
    for _ in range(260):
        words = list(rng.choice(texts[20:]))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 3)] = random_words(rng, rng.randint(0, 2))
        texts.append(words)
    long_text = random_words(rng, 400)
    shared_prefix = random_words(rng, 40)
    texts += [long_text[start : start + 60] for start in range(0, 300, 7)]
    texts += [shared_prefix + random_words(rng, rng.randint(3, 14)) for _ in range(50)]
    texts += [rng.choices("ab", k=rng.randint(30, 60)) for _ in range(40)]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)] + edge_case_rows()


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [
        (SimilarityParams(), 256),
        (SimilarityParams(), 1),
        (SimilarityParams(words=2, percent=40), 3),
    ],
    ids=["standard", "no-blocks", "loose"],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, block_sets
):
    monkeypatch.setattr("loanloom.llm.shingles.SHARD_TEXT_BYTES", (2**15, 2**16))
    monkeypatch.setattr("loanloom.llm.shingles.BLOCK_WITNESSES", 2**11)
    monkeypatch.setattr("loanloom.llm.token_matrix.SHARD_TOKENS", (2**11, 2**12))
    monkeypatch.setattr("loanloom.llm.token_matrix.BUNDLE_BYTES", 2**13)
    monkeypatch.setattr("loanloom.llm.texts.CHUNK_BYTES", 2**14)
    rows = make_near_duplicate_corpus(Random(block_sets))
    index = GroupIndex.build(make_documents(spark, rows), similarity, block_sets)
    actual = sort_rows(index.components()), sort_rows(index.link_counts())
    assert actual == brute_force_jaccard_join(rows, similarity)


def test_threshold_is_inclusive_and_dedup_keeps_one_complete_row_per_component(spark):
    rows = [
        (9, "a b c d e f g h"),
        (3, "A b c d e f G"),
        (4, "a b c d e f"),
        (None, "b c d e f g h"),
    ]
    rows += [
        (5, "p q r s t u v w"),
        (5, "p q r s t u v"),
        (6, "same"),
        (6, "same"),
        (7, ""),
        (8, None),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_copies(docs_df)
    deduped_rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and set(deduped_rows) <= set(
        docs_df.collect()
    )
    assert sorted(row.doc_id for row in deduped_rows) == [3, 4, 5, 6, 7, 8]


def test_large_cluster_is_connected_with_few_comparisons(spark, monkeypatch):
    """Most near-duplicates are edited at the same position, a few elsewhere; longer texts contain the original."""
    rng = Random(1)
    original = random_words(rng, 54)
    texts = [
        original[:n] + random_words(rng, 2) + original[n + 2 :] for n in range(4, 44)
    ] * 3
    texts += [original[:20] + random_words(rng, 2) + original[22:] for _ in range(900)]
    texts += [original + random_words(rng, 20) for _ in range(300)] + [original]
    pair_counts = []
    original_method = GroupIndex._opened
    monkeypatch.setattr(
        GroupIndex,
        "_opened",
        lambda self, pairs: pair_counts.append(pairs.count())
        or original_method(self, pairs),
    )
    index = GroupIndex.build(
        make_documents(spark, enumerate(map(" ".join, texts))), block_sets=2
    )
    sizes = Counter(row.component_size for row in index.components().collect())
    assert sizes == {1021: 1021, 1: 300}
    baseline_pairs_df = jaccard_join.find_candidate_pairs(
        index.matrix.selectExpr("*", "group AS family")
    )
    assert sum(pair_counts) < 5 * len(texts) < baseline_pairs_df.count()


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sharded_components_converge_quickly_on_path_star_and_random_graphs(
    spark, monkeypatch
):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(999)] + [
        (1500, n) for n in range(1000, 2000) if n != 1500
    ]
    edges += [tuple(rng.sample(range(2000, 3000), 2)) for _ in range(600)]
    stored_calls = []
    original_stored = components.stored
    monkeypatch.setattr(
        components,
        "stored",
        lambda *args: stored_calls.append(1) or original_stored(*args),
    )
    roots = dict(
        connected_components(spark.createDataFrame(edges).coalesce(2), 400).collect()
    )
    clusters = parts_of(3000, edges)
    assert set(roots) == {node for edge in edges for node in edge}
    assert all(roots[a] == roots[b] and roots[a] in clusters[a] for a, b in edges)
    assert 2 < len(stored_calls) < 20


def test_query_matches_reference_sql(spark, medium_dir):
    actual_df = queries.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(actual_df, medium_dir, queries.NEAR_COPY_COMPONENTS_SQL)
