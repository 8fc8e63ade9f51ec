"""Test class bigram scores against reference counts, and exchange gains against recomputed likelihoods."""

import zlib
from collections import Counter
from itertools import pairwise
from math import log10
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from loanloom.llm import queries, word_classes
from loanloom.llm.language_model import (
    NUM_SUFFIX_BUCKETS,
    LanguageModelParams,
    Tokens,
    fit_class_model,
)
from loanloom.llm.texts import hash_texts
from loanloom.llm.word_classes import WordClasses
from loanloom.sources import scratch
from tests.llm.corpora import (
    make_documents,
    ascii_lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.results import assert_same_rows

END_TOKEN = ""


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def expected_unigram_stats(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = tokenize(text)
    score = sum(
        log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


def get_word_classes(model, words: list[str]) -> dict[str, int]:
    units = Tokens.of(pa.array([" ".join(words)])).units(model.frequent.unit_words)
    class_by_hash = dict(model.other_classes.collect())
    hashes = hash_texts(pa.array(words)).tolist()
    return dict(
        zip(words, map(class_by_hash.get, hashes, model.frequent.class_of[units]))
    )


def test_tokens_are_word_hashes_followed_by_end_token():
    texts = [
        "left out",
        *(text or "" for _, text in edge_case_rows()),
        ".",
        "",
        " A\x1fb\x08\x0b\x0ec\x00 . ",
    ]
    tokens = Tokens.of(pa.array(texts)[1:])
    actual = [
        tokens.words[start:end].tolist() for start, end in pairwise(tokens.offsets)
    ]
    assert actual == [
        hash_texts(pa.array(tokenize(text))).tolist() for text in texts[1:]
    ]


def test_only_long_words_are_hashed_individually(monkeypatch):
    original_digest = xxhash.xxh64_intdigest
    hashed_lengths = []

    def spy_digest(word: bytes, seed: int) -> int:
        hashed_lengths.append(len(word))
        return original_digest(word, seed)

    monkeypatch.setattr(xxhash, "xxh64_intdigest", spy_digest)
    Tokens.of(pa.array([" ".join(f"w{n}" for n in range(500)), "x" * 40]))
    assert hashed_lengths == [40]


def test_short_neighbour_lists_use_one_partition_per_exchange(spark, monkeypatch):
    original_contexts = word_classes._contexts
    partition_counts = []

    def spy_contexts(neighbours, non_broadcast_df, *args):
        partition_counts.append(non_broadcast_df.rdd.getNumPartitions())
        return original_contexts(neighbours, non_broadcast_df, *args)

    monkeypatch.setattr(word_classes, "_contexts", spy_contexts)
    monkeypatch.setattr(word_classes, "WORDS_PER_SHARD", 100)
    docs = make_documents(spark, [(1, "the cat the dog " * 30)])
    model = fit_class_model(
        docs, LanguageModelParams(classes=2, carried_share=0.3, rounds=1)
    )
    assert model.other_classes.count() == 2 and partition_counts == [1, 1]


def test_exchange_gain_equals_likelihood_delta():
    bigram_counts = np.random.default_rng(1).integers(0, 6, (9, 9))
    class_of = np.arange(9) % 3

    def build_classes(assignments: np.ndarray) -> WordClasses:
        one_hot = np.eye(3)[assignments]
        return WordClasses(assignments, one_hot.T @ bigram_counts @ one_hot)

    for word in range(9):
        others = np.eye(3)[class_of] * (np.arange(9) != word)[:, None]
        context = (
            bigram_counts[word] @ others,
            bigram_counts[:, word] @ others,
            bigram_counts[word, word],
        )
        candidates = (
            build_classes(np.where(np.arange(9) == word, target, class_of))
            for target in range(3)
        )
        deltas = [
            classes.likelihood - build_classes(class_of).likelihood
            for classes in candidates
        ]
        (gains,) = build_classes(class_of).gains(
            *(np.array([arg]) for arg in (class_of[word], *context))
        )
        assert gains == pytest.approx(deltas)


def test_words_with_same_part_of_speech_share_a_class(spark):
    rng = Random(1)
    word_groups = [[f"{stem}{n}" for n in range(6)] for stem in ("the", "cat", "runs")]
    texts = (
        " ".join(rng.choice(group) for group in word_groups * 4) for _ in range(200)
    )
    model = fit_class_model(
        make_documents(spark, enumerate(texts)),
        LanguageModelParams(classes=3, rounds=4),
    )
    group_classes = [
        set(get_word_classes(model, group).values()) for group in word_groups
    ]
    assert sorted(map(tuple, group_classes)) == [(0,), (1,), (2,)]


def test_words_with_twenty_occurrences_are_clustered_individually_in_large_corpus(
    spark,
):
    texts = ["the cat " * 1000] * 800 + ["the xing the cat", "the cat ying cat"] * 20
    model = fit_class_model(
        make_documents(spark, enumerate(texts)),
        LanguageModelParams(classes=2, rounds=2),
    )
    assert model.n_tokens > 20 * 2**16
    class_of = get_word_classes(model, ["the", "cat", "xing", "ying"])
    assert class_of["xing"] == class_of["cat"] != class_of["ying"] == class_of["the"]


def test_classes_and_scores_are_independent_of_broadcast_threshold(spark):
    rng = Random(4)
    words = [f"w{n}" for n in range(150)]
    weights = [1 / (n + 1) for n in range(150)]
    docs = make_documents(
        spark, ((n, " ".join(rng.choices(words, weights, k=80))) for n in range(100))
    )
    baseline, hybrid = (
        fit_class_model(
            docs, LanguageModelParams(classes=5, carried_share=share, rounds=2)
        )
        for share in (0, 0.02)
    )
    assert baseline.other_classes.isEmpty() and hybrid.other_classes.count() > 50 > len(
        hybrid.frequent.words
    )
    assert get_word_classes(hybrid, words) == get_word_classes(baseline, words)
    assert_same_rows(
        hybrid.score(docs), [tuple(row) for row in baseline.score(docs).collect()]
    )


def test_classes_and_scores_are_independent_of_shard_size(spark, monkeypatch):
    rng = Random(5)
    words = [f"w{n}" for n in range(150)]
    weights = [1 / (n + 1) for n in range(150)]
    docs = make_documents(
        spark, ((n, " ".join(rng.choices(words, weights, k=80))) for n in range(100))
    )
    params = LanguageModelParams(classes=5, carried_share=0.02, rounds=1)
    baseline = fit_class_model(docs, params)
    for limit in ("PAIRS_PER_SHARD", "LINKS_PER_BLOCK", "WORDS_PER_SHARD"):
        monkeypatch.setattr(f"loanloom.llm.word_classes.{limit}", 100)
    sharded = fit_class_model(docs, params)
    assert get_word_classes(sharded, words) == get_word_classes(baseline, words)
    assert_same_rows(
        sharded.score(docs), [tuple(row) for row in baseline.score(docs).collect()]
    )


def test_fit_stages_compact_bigrams_and_one_context_table_at_a_time(spark, monkeypatch):
    rng = Random(6)
    words = [f"w{n}" for n in range(1000)]
    texts = [rng.choices(words, k=1000) for _ in range(200)]
    original_staged = scratch.staged
    staged_bytes = {}
    context_paths = []
    live_table_counts = []

    def spy_staged(df, purpose: str):
        folder = original_staged(df, purpose)
        path = Path(urlparse(folder.path).path)
        staged_bytes[purpose] = sum(
            file.stat().st_size for file in path.glob("*.parquet")
        )
        if purpose == "word-contexts":
            context_paths.append(path)
            live_table_counts.append(
                sum(context_path.exists() for context_path in context_paths)
            )
        return folder

    monkeypatch.setattr(scratch, "staged", spy_staged)
    fit_class_model(
        make_documents(spark, enumerate(map(" ".join, texts))),
        LanguageModelParams(classes=4, rounds=2),
    )
    n_bigrams = len({bigram for text in texts for bigram in pairwise(text)})
    assert live_table_counts == [1, 1, 1]
    assert 0 < staged_bytes["pairs"] + staged_bytes["word-neighbours"] < 4 * n_bigrams


def test_unknown_words_are_classified_by_suffix(spark):
    rng = Random(3)

    def make_text(*suffixes: str) -> str:
        return " ".join(f"{rng.getrandbits(60)}{suffix}" for suffix in suffixes * 10)

    train_df = make_documents(
        spark, ((n, make_text("ous", "ity", "ize")) for n in range(100))
    )
    model = fit_class_model(train_df, LanguageModelParams(classes=4))
    unseen_df = make_documents(
        spark,
        [(1, make_text("ous", "ity", "ize")), (2, make_text("ity", "ous", "ize"))],
    )
    ordered, permuted = model.score(unseen_df).orderBy("doc_id").collect()
    assert (
        ordered.unigram_score == permuted.unigram_score
        and ordered.score > permuted.score + 30
    )


def test_scores_match_reference_when_most_words_are_not_broadcast(spark):
    rng = Random(2)
    rows = [(n, generate_text(rng, 60)) for n in range(60)] + edge_case_rows()
    train_tokens = [tokenize(text) for _, text in rows[10:]]
    params = LanguageModelParams(classes=4, carried_share=3e-4, rounds=2)
    model = fit_class_model(make_documents(spark, rows[10:]), params)

    counts = Counter(token for tokens in train_tokens for token in tokens)
    words = list({word for _, text in rows for word in tokenize(text)[:-1]})
    class_of = get_word_classes(model, words) | {END_TOKEN: 4}
    suffix_classes = model.frequent.class_of[:NUM_SUFFIX_BUCKETS]
    assert (
        10
        < len(model.frequent.unit_words)
        < len(model.frequent.words)
        < len(counts) / 100
    )
    transition_counts = np.zeros((5, 5))
    mass = 0.1 * np.bincount(suffix_classes, minlength=5)
    for tokens in train_tokens:
        for first, second in pairwise([END_TOKEN, *tokens]):
            transition_counts[class_of[first], class_of[second]] += 1
    for token, count in counts.items():
        mass[class_of[token]] += count + 0.1
    transition_probs = (transition_counts + 5 * mass / mass.sum()) / (
        transition_counts.sum(axis=1, keepdims=True) + 5
    )

    def bigram_prob(prev_token: str, token: str) -> float:
        token_class = class_of[token]
        return (
            transition_probs[class_of[prev_token], token_class]
            * (counts[token] + 0.1)
            / mass[token_class]
        )

    def expected_score(text: str | None) -> float:
        return sum(
            log10(bigram_prob(*bigram))
            for bigram in pairwise([END_TOKEN, *tokenize(text)])
        )

    oov_prob = sum(
        transition_probs[class_of["ka"], class_id] * 0.1 / mass[class_id]
        for class_id in suffix_classes
    )
    assert oov_prob + sum(
        bigram_prob("ka", token) for token in counts
    ) == pytest.approx(1)
    expected = [
        (n, *expected_unigram_stats(text, counts, counts.total()), expected_score(text))
        for n, text in rows
    ]
    assert_same_rows(
        model.score(make_documents(spark, rows)).drop("perplexity"), expected
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = fit_class_model(make_documents(spark, []), LanguageModelParams(rounds=1))
    expected = (
        1,
        3,
        0,
        0.0,
        -3 * log10(NUM_SUFFIX_BUCKETS + 1),
        NUM_SUFFIX_BUCKETS + 1.0,
    )
    assert_same_rows(model.score(make_documents(spark, [(1, "a b")])), [expected])
    assert model.score(make_documents(spark, [])).isEmpty()


def test_model_outperforms_baseline_on_held_out_documents(spark, small_dir):
    rows = read_sample_rows(small_dir)
    held_out = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n, _ in rows}
    counts = Counter(
        token for n, text in rows if not held_out[n] for token in tokenize(text)
    )
    total = counts.total()
    actual = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows(
        [
            (r.doc_id, r.held_out, r.train_tokens, r.n_tokens, r.n_known, r.base_score)
            for r in actual
        ],
        [
            (n, held_out[n], total, *expected_unigram_stats(text, counts, total))
            for n, text in rows
        ],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
