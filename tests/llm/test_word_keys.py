"""Test span hashes against the xxhash library, and index lookups against a dict."""

import numpy as np
import pytest
import xxhash

from loanloom.llm.texts import HASH_SEED
from loanloom.llm.word_keys import WordHashIndex, hash_spans, find_word_spans


def test_splits_words_on_ascii_whitespace_only():
    text = b"".join(b"a" + bytes([byte]) for byte in range(256))
    starts, lengths = find_word_spans(np.frombuffer(text, np.uint8))
    assert [
        text[start : start + length] for start, length in zip(starts, lengths)
    ] == text.split()


@pytest.mark.parametrize("size", [0, 3, 4, 8, 70, 300])
def test_span_hashes_match_xxhash(size):
    text = np.random.default_rng(size).bytes(size)
    starts, ends = np.triu_indices(size + 1)
    actual = hash_spans(np.frombuffer(text, np.uint8), starts, ends - starts)
    expected = [
        xxhash.xxh64_intdigest(text[start:end], HASH_SEED)
        for start, end in zip(starts, ends)
    ]
    assert actual.view(np.uint64).tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 2102])
def test_index_lookup_handles_shared_hash_prefixes(size):
    rng = np.random.default_rng(size)
    hashes = np.r_[rng.integers(-(2**63), 2**63, 2000), -50:50, -(2**63), 2**63 - 1]
    keys = np.sort(rng.choice(hashes, size, replace=False))
    index_by_key = {key: index for index, key in enumerate(keys.tolist())}
    assert WordHashIndex(keys).places(hashes).tolist() == [
        index_by_key.get(key, -1) for key in hashes.tolist()
    ]
