"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import sys
import unicodedata
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from loanloom.llm import queries
from loanloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpeTokenizer
from loanloom.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import make_documents, edge_case_rows, read_sample_rows
from tests.results import sort_rows


def load_encoders(filename: str) -> tuple[ByteBpeTokenizer, tiktoken.Encoding]:
    lines = map(bytes.split, resolve_tokenizer_path(filename).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpeTokenizer.from_file(resolve_tokenizer_path(filename)), reference


@pytest.fixture(scope="module")
def encoders() -> tuple[ByteBpeTokenizer, tiktoken.Encoding]:
    return load_encoders(queries.BPE_RANKS_FILE)


def assert_same_ids(
    encoders: tuple[ByteBpeTokenizer, tiktoken.Encoding], texts: list[str]
) -> None:
    tokenizer, reference = encoders
    ids = tokenizer.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode_lists(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.text("ab 's\n\t\x1c\x85é1.漢\U0001f600", max_size=40), min_size=1
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(encoders, texts):
    assert_same_ids(encoders, texts)


def test_pretokenization_matches_tiktoken_across_unicode_categories(encoders):
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in "Cn Cs Co"
    ]
    assert_same_ids(
        encoders,
        [f"a{c}'s {c}1  {c}" for c in assigned[:0x3100] + assigned[0x3100::23]],
    )


@pytest.mark.parametrize("length", [5, 33, 512, 513, 20_000])
def test_merge_ties_resolve_to_leftmost_pair(encoders, length):
    random_text = "".join(Random(length).choices("abt", k=length))
    assert_same_ids(
        encoders,
        ["a" * length, "=" * length, " " * length + "x", random_text, "<|endoftext|>"],
    )


def test_encodes_multilingual_vocabulary_and_tokens_unreachable_by_merges():
    assert_same_ids(
        load_encoders("byte_bpe_multi_50k.tiktoken"), ["Grüße, 世界! Привет мир", ""]
    )
    ranks = {bytes([n]): n for n in range(256)} | {b"abc": 300}
    assert ByteBpeTokenizer(ranks).encode_texts(
        pa.array(["abc", "abca"])
    ).to_pylist() == [[300], [*b"abca"]]


def test_edge_case_rows_round_trip_and_unknown_ids_decode_to_null(spark, encoders):
    tokenizer, _ = encoders
    decoded_df = make_documents(spark, edge_case_rows()).select(
        "doc_id", tokenizer.decode(tokenizer.encode())
    )
    assert sort_rows(decoded_df) == sort_rows(
        (n, (text or "").encode()) for n, text in edge_case_rows()
    )
    ids_df = spark.sql(
        "VALUES (array(64)), (array(64, 99999)), (array(NULL)), (NULL) AS lists(ids)"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"a",
        None,
        None,
        b"",
    ]
    assert make_documents(spark, []).select(tokenizer.encode()).isEmpty()


def test_query_token_counts_and_checksums_match_tiktoken(spark, small_dir, encoders):
    def compute_summary(text: str) -> tuple:
        ids = encoders[1].encode_ordinary(text)
        checksums = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return len(ids), *checksums

    expected = [
        (doc_id, *compute_summary(text))
        for doc_id, text in sorted(read_sample_rows(small_dir))
    ]
    assert sort_rows(queries.byte_bpe_round_trip(spark, small_dir)) == expected
