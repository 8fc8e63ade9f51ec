"""Test sequence packing against a linear search, and token ids against the tokenizers library."""

import struct
import zlib
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanloom.llm import queries
from loanloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from loanloom.llm.tables import resolve_tokenizer_path
from loanloom.llm.token_ids import TokenEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.results import sort_rows


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE))
    )
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            pieces.append((doc_id, start, len(piece), checksum, len(ids)))
    return sort_rows(pieces)


def assert_packed(pieces: list, rows: list[tuple], capacity: int) -> dict[int, list]:
    """Assert each token is packed exactly once, with no gaps or overflow; return the pieces by sequence id."""
    assert sort_rows(piece[:5] for piece in pieces) == expected_pieces(rows, capacity)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_matches_linear_search(capacity):
    lengths, free_space = (
        sorted(Random(capacity).choices(range(1, capacity + 1), k=400), reverse=True),
        [],
    )
    for length, (sequence_id, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        free_space += [capacity] * (best_fit == capacity)
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr("loanloom.llm.token_ids.REMEMBERED_WORDS", 1500)
    rng = Random(1)
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    fragments = [*"abAs  \n.,'!|<=1éİΣ\u0301\u0338\u00a0\x1c漢", "'ll", "<|endoftext|>"]
    encoder = TokenEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(400)
        ]
        texts += [text or "" for text in EDGE_CASE_TEXTS[:-1]]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected


def test_edge_case_documents_are_split_packed_in_shards_and_assembled(spark):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, rng.randint(1, 90))) for n in range(300)
    ] + edge_case_rows()
    rows += [(400, "a " * 127), (401, "a " * 128)]
    pieces_df = tokenize_and_split(
        make_documents(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE),
        2,
        128,
    )
    packed_df = pack_pieces(pieces_df, 128, shard_pieces=300)
    sequences = assert_packed(packed_df.collect(), rows, 128)
    assembled = assemble_sequences(packed_df, pad_id=0, capacity=128).collect()
    assert len(assembled) == len(sequences)
    for sequence_id, ids, lengths in assembled:
        assert lengths == [piece.length for piece in sequences[sequence_id]]
        assert (
            ids
            == [
                *(n for piece in sequences[sequence_id] for n in piece.ids),
                *[0] * 128,
            ][:128]
        )


def test_packing_preserves_token_ids_without_passing_them_to_grouped_udf(spark, capsys):
    rng = Random(3)
    rows = [
        (n % 20, generate_text(rng, rng.randint(1, 90))) for n in range(60)
    ] + edge_case_rows()
    docs = make_documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    with_ids_df, without_ids_df = (
        pack_pieces(
            tokenize_and_split(docs, tokenizer_path, 2, 128, with_ids),
            128,
            shard_pieces=300,
        )
        for with_ids in (True, False)
    )
    with_ids_df.explain()
    (grouped_map_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "FlatMapGroups" in line
    )
    assert "ids#" not in grouped_map_node
    pieces = with_ids_df.collect()
    assert sort_rows((*piece[:5], *piece[6:]) for piece in pieces) == sort_rows(
        without_ids_df.collect()
    )
    for piece in pieces:
        assert (
            zlib.crc32(struct.pack(f"<{piece.length}I", *piece.ids)) == piece.ids_crc32
        )


def test_query_padding_is_under_one_percent(spark, medium_dir):
    pieces = queries.packed_documents(spark, medium_dir).collect()
    sequences = assert_packed(pieces, read_sample_rows(medium_dir), 4096)
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(sequences)
