"""Test that each pipeline stage removes exactly the documents seeded for it."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanloom.llm.packing import assemble_sequences
from loanloom.llm.queries import PACKING_TOKENIZER_FILE
from loanloom.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import make_documents, edge_case_rows, generate_text
from tests.llm.test_packing import assert_packed

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns each stage's input, followed by the final output."""

    def run_pipeline(rows: list[tuple], labels: list[tuple]) -> list[list]:
        docs = make_documents(spark, rows)
        stage_inputs = []
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        labels_table = pa.Table.from_pylist(
            [dict(zip(LABEL_SCHEMA.names, row)) for row in labels], LABEL_SCHEMA
        )
        pq.write_table(labels_table, tmp_path / "labels.parquet")

        def spy_on(stage):
            def wrapper(session, input_df, data_dir):
                assert input_df.dtypes == docs.dtypes
                stage_inputs.append(input_df.collect())
                return stage(session, input_df, data_dir)

            return wrapper

        stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, str(tmp_path)).collect()
        return [*stage_inputs, result]

    return run_pipeline


def test_stages_remove_seeded_documents_and_pack_clean_ones(run):
    rng = Random(1)
    clean = [generate_text(rng, rng.randint(60, 120)) for _ in range(400)]
    texts = clean[:200]
    texts += [text.upper().replace(" ", "!! ### ") for text in clean[200:300]]
    texts += [f"{text} you stupid idiot" for text in clean[300:]]
    texts += [clean[0].lower(), clean[1], f"{clean[2]} more", f"{clean[2]} and more"]
    labels = [(n, int(not 200 <= n < 300), int(n >= 300)) for n in range(0, 400, 2)]
    labels += [(n, 1, 0) for n, _ in edge_case_rows()]
    rows = [
        *enumerate(texts),
        (None, clean[3]),
        (4, clean[4]),
        (5, f"{clean[5]} more"),
        *edge_case_rows(),
    ]

    *stage_inputs, pieces = run(rows, labels)
    ids_by_stage = [
        {row.doc_id for row in stage_rows} & set(range(404))
        for stage_rows in stage_inputs
    ]
    removed = [before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])]
    assert removed == [set(range(200, 300)), set(range(300, 400)), {0, 1}, {402, 403}]
    remaining = [(row.doc_id, row.text) for row in stage_inputs[-1]]
    assert [
        [n for n, text in remaining if clean[k] in (text or "")] for k in (3, 4, 5)
    ] == [[3], [4], [5]]
    assert_packed(pieces, remaining, 4096)


def test_pack_stage_output_includes_token_ids(spark, tmp_path):
    texts = ["the longer of two texts comes first", "a short one"]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER_FILE)))
    ids = [
        n
        for text in texts
        for n in (*tokenizer.encode(text, add_special_tokens=False).ids, 2)
    ]
    pieces_df = corpus_pipeline.pack(
        spark, make_documents(spark, enumerate(texts)), str(tmp_path)
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=0).collect()
    assert sequence.ids == ids + [0] * (4096 - len(ids))


def test_all_stages_handle_empty_corpus(run):
    assert run([], []) == [[]] * 6
