"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

import numpy as np

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    reference_token_ids,
)
from tillhouse.llm.corpus import checkpoint
from tillhouse.llm.queries import PACKING_TOKENIZER
from tillhouse.llm.tokenizing import resolve_tokenizer_path

BENCHMARK_QUESTION = " ".join(random_words(50, 20))


def write_data_dir(data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    items = docs.sparkSession.createDataFrame(
        [(1, BENCHMARK_QUESTION)], ["item_id", "text"]
    )
    items.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(random_words(doc_id, 120)) for doc_id in range(10, 20)
    }
    dirty_texts = {
        1: "too short",
        2: "### ".join(random_words(2, 120)),
        30: clean_texts[10],
        31: clean_texts[11] + " and more",
        4: " ".join([*random_words(4, 60), BENCHMARK_QUESTION.title()]),
        # This email address is fake.
        5: " ".join([*random_words(5, 60), "someone@example.org"]),
    }
    docs = documents(spark, clean_texts | dirty_texts)
    data_dir = write_data_dir(tmp_path, docs)
    input_dtypes = docs.dtypes
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{30, 31, 4, 5}, {4, 5}, {5}, {5}]
    ):
        docs = checkpoint(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_dtypes
            and collect_by_doc_id(docs).keys() == clean_texts.keys() | remaining_ids
        )

    expected = clean_texts | {5: " ".join([*random_words(5, 60), "[EMAIL]"])}
    assert {
        i: (row.text, row.n_chars) for i, row in collect_by_doc_id(docs).items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    pieces = collect_by_doc_id(corpus_pipeline.pack(spark, docs, data_dir))
    token_ids = {
        doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in pieces.items()
    }
    assert token_ids == reference_token_ids(
        resolve_tokenizer_path(PACKING_TOKENIZER), expected
    )


def test_handles_edge_cases_and_empty_input(spark, odd, nothing, tmp_path):
    pieces = corpus_pipeline.run(spark, write_data_dir(tmp_path / "odd", odd)).collect()
    assert {piece.doc_id for piece in pieces} == {-(2**63), 5, 7, 8}
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path / "nothing", nothing)
        ).collect()
        == []
    )
