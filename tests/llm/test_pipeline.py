"""The corpus pipeline keeps clean documents and passes the same columns on."""

from __future__ import annotations

import os

import pytest

from tests.conftest import folder


def test_stages_keep_columns_and_clean_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    import corpus_pipeline

    path = folder("sf0.001")
    docs = source = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path).checkpoint()
        assert after.columns == source.columns
        assert after.count() <= docs.count()
        docs = after
    coded = corpus_pipeline.run(spark, path)
    assert coded.count() == docs.count() > source.count() // 2


def test_copies_leave_no_emptied_documents(spark):
    """Made-up documents: line deduplication takes a copy as a whole and keeps what is left of a longer text."""
    import corpus_pipeline

    def line(number: int) -> str:
        return " ".join(f"word{number}x{at}" for at in range(15))

    text = f"{line(1)}\n{line(2)}"
    rows = [(1, text), (2, text), (3, f"{text}\nshort rest"), (4, f"{text}\n{line(3)}\n{line(4)}"), (5, None), (6, "short")]
    docs = spark.createDataFrame([(number, text, "en", "s", 0) for number, text in rows], "doc_id long, text string, lang string, source string, n_chars int")
    left = {row["doc_id"]: row["text"] for row in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert left == {1: text, 4: f"{line(3)}\n{line(4)}", 5: "", 6: "short"}
