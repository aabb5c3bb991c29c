"""Test that each pipeline stage removes only the records it targets. All documents are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, predicted int"


def generate_text(seed: int, n_words: int = 60) -> str:
    return " ".join(
        f"w{word_id}" for word_id in random.Random(seed).sample(range(100_000), n_words)
    )


def write_inputs(spark, data_dir, texts: dict[int, str | None]) -> str:
    rows = [
        (n, text, None, ["a", "b", None][n % 3], text and len(text) or 0, 9, 9)
        for n, text in texts.items()
    ]
    spark.createDataFrame(rows + rows[:1], SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = spark.createDataFrame(
        [(1, generate_text(-1000, 20))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id) for doc_id in range(30)} | {
        30: "you stupid worthless idiot",
        31: generate_text(2),
        32: f"{generate_text(32)}\n{generate_text(3)} again",
        33: f"{'tick tock goes ' * 3000}{generate_text(33, 5)}",
        34: f"{'tick tock goes ' * 3000}{generate_text(34, 5)}",
        35: f"{generate_text(35)} {generate_text(-1000, 20)}",
        36: None,
        37: "",
    }
    data_dir = write_inputs(spark, tmp_path, texts)
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_doc_ids = {row.doc_id for row in docs.collect()}
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        dropped_ids.append(input_doc_ids - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [{30}, {31}, {34, 37}, {35}]
    expected_texts = {doc_id: texts[doc_id] for doc_id in [*range(30), 33, 36]} | {
        32: generate_text(32)
    }
    assert sorted(
        (row.doc_id, row.text, row.n_chars) for row in docs.collect()
    ) == sorted(
        (doc_id, text, len(text or "")) for doc_id, text in expected_texts.items()
    )

    balanced_docs = docs.where(docs.doc_id < 30)
    mix = corpus_pipeline.STAGES[-1][1](spark, balanced_docs, data_dir).toPandas()
    assert mix.source.fillna("none").value_counts().to_dict() == {
        "a": 5,
        "b": 10,
        "none": 15,
    }
    assert not mix.duplicated(["doc_id", "copy"]).any()


@pytest.mark.parametrize("texts", [{}, {1: "only one"}])
def test_handles_empty_and_single_document_inputs(spark, tmp_path, texts):
    mix = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, texts))
    assert [(row.doc_id, row.text) for row in mix.collect()] == list(texts.items())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_duplicate_rows_in_isolation(spark, tmp_path, name, stage):
    data_dir = write_inputs(spark, tmp_path, {})
    rows = [(1, generate_text(1), None, None, None, 9, 9)] * 4 + [(None,) * 7]
    result = stage(spark, spark.createDataFrame(rows, SCHEMA), data_dir).collect()
    assert [row.doc_id for row in result if row.text] == [1] * (
        1 if name == "simhash_near_dedup" else 4
    )
