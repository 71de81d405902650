"""Corpus pipeline tests. The texts and the email address are synthetic."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm.bpe import DEFAULT_VOCAB_FILE
from starsift.llm.storage import keep, workspace
from starsift.llm.tables import TABLE_SCHEMAS
from tests.helpers import make_df, records
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def _folder(spark, path, docs, benchmark_items=()) -> str:
    rows = [(doc_id, text, None, "web", None) for doc_id, text in docs]
    make_df(spark, rows, TABLE_SCHEMAS["documents"]).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, benchmark_items, TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(6)
    clean_text, body_text, contaminated_text, pii_text, benchmark_text = (
        generate_text(rng, 60) for _ in range(5)
    )
    docs = [
        (1, "BUY!! NOW!! " * 30),
        (2, clean_text),
        (3, f"{clean_text.title().replace('Ü', 'ü')}\n© All rights reserved."),
        (4, f"Home | News | Shop\n{body_text}"),
        (5, f"{contaminated_text} {benchmark_text}"),
        (6, f"{pii_text} Write to nobody@mail.example soon."),
    ]
    rows = records(
        corpus_pipeline.run(
            spark, _folder(spark, tmp_path, docs, [(1, benchmark_text)])
        )
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
    )
    assert {
        row["doc_id"]: reference_tokenizer.decode(row["token_ids"]) for row in rows
    } == {
        2: clean_text,
        4: body_text,
        6: f"{pii_text} Write to [EMAIL] soon.",
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    input_dir = _folder(
        spark, tmp_path, make_edge_case_documents(), [(None, None), (1, "two words")]
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    result_df = stage(spark, docs_df, input_dir)
    expected_counts = {
        "quality_rules": 9,
        "near_dedup": 10,
        "decontamination": 14,
        "pii_redaction": 15,
        "tokenization": 15,
    }
    assert result_df.count() == expected_counts[name]
    if name != "tokenization":
        assert result_df.dtypes == docs_df.dtypes
        assert collect_row_counts(result_df, "doc_id", "text") <= collect_row_counts(
            docs_df, "doc_id", "text"
        )
        assert_conflicting_columns_preserved(result_df)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = _folder(spark, tmp_path, [(n, "text") for n in range(6)])
    output_dir = tmp_path / "stages"
    calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.where("doc_id % 2 = 0")

    def filter_positive_ids(spark, docs_df, sf_dir):
        calls.append("positive")
        return docs_df.where(
            "doc_id > 0" if len(calls) > 2 else "raise_error('planned stop') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("positive", filter_positive_ids)],
    )
    with pytest.raises(PySparkException, match="planned stop"):
        corpus_pipeline.run_pipeline(spark, input_dir, str(output_dir))
    assert corpus_pipeline.run_pipeline(spark, input_dir, str(output_dir)) == {
        "documents": 6,
        "even": 3,
        "positive": 2,
    }
    assert calls == ["even", "positive", "positive"]
    assert {"1-even", "2-positive"} <= {path.name for path in output_dir.iterdir()}


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).isEmpty()


def test_workspace_is_removed_but_persisted_output_remains(spark):
    with workspace(spark, "test") as temp_workspace:
        temp_file = Path(
            temp_workspace.store(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file:")
        )
        persisted_df = keep(spark.read.parquet(str(temp_file.parent)), "test")
    assert not temp_file.parent.parent.exists() and persisted_df.count() == 3
