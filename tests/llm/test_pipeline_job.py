"""Tests for the pipeline job: each stage writes one table, and a restart skips completed stages."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import make_documents
from tests.support import rows


def make_filter_stage(condition):
    return lambda spark, docs, sf_dir: docs.where(condition)


def test_restart_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    make_documents(spark, ["a", "b", "c", "d"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = tmp_path / "out"
    failing_stage = make_filter_stage(
        "assert_true(doc_id != 3, 'planned failure') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 0")), ("second", failing_stage)],
    )
    with pytest.raises(PySparkException, match="planned failure"):
        corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert [stage_dir.name for stage_dir in output_dir.glob("[!_.]*")] == ["first"]

    retry_stages = [
        ("first", failing_stage),
        ("second", make_filter_stage("doc_id < 3")),
        ("third", make_filter_stage("false")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", retry_stages)
    capsys.readouterr()
    corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert capsys.readouterr().out.splitlines() == [
        "first: 3 rows",
        "second: 2 rows",
        "third: 0 rows",
    ]
    assert rows(spark.read.parquet(str(output_dir / "second"))) == [(1, "b"), (2, "c")]
