"""Tests for off-heap buffer limits in tasks. All texts are synthetic."""

import pytest

import corpus_pipeline
from postlytics.llm import kneser_ney
from postlytics.llm.chunks import chunks, small_buffers
from postlytics.llm.quality import evaluate_quality
from postlytics.sources.scratch import ScratchSpace
from tests.llm.corpus import make_documents
from tests.support import make_df, rows

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def test_quality_filter_limits_batch_bytes_without_splitting_texts(
    spark, scratch, monkeypatch
):
    rows_seen = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_chunks(batches):
        for batch in batches:
            rows_seen.add(len(batch))
            oversized_batches.add(
                int(batch.slice(0, len(batch) - 1).nbytes > 5_000_000)
            )
            yield from chunks([batch])

    monkeypatch.setattr(kneser_ney, "chunks", spy_chunks)
    sizes = [1, 2, 6000, *[1000] * 10]
    docs = make_documents(
        spark, [f"{'x' * 999} " * size for size in sizes], partitions=1
    ).selectExpr("*", "'en' AS lang")
    quality_df = evaluate_quality(
        docs, make_df(spark, "doc_id bigint", [(0,), (1,)]), scratch
    )
    assert sorted(rows(quality_df.select("doc_id", "n_words"))) == list(
        enumerate(sizes)
    )
    assert rows_seen.value >= len(sizes)
    assert oversized_batches.value == 0


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_uses_small_buffers_and_restores_session_config_on_failure(
    spark, tmp_path, monkeypatch, name
):
    docs = make_df(
        spark,
        "doc_id bigint, item_id bigint, quality int, lang string, text string",
        [(1, 1, 1, "en", "a")],
    )
    for table in ("documents", "labels", "benchmark"):
        docs.write.parquet(str(tmp_path / f"{table}.parquet"))

    def raise_with_settings(*_):
        raise OSError(
            f"{spark.conf.get(BATCH_BYTES)} bytes, vectored: {spark.conf.get(VECTORED_READS, None)}"
        )

    monkeypatch.setattr(ScratchSpace, "keep", raise_with_settings)
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match=f"^{4 << 20} bytes, vectored: false$"):
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert spark.conf.getAll == original_conf


def test_small_buffers_preserves_explicitly_enabled_vectored_reads(spark, configure):
    configure({VECTORED_READS: "true"})
    with small_buffers(spark):
        assert spark.conf.get(VECTORED_READS) == "true"
    assert spark.conf.get(VECTORED_READS) == "true"
