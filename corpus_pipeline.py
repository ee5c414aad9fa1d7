"""Build a training mix from raw documents: quality filtering, boilerplate removal, deduplication, decontamination
and mixing.

Every stage takes the session, the previous stage's output, and the data directory containing the labels and the
benchmark. Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``. Other columns pass through
unchanged, regardless of their names or null values. Long texts are never truncated, and empty input produces
empty output.

Usage: ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from postlytics.llm.chunks import small_buffers
from postlytics.llm.decontamination import find_overlaps
from postlytics.llm.documents import join_by_id, deduplicate_by_id
from postlytics.llm.jaccard_join import near_duplicate_groups
from postlytics.llm.line_dedup import remove_common_lines
from postlytics.llm.mixing import plan_mixture
from postlytics.llm.quality import evaluate_quality
from postlytics.llm.queries import (
    LANGUAGE_MIX,
    domain_examples,
    read_corpus_table,
    trusted_ids,
)
from postlytics.session import build_session
from postlytics.sources.folders import Folder, staging
from postlytics.sources.scratch import ScratchSpace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or whose perplexity exceeds their language's threshold.

    Null text counts as having no words, a null ``lang`` is a separate language, and documents at the threshold are kept.
    """
    docs = deduplicate_by_id(docs)
    quality_results = evaluate_quality(
        docs, trusted_ids(spark, sf_dir), ScratchSpace(spark)
    )
    return join_by_id(docs, quality_results.where("NOT keep"), "left_anti")


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    Documents with no remaining words are dropped, including those whose text was null or empty.
    """
    docs = deduplicate_by_id(docs)
    with small_buffers(spark):
        cleaned_texts = remove_common_lines(docs, ScratchSpace(spark)).select(
            "doc_id", "text"
        )
    cleaned_docs = join_by_id(docs.drop("text"), cleaned_texts).where(
        col("text").rlike(r"\S")
    )
    return cleaned_docs.withColumn("n_chars", length("text")).to(
        docs.schema.toNullable()
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents match at a Jaccard similarity of at least 80% on five-word shingles. Null and empty texts never
    match and are kept.
    """
    docs = deduplicate_by_id(docs)
    with small_buffers(spark):
        clusters = near_duplicate_groups(
            docs, ScratchSpace(spark), shingle_words=5, min_percent=80
        )
    return join_by_id(docs, clusters.where("doc_id != component_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    with small_buffers(spark):
        overlaps = find_overlaps(
            docs, read_corpus_table(spark, sf_dir, "benchmark"), ScratchSpace(spark)
        )
    return join_by_id(docs, overlaps, "left_anti")


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target proportions. Null and empty texts are dropped.

    ``copy_no`` numbers each document's copies from 1 and replaces any existing column of that name.
    """
    docs = deduplicate_by_id(docs.drop("copy_no"))
    with small_buffers(spark):
        plan = plan_mixture(
            docs, domain_examples(spark, sf_dir), LANGUAGE_MIX, ScratchSpace(spark)
        )
    copies = plan.where("copies > 0").selectExpr(
        "doc_id", "explode(sequence(1, copies)) AS copy_no"
    )
    return join_by_id(docs, copies)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return ScratchSpace(spark).keep(last_stage(spark, docs, sf_dir))


def write_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Write each stage's output to ``output_dir/<stage name>`` and yield ``(name, docs)`` as it completes.

    Each output is committed with a single rename, and stages with existing output are skipped. A failed job
    therefore resumes at the failed stage, and a different input requires a new ``output_dir``.
    """
    docs = read_corpus_table(spark, sf_dir)
    output = Folder(spark, output_dir)
    for name, stage in STAGES:
        if not (output / name).exists():
            with staging(output) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.move_to(output / name)
        docs = spark.read.parquet((output / name).path)
        yield name, docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Make a training mix, and print the rows that each stage leaves."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder that gets one table per stage; give it again to resume",
    )
    options = parser.parse_args(argv)
    for name, docs in write_stages(
        build_session("corpus-pipeline"), options.data, options.output
    ):
        print(f"{name}: {docs.count()} rows", flush=True)


if __name__ == "__main__":
    main()
