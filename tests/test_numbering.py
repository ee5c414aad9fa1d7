"""Tests that global row numbers are consecutive regardless of partition and file layout."""

import pytest
from pyspark.sql.functions import col

from postlytics.operators.ordering import with_global_row_number
from postlytics.sources.scratch import count_materialized_rows_per_task
from tests.support import make_df, rows


def test_materialized_rows_are_scanned_once(spark, scratch):
    numbered = with_global_row_number(spark.range(0, 100, 1, 4), [], "number", scratch)
    assert numbered._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert rows(numbered) == [(row_id, row_id + 1) for row_id in range(100)]


def test_empty_and_multi_file_partitions_leave_no_gaps(spark, scratch, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "3"})
    ids = [*range(10, 20), *range(33, 38)]
    numbered = with_global_row_number(
        spark.range(0, 50, 1, 5).where(col("id").isin(ids)), [], "number", scratch
    )
    assert rows(numbered, "number", "id") == list(enumerate(ids, 1))


@pytest.mark.parametrize("texts", [[], [None, None, "", "a", "a"]])
@pytest.mark.parametrize("order", [[], ["text"]])
def test_row_numbering_handles_nulls_duplicates_and_empty_input(
    spark, scratch, texts, order
):
    numbered = with_global_row_number(
        make_df(spark, "text string", [(text,) for text in texts]),
        order,
        "number",
        scratch,
    )
    assert numbered.dtypes == [("text", "string"), ("number", "bigint")]
    assert rows(numbered, "number", "text") == list(enumerate(texts, 1))


def test_counts_rows_per_task_when_path_needs_escaping(spark, tmp_path):
    path = str(tmp_path / "50% of a+b")
    spark.range(0, 6, 1, 2).write.parquet(path)
    assert count_materialized_rows_per_task(spark.read.parquet(path)) == [3, 3]
