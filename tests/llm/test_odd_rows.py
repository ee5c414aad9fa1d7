"""Edge cases for all operators and stages: nulls, duplicates, empty or long texts, column conflicts and empty input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from postlytics.llm.decontamination import flag_contaminated
from postlytics.llm.fingerprints import fingerprint_documents
from postlytics.llm.jaccard_join import near_duplicate_groups
from postlytics.llm.language_model import train_language_model
from postlytics.llm.line_dedup import remove_common_lines
from postlytics.llm.mixing import MixTarget, plan_mixture
from postlytics.llm.quality import evaluate_quality
from postlytics.llm.suffix_dedup import remove_repeated_spans
from postlytics.llm.toxicity import train_toxicity
from postlytics.llm.window_dedup import remove_repeated_windows
from tests.llm.corpus import TextGenerator
from tests.support import arrow_table, make_df, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "row place places count word words keep rate copies size score offset a.b".split()
)
TWIN = TextGenerator(1).text(150)
LONG = " ".join(f"w{number}" for number in range(160_000))
EDGE_CASE_ROWS = [
    (None, "no id", "en", "a", 5),
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    *[(3, TWIN, "en", "a", 1)] * 2,
    (4, TWIN, "en", None, 1),
    (5, "lesser", "en", "a", 1),
    (5, "of two", "en", "a", 1),
    (6, LONG, None, "a", 1),
]


def make_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id = 5) AS toxic")


def make_benchmark(docs):
    return docs.where("doc_id < 4").selectExpr("doc_id AS item_id", "text")


# Each entry is (operator, SQL expression over its output, expected values for documents 1 to 6).
OPERATORS = {
    "language model": (
        lambda docs, scratch: train_language_model(docs, scratch).score(docs, scratch),
        "if(score < 0, n_known, NULL)",
        [1, 1, 151, 151, 3, 160_001],
    ),
    "repeated spans": (
        remove_repeated_spans,
        "length(kept)",
        [0, 0, 0, 0, 6, len(LONG)],
    ),
    "fingerprints": (
        lambda docs, _: fingerprint_documents(docs),
        "min(doc_id) OVER (PARTITION BY fingerprint)",
        [1, 1, 3, 3, 5, 6],
    ),
    "common lines": (
        lambda docs, scratch: remove_common_lines(docs, scratch, min_documents=2),
        "text",
        ["", "", "", "", "of two", LONG],
    ),
    "near duplicates": (near_duplicate_groups, "component_id", [1, 2, 3, 3, 5, 6]),
    "toxicity": (
        lambda docs, _: train_toxicity(docs, make_labels(docs)).score(docs),
        "score BETWEEN 0 AND 1",
        [True] * 6,
    ),
    "quality": (
        lambda docs, scratch: evaluate_quality(docs, docs.where("doc_id = 3"), scratch),
        "keep",
        [False, False, True, True, True, True],
    ),
    "decontamination": (
        lambda docs, scratch: flag_contaminated(docs, make_benchmark(docs), scratch),
        "item_ids",
        [[], [], [3], [3], [], []],
    ),
    "repeated windows": (
        remove_repeated_windows,
        "text",
        ["", "", TWIN, "", "of two", LONG],
    ),
    "mixing": (
        lambda docs, scratch: plan_mixture(
            docs, docs.selectExpr("text", "lang domain"), MixTarget({"en": 1}), scratch
        ),
        "copies",
        [0, 0, 1, 1, 1, 1],
    ),
}
EXPECTED_IDS_BY_STAGE = {
    "quality_filter": [3, 4, 5, 6],
    "line_dedup": [3, 4, 5, 6],
    "near_duplicates": [1, 2, 3, 5, 6],
    "decontamination": [1, 2, 5, 6],
    "mixing": [3, 4, 5, 6],
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    tables = {
        "documents": arrow_table(DOCUMENT_SCHEMA, EDGE_CASE_ROWS),
        "labels": arrow_table(
            "doc_id bigint, quality int", [(3, 1), (3, 1), (4, None), (None, 1)]
        ),
        "benchmark": arrow_table(
            "item_id bigint, text string", [(1, TWIN), (2, None), (None, None)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_expected_row_per_non_null_doc_id(docs, scratch, name):
    operator, expression, expected = OPERATORS[name]
    assert rows(operator(docs, scratch), "doc_id", expression) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, scratch, name):
    operator, expression, _ = OPERATORS[name]
    assert (
        rows(
            operator(make_df(spark, DOCUMENT_SCHEMA, []), scratch), "doc_id", expression
        )
        == []
    )


def test_models_without_training_data_score_all_texts_equally(docs, scratch):
    docs, empty_df = docs.where("doc_id IN (4, 5)"), docs.limit(0)
    assert (
        rows(
            train_language_model(empty_df, scratch).score(docs, scratch),
            "n_known",
            "base_score",
        )
        == [(0, 0.0)] * 2
    )
    assert (
        rows(train_toxicity(docs, make_labels(empty_df)).score(docs), "round(score, 3)")
        == [(0.1,)] * 2
    )
    assert rows(evaluate_quality(docs, empty_df, scratch), "keep") == [(True,)] * 2
    plan = plan_mixture(
        docs, empty_df.selectExpr("text", "lang domain"), MixTarget({"en": 1}), scratch
    )
    assert rows(plan, "rate") == [(1.0,)] * 2


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_preserves_extra_columns_and_accepts_empty_input(
    spark, docs, odd_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, odd_dir)
    assert result_df.drop("copy_no").dtypes == docs.dtypes
    extra_cols = [f"`{column}`" for column in CONFLICTING_COLUMNS]
    assert rows(result_df, "doc_id", *extra_cols) == [
        (doc_id, *["own"] * len(extra_cols)) for doc_id in EXPECTED_IDS_BY_STAGE[name]
    ]
    assert stage(spark, docs.limit(0), odd_dir).isEmpty()
