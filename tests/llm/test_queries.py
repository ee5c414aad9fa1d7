"""The ready-made corpus queries and the pipeline on the stored tables."""

import duckdb
import pytest

import corpus_pipeline
from postlytics.llm import queries


@pytest.fixture
def sql(stored_dir):
    """Return a function that fetches DuckDB query results over the stored tables and DataFrames passed by keyword."""

    def run_query(statement, **dataframes):
        with duckdb.connect() as connection:
            for name in ("documents", "labels", "benchmark"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{stored_dir}/{name}.parquet'"
                )
            for name, df in dataframes.items():
                connection.register(name, df.toArrow())
            return connection.sql(statement).fetchall()

    return run_query


@pytest.mark.parametrize(
    "name",
    ["common_lines_removed", "near_duplicate_components", "repeated_windows_removed"],
)
def test_query_matches_reference_sql(spark, stored_dir, sql, name):
    result = getattr(queries, name)(spark, stored_dir)
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert sorted(sql("FROM result", result=result)) == sorted(sql(statement))


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, stored_dir, sql
):
    statement = """
        SELECT count(*) = (SELECT count(*) FROM documents), sum(n_tokens) FILTER (NOT held_out) = max(train_tokens),
               sum(score - base_score) FILTER (held_out) / sum(n_tokens) FILTER (held_out) > 0.1
        FROM scores"""
    assert sql(statement, scores=queries.language_model_scores(spark, stored_dir)) == [
        (True, True, True)
    ]


def test_span_dedup_empties_long_duplicates_and_preserves_short_texts(
    spark, stored_dir, sql
):
    statement = """
        SELECT bool_and(n_removed = n_bytes AND n_spans = 1) FILTER (copies > 1 AND n_bytes >= 400),
               bool_and(kept_sha256 = sha256(text)) FILTER (n_bytes < 400 OR n_spans = 0)
        FROM spans JOIN (SELECT *, count(*) OVER (PARTITION BY text) AS copies FROM documents) USING (doc_id)"""
    assert sql(statement, spans=queries.repeated_spans_removed(spark, stored_dir)) == [
        (True, True)
    ]


def test_toxicity_model_exceeds_minimum_f1_on_held_out_documents(
    spark, stored_dir, sql
):
    statement = """
        SELECT 2 * sum(toxic * predicted) / sum(toxic + predicted)
        FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    assert (
        sql(statement, scores=queries.toxicity_scores(spark, stored_dir))[0][0] > 0.75
    )


def test_quality_filter_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, stored_dir, sql
):
    statement = "SELECT quality, avg(keep::INT) FROM verdicts JOIN labels USING (doc_id) GROUP BY quality"
    pass_rates = dict(
        sql(statement, verdicts=queries.quality_verdicts(spark, stored_dir))
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.35


def test_decontamination_flags_benchmark_quotes_with_few_false_positives(
    spark, stored_dir, sql
):
    statement = """
        SELECT EXISTS (FROM benchmark item WHERE contains(documents.text, item.text)), avg(contaminated::INT)
        FROM flags JOIN documents USING (doc_id) GROUP BY 1"""
    flag_rates = dict(
        sql(statement, flags=queries.benchmark_contamination(spark, stored_dir))
    )
    assert flag_rates[True] == 1 and flag_rates[False] < 0.005


def test_expected_token_shares_match_mixture_target(spark, stored_dir, sql):
    statement = """
        SELECT share.key, sum(rate * n_tokens * share.value) / (SELECT sum(n_tokens) FROM plan)
        FROM (SELECT *, unnest(map_entries(posteriors)) AS share FROM plan) GROUP BY 1"""
    shares = dict(sql(statement, plan=queries.mixture_rates(spark, stored_dir)))
    assert shares == pytest.approx(queries.LANGUAGE_MIX.weights, abs=1e-3)


def test_pipeline_removes_duplicates_common_lines_and_benchmark_items(
    spark, stored_dir, sql
):
    statement = """
        WITH kept AS (FROM mix WHERE copy_no = 1)
        SELECT count(*) > (SELECT count(*) / 3 FROM documents), count(DISTINCT text) = count(*),
               bool_and(n_chars = length(text)), (SELECT max(copy_no) FROM mix) > 1,
               NOT EXISTS (FROM kept, benchmark WHERE contains(kept.text, benchmark.text)),
               NOT EXISTS (
                   SELECT line FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM kept)
                   WHERE trim(line) != '' GROUP BY line HAVING count(DISTINCT doc_id) >= 10)
        FROM kept"""
    assert sql(statement, mix=corpus_pipeline.run(spark, stored_dir)) == [(True,) * 6]
