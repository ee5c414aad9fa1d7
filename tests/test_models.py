"""Tests that models outperform simple baselines on holdout posts and handle edge cases."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit

from postlytics.models import classifiers, topics
from postlytics.models.forecast import forecast_volume
from postlytics.plans import models
from postlytics.plans.shared_sql import (
    ARCHIVE,
    POSTS,
    REVIEWED_POSTS,
    SCORE,
    TAG_USES,
    sentiment_label_sql,
)
from postlytics.sources.stored import read_table
from tests.support import assert_matches_sql, make_df, rows, fetch_sql_row

LAST_WEEK = "TIMESTAMP '2025-02-22'"
LAST_HOUR = "TIMESTAMP '2025-03-01 03:00:00'"


def test_sentiment_model_outperforms_lexicon_baseline(spark, stored_dir):
    accuracy_sql = f"""
        SELECT avg((sentiment = reviewed)::INTEGER), avg(({sentiment_label_sql(SCORE)} = reviewed)::INTEGER)
        FROM predicted JOIN {REVIEWED_POSTS} USING (post_id)"""
    model_accuracy, baseline_accuracy = fetch_sql_row(
        stored_dir, accuracy_sql, predicted=models.sentiment_model(spark, stored_dir)
    )
    assert model_accuracy > max(baseline_accuracy, 0.55)


def test_flagged_posts_get_higher_risk_scores(spark, stored_dir):
    auc_sql = f"""
        WITH scored AS (SELECT sensitive, risk FROM risks JOIN {POSTS} USING (message_id))
        SELECT avg((sign(flagged.risk - other.risk) + 1) / 2)
        FROM scored AS flagged JOIN scored AS other ON flagged.sensitive = 'true' AND other.sensitive = 'false'"""
    assert (
        fetch_sql_row(
            stored_dir, auc_sql, risks=models.sensitive_model_stream(spark, stored_dir)
        )[0]
        > 0.85
    )


def test_likes_model_outperforms_mean_baseline(spark, stored_dir):
    mean_sql = f"""
        SELECT avg(ln(1.0 + likes)) FROM {POSTS} WHERE text IS NOT NULL AND likes >= 0 AND arrived_at < {LAST_HOUR}"""
    mae_ratio_sql = f"SELECT avg(abs(log_likes - predicted_log_likes)) / avg(abs(log_likes - ({mean_sql}))) FROM predicted"
    assert (
        fetch_sql_row(
            stored_dir, mae_ratio_sql, predicted=models.likes_model(spark, stored_dir)
        )[0]
        < 0.7
    )


def test_hashtag_suggestions_outperform_popularity_baseline(spark, stored_dir):
    lift_sql = f"""
        WITH uses AS (SELECT * FROM {TAG_USES} WHERE text IS NOT NULL),
             popular AS (SELECT hashtag FROM uses WHERE posted_at < {LAST_WEEK} GROUP BY 1 ORDER BY -count(*) LIMIT 3)
        SELECT (SELECT count(DISTINCT post_id) FROM uses JOIN suggested USING (post_id, hashtag))
            / (SELECT count(DISTINCT post_id) FROM uses JOIN popular USING (hashtag) WHERE posted_at >= {LAST_WEEK})"""
    assert (
        fetch_sql_row(
            stored_dir,
            lift_sql,
            suggested=models.hashtag_suggestions(spark, stored_dir),
        )[0]
        > 3
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, stored_dir):
    validation_sql = f"""
        WITH days AS (SELECT hashtag, posted_at::DATE AS post_day, count(*) AS posts FROM {TAG_USES} GROUP BY ALL)
        SELECT bool_and(actual_posts = coalesce(posts, 0)),
               sum(abs(actual_posts - forecast_posts)) < sum(abs(actual_posts - coalesce(earlier, 0)))
        FROM forecast LEFT JOIN days USING (hashtag, post_day)
        LEFT JOIN (SELECT hashtag, post_day + 7 AS post_day, posts AS earlier FROM days) USING (hashtag, post_day)"""
    assert fetch_sql_row(
        stored_dir,
        validation_sql,
        forecast=models.hashtag_volume_forecast(spark, stored_dir),
    ) == (True, True)


def test_holdout_posts_do_not_leak_into_forecast(spark, scratch, stored_dir):
    def collect_forecast(archive):
        return rows(
            forecast_volume(archive, models.ARCHIVE_START, scratch).drop("actual_posts")
        )

    all_posts = read_table(spark, stored_dir, "raw_posts")
    assert collect_forecast(all_posts) == collect_forecast(
        all_posts.where(col("posted_at") < models.ARCHIVE_SPLIT)
    )


@pytest.mark.parametrize(
    ("query", "is_valid", "expected"),
    [
        (
            models.sentiment_model,
            "sentiment IN ('positivo', 'negativo', 'neutro') AND confidence BETWEEN 0 AND 1",
            f"SELECT post_id FROM {ARCHIVE} WHERE text IS NOT NULL AND posted_at >= {LAST_WEEK}",
        ),
        (
            models.sensitive_model_stream,
            "risk BETWEEN 0 AND 1",
            f"SELECT message_id FROM {POSTS} WHERE text IS NOT NULL AND arrived_at >= {LAST_HOUR}",
        ),
        (
            models.likes_model,
            "predicted_log_likes BETWEEN 0 AND 100",
            f"SELECT message_id FROM {POSTS} WHERE text IS NOT NULL AND likes >= 0 AND arrived_at >= {LAST_HOUR}",
        ),
        (
            models.hashtag_suggestions,
            "hashtag != ''",
            f"SELECT post_id FROM {ARCHIVE}, range(3) WHERE text IS NOT NULL AND posted_at >= {LAST_WEEK}",
        ),
    ],
    ids=["sentiment", "risk", "likes", "suggestions"],
)
def test_every_holdout_post_gets_valid_prediction_on_edge_case_data(
    spark, awkward_dir, query, is_valid, expected
):
    predictions = query(spark, awkward_dir)
    assert_matches_sql(
        predictions.where(is_valid).select(predictions.columns[0]),
        awkward_dir,
        expected,
    )


PERTURB_LATER_MESSAGES = (
    f"if(arrived_at < {LAST_HOUR}, msg_value, "
    """regexp_replace(replace(msg_value, '"true"', '"false"'), '"likes": "[05]"', '"likes": "77"'))"""
)


@pytest.mark.parametrize(
    ("query", "table", "column", "spoiled"),
    [
        (models.likes_model, "post_messages", "msg_value", PERTURB_LATER_MESSAGES),
        (
            models.sensitive_model_stream,
            "post_messages",
            "msg_value",
            PERTURB_LATER_MESSAGES,
        ),
        (
            models.hashtag_suggestions,
            "raw_posts",
            "hashtags",
            f"if(posted_at < {LAST_WEEK}, hashtags, array('#z'))",
        ),
    ],
    ids=["likes", "risk", "suggestions"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, table, column, spoiled
):
    def collect_predictions(data_dir):
        return [
            value
            for row in rows(query(spark, data_dir).drop("log_likes"))
            for value in row
        ]

    perturbed_df = read_table(spark, awkward_dir, table).withColumn(
        column, expr(spoiled)
    )
    perturbed_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert collect_predictions(tmp_path) == pytest.approx(
        collect_predictions(awkward_dir)
    )


def test_rare_predictive_term_raises_risk_in_large_vocabulary(spark):
    def with_sensitive_flag(flag, texts):
        return texts.toDF("text").withColumn("sensitive", lit(flag))

    tags_expr = "array_join(transform(sequence(0, 999), n -> concat('#t', id % 270 * 1000 + n)), ' ')"
    common_df = spark.range(3 * 270).selectExpr(tags_expr)
    rare_df = make_df(spark, "text string", [("raro",)] * 2)
    train_df = with_sensitive_flag("false", common_df).union(
        with_sensitive_flag("true", common_df.union(rare_df))
    )
    test_df = make_df(spark, "text string", [("raro",), ("nuevo",)])
    risks = dict(
        rows(classifiers.predict_risk(test_df, classifiers.train_risk_model(train_df)))
    )
    assert risks["raro"] > risks["nuevo"] + 0.1


def test_topic_summary_counts_all_posts_assigns_most_and_lists_top_words(
    spark, stored_dir
):
    unassigned, *topic_rows = rows(
        models.post_topics(spark, stored_dir),
        "topic",
        "post_count",
        "size(leading_words)",
    )
    (text_count,) = fetch_sql_row(stored_dir, "SELECT count(text) FROM raw_posts")
    assert unassigned == (
        None,
        text_count - sum(count for _, count, _ in topic_rows),
        0,
    )
    assert unassigned[1] < 0.05 * text_count and {
        word_count for *_, word_count in topic_rows
    } == {10}


def test_recovers_synthetic_topics_with_or_without_hashtags(spark):
    rng = random.Random(3)
    words_by_tag = {
        "#Futbol": "gol balón equipo liga",
        "#Cocina": "sopa horno receta sal",
        None: "lluvia nube viento frío",
    }

    def generate_post(tag):
        words = [
            *rng.sample(words_by_tag[tag].split(), 3),
            rng.choice(["hoy", "ahora", "para", "@ana"]),
        ]
        return {"text": " ".join(words), "hashtags": [tag]}

    archive = make_df(
        spark,
        "raw_posts",
        [*map(generate_post, list(words_by_tag) * 80), {"text": ""}, {}],
    )
    model = topics.fit_topics(archive, topics=3)
    summary_df = topics.describe_topics(archive, model, words=4)
    empty_text_row, *topic_rows = rows(
        summary_df, "top_hashtag", "sort_array(leading_words)", "is_named"
    )
    assert empty_text_row == (None, [], False)
    assert topic_rows == [
        (tag, sorted(words_by_tag[tag].split()), tag is not None)
        for tag in (None, "#Cocina", "#Futbol")
    ]

    holdout_df = make_df(
        spark, "raw_posts", map(generate_post, list(words_by_tag) * 10)
    )
    assert (
        len(set(rows(topics.assign_topics(holdout_df, model), "hashtags[0]", "topic")))
        == 3
    )
