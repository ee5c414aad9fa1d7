"""Tests that estimates stay within their error bounds on inputs too large for the sketches to be exact."""

import pytest

from postlytics.operators import sketches
from postlytics.plans import estimates
from postlytics.plans.shared_sql import POSTS, TAG_USES
from tests.support import assert_matches_sql, rows, fetch_sql_row


def test_weekly_reach_from_saved_sketches_is_close_to_exact_count(spark, stored_dir):
    validation_sql = f"""
        WITH uses AS (SELECT hashtag, posted_at::DATE AS day, user_id FROM {TAG_USES} WHERE user_id IS NOT NULL),
        exact AS (
            SELECT hashtag, day + age::INTEGER AS post_day, count(*) FILTER (age = 0) AS post_count,
                   count(DISTINCT user_id) AS authors
            FROM uses, range(7) AS ages(age) WHERE day IS NOT NULL GROUP BY ALL HAVING post_count > 0)
        SELECT count(*), count(*) FILTER (abs(week_authors - authors) <= greatest(0.05 * authors, 1))
        FROM exact FULL JOIN reach USING (hashtag, post_day, post_count)"""
    total_count, within_tolerance_count = fetch_sql_row(
        stored_dir,
        validation_sql,
        reach=estimates.hashtag_weekly_reach_approx(spark, stored_dir),
    )
    assert total_count == within_tolerance_count > 0


def test_rolling_reach_deduplicates_authors_across_days(spark):
    archive_df = spark.range(300_000).selectExpr(
        "array('#x') AS hashtags",
        "string(id % 30000 + id DIV 30000 * 5000) AS user_id",
        "timestamp_seconds(id DIV 30000 * 86400) AS posted_at",
    )
    reach = rows(
        sketches.estimate_rolling_reach(
            sketches.build_daily_author_sketches(archive_df)
        ),
        "post_day",
        "week_authors",
    )
    exact_counts = [30_000 + 5_000 * min(day, 6) for day in range(10)]
    assert [authors for _, authors in reach] == pytest.approx(exact_counts, rel=0.05)


def test_small_audience_overlap_is_exact(spark, awkward_dir):
    expected_sql = f"""
        WITH tags AS (
            SELECT hashtag, list(DISTINCT user_id) AS ids FROM {TAG_USES} WHERE user_id IS NOT NULL GROUP BY 1)
        SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, len(list_distinct(a.ids || b.ids)) AS either_authors,
               len(list_intersect(a.ids, b.ids)) AS shared_authors
        FROM tags AS a JOIN tags AS b ON a.hashtag < b.hashtag"""
    assert_matches_sql(
        estimates.hashtag_audience_overlap_approx(spark, awkward_dir),
        awkward_dir,
        expected_sql,
    )


def test_large_audience_overlap_error_is_within_four_percent_of_union(spark):
    archive_df = spark.range(100_000).selectExpr(
        "string(id) AS user_id",
        "array(if(id < 70000, '#a', ''), if(id >= 40000, '#b', '#c')) AS hashtags",
    )
    (pair,) = rows(sketches.estimate_audience_overlap(archive_df, leaders=2))
    assert pair == (
        "#a",
        "#b",
        pytest.approx(100_000, abs=4_000),
        pytest.approx(30_000, abs=4_000),
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, stored_dir):
    in_range_predicate = " AND ".join(
        f"likes_p{percentile} BETWEEN sorted[greatest(floor({percentile - 0.5} * post_count / 100), 1)::INTEGER] "
        f"AND sorted[ceil({percentile + 0.5} * post_count / 100)::INTEGER]"
        for percentile in (50, 90, 99)
    )
    validation_sql = f"""
        SELECT count(*), count(*) FILTER ({in_range_predicate})
        FROM (SELECT hashtag, count(*) AS post_count, list(likes ORDER BY likes) AS sorted
              FROM {POSTS} WHERE hashtag IS NOT NULL AND likes IS NOT NULL GROUP BY hashtag)
        FULL JOIN quantiles USING (hashtag, post_count)"""
    total_count, within_tolerance_count = fetch_sql_row(
        stored_dir,
        validation_sql,
        quantiles=estimates.likes_quantiles_approx(spark, stored_dir),
    )
    assert total_count == within_tolerance_count > 0


def test_finds_frequent_tokens_when_vocabulary_far_exceeds_sketch_size(spark):
    token_expr = "CASE WHEN id % 1000 < 2 THEN 'enough' WHEN id % 1100 = 2 THEN 'rare' ELSE 'usual' END"
    posts_df = spark.range(200_000).selectExpr(
        "id % 3 AS partition_no", f"id || ' ' || {token_expr} AS text"
    )
    token_counts = dict(
        rows(sketches.find_frequent_tokens(sketches.token_sketches(posts_df)))
    )
    assert token_counts == pytest.approx({"enough": 400, "usual": 199_418}, abs=200)
