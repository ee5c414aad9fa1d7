"""Hashtag analytics over the live posts and the archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import hashtags, networks
from postlytics.plans.inputs import read_archived_posts, read_live_posts, replay_posts
from postlytics.plans.shared_sql import (
    ARCHIVE,
    MENTIONS,
    POSTS,
    SCORE,
    TAG_USES,
    TOKENS,
)
from postlytics.sources.scratch import ScratchSpace
from postlytics.streaming.hashtags import (
    leaderboard_table,
    new_hashtag_table,
    start_leaderboard,
    start_new_hashtags,
)


def hashtags_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all hashtags from post text and count the uses missed by the single-valued hashtag field."""
    return hashtags.tags_in_text(read_live_posts(spark, sf_dir, "text", "hashtag"))


HASHTAGS_FROM_TEXT_SQL = rf"""
SELECT written AS hashtag, count(*) AS post_count, count(*) FILTER (field IS DISTINCT FROM written) AS missed_count
FROM (SELECT lower(hashtag) AS field,
             unnest(list_distinct(regexp_extract_all(lower(text), '#[\pL\pM\pN_]+'))) AS written
      FROM {POSTS})
GROUP BY written
"""


def hashtag_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each archived hashtag to its most common spelling, since variants split its trend counts."""
    return hashtags.spelling_variants(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


HASHTAG_SPELLING_VARIANTS_SQL = rf"""
WITH uses AS (
    SELECT post_id, hashtag, regexp_replace(strip_accents(lower(hashtag)), '[\pM #]', '', 'g') AS folded
    FROM {TAG_USES})
SELECT hashtag, folded, first(hashtag) OVER (PARTITION BY folded ORDER BY post_count DESC, hashtag) AS preferred,
       post_count, merged_post_count
FROM (SELECT hashtag, folded, count(*) AS post_count FROM uses GROUP BY ALL)
JOIN (SELECT folded, count(DISTINCT post_id) AS merged_post_count FROM uses GROUP BY folded) USING (folded)
"""


def hashtag_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five keywords per hashtag by TF-IDF."""
    return hashtags.extract_keywords(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


HASHTAG_KEYWORDS_SQL = rf"""
WITH uses AS (SELECT hashtag, text FROM {TAG_USES} WHERE text IS NOT NULL),
     counts AS (
         SELECT hashtag, word, count(*) AS post_count FROM (SELECT hashtag, unnest({TOKENS}) AS word FROM uses)
         WHERE regexp_full_match(word, '\pL+') GROUP BY hashtag, word),
     weights AS (
         SELECT *, round(post_count * ln(
             (SELECT count(DISTINCT hashtag) FROM uses) / count(*) OVER (PARTITION BY word)), 6) AS weight
         FROM counts)
SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY weight DESC, word))::INTEGER AS place,
       word, post_count, weight
FROM weights WHERE post_count >= 3 QUALIFY place <= 5
"""


def hashtag_hourly_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate volume, likes, authors, sentiment and alerts by hour and hashtag, with all cube subtotals."""
    return hashtags.build_hourly_scorecard(read_live_posts(spark, sf_dir))


HASHTAG_HOURLY_SCORECARD_SQL = f"""
SELECT ['hour_hashtag', 'hour', 'hashtag', 'all'][grouping(hour_start, hashtag) + 1] AS level, hour_start, hashtag,
       count(*) AS post_count, sum(likes)::BIGINT AS total_likes, count(DISTINCT username) AS author_count,
       avg(score) AS mean_score, count(*) FILTER (is_alert) AS alert_count
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM {POSTS})
WHERE hashtag IS NOT NULL AND event_time IS NOT NULL
GROUP BY CUBE (hour_start, hashtag) HAVING count(*) > 0
"""


def hashtag_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect hours in which a hashtag's volume spikes above its trailing 24-hour baseline."""
    return hashtags.detect_bursts(read_archived_posts(spark, sf_dir))


HASHTAG_BURSTS_SQL = f"""
WITH hours AS (
    SELECT hashtag, date_trunc('hour', posted_at) AS hour_start, count(*) AS post_count
    FROM {TAG_USES} WHERE posted_at IS NOT NULL GROUP BY ALL)
SELECT now.hashtag, now.hour_start, now.post_count, avg(coalesce(past.post_count, 0)) AS baseline_mean,
       stddev_pop(coalesce(past.post_count, 0)) AS baseline_stddev,
       (now.post_count - baseline_mean) / greatest(baseline_stddev, 1) AS burst_score
FROM (SELECT *, hour_start - to_hours(unnest(range(1, 25))) AS earlier FROM hours WHERE post_count > 5) AS now
LEFT JOIN hours AS past ON past.hashtag = now.hashtag AND past.hour_start = now.earlier
GROUP BY now.hashtag, now.hour_start, now.post_count
HAVING now.post_count * 24 >= 4 * sum(coalesce(past.post_count, 0))
"""


def hashtag_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return hashtags.compute_tag_cooccurrence(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


HASHTAG_PAIRS_SQL = f"""
WITH uses AS (SELECT post_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS posts FROM {TAG_USES})
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS pair_posts, a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses AS a JOIN uses AS b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.posts, b.posts HAVING count(*) >= 3
"""


def hashtag_sentiment_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hashtag's daily mean sentiment with its mean over the previous seven days."""
    return hashtags.compute_daily_sentiment(read_archived_posts(spark, sf_dir))


HASHTAG_SENTIMENT_SERIES_SQL = f"""
SELECT DISTINCT hashtag, post_day, count(*) OVER that_day AS post_count, avg(score) OVER that_day AS mean_score,
       avg(score) OVER week_before AS prior_mean_score, coalesce(mean_score * prior_mean_score < 0, false) AS flipped
FROM (SELECT hashtag, posted_at::DATE AS post_day, {SCORE} AS score
      FROM {TAG_USES} WHERE text IS NOT NULL AND posted_at IS NOT NULL)
WINDOW that_day AS (PARTITION BY hashtag, post_day),
       week_before AS (PARTITION BY hashtag ORDER BY post_day
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def hashtag_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster hashtags into connected components linked by frequent co-occurrence."""
    return networks.hashtag_clusters(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


HASHTAG_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([hashtag_a, hashtag_b]) AS near, unnest([hashtag_b, hashtag_a]) AS far
    FROM ({HASHTAG_PAIRS_SQL}) WHERE pair_posts * 20 >= posts_a + posts_b - pair_posts),
reach AS (
    SELECT hashtag, hashtag AS reached FROM {TAG_USES}
    UNION SELECT hashtag, far FROM reach JOIN links ON near = reached)
SELECT hashtag, min(reached) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY hashtag
"""


def hashtag_cascades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each hashtag's adoption cascades back to their root authors."""
    return networks.trace_hashtag_cascades(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


HASHTAG_CASCADES_SQL = f"""
WITH RECURSIVE adoptions AS (
    SELECT hashtag, lower(username) AS account, posted_at AS adopted_at, {MENTIONS} AS mentioned
    FROM {TAG_USES} WHERE username IS NOT NULL AND posted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hashtag, lower(username) ORDER BY posted_at, post_id) = 1),
parents AS MATERIALIZED (
    SELECT child.hashtag, child.account, child.adopted_at, parent.account AS parent_account
    FROM (SELECT *, unnest(list_append(mentioned, NULL)) AS named FROM adoptions) AS child
    LEFT JOIN adoptions AS parent
        ON parent.hashtag = child.hashtag AND parent.account = named AND parent.adopted_at < child.adopted_at
    QUALIFY row_number() OVER (
        PARTITION BY child.hashtag, child.account ORDER BY parent.adopted_at DESC NULLS LAST, parent.account) = 1),
chains AS (
    SELECT *, account AS root_account, 0 AS depth FROM parents WHERE parent_account IS NULL
    UNION ALL
    SELECT parents.*, root_account, depth + 1
    FROM chains JOIN parents ON parents.hashtag = chains.hashtag AND parents.parent_account = chains.account)
SELECT * FROM chains
"""


def hashtag_leaderboard_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten hashtags by cumulative post count at the end of the stream."""
    return replay_posts(spark, sf_dir, start_leaderboard, leaderboard_table)


HASHTAG_LEADERBOARD_STREAM_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, hashtag))::INTEGER AS place, hashtag,
       count(*) AS total_posts, sum(likes)::BIGINT AS total_likes
FROM {POSTS} WHERE hashtag IS NOT NULL GROUP BY hashtag QUALIFY place <= 10
"""


def new_hashtags_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streamed hashtags that are absent from the archive and appear in more than five posts."""
    start_query = partial(
        start_new_hashtags, archive=read_archived_posts(spark, sf_dir)
    )
    return replay_posts(spark, sf_dir, start_query, new_hashtag_table)


NEW_HASHTAGS_STREAM_SQL = f"""
SELECT tag AS hashtag, count(*) AS post_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT lower(hashtag) AS tag, arrived_at FROM {POSTS})
ANTI JOIN (SELECT lower(unnest(tags)) AS tag FROM {ARCHIVE}) USING (tag)
WHERE tag <> '' GROUP BY tag HAVING count(*) > 5
"""
