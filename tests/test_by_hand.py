"""Edge cases for ties, nulls and boundaries, with hand-computed expected results. The posts are synthetic."""

import json
import math

import pytest

from postlytics.plans.catalog import QUERIES
from postlytics.schemas import STORED_TABLES
from tests.support import timestamp_at, post, rows, write_tables

HOUR = 3600


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that collects a query's rows over the given tables; all other tables are empty."""

    def run_query(name, *columns, **tables):
        write_tables(tmp_path, dict.fromkeys(STORED_TABLES, ()) | tables)
        return rows(QUERIES[name](spark, str(tmp_path)), *columns)

    return run_query


def log(*payloads):
    """Build message rows with consecutive ids from 0; a payload may be paired with its arrival time in seconds."""
    timed_payloads = [
        payload if isinstance(payload, tuple) else (payload, 0) for payload in payloads
    ]
    return [
        (offset, 0, offset, timestamp_at(second), None, payload)
        for offset, (payload, second) in enumerate(timed_payloads)
    ]


def archive(*posts):
    return [{"post_id": post_id, **fields} for post_id, fields in enumerate(posts)]


def update(hashtag, second, count):
    return json.dumps(
        {
            "hashtag": hashtag,
            "window_start": timestamp_at(second).isoformat(),
            "post_count": count,
        }
    )


def test_burst_requires_over_five_posts_and_at_least_four_times_the_trailing_average(
    run,
):
    hourly_counts = [
        ("#four", 0, 36),
        ("#four", 24, 6),
        ("#less", 0, 37),
        ("#less", 24, 6),
        ("#five", 0, 5),
        ("#less", 49, 6),
    ]
    posts = [
        {"hashtags": [tag, tag], "posted_at": timestamp_at(hour * HOUR)}
        for tag, hour, n in hourly_counts
        for _ in range(n)
    ]
    stddev = math.sqrt(36**2 / 24 - 1.5**2)
    assert run(
        "hashtag_bursts", raw_posts=archive(*posts, {"hashtags": ["#five"]})
    ) == [
        ("#four", timestamp_at(0), 36, 0, 0, 36),
        (
            "#four",
            timestamp_at(24 * HOUR),
            6,
            1.5,
            pytest.approx(stddev),
            pytest.approx(4.5 / stddev),
        ),
        ("#less", timestamp_at(0), 37, 0, 0, 37),
        ("#less", timestamp_at(49 * HOUR), 6, 0, 0, 6),
    ]


def test_keywords_require_three_posts_and_break_ties_alphabetically(run):
    tag_a_posts = [{"hashtags": ["#a"], "text": "Mar luz sol sol hoy, @ana"}] * 3
    other_posts = [
        {"hashtags": ["#b"], "text": "sol"},
        {"hashtags": ["#c"]},
        {"hashtags": ["", None], "text": "luz"},
    ]
    assert run("hashtag_keywords", raw_posts=archive(*tag_a_posts, *other_posts)) == [
        ("#a", 1, "luz", 3, 2.079442),
        ("#a", 2, "mar", 3, 2.079442),
        ("#a", 3, "sol", 3, 0),
    ]


def test_hashtag_pairs_require_three_posts_and_ignore_duplicates_within_a_post(run):
    hashtag_lists = [
        ["#b", "#B", "#b"],
        ["#B", "#b", "#c"],
        ["#c", "#b", "#B", None],
        ["#b"],
        ["#d"],
        [""],
        None,
    ]
    posts = archive(*[{"hashtags": tags} for tags in hashtag_lists])
    assert run("hashtag_pairs", raw_posts=posts) == [("#B", "#b", 3, 3, 4, 3 * 5 / 12)]


def test_alert_context_covers_previous_30_minutes_excluding_alert_timestamp(run):
    payloads = [
        post(second=-1),
        post("odio", second=0),
        post(second=9, sensitive="true"),
        post(second=9),
    ]
    payloads += [post(None, second=10), post(user="ANA", second=11), post(second=1800)]
    payloads += [
        post(second=1800, sensitive="true"),
        post(user=None, second=1800, sensitive="true"),
    ]
    actual = run("alert_author_context", post_messages=log(*payloads))
    assert actual == [(2, 2, 1, 0, 1), (7, 3, 1, 1, 3), (8, 0, 0, 0, None)]


def test_previous_rank_can_exceed_ten_and_uses_only_the_preceding_hour(run):
    first_hour_updates = [update(f"#{letter}", 3599, 7) for letter in "abcdefghijk"]
    later_updates = [
        (update("#k", HOUR, 2), 1),
        update("#k", HOUR, 9),
        update("#k", HOUR + 10, 1),
        update("#a", 3 * HOUR, 6),
    ]
    assert run(
        "top_hashtags_hourly", trend_messages=log(*first_hour_updates, *later_updates)
    )[9:] == [
        (timestamp_at(0), 10, "#j", 7, None),
        (timestamp_at(HOUR), 1, "#k", 3, 11),
        (timestamp_at(3 * HOUR), 1, "#a", 6, None),
    ]


def test_offset_gaps_duplicates_and_hot_keys_are_counted_per_partition(run):
    entries = [
        (0, 5, "b", "x"),
        (0, 6, "a", "x"),
        (0, 9, None, None),
        (0, 10**7, None, None),
        (1, 0, None, "x"),
    ]
    messages = [
        (n, partition, offset, timestamp_at(0), key, value)
        for n, (partition, offset, key, value) in enumerate(entries)
    ]
    assert run("topic_offset_audit", alert_messages=messages) == [
        ("alert_messages", 0, 4, 5, 10**7, 2, 10**7 - 8, 10**7 - 10, 1),
        ("alert_messages", 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert run("topic_key_load", alert_messages=messages) == [
        ("alert_messages", 0, 4, 2, 2, "a", 0.25),
        ("alert_messages", 1, 1, 1, 0, None, 0),
    ]


def test_lateness_threshold_is_exclusive_and_future_dated_posts_are_ignored(run):
    payloads = [
        (post(second=second), 100) for second in (105, 106, 105, 95, 94, -496)
    ] + [post(timestamp="x")]
    actual = run("late_posts_audit", post_messages=log(*payloads))
    assert actual == [
        (0, 5, 3, 0.6),
        (10, 5, 2, 0.4),
        (60, 5, 1, 0.2),
        (600, 5, 1, 0.2),
        (3600, 5, 0, 0),
    ]


def test_schema_drift_lists_top_level_fields_despite_duplicate_nested_keys(run):
    payloads = [
        ('{"text":"a","g":{"k":1,"k":2}}', 5),
        ('{"t\\u0065xt":"12", "Text":12.5}', 3),
        '{"text":1} junk',
        "[{}]",
    ]
    payloads += ['{"likes":null,"g":["\\"{"],"":false,"user":""}']
    assert run("post_schema_drift", post_messages=log(*payloads)) == [
        ("", "boolean", False, 1, timestamp_at(0)),
        ("Text", "number", False, 1, timestamp_at(3)),
        ("g", "array", False, 1, timestamp_at(0)),
        ("g", "object", False, 1, timestamp_at(5)),
        ("likes", "null", True, 1, timestamp_at(0)),
        ("text", "string", True, 2, timestamp_at(3)),
        ("user", "string", True, 1, timestamp_at(0)),
    ]


def test_phrase_accuracy_uses_majority_vote_of_distinct_reviews(run):
    posts = archive(
        *[{"text": text} for text in ("SUICIDIO", "suicidio", "suicidio", "nada")]
    )
    votes = [
        (1, 0, True),
        (2, 1, False),
        (3, 1, None),
        (4, 2, True),
        (4, 2, True),
        (5, 2, False),
        (6, 3, True),
    ]
    reviews = [
        dict(zip(("review_id", "post_id", "is_sensitive"), vote)) for vote in votes
    ]
    actual = run("alert_phrase_accuracy", raw_posts=posts, post_reviews=reviews)
    assert [row for row in actual if row[1]] == [
        ("any phrase", 2, 1, 0.5, 0.5),
        ("suicidio", 2, 1, 0.5, 0.5),
    ]


def test_campaign_requires_six_deduplicated_posts_in_one_window(run):
    campaign_posts = [
        post("vota", f"bot{second % 2}", second=second) for second in range(294, 301)
    ]
    assert run(
        "repeated_text_campaigns",
        post_messages=log(*campaign_posts, *campaign_posts, *[post()] * 9),
    ) == [("vota", timestamp_at(0), 6, 2)]
