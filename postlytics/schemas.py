"""Explicit Spark DDL schemas for messages and stored tables. Schema inference is never used."""

# Message envelope shared by all topics. ``message_id`` is unique within a topic.
MESSAGE = (
    "message_id bigint, partition_no int, log_offset bigint, arrived_at timestamp, "
    "msg_key string, msg_value string"
)

# JSON payloads in ``msg_value``. Posts encode every field as a string, including numbers and booleans.
POST_PAYLOAD = "user string, text string, hashtag string, likes string, timestamp string, sensitive string"
TREND_PAYLOAD = "hashtag string, post_count bigint, total_likes bigint, window_start string, window_end string"
SENTIMENT_PAYLOAD = (
    "user string, hashtag string, sentiment string, score double, text string"
)
ALERT_PAYLOAD = "user string, text string, timestamp string"

# Topic names used by producers and consumers.
POSTS_TOPIC = "raw-posts"
TRENDS_TOPIC = "trending-hashtags"
SENTIMENT_TOPIC = "sentiment-events"
ALERTS_TOPIC = "alert-events"

STORED_TABLES = {
    "post_messages": MESSAGE,
    "trend_messages": MESSAGE,
    "sentiment_messages": MESSAGE,
    "alert_messages": MESSAGE,
    "raw_posts": (
        "post_id bigint, user_id string, username string, text string, hashtags array<string>, "
        "posted_at timestamp, created_at timestamp"
    ),
    "trending_hashtags": (
        "trend_id bigint, hashtag string, total_posts int, window_start timestamp, window_end timestamp, "
        "created_at timestamp"
    ),
    "sentiment_analysis": (
        "analysis_id bigint, post_id bigint, text string, sentiment string, confidence double, "
        "scored_at timestamp, created_at timestamp"
    ),
    "alert_events": (
        "alert_id bigint, user_id string, username string, text string, alert_reason string, "
        "alerted_at timestamp, created_at timestamp"
    ),
    "post_reviews": (
        "review_id bigint, post_id bigint, reviewer string, sentiment string, is_sensitive boolean, "
        "reviewed_at timestamp"
    ),
    "word_lists": "list_name string, kind string, term string",
}

# Maps each data product to its stored topic and serving table.
STORED_SINKS = {
    "trends": ("trend_messages", "trending_hashtags"),
    "sentiment": ("sentiment_messages", "sentiment_analysis"),
    "alerts": ("alert_messages", "alert_events"),
}

# Column widths of the relational serving tables, in characters.
MAX_USERNAME_LENGTH = 100
MAX_HASHTAG_LENGTH = 255
