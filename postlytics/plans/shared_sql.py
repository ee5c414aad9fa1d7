"""Shared DuckDB SQL fragments for the queries' SQL equivalents: message decoding and per-post rules."""

from __future__ import annotations

from postlytics.functions.alerts import SENSITIVE_PHRASES
from postlytics.functions.sentiment import DEFAULT_LEXICON

POSITIVE_WORDS = str(list(DEFAULT_LEXICON.positive))
NEGATIVE_WORDS = str(list(DEFAULT_LEXICON.negative))
PHRASES = str(list(SENSITIVE_PHRASES))


def utc_table_sql(table: str, *timestamp_columns: str) -> str:
    """Build a subquery over ``table`` that converts ``timestamp_columns`` to timezone-naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}"
        for column in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def net_sentiment_sql(tokens: str) -> str:
    return f"(len(list_intersect({tokens}, {POSITIVE_WORDS})) - len(list_intersect({tokens}, {NEGATIVE_WORDS})))"


def sentiment_label_sql(score: str) -> str:
    return f"(CASE sign({score}) WHEN 1 THEN 'positivo' WHEN -1 THEN 'negativo' WHEN 0 THEN 'neutro' END)"


def json_objects_sql(topic: str) -> str:
    """Build a subquery that parses each message value into ``doc``, which is null unless it is a JSON object."""
    return f"""(
    SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN msg_value::JSON END AS doc
    FROM {utc_table_sql(topic, "arrived_at")})"""


def _integer_field_sql(field: str, data_type: str) -> str:
    text_expr = f"(doc->>'{field}')"
    return f"CASE WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+ *') THEN try_cast({text_expr} AS {data_type}) END"


def _count_field_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc->'{field}') LIKE '%BIGINT' THEN try_cast(doc->>'{field}' AS BIGINT) END"


TOKENS = r"list_distinct(regexp_extract_all(lower(text), '[^ \t\n\v\f\r]+'))"
MENTIONS = (
    r"list_distinct([lower(name) FOR name IN regexp_extract_all(text, '@(\w+)', 1)])"
)
SCORE = (
    f"(CASE WHEN text IS NOT NULL THEN sign({net_sentiment_sql(TOKENS)})::DOUBLE END)"
)

POSTS = f"""(
    SELECT *, {SCORE} AS score,
           text IS NOT NULL AND (sensitive IS NOT DISTINCT FROM 'true'
               OR list_bool_or([contains(lower(text), phrase) FOR phrase IN {PHRASES}])) AS is_alert,
           CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN make_timestamp(millis // 1000 * 1000000) END
               AS event_time
    FROM (SELECT message_id, arrived_at, msg_value, doc, doc->>'user' AS username, doc->>'text' AS text,
                 doc->>'hashtag' AS hashtag, doc->>'sensitive' AS sensitive, doc->>'timestamp' AS raw_timestamp,
                 {_integer_field_sql("likes", "INTEGER")} AS likes, {_integer_field_sql("timestamp", "BIGINT")} AS millis
          FROM {json_objects_sql("post_messages")}))"""

WINDOWED_POSTS = f"""(
    SELECT *, make_timestamp((epoch_us(event_time) // 10000000 - unnest([0, 1, 2])) * 10000000) AS window_start
    FROM {POSTS} WHERE hashtag IS NOT NULL AND event_time IS NOT NULL)"""

TREND_UPDATES = rf"""(
    SELECT message_id, arrived_at, doc, doc->>'hashtag' AS hashtag,
           {_count_field_sql("post_count")} AS post_count, {_count_field_sql("total_likes")} AS total_likes,
           CASE WHEN regexp_full_match(doc->>'window_start', '[0-9-]+T[0-9:.]+(Z|[+-][0-9:]+)')
                THEN make_timestamp(epoch_us(try_cast(doc->>'window_start' AS TIMESTAMPTZ))) END AS window_start
    FROM {json_objects_sql("trend_messages")})"""

SENTIMENT_EVENTS = f"""(
    SELECT arrived_at, doc, doc->>'hashtag' AS hashtag, doc->>'sentiment' AS sentiment, doc->>'text' AS text
    FROM {json_objects_sql("sentiment_messages")})"""

ARCHIVE = f"""(
    SELECT *, list_distinct([tag FOR tag IN hashtags IF tag <> '']) AS tags FROM {utc_table_sql("raw_posts", "posted_at")})"""

TAG_USES = f"(SELECT *, unnest(tags) AS hashtag FROM {ARCHIVE})"

REVIEWED_POSTS = f"""(
    SELECT * FROM {ARCHIVE} JOIN (
        SELECT post_id, any_value(sentiment) AS reviewed
        FROM (SELECT post_id, sentiment FROM post_reviews WHERE sentiment IN ('positivo', 'negativo', 'neutro')
              GROUP BY post_id, sentiment
              QUALIFY rank() OVER (PARTITION BY post_id ORDER BY count(DISTINCT review_id) DESC) = 1)
        GROUP BY post_id HAVING count(*) = 1) USING (post_id)
    WHERE text IS NOT NULL)"""

TREND_ROWS = utc_table_sql(
    "trending_hashtags", "window_start", "window_end", "created_at"
)
SENTIMENT_ROWS = utc_table_sql("sentiment_analysis", "scored_at")
ALERT_ROWS = utc_table_sql("alert_events", "alerted_at")
