"""Rebuild the three derived topics from a stored log of posts, without running the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, inline, lit, struct, when

from postlytics.functions.alerts import SENSITIVE_PHRASES, is_alert
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon
from postlytics.operators.messages import (
    encode_alert_message,
    encode_sentiment_message,
    encode_trend_message,
)
from postlytics.operators.sentiment import label_posts
from postlytics.operators.trends import DEFAULT_RULE, TrendRule, trending_windows
from postlytics.schemas import ALERTS_TOPIC, SENTIMENT_TOPIC, TRENDS_TOPIC
from postlytics.sources.scratch import ScratchSpace


def build_derived_messages(
    posts: DataFrame,
    scratch: ScratchSpace,
    rule: TrendRule = DEFAULT_RULE,
    lexicon: Lexicon = DEFAULT_LEXICON,
    phrases: Sequence[str] = SENSITIVE_PHRASES,
) -> DataFrame:
    """Return ``topic``, ``msg_key`` and ``msg_value`` for all sentiment labels, alerts and final trend counts.

    Every alert is also a labelled post, so one pass produces both message types. The posts are materialized
    first, so the trend aggregation reads three columns instead of parsing every message again.
    """
    fields = (
        "username",
        "text",
        "hashtag",
        "likes",
        "event_time",
        "raw_timestamp",
        "sensitive",
    )
    posts = scratch.keep(posts.select(*fields))

    def with_topic(topic: str, message: list[Column]) -> Column:
        return struct(lit(topic).alias("topic"), *message)

    sentiment = with_topic(SENTIMENT_TOPIC, encode_sentiment_message())
    alert = with_topic(ALERTS_TOPIC, encode_alert_message())
    post_messages = array_compact(array(sentiment, when(is_alert(phrases), alert)))
    trend_messages = trending_windows(posts, rule).select(
        lit(TRENDS_TOPIC).alias("topic"), *encode_trend_message()
    )
    return (
        label_posts(posts, lexicon)
        .select(inline(post_messages))
        .unionByName(trend_messages)
    )
