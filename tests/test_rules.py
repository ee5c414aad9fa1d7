"""Tests for the sentiment, alert and trend rules on handcrafted posts. The distressing texts are synthetic."""

import pytest

from postlytics.functions.sentiment import Lexicon
from postlytics.operators.alerts import (
    find_missed_alerts,
    raise_alerts,
    with_notification_id,
    with_notification_text,
)
from postlytics.operators.sentiment import label_posts
from postlytics.operators.trends import (
    TrendRule,
    compute_archive_trends,
    trending_windows,
)
from tests.support import timestamp_at, make_df, post, make_posts, rows


@pytest.mark.parametrize(
    ("text", "sentiment", "score"),
    [
        ("Qué día tan FANTÁSTICO", "positivo", 1.0),
        ("  triste ", "negativo", -1.0),
        ("genial  feliz\todio", "positivo", 1.0),
        ("GENIAL genial odio", "neutro", 0.0),
        ("todo mal, genial!", "neutro", 0.0),
        ("muy\xa0feliz", "neutro", 0.0),
        ("increíble", "neutro", 0.0),
        ("", "neutro", 0.0),
        pytest.param(
            "bla " * 50_000 + "odio", "negativo", -1.0, id="last word of a long text"
        ),
    ],
)
def test_sentiment_is_polarity_with_more_distinct_words(spark, text, sentiment, score):
    labelled = label_posts(make_posts(spark, [post(text), post(None)]))
    assert rows(labelled, "sentiment", "score", "confidence") == [
        (sentiment, score, 0.8)
    ]


def test_word_in_both_lexicon_lists_counts_for_both_polarities(spark):
    labelled = label_posts(
        make_posts(spark, [post("sol mar"), post("sol genial")]),
        Lexicon(("sol", "mar"), ("sol",)),
    )
    assert rows(labelled, "message_id", "sentiment") == [(0, "positivo"), (1, "neutro")]


@pytest.mark.parametrize(
    ("text", "flag", "alerts"),
    [
        ("hola", "true", 1),
        ("", "true", 1),
        ("hola", "True", 0),
        ("hola", None, 0),
        (None, "true", 0),
        ("No Quiero Vivir así", "false", 1),
        ("antisuicidios", None, 1),
        ("me quiero morir", "true", 1),
        ("depresión grave", None, 0),
        ("fin  de todo", None, 0),
    ],
)
def test_exact_flag_or_literal_phrase_raises_one_alert(spark, text, flag, alerts):
    assert (
        raise_alerts(make_posts(spark, [post(text, sensitive=flag)])).count() == alerts
    )


def test_accent_and_whitespace_normalization_finds_missed_alerts(spark):
    texts = [
        "DEPRESIÓN grave",
        "fin\xa0 de\ntodo",
        "hacerme daño",
        "hacerme daño",
        "hola",
    ]
    missed_alerts = find_missed_alerts(make_posts(spark, map(post, texts)))
    assert rows(missed_alerts, "message_id", "phrase") == [
        (0, "depresion grave"),
        (1, "fin de todo"),
        (2, "hacerme daño"),
    ]


def test_notification_quotes_post_and_renders_missing_fields_as_null(spark):
    ((body,),) = rows(
        with_notification_text(make_posts(spark, [post("100%s", None, timestamp="?")])),
        "body",
    )
    assert body.split("\n")[2:5] == ["Usuario: null", "Contenido: 100%s", "Hora: null"]


def test_notification_ids_avoid_concatenation_collisions(spark):
    similar_posts = make_posts(
        spark,
        [
            post("b", "a"),
            post("", "ab"),
            post("ab", ""),
            post("ab", None),
            post("b", "a", "#y"),
        ],
    )
    assert len(set(rows(with_notification_id(similar_posts), "notification_id"))) == 4


def test_trending_window_requires_more_than_five_posts_and_has_exclusive_end(spark):
    values = (
        [post(second=0, likes="2147483647")] * 5
        + [post(second=20, likes="?")]
        + [post(hashtag="#X")] * 5
    )
    assert rows(trending_windows(make_posts(spark, values))) == [
        ("#x", timestamp_at(0), timestamp_at(30), 6, 5 * 2147483647)
    ]


@pytest.mark.parametrize(
    "rule", [TrendRule(30, 10, 0), TrendRule(60, 60, 2), TrendRule(45, 20, 3)]
)
def test_archive_pane_aggregation_matches_window_aggregation(spark, rule):
    seconds = [(i * i) % 211 - 100 for i in range(80)]
    archive = make_df(
        spark,
        "raw_posts",
        [
            {"hashtags": ["#x", "#x", ""], "posted_at": timestamp_at(second)}
            for second in seconds
        ],
    )
    columns = ("hashtag", "window_start", "window_end", "post_count")
    expected = rows(
        trending_windows(
            make_posts(spark, [post(second=second) for second in seconds]), rule
        ),
        *columns,
    )
    assert rows(compute_archive_trends(archive, [rule]), *columns) == expected


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError, match="slide"):
        TrendRule(10, 30)
