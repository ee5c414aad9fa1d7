"""Tests that user-defined word lists give the same results below and above the broadcast size limit."""

import pytest

from postlytics.operators.watchlists import label_with_lists, screen_posts
from postlytics.plans.catalog import get_reference_sql
from postlytics.sources.stored import read_table
from tests.support import assert_matches_sql, make_df, rows


@pytest.mark.parametrize("limit", [10_000, 0], ids=["broadcast", "joined"])
def test_screen_posts_counts_overlapping_terms_and_breaks_ties_by_longest_match(
    spark, limit
):
    terms = [
        " SOL ",
        "sol",
        "sol y mar sin fin de verano",
        "y mar",
        ".*",
        "😀",
        "",
        None,
    ]
    word_lists_df = make_df(
        spark,
        "word_lists",
        [("a", "sensitive", term) for term in terms] + [("b", "positive", "sol")],
    )
    texts = [
        "😀 giraSOL y mar sin fin de verano, sol",
        "sol y mar sin fin de verano",
        "x.*",
        "xy",
        "",
        None,
    ]
    posts_df = make_df(spark, "post_id bigint, text string", enumerate(texts))
    assert rows(screen_posts(posts_df, word_lists_df, limit)) == [
        (0, "a", 4, "😀"),
        (1, "a", 3, "sol y mar sin fin de verano"),
        (2, "a", 1, ".*"),
    ]


@pytest.mark.parametrize(
    ("apply", "query"),
    [
        (label_with_lists, "sentiment_custom_lists"),
        (screen_posts, "alerts_custom_watchlists"),
    ],
)
def test_join_fallback_above_broadcast_limit_matches_reference_sql(
    spark, awkward_dir, apply, query
):
    posts_df, word_lists_df = (
        read_table(spark, awkward_dir, name) for name in ("raw_posts", "word_lists")
    )
    assert_matches_sql(
        apply(posts_df, word_lists_df, max_broadcast_characters=0),
        awkward_dir,
        get_reference_sql(query),
    )


@pytest.mark.parametrize("apply", [label_with_lists, screen_posts])
def test_lists_with_only_blank_or_null_terms_are_ignored(spark, apply):
    word_lists_df = make_df(
        spark, "word_lists", [("a", "sensitive", " "), ("a", "positive", None)]
    )
    assert apply(
        make_df(spark, "post_id bigint, text string", [(1, "a b")]), word_lists_df
    ).isEmpty()
