"""Analyze the archive's hashtag co-occurrence graph and account mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lower,
    struct,
    unix_micros,
    zeroifnull,
)

from postlytics.functions.text import extract_mentions
from postlytics.operators.graphs import (
    connected_components,
    find_communities,
    page_rank,
    tree_roots,
)
from postlytics.operators.hashtags import (
    tag_counts,
    compute_tag_cooccurrence,
    explode_hashtags,
)
from postlytics.operators.skew import HotKeys, salted_join
from postlytics.sources.scratch import ScratchSpace


def hashtag_clusters(
    archive: DataFrame,
    scratch: ScratchSpace,
    min_posts: int = 3,
    inverse_min_jaccard: int = 20,
) -> DataFrame:
    """Cluster tags into connected components, naming each cluster after its smallest tag.

    Two tags are connected if they share at least ``min_posts`` posts and their Jaccard similarity is at least
    ``1 / inverse_min_jaccard``.
    """
    edges = compute_tag_cooccurrence(archive, scratch, min_posts).where(
        f"pair_posts * {inverse_min_jaccard} >= posts_a + posts_b - pair_posts"
    )
    non_root_tags = connected_components(
        edges.selectExpr("hashtag_a AS low", "hashtag_b AS high"), scratch
    )
    non_root_tags = non_root_tags.toDF("hashtag", "cluster_name")
    members = (
        tag_counts(archive)
        .join(non_root_tags, "hashtag", "left")
        .select("hashtag", coalesce("cluster_name", "hashtag").alias("cluster_name"))
    )
    with_counts = HotKeys(non_root_tags, ["cluster_name"]).join(
        members, non_root_tags.groupBy("cluster_name").count(), "left"
    )
    return with_counts.select(
        "hashtag", "cluster_name", (zeroifnull("count") + 1).alias("cluster_size")
    )


def build_mention_edges(archive: DataFrame) -> DataFrame:
    """Build mention edges from ``source`` to ``target``, weighted by post count and excluding self-mentions."""
    return (
        archive.select(
            lower("username").alias("source"),
            explode(extract_mentions("text")).alias("target"),
        )
        .where("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def compute_author_pagerank(
    archive: DataFrame, scratch: ScratchSpace, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank and in-degree in the mention graph."""
    return page_rank(build_mention_edges(archive), scratch, iterations).toDF(
        "account", "influence", "mentioned_by"
    )


def trace_hashtag_cascades(archive: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the adoption time, parent account, cascade root and depth for each tag and account.

    Among the accounts mentioned in an account's first post with the tag, the parent is the most recent prior adopter.
    """
    posts = archive.where("username IS NOT NULL AND posted_at IS NOT NULL")
    post = struct(
        "posted_at", "post_id", extract_mentions("text").alias("mentioned")
    ).alias("post")
    adoptions = scratch.keep(
        explode_hashtags(posts, lower("username").alias("account"), post)
        .groupBy("hashtag", "account")
        .agg(F.min("post").alias("first"))
        .select(
            "hashtag",
            "account",
            col("first.posted_at").alias("adopted_at"),
            "first.mentioned",
        )
    )
    parent_adoptions = adoptions.selectExpr(
        "hashtag", "account AS parent", "adopted_at AS parent_adopted_at"
    )
    candidate_parents = adoptions.select(
        "hashtag", "account", "adopted_at", explode("mentioned").alias("parent")
    )
    parents = scratch.keep(
        salted_join(candidate_parents, parent_adoptions, ["hashtag", "parent"])
        .where("parent_adopted_at < adopted_at")
        .groupBy("hashtag", col("account").alias("node"))
        .agg(
            F.min(struct(-unix_micros("parent_adopted_at"), "parent")).parent.alias(
                "parent"
            )
        )
    )
    cascades = tree_roots(parents, ["hashtag"], scratch).join(
        parents, ["hashtag", "node"]
    )
    return adoptions.join(
        cascades.withColumnRenamed("node", "account"), ["hashtag", "account"], "left"
    ).selectExpr(
        "hashtag",
        "account",
        "adopted_at",
        "parent AS parent_account",
        "coalesce(root, account) AS root_account",
        "coalesce(depth, 0) AS depth",
    )


def detect_author_communities(archive: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Partition the mention graph into communities of accounts that mostly mention each other.

    Returns each ``account`` with its ``community`` (named after the smallest member) and that community's size,
    ``internal_share`` (the fraction of its mentions that are internal) and ``signature_hashtag``. The signature
    hashtag maximizes the community's post count for the tag times its share of all posts with that tag.
    """
    edges = scratch.keep(build_mention_edges(archive))
    members = find_communities(edges, scratch).toDF("account", "circle")
    community_stats = (
        members.groupBy("circle")
        .agg(F.min("account").alias("community"), count("*").alias("community_size"))
        .join(_compute_internal_mention_shares(edges, members), "circle")
        .join(_find_signature_hashtags(archive, members, scratch), "circle", "left")
    )
    return salted_join(members, community_stats, ["circle"]).drop("circle")


def _compute_internal_mention_shares(edges: DataFrame, members: DataFrame) -> DataFrame:
    with_source_community = salted_join(
        edges, members.toDF("source", "from_circle"), ["source"]
    )
    return (
        HotKeys(edges, ["target"])
        .join(with_source_community, members.toDF("target", "to_circle"))
        .withColumn(
            "circle", explode(array_distinct(array("from_circle", "to_circle")))
        )
        .groupBy("circle")
        .agg(
            expr(
                "sum(if(from_circle = to_circle, weight, 0)) / sum(weight) AS internal_share"
            )
        )
    )


def _find_signature_hashtags(
    archive: DataFrame, members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    account_counts = scratch.keep(
        explode_hashtags(archive, lower("username").alias("account"))
        .groupBy("account", "hashtag")
        .count()
    )
    community_counts = (
        salted_join(account_counts, members, ["account"])
        .groupBy("circle", "hashtag")
        .agg(F.sum("count").alias("posts"))
    )
    total_counts = account_counts.groupBy("hashtag").agg(
        F.sum("count").alias("all_posts")
    )
    return (
        HotKeys(account_counts, ["hashtag"])
        .join(community_counts, total_counts)
        .groupBy("circle")
        .agg(
            expr(
                "min(struct(-posts / all_posts * posts, hashtag)).hashtag AS signature_hashtag"
            )
        )
    )
