"""Tests comparing the iterative graph algorithms with plain Python on small graphs with hubs and long chains."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from postlytics.operators.graphs import (
    connected_components,
    find_communities,
    page_rank,
    tree_roots,
)
from postlytics.operators.networks import detect_author_communities
from postlytics.operators.skew import SHARD_ROWS_SETTING
from tests.support import make_df, rows


@pytest.fixture(autouse=True)
def small_shards(configure):
    configure({SHARD_ROWS_SETTING: "10"})


def test_components_are_labelled_by_smallest_node_regardless_of_chain_length(
    spark, scratch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((300, leaf) for leaf in range(200, 240)),
        (500, 501),
    ]
    components_df = connected_components(
        make_df(spark, "low int, high int", map(sorted, edges)), scratch
    )
    expected_members = {0: range(1, 100), 200: [*range(201, 240), 300], 500: [501]}
    assert rows(components_df) == [
        (node, component_id)
        for component_id, nodes in expected_members.items()
        for node in nodes
    ]


def test_roots_are_found_at_any_depth_and_per_forest(spark, scratch):
    edges = [("deep", node, node - 1) for node in range(1, 71)] + [
        ("flat", node, 5) for node in range(6, 40)
    ]
    roots_df = tree_roots(
        make_df(spark, "forest string, node int, parent int", edges),
        ["forest"],
        scratch,
    )
    expected = [("deep", node, 0, node) for node in range(1, 71)] + [
        ("flat", node, 5, 1) for node in range(6, 40)
    ]
    assert rows(roots_df, "forest", "node", "root", "depth") == expected


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_redistributes_rank_of_dangling_nodes(spark, scratch, iterations):
    rng = random.Random(2)
    weights = {
        (rng.choice([0, rng.randrange(20)]), rng.randrange(5, 30)): n % 4 + 1
        for n in range(90)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}

    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(
        rows(page_rank(edges_df, scratch, iterations), "node", "rank")
    ) == pytest.approx(ranks, rel=1e-9)


def test_communities_stay_separate_despite_shared_hub_account(spark, scratch):
    cliques = {name: {f"{name}{member}" for member in range(7)} for name in "abcd"}
    posts = [
        {
            "username": author.upper(),
            "text": f"hola @{mentioned_user}",
            "hashtags": [f"#{name}", "#all", None],
        }
        for name, members in cliques.items()
        for author, mentioned_user in itertools.permutations(sorted(members), 2)
    ]
    posts += [
        {"username": author, "text": f"@star @{author}"}
        for members in cliques.values()
        for author in members
    ]
    posts += [{"text": "@a1"}, {"username": "silent"}]
    result = (
        detect_author_communities(make_df(spark, "raw_posts", posts), scratch)
        .toArrow()
        .to_pylist()
    )

    communities = defaultdict(set)
    for row in result:
        communities[row["community"], row["signature_hashtag"]].add(row["account"])
    assert {key: members - {"star"} for key, members in communities.items()} == {
        (f"{name}0", f"#{name}"): members for name, members in cliques.items()
    }
    sizes = Counter(row["community"] for row in result)
    assert all(
        row["community_size"] == sizes[row["community"]] and row["internal_share"] > 0.6
        for row in result
    )


def test_communities_are_merged_until_modularity_is_near_optimal(spark, scratch):
    ring = random.Random(3).sample(range(100), 100)
    edges = list(itertools.pairwise([*ring, ring[0]]))
    edges_df = make_df(
        spark, "source int, target int, weight bigint", [(*edge, 1) for edge in edges]
    )
    community_by_node = dict(rows(find_communities(scratch.keep(edges_df), scratch)))
    internal_fraction = sum(
        community_by_node[source] == community_by_node[target]
        for source, target in edges
    ) / len(edges)
    null_model_fraction = sum(
        (size / len(ring)) ** 2 for size in Counter(community_by_node.values()).values()
    )
    # The optimal modularity is 0.8 (ten arcs of ten nodes). Single-node moves alone plateau near 0.55.
    assert internal_fraction - null_model_fraction > 0.76
