"""Tests for fingerprints, the Jaccard join and decontamination against exact all-pairs comparisons."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from postlytics.llm import decontamination
from postlytics.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from postlytics.llm.fingerprints import OnePermutationMinHash, fingerprint_documents
from postlytics.llm.jaccard_join import near_duplicate_groups
from postlytics.llm.signatures import prefix_signatures
from postlytics.operators.skew import SHARD_ROWS_SETTING
from tests.llm.corpus import TextGenerator, make_documents, jaccard, shingles
from tests.support import make_df, rows


def compute_signature_sets(sets, counts, percent):
    sorted_tokens = [
        [token for count, token in sorted((counts[t], t) for t in tokens) if count > 1]
        for tokens in sets
    ]
    tokens = [token for token_list in sorted_tokens for token in token_list]
    sizes = (
        np.array([len(members) for members in collection])
        for collection in (sorted_tokens, sets)
    )
    frequencies = np.array([counts[token] for token in tokens])
    set_ids, hashes = prefix_signatures(
        np.array(tokens, np.uint64), frequencies, *sizes, percent
    )
    return [set(hashes[set_ids == set_id]) for set_id in range(len(sets))]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_meeting_jaccard_threshold_share_a_signature(percent):
    rng, n_similar_pairs = random.Random(percent), 0
    for size in [*range(1, 40), 63, 64, 70, 130, 500]:
        frequencies = rng.sample([2, 20, 64], rng.randint(1, 3))
        counts = {rng.getrandbits(64): rng.choice(frequencies) for _ in range(size)}
        sorted_tokens, max_removed = (
            sorted(counts, key=lambda token: (counts[token], token)),
            size * (100 - percent) // 100,
        )
        sets = [
            set(counts),
            set(sorted_tokens[max_removed:]),
            set(counts) - set(sorted_tokens[: 2 * max_removed : 2]),
        ]
        sets += [
            set(rng.sample(sorted_tokens, size - rng.randint(0, max_removed)))
            for _ in range(12)
        ]
        signatures = compute_signature_sets(sets, counts, percent)
        for left, right in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[left] & sets[right]) >= percent * len(
                sets[left] | sets[right]
            ):
                n_similar_pairs += 1
                assert signatures[left] & signatures[right]
    assert n_similar_pairs > 1000


def test_single_shared_frequent_token_produces_no_candidate_pairs():
    sets = [{0, *range(100 * i + 1, 100 * i + 50)} for i in range(20)]
    frequent, rare = (
        compute_signature_sets(sets, defaultdict(lambda count=count: count), 80)
        for count in (64, 2)
    )
    assert max(Counter(itertools.chain(*frequent)).values()) == 1
    assert max(Counter(itertools.chain(*rare)).values()) == len(sets)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 90)])
def test_near_duplicate_groups_match_brute_force_connected_components(
    spark, scratch, configure, width, percent
):
    configure({SHARD_ROWS_SETTING: "20"})
    generator = TextGenerator(width)
    template = generator.text(150)
    passage = generator.text(300)
    edit_chain = [generator.text(200)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = edit_chain + [
        generator.edited(template, n_edits % 7) for n_edits in range(90)
    ]
    texts += [
        f"{passage} {generator.text(n_extra)}" for n_extra in range(0, 120, 6)
    ] + [generator.text(n) for n in range(40)]
    numbered_words = [f"w{i}" for i in range(width + 9)]
    texts += [
        " ".join(numbered_words[: width - 1 + size]) for size in (10, percent // 10)
    ]
    texts += ["A b", "a\nB", "É", "é", None, " "]
    generator.chance.shuffle(texts)

    sets, components = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in itertools.combinations(range(len(texts)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= percent * len(
            sets[left] | sets[right]
        ):
            min_id, max_id = sorted((components[left], components[right]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    groups = near_duplicate_groups(
        make_documents(spark, texts), scratch, width, percent, block_tokens=3000
    )
    assert rows(groups) == list(zip(itertools.count(), map(len, sets), components))


@pytest.mark.parametrize(("words", "bits"), [(12, 4), (60, 1), (2000, 8)])
def test_fingerprints_estimate_jaccard_similarity_without_bias(spark, words, bits):
    generator = TextGenerator(words)
    minhash = OnePermutationMinHash(bits=bits)
    pairs = []
    for _ in range(120):
        original = generator.words(words)
        prefix_length = generator.chance.randint(words // 2 + 1, words)
        pairs.append(
            (
                " ".join(original),
                " ".join(
                    original[:prefix_length] + generator.words(words - prefix_length)
                ),
            )
        )
    pairs_df = make_df(spark, "one string, other string", pairs)
    fingerprints = pairs_df.withColumns(
        {column: minhash.fingerprint(column) for column in pairs_df.columns}
    )
    estimates = (
        fingerprints.select(minhash.similarity("one", "other")).toArrow()[0].to_numpy()
    )
    errors = estimates - [
        jaccard(shingles(left, 5), shingles(right, 5)) for left, right in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_fingerprints_match_for_equal_sets_and_are_dissimilar_for_unrelated_sets(spark):
    texts = [
        "Uno dos  tres",
        "uno\nDOS tres",
        None,
        " ",
        "cuatro",
        TextGenerator(1).text(500),
    ]
    fingerprints = fingerprint_documents(make_documents(spark, texts))
    actual = [fingerprint for _, fingerprint in rows(fingerprints)]
    assert (
        actual[0] == actual[1]
        and actual[2] == actual[3]
        and {len(fp) for fp in actual} == {256}
    )
    minhash = OnePermutationMinHash()
    similarity_df = fingerprints.select(
        "doc_id", minhash.similarity("fingerprint", lit(actual[4]))
    )
    assert [
        round(value) if value == 1 else value < 0.1 for _, value in rows(similarity_df)
    ] == [True] * 4 + [1, True]
    assert (
        spark.range(1)
        .select(minhash.similarity(lit(actual[0]), lit(None).cast("string")))
        .first()[0]
        is None
    )


def test_single_shingle_texts_have_no_fingerprint_collisions(spark):
    fingerprints = fingerprint_documents(
        make_documents(spark, [f"word{i}" for i in range(200)])
    )
    assert len(set(rows(fingerprints, "fingerprint"))) == 200


def test_seed_masks_cover_all_allowed_substitution_patterns():
    rule = OverlapRule()
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.window - len(mask) + 1)
    ]
    for substituted in itertools.combinations(
        range(rule.window), rule.window - rule.min_matches
    ):
        assert any(placement.isdisjoint(substituted) for placement in placements)


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "joined"])
def test_overlaps_match_brute_force_alignment(
    spark, scratch, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_limit)
    generator = TextGenerator(4)
    items = [generator.words(count) for count in (7, 12, 13, 16, 25, 40, 40)]
    texts = [generator.text(80) for _ in range(5)]
    for item, n_edits in itertools.product(items, range(7)):
        passage = generator.edited(" ".join(item), n_edits * len(item) // 16)
        texts.append(
            f"{generator.text(n_edits)} {passage} {generator.text(n_edits % 2 * 9)}"
        )
    texts += [" ".join(items[-1][20:33]), " ".join(items[-1][20:32])]

    expected = []
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        words = dict(enumerate(text.split()))
        for offset in range(-len(item), len(words)):
            matches = [words.get(offset + i) == word for i, word in enumerate(item)]
            if any(
                sum(matches[i : i + 16]) >= min(13, len(item)) for i in range(len(item))
            ):
                expected.append((doc_id, item_id, offset, sum(matches), len(item)))
    benchmark = make_df(
        spark, "item_id bigint, text string", enumerate(map(" ".join, items))
    )
    assert (
        rows(find_overlaps(make_documents(spark, texts), benchmark, scratch))
        == expected
    )
    assert 20 < len(expected) < len(texts) - 10


def test_decontamination_ignores_case_punctuation_and_invalid_items(spark, scratch):
    passage = TextGenerator(5).words(20, "es")
    items = [(1, " ".join(passage))] * 2 + [
        (2, None),
        (3, "too short"),
        (None, "uno dos tres cuatro cinco seis siete"),
    ]
    texts = [", ".join(passage).upper(), "too short", items[-1][1], None]
    flags = flag_contaminated(
        make_documents(spark, texts),
        make_df(spark, "item_id bigint, text string", items),
        scratch,
    )
    assert rows(flags) == [
        (0, True, [1], 20),
        (1, False, [], 0),
        (2, False, [], 0),
        (3, False, [], 0),
    ]
