"""Groups of near duplicates by the exact Jaccard similarity of their word shingles.

Candidates are the sets that share a :mod:`signature <postlytics.llm.signatures>`. A group of copies would have
quadratically many, so they are never listed. Equal sets are folded into one. Every set is then verified against one
*hub*, which settles most groups. What may still link is verified block against block, where only the links that join
two groups are reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from postlytics.llm.chunks import (
    Chunk,
    to_list_array,
    chunks,
    flatten,
    map_chunks,
    split_batch,
)
from postlytics.llm.count_min import HashedItems, estimate_repeats
from postlytics.llm.documents import estimate_word_count, join_by_id, select_texts
from postlytics.llm.hashing import hash_windows, mix64, sizes_to_offsets
from postlytics.llm.signatures import CLASS_LIMITS, min_overlap, prefix_signatures
from postlytics.operators.graphs import connected_components
from postlytics.operators.skew import HotKeys, salted_join
from postlytics.sources.scratch import ScratchSpace

_TOKENS_PER_BLOCK = 1 << 18
# Minimum weight of a set when sizing blocks, so the number of sets per block is also bounded.
_MIN_WEIGHT = 256
_FINGERPRINT_COLUMNS = ["high", "low"]
_SETS_SCHEMA = "doc_id bigint, size bigint, high bigint, low bigint, tokens array<bigint>, counts array<tinyint>"


def near_duplicate_groups(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_tokens: int = _TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if their shingle sets, after ASCII lowercasing, have a Jaccard similarity of at least
    ``min_percent``. There are no false negatives; shingles are compared by 64-bit hash. A text shorter than a shingle
    counts as one shingle. A text that is null or has no words matches nothing. For null or duplicate ids, extra
    columns and empty tables, see :mod:`postlytics.llm.documents`.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and min_percent must lie between 1 and 100."
        )
    docs = select_texts(docs)
    with ScratchSpace(docs.sparkSession) as local_scratch:
        sets = _build_shingle_sets(docs, shingle_words, min_percent, local_scratch)
        duplicates, distinct_sets = _deduplicate_sets(
            sets.dropna(subset=_FINGERPRINT_COLUMNS), local_scratch
        )
        components = connected_components(
            _find_spanning_edges(
                distinct_sets, min_percent, block_tokens, local_scratch
            ),
            local_scratch,
        )
        nodes = sets.join(duplicates, "doc_id", "left").selectExpr(
            "doc_id", "size", "coalesce(node, doc_id) AS node"
        )
        with_components = HotKeys(duplicates, ["node"]).join(nodes, components, "left")
        result = with_components.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(component, node) AS component_id"
        )
        return scratch.keep(result)


def _deduplicate_sets(
    sets: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each duplicate ``doc_id`` with its ``node`` (the smallest id with the same set), and the distinct sets."""
    canonical_ids = sets.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("node")
    )
    id_mapping = salted_join(
        sets.select("doc_id", *_FINGERPRINT_COLUMNS),
        canonical_ids,
        _FINGERPRINT_COLUMNS,
    )
    duplicates = scratch.keep(
        id_mapping.where("doc_id != node").select("doc_id", "node")
    )
    return duplicates, scratch.keep(
        sets.join(duplicates, "doc_id", "left_anti").drop(*_FINGERPRINT_COLUMNS)
    )


def _find_spanning_edges(
    sets: DataFrame, percent: int, block_tokens: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (``low``, ``high``) that give the same connected components as the full similarity graph."""
    schema = "doc_id bigint, oddity double, signature bigint"
    postings = scratch.keep(
        sets.mapInArrow(partial(_emit_signature_postings, percent=percent), schema)
    )
    members = _verify_against_hubs(postings, sets, percent, scratch)
    hub_edges = members.where("cohort.is_linked AND cohort.hub != doc_id").select(
        "doc_id", "cohort.hub"
    )

    cohorts = members.groupBy("cohort").agg(
        ceil(F.sum("weight") / block_tokens).alias("blocks")
    )
    block_expr = "xxhash64(cohort, pmod(xxhash64(doc_id), blocks)) AS block"
    members = scratch.keep(
        salted_join(members, cohorts, ["cohort"]).selectExpr(
            "doc_id", "cohort", block_expr
        )
    )
    block_edges = _verify_in_blocks(
        _candidate_block_pairs(postings, members, scratch), members, sets, percent
    )
    return hub_edges.union(block_edges).selectExpr(
        "least(doc_id, hub) AS low", "greatest(doc_id, hub) AS high"
    )


def _distinct_shingles(chunk: Chunk, width: int) -> HashedItems:
    windows = chunk.words.windows(width, keep_short=True)
    hashes = hash_windows(chunk.word_hashes(lower=True), windows.starts, windows.ends)
    is_first = ~pd.Index(hashes ^ mix64(windows.owners)).duplicated()
    return HashedItems(
        chunk.doc_ids, windows.sum(is_first).astype(np.int64), hashes[is_first]
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each set's ``size`` and, if it can have a match, its fingerprint and potentially shared ``tokens``."""
    with ScratchSpace(docs.sparkSession) as local_scratch:
        repeats = estimate_repeats(
            docs,
            lambda batches: (
                _distinct_shingles(chunk, width) for chunk in chunks(batches)
            ),
            estimate_word_count(docs),
            ceiling=CLASS_LIMITS[-1],
        )
        with_counts = join_by_id(docs, local_scratch.keep(repeats), "left")
        return scratch.keep(
            map_chunks(
                with_counts,
                partial(_order_tokens, width=width, percent=percent),
                _SETS_SCHEMA,
            )
        )


def _order_tokens(chunk: Chunk, width: int, percent: int) -> dict:
    _, sizes, hashes = _distinct_shingles(chunk, width)
    (positions, num_shared), (counts, _) = flatten(chunk.rows["places"]), flatten(
        chunk.rows["counts"]
    )
    can_match = (sizes > 0) & (num_shared >= min_overlap(sizes, percent))
    doc_indices = np.repeat(np.arange(len(sizes)), num_shared)
    offsets = sizes_to_offsets(sizes)

    selected = np.flatnonzero(can_match[doc_indices])
    tokens = hashes[offsets[doc_indices[selected]] + positions[selected]]
    counts = counts[selected]
    order = np.lexsort((tokens, counts, doc_indices[selected]))
    token_offsets = sizes_to_offsets(num_shared * can_match)
    high, low = (
        np.diff(np.cumulative_sum(mix64(hashes, seed), include_initial=True)[offsets])
        for seed in (1, 2)
    )
    return {
        "doc_id": chunk.doc_ids,
        "size": sizes,
        "high": pa.array(high.view(np.int64), mask=~can_match),
        "low": pa.array(low.view(np.int64), mask=~can_match),
        "tokens": to_list_array(tokens[order].view(np.int64), token_offsets),
        "counts": to_list_array(counts[order], token_offsets),
    }


def _emit_signature_postings(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's signatures with its ``oddity``, the mean of 1 / document frequency over its tokens."""
    for batch in batches:
        for rows in split_batch(batch, flatten(batch["counts"])[1], _TOKENS_PER_BLOCK):
            (tokens, num_shared), (counts, _) = flatten(rows["tokens"]), flatten(
                rows["counts"]
            )
            doc_ids = rows["doc_id"].to_numpy()
            sizes = rows["size"].to_numpy()
            rarity = (
                sizes
                - num_shared
                + np.add.reduceat(1 / counts, sizes_to_offsets(num_shared)[:-1])
            ) / sizes
            doc_indices, signatures = prefix_signatures(
                tokens.view(np.uint64), counts, num_shared, sizes, percent
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "oddity": rarity[doc_indices],
                    "signature": signatures.view(np.int64),
                }
            )


def _verify_against_hubs(
    postings: DataFrame, sets: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Verify each set that has candidates against its hub; return ``weight`` and ``cohort`` (``hub``, ``is_linked``).

    The hub has the lowest ``oddity`` among the set and its candidates. For edited copies, that is the original.
    """
    aggregates = expr("min(struct(oddity, doc_id)) AS best"), expr("count(*) AS sets")
    shared_signatures = postings.groupBy("signature").agg(*aggregates).where("sets > 1")
    hub_candidates = salted_join(
        postings.drop("oddity"), shared_signatures, ["signature"]
    )
    hubs = scratch.keep(
        hub_candidates.groupBy("doc_id").agg(F.min("best")["doc_id"].alias("hub"))
    )

    hub_sets = sets.selectExpr(
        "doc_id AS hub", "size AS hub_size", "tokens AS hub_tokens"
    )
    overlap = "bigint(size(array_intersect(tokens, hub_tokens)))"
    is_linked = (
        f"doc_id = hub OR {100 + percent} * {overlap} >= {percent} * (size + hub_size)"
    )
    verified = (
        salted_join(hubs, hub_sets, ["hub"])
        .join(sets, "doc_id")
        .selectExpr(
            "doc_id",
            f"greatest(size, {_MIN_WEIGHT}) AS weight",
            f"struct(hub, {is_linked} AS is_linked) AS cohort",
        )
    )
    return scratch.keep(verified)


def _candidate_block_pairs(
    postings: DataFrame, members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return block pairs (``left``, ``right``) that share a signature and are not yet known to be connected.

    Blocks are joined to cohorts first to avoid generating block pairs within a cohort that is already connected.
    """
    block_postings = scratch.keep(
        postings.join(members, "doc_id")
        .select("signature", "cohort", "block")
        .distinct()
    )
    hot_keys = HotKeys(block_postings, ["signature"])
    block_cohort_pairs = hot_keys.join(
        block_postings.toDF("signature", "own", "left"),
        block_postings.select("signature", "cohort").distinct(),
    )
    unresolved = block_cohort_pairs.where(
        "own < cohort OR (own = cohort AND NOT own.is_linked)"
    )
    block_pairs = hot_keys.spread(unresolved).join(
        hot_keys.replicate(block_postings), [*hot_keys.join_keys, "cohort"]
    )
    unordered_pairs = block_pairs.where("own < cohort OR left <= block").selectExpr(
        "left", "block AS right"
    )
    return scratch.keep(unordered_pairs.distinct())


def _verify_in_blocks(
    block_pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify each candidate block pair and return its spanning edges. A task holds two blocks at a time."""
    pair_sides = block_pairs.selectExpr(
        "left", "right", "stack(2, true, left, false, right) AS (is_left, block)"
    )
    return (
        members.join(pair_sides, "block", "left_semi")
        .join(sets.drop("counts"), "doc_id")
        .join(pair_sides, "block")
        .selectExpr(
            "left",
            "right",
            "is_left",
            "if(cohort.is_linked, cohort.hub, doc_id) AS node",
            "size",
            "tokens",
        )
        .groupBy("left", "right")
        .applyInArrow(
            lambda table: _join_groups(table, percent), "one bigint, other bigint"
        )
    )


def _join_groups(table: pa.Table, percent: int) -> pa.Table:
    """Verify each left set against all right sets at once and return the edges that merge components.

    ``node`` identifies a component that a set is already known to belong to. Each node gets a direct edge to the
    smallest reachable node, so no path compression is needed later.
    """
    tokens, num_shared = flatten(table["tokens"].combine_chunks())
    is_left = table["is_left"].to_numpy()
    sizes = table["size"].to_numpy()
    nodes = table["node"].to_numpy().copy()
    (codes, distinct_tokens), offsets = pd.factorize(tokens), sizes_to_offsets(
        num_shared
    )
    right_rows = np.flatnonzero(~is_left)
    right_codes = codes[np.repeat(~is_left, num_shared)]
    right_offsets = sizes_to_offsets(num_shared[right_rows])[:-1]

    in_left_set = np.zeros(len(distinct_tokens), bool)
    for left_row in np.flatnonzero(is_left):
        if (nodes[right_rows] == (left_node := nodes[left_row])).all():
            continue
        left_codes = codes[offsets[left_row] : offsets[left_row + 1]]
        in_left_set[left_codes] = True
        overlaps = np.add.reduceat(
            in_left_set[right_codes], right_offsets, dtype=np.int64
        )
        in_left_set[left_codes] = False
        connected = np.append(
            nodes[
                right_rows[
                    (100 + percent) * overlaps
                    >= percent * (sizes[left_row] + sizes[right_rows])
                ]
            ],
            left_node,
        )
        nodes[np.isin(nodes, connected)] = connected.min()
    edges = np.unique(np.stack([table["node"].to_numpy(), nodes]), axis=1)
    return pa.table(list(edges[:, edges[0] != edges[1]]), ["one", "other"])
