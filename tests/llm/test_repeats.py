"""Tests for the count-min sketch, suffix sort and span, window and line deduplication against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from postlytics.llm.chunks import flatten
from postlytics.llm.count_min import HashedItems, estimate_repeats
from postlytics.llm.hashing import mix64
from postlytics.llm.line_dedup import drop_lines, hash_lines, remove_common_lines
from postlytics.llm.line_index import LineIndex
from postlytics.llm.suffix_array import rank_suffixes
from postlytics.llm.suffix_dedup import remove_repeated_spans
from postlytics.llm.window_dedup import remove_repeated_windows
from postlytics.operators.skew import SHARD_ROWS_SETTING
from tests.llm.corpus import TextGenerator, make_documents, split_words
from tests.support import make_df, rows


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(
        {
            SHARD_ROWS_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_overlapping_texts(seed, count, span_length):
    """Build texts from slices of a few sources to produce varied, overlapping matches of around ``span_length``."""
    generator = TextGenerator(seed)
    rng = generator.chance
    sources = [generator.text(span_length, lang) for lang in ("en", "de", "es")] + [
        "ab" * span_length * 2
    ]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(len(source) - span_length)
        return source[
            start : start + rng.randint(span_length // 2, 3 * span_length // 2)
        ] + generator.text(rng.randint(0, 9))

    return [
        "".join(sample_fragment() for _ in range(rng.randint(1, 3)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("expected_items", [10**6, 1], ids=["roomy", "far too small"])
def test_sketch_never_underestimates_and_is_consistent_for_equal_items(
    spark, configure, expected_items
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    items = {
        n: [int(rng.paretovariate(0.2)) % 10**15 for _ in range(n % 40)]
        for n in range(-50, 150)
    }

    def hash_items(batches):
        for batch in batches:
            values, sizes = flatten(batch["items"])
            yield HashedItems(batch["doc_id"].to_numpy(), sizes, mix64(values))

    docs = make_df(
        spark, "doc_id bigint, items array<bigint>", items.items()
    ).repartition(3)
    results = rows(estimate_repeats(docs, hash_items, expected_items, ceiling=5))
    counts_by_pos = {
        (doc_id, pos): count
        for doc_id, positions, counts in results
        for pos, count in zip(positions, counts)
    }
    estimates = {
        (item, counts_by_pos.get((doc_id, pos), 1))
        for doc_id in items
        for pos, item in enumerate(items[doc_id])
    }
    exact_counts = Counter(item for doc_items in items.values() for item in doc_items)
    assert len(estimates) == len(exact_counts)
    errors = np.array(
        [estimate - min(exact_counts[item], 5) for item, estimate in estimates]
    )
    assert errors.min() >= 0
    assert (errors.mean() < 0.01) == (expected_items > 1)


@pytest.mark.parametrize("levels", [1, 3])
def test_suffixes_are_ranked_by_prefix(spark, scratch, levels):
    rng = random.Random(levels)
    strings = [
        rng.choices([-7, 0, 9], [1, 8, 1], k=length) for length in [*range(1, 30), 200]
    ] + [[0] * 40] * 3
    symbols = [
        (key, key + offset, symbol)
        for key, string in enumerate(strings)
        for offset, symbol in enumerate(string)
    ]
    symbols_df = scratch.keep(
        make_df(spark, "key int, position int, symbol bigint", symbols)
    )
    ranked = rows(
        rank_suffixes(symbols_df, ["key"], levels, scratch), "rank", "key", "position"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, len(symbols) + 1))
    prefixes = [
        strings[key][position - key :][: 3**levels] for _, key, position in ranked
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(("length", "count"), [(400, 40), (24, 30)])
def test_span_dedup_removes_exactly_the_bytes_of_repeated_substrings(
    spark, scratch, length, count
):
    unique = TextGenerator(9).text(4 * length)
    at_threshold = unique[:length]
    below_threshold = unique[length : 2 * length - 1]
    texts = make_overlapping_texts(length, count, length) + [
        at_threshold,
        f"<{at_threshold}>",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        unique[-length:-9],
        unique[-9:],
        unique[-length:],
        None,
        "",
    ]
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )

    expected = []
    for doc_id, data in enumerate(encoded):
        is_removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            is_removed[i : i + length] |= window_counts[data[i : i + length]] > 1
        span_bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        expected.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                [{"start": start, "end": end} for start, end in span_bounds],
            )
        )
    deduped_df = remove_repeated_spans(make_documents(spark, texts), scratch, length)
    assert rows(deduped_df, "doc_id", "n_bytes", "kept", "spans") == expected


@pytest.mark.parametrize("width", [1, 20])
def test_window_dedup_removes_all_but_first_occurrence(spark, scratch, width):
    texts = make_overlapping_texts(3, 60, 150) + [
        "la " * 50,
        "La\tla\x0b\r\n  LA la",
        None,
        " \n",
    ]
    texts_by_id = {
        7 * (len(texts) // 2 - i) * 10**15: text for i, text in enumerate(texts)
    }
    seen, expected = set(), []
    for doc_id in sorted(texts_by_id):
        words, removed = split_words(texts_by_id[doc_id]), set()
        for pos in range(len(words) - width + 1):
            window = tuple(words[pos : pos + width])
            removed.update(range(pos, pos + width) if window in seen else ())
            seen.add(window)
        retained_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append((doc_id, len(words), len(removed), retained_text))
    assert (
        rows(
            remove_repeated_windows(make_documents(spark, texts_by_id), scratch, width)
        )
        == expected
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_line_is_removed_when_its_normalized_key_reaches_min_documents(
    spark, scratch, batches
):
    texts = [
        "Menu\nown 0\n\nÉ",
        " menu\t\r\n\né",
        "MENU\nmenu",
        "twice\ntwice\ntwice\n \né",
        "twice\nme nu\n",
        None,
    ]
    assert rows(
        remove_common_lines(
            make_documents(spark, texts), scratch, min_documents=3, batches=batches
        )
    ) == [
        (0, 4, 1, "own 0\n\nÉ"),
        (1, 3, 1, "\né"),
        (2, 2, 2, ""),
        (3, 5, 0, texts[3]),
        (4, 3, 0, texts[4]),
        (5, 1, 0, ""),
    ]


def test_line_index_persists_counts_compacts_runs_and_ignores_replayed_batch(
    spark, scratch, tmp_path, capsys
):
    batches = [
        make_documents(spark, {batch_id: f"footer\nline {batch_id // 2}"})
        for batch_id in range(5)
    ]
    for batch_id in (0, 1, 1, 2, 3, 4):
        with LineIndex(spark, f"{tmp_path}/index", min_documents=3) as index:
            index.add(hash_lines(batches[batch_id]), batch_id)
    with LineIndex(spark, f"{tmp_path}/index", min_documents=3) as index:
        assert index.runs() == [range(4), range(4, 5)]
        deduped_df = drop_lines(
            batches[0], hash_lines(batches[0]), index.common_lines(), scratch
        )
        index.common_lines().explain()
        with pytest.raises(ValueError, match="Batch 5"):
            index.add(hash_lines(batches[0]), 7)
    assert rows(deduped_df, "text") == [("line 0",)]
    assert spark.read.parquet(f"{tmp_path}/index/batches=4-5").count() == 1
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="another number"):
        LineIndex(spark, f"{tmp_path}/index", min_documents=4)
