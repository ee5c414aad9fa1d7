"""Tests for trained operators against reference formulas and on held-out texts. The insults are invented words."""

import gc
import itertools
import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postlytics.llm import kneser_ney
from postlytics.llm.chunks import map_batches
from postlytics.llm.documents import select_texts
from postlytics.llm.kneser_ney import train_kneser_ney
from postlytics.llm.language_model import train_language_model
from postlytics.llm.maxent import SLOTS, SlotModel, TokenBatch
from postlytics.llm.mixing import MixTarget, fit_rates, plan_mixture
from postlytics.llm.packing import (
    DictionaryEncoding,
    ShardCodec,
    RunLengthEncoding,
    SortedHashEncoding,
)
from postlytics.llm.quality import QualityRule, evaluate_quality
from postlytics.llm.string_kernel import SubsequenceKernel, WordBatch
from postlytics.llm.toxicity import train_toxicity
from tests.llm.corpus import TextGenerator, make_documents, split_words
from tests.support import make_df, rows

INSULTS = ["blorvak", "gwimple", "skudzo", "pravnik"]


def test_slot_model_learns_skip_grams_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    slots = rng.integers(0, 8, (60_000, 3))
    slots[:, 2] = 17 * slots[:, 0] + 100
    model = SlotModel.untrained(np.bincount(slots.ravel(), minlength=SLOTS) + 1.0)

    def make_batch(triples):
        return TokenBatch(
            triples.ravel().astype(np.uint64),
            triples.ravel(),
            np.arange(triples.size) % 3,
        )

    model.learn(make_batch(slots))
    probs = (
        10
        ** model.log10_probabilities(
            make_batch(np.array([[2, 5, last] for last in range(SLOTS)]))
        )[2::3]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[134] > 0.5


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, scratch
):
    generator = TextGenerator(1)
    train_texts = [
        generator.text(300, lang).title() for lang in ("en", "de", "es") * 100
    ]
    held_out = [generator.text(300, lang) for lang in ("en", "de", "es")] + [
        "TH never-seen Ü ü\x0ber",
        None,
    ]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), None]
    )

    scores = []
    for frequent_words in (128, 1 << 19):
        model = train_language_model(
            make_documents(spark, train_texts), scratch, frequent_words=frequent_words
        )
        assert (model.train_tokens, model.distinct_tokens) == (
            counts.total(),
            len(counts),
        )
        scores.append(rows(model.score(make_documents(spark, held_out), scratch)))
    assert np.allclose(*scores)
    for (_, n_tokens, n_known, base_score, score), text in zip(
        scores[0], held_out, strict=True
    ):
        frequencies = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        assert (n_tokens, n_known) == (len(frequencies), np.count_nonzero(frequencies))
        assert base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (counts.total() + len(counts) + 1))
                for c in frequencies
            )
        )
        assert 0 > score > (0.95 * base_score if n_tokens > 300 else -math.inf)


def reference_kneser_ney(train_texts, order):
    """Return a recursive Kneser-Ney function for P(word | context) and the vocabulary it predicts."""
    sequences = [("<s>", *split_words(text), "</s>") for text in train_texts]
    raw_counts = Counter(
        s[i : i + n]
        for s in sequences
        for n in range(1, order + 1)
        for i in range(len(s) - n + 1)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts = {
        ngram: continuation_counts[ngram] or raw_counts[ngram]
        for ngram in raw_counts
        if ngram != ("<s>",)
    }
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def discount(n, count):
        k = min(count, 3)
        ratio = count_of_counts[n, 1] / (
            count_of_counts[n, 1] + 2 * count_of_counts[n, 2]
        )
        return (
            k
            and k - (k + 1) * ratio * count_of_counts[n, k + 1] / count_of_counts[n, k]
        )

    def probability(context, word):
        lower_order_prob = (
            probability(context[1:], word)
            if context
            else 1 / (len(counts_by_context[()]) + 1)
        )
        next_word_counts = counts_by_context[context]
        count = counts.get((*context, word), 0)
        n = len(context) + 1
        if not next_word_counts:
            return lower_order_prob
        discounted_mass = sum(
            frequency * discount(n, c)
            for c, frequency in Counter(next_word_counts).items()
        )
        return (count - discount(n, count) + discounted_mass * lower_order_prob) / sum(
            next_word_counts
        )

    return probability, [ngram[0] for ngram in counts if len(ngram) == 1] + [
        "never-seen"
    ]


def test_perplexities_match_reference_regardless_of_frequent_ngram_limit(
    spark, scratch
):
    generator = TextGenerator(2)
    train_texts = [generator.text(count) for count in range(120)]
    eval_texts = [generator.text(60), train_texts[30], "never-seen th", "th", ""]
    probability, vocabulary = reference_kneser_ney(train_texts, 3)
    assert sum(probability(("th", "er"), word) for word in vocabulary) == pytest.approx(
        1
    )

    expected = []
    for text in eval_texts:
        tokens = ("<s>", *split_words(text), "</s>")
        log_probs = [
            math.log10(probability(tokens[max(i - 2, 0) : i], tokens[i]))
            for i in range(1, len(tokens))
        ]
        expected.append(-np.mean(log_probs))
    model = train_kneser_ney(select_texts(make_documents(spark, train_texts)), scratch)
    for frequent_ngrams in (0, 50, 10**6):
        actual = rows(
            model.perplexities(make_documents(spark, eval_texts), frequent_ngrams)
        )
        assert [log_perplexity for *_, log_perplexity in actual] == pytest.approx(
            expected
        )


def test_per_language_thresholds_keep_clean_text_and_reject_noisy_text(spark, scratch):
    generator = TextGenerator(3)
    clean = [(generator.text(150, lang), lang) for lang in ["en"] * 300 + ["de"] * 60]
    noisy = [(text.upper().replace(" ", "!! "), lang) for text, lang in clean[::12]] + [
        (None, "en")
    ]
    records = [
        (doc_id, *record)
        for doc_id, record in enumerate(clean + [(generator.text(150), None)] + noisy)
    ]
    trusted_ids = spark.range(0, len(clean), 2).toDF("doc_id")
    quality_df = evaluate_quality(
        make_df(spark, "doc_id bigint, text string, lang string", records),
        trusted_ids,
        scratch,
    )
    actual = rows(quality_df, "doc_id", "keep", "lang", "max_perplexity")
    assert [keep for _, keep, *_ in actual] == [True] * (len(clean) + 1) + [
        False
    ] * len(noisy)
    thresholds = {lang: threshold for *_, lang, threshold in actual}
    assert thresholds["de"] > thresholds["en"]


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference_with_many_shards_and_passes(
    spark, scratch, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SHARD", 100)
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SWEEP", 100)
    generator = TextGenerator(2)
    train_texts = [generator.text(count) for count in range(120)]
    eval_texts = [generator.text(60), train_texts[30], "never-seen th", ""]
    probability, _ = reference_kneser_ney(train_texts, order)

    def log_perplexity(text):
        tokens = ("<s>", *split_words(text), "</s>")
        probs = [
            probability(tokens[max(i - order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        return -np.log10(probs).mean()

    model = train_kneser_ney(
        select_texts(make_documents(spark, train_texts)), scratch, order
    )
    actual = [
        value
        for *_, value in rows(model.perplexities(make_documents(spark, eval_texts)))
    ]
    assert actual == pytest.approx([log_perplexity(text) for text in eval_texts])


def test_stored_model_uses_under_12_bytes_per_ngram(spark, scratch):
    words = np.random.default_rng(7).integers(0, 20_000, (3000, 1000))
    bigrams = words[:, :-1] * 20_000 + words[:, 1:]
    ngram_count = sum(
        len(np.unique(ngrams))
        for ngrams in (words, bigrams, bigrams[:, :-1] * 20_000 + words[:, 2:])
    )
    train_kneser_ney(
        make_documents(spark, [" ".join(map(str, text)) for text in words.tolist()]),
        scratch,
    )
    assert (
        ngram_count
        < sum(file.stat().st_size for file in Path(scratch.path("")).rglob("*.parquet"))
        < 12 * ngram_count
    )


def test_small_model_scores_corpus_larger_than_training_set(
    spark, scratch, monkeypatch
):
    generator = TextGenerator(2)
    train_texts = [generator.text(count) for count in range(120)]
    eval_docs = make_documents(
        spark, [generator.text(300) for _ in range(50)] + ["th " * 1000, ""]
    )
    model = train_kneser_ney(select_texts(make_documents(spark, train_texts)), scratch)
    expected = rows(model.perplexities(eval_docs))
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SHARD", 100)
    assert np.allclose(rows(model.perplexities(eval_docs)), expected, rtol=1e-12)
    assert [n_words for _, n_words, _ in expected] == [300] * 50 + [1000, 0]


@pytest.mark.parametrize(
    "coding",
    [
        DictionaryEncoding(np.arange(255, dtype=np.uint64)),
        RunLengthEncoding(),
        SortedHashEncoding(),
    ],
)
@pytest.mark.parametrize(
    "values", [[], [0, 0, 0, 254, 255, 255, 2**63, 2**63 + 1, 2**64 - 1, 7]]
)
def test_encoded_values_round_trip_per_shard(coding, values):
    codec, values, shards = (
        ShardCodec(value=coding),
        np.array(values, np.uint64),
        np.arange(len(values)) // 2 % 3,
    )
    packed = codec.pack(shards, values)
    for shard in range(3):
        assert (
            codec.unpack(packed.slice(shard, 1))[0].view(np.uint64).tolist()
            == values[shards == shard].tolist()
        )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_unpack_is_zero_copy_for_slices_and_preserves_batch_order(kind):
    codec = ShardCodec(value=np.int64)
    packed = pa.record_batch(
        {"value_0": codec.pack(np.arange(8) // 2, np.arange(8))["value_0"].cast(kind)}
    )
    (values,) = codec.unpack(packed.slice(1, 2))
    assert values.tolist() == [2, 3, 4, 5]
    assert np.shares_memory(
        values, np.frombuffer(packed["value_0"].buffers()[2], np.uint8)
    )
    chunked_table = pa.Table.from_batches(
        [packed.slice(3), packed.slice(2, 0), packed.slice(0, 1)]
    )
    assert codec.unpack(chunked_table)[0].tolist() == [6, 7, 0, 1]


def test_worker_excludes_imported_modules_from_gc_scans(spark):
    def check_gc_tracking(batches):
        for _ in batches:
            yield pa.record_batch(
                {"is_searched": [any(obj is np for obj in gc.get_objects())]}
            )

    assert rows(
        map_batches(spark.range(1), check_gc_tracking, "is_searched boolean")
    ) == [(False,)]


def test_fold_training_texts_are_deleted_before_its_model_is_stored(
    spark, scratch, monkeypatch
):
    scratch_root = Path(scratch.path("")).parent
    store_weights = kneser_ney._store_weights
    stored_text_counts = []
    existing_files = set(scratch_root.rglob("*.parquet"))

    def count_stored_texts(*args):
        footers = [
            pq.read_metadata(file)
            for file in set(scratch_root.rglob("*.parquet")) - existing_files
        ]
        stored_text_counts.append(
            sum(footer.num_rows for footer in footers if "text" in footer.schema.names)
        )
        return store_weights(*args)

    monkeypatch.setattr(kneser_ney, "_store_weights", count_stored_texts)
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "concat('own', id, ' tail') AS text", "'en' AS lang"
    )
    duplicated_ids = spark.range(80).selectExpr("id div 2 AS doc_id")
    assert rows(
        evaluate_quality(docs, duplicated_ids, scratch), "doc_id", "n_words"
    ) == [(doc_id, 2) for doc_id in range(60)]
    count_at_first_write, count_at_second_write = stored_text_counts
    assert 0 == count_at_second_write < count_at_first_write < 40


def test_bucketed_data_groups_without_shuffle_and_leaves_catalog_unchanged(
    spark, scratch, capsys
):
    tables_before = spark.catalog.listTables()
    parts = [spark.range(size).selectExpr("id % 3 AS key") for size in (6, 0, 3)]
    counts_df = scratch.keep_bucketed(parts, "key", 2).groupBy("key").count()
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows(counts_df) == [(0, 3), (1, 3), (2, 3)]
    assert spark.catalog.listTables() == tables_before


def test_every_trusted_document_contributes_to_training_and_threshold(spark, scratch):
    # Each trusted text has a unique word and language. Its probes contain that word; its controls use an unseen one.
    trusted_docs = spark.range(4100).selectExpr(
        "id AS doc_id", "concat('own', id) AS text", "string(id) AS lang"
    )
    eval_docs = spark.range(4100, 4100 * 51).selectExpr(
        "id",
        "concat(if(id < 4100 * 26, 'own', 'unseen'), id % 4100, ' tail', id)",
        "string(id % 4100)",
    )
    quality_df = evaluate_quality(
        trusted_docs.union(eval_docs), trusted_docs, scratch, QualityRule(margin=1)
    )
    probes, controls = defaultdict(list), []
    for doc_id, lang, perplexity, threshold in rows(
        quality_df, "doc_id", "lang", "perplexity", "max_perplexity"
    ):
        if doc_id < 4100:
            assert threshold == pytest.approx(perplexity, rel=0.003)
        else:
            (probes[lang] if doc_id < 4100 * 26 else controls).append(perplexity)
    unseen_baseline = 0.99 * min(controls)
    assert (
        sum(min(perplexities) < unseen_baseline for perplexities in probes.values())
        == 4100
    )


def test_kernel_matches_decay_weighted_sum_of_common_subsequences():
    kernel = SubsequenceKernel()
    words = [" blorvak ", " blorxvak ", " vak ", " a ", " gwimple "]

    def featurize(word):
        weights = Counter()
        for length in kernel.lengths:
            for positions in itertools.combinations(range(len(word)), length):
                skipped = positions[-1] - positions[0] + 1 - length
                weights[
                    "".join(word[i] for i in positions)
                ] += kernel.decay**skipped * (skipped <= kernel.max_skipped)
        return weights

    gram_matrix = np.array(
        [
            [sum(v * featurize(b)[k] for k, v in featurize(a).items()) for b in words]
            for a in words
        ]
    )
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    batch = WordBatch(
        np.frombuffer("".join(words).encode(), np.uint8),
        np.array([len(word) for word in words]),
    )
    assert np.allclose(kernel.matrix(batch, batch), expected, atol=1e-6)
    assert np.allclose(
        kernel.project(batch, kernel.combine(batch, np.arange(5))),
        expected @ np.arange(5),
        atol=1e-5,
    )


def test_toxicity_model_detects_insults_when_obfuscated_or_in_long_texts(spark):
    generator = TextGenerator(4)

    def make_text(obfuscate=None, length=3):
        insults = [
            obfuscate(insult) if obfuscate else ""
            for insult in generator.chance.choices(INSULTS, k=3)
        ]
        return " ".join(
            f"{generator.sentences(length)} {insult} {generator.sentences(1)}"
            for insult in insults
        )

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    train_docs = make_documents(
        spark, [make_text(str if toxic else None) for _, toxic in labels]
    )
    invalid_labels = [(1, None), (None, 1), (999, 1)]
    model = train_toxicity(
        train_docs, make_df(spark, "doc_id bigint, toxic int", labels + invalid_labels)
    )

    obfuscators = [
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda word: f"{word[:3]}x{word[3:]}",
        lambda word: f"{word}s!",
    ]
    toxic = [make_text(obfuscate) for obfuscate in obfuscators * 3] + [
        make_text(str, length=2000)
    ]
    clean = [make_text() for _ in range(40)] + [make_text(length=2000), None, "?!"]
    scores = [
        score for _, score in rows(model.score(make_documents(spark, toxic + clean)))
    ]
    assert [score >= 0.3 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert 0 <= min(scores) <= max(scores) <= 1


def test_sampling_rates_meet_feasible_targets_with_soft_assignments_and_stay_in_bounds(
    spark, scratch
):
    rng = np.random.default_rng(5)
    token_counts = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 400)
    records = zip(itertools.count(), token_counts, map(list, posteriors))
    docs = scratch.keep(
        make_df(
            spark, "doc_id bigint, n_tokens bigint, posteriors array<double>", records
        )
    )

    def compute_shares(weights, max_rate):
        rates_df = fit_rates(
            docs, weights, MixTarget({"any": 1}, max_rate=max_rate), scratch
        )
        rates = np.array([rate for _, rate in rows(rates_df, "doc_id", "rate")])
        assert 0 <= rates.min() <= rates.max() <= max_rate
        return rates * token_counts @ posteriors / token_counts.sum()

    assert compute_shares([2, 5, 3], max_rate=9) == pytest.approx(
        [0.2, 0.5, 0.3], abs=2e-3
    )
    assert (
        token_counts @ posteriors[:, 2] / token_counts.sum()
        < compute_shares([0, 0, 1], max_rate=2)[2]
        < 0.5
    )


def test_sampled_copies_match_target_shares_and_exclude_unlisted_domains(
    spark, scratch
):
    generator = TextGenerator(6)
    langs = ["en"] * 600 + ["de"] * 200 + ["es"] * 100
    examples = [
        (generator.text(200, lang), lang) for lang in ("en", "de", "es") * 5
    ] + [("th", None), (None, "fr")]
    docs = make_documents(spark, [generator.text(100, lang) for lang in langs] + [None])
    target = MixTarget({"en": 1, "de": 2, "fr": 5})
    labelled_df = make_df(spark, "text string, domain string", examples)
    *plan, null_text_row = rows(
        plan_mixture(docs, labelled_df, target, scratch), "doc_id", "copies"
    )
    sampled_counts = Counter(
        langs[doc_id] for doc_id, copies in plan for _ in range(copies)
    )
    assert sampled_counts == pytest.approx({"en": 300, "de": 600}, rel=0.1)
    assert null_text_row == (len(langs), 0)
