"""Test the quality and toxicity classifiers on held-out rows. All insults and spam are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import kneser_ney, queries
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.kneser_ney import Tokens, train_models
from tallyhouse.llm.learning import fit_logistic, in_fold, clean_labels
from tallyhouse.llm.quality import (
    drop_low_quality,
    fit_ranker,
    score_quality,
    extract_text_features,
)
from tallyhouse.llm.toxicity import fit_toxicity, likelihood_ratios, score_toxicity
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, executed_plan, make_df, values


def labels(column, rows):
    return make_df(f"doc_id long, {column} int", rows)


def generate_low_quality_text(seed):
    return (
        generate_text(seed, 60).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 2)} " * 40
    )


def generate_toxic_text(seed, insult, num_prefix_words=40):
    return f"{generate_text(seed, num_prefix_words)} {insult} {generate_text(seed + 5000, 20)}"


def quality(docs, known):
    return score_quality(docs, fit_ranker(docs, labels("quality", known)))


def toxicity(docs, known):
    return score_toxicity(docs, fit_toxicity(docs, labels("toxic", known)))


@pytest.mark.parametrize(
    "query, column, fold, least",
    [
        (queries.quality_scores, "quality", queries.QUALITY_HOLDOUT_FOLD, 0.97),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_HOLDOUT_FOLD, 0.97),
    ],
)
def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path, query, column, fold, least
):
    labels_df = read_corpus_table(spark, sample, "labels")
    scored_df = query(spark, sample)
    is_correct = (F.col("predicted") == F.col(column)).cast("int")
    holdout_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    accuracy = dict(holdout_df.rollup(column).agg(F.avg(is_correct)).collect())
    assert accuracy[None] >= least and min(accuracy[0], accuracy[1]) >= 0.85

    flipped_label = F.when(in_fold(*fold), 1 - F.col(column)).otherwise(F.col(column))
    labels_df.withColumn(column, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, sample, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(scored_df)


@pytest.mark.parametrize("classify", [quality, toxicity])
@pytest.mark.parametrize(
    "classes", [(), (1,), (0, 1)], ids=["no labels", "one class", "both"]
)
def test_edge_case_scores_depend_only_on_text(classify, classes):
    docs = [
        *make_edge_case_docs(),
        (None, "one"),
        (90, generate_text(1, 200_000)),
        (91, "twice"),
        (91, "twice"),
    ]
    label_rows = [
        (doc_id, classes[n % len(classes)])
        for n, (doc_id, _) in enumerate(docs)
        if classes
    ]
    scored_df = classify(documents(docs).withColumn("score", F.lit("old")), label_rows)
    rows = scored_df.collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {text or "" for _, text in docs}
    )
    assert_extra_columns_preserved(scored_df)


@pytest.mark.parametrize("classify", [quality, toxicity])
def test_empty_input_returns_no_rows(classify):
    assert classify(documents([]), [(1, 1)]).collect() == []


def test_clean_labels_drops_invalid_and_conflicting_labels():
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (5, None),
    ]
    assert to_multiset(clean_labels(labels("toxic", rows), "toxic")) == to_multiset(
        [(1, 1), (5, 0)]
    )


def test_cutoff_quantile_adapts_to_corpus_unless_reject_share_is_given():
    train_docs = [
        (n, generate_low_quality_text(n) if n < 30 else generate_text(n, n))
        for n in range(100)
    ]
    ranker = fit_ranker(
        documents(train_docs),
        labels("quality", [(n, int(n >= 30)) for n in range(100)]),
    )
    clean_docs = [(n, generate_text(n, n - 160)) for n in range(200, 240)]
    noisy_df = documents(
        [
            *clean_docs,
            (1, None),
            (2, " "),
            *((n, generate_low_quality_text(n)) for n in range(300, 400)),
        ]
    )
    assert values(drop_low_quality(noisy_df, ranker), "doc_id") == list(range(200, 240))
    assert drop_low_quality(documents(clean_docs), ranker).count() == 40
    assert drop_low_quality(
        documents(clean_docs), ranker, reject_share=0.25
    ).count() in (30, 31)


@pytest.mark.parametrize("bad, max_per_class", [(100, 1000), (300, 50)])
def test_share_of_low_quality_labels_sets_cutoff(bad, max_per_class):
    train_df = documents(
        [
            (n, generate_low_quality_text(n) if n < bad else generate_text(n, 40))
            for n in range(1000)
        ]
    )
    labels_df = labels("quality", [(n, int(n >= bad)) for n in range(1000)])
    ranker = fit_ranker(train_df, labels_df, max_per_class)
    min_share, max_share = ranker.bad_share
    assert bad / 1000 - 0.05 < min_share < bad / 1000 < max_share < bad / 1000 + 0.05
    filtered_df = drop_low_quality(train_df, ranker, ranker.bad_share)
    assert values(filtered_df.filter(F.col("doc_id") >= bad), "doc_id") == list(
        range(bad, 1000)
    )
    assert filtered_df.filter(F.col("doc_id") < bad).count() < bad / 100
    assert "Python" not in executed_plan(filtered_df)

    clean_df = documents([(n, generate_text(n, 30 + n)) for n in range(400)])
    ranked_ids = [row.doc_id for row in clean_df.orderBy(ranker.strength()).collect()]
    rejected_df = score_quality(
        clean_df, ranker, ranker.bad_share, columns=["doc_id"]
    ).filter("score < 0.5")
    assert (
        rejected_df.columns == ["doc_id", "score"]
        and min_share - 0.01 < rejected_df.count() / 400 <= max_share
    )
    assert values(rejected_df, "doc_id") == sorted(ranked_ids[: rejected_df.count()])


def test_repetition_features_match_python_reference():
    texts = [text for _, text in make_edge_case_docs()] + [
        generate_low_quality_text(1),
        generate_low_quality_text(2),
    ]
    for text, features in zip(
        texts, extract_text_features(pa.array(texts)), strict=True
    ):
        words = (text or "").encode().split()
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = [
            sum(len(word) <= 3 for word in words),
            sum(len(word) > 15 for word in words),
            sum(a == b for a, b in zip(words, words[1:], strict=False)),
            len(words) - len(set(words)),
            len(trigrams) - len(set(trigrams)),
            max(Counter(words).values(), default=1) - 1,
        ]
        assert features[0] == pytest.approx(math.log1p(len(words)))
        assert features[-6:] ** 2 * len(words) == pytest.approx(counts)


def test_logistic_weights_match_pairwise_gradient_descent():
    differences, weights = np.random.default_rng(0).normal(
        0.3, size=(200, 4)
    ), np.zeros(4)
    for _ in range(2000):
        gradient = sum(diff / (1 + math.exp(diff @ weights)) for diff in differences)
        weights += 0.005 * (gradient - 10 * weights)
    assert fit_logistic(differences, np.ones(200), 10) == pytest.approx(weights)


def test_classes_with_identical_texts_match_reference_kneser_ney():
    texts = [generate_text(n, 25) for n in range(60)]
    models = train_models(
        make_df("text string, label int", [(t, c) for t in texts for c in (0, 1)])
    )

    def extract_bigrams(text):
        return list(zip([None, *text.split()], text.split(), strict=False))

    def apply_discount(count):
        return count - kneser_ney.DISCOUNT if count > 1 else 0

    bigram_counts = Counter(
        pair for text in 2 * texts for pair in extract_bigrams(text)
    )
    continuation_counts = Counter(word for _, word in 2 * list(bigram_counts))
    total = continuation_counts.total() + 1
    floor = (1 - sum(map(apply_discount, continuation_counts.values())) / total) / (
        len(continuation_counts) + 1
    )

    def compute_probability(context, word):
        unigram_prob = apply_discount(continuation_counts[word]) / total + floor
        context_counts = [
            count
            for (prev_word, _), count in bigram_counts.items()
            if prev_word == context
        ]
        backoff = 1 - sum(map(apply_discount, context_counts)) / max(
            sum(context_counts), 1
        )
        return (
            apply_discount(bigram_counts[context, word]) / max(sum(context_counts), 1)
            + backoff * unigram_prob
        )

    text = f"{texts[0]} neverseen {generate_text(99, 30)}"
    tokens = Tokens(pa.array([text]))
    expected = [compute_probability(*pair) for pair in extract_bigrams(text)]
    for actual in models.probabilities(tokens.contexts, tokens.words):
        assert actual == pytest.approx(expected, rel=1e-5)


def test_likelihood_ratios_match_per_token_sums():
    rows = [
        (generate_toxic_text(n, "fine" if n % 4 else "grubnik"), int(n % 4 == 0))
        for n in range(200)
    ]
    models = train_models(make_df("text string, label int", rows)).small
    texts = [
        generate_toxic_text(900, "grubnik", 120),
        None,
        "grubnik",
        "",
        generate_toxic_text(901, "fine", 70),
    ]
    for text, actual in zip(
        texts, likelihood_ratios(models, pa.array(texts)).T, strict=True
    ):
        tokens = Tokens(pa.array([text or ""]))
        nontoxic_probs, toxic_probs = models.probabilities(
            tokens.contexts, tokens.words
        )
        log_ratios = [
            math.log(a / b) for a, b in zip(toxic_probs, nontoxic_probs, strict=True)
        ]
        max_window_sum = max(
            (sum(log_ratios[n : n + 50]) for n in range(len(log_ratios))), default=0
        )
        assert actual == pytest.approx(
            [sum(log_ratios) / max(len(log_ratios), 1), max_window_sum / 50], abs=1e-6
        )


def test_detects_toxic_words_and_phrases_including_in_long_texts():
    insults = [
        "grubnik",
        "Grubnik!",
        "go rot",
        "go home",
        "wood rot",
        "go west",
        "dry rot",
        "fine",
    ]
    train_df = documents(
        [(n, generate_toxic_text(n, insults[n % 8])) for n in range(800)]
    )
    model = fit_toxicity(
        train_df, labels("toxic", [(n, int(n % 8 < 3)) for n in range(800)])
    )
    test_texts = [
        generate_toxic_text(1000 + n, insult) for n, insult in enumerate(insults)
    ]
    test_texts += [
        generate_toxic_text(2000, "GRUBNIKS"),
        "grubnik",
        generate_toxic_text(2001, "grubnik " * 5, 9000),
        generate_text(2002, 9000),
        "",
    ]
    toxic_df = score_toxicity(documents(list(enumerate(test_texts))), model).filter(
        "score >= 0.7"
    )
    assert values(toxic_df, "doc_id") == [0, 1, 2, 8, 9, 10]


@pytest.mark.parametrize("stem", ["grub", "grüb", "grubnik"])
def test_detects_unseen_insult_form_by_stem(stem):
    def make_word_form(n):
        return f"{stem if n % 8 == 0 else 'grow'}{chr(0x4E00 + 64 * (n // 8))}"

    train_df = documents(
        [(n, generate_toxic_text(n, make_word_form(n))) for n in range(400)]
    )
    model = fit_toxicity(
        train_df, labels("toxic", [(n, int(n % 8 == 0)) for n in range(400)])
    )
    test_df = documents(
        [
            (1, generate_toxic_text(1001, f"{stem}ly")),
            (2, generate_toxic_text(1002, "growly")),
        ]
    )
    assert values(score_toxicity(test_df, model).filter("score >= 0.7"), "doc_id") == [
        1
    ]


@pytest.mark.parametrize(
    "insult", ["grubnik", "grub{}"], ids=["one word", "many forms"]
)
def test_language_model_probabilities_sum_to_one(insult):
    texts = [
        generate_toxic_text(n, insult.format(n) if n % 4 == 0 else "fine")
        for n in range(200)
    ]
    models = train_models(
        make_df(
            "text string, label int",
            [(t, int(n % 4 == 0)) for n, t in enumerate(texts)],
        )
    )
    tokens = Tokens(pa.array([*texts, "neverseen"]))
    vocabulary = np.unique(tokens.words)
    for context in np.unique(tokens.contexts)[::40]:
        total = models.probabilities(np.full(len(vocabulary), context), vocabulary).sum(
            axis=1
        )
        assert total == pytest.approx([1, 1], abs=1e-4)


def test_learns_rare_phrase_in_large_corpus():
    rows = [(f"{generate_text(n, 5)} go rot", 1) for n in range(4)]
    rows += [
        (" ".join(f"w{n}x{m}" for m in range(50)) + " go home dry rot", 0)
        for n in range(40)
    ]
    padding = [("la " * 100_000, 1)] * 25
    models = train_models(make_df("text string, label int", rows + padding))
    tokens = Tokens(pa.array(["go rot"]))
    nontoxic_prob, toxic_prob = models.probabilities(tokens.contexts, tokens.words)[
        :, 1
    ]
    assert toxic_prob > 5 * nontoxic_prob


def test_learns_frequent_nontoxic_bigram_with_neutral_word():
    rows = [(f"w{n} home", int(n % 8 == 0)) for n in range(4000)]
    rows += [
        (f"w{n} go {'home' if n % 8 else 'west'}", int(n % 8 == 0)) for n in range(800)
    ]
    models = train_models(make_df("text string, label int", rows))
    tokens = Tokens(pa.array(["go home"]))
    nontoxic_prob, toxic_prob = models.probabilities(tokens.contexts, tokens.words)[
        :, 1
    ]
    assert nontoxic_prob > 5 * toxic_prob


def test_words_sharing_a_stem_have_distinct_keys():
    tokens = Tokens(pa.array([" ".join(f"привет{n}" for n in range(300_000))]))
    assert (
        len(np.unique(tokens.words["key"]))
        == len(np.unique(tokens.contexts))
        == 300_000
    )
    assert len(np.unique(tokens.words["stem"])) == 1


def test_joined_model_tables_match_broadcast_tables(monkeypatch):
    texts = [
        generate_toxic_text(n, f"grubnik{n} go rot" if n % 4 == 0 else "fine")
        for n in range(200)
    ]
    train_df = documents(list(enumerate(texts)))
    labels_df = labels("toxic", [(n, int(n % 4 == 0)) for n in range(200)])
    docs_df = documents(
        [
            *enumerate(texts),
            *make_edge_case_docs(),
            (None, "grubniks"),
            (None, "grubniks"),
        ]
    )

    def collect_scores(model):
        scored_df = score_toxicity(docs_df, model)
        assert_extra_columns_preserved(scored_df)
        return [row.score for row in scored_df.orderBy("doc_id", "text").collect()]

    broadcast_model = fit_toxicity(train_df, labels_df)
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", -1)
    join_model = fit_toxicity(train_df, labels_df)
    assert not broadcast_model.large_tables and len(join_model.large_tables) == 6
    assert score_toxicity(documents([]), join_model).collect() == []
    assert values(score_toxicity(documents([(1, None)]), join_model), "score")[0] < 0.5

    tokens = Tokens(pa.array([texts[0], "grubniks"]))
    stored_models = kneser_ney.StoredModels(
        join_model.small_tables.value, join_model.large_tables
    )
    expected = broadcast_model.small_tables.value.probabilities(
        tokens.contexts, tokens.words
    )
    assert stored_models.probabilities(tokens.contexts, tokens.words) == pytest.approx(
        expected
    )

    monkeypatch.setattr("tallyhouse.llm.lookups.GROUP_BYTES", 4000)
    monkeypatch.setattr("tallyhouse.llm.lookups.SHARD_ENTRIES", 200)
    assert collect_scores(join_model) == pytest.approx(
        collect_scores(broadcast_model), abs=1e-12
    )
