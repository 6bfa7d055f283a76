"""Tests for the toxicity and quality classifiers, using synthetic insults and low-quality text."""

import random

import numpy as np
import pytest

from signalflow.llm.additive_model import AdditiveModel
from signalflow.llm.examples import labelled_sample
from signalflow.llm.quality import drop_low_quality, fit_quality_model, quality_score
from signalflow.llm.tables import SCHEMAS
from signalflow.llm.toxicity import (
    fit_toxicity_model,
    kneser_ney_probabilities,
    toxicity_score,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    odd_documents,
    generate_text,
)
from tests.support import make_df, physical_plan, sorted_rows


def make_labels(spark, rows):
    return make_df(
        spark, SCHEMAS["labels"], [(doc_id, label, label) for doc_id, label in rows]
    )


def collect_scores(docs, score):
    return [row[1] for row in sorted_rows(docs.select("doc_id", score))]


def generate_text_with_insults(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def generate_low_quality_text(seed):
    words = generate_text(seed, 100).split()
    corrupted_variants = (
        [w.upper() + "!!" for w in words],
        [w + "###" for w in words],
        sorted(words[:5] * 20),
    )
    return " ".join(corrupted_variants[seed % 3])


def test_kneser_ney_sums_to_one_and_backs_off_to_counts_shared_across_classes():
    counts = np.zeros((2, 4, 4), int)
    counts[0, 0, :2], counts[1, :3, 2] = (9, 1), (3, 1, 1)
    probabilities = kneser_ney_probabilities(counts)
    assert probabilities.sum(axis=-1) == pytest.approx(np.ones((2, 4)))
    assert probabilities[0, 0, 2] > probabilities[0, 0, 3] > 0
    backoff_probability = 0.75 * 3 / 5 / 4
    assert probabilities[0, 0, 3] == pytest.approx(
        0.75 * 2 / 10 * 0.75 * backoff_probability
    )


def test_toxicity_generalizes_to_unseen_word_forms_and_requires_full_phrase(spark):
    insults = [[f"grunk{suffix}" for suffix in SYLLABLES[:15]], ["get lost"]]
    benign = ["get baba", "baba lost"]
    is_toxic = [int(i % 5 < 2) for i in range(500)]
    train_texts = [
        generate_text_with_insults(i, insults[i % 2] if is_toxic[i] else benign)
        for i in range(500)
    ]
    model = fit_toxicity_model(
        make_documents(spark, train_texts), make_labels(spark, enumerate(is_toxic))
    )
    cases = (["GRUNKZU!", "grunkxe"], ["Get lost"], benign, ["baba"])
    test_texts = [
        generate_text_with_insults(1000 + i, cases[i % 4]) for i in range(80)
    ] + ["", None]
    scores = collect_scores(make_documents(spark, test_texts), toxicity_score(model))
    assert [score >= 0.5 for score in scores] == [i % 4 < 2 for i in range(80)] + [
        False,
        False,
    ]
    edge_case_scores = collect_scores(odd_documents(spark), toxicity_score(model))
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in edge_case_scores
    )


def test_additive_model_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(model):
        return np.mean((model.predict(features[3000:]) >= 0.5) == labels[3000:])

    train_data = features[:3000], labels[:3000], np.ones(3000)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(*train_data, pairs=pairs) for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.6 and accuracy(pairwise_model) > 0.9


def test_quality_model_handles_held_out_and_edge_case_documents(spark):
    texts = [
        (
            generate_low_quality_text(i)
            if i % 5 == 0
            else generate_text(i, 1 + i * 7 % 200)
        )
        for i in range(600)
    ]
    docs = make_documents(spark, texts)
    model = fit_quality_model(
        docs, make_labels(spark, ((i, int(i % 5 > 0)) for i in range(400)))
    )
    filtered_docs = drop_low_quality(docs.filter("doc_id >= 400"), model)
    assert [row[0] for row in sorted_rows(filtered_docs)] == [
        i for i in range(400, 600) if i % 5
    ]
    assert "Exchange" not in physical_plan(filtered_docs)
    edge_case_docs = odd_documents(spark)
    assert all(
        0 <= score <= 1
        for score in collect_scores(edge_case_docs, quality_score(model))
    )
    assert drop_low_quality(edge_case_docs, model).columns == edge_case_docs.columns


def test_labelled_sample_caps_rows_per_class_and_ignores_invalid_labels(spark):
    rows = [(0, 0), (0, 1), (1, None), (2, 7), (None, 0), (99, 0), (3, 0), (3, 0)]
    rows += [(i, 1) for i in range(10, 30)]
    sample = labelled_sample(
        make_documents(spark, ["text"] * 30), make_labels(spark, rows), "toxic", 5
    )
    assert sorted_rows(sample.groupBy("label", "class_size").count()) == [
        (0, 1, 1),
        (1, 20, 5),
    ]


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, quality_score), (fit_toxicity_model, toxicity_score)],
)
def test_training_handles_edge_case_rows_and_empty_input(spark, fit, score):
    edge_case_docs = odd_documents(spark)
    empty_docs = make_documents(spark, [])
    labels = make_labels(
        spark, [(row[0], int(row[3] == "books")) for row in EDGE_CASE_ROWS]
    )
    assert all(
        0 <= value <= 1
        for value in collect_scores(edge_case_docs, score(fit(edge_case_docs, labels)))
    )
    untrained_score = score(fit(empty_docs, labels))
    assert all(
        0 < value <= 0.5 for value in collect_scores(edge_case_docs, untrained_score)
    )
    assert collect_scores(empty_docs, untrained_score) == []
