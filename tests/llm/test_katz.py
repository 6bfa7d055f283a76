import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from signalflow.llm.katz import KatzModel, good_turing_discounts
from signalflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    odd_documents,
    generate_text,
)
from tests.support import sorted_rows


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.after[history[start:]][word] += 1
        self.discounts = []
        for length in range(order):
            counts = [
                n
                for h in self.after
                if len(h) == length
                for n in self.after[h].values()
            ]
            self.discounts.append(
                good_turing_discounts(np.bincount(counts, minlength=8))
            )
        self.backoffs = {}

    def events(self, text):
        padded = ["start"] * (self.order - 1) + tokens(text)
        for end in range(self.order, len(padded) + 1):
            yield tuple(padded[end - self.order : end - 1]), padded[end - 1]

    def probability(self, history, word):
        counts = self.after.get(history)
        if not counts:
            return self.shorter(history, word)
        discounts = self.discounts[len(history)]
        if history not in self.backoffs:
            discounted_total = sum(n * discounts[min(n, 6)] for n in counts.values())
            total = counts.total() + (discounted_total == counts.total())
            lower_order_mass = sum(
                self.shorter(history, seen_word) for seen_word in counts
            )
            self.backoffs[history] = total, (1 - discounted_total / total) / (
                1 - lower_order_mass
            )
        total, backoff_weight = self.backoffs[history]
        if word in counts:
            return counts[word] * discounts[min(counts[word], 6)] / total
        return backoff_weight * self.shorter(history, word)

    def shorter(self, history, word):
        return (
            self.probability(history[1:], word)
            if history
            else float(word not in self.after[()])
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_and_reference_probabilities_sum_to_one(spark, order):
    train_texts = (
        [generate_text(seed, 150) for seed in range(120)]
        + ["One Common LINE"] * 300
        + [None]
    )
    eval_texts = train_texts[:10] + [
        generate_text(-seed, 80) for seed in range(200, 220)
    ]
    eval_texts += ["", "one common line", "never-seen words\tone", "line line"]
    docs = make_documents(spark, train_texts).repartition(3)
    model = KatzModel.fit(docs, order, Vocabulary.count(docs, head_tokens=100))
    reference = ReferenceKatz(train_texts, order)
    scores = [
        score
        for _, score in sorted_rows(model.score(make_documents(spark, eval_texts)))
    ]
    assert scores == pytest.approx(
        [reference.score(text) for text in eval_texts], abs=1e-6
    )
    assert all(discounts[1] < 1 for discounts in reference.discounts)
    for history, _ in reference.events("one common baba never-seen beba baba"):
        mass = sum(
            reference.probability(history, word)
            for word in [*reference.after[()], "unknown"]
        )
        assert mass == pytest.approx(1, abs=1e-9)


def test_discounted_mass_equals_singleton_count():
    frequencies = np.array([0, 1000, 300, 140, 80, 50, 35])
    discounts = good_turing_discounts(frequencies)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert (np.arange(7) * frequencies) @ (1 - discounts) == pytest.approx(1000)
    assert good_turing_discounts(np.array([0, 0, 5, 0, 1, 0, 0])).tolist() == [1] * 7


def test_reloaded_katz_and_unigram_models_score_edge_case_rows(spark, tmp_path):
    docs = odd_documents(spark)
    rows = [row for row in EDGE_CASE_ROWS if row[0] is not None]
    KatzModel.fit(docs, vocabulary=Vocabulary.count(docs, head_tokens=50)).save(
        str(tmp_path)
    )
    model = KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatz([row[1] for row in rows], 2)
    counts = reference.after[()]
    rows.append((9, "unknown baba"))
    expected_katz = Counter()
    expected_unigram = defaultdict(lambda: np.zeros(3))
    for doc_id, text, *_ in rows:
        expected_katz[doc_id] += reference.score(text)
        for token in tokens(text):
            smoothed = (counts[token] + 0.1) / (
                counts.total() + 0.1 * (len(counts) + 1)
            )
            expected_unigram[doc_id] += 1, token in counts, math.log10(smoothed)
    eval_docs = docs.unionByName(
        make_documents(spark, rows[-1:]), allowMissingColumns=True
    )
    assert dict(sorted_rows(model.score(eval_docs))) == pytest.approx(
        dict(expected_katz)
    )
    for doc_id, *actual in sorted_rows(model.vocabulary.score(eval_docs)):
        assert actual == pytest.approx(expected_unigram.pop(doc_id))
    assert not expected_unigram


def test_model_fit_on_empty_input_scores_zero(spark):
    model = KatzModel.fit(make_documents(spark, []))
    assert sorted_rows(model.score(make_documents(spark, ["a b", None]))) == [
        (0, 0.0),
        (1, 0.0),
    ]
    assert sorted_rows(model.score(make_documents(spark, []))) == []
    assert sorted_rows(model.vocabulary.score(make_documents(spark, ["a b"]))) == [
        (0, 3, 0, 0.0)
    ]
