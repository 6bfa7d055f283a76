"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic texts.

A text's score is a logistic function of its per-word log-likelihood ratio. Each class interpolates
its bigram counts with its own continuation counts, and those with the continuation counts pooled
over both classes. Rare n-grams therefore get similar probabilities from both models, which only
diverge on repeated evidence.

The vocabulary is limited to words and stems that occur in discriminative n-grams; all other words
map to one out-of-vocabulary token. Otherwise noise from thousands of non-toxic words would
outweigh the few toxic words in a long text. Stems generalize to unseen word forms.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.llm.arrays import (
    BYTE_MASKS,
    TokenizedTexts,
    splitmix64,
    owners,
    places,
    run_starts,
    shingle_sets,
    split_words,
    text_chunks,
)
from signalflow.llm.columns import text_or_empty
from signalflow.llm.examples import labelled_sample
from signalflow.llm.logistic import fit_logistic, sigmoid
from signalflow.plans.lineage import materialize

DISCOUNT = 0.75
STEM_BYTES = range(3, 9)
MAX_TOKENS = 1000

# Minimum G statistic and toxic to non-toxic rate ratio for an n-gram to be discriminative.
MIN_EVIDENCE = 20.0
MIN_RATE_RATIO = 6.0

# A word in at least this many non-toxic texts gets its own token instead of mapping to its stem.
MIN_DISTINCT_TEXTS = 8

CALIBRATION_FOLDS = 3

_SEPARATORS = (string.whitespace + string.punctuation).encode()
_WORD_BREAKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ClassModels:
    """Token hashes (ids start at 1) and the toxic to non-toxic log-probability ratio per bigram."""

    tokens: np.ndarray
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, words: TokenizedTexts, labels: np.ndarray) -> Self:
        tokens = _select_discriminative_tokens(words, labels)
        vocab_size = len(tokens) + 1
        flat_indices = np.repeat(labels, words.per_text) * vocab_size**2 + _bigrams(
            words, tokens
        )
        counts = np.bincount(flat_indices, minlength=2 * vocab_size**2).reshape(
            2, vocab_size, vocab_size
        )
        non_toxic_probs, toxic_probs = kneser_ney_probabilities(counts)
        return cls(tokens, np.log(toxic_probs / non_toxic_probs).astype(np.float32))

    def compare(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's toxic to non-toxic log-likelihood ratio, divided by its word count."""
        log_ratios = self.log_ratios.ravel()[_bigrams(words, self.tokens)]
        sums = np.bincount(owners(words.per_text), log_ratios, len(words.per_text))
        return sums / np.maximum(words.per_text, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The per-class models and the calibration that maps their log-likelihood ratio to log odds."""

    classes: ClassModels
    intercept: float
    slope: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must already be lower-cased."""
        log_ratios = self.classes.compare(split_words(texts, _WORD_BREAKS))
        return sigmoid(self.intercept + self.slope * _compress_log_ratios(log_ratios))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5_000,
    max_bytes_per_class: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a model from `labels` (`doc_id`, `toxic`) on a sample of whole texts within both limits.

    Exact duplicates and most near-duplicates are removed so that their non-toxic words do not
    appear discriminative. Scores are calibrated by cross-validation. If a class has no examples,
    no score reaches 0.5, unless all examples are toxic.
    """
    examples = _collect_training_sample(
        labelled_sample(docs, labels, "toxic", max_per_class), max_bytes_per_class
    )
    words = split_words(examples["text"].combine_chunks(), _WORD_BREAKS)
    unique_mask = _deduplicate_similar_texts(words)
    words = _select_texts(words, unique_mask)
    labels, class_sizes = (
        examples[name].to_numpy()[unique_mask] for name in ("label", "class_size")
    )

    log_ratios = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        holdout_mask = np.arange(len(labels)) % CALIBRATION_FOLDS == fold
        fold_models = ClassModels.fit(
            _select_texts(words, ~holdout_mask), labels[~holdout_mask]
        )
        log_ratios[holdout_mask] = fold_models.compare(
            _select_texts(words, holdout_mask)
        )
    # Append one non-toxic example to represent the empty text.
    features = np.column_stack(
        [np.ones(len(labels) + 1), _compress_log_ratios(np.append(log_ratios, 0.0))]
    )
    weights = np.append(class_sizes / np.bincount(labels)[labels], 1.0)
    intercept, slope = fit_logistic(features, np.append(labels, 0), weights, ridge=0.5)
    return ToxicityModel(ClassModels.fit(words, labels), intercept, max(slope, 0.0))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column with the probability that `text` is toxic.

    Case and ASCII punctuation are ignored. The score depends only on the full text, so duplicate
    rows get the same score and no shuffle is needed. Null and empty texts have a log-likelihood
    ratio of 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.predict(texts[chunk]) for chunk in text_chunks(texts)]
        return pa.array(np.concatenate([[], *scores]))

    return score(F.lower(text_or_empty()))


def kneser_ney_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute P(token | previous token) per class from `counts[class, previous token, token]`."""

    def interpolate(
        ngram_counts: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        totals = ngram_counts.sum(axis=-1, keepdims=True)
        discounted = np.maximum(ngram_counts - DISCOUNT, 0) / np.maximum(totals, 1)
        return (
            discounted
            + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order_probs
        )

    pooled_probs = interpolate(
        np.count_nonzero(counts.sum(axis=0), axis=0), 1 / counts.shape[-1]
    )
    continuation_probs = interpolate(
        np.count_nonzero(counts, axis=1, keepdims=True), pooled_probs
    )
    return interpolate(counts, continuation_probs)


def _collect_training_sample(sample: DataFrame, max_bytes_per_class: int) -> pa.Table:
    """Collect one lower-cased text per id, in `draw` order, within each class's byte limit."""
    texts = sample.groupBy("draw", "label", "class_size").agg(
        F.lower(F.min("text")).alias("text")
    )
    texts = materialize(texts)
    sizes = texts.select("draw", "label", F.octet_length("text"))
    used_bytes = [0, 0]
    selected_draws = []
    for draw, label, size in sorted(sizes.collect()):
        if used_bytes[label] + size <= max_bytes_per_class:
            used_bytes[label] += size
            selected_draws.append(draw)
    selected_df = sample.sparkSession.createDataFrame(
        pa.table({"draw": np.array(selected_draws, float)})
    )
    return (
        texts.join(F.broadcast(selected_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )


def _compress_log_ratios(log_ratios: np.ndarray) -> np.ndarray:
    """Compress ratios monotonically so outliers from very short texts do not dominate the fit."""
    return np.arcsinh(50 * log_ratios)


def _select_texts(words: TokenizedTexts, text_mask: np.ndarray) -> TokenizedTexts:
    word_mask = np.repeat(text_mask, words.per_text)
    return TokenizedTexts(
        words.hashes[word_mask],
        words.heads[word_mask],
        words.sizes[word_mask],
        words.per_text[text_mask],
    )


def _deduplicate_similar_texts(words: TokenizedTexts) -> np.ndarray:
    """Return a mask that keeps the first text for each pair of min and max shingle hashes."""
    shingles, sizes = shingle_sets(words, 3)
    shingles = np.append(shingles, np.uint64(0))
    ends = np.cumsum(sizes)
    return ~pd.Index(
        (splitmix64(shingles[ends - sizes]) + shingles[ends - 1]) * (sizes > 0)
    ).duplicated()


def _stems(words: TokenizedTexts, stem_bytes: int) -> np.ndarray:
    """Return each word's first `stem_bytes` bytes as an integer, or 0 if the word is shorter."""
    return (words.heads & BYTE_MASKS[stem_bytes]) * (words.sizes >= stem_bytes)


def _token_ids(words: TokenizedTexts, tokens: np.ndarray) -> np.ndarray:
    """Map each word to its token id, falling back to its longest known stem and then to 0."""
    index = pd.Index(tokens)
    ids = np.zeros(len(words.hashes), np.int64)
    for size in [*STEM_BYTES, None]:
        matched_ids = (
            index.get_indexer(_stems(words, size) if size else words.hashes) + 1
        )
        np.copyto(ids, matched_ids, where=matched_ids > 0)
    return ids


def _bigrams(words: TokenizedTexts, tokens: np.ndarray) -> np.ndarray:
    ids = _token_ids(words, tokens)
    return np.roll(ids, 1) * (places(words.per_text) > 0) * (len(tokens) + 1) + ids


def _g_statistics(keys: np.ndarray, is_toxic: np.ndarray) -> pd.Series:
    """Return the G statistic of each discriminative key, given the class of each occurrence."""
    candidates, n_toxic = np.unique(keys[is_toxic], return_counts=True)
    candidates, n_toxic = candidates[n_toxic > 1], n_toxic[n_toxic > 1]
    candidate_indices = pd.Index(candidates).get_indexer(keys[~is_toxic])
    n_non_toxic = np.bincount(candidate_indices + 1, minlength=len(n_toxic) + 1)[1:]
    toxic_prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    g_stats = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / ((n_toxic + n_non_toxic) * prior))
        for observed, prior in ((n_toxic, toxic_prior), (n_non_toxic, 1 - toxic_prior))
    )
    is_discriminative = (g_stats >= MIN_EVIDENCE) & (
        n_toxic / toxic_prior >= MIN_RATE_RATIO * n_non_toxic / (1 - toxic_prior)
    )
    return pd.Series(g_stats, candidates)[is_discriminative & (candidates > 0)]


def _select_discriminative_tokens(
    words: TokenizedTexts, labels: np.ndarray
) -> np.ndarray:
    """Select discriminative stems, words and bigram words, plus non-toxic words with such stems."""
    text_indices = owners(words.per_text)
    is_toxic = labels[text_indices] == 1

    def is_first_occurrence_in_text(keys: np.ndarray) -> np.ndarray:
        return ~pd.Index(keys + splitmix64(text_indices)).duplicated()

    is_first = is_first_occurrence_in_text(words.hashes)
    token_scores = [
        _g_statistics(_stems(words, size)[is_first], is_toxic[is_first])
        for size in STEM_BYTES
    ]
    token_scores.append(_g_statistics(words.hashes[is_first], is_toxic[is_first]))
    in_vocab = (
        _token_ids(words, pd.concat(token_scores).index.unique().to_numpy(np.uint64))
        > 0
    )

    non_toxic_words, doc_freqs = np.unique(
        words.hashes[is_first & in_vocab & ~is_toxic], return_counts=True
    )
    token_scores.append(
        pd.Series(doc_freqs.astype(float), non_toxic_words)[
            doc_freqs >= MIN_DISTINCT_TEXTS
        ]
    )

    previous_hashes = np.roll(words.hashes, 1)
    bigram_hashes = (splitmix64(previous_hashes) + words.hashes) * ~(
        in_vocab | np.roll(in_vocab, 1)
    )
    bigram_hashes[run_starts(text_indices)] = 0
    is_first = is_first_occurrence_in_text(bigram_hashes)
    bigram_scores = _g_statistics(bigram_hashes[is_first], is_toxic[is_first])
    indices = bigram_scores.index.get_indexer(bigram_hashes)
    for hashes in (previous_hashes, words.hashes):
        token_scores.append(
            pd.Series(
                bigram_scores.to_numpy()[indices[indices >= 0]], hashes[indices >= 0]
            )
        )

    sorted_scores = pd.concat(token_scores).sort_values(ascending=False, kind="stable")
    return sorted_scores.index.unique().to_numpy(np.uint64)[:MAX_TOKENS]
