"""Score document quality with an additive model over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.llm.additive_model import AdditiveModel
from signalflow.llm.arrays import (
    owners,
    shingle_sets,
    split_words,
    text_chunks,
    to_utf8_bytes,
)
from signalflow.llm.columns import text_or_empty
from signalflow.llm.examples import labelled_sample

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}

FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_phrases",
    *_CHARACTER_CLASSES,
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. All but the first two are word or byte ratios."""
    words = split_words(texts)
    word_counts = words.per_text
    text_indices = owners(words.per_text)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    repeats_previous = np.zeros(len(text_indices), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigram_counts = np.maximum(word_counts - 2, word_counts > 0)
    byte_arrays = (np.frombuffer(encoded, np.uint8) for encoded in to_utf8_bytes(texts))
    byte_counts = np.array(
        [np.bincount(byte_array, minlength=256) for byte_array in byte_arrays]
    )
    num_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    return np.column_stack(
        [
            np.log1p(word_counts),
            mean_per_text(words.sizes),
            mean_per_text(words.sizes <= 3),
            shingle_sets(words, 1)[1] / np.maximum(word_counts, 1),
            mean_per_text(repeats_previous),
            (trigram_counts - shingle_sets(words, 3)[1])
            / np.maximum(trigram_counts, 1),
            *(
                byte_counts[:, list(c.encode())].sum(axis=1) / num_bytes
                for c in _CHARACTER_CLASSES.values()
            ),
        ]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000, **boosting
) -> AdditiveModel:
    """Fit a model on `labels` (`doc_id`, `quality`), sampling up to `max_per_class` documents per class.

    Features are computed in Spark, and sample weights restore the original class distribution. If
    several texts share an ID, only one is used.
    """

    def extract_features(batches):
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                features = pa.array(list(text_features(batch["text"][chunk])))
                yield batch[chunk].drop_columns("text").append_column(
                    "features", features
                )

    sample_df = labelled_sample(docs, labels, "quality", max_per_class).drop("doc_id")
    schema = sample_df.drop("text").schema.toDDL() + ", features array<double>"
    examples = (
        sample_df.mapInArrow(extract_features, schema)
        .groupBy("draw", "label", "class_size")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    weights = examples["class_size"] / examples.groupby("label")["label"].transform(
        "size"
    )
    feature_matrix = np.array(examples["features"].tolist()).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(
        feature_matrix, examples["label"].to_numpy(), weights.to_numpy(), **boosting
    )


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that the document in the `text` column is high quality.

    The score depends only on the full text, so duplicate rows get the same score and no shuffle is
    needed. Null text is scored as an empty string, whose features are all 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.predict(text_features(texts[chunk])) for chunk in text_chunks(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(text_or_empty())


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least `threshold`, preserving all columns. Empty input returns no rows."""
    return docs.where(quality_score(model) >= threshold)
