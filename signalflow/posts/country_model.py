"""Predict a post's country from the words in its text.

The model is a one-vs-rest naive Bayes classifier stored as a table of word weights.
Training is a count per word and country, and prediction is a join, so it scales to any
vocabulary size and number of countries.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.functions.text import has_content, words
from signalflow.plans.lineage import materialize_with_metrics
from signalflow.plans.lookups import Lookup
from signalflow.sources.tables import read_table

# A word is selected as a feature for a country if a G-test is significant at the 0.1% level.
MIN_G_STATISTIC = 10.83
MIN_POSTS = 2

# Scores are fixed-point integers (millionths), so results do not depend on summation order.
_SCALE = 1_000_000


class Accuracy(NamedTuple):
    """Test-set accuracy of the model and of the majority-class baseline."""

    test_posts: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class CountryModel:
    """Country weights (`votes`) per `word`, with the most frequent country as the fallback."""

    weights: Lookup
    most_frequent: str | None

    @classmethod
    def train(cls, posts: DataFrame, text: Column, label: Column) -> Self:
        """Train the model on posts labelled with a country."""
        # Add an empty sentinel token to each post so the same pass also counts posts per country.
        word = F.explode(F.array_union(words(text), F.array(F.lit(""))))
        pairs = posts.select(word.alias("word"), label.alias("country"))
        is_prior = F.col("word") == ""
        counts, metrics = materialize_with_metrics(
            pairs.groupBy("word", "country").count(),
            posts=F.sum(F.when(is_prior, F.col("count"))),
            best=F.min(F.when(is_prior, F.struct(-F.col("count"), "country")))[
                "country"
            ],
        )
        country_counts = counts.filter(is_prior).select(
            "country", F.col("count").alias("in_country")
        )
        doc_freq = counts.groupBy("word").agg(F.sum("count").alias("with_word"))
        candidates = counts.filter(~is_prior & (F.col("count") >= MIN_POSTS)).join(
            doc_freq, "word"
        )
        word_stats = Lookup.measured(country_counts).join_onto(candidates, ["country"])
        votes = F.collect_list(F.struct("country", "prior", "weight")).alias("votes")
        weights = (
            _compute_word_weights(word_stats, metrics["posts"] or 1)
            .groupBy("word")
            .agg(votes)
        )
        return cls(Lookup.stored(weights), metrics["best"])

    def predict(self, posts: DataFrame, key: str, text: Column) -> DataFrame:
        """Add a `predicted_country` column. `key` must uniquely identify each post."""
        distinct_words = posts.select(
            key, F.explode(F.array_distinct(words(text))).alias("word")
        )
        scores = (
            self.weights.join_onto(distinct_words, ["word"], "inner")
            .repartition(key)
            .select(key, F.inline("votes"))
            .groupBy(key, "country", "prior")
            .agg((F.sum("weight") + F.col("prior")).alias("score"))
        )
        top_country = F.min(F.struct(-F.col("score"), "country"))["country"]
        predictions = scores.groupBy(key).agg(top_country.alias("predicted_country"))
        prediction = F.coalesce("predicted_country", F.lit(self.most_frequent))
        return posts.join(predictions, key, "left").withColumn(
            "predicted_country", prediction
        )


def predict_countries(posts: DataFrame) -> tuple[DataFrame, Accuracy]:
    """Train on stored posts, predict for all of them, and evaluate on the holdout set.

    Posts with a country are in the `test` split if their id ends in 0 or 5, and otherwise in
    `train`; the rest are `unlabelled`.
    """
    text = F.col("tweet_text")
    label = F.col("normalized_location")
    split = F.col("split_name")
    is_holdout = F.substring("unit_id", -1, 1).isin("0", "5")
    split_name = (
        F.when(~has_content(label), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    posts = posts.withColumn("split_name", split_name)
    model = CountryModel.train(posts.filter(split == "train"), text, label)
    columns = ["unit_id", "split_name", "predicted_country"]

    def compute_accuracy(prediction: Column) -> Column:
        return F.avg(F.when(split == "test", label.eqNullSafe(prediction).cast("int")))

    predictions, metrics = materialize_with_metrics(
        model.predict(posts, "unit_id", text).select(*columns, label),
        test_posts=F.count(F.when(split == "test", True)),
        model=compute_accuracy(F.col("predicted_country")),
        baseline=compute_accuracy(F.lit(model.most_frequent)),
    )
    return predictions.select(*columns), Accuracy(**metrics)


def infer_post_country(spark: SparkSession, table: str) -> DataFrame:
    """Predict a country for every stored post, and print the model and baseline accuracy."""
    predictions, accuracy = predict_countries(read_table(spark, table))
    print(accuracy)
    return predictions


def _compute_word_weights(word_stats: DataFrame, total_posts: int) -> DataFrame:
    class_prob = F.col("in_country") / total_posts
    pos_count = F.col("count")
    neg_count = F.col("with_word") - F.col("count")

    def g_test_term(observed: Column, expected_prob: Column) -> Column:
        ratio = F.try_divide(observed, F.col("with_word") * expected_prob)
        return F.zeroifnull(observed * F.log(ratio))

    g_statistic = 2 * (
        g_test_term(pos_count, class_prob) + g_test_term(neg_count, 1 - class_prob)
    )
    prior = F.log(F.try_divide(class_prob, 1 - class_prob))
    # Additive smoothing: one pseudocount, split by the class prior, keeps the odds finite.
    weight = (
        F.log(F.try_divide(pos_count + class_prob, neg_count + 1 - class_prob)) - prior
    )
    return word_stats.filter((g_statistic >= MIN_G_STATISTIC) & (weight > 0)).select(
        "word",
        "country",
        (prior * _SCALE).cast("bigint").alias("prior"),
        (weight * _SCALE).cast("bigint").alias("weight"),
    )
