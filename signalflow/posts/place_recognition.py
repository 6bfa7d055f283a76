"""Place name recognition, including names with no exact match in the gazetteer.

A location is resolved by the first of three methods that succeeds:

- `listed`: one of its phrases exactly matches a gazetteer name.
- `misspelt`: one of its phrases is a single edit away from a gazetteer name.
- `unlisted`: a language model classifies one of its words as a place name.

The language model is trained on the posts. It compares a word's likelihood in locations with
its likelihood in post text, using word counts that back off to character trigrams for rare
words. It also prevents ordinary words from being matched as misspelt names.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.functions.text import words
from signalflow.operators.keyed import latest_by_key
from signalflow.plans.lineage import materialize, materialize_with_metrics
from signalflow.plans.lookups import Lookup
from signalflow.posts.places import Gazetteer
from signalflow.sources.tables import read_table

METHODS = ["listed", "misspelt", "unlisted"]

# Shorter names are within one edit of too many other words for reliable fuzzy matching.
MIN_MISSPELT_LETTERS = 5

# Minimum log odds of being a place word. A misspelt name needs even odds; an unlisted name needs
# roughly the score of a word that occurs in two locations and never in post text.
MIN_MISSPELT_SCORE = 0.0
MIN_UNLISTED_SCORE = 1.5


def recognize_place_names(spark: SparkSession, table: str, gazetteer: str) -> DataFrame:
    """Resolve each distinct stored location, including misspelt and unlisted places."""
    return recognize_places(read_table(spark, table), read_table(spark, gazetteer))


def resolve_locations(
    spark: SparkSession, table: str, posts: str, gazetteer: str
) -> DataFrame:
    """Add a place and a country to any table with a `tweet_location`, tolerating typos.

    The text of the stored `posts` is the language model's background corpus of ordinary words.
    """
    df = read_table(spark, table)
    texts = read_table(spark, posts).select("tweet_text")
    corpus = df.select("tweet_location").unionByName(texts, allowMissingColumns=True)
    places = Lookup.stored(recognize_places(corpus, read_table(spark, gazetteer)))
    return places.join_onto(df, ["tweet_location"])


def recognize_places(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Return `place_name`, `country` and `method` for each distinct non-empty `tweet_location`.

    All three are null if nothing is recognised. An unlisted name gets the country it co-occurs
    with most often, or null if it never co-occurs with a listed place.
    """
    max_words = places.agg(F.max(F.size(words(F.col("place_name"))))).first()[0]
    gazetteer = Gazetteer.build(places, max_words=max_words or 1)
    location_col = "tweet_location"
    locations = materialize(
        posts.filter(F.col(location_col) != "").select(location_col).distinct()
    )
    phrases = gazetteer.with_phrases(locations, location_col)
    listed = materialize(
        _select_best_match(
            gazetteer.names.join_onto(phrases, ["phrase"], "inner"), "listed"
        )
    )
    unresolved = gazetteer.with_phrases(
        locations.join(listed, location_col, "left_anti"), location_col
    )
    scored = Lookup.stored(place_scores(locations, posts)).join_onto(
        unresolved, ["phrase"]
    )
    # Multi-word phrases have no score, so fall back to the location's highest word score.
    max_word_score = F.max("score").over(Window.partitionBy(location_col))
    rated = scored.withColumn("rating", F.coalesce("score", max_word_score))
    candidates = materialize(rated.filter(F.col("rating") >= MIN_MISSPELT_SCORE))
    matches = listed.union(_match_misspelt(candidates, gazetteer)).union(
        _infer_unlisted_places(candidates, listed)
    )
    priority = -F.array_position(F.lit(METHODS), F.col("method"))
    ranked = matches.unionByName(locations, allowMissingColumns=True).withColumn(
        "rank", priority
    )
    return latest_by_key(ranked, ["tweet_location"], ["rank"]).drop("rank")


def place_scores(locations: DataFrame, posts: DataFrame) -> DataFrame:
    """Score each location word (`phrase`) by its log odds of being a place word."""

    def explode_words(df: DataFrame, column: str, is_place: int) -> DataFrame:
        labelled = df.select(
            F.explode(words(F.col(column))), F.lit(is_place), F.lit(1 - is_place)
        )
        return labelled.toDF("phrase", "place", "text")

    def aggregate_counts(df: DataFrame, key: str) -> tuple[DataFrame, dict[str, int]]:
        sums = df.groupBy(key).agg(
            total("place").alias("place"), total("text").alias("text")
        )
        return materialize_with_metrics(sums, place=total("place"), text=total("text"))

    tokens = explode_words(locations, "tweet_location", 1).union(
        explode_words(posts, "tweet_text", 0)
    )
    vocabulary, _ = aggregate_counts(
        tokens.filter(F.col("phrase").rlike(r"\p{L}")), "phrase"
    )
    word_trigrams = vocabulary.withColumn(
        "trigram", F.explode(_trigrams(F.col("phrase")))
    )
    # Count each word once per class so the trigrams reflect spelling rather than word frequency.
    indicators = {label: F.sign(label).cast("int") for label in ("place", "text")}
    trigrams, trigram_totals = aggregate_counts(
        word_trigrams.withColumns(indicators), "trigram"
    )
    place, text = F.col("place"), F.col("text")
    # Smooth both rates with the same small constant, so a trigram absent from one class is
    # strong evidence for the other.
    epsilon = 1 / (sum(trigram_totals.values()) + 1)
    rates = {
        label: F.col(label) / (count + 1) + epsilon
        for label, count in trigram_totals.items()
    }
    log_ratio = F.log(rates["place"] / rates["text"])
    spelling_scores = (
        Lookup.measured(trigrams.select("trigram", log_ratio.alias("evidence")))
        .join_onto(word_trigrams.filter(place > 0), ["trigram"])
        .groupBy("phrase", "place", "text")
        .agg(F.avg("evidence").alias("by_spelling"))
    )
    # Add one pseudocount per word, split between the classes according to its spelling score.
    prior = 1 / (1 + F.exp(-F.col("by_spelling")))
    return spelling_scores.select(
        "phrase", F.log((place + prior) / (text + 1 - prior)).alias("score")
    )


def _trigrams(word: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit("<"), word, F.lit(">")), F.lit("(?=(...))."), 1
    )


def _select_best_match(matches: DataFrame, method: str) -> DataFrame:
    """Select the best match per location, ranked as in `Gazetteer.normalize_location`."""
    sort_key = F.struct(
        F.col("_place.kind") != "country",
        F.col("_place.country").isNull(),
        "phrase_start",
        -F.col("phrase_words"),
        "_place.country",
        "_place.place_name",
    )
    best_matches = matches.groupBy("tweet_location").agg(F.min(sort_key).alias("best"))
    return best_matches.select(
        "tweet_location",
        "best.place_name",
        "best.country",
        F.lit(method).alias("method"),
    )


def _match_misspelt(phrases: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Fuzzy-match phrases to names one insertion, deletion, substitution or transposition away.

    Such strings become equal after deleting at most one character from each, so candidate pairs
    can be found with an equi-join on their deletion variants.
    """
    names = gazetteer.names.rows.withColumnRenamed("phrase", "name")
    names = names.filter(F.length("name") >= MIN_MISSPELT_LETTERS)
    max_length = names.agg(F.max(F.length("name"))).scalar()
    candidates = (
        phrases.select("phrase").filter(F.length("phrase") <= max_length + 1).distinct()
    )
    variants = _deletion_variants(candidates, "phrase", "typed_gap")
    pairs = Lookup.stored(_deletion_variants(names, "name", "name_gap")).join_onto(
        variants, ["form"], "inner"
    )
    phrase_idx = F.col("typed_gap")
    name_idx = F.col("name_gap")
    same_letter = F.substring("phrase", phrase_idx + 1, 1) == F.substring(
        "name", name_idx + 1, 1
    )
    is_transposition = (F.abs(phrase_idx - name_idx) == 1) & same_letter
    fuzzy_matches = pairs.filter(
        (F.levenshtein("phrase", "name", 1) == 1) | is_transposition
    )
    corrections = Lookup.stored(fuzzy_matches.select("phrase", "_place").distinct())
    return _select_best_match(
        corrections.join_onto(phrases, ["phrase"], "inner"), "misspelt"
    )


def _deletion_variants(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Explode a string into its single-character deletion variants, stored in `form`.

    `index_col` holds the index of the deleted character. The last variant is the original string.
    """
    indexed = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.length(column)))
    )
    return indexed.withColumn(
        "form", F.overlay(column, F.lit(""), F.col(index_col) + 1, 1)
    )


def _infer_unlisted_places(phrases: DataFrame, listed: DataFrame) -> DataFrame:
    """Classify high-scoring words as places.

    Each word gets the most frequent country among the listed locations that contain it.
    """
    word = F.explode(F.array_distinct(words(F.col("tweet_location")))).alias("phrase")
    cooccurrences = listed.select(word, "country").groupBy("phrase", "country").count()
    top_country = F.min(F.struct(-F.col("count"), "country"))["country"]
    countries = Lookup.stored(
        cooccurrences.groupBy("phrase").agg(top_country.alias("country"))
    )
    candidates = countries.join_onto(
        phrases.filter(F.col("score") >= MIN_UNLISTED_SCORE), ["phrase"]
    )
    place = F.struct(
        F.initcap("phrase").alias("place_name"), F.lit("").alias("kind"), "country"
    )
    return _select_best_match(candidates.withColumn("_place", place), "unlisted")
