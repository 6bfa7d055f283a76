"""Gazetteer lookup of place names in free-text locations.

Each location is split into n-grams of one to four words, which are joined to the gazetteer's
names, ignoring case and punctuation.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from signalflow.functions.text import words
from signalflow.plans.lookups import Lookup

MAX_NAME_WORDS = 4


@dataclass(frozen=True)
class Gazetteer:
    """A reusable lookup table of normalized place names."""

    names: Lookup
    max_words: int

    @classmethod
    def build(cls, places: DataFrame, max_words: int = MAX_NAME_WORDS) -> Self:
        """Build a gazetteer from `place_name`, `kind` (country, region or city) and `country`.

        Names of more than `max_words` words never match.
        """
        tokens = words(F.col("place_name"))
        names = places.filter(F.size(tokens).between(1, max_words)).select(
            F.array_join(tokens, " ").alias("phrase"),
            F.struct("place_name", "kind", "country").alias("_place"),
        )
        return cls(Lookup.stored(names.distinct()), max_words)

    def with_phrases(self, df: DataFrame, column: str) -> DataFrame:
        """Explode `column` into word n-grams, adding `phrase`, `phrase_start` and `phrase_words`.

        Text with no words produces one row with an empty phrase.
        """

        def explode_range(end: Column) -> Column:
            return F.explode(F.sequence(F.lit(1), F.greatest(end, F.lit(1))))

        count = F.size("_words")
        start = F.col("phrase_start")
        length = F.col("phrase_words")
        return (
            df.withColumn("_words", words(F.col(column)))
            .withColumn("phrase_start", explode_range(count))
            .withColumn(
                "phrase_words",
                explode_range(F.least(count - start + 1, F.lit(self.max_words))),
            )
            .withColumn("phrase", F.array_join(F.slice("_words", start, length), " "))
            .drop("_words")
        )

    def normalize_location(self, df: DataFrame, column: str) -> DataFrame:
        """Add `normalized_location`, the one country a location stands for, or ''.

        A named country beats one implied by a region or city; then the earliest match wins,
        then the longest, then the smallest country. Each distinct location is resolved once, and
        `df` is not shuffled if those with a country fit a broadcast.
        """
        best_country = F.min(_match_sort_key(F.col("_place.country")))["value"].alias(
            "_country"
        )
        countries = Lookup.stored(self._matches(df, column).agg(best_country).dropna())
        country = F.coalesce("_country", F.lit(""))
        joined = countries.join_onto(df, [column])
        return joined.withColumn("normalized_location", country).drop("_country")

    def extract_places(self, df: DataFrame, column: str) -> DataFrame:
        """Return the `countries`, `regions` and `cities` of each distinct non-empty location.

        Each column is a deduplicated, comma-separated list with the best match first.
        """

        def concat_ranked(value: Column) -> Column:
            ordered = F.sort_array(F.collect_list(_match_sort_key(value)))["value"]
            return F.array_join(F.array_distinct(ordered), ",")

        kind = F.col("_place.kind")
        name = F.col("_place.place_name")
        return self._matches(df, column).agg(
            concat_ranked(F.col("_place.country")).alias("countries"),
            concat_ranked(F.when(kind == "region", name)).alias("regions"),
            concat_ranked(F.when(kind == "city", name)).alias("cities"),
        )

    def _matches(self, df: DataFrame, column: str) -> GroupedData:
        locations = df.select(column).distinct().filter(F.col(column) != "")
        phrases = self.names.join_onto(self.with_phrases(locations, column), ["phrase"])
        # Always keep the first phrase so that unmatched locations are not dropped.
        is_first = (F.col("phrase_start") == 1) & (F.col("phrase_words") == 1)
        filtered = phrases.filter(F.col("_place").isNotNull() | is_first)
        return filtered.groupBy(column)


def _match_sort_key(value: Column) -> Column:
    """Wrap `value` in a struct that sorts the best match first; return null for a null value."""
    is_implied = F.col("_place.kind") != "country"
    sort_key = F.struct(
        is_implied, "phrase_start", -F.col("phrase_words"), value.alias("value")
    )
    return F.when(value.isNotNull(), sort_key)
