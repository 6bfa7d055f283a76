"""Evaluate the trained models on held-out data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from signalflow.named_queries import run_query
from signalflow.posts import sql
from signalflow.posts.country_model import CountryModel, predict_countries
from signalflow.posts.place_recognition import recognize_places
from signalflow.posts.places import MAX_NAME_WORDS
from signalflow.sources.catalog import load
from tests.support import make_df, sorted_rows, run_sql

LABELLED_SCHEMA = "unit_id string, tweet_text string, normalized_location string"


def test_country_model_beats_baseline_without_label_leakage(spark, sample_dir):
    posts_df = load(spark, sample_dir, "stored_posts")
    predictions_df, accuracy = predict_countries(posts_df)
    test_df = predictions_df.filter("split_name = 'test'").join(posts_df, "unit_id")
    correct_count = test_df.filter("predicted_country = normalized_location").count()
    assert accuracy.model == pytest.approx(correct_count / accuracy.test_posts)
    assert accuracy.model > accuracy.baseline + 0.2

    label = F.col("normalized_location")
    corrupted_label = F.when(
        F.col("unit_id").rlike("[05]$"), F.reverse(label)
    ).otherwise(label)
    rerun_df, _ = predict_countries(
        posts_df.withColumn("normalized_location", corrupted_label)
    )
    assert sorted_rows(rerun_df) == sorted_rows(predictions_df)


@pytest.mark.parametrize(
    ("training", "guess"),
    [
        ([], None),
        ([("1", "x", "B"), ("2", "x", "B")], "B"),
        ([("1", "x", "B"), ("2", None, "A")], "A"),
    ],
)
def test_uninformative_text_falls_back_to_most_frequent_country(spark, training, guess):
    posts = [*training, ("10", "x", "Unseen"), ("11", None, "\t"), ("15", "", None)]
    predictions_df, _ = predict_countries(make_df(spark, LABELLED_SCHEMA, posts))
    assert sorted_rows(predictions_df.filter("split_name <> 'train'")) == [
        ("10", "test", guess),
        ("11", "unlabelled", guess),
        ("15", "unlabelled", guess),
    ]


def test_misspelt_and_unlisted_places_are_recognised(spark):
    # The town names, typos and noise words are synthetic.
    rng = random.Random(5)
    syllables = [
        "bur",
        "dal",
        "fen",
        "gor",
        "hol",
        "kir",
        "mar",
        "nor",
        "sel",
        "tor",
        "vik",
        "wes",
    ]
    country_by_town = {
        "".join(rng.choices(syllables, k=4)): f"Land {n % 7}" for n in range(120)
    }
    listed = list(country_by_town)[:100]
    unlisted = list(country_by_town)[100:]
    noise_words = [
        "rain",
        "today",
        "my",
        "coffee",
        "home",
        "train",
        "lunch",
        "game",
        "the",
        "story",
    ]
    typo_functions = [
        lambda name, pos: name[:pos] + name[pos + 1 :],
        lambda name, pos: name[:pos] + "x" + name[pos:],
        lambda name, pos: name[:pos] + "x" + name[pos + 1 :],
        lambda name, pos: name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
    ]
    typos = {
        typo_functions[n % 4](name, 3 * (n % 3)): name for n, name in enumerate(listed)
    }
    locations = [*listed, *typos, *unlisted, *noise_words, "my home"]
    locations += [f"{name}, {country_by_town[name]}" for name in unlisted]
    posts = [(place, " ".join(rng.choices(noise_words, k=30))) for place in locations]
    gazetteer_rows = [(name.title(), "city", country_by_town[name]) for name in listed]
    gazetteer_rows += [("Stormy", "city", "Land 0")]
    gazetteer_rows += [
        (country, "country", country) for country in set(country_by_town.values())
    ]

    gazetteer_df = make_df(spark, "gazetteer", gazetteer_rows)
    posts_df = make_df(spark, "tweet_location string, tweet_text string", posts)
    matches = {
        row[0]: row[1:] for row in sorted_rows(recognize_places(posts_df, gazetteer_df))
    }

    def compute_accuracy(spellings, method):
        expected = {
            text: (name.title(), country_by_town[name], method)
            for text, name in spellings
        }
        return sum(matches[text] == place for text, place in expected.items()) / len(
            expected
        )

    assert compute_accuracy(zip(listed, listed), "listed") == 1
    assert compute_accuracy(typos.items(), "misspelt") >= 0.95
    assert compute_accuracy(zip(unlisted, unlisted), "unlisted") >= 0.9
    assert {matches[text] for text in [*noise_words, "my home"]} == {(None, None, None)}


def test_recognition_agrees_with_exact_matching_on_listed_places(spark, data_dir):
    exact_matches = {
        row[0]: row[1] for row in sorted_rows(run_sql(sql.EXTRACT_PLACES, data_dir))
    }
    actual = sorted_rows(run_query(spark, "recognize_place_names", data_dir))
    assert [row[0] for row in actual] == list(exact_matches)
    for location, name, country, method in actual:
        name_words = re.findall(r"\w+", name or "")
        if method == "listed" and len(name_words) > MAX_NAME_WORDS:
            # Recognition also finds names that exceed the word limit for exact matching.
            assert re.search(r"\W+".join(name_words), location, re.IGNORECASE)
        else:
            assert (country if method == "listed" else "") == exact_matches[
                location
            ].split(",")[0]


def test_all_locations_are_returned_and_most_resolve_to_a_country(spark, sample_dir):
    actual = sorted_rows(run_query(spark, "resolve_written_locations", sample_dir))
    assert [row[:2] for row in actual] == sorted_rows(
        run_sql("FROM written_locations", sample_dir)
    )
    methods = [method for *_, country, method in actual if country]
    assert len(methods) > 0.6 * len(actual) and set(methods) == {
        "listed",
        "misspelt",
        "unlisted",
    }


def test_word_can_be_a_feature_for_many_countries(spark):
    rows = [("fjord", f"North {n}") for n in range(8) for _ in range(20 + n)]
    train_df = make_df(
        spark, "text string, country string", rows + [("x", "South")] * 900
    )
    model = CountryModel.train(train_df, train_df.text, train_df.country)
    test_df = make_df(spark, "id int, text string", [(1, "fjord")])
    assert sorted_rows(model.predict(test_df, "id", test_df.text)) == [
        (1, "fjord", "North 7")
    ]
