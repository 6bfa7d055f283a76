import pytest

from signalflow.llm.decontamination import (
    decontaminate,
    find_leaks,
    flag_contaminated,
    to_template,
    tokens,
)
from signalflow.llm.tables import SCHEMAS
from tests.llm.corpus import make_documents, odd_documents, generate_text
from tests.support import evaluate_column_function, make_df, physical_plan, sorted_rows

QUESTION = (
    "{0} walks {2} {3} to school and {1} walks 5 {3} more than {0} does. "
    "How many {3} do {0} and {1} walk together on the way there?"
)
ITEM = QUESTION.format("Alice", "Bob", "3", "miles")


def items(spark, *texts):
    return make_df(spark, SCHEMAS["benchmark"], enumerate(texts))


def test_numbers_names_and_units_become_placeholders(spark):
    texts = ["Mary Ann paid $1,200.50 for TWO kg!"]
    templates = evaluate_column_function(
        spark, lambda text: to_template(tokens(text)), texts
    )
    assert templates == [
        ["<name>", "paid", "<unit>", "<number>", "for", "<number>", "<unit>"]
    ]


def test_detects_reparameterised_questions_with_consistent_substitutions(
    spark, either_join
):
    reparameterised = QUESTION.format("Mary Jane", "Omar", "twelve", "km")
    texts = [
        f"{generate_text(1, 50)} {ITEM} {generate_text(2, 50)}",
        f"{generate_text(3, 50)}\n{reparameterised}",
        ITEM.upper().replace(" ", "\n "),
        ITEM.lower().replace(".", ""),
        reparameterised.replace("than Mary Jane", "than Zoe"),
        QUESTION.format("Omar", "Omar", "3", "miles"),
        "He walks 3 miles to school and Bob walks home.",
        generate_text(4, 500),
    ]
    leaks = sorted_rows(find_leaks(make_documents(spark, texts), items(spark, ITEM)))
    assert [(row[0], *row[3:]) for row in leaks] == [
        (0, 1.0, False),
        (1, 1.0, True),
        (2, 1.0, False),
        (3, 1.0, False),
    ]


def test_title_case_copy_is_not_treated_as_a_name(spark):
    headline = " ".join(
        word.title() if len(word) > 3 else word for word in ITEM.split()
    )
    long_title = generate_text(2, 30_000).title()
    texts = [
        f"{generate_text(1, 50)} {ITEM.title()}",
        headline,
        f"{long_title} {ITEM.title()}",
        long_title,
    ]
    leaks = find_leaks(make_documents(spark, texts), items(spark, ITEM))
    assert sorted_rows(leaks.select("doc_id", "coverage")) == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
    ]


def test_detects_partial_copy_followed_by_a_different_name(spark):
    first_sentence = ITEM.partition(". ")[0]
    leaks = find_leaks(
        make_documents(spark, [f"{first_sentence}. Bob is lazy."]), items(spark, ITEM)
    )
    assert sorted_rows(leaks.select("matched_tokens", "reparameterised")) == [
        (15, False)
    ]


def test_flags_partial_matches_of_long_items_and_full_matches_of_short_items(spark):
    long_item = generate_text("item", 80)
    benchmark = items(spark, long_item, "who wrote the play Hamlet?", "3 + 4", "", None)
    words = long_item.split()
    texts = [" ".join(words[20:33]), " ".join(words[20:32])]
    texts += ["So who wrote the play Faust", "3 + 4", ""]
    flags = sorted_rows(flag_contaminated(make_documents(spark, texts), benchmark))
    assert [row[1] for row in flags] == [True, False, True, False, False]


def test_handles_edge_case_rows(spark):
    docs = odd_documents(spark)
    tail = " ".join(generate_text("long", 30_000).split()[-20:])
    benchmark = items(spark, generate_text("no id", 60), tail)
    clean_docs = decontaminate(docs, benchmark.union(benchmark))
    assert clean_docs.columns == docs.columns
    assert [row[0] for row in sorted_rows(clean_docs)] == [-7, 1, 2, 3, 4, 4, 5]
    assert "Python" not in physical_plan(find_leaks(docs, benchmark))


@pytest.mark.parametrize(("texts", "asked"), [([], [ITEM]), ([ITEM], [])])
def test_handles_empty_tables(spark, texts, asked):
    flags = flag_contaminated(make_documents(spark, texts), items(spark, *asked))
    assert sorted_rows(flags) == [(0, False, 0, 0.0)] * len(texts)
