"""Tests for the built-in queries on the sample tables and for the CLI commands."""

import hashlib
import zlib

import pandas as pd
import pytest

from signalflow.cli import main
from signalflow.llm import queries, sql
from signalflow.llm.jobs import COMMANDS
from signalflow.llm.tables import SCHEMAS
from tests.llm.test_katz import ReferenceKatz
from tests.support import add_parquet_file, assert_matches_sql, sorted_rows


@pytest.fixture
def table(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture
def report(spark, sample_dir, table):
    def run_and_join_text(query):
        result = query(spark, sample_dir).toArrow().to_pandas()
        docs = table("documents")
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs[["doc_id", "text"]])

    return run_and_join_text


def test_similar_documents_match_reference_sql(spark, sample_dir):
    result = queries.similar_documents(spark, sample_dir)
    assert_matches_sql(result, sql.SIMILAR_DOCUMENTS, sample_dir)


def test_flags_exactly_the_documents_containing_benchmark_text(report, table):
    result = report(queries.benchmark_leaks)
    benchmark_items = table("benchmark").text
    assert list(result.contaminated) == [
        any(item in text for item in benchmark_items) for text in result.text
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_are_predicted(report, table, query, label, folds, fold):
    result = report(query).merge(table("labels"))
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % i) % folds == fold for i in result.doc_id
    ]
    mean_by_label = result[result.held_out].groupby(label).predicted.mean()
    assert mean_by_label[0] < 0.05 and mean_by_label[1] > 0.8


def test_katz_outperforms_unigram_baseline_on_held_out_texts(report):
    result = report(queries.language_model_scores)
    training = result[~result.held_out]
    held_out = result[result.held_out]
    assert set(result.train_tokens) == {training.n_tokens.sum()}
    reference = ReferenceKatz(training.text, 2)
    assert list(held_out.score) == pytest.approx(
        list(map(reference.score, held_out.text))
    )
    assert held_out.score.sum() > held_out.base_score.sum()


def test_source_mix_upsamples_to_150_percent(report):
    result = report(queries.source_mix)
    sources = result.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert all(abs(sources.taken - sources.target) <= sources["size"] / 2)


def test_shard_size_deviation_is_below_max_document_size(report):
    result = report(queries.balanced_shards)
    sizes = result.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert all(abs(sizes - sizes.mean()) < result["size"].max())


def test_page_texts_extracts_only_article_content(spark, sample_dir, table):
    pages = (
        queries.page_texts(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(table("pages"))
    )
    articles = pages.html.str.extract("(?s)<article>(.*)</article>")[0]
    expected = articles.str.replace(r"<[^>]*>|&#?\w+;|\W", "", regex=True)
    assert list(pages.text.str.replace(r"\W", "", regex=True)) == list(expected)


def test_write_shards_command_partitions_output_by_shard(spark, tmp_path):
    rows = [(i, f"text {i}", "en", "web", i) for i in range(4)]
    source = add_parquet_file(tmp_path / "docs", SCHEMAS["documents"], rows)
    target = tmp_path / "out"
    main(
        f"write-shards --documents {source} --target {target} --shards 2".split(),
        COMMANDS,
    )
    written = spark.read.parquet(f"{target}/shard=1")
    assert sorted_rows(written.select("slot", "text")) == [(0, "text 2"), (1, "text 3")]
