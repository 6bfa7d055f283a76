from collections import Counter

import pytest

import corpus_pipeline
from signalflow.llm.tables import SCHEMAS
from signalflow.plans.lineage import materialize
from signalflow.sources.catalog import table_path
from tests.llm.corpus import make_documents, replace_words, odd_documents, generate_text
from tests.llm.test_classifiers import generate_low_quality_text
from tests.support import add_parquet_file, sorted_rows

CLEAN_IDS = range(60)
JUNK_IDS = range(100, 130)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, spark):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = generate_text("item", 30)
    texts = {i: generate_text(i, 10 + 5 * i) for i in CLEAN_IDS} | {
        i: generate_low_quality_text(i) for i in JUNK_IDS
    }
    texts |= {
        200: texts[1],
        201: replace_words(texts[50], 0, 2),
        202: f"{generate_text(202, 90)} {benchmark_text}",
    }
    tables = {
        "documents": [
            (i, text, "en", "abc"[i % 3], len(text)) for i, text in texts.items()
        ],
        "labels": [(i, int(i in CLEAN_IDS), 0) for i in (*CLEAN_IDS, *JUNK_IDS)],
        "benchmark": [(0, benchmark_text)],
    }
    for name, rows in tables.items():
        add_parquet_file(table_path(data_dir, name), SCHEMAS[name], rows)
    return data_dir


def test_only_clean_documents_are_mixed_and_sharded(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    rows = sorted_rows(result)
    copies = Counter(row[0] for row in rows)
    assert set(copies) < set(CLEAN_IDS)
    assert [{copies[i] for i in CLEAN_IDS[source::3]} for source in range(3)] == [
        {2},
        {0, 1},
        {1, 2},
    ]
    assert len({row[-2:] for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "make", [odd_documents, lambda spark: make_documents(spark, [])]
)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, make):
    docs = materialize(make(spark))
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus_dir).drop("shard", "slot")
        assert result.columns == docs.columns
        assert set(sorted_rows(result)) <= set(sorted_rows(docs))
