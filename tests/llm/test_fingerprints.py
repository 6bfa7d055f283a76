import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from signalflow.llm.fingerprints import (
    EditEmbedding,
    cluster_by_edit_distance,
    fingerprint_documents,
    within_edit_distance,
)
from tests.llm.corpus import make_documents, odd_documents, generate_text
from tests.support import make_df, sorted_rows


def add_typos(text, seed, num_edits):
    rng = random.Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_removed = rng.choice([("q", 0), ("", 1), ("q", 1)])
        text = text[:position] + inserted + text[position + num_removed :]
    return text


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_within_edit_distance_matches_reference():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        left, right = (rng.integers(0, 3, rng.integers(0, 10)) for _ in range(2))
        limit = int(rng.integers(0, 8))
        assert within_edit_distance(left, right, limit) == (
            reference_edit_distance(left, right) <= limit
        )


def test_sketches_tolerate_edits_and_cover_full_text():
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    midpoint = len(text) // 2
    texts = [
        text,
        "q" + text,
        add_typos(text, 0, 10),
        text[:midpoint] + other_text[:midpoint],
        other_text,
    ]
    sketches = EditEmbedding().sketch(pa.array(texts))
    _, shifted, edited, spliced, unrelated = (sketches == sketches[0]).mean(axis=1)
    assert min(shifted, edited) > 0.7 and 0.4 < spliced < 0.65 and unrelated < 0.2
    assert (EditEmbedding().sketch(pa.array(["short", text]))[1] == sketches[0]).all()


def test_clustering_has_high_recall_and_no_false_positives(spark):
    originals = [generate_text(seed, 100 + 3 * seed) for seed in range(100)]
    similar = [
        add_typos(text, seed, 1 + seed % 8) for seed, text in enumerate(originals)
    ]
    dissimilar = [text[:-60] + "z" * 60 for text in originals]
    clusters = dict(
        sorted_rows(
            cluster_by_edit_distance(
                make_documents(spark, originals + similar + dissimilar)
            )
        )
    )
    assert sum(clusters[100 + i] == i for i in range(100)) >= 95
    assert all(clusters[i] in (i, i - 100) for i in range(200))
    assert all(clusters[i] == i for i in range(200, 300))


def test_similarity_and_edit_distance_between_columns(spark):
    text = generate_text(1, 200)
    embedding = EditEmbedding()
    rows = [(0, text, text), (1, text, text + "qq"), (2, text, "")]
    pairs = make_df(spark, "n int, a string, b string", rows)
    pairs = pairs.withColumn("prints", embedding.fingerprints("a", "b"))
    fingerprints = F.col("prints")[0], F.col("prints")[1]
    edits = embedding.verified_edits((F.col("a"), F.col("b")), fingerprints)
    identical, similar, empty = sorted_rows(
        pairs.select("n", embedding.likeness(*fingerprints), edits)
    )
    assert (
        (identical, empty) == ((0, 1.0, 0), (2, 0.0, None))
        and similar[1] > 0.9
        and similar[2] == 2
    )


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    fingerprints = {row[0]: row[-1] for row in sorted_rows(fingerprint_documents(docs))}
    assert (
        fingerprints[1] == fingerprints[2] == "0" * 384
        and fingerprints[4] == fingerprints[5]
    )
    assert len(set(fingerprints.values())) == 6
    clusters = sorted_rows(cluster_by_edit_distance(docs))
    assert clusters[:-1] == [(-7, -7), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 4)]


def test_empty_input(spark):
    assert sorted_rows(fingerprint_documents(make_documents(spark, []))) == []
    assert sorted_rows(cluster_by_edit_distance(make_documents(spark, []))) == []
