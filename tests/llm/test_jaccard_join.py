import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from signalflow.llm.jaccard_join import (
    PartEnum,
    drop_near_duplicates,
    cluster_by_jaccard,
    jaccard_links,
)
from signalflow.llm.jobs import write_similar_pairs
from tests.llm.corpus import (
    WORDS,
    make_documents,
    replace_words,
    odd_documents,
    generate_text,
)
from tests.support import sorted_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(texts, width, threshold_pct):
    shingle_sets = [shingles(text, width) for text in texts]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            yield i, j


def reference_clusters(texts, width, threshold_pct):
    labels = list(range(len(texts)))
    for i, j in reference_similar_pairs(texts, width, threshold_pct):
        low, high = sorted((labels[i], labels[j]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles(text, width)), labels[i]) for i, text in enumerate(texts)]


def generate_near_duplicates(count):
    """Generate texts of varying length, plus edited and truncated copies near the similarity threshold."""
    rng, texts = random.Random(1), []
    for seed in range(count):
        text = generate_text(seed, length := round(300 ** rng.random()))
        texts.append(text)
        for variant in range(4):
            texts.append(
                replace_words(
                    text, variant, min(length, rng.randint(0, 1 + length // 40))
                )
            )
            texts.append(" ".join(text.split()[: round(length * rng.uniform(0.75, 1))]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "cells", "tolerance"),
    [(4, 85, 3, 1), (5, 80, 3, 1), (1, 50, 4, 2), (2, 100, 3, 1), (3, 90, 1, 0)],
)
def test_every_similar_pair_shares_a_signature(width, percent, cells, tolerance):
    texts = generate_near_duplicates(50)
    signatures = [set() for _ in texts]
    scheme = PartEnum(width, percent / 100, cells, tolerance)
    for position, signature in zip(*scheme.signatures(pa.array(texts))):
        signatures[position].add(signature)
    similar_pairs = list(reference_similar_pairs(texts, width, percent))
    assert len(similar_pairs) > 100
    assert all(signatures[i] & signatures[j] for i, j in similar_pairs)


def test_clusters_match_brute_force(spark, either_join):
    texts = generate_near_duplicates(30)
    clusters = cluster_by_jaccard(
        make_documents(spark, texts).repartition(4), width=4, threshold=0.85
    )
    assert sorted_rows(clusters) == reference_clusters(texts, 4, 85)


def test_finds_links_across_tiles_of_large_group(spark):
    original = generate_text("original", 200)
    texts = [replace_words(original, seed, 1) for seed in range(120)]
    for seed in range(40):
        outlier = replace_words(original, -seed, 6)
        texts += [outlier, replace_words(outlier, seed, 2)]
    clusters = cluster_by_jaccard(
        make_documents(spark, texts).repartition(4), tile_bytes=60_000
    )
    assert sorted_rows(clusters) == reference_clusters(texts, 5, 80)


def test_pairs_and_link_counts_match_brute_force(spark):
    original = generate_text("original", 200)
    texts = generate_near_duplicates(10) + [
        replace_words(original, seed, seed % 5) for seed in range(80)
    ]
    pairs, members = jaccard_links(
        make_documents(spark, texts).repartition(4), tile_bytes=100_000
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    links = list(reference_similar_pairs(texts, 5, 80))
    canonical_ids = [shingle_sets.index(s) for s in shingle_sets]
    link_counts = Counter(doc_id for link in links for doc_id in link)
    assert sorted_rows(pairs) == [
        (i, j) for i, j in links if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    assert sorted_rows(members) == [
        (i, len(s), canonical_ids[i], link_counts[i])
        for i, s in enumerate(shingle_sets)
    ]


def test_exact_duplicates_count_as_links_but_are_omitted_from_pairs(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents")
    write_similar_pairs(spark, f"{tmp_path}/documents", f"{tmp_path}/out")
    pairs, members = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("pairs", "members")
    )
    assert sorted_rows(pairs) == []
    assert sorted_rows(members.filter("n_links > 0")) == [
        (4, 56, 4, 2),
        (4, 56, 4, 2),
        (5, 56, 4, 2),
    ]


def test_prunes_documents_that_only_share_a_passage(spark):
    passage = " ".join(WORDS[:80])
    texts = [
        f"{passage} {' '.join(WORDS[100 * i : 100 * i + 20 + i % 2])}"
        for i in range(1, 9)
    ]
    pruned = PartEnum(width=1).loners(
        make_documents(spark, [passage, *texts]).repartition(3), 0
    )
    assert sorted_rows(pruned) == [(1,), (3,), (5,), (7,)]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        " ".join(WORDS[:20]),
        " ".join(WORDS[:17]).upper(),
        " ".join(WORDS[4:20]),
        "É",
        "é",
    ]
    clusters = cluster_by_jaccard(make_documents(spark, texts), width=1, threshold=0.85)
    assert [row[2] for row in sorted_rows(clusters)] == [0, 0, 2, 3, 4]


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    clusters = sorted_rows(cluster_by_jaccard(docs))
    assert clusters[:4] == [(-7, 1, -7), (1, 0, 1), (2, 0, 2), (3, 0, 3)]
    assert clusters[4:-1] == [(4, 56, 4), (4, 56, 4), (5, 56, 4)]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in sorted_rows(deduplicated)] == [
        None,
        -7,
        1,
        2,
        3,
        4,
        2**63 - 1,
    ]


def test_empty_input(spark):
    assert sorted_rows(drop_near_duplicates(make_documents(spark, []))) == []
    assert [sorted_rows(df) for df in jaccard_links(make_documents(spark, []))] == [
        [],
        [],
    ]
