import random
import zlib
from collections import Counter, defaultdict

import pytest

from signalflow.llm.sharding import plan_shards, shard_documents
from tests.llm.corpus import make_documents, odd_documents
from tests.support import make_df, sorted_rows


def reference_tree(points, first_shard, num_shards, ranges):
    """Map point IDs to shards using a k-d tree. Each point is (id, size in bytes, coordinates)."""
    if num_shards == 1:
        return {point[0]: first_shard for point in points}
    widths = [
        (max(axis) - min(axis)) / r
        for axis, r in zip(zip(*(p[2] for p in points)), ranges)
    ]
    ordered = sorted(points, key=lambda point: point[2][widths.index(max(widths))])
    target_bytes = sum(p[1] for p in points) * (num_shards // 2) / num_shards
    left_bytes = 0
    split = 0
    while left_bytes + ordered[split][1] / 2 <= target_bytes:
        left_bytes = left_bytes + ordered[split][1]
        split = split + 1
    left = reference_tree(ordered[:split], first_shard, num_shards // 2, ranges)
    return left | reference_tree(
        ordered[split:],
        first_shard + num_shards // 2,
        num_shards - num_shards // 2,
        ranges,
    )


def test_shards_match_reference_kd_tree_for_target_bytes(spark):
    rng = random.Random(0)
    texts = [f"{i} " * rng.randint(1, 30) for i in range(600)]
    rows = [(i, text, rng.random(), rng.gauss(0, 9)) for i, text in enumerate(texts)]
    points = [(i, len(text) + 8, coords) for i, text, *coords in rows]
    docs = make_df(spark, "doc_id long, text string, x double, y double", rows)
    plan = plan_shards(
        docs, ["x", "y"], target_bytes=sum(p[1] for p in points) // 5 + 1
    )
    ranges = [max(axis) - min(axis) for axis in zip(*(point[2] for point in points))]
    assert dict(sorted_rows(plan.select("doc_id", "shard"))) == reference_tree(
        points, 0, 5, ranges
    )


def test_duplicate_texts_are_colocated_unless_they_cause_skew(spark):
    texts = [f"é{i % 400:05}" if i % 3 else "hot one" for i in range(1800)]
    docs = make_documents(
        spark, [(i, text, "en", f"s{i % 7}", 7) for i, text in enumerate(texts)]
    )
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, _, size, checksum, shard, slot in sorted_rows(
        plan_shards(docs, shards=4)
    ):
        assert (size, checksum) == (15, zlib.crc32(texts[doc_id].encode()))
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[texts[doc_id]].add(shard)
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [1800 * 15 / 4] * 4, rel=0.01
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "hot one"
    ]


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    result = sorted_rows(shard_documents(docs.selectExpr("*", "'old' shard"), shards=2))
    assert [row[:-2] for row in result] == sorted_rows(docs)
    assert len({row[-2:] for row in result}) == len(result)


def test_empty_input(spark):
    assert sorted_rows(shard_documents(make_documents(spark, []), shards=2)) == []
