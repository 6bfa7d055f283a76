from collections import Counter

import pytest
from pyspark.sql import functions as F

from signalflow.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from signalflow.llm.running import with_exclusive_prefix_sums
from signalflow.session import session_setting
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, odd_documents
from tests.support import make_df, sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_prefix_sums_carry_across_range_partitions(spark):
    df = spark.range(1000).withColumn("group", F.least(F.col("id") % 5, F.lit(2)))
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        result = sorted_rows(
            with_exclusive_prefix_sums(df, ["group"], ["id"], before=F.col("id"))
        )
    running_totals = Counter()
    for value, group, prefix_sum in result:
        assert prefix_sum == running_totals[group]
        running_totals[group] += value


def test_mix_plan_meets_capped_targets_and_is_deterministic(spark):
    counts = {"Z": 10, "a": 600, "b": 60, "é": 200, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_documents(
        spark, [(i, "w " * (i * 7 % 50), "en", s) for i, s in enumerate(sources)]
    )
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert sorted_rows(weights) == [(None, 1), ("Z", 3), ("a", 1), ("b", 2), ("é", 3)]
    plan = sorted_rows(plan_mix(docs, weights, total_share=1.5))
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, _, size, source_size, target, _, copies in plan:
        sizes[source] += size
        sampled_sizes[source] += size * copies
        assert copies - target // source_size in (0, 1) and copies <= 2
    targets = reference_targets(sizes, dict(sorted_rows(weights)), 1.5 * sizes.total())
    assert {row[1]: row[5] for row in plan} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=25)
    rerun_plan = sorted_rows(plan_mix(docs.repartition(5), weights, total_share=1.5))
    assert [row[-1] for row in rerun_plan] == [row[-1] for row in plan]


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = make_documents(
        spark, [(i, "w " * (1, 4, 100)[i % 3], "en", "web") for i in range(6000)]
    )
    plan = plan_mix(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)]), total_share=102.7 / 105
    )
    result = sorted_rows(plan.groupBy("size").agg(F.avg("inclusion"), F.avg("copies")))
    assert [row[1] for row in result] == pytest.approx([0.3, 0.6, 1.0])
    assert [row[2] for row in result] == pytest.approx([0.3, 0.6, 1.0], abs=0.04)


def test_unit_size_gives_exact_row_count(spark):
    docs = make_documents(spark, ["same"] * 200)
    mixed = mix_sources(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [(None, 1.0)]),
        total_share=1.3,
        size=F.lit(1),
    )
    assert Counter(Counter(row[0] for row in sorted_rows(mixed)).values()) == {
        1: 140,
        2: 60,
    }


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), ("web", 1.0), (None, 1.0), ("books", None)],
    )
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    expected_counts = Counter(row for row in EDGE_CASE_ROWS * 2 if row[3] != "books")
    assert Counter(row[:5] for row in sorted_rows(mixed)) == expected_counts


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_gives_empty_mix(spark, texts):
    docs = make_documents(spark, texts)
    assert sorted_rows(mix_sources(docs, assign_cyclic_weights(docs, [1]))) == []
