"""Test the graph and clustering jobs against plain Python reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from signalflow.flows import sql
from signalflow.flows.hosts import cluster_hosts
from signalflow.named_queries import run_query
from signalflow.operators.graph import connected_components, page_rank
from signalflow.sources.catalog import table_path
from signalflow.sources.tables import read_table
from tests.support import add_parquet_file, make_df, sorted_rows, run_sql

EDGES_SCHEMA = "src string, dst string"


def reference_connected_components(edges):
    neighbours, component_by_node = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        if start in component_by_node:
            continue
        members, frontier = set(), {start}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        component_by_node |= dict.fromkeys(members, (start, len(members)))
    return sorted((node, *component) for node, component in component_by_node.items())


def assert_page_rank(result_df, edges, iterations):
    edges = {(src, dst) for src, dst in edges if src != dst}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = sorted(out_degree | in_degree)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    actual = sorted_rows(result_df)
    assert [row[:3] for row in actual] == [
        (node, in_degree[node], out_degree[node]) for node in nodes
    ]
    assert {row[0]: row[3] for row in actual} == pytest.approx(scores, rel=1e-9)


def test_host_components_match_reference(spark, data_dir):
    edges = sorted_rows(run_sql(sql.CONVERSATION_EDGES, data_dir))
    assert sorted_rows(
        run_query(spark, "host_components", data_dir)
    ) == reference_connected_components(edges)


def test_connected_components_handles_long_chains_hubs_and_self_loops(
    spark, either_join
):
    chain = [f"c{number}" for number in random.Random(6).sample(range(40), 40)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"leaf{number}", "hub") for number in range(30)),
    ]
    edges += [("alone", "alone"), ("", "é"), ("é", ""), ("", "é")]
    components_df = connected_components(make_df(spark, EDGES_SCHEMA, edges))
    assert sorted_rows(components_df) == reference_connected_components(edges)


def test_graph_contraction_converges_on_thousand_node_chain(spark):
    chain = [f"c{number}" for number in random.Random(7).sample(range(1000), 1000)]
    components_df = connected_components(
        make_df(spark, EDGES_SCHEMA, zip(chain, chain[1:]))
    )
    assert sorted_rows(components_df) == [(node, "c0", 1000) for node in sorted(chain)]


def test_host_rank_matches_reference(spark, data_dir):
    edges = sorted_rows(run_sql(sql.CONVERSATION_EDGES, data_dir))
    assert_page_rank(run_query(spark, "host_rank", data_dir), edges, 10)


def test_page_rank_handles_hubs_duplicate_edges_and_self_loops(spark):
    edges = [("hub", f"leaf{number}") for number in range(50)]
    edges += [("leaf1", "hub"), ("leaf1", "hub"), ("", "leaf1"), ("alone", "alone")]
    assert_page_rank(
        page_rank(make_df(spark, EDGES_SCHEMA, edges), iterations=3), edges, 3
    )


def test_clusters_explain_most_of_the_variance(spark, sample_dir, tmp_path):
    source_path = table_path(sample_dir, "flow_records")
    assignments = sorted_rows(cluster_hosts(spark, source_path, str(tmp_path)))
    assert [row[:5] for row in assignments] == sorted_rows(
        run_sql(sql.SOURCE_BEHAVIOUR, sample_dir)
    )
    centroids = [
        centroid for _, centroid in sorted_rows(read_table(spark, str(tmp_path)))
    ]
    points = np.log1p([row[1:5] for row in assignments])
    labels = np.array([row[5] for row in assignments])
    assert len(centroids) <= 8
    for point, (*_, label, distance) in zip(points, assignments):
        distances = [math.dist(point, centroid) for centroid in centroids]
        assert distance == pytest.approx(distances[label]) == min(distances)

    def sum_squared_errors(members):
        return len(members) * members.var(axis=0).sum()

    assert (
        sum(sum_squared_errors(points[labels == label]) for label in set(labels))
        <= sum_squared_errors(points) / 4
    )


@pytest.mark.parametrize("amounts", [[], [5], [None, -3, 0, 7]])
def test_each_point_is_a_centroid_with_fewer_sources_than_clusters(
    spark, tmp_path, amounts
):
    records = [
        {"version": 5, "ipv4_src_addr": str(size), "in_bytes": size} for size in amounts
    ]
    source_path = add_parquet_file(tmp_path / "flows", "flow_records", records)
    assignments = sorted_rows(
        cluster_hosts(spark, source_path, str(tmp_path / "centres"))
    )
    assert [row[6] for row in assignments] == [0.0] * len(amounts)
    assert len({row[5] for row in assignments}) == len(
        {row[1:5] for row in assignments}
    )
