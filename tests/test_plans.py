"""Tests for physical plan properties that affect performance at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from signalflow.flows.networks import classify_locality, label_autonomous_systems
from signalflow.named_queries import run_query
from signalflow.operators.ip_ranges import RangeIndex, store_range_index
from signalflow.plans.lineage import (
    SHARED_FOLDER_CONF,
    IterativeMaterializer,
    materialize,
    scratch_scope,
    shared_folder,
)
from signalflow.plans.lookups import BROADCAST_LIMIT_CONF, Lookup
from signalflow.plans.skew import Salting
from signalflow.session import session_setting
from signalflow.sources.tables import read_table
from tests.samples import RANGES
from tests.support import add_parquet_file, make_df, physical_plan, sorted_rows


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 24_000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize(
    "name",
    [
        "decode_messages",
        "parse_access_logs",
        "name_services",
        "label_autonomous_systems",
        "filter_events",
        "flat_map_events",
    ],
)
def test_row_level_queries_avoid_shuffles_nested_loops_and_python_udfs(
    spark, sample_dir, name
):
    plan = physical_plan(run_query(spark, name, sample_dir))
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("discover_posts", "from_json("),
        ("response_codes_over_time", "regexp_replace("),
        ("extract_hashtags", "regexp_extract_all(concat("),
    ],
)
def test_records_are_parsed_once(spark, sample_dir, name, parser):
    assert physical_plan(run_query(spark, name, sample_dir)).count(parser) == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("discover_posts", "GreaterThanOrEqual(ts,"),
        ("flow_histogram", "In(version"),
        ("ordered_page", "GreaterThan(status"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, name, pushed):
    assert pushed in physical_plan(run_query(spark, name, sample_dir))


def test_dashboard_scans_flows_once_with_column_pruning(spark, sample_dir):
    with session_setting(spark, "spark.sql.debug.maxToStringFields", 100):
        plan = physical_plan(run_query(spark, "traffic_table", sample_dir))
    (scan,) = re.findall(r"FileScan parquet \[.*ipv4_src_addr.*", plan)
    assert "mac" not in scan and "next_hop" not in scan


@pytest.mark.parametrize(
    "name", ["slice_partitions", "exporter_interfaces", "hashtags_by_country"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    plan = physical_plan(run_query(spark, name, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["top_terms", "label_autonomous_systems", "visitor_map"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, capsys, name):
    result_df = run_query(spark, name, sample_dir)
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("name", ["normalize_location", "encode_messages"])
def test_country_lookup_does_not_sort_or_shuffle_posts(spark, sample_dir, name):
    plan = physical_plan(run_query(spark, name, sample_dir))
    assert not re.search(r"\bExchange|Sort|Aggregate", plan)


def test_src_and_dst_lookup_scans_flows_twice_without_broadcast(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    flows_df = make_df(
        spark, "src_addr string, dst_addr string", [("192.0.2.1", "2001:db8::1")] * 9
    )
    index_path = str(tmp_path / "index")
    store_range_index(
        spark, add_parquet_file(tmp_path / "ranges", "ip_ranges", RANGES), index_path
    )
    with session_setting(spark, BROADCAST_LIMIT_CONF, -1):
        classified_df = classify_locality(
            flows_df.mapInArrow(count_rows, flows_df.schema)
        )
        labelled_df = label_autonomous_systems(
            classified_df, RangeIndex.build(read_table(spark, index_path))
        )
    assert (
        sorted_rows(labelled_df.select("src_as", "dst_as"))
        == [("Arv Net (64500)", "64501")] * 9
    )
    assert rows_read.value == 2 * 9


def test_iterative_materializer_keeps_only_latest_result(spark):
    materializer = IterativeMaterializer(spark)
    first_df, _ = materializer.advance(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    second_df, metrics = materializer.advance(
        first_df.where("id > 0"), rows=F.count("*")
    )
    assert (first_file.exists(), second_df.count(), metrics) == (False, 2, {"rows": 2})


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    lookup = Lookup.measured(
        spark.range(100).select(F.col("id").alias("key"), F.lit("x"))
    )
    broadcast_join_df = lookup.join_onto(skewed, ["key"])
    with session_setting(spark, BROADCAST_LIMIT_CONF, lookup.size - 1):
        shuffle_join_df = lookup.join_onto(skewed, ["key"])
    assert "Broadcast" in physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in physical_plan(shuffle_join_df)
    assert sorted_rows(broadcast_join_df) == sorted_rows(shuffle_join_df)


def test_salting_distributes_hot_key_with_duplicate_rows(skewed):
    salting = Salting.for_rows(skewed, ["key"])
    max_count_df = (
        salting.spread(skewed).groupBy(*salting.join_keys).count().agg(F.max("count"))
    )
    assert len(salting.hot) == 1
    assert max_count_df.first()[0] == 1000


def test_scratch_data_is_removed_from_shared_folder_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_CONF))
    outer_scope_df = materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope():
        assert all(
            str(shared_dir) in file for file in materialize(spark.range(3)).inputFiles()
        )
        assert set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before
    assert outer_scope_df.count() == 3


def test_cluster_requires_shared_folder_config():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
