"""Test that flows are written to daily partitions in few files and with minimal shuffling."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from signalflow.flows.streams import enrich_flows
from signalflow.plans.lookups import BROADCAST_LIMIT_CONF
from signalflow.session import session_setting
from signalflow.sources.collection import INDEX_DAY, Collection
from signalflow.sources.tables import read_table
from signalflow.streaming.runner import StreamSettings
from tests.samples import RANGES
from tests.support import add_parquet_file, partitioned_writes, sorted_rows, utc

NOON = utc("2024-03-01 12:00")
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def make_flow(day, **fields):
    # The record and its IP address are synthetic.
    defaults = {"flow_id": 1, "version": 5, "ipv4_dst_addr": "192.0.2.9"}
    return {**defaults, "received_at": NOON + timedelta(days=day), **fields}


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that enriches files in a single batch, with one task per file.

    The function returns the write's query plan and the output collection.
    """

    def run_enrichment(files, target_size="64m"):
        labels_path = add_parquet_file(
            tmp_path / "labels", "flow_labels", [("protocol", 6, "TCP")]
        )
        ranges_path = add_parquet_file(tmp_path / "ranges", "ip_ranges", RANGES)
        for records in files:
            source_path = add_parquet_file(tmp_path / "source", "flow_records", records)
        flows_path, rejects_path, state_path = (
            str(tmp_path / name) for name in ("flows", "rejects", "state")
        )
        with (
            session_setting(spark, ADVISORY_PARTITION_SIZE_KEY, target_size),
            session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"),
            partitioned_writes() as plans,
        ):
            enrich_flows(
                spark,
                source_path,
                labels_path,
                ranges_path,
                flows_path,
                rejects_path,
                StreamSettings(state_path),
            )
        (plan,) = plans
        return plan, Collection(spark, flows_path)

    return run_enrichment


def get_row_and_file_counts(collection):
    return [row[1:] for row in sorted_rows(collection.files_per_day())]


def test_large_input_files_are_not_shuffled(store):
    plan, flows = store(
        [[make_flow(0), make_flow(1)] * 10, [make_flow(2)] * 10], target_size="1k"
    )
    assert not re.search(r"\bExchange", plan)
    assert get_row_and_file_counts(flows) == [(10, 1)] * 3


def test_small_files_are_rebalanced_before_enrichment(store):
    plan, flows = store([[make_flow(0), make_flow(1)]] * 3)
    after_shuffle, before_shuffle = re.split(r"\bExchange", plan)
    assert "Join" in after_shuffle and "Join" not in before_shuffle
    assert get_row_and_file_counts(flows) == [(3, 1)] * 2


def test_file_spanning_many_days_is_distributed_across_tasks(store):
    plan, flows = store([[make_flow(day) for day in range(40)] * 10], target_size="1k")
    _, before_shuffle = re.split(r"\bExchange", plan)
    task_ids = [re.search(r"part-\d+", file)[0] for file in flows.read().inputFiles()]
    assert "Join" not in before_shuffle and max(map(task_ids.count, task_ids)) <= 5
    assert get_row_and_file_counts(flows) == [(10, 1)] * 40


def test_small_daily_partitions_are_not_coalesced_into_one_task(store):
    _, flows = store([[make_flow(day) for day in range(12)]] * 2)
    task_ids = [re.search(r"part-\d+", file)[0] for file in flows.read().inputFiles()]
    assert max(map(task_ids.count, task_ids)) <= 4
    assert get_row_and_file_counts(flows) == [(2, 1)] * 12


def test_large_daily_partition_is_split_across_tasks(spark, tmp_path):
    df = spark.range(0, 800, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("text"),
        F.lit(NOON.date()).alias(INDEX_DAY),
        F.lit(None).cast("struct<reason string>").alias("reject"),
    )
    collection = Collection(spark, str(tmp_path / "days"), INDEX_DAY)
    rejects = Collection(spark, str(tmp_path / "rejects"))
    original_conf = spark.conf.getAll
    with session_setting(spark, ADVISORY_PARTITION_SIZE_KEY, "12k"):
        collection.append_checked(
            collection.gather(df), "first", rejects, gathered=True
        )
    ((row_count, file_count),) = get_row_and_file_counts(collection)
    assert row_count == 800 and 1 < file_count < 8
    assert spark.conf.getAll == original_conf


def test_flows_are_rebalanced_after_shuffle_joins(spark, store):
    records = [make_flow(0, l4_dst_port=port, protocol=6) for port in range(20)]
    with session_setting(spark, BROADCAST_LIMIT_CONF, -1):
        plan, flows = store([records] * 2)
    assert plan.count("REBALANCE") == 1 and plan.index("REBALANCE") < plan.index("Join")
    assert get_row_and_file_counts(flows) == [(40, 1)]


@pytest.mark.parametrize("target_size", ["1", "64m"], ids=["unshuffled", "shuffled"])
def test_preserves_duplicates_nulls_and_rejects(spark, tmp_path, store, target_size):
    edge_cases = [
        make_flow(0),
        make_flow(0),
        make_flow(0, received_at=None),
        {"flow_id": 2},
        {"version": 9},
    ]
    rejects = [make_flow(0, version=7), make_flow(1, version=7), {"version": 7}]
    _, flows = store([edge_cases + rejects, rejects, []], target_size)
    assert sorted_rows(flows.read().select("flow_id", "index_day", "city")) == [
        (None, None, None),
        (1, None, "Twin"),
        *[(1, NOON.date(), "Twin")] * 2,
        (2, None, None),
    ]
    quarantined_df = read_table(spark, str(tmp_path / "rejects")).select("source_key")
    assert sorted_rows(quarantined_df) == [(None,)] * 2 + [("1",)] * 4


@pytest.mark.parametrize(
    "records", [[], [make_flow(0, version=7)]], ids=["empty", "only-rejects"]
)
def test_batch_without_valid_flows_produces_empty_collection(
    spark, tmp_path, store, records
):
    _, flows = store([records])
    assert flows.read().isEmpty()
    assert read_table(spark, str(tmp_path / "rejects")).count() == len(records)
