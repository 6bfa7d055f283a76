import random
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.sources import keyed_table
from signalflow.sources.collection import INDEX_DAY, Collection
from signalflow.sources.filesystem import Folder
from signalflow.sources.keyed_table import Batch, KeyedTable, MergeRule
from signalflow.sources.tables import (
    compact_collection,
    poll_table,
    read_polls,
    read_table,
    upsert_results,
)
from signalflow.sources.topics import FolderTopic, from_kafka, open_topic, to_kafka
from signalflow.streaming.publishers import PipelinedPublisher
from tests.support import (
    Interrupted,
    failing_once,
    make_df,
    physical_plan,
    sorted_rows,
    utc,
)

PAIRS_SCHEMA = "name string, amount long"


@pytest.fixture
def new_table(spark, tmp_path):
    def create_table(schema=PAIRS_SCHEMA, **merge_options):
        table = KeyedTable(spark, str(tmp_path / "table"))
        table.create(StructType.fromDDL(schema), MergeRule(["name"], **merge_options))
        return table

    return create_table


def test_upsert_preserves_other_keys_and_overwrite_drops_them(spark, tmp_path):
    path = str(tmp_path)
    upsert_results(make_df(spark, PAIRS_SCHEMA, [("a", 5), ("b", 2)]), path, ["name"])
    snapshot_df = read_table(spark, path)
    for _ in range(2):
        upsert_results(
            make_df(spark, PAIRS_SCHEMA, [("a", None), ("c", 3)]), path, ["name"]
        )
        assert sorted_rows(read_table(spark, path)) == [("a", None), ("b", 2), ("c", 3)]
    upsert_results(
        make_df(spark, PAIRS_SCHEMA, [("d", 4)]), path, ["name"], overwrite=True
    )
    assert sorted_rows(read_table(spark, path)) == [("d", 4)]
    assert sorted_rows(snapshot_df) == [("a", 5), ("b", 2)]


def test_existing_table_is_truncated_only_when_requested(spark, new_table):
    new_table().upsert(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    table = new_table()
    assert sorted_rows(table.read()) == [("a", 1)]
    table.truncate()
    assert (sorted_rows(table.read()), table.read().columns) == ([], ["name", "amount"])
    table.create(StructType.fromDDL("id int"), MergeRule(["id"]), reset=True)
    table.upsert(make_df(spark, "id int", [(1,), (1,)]))
    assert sorted_rows(table.read()) == [(1,)]


def test_upsert_rejects_schema_mismatch(spark, new_table):
    with pytest.raises(TypeError, match="amount:bigint"):
        new_table().upsert(make_df(spark, "name string, amount string", []))


def test_out_of_order_upsert_keeps_latest_record(spark, new_table):
    table = new_table(order=["amount"])
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("a", 5), ("a", 7), ("b", None)]))
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("a", 6), ("b", 1)]))
    assert sorted_rows(table.read()) == [("a", 7), ("b", 1)]


def test_replayed_batch_is_applied_once_per_stream(spark, new_table):
    for batch in (Batch("x", 0), Batch("x", 1), Batch("y", 0), Batch("x", 1)):
        new_table(combine="sum").upsert(make_df(spark, PAIRS_SCHEMA, [("a", 1)]), batch)
    assert sorted_rows(new_table().read()) == [("a", 3)]


def test_interrupted_write_preserves_previous_table_version(spark, new_table):
    table = new_table()
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    with failing_once(Folder, "move"), pytest.raises(Interrupted):
        table.overwrite(make_df(spark, PAIRS_SCHEMA, [("b", 2)]))
    assert sorted_rows(new_table().read()) == [("a", 1)]
    assert len(table.unused_parts()) == 1


@pytest.mark.parametrize("combine", ["latest", "sum", "max"])
def test_compaction_reduces_part_count_and_preserves_data(
    spark, new_table, monkeypatch, combine
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    aggregate = {"latest": lambda values: values[-1], "sum": sum, "max": max}[combine]
    table = new_table(combine=combine)
    rng = random.Random(2)
    amounts_by_name = {}
    for _ in range(8):
        rows = [(name, rng.randrange(100)) for name in rng.sample("abcdef", 3)]
        table.upsert(make_df(spark, PAIRS_SCHEMA, rows))
        for name, amount in rows:
            amounts_by_name.setdefault(name, []).append(amount)
    assert dict(sorted_rows(table.read())) == {
        name: aggregate(values) for name, values in amounts_by_name.items()
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_small_upsert_avoids_full_table_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    key_col = F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias("name")
    table.create_from(
        spark.range(5000).select(key_col, F.lit(1).alias("amount")), MergeRule(["name"])
    )
    table.upsert(spark.range(0, 9000, 4000).select(key_col, F.lit(0).alias("amount")))
    assert "LeftAnti" in physical_plan(table.read())
    assert sorted_rows(table.read().groupBy("amount").count()) == [(0, 3), (1, 4998)]


def test_runs_are_committed_in_date_order(spark, new_table):
    schema = f"{PAIRS_SCHEMA}, day date"
    early, late = date(2024, 2, 29), date(2024, 3, 1)
    runs_df = make_df(spark, schema, [("a", 1, late), ("a", 9, early), ("b", 2, early)])
    table = new_table(schema)
    table.write_runs(runs_df, "day")
    assert sorted_rows(table.read()) == [("a", 1, late), ("b", 2, early)]
    table.write_runs(runs_df, "day", overwrite=True)
    assert sorted_rows(table.read()) == [("a", 1, late)]


def test_interrupted_append_completes_on_retry_without_duplicates(spark, tmp_path):
    df = make_df(spark, PAIRS_SCHEMA, [("a", 1), ("a", 1), ("b", 2), ("c", 3)])
    collection = Collection(spark, str(tmp_path), "name")
    collection.declare(df.schema)
    with failing_once(Folder, "move", after=1), pytest.raises(Interrupted):
        collection.append(df, "first")
    collection.append(df, "first")
    assert sorted_rows(collection.read()) == sorted_rows(df)
    assert {path.name for path in tmp_path.iterdir()} == {
        "_schemas",
        "name=a",
        "name=b",
        "name=c",
    }


def test_collection_merges_schemas_by_column_name(spark, tmp_path):
    collection = Collection(spark, str(tmp_path))
    collection.append(make_df(spark, PAIRS_SCHEMA, [("a", 1)]), "one")
    collection.append(make_df(spark, "note string, name string", [("hi", "b")]), "two")
    merged_df = collection.read().select("name", "amount", "note")
    assert sorted_rows(merged_df) == [("a", 1, None), ("b", None, "hi")]
    with pytest.raises(TypeError, match="clashes"):
        collection.append(make_df(spark, "name int", [(1,)]), "three")
    assert collection.read().count() == 2


def test_polling_captures_changes_and_is_idempotent_per_timestamp(spark, tmp_path):
    table_path = str(tmp_path / "table")
    polls_path = str(tmp_path / "polls")
    first_ts = utc("2024-03-08 23:59")
    second_ts = utc("2024-03-09")
    for amount, poll_ts in ((1, first_ts), (2, second_ts), (3, second_ts)):
        upsert_results(
            make_df(spark, PAIRS_SCHEMA, [("a", amount)]), table_path, ["name"]
        )
        poll_table(spark, table_path, polls_path, poll_ts)
    polls_df = read_polls(spark, polls_path).select("ts", "amount", "is_latest")
    assert sorted_rows(polls_df) == [(first_ts, 1, False), (second_ts, 2, True)]


def test_open_topic_parses_kafka_uris_and_folder_paths(spark, tmp_path):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/posts")
    assert (topic.brokers, topic.name) == ("one.example:9092,two.example:9092", "posts")
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError, match="<topic>"):
        open_topic(spark, "kafka://one.example:9092")


def test_kafka_record_order_is_preserved_across_partitions(spark):
    sent_df = make_df(spark, "post_messages", [(7, None, "old"), (8, None, "new")])
    delivered_df = to_kafka(sent_df).selectExpr(
        "*", "now() timestamp", "ascii(value) partition", "bigint(ascii(value)) offset"
    )
    assert sorted_rows(from_kafka(delivered_df).drop("ts")) == [(7, "old"), (8, "new")]

    schema = """
        timestamp timestamp, partition int, offset long, value binary,
        headers array<struct<key string, value binary>>
    """
    early = utc("2024-03-01")
    late = utc("2024-03-01 00:00:00.001")
    external_records = [
        (late, 0, 0, b"d"),
        (early, 1, 0, b"c"),
        (early, 0, 9, b"b"),
        (early, 0, 8, b"a"),
    ]
    assert [
        row[2]
        for row in sorted_rows(from_kafka(make_df(spark, schema, external_records)))
    ] == list("abcd")


def test_payloads_are_published_in_batches():
    client = MagicMock()
    pipeline = client.pipeline.return_value
    pipeline.__len__.side_effect = [1, 2, 1]
    publisher = PipelinedPublisher(client, payloads_per_call=2)
    for payload in "abc":
        publisher.publish("news", payload)
    publisher.close()
    calls = [call[0] for call in pipeline.method_calls]
    assert calls == ["publish", "publish", "execute", "publish", "execute"]


def test_compaction_recovers_from_interruption_and_keeps_appends_idempotent(
    spark, tmp_path
):
    cutoff_date = date(2024, 3, 3)
    batch_df = make_df(
        spark, f"n int, {INDEX_DAY} date", [(n, date(2024, 3, n)) for n in (1, 2, 3)]
    )
    collection = Collection(spark, str(tmp_path), INDEX_DAY)
    for batch_id in "ab":
        collection.append(batch_df, batch_id)
    with failing_once(Folder, "move", after=3), pytest.raises(Interrupted):
        collection.compact(cutoff_date, rows_per_file=10)
    assert [row[1:] for row in sorted_rows(collection.files_per_day())] == [
        (2, 1),
        (2, 2),
        (2, 2),
    ]

    collection.compact(cutoff_date, rows_per_file=10)
    files = set(tmp_path.rglob("*.parquet"))
    collection.append(batch_df, "a")
    collection.compact(cutoff_date, rows_per_file=10)
    assert set(tmp_path.rglob("*.parquet")) == files and len(files) == 4

    collection.append(batch_df, "late")
    unused_folders = compact_collection(spark, str(tmp_path), cutoff_date).split()
    collection.append(batch_df, "a")
    assert len(unused_folders) == 4 and all(
        Path(folder).exists() for folder in unused_folders
    )
    assert [row[1:] for row in sorted_rows(collection.files_per_day())] == [
        (3, 1),
        (3, 1),
        (3, 3),
    ]
    assert sorted_rows(read_table(spark, str(tmp_path))) == sorted(
        sorted_rows(batch_df) * 3
    )
