"""Keyed-table maintenance tests using handwritten cases and random change logs with key skew."""

import operator
import random
from datetime import timedelta

import pytest

from signalflow.named_queries import run_query
from signalflow.profiles import cells, jobs, sql
from signalflow.profiles.conditional import (
    COMPARE,
    INSERT,
    UPDATE,
    apply_outcomes,
    conditional_outcomes,
)
from signalflow.profiles.elements import LIST_OPS, MAP_OPS, SET_OPS, update_collections
from signalflow.profiles.guarded import apply_guarded, guarded_outcomes
from signalflow.profiles.queries import GUARDS
from signalflow.profiles.wide import WideLayout
from signalflow.sources.catalog import load, table_path
from signalflow.sources.tables import read_table
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    make_df,
    physical_plan,
    sorted_rows,
    utc,
)

START = utc("2024-03-08 23:59")


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory, spark):
    rng = random.Random(7)
    folder = str(tmp_path_factory.mktemp("random"))
    values = ["a", "A", "", "null", "absent", None]
    ops = [*LIST_OPS, *SET_OPS, *MAP_OPS, "set", "set", "delete", "increment"]
    ops += [INSERT, UPDATE, *[COMPARE] * 8]

    def sample_values():
        return rng.choice([None, rng.choices(values, k=4)])

    profiles = [
        {
            "profile_id": key,
            **{cell: rng.choice(values) for cell in cells.CELLS},
            "links": sample_values(),
            "topics": sample_values(),
            "settings": [
                (rng.choice(values), value) for value in sample_values() or []
            ],
        }
        for key in range(1, 60, 2)
    ]
    changes = [
        {
            "change_id": 2**60 + i,
            "profile_id": rng.choice([0, 1, rng.randrange(80)]),
            "write_time": START + timedelta(seconds=rng.randrange(5)),
            "op": rng.choice(ops),
            "cell_name": rng.choice([*cells.CELLS, "other", None]),
            **{
                name: rng.choice(values)
                for name in ("new_value", "map_key", "expected")
            },
            "delta": rng.choice([-3, 0, 5, None]),
            "ttl_seconds": rng.choice([-1, 0, 58, 2**31 - 1, None]),
            "list_index": rng.choice([-1, 0, 1, 3, 20, None]),
        }
        for i in range(1200)
    ]
    changes += rng.sample(changes, 100)
    rng.shuffle(changes)
    add_parquet_file(table_path(folder, "user_profiles"), "user_profiles", profiles)
    add_parquet_file(table_path(folder, "profile_changes"), "profile_changes", changes)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "merge_updates",
        "apply_deletes",
        "expire_cells",
        "fold_counters",
        "stream_profile_table",
        "merge_wide_table",
    ],
)
def test_cell_queries_match_sql_on_random_change_log(spark, random_dir, name):
    assert_matches_sql(
        run_query(spark, name, random_dir), getattr(sql, name.upper()), random_dir
    )


@pytest.mark.parametrize("segment_rows", [70, 10_000])
@pytest.mark.parametrize(
    ("operator", "replay"),
    [
        (update_collections, sql.UPDATE_COLLECTIONS),
        (conditional_outcomes, sql.CONDITIONAL_UPSERT),
    ],
    ids=["collections", "conditional"],
)
def test_segmented_processing_matches_sequential_replay(
    spark, random_dir, operator, replay, segment_rows
):
    input_dfs = [
        load(spark, random_dir, name) for name in ("user_profiles", "profile_changes")
    ]
    assert_matches_sql(
        operator(*input_dfs, max_segment_rows=segment_rows), replay, random_dir
    )


def test_compare_and_set_state_propagates_across_segments(spark):
    changes = [(COMPARE, None, "early")] * 15 + [(INSERT, None, "0")]
    changes += [(COMPARE, "never", "x")] * 25 + [
        (COMPARE, str(n), str(n + 1)) for n in range(30)
    ]
    schema = (
        "change_id long, profile_id long, op string, expected string, new_value string"
    )
    changes_df = make_df(
        spark, schema, [(i, 1, *change) for i, change in enumerate(changes)]
    )
    profiles_df = make_df(
        spark, "profile_id long, status string, tier string", [(2, "kept", "free")]
    )
    outcomes_df = conditional_outcomes(profiles_df, changes_df, max_segment_rows=10)
    applied = [
        row[1] for row in sorted_rows(outcomes_df.select("change_id", "applied"))
    ]
    assert applied == [False] * 15 + [True] + [False] * 25 + [True] * 30
    assert sorted_rows(apply_outcomes(profiles_df, outcomes_df)) == [
        (1, "30", None),
        (2, "kept", "free"),
    ]
    assert "LeftSemi" in physical_plan(outcomes_df).partition("MapInPandas")[2]


def test_migration_truncates_target_only_when_requested(spark, tmp_path):
    target = str(tmp_path / "target")

    def migrate(rows, schema="id long, code int", **options):
        source = add_parquet_file(
            tmp_path / str(rows[0][0]), "id int, zip string, dropped int", rows
        )
        jobs.conform_table(
            spark, source, target, schema, ["id"], {"code": "zip"}, **options
        )
        assert sorted_rows(read_table(spark, source).select("id", "zip")) == rows
        return sorted_rows(read_table(spark, target))

    assert migrate([(1, " 7"), (2, str(2**31))]) == [(1, 7), (2, None)]
    assert migrate([(2, "8")]) == [(1, 7), (2, 8)]
    assert migrate([(3, "9")], truncate=True) == [(3, 9)]
    with pytest.raises(TypeError):
        migrate([(4, "1")], "id long, email string")
    assert migrate([(5, "1")], "id long, email string", reset=True) == [(5, None)]


@pytest.mark.parametrize("size", [10, 100_000])
def test_migration_rejects_key_collisions_after_cast(spark, tmp_path, size):
    source = add_parquet_file(
        tmp_path / "source", "id string", zip([*map(str, range(size)), "07", "+7"])
    )
    with pytest.raises(ValueError, match="3 rows would share the key {'id': 7}"):
        jobs.conform_table(spark, source, str(tmp_path / "target"), "id int", ["id"])
    assert not (tmp_path / "target").exists()


def matches_predicate(row, column, op, operand):
    if row[column] is None:
        return op == "!="
    operator_names = {
        "=": "eq",
        "!=": "ne",
        "<": "lt",
        "<=": "le",
        ">": "gt",
        ">=": "ge",
    }
    if op == "in":
        return row[column] in operand
    return getattr(operator, operator_names[op])(row[column], operand)


@pytest.mark.parametrize("segment_rows", [25, 10_000])
def test_guarded_changes_match_sequential_replay(spark, segment_rows):
    rng = random.Random(5)
    values = ["active", "idle", "closed", "free", None]
    keys = [(zone, n) for zone in "ab" for n in range(20)]
    follower_counts = [None, 10, 100, 500, 1001]
    null_row = dict.fromkeys(["status", "tier", "followers"])
    state = {
        key: dict(
            zip(null_row, [*rng.choices(values, k=2), rng.choice(follower_counts)])
        )
        for key in keys[::2]
    }
    state[keys[0]]["followers"], state[keys[2]]["followers"] = 1000, 499

    def get_state_rows():
        return sorted((*key, *row.values()) for key, row in state.items())

    initial_df = make_df(
        spark,
        "zone string, n int, status string, tier string, followers int",
        get_state_rows(),
    )
    conditions = {(guard.op, guard.cell): guard.conditions for guard in GUARDS}
    change_log, expected = [], []
    for change_id in range(600):
        key, value = rng.choice([*keys[:3], rng.choice(keys)]), rng.choice(values)
        op, cell = rng.choice([*conditions, (INSERT, None), ("set", "other")])
        change_log.append((change_id, *key, op, cell, value))
        if cell == "other":
            continue
        if op == INSERT:
            applied = key not in state
            state.setdefault(key, null_row | {"status": value})
        elif applied := key in state and all(
            matches_predicate(state[key], *c) for c in conditions[op, cell]
        ):
            state[key][cell] = value if op == "set" else None
            if cell is None:
                del state[key]
        values_after = {
            name: state.get(key, null_row)[name] for name in ("status", "tier")
        }
        expected.append((change_id, *key, applied, key in state, values_after))
    schema = "change_id long, zone string, n int, op string, cell_name string, new_value string"
    changes_df = make_df(spark, schema, change_log[::-1] + change_log[:50])
    outcomes_df = guarded_outcomes(
        initial_df, changes_df, ["zone", "n"], GUARDS, "status", segment_rows
    )
    assert sorted_rows(outcomes_df.drop("renewed")) == expected
    assert (
        sorted_rows(apply_guarded(initial_df, outcomes_df, ["zone", "n"]))
        == get_state_rows()
    )


def test_wide_table_merge_applies_cell_row_and_partition_deletes(spark):
    schema = """
        write_time int, deleted boolean, cell_name string, site string, day int, low double,
        high double, owner string, change_id long
    """
    change_log = [
        *(
            (None, False, None, site, day, 1.0, 2.0)
            for site in "ab"
            for day in (1, 2, 3)
        ),
        *((None, False, None, site, None, None, None, "amy") for site in "abc"),
        (5, True, "low", "a", 1),
        (5, True, None, "a", 2),
        (5, False, "high", "a", 2, None, 9.0),
        (5, True, None, "b"),
        (6, False, "high", "b", 3, None, 9.0),
    ]
    layout = WideLayout(["site"], ["day"], ["low", "high"], ["owner"])
    assert sorted_rows(layout.merge(make_df(spark, schema, change_log))) == [
        ("a", 1, None, 2.0, "amy"),
        ("a", 3, 1.0, 2.0, "amy"),
        ("b", 3, None, 9.0, None),
        ("c", None, None, None, "amy"),
    ]
