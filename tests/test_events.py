import pytest
from pyspark.sql import functions as F

from signalflow.events import custom_code, fields
from signalflow.events.conditions import (
    field_contains,
    holds,
    nand,
    route_events,
    write_routes,
    xor,
)
from signalflow.sources.tables import read_table
from tests.support import make_df, sorted_rows, utc


@pytest.fixture
def events(spark):
    schema = "id int, meta struct<size string, site struct<zone string>>"
    return make_df(
        spark, schema, [(1, {"size": " 7", "site": {"zone": "north"}}), (2, None)]
    )


@pytest.fixture
def typed(spark):
    rows = [("error", "4"), ("error", "15"), ("app", "no number"), (None, None)]
    return make_df(spark, "log_type string, message string", rows)


def values(df, column):
    return [value for _, value in sorted_rows(df.select("id", column))]


def test_conditions_never_return_null(spark):
    schema = "id int, a boolean, b boolean, tags array<string>"
    df = make_df(
        spark, schema, [(1, True, None, ["y", None]), (2,), (3, True, True, ["x"])]
    )
    a, b = F.col("a"), F.col("b")
    assert values(df, ~holds(a)) == [False, True, False]
    assert values(df, xor(a, b)) == [True, False, False]
    assert values(df, nand(a, b)) == [True, True, False]
    assert values(df, ~field_contains("x", "tags")) == [True, True, False]


def test_events_are_routed_to_first_matching_branch(spark, tmp_path, events):
    branches = {"north": F.col("meta.site.zone") == "north", "first": F.col("id") == 1}
    routed_df = route_events(events, branches, "other")
    for _ in range(2):
        write_routes(routed_df, str(tmp_path), "monday")
    assert sorted_rows(read_table(spark, str(tmp_path))) == sorted_rows(routed_df)
    assert sorted(path.name for path in tmp_path.glob("route=*")) == [
        "route=north",
        "route=other",
    ]


def test_set_field_creates_parent_structs(events):
    updated_df = fields.set_field(events, "meta.site.rack.row", F.lit(3))
    assert values(updated_df, "meta") == [
        {"size": " 7", "site": {"zone": "north", "rack": {"row": 3}}},
        {"size": None, "site": {"zone": None, "rack": {"row": 3}}},
    ]


def test_rename_and_convert_preserve_null_parent_structs(events):
    updated_df = fields.rename_field(events, "meta.site.zone", "area")
    updated_df = fields.convert_field(updated_df, "meta.size", "int")
    assert values(updated_df, "meta") == [{"size": 7, "site": {"area": "north"}}, None]


def test_editing_unknown_fields_is_a_noop(events):
    updated_df = fields.rename_field(events, "meta.other", "new")
    updated_df = fields.remove_field(
        fields.convert_field(updated_df, "other", "int"), "id.other"
    )
    assert sorted_rows(updated_df) == sorted_rows(events)


def test_removing_last_field_drops_parent_struct(events):
    assert values(fields.remove_field(events, "meta.site.zone"), "meta") == [
        {"size": " 7"},
        None,
    ]


def test_add_value_creates_array_and_set_default_fills_nulls(events):
    appended_df = fields.add_value(events, "meta.site.zone", F.lit("north"))
    assert values(appended_df, "meta.site.zone") == [["north", "north"], ["north"]]
    assert values(fields.set_default(events, "meta.size", F.lit("0")), "meta.size") == [
        " 7",
        "0",
    ]


def test_tag_events_applies_additions_before_removals(spark):
    rows = [(1, ["tmp", None, "new", "Tmp"]), (2, None), (3, None)]
    df = make_df(spark, "id int, tags array<string>", rows)
    tagged_df = fields.tag_events(
        df, F.col("id") < 3, add=["new", "tmp"], remove=["tmp"]
    )
    assert values(tagged_df, "tags") == [[None, "new", "Tmp", "new"], ["new"], None]


def test_templates_keep_placeholders_for_missing_fields(events):
    df = events.withColumns(
        {"at": F.lit(utc("2024-03-01 00:30")), "note": F.lit("%{id}")}
    )
    template = (
        "%{[meta][site][zone]} %{[meta][site]} %{other} %{note} %{+dd HH} %{at} 5%"
    )
    expected_suffix = "%{other} %{id} 01 00 2024-03-01T00:30:00.000Z 5%"
    assert values(df, fields.render_template(df, template, "at")) == [
        f'north {{"zone":"north"}} {expected_suffix}',
        f"%{{[meta][site][zone]}} %{{[meta][site]}} {expected_suffix}",
    ]


def test_merges_records_with_different_schemas(spark):
    schema = "id int, a struct<x string, only int>, b struct<x array<string>>"
    both_sides = (1, {"x": "p", "only": 5}, {"x": ["q", "p"]})
    right_only = (2, None, {"x": ["q", "q"]})
    df = make_df(spark, schema, [both_sides, right_only, (3,)])
    assert values(df, fields.merge_records(df, "a", "b")) == [
        {"x": ["p", "q"], "only": 5},
        {"x": ["q", "q"], "only": None},
        None,
    ]
    assert values(df, fields.merge_records(df, "a.x", "b.x", True))[0] == [
        "p",
        "q",
        "p",
    ]


def test_pandas_map_applies_only_to_matching_log_type(typed):
    def double_message(batch):
        return batch["message"].map(int) * 2

    mapped_df = custom_code.map_events_in_pandas(
        typed, double_message, "error", "code", "long"
    )
    assert sorted_rows(mapped_df.select("log_type", "code")) == [
        (None, None),
        ("app", None),
        ("error", 8),
        ("error", 30),
    ]


def test_pandas_flat_map_can_drop_and_explode_events(typed):
    def explode_error_digits(batch):
        errors = batch[batch["log_type"] == "error"]
        return errors.assign(digit=errors["message"].map(list)).explode("digit")[
            ["digit"]
        ]

    result_df = custom_code.flat_map_events_in_pandas(
        typed, explode_error_digits, "digit string"
    )
    assert sorted_rows(result_df) == [("1",), ("4",), ("5",)]


def test_merges_map_columns_by_key(spark):
    schema = "id int, host map<string, string>, input map<string, array<string>>"
    rows = [
        (1, [("env", "a"), ("zone", "n")], [("env", ["a", "b"])]),
        (2, None, [("x", [])]),
        (3,),
    ]
    events_df = make_df(spark, schema, rows)
    merged_df = events_df.select("id", fields.merge_records(events_df, "host", "input"))
    expected_entries = [("env", ["a", "b"]), ("zone", ["n"])]
    assert sorted_rows(merged_df) == [
        (1, expected_entries),
        (2, [("x", [])]),
        (3, None),
    ]
