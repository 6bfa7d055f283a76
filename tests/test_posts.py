import json
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from signalflow.posts import jobs, totals
from signalflow.posts.messages import (
    MEMBER_TYPES,
    POST_COLUMNS,
    compact_log,
    decode_messages,
    encode_payload,
    parse_messages,
)
from signalflow.posts.places import Gazetteer
from signalflow.sources.tables import read_table, upsert_results
from tests.samples import PLACES, RAW_HEADER, make_raw_record
from tests.support import add_parquet_file, make_df, sorted_rows, utc


def make_messages_df(spark, payloads):
    rows = [
        (offset, utc("2024-03-01"), payload) for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, "post_messages", rows)


def test_only_well_formed_json_objects_with_id_are_valid(spark):
    # Synthetic payloads covering the kinds of malformed input a producer might send.
    valid = [
        '{"_unit_id": "a"}',
        ' {"_unit_id": -7}\n',
        '{"_unit_id": 1234567890123456789012}',
    ]
    valid += [
        '{"_unit_id": "true"}',
        '{"_unit_id": " ", "hashtags": 5, "error": {"x": [1]}}',
    ]
    missing_id = ["{}", '{"_UNIT_ID": "a"}', '{"x": {"_unit_id": "a"}}']
    missing_id += [
        f'{{"_unit_id": {value}}}'
        for value in ('""', "null", "1.0", "1e3", "true", "[1]")
    ]
    not_object = [
        None,
        "",
        '""',
        "null",
        "7",
        "[]",
        '[{"_unit_id": "a"}]',
        json.dumps(valid[0]),
    ]
    not_object += ['{"_unit_id": "a"', '{"_unit_id": "a",}', "{'_unit_id': 'a'}"]
    not_object += [
        valid[0] + suffix for suffix in (" x", "{}", "}", ',"mark":0}', ',"other":1')
    ]
    not_object += [
        f'{{"_unit_id": "a", "x": {value}}}' for value in ("NaN", "01", '"\\x"', '"\t"')
    ]
    expected = {
        **dict.fromkeys(valid),
        **dict.fromkeys(missing_id, "missing_id"),
        **dict.fromkeys(not_object, "not_object"),
    }
    parsed_df = parse_messages(make_messages_df(spark, expected))
    assert dict(sorted_rows(parsed_df.select("payload", "reason"))) == expected


def test_json_fields_are_converted_to_strings(spark):
    posts = [
        {
            "_unit_id": 7,
            "text": ' é"\n🙂',
            "tweet_count": 10**30,
            "hashtags": ["a", None, 3, "a"],
        },
        {"_unit_id": "8", "text": None, "tweet_count": "", "hashtags": '["a"]'},
    ]
    decoded_df = decode_messages(make_messages_df(spark, map(json.dumps, posts)))
    assert sorted_rows(
        decoded_df.select("unit_id", "text", "tweet_count", "hashtags", "gender")
    ) == [
        ("7", ' é"\n🙂', str(10**30), ["a", None, "3", "a"], None),
        ("8", None, "", None, None),
    ]


def test_encode_decode_round_trip(spark):
    posts = [
        ("1", "", '"é\\\n\x00🙂', ["a", "", "a"], " 17 ", "{", "", None),
        ("2", *[None] * 7),
    ]
    schema = ", ".join(
        f"{name} {MEMBER_TYPES.get(name, 'string')}" for name in POST_COLUMNS
    )
    encoded_df = make_df(spark, schema, posts).select(encode_payload().alias("payload"))
    assert [len(json.loads(payload)) for (payload,) in sorted_rows(encoded_df)] == [
        8,
        8,
    ]
    assert sorted_rows(decode_messages(encoded_df)) == posts


def test_compaction_treats_numeric_and_string_ids_as_same_key(spark):
    log_df = make_messages_df(
        spark, ['{"_unit_id": "7"}', '{"_unit_id": 7}', '{"_unit_id": 7']
    )
    compacted_df = compact_log(log_df).select(
        "unit_id", "msg_offset", "payload", "versions"
    )
    assert sorted_rows(compacted_df) == [("7", 1, '{"_unit_id": 7}', 2)]


def test_normalize_location_returns_country_of_best_match(spark, either_join):
    cases = {
        "Port Lune, BELMARA": "Belmara",
        "port--lune": "Arvenia",
        "Lune near Port Lune": "Belmara",
        "Twin": "Arvenia",
        "belmara / arvenia": "Belmara",
        "New Belmara": "New Belmara",
        "Esk": "",
        "Lunes": "",
        "a name of five words": "",
        "": "",
        None: "",
    }
    posts_df = make_df(spark, "id int, place string", enumerate([*cases, *cases]))
    gazetteer = Gazetteer.build(make_df(spark, "gazetteer", PLACES))
    actual = sorted_rows(gazetteer.normalize_location(posts_df, "place"))
    assert [row[1:] for row in actual] == [*cases.items()] * 2


def test_extract_places_returns_distinct_places_in_order(spark):
    location = "Ésk, port lune, Ésk, Belmara"
    posts_df = make_df(
        spark, "place string", zip([location, location, "nowhere", "", None])
    )
    places_df = Gazetteer.build(make_df(spark, "gazetteer", PLACES)).extract_places(
        posts_df, "place"
    )
    assert sorted_rows(places_df) == [
        ("nowhere", "", "", ""),
        (location, "Belmara,Arvenia", "Ésk", "Port Lune,Port,Lune"),
    ]


def test_hashtag_pairs_counts_all_pairs_in_long_lists(spark, either_join):
    tag_lists = [
        list("abcdefghijk"),
        list("kjiba"),
        list("ijk"),
        list("ijk"),
        ["a", "a", "", None],
        [],
    ]
    tag_sets = [sorted(set(filter(None, tags))) for tags in tag_lists]
    post_counts = Counter(tag for tags in tag_sets for tag in tags)
    pair_counts = Counter(pair for tags in tag_sets for pair in combinations(tags, 2))
    pairs_df = totals.hashtag_pairs(
        make_df(spark, "hashtags array<string>", zip([*tag_lists, None])), 4
    )
    assert sorted_rows(pairs_df) == sorted(
        (a, b, n, post_counts[a], post_counts[b]) for (a, b), n in pair_counts.items()
    )


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    tag = (
        F.when(bucket < 300, "hot")
        .when(bucket < 305, "edge")
        .when(bucket < 307, "rare")
    )
    posts_df = spark.range(200_000).select(
        F.array(tag.otherwise(F.hex("id"))).alias("hashtags")
    )
    estimates = {
        tag: estimate
        for tag, estimate, _ in sorted_rows(totals.approx_top_hashtags(posts_df))
    }
    assert estimates == pytest.approx({"hot": 60_000, "edge": 1000}, abs=200)


def test_trending_hashtags_compares_with_previous_calendar_day(spark):
    daily_tags = [("01", ["a", "b"]), ("02", ["a", "a", "a", "b"]), ("04", ["a"])]
    rows = [(utc(f"2024-03-{day}"), tags) for day, tags in daily_tags]
    trends_df = totals.trending_hashtags(
        make_df(spark, "ts timestamp, hashtags array<string>", rows)
    )
    actual = sorted_rows(
        trends_df.select(F.day("post_day"), "hashtag", "previous_count", "rise")
    )
    assert actual == [(1, "a", 0, 1), (1, "b", 0, 1), (2, "a", 1, 2), (4, "a", 0, 1)]


def test_location_totals_ignore_invalid_counts_and_preserve_other_keys(
    spark, tmp_path, capsys
):
    posts = [
        ("A", " 17 "),
        ("A", "1.5"),
        ("A", "-2"),
        ("a ", "n/a"),
        ("\t", "5"),
        (None, "5"),
    ]
    source = add_parquet_file(
        tmp_path / "posts", "normalized_location string, tweet_count string", posts
    )
    target = str(tmp_path / "totals")
    existing_df = make_df(
        spark, "tweet_location string, tweet_count long", [("A", 99), ("Z", 1)]
    )
    upsert_results(existing_df, target, ["tweet_location"])
    jobs.store_location_totals(spark, source, target)
    assert sorted_rows(read_table(spark, target)) == [("A", 15), ("Z", 1), ("a ", None)]
    assert "15" in capsys.readouterr().out


def test_location_totals_do_not_fail_on_long_overflow(spark):
    max_long = str(2**63 - 1)
    rows = [("A", max_long), ("A", "5"), ("A", "-6"), ("B", max_long), ("B", "1")]
    posts_df = make_df(spark, "normalized_location string, tweet_count string", rows)
    assert sorted_rows(totals.location_totals(posts_df)) == [
        ("A", 2**63 - 2),
        ("B", None),
    ]


def test_posts_to_totals_is_idempotent(spark, tmp_path):
    source = tmp_path / "files"
    target = str(tmp_path / "out")
    source.mkdir()
    records_a = [
        RAW_HEADER,
        make_raw_record("1", "#old", "9", "Twin"),
        "2,short",
        make_raw_record("", "#none"),
    ]
    records_b = [
        RAW_HEADER,
        make_raw_record("3", "#gone"),
        make_raw_record("1", "#café,\r\n#b", "4", "Lune"),
    ]
    (source / "a.csv").write_bytes("\r".join(records_a).encode("latin-1"))
    (source / "b.csv").write_bytes(
        "\r\n".join([*records_b, make_raw_record("3", "#b")]).encode("latin-1")
    )
    gazetteer_path = add_parquet_file(tmp_path / "gazetteer", "gazetteer", PLACES)
    for _ in range(2):
        jobs.posts_to_totals(spark, str(source), gazetteer_path, target)
        results = sorted_rows(jobs.read_result_tables(spark, target))
        assert results == [
            ("hashtag", "b", 2),
            ("hashtag", "café", 1),
            ("location", "Belmara", 4),
        ]
        assert sorted_rows(read_table(spark, f"{target}/rejects")) == [
            ("read", f"file:{source}/a.csv:3", "short_record", "2,short"),
            ("read", f"file:{source}/a.csv:4", "missing_id", records_a[3]),
        ]


def test_cleaned_files_keep_short_records_and_blank_locations(spark, tmp_path):
    records = [
        make_raw_record("1", 'a "b"\nc', "3") + suffix
        for suffix in (",A", ",A,more", ", ", "")
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join([*records, "short"]).encode())
    assert sorted_rows(jobs.raw_location_totals(spark, str(tmp_path))) == [
        ("", 3),
        (" ", 3),
        ("A", 6),
    ]


def test_word_counts_use_second_field(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('amy\t"Rain, rain (rain)\tx\tmany\nbob\n\t#rain\n')
    counts = sorted_rows(jobs.word_counts(spark, str(tmp_path)))
    assert counts == [(1, "#rain"), (1, "Rain"), (2, "rain")]


def test_reject_report_preserves_raw_content(spark, tmp_path):
    records = enumerate(["short header", "é,short", make_raw_record("1", "fine")])
    archive_rows = [
        (record_id, "raw", "a.csv", text.encode("latin-1"))
        for record_id, text in records
    ]
    inputs = {
        "post_files": archive_rows,
        "post_messages": [(1, None, "ping"), (2, None, '{"_unit_id": 1}')],
        "stored_posts": [{"unit_id": "7"}, {"unit_id": "8", "tweet_text": ""}],
    }
    paths = [
        add_parquet_file(tmp_path / name, name, rows) for name, rows in inputs.items()
    ]
    counts = jobs.write_reject_report(spark, *paths, str(tmp_path / "rejects"))
    assert list(counts.values()) == [{"read": 2, "accepted": 1, "rejected": 1}] * 3
    assert sorted_rows(read_table(spark, str(tmp_path / "rejects"))) == [
        ("describe", "7", "null_text", '{"unit_id":"7"}'),
        ("read", "1", "short_record", "é,short"),
        ("store", "1", "not_object", "ping"),
    ]


def test_parser_detects_integer_literals_and_flags_excessive_nesting(spark):
    digits = "1" * 40
    cases = {
        f'{{"_unit_id": {digits}, "hashtags": [-{digits}]}}': (
            digits,
            [f"-{digits}"],
            None,
        ),
        f'{{"_unit_id": "\\" {digits}", "other": 0.{digits}}}': (
            f'" {digits}',
            None,
            None,
        ),
        '{"_unit_id": 1234567890123456789.0}': (
            "1234567890123456789",
            None,
            "missing_id",
        ),
        f'{{"_unit_id": "a", {digits}: 1}}': (None, None, "not_object"),
        '{"_unit_id": "a", "x": ' + "[" * 997 + "]" * 997 + "}": ("a", None, None),
        '{"_unit_id": "a", "x": '
        + "[" * 998
        + "]" * 998
        + "}": (None, None, "too_deep"),
    }
    parsed_df = parse_messages(make_messages_df(spark, cases))
    actual = sorted_rows(
        parsed_df.select("msg_offset", "unit_id", "hashtags", "reason")
    )
    assert [row[1:] for row in actual] == list(cases.values())
