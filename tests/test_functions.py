import ipaddress
import math
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType

from signalflow.functions import text, times
from signalflow.functions.addresses import with_address_keys
from signalflow.functions.documents import parse_collection
from signalflow.functions.geo import geohash, grid_cell
from signalflow.functions.numbers import parse_decimal, parse_integer
from tests.support import evaluate_column_function, make_df, sorted_rows, utc


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_hashtags(spark):
    cases = {
        "#Rain #rain #Rain!": ["Rain", "rain", "Rain"],
        "#a#b ##c": ["a", "c"],
        "x#y #1 &#x27; /#top #2b #_ #1_": ["2b"],
        "#café ＃雲町 a #b": ["café", "雲町", "b"],
        "𠀋#no 🙂#yes #𠀋": ["yes", "𠀋"],
        "\n#first": ["first"],
        "": [],
        None: [],
    }
    assert_column_results(spark, text.hashtags, cases)


def test_mentions(spark):
    cases = {
        "@amy hi bob@mail.example (@c_d) ＠wide": ["amy", "c_d", "wide"],
        "@" + "a" * 25 + "@b": ["a" * 20],
        "é@no 𠀋@no @é @@yes": ["yes"],
        None: [],
    }
    assert_column_results(spark, text.mentions, cases)


def test_urls_exclude_trailing_punctuation(spark):
    cases = {
        "(see http://a.example/x?y=1). and https://b.example/a,b!": [
            "http://a.example/x?y=1",
            "https://b.example/a,b",
        ],
        "HTTP://a.example http://...": ["http://"],
    }
    assert_column_results(spark, text.urls, cases)


def test_tokens_split_only_on_delimiters(spark):
    assert_column_results(
        spark, text.tokens, {'a "B",(c)*#d.\te  ': ["a", "B", "c", "#d.\te"], None: []}
    )


def test_words_are_extracted_before_lowercasing(spark):
    assert_column_results(
        spark, text.words, {" İzmir-Süd_1, X": ["i̇zmir", "süd_1", "x"], "?": []}
    )


def test_parses_stringified_lists(spark):
    cases = {
        "[u'a', u'b', u'a']": ["a", "b", "a"],
        "['', ' c', 'd": [" c"],
        "None": [],
        None: [],
    }
    assert_column_results(spark, text.printed_list, cases)
    assert_column_results(
        spark, text.printed_list_tokens, {"[u'a', u'b']": ["u'a'", " u'b'"], "[]": []}
    )


def test_blank_strings_have_no_content(spark):
    assert_column_results(
        spark, text.has_content, {"": False, " \t\n": False, None: False, "\xa0": True}
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 8])
def test_truncation_keeps_whole_code_points(spark, limit):
    texts = ["", "abcdefghij", "ééééé", "a🙂🙂🙂", "雲町川雲", "é" * 4]
    cases = {value: value.encode()[:limit].decode(errors="ignore") for value in texts}
    assert_column_results(
        spark, lambda value: text.truncate_bytes(value, limit), {**cases, None: None}
    )


def test_parse_integer(spark):
    invalid = ["1.5", "1,204", "", "+", "1e3", "١٢", "1 2", "\x001", str(2**63), None]
    valid = {" 17 ": 17, "\t+7\r\n": 7, "007": 7, str(-(2**63)): -(2**63)}
    assert_column_results(spark, parse_integer, {**valid, **dict.fromkeys(invalid)})


def test_decimals_are_never_rounded(spark):
    valid = {"-1.5": Decimal("-1.5"), "+99": Decimal(99), ".25": Decimal("0.25")}
    invalid = dict.fromkeys(["1.234", "100", "1e1", " 1", ".", ""])
    assert_column_results(
        spark,
        lambda value: parse_decimal(value, DecimalType(4, 2)),
        {**valid, **invalid},
    )


def test_parses_all_supported_timestamp_formats(spark):
    cases = {
        "2024-02-29": utc("2024-02-29"),
        "2024-03-01-0530": utc("2024-03-01 05:30"),
        "2024-03-01 10:00+0100": utc("2024-03-01 09:00"),
        "2024-03-10T02:30": utc("2024-03-10 02:30"),
        "2024-03-01T23:59:58-0330": utc("2024-03-02 03:29:58"),
        "07/Mar/2024:09:05:01 -0500": utc("2024-03-07 14:05:01"),
        "31/Dec/1969:23:59:59 +0000": utc("1969-12-31 23:59:59"),
    }
    assert_column_results(spark, times.parse_time, cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-03-01 24:00",
        "2024-03-01 10:00:60",
        "2024-3-1",
    ]
    invalid += [" 2024-03-01", "2024-03-01\n", "2024-03-01Z", "2024-03-01 10", "", None]
    invalid += ["30/Feb/2024:00:00:00 +0000", "01/Foo/2024:00:00:00 +0000"]
    assert_column_results(spark, times.parse_time, dict.fromkeys(invalid))


def test_rounding_and_formatting_use_utc(spark):
    pre_epoch = utc("1969-12-31 23:59:59.5")
    early_morning = utc("2024-03-10 02:30")
    date_cases = {pre_epoch: date(1969, 12, 31), early_morning: date(2024, 3, 10)}
    floor_cases = {pre_epoch: utc("1969-12-31 12:00"), early_morning: utc("2024-03-10")}
    format_cases = {early_morning: "10, 02:30+0000", None: None}
    assert_column_results(spark, times.utc_date, date_cases, "timestamp")
    assert_column_results(
        spark,
        lambda value: times.floor_time(value, timedelta(hours=12)),
        floor_cases,
        "timestamp",
    )
    assert_column_results(
        spark,
        lambda value: times.format_utc(value, "dd, HH:mmZ"),
        format_cases,
        "timestamp",
    )


def test_json_string_arrays_are_parsed_strictly(spark):
    valid = {"[]": [], ' ["a", "b\\"\\u00e9", "a"] ': ["a", 'b"é', "a"]}
    invalid = [
        "[1]",
        "[null]",
        '[["a"]]',
        "{}",
        "['a']",
        '["a"',
        '["a"] x',
        '["a",]',
        '["\\x"]',
        "",
    ]
    array_type = ArrayType(StringType())
    assert_column_results(
        spark,
        lambda value: parse_collection(value, array_type),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_address_keys_match_standard_library(spark):
    def get_expected_key(raw_address):
        try:
            address = ipaddress.ip_address(raw_address)
        except ValueError:
            return None
        return f"{address.version}{address.packed.hex().upper()}"

    rng = random.Random(1)
    hextets = ["", "", "0", "1", "00a", "fFfF", "1000", "abc", "12345"]
    octets = ["0", "9", "10", "199", "255", "256", "", "a"]
    raw_addresses = {
        ":".join(rng.choices(hextets, k=rng.randint(2, 10))) for _ in range(5000)
    }
    raw_addresses |= {
        ".".join(rng.choices(octets, k=rng.randint(3, 5))) for _ in range(2000)
    }
    raw_addresses |= {
        "",
        " 1.2.3.4",
        "1.2.3.4\n",
        "host.example",
        "1:2:3:4:5:6:7::",
        "::",
        None,
    }
    keyed_df = with_address_keys(
        make_df(spark, "addr string", zip(raw_addresses)), key="addr"
    )
    assert dict(sorted_rows(keyed_df)) == {
        raw: get_expected_key(raw) for raw in raw_addresses
    }


@pytest.mark.parametrize(
    ("lat", "lon", "expected"),
    [
        (57.64911, 10.40744, "u4pruydqqvj"),
        (0.0, 0.0, "s0"),
        (-1e-300, -1e-300, "7z"),
        (90.0, 180.0, "zzz"),
        (-90.0, -180.0, "000"),
        (0.0, 135.0, "x"),
        (0.0, math.nextafter(135, 0), "w"),
    ],
)
def test_geohash(spark, lat, lon, expected):
    cell = grid_cell(F.lit(lat), F.lit(lon), len(expected))
    assert spark.range(1).select(geohash(*cell, len(expected))).first()[0] == expected
