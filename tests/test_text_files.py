import random
from collections import Counter

import pytest

from signalflow.session import session_setting
from signalflow.sources.lines import (
    read_delimited,
    read_lines,
    read_mixed_lines,
    with_line_numbers,
    with_position,
)
from signalflow.sources.quoted_csv import assemble_records, parse_records
from tests.support import make_df, sorted_rows

FIELDS = {0: "a", 1: "b", 2: "c"}
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def quoted(field):
    needs_quotes = field.startswith('"') or any(char in field for char in ",\r\n")
    return '"' + field.replace('"', '""') + '"' if needs_quotes else field


def test_reads_lines_with_given_charset_and_delimiter(spark, tmp_path):
    # Synthetic data: the byte E9 is é in Latin-1 and invalid in UTF-8.
    (tmp_path / "a.txt").write_bytes(b"caf\xe9 au\r\n\nlait|x\n")
    input_dir = str(tmp_path)

    def collect_lines(**options):
        return sorted(
            row.line_text for row in read_lines(spark, input_dir, **options).collect()
        )

    assert collect_lines() == ["", "caf� au\r", "lait|x"]
    assert collect_lines(charset="ISO-8859-1", delimiter=None) == [
        "",
        "café au",
        "lait|x",
    ]
    assert collect_lines(charset="ISO-8859-1", delimiter="|") == [
        "café au\r\n\nlait",
        "x\n",
    ]


def test_files_in_different_charsets_decode_to_same_text(spark, tmp_path):
    charset_by_path = {
        str(tmp_path / charset): charset for charset in ("UTF-8", "ISO-8859-1")
    }
    for charset in charset_by_path.values():
        (tmp_path / charset).write_text("café\n", encoding=charset)
    assert (
        sorted_rows(read_mixed_lines(spark, charset_by_path).select("line_text"))
        == [("café",)] * 2
    )


def test_read_delimited_returns_null_for_missing_or_invalid_values(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('"a\t1\textra\nb\tmany\nc\n')
    df = read_delimited(spark, str(tmp_path), "name string, posts int")
    assert sorted_rows(df) == [('"a', 1), ("b", None), ("c", None)]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, either_join):
    expected = [
        (f"{name}{line_no}", line_no) for name in "abc" for line_no in range(1, 301)
    ]
    for name in "cab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 301))
        )
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 400):
        numbered_df = with_line_numbers(with_position(read_lines(spark, str(tmp_path))))
        actual = sorted_rows(numbered_df.select("ordinal", "line_text", "line_no"))
    assert actual == [(ordinal, *row) for ordinal, row in enumerate(expected, start=1)]


def test_splits_are_pinned_without_changing_session_config(spark, tmp_path):
    (tmp_path / "a").write_text("line\n" * 300)
    original_conf = spark.conf.getAll
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 400):
        numbered_df = with_line_numbers(with_position(read_lines(spark, str(tmp_path))))
    assert spark.conf.getAll == original_conf and numbered_df.sparkSession is spark
    assert sorted_rows(numbered_df.select("line_no")) == list(zip(range(1, 301)))
    assert numbered_df.select("split_start").distinct().count() == 4


def test_line_numbering_raises_if_file_changes_during_read(spark, tmp_path):
    (tmp_path / "a").write_text("line\n" * 300)
    numbered_df = with_line_numbers(with_position(read_lines(spark, str(tmp_path))))
    (tmp_path / "a").write_text("\n" * 1500)
    with pytest.raises(Exception, match="changed while they were being read"):
        numbered_df.collect()


@pytest.mark.parametrize("split_bytes", [300, 2**20])
@pytest.mark.parametrize("delimiter", [None, "\n"])
def test_records_are_reassembled_across_split_boundaries(
    spark, tmp_path, split_bytes, delimiter
):
    rng = random.Random(split_bytes)
    tokens = [
        "a",
        "é",
        "\uffff",
        "\0",
        " ",
        ",",
        '"',
        '"',
        "\\",
        "#",
        "\n",
        "\n",
        "\r\n",
        "x\r",
    ]
    line_endings = ["\n", "\r\n"] if delimiter else ["\n", "\r\n", "\r"]
    records = [
        [str(i), *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(2))]
        for i in range(600)
    ]
    records[100][1] = "a field that is longer than several splits\n" * 40
    for name, file_records in (("a.csv", records[:400]), ("b.csv", records[400:])):
        content = "".join(
            ",".join(map(quoted, record)) + rng.choice(line_endings)
            for record in file_records
        )
        (tmp_path / name).write_bytes(content.encode())

    with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        assembled_df = assemble_records(
            read_lines(spark, str(tmp_path), delimiter=delimiter)
        )
        actual = sorted_rows(
            parse_records(assembled_df, FIELDS).select("ordinal", *FIELDS.values())
        )

    def normalize_newlines(field):
        return field if delimiter else field.replace("\r\n", "\n").replace("\r", "\n")

    assert [row[1:] for row in actual] == [
        tuple(map(normalize_newlines, record)) for record in records
    ]


def test_unclosed_quote_does_not_consume_lines_from_same_or_next_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"open\nnext\n')
    (tmp_path / "b.csv").write_text('2,x"\n\n3,y')
    records_df = assemble_records(read_lines(spark, str(tmp_path))).select(
        "record", "line_no"
    )
    assert sorted_rows(records_df) == [
        ("", 2),
        ('1,"open', 1),
        ('2,x"', 1),
        ("3,y", 3),
        ("next", 2),
    ]


@pytest.mark.parametrize("split_bytes", [700, 2**20])
def test_malformed_records_do_not_affect_valid_records(spark, tmp_path, split_bytes):
    # Synthetic data: records with quotes that are unterminated or closed mid-field.
    malformed_records = ['x,"cut', 'y,"a"b,c', 'z,"cut again']
    valid_records = []
    for name, text in (("plain", "a b"), ("quoted", '"a, b"'), ("multiline", '"a\nb"')):
        records = [f"{name},{i},{text}" for i in range(300)]
        valid_records += records
        mixed_records = [
            *records[:7],
            malformed_records[0],
            *records[7:200],
            *malformed_records[1:],
            *records[200:],
        ]
        (tmp_path / name).write_text("\n".join(mixed_records))
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        parsed_df = parse_records(
            assemble_records(read_lines(spark, str(tmp_path))), FIELDS
        )
    actual = sorted_rows(
        parsed_df.select("is_broken", "record", "source_file", "split_start")
    )
    assert [row[1] for row in actual] == sorted(valid_records) + sorted(
        malformed_records * 3
    )
    assert max(Counter(row[2:] for row in actual).values()) < split_bytes / 10


def test_bom_like_bytes_are_preserved_in_latin1_files(spark, tmp_path):
    for name, content in (("a", "ï»¿x\nï»¿y\n"), ("b", "ï»¿z"), ("c", "plain")):
        (tmp_path / name).write_text(content, encoding="latin-1")
    lines_df = read_mixed_lines(spark, {str(tmp_path): "ISO-8859-1"}).select(
        "line_text"
    )
    assert sorted_rows(lines_df) == [("plain",), ("ï»¿x",), ("ï»¿y",), ("ï»¿z",)]


def test_is_short_flags_only_records_with_missing_fields(spark):
    cases = {
        ",,": False,
        "a,b,c,d": False,
        "a,": True,
        '"a,b","c,d"': True,
        "": True,
        " ": True,
    }
    parsed_df = parse_records(make_df(spark, "record string", zip(cases)), FIELDS)
    assert dict(sorted_rows(parsed_df.select("record", "is_short"))) == cases
