import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from signalflow.bulk.dialect import Dialect
from signalflow.bulk.exporting import export_csv, read_exported
from signalflow.bulk.importing import (
    ErrorBudgetExceeded,
    ImportOptions,
    validate_lines,
    create_table,
    import_csv,
    validate_csv,
)
from signalflow.bulk.queries import REGIONAL
from signalflow.bulk.restoring import restore_table
from signalflow.session import session_setting
from signalflow.sources.tables import read_table
from tests.support import add_parquet_file, make_df, sorted_rows, utc


@pytest.fixture
def load(spark, tmp_path):
    table = str(tmp_path / "table")
    create_table(spark, table, "name string, visits int", ["name"])

    def run_import(files, dialect=Dialect(), **options):
        for name, lines in files.items():
            (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
        patterns = [str(tmp_path / f"{name[0]}*.csv") for name in files]
        error_dir = str(tmp_path / "errors")
        report = import_csv(
            spark, table, patterns, error_dir, dialect, ImportOptions(**options)
        )
        return report, sorted_rows(read_table(spark, table))

    return run_import


def test_validate_lines_reports_first_matching_rejection_reason(spark):
    cases = {
        "a;-1.234,5;YES": (None, "a", Decimal("-1234.5"), True),
        '"a;\\"b\\\\";NULL;True': (None, 'a;"b\\', None, False),
        ";1;": (None, "", Decimal(1), False),
        "NULL;x": ("wrong_width", None, None, None),
        "a;1;no;": ("wrong_width", None, None, None),
        "": ("wrong_width", None, None, None),
        "NULL;x;no": ("null_key", None, None, None),
        "a;;no": ("bad_value", None, None, None),
        "a; 1;no": ("bad_value", None, None, None),
        "a;00000000000000001,00;no": ("bad_value", None, None, None),
        '"a;1;no': ("broken_quoting", None, None, None),
        '"a"b;1;no': ("broken_quoting", None, None, None),
        "a;1,234;no": ("bad_value", None, None, None),
    }
    schema = StructType.fromDDL("name string, balance decimal(18,2), verified boolean")
    lines = make_df(spark, "line_text string", zip(cases))
    validated = validate_lines(lines, schema, ["name"], REGIONAL, ImportOptions())
    assert {row[0]: row[1:] for row in sorted_rows(validated)} == cases


def test_import_upserts_last_valid_row_and_saves_rejects_verbatim(load):
    load({"old.csv": ["kept,1", "a,1"]})
    report, rows = load({"b.csv": ["a,3", "a,", 'a,"many"'], "a.csv": ["a,2", ",5"]})
    assert rows == [("a", None), ("kept", 1)]
    assert (report.imported, report.rejected) == (3, 2)
    errors = {
        f.parent.name: f.read_text() for f in Path(report.error_folder).glob("*/part-*")
    }
    assert errors == {"reason=bad_value": 'a,"many"\n', "reason=null_key": ",5\n"}


def test_import_applies_header_skip_and_max_rows_options(load):
    files = {"a.csv": ["head", "x,1,a", "x,2,b"], "b.csv": ["head", "x,3,c", "x,4,d"]}
    column_options = {"columns": ["note", "visits", "name"], "skip_columns": ["note"]}
    report, rows = load(
        files, Dialect(header=True), skip_rows=1, max_rows=2, **column_options
    )
    assert (rows, report.rejected) == ([("b", 2), ("c", 3)], 0)


def test_import_loads_nothing_when_error_budget_is_exceeded(spark, tmp_path, load):
    files = {"a.csv": ["a,1", "b", "c,x"]}
    with pytest.raises(ErrorBudgetExceeded):
        load(files, max_errors=1)
    assert read_table(spark, str(tmp_path / "table")).isEmpty()
    assert load(files, max_errors=2)[1] == [("a", 1)]


def test_validation_loads_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    file = tmp_path / "a.csv"
    create_table(spark, table, "name string, visits int", ["name"])
    file.write_text("a;1.000\nNULL;2\n")
    report = validate_csv(spark, table, [str(file)], str(tmp_path / "errors"), REGIONAL)
    assert (report.imported, report.rejected) == (1, 1)
    assert read_table(spark, table).isEmpty()


def test_import_raises_on_unknown_column(load):
    with pytest.raises(ValueError, match="note"):
        load({"a.csv": ["a,x"]}, columns=["name", "note"])


def test_dialect_rejects_ambiguous_separators():
    with pytest.raises(ValueError, match="must differ"):
        Dialect(thousands_separator=".")


def test_export_preserves_special_characters_and_limits_records_per_file(
    spark, tmp_path
):
    rng = random.Random(8)
    fragments = ["a", "雲", " ", "\t", ",", '"', "\\", "#", "\n", "\r"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in "ab"]
        for _ in range(1000)
    ]
    table = add_parquet_file(tmp_path / "table", "a string, b string", rows)
    output_dir = str(tmp_path / "out")
    assert export_csv(spark, table, output_dir, max_records_per_file=300) == 1000
    records = read_exported(spark, output_dir, ["a", "b"])
    assert sorted_rows(records) == sorted(map(tuple, rows))
    assert (
        max(
            count
            for _, count in sorted_rows(records.groupBy("_metadata.file_path").count())
        )
        == 300
    )


def test_restore_preserves_special_characters_and_nested_nulls(spark, tmp_path):
    rng = random.Random(9)
    fragments = ["a", "雲", " ", "\t", ",", '"', "\\", "#", "\n", "\r", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(1000)]
    arrays = [None, [], ["", None, "x\n", "x\n"]]
    rows = [(i, text, arrays[i % 3], texts[-i]) for i, text in enumerate(texts)]
    source = add_parquet_file(
        tmp_path / "source", "id int, a string, list array<string>, b string", rows
    )
    target = str(tmp_path / "target")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 3000):
        report = restore_table(spark, source, str(tmp_path / "backup"), target, ["id"])
    assert report[:3] == (1000, 1000, 0)
    assert sorted_rows(read_table(spark, target)) == rows


def test_import_loads_multiline_fields_and_rejects_unbalanced_quote(load):
    lines = ['"skipped\ntoo",0', '"p\rq",1', '"cut,2', "b,3", '"x\ny,z",4']
    report, rows = load({"a.csv": lines}, skip_rows=1)
    assert (rows, report.rejected) == ([("b", 3), ("p\rq", 1), ("x\ny,z", 4)], 1)


@pytest.mark.parametrize(
    "dialect",
    [
        Dialect(),
        replace(
            REGIONAL, header=True, charset="ISO-8859-1", time_format="dd.MM.yyyy HH:mm"
        ),
    ],
    ids=["plain", "regional"],
)
def test_all_data_types_round_trip(spark, tmp_path, dialect):
    columns = {
        "name string": 'é; "a", b\\',
        "visits long": -(2**63),
        "balance decimal(18,2)": Decimal("-9999999999999999.99"),
        "ratio double": 1.5e-10,
        "verified boolean": True,
        "joined timestamp": utc("2024-03-10 02:30"),
        "born date": date(2000, 2, 29),
        "avatar binary": b"\x00\xff",
        "topics array<string>": ['a "b"', "c"],
        "scores map<string,int>": [("k", 1)],
        "address struct<city string, zip int>": {"city": "Twin", "zip": None},
    }
    schema = ", ".join(columns)
    rows = [tuple(columns.values()), ("all null",)]
    source = add_parquet_file(tmp_path / "source", schema, rows)
    target = str(tmp_path / "copy")
    export_csv(spark, source, str(tmp_path / "out"), dialect=dialect)
    create_table(spark, target, schema, ["name"])
    import_csv(
        spark, target, [str(tmp_path / "out")], str(tmp_path / "errors"), dialect
    )
    assert sorted_rows(read_table(spark, target)) == sorted_rows(
        read_table(spark, source)
    )
