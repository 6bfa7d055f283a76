import pytest

from signalflow.cli import COMMANDS, main
from signalflow.named_queries import QUERIES
from signalflow.sources.tables import read_table
from tests.samples import make_message
from tests.support import add_parquet_file, sorted_rows, utc


def run_cli(command_line):
    main(command_line.split())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(f"{command} --help")
    assert f"usage: signalflow {command}" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, sample_dir, capsys):
    run_cli("list-queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run_cli(f"query --name top_mentions --data-dir {sample_dir} --show 3")
    assert "only showing top 3 rows" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no query"):
        run_cli(f"query --name other --data-dir {sample_dir}")


def test_create_import_migrate_and_poll_table(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("name;visits\namy;1.200\n")
    source = tmp_path / "old"
    target = tmp_path / "new"
    run_cli(
        f"create-table --table {source} --schema struct<name:string,visits:int> --keys name"
    )
    run_cli(
        f"import-csv --table {source} --patterns {tmp_path}/*.csv --errors {tmp_path}/errors"
        " --header --delimiter ; --thousands-separator . --decimal-separator , --max-errors 0"
    )
    assert "imported=1, rejected=0" in capsys.readouterr().out
    run_cli(
        f"conform-table --source {source} --target {target} --schema struct<login:string,visits:long>"
        " --keys login --renamed-from login=name"
    )
    run_cli(
        f"poll-table --table {target} --collection {tmp_path}/polls --at 2024-03-09T00:01"
    )
    run_cli(f"read-table --location {tmp_path}/polls --output {tmp_path}/result")
    result = read_table(spark, f"{tmp_path}/result").drop("index_day")
    assert sorted_rows(result) == [("amy", 1200, utc("2024-03-09 00:01"))]


def test_streaming_job_accepts_settings_as_cli_options(spark, tmp_path):
    source = add_parquet_file(
        tmp_path / "topic", "post_messages", [make_message(1, "a", "2024-03-01 00:07")]
    )
    run_cli(
        f"count-messages --source {source} --table {tmp_path}/counts --bucket 300"
        f" --checkpoint {tmp_path}/checkpoint --batch-size 1"
    )
    assert sorted_rows(read_table(spark, f"{tmp_path}/counts")) == [
        (utc("2024-03-01 00:05"), 1)
    ]
