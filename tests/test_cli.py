"""End-to-end tests for the command-line interface."""

import inspect
import json
import shutil

import pytest

from cartsift import cli
from tests.support import PRODUCTS, purchase, user, write_table, read_output_lines


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "catalog.json").write_text(json.dumps({"products": PRODUCTS}))
    write_table(
        tmp_path / "export" / "a.parquet",
        [user(purchase_history=purchase(1, 3)), user(id=2, shard=1)],
    )
    return tmp_path


def run_cli(command):
    return cli.main(command.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_prints_help_and_covers_required_job_parameters(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(f"{command} --help")
    assert f"cartsift {command}" in capsys.readouterr().out
    parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    assert {p.name for p in parameters if p.default is p.empty} <= {
        "spark",
        *cli._SIMPLE_OPTIONS,
        *cli._DERIVED_PARAMETER_OPTIONS,
    }


def test_clean_prints_report(files, capsys):
    assert run_cli(f"clean {files}/export {files}/clean --show 0") == 0
    assert [
        stage["rows_out"] for stage in json.loads(capsys.readouterr().out)["stages"]
    ] == [2, 2, 2]


def test_mine_reads_order_shards_with_custom_thresholds(files):
    assert (
        run_cli(
            f"build-orders-by-shard {files}/export {files}/orders --catalog {files}/catalog.json"
        )
        == 0
    )
    assert (
        run_cli(
            f"mine {files}/orders/shard={{}} {files}/rules --shards 2 --payment-rule 0.5 0.3"
        )
        == 0
    )
    rules = [
        line.split(",")[:3]
        for line in read_output_lines(files / "rules" / "payment_rules")[1:]
    ]
    assert rules == [["Cash", "Apparel", "0.5"], ["Cash", "Electronics", "1.0"]]


def test_mine_fails_on_missing_shard_by_default(files, capsys):
    assert (
        run_cli(
            f"build-orders-by-shard {files}/export {files}/orders --catalog {files}/catalog.json"
        )
        == 0
    )
    assert run_cli(f"mine {files}/orders/shard={{}} {files}/rules --strict") == 0
    shutil.rmtree(files / "orders" / "shard=1")
    assert run_cli(f"mine {files}/orders/shard={{}} {files}/rules") == 1
    assert "Missing order shards" in capsys.readouterr().err


def test_commands_reject_output_path_overlapping_input(files, awkward, capsys):
    commands = (
        f"query dedup_report {files} --target {files}",
        f"build-orders {awkward} {files} --catalog {files}/catalog.json",
        f"top-categories {files}/export {files}",
    )
    for command in commands:
        assert run_cli(command) == 1 and "overlaps" in capsys.readouterr().err


def test_stream_processes_available_files_and_terminates(files):
    options = f"--checkpoint {files}/state --catalog {files}/catalog.json"
    assert (
        run_cli(f"stream-orders {files}/export {files}/orders {files}/bad {options}")
        == 0
    )
    assert len(read_output_lines(files / "orders")) == 2


def test_query_writes_result_to_target(spark, awkward, tmp_path):
    assert run_cli(f"query dedup_report {awkward} --target {tmp_path}") == 0
    assert spark.read.parquet(str(tmp_path)).first().removed == 3


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(files, capsys):
    assert run_cli(f"check-missing {files}/export --required id email") == 1
    assert (
        "cartsift check-missing: Required columns are absent: email"
        in capsys.readouterr().err
    )
    assert (
        run_cli(
            f"build-orders {files}/export {files}/orders --catalog {files}/nowhere.json"
        )
        == 1
    )
    assert "nowhere.json" in capsys.readouterr().err
