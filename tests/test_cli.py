"""Test the command-line interface. All credentials are fictitious."""

from datetime import date
from pathlib import Path

import pytest

from loadwright import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_options_are_parsed_as_job_parameter_types():
    arguments = "user_daily_load --data-dir in --as-of 2020-02-01 --no-catchup".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.as_of, options.catchup, options.out_dir) == (
        date(2020, 2, 1),
        False,
        None,
    )


def test_credentials_are_read_from_the_environment(monkeypatch):
    monkeypatch.setenv("LOADWRIGHT_DATABASE_PASSWORD", "made-up")
    options = cli.build_parser().parse_args(
        "database_query --database jdbc:derby:x".split()
    )
    assert options.database.properties == {"password": "made-up"}
    assert "made-up" not in repr(options)


def test_runs_job_and_saves_result(spark, small_dir, tmp_path, out):
    result_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        small_dir,
        "--out-dir",
        out,
        "--size",
        "3",
        "--save",
        result_path,
    ]
    cli.main(["patient_sample_export", *options])
    assert spark.read.parquet(result_path).count() == 3
    assert Path(out, "patient_sample").exists()


def test_passwords_are_not_shown(small_dir, out, capsys):
    cli.main(["create_user_table", "--data-dir", small_dir, "--out-dir", out])
    stdout = capsys.readouterr().out
    assert "username" in stdout and "password" not in stdout
