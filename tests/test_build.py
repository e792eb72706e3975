"""Test the full build and the command-line interface."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sproutline import cli
from sproutline.plans import build
from sproutline.plans.enrollment.sql import TRUSTED_SPACES
from sproutline.sources.tables import SchemaError
from tests.support import assert_matches_sql, read_csv_output, write_tables


def test_invalid_schema_fails_build_before_writing_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(pa.table({"site_id": [1]}), f"{data_dir}/sites.parquet")
    with pytest.raises(SchemaError, match="site_name"):
        build.build_all(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_converts_options_to_parameter_types(tmp_path):
    def parse_args(command):
        return cli.make_parser().parse_args(command.split())

    pull_args = parse_args(
        "enrollment monthly-pull --data-dir d --out-dir o --months 2021-07-01 --no-backfill"
    )
    assert (pull_args.months, pull_args.backfill) == ([date(2021, 7, 1)], False)
    as_of_args = parse_args(
        "enrollment students-as-known --data-dir d --as-of 2021-03-09"
    )
    assert as_of_args.as_of == datetime(2021, 3, 9, tzinfo=UTC)
    (tmp_path / "db.ini").write_text(
        "[live]\nurl = jdbc:x:live\n[board]\nurl = jdbc:x:board\nconnections = 2\n"
    )
    transfer_args = parse_args(
        "exchange database-transfer --out-dir o "
        f"--source {tmp_path}/db.ini:live --target {tmp_path}/db.ini:board"
    )
    assert (transfer_args.source.url, transfer_args.target.connections) == (
        "jdbc:x:live",
        2,
    )
    with pytest.raises(SystemExit):
        parse_args("dedup child-dedup --data-dir d")


def test_cli_runs_job_and_prints_only_row_count_by_default(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = [
        "enrollment",
        "funding-spaces",
        "--data-dir",
        small_dir,
        "--out-dir",
        str(tmp_path),
    ]
    cli.main(command)
    _, *records = read_csv_output(tmp_path / "funding_spaces")
    assert capsys.readouterr().out == f"{len(records)} rows\n"
    cli.main([*command, "--save", str(tmp_path / "saved")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "saved")), small_dir, TRUSTED_SPACES
    )
