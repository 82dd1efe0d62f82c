"""End-to-end tests for the CLI commands, from ingestion to reporting."""

import json

import pytest

from leadlake.cli import main
from leadlake.plans.feeds import refined_files
from leadlake.reports import discover_reports
from leadlake.sqltext import load_statement
from leadlake.streaming.customer_value import customer_value_table
from tests.support import assert_same, write_file, collect_sorted_rows, run_sql


def test_buffer_ingests_inbox_into_bronze_exactly_once(spark, lake, tmp_path):
    write_file(f"{tmp_path}/inbox/sent.json", '{"payment_id": 1}\n{"payment_id": 2}\n')
    for _ in range(2):
        main(
            ["buffer", "payments", "--lake", lake.root, "--inbox", f"{tmp_path}/inbox"],
            spark,
        )
    assert collect_sorted_rows(lake.raw("payments"), "payment_id") == [(1,), (2,)]


def test_layers_support_separate_root_paths(spark, sample, tmp_path):
    layer_args = [
        f"--lake={tmp_path}/root",
        f"--bronze-root={tmp_path}/raw",
        f"--silver-root={tmp_path}/clean",
    ]
    main(["restore", *layer_args, "--archive", sample], spark)
    main(["refresh", *layer_args, "--tables", "calls"], spark)
    assert list(tmp_path.glob("raw/calls/**/*.csv")) and list(
        tmp_path.glob("clean/calls/**/*.parquet")
    )
    main(
        [
            "report",
            "counselor_call_scorecard",
            f"--folder={tmp_path}",
            *layer_args[1:],
            f"--out={tmp_path}/out",
        ],
        spark,
    )
    assert_same(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(load_statement("counselor_call_scorecard"), sample),
    )


def test_report_fails_when_only_silver_layer_exists(spark, tmp_path):
    (tmp_path / "silver").mkdir()
    with pytest.raises(FileNotFoundError, match="only a silver layer"):
        main(["report", "late_arrival_audit", "--folder", str(tmp_path)], spark)


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in discover_reports())


@pytest.mark.parametrize(
    "command", [["gold"], ["refresh"], ["restore", "--archive", "/mistyped"]]
)
def test_missing_input_fails_without_writing_output(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="No such folder"):
        main([*command, "--lake", str(tmp_path)], spark)
    assert not list(tmp_path.iterdir())
