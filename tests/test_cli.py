import pytest

from orderlake.cli import discover_jobs, main


def printed_rows(capsys):
    return [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ][1:]


def test_outreach_job_accepts_table_names_and_prints_ten_rows(spark, tiny, capsys):
    table_args = [
        f"--table={table}={table}"
        for table in ("customer", "nation", "region", "orders", "lineitem")
    ]
    assert main(["customer_outreach_metrics", "--source", tiny, *table_args]) == 0
    rows = printed_rows(capsys)
    assert len(rows) == 10 and all("Customer#" in row for row in rows)


def test_failed_check_exits_nonzero_only_when_enforced(spark, tiny, capsys):
    check_args = ["check_freshness", "--source", tiny, "--as-of", "2024-10-01T06:00"]
    assert main(check_args) == 0
    assert main([*check_args, "--enforce"]) == 1
    assert "freshness" in capsys.readouterr().err
    assert main([*check_args, "--enforce", "--max-age-hours", "9000"]) == 0


def test_enforced_check_fails_on_any_violating_row(spark, tiny, empty):
    assert [
        main(["check_order_totals", "--source", source, "--enforce"])
        for source in (tiny, empty)
    ] == [1, 0]


def test_ad_hoc_sql_writes_parquet_output(spark, tiny, tmp_path):
    output_path = str(tmp_path / "regions")
    assert (
        main(
            [
                "ad_hoc_sql",
                "--source",
                tiny,
                "--query",
                "SELECT r_name FROM src_region",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5


def test_scheduled_refresh_and_maintenance_commands(
    spark, tiny, warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse-root", warehouse.root]
    refresh_args = [
        "scheduled_refresh",
        "--source",
        tiny,
        *warehouse_args,
        "--landing",
        str(tmp_path),
        "--threshold",
        "none",
    ]
    assert [
        main([*refresh_args, "--run-time", f"2024-07-01T00:0{minute}"])
        for minute in (1, 2, 2, 0)
    ] == [0, 0, 0, 1]
    assert warehouse.read("run_history").count() == 2
    assert main(["maintain", *warehouse_args, "--max-folders", "1"]) == 0
    assert "compacted run_history" in capsys.readouterr().out


def test_every_job_supports_help_flag(capsys):
    for command in ([], *[[name] for name in discover_jobs()]):
        with pytest.raises(SystemExit) as exc_info:
            main([*command, "--help"])
        assert exc_info.value.code == 0
