"""End-to-end tests of the daily CLI workflow, using synthetic vendor files."""

import csv
import json

import pytest

from closebook.cli import main
from tests.support.rows import write_landing_files, landed


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).splitlines()

    return run_cli


def test_end_to_end_from_vendor_files_to_report(run, tmp_path):
    landing = tmp_path / "landing"
    warehouse = tmp_path / "warehouse"
    write_landing_files(
        landing,
        landed("lists/exchanges.xml", '<EXCHANGES><EXCHANGE Code="NYSE"/></EXCHANGES>'),
        landed(
            "daily files/NYSE_1.csv",
            "Header\nAAA,01-Jul-2024,2,2,2,2,9\nAAA,02-Jul-2024,3,3,3,3,9\nbroken",
        ),
    )
    assert run("validate", landing, tmp_path / "errors") == [
        "feed,reason,count",
        "daily,field_count,1",
    ]
    run("create", warehouse)
    counts_by_job = {
        entry["job"]: entry["counts"]
        for entry in map(json.loads, run("ingest", warehouse, landing))
    }
    assert counts_by_job["ingest_daily"]["bars"] == {"inserted": 2, "updated": 0}

    run("lock", warehouse, "file_name LIKE '%NYSE_1%'")
    write_landing_files(
        landing,
        landed(
            "daily files/NYSE_2.csv",
            "Header\nAAA,02-Jul-2024,4,4,4,4,9\nAAA,03-Jul-2024,6,6,6,6,9",
            1,
        ),
    )
    run("stage", warehouse, landing, "--feed", "daily")
    run("nightly", warehouse)
    run("compact", warehouse, "bars", "--year", 2024)
    run("check", warehouse)

    [mover] = csv.DictReader(
        run("top-movers", warehouse, "nyse", 5, "day", 1, "--min-price", "2.5")
    )
    assert (mover["symbol"], mover["percent_growth"]) == ("AAA", "1.000000")
    assert (
        run("add-source", warehouse, "Desk", "--parent", "other")[1]
        == "11,2,Desk,added"
    )
    assert len(run("export", warehouse, "bars", "--version", 1)) == 1


def test_snapshot_query_writes_to_output_directory(spark, run, awkward_dir, tmp_path):
    run("--output", tmp_path / "report", "query", awkward_dir, "company_summary")
    assert spark.read.parquet(str(tmp_path / "report")).columns[0] == "company"


def test_user_errors_print_one_line_and_exit_nonzero(run, tmp_path):
    assert run("nightly", tmp_path, status=1) == [
        f"closebook: There is no warehouse at {tmp_path}."
    ]
    run("create", tmp_path)
    assert (
        "No exchange has"
        in run("top-movers", tmp_path, "MOON", 5, "day", 1, status=1)[0]
    )
    assert "no table" in run("export", tmp_path, "nothing", status=1)[0]
    assert (
        "no version 9" in run("export", tmp_path, "bars", "--version", 9, status=1)[0]
    )
    assert (
        "no tables"
        in run(
            "create", tmp_path / "new", "--snapshot", tmp_path / "mistyped", status=1
        )[0]
    )
