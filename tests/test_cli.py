import os

from sensor_warehouse.__main__ import main
from sensor_warehouse.session import local_path, scratch_folder


def test_daily_run_twice_from_the_command_line(spark, sf001, capsys):
    root = local_path(scratch_folder(spark, "t-cli"))
    args = ["daily-run", "--tables", sf001, "--day", "2024-03-24", "--table", f"{root}/facts",
            "--csv", f"{root}/a", "--csv", f"file://{root}/b"]
    assert main(args) == 0
    first = capsys.readouterr().out
    assert main(args) == 0
    assert capsys.readouterr().out == first
    assert any(f.endswith(".csv") for f in os.listdir(f"{root}/a"))
    assert any(f.endswith(".csv") for f in os.listdir(f"{root}/b"))


def test_catch_up_reruns_unpublished_dates_oldest_first(spark, sf001, capsys):
    from sensor_warehouse.plans import scheduling

    pending = [str(r.run_date) for r in scheduling.catch_up_runs(spark, sf001).collect()]
    assert pending == sorted(pending) and pending
    first = pending[0]
    root = local_path(scratch_folder(spark, "t-cli-catch-up"))
    assert main(["catch-up", "--tables", sf001, "--start", first, "--end", first, "--table", f"{root}/facts",
                 "--csv", f"{root}/a"]) == 0
    assert capsys.readouterr().out.strip().splitlines() == [f"reran {first}"]


def test_extract_and_load_from_the_command_line(spark, sf001, capsys):
    root = local_path(scratch_folder(spark, "t-cli-load"))
    assert main(["extract", "--tables", sf001, "--start", "2024-03-20", "--end", "2024-03-31",
                 "--staging", f"{root}/staging", "--log", f"{root}/log"]) == 0
    assert "outcome" in capsys.readouterr().out
    load = ["load", "--tables", sf001, "--start", "2024-03-01", "--end", "2024-03-24", "--table", f"{root}/facts"]
    assert main(load) == 0
    first = capsys.readouterr().out.strip()
    assert first.startswith("appended ") and first != "appended 0 facts"
    assert main(load) == 0
    assert capsys.readouterr().out.strip() == "appended 0 facts"
