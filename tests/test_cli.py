from pathlib import Path

import pytest

from pricelens.cli import main
from pricelens.jobs import discover_jobs
from pricelens.sources.stages import load_offers
from tests.compare import get_snapshot_path, values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_job_accepts_options_and_writes_output(spark, tables, out, capsys):
    tables.add(
        "price_history", {"model": "dear", "price": 9}, {"model": "cheap", "price": 5}
    )
    assert (
        main(
            [
                "cheapest_by_spec",
                "--data-dir",
                tables.dir,
                "--output-dir",
                str(out),
                "--top",
                "1",
            ],
            spark,
        )
        == 0
    )
    assert "cheap" in capsys.readouterr().out
    assert values(
        spark.read.parquet(str(get_snapshot_path(spark, out / "cheapest_by_spec"))),
        "model",
    ) == ["cheap"]


def test_reports_missing_input_without_traceback(spark, tables, capsys):
    assert main(["price_trend", "--data-dir", tables.dir], spark) == 1
    assert "price_history.parquet was not found" in capsys.readouterr().err


def test_each_stage_reads_previous_stage_output(spark, small_dir, out):
    for job, data_dir in (
        ("scrape_card_site", small_dir),
        ("clean_listings", out),
        ("price_report", out),
    ):
        assert (
            main(
                [
                    job,
                    "--data-dir",
                    str(data_dir),
                    "--output-dir",
                    str(out),
                    "--show",
                    "0",
                ],
                spark,
            )
            == 0
        )
    assert all((out / subdir).is_dir() for subdir in ("data", "cache", "logs"))
    summary = spark.read.csv(
        str(get_snapshot_path(spark, out / "report" / "summary")), header=True
    )
    assert set(values(summary, "website")) == {"site_b"}
    assert (
        sum(map(int, values(summary, "n"))) == load_offers(spark, str(out)).count() > 0
    )
