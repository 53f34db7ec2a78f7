import re
from pathlib import Path

import pytest

from rookery.catalog import discover_jobs
from rookery.cli import main
from tests.support.tables import append_rows, game


@pytest.fixture(autouse=True)
def export(spark, data_dir):
    append_rows(
        data_dir, "games_raw", [game(1), game(2, rated=False), game(3, turns=0)]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^- \*\*(\w+)\*\*", job_docs, re.MULTILINE) == list(
        discover_jobs()
    )


def test_prints_job_result(data_dir, capsys):
    assert main(["game_totals", str(data_dir)]) == 0
    assert "|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_passes_options_to_job_and_saves_result(data_dir, tmp_path):
    options = [
        "--sql",
        "SELECT max(total_games) AS most FROM players",
        "--format",
        "csv",
    ]
    assert (
        main(
            [
                "star_sql_query",
                str(data_dir),
                *options,
                "--save",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert [file.read_text() for file in tmp_path.glob("answer/*.csv")] == ["most\n2\n"]


def test_strict_mode_exits_nonzero_on_constraint_violation(data_dir, caplog):
    assert main(["games_constraint_report", str(data_dir), "--strict"]) == 1
    assert "turns_positive (1)" in caplog.text


def test_missing_table_error_includes_path(data_dir, caplog):
    assert main(["country_spellings", str(data_dir)]) == 2
    assert "player_registry.parquet" in caplog.text


def test_explain_prints_query_plan(data_dir, capsys):
    assert main(["longest_games", str(data_dir), "--explain"]) == 0
    assert "PushedFilters" in capsys.readouterr().out
