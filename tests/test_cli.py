"""Tests for the CLI reporting commands, run in sequence against a shared output directory."""

import pytest

from staycast.cli import main
from tests.support import read_csv_folder, read_json_file


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture
def feeds(spark, small_dir) -> str:
    records = f"{small_dir}/hr_records.parquet"
    responses = f"{small_dir}/survey_responses.parquet"
    return f"--records {records} --responses {responses}"


def test_reports_share_output_directory(feeds, tmp_path):
    assert run(f"etl {feeds} --output {tmp_path}/dataset") == 0
    for command in ("preprocess", "kpis", "explore"):
        assert run(f"{command} --dataset {tmp_path}/dataset --output {tmp_path}") == 0
    assert (
        "over18"
        in read_json_file(tmp_path / "preprocessor.json")["categorical_columns"]
    )
    assert len(read_csv_folder(tmp_path / "kpi_overview")) == 1
    assert (
        len({record["section"] for record in read_csv_folder(tmp_path / "exploration")})
        == 7
    )


def test_etl_does_not_overwrite_unrelated_files(feeds, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for output in (tmp_path, notes):
        assert run(f"etl {feeds} --output {output}") == 2
    assert notes.read_text() == "keep"


def test_leaderboard_falls_back_to_baseline_file(spark, tmp_path):
    # Synthetic metrics files; the registry JSON is truncated.
    files = {
        "model_compare.json": '{"RF": {"roc_auc"',
        "model_baseline.json": '{"logreg": {"roc_auc": 0.7},\n "rf": {"roc_auc": 0.8}}',
    }
    (tmp_path / "metrics").mkdir()
    for name, content in files.items():
        (tmp_path / "metrics" / name).write_text(content)
    assert run(f"leaderboard --output {tmp_path}") == 0
    assert [r["model_name"] for r in read_csv_folder(tmp_path / "leaderboard")] == [
        "rf",
        "logreg",
    ]


def test_query_is_resolved_by_name(spark, small_dir, capsys):
    assert run(f"query --name plans.exploration.class_balance --data {small_dir}") == 0
    assert "attrition_label" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query --name plans.exploration.absent --data {small_dir}")
