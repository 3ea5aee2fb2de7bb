"""Tests for the quality gate and ETL commands on CSV input, and for incremental loads."""

from datetime import datetime

import pytest

from staycast.cli import main
from staycast.domain import KEY
from staycast.plans import dataset
from staycast.plans.dataset_sql import EMPLOYEE_DATASET
from staycast.plans.incremental import IncrementalDataset, incremental_dataset_refresh
from staycast.plans.incremental_sql import BACKFILLED_DATASET
from staycast.sources.schemas import HR_RECORDS, SURVEY_RESPONSES
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal, read_json_file

# Synthetic employee records.
HR_CSV = (
    "EmployeeNumber,Attrition,JobRole,MonthlyIncome,Desk.Floor\n"
    '1, Yes ,"Lead, ""late""\nshift",1000,3\n'
    "2,No,Clerk,lots,4\n"
    "3,Maybe,Clerk,2000.9,\n"
    "4,,Clerk,3000,5\n"
)
SURVEY_CSV = "EmployeeNumber,Engagement\n2,3.7\n3,abc\n9,5\n"


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on the given HR and survey CSV content and return its exit code."""

    def run_command(name, *options, hr=HR_CSV, survey=SURVEY_CSV, key="EmployeeNumber"):
        arguments = [name, "--output", str(tmp_path / "out"), "--key", key, *options]
        for option, text in (("records", hr), ("responses", survey)):
            if text is not None:
                (tmp_path / f"{option}.csv").write_text(text)
            arguments += [f"--{option}", str(tmp_path / f"{option}.csv")]
        return main(arguments)

    return run_command


@pytest.mark.parametrize("extra_line", [" 02,1\n", ",1\n", "7, \n8,\n"])
def test_gate_fails_on_duplicate_key_null_key_or_sparse_column(run, extra_line):
    assert run("gate", survey=SURVEY_CSV + extra_line) == 1


@pytest.mark.parametrize("option", ["--max-null-frac=0.2", "--strict-labels"])
def test_gate_fails_with_stricter_options(run, option):
    assert run("gate", option) == 1


@pytest.mark.parametrize("survey", [None, "", SURVEY_CSV.lower()])
def test_gate_errors_on_unreadable_input_or_missing_key_column(run, survey):
    assert run("gate", survey=survey) == 2


def test_gate_errors_on_mismatched_headers_in_directory(run, tmp_path):
    folder = tmp_path / "responses.csv"
    folder.mkdir()
    (folder / "a.csv").write_text(SURVEY_CSV)
    (folder / "b.csv").write_text("Engagement,EmployeeNumber\n1,1\n")
    assert run("gate", survey=None) == 2


def test_etl_reads_raw_csv_and_skips_features_with_missing_inputs(spark, run, tmp_path):
    for _ in range(2):
        assert (
            run("etl", survey=SURVEY_CSV.replace("EmployeeNumber", "employeenumber"))
            == 0
        )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    expected = [
        (1, 'Lead, "late"\nshift', 1000, 3, None, 1, 12000.0),
        (2, "Clerk", None, 4, 3, 0, None),
        (3, "Clerk", 2000, None, None, 0, 24000.0),
        (4, "Clerk", 3000, 5, None, None, 36000.0),
    ]
    assert_rows_equal(output_df, expected)
    metrics = read_json_file(tmp_path / "out" / dataset.RUN_METRICS_FILE)
    assert (metrics["rows"], metrics["attrition_rate"]) == (4, 0.25)
    assert metrics["columns"] == output_df.columns
    assert output_df.columns[-3:] == [
        "survey_engagement",
        "attrition_label",
        "income_yearly",
    ]


def test_etl_handles_unlabelled_input_with_custom_join_key(spark, run, tmp_path):
    hr = "badge,age\nA-1,30\nA-1,31\nB-2,40\n"
    survey = "BADGE,engagement\n B-2 ,5\n"
    assert run("etl", hr=hr, survey=survey, key="badge") == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        output_df.select("badge", "survey_engagement"), [("A-1", None), ("B-2", 5)]
    )
    metrics = read_json_file(tmp_path / "out" / dataset.RUN_METRICS_FILE)
    assert (metrics["attrition_positive"], metrics["attrition_rate"]) == (None, None)


def test_batches_upsert_by_version_and_persist_across_restarts(spark, table, tmp_path):
    def create_batch(schema, column, rows):
        columns = [*schema.names[:3], column]
        row_dicts = [
            dict(zip(columns, (i, datetime(2025, 1, day), k, v)))
            for i, day, k, v in rows
        ]
        return table(schema, [map(row.get, schema.names) for row in row_dicts])

    def merge(batch_id, records=(), responses=()):
        target = IncrementalDataset(spark, str(tmp_path))
        updates = create_batch(HR_RECORDS, "age", records), create_batch(
            SURVEY_RESPONSES, "engagement", responses
        )
        target.merge(*updates, batch_id)
        return target.read().select(
            KEY, "age", "survey_engagement", "first_batch", "last_batch"
        )

    initial_df = merge(
        1, records=[(1, 5, 1, 30)], responses=[(1, 5, 2, "4"), (2, 5, None, "1")]
    )
    assert_rows_equal(initial_df, [(1, 30, None, 1, 1)])

    late_and_new_records = [(2, 4, 1, 29), (3, 6, 2, 40), (4, 6, None, 50)]
    expected = [(1, 30, None, 1, 3), (2, 40, 4, 3, 3), (None, 50, None, 3, 3)]
    assert_rows_equal(merge(3, late_and_new_records), expected)
    assert_rows_equal(merge(3, late_and_new_records), expected)
    expected_after_backfill = [
        (1, 30, None, 1, 3),
        (2, 40, 4, 2, 3),
        (None, 50, None, 3, 3),
    ]
    assert_rows_equal(merge(2, records=[(5, 2, 2, 39)]), expected_after_backfill)


def test_etl_preserves_extra_and_prefixed_survey_columns(spark, run, tmp_path):
    header = "EmployeeNumber,Survey_Satisfaction,Commute.Km,Desk.Floor,Attrition"
    assert run("etl", survey=f"{header}\n2,4.5,12, top ,Yes\n") == 0
    row = spark.read.parquet(str(tmp_path / "out")).where(f"{KEY} = 2").first().asDict()
    survey_values = {
        "survey_satisfaction": 4,
        "Commute.Km": 12,
        "survey_Desk.Floor": "top",
    }
    unchanged_values = {
        "Desk.Floor": 4,
        "survey_Attrition": "Yes",
        "attrition_label": 0,
    }
    assert (survey_values | unchanged_values).items() <= row.items()
