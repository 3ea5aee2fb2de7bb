"""Tests that backtests use only pre-cutoff data and are evaluated on the following quarter."""

import random
import re
from datetime import date, datetime

import pandas as pd
import pytest

from staycast.cli import main
from staycast.domain import KEY, LABEL
from staycast.plans import exits
from staycast.plans.dataset import AS_OF, build_dataset, filter_non_null_keys
from staycast.plans.exits_sql import LEAVERS
from staycast.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import assert_rows_equal, physical_plan, read_json_file, run_sql


def test_backtest_matches_exact_fit_on_pre_cutoff_data(spark, medium_dir, tmp_path):
    result = (
        exits.temporal_backtest(spark, medium_dir, str(tmp_path))
        .orderBy(KEY)
        .toPandas()
    )
    exit_dates = dict(run_sql(medium_dir, LEAVERS)[1])
    assert set(result.cutoff) == set(exits.QUARTER_STARTS)

    for cutoff, rows in result.groupby("cutoff"):
        records = read_table(spark, medium_dir, "hr_records").where(
            f"exported_at < '{cutoff}'"
        )
        responses = read_table(spark, medium_dir, "survey_responses")
        snapshot = build_dataset(records, responses.where(f"submitted_at < '{cutoff}'"))
        snapshot = filter_non_null_keys(snapshot).orderBy(KEY).toPandas()
        exited_keys = [
            key for key, exit_date in exit_dates.items() if exit_date < cutoff
        ]
        eval_df = snapshot[(snapshot[LABEL] != 1) & ~snapshot[KEY].isin(exited_keys)]
        train_df = snapshot.dropna(subset=LABEL)
        end = (cutoff + pd.DateOffset(months=3)).date()

        assert list(rows[KEY]) == list(eval_df[KEY])
        assert list(rows.outcome) == [
            exit_dates.get(key, date.max) < end for key in eval_df[KEY]
        ]
        expected_scores = brute_force.ExactLogistic(train_df).probabilities(eval_df)
        assert rows.score.to_numpy() == pytest.approx(expected_scores, abs=2e-3)
        expected_metrics = {
            "n_train": len(train_df),
            "roc_auc": brute_force.roc_auc(rows.outcome, rows.score),
            "pr_auc": brute_force.average_precision(rows.outcome, rows.score),
        }
        report = read_json_file(tmp_path / str(cutoff) / "metrics.json")
        for name, value in expected_metrics.items():
            assert [*set(rows[name]), report[name]] == pytest.approx([value, value])


def test_cutoff_before_first_record_reports_empty_metrics(spark, small_dir, tmp_path):
    tables = {
        "records": "hr_records",
        "responses": "survey_responses",
        "exits": "employee_exits",
    }
    inputs = [
        f"--{option}={table_path(small_dir, name)}" for option, name in tables.items()
    ]
    assert (
        main(
            ["backtest", *inputs, "--cutoffs", "2020-01-01", "--output", str(tmp_path)]
        )
        == 0
    )
    report = read_json_file(tmp_path / "2020-01-01" / "metrics.json")
    assert (report["n_train"], report["n"], report["roc_auc"]) == (0, 0, None)


def test_multiple_cutoffs_scan_each_source_once(table):
    cutoffs = exits.QUARTER_STARTS
    rng = random.Random(6)
    times = [
        None,
        *(datetime(year, month, 1) for year in (2025, 2026) for month in (2, 4, 8, 10)),
    ]
    keys = [None, *range(30)]
    records = table(
        f"{KEY} bigint, record_id bigint, exported_at timestamp_ntz, attrition string, site string",
        [(rng.choice(keys), i, rng.choice(times), "Yes", f" {i} ") for i in range(90)]
        * 2,
    )
    responses = table(
        f"{KEY} bigint, response_id bigint, submitted_at timestamp_ntz, site string",
        [(rng.choice(keys), i, rng.choice(times), f" {i} ") for i in range(120)] * 2,
    )
    snapshots = build_dataset(records, responses, cutoffs=cutoffs)
    plan = physical_plan(snapshots)
    assert (
        plan.count("Scan") == len(re.findall(r"WindowGroupLimit.*Partial", plan)) == 2
    )
    for cutoff_index, cutoff in enumerate(cutoffs):
        expected = build_dataset(
            records.where(f"exported_at < '{cutoff}'"),
            responses.where(f"submitted_at < '{cutoff}'"),
        )
        actual = snapshots.where(f"{AS_OF} = {cutoff_index}").drop(AS_OF)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.collect())


def test_empty_cutoffs_return_no_rows(spark, small_dir, tmp_path):
    assert exits.temporal_backtest(
        spark, small_dir, str(tmp_path), cutoffs=[]
    ).isEmpty()
