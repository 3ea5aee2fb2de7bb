"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if the quality gate fails, and 2 if the job could not finish.
"""

import argparse
import pkgutil
import sys
import traceback
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staycast.domain import KEY, MAX_MISSING_FRACTION
from staycast.errors import StaycastError
from staycast.ml.trainers import FOREST_BINS, FOREST_DEPTH
from staycast.plans import (
    dataset,
    exits,
    exploration,
    features,
    gate,
    kpis,
    registry,
    serving,
    training,
    weekly,
)
from staycast.session import build_session
from staycast.sources.exports import export_csv
from staycast.sources.metric_store import scan_metric_files
from staycast.sources.schemas import TABLES
from staycast.sources.serving_store import open_store
from staycast.sources.tables import read_input


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"staycast.{name}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


# Shared option definitions. An option without a default is required by every command that uses it.
_OPTIONS = {
    "records": {"help": "HR records: Parquet or header CSV, as a file or folder"},
    "responses": {
        "help": "survey responses: Parquet or header CSV, as a file or folder"
    },
    "exits": {"help": "payroll's exits: Parquet or header CSV, as a file or folder"},
    "cutoffs": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the days to predict from",
    },
    "dataset": {"help": "the folder that etl wrote"},
    "data": {"help": "the folder that holds the source tables"},
    "output": {"help": "the folder to write to"},
    "target": {"help": "the serving tables: a folder or a jdbc: URL"},
    "key": {"default": KEY, "help": "the column that identifies an employee"},
    "max-null-frac": {
        "default": MAX_MISSING_FRACTION,
        "type": float,
        "help": "missing share allowed",
    },
    "strict-labels": {
        "default": False,
        "action": "store_true",
        "help": "also fail on labels other than Yes and No",
    },
    "single-line": {
        "default": False,
        "action": "store_true",
        "help": "the CSV files have no quoted line breaks, so large ones can be split",
    },
    "model": {
        "choices": list(training.served_trainers()),
        "help": "which model to train",
    },
    "max-depth": {
        "default": FOREST_DEPTH,
        "type": int,
        "help": "the depth of a forest's trees",
    },
    "max-bins": {
        "default": FOREST_BINS,
        "type": int,
        "help": "a forest's cut points per feature",
    },
    "models-dir": {
        "default": None,
        "help": "where to save models, instead of under the output",
    },
    "metrics-dir": {
        "default": None,
        "help": "where to write metrics, instead of under the output",
    },
    "curves-dir": {
        "default": None,
        "help": "where to write curves, instead of under the output",
    },
    "model-path": {"help": "the folder of a saved model"},
    "model-name": {
        "help": "the name that the model is registered under, such as LogReg"
    },
    "registry": {"help": "the JSON metric registry"},
    "name": {
        "type": _resolve_query,
        "help": "a query, such as plans.risk.department_risk",
    },
    "save-to": {
        "default": None,
        "help": "a new folder for the result, instead of showing it",
    },
}


def _folders(args: argparse.Namespace) -> training.Folders:
    defaults = astuple(training.Folders.under(args.output))
    overrides = args.models_dir, args.metrics_dir, args.curves_dir
    return training.Folders(
        *(path or default for path, default in zip(overrides, defaults))
    )


def _get_forest_params(args: argparse.Namespace) -> dict[str, int]:
    return {"max_depth": args.max_depth, "max_bins": args.max_bins}


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate both raw inputs and write the data quality report."""
    paths = args.records, args.responses, args.output
    rules = args.key, args.max_null_frac, args.strict_labels
    result = gate.run_gate(spark, *paths, *rules, multiline=not args.single_line)
    for check in result.checks:
        if check.failed:
            print(
                f"{check.input_name}.{check.column_name}: {check.check_name} ({check.n})"
            )
    print(result.status.name)
    return result.status


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the prepared dataset from both raw inputs."""
    multiline = not args.single_line
    dataset.run_etl(
        spark, args.records, args.responses, args.output, args.key, multiline
    )


def _run_exploration(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the exploratory analysis report for a dataset."""
    report_df = exploration.exploration_report(read_input(spark, args.dataset))
    export_csv(report_df.orderBy(*report_df.columns), f"{args.output}/exploration")


def _run_kpi_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the dashboard's six KPI tables."""
    kpis.export_kpis(read_input(spark, args.dataset), args.output)


def _run_preprocessing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the feature preprocessor for a dataset."""
    path = f"{args.output}/{features.PREPROCESSOR_FILE}"
    features.run_preprocessing(read_input(spark, args.dataset), path)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate, refit, save and register one model."""
    trainers = training.served_trainers(**_get_forest_params(args))
    training.run_training(
        read_input(spark, args.dataset), args.model, _folders(args), trainers
    )


def _run_baseline_training(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare logistic regression and random forest on a holdout set, and save the best model."""
    trainers = training.baseline_trainers(**_get_forest_params(args))
    training.run_baselines(read_input(spark, args.dataset), _folders(args), trainers)


def _run_network_training(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, save and register the neural network."""
    training.run_network(read_input(spark, args.dataset), _folders(args))


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on data as of each cutoff, and evaluate against the next quarter's exits."""
    paths = {"hr_records": args.records, "survey_responses": args.responses}
    paths["employee_exits"] = args.exits
    feeds = [
        dataset.read_feed(spark, path, TABLES[name], KEY)
        for name, path in paths.items()
    ]
    exits.run_backtest(*feeds, args.cutoffs, args.output)


def _run_leaderboard_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the model leaderboard from all metric files under the output directory."""
    leaderboard_df = registry.leaderboard(scan_metric_files(spark, args.output))
    export_csv(
        leaderboard_df.orderBy("workspace", "model_rank"), f"{args.output}/leaderboard"
    )


def _run_scoring(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score all employees with a saved model, and overwrite its predictions and metrics."""
    employees_df = read_input(spark, args.dataset)
    store = open_store(spark, args.target)
    serving.run_scoring(
        employees_df, args.model_path, args.model_name, args.registry, store
    )


def _run_employee_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the dashboard's employee table."""
    serving.reload_employees(
        read_input(spark, args.dataset), open_store(spark, args.target)
    )


def _run_effects_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a saved model's feature effects, and overwrite the dashboard's effects table."""
    paths = {args.model_name: args.model_path}
    serving.run_effects(spark, paths, args.output, open_store(spark, args.target))


def _run_weekly_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the full batch pipeline, from raw inputs to published predictions."""
    paths = args.records, args.responses, args.output
    trainers = training.served_trainers(**_get_forest_params(args))
    weekly.WeeklyRun(spark, *paths, args.key, trainers, not args.single_line).run()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against the source tables."""
    result_df = args.name(spark, args.data)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=60)


_OUTPUT_DIR_OPTIONS = "output models-dir metrics-dir curves-dir"
_FOREST_OPTIONS = "max-depth max-bins"
_COMMANDS = {
    "gate": (
        _run_quality_gate,
        "records responses output key max-null-frac strict-labels single-line",
    ),
    "etl": (_run_etl, "records responses output key single-line"),
    "explore": (_run_exploration, "dataset output"),
    "kpis": (_run_kpi_export, "dataset output"),
    "preprocess": (_run_preprocessing, "dataset output"),
    "train": (_train, f"dataset model {_OUTPUT_DIR_OPTIONS} {_FOREST_OPTIONS}"),
    "baselines": (
        _run_baseline_training,
        f"dataset {_OUTPUT_DIR_OPTIONS} {_FOREST_OPTIONS}",
    ),
    "network": (_run_network_training, f"dataset {_OUTPUT_DIR_OPTIONS}"),
    "backtest": (_run_backtest, "records responses exits cutoffs output"),
    "leaderboard": (_run_leaderboard_export, "output"),
    "score": (_run_scoring, "dataset model-path model-name registry target"),
    "employees": (_run_employee_reload, "dataset target"),
    "effects": (_run_effects_export, "model-path model-name output target"),
    "weekly": (
        _run_weekly_batch,
        f"records responses output key single-line {_FOREST_OPTIONS}",
    ),
    "query": (_run_query, "name data save-to"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staycast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return int(args.run(build_session(master=args.master), args) or 0)
    except StaycastError as error:
        print(f"staycast: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception exits with 1, which a scheduler would read as a failed quality gate.
        traceback.print_exc()
    return int(gate.Status.ERROR)
