"""Exploratory analysis of the dataset: size, class balance, nulls, distributions, correlations."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.concurrency import run_together
from staycast.domain import KEY, LABEL
from staycast.operators import distribution, profile, sketches
from staycast.operators.bounded import broadcast_if_small
from staycast.operators.cleaning import get_numeric_columns, get_existing_columns
from staycast.operators.keyed import join_null_safe, top_k_rows
from staycast.operators.rates import stack, label_distribution
from staycast.plans.dataset import build_dataset, read_dataset, read_workforce
from staycast.plans.kpis import attrition_by, top_roles_by_attrition
from staycast.scratch import checkpoint, new_folder
from staycast.sources.exports import store_parquet
from staycast.sources.schemas import DATASET
from staycast.sources.tables import read_table

CORRELATED_COLUMNS = (
    LABEL,
    "monthly_income",
    "total_working_years",
    "years_at_company",
    "years_in_current_role",
    "job_satisfaction",
    "work_life_balance",
    "survey_engagement",
    "survey_satisfaction",
)
INCOME_COLUMNS = ("monthly_income", "income_yearly")


def emptiest_columns(dataset: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` columns with the most nulls, breaking ties by column order."""
    top = top_k_rows(
        profile.null_profile(dataset), [F.desc("nulls"), "column_index"], k, "null_rank"
    )
    return top.select("column_name", "null_rank", "nulls", "frac")


def attrition_correlations(dataset: DataFrame) -> DataFrame:
    """Compute correlations among the available label, income, tenure and satisfaction columns."""
    return profile.correlations(
        dataset, get_existing_columns(dataset, CORRELATED_COLUMNS)
    )


def income_boxes(employees: DataFrame) -> DataFrame:
    """Compute box plot statistics for monthly and yearly income by attrition label."""
    incomes = {
        name: F.col(name).cast("double")
        for name in get_existing_columns(employees, INCOME_COLUMNS)
    }
    unpivoted = stack(employees.dropna(subset=[LABEL]), incomes, "column_name", "value")
    return distribution.compute_box_plot_stats(unpivoted, ["column_name", LABEL])


def _unpivot_section(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report section to long format, treating every non-key column as a measure."""
    measures = [column for column in df.columns if column not in keys]
    item, detail, *_ = [*map(F.col, keys), F.lit(None)]
    return df.select(
        F.lit(name).alias("section"),
        item.cast("string").alias("item"),
        detail.cast("string").alias("detail"),
        *[F.col(measure).cast("double") for measure in measures],
    ).unpivot(["section", "item", "detail"], measures, "measure", "figure")


def exploration_report(dataset: DataFrame) -> DataFrame:
    """Build the exploration report in long format. Each section scans only the columns it needs."""
    summary, box_stats = run_together(
        dataset.sparkSession,
        [partial(profile.describe_numeric, dataset), partial(income_boxes, dataset)],
    )
    roles = top_roles_by_attrition(dataset).drop("role_rank")
    correlations = attrition_correlations(dataset).drop("n_pairs")
    overtime = attrition_by(dataset, ["over_time"]).drop("attrition_positive")
    sections = [
        _unpivot_section("class_balance", label_distribution(dataset, LABEL), [LABEL]),
        _unpivot_section(
            "top_null_columns",
            emptiest_columns(dataset).drop("null_rank"),
            ["column_name"],
        ),
        _unpivot_section("numeric_summary", summary, ["column_name"]),
        _unpivot_section("correlation_matrix", correlations, ["column_a", "column_b"]),
        _unpivot_section("income_box_stats", box_stats, ["column_name", LABEL]),
        _unpivot_section("top_job_roles", roles, ["job_role"]),
        _unpivot_section("over_time", overtime, ["over_time"]),
    ]
    return reduce(DataFrame.unionByName, sections)


def explore_dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dataset as Parquet and build the exploration report from it."""
    dataset = store_parquet(read_dataset(spark, data_dir), new_folder(spark, "dataset"))
    return exploration_report(dataset)


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows by employee number, with the dataset's total row count.

    The dataset has one row per HR key, so the distinct keys are enough to count the rows and
    select which ones to build.
    """
    records = read_table(spark, data_dir, "hr_records")
    responses = read_table(spark, data_dir, "survey_responses")
    preview_keys = broadcast_if_small(
        profile.preview(records.select(KEY).distinct(), KEY)
    )
    preview = build_dataset(
        join_null_safe(records, preview_keys, [KEY]),
        responses.join(preview_keys, KEY, "semi"),
    )
    return preview.select(*DATASET.names, "total_rows")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of stayers, leavers and unlabelled employees."""
    return label_distribution(read_workforce(spark, data_dir), LABEL)


def dataset_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count and fraction, showing what training has to impute."""
    return profile.null_profile(read_dataset(spark, data_dir))


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns with the most nulls. Blank strings do not count as null."""
    return emptiest_columns(read_dataset(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profile.describe_numeric(read_dataset(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among attrition, income, tenure and satisfaction."""
    return attrition_correlations(read_dataset(spark, data_dir))


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income box plot statistics for stayers and leavers."""
    return income_boxes(read_workforce(spark, data_dir))


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose monthly income is outside the IQR fences for their class."""
    incomes = read_workforce(spark, data_dir).select(
        KEY, LABEL, F.col("monthly_income").alias("value")
    )
    outliers = distribution.find_outliers(
        checkpoint(incomes.dropna(subset=[LABEL, "value"])), [LABEL]
    )
    return outliers.withColumnRenamed("value", "monthly_income")


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of each numeric column by department, with at most 0.1% rank error."""
    dataset = read_dataset(spark, data_dir).drop(KEY)
    return sketches.approx_quartiles(
        dataset, ["department"], get_numeric_columns(dataset)
    )
