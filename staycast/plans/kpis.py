"""Dashboard KPI tables for observed attrition by segment."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.concurrency import run_together
from staycast.domain import ANSWER_PREFIX, LABEL, SURVEY_QUESTIONS
from staycast.functions.scalars import bucketize, ratio_or_zero
from staycast.operators.keyed import top_k_rows
from staycast.operators.rates import rate_cube, rates_by, stack
from staycast.plans.dataset import read_dataset, read_workforce
from staycast.scratch import checkpoint, new_folder
from staycast.sources.exports import export_csv

# Dashboard bands as (exclusive upper bounds, labels). Nulls fall into the highest band.
INCOME_BANDS = (40_000, 60_000, 80_000, 100_000), (
    "<40k",
    "40–60k",
    "60–80k",
    "80–100k",
    ">=100k",
)
TENURE_BANDS = (2, 5, 10), ("0–2", "2–5", "5–10", ">=10")

# Map each KPI breakdown table to its grouping column.
CATEGORY_TABLES = {
    "jobrole": "job_role",
    "department": "department",
    "overtime": "over_time",
}
BAND_TABLES = {
    "income_band": ("income_yearly", INCOME_BANDS),
    "tenure_band": ("years_at_company", TENURE_BANDS),
}
SLICERS = ("department", "job_role", "over_time")

_MEASURE_NAMES = {"positives": "attrition_positive", "rate": "attrition_rate"}


def attrition_by(employees: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Compute headcount, leaver count and attrition rate (over labelled rows) per segment."""
    return rates_by(employees, segments, LABEL).withColumnsRenamed(_MEASURE_NAMES)


def top_roles_by_attrition(employees: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` job roles with the highest attrition rate, regardless of headcount."""
    order = [F.desc_nulls_last("attrition_rate"), F.asc_nulls_last("job_role")]
    top = top_k_rows(attrition_by(employees, ["job_role"]), order, k, "role_rank")
    return top.select("job_role", "role_rank", "n", "attrition_rate")


def _segment_kpis(employees: DataFrame) -> DataFrame:
    segments = {table: F.col(column) for table, column in CATEGORY_TABLES.items()}
    segments |= {
        name: bucketize(F.col(column), *bands)
        for name, (column, bands) in BAND_TABLES.items()
    }
    group_keys = ["kpi_table", "segment"]
    return attrition_by(stack(employees, segments, *group_keys), group_keys)


def _overview_kpis(segment_kpis: DataFrame) -> DataFrame:
    """Roll up one breakdown into overall totals.

    Unlike the segment rates, the overall rate includes unlabelled employees in its denominator.
    """
    n_employees = F.zeroifnull(F.sum("n"))
    n_leavers = F.zeroifnull(F.sum("attrition_positive"))
    return segment_kpis.where(F.col("kpi_table") == "tenure_band").agg(
        F.lit("overview").alias("kpi_table"),
        F.lit("all").alias("segment"),
        n_employees.alias("n"),
        n_leavers.alias("attrition_positive"),
        ratio_or_zero(n_leavers, n_employees).alias("attrition_rate"),
    )


def export_kpis(employees: DataFrame, output_dir: str) -> DataFrame:
    """Compute the six KPI tables in one pass, export each as CSV and return their union."""
    segment_kpis = checkpoint(_segment_kpis(employees))
    overview = _overview_kpis(segment_kpis)

    totals = overview.select(
        F.col("n").alias("rows"), "attrition_positive", "attrition_rate"
    )
    exports = [partial(export_csv, totals, f"{output_dir}/kpi_overview")]
    for table in (*CATEGORY_TABLES, *BAND_TABLES):
        breakdown = segment_kpis.where(F.col("kpi_table") == table)
        breakdown = breakdown.select("segment", "n", "attrition_rate")
        order = (
            ["segment"]
            if table in BAND_TABLES
            else [F.desc("attrition_rate"), "segment"]
        )
        export_dir = f"{output_dir}/attrition_by_{table}"
        exports.append(partial(export_csv, breakdown.orderBy(*order), export_dir))
    run_together(employees.sparkSession, exports)
    return overview.unionByName(segment_kpis)


def dashboard_kpi_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the overview and attrition by role, department, overtime, income and tenure."""
    return export_kpis(
        read_workforce(spark, data_dir), output_dir or new_folder(spark, "kpis")
    )


def top_job_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten job roles with the highest attrition rate."""
    return top_roles_by_attrition(read_workforce(spark, data_dir))


def attrition_by_survey_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition by survey question and answer. Null answers form their own group."""
    answers = {
        question: F.col(ANSWER_PREFIX + question) for question in SURVEY_QUESTIONS
    }
    unpivoted = stack(read_dataset(spark, data_dir), answers, "question", "answer")
    return attrition_by(unpivoted, ["question", "answer"]).drop("attrition_positive")


def attrition_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition for every combination of the department, role and overtime filters."""
    cube = rate_cube(read_workforce(spark, data_dir), SLICERS, LABEL)
    return cube.withColumnsRenamed(_MEASURE_NAMES)
