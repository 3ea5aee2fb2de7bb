"""Batch scoring with newly trained models and models loaded from the model tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.domain import KEY, LABEL, MODEL
from staycast.errors import InputError
from staycast.functions.scores import DEFAULT_THRESHOLD, predict
from staycast.ml.models import LINEAR, LinearModel, load_model, save_model
from staycast.ml.preprocessor import (
    INDICATOR,
    MAX_FEATURES,
    NUMERIC,
    Feature,
    Preprocessor,
)
from staycast.ml.task import lay_out
from staycast.ml.trainers import fit_logistic
from staycast.operators import evaluation
from staycast.operators.bounded import collect_bounded
from staycast.plans.dataset import (
    filter_non_null_keys,
    filter_labelled,
    read_dataset,
    materialize_dataset,
)
from staycast.plans.deliveries import (
    DELIVERY,
    filter_passing_deliveries,
    build_delivery_dataset,
)
from staycast.plans.features import ATTRITION
from staycast.scratch import new_folder
from staycast.sources.tables import read_table


def model_from_terms(terms: DataFrame, model_name: str) -> LinearModel:
    """Build a linear model without an intercept from its rows in the terms table."""
    model_terms = terms.where(F.col(MODEL) == model_name)
    rows = collect_bounded(model_terms, MAX_FEATURES, f"terms of {model_name}")
    rows.sort(key=lambda term: term.term_id)
    features = [
        Feature(
            term.input_column,
            NUMERIC if term.category is None else INDICATOR,
            term.category,
            term.divisor,
            term.fill_value,
        )
        for term in rows
    ]
    return LinearModel(
        Preprocessor(tuple(features)), tuple(term.weight for term in rows)
    )


def load_linear_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[LinearModel, float]:
    """Load a linear model and its threshold (or the default) from the model tables."""
    metadata = (
        read_table(spark, data_dir, "saved_models")
        .where(F.col(MODEL) == model_name)
        .first()
    )
    if metadata is None or metadata.kind != LINEAR:
        raise InputError(f"there is no saved linear model {model_name!r}")
    model = model_from_terms(read_table(spark, data_dir, "model_terms"), model_name)
    threshold = DEFAULT_THRESHOLD if metadata.threshold is None else metadata.threshold
    return replace(model, intercept=metadata.intercept), threshold


def fit_on_all_labelled(dataset: DataFrame) -> LinearModel:
    """Fit a class-balanced logistic regression model on all labelled employees."""
    return fit_logistic(lay_out(filter_labelled(dataset), ATTRITION), ATTRITION)


def _best_training_threshold(model: LinearModel, dataset: DataFrame) -> float:
    scored = model.score(filter_labelled(dataset)).withColumns(
        {MODEL: F.lit(model.kind), "label": F.col(LABEL)}
    )
    metrics = evaluation.summarize(
        evaluation.sweep_thresholds(scored, [MODEL]), [MODEL]
    )
    return metrics.select("best.threshold").first().threshold


def logreg_save_reload_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the logistic model with and without a tuned threshold, reload both and score."""
    model_dir = output_dir or new_folder(spark, "models")
    dataset = materialize_dataset(spark, data_dir)
    model = fit_on_all_labelled(dataset)
    save_model(spark, model, f"{model_dir}/bare")
    save_model(
        spark, model, f"{model_dir}/tuned", _best_training_threshold(model, dataset)
    )

    tuned, tuned_threshold = load_model(spark, f"{model_dir}/tuned")
    untuned, default_threshold = load_model(spark, f"{model_dir}/bare")
    return untuned.score(
        tuned.score(filter_non_null_keys(dataset), "proba"), "proba_bare"
    ).select(
        KEY,
        LABEL,
        "proba",
        F.lit(tuned_threshold).alias("threshold"),
        predict(F.col("proba"), tuned_threshold).alias("pred"),
        predict(F.col("proba_bare"), default_threshold).alias("pred_bare"),
    )


def score_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the central workforce and score employees from deliveries that pass validation.

    ``unseen_levels`` counts each employee's categorical values that were not seen in training
    and are therefore ignored by the model.
    """
    model = fit_on_all_labelled(read_dataset(spark, data_dir))
    deliveries = read_table(spark, data_dir, "file_deliveries")
    valid_deliveries = filter_passing_deliveries(
        deliveries, new_folder(spark, "deliveries")
    )
    return model.score(build_delivery_dataset(valid_deliveries), "proba").select(
        DELIVERY,
        KEY,
        model.preprocessor.unseen_levels().alias("unseen_levels"),
        "proba",
        predict(F.col("proba")).alias("pred"),
    )
