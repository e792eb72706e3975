"""Standalone reports for each step of the modelling pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.evaluation import confusion_matrix
from sproutline.plans.models import features, fitting
from sproutline.plans.models.features import NEED_GAP
from sproutline.plans.models.fitting import build_model_inputs, select_classifier
from sproutline.plans.supply.capacity import DEFAULT_SEED
from sproutline.sources.tables import Tables, create_small_df

FITTED_MODEL_SCHEMA = (
    "weights array<double>, intercept double, accuracy double, is_best boolean"
)


def town_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demographic fields into features, dropping those that cause target leakage."""
    return features.build_town_features(Tables(spark, data_dir)).long(
        ["geo_name"], "feature", "value"
    )


def feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features and impute missing values with the mean."""
    zscores = features.standardise(
        features.build_town_features(Tables(spark, data_dir))
    )
    return zscores.long(["geo_name"], "feature", "z").selectExpr(
        "geo_name", "feature", "coalesce(z, 0D) AS z", "z IS NULL AS was_missing"
    )


def gap_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Label towns by care shortage and hold out 30% of each class for testing."""
    labelled_df = features.with_labels(
        features.get_town_responses(Tables(spark, data_dir)), response
    )
    return features.with_stratified_split(
        labelled_df.select("geo_name", "is_short"), seed
    )


def supply_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the town features that explain care supply using Lasso regression."""
    return fitting.lasso(fitting.get_imputed_zscores(Tables(spark, data_dir)))


def svm_search(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Run a grid search over C for a linear SVM that predicts care shortages."""
    dataset = build_model_inputs(Tables(spark, data_dir), seed, response)
    trials = select_classifier(dataset, eliminate=False).trials
    best_model = fitting.most_accurate(trials)
    rows = [
        (
            trial,
            model.c,
            model.weights,
            model.intercept,
            model.accuracy,
            model is best_model,
        )
        for trial, model in enumerate(trials, 1)
    ]
    return create_small_df(spark, rows, f"trial int, c double, {FITTED_MODEL_SCHEMA}")


def feature_elimination(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Run recursive feature elimination to find the smallest feature set with the best accuracy."""
    dataset = build_model_inputs(Tables(spark, data_dir), seed, response)
    selection = select_classifier(dataset)
    rows = [
        (
            len(model.features),
            dataset.names[model.weakest],
            model.weights,
            model.intercept,
            model.accuracy,
            model is selection.chosen,
        )
        for model in selection.path
    ]
    return create_small_df(
        spark, rows, f"feature_count int, dropped_feature string, {FITTED_MODEL_SCHEMA}"
    )


def gap_predictions(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Score every town with the selected shortage classifier."""
    dataset = build_model_inputs(Tables(spark, data_dir), seed, response)
    return fitting.score(dataset, select_classifier(dataset).chosen).selectExpr(
        "geo_name", "is_short", "in_test", "score", "score > 0 AS predicted_short"
    )


def classifier_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Report the selected classifier's accuracy, precision and recall on the training and test sets."""
    predictions_df = gap_predictions(spark, data_dir, seed, response)
    return confusion_matrix(
        predictions_df, F.col("predicted_short"), F.col("is_short"), "in_test"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Rank the selected classifier's features by permutation importance."""
    dataset = build_model_inputs(Tables(spark, data_dir), seed, response)
    return fitting.compute_permutation_importance(
        dataset, select_classifier(dataset).chosen, seed
    )
