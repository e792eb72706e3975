"""End-to-end jobs for town feature ranking and feature ablation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.plans.models import fitting
from sproutline.plans.models.features import NEED_GAP
from sproutline.plans.supply.capacity import DEFAULT_SEED
from sproutline.session import run_concurrently
from sproutline.sources.outputs import Outputs
from sproutline.sources.tables import Tables, create_small_df

SUPPLY_EXPORT = "supply_features"
SUMMARY_EXPORT = "model_summary"
SUMMARY_SCHEMA = """
    response string, seed bigint, r_squared double, c double, feature_count int, accuracy double"""

ABLATION_EXPORT = "feature_ablation"
ABLATION_TERMS = ("income", "heat - ", "cars - ", "adults at home - ")
ABLATION_SCHEMA = """
    left_out string, features array<string>, coefficients array<double>, r_squared double,
    c double, weights array<double>, intercept double, accuracy double"""


def predictive_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Rank the town features that explain care supply and those that predict a shortage.

    ``response`` is the gap that defines a shortage: ``need_gap`` or ``eligibility_gap``. Both
    rankings are exported, along with a summary of the regression fit and the selected classifier.
    Features whose name contains one of the ``dropped`` terms are excluded from both models.
    """
    outputs = Outputs(spark, out_dir)
    dataset = fitting.build_model_inputs(
        Tables(spark, data_dir), seed, response
    ).without(dropped)
    lasso_df, selection = run_concurrently(
        spark,
        lambda: fitting.lasso(dataset),
        lambda: fitting.select_classifier(dataset),
    )
    model = selection.chosen
    top_feature = lasso_df.first()
    importance_df = fitting.compute_permutation_importance(dataset, model, seed)
    classifier_summary = (
        (model.c, len(model.features), model.accuracy) if model else (None, None, None)
    )
    summary_rows = [
        (
            response,
            seed,
            top_feature.r_squared if top_feature else None,
            *classifier_summary,
        )
    ]
    exports = {
        SUPPLY_EXPORT: lasso_df,
        f"{response}_features": importance_df,
        SUMMARY_EXPORT: create_small_df(spark, summary_rows, SUMMARY_SCHEMA),
    }
    for name, df in exports.items():
        outputs.csv(name, df)

    supply_report_df = lasso_df.selectExpr(
        "'supply' AS report", "feature", "position", "coefficient AS score"
    )
    shortage_report_df = importance_df.selectExpr(f"'{response}' AS report", "*")
    return supply_report_df.unionByName(
        shortage_report_df.withColumnRenamed("accuracy_change", "score"),
        allowMissingColumns=True,
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    left_out: Sequence[str] = ABLATION_TERMS,
    seed: int = DEFAULT_SEED,
    response: str = NEED_GAP,
) -> DataFrame:
    """Refit both models without each feature group to measure its contribution.

    A group is the features whose name contains one of the ``left_out`` terms. Losses are relative
    to the baseline row, which has a null term and uses all features. All runs share the same towns,
    train/test split and passes over the data. The export lists each run's features and weights.
    """
    dataset = fitting.build_model_inputs(Tables(spark, data_dir), seed, response)
    subsets_by_term = {
        term: tuple(
            index
            for index, name in enumerate(dataset.names)
            if term is None or term not in name
        )
        for term in (None, *left_out)
    }
    subsets = [subset for subset in subsets_by_term.values() if subset]
    regressions, classifiers = run_concurrently(
        spark,
        lambda: fitting.fit_subset_regressions(dataset, subsets),
        lambda: fitting.fit_subset_classifiers(dataset, subsets),
    )

    def build_result_row(term: str | None, subset: fitting.FeatureSubset) -> tuple:
        model = classifiers.get(subset)
        classifier_fields = (
            (model.c, model.weights, model.intercept, model.accuracy)
            if model
            else (None,) * 4
        )
        names = [dataset.names[index] for index in subset]
        return term, names, *regressions.get(subset, (None, None)), *classifier_fields

    results_df = create_small_df(
        spark,
        map(build_result_row, subsets_by_term, subsets_by_term.values()),
        ABLATION_SCHEMA,
    )
    explode_expr = "inline(arrays_zip(features, coefficients, weights)) AS (feature, coefficient, weight)"
    export_df = results_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("coefficients", "weights")}
    )
    Outputs(spark, out_dir).csv(
        ABLATION_EXPORT, export_df.selectExpr("left_out", explode_expr)
    )

    def compute_metric_drop(metric: str) -> Column:
        baseline = results_df.filter("left_out IS NULL").select(metric).scalar()
        return (baseline - F.col(metric)).alias(f"{metric}_loss")

    return results_df.select(
        "left_out",
        F.size("features").alias("feature_count"),
        *("coefficients", "r_squared", compute_metric_drop("r_squared")),
        *("c", "weights", "intercept", "accuracy", compute_metric_drop("accuracy")),
    )
