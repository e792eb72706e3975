"""Fit the Lasso regression for care supply and the shortage classifier."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.operators.evaluation import permutation_importance
from sproutline.operators.lasso import LassoResult, fit_lasso, fit_lasso_subsets
from sproutline.operators.svm import Classifier, SvmTrainer
from sproutline.operators.wide_tables import VariableTable
from sproutline.plans.models.features import (
    standardise,
    build_town_features,
    with_labels,
    with_stratified_split,
)
from sproutline.sources.tables import Tables, create_small_df

LASSO_PENALTY = 0.001
# Search grid for the SVM's C parameter, and the number of permutations per feature.
C_VALUES = (
    0.0001,
    0.001,
    0.005,
    0.01,
    0.05,
    0.1,
    0.5,
    1.0,
    2.0,
    3.0,
    5.0,
    10.0,
    25.0,
    50.0,
    100.0,
)
NUM_PERMUTATIONS = 250

# A subset of features, identified by index.
FeatureSubset = tuple[int, ...]

LASSO_SCHEMA = "feature string, coefficient double, position int, r_squared double"
IMPORTANCE_SCHEMA = """
    feature string, position int,
    accuracy_change double, precision_change double, recall_change double"""


def get_imputed_zscores(tables: Tables) -> VariableTable:
    """Return each town's z-scores, imputing nulls and NaNs with the mean (zero)."""
    zscores = standardise(build_town_features(tables))
    imputed_df = zscores.rows.withColumn(
        "values", F.expr("transform(values, z -> coalesce(nanvl(z, 0D), 0D))")
    )
    return VariableTable(imputed_df, zscores.names)


def build_model_inputs(tables: Tables, seed: int, response: str) -> VariableTable:
    """Return the imputed z-scores with each town's ``is_short`` label and ``in_test`` flag."""
    zscores = get_imputed_zscores(tables)
    return VariableTable(
        with_stratified_split(with_labels(zscores.rows, response), seed), zscores.names
    )


def _build_supply_training_data(dataset: VariableTable) -> DataFrame | None:
    """Add standardised supply as ``label``; return None without features or finite, nonzero variance."""
    mean, stddev, has_variance = dataset.rows.selectExpr(
        "avg(supply)", "stddev_samp(supply)", "min(supply) < max(supply)"
    ).first()
    if not (has_variance and math.isfinite(stddev) and dataset.names):
        return None
    return dataset.rows.withColumn("label", (F.col("supply") - mean) / stddev)


def lasso(dataset: VariableTable, penalty: float = LASSO_PENALTY) -> DataFrame:
    """Fit a Lasso on standardised supply and rank the selected features by coefficient magnitude."""
    spark = dataset.rows.sparkSession
    training_df = _build_supply_training_data(dataset)
    if training_df is None:
        return create_small_df(spark, [], LASSO_SCHEMA)
    coefficients, r_squared = fit_lasso(training_df, len(dataset.names), penalty)
    selected_features = [
        (name, weight) for name, weight in zip(dataset.names, coefficients) if weight
    ]
    selected_features.sort(key=lambda pair: (-abs(pair[1]), pair[0]))
    ranked_rows = [
        (*pair, rank, r_squared) for rank, pair in enumerate(selected_features, 1)
    ]
    return create_small_df(spark, ranked_rows, LASSO_SCHEMA)


def most_accurate(models: Iterable[Classifier]) -> Classifier | None:
    """Return the model with the highest test accuracy, choosing the first on ties."""
    return max(models, key=lambda model: model.accuracy, default=None)


@dataclass(frozen=True)
class ModelSelection:
    """Grid search ``trials`` and the recursive feature elimination ``path`` for the best C."""

    trials: list[Classifier] = field(default_factory=list)
    path: list[Classifier] = field(default_factory=list)

    @property
    def chosen(self) -> Classifier | None:
        """The most accurate model on the elimination path, preferring fewer features on ties."""
        return most_accurate(reversed(self.path))


def _build_trainer(dataset: VariableTable) -> SvmTrainer | None:
    """Return an SVM trainer, or None if the training set lacks a class or the test set is empty."""
    split_label_pairs = {
        tuple(row)
        for row in dataset.rows.select("in_test", "is_short").distinct().collect()
    }
    if not split_label_pairs > {(False, False), (False, True)}:
        return None
    return SvmTrainer(
        dataset.rows.withColumnRenamed("is_short", "label"), len(dataset.names)
    )


def select_classifier(
    dataset: VariableTable, c_values: Sequence[float] = C_VALUES, eliminate: bool = True
) -> ModelSelection:
    """Tune C by grid search, then optionally run recursive feature elimination."""
    if (trainer := _build_trainer(dataset)) is None:
        return ModelSelection()
    with trainer:
        trials = trainer.search(sorted(c_values))
        return ModelSelection(
            trials, trainer.eliminate(most_accurate(trials).c) if eliminate else []
        )


def fit_subset_regressions(
    dataset: VariableTable, subsets: Sequence[FeatureSubset]
) -> dict[FeatureSubset, LassoResult]:
    """Return a supply Lasso for each feature subset, or an empty dict if none can be fitted."""
    if (training_df := _build_supply_training_data(dataset)) is None:
        return {}
    return dict(zip(subsets, fit_lasso_subsets(training_df, subsets, LASSO_PENALTY)))


def fit_subset_classifiers(
    dataset: VariableTable, subsets: Sequence[FeatureSubset]
) -> dict[FeatureSubset, Classifier]:
    """Return the classifier with the best C per feature subset, or an empty dict if none can be fitted."""
    if (trainer := _build_trainer(dataset)) is None:
        return {}
    with trainer:
        return dict(
            zip(subsets, map(most_accurate, trainer.search_subsets(C_VALUES, subsets)))
        )


def score(dataset: VariableTable, model: Classifier | None) -> DataFrame:
    """Add the decision ``score`` and its per-feature ``terms``. Return no rows if ``model`` is None."""
    if model is None:
        return dataset.rows.limit(0).withColumn("score", F.lit(0.0))
    terms = F.zip_with(
        constant_array(model.features, "int"),
        constant_array(model.weights, "double"),
        lambda index, weight: F.col("values")[index] * weight,
    )
    decision_score = F.aggregate(
        "terms", F.lit(model.intercept), lambda acc, term: acc + term
    )
    return dataset.rows.withColumn("terms", terms).withColumn("score", decision_score)


def compute_permutation_importance(
    dataset: VariableTable, model: Classifier | None, seed: int
) -> DataFrame:
    """Rank the model's features by the drop in test accuracy when each is permuted."""
    spark = dataset.rows.sparkSession
    if model is None:
        return create_small_df(spark, [], IMPORTANCE_SCHEMA)
    test_df = (
        score(dataset, model).filter("in_test").withColumnRenamed("is_short", "label")
    )
    importances = permutation_importance(
        test_df, "geo_name", NUM_PERMUTATIONS, seed
    ).collect()
    importances.sort(key=lambda row: (-row.accuracy_change, row.feature))
    ranked_rows = [
        (dataset.names[model.features[index]], rank, *metrics)
        for rank, (index, *metrics) in enumerate(importances, 1)
    ]
    return create_small_df(spark, ranked_rows, IMPORTANCE_SCHEMA)
