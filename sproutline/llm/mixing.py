"""Mix a corpus to target weights by raking its token counts and sampling its documents.

A *profile* has one row per document: ``doc_id``, ``n_tokens``, and a column for each margin, such
as source, language and topic. Documents with the same values in all margins form a *cell*.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.llm.corpus import create_literal_df, deduplicate_by_id, seeded_uniform
from sproutline.llm.token_counts import count_tokens
from sproutline.llm.token_estimates import estimate_token_counts
from sproutline.llm.topics import Topics, learned_topics
from sproutline.sources.storage import keeps_only_its_result, materialize

# The relative weights of a margin's values, as a mapping or a ``(value, weight)`` DataFrame.
Weights = Mapping[str, float] | DataFrame
Targets = Mapping[str, Weights]

# Preserve topic shares, upweight small languages, and upweight small sources more strongly.
TEMPERING_EXPONENTS = {"topic": 1.0, "lang": 0.7, "source": 0.5}

_CELLS_PER_TASK = 200_000
# Conflicting margin targets make the scaling factors diverge; this cap keeps them finite.
_MAX_SCALING_FACTOR = 1e30


def profile_documents(
    docs: DataFrame, tokenizer_path: str | None = None, topics: Topics = Topics()
) -> DataFrame:
    """Build and materialize a profile of documents by ``source``, ``lang`` and ``topic``.

    A string ``topic`` column and an integer ``n_tokens`` column are used as is when present.
    Otherwise, topics come from ``learned_topics`` and tokens are counted with the given tokenizer,
    falling back to ``estimate_token_counts`` if there is none. In that case a null or empty text
    has no topic and no tokens, and texts are never truncated. Rows with a null id are dropped, rows
    are deduplicated by id, and other columns are ignored.
    """
    accepted_dtypes = {("topic", "string"), ("n_tokens", "int"), ("n_tokens", "bigint")}
    provided_cols = [
        name for name, dtype in docs.dtypes if (name, dtype) in accepted_dtypes
    ]
    docs = deduplicate_by_id(docs, "doc_id", "text", "source", "lang", *provided_cols)
    profile = docs.drop("text")
    texts = docs.select("doc_id", "text", "lang")
    if "topic" not in provided_cols:
        profile = profile.join(learned_topics(texts, topics), "doc_id", "left")
    if "n_tokens" not in provided_cols:
        token_counts = (
            count_tokens(texts, tokenizer_path)
            if tokenizer_path
            else estimate_token_counts(texts)
        )
        profile = profile.join(token_counts, "doc_id")
    return materialize(profile.select("doc_id", "source", "lang", "topic", "n_tokens"))


def tempered_weights(profile: DataFrame, margin: str, power: float) -> DataFrame:
    """Weight each value of a margin by ``tokens ** power``: 1 is proportional and 0 is uniform."""
    tokens = profile.groupBy(F.col(margin).cast("string").alias("value"))
    tokens = tokens.agg(F.sum("n_tokens").alias("tokens")).filter(
        "value IS NOT NULL AND tokens > 0"
    )
    return tokens.select("value", F.pow("tokens", F.lit(power)).alias("weight"))


def _to_weights_df(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights.selectExpr("string(value) AS value", "double(weight) AS weight")
    rows = [(value, float(weight)) for value, weight in weights.items()]
    return create_literal_df(spark, rows, "value string, weight double")


def _build_margin_targets(
    cells: DataFrame, targets: Targets, total: float, fraction: float
) -> DataFrame:
    """Map each ``(margin, value)`` to its ``class`` and that class's target token count, ``goal``.

    Values are wrapped in arrays to make them null-safe join keys.
    """
    values = cells.selectExpr(
        "posexplode(cell) (margin, value)", "tokens", "double(NULL) weight"
    )
    for margin, weights in enumerate(targets.values()):
        weights_df = _to_weights_df(cells.sparkSession, weights).dropna()
        values = values.unionByName(
            weights_df.withColumn("margin", F.lit(margin)), True
        )
    agg_exprs = (
        "sum(tokens) AS tokens",
        "sum(weight) AS weight",
        "min(weight) AS lowest",
    )
    values = materialize(values.groupBy("margin", "value").agg(*map(F.expr, agg_exprs)))

    agg_exprs = (
        "sum(if(weight IS NULL, tokens, 0))",
        "sum(if(tokens > 0, weight, 0))",
        "min(lowest)",
    )
    margin_stats = sorted(
        values.groupBy("margin").agg(*map(F.expr, agg_exprs)).fillna(0).collect()
    )
    if any(row[3] < 0 for row in margin_stats):
        raise ValueError("No weight may be negative.")
    unlisted_tokens, weight_sum = (
        F.get(constant_array((row[i] for row in margin_stats), "double"), "margin")
        for i in (1, 2)
    )
    share = F.coalesce(
        F.try_divide((total - unlisted_tokens) * F.col("weight"), weight_sum),
        "weight",
        unlisted_tokens,
    )
    return values.filter("tokens > 0").select(
        "margin",
        F.array("value").alias("value"),
        F.expr("xxhash64(margin, if(weight IS NULL, NULL, value))").alias("class"),
        (fraction * share).alias("goal"),
    )


def _with_probability(
    cells: DataFrame, factors: DataFrame, n_margins: int
) -> DataFrame:
    """Add each cell's ``probability``: its ``weight`` times its class factors, capped at 1."""
    for margin in range(n_margins):
        join_key = f"class_{margin}"
        cells = cells.join(
            factors.selectExpr(f"class AS {join_key}", "factor"), join_key
        )
        cells = cells.withColumn("weight", F.expr("weight * factor")).drop("factor")
    return cells.withColumn("probability", F.expr("least(weight, 1D)"))


def _update_margin_factors(
    weighted_cells: DataFrame, factors: DataFrame, margin: int, n_partitions: int
) -> DataFrame:
    """Return the factors with those of one margin rescaled to meet its targets.

    Saturated cells (probability 1) cannot contribute more tokens, so the other cells in their class
    compensate, with the step clamped to within a factor of two of the standard raking step.
    ``moved`` is the absolute change in a class's expected tokens since its previous update.
    """
    expected_tokens = weighted_cells.selectExpr(
        f"class_{margin} AS class",
        "tokens * probability AS drawn",
        "if(probability = 1, tokens, 0) AS whole",
    )
    factor_aggs = [
        F.max(name).alias(name) for name in factors.columns if name != "class"
    ]
    grouped = (
        expected_tokens.unionByName(factors, allowMissingColumns=True)
        .coalesce(n_partitions)
        .groupBy("class")
    )
    classes = grouped.agg(
        *factor_aggs, *[F.sum(name).alias(name) for name in ("drawn", "whole")]
    )
    base_step = "coalesce(try_divide(goal, drawn), 0D)"
    adjusted_step = f"if(drawn > whole, (goal - whole) / (drawn - whole), {base_step})"
    step = f"least(greatest({adjusted_step}, {base_step} / 2), {base_step} * 2)"
    updated_cols = {
        "factor": F.expr(
            f"if(drawn IS NULL, factor, least(factor * {step}, {_MAX_SCALING_FACTOR}))"
        ),
        "reached": F.coalesce("drawn", "reached"),
        "moved": F.expr("coalesce(abs(drawn - reached), moved)"),
    }
    return materialize(classes.withColumns(updated_cols).select(factors.columns))


def rake(
    cells: DataFrame,
    targets: Targets,
    fraction: float,
    tolerance: float,
    max_sweeps: int = 1_000,
) -> DataFrame:
    """Compute ``(cell, probability)`` from ``(cell, tokens)`` by iterative proportional fitting.

    ``cell`` is an array with one value per margin. The cells stay fixed and the per-class scaling
    factors are kept in a separate table, so a margin may have any cardinality. Each step joins the
    factors to the cells, aggregates by one margin and rescales its factors. Fitting converges when
    a sweep over the margins changes each by at most ``tolerance`` of the total tokens. Raises
    RuntimeError if it does not converge within ``max_sweeps``.
    """
    cells = materialize(cells.filter("tokens > 0"))
    n_margins = len(targets)
    n_cells, total = cells.selectExpr("count(*)", "coalesce(sum(tokens), 0)").first()
    n_partitions = math.ceil((n_cells + 1) / _CELLS_PER_TASK)
    classes = materialize(
        _build_margin_targets(cells, targets, total, fraction).coalesce(n_partitions)
    )
    for margin in range(n_margins):
        margin_classes = classes.filter(F.col("margin") == margin).selectExpr(
            "value", f"class class_{margin}"
        )
        cells = cells.withColumn("value", F.array(F.col("cell")[margin])).join(
            margin_classes, "value"
        )
    cells = (
        cells.drop("value")
        .withColumn("weight", F.lit(float(fraction)))
        .coalesce(n_partitions)
    )
    cells = materialize(cells).coalesce(n_partitions)
    factors = (
        classes.coalesce(n_partitions).select("margin", "class", "goal").distinct()
    )
    factors = materialize(
        factors.selectExpr("*", "1D AS factor", "0D AS reached", "0D AS moved")
    )

    for _ in range(max_sweeps):
        for margin in range(n_margins):
            factors = _update_margin_factors(
                _with_probability(cells, factors, n_margins),
                factors,
                margin,
                n_partitions,
            )
        deltas = factors.coalesce(n_partitions).groupBy("margin").sum("moved").collect()
        if all(delta <= tolerance * total for _, delta in deltas):
            return _with_probability(cells, factors, n_margins).select(
                "cell", "probability"
            )
    raise RuntimeError(f"The weights did not settle in {max_sweeps} sweeps.")


@keeps_only_its_result
def mix(
    profile: DataFrame,
    targets: Targets,
    fraction: float,
    seed: int = 0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Sample a ``fraction`` of the tokens so that every margin meets its ``targets`` in expectation.

    Returns the profile with each document's ``probability`` and a ``sampled`` flag. Weights are
    normalised over the listed values that have tokens. Null and unlisted values form one class that
    keeps its share. Sampling is without replacement, so a class with too few tokens is included in
    full. If the targets conflict, the last margin takes precedence. Use ``build_mix_report`` to see
    any resulting gap.

    Documents with a null or zero token count are never sampled. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored. Each document's random draw depends
    only on its id and ``seed``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be in (0, 1].")
    profile = deduplicate_by_id(profile, "doc_id", *targets, "n_tokens")
    cell_key = F.array(*[F.col(margin).cast("string") for margin in targets]).cast(
        "array<string>"
    )
    keyed_profile = profile.withColumn("cell", F.when(F.col("n_tokens") > 0, cell_key))
    cells = (
        keyed_profile.dropna(subset="cell")
        .groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    return (
        keyed_profile.join(rake(cells, targets, fraction, tolerance), "cell", "left")
        .select(
            *profile.columns, F.coalesce("probability", F.lit(0.0)).alias("probability")
        )
        .withColumn("sampled", seeded_uniform("doc_id", seed) < F.col("probability"))
    )


@keeps_only_its_result
def tempered_mix(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    powers: Mapping[str, float] = TEMPERING_EXPONENTS,
    fraction: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Profile the documents and ``mix`` them, using their ``tempered_weights`` as targets.

    A null source, language or topic keeps its share of the tokens. Documents with no tokens are
    never sampled, and empty input gives an empty result.
    """
    profile = profile_documents(docs, tokenizer_path)
    targets = {
        margin: tempered_weights(profile, margin, power)
        for margin, power in powers.items()
    }
    return mix(profile, targets, fraction, seed)


def build_mix_report(mixed_df: DataFrame, margin: str) -> DataFrame:
    """Report the available, expected and sampled token counts for each value of a margin."""
    return mixed_df.groupBy(margin).agg(
        F.sum("n_tokens").alias("available"),
        F.expr("sum(n_tokens * probability)").alias("expected"),
        F.expr("sum(if(sampled, n_tokens, 0))").alias("sampled"),
    )
