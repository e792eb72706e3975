"""Classification metrics and permutation feature importance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array, seeded_hash
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.numbering import add_row_numbers

METRICS = {
    "accuracy": (
        "true_positives + true_negatives",
        "true_positives + false_positives + false_negatives + true_negatives",
    ),
    "precision": ("true_positives", "true_positives + false_positives"),
    "recall": ("true_positives", "true_positives + false_negatives"),
}
_CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
# Each swap-or-not step halves the probability that a row has not moved yet.
_EXTRA_STEPS = 12


def _with_metrics(counts_df: DataFrame) -> DataFrame:
    ratios = [
        f"coalesce(try_divide({a}, {b}), 0D) AS {name}"
        for name, (a, b) in METRICS.items()
    ]
    return counts_df.selectExpr("*", *ratios)


def confusion_matrix(
    df: DataFrame, predicted: Column, actual: Column, *group_by: str
) -> DataFrame:
    """Compute confusion counts and metrics per group. A metric with a zero denominator is 0."""
    counts_df = df.groupBy(*group_by).agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
    )
    return _with_metrics(counts_df)


def generate_permutations(
    df: DataFrame, num_rows: int, num_repeats: int, seed: int
) -> DataFrame:
    """Replicate each row per ``shuffle``, adding the ``donor`` index it takes its value from.

    The shuffles are independent permutations of the ``place`` indices 0 to ``num_rows - 1``. Each
    row computes its own donor with the swap-or-not shuffle (Hoang et al. 2012), avoiding a sort.
    """

    def swap_or_not(index: Column, step: Column) -> Column:
        partner = F.pmod(
            seeded_hash(seed, "shuffle", step) % num_rows - index, F.lit(num_rows)
        )
        should_swap = seeded_hash(seed, "shuffle", step, F.greatest(index, partner)) < 0
        return F.when(should_swap, partner).otherwise(index)

    steps = F.sequence(F.lit(1), F.lit(_EXTRA_STEPS + num_rows.bit_length()))
    replicated_df = df.withColumn(
        "shuffle", F.explode(F.sequence(F.lit(1), F.lit(num_repeats)))
    )
    return with_columns_evaluated_once(
        replicated_df, donor=F.aggregate(steps, F.col("place"), swap_or_not)
    )


def _prediction_flips(original_term: Column, new_term: Column) -> Column:
    """Return whether replacing one term of the score changes the row's predicted class."""
    return (F.col("score") + (new_term - original_term) > 0) != (F.col("score") > 0)


def filter_flippable_rows(
    scored_df: DataFrame, min_terms: list[float], max_terms: list[float]
) -> DataFrame:
    """Keep rows whose prediction a permutation can flip, listing those features in ``exposed``.

    The score is monotonic in the replaced term, so if neither a feature's minimum nor its maximum
    term flips the prediction, no donor value can.
    """
    extremes = [constant_array(bounds, "double") for bounds in (min_terms, max_terms)]

    def can_flip(entry: Column) -> Column:
        flips_at_min, flips_at_max = (
            _prediction_flips(entry.term, bounds[entry.feature]) for bounds in extremes
        )
        return flips_at_min | flips_at_max

    indexed_terms = F.expr("transform(terms, (term, feature) -> struct(feature, term))")
    flagged_df = with_columns_evaluated_once(
        scored_df, exposed=F.filter(indexed_terms, can_flip)
    )
    return flagged_df.filter("size(exposed) > 0").drop("terms")


def permutation_importance(
    scored_df: DataFrame, key: str, num_repeats: int, seed: int
) -> DataFrame:
    """Compute the mean decrease in each metric of a linear classifier when a feature is permuted.

    ``scored_df`` has a unique ``key``, the true ``label``, the ``score``, and ``terms``: an array
    of each feature's contribution to the score. Permuting a feature only replaces its term, so
    only rows whose prediction can flip are replicated, and only their flips are counted.
    """
    indexed_df = add_row_numbers(
        scored_df.select(key, "label", "score", "terms"), [key], "place"
    ).drop(key)
    baseline = confusion_matrix(indexed_df, F.col("score") > 0, F.col("label")).first()
    num_rows = sum(baseline[name] for name in _CONFUSION_COLUMNS)
    terms_df = indexed_df.selectExpr("posexplode(terms) AS (feature, term)")
    term_ranges = sorted(
        terms_df.groupBy("feature").agg(F.min("term"), F.max("term")).collect()
    )
    flippable_df = filter_flippable_rows(
        indexed_df, [row[1] for row in term_ranges], [row[2] for row in term_ranges]
    )

    flips_df = (
        generate_permutations(flippable_df, num_rows, num_repeats, seed)
        .join(indexed_df.selectExpr("place AS donor", "terms AS donated"), "donor")
        .selectExpr("*", "inline(exposed)", "if(score > 0, -1, 1) AS gain")
        .filter(_prediction_flips(F.col("term"), F.expr("donated[feature]")))
        .groupBy("feature", "shuffle")
        .agg(
            F.expr("sum(gain * int(label)) AS right"),
            F.expr("sum(gain * int(!label)) AS wrong"),
        )
    )
    no_flips_df = scored_df.sparkSession.range(len(term_ranges)).selectExpr(
        "int(id)", "0", "0L", "0L"
    )
    deltas = [F.col("right"), F.col("wrong"), -F.col("right"), -F.col("wrong")]
    counts = {
        name: baseline[name] + delta for name, delta in zip(_CONFUSION_COLUMNS, deltas)
    }
    permuted_df = _with_metrics(flips_df.union(no_flips_df).withColumns(counts))
    # Sum the accuracy counts as integers so that equal changes give exactly equal results.
    return permuted_df.groupBy("feature").agg(
        (F.sum(F.col("wrong") - F.col("right")) / (num_rows * num_repeats)).alias(
            "accuracy_change"
        ),
        *[
            (F.sum(baseline[name] - F.col(name)) / num_repeats).alias(f"{name}_change")
            for name in ("precision", "recall")
        ],
    )
