"""Build standardised features, labels and a train/test split from town demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import seeded_hash, total
from sproutline.operators.numbering import add_row_numbers
from sproutline.operators.wide_tables import VariableTable, collect_column_labels
from sproutline.plans.census.variables import parse_field_mappings, build_town_variables
from sproutline.plans.supply.capacity import compute_supply_gaps
from sproutline.session import run_concurrently
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

NEED_GAP, ELIGIBILITY_GAP = RESPONSES = ("need_gap", "eligibility_gap")
TEST_FRACTION = 0.3

YEAR_BUILT_TOPIC = "year built"
QUINTILE_PREFIX = "quintile - "
# Maps each aggregate feature to the prefix of the fields it sums.
FEATURE_GROUPS = {
    "supplemental income": "supplement - ",
    "costly homes": "costly homes - ",
    "non-white population": "race - ",
}
# Fields on these topics duplicate other fields or feed the demand estimate, causing target leakage.
LEAKAGE_TOPICS = ("household income", "earnings", "poverty ratio", "public assistance")


def _is_standalone_feature(field: str) -> bool:
    is_grouped = field.startswith((QUINTILE_PREFIX, *FEATURE_GROUPS.values()))
    return not is_grouped and not any(topic in field for topic in LEAKAGE_TOPICS)


def aggregate_features(fields: VariableTable) -> VariableTable:
    """Aggregate demographic fields into model features, sorted by name."""
    features = {
        name: fields[name] for name in fields.names if _is_standalone_feature(name)
    }
    if YEAR_BUILT_TOPIC in features:
        year = fields[YEAR_BUILT_TOPIC]
        min_year = fields.rows.agg(F.min(F.when(year > 0, year))).scalar()
        features[YEAR_BUILT_TOPIC] = F.greatest(year - min_year, F.lit(0.0))
    features["quintile gap"] = (
        fields[f"{QUINTILE_PREFIX}fourth"] - fields[f"{QUINTILE_PREFIX}second"]
    )
    for name, prefix in FEATURE_GROUPS.items():
        features[name] = total(
            fields[field] for field in fields.names if field.startswith(prefix)
        )
    names = sorted(features)
    return VariableTable(
        fields.rows.withColumn("values", F.array(*map(features.get, names))), names
    )


def get_town_responses(tables: Tables) -> DataFrame:
    """Return the supply and supply gaps for each town with supply data."""
    return (
        compute_supply_gaps(tables).select("geo_name", "supply", *RESPONSES).distinct()
    )


def build_town_features(tables: Tables) -> VariableTable:
    """Build each town's features, joined with the responses from ``get_town_responses``."""
    areas_df = tables["census_areas"]
    responses_df, fields = run_concurrently(
        tables.spark,
        lambda: get_town_responses(tables),
        lambda: build_town_variables(
            areas_df, parse_field_mappings(tables["feed_records"], areas_df)
        ),
    )
    return aggregate_features(
        VariableTable(
            materialize(fields.rows.join(responses_df, "geo_name")), fields.names
        )
    )


def standardise(features: VariableTable) -> VariableTable:
    """Compute z-scores using the population standard deviation, dropping constant features.

    Missing values remain null.
    """
    feature_stats = collect_column_labels(
        features.rows.selectExpr("posexplode(values) AS (place, value)")
        .groupBy("place")
        .agg(
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("deviation"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
    )
    zscore_exprs = [
        f"try_divide(values[{row.place}] - double('{row.mean}'), double('{row.deviation}'))"
        for row in feature_stats
    ]
    zscores = F.expr(f"array({', '.join(zscore_exprs)})").cast("array<double>")
    names = [features.names[row.place] for row in feature_stats]
    return VariableTable(features.rows.withColumn("values", zscores), names)


def with_labels(towns_df: DataFrame, response: str) -> DataFrame:
    """Add the ``is_short`` label (gap <= 0), imputing missing gaps with the mean."""
    if response not in RESPONSES:
        raise ValueError(
            f"The response must be one of {', '.join(RESPONSES)}, not {response!r}."
        )
    gap = F.coalesce(response, towns_df.agg(F.avg(response)).scalar())
    return towns_df.withColumn("is_short", F.coalesce(gap <= 0, F.lit(False)))


def with_stratified_split(
    towns_df: DataFrame, seed: int, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Flag a random fraction of each class as ``in_test``, exact to the nearest row."""
    shuffled_df = add_row_numbers(
        towns_df, ["is_short", seeded_hash(seed, "geo_name"), "geo_name"], "draw"
    )
    class_counts = dict(shuffled_df.groupBy("is_short").count().collect())
    negative_count = class_counts.get(False, 0)
    positive_count = class_counts.get(True, 0)
    cutoff = F.when(
        F.col("is_short"), negative_count + round(test_fraction * positive_count)
    )
    in_test = F.col("draw") < cutoff.otherwise(round(test_fraction * negative_count))
    return shuffled_df.withColumn("in_test", in_test).drop("draw")
