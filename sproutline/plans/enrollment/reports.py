"""Data quality checks and reports built on the student table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.operators.joins import look_up
from sproutline.operators.latest import latest_per_key, exclude_deleted
from sproutline.plans.enrollment.students import (
    DETERMINATION_ORDER,
    FIRST_MONTH,
    LAST_MONTH,
    TRUSTED_SOURCES,
    snapshot_tables_as_of,
    periods_in_range,
    join_latest_income,
    build_student_months,
    filter_trusted_spaces,
    filter_valid_determinations,
)
from sproutline.sources.feeds import INCOME_GUIDELINE
from sproutline.sources.tables import Tables

FIRST_EXTRACTED_AT = datetime(2021, 3, 8, tzinfo=UTC)

INCOME_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# A rank error of at most 0.1% on quantiles, and a standard error of 0.8% on distinct counts.
QUANTILE_ACCURACY = 1_000
SKETCH_BITS = 14


def latest_income_determination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest income determination for each family."""
    return join_latest_income(Tables(spark, data_dir)).select(
        "family_id",
        "determination_id",
        "determination_date",
        "income",
        "number_of_people",
        "income_not_disclosed",
    )


def income_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's income as of each funded month, flagging superseded determinations."""
    tables = Tables(spark, data_dir)
    month_keys = ["family_id", "reporting_period"]
    months = (
        build_student_months(tables)
        .select(*month_keys, "family_determination_id")
        .distinct()
    )

    # Deduplicate to one determination per family and day in the range to bound the join fan-out.
    determinations = (
        filter_valid_determinations(tables["income_determinations"])
        .filter(F.col("determination_date") <= LAST_MONTH)
        .withColumn("since", F.greatest("determination_date", F.lit(FIRST_MONTH)))
        .withColumnRenamed("family_id", "stated_by")
        .drop("income_not_disclosed")
    )
    income_history = latest_per_key(
        determinations, ["stated_by", "since"], DETERMINATION_ORDER
    )
    candidates = months.join(
        income_history,
        F.expr("family_id = stated_by AND since <= reporting_period"),
        "left",
    )
    return latest_per_key(candidates, month_keys, ["since"]).selectExpr(
        *month_keys,
        "determination_id",
        "income",
        "number_of_people",
        "NOT determination_id <=> family_determination_id AS differs_from_latest",
    )


def students_as_known(
    spark: SparkSession,
    data_dir: str,
    month: date = LAST_MONTH,
    as_of: datetime = FIRST_EXTRACTED_AT,
) -> DataFrame:
    """Compare a month with its ``as_of`` snapshot to show late-arriving records and deletions."""
    tables = Tables(spark, data_dir)
    snapshot = snapshot_tables_as_of(tables, as_of)

    def extract(source: Tables, suffix: str) -> DataFrame:
        return build_student_months(source, month, month).selectExpr(
            "funding_id",
            f"family_determination_id AS determination_{suffix}",
            f"true AS in_{suffix}",
        )

    change_type = (
        F.when(F.col("in_then").isNull(), "added")
        .when(F.col("in_now").isNull(), "removed")
        .when(
            F.col("determination_then").eqNullSafe(F.col("determination_now")), "same"
        )
        .otherwise("redetermined")
    )
    joined = extract(snapshot, "then").join(
        extract(tables, "now"), "funding_id", "full"
    )
    return joined.select(
        "funding_id",
        change_type.alias("change"),
        "determination_then",
        "determination_now",
    )


def count_violations_by_month(students: DataFrame) -> DataFrame:
    """Count uniqueness and date violations for each month of a student table."""
    month = F.col("reporting_period")
    row_count = F.count("*")
    counts = students.groupBy(month).agg(
        row_count.alias("row_count"),
        (row_count - F.count_distinct("funding_id")).alias("duplicate_fundings"),
        (row_count - F.count_distinct("enrollment_id")).alias("duplicate_enrollments"),
        F.count_if(F.col("enrollment_exit") <= month).alias("early_exits"),
        F.count_if(F.col("first_reporting_period") > month).alias("late_starts"),
    )
    return counts.withColumn(
        "passed", F.expr("duplicate_fundings + early_exits + late_starts = 0")
    )


def student_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness and date checks on every month of the student table."""
    return count_violations_by_month(build_student_months(Tables(spark, data_dir)))


def double_funded_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrollments with more than one funding in the same month."""
    group_keys = ["enrollment_id", "reporting_period"]
    by_space = (
        build_student_months(Tables(spark, data_dir))
        .groupBy(*group_keys, "funding_space_id", "funding_source")
        .agg(
            F.count("*").alias("fundings"),
            F.min("funding_id").alias("lowest"),
            F.max("funding_id").alias("highest"),
        )
    )
    by_enrollment = by_space.groupBy(*group_keys).agg(
        F.sum("fundings").alias("funding_count"),
        F.count("*").alias("space_count"),
        F.count_distinct("funding_source").alias("source_count"),
        F.min("lowest").alias("lowest_funding_id"),
        F.max("highest").alias("highest_funding_id"),
    )
    return by_enrollment.filter("funding_count > 1")


def funding_exclusions(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Count fundings by source and outcome for a month: included, or the first exclusion reason."""
    tables = Tables(spark, data_dir)

    def select_with_flag(df: DataFrame, flag_col: str, *columns: str) -> DataFrame:
        return df.select(*columns, F.lit(True).alias(flag_col))

    spaces = tables["funding_spaces"].withColumn(
        "period", F.get(periods_in_range(month, month), 0)
    )
    children = select_with_flag(
        exclude_deleted(tables["children"]), "child", "child_id", "family_id"
    ).join(
        select_with_flag(exclude_deleted(tables["families"]), "family", "family_id"),
        "family_id",
        "left",
    )
    enrollments = exclude_deleted(tables["enrollments"])
    enrollment_details = (
        select_with_flag(
            enrollments,
            "enrollment",
            "enrollment_id",
            "child_id",
            "site_id",
            "exit_date",
        )
        .join(select_with_flag(tables["sites"], "site", "site_id"), "site_id", "left")
        .join(children, "child_id", "left")
    )
    fundings = (
        tables["fundings"]
        .join(enrollment_details, "enrollment_id", "left")
        .join(
            select_with_flag(
                spaces, "space", "funding_space_id", "funding_source", "period"
            ),
            "funding_space_id",
            "left",
        )
    )
    reason = F.expr("""CASE
            WHEN deleted_at IS NOT NULL THEN 'deleted'
            WHEN space IS NULL THEN 'no_space'
            WHEN period IS NULL THEN 'no_period'
            WHEN first_period IS NULL OR first_period > period.reporting_period THEN 'not_started'
            WHEN last_period < period.reporting_period THEN 'ended'
            WHEN enrollment IS NULL THEN 'no_enrollment'
            WHEN exit_date IS NOT NULL AND (exit_date > period.period_start) IS NOT TRUE
                THEN 'exited'
            WHEN site IS NULL THEN 'no_site'
            WHEN child IS NULL THEN 'no_child'
            WHEN family IS NULL THEN 'no_family'
            ELSE 'included'
        END""")
    by_reason = fundings.groupBy("funding_source", reason.alias("reason"))
    return by_reason.agg(F.count("*").alias("funding_count"))


def space_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare funded children with capacity for every trusted funding space and month."""
    tables = Tables(spark, data_dir)
    join_keys = ["funding_space_id", "reporting_period"]
    child_counts = (
        build_student_months(tables)
        .filter(F.col("funding_source").isin(*TRUSTED_SOURCES))
        .groupBy(*join_keys)
        .agg(F.count_distinct("source_child_id").alias("children"))
    )
    months = F.sequence(
        F.lit(FIRST_MONTH), F.lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH")
    )
    monthly_capacity = filter_trusted_spaces(tables["funding_spaces"]).select(
        "funding_space_id",
        F.explode(months).alias("reporting_period"),
        "organization_id",
        "capacity",
    )
    children = F.col("children")
    capacity = F.col("capacity")
    return (
        monthly_capacity.join(child_counts, join_keys, "left")
        .fillna({"children": 0})
        .withColumn("utilisation", F.when(capacity > 0, children / capacity))
        .withColumn("is_over_capacity", children > capacity)
    )


def income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funded children by month, funding source and family income band."""
    tables = Tables(spark, data_dir)
    income_limits = INCOME_GUIDELINE.current(tables["feed_records"])
    income = F.col("family_income")
    band = (
        F.when(income.isNull() | F.isnan(income) | F.col("fpl_200").isNull(), "unknown")
        .when(income <= F.col("fpl_200"), "within_fpl_200")
        .when(income <= F.col("smi_75"), "within_smi_75")
        .otherwise("above")
    )
    return (
        look_up(build_student_months(tables), income_limits, "family_size")
        .groupBy("reporting_period", "funding_source", band.alias("band"))
        .agg(F.count_distinct("source_child_id").alias("children"))
    )


def enrollment_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children per month who are not funded by the same source in the previous or next month.

    There is no data outside the range, so ``joined`` is null in the first month and ``leaving``
    is null in the last.
    """
    by_child = (
        build_student_months(Tables(spark, data_dir))
        .groupBy("funding_source", "source_child_id")
        .agg(F.collect_set("reporting_period").alias("months"))
    )
    month = F.col("reporting_period")

    def count_absent(month_offset: int, boundary_month: date) -> Column:
        is_absent = ~F.array_contains("months", F.add_months(month, month_offset))
        return F.when(month != boundary_month, F.count_if(is_absent))

    return (
        by_child.withColumn("reporting_period", F.explode("months"))
        .groupBy(month, "funding_source")
        .agg(
            F.count("*").alias("children"),
            count_absent(-1, FIRST_MONTH).alias("joined"),
            count_absent(1, LAST_MONTH).alias("leaving"),
        )
    )


def approx_children_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct children served by each organization, each source, and overall.

    HyperLogLog sketches are built once per organization and source, then merged for each scope.
    """
    child_hash = F.xxhash64("source_child_id")
    sketches = (
        build_student_months(Tables(spark, data_dir))
        .groupBy("organization_id", "funding_source")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(child_hash, SKETCH_BITS).alias("sketch"),
        )
    )

    def merge_sketches(scope: str, *group_keys: str) -> DataFrame:
        merged = sketches.groupBy(*group_keys).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("children"),
        )
        return merged.withColumn("scope", F.lit(scope))

    return (
        merge_sketches("organization", "organization_id")
        .unionByName(
            merge_sketches("source", "funding_source"), allowMissingColumns=True
        )
        .unionByName(merge_sketches("all"), allowMissingColumns=True)
        .select("scope", "organization_id", "funding_source", "row_count", "children")
    )


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate family income quantiles for funded children, by month and funding source."""
    income = F.col("family_income")
    quantiles = F.percentile_approx(
        income, list(INCOME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        build_student_months(Tables(spark, data_dir))
        .filter(income.isNotNull() & ~F.isnan(income))
        .groupBy("reporting_period", "funding_source")
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(INCOME_QUANTILES)
            ],
        )
    )
