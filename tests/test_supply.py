"""Tests for the supply metrics. Imputed values are validated by their distribution."""

import math
import random
from statistics import fmean, pstdev

import pytest

from sproutline.plans.sql_fragments import latest_csv_records, parse_double
from sproutline.plans.supply import jobs, reports
from tests.support import (
    assert_same_rows,
    make_feed_records,
    read_csv_output,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def get_expected_town_report(data_dir, feed, field_count, demand_index):
    metrics_sql = f"{parse_double(f'f[{demand_index}]')}, {parse_double(f'f[{demand_index + 1}]')}"
    query = f"SELECT f[1], {metrics_sql} FROM {latest_csv_records(feed, field_count)} WHERE f[1] <> 'Total'"
    return run_sql(data_dir, query)[1]


def assert_repaired_and_measured(actual_rows, report_rows):
    imputed_demand = {row.city: row.demand for row in actual_rows if row.is_imputed}
    assert all(
        demand >= 5 and demand.is_integer() for demand in imputed_demand.values()
    )
    known_supplies = [supply for *_, supply in report_rows if supply is not None]
    towns = [
        (
            city,
            imputed_demand.get(city, demand),
            float(int(fmean(known_supplies))) if supply is None else supply,
            demand in (None, 0, 5),
        )
        for city, demand, supply in report_rows
    ]
    expected = []
    for city, demand, supply, is_imputed in towns:
        expected_slots = (
            demand * sum(town[2] for town in towns) / sum(town[1] for town in towns)
        )
        expected.append(
            (
                city,
                demand,
                supply,
                is_imputed,
                expected_slots,
                supply - expected_slots,
                100 * (supply - expected_slots) / expected_slots,
            )
        )
    assert_same_rows(actual_rows, expected)


def test_unmet_needs_by_age_group(spark, any_dir):
    needs_df = jobs.unmet_needs(spark, any_dir)
    for age_group, demand_index in (("infantstoddlers", 2), ("preschoolers", 6)):
        actual_rows = (
            needs_df.filter(needs_df.age_group == age_group).drop("age_group").collect()
        )
        assert_repaired_and_measured(
            actual_rows,
            get_expected_town_report(any_dir, "supply_report", 9, demand_index),
        )


def test_preschool_needs(spark, any_dir):
    actual_rows = jobs.preschool_needs(spark, any_dir).collect()
    assert_repaired_and_measured(
        actual_rows, get_expected_town_report(any_dir, "preschool_report", 21, 2)
    )


def test_imputed_demand_follows_supply_distribution_and_is_deterministic_per_seed(
    spark, tmp_path
):
    rng = random.Random(8)
    supplies = [rng.randint(400, 600) for _ in range(2_000)]
    lines = [f"t{n},5,{supply},,,9,9,," for n, supply in enumerate(supplies)] + [
        "big,900,90000,,,9,9,,",
        "cut,1",
    ]
    records = make_feed_records(*[("supply_report", "09", line) for line in lines])

    def get_imputed_demand(run_name, rows, **options):
        needs_df = jobs.unmet_needs(
            spark,
            write_tables(tmp_path / run_name, feed_records=rows),
            str(tmp_path),
            **options,
        )
        return [
            demand
            for _, demand in collect_sorted_rows(
                needs_df.filter("is_imputed"), "city", "demand"
            )
        ]

    imputed_demand = get_imputed_demand("a", records)
    assert fmean(imputed_demand) == pytest.approx(
        fmean(supplies) - 0.5, abs=4 * pstdev(supplies) / math.sqrt(2_000)
    )
    assert pstdev(imputed_demand) == pytest.approx(pstdev(supplies), rel=0.07)
    assert (
        imputed_demand
        == get_imputed_demand("b", records[::-1])
        != get_imputed_demand("c", records, seed=1)
    )
    assert len(read_csv_output(tmp_path / jobs.NEEDS_EXPORT)) == 1 + 2 * 2_001
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/{jobs.NEEDS_EXPORT}")
    assert collect_sorted_rows(quarantined_df, "payload") == [("cut,1",)]


@pytest.mark.parametrize(("length", "exclude_imputed"), [(40, True), (500, False)])
def test_worst_and_best_towns(spark, medium_dir, length, exclude_imputed):
    towns = [
        row
        for row in jobs.unmet_needs(spark, medium_dir).collect()
        if not (exclude_imputed and row.is_imputed)
    ]
    expected = []
    for age_group in ("infantstoddlers", "preschoolers"):
        group_rows = [
            row for row in towns if row.age_group == age_group and row.demand > 0
        ]
        for side, sign in (("worst", 1), ("best", -1)):
            scored_rows = [
                (sign * row.supply / row.demand, row.city, row) for row in group_rows
            ]
            ranked_rows = sorted(scored_rows)[:length]
            expected += [
                (
                    age_group,
                    side,
                    rank,
                    city,
                    row.demand,
                    row.supply,
                    row.capacity_above_expectation,
                )
                for rank, (_, city, row) in enumerate(ranked_rows, 1)
            ]
    assert_same_rows(
        reports.worst_best_towns(spark, medium_dir, length, exclude_imputed).collect(),
        expected,
    )
