"""Tests for the columns shuffled by wide joins and counts when no table can be broadcast."""

from sproutline.plans.enrollment.students import build_student_months
from sproutline.plans.geography.reports import children_by_area
from sproutline.sources.tables import Tables
from tests.support import get_shuffled_columns


def test_count_by_area_does_not_shuffle_child_ids(spark, small_dir):
    shuffles = get_shuffled_columns(children_by_area(spark, small_dir))
    area_shuffles = [columns for columns in shuffles if "geo_id" in columns]
    assert area_shuffles and not any("child_id" in columns for columns in area_shuffles)


def test_fundings_are_not_shuffled_after_enrollment_join(spark, small_dir):
    shuffles = get_shuffled_columns(build_student_months(Tables(spark, small_dir)))
    funding_shuffles = [columns for columns in shuffles if "funding_id" in columns]
    assert funding_shuffles and not any(
        "site_name" in columns for columns in funding_shuffles
    )
