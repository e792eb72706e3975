"""Build all dashboard outputs in a single resumable run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sproutline.plans.census import jobs as census
from sproutline.plans.dedup import jobs as dedup
from sproutline.plans.enrollment import jobs as enrollment
from sproutline.plans.geography import jobs as geography
from sproutline.plans.history import jobs as history
from sproutline.plans.supply import jobs as supply
from sproutline.plans.survey import jobs as survey
from sproutline.session import run_concurrently
from sproutline.sources.outputs import Outputs
from sproutline.sources.tables import Tables, create_small_df


class BuildStep(NamedTuple):
    """A job and its export. The export is written last, so a finished export marks the job done."""

    run: Callable[[SparkSession, str, str], DataFrame]
    export: str
    is_personal: bool


BUILD_STEPS = {
    "job_unmet_needs": BuildStep(supply.unmet_needs, supply.NEEDS_EXPORT, False),
    "job_survey_sites": BuildStep(survey.survey_sites, survey.SITE_EXPORT, False),
    "job_survey_students": BuildStep(
        survey.survey_students, survey.STUDENT_EXPORT, True
    ),
    "job_student_backfill": BuildStep(
        enrollment.student_backfill, enrollment.STUDENT_EXPORT, True
    ),
    "job_funding_spaces": BuildStep(
        enrollment.funding_spaces, enrollment.SPACE_EXPORT, False
    ),
    "job_child_geocode": BuildStep(
        geography.child_geocode, geography.GEOCODE_EXPORT, True
    ),
    "job_child_dedup": BuildStep(dedup.child_dedup, dedup.DEDUP_EXPORT, True),
    "job_town_demand": BuildStep(census.town_demand, census.DEMAND_EXPORT, False),
    "job_report_history": BuildStep(
        history.report_history, history.HISTORY_EXPORT, False
    ),
}


def build_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build any unfinished dashboard outputs in ``out_dir`` and return the row count for each job.

    The jobs are independent and run concurrently; one failure does not stop the others. Rerun with
    the same directory to resume, or with a new directory to rebuild from new data.
    """
    Tables(spark, data_dir).check_schemas()
    outputs = Outputs(spark, out_dir)

    def run_step(name: str, step: BuildStep) -> tuple[str, bool, int]:
        destination = outputs.personal if step.is_personal else outputs
        if not destination.is_finished(step.export):
            step.run(spark, data_dir, outputs.folder)
        return name, step.is_personal, destination.count_records(step.export)

    results = run_concurrently(
        spark, *[partial(run_step, name, step) for name, step in BUILD_STEPS.items()]
    )
    return create_small_df(
        spark, results, "job string, is_personal boolean, row_count bigint"
    )
