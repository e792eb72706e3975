"""Jobs that export and maintain the child deduplication mapping."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.plans.dedup.matching import (
    MATCH_SCORE,
    normalise_identities,
    normalise,
    assign_deduplicated_ids,
    originals,
    prepare_records,
)
from sproutline.plans.dedup.updates import MAPPING_SCHEMA, update_mapping
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.outputs import Outputs, read_csv
from sproutline.sources.tables import Tables

DEDUP_EXPORT = "child_duplicates"
MAPPING_TABLE = "duplicate_mapping"
INITIAL_MAPPING_CUTOFF = datetime(2021, 1, 1, tzinfo=UTC)

CHILD_CSV_SCHEMA = """
    child_id string, organization_id bigint, birthdate date, sasid string, unique_id string,
    first_name string, middle_name string, last_name string"""


def child_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = MATCH_SCORE,
    children_csv: str | None = None,
) -> DataFrame:
    """Assign a shared id to all records of the same child, tolerating typos and missing fields.

    Reads all rows of ``children_csv`` if provided, otherwise the active children.
    """
    if children_csv:
        records = read_csv(spark, children_csv, CHILD_CSV_SCHEMA, lineSep=None)
        people = normalise(records.hint("rebalance"))
    else:
        people = normalise_identities(Tables(spark, data_dir))
    mapping = assign_deduplicated_ids(originals(prepare_records(people), threshold))
    return Outputs(spark, out_dir).personal.csv(DEDUP_EXPORT, mapping)


def mapping_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_mapped_at: datetime = INITIAL_MAPPING_CUTOFF,
) -> DataFrame:
    """Incrementally update the stored mapping and return each record's assignment and change type.

    If the table does not exist, it is initialised with children entered before ``first_mapped_at``.
    Later updates relink only the groups on or adjacent to the birthdates of inserted, updated and
    deleted records, which produces the same groups as a full recompute.
    """
    people = normalise_identities(Tables(spark, data_dir), "entered_at")
    table_path = Outputs(spark, out_dir).personal.path(MAPPING_TABLE)
    table = KeyedTable(spark, table_path, MAPPING_SCHEMA, ["child_id"])
    if not table.exists():
        update_mapping(table, people.filter(F.col("entered_at") < first_mapped_at))
    return update_mapping(table, people)
