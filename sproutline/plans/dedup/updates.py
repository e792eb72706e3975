"""Incremental updates to the stored deduplication mapping, relinking only affected records.

A match requires equal or adjacent birthdates. Inserting, updating or deleting a record can
therefore only change matches on its own date and the dates adjacent to it, before or after the
change. This includes two previously adjacent dates that its date now separates. Groups with a
record on any of these dates are relinked in full, since they may split. Affected records never
match unaffected ones, so relinking them in isolation produces the same groups as a full recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.operators.joins import look_up
from sproutline.plans.dedup.matching import (
    IDENTITY_FIELDS,
    build_birthdate_blocks,
    originals,
    prepare_records,
)
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.storage import materialize

MAPPING_SCHEMA = (
    "child_id string, original_id string, birthdate string, fingerprint bigint"
)

_CHANGE_TYPE_SQL = """CASE
    WHEN original_id IS NULL THEN 'gone'
    WHEN earlier_original_id IS NULL THEN 'new'
    WHEN original_id = earlier_original_id THEN 'same'
    ELSE 'moved'
END"""


def find_affected_records(
    comparison: DataFrame, blocks: DataFrame, previous_blocks: DataFrame
) -> DataFrame:
    """Return the ``child_id`` of each changed record and each member of a group it may affect."""
    changed_dates = comparison.filter("is_touched").selectExpr(
        "explode(array(birthdate, earlier_birthdate)) AS birthdate"
    )
    changed_dates = materialize(changed_dates.filter("birthdate != ''").distinct())
    adjacent_dates = blocks.union(previous_blocks).selectExpr(
        "stack(2, birthdate, next_birthdate, next_birthdate, birthdate) AS (birthdate, neighbour)"
    )
    affected_dates = changed_dates.union(
        adjacent_dates.join(changed_dates, "birthdate", "left_semi").select("neighbour")
    )
    # Records without a stored group are new, so they are already flagged by is_touched.
    records_on_dates = comparison.join(
        affected_dates.toDF("earlier_birthdate"), "earlier_birthdate", "left_semi"
    )
    affected_groups = records_on_dates.select("earlier_original_id").distinct()
    unchanged_members = look_up(
        comparison.filter("NOT is_touched"),
        affected_groups,
        "earlier_original_id",
        "left_semi",
    )
    return unchanged_members.select("child_id").union(
        comparison.filter("is_touched").select("child_id")
    )


def update_mapping(table: KeyedTable, people: DataFrame) -> DataFrame:
    """Sync the stored mapping with the normalised ``people`` and report each record's change type.

    Returns ``(child_id, original_id, earlier_original_id, change)``. Inserts, updates and deletes
    are detected with a stored fingerprint of the identity fields. Only affected records are
    relinked, and only changed rows are written.
    """
    people = prepare_records(
        people.withColumn("fingerprint", F.xxhash64(*IDENTITY_FIELDS))
    )
    current = people.selectExpr("id AS child_id", "birthdate", "fingerprint")
    stored = table.read()
    previous = stored.toDF(
        "child_id", *[f"earlier_{name}" for name in stored.columns[1:]]
    )
    is_changed = F.expr("NOT fingerprint <=> earlier_fingerprint")
    comparison = current.join(previous, "child_id", "full").withColumn(
        "is_touched", is_changed
    )

    if not table.exists():
        relinked = originals(people)
    elif (comparison := materialize(comparison)).filter("is_touched").isEmpty():
        relinked = stored.select("child_id", "original_id").limit(0)
    else:
        blocks = materialize(build_birthdate_blocks(people))
        affected_ids = materialize(
            find_affected_records(comparison, blocks, build_birthdate_blocks(stored))
        ).toDF("id")
        relinked = originals(
            materialize(people.join(affected_ids, "id", "left_semi")), blocks=blocks
        )

    original_id = F.expr(
        "if(fingerprint IS NULL, NULL, coalesce(original_id, earlier_original_id))"
    )
    changes = comparison.join(relinked, "child_id", "left").withColumn(
        "original_id", original_id
    )
    changes = materialize(changes.withColumn("change", F.expr(_CHANGE_TYPE_SQL)))
    if not (changed_rows := changes.filter("is_touched OR change = 'moved'")).isEmpty():
        table.upsert(
            changed_rows.filter("change != 'gone'"),
            changed_rows.filter("change = 'gone'"),
        )
    active_rows = changes.filter("change != 'gone'")
    return active_rows.select(
        "child_id", "original_id", "earlier_original_id", "change"
    )
