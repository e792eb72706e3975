"""Tests that incremental updates rebuild only affected rows and match a full rebuild."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from sproutline.operators import incremental
from sproutline.plans.dedup import matching, updates
from sproutline.plans.enrollment import refresh
from sproutline.plans.enrollment.students import (
    snapshot_tables_as_of,
    check_unique_fundings,
    build_student_months,
)
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.tables import Tables
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    get_shuffled_columns,
    write_tables,
)

SOURCE_TABLES = [source.name for source in refresh.FUNDINGS.walk()]
APRIL, MAY = (datetime(2021, month, 1, tzinfo=UTC) for month in (4, 5))


def assert_tables_up_to_date(store, tables):
    stored_df = store.table.read()
    assert_same_rows(stored_df.collect(), build_student_months(tables).collect())
    check_unique_fundings(stored_df)
    out_of_bounds = """enrollment_exit <= reporting_period_start
        OR first_reporting_period > reporting_period"""
    assert stored_df.filter(out_of_bounds).isEmpty()


def get_affected_fundings(folder, since, until):
    """Find funding IDs with a direct or upstream insert or delete in (since, until], row by row."""

    def get_affected_keys(name, key, join_key=None, upstream_keys=()):
        return {
            row[key]
            for row in read_rows(folder, name)
            for timestamp in (row.get("entered_at"), row["deleted_at"])
            if (timestamp and since < timestamp <= until)
            or row.get(join_key) in upstream_keys
        } - {None}

    family_ids = get_affected_keys("income_determinations", "family_id")
    family_ids = get_affected_keys("families", "family_id", "family_id", family_ids)
    child_ids = get_affected_keys("children", "child_id", "family_id", family_ids)
    enrollment_ids = get_affected_keys(
        "enrollments", "enrollment_id", "child_id", child_ids
    )
    return get_affected_keys("fundings", "funding_id", "enrollment_id", enrollment_ids)


def test_daily_refresh_rebuilds_only_affected_fundings(spark, medium_dir, tmp_path):
    tables = Tables(spark, medium_dir)
    store = refresh.StudentStore(spark, str(tmp_path))
    full_count = store.refresh(tables, APRIL)
    next_day = APRIL + timedelta(days=1)
    rebuilt_count = store.refresh(tables, next_day)
    assert (
        0
        < rebuilt_count
        == len(get_affected_fundings(medium_dir, APRIL, next_day))
        < full_count / 50
    )
    assert_tables_up_to_date(store, snapshot_tables_as_of(tables, next_day))
    assert store.refresh(tables, next_day) == 0


def test_refresh_time_range_is_pushed_down_to_scan(spark, small_dir, capsys):
    fundings_df = Tables(spark, small_dir)["fundings"].drop("deleted_at")
    bounds_micros = [int(timestamp.timestamp()) * 10**6 for timestamp in (APRIL, MAY)]
    changed_df = fundings_df.filter(
        incremental.changed_between(fundings_df, *bounds_micros)
    )
    changed_df.explain("formatted")
    assert (
        "GreaterThan(entered_at,"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )
    entry_times = [row["entered_at"] for row in read_rows(small_dir, "fundings")]
    assert (
        0
        < changed_df.count()
        == sum(APRIL < timestamp <= MAY for timestamp in entry_times)
    )


def test_edge_case_tables_refresh_forward_and_backward_in_time(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store = refresh.StudentStore(spark, str(tmp_path))
    store.refresh(tables, APRIL)
    for as_of in (None, MAY):
        store.refresh(tables, as_of)
        assert_tables_up_to_date(
            store, snapshot_tables_as_of(tables, as_of) if as_of else tables
        )


def test_empty_tables_produce_no_changes(spark, empty_dir):
    assert refresh.student_refresh(spark, empty_dir, moments=[APRIL]).isEmpty()


def test_checksums_detect_changes_without_timestamp_updates(spark, small_dir, tmp_path):
    store = refresh.StudentStore(spark, str(tmp_path / "store"))
    full_count = store.refresh(Tables(spark, small_dir))
    students = (
        store.table.read().filter("family_determination_id IS NOT NULL").collect()
    )
    by_site_size = sorted(
        students, key=lambda row: sum(s.site_id == row.site_id for s in students)
    )
    sampled = random.Random(0).sample(
        sorted(students, key=lambda row: row.funding_id), 4
    )

    rows = {name: read_rows(small_dir, name) for name in SOURCE_TABLES}

    def find_row(name, row_id):
        return next(row for row in rows[name] if next(iter(row.values())) == row_id)

    find_row("sites", by_site_size[0].site_id)["site_name"] = "Renamed"
    find_row("enrollments", sampled[0].enrollment_id)["exit_date"] = date(2020, 8, 15)
    rows["fundings"].append(
        find_row("fundings", sampled[1].funding_id) | {"funding_id": -1}
    )
    rows["fundings"].remove(find_row("fundings", sampled[1].funding_id))
    rows["children"].remove(find_row("children", sampled[2].source_child_id))
    find_row("income_determinations", sampled[3].family_determination_id)[
        "family_id"
    ] = None
    edited = Tables(spark, write_tables(tmp_path / "edited", **rows))
    assert 0 < store.refresh(edited) < full_count / 4
    assert_tables_up_to_date(store, edited)


def test_in_place_edit_does_not_rebuild_entire_bucket_even_after_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    # Use two buckets so that each holds hundreds of IDs, as it would in a large table.
    monkeypatch.setattr(incremental, "BUCKETS", 2)
    original = Tables(spark, small_dir)
    store = refresh.StudentStore(spark, str(tmp_path / "store"))
    store.refresh(original, APRIL)
    store.refresh(original)
    students = collect_sorted_rows(store.table.read(), "funding_id", "enrollment_id")
    (deleted_funding_id, _), (_, edited_enrollment_id) = min(students), max(students)

    rows = {name: read_rows(small_dir, name) for name in SOURCE_TABLES}
    rows["fundings"] = [
        row for row in rows["fundings"] if row["funding_id"] != deleted_funding_id
    ]
    enrollment = next(
        row
        for row in rows["enrollments"]
        if row["enrollment_id"] == edited_enrollment_id
    )
    enrollment["exit_date"] = date(2020, 8, 15)
    edited = Tables(spark, write_tables(tmp_path / "edited", **rows))
    affected_count = 1 + sum(
        row["enrollment_id"] == edited_enrollment_id for row in rows["fundings"]
    )

    def interrupt(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "write_marker", interrupt)
        store.refresh(edited)
    for tables in (edited, original):
        assert store.refresh(tables) == affected_count
        assert store.ledger.read_batch(store.finished() - 1).count() == 2
        assert_tables_up_to_date(store, tables)


def brute_force_id_mapping(children):
    birthdates = sorted({child["birthdate"] for child in children} - {None})
    with_birthdate = [child for child in children if child["birthdate"]]
    edges = [
        (a["child_id"], b["child_id"])
        for a in with_birthdate
        for b in with_birthdate
        if 0 <= birthdates.index(b["birthdate"]) - birthdates.index(a["birthdate"]) <= 1
        and sum(
            brute_force.agree(str(a[col]), str(b[col]), 85)
            for col in a
            if col != "child_id"
        )
        >= 3
    ]
    ids = [child["child_id"] for child in children]
    return sorted(brute_force.smallest_reachable(ids, edges).items())


def test_id_mapping_applies_inserts_updates_and_deletes_incrementally(spark, tmp_path):
    rng = random.Random(3)

    # Synthetic children have few names and birthdates on alternate days, so clusters span dates.
    def make_child(day):
        return {
            "child_id": f"c{rng.random():.9f}",
            "birthdate": date(2016, 1, 1) + timedelta(days=day),
            "first_name": brute_force.add_typos(
                "Annabella", rng.randint(0, 1), rng
            ).title(),
            "middle_name": rng.choice(["", "Lee"]),
            "last_name": rng.choice(["Roe", "Doe", "Poe"]),
        }

    table = KeyedTable(
        spark, str(tmp_path / "mapping"), updates.MAPPING_SCHEMA, ["child_id"]
    )
    children, linked_counts = [
        make_child(2 * rng.randrange(150)) for _ in range(500)
    ], []

    def originals_spy(people, **options):
        linked_counts.append(people.count())
        return matching.originals(people, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(updates, "originals", originals_spy)
        for step in range(3):
            folder = write_tables(tmp_path / str(step), children=children)
            changes_df = updates.update_mapping(
                table, matching.normalise_identities(Tables(spark, folder))
            )
            for mapping_df in (changes_df, table.read()):
                assert collect_sorted_rows(
                    mapping_df, "child_id", "original_id"
                ) == brute_force_id_mapping(children)

            removed_birthdate = children[0]["birthdate"]
            children = [
                child for child in children if child["birthdate"] != removed_birthdate
            ]
            children[5] = children[5] | {"last_name": "Other"}
            children[6] = children[6] | {"birthdate": None}
            children += [
                make_child(2 * rng.randrange(150) + offset) for offset in (0, 1, 1)
            ]
    assert linked_counts[0] == 500 and max(linked_counts[1:]) < 200


def test_row_diff_does_not_shuffle_stored_values(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    store = refresh.StudentStore(spark, str(tmp_path))
    store.table.upsert(build_student_months(tables))
    stored_df = store.table.rows_for(tables["fundings"], digest=refresh._row_digest())
    desired_df = store.table.read()
    assert refresh._diff_rows(stored_df, desired_df).isEmpty()
    shuffles = get_shuffled_columns(refresh._diff_rows(stored_df, desired_df))
    assert sum("site_name" in columns for columns in shuffles) == 1
