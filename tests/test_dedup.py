"""Test deduplication on many near-duplicate records. All names and numbers are synthetic."""

import random
import string
from collections import Counter
from datetime import UTC, date, datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sproutline.operators import linkage
from sproutline.operators.similarity_join import (
    find_self_join_candidates,
    self_join_similar_texts,
)
from sproutline.plans.dedup import jobs, matching, reports
from sproutline.plans.survey.reports import child_links
from sproutline.sources.keyed_table import KeyedTable
from sproutline.sources.tables import Tables, create_small_df
from tests import brute_force
from tests.support import (
    read_csv_output,
    collect_sorted_rows,
    get_shuffled_columns,
    write_tables,
)

FIELD_WEIGHTS = {name: rule.percent for name, rule in matching.IDENTITY_FIELDS.items()}
BIRTH_DATE = date(2016, 5, 5)


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write near-duplicate child records with few names and many typos.

    Neighbouring birthdates cross date-range, month and year boundaries.
    """
    rng = random.Random(11)
    birthdates = [date(1900, 1, 1), date(2015, 12, 31), None]
    birthdates += [date(2016, 1, day) for day in (1, 2, 4, 9, 10, 20, 31)] + [
        date(2016, 3, 31)
    ]

    def sample_with_typos(*choices):
        value = rng.choice([None, "", *choices, *choices])
        return value and brute_force.add_typos(
            value, rng.choice([0, 0, 1, 1, 2, 3]), rng
        )

    children = [
        {
            "child_id": f"c{rng.random():.12f}",
            "birthdate": rng.choice(birthdates),
            "organization_id": rng.choice([1, 1, 2, None]),
            "sasid": sample_with_typos("0000000000", "12345678901234567890"),
            "unique_id": sample_with_typos(
                "77", "pupil-123456789-123456789-123456789-1234"
            ),
            "first_name": sample_with_typos(
                "Ann", "ANNABEL", "annabella", "Bartholomew-James"
            ),
            "middle_name": sample_with_typos("Lee", "Caroline"),
            "last_name": sample_with_typos("O'Cabbage", "Abercrombie-Cabbagefield"),
        }
        for _ in range(330)
    ]
    return write_tables(tmp_path_factory.mktemp("crowd"), children=children)


@pytest.fixture(scope="module")
def all_pairs(spark, crowd_dir):
    """Map every pair of child IDs to its brute-force ``(score, is_candidate)``."""
    children = sorted(reports.normalised_children(spark, crowd_dir).collect())
    date_rank = {
        day: n
        for n, day in enumerate(sorted({child.birthdate for child in children} - {""}))
    }
    return {
        (a.child_id, b.child_id): (
            sum(
                brute_force.agree(a[name], b[name], percent)
                for name, percent in FIELD_WEIGHTS.items()
            ),
            bool(a.birthdate and b.birthdate)
            and abs(date_rank[a.birthdate] - date_rank[b.birthdate]) <= 1,
        )
        for a, b in combinations(children, 2)
    }


def get_matching_pairs(all_pairs, threshold):
    return [
        pair
        for pair, (score, is_candidate) in all_pairs.items()
        if is_candidate and score >= threshold
    ]


def groups(all_pairs, threshold):
    return brute_force.smallest_reachable(
        {child_id for pair in all_pairs for child_id in pair},
        get_matching_pairs(all_pairs, threshold),
    )


def test_finds_all_matching_pairs(spark, crowd_dir, all_pairs):
    expected = [
        (*pair, all_pairs[pair][0]) for pair in get_matching_pairs(all_pairs, 3)
    ]
    assert len(expected) > 200
    result_df = reports.match_pairs(spark, crowd_dir)
    assert (
        collect_sorted_rows(result_df, "child_id_a", "child_id_b", "score") == expected
    )


def test_sliced_link_expansion_returns_all_pairs(spark, crowd_dir, all_pairs):
    records_df = matching.prepare_records(
        matching.normalise_identities(Tables(spark, crowd_dir))
    )
    members_df, links_df = matching.materialise_candidate_links(records_df, 2)
    pairs_df = linkage.expand_links_to_pairs(
        records_df, members_df, links_df, matching.TEXT_FIELDS, rows_per_slice=2
    )
    assert collect_sorted_rows(pairs_df, "a.id", "b.id") == get_matching_pairs(
        all_pairs, 2
    )


def test_score_distribution_is_exact_without_enumerating_pairs(
    spark, crowd_dir, all_pairs
):
    counts = Counter(
        score for score, is_candidate in all_pairs.values() if is_candidate
    )
    expected = [
        (score, counts[score], len(get_matching_pairs(all_pairs, score)))
        for score in sorted(counts)
    ]
    assert collect_sorted_rows(reports.score_distribution(spark, crowd_dir)) == expected


def test_threshold_sweep_matches_brute_force(spark, crowd_dir, all_pairs):
    expected = []
    for threshold in range(1, 7):
        sizes = Counter(groups(all_pairs, threshold).values()).values()
        pair_count = len(get_matching_pairs(all_pairs, threshold))
        expected.append(
            (threshold, pair_count, len(sizes), sum(sizes) - len(sizes), max(sizes))
        )
    assert (
        collect_sorted_rows(reports.threshold_sweep(spark, crowd_dir, range(1, 7)))
        == expected
    )


@pytest.mark.parametrize("threshold", [3, 4])
def test_clusters_are_numbered_in_canonical_id_order(
    spark, crowd_dir, all_pairs, threshold
):
    canonical_ids = groups(all_pairs, threshold)
    cluster_ids = {
        canonical: n
        for n, canonical in enumerate(sorted(set(canonical_ids.values())), 1)
    }
    expected = sorted(
        (child, cluster_ids[canonical], child != canonical)
        for child, canonical in canonical_ids.items()
    )
    assert (
        collect_sorted_rows(jobs.child_dedup(spark, crowd_dir, threshold=threshold))
        == expected
    )


def test_missed_duplicates_match_high_scoring_non_candidate_pairs(
    spark, crowd_dir, all_pairs
):
    expected = [
        (*pair, score)
        for pair, (score, is_candidate) in all_pairs.items()
        if score >= 3 and not is_candidate
    ]
    assert len(expected) > 100
    assert (
        collect_sorted_rows(reports.missed_duplicates(spark, crowd_dir, score=3))
        == expected
    )


def test_large_duplicate_cluster_avoids_pair_explosion(spark, tmp_path):
    n_copies = 30_000
    children = [
        {
            "child_id": f"c{n:06d}",
            "birthdate": date(1900, 1, 1),
            "sasid": str(n),
            "first_name": "Placeholder" if n < n_copies else f"{n:x}",
            "last_name": "Placeholder",
        }
        for n in range(3 * n_copies)
    ]
    survey_rows = [
        {
            "row_id": n,
            "birth_date": "1/1/1900",
            "first_name": "placeholder",
            "last_name": "PLACEHOLDR",
        }
        for n in range(n_copies)
    ]
    data_dir = write_tables(tmp_path, children=children, survey_rows=survey_rows)
    mapping_df = jobs.child_dedup(spark, data_dir)
    assert collect_sorted_rows(
        mapping_df.agg(F.max("deduplicated_id"), F.count_if("is_duplicate"))
    ) == [(2 * n_copies + 1, n_copies - 1)]
    duplicate_pairs = n_copies * (n_copies - 1) // 2
    total_pairs = 3 * n_copies * (3 * n_copies - 1) // 2
    assert collect_sorted_rows(reports.score_distribution(spark, data_dir)) == [
        (2, total_pairs - duplicate_pairs, total_pairs),
        (3, duplicate_pairs, duplicate_pairs),
    ]
    link_counts_df = child_links(spark, data_dir).groupBy("child_id", "score").count()
    assert collect_sorted_rows(link_counts_df) == [("c000000", 3, n_copies)]


def test_long_name_typos_share_one_spelling_variant(spark):
    name = "Abercrombie-Smith"
    typos = {
        name[:pos] + letter + name[pos + 1 :]
        for pos in range(len(name))
        for letter in "uvwxyz"
    }
    records_df = create_small_df(
        spark, enumerate([name, name, *typos]), "id int, name string"
    )
    variants_df = linkage.with_spelling_variants(records_df, {"name": matching.WORDING})
    assert collect_sorted_rows(variants_df.select("name_spellings").distinct()) == [
        (["", name],)
    ]


def test_short_name_typos_have_few_variants_and_exact_pair_count(spark):
    name = "Margot-J"
    typos = {
        name[:pos] + letter + name[pos + n_deleted :]
        for pos in range(len(name) + 1)
        for letter in ["", *string.ascii_lowercase]
        for n_deleted in (0, 1)
    }
    values = [name, *typos]
    records_df = create_small_df(spark, enumerate(values), "id int, name string")
    variants_df = linkage.with_spelling_variants(records_df, {"name": matching.WORDING})
    assert (
        variants_df.agg(F.avg(F.size(F.array_compact("name_spellings")))).first()[0] < 6
    )
    blocked_df = variants_df.selectExpr("*", "'' AS place", "array(1) AS widths")
    links_df = linkage.build_cell_links(
        linkage.build_block_memberships(blocked_df, ["name"], ["place"])
    )
    expected_count = sum(
        brute_force.agree(a, b, 85) for a, b in combinations(values, 2)
    )
    assert collect_sorted_rows(links_df.agg(F.sum(linkage.pair_count()))) == [
        (expected_count,)
    ]


def test_scoped_similarity_join_matches_brute_force_across_text_lengths(spark):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("abc", k=length)) for length in (7, 13, 14, 18, 20, 33, 64)
    ]
    values = sorted(
        {
            ("name", rng.choice("xyz"), brute_force.add_typos(name, n_typos, rng))
            for name in names
            for n_typos in [0, 0, 1, 1, 1, 2, 3, 4] * 4
        }
    )
    df = create_small_df(spark, values, "field string, scope string, text string")
    result_df = self_join_similar_texts(df, {"name": matching.WORDING}, 2)
    assert collect_sorted_rows(result_df, "scope", "text", "other.text") == [
        (scope, a, b)
        for _, scope, a in values
        for _, other_scope, b in values
        if scope == other_scope and a != b and brute_force.agree(a, b, 85)
    ]


def test_candidate_pairs_require_shared_scope(spark):
    typos = [f"Annabel{chr(0x4E00 + n)}" for n in range(2_000)]
    values = [
        ("name", str(n), text)
        for n, typo in enumerate(typos)
        for text in (typo, "Annabel")
    ]
    df = create_small_df(spark, values, "field string, scope string, text string")
    assert find_self_join_candidates(df, {"name": matching.WORDING}, 2).count() == len(
        typos
    )


def test_child_dedup_accepts_csv_input(spark, empty_dir, tmp_path):
    csv_path = tmp_path / "children.csv"
    csv_path.write_bytes(
        b"child_id,organization_id,birthdate,sasid,unique_id,first_name,middle_name,last_name\r\n"
        b'b,1,2016-05-05,,,"ANNABEL",,Roe\r\na,2,2016-05-06,,,Anabel,,roe\r\nc,2,,,,Anabel,,roe'
    )
    jobs.child_dedup(spark, empty_dir, str(tmp_path), children_csv=str(csv_path))
    assert read_csv_output(tmp_path / "pii" / jobs.DEDUP_EXPORT) == [
        ["child_id", "deduplicated_id", "is_duplicate"],
        ["a", "1", "false"],
        ["b", "1", "true"],
        ["c", "2", "false"],
    ]


def test_mapping_update_merges_and_splits_clusters_and_is_idempotent(spark, tmp_path):
    late_entry = {"entered_at": datetime(2021, 1, 1, tzinfo=UTC)}

    def make_child(child_id, birthdate, first_name, **overrides):
        return {
            "child_id": child_id,
            "birthdate": birthdate,
            "first_name": first_name,
            "last_name": "Roe",
            **overrides,
        }

    children = [
        make_child("a", date(2010, 1, 1), "Zed"),
        make_child("b", date(2010, 1, 3), "Zed"),
        make_child("between", date(2010, 1, 2), "Other", **late_entry),
        make_child("x", BIRTH_DATE, "Annabelle"),
        make_child("y", BIRTH_DATE, "Anabella"),
        make_child("z", BIRTH_DATE, "Annabella", **late_entry),
    ]
    data_dir = write_tables(tmp_path / "in", children=children)
    out_dir = str(tmp_path / "out")
    assert collect_sorted_rows(jobs.mapping_update(spark, data_dir, out_dir)) == [
        ("a", "a", "a", "same"),
        ("b", "b", "a", "moved"),
        ("between", "between", None, "new"),
        ("x", "x", "x", "same"),
        ("y", "x", "y", "moved"),
        ("z", "x", None, "new"),
    ]
    table_path = tmp_path / "out" / "pii" / jobs.MAPPING_TABLE
    files_before = sorted(table_path.rglob("*.parquet"))
    assert (
        collect_sorted_rows(jobs.mapping_update(spark, data_dir, out_dir), "change")
        == [("same",)] * 6
    )
    assert sorted(table_path.rglob("*.parquet")) == files_before

    jobs.mapping_update(
        spark, write_tables(tmp_path / "fewer", children=children[:2]), out_dir
    )
    remaining_df = KeyedTable(
        spark, str(table_path), jobs.MAPPING_SCHEMA, ["child_id"]
    ).read()
    assert collect_sorted_rows(remaining_df, "child_id", "original_id") == [
        ("a", "a"),
        ("b", "a"),
    ]


def test_score_distribution_does_not_shuffle_record_ids(spark, crowd_dir):
    shuffles = get_shuffled_columns(reports.score_distribution(spark, crowd_dir))
    key_shuffles = [columns for columns in shuffles if "key" in columns]
    assert key_shuffles == [{"key", "subset", "cell"}]
