"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roadflow.llm import queries
from roadflow.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from roadflow.sources import workspace
from roadflow.sources.table import create_literal_df
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize_whitespace,
    stored_rows,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = tokenize_whitespace(text)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def compute_expected_components(
    fingerprints, max_distance: int
) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, (pair for pair in pairs if distance(*pair) <= max_distance)
    )


def compute_expected_groups(rows) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in rows
    ]
    components = compute_expected_components([bits for _, bits in fingerprints], 2)
    return [
        (
            doc_id,
            bits,
            min(
                (i for i, b in fingerprints if b in components[bits] and i is not None),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    ]


def make_near_duplicates(count: int) -> list[tuple]:
    words = generate_text(400, 7).split()
    return [
        (n, " ".join([*words[:n], "changed", *words[n + 1 :]])) for n in range(count)
    ]


def get_broadcast_join_keys(*plans: str) -> set[str]:
    """Return the first join key of each broadcast hash join in the plans."""
    return set(
        re.findall(r"BroadcastHashJoin \[(?:coalesce\()?(\w+)#", "\n".join(plans))
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"),
    [(0, 3), (1, 3), (2, 0), (2, 3), (2, 999), (3, 3), (3, 999), (4, 5)],
)
def test_edges_produce_same_components_as_brute_force(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(rng.choice([16, 64, 64])), rng.randint(1, max_distance + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_rows(
        find_near_duplicate_edges(fingerprints_df, max_distance, crowd).distinct()
    )
    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, max_distance)


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    """Comparing all pairs would generate 200 million candidates for each of 32 variants."""
    skewed_df = (
        spark.range(20_000)
        .selectExpr("shiftleft(xxhash64(id), 32) AS fingerprint")
        .distinct()
    )
    fingerprints = np.array(collect_rows(skewed_df)).ravel().view(np.uint64)
    expected_count = sum(
        int((np.bitwise_count(fingerprints[:n] ^ fingerprints[n]) <= 2).sum())
        for n in range(len(fingerprints))
    )
    assert find_near_duplicate_edges(skewed_df).distinct().count() == expected_count > 0


def test_variants_are_not_broadcast_even_for_small_fingerprint_file(spark):
    fingerprints_df = workspace.materialize(
        spark.range(1_000).selectExpr("xxhash64(id) AS fingerprint")
    )
    plan = get_physical_plan(find_near_duplicate_edges(fingerprints_df))
    assert "SortMergeJoin [variant" in plan and not get_broadcast_join_keys(plan)


def test_group_assignment_avoids_broadcast_joins(spark):
    groups_df = near_duplicate_groups(make_documents_df(spark, make_near_duplicates(3)))
    assert not get_broadcast_join_keys(get_physical_plan(groups_df))


def test_edge_case_groups_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicates(80),
        (90, "ONE  two"),
        (91, "one two"),
        (92, "a b c d"),
    ]
    expected = [
        (doc_id, signed(bits), canonical_id)
        for doc_id, bits, canonical_id in compute_expected_groups(rows)
    ]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows, "fingerprint", "words")),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicates(20),
        (None, "also without id"),
        (None, "twice over"),
    ]
    groups = compute_expected_groups(rows)
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, groups)
        if doc_id == canonical_id
    }
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, "key", "row", "text_hash")
    )
    assert_rows_equal(
        deduplicated_df, [(*row, "extra", "extra", "extra") for row in canonical_rows]
    )


def test_deduplication_does_not_broadcast_variants_or_per_group_rows(
    spark, monkeypatch
):
    plans, original_stored = [], workspace.stored

    def store_and_record_plan(df, path):
        plans.append(get_physical_plan(df))
        return original_stored(df, path)

    monkeypatch.setattr(workspace, "stored", store_and_record_plan)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")])
    )
    assert_rows_equal(deduplicated_df, [(1, "a b c"), (3, "d e f")])
    assert plans and not get_broadcast_join_keys(
        *plans, get_physical_plan(deduplicated_df)
    ) & {"variant", "root"}


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_finds_duplicates_in_sample_data(spark, data_root):
    groups = compute_expected_groups(
        stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in groups)
    expected = [
        (doc_id, f"{bits:016x}", canonical_id) for doc_id, bits, canonical_id in groups
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, str(data_root / "sf0.01")), expected
    )
