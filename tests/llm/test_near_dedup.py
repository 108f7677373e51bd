import re
from collections import defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from chaindesk.llm import hyperminhash, jobs, near_dedup, statements
from chaindesk.llm.components import connected_components
from chaindesk.llm.crowds import (
    find_oversized_neighbourhoods,
    split_oversized_neighbourhoods,
)
from chaindesk.llm.near_dedup import NearDedupConfig, near_duplicates
from tests.llm.support import (
    EDGE_CASE_IDS,
    VERY_LONG_TEXT,
    column,
    documents,
    edited,
    collect_sorted,
    make_edge_case_documents,
    random_text,
    run_sql,
    words,
)
from tests.support.comparison import assert_same_rows


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    } - {()}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force(texts, settings):
    shingle_sets = [shingles(text, settings.shingle_words) for text in texts]
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= settings.min_percent * len(a | b)
    )
    labels = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def make_overlapping_corpus():
    """Build near-duplicate clusters, transitive chains and shared passages, with many pairs above and below the threshold."""
    random = Random(0)
    base = random_text(random, 130)
    other_base = random_text(random, 130)
    passage = random_text(random, 60)
    tokens = words(random, 400)
    texts = [
        base,
        *(edited(random, base, random.randint(1, 5)) for _ in range(120)),
        *(edited(random, other_base, random.randint(1, 3)) for _ in range(60)),
        *(
            f"{passage} {random_text(random, random.randint(1, 40))}"
            for _ in range(100)
        ),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(tokens[:length]) for length in range(12)),
        *(random_text(random, random.randint(1, 80)) for _ in range(60)),
    ]
    texts += [
        text.replace(" ", "\t\n").replace("a", "A") for text in random.sample(texts, 40)
    ]
    random.shuffle(texts)
    return texts


def test_job_matches_reference_sql(spark, recorded_dir):
    assert_same_rows(
        jobs.near_dedup(spark, recorded_dir),
        run_sql(statements.NEAR_DUPLICATES, recorded_dir),
    )


@pytest.mark.parametrize(
    "settings",
    [
        NearDedupConfig(),
        NearDedupConfig(shingle_words=4, block_shingles=20_000),
        NearDedupConfig(
            shingle_words=3,
            min_percent=60,
            band_size=2,
            block_shingles=20_000,
            max_splits=0,
        ),
    ],
    ids=["defaults", "small blocks", "low threshold and no splits"],
)
def test_components_match_all_pairs_comparison(spark, beside_other_cases, settings):
    texts = make_overlapping_corpus()
    rows = beside_other_cases(
        lambda settings: collect_sorted(
            near_duplicates(documents(spark, texts), settings)
        )
    )
    assert [tuple(row.values()) for row in rows] == brute_force(texts, settings)


def test_pairs_match_at_threshold_but_not_just_below(spark):
    texts = []
    for pair_id in range(300):
        size = [5, 10, 50, 500][pair_id % 4]
        tokens = [f"w{pair_id}x{position}" for position in range(size + 4)]
        texts += [" ".join(tokens), " ".join(tokens[: -(size // 5) - (pair_id >= 200)])]
    labels = column(
        collect_sorted(near_duplicates(documents(spark, texts))), "component_id"
    )
    assert labels == [
        doc_id - doc_id % 2 if doc_id < 400 else doc_id for doc_id in range(600)
    ]


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    random = Random(1)
    tile_sizes = []
    compare_tiles = near_dedup._compare_tiles
    base = words(random, 120)
    passage = random_text(random, 100)

    def make_variant(n_edits):
        positions = random.sample(range(5, 115, 5), n_edits)
        return " ".join(
            f"edit{random.random()}" if position in positions else word
            for position, word in enumerate(base)
        )

    def record_tile_sizes(tiles, settings):
        tile_sizes.extend(
            row["count"]
            for row in tiles.groupBy("hood", "row", "column").count().collect()
        )
        return compare_tiles(tiles, settings)

    monkeypatch.setattr(near_dedup, "_compare_tiles", record_tile_sizes)
    duplicates = [*(make_variant(2) for _ in range(2000)), *[" ".join(base)] * 1000]
    below_threshold = [
        *(make_variant(3) for _ in range(2000)),
        *(f"{passage} {random_text(random, 25)}" for _ in range(2000)),
    ]
    rows = collect_sorted(
        near_duplicates(documents(spark, duplicates + below_threshold))
    )
    assert column(rows, "component_id") == [0] * 3000 + list(range(3000, 7000))
    assert sum(size**2 for size in tile_sizes) < 20 * len(rows)


@pytest.mark.parametrize("min_percent", [50, 80])
def test_splitting_keeps_similar_pairs_in_same_subgroup_or_linked(spark, min_percent):
    random, shingle_sets = Random(3), {}
    for group_id in range(40):
        base = set(range(random.randint(1, 40)))
        n_edits = random.randint(1, 12)
        for index in range(60):
            variant = base ^ set(
                random.sample(
                    range(random.choice([45, 400])),
                    random.randint(group_id % 3, n_edits + 1),
                )
            )
            shingle_sets[group_id, 100 * group_id + index] = variant or base
    rows = [
        (group_id, doc_id, doc_id, 1, sorted(shingles))
        for (group_id, doc_id), shingles in shingle_sets.items()
    ]
    members = spark.createDataFrame(
        rows, "hood long, doc_id long, label long, weight long, shingles array<long>"
    )

    split = split_oversized_neighbourhoods(
        members,
        find_oversized_neighbourhoods(members, 2),
        min_percent,
        block_shingles=2,
    )
    split_group_ids = {group_id for (group_id,) in split.split_hoods.collect()}
    links = dict(split.links.collect())
    subgroups = defaultdict(set)
    for subgroup_id, doc_id in split.parts.select("hood", "doc_id").collect():
        subgroups[doc_id].add(subgroup_id)
    assert len(split_group_ids) > 30
    for group_id in split_group_ids:
        for left_id, right_id in permutations(
            range(100 * group_id, 100 * group_id + 60), 2
        ):
            a = shingle_sets[group_id, left_id]
            b = shingle_sets[group_id, right_id]
            if 100 * len(a & b) >= min_percent * len(a | b):
                assert subgroups[left_id] & subgroups[right_id] or links.get(
                    left_id, left_id
                ) == links.get(right_id, right_id)
            else:
                assert links.get(left_id) != right_id


def test_handles_edge_case_rows(spark):
    rows = collect_sorted(near_duplicates(make_edge_case_documents(spark)))
    assert column(rows, "doc_id") == column(rows, "component_id") == EDGE_CASE_IDS
    assert column(rows, "n_shingles")[:3] == [0, 0, 0]
    assert rows[-1]["n_shingles"] == len(shingles(VERY_LONG_TEXT, 5))


def test_connected_components_handles_long_paths_and_hubs_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    random = Random(2)
    nodes = random.sample(range(-1000, 1000), 700)
    edges = [
        *zip(nodes[:199], nodes[1:200], strict=True),
        *((nodes[200], leaf) for leaf in nodes[200:400]),
    ]
    edges += [tuple(random.sample(nodes[400:], 2)) for _ in range(200)]
    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(8), "a", "b"
    )
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(roots.collect()) == sorted(expected.items())


def random_sets(random, shared, own, count):
    shared_hashes = random.integers(0, 2**64, shared, np.uint64)
    return [
        np.sort(np.append(shared_hashes, random.integers(0, 2**64, own, np.uint64)))
        for _ in range(count)
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash, larger_hash = (
        int(f"{5:08b}{bits}".ljust(64, "1"), 2)
        for bits in ("000" + "1" + "0000000110", "1")
    )
    (registers,) = hyperminhash.build_sketches(
        [np.array([min_hash, larger_hash], np.uint64)]
    )
    assert np.flatnonzero(registers).tolist() == [5]
    assert divmod(registers[5], 1024) == (3 + 1, 0b110)


@pytest.mark.parametrize(("shared", "own"), [(16, 2), (800, 100), (2000, 2000)])
def test_jaccard_estimates_are_unbiased(shared, own):
    random, estimates = np.random.default_rng(0), []
    for _ in range(100):
        registers = hyperminhash.build_sketches(random_sets(random, shared, own, 2))
        size = shared + own
        estimates.append(
            hyperminhash.estimate_jaccard(
                registers[0], size, registers[1:], np.array([size])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(shared / (shared + 2 * own), abs=0.01)
    assert np.std(estimates) < 0.04


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    registers = hyperminhash.build_sketches(
        random_sets(np.random.default_rng(1), 0, 5000, 300)
    )
    collisions = [
        np.count_nonzero(left == right) for left, right in combinations(registers, 2)
    ]
    assert hyperminhash.expected_collisions(5000, np.array([5000])) == pytest.approx(
        [np.mean(collisions)], rel=0.1
    )


def test_rejects_band_size_too_large_for_threshold():
    with pytest.raises(ValueError, match="band_size"):
        NearDedupConfig(min_percent=50)
