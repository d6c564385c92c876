"""Test SimHash fingerprints and the pigeonhole search against an all-pairs comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loanflow.llm.dedup.pigeonhole import (
    allocate_thresholds,
    unpack_bits,
    find_near_duplicate_pairs,
    fit_partitions,
    group_correlated_bits,
)
from loanflow.llm.dedup.simhash import drop_near_duplicates, near_duplicate_groups
from loanflow.sources.workspace import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words,
)
from tests.support import frame


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [xxh64_intdigest(" ".join(tokens[n : n + 3]).encode(), 42) for n in starts]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in bits)


def signed(value):
    return value - 2**64 * (value >> 63)


def generate_clustered_fingerprints(seed):
    """Generate tightly clustered and isolated fingerprints whose low 24 bits rarely vary."""
    rng, fingerprints = random.Random(seed), set()
    for size in [150, 40, *[2] * 150]:
        centre = rng.getrandbits(40) << 24
        for _ in range(size):
            flipped_bits = rng.sample(range(20, 64), rng.randint(0, 3))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    return list(map(signed, fingerprints))


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    partition_costs = list(
        np.cumsum(np.random.default_rng(0).exponential(size=(3, 4, 50)) ** 3, axis=1)
    )
    thresholds = allocate_thresholds(partition_costs)
    assert (thresholds.sum(axis=0) == 0).all()
    allocations = [units for units in product(range(4), repeat=3) if sum(units) == 3]
    for query, chosen in enumerate(thresholds.T + 1):
        costs = {
            units: sum(cost[u, query] for cost, u in zip(partition_costs, units))
            for units in allocations
        }
        assert tuple(chosen) == min(costs, key=costs.get)


def test_groups_correlated_bits():
    correlation = np.array(
        [[1.0 if a % 3 == b % 3 else 0.1 for a in range(12)] for b in range(12)]
    )
    assert all(
        len(set(group % 3)) == 1 for group in group_correlated_bits(correlation, 3)
    )


def test_skewed_bits_lead_to_unequal_thresholds(spark):
    fingerprints = generate_clustered_fingerprints(0)
    partitions, total = fit_partitions(frame(spark, fingerprint=fingerprints), 2)
    bits = unpack_bits(np.array(fingerprints))
    thresholds = allocate_thresholds(
        [partition.work(bits, total) for partition in partitions]
    )
    assert total == len(fingerprints)
    assert set(range(20)) <= set(partitions[0].bits)
    assert (thresholds[0] == -1).mean() > 0.5


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 1024), (2, 1024), (2, 60), (3, 1024)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, max_bucket):
    fingerprints = generate_clustered_fingerprints(distance)
    expected = {
        (high, low)
        for low, high in combinations(sorted(fingerprints), 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    }
    nodes_df = frame(spark, node=fingerprints, fingerprint=fingerprints)
    with scratch(spark, "test") as store:
        pairs_df = find_near_duplicate_pairs(nodes_df, distance, store, max_bucket)
        assert set(map(tuple, pairs_df.collect())) == expected


def test_groups_near_duplicates_transitively_and_keeps_one_row_per_group(spark):
    tokens, texts = words(0, 900), []
    for step in range(60):
        tokens[step * 15] = "changed"
        texts.append(" ".join(tokens))
    texts += [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo",
        "ONE two É",
        "one two é",
        generate_text(1, 40_000),
    ]
    rows = [*enumerate(texts), *((n, "one two") for n in range(100, 160))]
    rows += [
        (None, "one two"),
        (None, "all alone"),
        (500, "twice"),
        (500, "twice"),
        (500, "other"),
    ]

    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]
    component_ids = {
        value: min(
            (
                n
                for n, fingerprint in doc_fingerprints
                if fingerprint in members and n is not None
            ),
            default=None,
        )
        for value, members in components.items()
    }
    assert max(map(len, components.values())) > 3

    documents_df = corpus(spark, rows)
    expected = [
        (doc_id, signed(value), component_ids[value])
        for doc_id, value in doc_fingerprints
    ]
    assert collect_sorted_rows(near_duplicate_groups(documents_df)) == sort_rows(
        expected
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    representatives = {
        min(members): (component_ids[value],) for value, members in components.items()
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        representatives.values()
    )


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
