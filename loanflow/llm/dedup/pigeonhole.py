"""Hamming distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into partitions, each assigned a threshold of at least -1 such that
``sum(threshold + 1) == max_distance + 1``. Any two fingerprints within ``max_distance`` are then
within the threshold of at least one partition. Thresholds are chosen per fingerprint to minimize
the estimated cost. See Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, bit_count, col, explode, lit

from loanflow.errors import ConfigurationError
from loanflow.llm.core.workers import Batches, map_batches
from loanflow.sources.workspace import Store

MAX_BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 8
_HISTOGRAM_BITS = 11
# Cost of one probe, relative to verifying one candidate.
_PROBE_COST = 2
_BUCKET_KEYS = ["mask", "key"]


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, _FINGERPRINT_BITS
    )


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into segments small enough for exact histograms.

    ``shares[s][d, v]`` is the fraction of all fingerprints whose segment ``s`` differs from the
    value ``v`` in exactly ``d`` bits.
    """

    segments: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """The bit positions of all segments."""
        return np.concatenate(self.segments).tolist()

    def work(self, bits: np.ndarray, total: int) -> np.ndarray:
        """Estimate the candidate and probe cost per threshold (starting at -1) and fingerprint."""
        num_distances = len(self.shares[0])
        candidate_counts = np.zeros((num_distances, len(bits)))
        candidate_counts[0] = total
        for segment, frequencies in zip(self.segments, self.shares):
            selectivity = frequencies[:, _segment_value(bits, segment)]
            candidate_counts = np.array(
                [
                    np.sum(candidate_counts[: d + 1] * selectivity[d::-1], axis=0)
                    for d in range(num_distances)
                ]
            )
        probe_counts = np.array(
            [[comb(len(self.bits), d)] for d in range(num_distances)]
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                np.cumsum(candidate_counts + _PROBE_COST * probe_counts, 0),
            ]
        )


def find_near_duplicate_pairs(
    nodes: DataFrame,
    max_distance: int,
    store: Store,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every (``node``, ``other``) pair within ``max_distance``, possibly with duplicates.

    ``nodes`` is a materialized table with one ``node`` per distinct ``fingerprint``. Each probe
    matches at most ``max_bucket_size`` candidates: larger buckets are split by reapplying the
    pigeonhole principle to their unmasked bits. The result reads tables materialized by ``store``.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ConfigurationError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    if max_bucket_size < 2**max_distance:
        raise ConfigurationError(
            "max_bucket must be at least 2 to the power of max_distance"
        )
    partitions, total = fit_partitions(nodes, max_distance)
    schema = f"node {nodes.schema['node'].dataType.simpleString()}, fingerprint long"
    generate_probes = partial(_generate_probes, partitions, total)
    fingerprints = nodes.select("node", "fingerprint")
    probes = map_batches(
        fingerprints, generate_probes, f"{schema}, mask long, sought long"
    )
    masks = lit([_to_bitmask(partition.bits) for partition in partitions]).cast(
        "array<long>"
    )
    members = fingerprints.toDF("other", "sought").withColumn("mask", explode(masks))

    pair_dfs = []
    while True:
        probes, members = (
            df.withColumn("key", col("sought").bitwiseAND(col("mask")))
            for df in (probes, members)
        )
        hot_buckets = store(
            members.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_bucket_size)
        )
        if hot_buckets.isEmpty():
            remaining_pairs = _verify_candidates(probes, members, max_distance)
            return reduce(lambda acc, df: acc.union(df), pair_dfs, remaining_pairs)
        non_skewed_dfs = (
            df.join(hot_buckets, _BUCKET_KEYS, "anti") for df in (probes, members)
        )
        pair_dfs.append(_verify_candidates(*non_skewed_dfs, max_distance))
        sub_buckets = _with_finer_masks(hot_buckets, max_distance + 1)
        probes, members = (
            store(
                df.join(sub_buckets, _BUCKET_KEYS)
                .withColumn("mask", explode("finer"))
                .drop("finer")
            )
            for df in (probes, members)
        )


def fit_partitions(
    nodes: DataFrame, max_distance: int
) -> tuple[list[BitPartition], int]:
    """Return bit partitions with statistics over all fingerprints, and the fingerprint count."""
    agreement = _sum_count_vectors(
        nodes, _bit_agreement_matrix, _FINGERPRINT_BITS**2
    ).reshape(_FINGERPRINT_BITS, _FINGERPRINT_BITS)
    total = int(agreement[0, 0])
    segment_groups = [
        np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
        for bits in group_correlated_bits(np.abs(agreement), max_distance + 1)
    ]
    segments = [segment for group in segment_groups for segment in group]
    counts = _sum_count_vectors(
        nodes, partial(_segment_histograms, segments), len(segments) << _HISTOGRAM_BITS
    )
    histograms = iter(counts.reshape(len(segments), -1) / max(total, 1))
    partitions = [
        BitPartition(
            group,
            [
                _frequencies_by_distance(next(histograms), len(bits), max_distance)
                for bits in group
            ],
        )
        for group in segment_groups
    ]
    return partitions, total


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Split the bits evenly into groups, greedily adding the bit most correlated with each group.

    This concentrates skew in a few partitions, which the affected fingerprints can then skip.
    """
    unassigned = list(range(len(correlation)))
    groups = []
    for size in map(len, np.array_split(unassigned, num_groups)):
        group = []
        while len(group) < size:
            scores = correlation[np.ix_(group or unassigned, unassigned)].sum(axis=0)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return minimum-cost thresholds per partition and fingerprint that guarantee full recall.

    ``costs[p][u]`` is the cost of allocating ``u`` units (threshold ``u - 1``) to partition ``p``.
    Dynamic programming finds the cheapest allocation of each budget over each prefix of partitions.
    """
    num_budgets = len(costs[0])
    num_rows = costs[0].shape[1]
    min_costs, choices = costs[0], [
        np.repeat(np.arange(num_budgets)[:, None], num_rows, axis=1)
    ]
    for partition_costs in costs[1:]:
        options = [
            min_costs[budget::-1] + partition_costs[: budget + 1]
            for budget in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_budget = np.full(num_rows, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_budget, np.arange(num_rows)])
        remaining_budget = remaining_budget - allocations[-1]
    return np.array(allocations[::-1]) - 1


def _generate_probes(
    partitions: list[BitPartition], total: int, batches: Batches
) -> Batches:
    """Yield every variant within the allocated threshold, for each fingerprint and partition."""
    for batch in batches:
        bits = unpack_bits(batch["fingerprint"].to_numpy())
        thresholds = allocate_thresholds(
            [partition.work(bits, total) for partition in partitions]
        )
        for partition, threshold in zip(partitions, thresholds):
            for distance in range(threshold.max() + 1):
                rows = batch.filter(threshold >= distance)
                rows = rows.append_column(
                    "mask", np.full(len(rows), _to_bitmask(partition.bits))
                )
                for flipped_bits in combinations(partition.bits, distance):
                    probe_values = rows["fingerprint"].to_numpy() ^ _to_bitmask(
                        flipped_bits
                    )
                    yield rows.append_column("sought", probe_values)


def _verify_candidates(
    probes: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    query = col("fingerprint")
    candidate = col("sought")
    is_match = (candidate < query) & (
        bit_count(query.bitwiseXOR(candidate)) <= max_distance
    )
    return (
        probes.drop("sought")
        .join(members, _BUCKET_KEYS)
        .filter(is_match)
        .select("node", "other")
    )


def _with_finer_masks(buckets: DataFrame, num_splits: int) -> DataFrame:
    """Add ``finer``: the bucket mask extended by each of ``num_splits`` groups of unmasked bits."""
    single_bits = lit([_to_bitmask([bit]) for bit in range(_FINGERPRINT_BITS)]).cast(
        "array<long>"
    )
    unmasked_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(col("mask")) == 0)

    def extend_mask(split_index: int):
        split_bits = F.filter(
            unmasked_bits, lambda _, index: index % num_splits == split_index
        )
        return aggregate(split_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return buckets.select(
        *_BUCKET_KEYS, array(*map(extend_mask, range(num_splits))).alias("finer")
    )


def _sum_count_vectors(
    nodes: DataFrame, count_func: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the count vectors of length ``size`` from ``count_func`` over all fingerprints."""

    def sum_partition(batches: Batches) -> Batches:
        batch_counts = (
            count_func(unpack_bits(batch["fingerprint"].to_numpy()))
            for batch in batches
        )
        counts = sum(batch_counts, np.zeros(size, np.int64))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_sums = map_batches(
        nodes.select("fingerprint"), sum_partition, "cell long, count long"
    )
    indices, sums = partial_sums.groupBy("cell").sum("count").toArrow().columns
    totals = np.zeros(size, np.int64)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals


def _bit_agreement_matrix(bits: np.ndarray) -> np.ndarray:
    """Count agreements minus disagreements for each pair of bit positions."""
    signs = 2.0 * bits - 1
    return (signs.T @ signs).astype(np.int64).ravel()


def _segment_histograms(segments: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    segment_values = (_segment_value(bits, segment) for segment in segments)
    return np.concatenate(
        [np.bincount(values, minlength=2**_HISTOGRAM_BITS) for values in segment_values]
    )


def _frequencies_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(2**width)
    frequencies = np.zeros((max_distance + 1, len(values)))
    frequencies[0] = histogram[values]
    for bit in range(width):
        frequencies[1:] += frequencies[:-1, values ^ (1 << bit)]
    return frequencies


def _segment_value(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _to_bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )
