"""Partition a corpus into contiguous ID ranges with roughly equal amounts of text."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    from_json,
    get,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from loanflow.operators.ordered import bisect_boundaries

RANGE_BYTES = 16 * 2**20

_SAMPLES_PER_RANGE = 16
_MAX_SAMPLES = 2**20
_BYTES_PER_ROW = 32


def uniform_hash(value: Column | str) -> Column:
    """Hash a value to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(value), 11) / 2**53


def corpus_sort_key() -> Column:
    """Return the document sort key: ``doc_id`` (nulls first), then the hash of ``text``.

    The hash allows a heavily skewed ID to be split across ranges.
    """
    return array(col("doc_id").cast("long"), xxhash64("text"))


@dataclass(frozen=True)
class IdRanges:
    """Range partition boundaries over ``corpus_sort_key``.

    ``last_places[n]`` is the inclusive upper bound of range ``n``. A final range holds the rest.
    """

    last_places: list[list[int | None]]

    @classmethod
    def draw(cls, documents: DataFrame, range_bytes: int = RANGE_BYTES) -> "IdRanges":
        """Sample range boundaries from ``doc_id`` and ``text``, independent of input partitioning.

        The sample is capped at about a million keys, so beyond a terabyte the ranges grow in size.
        """
        row_bytes = zeroifnull(octet_length("text")).cast("long") + _BYTES_PER_ROW
        max_probability = lit(_MAX_SAMPLES / max(documents.count(), 1))
        probability = least(
            row_bytes * (_SAMPLES_PER_RANGE / range_bytes), max_probability
        )
        sampled_keys = documents.filter(
            uniform_hash(corpus_sort_key()) < probability
        ).agg(sort_array(collect_set(corpus_sort_key())).alias("places"))

        def is_boundary(_: Column, index: Column) -> Column:
            return ((index + 1) % _SAMPLES_PER_RANGE == 0) & (
                index + 1 < size("places")
            )

        return cls(sampled_keys.select(F.filter("places", is_boundary)).first()[0])

    def __len__(self) -> int:
        return len(self.last_places) + 1

    def number(self, key: Column) -> Column:
        """Return the index of the range containing a sort key."""
        return bisect_boundaries(
            self._limits(), len(self.last_places), lambda bound: bound < key
        )

    def last_place(self, range_index: Column) -> Column:
        """Return a range's inclusive upper bound, or null for the last range."""
        return get(self._limits(), range_index)

    def _limits(self) -> Column:
        return from_json(lit(json.dumps(self.last_places)), "array<array<long>>")
