"""Multiset hash fingerprints of a text's paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of those
vectors modulo 2**16. The fingerprint is therefore independent of paragraph order and can be updated
incrementally by adding or subtracting paragraph vectors, without reading the rest of the text. See
Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (Eurocrypt 1997).

A paragraph is a non-empty line. Its 120 lanes are hex digits of its SHA-512 digest. Lane values are
small, so sums rarely overflow and the angle between two sums estimates text similarity. The
fingerprints distinguish texts reliably, but are not designed to resist adversarial collisions.

All functions are row-wise expressions, unaffected by ids, duplicate rows, other columns or empty
DataFrames. Null text is treated as empty; null fingerprints propagate as null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    conv,
    encode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

# Each word packs three lanes into a long, 20 bits apart, so one addition updates all three. The
# last word of a fingerprint holds the paragraph count modulo 2**60.
_NUM_WORDS = 40
_HEX_DIGITS = 15
_LANE_SHIFTS = (0, 20, 40)
_MODULUS = 2**16
_LANE_MASK = sum((_MODULUS - 1) << shift for shift in _LANE_SHIFTS)
_CARRY_MASK = sum(_MODULUS << shift for shift in _LANE_SHIFTS)
_DIGIT_MASK = sum(0xF << shift for shift in _LANE_SHIFTS)
_DIGITS_PER_LANE = 5
_COUNT_MODULUS = 2**60


def fingerprint(text: Column | str) -> Column:
    """Return the hex fingerprint of a text of any length. Empty text yields all zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    zero_vector = array_repeat(lit(0).cast("long"), _NUM_WORDS)

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        return zip_with(
            acc, _hash_paragraph(paragraph), lambda a, b: (a + b).bitwiseAND(_LANE_MASK)
        )

    def sum_and_count(items: Column) -> Column:
        return array_append(
            aggregate(items, zero_vector, add_paragraph), size(items).cast("long")
        )

    return _words_to_hex(_bind_once(paragraphs, sum_and_count))


def union(left: Column | str, right: Column | str) -> Column:
    """Combine two fingerprints into the fingerprint of both texts' paragraphs."""
    return _reduce_to_hex(
        zip_with(_hex_to_words(left), _hex_to_words(right), lambda a, b: a + b)
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract fingerprint ``right`` from ``left``, removing the paragraphs it represents."""
    # Set each lane's carry bit first so that subtraction never borrows from the adjacent lane.
    with_carry = transform(
        _hex_to_words(left),
        lambda word, index: word + when(index < _NUM_WORDS, _CARRY_MASK).otherwise(0),
    )
    return _reduce_to_hex(
        zip_with(with_carry, _hex_to_words(right), lambda a, b: a - b)
    )


def update_fingerprint(
    current: Column | str, deleted_text: Column | str, inserted_text: Column | str
) -> Column:
    """Update a fingerprint by removing the deleted paragraphs and adding the inserted ones."""
    return union(
        difference(current, fingerprint(deleted_text)), fingerprint(inserted_text)
    )


def estimate_cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts from fingerprints.

    Equal fingerprints return exactly 1. Otherwise an empty text returns 0, and the standard error
    is about 0.09 for unrelated texts and lower for similar ones.
    """

    def compute_cosine(vectors: Column) -> Column:
        a, b = vectors[0], vectors[1]
        return try_divide(
            _dot_product(a, b), sqrt(_dot_product(a, a)) * sqrt(_dot_product(b, b))
        )

    def score_pair(pair: Column) -> Column:
        estimate = _bind_once(transform(pair, _centred_lanes), compute_cosine)
        clipped = least(greatest(estimate, lit(0.0)), lit(1.0))
        return when(pair[0] == pair[1], 1.0).when(pair[0] != pair[1], clipped)

    return _bind_once(array(left, right), score_pair)


def _bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def _hash_paragraph(paragraph: Column) -> Column:
    def expand_to_lanes(digest: Column) -> Column:
        positions = (divmod(word, _DIGITS_PER_LANE) for word in range(_NUM_WORDS))
        shifted = (shiftright(digest[index], 4 * digit) for index, digit in positions)
        return array(*(word.bitwiseAND(_DIGIT_MASK) for word in shifted))

    return _bind_once(
        _hex_to_words(sha2(paragraph, 512), _NUM_WORDS // _DIGITS_PER_LANE),
        expand_to_lanes,
    )


def _hex_to_words(digits: Column | str, num_words: int = _NUM_WORDS + 1) -> Column:
    starts = sequence(lit(1), lit(num_words * _HEX_DIGITS), lit(_HEX_DIGITS))

    def parse_words(hex_bytes: Column) -> Column:
        chunks = transform(
            starts, lambda start: substring(hex_bytes, start, _HEX_DIGITS)
        )
        return transform(
            chunks, lambda chunk: conv(chunk.cast("string"), 16, 10).cast("long")
        )

    # Slicing binary data takes constant time, whereas slicing a string scans from the start.
    return _bind_once(encode(digits, "UTF-8"), parse_words)


def _words_to_hex(words: Column) -> Column:
    padded = transform(words, lambda word: lpad(F.hex(word), _HEX_DIGITS, "0"))
    return lower(array_join(padded, ""))


def _reduce_to_hex(words: Column) -> Column:
    def apply_modulus(word: Column, index: Column) -> Column:
        return word.bitwiseAND(
            when(index < _NUM_WORDS, _LANE_MASK).otherwise(_COUNT_MODULUS - 1)
        )

    return _words_to_hex(transform(words, apply_modulus))


def _centred_lanes(digits: Column) -> Column:
    """Return twice each lane's signed deviation from its expected value of 7.5 per paragraph."""

    def centre(words: Column) -> Column:
        expected = 15 * pmod(words[_NUM_WORDS], lit(2 * _MODULUS))

        def centre_word(word: Column) -> Column:
            values = (
                shiftright(word, shift).bitwiseAND(_MODULUS - 1)
                for shift in _LANE_SHIFTS
            )
            biased = (2 * value - expected + _MODULUS for value in values)
            return array(
                *(value.bitwiseAND(2 * _MODULUS - 1) - _MODULUS for value in biased)
            )

        return flatten(transform(F.slice(words, 1, _NUM_WORDS), centre_word))

    return _bind_once(_hex_to_words(digits), centre)


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0).cast("long"), lambda acc, product: acc + product)
