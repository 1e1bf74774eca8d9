"""TLSH-style similarity digests from hashed byte triplets (Oliver, Cheng and Chen, 2013).

A digest has 136 hex digits: a checksum (4), the log-scaled length (2), two quartile ratios
(1 each), and two bits for each of 256 buckets that encode the quartile of its count.
"""

import zlib
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    conv,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from rentlens.llm.words import concat_utf8_bytes, concat_ranges
from rentlens.llm.work import add_columns, text_column

MAX_DISTANCE = 400

_BUCKETS = 256
_WINDOW = 5
_HEADER_DIGITS = 8
_LENGTH_STEP = 1.25
_LOW_BITS_MASK = 0x55555555

# Window offsets of each triplet's second and third bytes, and an odd hash multiplier.
_TRIPLETS = (
    (1, 2, 0x9E3779B1),
    (1, 3, 0x85EBCA77),
    (1, 4, 0xC2B2AE3D),
    (2, 3, 0x27D4EB2F),
    (2, 4, 0x165667B1),
    (3, 4, 0xCC9E2D51),
)


def with_fingerprint(
    df: DataFrame, input_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the digest of each full text as ``output_col``, replacing any column of that name.

    Identical texts, including duplicate rows, get identical digests. Null is treated as empty text.
    Texts of any length get a digest, but similarity is unreliable below about 50 bytes.
    """
    texts = df.withColumn(input_col, text_column(input_col))
    schema = f"{output_col} string"
    return add_columns(
        texts,
        lambda chunk: {output_col: compute_digests(chunk[input_col])},
        schema,
        input_col,
    )


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests: 0 only if identical, and capped at MAX_DISTANCE.

    Each bucket contributes its quartile difference, doubled for opposite quartiles. The length and
    each quartile ratio add 1 for the first step of difference and 12 for each additional step.
    Returns null if either digest is null.
    """

    def parse_fields(offset: int, n_digits: int) -> list[Column]:
        hex_fields = [
            substring(digest, offset + 1, n_digits) for digest in (left, right)
        ]
        return [conv(hex_field, 16, 10).cast("long") for hex_field in hex_fields]

    def header_distance(a: Column, b: Column) -> Column:
        return greatest(F.abs(a - b), 12 * F.abs(a - b) - 11)

    def bucket_distance(a: Column, b: Column) -> Column:
        diff_bits = a.bitwiseXOR(b)
        low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
        high = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
        # If both bits differ, the quartiles are either the two middle or the two outer ones.
        three_apart = low.bitwiseAND(high).bitwiseAND(
            bitwise_not(a.bitwiseXOR(shiftright(a, 1)))
        )
        two_apart = high.bitwiseAND(bitwise_not(low))
        return bit_count(low) + 2 * bit_count(two_apart) + 5 * bit_count(three_apart)

    checksums = parse_fields(0, 4)
    terms = [(checksums[0] != checksums[1]).cast("int")]
    terms += [
        header_distance(*parse_fields(*span)) for span in ((4, 2), (6, 1), (7, 1))
    ]
    terms += [
        bucket_distance(*parse_fields(_HEADER_DIGITS + i, 8))
        for i in range(0, _BUCKETS // 2, 8)
    ]
    distance = least(reduce(add, terms), lit(MAX_DISTANCE)).cast("int")
    return when(isnotnull(left) & isnotnull(right), distance)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert ``fingerprint_distance`` to a score from 0 (unrelated) to 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def compute_digests(texts: pa.Array) -> list[str]:
    data, offsets = concat_utf8_bytes(texts, padding="\0" * (_WINDOW - 1))
    lengths = np.diff(offsets) - (_WINDOW - 1)
    counts = _count_triplets(data, offsets)
    quartiles = np.sort(counts)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None]).sum(axis=2)
    bodies = (codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]).astype(np.uint8)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    log_lengths = np.ceil(np.log1p(lengths) / np.log(_LENGTH_STEP)).astype(int)
    checksums = [
        zlib.crc32(data[start : start + length]) % 2**16
        for start, length in zip(offsets, lengths)
    ]
    return [
        f"{checksum:04x}{log_length:02x}{q1_ratio:x}{q2_ratio:x}{body.tobytes().hex()}"
        for checksum, log_length, (q1_ratio, q2_ratio), body in zip(
            checksums, log_lengths, ratios, bodies
        )
    ]


def _count_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets per text and hash bucket over the sliding windows that start in each text."""
    n_texts = len(offsets) - 1
    n_windows = len(data) - (_WINDOW - 1)
    rows = np.arange(n_texts).repeat(np.diff(offsets))
    rows[concat_ranges(offsets[1:] - (_WINDOW - 1), np.full(n_texts, _WINDOW - 1))] = (
        n_texts
    )
    rows = rows[:n_windows] * _BUCKETS
    data_u32 = data.astype(np.uint32)
    counts = np.zeros((n_texts + 1) * _BUCKETS, np.int64)
    for second, third, multiplier in _TRIPLETS:
        hashes = (
            data_u32[:n_windows]
            | data_u32[second:][:n_windows] << 8
            | data_u32[third:][:n_windows] << 16
        )
        hashes *= np.uint32(multiplier)
        hashes ^= hashes >> 15
        hashes *= np.uint32(multiplier)
        counts += np.bincount(rows + (hashes >> 24), minlength=len(counts))
    return counts.reshape(-1, _BUCKETS)[:n_texts]
