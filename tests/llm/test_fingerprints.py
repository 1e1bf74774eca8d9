"""Tests for quartile digests and fingerprint distance against reference implementations."""

import random
from itertools import product

import pyarrow as pa

from rentlens.llm import fingerprints
from rentlens.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    compute_digests,
    with_fingerprint,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.market import create_df


def codes(digest: str) -> list[int]:
    return [code for digit in digest[8:] for code in divmod(int(digit, 16), 4)]


def plain_codes(text: str) -> list[int]:
    data = text.encode() + bytes(4)
    bucket_counts = [0] * 256
    for i, (second_offset, third_offset, factor) in product(
        range(len(data) - 4), fingerprints._TRIPLETS
    ):
        bits = (
            (data[i] | data[i + second_offset] << 8 | data[i + third_offset] << 16)
            * factor
            % 2**32
        )
        bucket_counts[(bits ^ bits >> 15) * factor % 2**32 >> 24] += 1
    quartiles = sorted(bucket_counts)[63:192:64]
    return [sum(count > quartile for quartile in quartiles) for count in bucket_counts]


def reference_difference(left: str, right: str) -> int:
    fields = (slice(4, 6), slice(6, 7), slice(7, 8))
    deltas = [abs(int(left[field], 16) - int(right[field], 16)) for field in fields]
    distance = (left[:4] != right[:4]) + sum(
        12 * delta - 11 for delta in deltas if delta
    )
    distance += sum([0, 1, 2, 6][abs(a - b)] for a, b in zip(codes(left), codes(right)))
    return min(distance, MAX_DISTANCE)


def compute_differences(spark, pairs: list[tuple]) -> list[int | None]:
    pairs_df = create_df(
        spark, "n int, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    return [
        row[1]
        for row in to_sorted_tuples(
            pairs_df.select("n", fingerprint_distance("a", "b"))
        )
    ]


def test_quartile_codes_match_reference_regardless_of_batching():
    texts = [prose(random.Random(size), size) for size in (400, 0, 1, 30)] + [
        "\0\0é😀",
        "ab" * 999,
    ]
    batch_digests = compute_digests(pa.array(texts))
    assert batch_digests == [compute_digests(pa.array([text]))[0] for text in texts]
    assert list(map(codes, batch_digests)) == list(map(plain_codes, texts))


def test_distance_is_symmetric_bounded_and_zero_only_for_equal_digests(spark):
    rng = random.Random(4)
    texts = [prose(rng, size) for size in (0, 2, 20, 20, 300, 300, 350, 5000)]
    pairs = [
        *product(
            compute_digests(pa.array([*texts, apply_random_edits(texts[4], rng, 9)])),
            repeat=2,
        )
    ]
    expected = [reference_difference(*pair) for pair in pairs]
    assert compute_differences(spark, [*pairs, (pairs[0][0], None)]) == [
        *expected,
        None,
    ]
    assert [distance == 0 for distance in expected] == [a == b for a, b in pairs]
    assert max(expected) == MAX_DISTANCE


def test_distance_increases_with_edits_and_digest_covers_end_of_long_text(spark):
    rng = random.Random(5)
    text = prose(rng, 500)
    long_text = prose(rng, 200_000)
    edited_texts = [
        apply_random_edits(text, rng, num_edits) for num_edits in (0, 2, 30, 150, 500)
    ]
    original_digest, *edited_digests = compute_digests(pa.array([text, *edited_texts]))
    distances = compute_differences(
        spark, [(original_digest, digest) for digest in edited_digests]
    )
    assert (
        distances == sorted(set(distances))
        and distances[0] == 0
        and distances[1] < distances[-1] / 4
    )
    assert (
        len(set(compute_digests(pa.array([f"{long_text} one", f"{long_text} two"]))))
        == 2
    )


def test_computes_digest_for_every_edge_case_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]
    result_df = check_and_drop_colliding_columns(
        with_fingerprint(add_colliding_columns(documents(spark, rows), "fingerprint"))
    )
    text_digests = {(row.text or "", row.fingerprint) for row in result_df.collect()}
    assert result_df.count() == len(rows) and {
        len(digest) for _, digest in text_digests
    } == {136}
    assert (
        len(text_digests)
        == len({digest for _, digest in text_digests})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert with_fingerprint(documents(spark, [])).isEmpty()
