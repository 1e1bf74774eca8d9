"""Tests for MinHash near-deduplication against a brute-force pairwise comparison of documents."""

import random

import numpy as np
import pytest

from rentlens.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    cluster_all_pairs,
    jaccard,
    prose,
    random_words,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_groups_match_connected_components_of_similar_pairs(spark):
    rng = random.Random(3)
    originals = [prose(rng, 150) for _ in range(25)]
    texts = originals * 2 + [
        apply_random_edits(text, rng, rng.randint(1, 7)) for text in originals * 6
    ]
    edited_text, template = prose(rng, 100), prose(rng, 100)
    texts += [edited_text := apply_random_edits(edited_text, rng, 2) for _ in range(30)]
    texts += [apply_random_edits(template, rng, 2) for _ in range(80)]
    long_text = prose(rng, 40_000)
    words = random_words(rng, 44)
    texts += [
        long_text,
        apply_random_edits(long_text, rng, 50),
        long_text[: len(long_text) // 2],
    ]
    at_threshold = " ".join(words[:34])
    below_threshold = " ".join(words[11:])
    texts += [
        " ".join(words),
        at_threshold,
        below_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["Two  Words", "two\nwords", "ÉTÉ", "été", "a " * 5, "a " * 50, "a a a a"]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-7)]
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    group_by_doc = cluster_all_pairs(
        shingle_sets, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    )
    result_df = near_duplicate_groups(
        add_colliding_columns(documents(spark, rows), "kept", "signature")
    )
    assert to_sorted_tuples(result_df) == [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_by_doc[doc_id],
            doc_id == group_by_doc[doc_id],
        )
        for doc_id in shingle_sets
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = (prose(random.Random(seed), 60) for seed in range(2))
    rows = [(2, text), (2, text), (5, f"{text} more"), (None, text), (None, other_text)]
    rows += [(7, None), (8, None), (9, "")]
    deduplicated_df = check_and_drop_colliding_columns(
        drop_near_duplicates(add_colliding_columns(documents(spark, rows)))
    )
    assert to_sorted_tuples(deduplicated_df) == [
        (None, other_text),
        (2, text),
        (7, None),
        (8, None),
        (9, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_pairs_within_hamming_radius_share_an_index_key(errors):
    config = NearDedupConfig(chunk_errors=errors)
    rng = np.random.default_rng(0)
    probes = np.array(config.probes)
    for _ in range(200):
        # Mismatches spread evenly across the chunks are the worst case for the index.
        ranks = rng.random((config.chunks, config.chunk_size)).argsort(axis=1)
        mismatch_mask = (ranks <= errors).ravel()
        assert (
            mismatch_mask.sum() == config.radius + 1
            and mismatch_mask[probes].any(axis=1).all()
        )
        mismatch_mask[rng.choice(np.flatnonzero(mismatch_mask))] = False
        assert not mismatch_mask[probes].any(axis=1).all()
