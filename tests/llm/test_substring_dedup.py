"""Compare substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter
from itertools import groupby

import pytest

from rentlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    add_colliding_columns,
    words_of,
)


def brute_force(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words_of(text))
    )
    results = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, len(words), len(removed), spans, deduplicated_text] += 1
    return results


@pytest.mark.parametrize(
    ("window", "shard_words"), [(35, 250_000), (8, 1500), (1, 20_000)]
)
def test_removes_all_occurrences_of_repeated_windows(spark, window, shard_words):
    rng = random.Random(window)
    passages = [
        prose(rng, max(size, 1)) for size in (window - 1, window, window + 1, 60, 200)
    ]
    texts = [
        f"{prose(rng, rng.randrange(40))} {passage}\n{prose(rng, rng.randrange(40))}"
        for passage in passages * 3 + [passages[3]] * 60
    ]
    texts += [apply_random_edits(passages[4], rng, 4) for _ in range(20)]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(3)]
    phrase = prose(rng, window)
    texts += [
        f"{phrase} between {phrase}",
        "echo " * (window + 1),
        "once " * window,
        "tick tock " * 4000,
    ]
    texts += [
        passages[3].upper(),
        f"{prose(rng, 30_000)} {passages[2]}",
        *EDGE_CASE_TEXTS,
    ]
    duplicate = (500, prose(rng, 50))
    rows = [
        *enumerate(texts),
        duplicate,
        duplicate,
        (500, prose(rng, 50)),
        (None, passages[4]),
    ]
    docs = add_colliding_columns(documents(spark, rows), "n_words", "anchor")
    result_rows = remove_repeated_passages(docs, window, shard_words).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.text) for row in result_rows
    )
    assert actual == brute_force(rows, window)


def test_handles_empty_input_and_documents_shorter_than_window(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    result_df = remove_repeated_passages(documents(spark, [(1, "a  b"), (2, None)]))
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 2, 0, [], "a b"),
        (2, 0, 0, [], ""),
    ]
