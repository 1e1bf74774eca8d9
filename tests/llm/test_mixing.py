"""Tests for source mixing: target sizes against a reference, and copy counts per sampling rate."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rentlens.llm import mixing, queries
from tests.compare import to_pandas_df, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)
from tests.market import create_df

SCHEMA = "doc_id long, text string, source string"


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sizes.total() - sum(targets.values())
        shares = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def compute_sampling_rates(docs_df):
    return mixing.with_target_sizes(
        mixing.with_cycling_weights(mixing.compute_source_sizes(docs_df))
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(cramped):
    sizes = {
        "hot": 3000,
        "": 1,
        "Z": 40,
        "a": 150,
        "é": 260,
        "￮": 900,
        "😀": 500,
        None: 700,
    }
    rows = [
        (doc_id, "word " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (20, None, "wordless"),
        rows[2],
    ]
    row_by_source = {
        row.source: row
        for row in compute_sampling_rates(create_df(cramped, SCHEMA, rows)).collect()
    }
    targets = {source: row.target for source, row in row_by_source.items()}
    assert targets == pytest.approx(reference_targets(rows))
    assert (
        row_by_source["wordless"].rate == 0
        and max(row.rate for row in row_by_source.values()) == 3
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_copy_count_is_rate_with_seeded_stochastic_rounding(request, session):
    spark = request.getfixturevalue(session)
    rates = {"hot": 0.25, "": 2.0, None: 1.5, "none": 0.0}
    rows = [
        (doc_id, None, source)
        for doc_id, source in enumerate([*rates, "hot", "unknown"] * 2000)
    ]
    docs_df = add_colliding_columns(create_df(spark, SCHEMA, rows), "copy")
    rates_df = create_df(spark, "source string, rate double", [*rates.items()])
    mixed_rows = to_sorted_tuples(
        check_and_drop_colliding_columns(mixing.mix_sources(docs_df, rates_df))
    )
    copy_counts = Counter(row[0] for row in mixed_rows)
    for source, rate in [*rates.items(), ("unknown", 0)]:
        counts = [
            copy_counts[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert set(counts) == {rate // 1, -(-rate // 1)}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.03)
    assert all(
        1 <= copy_number <= copy_counts[doc_id]
        for doc_id, _, _, copy_number in mixed_rows
    )
    assert len({*mixed_rows}) == len(mixed_rows)
    assert (
        to_sorted_tuples(
            check_and_drop_colliding_columns(
                mixing.mix_sources(docs_df.repartition(5), rates_df)
            )
        )
        == mixed_rows
    )
    assert (
        to_sorted_tuples(
            check_and_drop_colliding_columns(
                mixing.mix_sources(docs_df, rates_df, seed=1)
            )
        )
        != mixed_rows
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (None, "y" * 70_000, "s"), (2, "", "s")]
    docs_df = create_df(spark, SCHEMA, rows)
    empty_df = create_df(spark, SCHEMA, [])
    assert to_sorted_tuples(
        mixing.mix_sources(docs_df, compute_sampling_rates(docs_df)).drop("copy")
    ) == to_sorted_tuples(docs_df)
    assert mixing.mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()


def test_mixture_approximates_target_sizes_on_sample_data(spark, sample_dir):
    folder = sample_dir / "sf0.1"
    columns = ["doc_id", "text", "source"]
    rows = to_sorted_tuples(
        pq.read_table(folder / "documents.parquet", columns=columns)
    )
    mixture_pdf = to_pandas_df(queries.source_mixture(spark, str(folder))).sort_values(
        "doc_id"
    )
    assert mixture_pdf["size"].tolist() == [len(words_of(text)) for _, text, _ in rows]
    assert (mixture_pdf.taken <= 3 * mixture_pdf["size"]).all()
    targets = reference_targets(rows)
    for source, source_pdf in mixture_pdf.groupby("source"):
        assert source_pdf.target.tolist() == pytest.approx(
            [targets[source]] * len(source_pdf)
        )
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            < 2 * (source_pdf["size"] ** 2).sum() ** 0.5
        )
