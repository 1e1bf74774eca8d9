"""End-to-end tests for the five-stage corpus pipeline. Injected documents are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rentlens.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import EDGE_CASE_TEXTS, INTERNAL_COLUMN_NAMES, words_of
from tests.llm.test_bpe import expected_ids

INJECTED_ID_OFFSET = 10**6


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Sample corpus plus edge cases, colliding columns and copies of its longest clean document."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(sample_dir / "sf0.01" / "documents.parquet")
    labels = pq.read_table(sample_dir / "sf0.01" / "labels.parquet")
    clean_ids = {
        row["doc_id"]
        for row in labels.to_pylist()
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    clean_rows = [
        row for row in docs.sort_by("n_chars").to_pylist() if row["doc_id"] in clean_ids
    ]
    longest_row = clean_rows[-1]
    duplicate_row = clean_rows[-2]
    # The single-line copy survives line deduplication, so the next stage has to remove it.
    texts = [
        longest_row["text"],
        longest_row["text"].replace("\n", " "),
        *EDGE_CASE_TEXTS,
    ]
    injected = [
        {"doc_id": INJECTED_ID_OFFSET + i, "text": text} for i, text in enumerate(texts)
    ]
    docs = pa.concat_tables(
        [docs, pa.Table.from_pylist([*injected, duplicate_row, {}], docs.schema)]
    )
    for name in [*INTERNAL_COLUMN_NAMES, "selected", "copy", "n_tokens"]:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(spark, corpus_dir) -> list[pa.Table]:
    """Run the pipeline once and return each stage's input, followed by the final output."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            stage_inputs.append(docs.toArrow())
            return stage(session, docs, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        output = corpus_pipeline.run(spark, str(corpus_dir)).toArrow()
    return [*stage_inputs, output]


def count_doc_ids(table: pa.Table) -> Counter:
    return Counter(table["doc_id"].to_pylist())


def test_each_stage_receives_previous_stage_output(results):
    assert [table.column_names for table in results[1:-1]] == [DOCUMENT_COLUMNS] * 4
    for before, after in zip(results, results[1:5]):
        assert count_doc_ids(after).keys() < count_doc_ids(before).keys()


def test_filters_out_junk_toxic_and_blank_documents(results, corpus_dir):
    retained_ids = count_doc_ids(results[1])
    labels = pq.read_table(corpus_dir / "labels.parquet").to_pandas()
    retention = (
        labels.doc_id.isin(retained_ids)
        .groupby((labels.quality == 1) & (labels.toxic == 0))
        .mean()
    )
    assert retention[True] > 0.98 and retention[False] < 0.1
    assert all(map(words_of, results[1]["text"].to_pylist()))


def test_deduplicates_lines_across_documents(results):
    texts = dict(zip(*[results[2][name].to_pylist() for name in ("doc_id", "text")]))
    line_counts = Counter(
        line for text in texts.values() for line in text.split("\n") if words_of(line)
    )
    assert set(line_counts.values()) == {1} and INJECTED_ID_OFFSET in count_doc_ids(
        results[1]
    ) - count_doc_ids(results[2])
    assert all(len(row["text"]) == row["n_chars"] for row in results[2].to_pylist())


def test_removes_near_duplicates_and_duplicate_rows(results):
    assert INJECTED_ID_OFFSET + 1 in count_doc_ids(results[2]) - count_doc_ids(
        results[3]
    )
    assert (
        max(count_doc_ids(results[2]).values()),
        max(count_doc_ids(results[3]).values()),
    ) == (2, 1)


def test_tokenises_every_document_copy_in_mixture(results):
    assert set(count_doc_ids(results[4]).values()) == {1, 2, 3} and count_doc_ids(
        results[5]
    ) == count_doc_ids(results[4])
    texts = {row["doc_id"]: row["text"] for row in results[3].to_pylist()}
    for row in results[5].to_pylist():
        assert (
            row["token_ids"] == expected_ids(texts[row["doc_id"]])
            and row["decodes_back"]
        )


def test_empty_corpus_produces_empty_output(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(corpus_dir / name).slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
