"""Exact substring deduplication of a corpus using sharded Aho-Corasick automata.

1. Assign each sliding window of words an *anchor* (minimizer): the smallest hash of its n-grams.
   Identical windows have identical anchors. Consecutive windows usually share an anchor and form
   a *segment* (also called a stretch).
2. Count the windows whose anchor occurs more than once. Merge adjacent windows that repeat in
   the same segments into one *passage*, extracted from a single representative segment.
3. Partition the passages into shards by anchor, and compile each shard into an automaton.
4. Scan the documents segment by segment. A segment can only match passages with the same anchor,
   so it is routed to a single shard and the cost stays linear in the corpus size.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    collect_set,
    count,
    lit,
    min_by,
    pmod,
    shiftright,
    size,
    split,
    struct,
    try_sum,
    xxhash64,
)

from rentlens.llm.tiles import TILE_COLUMNS, assign_tiles
from rentlens.llm.words import TokenizedTexts, as_lists, join_words, concat_ranges
from rentlens.llm.work import (
    ROW_KEY,
    add_columns,
    map_chunks,
    row_key,
    materialize,
    stored_steps,
    text_column,
)
from rentlens.operators.joins import cogroup
from rentlens.session import task_count

SHARD_WORDS = 250_000

_SPAN_TYPE = "struct<start: int, end: int>"
_SEGMENT_SCHEMA = "doc long, version int, anchor long, start int, n_words int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` as word offsets
    (zero-based, end exclusive), and ``text`` with the remaining words joined by single spaces.
    ``shard_words`` sets the size of each automaton and does not affect the result.

    Words are compared without normalisation. All occurrences are removed, including overlapping
    ones within a document, so no tie-breaking is needed. Texts are never truncated. Null or empty
    texts are returned as empty. Duplicate rows count as separate occurrences. Ids may be null or
    non-unique. Other columns are ignored.
    """
    keyed_docs = docs.select(col("doc_id").cast("long"), *row_key(), text_column())

    def find_duplicate_spans() -> DataFrame:
        segments = _find_candidate_segments(keyed_docs.drop("doc_id"), window)
        matches = _find_passage_occurrences(
            _find_repeated_passages(segments, window), segments, shard_words
        )
        return matches.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        )

    annotated_docs = keyed_docs.join(
        stored_steps(docs.sparkSession, find_duplicate_spans, "spans"), ROW_KEY, "left"
    )
    schema = f"n_words long, n_removed long, spans array<{_SPAN_TYPE}>, text string"
    return add_columns(annotated_docs, _remove_spans, schema, "text", *ROW_KEY)


def _find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return the segments with a repeated anchor, each with its ``text`` and all its ``starts``.

    Periodic text repeats the same segment many times, so segments are deduplicated per document.
    """

    def build_segments() -> DataFrame:
        segments = map_chunks(
            docs, partial(_anchor_windows, window), _SEGMENT_SCHEMA, "text"
        )
        segments = materialize(segments, "anchors")
        repeated_anchors = materialize(
            segments.groupBy("anchor").count().filter("count > 1"), "shared"
        )
        candidates = segments.join(repeated_anchors, "anchor", "left_semi").groupBy(
            *ROW_KEY
        )
        candidates = candidates.agg(
            collect_set(struct("anchor", "start", "n_words")).alias("wanted")
        )
        schema = "doc long, version int, anchor long, starts array<int>, n_words int, text string"
        texts = map_chunks(
            docs.join(materialize(candidates, "wanted"), ROW_KEY),
            _extract_segment_texts,
            schema,
            "text",
        )
        return texts.withColumn("id", xxhash64(*ROW_KEY, array_min("starts")))

    return stored_steps(docs.sparkSession, build_segments, "stretches")


def _anchor_windows(window: int, chunk: pa.RecordBatch) -> dict:
    words = TokenizedTexts(chunk["text"])
    ngram_size = max(window // 3, 1)
    hashes = words.phrase_hashes(
        np.arange(len(words.starts) - ngram_size + 1), ngram_size
    )
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.firsts, window_counts)
    anchor_positions = _sliding_argmin(hashes, window - ngram_size + 1)[window_starts]
    segment_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    rows = np.arange(len(chunk)).repeat(window_counts)[segment_starts]
    return {
        **{name: chunk[name].take(rows) for name in ROW_KEY},
        "anchor": hashes[anchor_positions[segment_starts]].view(np.int64),
        "start": window_starts[segment_starts] - words.firsts[rows],
        "n_words": np.diff(segment_starts, append=len(window_starts)) + window - 1,
    }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` values, computed by window doubling."""
    min_indices = np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        values = np.minimum(values[step:], values[:-step])
        min_indices = min_indices[:-step] + right_is_smaller * (
            min_indices[step:] - min_indices[:-step]
        )
        current_width += step
    return min_indices


def _extract_segment_texts(chunk: pa.RecordBatch) -> dict:
    words = TokenizedTexts(chunk["text"])
    rows = pc.list_parent_indices(chunk["wanted"]).to_numpy()
    anchors, starts, lengths = (
        field.to_numpy() for field in chunk["wanted"].flatten().flatten()
    )
    texts = words.phrases(words.firsts[rows] + starts, lengths)
    dedup_keys = (
        texts.dictionary_encode().indices.to_numpy() * np.int64(len(chunk)) + rows
    )
    _, first_indices, counts = np.unique(
        dedup_keys, return_index=True, return_counts=True
    )
    return {
        **{name: chunk[name].take(rows[first_indices]) for name in ROW_KEY},
        "anchor": anchors[first_indices],
        "starts": as_lists(starts[np.argsort(dedup_keys)], counts),
        "n_words": lengths[first_indices],
        "text": texts.take(first_indices),
    }


def _find_repeated_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return passages whose full matches cover every occurrence of a repeated window."""
    schema = "anchor long, window long, id long, offset int, copies int"
    segment_counts = stretches.select(
        "anchor", "id", size("starts").alias("copies"), "text"
    )
    repeated_windows = (
        map_chunks(segment_counts, partial(_hash_windows, window), schema, "text")
        .groupBy("anchor", "window")
        .agg(
            F.sum("copies").alias("occurrences"),
            count("*").alias("places"),
            try_sum(shiftright("id", 24)).alias("which"),
            F.min("id").alias("id"),
            min_by("offset", "id").alias("offset"),
        )
        .filter("occurrences > 1")
    )
    runs = repeated_windows.groupBy("anchor", "id", "places", "which").agg(
        F.min("offset").alias("first"),
        (F.max("offset") - F.min("offset") + window).alias("length"),
    )
    runs_with_text = materialize(runs, "runs").join(stretches, ["anchor", "id"])
    words = F.slice(split("text", " "), col("first") + 1, col("length"))
    passages = runs_with_text.select(
        "anchor",
        xxhash64("id", "first").alias("id"),
        col("length").alias("n_words"),
        array_join(words, " ").alias("text"),
    )
    return materialize(passages, "passages")


def _hash_windows(window: int, chunk: pa.RecordBatch) -> dict:
    words = TokenizedTexts(chunk["text"])
    counts = words.counts - window + 1
    return {
        **{
            name: chunk[name].to_numpy().repeat(counts)
            for name in ("anchor", "id", "copies")
        },
        "window": words.phrase_hashes(concat_ranges(words.firsts, counts), window).view(
            np.int64
        ),
        "offset": concat_ranges(0, counts),
    }


def _find_passage_occurrences(
    passages: DataFrame, stretches: DataFrame, shard_words: int
) -> DataFrame:
    """Return all occurrences of the passages that have more than one exact match."""
    total_words = stretches.agg(F.sum("n_words")).first()[0] or 0
    # Target two thirds of shard capacity, so only shards with a hot anchor need multiple tiles.
    shard = pmod("anchor", lit(3 * total_words // (2 * shard_words) + 1))
    sharded = [
        df.withColumn("shard", shard).drop("anchor") for df in (passages, stretches)
    ]
    tiled = assign_tiles(*sharded, "shard", "id", col("n_words") / shard_words)
    tiles = cogroup(
        *tiled, ["shard", *TILE_COLUMNS], task_count(stretches.sparkSession)
    )
    schema = "doc long, version int, passage long, start int, end int"
    matches = materialize(tiles.applyInArrow(_match_passages, schema), "matches")
    false_positives = materialize(
        matches.groupBy("passage").count().filter("count = 1"), "alarms"
    )
    return matches.join(false_positives, "passage", "left_anti")


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Run Aho-Corasick with one character per distinct passage word and one for all other words."""
    matches = np.empty((0, 3), np.int64)
    if len(passages) and len(stretches):
        patterns, texts = (
            TokenizedTexts(table["text"].combine_chunks())
            for table in (passages, stretches)
        )
        vocabulary = pc.unique(patterns.strings())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index, encoded in enumerate(
            _encode_words_as_chars(patterns, vocabulary)
        ):
            automaton.add_word(encoded, passage_index)
        automaton.make_automaton()
        hits = [
            (row, last_offset, passage_index)
            for row, encoded in enumerate(_encode_words_as_chars(texts, vocabulary))
            for last_offset, passage_index in automaton.iter(encoded)
        ]
        matches = np.array(hits, np.int64).reshape(-1, 3)

    starts = stretches["starts"].take(matches[:, 0]).combine_chunks()
    rows, last_offsets, passage_indices = matches[
        pc.list_parent_indices(starts).to_numpy()
    ].T
    ends = (starts.flatten().to_numpy() + last_offsets + 1).astype(np.int32)
    return pa.table(
        {
            **{name: stretches[name].take(rows) for name in ROW_KEY},
            "passage": passages["id"].take(passage_indices),
            "start": ends - passages["n_words"].to_numpy()[passage_indices],
            "end": ends,
        }
    )


def _encode_words_as_chars(words: TokenizedTexts, vocabulary: pa.Array) -> list[str]:
    code_points = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy() + 2
    encoded = code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    bounds = zip(words.firsts.tolist(), (words.firsts + words.counts).tolist())
    return [encoded[start:end] for start, end in bounds]


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = TokenizedTexts(chunk["text"])
    rows = np.arange(len(chunk)).repeat(words.counts)
    doc_offsets = words.firsts[pc.list_parent_indices(chunk["spans"]).to_numpy()]
    start_counts, end_counts = (
        np.bincount(bound.to_numpy() + doc_offsets, minlength=len(rows) + 1)[:-1]
        for bound in chunk["spans"].flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    n_removed = np.bincount(rows[is_removed], minlength=len(chunk))

    masked_rows = np.where(is_removed, rows, -1)
    starts = np.flatnonzero(is_removed & (np.diff(masked_rows, prepend=-1) != 0))
    ends = np.flatnonzero(is_removed & (np.diff(masked_rows, append=-1) != 0)) + 1
    bounds = [
        (bound - words.firsts[rows[starts]]).astype(np.int32)
        for bound in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": as_lists(spans, np.bincount(rows[starts], minlength=len(chunk))),
        "text": join_words(
            words.strings().filter(~is_removed), words.counts - n_removed
        ),
    }
