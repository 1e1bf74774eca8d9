"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
import string

from pyspark.sql.functions import encode

from rentlens.llm import line_dedup, work
from rentlens.llm.line_dedup import LineMatchConfig, dedup_lines
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    cluster_all_pairs,
    jaccard,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)
from tests.market import create_df
from tests.plans import capture_plans, final_plan

RESULT_SCHEMA = "doc_id long, text string, n_lines long, n_removed long"


def brute_force(
    rows: list[tuple], config: LineMatchConfig = LineMatchConfig()
) -> list[tuple]:
    size = config.shingle_chars
    docs = [
        (2**63 if doc_id is None else doc_id, text.split("\n") if text else [])
        for doc_id, text in rows
    ]
    lines = {line for _, lines in docs for line in lines if words_of(line)}
    shingle_sets = {
        line: {line[i : i + size] for i in range(len(line) - size + 1)}
        for line in lines
    }
    cluster_by_line = cluster_all_pairs(
        lines,
        lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= config.threshold,
    )
    first_doc_by_cluster = {
        cluster_by_line[line]: doc_key
        for doc_key, doc_lines in sorted(docs, reverse=True)
        for line in lines & {*doc_lines}
    }
    results = []
    for (doc_id, text), (doc_key, doc_lines) in zip(rows, docs):
        clusters = [cluster_by_line.get(line) for line in doc_lines]
        retained_lines = [
            line
            for i, (line, cluster) in enumerate(zip(doc_lines, clusters))
            if cluster is None
            or (first_doc_by_cluster[cluster], clusters.index(cluster)) == (doc_key, i)
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return results


def test_keeps_one_line_per_connected_component(spark):
    rng = random.Random(2)
    originals = [prose(rng, rng.choice([3, 8, 30, 60])) for _ in range(60)]
    lines = originals * 2 + [
        apply_random_edits(line, rng, rng.randint(1, 3)) for line in originals * 4
    ]
    edited_line = prose(rng, 40)
    lines += [edited_line := apply_random_edits(edited_line, rng, 1) for _ in range(40)]
    lines += [f"Share this page with a friend, item {i}" for i in range(60)]
    long_line = prose(rng, 12_000)
    lines += [
        long_line,
        apply_random_edits(long_line, rng, 5),
        *["", " \r", "Home", "home", "😀" * 9] * 9,
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "twice\ntwice\n"], start=-3
        )
    ]
    rows += [
        rows[0],
        (-3, "Home\nits own line"),
        (None, f"{texts[5]}\nonly here"),
        (None, None),
    ]
    result_df = dedup_lines(
        add_colliding_columns(documents(spark, rows), "n_lines", "lines")
    )
    result_df = check_and_drop_colliding_columns(result_df).drop("lines")
    expected = brute_force(rows)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        create_df(spark, RESULT_SCHEMA, expected)
    )
    assert sum(row[3] for row in expected) > len(lines) - len(set(lines)) + 150


def test_similarity_threshold_is_inclusive(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (1, letters),
        (2, letters[:22]),
        (3, letters.upper()),
        (4, letters.upper()[:21]),
    ]
    assert [
        row[3] for row in to_sorted_tuples(dedup_lines(documents(spark, rows)))
    ] == [0, 1, 0, 0]


def test_finds_all_duplicates_among_lines_with_few_shingles(spark):
    rng, lines = random.Random(3), []
    for length, trim_chars in [(11, 1), (16, 2), (26, 4), (61, 11)] * 40:
        line = "".join(rng.choices(string.ascii_letters, k=length))
        lines += [line, line[:-trim_chars], line[trim_chars + 1 :]]
    for _ in range(40):
        separator = "".join(rng.sample(string.punctuation, 4)) * 30
        lines += [separator, f"{separator}x"]
    rows = list(enumerate(lines))
    expected = brute_force(rows)
    assert to_sorted_tuples(dedup_lines(documents(spark, rows))) == expected
    assert sum(row[3] for row in expected) == 200


def test_empty_input_returns_empty_result_with_expected_schema(spark):
    result_df = dedup_lines(documents(spark, []))
    assert (
        result_df.dtypes == create_df(spark, RESULT_SCHEMA, []).dtypes
        and result_df.isEmpty()
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    steps = []
    original_materialize = work.materialize_steps

    def spy_materialize(session, build, label):
        return original_materialize(
            session, lambda: steps.append(build()) or steps[-1], label
        )

    monkeypatch.setattr(work, "materialize_steps", spy_materialize)
    texts = [f"The same long opening of a line, {i}" for i in range(9)]
    steps.append(dedup_lines(documents(spark, enumerate(texts))))
    plans = "".join(step._jdf.queryExecution().sparkPlan().toString() for step in steps)
    assert len(steps) > 3 and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", plans
    )


def test_minhash_signatures_use_shingle_chunks_and_match_reference(spark):
    config = LineMatchConfig()
    text = prose(random.Random(4), 300)
    sizes = (1, 7, 8, 14, 15, 22, 23, 24, 38, 39, 200, 900)
    rows = [(size, f"😀{text}"[:size]) for size in sizes]
    lines_df = create_df(spark, "id long, line string", rows * 2)
    chars_df = lines_df.select("id", encode("line", "UTF-32").alias("chars"))
    hashes_by_id = dict(chars_df.select("id", config.shingles("chars")).collect())
    signatures_df = line_dedup._compute_minhash_signatures(lines_df, config)
    assert len(signature_rows := signatures_df.collect()) == len(rows)
    for line_id, num_copies, num_shingles, *slots in signature_rows:
        hashes = [h % 2**64 >> 33 for h in hashes_by_id[line_id]]
        assert (num_copies, num_shingles) == (2, len(hashes))
        assert slots == [
            min((h for h in hashes if h % 40 == slot), default=None)
            for slot in range(40)
        ]
    plan = signatures_df._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"explode\(sequence\(1, \S+, Some\(32\)", plan)


def test_slot_minima_are_computed_without_per_shingle_conditionals(spark):
    config = LineMatchConfig(bands=17)
    text = prose(random.Random(5), 20)
    lines_df = create_df(spark, "id long, line string", [(1, text)])
    chars_df = lines_df.select(encode("line", "UTF-32").alias("chars"))
    hashes = [
        h % 2**64 >> 33 for h in chars_df.select(config.shingles("chars")).first()[0]
    ]
    signatures_df = line_dedup._compute_minhash_signatures(lines_df, config)
    minima = [
        min((h for h in hashes if h % 68 == slot), default=None) for slot in range(68)
    ]
    assert list(signatures_df.first()[3:]) == minima
    assert "least(if" not in signatures_df._jdf.queryExecution().sparkPlan().toString()


def test_candidate_pairs_are_verified_exactly_without_array_union_or_intersect(spark):
    rng = random.Random(6)
    line = prose(rng, 12)
    lines = [line[:size] for size in (3, 21, 22, 26, 50)] + [
        line * 2,
        line * 9,
        "ab" * 9,
        "ab" * 4,
    ]
    lines += [
        apply_random_edits(line, rng, num_edits) * repeats
        for num_edits in (1, 2, 3)
        for repeats in (1, 2, 5)
    ]
    shingle_sets = [
        {text[i : i + 7] for i in range(max(len(text) - 6, 1))} for text in lines
    ]
    pairs = [(a, b) for a in range(len(lines)) for b in range(len(lines)) if a != b]
    lines_df = create_df(spark, "id long, line string", list(enumerate(lines)))
    candidates_df = create_df(spark, "a long, b long", pairs)
    similar_df = line_dedup._filter_similar_pairs(
        candidates_df, lines_df, LineMatchConfig()
    )
    expected = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    assert sorted(map(tuple, similar_df.select("a", "b").collect())) == expected != []
    assert not re.search("array_union|array_intersect", final_plan(similar_df))


def test_prefix_index_shingles_short_lines_once(spark):
    rows = [(i, f"Share this page with a friend, item {i}", 1) for i in range(5)]
    lines_df = create_df(spark, "id long, line string, copies long", rows)
    plans = "".join(
        capture_plans(
            lambda: line_dedup._build_prefix_index(lines_df, LineMatchConfig())
        )
    )
    assert plans.count("array_distinct") == 1 and "ObjectHashAggregate" not in plans
