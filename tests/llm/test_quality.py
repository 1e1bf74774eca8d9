"""Tests for ordinal regression on held-out documents. Graded texts and markers are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rentlens.llm import queries, tables
from rentlens.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    fit_quality_model,
    with_quality_scores,
)
from tests.compare import to_pandas_df, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.market import create_df

RATINGS_SCHEMA = "doc_id long, grade int"


def test_expected_grades_match_held_out_ratings(spark):
    rng = random.Random(6)
    vocab = random_words(rng, 300)
    grades = [1, 2, 3, 5] * 200
    texts = [
        " ".join(
            rng.sample(
                ["superb"] * 2 * grade + ["dire"] * (10 - 2 * grade) + vocab[:30], 40
            )
        )
        for grade in grades
    ]
    docs = documents(spark, enumerate(texts))
    edge_cases = [(None, 5), (3, None), (9999, 1), (0, 1), (1, 5)]
    ratings = add_colliding_columns(
        create_df(spark, RATINGS_SCHEMA, [*enumerate(grades[:600]), *edge_cases]),
        "text",
    )
    model = fit_quality_model(
        add_colliding_columns(docs, "grade"), ratings, max_examples=400
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    scored = to_pandas_df(
        with_quality_scores(docs.where("doc_id >= 600"), model, 3)
    ).sort_values("doc_id")
    assert scored.expected_grade.tolist() == pytest.approx(grades[600:], abs=0.3)
    assert scored.selected.tolist() == [grade >= 3 for grade in grades[600:]]
    refitted_model = fit_quality_model(docs.repartition(3), ratings, max_examples=400)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_fit_is_robust_to_label_noise(spark):
    rng = random.Random(7)
    vocab = random_words(rng, 2000)
    grades = [0, 1, 2, 2] * 250
    markers = {0: ["###"] * 30, 1: ["rude"] * 3, 2: []}
    texts = [" ".join(rng.sample(vocab, 80) + markers[grade]) for grade in grades]
    noisy_ratings = [
        (i, 0 if i % 100 == 3 else grade) for i, grade in enumerate(grades[:800])
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(docs, create_df(spark, RATINGS_SCHEMA, noisy_ratings))
    scored = to_pandas_df(
        with_quality_scores(docs.where("doc_id >= 800"), model, 2)
    ).sort_values("doc_id")
    assert scored.expected_grade.tolist() == pytest.approx(grades[800:], abs=0.05)


def test_selects_clean_sample_documents_and_rejects_junk_and_toxic(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.1")
    docs = tables.documents(spark, data_dir)
    ratings = tables.read_ratings(spark, data_dir)
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    model = fit_quality_model(docs, ratings.where(~is_held_out))
    scored = with_quality_scores(
        docs.join(ratings.where(is_held_out), "doc_id"), model, tables.CLEAN
    )
    retention = to_pandas_df(scored.drop("text")).groupby("grade").selected.mean()
    assert (
        retention[tables.CLEAN] > 0.99
        and retention[tables.JUNK] < 0.02
        and retention[tables.TOXIC] < 0.15
    )


def test_every_sample_document_is_graded(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.001")
    grades = to_pandas_df(queries.quality_grades(spark, data_dir))
    assert (
        len(grades)
        == grades.doc_id.nunique()
        == tables.documents(spark, data_dir).count()
    )
    assert (
        grades.expected_grade.between(0, 2).all()
        and 0.5 < grades.selected.mean() < 0.95
    )


def test_selects_ties_but_rejects_blank_text(spark):
    zero_model = QualityModel(np.array([0, 1]), np.zeros(1), np.zeros(2**FEATURE_BITS))
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]
    docs = add_colliding_columns(documents(spark, rows), "selected")
    scored = to_sorted_tuples(
        check_and_drop_colliding_columns(
            with_quality_scores(docs, zero_model, min_grade=1)
        )
    )
    assert [row[:2] for row in scored] == to_sorted_tuples(documents(spark, rows))
    assert [row[2:] for row in scored] == [
        (0.5, 0.5, row[0] not in (0, 1, 2)) for row in scored
    ]


def test_handles_empty_and_single_grade_ratings(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    empty_df = documents(spark, [])
    for ratings, expected_scores in [
        ([], (None, None)),
        ([(1, 4), (2, 4)], (4.0, 1.0)),
    ]:
        model = fit_quality_model(docs, create_df(spark, RATINGS_SCHEMA, ratings))
        scored = to_sorted_tuples(
            with_quality_scores(docs, model, min_grade=2).drop("text")
        )
        assert scored == [(1, *expected_scores, True), (2, *expected_scores, False)]
    assert with_quality_scores(
        empty_df, fit_quality_model(empty_df, create_df(spark, RATINGS_SCHEMA, [])), 1
    ).isEmpty()
    null_text_model = fit_quality_model(
        docs, create_df(spark, RATINGS_SCHEMA, [(1, 1), (2, 0)])
    )
    assert np.isfinite(null_text_model.thresholds).all()
