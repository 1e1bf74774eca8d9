"""Tests for redacting PII and risky terms. All names, addresses and numbers are fictitious."""

import hashlib
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import queries
from rentlens.llm.identifiers import KINDS, find_identifiers
from rentlens.llm.sanitising import (
    SanitisationPolicy,
    compute_disclosure_risk,
    sanitise,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_colliding_columns

TEXT_FRAGMENTS = [
    *"@@..++--  ()_a0159é\n",
    "255",
    "256",
    "007",
    "4111 1111",
    "1111 1111",
    "x@y.z",
    "1.2.3",
]


def reference_identifiers(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        products = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            14 <= len(products) <= 19
            and sum(x - 9 * (x > 9) for x in products) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_find_identifiers_matches_regex_reference(text):
    assert find_identifiers(text) == reference_identifiers(text)


def test_very_long_words_and_numbers_take_linear_time():
    text = (
        f"{'a' * 500_000} {'7' * 500_000} {'0' * 9000}1.2.3.4 {'@a' * 100_000} 😀 b@c.d"
    )
    assert [span.kind for span in find_identifiers(text)] == ["ip", "email"]


@pytest.fixture(scope="module")
def clinic(spark):
    """Corpus where 'Quillon' occurs only with one email and 'insulin' mostly with one diagnosis."""
    texts = [
        *["😀 write to Quillon at q@example.org today"] * 3,
        *["the patient has diabetes and takes insulin today"] * 4,
        "insulin is in the news today",
        *["write to the patient at home, who has time and takes it today"] * 24,
    ]
    return documents(spark, enumerate(texts))


def test_disclosure_is_pointwise_mutual_information_over_all_documents(clinic):
    risk_rows = compute_disclosure_risk(
        clinic, SanitisationPolicy(frozenset({"Diabetes"}))
    ).collect()
    risk_by_pair = {(row.entity, row.term): row for row in risk_rows}
    insulin, today = (
        risk_by_pair["protected:diabetes", term] for term in ("insulin", "today")
    )
    assert (insulin.with_entity, insulin.with_term, insulin.with_both) == (4, 5, 4)
    assert insulin.entity_bits == 3 and today.disclosed_bits == 0
    assert insulin.disclosed_bits == pytest.approx(
        math.log2((4 / 32) / (4 / 32 * 5 / 32))
    )
    risky_pairs = {pair for pair, row in risk_by_pair.items() if row.is_risky}
    assert risky_pairs == {
        ("email:q@example.org", "quillon"),
        ("email:q@example.org", "qu*"),
    }


@pytest.mark.parametrize(("strictness", "medicine"), [(1, "insulin"), (1.5, "in*")])
def test_risky_terms_are_generalised_or_removed(spark, clinic, strictness, medicine):
    unrelated_docs = documents(
        spark, [(100 + i, "in the garden today") for i in range(32)]
    )
    docs = clinic.union(unrelated_docs)
    sanitised = sanitise(
        docs, SanitisationPolicy(frozenset({"diabetes"}), strictness)
    ).collect()
    texts = {row.doc_id: row.text for row in sanitised}
    assert texts[0] == "😀 write to <removed> at <email> today"
    assert texts[3] == f"the patient has <protected> and takes {medicine} today"
    assert sorted(texts.items())[7:] == to_sorted_tuples(docs)[7:]
    assert list(map(tuple, min(sanitised).spans)) == [
        ("removed", 11, 18),
        ("email", 22, 35),
    ]


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = "thank you for the letter " * 20
    texts = [f"Quillon {body}quillon@example.org", "Quillon quillon@example.org"]
    texts += ["for quillon@example.org", *[f"Zabrek {body}z@example.org 10.0.0.7"] * 2]
    docs = documents(spark, enumerate([*texts, *[body] * 20]))
    assert [text for _, text in to_sorted_tuples(sanitise(docs).drop("spans"))] == [
        f"<removed> {body}<email>",
        "<removed> <email>",
        "for <email>",
        *[f"<removed> {body}<email> <ip>"] * 2,
        *[body] * 20,
    ]


def test_generalises_rare_name_when_email_occurs_once(spark):
    texts = [
        "write to Quillon at q@example.org",
        "write a quiz",
        *["come to us at noon"] * 30,
    ]
    docs = documents(spark, enumerate(texts))
    sanitised = [text for _, text in to_sorted_tuples(sanitise(docs).drop("spans"))]
    assert sanitised == ["write to Qu* at <email>", *texts[1:]]
    bits_by_term = {
        row.term: row.disclosed_bits for row in compute_disclosure_risk(docs).collect()
    }
    assert [
        bits_by_term[term] for term in ("quillon", "qu*", "write")
    ] == pytest.approx([5, 4, 4])


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    overlapping = (50, "call +4111 1111 1111 14 now")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        overlapping,
        (None, f"{'word ' * 50_000}10.0.0.1"),
    ]
    rows += [(60, "one a@b.example"), (60, "one a@b.example"), (60, "one call now")]
    sanitised = sanitise(add_colliding_columns(documents(spark, rows), "risky")).drop(
        "spans"
    )
    assert to_sorted_tuples(sanitised) == [
        (None, f"{'<removed> ' * 50_000}<ip>"),
        *[(doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        (50, "call <phone> now"),
        *[(60, "one <email>")] * 2,
        (60, "one call now"),
    ]
    assert sanitise(documents(spark, [])).isEmpty()


def test_sample_document_spans_include_all_reference_identifiers(spark, sample_dir):
    data_dir = sample_dir / "sf0.01"
    texts = dict(
        to_sorted_tuples(
            pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
        )
    )
    rows = queries.personal_data(spark, str(data_dir)).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        expected_spans = reference_identifiers(texts[row.doc_id] or "")
        serialised_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == serialised_spans
        assert expected_spans or not row.spans
