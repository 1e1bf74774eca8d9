"""Redaction of personal data (PII) and the terms that could disclose it (Sánchez and Batet, 2016).

An entity c has information content IC(c) = -log2 p(c). A term t anywhere in the same document
discloses PMI(c; t) = log2 p(c, t) / (p(c) p(t)) bits of it. Each p is a fraction of all documents.
A term is risky if it discloses at least IC(c) / strictness. Risky terms are generalised to a
prefix, or removed if the prefix is also risky.

Pairs have no minimum support. The term's document frequency discounts chance co-occurrences:
each doubling of that frequency reduces the disclosure by one bit. A term that occurs only in the
entity's document uniquely identifies that document, and is redacted.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    least,
    log2,
    monotonically_increasing_id,
    xxhash64,
)

from rentlens.llm.identifiers import Span, find_identifiers
from rentlens.llm.work import (
    CHUNK_BYTES,
    ROW_KEY,
    add_columns,
    map_chunks,
    row_key,
    materialize,
    stored_steps,
    aggregate_for_skew_join,
    text_column,
)

_TERM = re.compile(r"\w+")
_GENERALISED_PREFIX_LENGTH = 2
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which terms are protected and how much disclosure is allowed."""

    # Single words to protect in addition to all identifiers, such as diagnoses.
    protected_terms: frozenset[str] = frozenset()
    # 1 redacts only terms that never occur without the entity. Larger values redact more.
    strictness: float = 1.1


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, redacted ``spans`` (sorted by start) and sanitised ``text``.

    A span has a ``kind``, ``start`` and ``end``. The kind comes from ``find_identifiers``, or is
    'protected', 'generalised' or 'removed'. A risky term is redacted throughout each document in
    which it co-occurs with its entity, so documents without entities are unchanged.

    Terms are case-insensitive runs of letters, digits and underscores outside entity spans. A term
    exactly at the threshold is risky. Texts are never truncated, and null is treated as empty.
    Duplicate rows count as separate documents and get the same result. Ids may be null. Other
    columns are ignored.
    """
    keyed_docs = docs.select(col("doc_id").cast("long"), *row_key(), text_column())

    def find_risky_terms() -> DataFrame:
        contexts = _extract_entity_contexts(keyed_docs, policy)
        n_docs = keyed_docs.count()
        pairs = _build_entity_term_pairs(
            keyed_docs,
            contexts,
            _deduplicate_entities(_count_entity_documents(contexts)),
            policy,
        )
        # Prune early: a pair's co-occurrence count cannot exceed its smaller document frequency.
        upper_bound = _disclosure_metrics(
            least("with_term", "with_entity"), n_docs, policy
        )
        pairs = materialize(pairs.filter(upper_bound["is_risky"]), "pairs")
        risky_pairs = materialize(
            _score_disclosures(pairs, n_docs, policy).filter("is_risky"), "risky"
        )
        risky_occurrences = pairs.join(risky_pairs, ["entity", "term"], "left_semi")
        return risky_occurrences.groupBy(*ROW_KEY).agg(
            collect_set("term").alias("risky")
        )

    annotated_docs = keyed_docs.join(
        stored_steps(docs.sparkSession, find_risky_terms, "exposed"), ROW_KEY, "left"
    )
    schema = f"spans {_SPANS_TYPE}, text string"
    return add_columns(
        annotated_docs,
        partial(_redact_chunk, policy),
        schema,
        "text",
        "risky",
        *ROW_KEY,
    )


def compute_disclosure_risk(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return document counts, ``entity_bits``, ``disclosed_bits`` and ``is_risky`` for each
    co-occurring ``entity`` and ``term``. Generalised terms end in ``*``."""
    keyed_docs = docs.select(*row_key(), text_column())
    contexts = _extract_entity_contexts(keyed_docs, policy)
    pairs = _build_entity_term_pairs(
        keyed_docs, contexts, _count_entity_documents(contexts), policy
    )
    return _score_disclosures(pairs, keyed_docs.count(), policy)


def _extract_entity_contexts(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``entities``, ``terms`` and a unique ``context`` id for each document with entities."""

    def extract_contexts(chunk: pa.RecordBatch) -> dict:
        records = [
            (row, list(_entity_names(text, spans)), list(_distinct_terms(text, spans)))
            for row, text in enumerate(chunk["text"].fill_null("").to_pylist())
            if (spans := _find_entities(text, policy))
        ]
        rows, entities, terms = zip(*records) if records else ((), (), ())
        keys = {name: chunk[name].take(pa.array(rows, pa.int64())) for name in ROW_KEY}
        return {**keys, "entities": entities, "terms": terms}

    schema = "doc long, version int, entities array<string>, terms array<string>"
    contexts = map_chunks(docs, extract_contexts, schema, "text")
    return materialize(
        contexts.withColumn("context", monotonically_increasing_id()), "contexts"
    )


def _explode_entities(contexts: DataFrame) -> DataFrame:
    return contexts.select("context", explode("entities").alias("entity"))


def _count_entity_documents(contexts: DataFrame) -> DataFrame:
    """Return each entity's document count (``with_entity``) and a ``digest`` of its document set."""
    digest = bit_xor(xxhash64("context")).alias("digest")
    return aggregate_for_skew_join(
        _explode_entities(contexts), ["entity"], count("*").alias("with_entity"), digest
    )


def _deduplicate_entities(entities: DataFrame) -> DataFrame:
    """Keep one entity per document set, since entities that share a set have the same risky terms.

    A document listing thousands of addresses is then joined with its terms only once.
    """
    return entities.groupBy("with_entity", "digest").agg(
        F.min("entity").alias("entity")
    )


def _build_entity_term_pairs(
    docs: DataFrame,
    contexts: DataFrame,
    entities: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Pair each document's ``entities`` with its terms, including both document frequencies."""
    count_terms = partial(_count_terms, policy)
    partial_counts = map_chunks(
        docs, count_terms, "term string, n long", "text", 4 * CHUNK_BYTES
    )
    term_counts = aggregate_for_skew_join(
        partial_counts, ["term"], F.sum("n").alias("with_term")
    )
    doc_terms = contexts.select("context", *ROW_KEY, explode("terms").alias("term"))
    # Force a sort-merge join: the planner uses the pre-explode size estimate and would broadcast.
    doc_terms = doc_terms.join(term_counts.hint("merge"), "term")
    return doc_terms.join(
        _explode_entities(contexts).join(entities, "entity"), "context"
    ).drop("digest")


def _score_disclosures(
    pairs: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    pair_counts = pairs.groupBy("entity", "term", "with_term", "with_entity")
    pair_counts = pair_counts.agg(count("*").alias("with_both"))
    return pair_counts.withColumns(
        _disclosure_metrics(col("with_both"), n_docs, policy)
    )


def _disclosure_metrics(
    pair_count: Column, n_docs: int, policy: SanitisationPolicy
) -> dict[str, Column]:
    entity_bits = log2(n_docs / col("with_entity"))
    disclosed_bits = entity_bits + log2(pair_count / col("with_term"))
    is_risky = (disclosed_bits > 0) & (
        disclosed_bits >= entity_bits / policy.strictness
    )
    return {
        "entity_bits": entity_bits,
        "disclosed_bits": disclosed_bits,
        "is_risky": is_risky,
    }


def _count_terms(policy: SanitisationPolicy, chunk: pa.RecordBatch) -> dict:
    doc_freq = Counter()
    for text in chunk["text"].drop_null().to_pylist():
        doc_freq.update(_distinct_terms(text, _find_entities(text, policy)))
    return {"term": list(doc_freq), "n": list(doc_freq.values())}


def _find_entities(text: str, policy: SanitisationPolicy) -> list[Span]:
    spans = find_identifiers(text)
    if protected := {term.lower() for term in policy.protected_terms}:
        matches = _find_terms_outside_spans(text, spans)
        spans += [
            Span("protected", *match.span())
            for match in matches
            if match[0].lower() in protected
        ]
    return sorted(spans, key=lambda span: span.start)


def _entity_names(text: str, spans: list[Span]) -> set[str]:
    return {f"{kind}:{text[start:end].lower()}" for kind, start, end in spans}


def _distinct_terms(text: str, spans: list[Span]) -> set[str]:
    # Splitting on whitespace is much faster than the regex, so deduplicate words before matching.
    words = " ".join(
        text[start:end] for start, end in _find_span_gaps(text, spans)
    ).split()
    return _with_generalisations(_TERM.findall(" ".join(set(words))))


def _find_terms_outside_spans(text: str, spans: list[Span]) -> list[re.Match]:
    return [
        match
        for gap in _find_span_gaps(text, spans)
        for match in _TERM.finditer(text, *gap)
    ]


def _find_span_gaps(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    gaps, cursor = [], 0
    for _, start, end in [*spans, ("", len(text), len(text))]:
        gaps.append((cursor, start))
        cursor = max(cursor, end)
    return gaps


def _with_generalisations(terms: list[str]) -> set[str]:
    lowercased = set(map(str.lower, terms))
    return lowercased.union(
        map(_generalise, {term[:_GENERALISED_PREFIX_LENGTH] for term in lowercased})
    )


def _generalise(term: str) -> str:
    return term[:_GENERALISED_PREFIX_LENGTH] + "*"


def _redact_chunk(policy: SanitisationPolicy, chunk: pa.RecordBatch) -> dict:
    texts = chunk["text"].fill_null("").to_pylist()
    all_spans = []
    for text, risky_terms in zip(texts, chunk["risky"].to_pylist()):
        spans = _find_entities(text, policy)
        risky_terms = set(risky_terms or ())
        for match in _find_terms_outside_spans(text, spans) if risky_terms else ():
            if (term := match[0].lower()) in risky_terms:
                can_generalise = (
                    len(term) > _GENERALISED_PREFIX_LENGTH
                    and _generalise(term) not in risky_terms
                )
                spans.append(
                    Span("generalised" if can_generalise else "removed", *match.span())
                )
        all_spans.append(sorted(spans, key=lambda span: span.start))
    return {"spans": all_spans, "text": list(map(_replace, texts, all_spans))}


def _replace(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans merge and use the first's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            placeholder = (
                _generalise(text[start:end]) if kind == "generalised" else f"<{kind}>"
            )
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
