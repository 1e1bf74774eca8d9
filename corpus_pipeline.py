"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the table directory. Every stage except the last returns only the columns of the
``documents`` table. Nulls in ``lang``, ``source`` and ``n_chars`` pass through, long texts are not
truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, xxhash64

from rentlens.llm import bpe, mixing, quality, tables
from rentlens.llm.line_dedup import dedup_lines
from rentlens.llm.near_dedup import drop_near_duplicates
from rentlens.llm.tables import DOCUMENT_COLUMNS
from rentlens.llm.words import WORD_PATTERN
from rentlens.llm.work import stored_steps


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null, empty and blank texts, and those more likely to be junk or toxic than clean.

    Duplicate rows are kept or dropped together. If no document is rated, every document that
    contains a word is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = quality.fit_quality_model(docs, tables.read_ratings(spark, sf_dir))
    scored = quality.with_quality_scores(docs, model, min_grade=tables.CLEAN)
    return scored.filter("selected").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    Null and empty texts and duplicate rows are preserved. ``n_chars`` is recomputed.
    """
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    filtered = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return filtered.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and texts with no words."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources with weights cycling through 1, 2 and 3, nulls last. A row appears up to
    three times with the same id. Null and empty texts have size 0 and use their source's rate.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    rates = mixing.with_target_sizes(
        mixing.with_cycling_weights(mixing.compute_source_sizes(docs))
    )
    return mixing.mix_sources(docs, rates).select(*DOCUMENT_COLUMNS)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``n_tokens``, ``token_ids`` and a ``decodes_back`` round-trip flag.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    digest = xxhash64(coalesce(col("text").cast("string"), lit("")).cast("binary"))
    hashed = docs.select(*DOCUMENT_COLUMNS, digest.alias("digest"))
    encoded = bpe.encode_and_decode(hashed, tables.load_vocabulary(spark))
    checked = encoded.withColumn("decodes_back", xxhash64("decoded") == col("digest"))
    return checked.drop("digest", "decoded")


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the ``documents`` table, materializing each result in shared storage."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
