"""Queries that run each operator on its full input table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from rentlens.llm import bpe, mixing, quality, tables
from rentlens.llm.identifiers import KINDS
from rentlens.llm.line_dedup import dedup_lines
from rentlens.llm.main_text import extract_main_text, train_block_labeller
from rentlens.llm.near_dedup import near_duplicate_groups
from rentlens.llm.neighbours import nearest_neighbours
from rentlens.llm.sanitising import sanitise
from rentlens.llm.substring_dedup import remove_repeated_passages
from rentlens.llm.work import materialize, text_column
from rentlens.sources.tables import read_table


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, and the number removed."""
    return dedup_lines(tables.documents(spark, data_dir).select("doc_id", "text"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_labeller(pages))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document (``taken``), with source weights cycling 1, 2, 3."""
    doc_sizes = tables.documents(spark, data_dir).select(
        "doc_id", text_column("source"), mixing.word_count().alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_id", monotonically_increasing_id()), "sizes"
    )
    weights = mixing.with_cycling_weights(
        mixing.compute_source_sizes(doc_sizes, col("size"))
    )
    sources = mixing.with_target_sizes(weights)
    samples_by_row = mixing.mix_sources(doc_sizes, sources).groupBy("row_id")
    sample_totals = samples_by_row.agg(
        F.sum("size").alias("taken"), count("*").alias("copies")
    )
    doc_totals = doc_sizes.join(sample_totals, "row_id", "left").fillna(
        0, ["taken", "copies"]
    )
    return mixing.join_sources(doc_totals, sources, spread_by="row_id").select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicate_groups(tables.documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_and_decode(docs, tables.load_vocabulary(spark)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = junk, 1 = toxic, 2 = clean) and selection flag."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality_model(docs, tables.read_ratings(spark, data_dir))
    return quality.with_quality_scores(docs, model, min_grade=tables.CLEAN).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as part of a repeated 35-word window."""
    deduplicated = remove_repeated_passages(
        tables.documents(spark, data_dir), window=35
    )
    text_digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    return sanitise(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
