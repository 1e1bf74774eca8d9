"""Readers for the corpus tables (stored as <name>.parquet in one directory) and the tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rentlens.llm.bpe import Vocabulary, read_ranks
from rentlens.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
JUNK, TOXIC, CLEAN = range(3)
RANK_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels`` and map its quality and toxic flags to a ``grade`` (null if undetermined)."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def load_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load BPE ranks from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.of(spark, read_ranks(directory / RANK_FILE))
