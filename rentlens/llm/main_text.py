"""Main text extraction from web pages with a recurrent block labeller.

A page is a sequence of leaf blocks, each encoded as a tag-path vector and a hashed-word vector.
A bidirectional LSTM classifies every block using the whole page as context (Leonhardt, Anand and
Khosla, 2020).
"""

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rentlens.llm.html_blocks import Block, split_blocks
from rentlens.llm.lstm import Batch, BiLstm
from rentlens.llm.page_examples import label_by_markup, generate_random_layout
from rentlens.llm.words import TokenizedTexts, as_lists, concat_ranges
from rentlens.llm.work import (
    add_columns,
    hash_sample,
    map_chunks,
    materialize,
    text_column,
)

SAMPLE_PAGES = 400
NUM_SYNTHETIC_LAYOUTS = 2400

_WORD_BUCKETS = 32
_HIDDEN_SIZE = 24
_MAX_BLOCKS_PER_EXAMPLE = 80
_MIN_EXAMPLES_PER_TOKEN, _MAX_TOKENS = 3, 1000
_TRAINING_STEPS, _BATCH_EXAMPLES = 500, 24
_BLOCKS_PER_BATCH = 4096


@dataclass(frozen=True)
class BlockLabeller:
    """A trained ``network`` and its vocabulary, mapping path and shape tokens to feature indices."""

    tokens: dict[str, int]
    network: BiLstm

    def main_texts(self, pages: list[list[Block]]) -> list[str]:
        embedded = [np.empty((0, self.network.width), np.float32)]
        for blocks in batched(chain.from_iterable(pages), _BLOCKS_PER_BATCH):
            path_features = _path_vectors(
                [block.path + block.shape for block in blocks], self.tokens
            )
            embedded.append(
                self.network.embed(np.hstack([path_features, _word_vectors(blocks)]))
            )
        lengths = np.array([len(blocks) for blocks in pages])
        is_main = self.network.logits(np.vstack(embedded), lengths) > 0
        return [
            "\n".join(block.text for block in compress(blocks, mask))
            for blocks, mask in zip(pages, np.split(is_main, np.cumsum(lengths)))
        ]


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on at most ``sample_pages`` pages, sampled by a hash of their ``html``.

    Labelled examples are built on the executors: pages whose markup identifies the article, plus
    about ``layouts`` synthetic layouts of the sampled text. Each example has at most 80 blocks,
    and only their features and labels are collected to the driver.
    """
    sample = hash_sample(pages.select(text_column("html")), sample_pages, ["html"])
    # Add a fallback page so that there is training data even when the input is empty.
    fallback = pages.sparkSession.range(1).select(
        lit("<p>A page holds a few lines of plain text.")
    )
    sample = materialize(sample.dropna().union(fallback).distinct(), "pages")
    build_examples = partial(
        _build_training_examples, -(-layouts // sample.count()), seed
    )
    schema = "lot double, tokens array<array<string>>, words array<float>, labels array<boolean>"
    repartitioned = sample.repartition(
        min(pages.sparkSession.sparkContext.defaultParallelism, 32)
    )
    return _fit_labeller(
        map_chunks(repartitioned, build_examples, schema, "html")
        .toArrow()
        .sort_by("lot"),
        seed,
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace ``html`` with the ``text`` of its main blocks, one per line, and its ``n_chars``.

    Pages are processed in full, even if long or malformed. Null or empty pages, and pages without
    main blocks, produce an empty string. Blocks exactly on the decision boundary are dropped.
    Duplicate rows are preserved. Existing ``text`` and ``n_chars`` columns are overwritten; other
    columns pass through unchanged, including nulls.
    """

    def extract(chunk: pa.RecordBatch) -> dict:
        texts = labeller.main_texts(
            [split_blocks(html or "") for html in chunk["html"].to_pylist()]
        )
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    typed_pages = pages.withColumn("html", text_column("html"))
    return add_columns(
        typed_pages, extract, "text string, n_chars long", "html", "html"
    )


def _build_training_examples(
    layouts_per_page: int, seed: int, chunk: pa.RecordBatch
) -> dict:
    sort_keys, sequences, labels = [], [], []
    for html in chunk["html"].to_pylist():
        rng, blocks = random.Random(f"{seed}{html}"), split_blocks(html)
        markup_labels = label_by_markup(blocks)
        paragraphs = [
            block.text for block in list(compress(blocks, markup_labels)) or blocks
        ]
        examples = [
            generate_random_layout(paragraphs, rng)
            for _ in range(layouts_per_page)
            if paragraphs
        ]
        for example_blocks, example_labels in examples + [
            (blocks, markup_labels)
        ] * any(markup_labels):
            # Truncate long pages in the middle, since both ends have boilerplate to learn from.
            middle = slice(_MAX_BLOCKS_PER_EXAMPLE // 2, -_MAX_BLOCKS_PER_EXAMPLE // 2)
            del example_blocks[middle], example_labels[middle]
            sort_keys.append(rng.random())
            sequences.append(example_blocks)
            labels.append(example_labels)
    sizes = np.array([len(blocks) * _WORD_BUCKETS for blocks in sequences], int)
    return {
        "lot": sort_keys,
        "tokens": [
            [block.path + block.shape for block in blocks] for blocks in sequences
        ],
        "words": as_lists(
            _word_vectors(list(chain.from_iterable(sequences))).ravel(), sizes
        ),
        "labels": labels,
    }


def _fit_labeller(examples: pa.Table, seed: int) -> BlockLabeller:
    sequences = examples["tokens"].to_pylist()
    doc_freq = Counter(
        token for blocks in sequences for token in sorted(set().union(*blocks))
    )
    frequent_tokens = [
        token
        for token, n in doc_freq.most_common(_MAX_TOKENS)
        if n >= _MIN_EXAMPLES_PER_TOKEN
    ]
    vocab = {token: index for index, token in enumerate(frequent_tokens)}
    path_features = _path_vectors(list(chain.from_iterable(sequences)), vocab)
    word_features = (
        pc.list_flatten(examples["words"]).to_numpy().reshape(-1, _WORD_BUCKETS)
    )
    labels = pc.list_flatten(examples["labels"]).to_numpy()
    lengths = np.array([len(blocks) for blocks in sequences])
    offsets = np.cumsum(lengths) - lengths
    rng = np.random.default_rng(seed)

    def sample_batches() -> Iterator[Batch]:
        while True:
            indices = rng.integers(len(lengths), size=_BATCH_EXAMPLES)
            rows = concat_ranges(offsets[indices], lengths[indices])
            yield np.hstack([path_features[rows], word_features[rows]]), lengths[
                indices
            ], labels[rows]

    network = BiLstm(len(vocab) + _WORD_BUCKETS, _HIDDEN_SIZE, rng)
    network.train(sample_batches(), _TRAINING_STEPS)
    return BlockLabeller(vocab, network)


def _path_vectors(blocks: list[tuple[str, ...]], vocab: dict[str, int]) -> np.ndarray:
    """Multi-hot encode each block's tokens, ignoring out-of-vocabulary tokens."""
    vectors = np.zeros((len(blocks), len(vocab) + 1), bool)
    token_ids = [vocab.get(token, -1) for block in blocks for token in block]
    vectors[
        np.arange(len(blocks)).repeat([len(block) for block in blocks]), token_ids
    ] = True
    return vectors[:, :-1]


def _word_vectors(blocks: list[Block]) -> np.ndarray:
    """Return the fraction of each block's words that falls into each hash bucket."""
    words = TokenizedTexts(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    rows = np.arange(len(blocks)).repeat(words.counts)
    flat_indices = rows * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).view(np.int64)
    frequencies = np.bincount(
        flat_indices, 1 / words.counts[rows], len(blocks) * _WORD_BUCKETS
    )
    return frequencies.reshape(-1, _WORD_BUCKETS).astype(np.float32)
