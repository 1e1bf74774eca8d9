"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on the pair's bytes yields the same two tokens. The encoder uses an
Aho-Corasick automaton to pick the longest token at each position and backtracks to shorter ones
until all pairs are compatible. The automaton takes strings, so bytes are represented as Latin-1.
"""

import base64
import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.words import as_lists
from rentlens.llm.work import add_columns, text_column

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4

_ENCODED_SCHEMA = "n_tokens long, token_ids binary"
_REMEMBERED_PIECES = 400_000
_REMEMBERED_CHARS = 32
_REMEMBERED_PAIRS = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's merge ranks, broadcast once. Their size is independent of the corpus."""

    digest: str
    pattern: str
    ranks: Broadcast = field(compare=False)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        return cls(digest, pattern, spark.sparkContext.broadcast(dict(ranks)))


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = [
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    ]
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids`` (packed little-endian uint32).

    Texts are never truncated, and special tokens are not recognized. Null or empty text yields no
    tokens. Duplicate rows are preserved. Other columns pass through, including nulls, unless they
    share a name with an output column.
    """
    texts = docs.withColumn("text", text_column())
    return add_columns(
        texts, partial(_encode_chunk, vocabulary), _ENCODED_SCHEMA, "text", "text"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` bytes. Null input decodes to empty bytes, and
    input with an unknown or truncated id decodes to null."""

    def decode_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "decoded": _decode_token_ids(
                vocabulary, chunk["token_ids"].fill_null(b"").to_pylist()
            )
        }

    return add_columns(
        encoded, decode_chunk, "decoded binary", "token_ids", "token_ids"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize as in ``encode`` and add the ``decoded`` bytes in the same Python worker."""

    def round_trip(chunk: pa.RecordBatch) -> dict:
        encoded = _encode_chunk(vocabulary, chunk)
        return {
            **encoded,
            "decoded": _decode_token_ids(vocabulary, encoded["token_ids"]),
        }

    texts = docs.withColumn("text", text_column())
    return add_columns(
        texts, round_trip, f"{_ENCODED_SCHEMA}, decoded binary", "text", "text"
    )


class Encoder(dict):
    """Mapping from text pieces to packed token ids. Encodes lazily and caches short pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._ids = {
            tok: rank.to_bytes(ID_BYTES, "little") for tok, rank in self._ranks.items()
        }
        self._split = regex.compile(pattern).findall
        self._compatible = lru_cache(_REMEMBERED_PAIRS)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            prefixes = [token[:size] for size in range(len(token), 0, -1)]
            self._automaton.add_word(
                token[::-1], [p for p in prefixes if p in self._ranks]
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._split(text, concurrent=False)))

    def __missing__(self, piece: str) -> bytes:
        chars = piece.encode().decode("latin-1")
        ids = self._ids.get(chars) or b"".join(
            map(self._ids.get, self._backtrack(chars))
        )
        if len(piece) <= _REMEMBERED_CHARS:
            if len(self) >= _REMEMBERED_PIECES:
                # Evict the newest half of the cache, since frequent pieces tend to appear early.
                for _ in range(_REMEMBERED_PIECES // 2):
                    self.popitem()
            self[piece] = ids
        return ids

    def _backtrack(self, chars: str) -> list[str]:
        """Tokenize by backtracking. Prefixes encode uniquely, so no position is entered twice."""
        # On reversed input, matches end at token start positions and are reported longest first.
        candidates_by_pos = dict(reversed(list(self._automaton.iter(chars[::-1]))))
        is_compatible = self._compatible
        reverse_pos = len(chars) - 1
        tokens = [""]
        candidate_stack = [iter(candidates_by_pos[reverse_pos])]
        while True:
            for token in candidate_stack[-1]:
                if is_compatible(tokens[-1], token):
                    tokens.append(token)
                    reverse_pos -= len(token)
                    if reverse_pos < 0:
                        return tokens[1:]
                    candidate_stack.append(iter(candidates_by_pos[reverse_pos]))
                    break
            else:
                candidate_stack.pop()
                reverse_pos += len(tokens.pop())

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether merging two tokens' bytes, lowest rank first, yields the same tokens."""
        parts = list(left + right)
        while ranks := [self._ranks.get(a + b, inf) for a, b in pairwise(parts)]:
            idx = ranks.index(min(ranks))
            if ranks[idx] == inf:
                break
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])


def _encode_chunk(vocabulary: Vocabulary, chunk: pa.RecordBatch) -> dict:
    packed = list(
        map(_get_encoder(vocabulary).encode, chunk["text"].fill_null("").to_pylist())
    )
    return {"n_tokens": [len(ids) // ID_BYTES for ids in packed], "token_ids": packed}


def _decode_token_ids(vocabulary: Vocabulary, packed: list[bytes]) -> pa.Array:
    # Pad truncated ids with 0xff so they fall outside any vocabulary.
    packed = [row_ids + b"\xff" * (-len(row_ids) % ID_BYTES) for row_ids in packed]
    ids = np.frombuffer(b"".join(packed), "<u4")
    tokens = _get_tokens_by_rank(vocabulary)
    parts = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    counts = np.array([len(row_ids) // ID_BYTES for row_ids in packed])
    return pc.binary_join(as_lists(parts, counts), b"")


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary.ranks.value, vocabulary.pattern)


@lru_cache(maxsize=1)
def _get_tokens_by_rank(vocabulary: Vocabulary) -> pa.Array:
    by_rank = {rank: token for token, rank in vocabulary.ranks.value.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )
