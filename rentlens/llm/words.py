"""Vectorised word splitting and hashing on flat arrays, without allocating per-word strings."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split on whitespace. Word i spans bytes ``starts[i]`` to ``ends[i]``.
    Text t has ``counts[t]`` words, starting at word ``firsts[t]``. Null texts have no words.
    """

    def __init__(self, texts: pa.Array):
        self.data, offsets = concat_utf8_bytes(texts, padding=" " * 8)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        bounds = np.searchsorted(self.starts, offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return all words as strings, for comparisons that cannot tolerate hash collisions."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_gaps[::2].cast(pa.string())

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by single spaces."""
        return join_words(
            self.strings().take(concat_ranges(start_indices, lengths)), lengths
        )

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range, in constant time per range."""
        prefix_sums, inverse_powers = self._running_hash
        return splitmix64_mix(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, read in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            position_salt = remaining.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
            return splitmix64_mix(
                (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + position_salt
            )

        hashes = hash_blocks(starts, ends - starts)
        long_spans = np.flatnonzero(ends - starts > 8)
        n_tail_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
        tail_offsets = starts[long_spans].repeat(n_tail_blocks) + 8 * concat_ranges(
            1, n_tail_blocks
        )
        tail_hashes = hash_blocks(
            tail_offsets, ends[long_spans].repeat(n_tail_blocks) - tail_offsets
        )
        hashes[long_spans] = splitmix64_mix(
            hashes[long_spans]
            + np.add.reduceat(tail_hashes, np.cumsum(n_tail_blocks) - n_tail_blocks)
        )
        return hashes

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_GOLDEN_RATIO_64, pow(_GOLDEN_RATIO_64, -1, 2**64))
        )
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )


def concat_utf8_bytes(texts: pa.Array, padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Append ``padding`` to each text and return the concatenated UTF-8 bytes and text offsets."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", padding
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(as_lists(words, counts), " ")


def as_lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    offsets = np.cumulative_sum(counts, include_initial=True, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return (starts + counts - np.cumsum(counts)).repeat(counts) + np.arange(
        counts.sum()
    )


def splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
