"""Candidate splits of a block's listings, laid out to build histograms for many trees at once."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

_ENTRIES_AT_ONCE = 2**17
# Up to this many entries and histogram cells, per-feature pass overhead outweighs the summation.
_FEW_ENTRIES = 2**12


class SplitCandidates:
    """Candidate splits, one after each bin of each feature.

    Feature f has ``sizes[f]`` splits starting at index ``first[f]``. Its last split sends all
    listings left. ``right`` holds a bitset of the listings that each split sends right.
    """

    def __init__(self, bins: np.ndarray):
        columns = np.ascontiguousarray(bins.T)
        self.sizes = sizes = columns.max(axis=1).astype(int) + 1
        self.first = np.cumsum(sizes) - sizes
        self.feature = np.arange(len(sizes)).repeat(sizes)
        self.right = np.vstack(
            [
                pack_bits(column > np.arange(size)[:, None])
                for column, size in zip(columns, sizes)
            ]
        )
        self._bundles = [
            _FeatureBundle(
                codes, columns[features], sizes[features], self.first[features.start]
            )
            for features, codes in _bundle_features(columns, sizes)
        ]
        by_size = sorted(self._bundles, key=lambda bundle: bundle.size)
        half = len(by_size) // 2
        self._couples = [
            _BundlePair(*pair)
            for pair in zip(by_size[:half], by_size[half : 2 * half][::-1])
        ]
        self._single = by_size[2 * half :]
        self._stride = by_size[-1].size
        self._counted = self._counts = None

    def left_sums(
        self,
        node: np.ndarray,
        row_indices: np.ndarray | None,
        values: Sequence,
        sums: Sequence[np.ndarray],
    ) -> None:
        """Fill ``sums`` with the left-child totals of ``values`` for each node and split.

        If ``row_indices`` is None, every node contains all rows.
        """
        if len(values[0]) + len(sums[0]) * self._stride <= _FEW_ENTRIES:
            self._sum_at_once(node, row_indices, values, sums)
            return

        def accumulate(
            group: _FeatureBundle | _BundlePair, offsets: np.ndarray, stride: int
        ) -> None:
            flat_indices = (
                offsets
                + (
                    group.codes
                    if row_indices is None
                    else group.codes.take(row_indices)
                )
            ).ravel()
            for out, value in zip(sums, values):
                histograms = np.zeros((len(out), stride), out.dtype)
                np.add.at(histograms.ravel(), flat_indices, value)
                group.add_up(histograms[:, : group.size], out)

        unpaired = list(self._single)
        for pair in self._couples:
            if pair.size * len(sums[0]) < len(values[0]):
                accumulate(pair, node * pair.size, pair.size)
            else:
                unpaired += pair.bundles
        if unpaired:
            stride = max(bundle.size for bundle in unpaired)
            offsets = node * stride
            for bundle in unpaired:
                accumulate(bundle, offsets, stride)

    def root_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute ``left_sums`` over all listings. ``values`` has one row per tree."""
        num_trees, num_rows = values.shape
        if values.dtype == float:
            packed_sums = self.root_sums(
                pack_complex(
                    values[: num_trees - num_trees // 2], values[num_trees // 2 :]
                )
            )
            return np.vstack([packed_sums.real[: num_trees // 2], packed_sums.imag])
        sums = np.empty((num_trees, len(self.right)), values.dtype)
        batch_size = _ENTRIES_AT_ONCE // num_rows + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, num_trees, batch_size)
        ):
            roots = np.arange(len(sums[batch]))[:, None]
            self.left_sums(roots, None, [values[batch].ravel()], [sums[batch]])
        return sums

    def root_counts(self, mask: np.ndarray) -> np.ndarray:
        """Return ``root_sums`` of a mask, cached because the mask often repeats between steps."""
        if not np.array_equal(mask, self._counted):
            self._counted, self._counts = mask, self.root_sums(mask.astype(np.int32))
        return self._counts

    def _sum_at_once(self, node, row_indices, values, sums) -> None:
        """Compute ``left_sums`` in a single pass by concatenating the histograms of all bundles."""
        (cells, split_cells), num_bundles = self._side_by_side, len(self._bundles)
        cells = cells if row_indices is None else cells.take(row_indices, axis=0)
        flat_indices = (node[..., None] * (num_bundles * self._stride) + cells).ravel()
        for out, value in zip(sums, values):
            histograms = np.zeros((len(out), num_bundles, self._stride), out.dtype)
            np.add.at(histograms.ravel(), flat_indices, value.repeat(num_bundles))
            prefix_sums = np.add.accumulate(histograms, axis=2, dtype=out.dtype)
            prefix_sums.reshape(len(out), -1).take(
                split_cells, axis=1, out=out, mode="clip"
            )
            for i, bundle in enumerate(self._bundles):
                if bundle.is_left is not None:
                    bundle.add_up(histograms[:, i, : bundle.size], out)

    @cached_property
    def _side_by_side(self) -> tuple[np.ndarray, np.ndarray]:
        """Histogram indices per listing and bundle, and per split (single-feature bundles only)."""
        end = len(self._bundles) * self._stride
        offsets = np.arange(0, end, self._stride, dtype=np.min_scalar_type(end))
        sizes = [bundle.cuts.stop - bundle.cuts.start for bundle in self._bundles]
        split_cells = np.hstack(
            [offset + np.arange(size) for offset, size in zip(offsets, sizes)]
        )
        return (
            np.column_stack([bundle.codes for bundle in self._bundles]) + offsets,
            split_cells,
        )


class _FeatureBundle:
    """Consecutive features that share a histogram. ``codes`` encodes their bin combinations."""

    def __init__(
        self, codes: np.ndarray, columns: np.ndarray, sizes: np.ndarray, first: int
    ):
        self.size = int(codes.max()) + 1
        self.cuts = slice(first, first + sizes.sum())
        self.codes = codes.astype(np.min_scalar_type(self.size))
        self.is_left = None
        if len(sizes) > 1:
            bins = columns[:, np.unique(self.codes, return_index=True)[1], None]
            left_masks = [
                feature_bins <= np.arange(size)
                for feature_bins, size in zip(bins, sizes)
            ]
            self.is_left = np.hstack(left_masks).astype(float)

    def add_up(self, histograms: np.ndarray, sums: np.ndarray) -> None:
        """Write the left-child totals for this bundle's splits into ``sums``."""
        if self.is_left is None:
            np.add.accumulate(
                histograms, axis=1, dtype=sums.dtype, out=sums[:, self.cuts]
            )
            return
        sums.real[:, self.cuts] = histograms.real.astype(float) @ self.is_left
        if sums.dtype == complex:
            sums.imag[:, self.cuts] = histograms.imag.astype(float) @ self.is_left


class _BundlePair:
    """Two bundles aggregated in one pass, for nodes with more rows than joint histogram cells."""

    def __init__(self, first: _FeatureBundle, second: _FeatureBundle):
        self.bundles = (first, second)
        self.size = first.size * second.size
        self.codes = (
            first.codes.astype(np.min_scalar_type(self.size)) * second.size
            + second.codes
        )

    def add_up(self, histograms: np.ndarray, sums: np.ndarray) -> None:
        joint = histograms.reshape(-1, *[bundle.size for bundle in self.bundles])
        for bundle, other_axis in zip(self.bundles, (2, 1)):
            bundle.add_up(joint.sum(axis=other_axis, dtype=joint.dtype), sums)


def pack_complex(real: np.ndarray | float, imaginary: np.ndarray) -> np.ndarray:
    """Pack two arrays into a complex array, which sums almost as fast as either one alone."""
    packed = np.empty(imaginary.shape, complex)
    packed.real, packed.imag = real, imaginary
    return packed


def pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean mask into 64-bit words."""
    packed = np.packbits(mask, axis=1)
    words = np.zeros((len(mask), -(-mask.shape[1] // 64)), np.uint64)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def unpack_bits(words: np.ndarray, rows: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=1, count=rows).view(bool)


def node_membership_mask(node_bitsets: np.ndarray, rows: int) -> np.ndarray:
    """Return a mask per tree of the listings that belong to any of its given nodes."""
    return unpack_bits(np.bitwise_or.reduce(node_bitsets, axis=1), rows)


def _bundle_features(
    columns: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield feature slices with few distinct bin combinations, and each listing's combination code.

    Each bundle shares one histogram, e.g. the one-hot features of a text column (Ke et al., 2017).
    """
    max_codes = np.clip(columns.shape[1] // 128, 64, 1024)
    start, codes = 0, columns[0].astype(int)
    for feature in range(1, len(columns)):
        joint_codes = codes * sizes[feature] + columns[feature]
        dense_ranks = np.cumsum(np.bincount(joint_codes) > 0)
        if dense_ranks[-1] <= max_codes:
            codes = dense_ranks.take(joint_codes) - 1
        else:
            yield slice(start, feature), codes
            start = feature
            codes = columns[feature].astype(int)
    yield slice(start, len(columns)), codes
