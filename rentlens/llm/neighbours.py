"""Nearest neighbour search using a block matrix join over int8-quantised vectors."""

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    greatest,
    row_number,
    size,
)

from rentlens.llm.tiles import TILE_COLUMNS, assign_tiles
from rentlens.operators.joins import cogroup
from rentlens.session import task_count
from rentlens.shipping import arrow_schema, as_matrix, ship_package

BLOCK_VALUES = 2**20

_SCHEMA = "query_id long, vec_id long, score double"
_MATMUL_BATCH_ROWS = 1024
_MAX_QUANTISED_VALUE = 127
_ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and are split into blocks of ``block_values``
    values. For each pair of blocks, dot products of the int8 codes estimate every distance to
    within the quantisation errors of its two vectors. Pairs that these bounds cannot prune are
    rescored with the original vectors, so the search is exact. The score is the Euclidean distance
    in double precision, and ties are broken by the smaller id.

    A query never matches its own id or vectors of a different dimension. Rows are skipped if the
    id is null, or the vector is null, empty, all zeros, or contains a null or non-finite value.
    Duplicate ids count once, using the nearest vector. Other columns are ignored.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    block_fraction = col("width") / block_values
    sides = assign_tiles(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(candidates),
        "width",
        "vec_id",
        block_fraction,
    )
    tiles = cogroup(*sides, ["width", *TILE_COLUMNS], task_count(spark))
    output_schema = arrow_schema(_SCHEMA)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_search_tile(left, right, k), output_schema)

    neighbours = tiles.applyInArrow(search, _SCHEMA)
    neighbours = neighbours.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass
class Quantised:
    """Vectors approximated as int8 ``codes`` times ``scales``. ``norms`` holds the norms of the
    dequantised vectors, and ``errors`` bounds their distances from the originals."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        norms, errors = map(
            partial(np.linalg.norm, axis=1), (dequantised, dequantised - vectors)
        )
        return cls(codes, scales, norms, errors + _ROUNDING_TOLERANCE * norms)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on pairwise distances, using the triangle inequality."""
        # BLAS has no integer matmul, so use a float type that sums these integers exactly.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        dots = products * np.outer(self.scales, other.scales)
        estimates = np.sqrt(
            np.maximum(np.add.outer(self.norms**2, other.norms**2) - 2 * dots, 0)
        )
        max_error = np.add.outer(self.errors, other.errors)
        return estimates - max_error, estimates + max_error


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = dict(vectors.dtypes).get("embedding") == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if it finds no match in an
    # array with nulls, so vectors containing NaN or null are both filtered out.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (max_abs > 0) & (max_abs < np.inf) & ~array_contains(vector, np.inf)
    return vectors.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector"), size(vector).alias("width")
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> list[dict]:
    neighbours = []
    if len(queries) and len(candidates):
        candidate_batches = _split_and_quantise(
            _drop_excess_duplicates(candidates, k + 1)
        )
        for query_ids, query_vectors, query_codes in _split_and_quantise(queries):
            heaps = [[] for _ in query_ids]
            for ids, vectors, codes in candidate_batches:
                lower, upper = query_codes.distance_bounds(codes)
                is_self = query_ids[:, None] == ids
                upper[is_self | (ids == np.roll(ids, 1))] = np.inf
                rescore_mask = ~(
                    is_self | (lower > _kth_distance_bounds(upper, heaps, k)[:, None])
                )
                for row in np.flatnonzero(rescore_mask.any(axis=1)):
                    squared_diffs = np.square(
                        vectors[rescore_mask[row]] - query_vectors[row]
                    )
                    scores = np.sqrt(squared_diffs.cumsum(axis=1)[:, -1])
                    _update_top_k(heaps[row], scores, ids[rescore_mask[row]], k)
            neighbours += [
                {"query_id": query_id, "vec_id": -neg_id, "score": -neg_score}
                for query_id, heap in zip(query_ids, heaps)
                for neg_score, neg_id in heap
            ]
    return neighbours


def _drop_excess_duplicates(candidates: pa.Table, max_ids: int) -> pa.Table:
    """Sort by id and keep the first ``max_ids`` ids per distinct vector.

    Ties go to the smaller id, so the remaining ids can never appear in the result.
    """
    candidates = candidates.sort_by("vec_id")
    ids_by_vector = {}
    row_indices = []
    vectors = zip(candidates["vec_id"].to_pylist(), _block_to_matrix(candidates))
    for row, (vec_id, vector) in enumerate(vectors):
        ids = ids_by_vector.setdefault(vector.tobytes(), set())
        if len(ids) < max_ids and vec_id not in ids:
            ids.add(vec_id)
            row_indices.append(row)
    return candidates.take(row_indices)


def _split_and_quantise(
    block: pa.Table,
) -> list[tuple[np.ndarray, np.ndarray, Quantised]]:
    offsets = range(_MATMUL_BATCH_ROWS, len(block), _MATMUL_BATCH_ROWS)
    batches = zip(
        np.split(block["vec_id"].to_numpy(), offsets),
        np.split(_block_to_matrix(block), offsets),
    )
    return [(ids, vectors, Quantised.of(vectors)) for ids, vectors in batches]


def _block_to_matrix(block: pa.Table) -> np.ndarray:
    return as_matrix(block["vector"], block["width"][0].as_py()).astype(float)


def _kth_distance_bounds(upper: np.ndarray, heaps: list[list], k: int) -> np.ndarray:
    """Return an upper bound on each query's distance to its ``k``-th nearest neighbour."""
    kth_best = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    return (
        np.minimum(kth_best, np.partition(upper, k - 1)[:, k - 1])
        if upper.shape[1] >= k
        else kth_best
    )


def _update_top_k(heap: list, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Keep the ``k`` nearest distinct ids. Entries are negated so the worst is at the heap root."""
    for entry in sorted(
        zip((-scores).tolist(), (-i for i in ids.tolist())), reverse=True
    ):
        if len(heap) == k and entry <= heap[0]:
            return
        duplicate_index = next(
            (i for i, existing in enumerate(heap) if existing[1] == entry[1]), None
        )
        if duplicate_index is not None:
            heap[duplicate_index] = max(heap[duplicate_index], entry)
            heapq.heapify(heap)
        elif len(heap) < k:
            heapq.heappush(heap, entry)
        else:
            heapq.heapreplace(heap, entry)
