"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    min_by,
    posexplode,
    shiftleft,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rentlens.llm.buckets import (
    cluster_bucket_members,
    find_shared_buckets,
    with_central_pivots,
)
from rentlens.llm.components import with_component
from rentlens.llm.tiles import TILE_COLUMNS
from rentlens.llm.words import TokenizedTexts, as_lists, concat_ranges, splitmix64_mix
from rentlens.llm.work import (
    ROW_KEY,
    add_columns,
    map_chunks,
    row_key,
    materialize,
    stored_steps,
    aggregate_for_skew_join,
    text_column,
    pack_row,
)
from rentlens.session import task_count

_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_SKETCH_SCHEMA = (
    "doc_id long, doc long, version int, n_shingles long, digest_low long, digest_high long,"
    " signature array<short>"
)
_PAIR_SCHEMA = "a long, b long"
_MEMBER_COLUMNS = ("id", "component", "is_left", "is_major", "n_shingles", "bitmap")
_COMPARISONS_PER_BATCH = 2**22
_BITMAP_BITS = (2**10, 2**16)


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for matching documents whose word shingles have Jaccard similarity >= ``threshold``.

    A signature has ``chunks`` times ``chunk_size`` MinHash values, each truncated to its lowest
    ``bits`` bits (16 at most). By the pigeonhole principle, two signatures within Hamming distance
    ``radius`` have a chunk with at most ``chunk_errors`` mismatches. Each chunk is indexed once per
    combination of that many omitted positions, so all such pairs share a bucket. With the defaults,
    the false negative rate is 1 in 5,000 at the threshold and 1 in a few million at similarity 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bits: int = 16
    chunks: int = 24
    chunk_size: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> list[list[int]]:
        """The signature positions that form the key of each index."""
        size = self.chunk_size
        return [
            list(positions)
            for start in range(0, self.length, size)
            for positions in combinations(
                range(start, start + size), size - self.chunk_errors
            )
        ]


def near_duplicate_groups(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in a connected component of matches, and the document with
    that id is kept. Texts are ASCII-lowercased and compared in full, regardless of length. A text
    shorter than the shingle size forms a single shingle. Null, empty and blank texts have no
    shingles and match nothing. Duplicate rows get the same result. Different texts with the same
    id may be treated as connected. Null ids count as a single id that sorts last. Other columns
    are ignored.
    """
    groups = _compute_duplicate_groups(docs, matching)
    is_canonical = col("doc") == col("component")
    component = when(is_canonical, col("doc_id")).otherwise(col("component"))
    result_columns = (component.alias("component_id"), is_canonical.alias("kept"))
    return groups.select("doc_id", "n_shingles", *result_columns)


def drop_near_duplicates(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to one row.
    """
    canonical_keys = (
        _compute_duplicate_groups(docs, matching)
        .filter("doc = component")
        .groupBy(*ROW_KEY)
        .count()
    )
    canonical_keys = materialize(canonical_keys, "kept")
    packed = docs.select(*row_key(), pack_row())
    result = packed.join(canonical_keys.filter("count = 1"), ROW_KEY, "left_semi")
    if not canonical_keys.filter("count > 1").isEmpty():
        duplicates = packed.join(
            canonical_keys.filter("count > 1"), ROW_KEY, "left_semi"
        ).groupBy(*ROW_KEY)
        result = result.union(duplicates.agg(min_by("row", col("row").cast("string"))))
    return result.select("row.*")


def _compute_duplicate_groups(docs: DataFrame, matching: NearDedupConfig) -> DataFrame:
    spark = docs.sparkSession
    keyed = docs.select(col("doc_id").cast("long"), *row_key(), text_column())

    def build_groups() -> DataFrame:
        sketches = map_chunks(
            keyed, partial(_compute_sketches, matching), _SKETCH_SCHEMA, "text"
        )
        sketches = _with_representatives(materialize(sketches, "sketches"))
        nodes = sketches.filter("doc = id AND n_shingles > 0")
        signatures = nodes.select("id", "signature").repartition(
            task_count(spark), "id"
        )
        members = with_central_pivots(
            find_shared_buckets(_build_lsh_index(signatures, matching))
        )

        candidates = nodes.join(
            aggregate_for_skew_join(members, ["id"]), "id", "left_semi"
        )
        texts = materialize(
            keyed.join(candidates, ROW_KEY).select("id", "signature", "text"), "texts"
        )
        components = cluster_bucket_members(
            members,
            lambda ids: _with_bitmaps(texts.join(ids, "id"), matching),
            partial(_find_pairs_within_radius, matching),
            partial(_verify_candidate_pairs, matching, texts),
        )
        labelled = with_component(sketches, components)
        empty_doc_component = when(col("n_shingles") == 0, col("doc"))
        component = coalesce(empty_doc_component, "component").alias("component")
        return labelled.select("doc_id", *ROW_KEY, "n_shingles", component)

    return stored_steps(spark, build_groups, "groups")


def _build_shingle_sets(
    matching: NearDedupConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, matching.shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrase_hashes(
        concat_ranges(words.firsts, counts), widths.repeat(counts)
    )
    offsets = (np.cumsum(counts) - counts)[counts > 0]
    for text_shingles in np.split(shingles, offsets[1:]):
        text_shingles.sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[offsets] = True
    counts[counts > 0] = np.add.reduceat(is_distinct, offsets, dtype=int)
    return shingles[is_distinct], counts


def _compute_sketches(matching: NearDedupConfig, chunk: pa.RecordBatch) -> dict:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
    shingles, counts = _build_shingle_sets(matching, chunk["text"])
    has_shingles = counts > 0
    offsets = (np.cumsum(counts) - counts)[has_shingles]
    sums = np.zeros((3, len(chunk)), np.uint64)
    for total, values in zip(
        sums, (np.ones_like(shingles), shingles, splitmix64_mix(shingles))
    ):
        total[has_shingles] = np.add.reduceat(values, offsets)
    minhashes = np.zeros((len(chunk), matching.length), np.uint32)
    multipliers = (
        splitmix64_mix(np.arange(1, matching.length + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    hashes32 = shingles.astype(np.uint32)
    for position, multiplier in enumerate(multipliers):
        minhashes[has_shingles, position] = np.minimum.reduceat(
            hashes32 * multiplier, offsets
        )
    truncated = (minhashes.ravel() % 2**matching.bits).astype(np.int16)
    return {
        **{name: chunk[name] for name in ("doc_id", *ROW_KEY)},
        **dict(zip(("n_shingles", *_DIGEST_COLUMNS), sums.view(np.int64))),
        "signature": as_lists(truncated, np.full(len(chunk), matching.length)),
    }


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add ``id``, the smallest ``doc`` with the same shingle set.

    Only that representative enters the similarity join.
    """
    representatives = aggregate_for_skew_join(
        sketches, _DIGEST_COLUMNS, F.min("doc").alias("id")
    )
    return materialize(
        sketches.join(representatives, _DIGEST_COLUMNS).drop(*_DIGEST_COLUMNS),
        "sketches",
    )


def _build_lsh_index(signatures: DataFrame, matching: NearDedupConfig) -> DataFrame:
    """Assign each signature a bucket per index. A bucket's low 16 bits identify the index."""
    probes = posexplode(from_json(lit(str(matching.probes)), "array<array<int>>"))
    key = [col("signature")[col("places")[i]] for i in range(len(matching.probes[0]))]
    bucket = shiftleft(xxhash64(*key), 16) + col("probe")
    exploded = signatures.select("*", probes.alias("probe", "places"))
    return exploded.select(bucket.alias("bucket"), "id", lit(1).alias("copies"))


def _with_bitmaps(texts: DataFrame, matching: NearDedupConfig) -> DataFrame:
    """Replace each text with ``n_shingles`` and a ``bitmap`` in which each shingle flips a bit."""

    def compute_bitmaps(chunk: pa.RecordBatch) -> dict:
        shingles, counts = _build_shingle_sets(matching, chunk["text"])
        bitmaps = []
        for text_shingles in np.split(shingles.view(np.int64), np.cumsum(counts)[:-1]):
            width = np.clip(2 << len(text_shingles).bit_length(), *_BITMAP_BITS)
            bitmaps.append(
                np.packbits(
                    np.bincount(text_shingles % width, None, width) % 2
                ).tobytes()
            )
        return {"n_shingles": counts, "bitmap": bitmaps}

    return add_columns(
        texts, compute_bitmaps, "n_shingles long, bitmap binary", "text", "text"
    )


def _min_symmetric_difference(left: bytes, right: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two shingle sets.

    Each bit that differs between the bitmaps implies a shingle found in only one text. The wider
    bitmap is XOR-folded to the width of the narrower one (Sandes et al., 2020).
    """
    diff_bits = int.from_bytes(left) ^ int.from_bytes(right)
    min_width, width = sorted((8 * len(left), 8 * len(right)))
    while width > min_width:
        width //= 2
        diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
    return diff_bits.bit_count()


def _find_pairs_within_radius(
    matching: NearDedupConfig, outsiders: DataFrame, everyone: DataFrame
):
    """Compare signatures per tile, emitting a pair only from the first index where it collides.

    In a cluster of edited copies, most pairs within the radius fall just below the threshold.
    The bitmap filter prunes them, which avoids joining their texts.
    """
    probes = np.array(matching.probes)
    max_diff_ratio = (1 - matching.threshold) / (1 + matching.threshold)

    def compare_tile(probe: int, members: pa.StructArray) -> Iterator[pa.RecordBatch]:
        ids, components, is_left, is_major, sizes, bitmaps = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in _MEMBER_COLUMNS
        )
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(ids), -1)
        )
        left_rows = np.flatnonzero(is_left)
        right_rows = np.flatnonzero(~is_left)
        batch_size = (
            _COMPARISONS_PER_BATCH // (matching.length * len(right_rows) + 1) + 1
        )
        for left_batch in np.split(
            left_rows, range(batch_size, len(left_rows), batch_size)
        ):
            is_equal = signatures[left_batch, None] == signatures[right_rows]
            is_candidate = (
                is_equal.sum(axis=2, dtype=np.int16)
                >= matching.length - matching.radius
            )
            is_candidate &= is_major[right_rows] | (
                components[left_batch, None] < components[right_rows]
            )
            if is_candidate.any():
                first_probe = (
                    is_equal[is_candidate][:, probes].all(axis=2).argmax(axis=1)
                )
                a, b = np.argwhere(is_candidate)[first_probe == probe].T
                a, b = left_batch[a], right_rows[b]
                min_diff = np.fromiter(
                    map(_min_symmetric_difference, bitmaps[a], bitmaps[b]), int
                )
                may_match = min_diff <= (sizes[a] + sizes[b]) * max_diff_ratio + 1e-6
                yield pa.record_batch({"a": ids[a[may_match]], "b": ids[b[may_match]]})

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, members in zip(batch["bucket"].to_pylist(), batch["members"]):
                yield from filter(len, compare_tile(bucket % 2**16, members.values))

    sides = [
        side.withColumn("is_left", lit(side is outsiders))
        for side in (outsiders, everyone)
    ]
    tiles = (
        DataFrame.union(*sides)
        .withColumn("is_major", col("component") == col("largest"))
        .repartition(task_count(everyone.sparkSession), "bucket", *TILE_COLUMNS)
        .groupBy("bucket", *TILE_COLUMNS)
        .agg(collect_list(struct(*_MEMBER_COLUMNS, "signature")).alias("members"))
    )
    return tiles.mapInArrow(compare_partition, _PAIR_SCHEMA)


def _verify_candidate_pairs(
    matching: NearDedupConfig, texts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the pairs within the radius whose exact Jaccard similarity meets the threshold."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        lookup = texts.select("id", column)
        return df.join(lookup.toDF("a", "left"), "a").join(
            lookup.toDF("b", "right"), "b"
        )

    mismatches = array_remove(zip_with("left", "right", lambda x, y: x != y), False)
    within_radius = join_both_sides(pairs, "signature").filter(
        F.size(mismatches) <= matching.radius
    )
    text_pairs = join_both_sides(within_radius.select("a", "b"), "text")
    return map_chunks(
        text_pairs, partial(_filter_similar_pairs, matching), _PAIR_SCHEMA, "left"
    )


def _filter_similar_pairs(matching: NearDedupConfig, chunk: pa.RecordBatch) -> dict:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[i:] for i in range(min(matching.shingle_words, len(words)))])
        )

    def is_similar(left: bytes, right: bytes) -> bool:
        overlap = len(get_shingles(left) & get_shingles(right))
        return (
            overlap / (len(get_shingles(left)) + len(get_shingles(right)) - overlap)
            >= matching.threshold
        )

    texts = [chunk[side].cast(pa.binary()).to_pylist() for side in ("left", "right")]
    matches = chunk.filter(list(map(is_similar, *texts)))
    return {"a": matches["a"], "b": matches["b"]}
