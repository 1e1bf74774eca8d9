"""Removing repeated and nearly repeated lines from a corpus, with built-in functions only."""

import random
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rentlens.llm.buckets import cluster_bucket_members, find_shared_buckets
from rentlens.llm.components import with_component
from rentlens.llm.tiles import TILE_COLUMNS
from rentlens.llm.work import (
    ROW_KEY,
    row_key,
    materialize,
    stored_steps,
    aggregate_for_skew_join,
    text_column,
    pack_row,
)
from rentlens.operators.columns import array_of, with_pushdown_barrier

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_CHAR_BYTES = 4
_BITMAP_WORDS = 16
_SHORT_LINE_SHINGLES = 58
_RUN_SHINGLES = 8
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if their sets of character shingles have at least this Jaccard similarity.

    A pair of similarity s is found with a probability of about 1 - (1 - s^rows)^bands. By default
    that is 99.5% at the threshold and 99.998% at 0.9. Equal lines are always found.

    That takes enough shingles to fill the slots. So short lines, by default those of up to 64
    characters, are also searched exactly, and no pair of them is missed. Longer lines join that
    search if they repeat themselves so much that a third of their slots stay empty.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    def last_start(self, chars: Column | str) -> Column:
        return greatest(length(chars) - self.shingle_chars * _CHAR_BYTES + 1, lit(1))

    def shingle_starts(self, chars: Column | str) -> Column:
        return sequence(lit(1), self.last_start(chars), lit(_CHAR_BYTES))

    def shingle(self, chars: Column | str, start: Column) -> Column:
        """A shingle is known by its 64-bit hash."""
        return xxhash64(substring(chars, start, self.shingle_chars * _CHAR_BYTES))

    def shingles(self, chars: str) -> Column:
        """The line is bound to a variable, as a lambda would copy a column for every shingle."""

        def of_line(line: Column) -> Column:
            return transform(
                self.shingle_starts(line), lambda start: self.shingle(line, start)
            )

        return transform(array(chars), of_line)[0]


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep one line of each component of matching lines: the first by ``doc_id`` and position.

    Returns every row of ``docs`` with its remaining lines as ``text``, followed by ``n_lines``
    and ``n_removed``. Other columns pass through, unless they have one of those names.

    Lines end at line feeds and are compared as they are, whatever their length. One shorter than
    a shingle matches only its equals. Blank lines always stay. A null or empty text is returned
    unchanged and has no lines. Null ids come last. Rows with the same id are tied, so each keeps
    the lines that this id has first, and repeated rows get the same result.
    """
    keyed = docs.select(*row_key(), text_column())
    removals = stored_steps(
        docs.sparkSession, lambda: _find_lines_to_remove(keyed, matching), "removals"
    )
    rows = docs.select(*row_key(), pack_row())
    marked = rows.join(removals.hint("shuffle_hash"), ROW_KEY, "left")

    text = col("row.text").cast("string")
    removed = col("removed")
    n_lines = when(octet_length(text) > 0, size("lines")).otherwise(0)
    staying = array_except(sequence(lit(0), size("lines") - 1), removed)
    rest = array_join(transform(staying, lambda at: col("lines")[at]), "\n")
    # Computed exactly here, or a caller's filter would split the text anew for every line.
    cut = with_pushdown_barrier(
        marked.withColumn("lines", split(text, "\n")),
        text=when(removed.isNull(), text).otherwise(rest),
        n_lines=n_lines.cast("long"),
        n_removed=zeroifnull(array_size(removed)).cast("long"),
    )
    row = col("row").dropFields("n_lines", "n_removed")
    for name in ("text", "n_lines", "n_removed"):
        row = row.withField(name, col(name))
    return cut.select(row.alias("row")).select("row.*")


def _find_lines_to_remove(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Per document that loses lines, their positions as ``removed``."""
    lines = (
        docs.select(*ROW_KEY, posexplode(split("text", "\n")).alias("position", "line"))
        .filter((col("line") >= "!") | (ltrim("line", lit(_WHITESPACE_CHARS)) != ""))
        .withColumn("id", xxhash64("line"))
    )
    banded = materialize(
        _assign_lsh_buckets(_compute_minhash_signatures(lines, matching), matching),
        "bands",
    )
    members = find_shared_buckets(
        banded.select(explode("buckets").alias("bucket"), "id", "copies")
    )

    # Most lines are long, and neither recur nor share a bucket. They need no further look.
    reasons = members.selectExpr(
        "id", "true AS is_member", "NULL AS short_copies"
    ).union(
        banded.filter("copies > 1 OR is_short").selectExpr(
            "id", "is_short", "if(is_short, copies, NULL)"
        )
    )
    suspects = aggregate_for_skew_join(
        reasons, ["id"], *[F.max(it).alias(it) for it in reasons.columns[1:]]
    )
    needed = {"own": F.hash("line"), "line": when(col("is_member"), col("line"))}
    suspects = lines.join(suspects.hint("shuffle_hash"), "id")
    suspects = materialize(suspects.withColumns(needed), "suspects")
    distinct = suspects.filter("is_member").selectExpr(
        "id", "line", "short_copies AS copies"
    )
    distinct = materialize(distinct.distinct(), "texts")
    texts = distinct.drop("copies")
    short = distinct.filter("copies IS NOT NULL")
    components = cluster_bucket_members(
        members.unionByName(
            find_shared_buckets(
                materialize(_build_prefix_index(short, matching), "prefixes")
            )
        ),
        lambda ids: _compute_bitmaps(texts.join(ids, "id"), matching),
        lambda outsiders, everyone: _generate_candidate_pairs(
            outsiders, everyone, matching
        ),
        lambda pairs: _filter_similar_pairs(pairs, texts, matching),
    )
    return _collect_duplicate_positions(
        suspects.select(*ROW_KEY, "position", "id", "own"), components
    )


def _compute_minhash_signatures(
    lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Per distinct line, its ``copies``, its ``shingles`` and its MinHash ``slot_0`` and so on.

    One hash both picks a shingle's slot and competes for that slot's minimum (Li, Owen and Zhang,
    2012). The shingles go from a generator straight into the partial aggregate, in generated code.
    A row carries a run of them, so the line is looked up once per run, and only the minima of the
    slots that the run fills are touched. The last run is padded with copies of the last shingle.

    A key has the slot above the hash. Flipping one slot's bits makes its own keys the smallest.
    """
    run, last = range(_RUN_SHINGLES), col("last")
    starts = [least(col("at") + it * _CHAR_BYTES, last) for it in run]
    hashes = [
        shiftrightunsigned(matching.shingle("chars", it), 33).cast("int")
        for it in starts
    ]
    slots = {
        f"in_{it}": coalesce(col(f"hash_{it}") % matching.slots, lit(0)) for it in run
    }
    keys = {
        f"key_{it}": expr(f"shiftleft(bigint(in_{it}), 32) | hash_{it}") for it in run
    }
    filled = {
        f"filled_{word}": " | ".join(
            f"shiftleft(bigint({it} >> 6 = {word}), {it})" for it in slots
        )
        for word in range((matching.slots + 63) // 64)
    }
    hashed = (
        lines.select("id", _encode_utf32("line").alias("chars"))
        .withColumn("last", matching.last_start("chars"))
        .withColumn("at", explode(sequence(lit(1), last, lit(len(run) * _CHAR_BYTES))))
        .withColumns({f"hash_{it}": hashes[it] for it in run})
        .withColumns(slots)
        .withColumns(keys)
        .withColumns({name: expr(bits) for name, bits in filled.items()})
    )

    def minimum(slot: int) -> str:
        own = ", ".join(f"key_{it} ^ {slot << 32}L" for it in run)
        is_filled = f"(filled_{slot // 64} & shiftleft(1L, {slot % 64})) != 0"
        return f"int(min(least({own})) FILTER (WHERE {is_filled})) AS slot_{slot}"

    copies = "count(*) FILTER (WHERE at = 1) AS copies"
    counts = [copies, f"max(last) div {_CHAR_BYTES} + 1 AS shingles"]
    return hashed.groupBy("id").agg(
        *map(expr, [*counts, *map(minimum, range(matching.slots))])
    )


def _assign_lsh_buckets(signatures: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Each line's ``buckets``, one in every band, and whether it ``is_short`` of shingles.

    Short lines leave slots empty. A band then borrows the first filled slots in an order of its
    own, which is the same for all lines.
    """
    rows = matching.rows
    slots = [f"slot_{it}" for it in range(matching.slots)]
    buckets = []

    def first_filled(order: list[str]) -> str:
        return f"slice(array_compact(array({', '.join(order)})), 1, {rows})"

    for band, first in enumerate(range(0, len(slots), rows)):
        own, others = slots[first : first + rows], slots[:first] + slots[first + rows :]
        order = own + random.Random(first).sample(others, len(others))
        has_gap = " OR ".join(f"{slot} IS NULL" for slot in own)
        nearest = order[: 2 * rows]
        filled = " + ".join(f"int({slot} IS NOT NULL)" for slot in nearest)
        borrowed = (
            f"if({filled} >= {rows}, {first_filled(nearest)}, {first_filled(order)})"
        )
        buckets.append(
            f"xxhash64({band}, if({has_gap}, {borrowed}, array({', '.join(own)})))"
        )
    empty = " + ".join(f"int({slot} IS NULL)" for slot in slots)
    is_short = f"shingles <= {_SHORT_LINE_SHINGLES} OR 3 * ({empty}) >= {len(slots)} AS is_short"
    return signatures.select(
        "id", "copies", expr(is_short), array_of(buckets).alias("buckets")
    )


def _build_prefix_index(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Each line's rarest shingles as its ``bucket``, so that any two matching lines share one.

    A line that must share k shingles can leave out its k - 1 commonest (Chaudhuri et al., 2006),
    and those that no other line has.
    """
    distinct = with_pushdown_barrier(
        texts.select("id", "copies", _encode_utf32("line").alias("chars")),
        hashes=array_distinct(matching.shingles("chars")),
    )
    distinct = materialize(distinct.drop("chars"), "shingles")
    needed = ceil(size("hashes") * matching.threshold - _ROUNDING_TOLERANCE).alias(
        "needed"
    )
    shingles = distinct.select(
        "id", "copies", needed, explode("hashes").alias("bucket")
    )
    shared = aggregate_for_skew_join(
        shingles, ["bucket"], count("*").alias("lines")
    ).filter("lines > 1")
    place = row_number().over(Window.partitionBy("id").orderBy(desc("lines"), "bucket"))
    placed = shingles.join(shared.hint("shuffle_hash"), "bucket").withColumn(
        "place", place
    )
    return placed.filter("place >= needed").select("bucket", "id", "copies")


def _compute_bitmaps(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Each line's number of distinct ``shingles``, and a ``bitmap`` in which each flips one bit."""
    shingled = with_pushdown_barrier(
        texts.select("id", _encode_utf32("line").alias("chars")),
        hashes=matching.shingles("chars"),
    )
    shingles = shingled.select(
        "id", explode_outer(array_distinct("hashes")).alias("hash")
    )
    placed = shingles.withColumn("word", shiftrightunsigned("hash", 6) % _BITMAP_WORDS)
    words = array_of(
        f"coalesce(bit_xor(shiftleft(1L, int(hash & 63))) FILTER (WHERE word = {word}), 0)"
        for word in range(_BITMAP_WORDS)
    )
    return placed.groupBy("id").agg(count("*").alias("shingles"), words.alias("bitmap"))


def _generate_candidate_pairs(
    outsiders: DataFrame, everyone: DataFrame, matching: LineMatchConfig
):
    """Pairs from different components, unless their bitmaps prove that they do not match.

    Every bit that differs takes a shingle that only one of the two has (Sandes et al., 2020).
    For unrelated lines, a quarter of the bitmap is usually proof enough.
    """
    share = (1 - matching.threshold) / (1 + matching.threshold)
    tolerated = (col("a.shingles") + col("b.shingles")) * share + _ROUNDING_TOLERANCE
    words = [
        col("a.bitmap")[it].bitwiseXOR(col("b.bitmap")[it])
        for it in range(_BITMAP_WORDS)
    ]
    pairs = outsiders.alias("a").join(everyone.alias("b"), ["bucket", *TILE_COLUMNS])
    return (
        pairs.filter("b.component = b.largest OR a.component < b.component")
        .filter(reduce(add, map(bit_count, words[: _BITMAP_WORDS // 4])) <= tolerated)
        .filter(reduce(add, map(bit_count, words)) <= tolerated)
        .select(col("a.id").alias("a"), col("b.id").alias("b"))
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """The pairs whose full sets of shingles reach the threshold.

    The number of shingles that only the left line has gives both the intersection and the union.
    A side's repeated shingles are looked for only if that can still change the outcome.
    """
    sides = ("left", "right")
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    both = both.withColumns({side: _encode_utf32(side) for side in sides})
    shingled = with_pushdown_barrier(
        both, **{side: matching.shingles(side) for side in sides}
    )
    left, right = (size(side) for side in sides)
    left_set, right_set = (size(array_distinct(side)) for side in sides)
    extra = col("extra")
    shared = col("shared")
    threshold = matching.threshold
    compared = with_pushdown_barrier(shingled, extra=size(array_except(*sides)))
    close = compared.filter((left - extra) / left >= threshold)
    return with_pushdown_barrier(close, shared=left_set - extra).filter(
        (shared / (right + extra) >= threshold)
        | (shared / (right_set + extra) >= threshold)
    )


def _encode_utf32(line: str) -> Column:
    """In UTF-32, finding the nth character takes constant time.

    The column is declared never null, which spares the generated code a test for every shingle.
    """
    return coalesce(encode(line, "UTF-32"), lit(b""))


def _collect_duplicate_positions(lines: DataFrame, components: DataFrame) -> DataFrame:
    # Among billions of lines some ids coincide, so unlinked lines must also agree in a checksum.
    roots = components.select(col("component").alias("id"), "component").distinct()
    linked = components.union(roots).withColumn("checksum", lit(0))
    placed = with_component(lines, linked).withColumn(
        "checksum", coalesce("checksum", "own")
    )
    group = ["component", "checksum"]
    owners = aggregate_for_skew_join(placed, group, F.min("doc").alias("owner"))
    first = F.min("position").over(Window.partitionBy(*ROW_KEY, *group))
    return (
        placed.join(owners, group)
        .repartition(*ROW_KEY)
        .withColumn("first", first)
        .filter("doc > owner OR position > first")
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("removed"))
    )
