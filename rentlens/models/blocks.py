"""Pack examples into bounded-size blocks and aggregate over them.

MLlib runs a chain of jobs for each fit, but a hyperparameter search here needs hundreds of fits
per city, for any number of cities. The examples are therefore partitioned into blocks once, and
each pass over them covers all cities and fits. A block is a table row whose array columns hold
one entry per listing.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from math import prod
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.models.examples import MODEL_KEY, TEST_FOLD
from rentlens.operators.columns import array_of
from rentlens.operators.joins import cogroup, fits_broadcast, lookup_join
from rentlens.scratch import materialize
from rentlens.session import task_count
from rentlens.shipping import as_matrix, raise_malloc_threshold, ship_package

TASK_ROWS_SETTING = "spark.rentlens.taskRows"
BLOCK_ROWS = 16_384

# Parquet options for rows of several megabytes, which must be written and read a few at a time.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

# Maps column names to values. Arrays are NumPy arrays, and an array of structs is a dict of those.
Block = Mapping[str, Any]

_PIECE = 32


def get_max_task_rows(spark: SparkSession, upper_bound: int) -> int:
    """Return a task's row limit for one city. The config can lower it with equivalent results."""
    return min(int(spark.conf.get(TASK_ROWS_SETTING, str(upper_bound))), upper_bound)


def pack_blocks(examples_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack materialized examples into one row per model key and ``block``.

    Each row holds the arrays id, fold, y and x, plus its key's block count (``blocks``) and
    minimum training label (``y_min``).
    """
    spark = examples_df.sparkSession
    key_stats_df = examples_df.groupBy(*MODEL_KEY).agg(
        ceil(count("*") / get_max_task_rows(spark, block_rows)).alias("blocks"),
        F.min(when(col("fold") != TEST_FOLD, col("y"))).alias("y_min"),
    )
    # Hashing the position in the materialized table spreads even exact duplicates across blocks.
    indexed_df = examples_df.withColumn("position", monotonically_increasing_id())
    joined_df = lookup_join(
        indexed_df, materialize(key_stats_df, "keys"), MODEL_KEY, spread_by=["position"]
    )
    fields = ("id", "fold", "y", "x")
    members = sort_array(collect_list(struct(*fields)))
    return (
        joined_df.groupBy(
            *key_stats_df.columns, pmod(xxhash64("position"), "blocks").alias("block")
        )
        .agg(members.alias("members"))
        .select(*key_stats_df.columns, "block", *[f"members.{name}" for name in fields])
        .repartition(task_count(spark))
    )


def has_multi_block_keys(blocks_df: DataFrame) -> bool:
    """Return whether any model key spans multiple blocks and so needs a shuffle to aggregate."""
    return not blocks_df.where("blocks > 1").isEmpty()


def join_on_model_key(
    blocks_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join blocks to a materialized lookup table that has one row per model key."""
    if fits_broadcast(lookup_df):
        return blocks_df.join(broadcast(lookup_df), list(MODEL_KEY), how)
    replicated_df = lookup_df.join(
        blocks_df.select(*MODEL_KEY, "block"), list(MODEL_KEY)
    )
    return blocks_df.join(replicated_df.hint("merge"), [*MODEL_KEY, "block"], how)


def map_blocks(
    blocks_df: DataFrame,
    kernel: Callable[[Block], Iterable[Block]],
    schema: str,
    keep: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Apply ``kernel`` to each block and prepend the ``keep`` columns to its output rows."""
    output_schema, build_row = _prepare_kernel_output(blocks_df, schema, keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        for batch in batches:
            for block in (batch.slice(i, 1) for i in range(len(batch))):
                yield from (
                    build_row(block, output) for output in kernel(_unpack_block(block))
                )

    return blocks_df.mapInArrow(process_batches, output_schema)


def map_block_groups(
    blocks_df: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[list[Block]], Block],
    schema: str,
    prior_work_fraction: Column | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each group's blocks to produce one row. Groups must be bounded in size.

    ``prior_work_fraction`` is the fraction of total work that should start before a group. If
    given, each task gets less work than the previous one, which avoids a straggler at the end.
    """
    spark, (output_schema, build_row) = blocks_df.sparkSession, _prepare_kernel_output(
        blocks_df, schema, group_cols
    )

    def process_group(table: pa.Table) -> pa.Table:
        raise_malloc_threshold()
        rows = [
            batch.slice(i, 1) for batch in table.to_batches() for i in range(len(batch))
        ]
        return pa.Table.from_batches(
            [build_row(rows[0], kernel([_unpack_block(row) for row in rows]))]
        )

    # Group costs vary widely, so use several tasks per core to balance the load.
    num_tasks = max(task_count(spark), 6 * spark.sparkContext.defaultParallelism)
    if prior_work_fraction is None:
        return (
            blocks_df.repartition(num_tasks, *group_cols)
            .groupBy(*group_cols)
            .applyInArrow(process_group, output_schema)
        )
    assigned_df = blocks_df.withColumn(
        "task", (num_tasks * (1 - sqrt(1 - prior_work_fraction))).cast("int")
    )
    return (
        assigned_df.repartitionById(num_tasks, "task")
        .groupBy("task", *group_cols)
        .applyInArrow(process_group, output_schema)
    )


def concat_blocks(blocks: list[Block], array_cols: Sequence[str]) -> Block:
    """Concatenate a model key's blocks into one block, with ``array_cols`` sorted by id."""
    order = np.argsort(np.concatenate([block["id"] for block in blocks]), kind="stable")
    merged = {
        name: np.concatenate([block[name] for block in blocks])[order]
        for name in array_cols
    }
    return {**blocks[0], **merged, "block": 0}


def reduce_blocks(
    blocks_df: DataFrame,
    partial_sum_fn: Callable[[Block], np.ndarray],
    finalize_fn: Callable[[Block, np.ndarray], Block],
    schema: str,
    any_multi_block: bool,
) -> DataFrame:
    """Sum ``partial_sum_fn`` over each model key's blocks, then apply ``finalize_fn``.

    ``finalize_fn`` receives the key's first block and the flattened sum. Single-block keys have
    no partial sums to merge, so they skip the shuffle.
    """

    def emit_partial_sums(block: Block) -> Iterator[Block]:
        sums = partial_sum_fn(block).ravel()
        segments = np.pad(sums, (0, -len(sums) % _PIECE)).reshape(-1, _PIECE)
        for start in range(0, len(segments), BLOCK_ROWS):
            yield {
                "size": len(sums),
                "first": start,
                "pieces": segments[start : start + BLOCK_ROWS],
            }

    def finalize_key(first_block: pa.Table, totals: pa.Table) -> pa.Table:
        (block,), segments = first_block.to_batches(), as_matrix(
            totals.sort_by("at")["sums"], _PIECE
        )
        output = finalize_fn(
            _unpack_block(block), segments.ravel()[: totals["size"][0].as_py()]
        )
        return pa.Table.from_batches([build_row(block, output)])

    single_block_df = blocks_df.where("blocks = 1")
    finalized_df = map_blocks(
        single_block_df,
        lambda block: [finalize_fn(block, partial_sum_fn(block).ravel())],
        schema,
    )
    if not any_multi_block:
        return finalized_df
    multi_block_df, (output_schema, build_row) = blocks_df.where(
        "blocks > 1"
    ), _prepare_kernel_output(blocks_df, schema, MODEL_KEY)
    totals_df = (
        map_blocks(
            multi_block_df,
            emit_partial_sums,
            "size int, first int, pieces array<array<double>>",
        )
        .select(*MODEL_KEY, "size", "first", posexplode("pieces"))
        .groupBy(*MODEL_KEY, "size", (col("first") + col("pos")).alias("at"))
        .agg(array_of(f"sum(col[{i}])" for i in range(_PIECE)).alias("sums"))
    )
    cogrouped = cogroup(
        multi_block_df.where("block = 0"),
        totals_df,
        MODEL_KEY,
        task_count(blocks_df.sparkSession),
    )
    return finalized_df.union(cogrouped.applyInArrow(finalize_key, output_schema))


def _prepare_kernel_output(
    blocks_df: DataFrame, schema: str, keep: Sequence[str]
) -> tuple[StructType, Callable]:
    """Return a kernel's full output schema and a function that builds one output row."""
    ship_package(blocks_df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    base_cols = [name for name in keep if name not in added_schema.names]
    arrow_schema = to_arrow_schema(added_schema)

    def build_row(block: pa.RecordBatch, output: Block) -> pa.RecordBatch:
        cells = [
            _to_arrow_cell(output[field.name], field.type) for field in arrow_schema
        ]
        return pa.RecordBatch.from_arrays(
            block.select(base_cols).columns + cells, base_cols + arrow_schema.names
        )

    return (
        StructType([*[blocks_df.schema[name] for name in base_cols], *added_schema]),
        build_row,
    )


def _unpack_block(block: pa.RecordBatch) -> Block:
    return {name: _from_arrow_cell(block[name]) for name in block.column_names}


def _from_arrow_cell(values: pa.Array) -> Any:
    shape = []
    while pa.types.is_list(values.type):
        num_lists, values = len(values), values.flatten()
        shape.append(len(values) // max(num_lists, 1))
    if pa.types.is_struct(values.type):
        return {
            field.name: np.asarray(child)
            for field, child in zip(values.type, values.flatten())
        }
    return np.asarray(values).reshape(shape) if shape else values[0].as_py()


def _to_arrow_cell(value: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(value, Mapping):
        children = [
            pa.array(value[field.name]).cast(field.type)
            for field in arrow_type.value_type
        ]
        values = pa.StructArray.from_arrays(children, type=arrow_type.value_type)
        shape = [len(children[0])]
    else:
        values = pa.array(np.ravel(value))
        shape = np.shape(value)
    for axis in reversed(range(len(shape))):
        values = pa.ListArray.from_arrays(
            np.arange(prod(shape[:axis]) + 1) * shape[axis], values
        )
    return values.cast(arrow_type)
