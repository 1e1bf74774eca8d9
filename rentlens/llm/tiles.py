"""Partitioning of pairwise comparisons between two DataFrames into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from rentlens.llm.work import materialize

TILE_COLUMNS = ["tile_row", "tile_column"]


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    spread_by: str,
    block_fraction: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add TILE_COLUMNS so that each left/right pair with the same key shares exactly one tile.

    For each key, both sides are hash-partitioned into blocks on ``spread_by``. A tile pairs a left
    block with a right block. ``block_fraction`` is the fraction of a block that a row occupies.
    """
    zero = lit(0.0)
    row_sizes = left.select(
        join_key, block_fraction.alias("left"), zero.alias("right")
    ).union(right.select(join_key, zero, block_fraction))
    block_counts = row_sizes.groupBy(join_key).agg(
        ceil(F.sum("left")).alias("tile_row"), ceil(F.sum("right")).alias("tile_column")
    )
    block_counts = materialize(
        block_counts.filter("tile_row > 0 AND tile_column > 0"), "grids"
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(block_counts, join_key).withColumn(
            salt_col, pmod(xxhash64(spread_by), salt_col)
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    return salt_and_replicate(left, "tile_row", "tile_column"), salt_and_replicate(
        right, "tile_column", "tile_row"
    )
