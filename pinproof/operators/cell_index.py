"""A persisted spatial grid index that lets a join read only the cells near its points.

Cells are stored in Parquet, partitioned by *tile*: a square of neighbouring cells. Tile ids wrap
around on both axes, so the partition count is bounded regardless of the map's extent.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_CELLS = 128
_TILES_ACROSS = 128
_BYTES_PER_EDGE = 52
_BYTES_PER_PART = 240


class CellIndex(NamedTuple):
    """The output of ``cover_cells`` partitioned by ``tile``, with each tile's in-memory size."""

    cells: DataFrame
    tile_cells: int
    tile_bytes: dict[int, int]

    @classmethod
    def write(
        cls, grid: DataFrame, path: str, tile_cells: int = TILE_CELLS
    ) -> "CellIndex":
        # Rebalancing writes one file per sparse tile and splits skewed tiles across tasks.
        tiled = grid.withColumn("tile", _tile_id(tile_cells)).hint("rebalance", "tile")
        tiled.write.parquet(path, partitionBy="tile")
        cells = grid.sparkSession.read.schema(tiled.schema).parquet(path)
        row_bytes = memory_footprint_sql(
            "size(flatten(parts.edges))", "parts", grid.columns
        )
        tile_sizes = cells.groupBy("tile").agg(F.expr(f"sum({row_bytes})"))
        return cls(cells, tile_cells, dict(tile_sizes.collect()))

    @classmethod
    def read(cls, spark: SparkSession, path: str, metadata: dict) -> "CellIndex":
        cells = spark.read.schema(metadata["schema"]).parquet(path)
        return cls(cells, metadata["tile_cells"], dict(metadata["tile_bytes"]))

    def description(self) -> dict:
        """Return the JSON-serialisable metadata that ``read`` needs to load the index."""
        tile_sizes = sorted(self.tile_bytes.items())
        schema = self.cells.schema.toDDL()
        return {
            "schema": schema,
            "tile_cells": self.tile_cells,
            "tile_bytes": tile_sizes,
        }

    def near(self, query_cells: DataFrame) -> tuple[DataFrame, int]:
        """Return all cells in the tiles covering ``query_cells``, and their in-memory size."""
        tile_rows = query_cells.select(_tile_id(self.tile_cells)).distinct().collect()
        tiles = [tile for (tile,) in tile_rows if tile in self.tile_bytes]
        cells = self.cells.filter(F.col("tile").isin(tiles)).drop("tile")
        return cells, sum(self.tile_bytes[tile] for tile in tiles)


def memory_footprint_sql(edge_count: str, parts_column: str, columns: list[str]) -> str:
    """Build SQL estimating a row's in-memory bytes from its edges, parts and other columns."""
    attributes = ", ".join(name for name in columns if name != parts_column) or "0"
    return f"""{edge_count} * {_BYTES_PER_EDGE}L + size({parts_column}) * {_BYTES_PER_PART}L
               + octet_length(string(struct({attributes})))"""


def _tile_id(tile_cells: int) -> Column:
    x, y = (
        f"pmod(floor(cell_{axis} / {tile_cells}), {_TILES_ACROSS})" for axis in "xy"
    )
    return F.expr(f"int({x} * {_TILES_ACROSS} + {y})")
