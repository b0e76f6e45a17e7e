"""Customer and terminal positions, and the grid cells used as spatial join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.domain import EntityType
from txforge.functions.geometry import BoundingBox, grid_cell, grid_cells, has_position

CELL_COLUMNS = ("cell_x", "cell_y")


def select_positions(
    profiles_df: DataFrame, entity_type: EntityType, *extra_cols: Column | str
) -> DataFrame:
    """Select (id, x, y) and any `extra_cols` from the profiles that have both coordinates."""
    return profiles_df.filter(has_position(entity_type)).select(
        entity_type.id,
        F.col(entity_type.x).alias("x"),
        F.col(entity_type.y).alias("y"),
        *extra_cols,
    )


def with_grid_cell(
    df: DataFrame, x_col: str, y_col: str, cell_size: Column | float
) -> DataFrame:
    """Add `CELL_COLUMNS` identifying the grid cell that contains each row's position."""
    return df.withColumns(
        {
            "cell_x": grid_cell(F.col(x_col), cell_size),
            "cell_y": grid_cell(F.col(y_col), cell_size),
        }
    )


def explode_grid_cells(
    df: DataFrame, box: BoundingBox, margin: Column | float, cell_size: Column | float
) -> DataFrame:
    """Explode each row into one row per grid cell that intersects `box` expanded by `margin`."""
    x_cells = grid_cells(box.x_min - margin, box.x_max + margin, cell_size)
    y_cells = grid_cells(box.y_min - margin, box.y_max + margin, cell_size)
    return df.withColumn("cell_x", F.explode(x_cells)).withColumn(
        "cell_y", F.explode(y_cells)
    )
