"""Column expressions for 2D distances, grid cells and bounding boxes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, TERMINAL, EntityType


def squared_length(dx: Column, dy: Column) -> Column:
    """Return a vector's squared length. Radius checks always use this, never its square root."""
    return dx * dx + dy * dy


def squared_customer_terminal_distance() -> Column:
    """Return the squared distance between the customer and the terminal in each row."""
    return squared_length(
        F.col(CUSTOMER.x) - F.col(TERMINAL.x), F.col(CUSTOMER.y) - F.col(TERMINAL.y)
    )


def has_position(entity_type: EntityType) -> Column:
    """Check whether both coordinates of a profile are non-null."""
    return F.col(entity_type.x).isNotNull() & F.col(entity_type.y).isNotNull()


def grid_cell(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the index of the grid cell containing `coordinate` along one axis."""
    return F.floor(coordinate / cell_size)


def grid_cells(low: Column, high: Column, cell_size: Column | float) -> Column:
    """Return the indices of all grid cells that overlap the interval [`low`, `high`]."""
    return F.sequence(grid_cell(low, cell_size), grid_cell(high, cell_size))


class BoundingBox:
    """An axis-aligned bounding box with column expressions as edges. A point is a zero-size box.

    Floating-point rounding is monotonic, so the distance bounds between two boxes hold exactly
    for the squared distances that `squared_length` computes between points inside them.
    """

    EDGES = ("x_min", "x_max", "y_min", "y_max")

    def __init__(
        self, x_min: Column, x_max: Column, y_min: Column, y_max: Column
    ) -> None:
        self.x_min = x_min
        self.x_max = x_max
        self.y_min = y_min
        self.y_max = y_max

    @classmethod
    def at(cls, x: str, y: str) -> BoundingBox:
        """Create a zero-size box at the point in columns `x` and `y`."""
        return cls(F.col(x), F.col(x), F.col(y), F.col(y))

    @classmethod
    def enclosing(cls, x: str, y: str) -> BoundingBox:
        """Create the minimum bounding box of a group's points, as aggregate expressions."""
        return cls(F.min(x), F.max(x), F.min(y), F.max(y))

    @classmethod
    def stored(cls, prefix: str = "") -> BoundingBox:
        """Create a box from the edge columns produced by `columns(prefix)`."""
        return cls(*(F.col(prefix + edge) for edge in cls.EDGES))

    def columns(self, prefix: str = "") -> list[Column]:
        """Return the four edges as aliased columns for `select` or `agg`."""
        return [getattr(self, edge).alias(prefix + edge) for edge in self.EDGES]

    def nearest(self, other: BoundingBox) -> Column:
        """Return the minimum squared distance between a point in this box and one in `other`."""
        return squared_length(
            F.greatest(self.x_min - other.x_max, other.x_min - self.x_max, F.lit(0.0)),
            F.greatest(self.y_min - other.y_max, other.y_min - self.y_max, F.lit(0.0)),
        )

    def farthest(self, other: BoundingBox) -> Column:
        """Return the maximum squared distance between a point in this box and one in `other`."""
        return squared_length(
            F.greatest(self.x_max - other.x_min, other.x_max - self.x_min),
            F.greatest(self.y_max - other.y_min, other.y_max - self.y_min),
        )
