"""Column expressions shared by the operators; all are built-in Spark functions."""

from column_atlas.functions.expressions import (
    finite,
    in_values,
    interval_iou,
    interval_overlap,
    ntz_literal,
    rare_budget,
)

__all__ = [
    "finite",
    "in_values",
    "interval_iou",
    "interval_overlap",
    "ntz_literal",
    "rare_budget",
]
