"""Column expressions: keyed uniform numbers, recodes and geometry."""

from statforge.functions.keyed import keyed_uniform, scalar_uniform
from statforge.functions.scalar import (
    binarize,
    decode_ordinal,
    euclidean_distance,
    indicator,
    is_finite_decimal,
    is_whole_number,
    map_values,
    recode,
    round_half_away,
    to_numeric,
    triangle_area_points,
)

__all__ = [
    "keyed_uniform",
    "scalar_uniform",
    "binarize",
    "decode_ordinal",
    "euclidean_distance",
    "indicator",
    "is_finite_decimal",
    "is_whole_number",
    "map_values",
    "recode",
    "round_half_away",
    "to_numeric",
    "triangle_area_points",
]
