"""Scalar column functions: parsing, recoding and planar geometry.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written in plain or exponent notation.
DECIMAL_PATTERN = r"^[+-]?(?>[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?$"
# A whole number: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trimmed(text) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(_c(text), F.lit(" \t\n\r\f\v"))


def is_finite_decimal(text) -> Column:
    """True when trimmed text is a finite decimal number."""
    t = trimmed(text)
    v = t.try_cast("double")
    return (
        t.rlike(DECIMAL_PATTERN)
        & v.isNotNull()
        & ~F.isnan(v)
        & (F.abs(v) < F.lit(float("inf")))
    )


def is_whole_number(text) -> Column:
    """True when trimmed text is a whole number that fits in an INT."""
    t = trimmed(text)
    return t.rlike(WHOLE_PATTERN) & t.try_cast("int").isNotNull()


def to_numeric(text) -> Column:
    """Trimmed text as DOUBLE; NULL when it is not a finite decimal number."""
    t = trimmed(text)
    return F.when(is_finite_decimal(t), t.try_cast("double"))


def decode_ordinal(code, levels: Sequence[str]) -> Column:
    """Zero-based code to its label; NULL for codes outside the list and for NULL."""
    arr = F.array(*[F.lit(v) for v in levels])
    c = _c(code)
    return F.when((c >= 0) & (c < len(levels)), F.get(arr, c.cast("int")))


def map_values(col, mapping: Mapping) -> Column:
    """Look a value up in a literal mapping; NULL when it is not a key."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def recode(col, mapping: Mapping, default=None) -> Column:
    """Exact-match recode with a catch-all; NULL stays NULL."""
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(None))
    for k, v in mapping.items():
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def indicator(col, level) -> Column:
    """1 when the value equals ``level``, else 0 (NULL gives 0)."""
    return F.when(_c(col) == F.lit(level), F.lit(1)).otherwise(F.lit(0))


def binarize(col, threshold) -> Column:
    """1 when the value is at least ``threshold``, else 0."""
    return F.when(_c(col) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def euclidean_distance(p: Sequence, q: Sequence) -> Column:
    """Euclidean distance between two points given as coordinate columns."""
    sq = None
    for a, b in zip(p, q):
        d = _c(a).cast("double") - _c(b).cast("double")
        sq = d * d if sq is None else sq + d * d
    return F.sqrt(sq)


def triangle_area_points(p1: Sequence, p2: Sequence, p3: Sequence) -> Column:
    """Area of the triangle of three planar points; NULL when it is 0.

    The cross product is exact on integer coordinates, so collinear points and
    two points on one square give exactly 0, and hence NULL.
    """
    (x1, y1), (x2, y2), (x3, y3) = [(_c(a), _c(b)) for a, b in (p1, p2, p3)]
    cross = (x2 - x1) * (y3 - y1) - (x3 - x1) * (y2 - y1)
    area = F.abs(cross).cast("double") / F.lit(2.0)
    return F.when(area > 0, area)


def round_half_away(col, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, the same in every engine."""
    scale = F.lit(10.0**digits)
    x = _c(col)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale


def is_triangle(a, b, c) -> Column:
    """Strict triangle inequality on three side lengths, all three of them."""
    a, b, c = _c(a), _c(b), _c(c)
    return (a + b > c) & (a + c > b) & (b + c > a)


def triangle_area_sides(a, b, c) -> Column:
    """Heron's formula on three side lengths; NULL when they form no triangle."""
    a, b, c = _c(a).cast("double"), _c(b).cast("double"), _c(c).cast("double")
    s = (a + b + c) / F.lit(2.0)
    inner = s * (s - a) * (s - b) * (s - c)
    return F.when(is_triangle(a, b, c) & (inner > 0), F.sqrt(inner))


def format_label(template: str, *cols) -> Column:
    """Text labels from a printf-style template, e.g. ('%s (n = %d)', name, n)."""
    return F.format_string(template, *[_c(x) for x in cols])
