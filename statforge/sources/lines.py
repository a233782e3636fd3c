"""Raw delimited text lines to typed rows, with a reason for every rejected line.

A line is checked against one anchored regular expression built from the
field kinds (one regex match per line, JIT-friendly), and only then split
and cast.  Reasons for rejection are 'empty', 'field_count' and
'not_numeric'.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field patterns: a whole number, a finite decimal, or any text without the
# separator.  Each is unambiguous and atomic, so a line that fails late is
# rejected in linear time instead of retrying every split of its digits.
WHOLE = r"(?>[+-]?[0-9]++)"
DECIMAL = r"(?>[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
# Characters Spark's trim removes around a field.
SPACE = r"[ ]*+"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def line_pattern(names: Sequence[str], kinds: Mapping[str, str], required: Sequence[str], sep: str = ",") -> str:
    """Anchored pattern of a valid line: every required field parses, others are any text."""
    s = re.escape(sep)
    parts = []
    for name in names:
        if name in required:
            body = WHOLE if kinds[name] == "int" else DECIMAL
            parts.append(f"{SPACE}{body}{SPACE}")
        else:
            parts.append(f"[^{s}]*+")
    return "^" + s.join(parts) + "$"


def parse_lines(
    df: DataFrame,
    line: str,
    names: Sequence[str],
    kinds: Mapping[str, str],
    required: Sequence[str] | None = None,
    sep: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split each line and type its required fields by position.

    ``kinds`` maps a field name to 'int' (whole number that fits an INT) or
    'double' (finite decimal).  Adds the typed required fields, ``_reason``
    ('empty', 'field_count', 'not_numeric' or NULL) and ``_valid``.
    """
    names = list(names)
    required = list(required) if required is not None else names
    body = strip_cr(F.col(line))
    work = df.select(*keep, F.col(line), body.alias("_sf_body"))
    fields = F.split(F.col("_sf_body"), re.escape(sep), -1)
    shaped = F.col("_sf_body").rlike(line_pattern(names, kinds, required, sep))
    # typed values only matter on lines that match the pattern, so they do not
    # test the match again (a filter on validity is pushed into the scan with
    # every alias expanded)
    typed = []
    for name in required:
        text = F.trim(F.get(fields, names.index(name)))
        v = text.try_cast("int") if kinds[name] == "int" else text.try_cast("double")
        typed.append(v.alias(name))
    # a whole number too large for an INT, or a decimal too large for a DOUBLE;
    # one pass over the split array, so the line is split once even when this
    # test is pushed into a filter
    as_int = F.array(*[F.lit(n in required and kinds[n] == "int") for n in names])
    as_dbl = F.array(*[F.lit(n in required and kinds[n] != "int") for n in names])
    checks = F.transform(
        fields,
        lambda x, i: F.when(F.get(as_int, i), F.trim(x).try_cast("int").isNull())
        .when(F.get(as_dbl, i), F.abs(F.trim(x).try_cast("double")) == F.lit(float("inf")))
        .otherwise(F.lit(False)),
    )
    overflow = F.exists(checks, lambda b: b)
    reason = (
        F.when(F.col("_sf_body") == "", F.lit("empty"))
        .when(F.size(fields) != len(names), F.lit("field_count"))
        .when(~shaped | overflow, F.lit("not_numeric"))
    )
    out = work.select(*keep, F.col(line), *typed, reason.alias("_reason"))
    return out.withColumn("_valid", F.col("_reason").isNull())
