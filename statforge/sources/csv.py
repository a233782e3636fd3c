"""CSV data sets in and out, and tables written as parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spark's setting that removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep text exactly as written: Spark trims white space on write by default.
_KEEP_SPACE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    null_value: str | None = None,
    types: Mapping[str, str] | None = None,
    text: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV data set with a header, inferring types.

    Empty unquoted fields are NULL; ``null_value`` (such as 'N/A') is read as
    NULL too, before inference.  ``types`` optionally casts inferred columns
    to stated types afterwards (inference picks INT for small whole numbers).
    Columns named in ``text`` stay exactly as written, even if all their values look
    like numbers.  Set ``multi_line`` only where text can hold line breaks: such
    files cannot be split between tasks.
    """
    reader = spark.read.option("header", True).option("inferSchema", True).options(**_KEEP_SPACE)
    reader = reader.option("multiLine", multi_line).option("escape", '"')
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    if text:
        fields = [StructField(f.name, StringType() if f.name in text else f.dataType) for f in df.schema.fields]
        df = reader.option("inferSchema", False).schema(StructType(fields)).csv(path)
    if types:
        df = df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
    return df


def read_csv_named(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless CSV data set with caller-named, caller-typed columns."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .options(**_KEEP_SPACE)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    row_names: str | None = None,
    single_file: bool = False,
) -> None:
    """Write a CSV data set; ``row_names`` adds a leading unnamed column from that column.

    ``single_file`` writes one part file and is meant for bounded outputs
    such as a fixed-size sample.
    """
    out = df
    if row_names is not None:
        out = df.select(F.col(row_names).alias(""), *df.columns)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", header).options(**_KEEP_SPACE).option(
        "escape", '"'
    ).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet table at a new path and return the table read back.

    The shuffle files of the write are removed when it ends; by default they would stay until the
    driver collects its garbage, and a job that writes several tables would hold those of all.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)
