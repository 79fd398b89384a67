"""CSV files on disk: header CSV reads and writes, and folders whose files differ in layout.

``read_csv`` and ``write_csv`` are the plain Spark reader and writer with a
header line.  ``read_csv_folder`` combines every ``*.csv`` file directly in a
folder by column name: files are grouped by their header line, each group is
read in one scan (``enforceSchema=False`` makes Spark check each file's
header against the group's names), and the groups are combined with
``unionByName``, so a column in a different position still lands under its
own name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Keep values exactly: no trimming, quotes doubled, line breaks inside fields,
# times to the microsecond, and an empty string distinct from a null, which is
# written as \N.
_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
                 "escape": '"', "multiLine": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


# A text that reads like the null mark, or like one already escaped, is written
# with one more backslash before it.
_LIKE_NULL = r"^\\+N\z"
_ESCAPED = r"^\\{2,}N\z"


def _change_texts(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """Apply ``change`` to the values of all text columns that match ``pattern``."""
    def value(field: StructField) -> Column:
        text = F.col(f"`{field.name}`")
        return F.when(text.rlike(pattern), change(text)).otherwise(text).alias(field.name) if field.dataType == StringType() else text

    return df.select(*[value(field) for field in df.schema.fields])


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A header CSV file or folder of part files; types inferred only when no schema is given."""
    reader = spark.read.option("header", True).options(**_TEXT_OPTIONS)
    rows = (reader.option("inferSchema", True) if schema is None else reader.schema(schema)).csv(path)
    return _change_texts(rows, _ESCAPED, lambda text: F.substring(text, 2, 1 << 30))


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV part files at ``path``, replacing earlier output there."""
    escaped = _change_texts(df, _LIKE_NULL, lambda text: F.concat(F.lit("\\"), text))
    escaped.write.mode("overwrite").option("header", True).options(**_TEXT_OPTIONS).csv(path)


def file_header_layouts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Header line of every ``*.csv`` file directly in ``folder``, mapped to the files that carry it.

    Only the first line of each file reaches the driver: one short line per
    file, bounded by the number of files.
    """
    lines = (spark.read.option("pathGlobFilter", "*.csv").text(folder)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.monotonically_increasing_id().alias("k"), "value"))
    firsts = lines.groupBy("path").agg(F.min_by("value", "k").alias("header")).collect()
    layouts: dict[str, list[str]] = {}
    for row in firsts:
        header = row.header.lstrip("﻿").rstrip("\r")
        layouts.setdefault(header, []).append(row.path)
    return layouts


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file of ``folder`` as text columns aligned by header name; duplicates kept."""
    parts = []
    for header, paths in sorted(file_header_layouts(spark, folder).items()):
        names = header.split(",")
        schema = StructType([StructField(n, StringType()) for n in names])
        parts.append(spark.read.option("header", True).option("enforceSchema", False)
                     .schema(schema).csv(sorted(paths)))
    if not parts:
        return spark.createDataFrame([], StructType([]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
