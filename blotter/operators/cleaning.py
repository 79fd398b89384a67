"""Cleaning of the raw incident export.

The cleaning job keeps the analysis columns, removes incomplete rows, unifies
category spellings and stores area codes as text.  All steps are narrow
projections and filters, so the whole job is one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from blotter import presets


def drop_columns(df: DataFrame, columns: Iterable[str] = presets.DROPPED_COLUMNS) -> DataFrame:
    """Remove the named columns; names absent from ``df`` are ignored."""
    return df.drop(*columns)


def complete_condition(df: DataFrame) -> Column:
    """True where no column is null and no floating column is NaN."""
    checks = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            checks.append(c.isNotNull() & ~F.isnan(c))
        else:
            checks.append(c.isNotNull())
    if not checks:
        return F.lit(True)
    cond = checks[0]
    for check in checks[1:]:
        cond = cond & check
    return cond


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in floating columns."""
    return df.where(complete_condition(df))


def analysis_columns(raw: DataFrame, dropped: Iterable[str] = presets.DROPPED_COLUMNS) -> DataFrame:
    """The complete rows of the raw export over the kept columns (id included)."""
    return complete_rows(drop_columns(raw, dropped))


def recode_column(column: Column, mapping: Mapping[str, str] = presets.CATEGORY_RECODE) -> Column:
    """Replace exact matches of the mapping's keys; keep every other value."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(column == F.lit(old), F.lit(new)) if expr is None
                else expr.when(column == F.lit(old), F.lit(new)))
    return column if expr is None else expr.otherwise(column)


def recode_values(df: DataFrame, column: str = "primary_type",
                  mapping: Mapping[str, str] = presets.CATEGORY_RECODE) -> DataFrame:
    """Apply the category recode to ``column`` in place."""
    return df.withColumn(column, recode_column(F.col(f"`{column}`"), mapping))


def cast_codes_to_text(df: DataFrame, columns: Iterable[str] = presets.TEXT_CODE_COLUMNS) -> DataFrame:
    """Store integer area codes as their decimal text (absent columns are skipped)."""
    return df.withColumns({c: F.col(f"`{c}`").cast("string") for c in columns if c in df.columns})


def clean_incidents(raw: DataFrame, keep_id: bool = False,
                    dropped: Iterable[str] = presets.DROPPED_COLUMNS,
                    mapping: Mapping[str, str] = presets.CATEGORY_RECODE) -> DataFrame:
    """The cleaned analysis table.

    Drops unused columns, then rows with a null (or NaN coordinate), then the
    row id unless ``keep_id``; recodes the category and stores district and
    beat as text.  Repeated rows are kept.
    """
    df = analysis_columns(raw, dropped)
    if not keep_id:
        df = df.drop(presets.ID_COLUMN)
    df = recode_values(df, "primary_type", mapping)
    return cast_codes_to_text(df)


# Reference SQL (DuckDB dialect) of the cleaned table, over a view named
# incident_reports.  Other reference queries use it as a CTE.
CLEAN_INCIDENTS_SQL = """
SELECT date_text, block, iucr,
       CASE primary_type
         WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
         WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL'
         WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
         ELSE primary_type END AS primary_type,
       description, location_description, arrest, domestic,
       CAST(beat AS VARCHAR) AS beat, CAST(district AS VARCHAR) AS district,
       year, updated_on, latitude, longitude, location, source_file
FROM incident_reports
WHERE id IS NOT NULL AND date_text IS NOT NULL AND block IS NOT NULL
  AND iucr IS NOT NULL AND primary_type IS NOT NULL AND description IS NOT NULL
  AND location_description IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL
  AND beat IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL
  AND updated_on IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND location IS NOT NULL AND source_file IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

# The complete rows with every kept column, id included, original types.
COMPLETE_ROWS_SQL = """
SELECT id, date_text, block, iucr, primary_type, description, location_description,
       arrest, domestic, beat, district, year, updated_on, latitude, longitude,
       location, source_file
FROM incident_reports
WHERE id IS NOT NULL AND date_text IS NOT NULL AND block IS NOT NULL
  AND iucr IS NOT NULL AND primary_type IS NOT NULL AND description IS NOT NULL
  AND location_description IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL
  AND beat IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL
  AND updated_on IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND location IS NOT NULL AND source_file IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""
