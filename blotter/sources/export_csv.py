"""The legacy CSV export, given as a table of physical lines.

Each file of the export folder starts with a header line naming its columns,
and files differ in column order and in which columns they carry.  Files
are read by their own header: the header line is split once per file, each
data line is split into fields by RFC 4180 rules with a JVM regular
expression, and every output column takes the field under its header name.
Lines of all files are processed in parallel; only the one-row-per-file
header table is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timeparse import STRICT_SQL, parse_export_time

# Header name in the export files -> column name and type in the typed table.
EXPORT_COLUMNS = (
    ("ID", "id", "bigint"),
    ("Case Number", "case_number", "string"),
    ("Date", "date_text", "string"),
    ("Block", "block", "string"),
    ("IUCR", "iucr", "string"),
    ("Primary Type", "primary_type", "string"),
    ("Description", "description", "string"),
    ("Location Description", "location_description", "string"),
    ("Arrest", "arrest", "boolean"),
    ("Domestic", "domestic", "boolean"),
    ("Beat", "beat", "int"),
    ("District", "district", "int"),
    ("Ward", "ward", "int"),
    ("Community Area", "community_area", "int"),
    ("FBI Code", "fbi_code", "string"),
    ("X Coordinate", "x_coordinate", "int"),
    ("Y Coordinate", "y_coordinate", "int"),
    ("Year", "year", "int"),
    ("Updated On", "updated_on_text", "string"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Location", "location", "string"),
)

#: Parts into which the lines of each file are dealt when they meet its header.
FILE_PARTS = 32

BOM = "﻿"

# One field per match, each match starting at its leading comma (the line is
# prefixed with one), so no match is ever empty.  A quoted field may hold
# commas and doubled quotes; the possessive chunk keeps matching linear.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'
FIELD_PATTERN_SQL = r',("(?:[^"]+|"")*"|[^,]*)'

# Number text: Java would also read type suffixes such as 41.5d.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r+$", "")


def unquote(field: Column) -> Column:
    """Field text without enclosing quotes and with doubled quotes undone; empty is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted & (F.length(field) > 2), inner).when(~quoted & (field != ""), field)


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: whether it is CSV, its header columns, BOM and line-ending flags."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").startswith(BOM).alias("has_bom"),
        F.regexp_replace(_strip_cr(F.col("line")), "^" + BOM, "").alias("header"))
    is_csv = F.col("file_name").endswith(".csv")
    return first.select("file_name", "has_bom",
                        F.when(is_csv, F.col("header")).alias("header"),
                        F.when(is_csv, F.split(F.col("header"), ",", -1)).alias("header_columns"))


def _with_headers(lines: DataFrame, headers: DataFrame, *columns: str) -> DataFrame:
    """Add the named header columns of its file to every line.

    Each file's header stands once for every part of the file, so that the
    lines of one large file spread over many tasks.
    """
    parts = headers.select("file_name", *columns, F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))).alias("_part"))
    part = F.pmod(F.xxhash64("line_no"), F.lit(FILE_PARTS)).cast("int")
    return lines.withColumn("_part", part).join(parts, ["file_name", "_part"], "left").drop("_part")


def _data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    csv = lines.where(F.col("file_name").endswith(".csv"))
    clean = _strip_cr(F.col("line"))
    with_header = _with_headers(csv.select("file_name", "line_no", "line", clean.alias("text")), headers,
                                "header", "header_columns")
    keep = ((F.col("line_no") > 1) & (F.col("text") != "")
            & (F.col("header").isNull() | (F.col("text") != F.col("header"))))
    return with_header.where(keep)


def export_file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: CSV or not, line counts, header layout, BOM and CR flags."""
    headers = file_headers(lines)
    clean = _strip_cr(F.col("line"))
    joined = _with_headers(lines.select("file_name", "line_no", "line", clean.alias("text")), headers, "header")
    is_data = ((F.col("line_no") > 1) & (F.col("text") != "")
               & (F.col("header").isNull() | (F.col("text") != F.col("header"))))
    per_file = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_data & F.col("file_name").endswith(".csv")).alias("n_data_lines"),
        F.max(F.col("line").endswith("\r")).alias("has_crlf"))
    out = per_file.join(headers.select("file_name", "header_columns", "has_bom"), "file_name", "left")
    return out.select("file_name", F.col("file_name").endswith(".csv").alias("is_csv"), "n_lines",
                      "n_data_lines", "header_columns", F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
                      "has_crlf")


def _text(name: str) -> Column:
    """Unquoted text of the field under header ``name`` (null where the file lacks it)."""
    pos = F.array_position(F.col("header_columns"), name)
    return F.get(F.col("_texts"), (pos - 1).cast("int"))


def _typed(text: Column, dtype: str) -> Column:
    if dtype == "boolean":
        low = F.lower(text)
        return F.when(low == "true", True).when(low == "false", False)
    if dtype == "string":
        return text
    if dtype == "double":
        number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))
        return F.when(F.abs(number) < float("inf"), number)
    return text.try_cast(dtype)


def field_texts(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines of CSV files with their header columns and unquoted field texts.

    ``headers`` are those of ``file_headers``, by default taken from ``lines``.

    Each line is split once and its fields unquoted once (``_texts``); a
    column then picks the field at its header's position in the file.
    """
    data = _data_lines(lines, file_headers(lines) if headers is None else headers)
    return data.select("file_name", "line_no", "line", "header_columns",
                       F.transform(split_fields(F.col("text")), unquote).alias("_texts"))


def typed_columns() -> list[Column]:
    return [_typed(_text(header), dtype).alias(name) for header, name, dtype in EXPORT_COLUMNS]


def csv_scan(lines: DataFrame) -> DataFrame:
    """Every data line of every CSV file as a typed incident row, read by its own header."""
    return field_texts(lines).select("file_name", "line_no", *typed_columns())


def union_csv_directory(lines: DataFrame) -> DataFrame:
    """Position and domestic flag of every data line, aligned by header name."""
    return csv_scan(lines).select("file_name", "line_no", "latitude", "longitude", "domestic")


def _reason() -> Column:
    count_ok = F.size("_texts") == F.size("header_columns")
    id_ok = F.coalesce(_text("ID").rlike(r"^[0-9]+\z"), F.lit(False))
    date_ok = F.col("occurred_at").isNotNull()
    flags = [F.lower(_text(h)).isin("true", "false") for h in ("Arrest", "Domestic")]
    flag_ok = F.coalesce(flags[0] & flags[1], F.lit(False))
    return (F.when(~count_ok, "field_count").when(~id_ok, "bad_id").when(~date_ok, "bad_date")
            .when(~flag_ok, "bad_flag"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its first failing check (null when valid) and typed values."""
    texts = field_texts(lines).withColumn("occurred_at", parse_export_time(_text("Date")))
    return texts.select("file_name", "line_no", "line", _reason().alias("reason"), "occurred_at",
                        *typed_columns())


VALID_COLUMNS = ("file_name", "line_no", "id", "occurred_at", "primary_type", "location_description",
                 "arrest", "domestic", "district", "year", "latitude", "longitude", "location")


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_lines(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def quarantine_summary(validated: DataFrame) -> DataFrame:
    """Failing data lines per file and reason."""
    return (quarantined_lines(validated).groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))


# Reference SQL (DuckDB dialect).  Fields are split with the same pattern,
# minus the possessive quantifier that DuckDB's engine does not need.
_LINES_SQL = f"""
lines AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r+$', '') AS text FROM export_lines),
headers AS (
  SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
         CASE WHEN suffix(file_name, '.csv') THEN regexp_replace(text, '^' || chr(65279), '') END AS header
  FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.line, l.text, h.header, string_split(h.header, ',') AS header_columns,
         regexp_extract_all(',' || l.text, '{FIELD_PATTERN_SQL}', 1) AS fields
  FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE suffix(l.file_name, '.csv') AND l.line_no > 1 AND l.text <> ''
    AND (h.header IS NULL OR l.text <> h.header))
"""


def _field_sql(header: str) -> str:
    raw = f"CASE WHEN list_position(header_columns, '{header}') > 0 THEN fields[list_position(header_columns, '{header}')] END"
    unq = (f"CASE WHEN regexp_matches({raw}, '^\".*\"$') AND length({raw}) >= 2 "
           f"THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END")
    return f"nullif({unq}, '')"


def _typed_sql(header: str, dtype: str) -> str:
    f = _field_sql(header)
    if dtype == "boolean":
        return f"CASE lower({f}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if dtype == "string":
        return f
    sql_type = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}[dtype]
    return f"TRY_CAST({f} AS {sql_type})"


_TYPED_SQL = ", ".join(f"{_typed_sql(h, t)} AS {n}" for h, n, t in EXPORT_COLUMNS)

CSV_SCAN_SQL = f"WITH {_LINES_SQL} SELECT file_name, line_no, {_TYPED_SQL} FROM data"

UNION_CSV_DIRECTORY_SQL = (f"SELECT file_name, line_no, latitude, longitude, domestic FROM ({CSV_SCAN_SQL})")

EXPORT_FILE_INVENTORY_SQL = f"""
WITH {_LINES_SQL},
per_file AS (SELECT file_name, count(*) AS n_lines, bool_or(suffix(line, chr(13))) AS has_crlf FROM lines GROUP BY 1),
nd AS (SELECT file_name, count(*) AS n FROM data GROUP BY 1)
SELECT p.file_name, suffix(p.file_name, '.csv') AS is_csv, p.n_lines, coalesce(nd.n, 0) AS n_data_lines,
       CASE WHEN suffix(p.file_name, '.csv') THEN string_split(h.header, ',') END AS header_columns,
       coalesce(h.has_bom, false) AS has_bom, p.has_crlf
FROM per_file p LEFT JOIN headers h USING (file_name) LEFT JOIN nd USING (file_name)
"""

_STRICT_DATE = STRICT_SQL.format(t=_field_sql("Date"))

_VALIDATED_SQL = f"""
WITH {_LINES_SQL},
v AS (
  SELECT *, CASE
    WHEN len(fields) <> len(header_columns) THEN 'field_count'
    WHEN NOT coalesce(regexp_full_match({_field_sql('ID')}, '[0-9]+'), false) THEN 'bad_id'
    WHEN ({_STRICT_DATE}) IS NULL THEN 'bad_date'
    WHEN NOT coalesce(lower({_field_sql('Arrest')}) IN ('true', 'false')
                      AND lower({_field_sql('Domestic')}) IN ('true', 'false'), false) THEN 'bad_flag'
  END AS reason FROM data)
"""

VALIDATED_EXPORT_INGEST_SQL = f"""
{_VALIDATED_SQL}
SELECT file_name, line_no, {_typed_sql('ID', 'bigint')} AS id, {_STRICT_DATE} AS occurred_at,
       {_typed_sql('Primary Type', 'string')} AS primary_type,
       {_typed_sql('Location Description', 'string')} AS location_description,
       {_typed_sql('Arrest', 'boolean')} AS arrest, {_typed_sql('Domestic', 'boolean')} AS domestic,
       {_typed_sql('District', 'int')} AS district, {_typed_sql('Year', 'int')} AS year,
       {_typed_sql('Latitude', 'double')} AS latitude, {_typed_sql('Longitude', 'double')} AS longitude,
       {_typed_sql('Location', 'string')} AS location
FROM v WHERE reason IS NULL
"""

EXPORT_QUARANTINE_SUMMARY_SQL = f"""
{_VALIDATED_SQL}
SELECT file_name, reason, count(*) AS n_lines FROM v WHERE reason IS NOT NULL GROUP BY 1, 2
"""
