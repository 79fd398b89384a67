"""Current versions of incident records: reduce repeated exports and merge revisions.

Choosing a winner per id is a max over a struct whose leading fields are the
ordering keys, so it runs as one aggregate with partial (map-side) combining:
an id repeated many times is reduced before the shuffle, and merging is
associative, which lets batches and stream micro-batches apply revisions in
any grouping and still reach the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.instants import hour_start, wall_clock_instant
from blotter.operators.cleaning import recode_column
from blotter.operators.ranking import following_value

# Record fields carried by a revision, in output order.
RECORD_FIELDS = ("case_number", "date_text", "primary_type", "location_description", "arrest", "domestic",
                 "beat", "district", "year", "latitude", "longitude", "location")

MERGED_COLUMNS = ("id", *RECORD_FIELDS, "updated_on", "is_revised")

# Export rows of one record and time stand in the order of these columns, nulls
# lowest: the greatest row holds.  Every operator here uses this one order.
EXPORT_ORDER = ("source_file", "primary_type", "location_description", "arrest", "domestic",
                *(c for c in RECORD_FIELDS if c not in ("primary_type", "location_description", "arrest", "domestic")))

# The first fields of a version in the state layout.
CATEGORY_ORDER = ("updated_on", "is_revised", "revision_id", "op", "source_file", "primary_type")

HISTORY_FIELDS = ("primary_type", "location_description", "arrest", "domestic")


def latest_versions(raw: DataFrame, key: str = "id",
                    order: Sequence[str] = ("updated_on", *EXPORT_ORDER)) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, all columns unchanged.

    Columns of ``order`` that ``raw`` lacks are left out.  Remaining ties are
    settled by the other columns, so the choice is deterministic; exact
    repeats collapse into one row.
    """
    cols = raw.columns
    order = [c for c in order if c in cols]
    rest = [c for c in cols if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = raw.groupBy(key).agg(F.max(ranked).alias("_w"))
    return best.select(key, "_w.*").select(*cols)


def _candidate(df: DataFrame, is_revision: bool) -> DataFrame:
    """``id`` and struct ``_c``: the row's place among the versions of its record, and its fields."""
    def given(name: str, dtype: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)

    return df.select("id", F.struct(
        F.col("updated_on"), F.lit(is_revision).alias("is_revised"), given("revision_id", "bigint"), given("op", "string"),
        given("source_file", "string"), *[F.col(c) for c in EXPORT_ORDER[1:]]).alias("_c"))


def revision_candidates(revisions: DataFrame) -> DataFrame:
    """Revisions in the state layout, ready to be stored or merged."""
    return _candidate(revisions, True)


def merge_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Winner per id among rows already in the state layout."""
    return state.unionByName(candidates).groupBy("id").agg(F.max("_c").alias("_c"))


def merge_state(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Winner per id among stored winners and new revisions, deletes kept as tombstones.

    ``state`` has the layout this function returns (``id`` plus struct
    ``_c``); the winner has the greatest ``updated_on``, then a revision over
    a stored base row, then the greater ``revision_id``, then the greater
    export row.  Replays of one revision are identical candidates and change
    nothing.
    """
    return state.unionByName(_candidate(revisions, True)).groupBy("id").agg(F.max("_c").alias("_c"))


def base_state(base: DataFrame) -> DataFrame:
    """State layout of a current-version table (no revision applied yet)."""
    return _candidate(base, False)


def up_to_category(state: DataFrame) -> DataFrame:
    """``state`` with the leading fields of ``_c`` only, up to the category.

    Versions are ordered by these fields first, so the greatest of a record
    has the same category and operation as among whole versions.
    """
    return state.select("id", F.struct(*[F.col(f"_c.{c}").alias(c) for c in CATEGORY_ORDER]).alias("_c"))


def live_categories(state: DataFrame) -> DataFrame:
    """``id`` and ``primary_type`` of the records whose winner is not a delete."""
    return state.where(F.coalesce(F.col("_c.op"), F.lit("")) != "DELETE").select("id", F.col("_c.primary_type").alias("primary_type"))


def live_rows(state: DataFrame) -> DataFrame:
    """The merged table: ids whose winner is not a delete."""
    live = state.where(F.coalesce(F.col("_c.op"), F.lit("")) != "DELETE")
    return live.select("id", *[F.col(f"_c.{c}").alias(c) for c in RECORD_FIELDS],
                       F.col("_c.updated_on").alias("updated_on"), F.col("_c.is_revised").alias("is_revised"))


def upsert_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes of ``revisions`` to the current-version table ``base``."""
    return live_rows(merge_state(base_state(base), revisions))


def upsert_export(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge revisions straight into the raw export with one aggregate per id.

    Equivalent to reducing the export to its latest versions first and then
    merging, as both use one order of versions.
    """
    return live_rows(merge_state(base_state(raw), revisions))


def incident_history(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of each record with the period in which it held.

    Versions are the rows of ``raw`` and ``revisions``; of those with one
    ``updated_on`` the greatest holds, in the order of the merge.  It holds
    from ``valid_from`` until ``valid_to``, the start of the record's next
    version (null for the last).  A deleted state has no fields.
    """
    versions = base_state(raw).unionByName(revision_candidates(revisions))
    held = versions.groupBy("id", F.col("_c.updated_on").alias("valid_from")).agg(F.max("_c").alias("_c"))
    deleted = F.coalesce(F.col("_c.op") == "DELETE", F.lit(False))
    states = held.select("id", "valid_from", F.col("_c.is_revised").alias("is_revision"), deleted.alias("is_deleted"),
                         *[F.when(~deleted, F.col(f"_c.{c}")).alias(c) for c in HISTORY_FIELDS])
    return following_value(states, "id", "valid_from", "valid_to").select(
        "id", "valid_from", "valid_to", "is_revision", "is_deleted", *HISTORY_FIELDS)


def month_end_totals(history: DataFrame) -> DataFrame:
    """Records and arrests per category as they stood at the end of each month in which any version began.

    A version counts from the month in which it begins until the month in
    which the next one does, so totals are running sums of what each month
    adds and takes away; no record is listed once per month.
    """
    def change(at: str, sign: int) -> Column:
        return F.struct(F.trunc(F.col(at).cast("date"), "month").alias("month_start"), F.lit(sign).alias("n_records"),
                        F.when(F.col("arrest"), sign).otherwise(0).alias("n_arrests"))

    months = history.select(F.trunc(F.col("valid_from").cast("date"), "month").alias("month_start")).distinct()
    changes = history.where("NOT is_deleted").select(
        recode_column(F.col("primary_type")).alias("primary_type"), F.inline(F.array(change("valid_from", 1), change("valid_to", -1))))
    monthly = changes.where("month_start IS NOT NULL").groupBy("primary_type", "month_start").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_arrests").alias("n_arrests"))
    # From here on there is one row per category and month.
    so_far = Window.partitionBy("primary_type").orderBy("month_start")
    last = months.agg(F.max("month_start").alias("last"))
    states = monthly.select(
        "primary_type", "month_start", F.lead("month_start").over(so_far).alias("next"),
        *[F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("n_records", "n_arrests")])
    lasting = states.where("n_records > 0").crossJoin(F.broadcast(last)).select(
        F.explode(F.sequence("month_start", F.coalesce(F.add_months("next", -1), "last"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        "primary_type", "n_records", "n_arrests")
    return lasting.join(months, "month_start", "left_semi")


def revision_conflicts(revisions: DataFrame) -> DataFrame:
    """Revisions that share id and updated_on but differ in content."""
    content = F.struct("op", *RECORD_FIELDS)
    groups = revisions.groupBy("id", "updated_on").agg(
        F.count_distinct(content).alias("n_versions"),
        F.sort_array(F.collect_set("revision_id")).alias("revision_ids"))
    return groups.where(F.col("n_versions") > 1)


def revision_lag_profile(revisions: DataFrame, event: str = "updated_on", arrival: str = "received_at") -> DataFrame:
    """Per hour of record change: distinct revisions and how late they arrived.

    Lags are ``arrival - event`` in seconds; the counts beyond one hour, one
    day and one week show what share of the feed a streaming watermark of
    that delay would drop.  Replays of a message count once.
    """
    lag = (F.unix_micros(wall_clock_instant(F.col(arrival))) - F.unix_micros(wall_clock_instant(F.col(event)))) / 1e6
    msgs = revisions.dropDuplicates(["revision_id"]).select(
        hour_start(F.col(event)).alias("window_start"), lag.alias("_lag"))
    return msgs.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.max("_lag").alias("max_lag_seconds"),
        F.avg("_lag").alias("mean_lag_seconds"),
        F.count_if(F.col("_lag") > 3600).alias("n_over_hour"),
        F.count_if(F.col("_lag") > 86400).alias("n_over_day"),
        F.count_if(F.col("_lag") > 7 * 86400).alias("n_over_week"))


REVISION_LAG_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT * FROM incident_revisions),
l AS (SELECT date_trunc('hour', updated_on) AS window_start,
             (epoch_us(received_at) - epoch_us(updated_on)) / 1e6 AS lag FROM m)
SELECT window_start, count(*) AS n_revisions, max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds,
       CAST(count_if(lag > 3600) AS BIGINT) AS n_over_hour, CAST(count_if(lag > 86400) AS BIGINT) AS n_over_day,
       CAST(count_if(lag > 7 * 86400) AS BIGINT) AS n_over_week
FROM l GROUP BY 1
"""

_EXPORT_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in EXPORT_ORDER)

LATEST_INCIDENT_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, {_EXPORT_ORDER_SQL}) AS rn
  FROM incident_reports) WHERE rn = 1
"""

_FIELDS = ", ".join(RECORD_FIELDS)

UPSERT_REVISIONS_SQL = f"""
WITH base AS ({LATEST_INCIDENT_VERSIONS_SQL}),
cand AS (
  SELECT id, {_FIELDS}, updated_on, false AS is_revised, NULL::BIGINT AS revision_id, NULL::VARCHAR AS op FROM base
  UNION ALL
  SELECT id, {_FIELDS}, updated_on, true, revision_id, op FROM incident_revisions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, is_revised DESC,
                                  revision_id DESC NULLS LAST) AS rn FROM cand)
SELECT id, {_FIELDS}, updated_on, is_revised FROM ranked WHERE rn = 1 AND coalesce(op, '') <> 'DELETE'
"""

REVISION_CONFLICTS_SQL = f"""
SELECT id, updated_on, count(DISTINCT struct_pack(op, {_FIELDS})) AS n_versions,
       list_sort(list(DISTINCT revision_id)) AS revision_ids
FROM incident_revisions GROUP BY id, updated_on
HAVING count(DISTINCT struct_pack(op, {_FIELDS})) > 1
"""

INCIDENT_HISTORY_SQL = f"""
WITH v AS (
  SELECT id, updated_on, false AS is_revision, NULL::BIGINT AS revision_id, NULL::VARCHAR AS op, source_file, {_FIELDS}
  FROM incident_reports
  UNION ALL
  SELECT id, updated_on, true, revision_id, op, NULL, {_FIELDS} FROM incident_revisions),
held AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_on ORDER BY is_revision DESC,
                             revision_id DESC NULLS LAST, {_EXPORT_ORDER_SQL}) AS rn FROM v) WHERE rn = 1)
SELECT id, updated_on AS valid_from, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS valid_to,
       is_revision, coalesce(op = 'DELETE', false) AS is_deleted,
       {", ".join(f"CASE WHEN op = 'DELETE' THEN NULL ELSE {c} END AS {c}" for c in HISTORY_FIELDS)}
FROM held
"""

MONTH_END_TOTALS_SQL = f"""
WITH h AS ({INCIDENT_HISTORY_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', valid_from) AS DATE) AS month_start FROM h)
SELECT m.month_start,
       CASE h.primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
         WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL' WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
         ELSE h.primary_type END AS primary_type,
       count(*) AS n_records, CAST(count_if(coalesce(h.arrest, false)) AS BIGINT) AS n_arrests
FROM m JOIN h ON h.valid_from < m.month_start + INTERVAL 1 MONTH
  AND (h.valid_to IS NULL OR h.valid_to >= m.month_start + INTERVAL 1 MONTH)
WHERE NOT h.is_deleted GROUP BY 1, 2
"""
