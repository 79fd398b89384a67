"""Model input and feature encoding for the domestic-incident classifier.

The encoding tables (category indexes, one-hot layout) are computed with
aggregates and joined back to the rows, so the feature vectors of a whole
table are assembled in parallel; they reproduce exactly the layout of MLlib's
StringIndexer, OneHotEncoder and VectorAssembler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.splits import HASH_SPLIT_SQL, flag_to_label, hash_split_is_train
from blotter.functions.timeparse import STRICT_SQL, calendar_columns, parse_export_time
from blotter.operators import cleaning, ranking
from blotter.workspace import stored

MODEL_COLUMNS = ("id", "shard", "primary_type", "location", "year", "month", "day_of_week", "hour",
                 "label", "is_train")


#: Buckets in which the rows of a shard are ranked before the shard as a whole.
CAP_BUCKETS = 32
#: Locations whose vector positions are sent to all rows; each other one holds at most this fraction of the training rows.
FREQUENT_LOCATIONS = 1_000


def train_test_split(raw: DataFrame, key: str = "id") -> DataFrame:
    """Each distinct non-null key with its side of the seeded 80/20 hash split."""
    ids = raw.where(F.col(key).isNotNull()).select(key).distinct()
    return ids.select(key, hash_split_is_train(F.col(key)).alias("is_train"))


def model_input(raw: DataFrame, shard: str = "source_file", flag: str = "domestic") -> DataFrame:
    """Labelled model rows of the cleaned export (id kept); rows without a strict time are dropped."""
    clean = cleaning.clean_incidents(raw, keep_id=True)
    ts = parse_export_time(F.col("date_text"))
    rows = clean.select("id", F.col(shard).alias("shard"), "primary_type", "location", ts.alias("_ts"),
                        flag_to_label(F.col(flag)).alias("label")).where(F.col("_ts").isNotNull())
    cal = calendar_columns(F.col("_ts"))
    return rows.select("id", "shard", "primary_type", "location", *[cal[c].alias(c) for c in presets.MODEL_CALENDAR],
                       "label", hash_split_is_train(F.col("id")).alias("is_train"))


def shard_scan(raw: DataFrame, column: str = "source_file", pattern: str = presets.SHARD_FILE_PATTERN) -> DataFrame:
    """Files that count as shards, with their raw row counts."""
    return (raw.where(F.col(column).rlike(pattern)).groupBy(F.col(column).alias("shard"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def cap_rows(rows: DataFrame, shards: DataFrame, cap: int = presets.SHARD_ROW_CAP) -> DataFrame:
    """The first ``cap`` rows of every shard by ascending id (all rows if fewer).

    The cap is the feature here: the per-file model trains on a bounded
    head of its file.  Each shard is ranked in buckets first, as a row among
    its first ``cap`` is so in its bucket too; the task that ranks the whole
    shard then sees at most ``CAP_BUCKETS * cap`` rows.
    """
    in_shards = rows.join(shards.select("shard"), "shard", "left_semi").withColumn(
        "_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(CAP_BUCKETS)))
    for keys in (("shard", "_bucket"), ("shard",)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        in_shards = in_shards.withColumn("_r", rank).where(F.col("_r") <= cap).drop("_r")
    return in_shards.drop("_bucket")


def cap_per_shard(rows: DataFrame, shards: DataFrame, cap: int = presets.SHARD_ROW_CAP) -> DataFrame:
    """At most ``cap`` rows per shard, lowest ids first, as ``(shard, id)``."""
    return cap_rows(rows, shards, cap).select("shard", "id")


def index_categories(train: DataFrame, columns: Sequence[str] = presets.MODEL_CATEGORICAL) -> DataFrame:
    """Frequency index of each categorical value among training rows (ties by value)."""
    pairs = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_train"))
    ranked = ranking.row_number_within(counts, ["column_name"], [F.col("n_train").desc(), F.col("value").asc()],
                                       "_pos")
    return ranked.select("column_name", "value", "n_train", (F.col("_pos") - 1).cast("int").alias("idx"))


def one_hot(index: DataFrame) -> DataFrame:
    """Vector size (k - 1) and hot position of each indexed value; the last value is all zeros."""
    sizes = index.groupBy("column_name").agg((F.count(F.lit(1)) - 1).cast("int").alias("vector_size"))
    sized = index.join(F.broadcast(sizes), "column_name")
    return sized.select("column_name", "value", "vector_size",
                        F.when(F.col("idx") < F.col("vector_size"), F.col("idx")).cast("int").alias("hot_position"))


def _block(layout: DataFrame, column: str, prefix: str) -> DataFrame:
    return layout.where(F.col("column_name") == column).select(
        F.col("value").alias(column), F.col("vector_size").alias(f"{prefix}_size"),
        F.col("hot_position").alias(f"{prefix}_pos"))


def _with_many_values(rows: DataFrame, block: DataFrame, column: str, prefix: str, frequent: int) -> DataFrame:
    """Join a ``block`` of any length to the rows with its values.

    Hot positions go by frequency.  The ``frequent`` first values are few
    enough to be sent to the rows, so that none gathers its rows in one task.
    Only rows with rarer values are dealt by value.
    """
    # The last value has no hot position; its rank is the vector size.
    first = F.coalesce(f"{prefix}_pos", f"{prefix}_size") < frequent
    common = F.broadcast(block.where(first))
    rest = rows.join(common, column, "left_anti").join(block.where(~first), column)
    return rows.join(common, column).unionByName(rest)


def assemble_features(rows: DataFrame, layout: DataFrame, frequent: int = FREQUENT_LOCATIONS) -> DataFrame:
    """Sparse feature vector of each model row: category block, location block, four calendar values.

    Rows with a null category or location, or one outside the ``layout``, have no vector.
    """
    layout = stored(layout, "feature-layout")
    joined = _with_many_values(rows.join(_block(layout, "primary_type", "a"), "primary_type"),
                               _block(layout, "location", "b"), "location", "b", frequent)
    a, b = F.col("a_size"), F.col("b_size")
    entries = F.array(
        F.struct(F.col("a_pos").alias("i"), F.lit(1.0).alias("v")),
        F.struct((a + F.col("b_pos")).alias("i"), F.lit(1.0).alias("v")),
        *[F.struct((a + b + j).alias("i"), F.col(c).cast("double").alias("v"))
          for j, c in enumerate(presets.MODEL_CALENDAR)])
    kept = F.filter(entries, lambda e: e["i"].isNotNull() & (e["v"] != 0))
    out = joined.select("id", "is_train", "label", (a + b + len(presets.MODEL_CALENDAR)).cast("int").alias("size"),
                        kept.alias("_e"))
    return out.select("id", "is_train", "label", "size",
                      F.transform("_e", lambda e: e["i"].cast("int")).alias("indices"),
                      F.transform("_e", lambda e: e["v"]).alias("values"))


_STRICT = STRICT_SQL.format(t="date_text")

MODEL_INPUT_SQL = f"""
WITH c AS (SELECT id, source_file AS shard,
       CASE primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
         WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL' WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
         ELSE primary_type END AS primary_type,
       location, {_STRICT} AS ts, domestic
  FROM ({cleaning.COMPLETE_ROWS_SQL}))
SELECT id, shard, primary_type, location, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN domestic THEN 1 ELSE 0 END AS label, {HASH_SPLIT_SQL.format(k='id')} AS is_train
FROM c WHERE ts IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, {HASH_SPLIT_SQL.format(k='id')} AS is_train FROM (SELECT DISTINCT id FROM incident_reports WHERE id IS NOT NULL)
"""

SHARD_SCAN_SQL = """
SELECT source_file AS shard, count(*) AS n_rows FROM incident_reports
WHERE regexp_matches(source_file, 'part-[0-9]') GROUP BY 1
"""

INDEX_CATEGORIES_SQL = f"""
WITH m AS ({MODEL_INPUT_SQL}),
p AS (SELECT 'primary_type' AS column_name, primary_type AS value FROM m WHERE is_train
      UNION ALL SELECT 'location', location FROM m WHERE is_train),
c AS (SELECT column_name, value, count(*) AS n_train FROM p WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n_train,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, value ASC) - 1 AS INTEGER) AS idx
FROM c
"""

ONE_HOT_SQL = f"""
WITH i AS ({INDEX_CATEGORIES_SQL}), k AS (SELECT column_name, count(*) AS k FROM i GROUP BY 1)
SELECT i.column_name, i.value, CAST(k.k - 1 AS INTEGER) AS vector_size,
       CAST(CASE WHEN i.idx < k.k - 1 THEN i.idx END AS INTEGER) AS hot_position
FROM i JOIN k USING (column_name)
"""

CAP_PER_SHARD_SQL = f"""
WITH m AS ({MODEL_INPUT_SQL}), s AS ({SHARD_SCAN_SQL}),
r AS (SELECT m.shard, m.id, row_number() OVER (PARTITION BY m.shard ORDER BY m.id) AS rn
      FROM m WHERE m.shard IN (SELECT shard FROM s))
SELECT shard, id FROM r WHERE rn <= 10000
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH m AS ({MODEL_INPUT_SQL}), o AS ({ONE_HOT_SQL}),
j AS (SELECT m.*, a.vector_size AS a_size, a.hot_position AS a_pos, b.vector_size AS b_size, b.hot_position AS b_pos
      FROM m JOIN o a ON a.column_name = 'primary_type' AND a.value = m.primary_type
             JOIN o b ON b.column_name = 'location' AND b.value = m.location),
e AS (SELECT id, is_train, label, a_size + b_size + 4 AS size,
        list_filter([{{'i': a_pos, 'v': 1.0::DOUBLE}}, {{'i': a_size + b_pos, 'v': 1.0::DOUBLE}},
                     {{'i': a_size + b_size, 'v': CAST(year AS DOUBLE)}}, {{'i': a_size + b_size + 1, 'v': CAST(month AS DOUBLE)}},
                     {{'i': a_size + b_size + 2, 'v': CAST(day_of_week AS DOUBLE)}},
                     {{'i': a_size + b_size + 3, 'v': CAST(hour AS DOUBLE)}}],
                    lambda x: x.i IS NOT NULL AND x.v <> 0) AS es FROM j)
SELECT id, is_train, label, CAST(size AS INTEGER) AS size,
       list_transform(es, lambda x: CAST(x.i AS INTEGER)) AS indices, list_transform(es, lambda x: x.v) AS "values"
FROM e
"""
