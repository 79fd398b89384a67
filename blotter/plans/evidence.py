"""A classifier that gives every row a chance, whatever its fields hold.

Each value of a field is evidence: how much more or less often rows with it
carry the label, as a log-odds ratio drawn towards none where rows are few.  A
logistic regression weighs the fields against each other.  The stored model is
a table of weighted values, so scoring is a lookup for each field; nulls are
values of their own, and values that training did not see add nothing.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators import evaluation
from blotter.operators.cleaning import recode_column
from blotter.workspace import stored

FIELDS = ("primary_type", "location_description", "hour", "district")
#: Rows of the general rate that each value's own rows are weighed against.
PRIOR_ROWS = 20.0
INTERCEPT = "intercept"
REGULARISATION = 1e-4


def _values(df: DataFrame) -> dict[str, Column]:
    """The evidence fields of an incident as text; null becomes the empty text."""
    raw = {"primary_type": recode_column(F.col("primary_type")), "hour": F.hour(parse_export_time(F.col("date_text")))}
    return {name: F.coalesce(raw.get(name, F.col(name)).cast("string"), F.lit("")) for name in FIELDS}


def fit_evidence(rows: DataFrame, label: str = "domestic") -> DataFrame:
    """``field``, ``value`` and ``weight`` of all evidence in ``rows`` whose ``label`` is known.

    Rows of equal values are counted together first, so the fit handles each
    combination once.  A table without known labels raises a ``ValueError``.
    """
    known = rows.where(F.col(label).isNotNull()).select(*[c.alias(n) for n, c in _values(rows).items()], F.col(label).cast("int").alias("label"))
    groups = stored(known.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")), "evidence")
    n, hits = groups.agg(F.sum("n"), F.sum("hits")).first()
    if not n:
        raise ValueError(f"no row has a known {label}")
    rate = (hits + 0.5) / (n + 1)
    counted = groups.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), "n", "hits") for f in FIELDS])))
    odds = (F.col("hits") + PRIOR_ROWS * rate) / (F.col("n") - F.col("hits") + PRIOR_ROWS * (1 - rate))
    evidence = counted.groupBy("field", "value").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "field", "value", F.log(odds * (1 - rate) / rate).alias("weight"))
    sides = _looked_up(groups, evidence).select(*[f"_{f}" for f in FIELDS], F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("hits").cast("double").alias("count")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("hits")).cast("double").alias("count"))))).where("count > 0")
    vectors = VectorAssembler(inputCols=[f"_{f}" for f in FIELDS], outputCol="features").transform(sides)
    model = LogisticRegression(weightCol="count", regParam=REGULARISATION, standardization=False).fit(vectors)
    # With one class only, the regression's intercept is infinite; the general rate stands for it.
    intercept = model.intercept if 0 < hits < n else math.log(rate / (1 - rate))
    factor = F.element_at(F.create_map(*[F.lit(x) for f, c in zip(FIELDS, model.coefficients.toArray()) for x in (f, float(c))]), F.col("field"))
    base = rows.sparkSession.createDataFrame([(INTERCEPT, "", intercept)], "field string, value string, weight double")
    return evidence.withColumn("weight", F.col("weight") * factor).unionByName(base)


def _looked_up(rows: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add the weight of each field's value as ``_<field>``, 0 for unknown values."""
    for field in FIELDS:
        known = evidence.where(F.col("field") == field).select(F.col("value").alias(field), F.col("weight").alias(f"_{field}"))
        rows = rows.join(known, field, "left").fillna(0.0, [f"_{field}"])
    return rows


def add_probability(rows: DataFrame, model: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with its ``probability`` of the label; works on streams too."""
    intercept = model.where(F.col("field") == INTERCEPT).first().weight
    values = rows.select(F.struct(*keep).alias("_kept"), *[c.alias(n) for n, c in _values(rows).items()])
    odds = sum((F.col(f"_{f}") for f in FIELDS), F.lit(intercept))
    return _looked_up(values, model).select("_kept.*", (1 / (1 + F.exp(-odds))).alias("probability"))


def store_model(rows: DataFrame, path: str, label: str = "domestic") -> None:
    """Fit the evidence of ``rows`` and store it at ``path``."""
    fit_evidence(rows, label).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def year_backtest(rows: DataFrame, year: str = "year", label: str = "domestic") -> DataFrame:
    """Per ``year`` but the first: how well a model of all earlier years tells which rows carry the label.

    ``n_expected`` adds up the chances of the year's rows; ``auc`` is null if
    they are of one class.  There is one fit per year.
    """
    known = rows.where(F.col(label).isNotNull())
    years = sorted(row[0] for row in known.select(year).distinct().collect())
    scored = rows.sparkSession.createDataFrame([], f"{year} int, label int, score double")
    for tested in years[1:]:
        model = stored(fit_evidence(known.where(F.col(year) < tested), label), "backtest-model")
        chances = add_probability(known.where(F.col(year) == tested), model, [year, label])
        scored = scored.unionByName(chances.select(year, F.col(label).cast("int").alias("label"), F.col("probability").alias("score")))
    scored = stored(scored, "backtest-scores")
    before = known.groupBy(year).agg(F.count(F.lit(1)).alias("n")).select(
        year, F.sum("n").over(Window.orderBy(year).rowsBetween(Window.unboundedPreceding, -1)).alias("n_train"))
    counts = scored.groupBy(year).agg(F.count(F.lit(1)).alias("n_test"), F.sum("label").alias("n_domestic"), F.sum("score").alias("n_expected"))
    return counts.join(before, year).join(evaluation.roc_auc(scored, run=year).select(year, "auc"), year).select(
        year, "n_train", "n_test", "n_domestic", "n_expected", "auc")
