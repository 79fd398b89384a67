"""Random-forest jobs for the domestic-incident classifier.

Encoders and trees are fitted on training rows only, so they never see test
values; rows with values unseen in training are skipped when scoring.
``ForestJob`` fits one model over every shard, the form that grows with the
data; ``ShardJob`` keeps the original one model per export file.  A file's rows
are few, as the job caps them, so each file is one group of one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.operators import evaluation, features, forests
from blotter.sources.tables import INCIDENT_REPORTS, incident_reports, table_path
from blotter.workspace import data_mark, new_work_dir, stored

#: Rows in a file of encoded rows, so that every pass over them is spread over many tasks.
ROWS_PER_FILE = 25_000
N_NUMBERS = len(presets.MODEL_CALENDAR)


def encode(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """The feature vectors of ``rows`` as a forest takes them: two set positions and the calendar values."""
    vectors = features.assemble_features(rows, layout)
    first = F.col("size") - N_NUMBERS
    hot = F.filter("indices", lambda i: i < first)
    entries = F.map_from_arrays("indices", "values")
    return vectors.select(
        "id", "is_train", "label", F.xxhash64("id", "label", "indices", "values").alias("draw"),
        *[F.coalesce(F.get(hot, F.lit(i)), F.lit(-1)).alias(f"hot_{i}") for i in range(len(presets.MODEL_CATEGORICAL))],
        *[F.coalesce(F.try_element_at(entries, first + i), F.lit(0.0)).alias(f"number_{i}") for i in range(N_NUMBERS)])


def score(model: forests.Forest, rows: DataFrame) -> DataFrame:
    """Probability of label 1 and the predicted class of each encoded row."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["id", "label"]].assign(score=forests.predicted(sent.value, batch))

    scored = rows.mapInPandas(chances, "id bigint, label int, score double")
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def held_out_auc(scored: DataFrame) -> DataFrame:
    """Exact AUC of scored held-out rows, as one run."""
    return evaluation.roc_auc(scored.withColumn("run_id", F.lit(0)))


class ForestJob:
    """Fits the whole-table forest and stores it, with its encoders and the encoded rows, for scoring.

    Jobs of one application over the same, unchanged table share the stored model."""

    _models: dict[str, str] = {}

    def __init__(self, spark: SparkSession, base_dir: str, **settings):
        self.spark = spark
        self.base_dir = base_dir
        self.settings = settings
        self.rows = features.model_input(incident_reports(spark, base_dir))

    def _fit(self, path: str) -> None:
        rows = stored(self.rows, "model-input")
        features.one_hot(features.index_categories(rows.where("is_train"))).write.parquet(f"{path}/layout")
        layout = self.spark.read.parquet(f"{path}/layout")
        size = sum(r.vector_size for r in layout.select("column_name", "vector_size").distinct().collect()) + N_NUMBERS
        encode(rows, layout).write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("is_train").parquet(f"{path}/rows")
        model = forests.fit(self._rows(path, True), size, N_NUMBERS, **self.settings)
        self.spark.createDataFrame(model.nodes.rename_axis("node").reset_index().assign(size=size)).write.parquet(f"{path}/nodes")

    def _rows(self, path: str, is_train: bool) -> DataFrame:
        return self.spark.read.parquet(f"{path}/rows").where(F.col("is_train") == is_train).drop("is_train")

    def path(self) -> str:
        """The folder of the stored model, fitted first if need be."""
        data = data_mark(self.spark, table_path(self.base_dir, INCIDENT_REPORTS))
        key = f"{self.spark.sparkContext.applicationId}|{self.base_dir}|{data}|{sorted(self.settings.items())}"
        if key not in self._models:
            path = new_work_dir(self.spark, "forest")
            self._fit(path)
            self._models[key] = path
        return self._models[key]

    def model(self) -> forests.Forest:
        nodes = self.spark.read.parquet(f"{self.path()}/nodes").toPandas()
        return forests.Forest.of_nodes(nodes.drop(columns="size"), int(nodes["size"].iloc[0]), N_NUMBERS)

    def fit_report(self) -> DataFrame:
        """One row describing the fitted forest: rows, vector size, trees and deepest tree."""
        model = self.model()
        n_train = self.rows.where("is_train").count()
        return self.spark.createDataFrame([(n_train, model.size, model.trees, int(model.nodes["depth"].max()))],
                                          "n_train bigint, n_features int, num_trees int, max_depth_reached int")

    def predictions(self) -> DataFrame:
        return score(self.model(), self._rows(self.path(), False))

    def quality(self) -> DataFrame:
        counts = self.rows.agg(F.count_if(F.col("is_train")).alias("n_train"),
                               F.count_if(~F.col("is_train")).alias("n_test"))
        auc = held_out_auc(self.predictions()).select(F.col("n_scored"), "auc")
        return counts.crossJoin(auc).select("n_train", "n_test", "n_scored", "auc")


def _encode_file(rows: pd.DataFrame) -> tuple[pd.DataFrame, int]:
    """The known rows of one file with their set positions, by its own training rows, and the vector size."""
    size = 0
    for i, column in enumerate(presets.MODEL_CATEGORICAL):
        counts = rows.loc[rows["is_train"], column].value_counts().rename_axis("value").reset_index(name="n")
        values = counts.sort_values(["n", "value"], ascending=[False, True])["value"].tolist()
        position = {value: size + at for at, value in enumerate(values)}
        position[values[-1]] = -1
        rows = rows[rows[column].isin(position)]
        rows = rows.assign(**{f"hot_{i}": rows[column].map(position)})
        size += len(values) - 1
    return rows.rename(columns={c: f"number_{i}" for i, c in enumerate(presets.MODEL_CALENDAR)}), size + N_NUMBERS


def score_shards(rows: DataFrame, n_shards: int, **settings) -> DataFrame:
    """Held-out rows of every shard, scored by a forest fitted on its own training rows.

    ``rows`` holds a bounded number of rows for each shard.  A shard whose
    training rows have one label or category only has no scores.
    """
    def fit_and_score(shard: pd.DataFrame) -> pd.DataFrame:
        train = shard[shard["is_train"]]
        if any(train[c].nunique() < 2 for c in ("label", *presets.MODEL_CATEGORICAL)):
            return shard.head(0)[["shard", "id", "label"]].assign(score=0.0)
        encoded, size = _encode_file(shard)
        model = forests.fit_locally(encoded[encoded["is_train"]], size, N_NUMBERS, **settings)
        test = encoded[~encoded["is_train"]]
        return test[["shard", "id", "label"]].assign(score=forests.predicted(model, test))

    drawn = rows.withColumn("draw", F.xxhash64(*[c for c in rows.columns if c != "shard"]))
    # Dealt into a fixed number of partitions, which Spark does not merge: the fits take longer than their few rows suggest.
    return drawn.repartition(n_shards, "shard").groupBy("shard").applyInPandas(
        fit_and_score, "shard string, id bigint, label int, score double")


class ShardJob:
    """Evaluates one forest per export file and stores the results with their mean.

    Jobs of one application over the same, unchanged table share one run."""

    _runs: dict[str, str] = {}

    def __init__(self, spark: SparkSession, base_dir: str, cap: int = presets.SHARD_ROW_CAP, **settings):
        self.spark = spark
        self.base_dir = base_dir
        self.cap = cap
        self.settings = settings

    def _run(self, out: str) -> None:
        raw = incident_reports(self.spark, self.base_dir)
        shards = stored(features.shard_scan(raw), "shards").select("shard")
        rows = stored(features.cap_rows(features.model_input(raw), shards, self.cap), "shard-rows")
        scored = stored(score_shards(rows, max(1, shards.count()), **self.settings), "shard-scores")
        aucs = evaluation.roc_auc(scored, run="shard").select("shard", "n_scored", "auc")
        counts = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_train").alias("n_train"),
                                           F.count_if(~F.col("is_train")).alias("n_test"))
        results = shards.join(counts, "shard", "left").join(aucs, "shard", "left").fillna(0, ["n_rows", "n_train", "n_test", "n_scored"])
        results.select("shard", "n_rows", "n_train", "n_test", "n_scored", "auc").coalesce(1).write.parquet(f"{out}/shards")
        evaluation.mean_auc(self.spark.read.parquet(f"{out}/shards")).write.parquet(f"{out}/mean")

    def results(self, table: str) -> DataFrame:
        """The stored ``shards`` (one row per file) or their ``mean`` with the number of files behind it."""
        data = data_mark(self.spark, table_path(self.base_dir, INCIDENT_REPORTS))
        key = f"{self.spark.sparkContext.applicationId}|{self.base_dir}|{data}|{self.cap}|{sorted(self.settings.items())}"
        if key not in self._runs:
            out = new_work_dir(self.spark, "shard-evaluation")
            self._run(out)
            self._runs[key] = out
        return self.spark.read.parquet(f"{self._runs[key]}/{table}")


def shard_evaluation(spark: SparkSession, base_dir: str, **settings) -> DataFrame:
    """Per export file: cap, split, fit, score and AUC, one row per shard; the mean is stored by the same run."""
    return ShardJob(spark, base_dir, **settings).results("shards")


def forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (or reuse) the whole-table forest and describe it."""
    return ForestJob(spark, base_dir).fit_report()


def forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the held-out rows from the stored whole-table forest."""
    return ForestJob(spark, base_dir).predictions()


def whole_table_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out quality of the whole-table forest."""
    return ForestJob(spark, base_dir).quality()


def shard_mean_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean AUC of the per-file models and the number of files behind it."""
    return ShardJob(spark, base_dir).results("mean")
