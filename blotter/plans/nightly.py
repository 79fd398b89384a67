"""The nightly refresh: ingest, cleaning, merge, reports and model evaluation, in order.

Every step writes its output under the state folder and then commits a
record of it for its run.  A run belongs to one state of the input tables:
starting the job again over the same data skips the steps already committed
and resumes at the first one that was not, and new data starts a new run.
The cleaned and merged tables stay between runs, so a run adds only what is
new to them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import evaluation, versions
from blotter.plans import exploratory, incremental, ingest, merge, models
from blotter.plans.commits import read_records, record_paths, write_record
from blotter.sources import tables
from blotter.workspace import data_mark

STEP_RECORD = "step string, position int, n_rows bigint, output string, seconds double"
STEPS = ("ingest", "clean", "merge", "reports", "evaluate")


def _ingest(spark: SparkSession, base_dir: str, out: str) -> int:
    valid, _ = ingest.validated_export_ingest(spark, tables.export_lines(spark, base_dir), out)
    return valid.count()


def _clean(spark: SparkSession, base_dir: str, out: str) -> int:
    incremental.run_once(spark, tables.incident_reports(spark, base_dir), out)
    return _committed_clean(spark, out).count()


def _committed_clean(spark: SparkSession, out: str) -> DataFrame:
    columns = incremental.cleaning_schema(spark)
    return incremental.committed_table(spark, out, [c.split()[0] for c in columns.split(", ")])


def _merge(spark: SparkSession, base_dir: str, out: str) -> int:
    table = merge.MergedTable(spark, out)
    raw = tables.incident_reports(spark, base_dir)
    table.run(versions.latest_versions(raw), tables.incident_revisions(spark, base_dir))
    return table.current().count()


def _reports(spark: SparkSession, base_dir: str, out: str, clean_dir: str) -> int:
    summary = exploratory.stored_table_report(spark, _committed_clean(spark, clean_dir), out)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return summary.count()


def _evaluate(spark: SparkSession, base_dir: str, out: str) -> int:
    aucs = evaluation.roc_auc(tables.holdout_scores(spark, base_dir))
    aucs.write.mode("overwrite").parquet(f"{out}/holdout_auc")
    evaluation.mean_auc(spark.read.parquet(f"{out}/holdout_auc")).write.mode("overwrite").parquet(
        f"{out}/holdout_mean_auc")
    models.ForestJob(spark, base_dir).quality().write.mode("overwrite").parquet(f"{out}/whole_table_forest")
    return spark.read.parquet(f"{out}/holdout_auc").count()


def nightly_refresh(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    """Run the steps not yet committed for the present data; return the record of each of them."""
    names = (tables.INCIDENT_REPORTS, tables.INCIDENT_REVISIONS, tables.EXPORT_LINES, tables.HOLDOUT_SCORES)
    run = "-".join(data_mark(spark, tables.table_path(base_dir, name)) for name in names)
    records = f"{state_dir}/_steps/{run}"
    done = {p.rsplit("/", 1)[-1] for p in record_paths(spark, records)}
    for position, step in enumerate(STEPS):
        name = f"{position:02d}-{step}"
        if name in done:
            continue
        out = f"{state_dir}/{step}"
        start = time.time()
        if step == "ingest":
            n = _ingest(spark, base_dir, out)
        elif step == "clean":
            n = _clean(spark, base_dir, out)
        elif step == "merge":
            n = _merge(spark, base_dir, out)
        elif step == "reports":
            n = _reports(spark, base_dir, out, f"{state_dir}/clean")
        else:
            n = _evaluate(spark, base_dir, out)
        record = spark.createDataFrame([(step, position, n, out, time.time() - start)], STEP_RECORD)
        write_record(record, records, name)
    return read_records(spark, records, STEP_RECORD).orderBy(F.col("position"))
