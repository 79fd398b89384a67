import os

from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.plans import incremental, ingest, merge, nightly
from blotter.plans.commits import record_paths
from blotter.sources import tables


def test_incremental_clean_adds_each_file_once(spark, sf_small, scratch):
    raw = tables.incident_reports(spark, sf_small)
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    table = os.path.join(scratch, "clean")
    # the export grows: first one file, then all of them, then a rerun with nothing new
    assert incremental.run_once(spark, raw.where(F.col("source_file") == files[0]), table) == 1
    assert incremental.run_once(spark, raw, table) == len(files) - 1
    assert incremental.run_once(spark, raw, table) == 0
    cols = cleaning.clean_incidents(raw).columns
    got = incremental.committed_table(spark, table, cols)
    assert sorted(got.collect()) == sorted(cleaning.clean_incidents(raw).collect())


def test_uncommitted_run_is_ignored_and_redone(spark, sf_small, scratch):
    raw = tables.incident_reports(spark, sf_small)
    table = os.path.join(scratch, "clean")
    # rows written by a run that stopped before its commit record
    cleaning.clean_incidents(raw).write.parquet(f"{table}/data/run_id=00000000000000000000-dead")
    cols = cleaning.clean_incidents(raw).columns
    assert incremental.committed_table(spark, table, cols).count() == 0
    incremental.run_once(spark, raw, table)
    assert incremental.committed_table(spark, table, cols).count() == cleaning.clean_incidents(raw).count()


def test_ingest_splits_every_data_line_once(spark, sf_small, scratch):
    lines = tables.export_lines(spark, sf_small)
    valid, quarantine = ingest.validated_export_ingest(spark, lines, scratch)
    from blotter.sources import export_csv
    n_data = export_csv.field_texts(lines).count()
    assert valid.count() + quarantine.count() == n_data
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_batch_merge_rerun_changes_nothing(spark, sf_small, scratch):
    raw = tables.incident_reports(spark, sf_small)
    revs = tables.incident_revisions(spark, sf_small)
    from blotter.operators import versions
    table = merge.MergedTable(spark, os.path.join(scratch, "merged"))
    early = revs.where(F.col("received_at") < F.lit("2020-01-01").cast("timestamp_ntz"))
    table.run(versions.latest_versions(raw), early)
    v = table.run(versions.latest_versions(raw), revs)
    assert table.run(versions.latest_versions(raw), revs) == v
    expected = versions.upsert_export(raw, revs).select(*versions.MERGED_COLUMNS)
    assert sorted(table.current().collect()) == sorted(expected.collect())


def test_batch_merge_takes_late_revisions_of_a_seen_arrival_time_and_new_export_rows(spark, sf_small, scratch):
    from blotter.operators import versions

    raw = tables.incident_reports(spark, sf_small)
    revs = tables.incident_revisions(spark, sf_small).withColumn("received_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    table = merge.MergedTable(spark, os.path.join(scratch, "merged"))
    table.run(versions.latest_versions(raw.where("id % 3 != 0")), revs.where("revision_id % 2 = 0"))
    table.run(versions.latest_versions(raw), revs)
    expected = versions.upsert_export(raw, revs).select(*versions.MERGED_COLUMNS)
    assert sorted(table.current().collect()) == sorted(expected.collect())
    assert table.conflicts.read().count() == versions.revision_conflicts(revs).count()


def test_data_mark_follows_the_files(spark, scratch):
    from blotter.workspace import data_mark

    path = os.path.join(scratch, "t.parquet")
    spark.range(3).write.parquet(path)
    first = data_mark(spark, path)
    assert data_mark(spark, path) == first
    spark.range(4).write.mode("overwrite").parquet(path)
    assert data_mark(spark, path) != first


def test_nightly_refresh_resumes_after_failure(spark, sf_small, scratch):
    state = os.path.join(scratch, "nightly")
    original = nightly._reports

    def broken(*args):
        raise RuntimeError("made-up failure in the reports step")

    nightly._reports = broken
    try:
        try:
            nightly.nightly_refresh(spark, sf_small, state)
        except RuntimeError:
            pass
    finally:
        nightly._reports = original
    run = os.listdir(f"{state}/_steps")
    assert len(run) == 1
    done = [p.rsplit("/", 1)[-1] for p in record_paths(spark, f"{state}/_steps/{run[0]}")]
    assert done == ["00-ingest", "01-clean", "02-merge"]
    steps = nightly.nightly_refresh(spark, sf_small, state).collect()
    assert [r.step for r in steps] == ["ingest", "clean", "merge", "reports", "evaluate"]


def test_exploratory_report_stores_every_report(spark, sf_small, scratch):
    from blotter.operators import quantiles, summaries, temporal
    from blotter.plans import exploratory

    clean = cleaning.clean_incidents(tables.incident_reports(spark, sf_small))
    summary = {r.report: (r.n_rows, r.path) for r in exploratory.exploratory_report(spark, clean, scratch).collect()}
    assert {"rate_by_volume", "label_quartiles", "band_yearly_counts", "year_density", "month_profile",
            "period_shares", "geo_heat_grid", "frequent_places"} <= set(summary)
    counted = [summaries.rate_by_volume, summaries.rate_by_key, summaries.frequency, summaries.subset_frequency, summaries.yearly_counts,
               temporal.monthly_counts, temporal.dense_months, temporal.month_profile, temporal.period_counts, temporal.period_matrix]
    for report in counted:
        want, got = report(clean), spark.read.parquet(summary[report.__name__][1])
        assert got.columns == want.columns and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), report.__name__
    shares = spark.read.parquet(summary["period_shares"][1])
    assert sorted(shares.collect()) == sorted(temporal.period_shares(temporal.period_matrix(clean)).collect())
    places = quantiles.subset_counts(clean)
    frequent = quantiles.at_or_above_threshold(places, quantiles.exact_quantile(places))
    assert sorted(spark.read.parquet(summary["frequent_places"][1]).collect()) == sorted(frequent.collect())
