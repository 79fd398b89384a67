"""Reports of the exploratory analysis, each a function of (spark, dataset folder).

Every function reads the raw tables, cleans them with the same operators and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from blotter.operators import (
    cleaning,
    density,
    evaluation,
    features,
    forecasts,
    hot_spots,
    near_repeats,
    positions,
    profiling,
    quantiles,
    record_changes,
    summaries,
    temporal,
    versions,
)
from blotter.plans import cleaning_job, evidence, exploratory, incremental, ingest, merge, nightly
from blotter.sources import export_csv
from blotter.sources.tables import export_lines, holdout_scores, incident_reports, incident_revisions
from blotter.workspace import new_work_dir, stored


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_incidents(incident_reports(spark, base_dir))


def clean_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job with its profile reports; the cleaned table as stored."""
    return cleaning_job.cleaning_job(spark, incident_reports(spark, base_dir), new_work_dir(spark, "clean-incidents"))


def rate_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.rate_by_volume(cleaned(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.preview_rows(rate_by_volume(spark, base_dir), 20)


def rate_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.rate_by_key(cleaned(spark, base_dir))


def frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.frequency(cleaned(spark, base_dir))


def subset_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.subset_frequency(cleaned(spark, base_dir))


def yearly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.yearly_counts(cleaned(spark, base_dir))


def complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.analysis_columns(incident_reports(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.table_shape(incident_reports(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(incident_reports(spark, base_dir))


def null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_rates(incident_reports(spark, base_dir))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_count(complete(spark, base_dir))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_rows(complete(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_counts(complete(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(complete(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_values(complete(spark, base_dir), {
        "primary_type": "primary_type",
        "arrest": "arrest",
        "domestic": "domestic",
        "district": "district",
        "year": "year",
        "primary_type_recoded": cleaning.recode_column(F.col("primary_type")),
    })


def recode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.recode_report(incident_reports(spark, base_dir))


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.distinct_texts(incident_reports(spark, base_dir))


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.parse_timestamp(_texts(spark, base_dir))


def parse_date_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.parse_date_lenient(_texts(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.calendar_features(_texts(spark, base_dir))


def day_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.day_periods(_texts(spark, base_dir))


def monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.monthly_counts(cleaned(spark, base_dir))


def dense_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.dense_months(cleaned(spark, base_dir))


def month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.month_profile(cleaned(spark, base_dir))


def period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.period_counts(cleaned(spark, base_dir))


def period_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.period_matrix(cleaned(spark, base_dir))


def period_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return temporal.period_shares(period_matrix(spark, base_dir))


def place_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.subset_counts(cleaned(spark, base_dir))


def place_arrest_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest share per kind of place, ranked where there are enough incidents."""
    return summaries.place_arrest_rates(cleaned(spark, base_dir), exact_quantile(spark, base_dir))


def weekly_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly counts per district and category against their usual level."""
    return forecasts.weekly_surges(cleaned(spark, base_dir))


def monthly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly forecast per category with its test on the last known year."""
    return forecasts.monthly_forecast(cleaned(spark, base_dir))


def hot_spot_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected dense areas of the incident and the domestic heat map."""
    return hot_spots.hot_spot_regions(stored(hot_spots.cell_counts(cleaned(spark, base_dir)), "cell-counts"))


def near_repeat_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often an incident follows another of its category nearby within two weeks."""
    return near_repeats.near_repeat_rates(near_repeats.located_incidents(incident_reports(spark, base_dir)))


def exact_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.exact_quantile(place_counts(spark, base_dir))


def frequent_places(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = place_counts(spark, base_dir)
    return quantiles.at_or_above_threshold(counts, quantiles.exact_quantile(counts))


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.approx_quartiles(rate_by_volume(spark, base_dir))


def label_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = rate_by_volume(spark, base_dir)
    return quantiles.label_quartiles(counts, quantiles.approx_quartiles(counts))


def filter_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.filter_band(label_quartiles(spark, base_dir), "Top Quartile")


def band_yearly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.band_yearly_counts(yearly_counts(spark, base_dir), label_quartiles(spark, base_dir))


def year_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.year_density(yearly_counts(spark, base_dir))


def weighted_year_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.weighted_year_density(yearly_counts(spark, base_dir))


def band_year_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.band_year_density(year_density(spark, base_dir), label_quartiles(spark, base_dir))


def geo_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.geo_centre(cleaned(spark, base_dir))


def geo_heat_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.geo_heat_grid(cleaned(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc(holdout_scores(spark, base_dir))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc_binned(holdout_scores(spark, base_dir))


def mean_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.mean_auc(roc_auc(spark, base_dir))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_lines(spark, base_dir)


def export_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_csv.export_file_inventory(_lines(spark, base_dir))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_csv.csv_scan(_lines(spark, base_dir))


def union_csv_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_csv.union_csv_directory(_lines(spark, base_dir))


def validated_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_csv.valid_rows(export_csv.validate_lines(_lines(spark, base_dir)))


def export_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_csv.quarantine_summary(export_csv.validate_lines(_lines(spark, base_dir)))


def latest_incident_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.latest_versions(incident_reports(spark, base_dir))


def upsert_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored incident table after merging the revision feed into the export's current rows."""
    table = merge.MergedTable(spark, new_work_dir(spark, "merged-incidents"))
    export = incident_reports(spark, base_dir).select("id", "updated_on", *versions.EXPORT_ORDER)
    table.run(versions.latest_versions(export), incident_revisions(spark, base_dir))
    return table.current()


def incident_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table of every version of each record with the period in which it held."""
    return stored(versions.incident_history(incident_reports(spark, base_dir), incident_revisions(spark, base_dir)),
                  "incident-history")


def month_end_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and arrests per category as they stood at each month's end."""
    return versions.month_end_totals(incident_history(spark, base_dir))


def category_reclassifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how soon incidents were moved from one category to another."""
    return record_changes.category_moves(incident_history(spark, base_dir))


def arrest_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of incidents per category that led to an arrest within a week, a month, a quarter and a year."""
    texts = incident_reports(spark, base_dir).select("id", "date_text").unionByName(incident_revisions(spark, base_dir).select("id", "date_text"))
    return record_changes.arrest_delays(incident_history(spark, base_dir), texts)


def geocode_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored export with missing and stand-in map positions completed from the same block."""
    return stored(positions.repair_positions(incident_reports(spark, base_dir)), "repaired-positions")


def safe_domestic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored squares of the domestic heat map that each stand for at least ten incidents."""
    clean = cleaning.clean_incidents(incident_reports(spark, base_dir), keep_id=True)
    return stored(positions.safe_areas(summaries.filter_flag(clean)), "safe-map")


def next_month_hot_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred small areas expected to have the most incidents next month, with a test on the last year."""
    return forecasts.next_month_hot_cells(cleaned(spark, base_dir))


def score_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model run, the score from which incidents are best flagged as domestic."""
    return evaluation.best_cutoffs(holdout_scores(spark, base_dir))


def model_year_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well models of past years recognise domestic incidents of the following year."""
    return evidence.year_backtest(incident_reports(spark, base_dir))


def model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.model_input(incident_reports(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.train_test_split(incident_reports(spark, base_dir))


def shard_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.shard_scan(incident_reports(spark, base_dir))


def cap_per_shard(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.cap_per_shard(model_input(spark, base_dir), shard_scan(spark, base_dir))


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.index_categories(model_input(spark, base_dir).where("is_train"))


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.one_hot(index_categories(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.assemble_features(model_input(spark, base_dir), one_hot(spark, base_dir))


def incremental_clean_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the incremental cleaning twice into a fresh table; the second run adds nothing."""
    table_dir = new_work_dir(spark, "incremental-clean")
    raw = incident_reports(spark, base_dir)
    incremental.run_once(spark, raw, table_dir)
    incremental.run_once(spark, raw, table_dir)
    return incremental.committed_table(spark, table_dir, cleaned(spark, base_dir).columns)


def validated_export_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = ingest.validated_export_ingest(spark, export_lines(spark, base_dir),
                                              new_work_dir(spark, "export-ingest"))
    return valid


def exploratory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploratory.exploratory_report(spark, cleaned(spark, base_dir), new_work_dir(spark, "exploratory"))


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return nightly.nightly_refresh(spark, base_dir, new_work_dir(spark, "nightly"))


def revision_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions sharing id and record time but differing in content, for review."""
    return versions.revision_conflicts(incident_revisions(spark, base_dir))


def category_trend_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of each category's count and arrest share."""
    return summaries.yearly_trend_changes(cleaned(spark, base_dir))


def district_period_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """District by part-of-day counts and shares of all cleaned incidents."""
    return temporal.area_period_matrix(cleaned(spark, base_dir))


def revision_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delay of revision messages per hour of record change."""
    return versions.revision_lag_profile(incident_revisions(spark, base_dir))
